"""rangeloom: incremental synthetic-data loading and load auditing on Spark.

The package generates batches of repeatable synthetic rows whose integer IDs
continue a target table, appends them through any Spark data source and
reconciles the row counts afterwards. Around that loader it offers the data
work a team running it needs: audits of the target table, analytics over run
reports and queued load requests, and Structured Streaming services that load
requests or generated batches continuously.

Subpackages:

- ``functions``: column expressions (keyed hash, value generators, time
  formatting, text parsing) that Spark evaluates inside whole-stage codegen.
- ``sources``: table descriptors, scans, sinks with save modes, scratch space.
- ``operators``: DataFrame-to-DataFrame building blocks and table audits.
- ``plans``: multi-step jobs such as the verified incremental load.
- ``streaming``: Structured Streaming jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
