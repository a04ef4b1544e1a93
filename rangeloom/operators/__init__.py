"""DataFrame-to-DataFrame building blocks: batch generation, table state, audits and analytics."""
