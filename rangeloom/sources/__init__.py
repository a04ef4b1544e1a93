"""Table descriptors, scans, sinks with save modes, SQL views and scratch space."""

from rangeloom.sources.scratch import new_location, scratch_root
from rangeloom.sources.tables import (
    SAVE_MODES,
    MissingTableError,
    TableRef,
    normalise_save_mode,
    parquet_table,
    read_parquet_table,
    read_table,
    sql_over_view,
    write_table,
)

__all__ = [
    "SAVE_MODES",
    "MissingTableError",
    "TableRef",
    "new_location",
    "normalise_save_mode",
    "parquet_table",
    "read_parquet_table",
    "read_table",
    "scratch_root",
    "sql_over_view",
    "write_table",
]
