"""Table state as the loader reads it before a write: row count, highest ID, next ID.

Both numbers come from one global aggregate, which Spark runs as partial
aggregates in every scan task and one tiny final merge; only that single row
ever reaches the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rangeloom.functions.schema import MAX_ID


class TableStateError(ValueError):
    """The table's state does not allow a next batch."""


@dataclass(frozen=True)
class TableState:
    rows: int
    max_id: int | None

    @property
    def next_id(self) -> int:
        """1 for an empty table, else one past the highest ID; gaps are never refilled."""
        if self.rows == 0:
            return 1
        if self.max_id is None:
            raise TableStateError("the table has rows but no non-null ID; refusing to restart IDs at 1")
        return self.max_id + 1


def table_state(df: DataFrame, id_col: str = "ID") -> DataFrame:
    """One row: ``rows`` (every row, null IDs and repeats included) and ``max_id`` (highest non-null ID)."""
    return df.agg(F.count(F.lit(1)).alias("rows"), F.max(id_col).alias("max_id"))


def read_state(df: DataFrame, id_col: str = "ID") -> TableState:
    """Evaluate :func:`table_state` and return it as numbers on the driver (one row)."""
    row = table_state(df, id_col).first()
    return TableState(int(row["rows"]), None if row["max_id"] is None else int(row["max_id"]))


def next_id(df: DataFrame, id_col: str = "ID") -> DataFrame:
    """One row ``next_id`` (BIGINT): 1 for an empty table, else the highest non-null ID + 1.

    A table with rows but no non-null ID fails instead of restarting at 1.
    """
    state = table_state(df, id_col)
    rows, max_id = F.col("rows"), F.col("max_id").cast("long")
    value = (
        F.when(rows == 0, F.lit(1).cast("long"))
        .when(max_id.isNull(), F.raise_error(F.lit("the table has rows but no non-null ID")).cast("long"))
        .otherwise(max_id + 1)
    )
    return state.select(value.alias("next_id"))


__all__ = ["MAX_ID", "TableState", "TableStateError", "next_id", "read_state", "table_state"]
