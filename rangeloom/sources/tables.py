"""Tables addressed by location and format: scans, sinks and SQL views.

A :class:`TableRef` names a table the way Spark's data source API does: a
format, a location (a path, or nothing for sources such as JDBC that take a
table option) and connector options. Reads are lazy and complete; writes go
through ``DataFrameWriter`` under one of the four save modes.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rangeloom.functions.schema import LOADER_SCHEMA

SAVE_MODES = ("append", "overwrite", "ignore", "errorifexists")


class MissingTableError(RuntimeError):
    """The table does not exist and the caller did not ask to treat it as empty."""


@dataclass(frozen=True)
class TableRef:
    """A table: its storage location, data source format and connector options."""

    location: str | None
    format: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)
    name: str | None = None
    # Schema to read with, for sources that do not store one (JSON, CSV); None reads the source's own.
    schema: T.StructType | None = None

    @property
    def label(self) -> str:
        """Name used in reports: the given name, else the location."""
        return self.name or self.location or self.options.get("dbtable") or self.options.get("table") or ""


def normalise_save_mode(mode: str) -> str:
    """Accept a save mode in any letter case and surrounding spaces; ``error`` means ``errorifexists``."""
    cleaned = (mode or "").strip().lower()
    if cleaned in ("error", "default"):
        cleaned = "errorifexists"
    if cleaned not in SAVE_MODES:
        raise ValueError(f"unknown save mode {mode!r}; expected one of {', '.join(SAVE_MODES)}")
    return cleaned


def _reader(spark: SparkSession, ref: TableRef, schema: T.StructType | None):
    reader = spark.read.format(ref.format).options(**ref.options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader


def _is_missing(err: AnalysisException) -> bool:
    cls = (err.getCondition() or "") if hasattr(err, "getCondition") else ""
    text = str(err)
    return (
        cls in ("PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")
        or "PATH_NOT_FOUND" in text
        or "UNABLE_TO_INFER_SCHEMA" in text
        or "does not exist" in text
    )


def read_table(
    spark: SparkSession,
    ref: TableRef,
    missing_ok: bool = False,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Lazily scan the whole table with the schema its source supplies.

    A missing table raises :class:`MissingTableError`, unless ``missing_ok``
    is set; then the result is empty with ``schema`` (the loader's nine
    columns by default).
    """
    try:
        reader = _reader(spark, ref, ref.schema)
        df = reader.load(ref.location) if ref.location else reader.load()
        if ref.schema is not None:
            # Sources given a schema resolve paths lazily; touch the files now so a missing table fails here.
            df.inputFiles()
        return df
    except AnalysisException as err:
        if not _is_missing(err):
            raise
        if not missing_ok:
            raise MissingTableError(f"table {ref.label!r} does not exist") from err
    return spark.createDataFrame([], schema or LOADER_SCHEMA)


def write_table(df: DataFrame, ref: TableRef, mode: str = "append", partition_by: list[str] | None = None) -> None:
    """Write ``df`` to the table under a save mode (any letter case).

    ``append`` adds rows, ``overwrite`` replaces them, ``ignore`` leaves an
    existing table untouched and ``errorifexists`` raises when it exists.
    """
    writer = df.write.format(ref.format).options(**ref.options).mode(normalise_save_mode(mode))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if ref.location:
        writer.save(ref.location)
    else:
        writer.save()


def sql_over_view(df: DataFrame, view_name: str, sql_text: str) -> DataFrame:
    """Register ``df`` as a session view and run SQL text that addresses it by name."""
    df.createOrReplaceTempView(view_name)
    return df.sparkSession.sql(sql_text)


def parquet_table(base_dir: str, name: str) -> TableRef:
    """The Parquet table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return TableRef(f"{base_dir.rstrip('/')}/{name}.parquet", "parquet", name=name)


def read_parquet_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan the Parquet table ``name`` of a folder of tables."""
    return read_table(spark, parquet_table(base_dir, name))
