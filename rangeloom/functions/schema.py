"""The loader's fixed nine-column table schema."""

from __future__ import annotations

from pyspark.sql import types as T

# Maximum value of the 32-bit ID column.
MAX_ID = 2_147_483_647

# The generated data columns, in table order.
DATA_COLUMNS = ["ID", "CLUSTERED", "SCATTERED", "RANDOMISED", "RANDOM_STRING", "SMALL_VC", "PADDING"]
# The load stamps added to every row of one write.
STAMP_COLUMNS = ["op_type", "op_time"]
LOADER_COLUMNS = DATA_COLUMNS + STAMP_COLUMNS

DATA_SCHEMA = T.StructType(
    [
        T.StructField("ID", T.IntegerType(), False),
        T.StructField("CLUSTERED", T.FloatType(), True),
        T.StructField("SCATTERED", T.FloatType(), True),
        T.StructField("RANDOMISED", T.FloatType(), True),
        T.StructField("RANDOM_STRING", T.StringType(), True),
        T.StructField("SMALL_VC", T.StringType(), True),
        T.StructField("PADDING", T.StringType(), True),
    ]
)

LOADER_SCHEMA = T.StructType(
    DATA_SCHEMA.fields
    + [
        T.StructField("op_type", T.IntegerType(), True),
        T.StructField("op_time", T.TimestampType(), False),
    ]
)

# Expected column types as SQL type names, in table order.
EXPECTED_TYPES = [(f.name, f.dataType.simpleString().upper()) for f in LOADER_SCHEMA.fields]
