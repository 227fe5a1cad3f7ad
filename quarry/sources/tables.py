"""Parquet tables and the behaviour-log field layout."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The eleven comma-separated fields of a behaviour-log line, in file order.
LOG_FIELDS = (
    "user_id",
    "item_id",
    "cat_id",
    "seller_id",
    "brand_id",
    "month",
    "day",
    "action",
    "age_range",
    "gender",
    "province",
)

# Positions of the fields the ranking jobs use (0-based, as in the file).
LOG_POSITIONS = {"item_id": 1, "cat_id": 2, "brand_id": 4, "action": 7, "province": 10}

# Action codes of the behaviour log.
ACTION_CLICK = "0"
ACTION_CART = "1"
ACTION_PURCHASE = "2"
ACTION_FAVOURITE = "3"

LOG_TEXT_SCHEMA = T.StructType([T.StructField(n, T.StringType(), True) for n in LOG_FIELDS])


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the parquet table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def log_fields(df: DataFrame, names: tuple[str, ...] | None = None) -> DataFrame:
    """Pick behaviour-log fields by their position in the log line, as strings.

    ``df`` holds the log columns in file order (a parquet copy of the log or
    a headerless CSV read with ``LOG_TEXT_SCHEMA``); extra trailing columns
    are ignored. The result has one string column per requested name.
    """
    names = names or tuple(LOG_POSITIONS)
    cols = df.columns
    picked: list[Column] = []
    for name in names:
        pos = LOG_FIELDS.index(name)
        if pos >= len(cols):
            raise ValueError(f"log has {len(cols)} columns, field {name} is at {pos}")
        picked.append(F.col(cols[pos]).cast("string").alias(name))
    return df.select(*picked)


def read_log(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a behaviour log stored as parquet or as headerless CSV text.

    CSV is read with a fixed all-string schema, no quoting and no header, so
    field values are kept exactly as logged.
    """
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt == "csv":
        return (
            spark.read.schema(LOG_TEXT_SCHEMA)
            .option("header", "false")
            .option("quote", "")
            .option("escape", "")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            # No field text reads as NULL: an empty field stays an empty string.
            .option("nullValue", "\u0000")
            .csv(path)
        )
    raise ValueError(f"unknown log format {fmt!r}")


def local_frame(spark: SparkSession, rows: list[tuple], schema: str | T.StructType) -> DataFrame:
    """A small DataFrame from driver-side rows, built as an inline literal table.

    Unlike ``createDataFrame`` on a Python list, the rows become a literal
    plan node, so no Python worker is needed to read them. Meant for small,
    bounded tables such as centres or metric rows.
    """
    struct = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in struct.fields])
    entries = [
        F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, struct.fields)])
        for row in rows
    ]
    return spark.range(1).select(F.inline(F.array(*entries)))
