"""The raw (bronze) layer: six CRM exports kept as text exactly as received.

Every raw column is a string.  Values are never trimmed, cast or deduplicated here;
an empty CSV cell is NULL.  Columns always bind by name, so an export whose columns
come in another order still lands correctly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from crmlake.session import COMPRESSION, path_exists

# Column names of each raw export, in the order of the export files.
RAW_COLUMNS: dict[str, list[str]] = {
    "activity": ["activity_id", "type", "assigned_to_user", "deal_id", "done", "due_to"],
    "deal_changes": ["deal_id", "change_time", "changed_field_key", "new_value"],
    "users": ["id", "name", "email", "modified"],
    "activity_types": ["id", "name", "active", "type"],
    "stages": ["stage_id", "stage_name"],
    "fields": ["id", "field_key", "name", "field_value_options"],
}

EXPORTS = tuple(RAW_COLUMNS)


def raw_schema(table: str) -> StructType:
    return StructType([StructField(c, StringType(), True) for c in RAW_COLUMNS[table]])


def as_raw(df: DataFrame, table: str) -> DataFrame:
    """Bind ``df``'s columns to the raw table by name, as text, in export order."""
    return df.select([F.col(c).cast("string").alias(c) for c in RAW_COLUMNS[table]])


def read_raw_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a stored raw table ``<folder>/<table>.parquet``."""
    return as_raw(spark.read.parquet(f"{folder}/{table}.parquet"), table)


def has_broken_lines(spark: SparkSession, path: str | list[str]) -> bool:
    """Whether a quoted cell of a CSV export goes on in the next line.

    Such a cell leaves a line with an odd number of quotes.
    """
    quotes = F.length(F.regexp_replace("value", '[^"]+', ""))
    return bool(spark.read.text(path).where(quotes % 2 == 1).take(1))


def read_csv_export(spark: SparkSession, path: str | list[str], table: str) -> DataFrame:
    """Read one CSV export with a header, every value kept as written.

    Quotes are doubled inside quoted cells (``escape='"'``), outer spaces are kept,
    an empty cell is NULL and columns bind by header name.  Quoted cells may hold line
    breaks; only an export that has any is read with one task for each file, others are
    split over tasks.  A missing file raises.
    """
    df = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("inferSchema", False)
        .option("enforceSchema", False)
        .option("multiLine", has_broken_lines(spark, path))
        .option("mode", "FAILFAST")
        .csv(path)
    )
    missing = [c for c in RAW_COLUMNS[table] if c not in df.columns]
    if missing:
        raise ValueError(f"export {path} lacks columns {missing}")
    return as_raw(df, table)


def write_raw(df: DataFrame, path: str, table: str) -> None:
    """Replace the raw table at ``path`` with ``df``; reloading the same data is idempotent."""
    as_raw(df, table).write.mode("overwrite").parquet(path, compression=COMPRESSION)


def append_raw(df: DataFrame, path: str, table: str) -> None:
    """Append a batch to the raw table at ``path``; earlier files are left untouched."""
    as_raw(df, table).write.mode("append").parquet(path, compression=COMPRESSION)


def reset_raw(spark: SparkSession, root: str) -> DataFrame:
    """Recreate the six raw tables below ``root`` as empty tables.

    Returns ``table_name``, ``rows_before`` (0 if it was missing) and ``rows_after``.
    Anything else below ``root`` is left alone.
    """
    found = []
    for table in EXPORTS:
        path = f"{root}/{table}"
        before = spark.read.parquet(path).count() if path_exists(spark, path) else 0
        spark.createDataFrame([], raw_schema(table)).write.mode("overwrite").parquet(path)
        found.append((table, before, spark.read.parquet(path).count()))
    return spark.createDataFrame(found, "table_name string, rows_before bigint, rows_after bigint")
