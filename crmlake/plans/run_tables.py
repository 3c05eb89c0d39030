"""Which files make up the tables of a refresh.

Large marts are split by month.  A later refresh writes only the months that changed and names the
files of the others, so closed months are never rewritten, and readers of an earlier refresh
keep seeing all of it.  ``<run>/parts`` lists a run's files; a table that isn't in it lies in
``<run>/<table>``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crmlake.session import COMPRESSION, path_exists

MONTH = "month"
PARTS_SCHEMA = "table_name string, month string, path string"

Parts = dict[str, list[tuple[str | None, str]]]


def month_of(time: str) -> Column:
    """``yyyy-MM``, or ``open`` where there is no time."""
    return F.coalesce(F.substring(F.col(time).cast("string"), 1, 7), F.lit("open"))


def write_months(df: DataFrame, path: str, order: list[str], *, is_grouped: bool = False) -> list[tuple[str | None, str]]:
    """Write ``df`` split by its column ``month``, each month in ``order``; the parts written.

    The sort is a range partitioning, so a large month is spread over several tasks.  Where
    ``df`` ``is_grouped``, its tasks already hold all rows of a key, and each sorts its own
    without another shuffle.
    """
    rows = df.sortWithinPartitions(MONTH, *order) if is_grouped else df.orderBy(MONTH, *order)
    rows.write.mode("overwrite").partitionBy(MONTH).parquet(path, compression=COMPRESSION)
    months = df.sparkSession.read.parquet(path).select(_month_of_file().alias(MONTH)).distinct().collect()
    return sorted((r[MONTH], f"{path}/{MONTH}={r[MONTH]}") for r in months)


def _month_of_file() -> Column:
    return F.regexp_extract("_metadata.file_path", f"/{MONTH}=([^/]+)/", 1)


def read_parts(spark: SparkSession, parts: list[tuple[str | None, str]], *, with_month: bool = False) -> DataFrame:
    """The rows of some parts of one table."""
    rows = spark.read.parquet(*(path for _, path in parts))
    return rows.select("*", _month_of_file().alias(MONTH)) if with_month else rows


def save_parts(spark: SparkSession, run_dir: str, parts: Parts) -> None:
    rows = [(table, month, path) for table, found in parts.items() for month, path in found]
    spark.createDataFrame(rows, PARTS_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{run_dir}/parts")


def load_parts(spark: SparkSession, run_dir: str) -> Parts:
    """The parts that a run lists: a few for each table and month."""
    parts: Parts = {}
    if path_exists(spark, f"{run_dir}/parts"):
        for table, month, path in spark.read.schema(PARTS_SCHEMA).parquet(f"{run_dir}/parts").collect():
            parts.setdefault(table, []).append((month, path))
    return parts


def read_table(spark: SparkSession, run_dir: str, table: str, parts: Parts | None = None) -> DataFrame:
    """A table of a run, whole."""
    parts = load_parts(spark, run_dir) if parts is None else parts
    return read_parts(spark, parts.get(table) or [(None, f"{run_dir}/{table}")])
