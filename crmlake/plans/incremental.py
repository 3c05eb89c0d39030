"""Incremental maintenance of the type-2 dimensions and the activity fact.

Stored tables are Parquet partitioned by a hash bucket of their entity key.  A batch
touches only some buckets; the versions (or activities) in these are re-derived from the
stored rows plus the batch and rewritten with dynamic partition overwrite.  Buckets
without a touched key are never read back or rewritten, and a re-derived key gets exactly
the rows a full rebuild would give, since version order, intervals and keys depend only on
that key's rows.

Beside each table lies a ledger of its merges.  A merge that stopped while it replaced
buckets is finished by the next one, and a batch that has a name is merged only once,
however often it is sent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmlake.operators.running import (
    DEFAULT_HOT_KEY_ROWS,
    ordered_scan,
    running_count,
    running_sum,
)
from crmlake.operators.temporal import scd2
from crmlake.plans import marts
from crmlake.plans.staging import stg_deal_changes, stg_users
from crmlake.session import COMPRESSION, new_run_dir, path_exists, write_table

BUCKET = "key_bucket"
DEFAULT_BUCKETS = 64


def bucket_of(key: str, buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def write_bucketed(df: DataFrame, path: str, key: str, buckets: int = DEFAULT_BUCKETS) -> None:
    """Store ``df`` partitioned by the hash bucket of ``key`` (replacing ``path``).

    Tasks get the rows of a few buckets each, and share a large one, so there are few files and
    none sorts more than its share.
    """
    rows = df.withColumn(BUCKET, bucket_of(key, buckets)).hint("rebalance", F.col(BUCKET))
    rows.write.mode("overwrite").option("compression", COMPRESSION).partitionBy(BUCKET).parquet(path)


def read_bucketed(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop(BUCKET)


MERGE_SCHEMA = "merge_id string, copy string, state string"


def _note_merge(spark: SparkSession, path: str, merge_id: str, copy: str, state: str) -> None:
    row = [(merge_id, copy, state)]
    spark.createDataFrame(row, MERGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{path}_merges")


def _overwrite_buckets(spark: SparkSession, path: str, merge_id: str, copy: str) -> None:
    writer = spark.read.parquet(copy).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.option("compression", COMPRESSION).partitionBy(BUCKET).parquet(path)
    _note_merge(spark, path, merge_id, copy, "done")


def finish_interrupted_merge(spark: SparkSession, path: str) -> None:
    """Complete a merge into ``path`` that stopped while it replaced buckets.

    ``<path>_merges`` notes where the complete new buckets of each merge lie before the
    first of them is replaced, and when all are.
    """
    if path_exists(spark, f"{path}_merges"):
        notes = spark.read.schema(MERGE_SCHEMA).parquet(f"{path}_merges")
        for row in notes.groupBy("merge_id", "copy").agg(F.min("state").alias("state")).where("state = 'ready'").collect():
            _overwrite_buckets(spark, path, row["merge_id"], row["copy"])


def is_merged(spark: SparkSession, path: str, batch: str) -> bool:
    """Whether the batch of that name is in the table at ``path``."""
    if not path_exists(spark, f"{path}_merges"):
        return False
    notes = spark.read.schema(MERGE_SCHEMA).parquet(f"{path}_merges")
    return bool(notes.where((F.col("merge_id") == batch) & (F.col("state") == "done")).take(1))


def _replace_buckets(spark: SparkSession, path: str, rows: DataFrame, key: str, buckets: int, batch: str | None) -> None:
    """Rewrite the buckets of ``rows`` in the table at ``path``; other buckets stay."""
    staged_path = new_run_dir(spark, "bucket_merge")
    write_bucketed(rows, staged_path, key, buckets)
    merge_id = batch or staged_path.rsplit("/", 1)[-1]
    _note_merge(spark, path, merge_id, staged_path, "ready")
    _overwrite_buckets(spark, path, merge_id, staged_path)


def merge_keys(
    spark: SparkSession,
    path: str,
    new_rows: DataFrame,
    key: str,
    rebuild,
    buckets: int,
    schema=None,
    batch: str | None = None,
    *,
    is_stored: bool = False,
) -> DataFrame:
    """Replace the buckets of all keys in ``new_rows`` by what ``rebuild(stored rows, new rows)`` gives.

    These buckets are written again as a whole, so ``rebuild`` gets all their rows: one pass over
    them costs less than parting the keys of ``new_rows`` from the others.
    A key must keep a row, as a bucket without any isn't replaced.  A ``batch`` with a name that
    was merged before changes nothing.  ``new_rows`` are used several times, so they are stored
    first unless they ``is_stored`` already.
    """
    finish_interrupted_merge(spark, path)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    if batch is not None and is_merged(spark, path, batch):
        return reader.parquet(path).drop(BUCKET)
    if not is_stored:
        new_rows = write_table(new_rows, new_run_dir(spark, "merge_batch"))
    stored = reader.parquet(path)
    touched = [r[BUCKET] for r in new_rows.select(bucket_of(key, buckets).alias(BUCKET)).distinct().collect()]
    if not touched:
        return stored.drop(BUCKET)
    rebuilt = rebuild(stored.where(F.col(BUCKET).isin(touched)).drop(BUCKET), new_rows)
    _replace_buckets(spark, path, rebuilt, key, buckets, batch)
    return read_bucketed(spark, path)


def merge_deal_history(
    spark: SparkSession,
    path: str,
    raw_batch: DataFrame,
    *,
    batch: str | None = None,
    buckets: int = DEFAULT_BUCKETS,
    threshold: int = DEFAULT_HOT_KEY_ROWS,
) -> DataFrame:
    """Upsert a batch of raw deal changes into the stored deal history at ``path``.

    A ``batch`` with a name that was merged before changes nothing.
    """
    events = marts.deal_events(stg_deal_changes(raw_batch))

    def rebuild(old: DataFrame, new: DataFrame) -> DataFrame:
        versions = old.select(*new.columns).unionByName(new)
        out = scd2(versions, "deal_id", "valid_from", marts.deal_history_order()[1:], "deal_snapshot_sk",
                   threshold=threshold)
        return out.select(*marts.DEAL_HISTORY_COLUMNS)

    return merge_keys(spark, path, events, "deal_id", rebuild, buckets, history_schema(spark), batch)


def history_schema(spark: SparkSession):
    """Schema of the stored, bucketed deal history (readable while still empty)."""
    from pyspark.sql.types import IntegerType, StructField, StructType

    empty = spark.createDataFrame([], "deal_id string, change_time string, changed_field_key string, new_value string")
    fields = marts.dim_deal_history(stg_deal_changes(empty)).schema.fields
    return StructType(list(fields) + [StructField(BUCKET, IntegerType(), True)])


def merge_users(
    spark: SparkSession,
    path: str,
    raw_batch: DataFrame,
    *,
    batch: str | None = None,
    buckets: int = DEFAULT_BUCKETS,
    threshold: int = DEFAULT_HOT_KEY_ROWS,
) -> DataFrame:
    """Upsert a batch of raw user rows into the stored user dimension at ``path``."""
    versions = stg_users(raw_batch).select(
        "user_id", "user_name", "email", F.col("modified_at").alias("valid_from")
    )

    def rebuild(old: DataFrame, new: DataFrame) -> DataFrame:
        both = old.select(*new.columns).unionByName(new)
        out = scd2(both, "user_id", "valid_from", [F.col("user_name"), F.col("email")], "user_snapshot_sk",
                   threshold=threshold)
        return out.select("user_snapshot_sk", "user_id", "user_name", "email", "valid_from", "valid_to",
                          "is_current")

    return merge_keys(spark, path, versions, "user_id", rebuild, buckets, batch=batch)


# Columns kept beside the activity fact so running counts can be re-derived per user.
FACT_STATE_COLUMNS = ["activity_timestamp", "activity_type_label", "user_version_valid_from"]


def fact_activity_state(
    stg_activities: DataFrame,
    dim_users: DataFrame,
    dim_deal_history: DataFrame,
    dim_activity_types: DataFrame,
    *,
    threshold: int = DEFAULT_HOT_KEY_ROWS,
) -> DataFrame:
    """The activity fact with the ordering columns its running counts depend on."""
    return marts.fact_activities(
        stg_activities, dim_users, dim_deal_history, dim_activity_types,
        threshold=threshold, keep_order_columns=True,
    )


COUNT_COLUMNS = ["user_total_activity_count", "user_done_activity_count"]


def _recount(base: DataFrame, columns: list[str], threshold: int) -> DataFrame:
    order = [
        F.col("activity_timestamp"),
        F.col("activity_id"),
        F.col("deal_id"),
        F.col("activity_type_label"),
        F.col("is_done"),
        F.col("user_version_valid_from"),
        F.col("activity_type_id"),
        F.col("user_snapshot_sk"),
        F.col("deal_snapshot_sk"),
    ]
    out = ordered_scan(
        base,
        ["user_id"],
        order,
        {
            "user_total_activity_count": running_count(),
            "user_done_activity_count": running_sum("is_done"),
        },
        split_by="activity_timestamp",
        threshold=threshold,
    )
    return out.withColumns(
        {
            "user_total_activity_count": F.col("user_total_activity_count").cast("bigint"),
            "user_done_activity_count": F.col("user_done_activity_count").cast("bigint"),
        }
    ).select(*columns)


def add_activities(
    spark: SparkSession,
    path: str,
    new_state_rows: DataFrame,
    *,
    batch: str | None = None,
    buckets: int = DEFAULT_BUCKETS,
    threshold: int = DEFAULT_HOT_KEY_ROWS,
) -> DataFrame:
    """Add linked activity rows to the stored fact state and correct running counts.

    Only users with new rows are recounted, over their stored plus new rows, so late
    arrivals raise the counts of the rows after them.
    """

    # Without the counts that the new rows have among themselves, Spark doesn't work these out.
    uncounted = new_state_rows.drop(*COUNT_COLUMNS)

    def rebuild(old: DataFrame, new: DataFrame) -> DataFrame:
        return _recount(old.select(*new.columns).unionByName(new), new_state_rows.columns, threshold)

    return merge_keys(spark, path, uncounted, "user_id", rebuild, buckets, batch=batch)
