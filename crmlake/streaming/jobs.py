"""Structured Streaming jobs over arriving CRM exports.

Every job keeps its progress in a checkpoint folder, so a stopped job resumes where it
left off: a file is landed once, a row is counted once.  Aggregating jobs store each
trigger's totals in the checkpoint folder, not in memory, and publish the full result to
a table with an overwrite; both are idempotent if a trigger is replayed.  The deal-history upsert
names each micro-batch in the table's ledger of merges, so a batch that is replayed after
a failure is merged once.

Each ``start_*`` function returns the running ``StreamingQuery``; with ``once=True``
it processes what has arrived and stops (``availableNow``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crmlake.functions import strict_long
from crmlake.plans import incremental, marts
from crmlake.plans.staging import stg_activities, stg_deal_changes
from crmlake.session import path_exists
from crmlake.sources.raw import raw_schema, read_csv_export, write_raw

FILES_PER_TRIGGER = 100


def run_query(writer, once: bool):
    return writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")


def read_raw_stream(spark: SparkSession, folder: str, table: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Raw rows of Parquet files arriving in ``folder``."""
    return (
        spark.readStream.schema(raw_schema(table))
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(folder)
    )


def start_raw_landing(
    spark: SparkSession, incoming: str, raw_path: str, checkpoint: str, *, once: bool = True, files_per_trigger: int = FILES_PER_TRIGGER
) -> StreamingQuery:
    """Land each CSV export file arriving in ``incoming`` in the raw activity table.

    The files of a trigger are read like any export (columns bind by header name, quoted
    cells may hold line breaks) and written under the trigger's ``batch_id``, so each is
    landed exactly once even if a trigger is replayed.
    """
    files = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length bigint, content binary")
        .option("maxFilesPerTrigger", files_per_trigger)
        .load(incoming)
        .select("path")
    )

    def land(batch: DataFrame, batch_id: int) -> None:
        paths = [r["path"] for r in batch.collect()]  # at most files_per_trigger
        if paths:
            write_raw(read_csv_export(spark, paths, "activity"), f"{raw_path}/batch_id={batch_id}", "activity")

    return run_query(files.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint), once).start()


def _covering(last: int, after: int = 0) -> list[int]:
    """The stored totals that together hold the triggers from ``after`` + 1 to ``last``.

    Those of trigger n hold as many triggers up to n as the highest power of two that divides n.
    """
    found = []
    while last > after:
        found.append(last)
        last -= last & -last
    return found


def _publish_totals(
    rows: DataFrame, keys: list[str], totals: dict[str, tuple[Callable, Column]], table_path: str, checkpoint: str, once: bool, shape=None
) -> StreamingQuery:
    """Keep the ``totals`` of all rows so far, per ``keys``, in the table at ``table_path``.

    A total is a function and what it is taken of; taken of earlier totals, as sums and maxima can
    be, it gives the total of their rows.
    """
    again = [function(name).alias(name) for name, (function, _) in totals.items()]

    def publish(batch: DataFrame, batch_id: int) -> None:
        def stored(triggers: list[int]) -> DataFrame:
            return batch.sparkSession.read.parquet(*(f"{checkpoint}/totals/{n}" for n in triggers))

        number = batch_id + 1
        new = batch.groupBy(*keys).agg(*[function(column).alias(name) for name, (function, column) in totals.items()])
        if earlier := _covering(batch_id, number - (number & -number)):
            new = new.unionByName(stored(earlier)).groupBy(*keys).agg(*again)
        new.write.mode("overwrite").parquet(f"{checkpoint}/totals/{number}")
        parts = _covering(number)
        out = stored(parts) if len(parts) == 1 else stored(parts).groupBy(*keys).agg(*again)
        (shape(out) if shape else out).write.mode("overwrite").parquet(table_path)

    return run_query(rows.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint), once).start()


def _activity_totals() -> dict[str, tuple[Callable, Column]]:
    return {"activities": (F.sum, F.lit(1)), "done": (F.sum, F.col("is_done"))}


def start_user_activity_counts(
    spark: SparkSession, source: str, table_path: str, checkpoint: str, *, once: bool = True, files_per_trigger: int = FILES_PER_TRIGGER
) -> StreamingQuery:
    """Running activities and completed activities per user (NULL users as one row)."""
    staged = stg_activities(read_raw_stream(spark, source, "activity", files_per_trigger))
    return _publish_totals(staged, ["user_id"], _activity_totals(), table_path, checkpoint, once)


def start_daily_activity_windows(
    spark: SparkSession, source: str, table_path: str, checkpoint: str, *, once: bool = True, files_per_trigger: int = FILES_PER_TRIGGER
) -> StreamingQuery:
    """Activities per user and one-day window; late rows still land in their own day.

    No window is ever closed and no late row is dropped.
    """
    staged = stg_activities(read_raw_stream(spark, source, "activity", files_per_trigger))
    days = staged.select("user_id", F.window("activity_timestamp", "1 day")["start"].alias("window_start"), "is_done")
    return _publish_totals(days, ["user_id", "window_start"], _activity_totals(), table_path, checkpoint, once)


def start_activity_quality_monitor(
    spark: SparkSession,
    source: str,
    stg_users: DataFrame,
    stg_activity_types: DataFrame,
    table_path: str,
    checkpoint: str,
    *,
    once: bool = True,
    files_per_trigger: int = FILES_PER_TRIGGER,
) -> StreamingQuery:
    """Running failure counts of four activity checks against the static lookups."""
    raw = read_raw_stream(spark, source, "activity", files_per_trigger)
    users = stg_users.where(F.col("user_id").isNotNull()).select(F.col("user_id").alias("known_user")).distinct()
    types = stg_activity_types.select(F.col("activity_type_key").alias("known_type")).distinct()
    rows = raw.select(
        F.col("activity_id").isNull().alias("no_id"),
        strict_long("assigned_to_user", "activity.assigned_to_user").alias("user_id"),
        F.lower(F.trim("type")).alias("label"),
    )
    joined = rows.join(users, F.col("user_id") == F.col("known_user"), "left").join(
        types, F.col("label") == F.col("known_type"), "left"
    )
    staged = ~F.col("no_id")
    failures = {
        "missing_activity_id": F.col("no_id"),
        "missing_owner": staged & F.col("user_id").isNull(),
        "unknown_owner": staged & F.col("user_id").isNotNull() & F.col("known_user").isNull(),
        "unknown_type": staged & F.col("known_type").isNull(),
    }
    totals = {check: (F.sum, F.when(failed, 1).otherwise(0)) for check, failed in failures.items()}

    def shape(counts: DataFrame) -> DataFrame:
        pairs = ", ".join(f"'{c}', coalesce({c}, 0)" for c in failures)
        return counts.selectExpr(f"stack({len(failures)}, {pairs}) as (check_name, failures)")

    return _publish_totals(joined, [], totals, table_path, checkpoint, once, shape)


def start_deal_state(
    spark: SparkSession, source: str, table_path: str, checkpoint: str, *, once: bool = True, files_per_trigger: int = FILES_PER_TRIGGER
) -> StreamingQuery:
    """Each deal's current full state, applying changes by change time, not arrival.

    Each state column keeps the value of the latest change that set it, so a late change lands in
    its place.  The deal history orders changes of one field in the same second by value.
    """
    events = marts.deal_events(stg_deal_changes(read_raw_stream(spark, source, "deal_changes", files_per_trigger)))
    events = events.where(F.col("deal_id").isNotNull())
    state = {"created_at": "add_time_event", "stage_id": "stage_id_event", "owner_id": "user_id_event", "lost_reason_id": "lost_reason_id_event"}
    latest = {
        name: (F.max, F.when(F.col(event).isNotNull(), F.struct("valid_from", F.col(event).alias("value")))) for name, event in state.items()
    }

    def shape(deals: DataFrame) -> DataFrame:
        return deals.select("deal_id", *[F.col(f"{name}.value").alias(name) for name in state], "last_change_at")

    totals = latest | {"last_change_at": (F.max, F.col("valid_from"))}
    return _publish_totals(events, ["deal_id"], totals, table_path, checkpoint, once, shape)


def start_deal_history_upsert(
    spark: SparkSession,
    source: str,
    history_path: str,
    checkpoint: str,
    *,
    once: bool = True,
    files_per_trigger: int = FILES_PER_TRIGGER,
    buckets: int = incremental.DEFAULT_BUCKETS,
) -> StreamingQuery:
    """Merge every arriving batch of raw deal changes into the stored deal history.

    The stored history is all that a merge starts from, so a history that was there before and
    batches that other jobs merge in between are kept.
    """
    raw = read_raw_stream(spark, source, "deal_changes", files_per_trigger)
    if not path_exists(spark, history_path):
        empty = marts.dim_deal_history(stg_deal_changes(spark.createDataFrame([], raw_schema("deal_changes"))))
        incremental.write_bucketed(empty, history_path, "deal_id", buckets)

    def merge(batch: DataFrame, batch_id: int) -> None:
        # The checkpoint's own id: batch numbers begin again with every new checkpoint.
        stream = spark.read.text(f"{checkpoint}/metadata").first()[0]
        incremental.merge_deal_history(spark, history_path, batch, batch=f"{stream}-{batch_id}", buckets=buckets)

    writer = raw.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return run_query(writer, once).start()
