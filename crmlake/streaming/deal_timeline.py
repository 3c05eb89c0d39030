"""Results per deal from two logs that arrive as streams: deal changes and activities.

Rows may arrive in any order and none is too late.  Each trigger logs its rows under its own name,
derives the result again for the deals that it touched, from all that was logged for them, and
replaces these deals in the published table.  A late row thus corrects or withdraws what it
disproves, a trigger that is replayed after a failure changes nothing, and a deal that nothing
happened to costs nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from crmlake.operators.running import DEFAULT_HOT_KEY_ROWS, forward_fill, hot_keys, next_value, ordered_scan
from crmlake.plans import incremental, marts
from crmlake.plans.staging import stg_activities, stg_deal_changes
from crmlake.session import path_exists
from crmlake.sources.raw import raw_schema
from crmlake.streaming.jobs import FILES_PER_TRIGGER, read_raw_stream, run_query

SILENT_DAYS = 30
FOLLOWUP_DAYS = 7


def timeline(deal_changes: DataFrame, activity: DataFrame) -> DataFrame:
    """Raw changes and activities as events ``at`` a time; an activity has an ``is_done``."""
    changes = marts.deal_events(stg_deal_changes(deal_changes)).withColumnRenamed("valid_from", "at")
    acts = stg_activities(activity).withColumnRenamed("activity_timestamp", "at").drop("source_system")
    return changes.unionByName(acts, allowMissingColumns=True).where(F.col("deal_id").isNotNull())


def _is_activity() -> F.Column:
    return F.col("is_done").isNotNull()


def inactivity_alerts(events: DataFrame, until: datetime, days: int = SILENT_DAYS) -> DataFrame:
    """One row for each time that an open deal had no event for ``days`` days, up to ``until``.

    The stage and owner are those at ``alert_at``.
    """
    state = {"stage_id": "stage_id_event", "owner_id": "user_id_event", "lost_reason_id": "lost_reason_id_event"}
    # The deal history orders changes of one field in the same second by value, so the highest is the last.
    moments = events.groupBy("deal_id", "at").agg(
        *[F.max(event).alias(event) for event in state.values()], F.max(F.when(~_is_activity(), F.lit(True))).alias("is_change")
    )
    state["is_known"] = "is_change"
    scanned = ordered_scan(
        moments,
        ["deal_id"],
        [F.col("at")],
        {name: forward_fill(event) for name, event in state.items()} | {"_next": next_value(F.struct("at", *state.values()))},
        split_by="at",
        hot=hot_keys(events, ["deal_id"], DEFAULT_HOT_KEY_ROWS),
    )
    alert_at = F.timestamp_add("DAY", F.lit(days), F.col("at"))
    silences = scanned.withColumn("alert_at", alert_at).where(
        (F.col("_next").isNull() | (F.col("_next.at") >= F.col("alert_at"))) & (F.col("alert_at") <= F.lit(until).cast("timestamp_ntz"))
    )
    # A change at the very moment of the alert is in force then.
    changed = F.col("_next.at") == F.col("alert_at")
    found = silences.withColumns({name: F.coalesce(F.when(changed, F.col(f"_next.{event}")), F.col(name)) for name, event in state.items()})
    is_open = F.col("is_known") & F.col("lost_reason_id").isNull() & ~F.col("stage_id").eqNullSafe(marts.WON_STAGE)
    return found.where(is_open).select("deal_id", F.col("at").alias("silent_since"), "alert_at", "stage_id", "owner_id")


def activity_followups(events: DataFrame, days: int = FOLLOWUP_DAYS) -> DataFrame:
    """Each completed activity with its deal's next stage change, if that comes within ``days`` days.

    A change in the same second doesn't follow the activity.
    """
    relevant = events.where((F.col("is_done") == 1) | F.col("stage_id_event").isNotNull())
    # Changes come before activities of the same second, and in the order of the deal history.
    order = [F.col("at"), _is_activity(), F.col("field_key"), *map(F.col, marts.DEAL_EVENT_COLUMNS)]
    # Latest first: what follows an event was then seen before it, so each row is looked at once.
    later = Window.partitionBy("deal_id").orderBy(*[c.desc() for c in order]).rowsBetween(Window.unboundedPreceding, -1)
    change = F.when(F.col("stage_id_event").isNotNull(), F.struct("at", "stage_id_event"))
    scanned = relevant.withColumn("_next", F.last(change, ignorenulls=True).over(later)).where(_is_activity())
    in_time = F.col("_next.at") <= F.timestamp_add("DAY", F.lit(days), F.col("at"))
    return scanned.select(
        "activity_id",
        "deal_id",
        "user_id",
        "activity_type_label",
        F.col("at").alias("activity_timestamp"),
        F.when(in_time, F.col("_next.at")).alias("moved_at"),
        F.when(in_time, F.col("_next.stage_id_event")).alias("new_stage_id"),
    )


def start_deal_results(
    spark: SparkSession,
    changes: str,
    activities: str,
    table_path: str,
    checkpoint: str,
    derive: Callable[[DataFrame], DataFrame],
    *,
    once: bool = True,
    files_per_trigger: int = FILES_PER_TRIGGER,
    buckets: int = incremental.DEFAULT_BUCKETS,
) -> StreamingQuery:
    """Keep ``derive(events)`` for all deals in the table at ``table_path``, as both logs arrive.

    ``changes`` and ``activities`` are folders of arriving Parquet files.  ``derive`` looks at each
    deal by itself.  Read the table with ``read_deal_results``.
    """
    arriving = timeline(
        read_raw_stream(spark, changes, "deal_changes", files_per_trigger), read_raw_stream(spark, activities, "activity", files_per_trigger)
    )
    nothing = timeline(*(spark.createDataFrame([], raw_schema(t)) for t in ("deal_changes", "activity")))
    log_path, empty = f"{table_path}_log", _with_every_deal(derive(nothing), nothing)
    schema = StructType([*empty.schema.fields, StructField(incremental.BUCKET, IntegerType())])
    if not path_exists(spark, table_path):
        incremental.write_bucketed(empty, table_path, "deal_id", buckets)

    def publish(rows: DataFrame, batch_id: int) -> None:
        batch = f"{spark.read.text(f'{checkpoint}/metadata').first()[0]}-{batch_id}"
        name = F.md5(F.lit(batch))
        logged = rows.withColumns({incremental.BUCKET: incremental.bucket_of("deal_id", buckets), "batch": name})
        logged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(incremental.BUCKET, "batch").parquet(log_path)
        parts = [StructField(incremental.BUCKET, IntegerType()), StructField("batch", StringType())]
        log = spark.read.schema(StructType([*rows.schema.fields, *parts])).parquet(log_path)
        # Read back from the log, the arriving rows are parsed once however often they are used.
        arrived = log.where(F.col("batch") == name)

        def rebuild(old: DataFrame, new: DataFrame) -> DataFrame:
            touched = new.select(F.col("deal_id").alias("_k")).distinct()
            touched_parts = new.select(incremental.BUCKET).distinct()
            known = log.join(F.broadcast(touched_parts), incremental.BUCKET, "left_semi").drop(incremental.BUCKET, "batch")
            events = known.join(touched, F.col("deal_id") == F.col("_k"), "left_semi")
            # Other deals of the same buckets keep their results.
            others = old.join(touched, F.col("deal_id") == F.col("_k"), "left_anti")
            return others.unionByName(_with_every_deal(derive(events), new))

        incremental.merge_keys(spark, table_path, arrived, "deal_id", rebuild, buckets, schema, batch, is_stored=True)

    return run_query(arriving.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint), once).start()


def _with_every_deal(result: DataFrame, events: DataFrame) -> DataFrame:
    """Each deal also has an empty row, so that its earlier rows are replaced if it has no result."""
    deals = events.select("deal_id").distinct()
    return result.withColumn("has_result", F.lit(True)).unionByName(deals, allowMissingColumns=True)


def read_deal_results(spark: SparkSession, table_path: str) -> DataFrame:
    return incremental.read_bucketed(spark, table_path).where("has_result").drop("has_result")
