"""Sales reports over the warehouse tables.

Each report is a function of staged or mart DataFrames.  Grouped reports rely on
Spark's partial aggregation, so a hot key is combined inside each task before any
shuffle; ordered per-deal questions use ``ordered_scan``.
"""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crmlake.operators.lookup import checked_broadcast
from crmlake.operators.running import DEFAULT_HOT_KEY_ROWS, ordered_scan, previous_value
from crmlake.operators.temporal import point_in_time_join
from crmlake.plans.history import outcome_of
from crmlake.plans.marts import WON_STAGE, deal_history_order

PLAIN_NUMBER = r"^-?[0-9]+(\.[0-9]+)?\z"


def _ts(value: datetime) -> F.Column:
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def _recent_window(cutoff: datetime, days: int) -> F.Column:
    ts = F.col("activity_timestamp")
    return (ts >= _ts(cutoff - timedelta(days=days))) & (ts < _ts(cutoff))


def stale_open_deals(
    outcomes: DataFrame, stg_activities: DataFrame, cutoff: datetime, days: int = 30
) -> DataFrame:
    """Open deals without an activity in the ``days`` before ``cutoff``."""
    per_deal = (
        stg_activities.where(F.col("deal_id").isNotNull())
        .groupBy("deal_id")
        .agg(
            F.max(F.when(F.col("activity_timestamp") < _ts(cutoff), F.col("activity_timestamp"))).alias(
                "last_activity_at"
            ),
            F.count(F.when(_recent_window(cutoff, days), F.lit(1))).alias("recent"),
        )
    )
    open_deals = outcomes.where(F.col("outcome") == "open").select("deal_id", "stage_id", "owner_id")
    joined = open_deals.join(per_deal, "deal_id", "left")
    return joined.where(F.coalesce(F.col("recent"), F.lit(0)) == 0).select(
        "deal_id", "stage_id", "owner_id", "last_activity_at"
    )


def value_changes(stg_deal_changes: DataFrame) -> DataFrame:
    """``deal_id``, ``change_time`` and ``value`` of each change of a deal's amount to a number."""
    changes = stg_deal_changes.where(
        F.col("deal_id").isNotNull() & (F.col("field_key") == "value") & F.col("change_value").rlike(PLAIN_NUMBER)
    )
    return changes.select("deal_id", "change_time", F.col("change_value").cast("double").alias("value"))


def latest_deal_values(stg_deal_changes: DataFrame) -> DataFrame:
    """Each deal's latest numeric amount and latest currency from the change log."""
    changes = stg_deal_changes.where(F.col("deal_id").isNotNull())
    values = value_changes(stg_deal_changes).groupBy("deal_id").agg(F.max(F.struct("change_time", "value")).alias("latest"))
    currencies = (
        changes.where((F.col("field_key") == "currency") & F.col("change_value").isNotNull())
        .groupBy("deal_id")
        .agg(F.max(F.struct("change_time", "change_value")).alias("cur"))
    )
    return values.join(currencies, "deal_id", "left").select(
        "deal_id",
        "latest.value",
        F.col("latest.change_time").alias("value_changed_at"),
        F.upper(F.col("cur.change_value")).alias("currency"),
    )


def open_value_by_stage(outcomes: DataFrame, latest_values: DataFrame) -> DataFrame:
    """Deals and total latest amount of open deals per current stage and currency."""
    open_deals = outcomes.where(F.col("outcome") == "open").select("deal_id", "stage_id")
    return (
        open_deals.join(latest_values, "deal_id")
        .groupBy("stage_id", "currency")
        .agg(F.count(F.lit(1)).alias("deals"), F.sum("value").alias("total_value"))
    )


def user_email_changes(dim_users: DataFrame) -> DataFrame:
    """User versions whose email differs from the previous version's."""
    w = Window.partitionBy("user_id").orderBy("valid_from", "user_name", "email")
    prior = dim_users.withColumns(
        {"old_email": F.lag("email").over(w), "position": F.row_number().over(w)}
    )
    return prior.where(
        (F.col("position") > 1) & ~F.col("email").eqNullSafe(F.col("old_email"))
    ).select(
        "user_id",
        F.col("valid_from").alias("changed_at"),
        "old_email",
        F.col("email").alias("new_email"),
    )


def field_change_frequency(stg_deal_changes: DataFrame) -> DataFrame:
    """Changes and changed deals per field key and calendar month."""
    return (
        stg_deal_changes.groupBy(
            "field_key", F.trunc(F.to_date("change_time"), "month").alias("month")
        )
        .agg(F.count(F.lit(1)).alias("changes"), F.countDistinct("deal_id").alias("deals"))
    )


def unknown_field_keys(stg_deal_changes: DataFrame, dim_fields: DataFrame) -> DataFrame:
    """Change-log field keys with no field in the field dimension."""
    known = checked_broadcast(dim_fields.select("field_key").distinct())
    return (
        stg_deal_changes.join(known, "field_key", "left_anti")
        .groupBy("field_key")
        .agg(F.count(F.lit(1)).alias("changes"), F.countDistinct("deal_id").alias("deals"))
    )


def orphan_activity_deals(stg_activities: DataFrame, stg_deal_changes: DataFrame) -> DataFrame:
    """Activity deal ids that never appear in the deal change log."""
    known = stg_deal_changes.where(F.col("deal_id").isNotNull()).select("deal_id").distinct()
    return (
        stg_activities.where(F.col("deal_id").isNotNull())
        .groupBy("deal_id")
        .agg(F.count(F.lit(1)).alias("activities"))
        .join(known, "deal_id", "left_anti")
    )


def backdated_deal_creation(dim_deal_history: DataFrame) -> DataFrame:
    """Creation events whose stated date differs from the day the change was logged."""
    return dim_deal_history.where(
        F.col("add_time_event").isNotNull()
        & (F.to_date("add_time_event") != F.to_date("valid_from"))
    ).select(
        "deal_id",
        "valid_from",
        "add_time_event",
        F.datediff("valid_from", "add_time_event").cast("bigint").alias("days_diff"),
    )


def owner_workload(
    outcomes: DataFrame, stg_activities: DataFrame, cutoff: datetime, days: int = 30
) -> DataFrame:
    """Open deals and recent activities per current deal owner."""
    open_per_owner = (
        outcomes.where(F.col("outcome") == "open")
        .groupBy("owner_id")
        .agg(F.count(F.lit(1)).alias("open_deals"))
    )
    recent = (
        stg_activities.where(_recent_window(cutoff, days) & F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("recent_activities"))
    )
    joined = open_per_owner.join(
        recent, open_per_owner["owner_id"].cast("bigint") == recent["user_id"], "left"
    )
    return joined.select(
        "owner_id",
        "open_deals",
        F.coalesce("recent_activities", F.lit(0)).cast("bigint").alias("recent_activities"),
    )


def top_active_users(stg_activities: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users with most activities, ranked; ties go to the smaller id."""
    counts = (
        stg_activities.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("activities"))
    )
    top = counts.orderBy(F.desc("activities"), F.asc("user_id")).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("activities"), F.asc("user_id")))
    )
    return ranked.select(F.col("rank").cast("int"), "user_id", "activities")


def deals_by_channel(stg_deal_changes: DataFrame, stg_fields: DataFrame) -> DataFrame:
    """Deals per latest lead channel, labelled from the channel field's options."""
    latest = (
        stg_deal_changes.where(
            (F.col("field_key") == "channel")
            & F.col("change_value").isNotNull()
            & F.col("deal_id").isNotNull()
        )
        .groupBy("deal_id")
        .agg(F.max(F.struct("change_time", "change_value")).alias("c"))
    )
    per_channel = latest.groupBy(F.col("c.change_value").alias("channel_id")).agg(
        F.count(F.lit(1)).alias("deals")
    )
    options = stg_fields.where(F.col("field_key") == "channel").select("option_id", "option_label")
    joined = per_channel.join(
        checked_broadcast(options), F.col("channel_id") == F.col("option_id"), "left"
    )
    return joined.select("channel_id", F.col("option_label").alias("channel_label"), "deals")


def deal_stage_funnel(dim_deal_history: DataFrame, dim_stages: DataFrame) -> DataFrame:
    """Deals that ever reached each stage and stage changes received per stage."""
    staged = dim_deal_history.where(F.col("stage_id_event").isNotNull())
    per_stage = staged.groupBy(F.col("stage_id_event").alias("stage_id")).agg(
        F.countDistinct("deal_id").alias("deals"), F.count(F.lit(1)).alias("changes")
    )
    names = checked_broadcast(dim_stages.select(F.col("stage_id").alias("s"), "stage_name"))
    return per_stage.join(names, F.col("stage_id") == F.col("s"), "left").select(
        "stage_id", "stage_name", "deals", "changes"
    )


def _stage_steps(dim_deal_history: DataFrame, threshold: int) -> DataFrame:
    staged = dim_deal_history.where(
        F.col("deal_id").isNotNull() & F.col("stage_id_event").isNotNull()
    )
    return ordered_scan(
        staged,
        ["deal_id"],
        deal_history_order(),
        {"from_stage": previous_value("stage_id_event")},
        split_by="valid_from",
        threshold=threshold,
    )


def stage_transitions(
    dim_deal_history: DataFrame, *, threshold: int = DEFAULT_HOT_KEY_ROWS
) -> DataFrame:
    """Counts of moves between consecutive stages of a deal, first entries included."""
    steps = _stage_steps(dim_deal_history, threshold)
    return steps.groupBy("from_stage", F.col("stage_id_event").alias("to_stage")).agg(
        F.count(F.lit(1)).alias("transitions")
    )


def stage_regressions(
    dim_deal_history: DataFrame, *, threshold: int = DEFAULT_HOT_KEY_ROWS
) -> DataFrame:
    """Stage changes that move a deal back to a lower-numbered stage."""
    steps = _stage_steps(dim_deal_history, threshold)
    return steps.where(F.col("stage_id_event") < F.col("from_stage")).select(
        "deal_id",
        F.col("valid_from").alias("changed_at"),
        "from_stage",
        F.col("stage_id_event").alias("to_stage"),
    )


def _seconds_between(start: F.Column, end: F.Column) -> F.Column:
    """Seconds from one zone-less timestamp to another, whatever the session's time zone."""

    def clock(t: F.Column) -> F.Column:
        return F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)

    return F.datediff(end, start).cast("bigint") * 86400 + clock(end) - clock(start)


def stage_dwell_time(dense: DataFrame, cutoff: datetime) -> DataFrame:
    """Time spent in each stage over the carried-forward history, in days."""
    end = F.coalesce(F.col("valid_to"), _ts(cutoff))
    seconds = F.greatest(_seconds_between(F.col("valid_from"), end), F.lit(0))
    rows = dense.where(F.col("deal_id").isNotNull() & F.col("stage_id").isNotNull())
    per_stage = rows.groupBy("stage_id").agg(
        F.countDistinct("deal_id").alias("deals"),
        (F.sum(seconds) / F.lit(86400.0)).alias("total_days"),
    )
    return per_stage.withColumn("avg_days_per_deal", F.col("total_days") / F.col("deals"))


def owner_win_rates(outcomes: DataFrame, dim_users: DataFrame) -> DataFrame:
    """Won, lost and open deals and win rate per current deal owner."""
    per_owner = outcomes.groupBy("owner_id").agg(
        F.count(F.when(F.col("outcome") == "won", 1)).alias("won"),
        F.count(F.when(F.col("outcome") == "lost", 1)).alias("lost"),
        F.count(F.when(F.col("outcome") == "open", 1)).alias("open"),
    )
    current = checked_broadcast(
        dim_users.where(F.col("is_current") == 1).select(F.col("user_id").alias("uid"), "user_name")
    )
    joined = per_owner.join(current, F.col("owner_id").cast("bigint") == F.col("uid"), "left")
    decided = F.col("won") + F.col("lost")
    return joined.select(
        "owner_id",
        "user_name",
        "won",
        "lost",
        "open",
        F.when(decided > 0, F.col("won") / decided).alias("win_rate"),
    )


def lost_reason_summary(outcomes: DataFrame, dim_lost_reasons: DataFrame) -> DataFrame:
    """Lost deals per final lost reason, labelled and categorised."""
    per_reason = (
        outcomes.where(F.col("outcome") == "lost")
        .groupBy("lost_reason_id")
        .agg(F.count(F.lit(1)).alias("deals"))
    )
    joined = per_reason.join(
        checked_broadcast(dim_lost_reasons),
        F.col("lost_reason_id") == F.col("reason_id"),
        "left",
    )
    return joined.select("lost_reason_id", "reason_label", "reason_category", "deals")


def owner_handover_counts(
    dim_deal_history: DataFrame, *, threshold: int = DEFAULT_HOT_KEY_ROWS
) -> DataFrame:
    """Owner assignments, distinct owners and real hand-overs per deal."""
    owners = dim_deal_history.where(
        F.col("deal_id").isNotNull() & F.col("user_id_event").isNotNull()
    )
    steps = ordered_scan(
        owners,
        ["deal_id"],
        deal_history_order(),
        {"previous_owner": previous_value("user_id_event")},
        split_by="valid_from",
        threshold=threshold,
    )
    per_deal = steps.groupBy("deal_id").agg(
        F.count(F.lit(1)).alias("owner_events"),
        F.countDistinct("user_id_event").alias("distinct_owners"),
        F.count(
            F.when(
                F.col("previous_owner").isNotNull()
                & (F.col("previous_owner") != F.col("user_id_event")),
                1,
            )
        ).alias("handovers"),
    )
    deals = dim_deal_history.where(F.col("deal_id").isNotNull()).select("deal_id").distinct()
    joined = deals.join(per_deal, "deal_id", "left")
    return joined.select(
        "deal_id",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("owner_events", "distinct_owners", "handovers")],
    )


def open_deals_daily_snapshot(
    dense: DataFrame, first_day: date, last_day: date, *, won_stage: int = WON_STAGE
) -> DataFrame:
    """Open deals per stage at the end of every day from ``first_day`` to ``last_day``.

    A version counts on day D when it is in force at D plus one day, 00:00.  Instead of
    pairing every deal with every day, each open version contributes +1 on its first
    counted day and -1 after its last; summing those deltas per (stage, day) and taking
    a running total over days gives the counts, so the work is proportional to the
    number of versions, not to deals times days.
    """
    first, last = F.lit(first_day).cast("date"), F.lit(last_day).cast("date")
    vf, vt = F.col("valid_from"), F.col("valid_to")
    vf_day, vt_day = F.to_date(vf), F.to_date(vt)
    at_midnight = lambda ts, d: ts == d.cast("timestamp_ntz")
    start = F.when(at_midnight(vf, vf_day), F.date_sub(vf_day, 1)).otherwise(vf_day)
    stop = F.when(vt.isNull(), last).when(at_midnight(vt, vt_day), F.date_sub(vt_day, 2)).otherwise(
        F.date_sub(vt_day, 1)
    )
    open_rows = dense.where(
        F.col("deal_id").isNotNull()
        & F.col("lost_reason_id").isNull()
        & (F.col("stage_id").isNull() | (F.col("stage_id") != won_stage))
    ).select(
        "stage_id",
        F.greatest(start, first).alias("start"),
        F.least(stop, last).alias("stop"),
    ).where(F.col("start") <= F.col("stop"))
    deltas = open_rows.select("stage_id", F.col("start").alias("day"), F.lit(1).alias("delta")).unionByName(
        open_rows.select("stage_id", F.date_add("stop", 1).alias("day"), F.lit(-1).alias("delta"))
    )
    per_day = deltas.groupBy("stage_id", "day").agg(F.sum("delta").alias("delta"))
    w = Window.partitionBy("stage_id").orderBy("day")
    levels = per_day.withColumns(
        {
            "open_deals": F.sum("delta").over(w.rowsBetween(Window.unboundedPreceding, 0)),
            "next_day": F.lead("day").over(w),
        }
    )
    segments = levels.where((F.col("open_deals") > 0) & (F.col("day") <= last)).select(
        "stage_id",
        "open_deals",
        F.explode(
            F.sequence(
                "day", F.least(F.date_sub(F.coalesce("next_day", F.date_add(last, 1)), 1), last)
            )
        ).alias("snapshot_date"),
    )
    return segments.select("snapshot_date", "stage_id", F.col("open_deals").cast("bigint"))


def activity_daily_by_user(stg_activities: DataFrame) -> DataFrame:
    """Activities and completed activities per user and UTC day."""
    return stg_activities.groupBy(
        "user_id", F.to_date("activity_timestamp").alias("activity_date")
    ).agg(
        F.count(F.lit(1)).alias("activities"),
        F.sum("is_done").cast("bigint").alias("done"),
    )


def activity_completion_by_type(stg_activities: DataFrame, dim_activity_types: DataFrame) -> DataFrame:
    """Activities and completion rate per activity type; unknown types are type 0.

    Activities are counted per label first, so only a few rows meet the types.
    """
    per_label = stg_activities.groupBy("activity_type_label").agg(
        F.count(F.lit(1)).alias("activities"), F.sum("is_done").alias("done")
    )
    types = dim_activity_types.select("activity_type_id", "activity_type_key")
    per_type = (
        per_label.join(types, F.col("activity_type_label") == F.col("activity_type_key"), "left")
        .groupBy(F.coalesce("activity_type_id", F.lit(0)).alias("activity_type_id"))
        .agg(F.sum("activities").alias("activities"), F.sum("done").cast("bigint").alias("done"))
    )
    names = checked_broadcast(
        dim_activity_types.select(F.col("activity_type_id").alias("tid"), "activity_name")
    )
    joined = per_type.join(names, F.col("activity_type_id") == F.col("tid"), "left")
    return joined.select(
        "activity_type_id",
        F.when(F.col("activity_type_id") != 0, F.col("activity_name")).alias("activity_name"),
        "activities",
        "done",
        (F.col("done") / F.col("activities")).alias("completion_rate"),
    )


def activities_by_deal_stage(
    stg_activities: DataFrame, dense: DataFrame, *, threshold: int = DEFAULT_HOT_KEY_ROWS
) -> DataFrame:
    """Activities counted by the stage their deal was in at the activity's time."""
    acts = stg_activities.select("deal_id", "activity_timestamp", "is_done")
    with_state = point_in_time_join(
        acts,
        dense,
        fact_key="deal_id",
        fact_time="activity_timestamp",
        version_key="deal_id",
        carry=["stage_id"],
        threshold=threshold,
    )
    return with_state.groupBy("stage_id").agg(
        F.count(F.lit(1)).alias("activities"), F.sum("is_done").cast("bigint").alias("done")
    )


def weekly_closed_deals(outcomes: DataFrame) -> DataFrame:
    """Won and lost deals per ISO week of closing, with the mean days to close."""
    closed = outcomes.where(F.col("outcome").isin("won", "lost"))
    return closed.groupBy(
        F.to_date(F.date_trunc("week", "closed_at")).alias("week_start"), "outcome"
    ).agg(F.count(F.lit(1)).alias("deals"), F.avg("days_to_close").alias("avg_days_to_close"))


def history_integrity_report(
    dim_users: DataFrame, dim_deal_history: DataFrame, *, threshold: int = DEFAULT_HOT_KEY_ROWS
) -> DataFrame:
    """Rule violations of both type-2 dimensions; correct tables give zeros."""
    from crmlake.operators.running import next_value

    def rules(dim: DataFrame, name: str, key: str, order) -> DataFrame:
        per_key = dim.groupBy(key).agg(F.count(F.when(F.col("is_current") == 1, 1)).alias("c"))
        not_one = per_key.where(F.col("c") != 1).agg(F.count(F.lit(1)).alias("v"))
        mismatch = dim.where(
            (F.col("is_current") == 1) != F.col("valid_to").isNull()
        ).agg(F.count(F.lit(1)).alias("v"))
        nexts = ordered_scan(
            dim.select(key, "valid_from", "valid_to", *[c for c in dim.columns if c not in (key, "valid_from", "valid_to")]),
            [key],
            order,
            {"next_from": next_value("valid_from"), "next_exists": next_value(F.lit(True))},
            split_by="valid_from",
            threshold=threshold,
        )
        gaps = nexts.where(
            F.col("next_exists").isNotNull() & ~F.col("valid_to").eqNullSafe(F.col("next_from"))
        ).agg(F.count(F.lit(1)).alias("v"))
        negative = dim.where(F.col("valid_to") < F.col("valid_from")).agg(F.count(F.lit(1)).alias("v"))
        parts = [
            ("not_one_current", not_one),
            ("current_mismatch", mismatch),
            ("gap_or_overlap", gaps),
            ("negative_interval", negative),
        ]
        out = None
        for rule, df in parts:
            row = df.select(F.lit(name).alias("dimension"), F.lit(rule).alias("rule"), F.col("v").alias("violations"))
            out = row if out is None else out.unionByName(row)
        return out

    # Equal versions are told apart by where they end, the open one last.
    ends = [F.col("valid_to").isNull(), F.col("valid_to")]
    users_order = [F.col("valid_from"), F.col("user_name"), F.col("email"), *ends]
    return rules(dim_users, "dim_users", "user_id", users_order).unionByName(
        rules(dim_deal_history, "dim_deal_history", "deal_id", [*deal_history_order(), *ends])
    )


def approx_distinct_deals_per_user(stg_activities: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct deals per user (HyperLogLog sketches, relative error ``rsd``).

    A sketch grows with its user's deals up to a fixed limit, so the many users with few deals
    take little memory.
    """
    registers = math.ceil(2 * math.log2(1.04 / rsd))
    return (
        stg_activities.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("deal_id", registers)).cast("bigint").alias("approx_deals"))
    )


def approx_days_to_close_quantiles(
    fact_deals: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of days in pipeline over closing deal events."""
    closing = fact_deals.where(
        ((F.col("is_passed") == 1) | (F.col("is_fail") == 1)) & F.col("day_in_pipeline").isNotNull()
    )
    values = closing.agg(
        F.percentile_approx("day_in_pipeline", list(quantiles), accuracy).alias("v")
    )
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return values.select(F.explode(F.arrays_zip(qs.alias("q"), F.col("v").alias("value"))).alias("z")).select(
        F.col("z.q").alias("q"), F.col("z.value").cast("bigint").alias("value")
    )


def approx_frequent_deals(stg_activities: DataFrame, share: float = 0.001) -> DataFrame:
    """Deals holding at least ``share`` of all activities with a deal, and their counts.

    Counts are exact (partial aggregation keeps a hot deal cheap), which is within any
    approximation tolerance; only the total number of rows comes back to the driver.
    """
    with_deal = stg_activities.where(F.col("deal_id").isNotNull())
    per_deal = with_deal.groupBy("deal_id").agg(F.count(F.lit(1)).alias("approx_activities"))
    total = with_deal.count()
    return per_deal.where(F.col("approx_activities") >= F.lit(share * total))


def sample_activity_audit(activity: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """A reproducible random sample of the rows of a stored raw table, for manual review.

    A hash of the seed, the file's name and the row's place in it decides on each row, so
    the sample doesn't depend on how Spark divides the work.
    """
    place = F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index")
    return activity.where(F.pmod(place, F.lit(1_000_000)) < int(fraction * 1_000_000))


def won_value_report(outcomes: DataFrame, latest_values: DataFrame) -> DataFrame:
    """Number and value of won deals per month, owner and currency, with totals.

    ``level`` tells owner rows from month rows (owner NULL) and totals (month NULL too).
    Currencies are never added together.
    """
    won = outcomes.where(F.col("outcome") == "won").select(
        "deal_id", F.trunc(F.to_date("closed_at"), "month").alias("month"), "owner_id"
    )
    valued = won.join(latest_values.select("deal_id", "value", "currency"), "deal_id", "left")
    sums = [F.count(F.lit(1)).alias("deals"), F.sum("value").alias("total_value")]
    owners = valued.groupBy("month", "owner_id", "currency").agg(*sums, F.lit("owner").alias("level"))
    add = [F.sum("deals").alias("deals"), F.sum("total_value").alias("total_value")]
    months = owners.groupBy("month", "currency").agg(*add, F.lit("month").alias("level"))
    totals = months.groupBy("currency").agg(*add, F.lit("total").alias("level"))
    every = owners.unionByName(months, allowMissingColumns=True).unionByName(totals, allowMissingColumns=True)
    return every.select("level", "month", "owner_id", "currency", "deals", F.col("total_value").cast("double"))


def activity_type_win_rates(outcomes: DataFrame, stg_activities: DataFrame) -> DataFrame:
    """Win rates of closed deals with and without a finished activity of each type before closing."""
    closed = outcomes.where(F.col("outcome").isin("won", "lost")).select(
        "deal_id", "closed_at", (F.col("outcome") == "won").cast("bigint").alias("won")
    )
    done = stg_activities.where(F.col("is_done") == 1).select("deal_id", "activity_type_label", "activity_timestamp")
    first = done.groupBy("deal_id", "activity_type_label").agg(F.min("activity_timestamp").alias("first_at"))
    had = closed.join(first, "deal_id").where(F.col("first_at") < F.col("closed_at"))
    per_type = had.groupBy("activity_type_label").agg(F.count(F.lit(1)).alias("deals_with"), F.sum("won").alias("won_with"))
    total = closed.agg(F.count(F.lit(1)).alias("n"), F.sum("won").alias("n_won"))
    both = per_type.crossJoin(F.broadcast(total)).withColumns(  # one row
        {"deals_without": F.col("n") - F.col("deals_with"), "won_without": F.col("n_won") - F.col("won_with")}
    )
    return both.select(
        "activity_type_label",
        "deals_with",
        "won_with",
        (F.col("won_with") / F.col("deals_with")).alias("win_rate_with"),
        "deals_without",
        "won_without",
        F.when(F.col("deals_without") > 0, F.col("won_without") / F.col("deals_without")).alias("win_rate_without"),
    )
