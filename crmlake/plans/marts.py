"""Mart (gold) tables: the star schema's dimensions and facts.

Dimensions are built from staging tables; facts read the dimensions.  Facts attach
versions with the temporal joins in ``crmlake.operators.temporal`` and compute their
running metrics with the hot-key-safe ``ordered_scan``.  Lookup dimensions are tiny and
joined by size-checked broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmlake.functions import strict_int, strict_timestamp
from crmlake.operators.lookup import checked_broadcast
from crmlake.operators.running import (
    DEFAULT_HOT_KEY_ROWS,
    forward_fill,
    ordered_scan,
    running_count,
    running_count_non_null,
    running_sum,
)
from crmlake.operators.temporal import interval_or_current_join, point_in_time_join, scd2

# Business category of each lost-reason label (exact, case-sensitive labels).
LOST_REASON_CATEGORIES = {
    "Product Mismatch": "Product",
    "Pricing Issues": "Market",
    "Customer Not Ready": "Market",
    "Duplicate Entry": "Process",
    "Unreachable Customer": "Process",
}

# The stage id that means a deal was won.
WON_STAGE = 10

# Deal-history order after the change time: field key, then the four event columns.
DEAL_EVENT_COLUMNS = ["add_time_event", "stage_id_event", "user_id_event", "lost_reason_id_event"]

DEAL_HISTORY_COLUMNS = [
    "deal_snapshot_sk",
    "deal_id",
    "field_key",
    *DEAL_EVENT_COLUMNS,
    "valid_from",
    "valid_to",
    "is_current",
]

USER_MATCH_MODES = ("interval_or_current", "strict")


def deal_history_order() -> list:
    return [F.col("valid_from"), F.col("field_key")] + [F.col(c) for c in DEAL_EVENT_COLUMNS]


def dim_activity_types(stg_activity_types: DataFrame) -> DataFrame:
    """The staged activity types, inactive ones included."""
    return stg_activity_types.select(
        "activity_type_id", "activity_name", "activity_type_key", "is_active"
    )


def dim_fields(stg_fields: DataFrame) -> DataFrame:
    """One row per distinct (id, field_key, field_display_name)."""
    return stg_fields.select("id", "field_key", "field_display_name").distinct()


def reason_category(label) -> F.Column:
    expr = None
    for text, category in LOST_REASON_CATEGORIES.items():
        cond = label == text
        expr = F.when(cond, category) if expr is None else expr.when(cond, category)
    return expr.otherwise("Other")


def dim_lost_reasons(stg_fields: DataFrame) -> DataFrame:
    """Options of the ``lost_reason`` field with an integer id and a business category."""
    return stg_fields.where(F.col("field_key") == "lost_reason").select(
        strict_int("option_id", "lost_reason option id").alias("reason_id"),
        F.col("option_label").alias("reason_label"),
        reason_category(F.col("option_label")).alias("reason_category"),
    )


def dim_stages(stg_stages: DataFrame, stg_fields: DataFrame) -> DataFrame:
    """Staged stages named by the lookup, else by the ``stage_id`` field's option label."""
    options = stg_fields.where(F.col("field_key") == "stage_id").select(
        "option_id", "option_label"
    )
    joined = stg_stages.join(
        checked_broadcast(options),
        F.col("stage_id").cast("string") == F.col("option_id"),
        "left",
    )
    return joined.select(
        "stage_id", F.coalesce(F.col("stage_name"), F.col("option_label")).alias("stage_name")
    )


def dim_users(stg_users: DataFrame, *, threshold: int = DEFAULT_HOT_KEY_ROWS) -> DataFrame:
    """Type-2 users: one version per staged row, ordered by time, name, email."""
    versions = stg_users.select(
        "user_id", "user_name", "email", F.col("modified_at").alias("valid_from")
    )
    out = scd2(
        versions,
        "user_id",
        "valid_from",
        [F.col("user_name"), F.col("email")],
        "user_snapshot_sk",
        threshold=threshold,
    )
    return out.select(
        "user_snapshot_sk", "user_id", "user_name", "email", "valid_from", "valid_to", "is_current"
    )


def deal_events(stg_deal_changes: DataFrame) -> DataFrame:
    """Route each change's value to the typed event column of its field key.

    One row in, one row out: keys other than the four tracked ones keep all event
    columns NULL but still open a version.  A NULL value gives a NULL event.
    """
    key, value = F.col("field_key"), F.col("change_value")
    return stg_deal_changes.select(
        "deal_id",
        "field_key",
        F.when((key == "add_time") & value.isNotNull(), strict_timestamp(value, "add_time value"))
        .alias("add_time_event"),
        F.when(key == "stage_id", strict_int(value, "stage_id value")).alias("stage_id_event"),
        F.when(key == "user_id", strict_int(value, "user_id value")).alias("user_id_event"),
        F.when(key == "lost_reason", strict_int(value, "lost_reason value")).alias(
            "lost_reason_id_event"
        ),
        F.col("change_time").alias("valid_from"),
    )


def dim_deal_history(
    stg_deal_changes: DataFrame, *, threshold: int = DEFAULT_HOT_KEY_ROWS
) -> DataFrame:
    """Type-2 deal history: one version per change, sparse typed event columns."""
    out = scd2(
        deal_events(stg_deal_changes),
        "deal_id",
        "valid_from",
        deal_history_order()[1:],
        "deal_snapshot_sk",
        threshold=threshold,
    )
    return out.select(*DEAL_HISTORY_COLUMNS)


def _check_mode(user_match: str) -> None:
    if user_match not in USER_MATCH_MODES:
        raise ValueError(f"user_match must be one of {USER_MATCH_MODES}")


def fact_activities(
    stg_activities: DataFrame,
    dim_users: DataFrame,
    dim_deal_history: DataFrame,
    dim_activity_types: DataFrame,
    *,
    user_match: str = "interval_or_current",
    threshold: int = DEFAULT_HOT_KEY_ROWS,
    keep_order_columns: bool = False,
    in_user_ranges: bool = False,
) -> DataFrame:
    """Activities linked to deal and user versions, with running per-user counts.

    ``user_match="interval_or_current"`` links every user version that contains the
    activity time or is current (an activity can repeat); ``"strict"`` links only the
    version in force.  Missing links are 0.  Running counts are taken per user after
    the links, ordered by time and then by the row's own columns.  ``in_user_ranges`` gives
    each task a range of users, so that what it writes in order is a stretch of the sorted fact.
    """
    _check_mode(user_match)
    acts = stg_activities.select(
        "activity_id", "deal_id", "user_id", "activity_type_label", "is_done", "activity_timestamp"
    )
    with_deal = point_in_time_join(
        acts,
        dim_deal_history,
        fact_key="deal_id",
        fact_time="activity_timestamp",
        version_key="deal_id",
        carry=["deal_snapshot_sk"],
        threshold=threshold,
    )
    if in_user_ranges:
        with_deal = with_deal.repartitionByRange("user_id")
    user_join = interval_or_current_join if user_match == "interval_or_current" else point_in_time_join
    with_user = user_join(
        with_deal,
        dim_users,
        fact_key="user_id",
        fact_time="activity_timestamp",
        version_key="user_id",
        carry=["user_snapshot_sk", "valid_from"],
        prefix="user_version_",
        keys_from=acts,
        threshold=threshold,
    )
    types = dim_activity_types.select("activity_type_key", "activity_type_id")
    with_type = with_user.join(
        checked_broadcast(types),
        F.col("activity_type_label") == F.col("activity_type_key"),
        "left",
    ).drop("activity_type_key")
    filled = with_type.withColumns(
        {
            "deal_snapshot_sk": F.coalesce("deal_snapshot_sk", F.lit(0).cast("bigint")),
            "user_snapshot_sk": F.coalesce("user_version_user_snapshot_sk", F.lit(0).cast("bigint")),
            "activity_type_id": F.coalesce("activity_type_id", F.lit(0)),
        }
    )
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
    hot = acts.groupBy("user_id").count().where(F.col("count") > threshold).select("user_id")
    scanned = ordered_scan(
        filled,
        ["user_id"],
        order,
        {
            "user_total_activity_count": running_count(),
            "user_done_activity_count": running_sum("is_done"),
        },
        split_by="activity_timestamp",
        hot=hot,
        threshold=threshold,
    )
    return scanned.select(
        "activity_id",
        "deal_snapshot_sk",
        "deal_id",
        "user_snapshot_sk",
        "user_id",
        "activity_type_id",
        "is_done",
        F.col("user_total_activity_count").cast("bigint"),
        F.col("user_done_activity_count").cast("bigint"),
        "activity_timestamp",
        *(["activity_type_label", "user_version_valid_from"] if keep_order_columns else []),
    )


FACT_ACTIVITY_COLUMNS = [
    "activity_id",
    "deal_snapshot_sk",
    "deal_id",
    "user_snapshot_sk",
    "user_id",
    "activity_type_id",
    "is_done",
    "user_total_activity_count",
    "user_done_activity_count",
]


def sorted_fact_activities(fact: DataFrame) -> DataFrame:
    """The activity fact sorted by user, then activity time, without the time column.

    The sort is a range partitioning on (user, time), so a user with many activities is
    spread over several tasks.
    """
    return fact.orderBy("user_id", "activity_timestamp").select(*FACT_ACTIVITY_COLUMNS)


def deal_metrics(
    dim_deal_history: DataFrame, *, won_stage: int = WON_STAGE, threshold: int = DEFAULT_HOT_KEY_ROWS
) -> DataFrame:
    """Per-change running stage and owner counts, days in pipeline and status flags."""
    scanned = ordered_scan(
        dim_deal_history,
        ["deal_id"],
        deal_history_order(),
        {
            "changed_staged_count": running_count_non_null("stage_id_event"),
            "changed_users_count": running_count_non_null("user_id_event"),
            "deal_created_at": forward_fill("add_time_event"),
        },
        split_by="valid_from",
        threshold=threshold,
    )
    failed = F.col("lost_reason_id_event").isNotNull()
    stage = F.col("stage_id_event")
    return scanned.withColumns(
        {
            "day_in_pipeline": F.datediff("valid_from", "deal_created_at").cast("bigint"),
            "is_fail": F.when(failed, 1).otherwise(0),
            "is_passed": F.when(~failed & (stage == won_stage), 1).otherwise(0),
            "is_inprogress": F.when(~failed & stage.isNotNull() & (stage != won_stage), 1).otherwise(0),
        }
    )


def fact_deals(
    dim_deal_history: DataFrame,
    dim_fields: DataFrame,
    dim_users: DataFrame,
    dim_stages: DataFrame,
    dim_lost_reasons: DataFrame,
    *,
    user_match: str = "interval_or_current",
    won_stage: int = WON_STAGE,
    threshold: int = DEFAULT_HOT_KEY_ROWS,
    keep_time: bool = False,
) -> DataFrame:
    """One row per deal change (and per lookup match) with pipeline metrics.

    Running counts are taken before the joins.  Unmatched lookups give field id '' and
    stage, lost reason and user version 0.
    """
    _check_mode(user_match)
    metrics = deal_metrics(dim_deal_history, won_stage=won_stage, threshold=threshold).withColumn(
        "owner_key", F.col("user_id_event").cast("bigint")
    )
    user_join = interval_or_current_join if user_match == "interval_or_current" else point_in_time_join
    with_user = user_join(
        metrics,
        dim_users,
        fact_key="owner_key",
        fact_time="valid_from",
        version_key="user_id",
        carry=["user_snapshot_sk"],
        prefix="owner_version_",
        threshold=threshold,
    )
    fields = dim_fields.select(F.col("field_key").alias("dim_field_key"), F.col("id").alias("dim_field_id"))
    stages = dim_stages.select(F.col("stage_id").alias("dim_stage_id"))
    reasons = dim_lost_reasons.select(F.col("reason_id").alias("dim_reason_id"))
    joined = (
        with_user.join(checked_broadcast(fields), F.col("field_key") == F.col("dim_field_key"), "left")
        .join(checked_broadcast(stages), F.col("stage_id_event") == F.col("dim_stage_id"), "left")
        .join(checked_broadcast(reasons), F.col("lost_reason_id_event") == F.col("dim_reason_id"), "left")
    )
    return joined.select(
        "deal_snapshot_sk",
        "deal_id",
        F.coalesce("dim_field_id", F.lit("")).alias("field_id"),
        F.coalesce("owner_version_user_snapshot_sk", F.lit(0).cast("bigint")).alias("user_snapshot_sk"),
        "user_id_event",
        F.coalesce("dim_stage_id", F.lit(0)).alias("stage_id"),
        F.coalesce("dim_reason_id", F.lit(0)).alias("lost_reason_id"),
        "day_in_pipeline",
        F.col("changed_staged_count").cast("bigint"),
        F.col("changed_users_count").cast("bigint"),
        "is_inprogress",
        "is_passed",
        "is_fail",
        *(["valid_from"] if keep_time else []),
    )
