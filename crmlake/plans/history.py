"""Deal state over time: carried-forward history, point-in-time state, outcomes and field values."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmlake.operators.running import (
    DEFAULT_HOT_KEY_ROWS,
    forward_fill,
    next_value,
    ordered_scan,
    previous_value,
    running_count,
)
from crmlake.plans.marts import DEAL_EVENT_COLUMNS, WON_STAGE, deal_history_order

DENSE_COLUMNS = [
    "deal_snapshot_sk",
    "deal_id",
    "field_key",
    "created_at",
    "stage_id",
    "owner_id",
    "lost_reason_id",
    "valid_from",
    "valid_to",
    "is_current",
]


def dense_deal_history(
    dim_deal_history: DataFrame,
    *,
    threshold: int = DEFAULT_HOT_KEY_ROWS,
    keep_events: bool = False,
) -> DataFrame:
    """Every deal version with the full state in force: the latest non-NULL creation
    time, stage, owner and lost reason among this and earlier versions of the deal.

    ``keep_events`` also keeps the sparse event columns, which carry the history's
    tie-break order for later per-deal questions.
    """
    scanned = ordered_scan(
        dim_deal_history,
        ["deal_id"],
        deal_history_order(),
        {
            "created_at": forward_fill("add_time_event"),
            "stage_id": forward_fill("stage_id_event"),
            "owner_id": forward_fill("user_id_event"),
            "lost_reason_id": forward_fill("lost_reason_id_event"),
        },
        split_by="valid_from",
        threshold=threshold,
    )
    if keep_events:
        return scanned.select(*DENSE_COLUMNS, *DEAL_EVENT_COLUMNS)
    return scanned.select(*DENSE_COLUMNS)


def in_force_at(versions: DataFrame, instant) -> F.Column:
    """True for versions whose interval [valid_from, valid_to) contains ``instant``."""
    return (F.col("valid_from") <= instant) & (
        F.col("valid_to").isNull() | (instant < F.col("valid_to"))
    )


def deal_state_as_of(dense: DataFrame, as_of: datetime) -> DataFrame:
    """Each deal's full state at ``as_of``: one row per deal that existed by then."""
    instant = F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    return dense.where(in_force_at(dense, instant)).select(
        "deal_id",
        "deal_snapshot_sk",
        "created_at",
        "stage_id",
        "owner_id",
        "lost_reason_id",
        instant.alias("as_of"),
    )


def outcome_of(lost_reason_id, stage_id, won_stage: int = WON_STAGE) -> F.Column:
    return (
        F.when(lost_reason_id.isNotNull(), F.lit("lost"))
        .when(stage_id == won_stage, F.lit("won"))
        .otherwise(F.lit("open"))
    )


def deal_outcomes(
    dense: DataFrame, *, won_stage: int = WON_STAGE, threshold: int = DEFAULT_HOT_KEY_ROWS
) -> DataFrame:
    """Each deal's final outcome, when it closed and the days from creation to close.

    ``dense`` is the carried-forward history with its event columns kept.  A deal closed
    when its outcome last changed.  One ordered scan finds these changes, and one
    aggregate per deal takes the last of them and the current state.
    """
    rows = dense.where(F.col("deal_id").isNotNull()).withColumn(
        "outcome", outcome_of(F.col("lost_reason_id"), F.col("stage_id"), won_stage)
    )
    # Only the current version's state is used, so the others' isn't shuffled.
    current = F.col("is_current") == 1
    rows = rows.withColumns({c: F.when(current, F.col(c)) for c in ("created_at", "stage_id", "owner_id", "lost_reason_id")})
    scanned = ordered_scan(
        rows,
        ["deal_id"],
        deal_history_order(),
        {"earlier_outcome": previous_value("outcome")},
        split_by="valid_from",
        threshold=threshold,
    )
    changed = ~F.col("outcome").eqNullSafe(F.col("earlier_outcome"))
    state = F.struct("outcome", "created_at", "stage_id", "owner_id", "lost_reason_id")
    per_deal = scanned.groupBy("deal_id").agg(
        F.max(F.when(F.col("is_current") == 1, state)).alias("final"),
        F.max(F.when(changed, F.col("valid_from"))).alias("changed_at"),
    )
    closed_at = F.when(F.col("final.outcome") != "open", F.col("changed_at"))
    return per_deal.select(
        "deal_id",
        "final.outcome",
        "final.created_at",
        closed_at.alias("closed_at"),
        F.datediff(closed_at, F.col("final.created_at")).cast("bigint").alias("days_to_close"),
        "final.stage_id",
        "final.owner_id",
        "final.lost_reason_id",
    )


def deal_field_history(
    stg_deal_changes: DataFrame, *, threshold: int = DEFAULT_HOT_KEY_ROWS
) -> DataFrame:
    """The value of every deal field over time, custom fields included.

    One row per deal, field and longest period without a change of value.  Of several
    changes of a field at the same instant only the greatest value counts, by code point
    with NULL smallest.  A NULL value means that the field is cleared.
    """
    changes = (
        stg_deal_changes.where(F.col("deal_id").isNotNull())
        .groupBy("deal_id", "field_key", F.col("change_time").alias("valid_from"))
        .agg(F.max("change_value").alias("value"))
    )
    field, order = ["deal_id", "field_key"], [F.col("valid_from")]
    scanned = ordered_scan(
        changes,
        field,
        order,
        {"previous_value": previous_value("value"), "changes": running_count()},
        split_by="valid_from",
        threshold=threshold,
    )
    starts = scanned.where((F.col("changes") == 1) | ~F.col("value").eqNullSafe(F.col("previous_value")))
    periods = ordered_scan(
        starts, field, order, {"valid_to": next_value("valid_from")}, split_by="valid_from", threshold=threshold
    )
    return periods.select(
        "deal_id",
        "field_key",
        "value",
        "previous_value",
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().cast("int").alias("is_current"),
    )
