"""Staging (silver) tables: typed, cleaned copies of the raw exports.

Each function maps a raw text DataFrame to its staging DataFrame.  Integer ids that are
not decimal text and times that match no accepted form fail the job instead of being
silently dropped; rows are otherwise kept, including exact repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmlake.functions import (
    json_array_elements,
    json_member,
    strict_int,
    strict_long,
    strict_timestamp,
    text_flag,
)

SOURCE_SYSTEM = "crm_system"


def stg_users(users: DataFrame) -> DataFrame:
    """Users with an id and a non-blank name: trimmed name, trimmed lower-case email."""
    kept = users.where(
        F.col("id").isNotNull()
        & F.trim("name").isNotNull()
        & (F.trim("name") != "")
    )
    return kept.select(
        strict_long("id", "users.id").alias("user_id"),
        F.trim("name").alias("user_name"),
        F.lower(F.trim("email")).alias("email"),
        strict_timestamp("modified", "users.modified").alias("modified_at"),
        F.lit(SOURCE_SYSTEM).alias("source_system"),
    )


def stg_activities(activity: DataFrame) -> DataFrame:
    """Activities with an id; repeated ids and exact repeats are kept."""
    return activity.where(F.col("activity_id").isNotNull()).select(
        strict_long("activity_id", "activity.activity_id").alias("activity_id"),
        strict_long("deal_id", "activity.deal_id").alias("deal_id"),
        strict_long("assigned_to_user", "activity.assigned_to_user").alias("user_id"),
        F.lower(F.trim("type")).alias("activity_type_label"),
        text_flag("done", "true").alias("is_done"),
        strict_timestamp("due_to", "activity.due_to").alias("activity_timestamp"),
        F.lit(SOURCE_SYSTEM).alias("source_system"),
    )


def stg_activity_types(activity_types: DataFrame) -> DataFrame:
    """The activity-type lookup with a 32-bit id and a 0/1 active flag (not trimmed)."""
    return activity_types.select(
        strict_int("id", "activity_types.id").alias("activity_type_id"),
        F.trim("name").alias("activity_name"),
        F.lower(F.trim("type")).alias("activity_type_key"),
        text_flag("active", "yes").alias("is_active"),
    )


def stg_deal_changes(deal_changes: DataFrame) -> DataFrame:
    """The deal audit log; the field key is lower-cased but deliberately not trimmed."""
    return deal_changes.select(
        strict_long("deal_id", "deal_changes.deal_id").alias("deal_id"),
        strict_timestamp("change_time", "deal_changes.change_time").alias("change_time"),
        F.lower("changed_field_key").alias("field_key"),
        F.trim("new_value").alias("change_value"),
    )


def stg_stages(stages: DataFrame) -> DataFrame:
    """The stage lookup; a spaces-only name becomes '' and NULL stays NULL."""
    return stages.select(
        strict_int("stage_id", "stages.stage_id").alias("stage_id"),
        F.trim("stage_name").alias("stage_name"),
    )


def stg_fields(fields: DataFrame) -> DataFrame:
    """One row per dropdown option of each deal field.

    A field whose options are missing, empty or not a JSON array keeps one row with
    NULL option columns, and so does a non-object element.
    """
    exploded = fields.select(
        F.col("id"),
        F.col("field_key"),
        F.col("name").alias("field_display_name"),
        F.explode_outer(json_array_elements("field_value_options")).alias("option"),
    )
    return exploded.select(
        "id",
        "field_key",
        "field_display_name",
        json_member("option", "id").alias("option_id"),
        json_member("option", "label").alias("option_label"),
    )
