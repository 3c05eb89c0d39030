"""The twelve declared staging checks, activity-row validation and timestamp audit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmlake.functions.timestamps import parse_timestamp
from crmlake.functions.values import try_integer
from crmlake.operators.quality import check_not_null, check_relationships, check_unique

# The declared checks: (staging table, column, check).
CHECKS = [
    ("stg_activities", "activity_id", "not_null"),
    ("stg_activities", "user_id", "not_null"),
    ("stg_activities", "user_id", "relationships"),
    ("stg_activity_types", "activity_type_id", "not_null"),
    ("stg_activity_types", "activity_type_id", "unique"),
    ("stg_deal_changes", "deal_id", "not_null"),
    ("stg_fields", "id", "not_null"),
    ("stg_stages", "stage_id", "not_null"),
    ("stg_stages", "stage_id", "unique"),
    ("stg_users", "user_id", "not_null"),
    ("stg_users", "user_id", "unique"),
    ("stg_users", "email", "not_null"),
]


def quality_violations(staged: dict[str, DataFrame]) -> DataFrame:
    """Every violating row (not_null, relationships) or repeated value (unique)."""
    out = None
    for table, column, check in CHECKS:
        df = staged[table]
        if check == "not_null":
            rows = check_not_null(df, column).select(
                F.lit(None).cast("string").alias("value"), F.lit(1).cast("bigint").alias("n")
            )
        elif check == "unique":
            rows = check_unique(df, column).select(
                F.col(column).cast("string").alias("value"), F.col("n").cast("bigint")
            )
        else:
            rows = check_relationships(df, column, staged["stg_users"], "user_id").select(
                F.col(column).cast("string").alias("value"), F.lit(1).cast("bigint").alias("n")
            )
        rows = rows.select(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.lit(check).alias("check_name"),
            "value",
            "n",
        )
        out = rows if out is None else out.unionByName(rows)
    return out


def quality_report(staged: dict[str, DataFrame]) -> DataFrame:
    """One row per check with its failure count; ``passed`` when it is 0.

    The ``not_null`` checks of a table are counted in one pass over it.
    """
    users = staged["stg_users"]
    counted = None
    for table in dict.fromkeys(t for t, _, _ in CHECKS):
        columns = [c for t, c, check in CHECKS if t == table and check == "not_null"]
        nulls = staged[table].agg(*(F.count_if(F.col(c).isNull()).alias(c) for c in columns))
        names = F.array(*(F.struct(F.lit(c).alias("column_name"), F.lit("not_null").alias("check_name"), F.col(c).alias("failures")) for c in columns))
        parts = [nulls.select(F.inline(names))]
        for _, column, check in (c for c in CHECKS if c[0] == table and c[2] != "not_null"):
            rows = check_unique(staged[table], column) if check == "unique" else check_relationships(staged[table], column, users, "user_id")
            parts.append(rows.agg(F.count("*").alias("failures")).select(F.lit(column).alias("column_name"), F.lit(check).alias("check_name"), "failures"))
        for part in parts:
            part = part.select(F.lit(table).alias("table_name"), "column_name", "check_name", F.col("failures").cast("bigint"))
            counted = part if counted is None else counted.unionByName(part)
    return counted.withColumn("passed", F.col("failures") == 0)


def duplicate_activity_ids(stg_activities: DataFrame) -> DataFrame:
    """Activity ids carried by two or more staged rows, with the row count."""
    return check_unique(stg_activities, "activity_id").select("activity_id", F.col("n").cast("bigint"))


def _blank(c) -> F.Column:
    return c.isNull() | (F.trim(c) == "")


def activity_rule_breaks(activity: DataFrame, users: DataFrame) -> DataFrame:
    """Raw activity rows with an array ``reasons`` of every rule they break."""
    owner = try_integer("assigned_to_user")
    user_ids = users.select(try_integer("id").alias("_uid")).where(F.col("_uid").isNotNull()).distinct()
    tagged = activity.withColumn("_owner", owner).join(
        user_ids, F.col("_owner") == F.col("_uid"), "left"
    )

    def bad_int(c):
        return ~_blank(F.col(c)) & try_integer(c).isNull()

    reasons = [
        ("missing_activity_id", _blank(F.col("activity_id"))),
        ("missing_owner", _blank(F.col("assigned_to_user"))),
        ("unknown_owner", F.col("_owner").isNotNull() & F.col("_uid").isNull()),
        ("bad_integer", bad_int("activity_id") | bad_int("assigned_to_user") | bad_int("deal_id")),
        ("bad_timestamp", parse_timestamp(F.col("due_to")).isNull()),
    ]
    arr = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in reasons]), lambda x: x.isNotNull()
    )
    return tagged.select(*activity.columns, arr.alias("reasons"))


def normalize_timestamps(
    activity: DataFrame, deal_changes: DataFrame, users: DataFrame
) -> DataFrame:
    """Each distinct raw time text per source column with its parsed value."""
    sources = [
        activity.select(F.lit("activity.due_to").alias("source_column"), F.col("due_to").alias("raw_value")),
        deal_changes.select(
            F.lit("deal_changes.change_time").alias("source_column"), F.col("change_time").alias("raw_value")
        ),
        users.select(F.lit("users.modified").alias("source_column"), F.col("modified").alias("raw_value")),
        deal_changes.where(F.lower("changed_field_key") == "add_time").select(
            F.lit("deal_changes.new_value").alias("source_column"), F.col("new_value").alias("raw_value")
        ),
    ]
    distinct = sources[0]
    for s in sources[1:]:
        distinct = distinct.unionByName(s)
    distinct = distinct.distinct()
    parsed = parse_timestamp(F.col("raw_value"))
    return distinct.select(
        "source_column", "raw_value", parsed.alias("parsed_at"), parsed.isNotNull().alias("ok")
    )
