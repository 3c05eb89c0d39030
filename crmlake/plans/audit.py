"""What changed: the deal change log in words, and new exports compared with the loaded tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crmlake.operators.lookup import lookup_join
from crmlake.operators.running import DEFAULT_HOT_KEY_ROWS, ordered_scan, previous_value
from crmlake.sources.raw import EXPORTS, RAW_COLUMNS, as_raw, read_csv_export


def readable_audit_log(
    stg_deal_changes: DataFrame, stg_fields: DataFrame, dim_users: DataFrame, *, threshold: int = DEFAULT_HOT_KEY_ROWS
) -> DataFrame:
    """Every deal change with names in place of keys and ids, and the value before it.

    Owners get their current name and options their label; a key, id or option without one
    stays as it is.  Of several names or labels the smallest counts.  The old value is that of
    the deal's previous change of the field; changes without a deal have none.
    """
    names = stg_fields.groupBy("field_key").agg(F.min("field_display_name").alias("field_name"))
    options = (
        stg_fields.where("option_id is not null")
        .groupBy("field_key", F.col("option_id").alias("change_value"))
        .agg(F.min("option_label").alias("words"))
    )
    owners = dim_users.where("is_current = 1").groupBy("user_id").agg(F.min("user_name").alias("words"))
    # Only owner changes meet the users, so that the other rows don't share one empty join key.
    is_owner = F.col("field_key") == "user_id"
    by_owner = stg_deal_changes.where(is_owner).withColumn("user_id", F.col("change_value").try_cast("bigint"))
    in_words = lookup_join(by_owner, owners, "user_id").unionByName(
        lookup_join(stg_deal_changes.where(~is_owner), options, ["field_key", "change_value"]), allowMissingColumns=True
    )
    named = lookup_join(in_words, names, "field_key").select(
        "deal_id",
        "change_time",
        "field_key",
        "change_value",
        F.coalesce("field_name", "field_key").alias("field_name"),
        F.coalesce("words", "change_value").alias("new_value"),
        # Spreads changes without a deal over tasks.
        F.when(F.col("deal_id").isNull(), F.xxhash64("change_time", "change_value")).alias("alone"),
    )
    scanned = ordered_scan(
        named,
        ["deal_id", "field_key", "alone"],
        [F.col("change_time"), F.col("change_value")],
        {"old_value": previous_value("new_value")},
        split_by="change_time",
        threshold=threshold,
    )
    old_value = F.when(F.col("deal_id").isNotNull(), F.col("old_value")).alias("old_value")
    return scanned.select("deal_id", F.col("change_time").alias("changed_at"), "field_name", old_value, "new_value")


def one_text(columns: list[str]) -> Column:
    """Text columns as one text, equal only if all are: their lengths (- for NULL), then their values.

    A shuffle moves one text in less space than several short ones.
    """
    lengths = F.concat_ws(",", *[F.coalesce(F.octet_length(c).cast("string"), F.lit("-")) for c in columns])
    return F.concat(lengths, F.lit(":"), *[F.coalesce(F.col(c), F.lit("")) for c in columns])


def table_changes(loaded: DataFrame, new: DataFrame, table: str) -> DataFrame:
    """One row: how many rows and ids of a raw table ``new`` adds, removes and changes.

    Rows are compared as a whole and repeats count.  Ids are the values of the first column.
    """
    columns = RAW_COLUMNS[table]
    sides = as_raw(loaded, table).withColumn("is_new", F.lit(0)).unionByName(as_raw(new, table).withColumn("is_new", F.lit(1)))
    rows = sides.groupBy(F.col(columns[0]).alias("id"), one_text(columns[1:]).alias("rest")).agg(
        F.sum("is_new").alias("now"), F.sum(1 - F.col("is_new")).alias("was")
    )
    ids = rows.groupBy("id").agg(
        F.sum(F.greatest(F.col("now") - F.col("was"), F.lit(0))).alias("added"),
        F.sum(F.greatest(F.col("was") - F.col("now"), F.lit(0))).alias("removed"),
        F.max(F.col("was") > 0).alias("was"),
        F.max(F.col("now") > 0).alias("now"),
    )
    known, differs = F.col("id").isNotNull(), F.col("added") + F.col("removed") > 0
    found = ids.agg(
        F.coalesce(F.sum("added"), F.lit(0)).alias("rows_added"),
        F.coalesce(F.sum("removed"), F.lit(0)).alias("rows_removed"),
        F.count_if(known & ~F.col("was")).alias("ids_added"),
        F.count_if(known & ~F.col("now")).alias("ids_removed"),
        F.count_if(known & F.col("was") & F.col("now") & differs).alias("ids_changed"),
    )
    return found.select(F.lit(table).alias("table_name"), "*", (F.col("rows_added") + F.col("rows_removed") > 0).alias("has_changes"))


def export_changes(spark: SparkSession, exports: str, raw: str) -> DataFrame:
    """What the CSV exports in ``exports`` would change in the raw tables below ``raw``, one row per table.

    Only reads both; a refresh can be left out if no table has changes.
    """
    return reduce(
        DataFrame.unionByName,
        [table_changes(spark.read.parquet(f"{raw}/{t}"), read_csv_export(spark, f"{exports}/{t}.csv", t), t) for t in EXPORTS],
    )
