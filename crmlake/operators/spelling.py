"""Texts that differ by one typing error, found through an index of deletions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_edit_pairs(texts: DataFrame, column: str) -> DataFrame:
    """Pairs ``text_1`` < ``text_2`` of distinct texts that one inserted, deleted or replaced character turns into each other.

    Every text is indexed under what is left when each of its characters is deleted.  A text that
    equals such a remainder is one insertion away; two texts with the same remainder at the same
    place differ in that character.  So only texts that match meet, whatever their number.  NULL
    matches nothing.
    """
    distinct = texts.select(F.col(column).alias("text")).where("text is not null").distinct()
    places = F.sequence(F.lit(1), F.length("text"))
    without = F.transform(places, lambda i: F.concat(F.substring("text", F.lit(1), i - 1), F.substring("text", i + 1, F.length("text"))))
    left_out = distinct.where(F.length("text") > 0).select("text", F.posexplode(without).alias("place", "rest"))
    # Remainders are many times the texts, which size estimates don't see: they must never be broadcast.
    inserted = left_out.join(distinct.select(F.col("text").alias("other")).hint("merge"), F.col("rest") == F.col("other"))
    same_rest = left_out.select(F.col("text").alias("other"), "place", "rest")
    replaced = left_out.join(same_rest.hint("merge"), ["place", "rest"]).where("text < other")
    pairs = inserted.select("text", "other").unionByName(replaced.select("text", "other"))
    return pairs.select(F.least("text", "other").alias("text_1"), F.greatest("text", "other").alias("text_2")).distinct()
