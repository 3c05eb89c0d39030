"""Mixing sources to target weights, by capped water-filling.

Each source has a weight and a size in words.  Its target is its weighted share of the
total, but at most ``max_epochs`` times its size; what sources at that cap can't take is
shared among the others by weight, until no target is above its cap.

A source with the target 2.4 times its size takes each document twice and a part of them a
third time.  That part is a systematic sample in order of size: documents are ranked by
size within cells of about ``CELL`` rows, and every rank at which the running share passes
a whole number is taken.  So the words taken come near the target even where few documents
hold most of the words, no task sorts a whole source, and a rerun takes the same documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CELL = 1000


def word_count(text: str = "text") -> Column:
    """Number of runs of characters other than white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def fill(sizes: list[float], weights: list[float], max_epochs: float, total: float) -> list[float]:
    """Targets that share ``total`` by weight, each at most ``max_epochs`` times its size.

    If all sources together can't reach the total, each stops at its cap.
    """
    targets = [0.0] * len(sizes)
    free = {i for i, size in enumerate(sizes) if size > 0}
    left = float(total)
    while free:
        share = left / sum(weights[i] for i in free)
        over = {i for i in free if weights[i] * share >= max_epochs * sizes[i]}
        for i in over or free:
            targets[i] = max_epochs * sizes[i] if over else weights[i] * share
        if not over:
            break
        left -= sum(targets[i] for i in over)
        free -= over
    return targets


_ADDED = ["size", "source_size", "target", "repeats", "taken"]


def plan_mix(docs: DataFrame, *, source: str = "source", **settings) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target``, ``repeats`` and ``taken`` added.

    ``weights`` go to the sources in order of their names by code point, null last, and
    begin again when there are more sources.  ``repeats`` says how often the mix holds the
    row (0: not at all) and ``taken`` is that times its size.  Rows without words take
    nothing.  Columns of ``docs`` with the added names are replaced.  Equal rows may be taken a different number of times.
    """
    kept = [c for c in docs.columns if c not in _ADDED]
    # The row travels in one struct, so none of its columns can clash with those used here.
    rows = docs.select("doc_id", "text", F.col(source).alias("source"), F.struct(*(c for c in kept if c != "text")).alias("row"))
    columns = (F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in kept)
    return _plan(rows, **settings).select(*columns, *_ADDED)


def _plan(docs: DataFrame, *, weights: tuple[float, ...] = (5, 2, 1), max_epochs: float = 3, seed: int = 0) -> DataFrame:
    """``plan_mix`` for rows of ``doc_id``, ``text``, ``source`` and one more column."""
    spark = docs.sparkSession
    sized = docs.withColumn("size", word_count())
    # One row per source: a mix has a weight for each, so these are few.
    totals = sorted(
        sized.groupBy(F.col("source").alias("name")).agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect(),
        key=lambda r: (r["name"] is None, r["name"] or ""),
    )
    sizes = [r["size"] for r in totals]
    targets = fill(sizes, [weights[i % len(weights)] for i in range(len(totals))], max_epochs, sum(sizes))
    plan = spark.createDataFrame(
        [(r["name"], r["size"], t, 1 + r["rows"] // CELL) for r, t in zip(totals, targets)],
        "_name string, source_size bigint, target double, _cells bigint",
    )
    joined = sized.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("_name"))).drop("_name")
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    key = F.xxhash64(F.lit(seed), "doc_id")
    cells = joined.withColumns({"_ratio": ratio, "_key": key, "_cell": F.pmod(key, F.col("_cells"))})
    rank = F.row_number().over(Window.partitionBy("source", "_cell").orderBy("size", "_key"))
    begin = F.pmod(F.xxhash64(F.lit(seed), "source", "_cell"), F.lit(1 << 20)) / F.lit(1 << 20)
    part = F.col("_ratio") - F.floor("_ratio")
    again = F.floor(begin + rank * part) - F.floor(begin + (rank - 1) * part)
    repeats = F.when(F.col("size") > 0, F.floor("_ratio") + again).otherwise(0).cast("int")
    return (
        cells.withColumn("repeats", repeats)
        .withColumn("taken", F.col("size") * F.col("repeats"))
        .drop("_ratio", "_key", "_cell", "_cells")
    )


def mix_sources(docs: DataFrame, *, source: str = "source", **settings) -> DataFrame:
    """The rows of the mix, each as often as it is taken, with the columns of ``docs``."""
    rows = docs.select("doc_id", "text", F.col(source).alias("source"), F.struct(*(c for c in docs.columns if c != "text")).alias("row"))
    taken = _plan(rows, **settings).where("repeats > 0")
    copies = taken.select("text", "row", F.explode(F.array_repeat(F.lit(0), F.col("repeats"))))
    return copies.select(*(F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))
