"""Quality rules: basic counts of each text, and lines that a host repeats.

Sites repeat menus, notices and licence lines in many of their documents.  Each line is
normalised (A-Z in lower case, digits as 0, white space dropped) and hashed, and Spark
counts in how many different texts of the same host it stands.  From a fixed number on,
whatever the size of the host, the line is common: the document with the smallest id keeps
it, all others lose it.  A document that loses too large a part of its words is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmlake.session import new_run_dir, write_table
from llm.text_statistics import base_counts, split_lines
from llm.words import EXACT, LOOSE, mix, slices, split_words

MIN_WORDS = 50  # a text with fewer words fails
MAX_REPEATED_PERCENT = 50  # a text with more of its words in repeated windows fails
MIN_DOCUMENTS = 10  # a common line stands in at least so many different texts of its host
MAX_LOST = 0.5  # a document that loses a larger part of its words is rejected

_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_LINES = "array<struct<at:int,line:bigint,words:int>>"


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            words = split_words(part.column("text"))
            counts = base_counts(words, words.hashes(EXACT))
            lines = split_lines(words)
            length = np.diff(lines.bounds)
            place = np.arange(len(words.start)) - np.repeat(lines.bounds[:-1], length)
            keyed = mix(words.hashes(LOOSE) + np.uint64(0x9E3779B97F4A7C15) * place.astype(np.uint64))
            keys = np.add.reduceat(keyed, lines.bounds[:-1]) if len(length) else keyed
            items = pa.StructArray.from_arrays(
                [pa.array(lines.at.astype(np.int32)), pa.array(keys.view(np.int64)), pa.array(length.astype(np.int32))],
                ["at", "line", "words"],
            )
            starts = np.searchsorted(lines.text, np.arange(part.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("host"), part.column("text_key")]
                + [pa.array(counts[c]) for c in _COUNTS]
                + [pa.ListArray.from_arrays(pa.array(starts), items)],
                ["doc_id", "host", "text_key", *_COUNTS, "lines"],
            )


def text_key(text: str = "text"):
    """Tells rows apart that share a document id, where ids repeat."""
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def check_quality(docs: DataFrame, *, host: str = "source", min_documents: int = MIN_DOCUMENTS, max_lost: float = MAX_LOST) -> DataFrame:
    """The counts and the verdict of every row of ``docs`` (``doc_id``, ``text``, ``host``).

    Returns ``doc_id``, ``text_key``, ``host``, the five counts, ``lost_words``, ``common_lines``
    (numbers of the lines lost, from 0), ``base_failed`` and ``kept``.
    A null or empty text has no words and fails; a null host counts as the host ''.
    Repeated rows are judged alike, and exact copies count as one text.
    """
    spark = docs.sparkSession
    narrow = docs.select("doc_id", F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"), text_key().alias("text_key"), "text")
    schema = "doc_id bigint, host string, text_key bigint, " + ", ".join(f"{c} bigint" for c in _COUNTS) + f", lines {_LINES}"
    read = narrow.mapInArrow(_read, schema).withColumn("row", F.monotonically_increasing_id())
    read = write_table(read, new_run_dir(spark, "quality_rules"))

    lines = read.select("row", "doc_id", "host", "text_key", F.explode("lines").alias("item")).select(
        "row", "doc_id", "host", "text_key", "item.at", "item.line", "item.words"
    )
    common = (
        lines.groupBy("host", "line", "text_key").agg(F.min("doc_id").alias("keeper"))
        .groupBy("host", "line").agg(F.count("*").alias("n"), F.min("keeper").alias("keeper"))
        .where(F.col("n") >= min_documents)
        .select("host", "line", "keeper")
    )
    lost = (
        lines.join(common, ["host", "line"])
        .where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy("row").agg(F.sum("words").alias("lost_words"), F.sort_array(F.collect_list("at")).alias("common_lines"))
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (
        read.drop("lines").join(lost, "row", "left").drop("row")
        .withColumns({"lost_words": F.coalesce("lost_words", F.lit(0)), "common_lines": F.coalesce("common_lines", F.array().cast("array<int>")), "base_failed": failed})
        .withColumn("kept", ~F.col("base_failed") & (F.col("lost_words") <= max_lost * F.col("n_words")))
    )


def keep_good(docs: DataFrame, *, host: str = "source", **limits) -> DataFrame:
    """The rows of ``docs`` that pass, without their common lines; other columns stay."""
    checked = check_quality(docs, host=host, **limits).where("kept")
    checked = checked.select("doc_id", "text_key", "host", "common_lines").dropDuplicates(["doc_id", "text_key", "host"])
    # The row travels in one struct, so none of its columns can clash with those used here.
    rows = docs.select(
        F.struct(*docs.columns).alias("row"),
        F.col("doc_id").alias("id"),
        text_key().alias("key"),
        F.coalesce(F.col(host).cast("string"), F.lit("")).alias("of"),
    )
    joined = rows.join(checked, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("key") == F.col("text_key")) & (F.col("of") == F.col("host")))
    left = F.filter(F.split("row.text", "\n", -1), lambda line, i: ~F.array_contains("common_lines", i))
    text = F.when(F.size("common_lines") > 0, F.concat_ws("\n", left)).otherwise(F.col("row.text"))
    return joined.select(*(text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))
