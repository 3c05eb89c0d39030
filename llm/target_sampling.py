"""Drawing documents that resemble a target: importance resampling on hashed n-grams.

The features of a text are its words and pairs of neighbouring words.  Each falls into one
of a fixed number of buckets by its CRC-32.  Spark counts the buckets over all documents and
over all target texts; a bucket that the target has relatively more often gains weight.  A
document's weight is the mean gain of its features.  Random noise with a Gumbel distribution
is added, so taking the highest scores draws documents in proportion to their importance,
without putting any back.

Most features repeat, so each is hashed once for a slice of texts: distinct features of equal
length form a two-dimensional byte array, and all their checksums advance column by column.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crmlake.session import new_run_dir, write_table
from llm.words import LOWER_CASE, slices, split_words, sums

BUCKETS = 10_000
PERCENT = 25  # of the documents that are long enough
MIN_WORDS = 20
SEED = 7
LONG = 512  # bytes; the few longer features are hashed one by one

_POLYNOMIAL = 0xEDB88320
_CELLS = 1 << 20  # bytes of a two-dimensional array

#: Words are runs of digits, letters and characters beyond ASCII.
_GAP = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(_POLYNOMIAL), table >> 1)
    return table


_CRC = _crc_table()


def checksums(features: pa.Array) -> np.ndarray:
    """CRC-32 of each of the byte strings, those of equal length together."""
    bounds = np.frombuffer(features.buffers()[1], np.int64, len(features) + 1, features.offset * 8)
    data = np.frombuffer(features.buffers()[2], np.uint8) if len(features) and features.buffers()[2] else np.zeros(0, np.uint8)
    lengths = np.diff(bounds)
    found = np.empty(len(features), np.uint32)
    for at in np.flatnonzero(lengths > LONG):
        found[at] = zlib.crc32(data[bounds[at] : bounds[at + 1]])
    short = np.flatnonzero(lengths <= LONG)
    order = short[np.argsort(lengths[short], kind="stable")]
    for group in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
        length = int(lengths[group[0]]) if len(group) else 0
        rows = max(1, _CELLS // max(1, length))
        for i in range(0, len(group), rows):
            some = group[i : i + rows]
            columns = data[np.arange(length)[:, None] + bounds[some]]
            crc = np.full(len(some), 0xFFFFFFFF, np.uint32)
            for column in columns:
                crc = _CRC[(crc ^ column) & np.uint32(0xFF)] ^ (crc >> np.uint32(8))
            found[some] = ~crc
    return found


def _buckets(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each text's words begin, and the buckets of all words and pairs.

    The pair at a text's last word, which has no next word there, has the bucket -1.
    """
    words = split_words(texts, _GAP)
    if not len(words.start):
        return words.first, np.zeros(0, np.int64), np.zeros(0, np.int64)
    coded = words.strings(LOWER_CASE).dictionary_encode()
    distinct, own = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
    paired = np.ones(len(own), bool)
    paired[words.first[1:][np.diff(words.first) > 0] - 1] = False
    left = np.flatnonzero(paired)
    pairs = pa.array(own[left] * len(distinct) + own[left + 1]).dictionary_encode()
    first, second = np.divmod(pairs.dictionary.to_numpy(), len(distinct))
    joined = pc.binary_join_element_wise(distinct.take(pa.array(first)), distinct.take(pa.array(second)), pa.scalar(b" ", pa.large_binary()))
    of_pair = np.full(len(own), -1, np.int64)
    of_pair[left] = (checksums(joined) % buckets)[pairs.indices.to_numpy()]
    return words.first, (checksums(distinct) % buckets).astype(np.int64)[own], of_pair


def count_buckets(texts: DataFrame, *, text: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in slices(batch):
                _, words, pairs = _buckets(part.column("text"), buckets)
                total += np.bincount(words, minlength=buckets) + np.bincount(pairs[pairs >= 0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(total[used])], ["bucket", "n"])

    counted = texts.select(F.col(text).alias("text")).mapInArrow(count, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n"))
    totals = np.zeros(buckets, np.int64)
    for bucket, n in counted.collect():  # a row for each bucket at most
        totals[bucket] = n
    return totals


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the source."""
    s, t, n = int(source.sum()), int(target.sum()), len(source)
    return np.array([math.floor(1000 * math.log((b + 1) * (s + n) / ((a + 1) * (t + n)))) for a, b in zip(source.tolist(), target.tolist())], np.int64)


def _weigh(gain: np.ndarray):
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                first, words, pairs = _buckets(part.column("text"), len(gain))
                total = sums(gain[words] + np.where(pairs >= 0, gain[pairs], 0), first)
                n_words = np.diff(first).astype(np.int64)
                features = np.maximum(2 * n_words - 1, 0)
                columns = [part.column("doc_id"), pa.array(n_words), pa.array(features), pa.array(total // np.maximum(features, 1))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_features", "weight"])

    return weigh


def rank_documents(docs: DataFrame, target: DataFrame, *, percent: int = PERCENT, min_words: int = MIN_WORDS, buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """Every row of ``docs`` with its weight, its score and, if drawn, its rank from 1.

    Returns ``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank``.  Of the
    rows with at least ``min_words`` words, ``percent`` per cent with the highest scores are
    drawn, equal scores in order of ``doc_id``.  A null or empty text has no features and
    the weight 0.  With an empty target or no long rows the result is defined in the same way.
    """
    spark = docs.sparkSession
    gain = gains(count_buckets(docs, buckets=buckets), count_buckets(target, buckets=buckets))
    weighed = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(_weigh(gain), "doc_id bigint, n_words bigint, n_features bigint, weight bigint")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    scored = weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))))
    scored = write_table(scored, new_run_dir(spark, "target_sampling"))

    # Scores are whole numbers in a narrow range, so a count for each of them is a small table
    # and says how many rows stand before a score.
    long_enough = F.col("n_words") >= min_words
    counts = sorted(scored.where(long_enough).groupBy("score").count().collect(), reverse=True)
    wanted, before, ahead = percent * sum(n for _, n in counts) // 100, 0, []
    for score, n in counts:
        if before >= wanted:
            break
        ahead.append((score, before))
        before += n
    if not ahead:
        return scored.withColumn("rank", F.lit(None).cast("bigint"))
    lowest = ahead[-1][0]
    near = scored.where(long_enough & (F.col("score") >= lowest)).join(F.broadcast(spark.createDataFrame(ahead, "score bigint, _before bigint")), "score")
    rank = F.col("_before") + F.row_number().over(Window.partitionBy("score").orderBy("doc_id", "n_features", "weight"))
    drawn = near.withColumn("rank", F.when(rank <= wanted, rank)).select(*scored.columns, "rank")
    return drawn.unionByName(scored.where(~long_enough | (F.col("score") < lowest)).withColumn("rank", F.lit(None).cast("bigint")))


def resample(docs: DataFrame, target: DataFrame, **settings) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is drawn; their columns stay as they are."""
    drawn = rank_documents(docs, target, **settings).where("rank is not null").select("doc_id").distinct()
    return docs.join(drawn, "doc_id", "left_semi").select(docs.columns)
