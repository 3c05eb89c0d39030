"""Packing documents into token sequences of one length, with little padding.

A document's tokens end with an end token.  They are cut into pieces of the full length,
and the rest is a piece of its own.  Full pieces are sequences by themselves.  For the others
Spark counts how many there are of each size class, a cutting-stock program over those
counts says which classes share a sequence how often, and each piece finds its sequence from
its rank in its class.  Only the counts reach the driver: one number for each class.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crmlake.session import new_run_dir, write_table
from llm.cutting_stock import fill_bins
from llm.tokens import encoder

LENGTH = 1024
STEP = 4  # sizes are rounded up to a multiple of it for the program
CELL = 1000  # pieces ranked together

_PIECES = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"


def cut_pieces(docs: DataFrame, tokenizer: str, *, length: int = LENGTH, end_id: int = 0, keep_ids: bool = False) -> DataFrame:
    """One row for each piece of each document; ``ids`` has its tokens if they are kept."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.concatenate([*encode(text.as_py() or ""), [end_id]]).astype("<u4")
                for start in range(0, len(ids), length):
                    piece = ids[start : start + length]
                    row = (doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(ids))
                    rows.append((*row, piece.astype(np.int32)) if keep_ids else row)
            names = [f.split()[0] for f in _PIECES.split(", ")] + ["ids"] * keep_ids
            types = [pa.int64()] * 5 + [pa.list_(pa.int32())] * keep_ids
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return docs.select("doc_id", "text").mapInArrow(cut, _PIECES + ", ids array<int>" * keep_ids)


def pack(docs: DataFrame, tokenizer: str, *, length: int = LENGTH, end_id: int = 0, keep_ids: bool = False) -> DataFrame:
    """Every piece of every row of ``docs`` with its place: ``sequence_id`` and ``offset``.

    A null text counts as empty and is its end token alone.  Rows that repeat are packed as
    often as they occur.  Sequences are numbered from 0.
    """
    spark = docs.sparkSession
    pieces = write_table(cut_pieces(docs, tokenizer, length=length, end_id=end_id, keep_ids=keep_ids), new_run_dir(spark, "packing"))
    size_class = F.ceil(F.col("length") / STEP).cast("int")
    classed = pieces.withColumn("_class", size_class)
    counts = {r["_class"]: r["count"] for r in classed.groupBy("_class").count().collect()}

    # Which ranks of a class lie in which sequences: one row for each pattern and class.
    demand = [counts.get(i + 1, 0) for i in range(length // STEP)]
    ranges, taken, sequences = [], dict.fromkeys(counts, 0), 0
    for uses, pattern in fill_bins(np.array(demand), length // STEP):
        for size, n in pattern.items():
            ranges.append((size, taken[size], taken[size] + uses * n, n, sequences))
            taken[size] += uses * n
        sequences += uses
    places = spark.createDataFrame(ranges, "_class int, _from bigint, _to bigint, _each bigint, _first bigint")

    # Ranks within a class: cells are ranked apart, then moved behind the cells before.
    cells = spark.createDataFrame([(c, 1 + n // CELL) for c, n in counts.items()], "_class int, _cells bigint")
    celled = classed.join(F.broadcast(cells), "_class").withColumn("_cell", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), "_cells"))
    before = Window.partitionBy("_class").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    moved = celled.groupBy("_class", "_cell").agg(F.count("*").alias("_n")).select(
        "_class", "_cell", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")
    )
    in_cell = F.row_number().over(Window.partitionBy("_class", "_cell").orderBy("doc_id", "start", "ids_crc32"))
    ranked = celled.withColumn("_rank", in_cell - 1).join(moved, ["_class", "_cell"]).withColumn("_rank", F.col("_rank") + F.col("_before"))
    placed = ranked.join(F.broadcast(places), "_class").where("_rank >= _from and _rank < _to")
    sequence = F.col("_first") + F.floor((F.col("_rank") - F.col("_from")) / F.col("_each"))
    in_sequence = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "_class", "_rank")
    offset = F.coalesce(F.sum("length").over(in_sequence.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return placed.withColumn("sequence_id", sequence).select(*pieces.columns, "sequence_id", offset.alias("offset"))
