"""Exact search for the vectors with the largest inner products, as a Voronoi join.

Every vector belongs to the cell of its nearest pivot.  A cell is summed up by its size, its
radius and the distances of its innermost vectors from the pivot ``p``.  The product of a query
``q`` and a vector at distance ``d`` from ``p`` lies within ``|q| * d`` of ``q . p``.  So the
innermost vectors of all cells give a product that the query's best can't fall below, and it
is sent only to cells that may reach it.  Of a cell only the vectors that lie far enough out for
one of its queries are sent.  Both meet in blocks, and the best of all blocks are merged.

The fewer directions the vectors spread in, the more cells a query can leave out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crmlake.session import new_run_dir, write_table

SCALE = 256  # components become whole numbers of this fraction
GROUP = 10_000  # queries in a block
BLOCK = 20_000  # vectors in a block
CELL = 1000  # vectors for each pivot
PIVOTS = 256  # at most


def whole_vectors(vectors: DataFrame, *, key: str = "vec_id", vector: str = "embedding", scale: int = SCALE) -> DataFrame:
    """``id`` and ``v``, whole numbers; without vectors that are null or have a component that is null or not finite.

    Vectors whose length isn't the most frequent one are left out too.
    """
    x = F.col("v")
    fine = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    valid = vectors.select(F.col(key).cast("bigint").alias("id"), F.col(vector).cast("array<double>").alias("v")).where(x.isNotNull() & (F.size(x) > 0) & fine)
    sizes = valid.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    whole = F.transform(x, lambda c: F.floor(c * scale).cast("double"))
    return valid.where(F.size("v") == (sizes["n"] if sizes else 0)).select("id", whole.alias("v"))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1)


def _few_rows(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(0, batch.num_rows, rows):
            yield batch.slice(i, rows)


def meeting_rows(vectors: DataFrame, queries: DataFrame, *, k: int = 5) -> tuple[DataFrame, DataFrame] | None:
    """The queries and the vectors that must meet to find the best ``k``, or None without vectors.

    Both have ``id``, ``v`` and the keys of the group to meet in: ``cell``, ``part`` and ``block``.
    """
    spark = vectors.sparkSession
    found = vectors.orderBy(F.xxhash64("id"), "id").limit(min(PIVOTS, 1 + vectors.count() // CELL)).toArrow()
    if not found.num_rows:
        return None
    pivots = np.unique(_matrix(found.column("v")), axis=0)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                v = _matrix(batch.column("v"))
                cell = ((pivots**2).sum(axis=1) - 2 * v @ pivots.T).argmin(axis=1)
                away = np.linalg.norm(v - pivots[cell], axis=1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell.astype(np.int32)), pa.array(away)], ["id", "v", "cell", "away"])

    placed = vectors.select("id", "v").mapInArrow(place, "id bigint, v array<double>, cell int, away double")
    placed = write_table(placed, new_run_dir(spark, "nearest_vectors"))
    size, radius = np.zeros(len(pivots), np.int64), np.full(len(pivots), -np.inf)
    for r in placed.groupBy("cell").agg(F.count("*").alias("n"), F.max("away").alias("away")).collect():
        size[r["cell"]], radius[r["cell"]] = r["n"], r["away"]
    # One more than k, as the query itself may be among them.
    place_in_cell = F.row_number().over(Window.partitionBy("cell").orderBy("away"))
    inner = placed.select("id", "cell", "away", place_in_cell.alias("n")).where(F.col("n") <= k + 1).collect()
    inner_id, inner_cell, inner_away = (np.array([r[c] for r in inner]) for c in ("id", "cell", "away"))

    def reach(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The cells that each query needs, and how far out its best vectors lie there at least."""
        q = _matrix(batch.column("v"))
        centre, length = q @ pivots.T, np.linalg.norm(q, axis=1)[:, None]
        sure = np.full(length.shape, -np.inf)
        if len(inner) >= k:
            products = centre[:, inner_cell] - length * inner_away
            products[batch.column("id").to_numpy()[:, None] == inner_id] = -np.inf
            sure = np.partition(products, -k, axis=1)[:, -k:][:, :1]
            sure -= 1e-6 * (1 + np.abs(sure))
        away = np.where(length > 0, (sure - centre) / np.maximum(length, 1e-9), -np.inf)
        row, cell = np.nonzero(away <= radius)
        return row, cell, away[row, cell]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few_rows(batches):
            _, cell, away = reach(batch)
            yield pa.RecordBatch.from_arrays([pa.array(cell.astype(np.int32)), pa.array(away)], ["cell", "away"])

    asking, least = np.zeros(len(pivots), np.int64), np.full(len(pivots), np.inf)
    needs = queries.select("id", "v").mapInArrow(count, "cell int, away double")
    for r in needs.groupBy("cell").agg(F.count("*").alias("n"), F.min("away").alias("away")).collect():
        asking[r["cell"]], least[r["cell"]] = r["n"], r["away"]

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few_rows(batches):
            row, cell, _ = reach(batch)
            for i in range(0, len(row), BLOCK):
                some = pa.array(row[i : i + BLOCK])
                columns = [batch.column("id").take(some), batch.column("v").take(some), pa.array(cell[i : i + BLOCK].astype(np.int32))]
                yield pa.RecordBatch.from_arrays(columns, ["id", "v", "cell"])

    def of_cell(values: np.ndarray) -> Column:
        return F.element_at(F.array(*(F.lit(x) for x in values.tolist())), F.col("cell") + 1)

    # Queries and vectors of a cell are dealt to parts and blocks, and each part meets each block.
    parts, blocks = of_cell(1 + asking // GROUP), of_cell(1 + size // BLOCK)
    dealt = F.xxhash64("id")
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), n - 1))
    asked = queries.select("id", "v").mapInArrow(send, "id bigint, v array<double>, cell int")
    asked = asked.select("id", "v", "cell", F.pmod(dealt, parts).alias("part"), every(blocks).alias("block"))
    sent = placed.where(F.col("away") >= of_cell(least)).select("id", "v", "cell", every(parts).alias("part"), F.pmod(dealt, blocks).alias("block"))
    return asked, sent


def nearest(vectors: DataFrame, queries: DataFrame, *, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, but for itself.

    Both tables have ``id`` and ``v``.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``; ties go to the smaller id, and a query has fewer rows if there are fewer vectors.
    """
    empty = "query_id bigint, rank int, vec_id bigint, score bigint"
    rows = meeting_rows(vectors, queries, k=k)
    if rows is None:
        return vectors.sparkSession.createDataFrame([], empty)
    asked, sent = rows

    def solve(left: pa.Table, right: pa.Table) -> pa.Table:
        query, rank, vector, score = np.zeros((4, 0), np.int64)
        if left.num_rows and right.num_rows:
            q, v = left.column("id").to_numpy(), right.column("id").to_numpy()
            x, y = _matrix(left.column("v")), _matrix(right.column("v"))
            found = [_best(q[i : i + 256], v, x[i : i + 256] @ y.T, k) for i in range(0, len(q), 256)]
            query, rank, vector, score = np.concatenate(found, axis=1)
        return pa.table({"query_id": query, "rank": rank.astype(np.int32), "vec_id": vector, "score": score})

    keys = ["cell", "part", "block"]
    solved = asked.groupBy(*keys).cogroup(sent.groupBy(*keys)).applyInArrow(solve, empty)
    merged = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return solved.withColumn("rank", F.row_number().over(merged)).where(F.col("rank") <= k)


def _best(q: np.ndarray, v: np.ndarray, products: np.ndarray, k: int) -> np.ndarray:
    """Query, rank, vector and product of the best ``k`` in each row, ties to the smaller id."""
    products[q[:, None] == v] = -np.inf
    last = max(0, products.shape[1] - k)
    limit = np.partition(products, last, axis=1)[:, last]
    row, column = np.nonzero((products >= limit[:, None]) & np.isfinite(products))
    score = products[row, column]
    order = np.lexsort((v[column], -score, row))
    row, column, score = row[order], column[order], score[order]
    rank = np.arange(len(row)) - np.searchsorted(row, row) + 1
    keep = rank <= k
    return np.stack([q[row], rank, v[column], score.astype(np.int64)])[:, keep]
