"""Near duplicates: documents whose sets of five-word shingles have a Jaccard index of 0.75.

Texts with the same set form one class, so exact copies cost nothing more.  Between classes:

1. *Repeated shingles.*  Spark deals the shingles of all classes out by hash and keeps those
   that at least two classes have, with their number of classes.  A class can only be linked
   if three quarters of its shingles are repeated ones, which leaves few classes.
2. *Token-combination prefixes.*  Shingles are ordered from rare to frequent.  Two linked
   classes share a shingle within short prefixes of that order, and ``1 + m`` shingles if the
   prefixes are ``m`` longer.  Rare shingles are indexed one by one.  Frequent ones are dealt
   to ``m`` groups and indexed in pairs from the same group: two classes that share ``1 + m``
   frequent shingles share two in some group.
3. *Verification.*  Within the classes of an index entry, all are compared with the first and
   the last one instead of each with each.  Entries whose classes are then still in several
   components are compared in blocks, by products of 0/1 matrices, so no link is missed.

Shingles are 48-bit hashes; two different ones of a pair of texts are equal with a chance of
less than one in a million.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmlake.operators.graph import connected_components
from crmlake.session import new_run_dir, write_table
from llm.words import LOWER, mix, slices, split_words, windows

SIZE = 5  # words in a shingle
PERCENT = 75  # least Jaccard index of a link
FREQUENT = 64  # a shingle that more classes have is frequent
BLOCK = 500  # classes compared together
POSTINGS = 1_000_000  # shingles dealt to one bucket, which bounds a task's memory

_LOW = np.uint64((1 << 48) - 1)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct shingles of each text; a shorter text is one shingle as a whole."""
    words = split_words(texts)
    hashes = words.hashes(LOWER)
    for i, j in itertools.pairwise(words.first):
        yield np.unique(windows(hashes[i:j], max(1, min(SIZE, j - i))) & _LOW)


def _class_of(shingles: np.ndarray) -> int | None:
    """One number for a set, the same for equal sets."""
    if not len(shingles):
        return None
    return int(mix(np.array([mix(shingles + np.uint64(1)).sum() + np.uint64(len(shingles))])).view(np.int64)[0])


def _classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            found = [(len(s), _class_of(s)) for s in shingle_sets(part.column("text"))]
            sizes, keys = zip(*found)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64())], ["doc_id", "n_shingles", "class"]
            )


def _deal(buckets: int):
    """Rows of (bucket, shingles, classes, how many of the shingles each class has)."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = {}
            for part in slices(batch):
                for s in shingle_sets(part.column("text")):
                    if len(s):
                        sets.setdefault(_class_of(s), s)
            if not sets:
                continue
            classes = np.array(list(sets), np.int64)
            shingles = np.concatenate(list(sets.values()))
            owner = np.repeat(np.arange(len(classes)), [len(s) for s in sets.values()])
            bucket = (shingles % np.uint64(buckets)).astype(np.uint32)
            order = np.argsort(bucket, kind="stable")
            bounds = np.searchsorted(bucket[order], np.arange(buckets + 1))
            rows = []
            for b in np.flatnonzero(np.diff(bounds)):
                at = order[bounds[b] : bounds[b + 1]]
                own, counts = np.unique(owner[at], return_counts=True)
                s = shingles[at]
                rows.append((b, s.astype("<u4").tobytes(), (s >> np.uint64(32)).astype("<u2").tobytes(), classes[own].tobytes(), counts.astype("<u4").tobytes()))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int32()] + [pa.binary()] * 4)]
            yield pa.RecordBatch.from_arrays(columns, ["bucket", "low", "high", "classes", "counts"])

    return deal


def _repeated(table: pa.Table) -> pa.Table:
    """The shingles of a bucket that several classes have, once for each class."""

    def join(name: str, kind: str | type) -> np.ndarray:
        return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)

    shingles = join("low", "<u4") | join("high", "<u2").astype(np.uint64) << np.uint64(32)
    classes = np.repeat(join("classes", np.int64), join("counts", "<u4"))
    order = np.lexsort((classes, shingles))
    shingles, classes = shingles[order], classes[order]
    new = np.ones(len(order), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (classes[1:] != classes[:-1])
    shingles, classes = shingles[new], classes[new]
    _, counts = np.unique(shingles, return_counts=True)
    spread = np.repeat(counts, counts)
    kept = spread > 1
    return pa.table({"class": classes[kept], "shingle": shingles[kept].astype(np.int64), "spread": spread[kept].astype(np.int32)})


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index entries of each class, from its repeated shingles in order from rare to frequent."""
    for batch in batches:
        owners, keys = [], []
        for key, n, spread, shingles in zip(*(batch.column(c) for c in ("class", "n_shingles", "spreads", "shingles"))):
            n = n.as_py()
            spread, shingles = spread.values.to_numpy(), shingles.values.to_numpy().astype(np.uint64)
            unique = n - len(shingles)
            base = n - -(-PERCENT * n // 100) + 1 - unique  # prefix, less the shingles that only this class has
            found, level = [], int(np.log(n) / np.log(100 / PERCENT) + 1e-9)
            # Linked classes are at the same or at neighbouring levels of size.
            for at in (level, level + 1):
                groups = int((100 / PERCENT) ** (at - 1) / 8)
                length = max(0, base + groups)
                prefix, often = shingles[:length], spread[:length] > FREQUENT
                if not groups:
                    found.append(mix(prefix))
                    continue
                found.append(mix(prefix[~often]))
                frequent = mix(prefix[often])
                group = frequent % np.uint64(groups)
                order = np.lexsort((frequent, group))
                frequent, group = frequent[order], group[order]
                for step in range(1, len(frequent)):
                    same = group[step:] == group[:-step]
                    if not same.any():
                        break
                    found.append(mix(frequent[:-step][same] * np.uint64(3) + frequent[step:][same] + np.uint64(at)))
            found = np.unique(np.concatenate(found))
            owners.append(np.full(len(found), key.as_py(), np.int64))
            keys.append(found.view(np.int64))
        if owners:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(owners)), pa.array(np.concatenate(keys))], ["class", "entry"])


def _links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the ``pairs`` (``a``, ``b``) whose sets are similar enough."""
    a = sets.select(F.col("class").alias("a"), F.col("n_shingles").alias("n_a"), F.col("shingles").alias("s_a"))
    b = sets.select(F.col("class").alias("b"), F.col("n_shingles").alias("n_b"), F.col("shingles").alias("s_b"))
    both = F.size(F.array_intersect("s_a", "s_b"))
    similar = 100 * both >= PERCENT * (F.col("n_a") + F.col("n_b") - both)
    return pairs.join(a, "a").join(b, "b").where(_sizes_fit("n_a", "n_b")).where(similar).select("a", "b")


def _sizes_fit(a: str, b: str) -> Column:
    return 100 * F.least(a, b) >= PERCENT * F.greatest(a, b)


def _linked_classes(docs: DataFrame, classes: DataFrame, folder: str) -> DataFrame:
    """Component of every class that is linked to another one: ``node``, ``component``."""
    spark = docs.sparkSession
    distinct = classes.where("class is not null").groupBy("class").agg(F.first("n_shingles").alias("n_shingles"))
    total = distinct.agg(F.sum("n_shingles")).first()[0] or 0
    buckets = max(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), total // POSTINGS)
    dealt = docs.select("text").mapInArrow(_deal(buckets), "bucket int, low binary, high binary, classes binary, counts binary")
    repeated = dealt.groupBy("bucket").applyInArrow(_repeated, "class bigint, shingle bigint, spread int")
    sets = (
        repeated.groupBy("class").agg(F.sort_array(F.collect_list(F.struct("spread", "shingle"))).alias("found"))
        .join(distinct, "class")
        .where(100 * F.size("found") >= PERCENT * F.col("n_shingles"))
        .select("class", "n_shingles", F.col("found.spread").alias("spreads"), F.col("found.shingle").alias("shingles"))
    )
    sets = write_table(sets, f"{folder}/sets")
    entries = sets.mapInArrow(_entries, "class bigint, entry bigint")
    ends = entries.groupBy("entry").agg(F.min("class").alias("first"), F.max("class").alias("last")).where("first != last")
    entries = write_table(entries.join(ends, "entry"), f"{folder}/entries")

    pairs = entries.select(F.col("class").alias("a"), F.explode(F.array("first", "last")).alias("b")).where("a != b").distinct()
    links = write_table(_links(pairs, sets), f"{folder}/links")
    known = connected_components(links, "a", "b")

    # Entries that still hold several components.
    part = entries.select("entry", "class").join(known, F.col("class") == F.col("node"), "left").select(
        "entry", "class", F.coalesce("component", "class").alias("part")
    )
    counted = part.groupBy("entry").agg(F.count("*").alias("n"), F.min("part").alias("low"), F.max("part").alias("high"))
    unsettled = write_table(part.join(counted.where("low != high"), "entry").select("entry", "class", "part", "n"), f"{folder}/unsettled")
    more = write_table(_joined_parts(unsettled, sets), f"{folder}/more_links")
    return connected_components(links.unionByName(more), "a", "b") if more.take(1) else known


def _joined_parts(unsettled: DataFrame, sets: DataFrame) -> DataFrame:
    """Components (``a``, ``b``) that have a link, found by comparing blocks of classes.

    A class belongs to the block of its largest entry, which is split where it is large.  Two
    blocks are compared if an entry has classes of both, so every pair that shares an entry is
    looked at once, and each class is sent once for each other block instead of each pair.
    """
    home = unsettled.groupBy("class", "part").agg(F.max(F.struct("n", "entry")).alias("home"))
    salt = F.pmod(F.xxhash64("class"), 1 + F.floor(F.col("home.n") / BLOCK))
    members = home.select("class", "part", F.xxhash64("home.entry", salt).alias("block"))
    present = unsettled.select("entry", "class").join(members, "class").select("entry", "block").distinct()
    tiles = present.join(present.withColumnRenamed("block", "other"), "entry").where("block <= other").select("block", "other").distinct()
    full = members.join(sets.select("class", "n_shingles", "shingles"), "class").drop("class")
    left = tiles.join(full, "block")
    right = tiles.join(full.withColumnRenamed("block", "other"), "other").select(left.columns)
    right = right.toDF(*(f"{c}_2" for c in right.columns))
    return left.groupBy("block", "other").cogroup(right.groupBy("block_2", "other_2")).applyInArrow(_compare, "a bigint, b bigint")


def _compare(left: pa.Table, right: pa.Table) -> pa.Table:
    """The links between two blocks that join different components, as few as do it."""
    sides = []
    for table in (left, right.rename_columns(left.column_names)):
        lists = table.column("shingles").combine_chunks()
        owner = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
        sides.append((owner, lists.flatten().to_numpy(), table.column("n_shingles").to_numpy(), table.column("part").to_numpy()))
    (own_a, s_a, n_a, part_a), (own_b, s_b, n_b, part_b) = sides
    shared = np.intersect1d(s_a, s_b)
    both = np.zeros((len(n_a), len(n_b)), np.float32)
    for i in range(0, len(shared), 4096):
        some = shared[i : i + 4096]
        tables = []
        for own, s, n in ((own_a, s_a, len(n_a)), (own_b, s_b, len(n_b))):
            at = np.minimum(np.searchsorted(some, s), len(some) - 1)
            hit = some[at] == s
            table = np.zeros((n, len(some)), np.float32)
            table[own[hit], at[hit]] = 1
            tables.append(table)
        both += tables[0] @ tables[1].T
    similar = 100 * both >= PERCENT * (n_a[:, None] + n_b - both)
    row, column = np.nonzero(similar & (part_a[:, None] != part_b))
    pairs = np.unique(np.stack([part_a[row], part_b[column]], axis=1), axis=0).tolist()
    root: dict[int, int] = {}

    def top(x: int) -> int:
        while (up := root.get(x, x)) != x:
            root[x] = root.get(up, up)
            x = up
        return x

    joined = []
    for a, b in pairs:
        if (x := top(a)) != (y := top(b)):
            root[x] = y
            joined.append((a, b))
    return pa.table({"a": pa.array([a for a, _ in joined], pa.int64()), "b": pa.array([b for _, b in joined], pa.int64())})


def group_near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    The component is the smallest document id that links lead to.  Texts that are null or
    have no word are linked with nothing, not even with each other.  Rows that repeat are
    exact copies.
    """
    folder = new_run_dir(docs.sparkSession, "near_duplicates")
    classes = docs.select("doc_id", "text").mapInArrow(_classes, "doc_id bigint, n_shingles bigint, class bigint")
    classes = write_table(classes, f"{folder}/classes")
    linked = _linked_classes(docs, classes, folder)
    full = classes.where("class is not null").join(linked, F.col("class") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "class").alias("part")
    )
    smallest = full.groupBy("part").agg(F.min("doc_id").alias("component_id"))
    empty = classes.where("class is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return full.join(smallest, "part").select("doc_id", "n_shingles", "component_id").unionByName(empty)


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near duplicates: the smallest id of each group stays."""
    first = group_near_duplicates(docs).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
