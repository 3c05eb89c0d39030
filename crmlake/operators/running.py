"""Ordered scans per key: running counts and sums, forward fill and next value.

A plain window partitioned by the key sends every row of a key to one task.  When one
key holds a large share of the rows (an automation account owning a tenth of all
activities, a long-running deal collecting thousands of changes) that task becomes the
whole job.  ``ordered_scan`` therefore splits keys that exceed a row threshold into
time buckets:

1. rows of a hot key are partitioned by (key, bucket of the scan's time column), and
   the scan runs inside each bucket;
2. each bucket is summarised (row count, sum, last non-NULL value, first value), which
   yields one small row per bucket;
3. a window over those summaries, per key in bucket order, gives each bucket what the
   earlier buckets contribute (the carry);
4. the carry joins back on (key, bucket) - the big side is already partitioned that
   way, so only the summaries move - and is combined with the in-bucket result.

Keys at or below the threshold use a single bucket, so they behave like the plain
window.  When no key is hot the plain window is used directly.  The list of hot keys
can hold at most ``rows / threshold`` entries, which bounds its broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

DEFAULT_HOT_KEY_ROWS = 2_000_000


@dataclass(frozen=True)
class Scan:
    """One output of an ordered scan.

    kind is ``count`` (rows so far), ``sum``, ``count_non_null``, ``last_non_null``
    (latest non-NULL value so far, NULL before the first), ``next`` (the value on the
    following row, NULL on the last row of the key) or ``previous`` (the value on the
    preceding row, NULL on the first).
    """

    kind: str
    column: Column | None = None


def running_count() -> Scan:
    return Scan("count")


def running_sum(column: Column | str) -> Scan:
    return Scan("sum", F.col(column) if isinstance(column, str) else column)


def running_count_non_null(column: Column | str) -> Scan:
    return Scan("count_non_null", F.col(column) if isinstance(column, str) else column)


def forward_fill(column: Column | str) -> Scan:
    return Scan("last_non_null", F.col(column) if isinstance(column, str) else column)


def next_value(column: Column | str) -> Scan:
    return Scan("next", F.col(column) if isinstance(column, str) else column)


def previous_value(column: Column | str) -> Scan:
    return Scan("previous", F.col(column) if isinstance(column, str) else column)


def _window_expr(scan: Scan, frame, ordered) -> Column:
    if scan.kind == "count":
        return F.count(F.lit(1)).over(frame)
    if scan.kind == "sum":
        return F.sum(scan.column).over(frame)
    if scan.kind == "count_non_null":
        return F.count(scan.column).over(frame)
    if scan.kind == "last_non_null":
        return F.last(scan.column, ignorenulls=True).over(frame)
    if scan.kind == "next":
        return F.lead(scan.column, 1).over(ordered)
    if scan.kind == "previous":
        return F.lag(scan.column, 1).over(ordered)
    raise ValueError(f"unknown scan kind {scan.kind}")


# Smallest plausible size of one row in Catalyst's size estimate, used only to decide
# whether looking for hot keys can pay off.
MIN_ROW_BYTES = 8


def may_hold_hot_keys(df: DataFrame, threshold: int) -> bool:
    """False when the optimizer's size estimate rules out any key above ``threshold``.

    This only skips the detection pass for small inputs; a wrong estimate costs speed
    (the plain window is used), never correctness.
    """
    try:
        stats = df._jdf.queryExecution().optimizedPlan().stats()
        size = int(stats.sizeInBytes().toString())
    except Exception:
        return True
    return size // MIN_ROW_BYTES > threshold


def hot_keys(df: DataFrame, keys: list[str], threshold: int) -> DataFrame:
    """Keys with more than ``threshold`` rows (NULL keys included as one key)."""
    return df.groupBy(*keys).count().where(F.col("count") > threshold).drop("count")


def _plain(df: DataFrame, keys, order, outputs) -> DataFrame:
    ordered = Window.partitionBy(*keys).orderBy(*order)
    frame = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumns({name: _window_expr(s, frame, ordered) for name, s in outputs.items()})


def _normalised_keys(df: DataFrame, keys: list[str]) -> tuple[DataFrame, list[str]]:
    """Replace each nullable key by (value-or-zero, is-null) so joins use plain equality."""
    cols = {}
    names = []
    for i, k in enumerate(keys):
        dtype = df.schema[k].dataType
        if isinstance(dtype, NumericType):
            zero = F.lit(0).cast(dtype)
        elif isinstance(dtype, StringType):
            zero = F.lit("")
        else:
            zero = F.lit(0).cast(dtype)
        cols[f"__kv{i}"] = F.coalesce(F.col(k), zero)
        cols[f"__kn{i}"] = F.col(k).isNull()
        names += [f"__kv{i}", f"__kn{i}"]
    return df.withColumns(cols), names


def ordered_scan(
    df: DataFrame,
    keys: list[str],
    order: list[Column],
    outputs: dict[str, Scan],
    *,
    split_by: str | None = None,
    hot: DataFrame | None = None,
    threshold: int = DEFAULT_HOT_KEY_ROWS,
    granularity: str = "hour",
) -> DataFrame:
    """Add the ``outputs`` scans over ``df``, per ``keys`` in ``order``.

    ``order`` lists plain column expressions, each sorted ascending with NULLs first;
    it must start with ``split_by`` (a timestamp) when splitting is wanted.  ``hot`` may name the keys to split, computed
    from a cheaper source than ``df``; by default keys with more than ``threshold`` rows
    of ``df`` are split.  Rows with equal ``order`` values are scanned in an arbitrary
    order, exactly as in a window.
    """
    if split_by is None or not may_hold_hot_keys(df, threshold):
        return _plain(df, keys, order, outputs)
    if hot is None:
        hot = hot_keys(df, keys, threshold)
    hot_list = hot.select(*keys).distinct()
    if not hot_list.take(1):
        return _plain(df, keys, order, outputs)

    base, knames = _normalised_keys(df, keys)
    marks, _ = _normalised_keys(hot_list, keys)
    marks = marks.select(*knames).withColumn("__hot", F.lit(True))
    # At most rows / threshold keys can be hot, so the marker table is small.
    base = base.join(F.broadcast(marks), knames, "left")
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    base = base.withColumn(
        "__b",
        F.when(
            F.col("__hot"), F.coalesce(F.date_trunc(granularity, F.col(split_by)), epoch)
        ).otherwise(epoch),
    ).drop("__hot")
    parts = knames + ["__b"]

    ordered = Window.partitionBy(*parts).orderBy(*order)
    frame = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = base.withColumns(
        {f"__l_{name}": _window_expr(s, frame, ordered) for name, s in outputs.items()}
    ).withColumn("__pos", F.row_number().over(ordered))

    order_struct = F.struct(*order)
    summary_aggs = []
    for name, s in outputs.items():
        if s.kind == "count":
            agg = F.count(F.lit(1))
        elif s.kind == "sum":
            agg = F.sum(s.column)
        elif s.kind == "count_non_null":
            agg = F.count(s.column)
        elif s.kind == "last_non_null":
            agg = F.max_by(s.column, F.when(s.column.isNotNull(), order_struct))
        elif s.kind == "previous":
            agg = F.max_by(s.column, F.struct(F.col("__pos")))
        else:
            agg = F.min_by(s.column, order_struct)
        summary_aggs.append(agg.alias(f"__s_{name}"))
    summary = local.groupBy(*parts).agg(*summary_aggs, F.count(F.lit(1)).alias("__n"))

    per_key = Window.partitionBy(*knames).orderBy("__b")
    before = per_key.rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = []
    for name, s in outputs.items():
        src = F.col(f"__s_{name}")
        if s.kind in ("count", "sum", "count_non_null"):
            carry = F.sum(src).over(before)
        elif s.kind == "last_non_null":
            carry = F.last(src, ignorenulls=True).over(before)
        elif s.kind == "previous":
            carry = F.lag(src, 1).over(per_key)
        else:
            carry = F.lead(src, 1).over(per_key)
        carry_cols.append(carry.alias(f"__c_{name}"))
    carries = summary.select(*parts, "__n", *carry_cols)

    joined = local.join(carries, parts, "left")
    finals = {}
    for name, s in outputs.items():
        loc, car = F.col(f"__l_{name}"), F.col(f"__c_{name}")
        if s.kind in ("count", "count_non_null"):
            finals[name] = loc + F.coalesce(car, F.lit(0))
        elif s.kind == "sum":
            finals[name] = F.when(loc.isNull() & car.isNull(), F.lit(None)).otherwise(
                F.coalesce(loc, F.lit(0)) + F.coalesce(car, F.lit(0))
            )
        elif s.kind == "previous":
            finals[name] = F.when(F.col("__pos") == 1, car).otherwise(loc)
        elif s.kind == "next":
            finals[name] = F.when(F.col("__pos") == F.col("__n"), car).otherwise(loc)
        else:
            finals[name] = F.coalesce(loc, car)
    out = joined.withColumns(finals)
    helpers = [c for c in out.columns if c.startswith("__")]
    return out.drop(*helpers)
