"""Type-2 versioning and point-in-time joins.

Versions of an entity are half-open intervals ``[valid_from, valid_to)``: a version
ends where the next one starts and the newest stays open (``valid_to`` NULL).  Versions
that start at the same instant are ordered by a tie-break; all but the last of them get
empty intervals, so exactly one version is in force at any instant after the first.

Two joins attach versions to timed facts:

* ``point_in_time_join`` - the one version in force at the fact's time, or none.  It
  is computed as an as-of merge: facts and version starts are put in one stream per
  key, ordered by time with versions first, and the latest version is carried forward
  onto each fact.  That costs one shuffle and one sort instead of comparing every fact
  with every version of its key, which matters for keys with long histories.
* ``interval_or_current_join`` - the version in force plus, always, the current
  version, the rule of a join on ``(t in [valid_from, valid_to)) OR valid_to IS NULL``.
  A fact inside a closed version gives two rows; a fact before the first version gives
  the current version only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmlake.functions.values import surrogate_key
from crmlake.operators.lookup import MAX_BROADCAST_ROWS, checked_broadcast
from crmlake.operators.running import DEFAULT_HOT_KEY_ROWS, forward_fill, hot_keys, next_value, ordered_scan

# Groups that facts without a key are dealt to.
UNKEYED_PARTS = 4096
# An entity with more versions isn't joined as one row.
MAX_VERSIONS = 1000


def scd2(
    df: DataFrame,
    key: str,
    start: str,
    tiebreak: list[Column],
    key_name: str,
    *,
    threshold: int = DEFAULT_HOT_KEY_ROWS,
) -> DataFrame:
    """Add ``valid_to``, ``is_current`` and a surrogate key ``key_name`` to versions.

    ``df`` has one row per version with its start in ``start``.  Versions of a key
    (NULL keys form one group) are ordered by start, then ``tiebreak`` ascending with
    NULLs first.  Consecutive equal versions are kept, not merged.
    """
    order = [F.col(start)] + tiebreak
    out = ordered_scan(
        df,
        [key],
        order,
        {"valid_to": next_value(start)},
        split_by=start,
        threshold=threshold,
    )
    return out.withColumns(
        {
            "is_current": F.when(F.col("valid_to").isNull(), F.lit(1)).otherwise(F.lit(0)),
            key_name: surrogate_key(F.col(key), F.col(start)),
        }
    )


def point_in_time_join(
    facts: DataFrame,
    versions: DataFrame,
    *,
    fact_key: str,
    fact_time: str,
    version_key: str,
    carry: list[str],
    prefix: str = "",
    keys_from: DataFrame | None = None,
    threshold: int = DEFAULT_HOT_KEY_ROWS,
) -> DataFrame:
    """Attach to each fact the ``carry`` columns of the version in force at ``fact_time``.

    ``versions`` is a type-2 table with ``valid_from`` and ``valid_to``.  A version is in
    force when ``valid_from <= t`` and (``t < valid_to`` or ``valid_to`` is NULL).  Facts
    with a NULL key, an unknown key or a time before the key's first version get NULLs.
    Every fact row is kept exactly once.  Carried columns are named ``prefix + name``.
    ``keys_from`` may hold the same keys as ``facts`` from a cheaper source, to find hot ones.
    """
    fact_cols = facts.columns
    key_type, time_type = facts.schema[fact_key].dataType, facts.schema[fact_time].dataType
    # The key and the time are columns of the stream already.
    others = [c for c in fact_cols if c not in (fact_key, fact_time)] or [fact_time]
    v = versions.where(F.col(version_key).isNotNull()).select(
        F.col(version_key).cast(key_type).alias("_pit_k"),
        F.lit(0).alias("_pit_part"),
        F.col("valid_from").alias("_pit_t"),
        F.lit(0).alias("_pit_is_fact"),
        F.struct(*[F.col(c) for c in carry], F.col("valid_to").alias("_pit_valid_to")).alias(
            "_pit_v"
        ),
        F.lit(None).cast(facts.select(F.struct(*others)).schema[0].dataType).alias("_pit_f"),
    )
    # Facts without a key match nothing, so their time may spread them over all tasks.
    part = F.when(F.col(fact_key).isNull(), F.pmod(F.xxhash64(fact_time), F.lit(UNKEYED_PARTS))).otherwise(0)
    f = facts.select(
        F.col(fact_key).alias("_pit_k"),
        part.cast("int").alias("_pit_part"),
        F.col(fact_time).alias("_pit_t"),
        F.lit(1).alias("_pit_is_fact"),
        F.lit(None).cast(v.schema["_pit_v"].dataType).alias("_pit_v"),
        F.struct(*others).alias("_pit_f"),
    )
    stream = v.unionByName(f)
    # Tied version starts: the longest (open or latest-ending) interval comes last, so
    # the version carried forward is the one whose interval is not empty.
    order = [
        F.col("_pit_t"),
        F.col("_pit_is_fact"),
        F.col("_pit_v._pit_valid_to").isNull(),
        F.col("_pit_v._pit_valid_to"),
    ]
    keys = (facts if keys_from is None else keys_from).select(F.col(fact_key).alias("_pit_k"))
    hot = hot_keys(keys.unionByName(v.select("_pit_k")).where("_pit_k is not null"), ["_pit_k"], threshold)
    scanned = ordered_scan(
        stream,
        ["_pit_k", "_pit_part"],
        order,
        {"_pit_in_force": forward_fill("_pit_v")},
        split_by="_pit_t",
        hot=hot.withColumn("_pit_part", F.lit(0)),
        threshold=threshold,
    )
    inside = F.col("_pit_in_force").isNotNull() & (
        F.col("_pit_in_force._pit_valid_to").isNull()
        | (F.col("_pit_t") < F.col("_pit_in_force._pit_valid_to"))
    )
    own = {c: F.col(f"_pit_f.{c}") for c in others} | {fact_key: F.col("_pit_k"), fact_time: F.col("_pit_t").cast(time_type)}
    return scanned.where(F.col("_pit_is_fact") == 1).select(
        *[own[c].alias(c) for c in fact_cols],
        *[F.when(inside, F.col(f"_pit_in_force.{c}")).alias(prefix + c) for c in carry],
    )


def interval_or_current_join(
    facts: DataFrame,
    versions: DataFrame,
    *,
    fact_key: str,
    fact_time: str,
    version_key: str,
    carry: list[str],
    prefix: str = "",
    keys_from: DataFrame | None = None,
    threshold: int = DEFAULT_HOT_KEY_ROWS,
) -> DataFrame:
    """Attach every version that contains ``fact_time`` or is current.

    One output row per fact and matching version; a fact without any gets one row of
    NULLs.  ``carry`` should include ``valid_from`` when callers need to order rows.

    Where no entity has more than ``MAX_VERSIONS`` versions, each is joined as one row that
    holds them all: facts are not sorted and, beside a small dimension, not shuffled.  Longer
    histories take the as-of merge of ``point_in_time_join``.
    """
    keyed = versions.where(F.col(version_key).isNotNull())
    sizes = keyed.groupBy(version_key).count().agg(F.max("count").alias("longest"), F.sum("count").alias("rows")).first()
    if (sizes["longest"] or 0) > MAX_VERSIONS:
        return _merge_interval_or_current(
            facts, versions, fact_key=fact_key, fact_time=fact_time, version_key=version_key, carry=carry, prefix=prefix, keys_from=keys_from, threshold=threshold
        )
    version = F.struct("valid_from", "valid_to", F.struct(*carry).alias("carried"))
    entities = keyed.groupBy(F.col(version_key).cast(facts.schema[fact_key].dataType).alias("_ioc_key")).agg(
        F.collect_list(version).alias("_ioc_versions")
    )
    if (sizes["rows"] or 0) <= MAX_BROADCAST_ROWS:
        joined = facts.join(F.broadcast(entities), F.col(fact_key) == F.col("_ioc_key"), "left")
    else:
        # Facts without a key match nothing, so their time may spread them over all tasks.
        part = F.when(F.col(fact_key).isNull(), F.pmod(F.xxhash64(fact_time), F.lit(UNKEYED_PARTS))).otherwise(0)
        joined = facts.withColumn("_ioc_part", part.cast("int")).join(
            entities.withColumn("_ioc_zero", F.lit(0)),
            (F.col(fact_key) == F.col("_ioc_key")) & (F.col("_ioc_part") == F.col("_ioc_zero")),
            "left",
        )
    time = F.col(fact_time)
    matches = F.filter("_ioc_versions", lambda v: v["valid_to"].isNull() | ((v["valid_from"] <= time) & (time < v["valid_to"])))
    exploded = joined.select(*facts.columns, F.explode_outer(F.transform(matches, lambda v: v["carried"])).alias("_ioc_m"))
    return exploded.select(*facts.columns, *[F.col(f"_ioc_m.{c}").alias(prefix + c) for c in carry])


def _merge_interval_or_current(
    facts: DataFrame,
    versions: DataFrame,
    *,
    fact_key: str,
    fact_time: str,
    version_key: str,
    carry: list[str],
    prefix: str = "",
    keys_from: DataFrame | None = None,
    threshold: int = DEFAULT_HOT_KEY_ROWS,
) -> DataFrame:
    """``interval_or_current_join`` for entities with long histories, by an as-of merge."""
    wanted = list(dict.fromkeys(carry + ["valid_to"]))
    pit = point_in_time_join(
        facts,
        versions,
        fact_key=fact_key,
        fact_time=fact_time,
        version_key=version_key,
        carry=wanted,
        prefix="_ioc_a_",
        keys_from=keys_from,
        threshold=threshold,
    )
    key_type = facts.schema[fact_key].dataType
    current = versions.where(
        F.col("valid_to").isNull() & F.col(version_key).isNotNull()
    ).select(
        F.col(version_key).cast(key_type).alias("_ioc_key"),
        F.struct(*[F.col(c) for c in carry]).alias("_ioc_cur"),
    )
    current = checked_broadcast(current)
    joined = pit.join(current, pit[fact_key] == current["_ioc_key"], "left").drop("_ioc_key")
    closed = F.when(
        F.col("_ioc_a_valid_to").isNotNull(),
        F.struct(*[F.col(f"_ioc_a_{c}").alias(c) for c in carry]),
    )
    options = F.filter(F.array(closed, F.col("_ioc_cur")), lambda x: x.isNotNull())
    exploded = joined.withColumn("_ioc_m", F.explode_outer(options))
    return exploded.select(
        *facts.columns,
        *[F.col(f"_ioc_m.{c}").alias(prefix + c) for c in carry],
    )
