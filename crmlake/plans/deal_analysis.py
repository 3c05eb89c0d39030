"""Questions about how deals go: how long they stay open, who is responsible, what precedes a win."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crmlake.operators.running import DEFAULT_HOT_KEY_ROWS, next_value, ordered_scan, previous_value
from crmlake.operators.spelling import one_edit_pairs
from crmlake.plans import reports
from crmlake.plans.history import outcome_of

# Size of a day's summary: 2 ** 14 registers, a standard error below 1 %.
SKETCH_BITS = 14
# A sequence of activities is reported if this share of the won deals have it.
MIN_SUPPORT = 0.1


def time_to_close_curve(outcomes: DataFrame, cutoff: datetime) -> DataFrame:
    """Shares of deals still open and won after each number of days, open deals included.

    An open deal counts for as long as it has been observed at the ``cutoff``: it was at risk of
    closing until then and says nothing about later (the Kaplan-Meier estimate, with won and lost
    as competing ends).
    """
    end = F.lit(cutoff).cast("timestamp_ntz")
    days = F.when(F.col("outcome") == "open", F.datediff(end, "created_at")).otherwise(F.col("days_to_close")).cast("bigint")
    ended = lambda outcome: F.count_if(F.col("outcome") == outcome)
    counted = (
        outcomes.where(F.col("created_at").isNotNull()).withColumn("days", days).where("days >= 0")
        .groupBy("days").agg(F.count("*").alias("deals"), ended("won").alias("won"), ended("lost").alias("lost"))
    )
    # One row for each number of days, so a few thousand for decades of deals.
    rows = sorted(counted.collect())
    at_risk, share_open, share_won, curve = sum(r["deals"] for r in rows), 1.0, 0.0, []
    for r in rows:
        if r["won"] + r["lost"]:
            share_won += share_open * r["won"] / at_risk
            share_open *= 1 - (r["won"] + r["lost"]) / at_risk
            curve.append((r["days"], at_risk, r["won"], r["lost"], share_open, share_won))
        at_risk -= r["deals"]
    schema = "days bigint, at_risk bigint, won bigint, lost bigint, share_open double, share_won double"
    return outcomes.sparkSession.createDataFrame(curve, schema)


def _merge_equal_neighbours(periods: DataFrame, values: list[str], threshold: int) -> DataFrame:
    """Periods of a deal that follow each other with the same ``values``, as one period."""
    now = F.struct(*values)
    order = [F.col("valid_from")]
    marked = ordered_scan(periods, ["deal_id"], order, {"_before": previous_value(now)}, split_by="valid_from", threshold=threshold)
    begins = marked.where(F.col("_before").isNull() | ~F.col("_before").eqNullSafe(now)).select("deal_id", *values, "valid_from")
    return ordered_scan(begins, ["deal_id"], order, {"valid_to": next_value("valid_from")}, split_by="valid_from", threshold=threshold)


def deal_responsibility_history(dense: DataFrame, dim_users: DataFrame, *, threshold: int = DEFAULT_HOT_KEY_ROWS) -> DataFrame:
    """Each deal's stage and owner with the owner's name and email at that time, in longest periods.

    Periods of ownership are cut where the owner's name or email changes: each is joined only to
    the versions of its own owner that overlap it.  Name and email are NULL without an owner, for
    unknown users and before a user's first version.
    """
    lasting = F.col("valid_to").isNull() | (F.col("valid_from") < F.col("valid_to"))
    held = dense.where(F.col("deal_id").isNotNull() & lasting).select("deal_id", "stage_id", "owner_id", "valid_from")
    periods = _merge_equal_neighbours(held, ["stage_id", "owner_id"], threshold)

    known = dim_users.where(F.col("user_id").isNotNull() & lasting)
    versions = known.select("user_id", "user_name", "email", F.col("valid_from").alias("_from"), F.col("valid_to").alias("_to"))
    before_first = known.groupBy("user_id").agg(F.min("valid_from").alias("_to"))
    versions = versions.unionByName(before_first, allowMissingColumns=True)
    overlaps = (F.col("_from").isNull() | F.col("valid_to").isNull() | (F.col("_from") < F.col("valid_to"))) & (
        F.col("_to").isNull() | (F.col("valid_from") < F.col("_to"))
    )
    cut = periods.join(versions, (F.col("owner_id").cast("bigint") == F.col("user_id")) & overlaps, "left").select(
        "deal_id", "stage_id", "owner_id", F.col("user_name").alias("owner_name"), F.col("email").alias("owner_email"),
        F.greatest("valid_from", "_from").alias("valid_from"),
    )
    return _merge_equal_neighbours(cut, ["stage_id", "owner_id", "owner_name", "owner_email"], threshold)


def daily_deal_sketches(stg_activities: DataFrame) -> DataFrame:
    """One row per day with a summary of the deals that had an activity; its size has a fixed limit."""
    active = stg_activities.where(F.col("deal_id").isNotNull())
    return active.groupBy(F.to_date("activity_timestamp").alias("day")).agg(F.hll_sketch_agg("deal_id", SKETCH_BITS).alias("deals"))


def active_deals(sketches: DataFrame, ranges: DataFrame) -> DataFrame:
    """About how many different deals were active in each range of days, from daily summaries alone.

    ``ranges`` has ``first_day`` and ``last_day``, both included.
    """
    days = ranges.select("first_day", "last_day", F.explode(F.sequence("first_day", "last_day")).alias("day"))
    merged = days.join(sketches, "day", "left").groupBy("first_day", "last_day").agg(F.hll_union_agg("deals").alias("deals"))
    return merged.select("first_day", "last_day", F.coalesce(F.hll_sketch_estimate("deals"), F.lit(0)).cast("bigint").alias("active_deals"))


def months_and_quarters(first: date, last: date) -> list[tuple[date, date]]:
    """Every calendar month and quarter from ``first`` to ``last``, and the whole span."""
    starts = [date(y, m, 1) for y in range(first.year, last.year + 2) for m in range(1, 13)]
    found = {(first, last)}
    for step in (1, 3):
        edges = starts[::step]
        found |= {(a, date.fromordinal(b.toordinal() - 1)) for a, b in zip(edges, edges[1:])}
    return sorted(r for r in found if first <= r[0] and r[1] <= last)


def winning_activity_sequences(outcomes: DataFrame, stg_activities: DataFrame, *, min_support: float = MIN_SUPPORT) -> DataFrame:
    """Two or three types of activity in order that many won deals have, and how often such deals are won.

    Each activity is strictly later than the one before, others may lie between, and all are done
    before the deal closed.  A sequence can only be frequent if its beginning is, so each step
    extends only what enough won deals have.  A deal has a sequence if it has one that takes
    every activity as early as possible, so one time for each deal and sequence is enough, and
    the last activity of a type tells whether that type comes third.
    """
    closed = outcomes.where(F.col("outcome").isin("won", "lost")).select("deal_id", "closed_at", (F.col("outcome") == "won").alias("won"))
    least = min_support * closed.where("won").count()
    done = stg_activities.where((F.col("is_done") == 1) & F.col("activity_type_label").isNotNull())
    events = (
        done.join(closed, "deal_id").where(F.col("activity_timestamp") < F.col("closed_at"))
        .select("deal_id", "won", F.col("activity_type_label").alias("type"), F.col("activity_timestamp").alias("time"))
    )

    def frequent(found: DataFrame, types: list[str]) -> DataFrame:
        counts = found.groupBy(*types).agg(F.count_if("won").alias("won_deals"), F.count("*").alias("closed_deals"))
        return counts.where((F.col("won_deals") >= least) & (F.col("won_deals") > 0))

    def kept(found: DataFrame, types: list[str], some: DataFrame) -> DataFrame:
        return found.join(F.broadcast(some.select(types)), types, "left_semi")  # at most 1 / min_support for each deal's sequence

    names = ["first_type", "second_type", "third_type"]
    first = events.groupBy("deal_id", "won", F.col("type").alias("first_type")).agg(F.min("time").alias("reached"))
    single = frequent(first, names[:1])
    events = kept(events, ["type"], single.withColumnRenamed("first_type", "type")).drop("won")
    second = (
        kept(first, names[:1], single).join(events, "deal_id").where(F.col("time") > F.col("reached"))
        .groupBy("deal_id", "won", "first_type", F.col("type").alias("second_type")).agg(F.min("time").alias("reached"))
    )
    pairs = frequent(second, names[:2])
    last = events.groupBy("deal_id", F.col("type").alias("third_type")).agg(F.max("time").alias("last"))
    third = kept(second, names[:2], pairs).join(last, "deal_id").where(F.col("last") > F.col("reached"))
    result = pairs.unionByName(frequent(third, names), allowMissingColumns=True)
    return result.select(*names, "won_deals", "closed_deals", (F.col("won_deals") / F.col("closed_deals")).alias("win_rate"))


def misspelt_user_emails(stg_users: DataFrame) -> DataFrame:
    """Pairs of users with emails that differ by one typing error, current or not."""
    used = stg_users.where(F.col("user_id").isNotNull() & F.col("email").isNotNull()).select("user_id", "email").distinct()
    pairs = one_edit_pairs(used, "email")
    both = pairs.unionByName(pairs.select(F.col("text_2").alias("text_1"), F.col("text_1").alias("text_2")))
    a = used.select(F.col("user_id").alias("user_id_1"), F.col("email").alias("email_1"))
    b = used.select(F.col("user_id").alias("user_id_2"), F.col("email").alias("email_2"))
    matched = both.join(a, F.col("text_1") == F.col("email_1")).join(b, F.col("text_2") == F.col("email_2"))
    return matched.where("user_id_1 < user_id_2").select("user_id_1", "email_1", "user_id_2", "email_2")


def expected_revenue(forecasts: DataFrame, values: DataFrame, chances: DataFrame) -> DataFrame:
    """Value of open deals by month of the forecast close and currency, whole and weighed by the chance to win.

    ``forecasts`` has one row per open deal.  Deals without a value are left out; a deal whose stage
    has no known chance expects nothing.  A missing month or currency is a group of its own.
    """
    chance = chances.select(F.col("stage_id").cast("int").alias("_stage"), "win_probability")
    valued = forecasts.join(values.select("deal_id", "value", "currency"), "deal_id")
    weighed = valued.join(F.broadcast(chance), F.col("stage_id") == F.col("_stage"), "left")  # a row per stage
    expected = F.col("value") * F.coalesce("win_probability", F.lit(0.0))
    return weighed.groupBy(F.trunc("forecast_close_date", "month").alias("close_month"), "currency").agg(
        F.count("*").alias("deals"), F.sum("value").alias("total_value"), F.sum(expected).alias("expected_value")
    )


def open_value_movements(
    dense: DataFrame, stg_deal_changes: DataFrame, latest_values: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """How the value of open deals moved in each month, for each currency.

    A month compares its first instant with the next month's.  What was open, plus what was
    added and changed, equals what was won and lost plus what stays open.  Deals that were
    closed already count only if they open again.  Only deals with a value count, in their
    latest currency.

    Each deal has at most one row for each month in which its state or value changed, so a
    deal with many changes is small before it meets its other rows.
    """
    start = 12 * first_month.year + first_month.month
    months = 12 * last_month.year + last_month.month - start + 1

    def instant(time: str) -> F.Column:
        """The number of the first start of a month at or after ``time``."""
        t = F.col(time)
        return 12 * F.year(t) + F.month(t) - start + (t > F.date_trunc("month", t)).cast("int")

    at = lambda time: F.greatest(instant(time), F.lit(0)).alias("at")
    states = dense.where(F.col("valid_to").isNull() | (instant("valid_to") > at("valid_from"))).select(
        "deal_id", at("valid_from"), outcome_of(F.col("lost_reason_id"), F.col("stage_id")).alias("state"), F.lit(None).cast("double").alias("value")
    )
    values = reports.value_changes(stg_deal_changes).groupBy("deal_id", at("change_time")).agg(
        F.max(F.struct("change_time", "value")).alias("latest")
    )
    values = values.select("deal_id", "at", F.lit(None).cast("string").alias("state"), "latest.value")
    points = states.unionByName(values).where(F.col("at") <= months).groupBy("deal_id", "at").agg(
        F.max("state").alias("state"), F.max("value").alias("value")
    )
    deal = Window.partitionBy("deal_id").orderBy("at")
    filled = points.select(
        "deal_id",
        "at",
        F.last("state", ignorenulls=True).over(deal).alias("state"),
        F.coalesce(F.last("value", ignorenulls=True).over(deal), F.lit(0.0)).alias("value"),
        F.lead("at", 1, months + 1).over(deal).alias("until"),
    )
    moves = filled.select("*", F.lag("state").over(deal).alias("before"), F.lag("value", 1, 0.0).over(deal).alias("old")).where("state is not null")
    moves = moves.join(latest_values.select("deal_id", "currency"), "deal_id")

    value, old = F.col("value"), F.col("old")
    was_open, is_open = F.col("before").eqNullSafe("open"), F.col("state") == "open"
    was_closed = F.coalesce(F.col("before") != "open", F.lit(False))
    parts = {
        "opening_value": F.when(was_open, old),
        "added_value": F.when(F.col("before").isNull() | (was_closed & is_open), value),
        "changed_value": F.when(was_open, value - old),
        "won_value": F.when(~was_closed & (F.col("state") == "won"), value),
        "lost_value": F.when(~was_closed & (F.col("state") == "lost"), value),
        "closing_value": F.when(is_open, value),
    }
    moved = moves.where("at > 0").select((F.col("at") - 1).alias("month"), "currency", *[c.alias(n) for n, c in parts.items()])
    # Deals that stay open as they are, in the months up to their next change.
    still = moves.where(is_open & (F.col("until") > F.col("at") + 1)).select(
        F.explode(F.sequence("at", F.col("until") - 2)).alias("month"), "currency", value.alias("opening_value"), value.alias("closing_value")
    )
    every = latest_values.select("currency").distinct().select(F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("month"), "currency")
    rows = moved.unionByName(still, allowMissingColumns=True).unionByName(every, allowMissingColumns=True)
    sums = rows.groupBy("month", "currency").agg(*[F.coalesce(F.sum(n), F.lit(0.0)).alias(n) for n in parts])
    return sums.withColumn("month", F.add_months(F.lit(first_month), F.col("month")))
