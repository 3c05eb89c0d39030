"""Predictive views of the pipeline: win probabilities, close forecasts, anomalies.

The heavy lifting (transition counts, features, per-user baselines) is done with
distributed aggregates; only results bounded by the number of stages reach the driver,
and the propensity model is trained with Spark MLlib.
"""

from __future__ import annotations

from datetime import datetime

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmlake.operators.running import DEFAULT_HOT_KEY_ROWS
from crmlake.plans.marts import WON_STAGE
from crmlake.plans.reports import _stage_steps


def stage_win_probability(
    dim_deal_history: DataFrame,
    outcomes: DataFrame,
    *,
    won_stage: int = WON_STAGE,
    threshold: int = DEFAULT_HOT_KEY_ROWS,
) -> DataFrame:
    """Chance that a deal now in each stage is eventually won.

    Deals are modelled as an absorbing Markov chain over stages: observed moves
    between consecutive stages, and each closed deal's outcome as a move from its last
    stage before the won one.  A deal that reached the won stage and was lost later counts
    as lost.  Open deals contribute their moves but no ending.  The absorption probability into "won" is solved from the
    stage-by-stage transition counts, a matrix no larger than the number of stages.
    """
    steps = _stage_steps(dim_deal_history, threshold).where(F.col("from_stage").isNotNull())
    won_step = F.col("stage_id_event") == won_stage
    inner = steps.where(~won_step).select(F.col("from_stage").alias("src"), F.col("stage_id_event").cast("string").alias("dst"))
    into_won = steps.where(won_step & (F.col("from_stage") != won_stage)).groupBy("deal_id").agg(
        F.max_by("from_stage", "valid_from").alias("src")
    )
    ended = into_won.join(outcomes.where(F.col("outcome").isin("won", "lost")), "deal_id").select("src", F.col("outcome").alias("dst"))
    moves = inner.where(F.col("src") != won_stage).unionByName(ended)
    endings = outcomes.where(
        (F.col("outcome") == "lost") & F.col("stage_id").isNotNull() & (F.col("stage_id") != won_stage)
    ).select(F.col("stage_id").alias("src"), F.lit("lost").alias("dst"))
    counts = moves.unionByName(endings).groupBy("src", "dst").count().collect()
    stages = sorted({r.src for r in counts} | {int(r.dst) for r in counts if r.dst not in ("won", "lost")})
    index = {s: i for i, s in enumerate(stages)}
    n = len(stages)
    q = np.zeros((n, n))
    won = np.zeros(n)
    totals = np.zeros(n)
    for r in counts:
        i = index[r.src]
        totals[i] += r["count"]
        if r.dst == "won":
            won[i] += r["count"]
        elif r.dst != "lost":
            q[i, index[int(r.dst)]] += r["count"]
    rows = []
    with np.errstate(invalid="ignore", divide="ignore"):
        probs_q = np.divide(q, totals[:, None], out=np.zeros_like(q), where=totals[:, None] > 0)
        probs_won = np.divide(won, totals, out=np.zeros_like(won), where=totals > 0)
    solution = np.linalg.lstsq(np.eye(n) - probs_q, probs_won, rcond=None)[0] if n else []
    for s in stages:
        i = index[s]
        p = float(min(max(solution[i], 0.0), 1.0)) if totals[i] > 0 else None
        rows.append((int(s), int(totals[i]), p))
    spark = dim_deal_history.sparkSession
    return spark.createDataFrame(rows, "stage_id int, observed_moves bigint, win_probability double")


def _deal_features(dense: DataFrame, outcomes: DataFrame, stg_activities: DataFrame) -> DataFrame:
    """What was known of each deal before it closed; for open deals, what is known now."""
    closing = outcomes.select(F.col("deal_id").alias("_deal"), "closed_at")

    def before_closing(rows: DataFrame, time: str) -> DataFrame:
        joined = rows.join(closing, F.col("deal_id") == F.col("_deal"))
        return joined.where(F.col("closed_at").isNull() | (F.col(time) < F.col("closed_at")))

    per_deal_history = before_closing(dense, "valid_from").groupBy("deal_id").agg(
        F.count(F.lit(1)).alias("changes"),
        F.max("stage_id").alias("max_stage"),
        F.countDistinct("stage_id").alias("stages_seen"),
    )
    per_deal_acts = before_closing(stg_activities, "activity_timestamp").groupBy("deal_id").agg(
        F.count(F.lit(1)).alias("activities"), F.avg("is_done").alias("done_share")
    )
    closed = outcomes.where(F.col("outcome").isin("won", "lost"))
    owner_record = closed.groupBy("owner_id").agg(
        F.count(F.when(F.col("outcome") == "won", 1)).alias("owner_won"),
        F.count(F.lit(1)).alias("owner_closed"),
    )
    deals = outcomes.join(per_deal_history, "deal_id", "left").join(per_deal_acts, "deal_id", "left")
    deals = deals.join(owner_record, "owner_id", "left")
    own_win = F.when(F.col("outcome") == "won", 1).otherwise(0)
    own_closed = F.when(F.col("outcome").isin("won", "lost"), 1).otherwise(0)
    # Leave the deal itself out of its owner's record, with one prior win in two deals.
    owner_rate = (F.coalesce("owner_won", F.lit(0)) - own_win + 1) / (
        F.coalesce("owner_closed", F.lit(0)) - own_closed + 2
    )
    return deals.select(
        "deal_id",
        "outcome",
        "owner_id",
        "stage_id",
        owner_rate.cast("double").alias("owner_rate"),
        F.coalesce("changes", F.lit(0)).cast("double").alias("changes"),
        F.coalesce("max_stage", F.lit(0)).cast("double").alias("max_stage"),
        F.coalesce("stages_seen", F.lit(0)).cast("double").alias("stages_seen"),
        F.log1p(F.coalesce("activities", F.lit(0))).alias("log_activities"),
        F.coalesce("done_share", F.lit(0.0)).alias("done_share"),
    )


FEATURES = ["owner_rate", "changes", "stages_seen", "log_activities", "done_share"]


def deal_win_propensity(dense: DataFrame, outcomes: DataFrame, stg_activities: DataFrame) -> DataFrame:
    """Score open deals with a logistic regression learned from closed deals.

    Features: the owner's record on other closed deals, the number of changes and
    distinct stages in the deal's history, and its activity volume and completion
    share.  Returns the open deals with ``win_probability``.
    """
    features = _deal_features(dense, outcomes, stg_activities)
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    train = assembler.transform(
        features.where(F.col("outcome").isin("won", "lost")).withColumn(
            "label", F.when(F.col("outcome") == "won", 1.0).otherwise(0.0)
        )
    )
    model = LogisticRegression(maxIter=50, regParam=0.01).fit(train)
    scored = model.transform(assembler.transform(features.where(F.col("outcome") == "open")))
    return scored.select(
        "deal_id",
        "owner_id",
        "stage_id",
        F.element_at(_prob_won(F.col("probability")), 1).alias("win_probability"),
    )


def _prob_won(probability) -> F.Column:
    from pyspark.ml.functions import vector_to_array

    return F.slice(vector_to_array(probability), 2, 1)


def deal_close_forecast(outcomes: DataFrame, cutoff: datetime, points: int = 1000) -> DataFrame:
    """Forecast each open deal's close date from closed deals that lasted at least as long.

    The expected duration is the median over closed deals that took longer than the open
    deal's age at ``cutoff``, read from ``points`` quantiles of all durations.  A deal older than
    all of them, or without a creation time, has no forecast.
    """
    closed = outcomes.where(F.col("outcome").isin("won", "lost") & F.col("days_to_close").isNotNull())
    shares = [i / points for i in range(points + 1)]
    spread = closed.agg(F.percentile_approx("days_to_close", shares, 100 * points).alias("q"))
    end = F.lit(cutoff.strftime("%Y-%m-%d")).cast("date")
    open_deals = outcomes.where(F.col("outcome") == "open").withColumn("age_days", F.datediff(end, F.to_date("created_at")))
    longer = F.filter("q", lambda d: d > F.col("age_days"))
    days = F.when(F.size(longer) > 0, F.element_at(longer, F.floor((F.size(longer) + 1) / 2).cast("int")))
    return open_deals.crossJoin(F.broadcast(spread)).select(  # one row
        "deal_id",
        "owner_id",
        "stage_id",
        "created_at",
        "age_days",
        days.cast("bigint").alias("expected_days_to_close"),
        F.date_add(F.to_date("created_at"), days.cast("int")).alias("forecast_close_date"),
    )


def activity_volume_anomalies(daily: DataFrame, z_limit: float = 3.5, min_activities: int = 5) -> DataFrame:
    """User-days whose activity count departs sharply from the user's usual volume.

    The usual volume is the user's median over days with activity and the spread its
    median absolute deviation (both approximate, per user, by partial aggregation);
    a day is flagged when its robust z-score exceeds ``z_limit`` either way, unless both the
    day and the usual volume are below ``min_activities``.
    """
    med = daily.groupBy("user_id").agg(F.percentile_approx("activities", 0.5).alias("typical"))
    dev = daily.join(
        med.withColumnRenamed("user_id", "m_user"), F.col("user_id").eqNullSafe(F.col("m_user"))
    ).select(
        "user_id", "activity_date", "activities", "typical",
        F.abs(F.col("activities") - F.col("typical")).alias("dev"),
    )
    mad = dev.groupBy("user_id").agg(F.percentile_approx("dev", 0.5).alias("mad"))
    scored = dev.join(
        mad.withColumnRenamed("user_id", "d_user"), F.col("user_id").eqNullSafe(F.col("d_user"))
    ).select(
        "user_id", "activity_date", "activities", "typical",
        (F.lit(0.6745) * (F.col("activities") - F.col("typical")) / F.greatest(F.col("mad"), F.lit(1))).alias(
            "robust_z"
        ),
    )
    return scored.where((F.abs("robust_z") > z_limit) & (F.greatest("activities", "typical") >= min_activities))
