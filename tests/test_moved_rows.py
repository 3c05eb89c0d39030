"""What joins and scans leave out of their shuffles."""

from crmlake.operators.temporal import point_in_time_join
from crmlake.plans.history import deal_outcomes


def stored(spark, path, query):
    """Rows from a file, as Spark works out plans over literals in advance."""
    spark.sql(query).write.parquet(path)
    return spark.read.parquet(path)


def below_last_shuffle(df):
    return df._jdf.queryExecution().executedPlan().toString().rsplit("Exchange", 1)[1]


def test_facts_move_their_key_and_time_once(spark, scratch):
    facts = stored(spark, f"{scratch}/facts", "select 1L k, timestamp_ntz'2025-01-02' t, 'a' x")
    versions = stored(spark, f"{scratch}/versions", "select 1L id, timestamp_ntz'2025-01-01' valid_from, cast(null as timestamp_ntz) valid_to, 7L sk")
    joined = point_in_time_join(facts, versions, fact_key="k", fact_time="t", version_key="id", carry=["sk"])
    assert joined.columns == ["k", "t", "x", "sk"] and joined.select("k", "x", "sk").first()[:] == (1, "a", 7)
    assert "struct(x, x" in below_last_shuffle(joined)


def test_outcomes_move_the_state_of_current_versions_only(spark, scratch):
    columns = ", ".join(f"cast(null as int) {c}" for c in ("stage_id_event", "user_id_event", "lost_reason_id_event", "lost_reason_id"))
    dense = stored(
        spark,
        f"{scratch}/dense",
        f"""select 1L deal_id, 'stage_id' field_key, day valid_from, if(stage_id = 10, 1, 0) is_current, stage_id, 7 owner_id,
        timestamp_ntz'2025-01-01' created_at, timestamp_ntz'2025-01-01' add_time_event, {columns}
        from values (timestamp_ntz'2025-01-02', 1), (timestamp_ntz'2025-01-05', 10) as t(day, stage_id)""",
    )
    outcomes = deal_outcomes(dense)
    assert outcomes.select("deal_id", "outcome", "days_to_close", "stage_id", "owner_id").first()[:] == (1, "won", 4, 10, 7)
    assert "THEN created_at" in below_last_shuffle(outcomes)
