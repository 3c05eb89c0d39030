"""A run over one folder of raw CRM tables: staged frames and stored dimensions.

``Warehouse`` reads the six raw tables of a folder, stages them lazily and writes the
dimensions that several marts and reports share to its run folder exactly once, so
each is computed a single time and later plans start from stored files.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from crmlake.operators.running import DEFAULT_HOT_KEY_ROWS
from crmlake.plans import history, marts, staging
from crmlake.session import new_run_dir, write_table
from crmlake.sources.raw import read_raw_table


class Warehouse:
    """Staged and mart tables derived from the raw tables in ``raw_folder``."""

    def __init__(
        self,
        spark: SparkSession,
        raw_folder: str,
        out_dir: str,
        *,
        threshold: int = DEFAULT_HOT_KEY_ROWS,
        raw_tables: dict[str, DataFrame] | None = None,
        stored: dict[str, DataFrame] | None = None,
    ):
        """``stored`` names tables that exist already; they are read instead of built."""
        self.spark = spark
        self.raw_folder = raw_folder
        self.out_dir = out_dir
        self.threshold = threshold
        self._raw = dict(raw_tables or {})
        self._stored = dict(stored or {})

    @classmethod
    def for_job(cls, spark: SparkSession, raw_folder: str, job: str, **kw) -> "Warehouse":
        return cls(spark, raw_folder, new_run_dir(spark, job), **kw)

    def raw(self, table: str) -> DataFrame:
        if table not in self._raw:
            self._raw[table] = read_raw_table(self.spark, self.raw_folder, table)
        return self._raw[table]

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as table ``name`` of this run (once) and return the stored table."""
        if name not in self._stored:
            self._stored[name] = write_table(df, f"{self.out_dir}/{name}")
        return self._stored[name]

    def _stored_or(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        return self._stored[name] if name in self._stored else build()

    # staging
    @cached_property
    def stg_users(self) -> DataFrame:
        return self._stored_or("stg_users", lambda: staging.stg_users(self.raw("users")))

    @cached_property
    def stg_activities(self) -> DataFrame:
        return self._stored_or("stg_activities", lambda: staging.stg_activities(self.raw("activity")))

    @cached_property
    def stg_activity_types(self) -> DataFrame:
        return self._stored_or("stg_activity_types", lambda: staging.stg_activity_types(self.raw("activity_types")))

    @cached_property
    def stg_deal_changes(self) -> DataFrame:
        return self._stored_or("stg_deal_changes", lambda: staging.stg_deal_changes(self.raw("deal_changes")))

    @cached_property
    def stg_stages(self) -> DataFrame:
        return self._stored_or("stg_stages", lambda: staging.stg_stages(self.raw("stages")))

    @cached_property
    def stg_fields(self) -> DataFrame:
        return self._stored_or("stg_fields", lambda: staging.stg_fields(self.raw("fields")))

    def staged(self) -> dict[str, DataFrame]:
        return {
            "stg_users": self.stg_users,
            "stg_activities": self.stg_activities,
            "stg_activity_types": self.stg_activity_types,
            "stg_deal_changes": self.stg_deal_changes,
            "stg_stages": self.stg_stages,
            "stg_fields": self.stg_fields,
        }

    def store_staging(self) -> dict[str, DataFrame]:
        """The staging tables, written to this run's folder and read from there."""
        return self._store_together({name: lambda name=name, df=df: self.store(name, df) for name, df in self.staged().items()})

    def _store_together(self, builds: dict[str, Callable[[], DataFrame]]) -> dict[str, DataFrame]:
        """Run independent writes at the same time; small tables then don't wait for large ones."""
        with ThreadPoolExecutor(len(builds)) as pool:
            return dict(zip(builds, pool.map(lambda build: build(), builds.values())))

    def store_dimensions(self, *names: str) -> dict[str, DataFrame]:
        """The named dimensions, written to this run's folder unless they are stored."""
        return self._store_together({name: lambda name=name: self.store(name, getattr(self, name)()) for name in names})

    # dimensions, stored on first use
    def dim_activity_types(self) -> DataFrame:
        return self._stored_or("dim_activity_types", lambda: marts.dim_activity_types(self.stg_activity_types))

    def dim_fields(self) -> DataFrame:
        return self._stored_or("dim_fields", lambda: marts.dim_fields(self.stg_fields))

    def dim_lost_reasons(self) -> DataFrame:
        return self._stored_or("dim_lost_reasons", lambda: marts.dim_lost_reasons(self.stg_fields))

    def dim_stages(self) -> DataFrame:
        return self._stored_or("dim_stages", lambda: marts.dim_stages(self.stg_stages, self.stg_fields))

    def dim_users(self) -> DataFrame:
        return self._stored_or(
            "dim_users", lambda: self.store("dim_users", marts.dim_users(self.stg_users, threshold=self.threshold))
        )

    def dim_deal_history(self) -> DataFrame:
        return self._stored_or(
            "dim_deal_history",
            lambda: self.store(
                "dim_deal_history", marts.dim_deal_history(self.stg_deal_changes, threshold=self.threshold)
            ),
        )

    def dense_with_events(self) -> DataFrame:
        return self._stored_or(
            "dense_deal_history_events",
            lambda: self.store(
                "dense_deal_history_events",
                history.dense_deal_history(
                    self.dim_deal_history(), threshold=self.threshold, keep_events=True
                ),
            ),
        )

    def dense_deal_history(self) -> DataFrame:
        return self.dense_with_events().select(*history.DENSE_COLUMNS)

    def deal_outcomes(self) -> DataFrame:
        return self._stored_or(
            "deal_outcomes",
            lambda: self.store(
                "deal_outcomes", history.deal_outcomes(self.dense_with_events(), threshold=self.threshold)
            ),
        )

    def fact_activities(self, user_match: str = "interval_or_current") -> DataFrame:
        dims = self.store_dimensions("dim_deal_history", "dim_users", "dim_activity_types")
        return marts.fact_activities(
            self.stg_activities,
            dims["dim_users"],
            dims["dim_deal_history"],
            dims["dim_activity_types"],
            user_match=user_match,
            threshold=self.threshold,
        )

    def fact_deals(self, user_match: str = "interval_or_current") -> DataFrame:
        dims = self.store_dimensions("dim_deal_history", "dim_users", "dim_fields", "dim_stages", "dim_lost_reasons")
        return marts.fact_deals(
            dims["dim_deal_history"],
            dims["dim_fields"],
            dims["dim_users"],
            dims["dim_stages"],
            dims["dim_lost_reasons"],
            user_match=user_match,
            threshold=self.threshold,
        )
