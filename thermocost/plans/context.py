"""Shared inputs of one job over one table root.

Builds current staging, the run status and the latest successful run once, so
every view, report and check of a job sees the same run. Filters on the latest
run are literals and reach the staging scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_MODEL, CostModel
from ..operators import marts, runs, staging
from ..schemas import STAGING
from ..session import scratch_path
from ..sources.tables import Inputs


class JobContext:
    def __init__(self, spark: SparkSession, root: str, model: CostModel = DEFAULT_MODEL, dim: DataFrame | None = None):
        self.spark = spark
        self.root = root
        self.model = model
        self.inputs = Inputs(spark, root)
        self._dim = dim
        self._kept: DataFrame | None = None

    # ---- tables -------------------------------------------------------------

    @property
    def dim(self) -> DataFrame:
        return self._dim if self._dim is not None else self.inputs.dim_location

    def raw(self, run_id: str | None = None) -> DataFrame:
        raw = self.inputs.weather_hourly_raw
        return raw if run_id is None else raw.where(F.col("run_id") == F.lit(run_id))

    def staging(self, run_id: str | None = None, together: list[str] = staging.PLACE) -> DataFrame:
        return staging.upsert_staging(self.raw(run_id), together)

    @cached_property
    def run_status(self) -> DataFrame:
        return runs.run_status(self.inputs.run_ledger)

    @cached_property
    def latest_run_id(self) -> str | None:
        return runs.latest_run_id(self.run_status)

    # ---- latest-run views ----------------------------------------------------

    def _latest_raw(self) -> DataFrame:
        rid = self.latest_run_id
        raw = self.inputs.weather_hourly_raw
        if rid is None:
            return raw.where(F.lit(False))
        return raw.where(F.col("run_id") == F.lit(rid))

    def keep_latest(self) -> "JobContext":
        """Write the latest run's staging rows once, for jobs that read them several times."""
        path = scratch_path(self.spark, "latest-run")
        self.latest_staging().write.parquet(path)
        self._kept = self.spark.read.schema(STAGING).parquet(path)
        return self

    def latest_staging(self) -> DataFrame:
        return self._kept if self._kept is not None else staging.upsert_staging(self._latest_raw())

    def latest_fact(self) -> DataFrame:
        return marts.build_fact(self.latest_staging(), self.dim)

    def latest_hourly(self) -> DataFrame:
        return marts.hourly_weather_score(self.latest_fact(), self.dim, self.model)

    def latest_daily(self) -> DataFrame:
        return marts.daily_weather_summary(self.latest_staging(), self.dim, self.model)
