"""The scheduler's run log: which hour windows were built, and when."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourwise.functions.time import is_whole_hour, ntz

SUCCESS = "success"


def is_aligned() -> F.Column:
    """A run builds exactly one whole hour: aligned start, end one hour later."""
    start = F.col("data_interval_start")
    return is_whole_hour(start) & (
        F.col("data_interval_end") == F.timestamp_add("HOUR", F.lit(1), start)
    )


def aligned_runs(runs: DataFrame) -> DataFrame:
    """Runs that build one hour window, with that window as ``period_start``."""
    return runs.where(is_aligned()).withColumn("period_start", F.col("data_interval_start"))


def latest_run_per_hour(runs: DataFrame) -> DataFrame:
    """Per hour, the run with the greatest ``started_at`` (ties: greatest run id)."""
    order = [F.col("started_at").desc(), F.col("run_id").desc()]
    rank = F.row_number().over(Window.partitionBy("period_start").orderBy(*order))
    return runs.withColumn("_r", rank).where(F.col("_r") == 1).drop("_r")


def last_builds(runs: DataFrame) -> DataFrame:
    """Per built hour: ``period_start`` and ``built_at`` of its last successful build."""
    succeeded = aligned_runs(runs).where(F.col("state") == SUCCESS)
    return latest_run_per_hour(succeeded).select("period_start", F.col("started_at").alias("built_at"))


def hour_spine(spark: SparkSession, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Every hour window start of ``[start, end)``, one row each."""
    hours = int((end - start).total_seconds() // 3600)
    return spark.range(hours).select(
        F.timestamp_add("HOUR", F.col("id"), ntz(start)).alias("period_start")
    )
