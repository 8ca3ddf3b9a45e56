"""Runs of consecutive hours, and the gaps between active hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourwise.functions.time import hour_number


def consecutive_runs(
    periods: DataFrame, keys: list[str], period_col: str, count_col: str
) -> DataFrame:
    """Group each key's hours into maximal runs of consecutive hours.

    ``periods`` holds one row per key and hour (``period_col`` on a whole
    hour) with a count.  Within a run, the hour number minus the
    row's rank is constant, so that difference names the run; the window
    only orders one key's periods, which are already aggregated.
    Returns ``keys``, ``run_start``, ``periods`` and the summed count.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(period_col))
    numbered = periods.withColumn("_run", hour_number(period_col) - rank)
    return numbered.groupBy(*keys, "_run").agg(
        F.min(period_col).alias("run_start"),
        F.count(F.lit(1)).cast("int").alias("periods"),
        F.sum(count_col).cast("long").alias(count_col),
    ).drop("_run")


def hourly_gaps(active: DataFrame, keys: list[str]) -> DataFrame:
    """The hours without events between two active hours of a key.

    ``active`` holds one row per key and active ``hour``.  One row per gap:
    ``gap_start``, the active hour ``gap_end`` that follows it, its length in
    ``hours``, and ``silent_hours``, in which no key at all was active.

    Every hour with any activity is numbered once; the active hours inside a
    gap are then the difference of two numbers, without a range join.  That
    numbering orders one row per hour of the calendar, so it stays small
    however many events or keys there are.
    """
    numbered = active.select("hour").distinct().withColumn("_number", F.row_number().over(Window.orderBy("hour")))
    following = Window.partitionBy(*keys).orderBy("hour")
    steps = active.join(numbered, "hour").select(
        *keys,
        "hour",
        "_number",
        F.lead("hour").over(following).alias("gap_end"),
        F.lead("_number").over(following).alias("_next"),
    )
    hours = hour_number("gap_end") - hour_number("hour") - 1
    return steps.where(hours > 0).select(
        *keys,
        F.timestamp_add("HOUR", F.lit(1), F.col("hour")).alias("gap_start"),
        "gap_end",
        hours.alias("hours"),
        (hours - (F.col("_next") - F.col("_number") - 1)).cast("long").alias("silent_hours"),
    )
