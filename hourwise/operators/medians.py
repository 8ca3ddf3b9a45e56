"""Exact medians of groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def medians(counts: DataFrame, keys: list[str], value: str) -> DataFrame:
    """``keys``, ``median`` and ``n`` per group, from how often (``n``) each ``value`` occurs in it.

    The mean of the middle two is the median of an even number. Values are counted before they are
    sorted, so a group costs as much as it has different values.
    """
    running = F.sum("n").over(Window.partitionBy(*keys).orderBy(value))
    total = F.sum("n").over(Window.partitionBy(*keys))
    placed = counts.select(*keys, F.col(value).alias("_value"), running.alias("_upto"), total.alias("_total"))
    reached = lambda place: F.min(F.when(F.col("_upto") >= place, F.col("_value")))
    return placed.groupBy(*keys).agg(
        ((reached(F.floor((F.col("_total") + 1) / 2)) + reached(F.floor(F.col("_total") / 2) + 1)) / 2).alias("median"),
        F.first("_total").alias("n"),
    )
