"""Sessions: maximal runs in which each entry follows the one before within a longest pause."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def joined_sessions(pieces: DataFrame, keys: list[str], pause_seconds: int, sums: list[str]) -> DataFrame:
    """Join pieces of use into sessions: ``keys``, ``session_start``, ``session_end`` and the summed ``sums``.

    A piece has a ``session_start`` and ``session_end``: those of an earlier session, or both the time of a
    single entry. A pause of exactly ``pause_seconds`` does not end a session.
    """
    order = Window.partitionBy(*keys).orderBy("session_start")
    before = F.max("session_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    new = F.coalesce(F.col("session_start") > F.timestamp_add("SECOND", F.lit(pause_seconds), before), F.lit(True))
    numbered = pieces.withColumn("_new", new.cast("int")).withColumn("_session", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "_session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), *(F.sum(c).alias(c) for c in sums)
    ).drop("_session")
