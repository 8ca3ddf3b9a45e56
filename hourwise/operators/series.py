"""Deterministic demo feeds: one reading per minute before an anchor time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourwise.functions.time import ntz
from hourwise.settings import KEYS


def classify(i: F.Column) -> F.Column:
    """Event type of reading ``i``: the first matching rule wins."""
    return (
        F.when(i % 17 == 0, F.lit("error"))
        .when(i % 3 == 0, F.lit("movement"))
        .otherwise(F.lit("other"))
    )


def expand_series(devices: DataFrame, n: int = 120, anchor: str | dt.datetime = "2025-05-01 00:00:00") -> DataFrame:
    """``n`` readings per device row, reading ``i`` taken ``i`` minutes before ``anchor``.

    Every input row is expanded, duplicates included.  ``n`` below 1 gives
    no rows (``sequence(1, 0)`` would count down instead).
    """
    if n < 1:
        devices = devices.where(F.lit(False))
        n = 1
    expanded = devices.select(*KEYS, F.explode(F.sequence(F.lit(1), F.lit(n))).alias("i"))
    i = F.col("i")
    return expanded.select(
        *KEYS,
        i.cast("int").alias("i"),
        F.timestamp_add("MINUTE", -i, ntz(anchor)).alias("event_ts"),
        classify(i).alias("event_type"),
        (F.lit(50) + i % 20).cast("double").alias("signal_level"),
        (F.lit(10) + i % 7).cast("double").alias("noise_level"),
        (F.lit(100) - i % 30).cast("int").alias("battery_level"),
    )
