"""Roll events up into fixed time periods per user and device."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourwise.functions.measures import mart_measures
from hourwise.functions.time import day_start, hour_start, ntz
from hourwise.settings import BATTERY_LOW_THRESHOLD, KEYS
from hourwise.sources.schemas import ROLLUP_COLUMNS

_PERIODS = {
    "hour": (hour_start, "HOUR"),
    "day": (day_start, "DAY"),
}


def in_window(events: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Events with ``start <= event_ts < end`` (half-open; pushed to the scan)."""
    return events.where((F.col("event_ts") >= ntz(start)) & (F.col("event_ts") < ntz(end)))


def rollup_periods(
    events: DataFrame,
    period: str = "hour",
    battery_threshold: int = BATTERY_LOW_THRESHOLD,
    keys: tuple[str, ...] = KEYS,
) -> DataFrame:
    """One row per period of ``event_ts``, user and device that has events.

    ``events`` must hold one row per event (see ``canonical_events``).
    Idle devices get no row.  Returns the rollup columns in stored order.

    Events are dealt out by ``keys``: they take less space than their partial sums, of which most
    devices have one for nearly every event, and the join with the CRM finds the rows in place. They
    carry their period in place of their exact time, which compresses better.
    """
    floor, unit = _PERIODS[period]
    timed = events.withColumn("period_start", floor(F.col("event_ts"))).repartition(*keys)
    grouped = timed.groupBy("period_start", *keys).agg(*mart_measures(battery_threshold))
    return grouped.withColumn(
        "period_end", F.timestamp_add(unit, F.lit(1), F.col("period_start"))
    ).select(*ROLLUP_COLUMNS)


def rollup_window(
    events: DataFrame,
    start: dt.datetime,
    end: dt.datetime,
    battery_threshold: int = BATTERY_LOW_THRESHOLD,
    keys: tuple[str, ...] = KEYS,
) -> DataFrame:
    """Roll up one processing window ``[start, end)`` per user and device.

    The rows are stamped with the window's bounds, which are parameters of
    the run rather than derived from event time.
    """
    grouped = in_window(events, start, end).groupBy(*keys).agg(*mart_measures(battery_threshold))
    return grouped.select(
        ntz(start).alias("period_start"), ntz(end).alias("period_end"), *ROLLUP_COLUMNS[2:]
    )
