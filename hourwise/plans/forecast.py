"""Forecasting battery levels, so that clients can be warned before a device runs low.

A battery falls steadily and is then charged again, so its level repeats in cycles. One cycle length is
learnt for the fleet. Each device is somewhere else in its cycle; where, is learnt from its readings. In
the code a ``turn`` is the part of a cycle that has passed, and a device's ``phase`` its turn at time 0.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourwise.functions.time import ntz, wall_clock_micros
from hourwise.operators.dedup import canonical_events
from hourwise.settings import KEYS, new_output_dir
from hourwise.sources.readers import Sources

HOUR = 3_600_000_000  # microseconds
# The shortest and longest cycle looked for, in hours.
CYCLES = (12, 72)
# The cycle length is fitted on at most this many readings of the last days before the split.
SAMPLE_READINGS = 20_000
SAMPLE_DAYS = 60
# Readings this much older count 1/e as much for where a device is in its cycle.
MEMORY_HOURS = 720


def battery_readings(events: DataFrame) -> DataFrame:
    """``event_id``, device, time ``at`` in microseconds and ``level``, null if it is no percentage."""
    level = F.when(F.col("battery_level").between(0, 100), F.col("battery_level"))
    return events.select("event_id", *KEYS, "event_ts", wall_clock_micros("event_ts").alias("at"), level.alias("level"))


def _phase(per_hour: Column) -> Column:
    return F.col("level") / 100 + F.col("at") / HOUR * per_hour


def _steadiest(sample: DataFrame, low: float, step: float, steps: int) -> float:
    """Of evenly spaced cycles per hour, those at which each device's readings agree best on its phase."""
    tried = F.explode(F.transform(F.sequence(F.lit(0), F.lit(steps)), lambda k: F.lit(low) + k * F.lit(step)))
    angle = _phase(F.col("per_hour")) * (2 * math.pi)
    devices = sample.withColumn("per_hour", tried).groupBy("per_hour", *KEYS).agg(F.sum(F.cos(angle)).alias("x"), F.sum(F.sin(angle)).alias("y"))
    agreed = devices.groupBy("per_hour").agg(F.sum(F.hypot("x", "y")).alias("agreed"))
    best = agreed.agg(F.max_by("per_hour", "agreed")).first()[0]
    return low if best is None else best


def cycles_per_hour(readings: DataFrame, split: str) -> float:
    """How many battery cycles the fleet's devices go through in an hour, from readings before ``split``."""
    recent = readings.where("level is not null").where(
        (F.col("event_ts") < ntz(split)) & (F.col("event_ts") >= ntz(split) - F.make_dt_interval(F.lit(SAMPLE_DAYS)))
    )
    # Whole devices as far as possible, because only readings of one device can agree.
    sample = recent.orderBy(F.xxhash64(*KEYS), F.xxhash64("event_id")).limit(SAMPLE_READINGS)
    shortest, longest = CYCLES
    step = 1 / (4 * 24 * SAMPLE_DAYS)  # a quarter of a cycle over all days
    rough = _steadiest(sample, 1 / longest, step, math.ceil((1 / shortest - 1 / longest) / step))
    return _steadiest(sample, rough - step, step / 40, 80)


def device_phases(readings: DataFrame, per_hour: float, split: str) -> DataFrame:
    """The ``phase`` of each device with usable readings before ``split``."""
    angle = _phase(F.lit(per_hour)) * (2 * math.pi)
    weight = F.exp((F.col("at") - wall_clock_micros(ntz(split))) / (HOUR * MEMORY_HOURS))
    sums = readings.where("level is not null").where(F.col("event_ts") < ntz(split)).groupBy(*KEYS).agg(
        F.sum(weight * F.cos(angle)).alias("x"), F.sum(weight * F.sin(angle)).alias("y")
    )
    return sums.where(F.hypot("x", "y") > 0).select(*KEYS, (F.atan2("y", "x") / (2 * math.pi)).alias("phase"))


def with_older_reading(readings: DataFrame, start: str, end: str, lead_hours: int) -> DataFrame:
    """Readings in ``[start, end)`` with the device's latest usable one at least ``lead_hours`` older.

    Of the time before, only each device's latest reading takes part in the ordering.
    """
    first = ntz(start) - F.make_dt_interval(F.lit(0), F.lit(lead_hours))
    usable = F.when(F.col("level").isNotNull(), F.struct("at", "event_id", "level"))
    before = readings.where(F.col("event_ts") < first).groupBy(*KEYS).agg(F.max(usable).alias("reading")).where("reading is not null")
    before = before.select(F.lit(None).cast("long").alias("event_id"), *KEYS, F.lit(None).cast("timestamp_ntz").alias("event_ts"), "reading.at", "reading.level", "reading")
    near = readings.where((F.col("event_ts") >= first) & (F.col("event_ts") < ntz(end))).withColumn("reading", usable)
    older = Window.partitionBy(*KEYS).orderBy("at").rangeBetween(Window.unboundedPreceding, -lead_hours * HOUR)
    return near.unionByName(before).withColumn("older", F.max("reading").over(older)).where(F.col("event_ts") >= ntz(start)).drop("reading")


def forecast_levels(readings: DataFrame, phases: DataFrame, per_hour: float, usual: float) -> DataFrame:
    """Add the ``forecast`` of each row's level.

    A device that the model doesn't know goes on from its older reading; without one, the ``usual``
    level is the forecast.
    """
    older = F.col("older.level") / 100 + F.col("older.at") / HOUR * F.lit(per_hour)
    left = F.coalesce("phase", older) - F.col("at") / HOUR * F.lit(per_hour)
    return readings.join(phases, list(KEYS), "left").withColumn("forecast", F.coalesce((left - F.floor(left)) * 100, F.lit(usual)))


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Mean absolute error of the forecasts, and of repeating the older reading instead."""
    known = forecasts.where("level is not null and older is not null")
    return known.agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg(F.abs(F.col("forecast") - F.col("level"))).alias("forecast_error"),
        F.avg(F.abs(F.col("older.level") - F.col("level"))).alias("repeat_error"),
    )


def battery_forecast(
    spark: SparkSession, source_root: str, start: str = "2025-04-24 00:00:00", end: str = "2025-05-01 00:00:00", lead_hours: int = 3
) -> DataFrame:
    """The battery level to expect at every event of ``[start, end)``, known ``lead_hours`` before.

    The model learns from the time before ``start``. It is stored in the folders ``model`` and
    ``phases``, and its error over the forecast events in ``errors``.
    """
    out = new_output_dir(spark, "battery_forecast")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.mode("errorifexists").parquet(f"{out}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{out}/{name}")

    readings = stored(battery_readings(canonical_events(Sources(spark, source_root).events())), "readings")
    per_hour = cycles_per_hour(readings, start)
    usual = readings.where(F.col("event_ts") < ntz(start)).agg(F.coalesce(F.avg("level"), F.lit(50.0))).first()[0]
    stored(spark.range(1).select(F.lit(per_hour).alias("cycles_per_hour"), F.lit(usual).alias("usual_level")), "model")
    phases = stored(device_phases(readings, per_hour, start), "phases")
    forecasts = stored(forecast_levels(with_older_reading(readings, start, end, lead_hours), phases, per_hour, usual), "forecasts")
    stored(forecast_errors(forecasts), "errors")
    return forecasts.select("event_id", "forecast")
