"""Fleet and device analytics over the raw telemetry.

Every query reads whole tables.  Events are first reduced to one row per
``event_id`` where the measure must count an event once; aggregation is
done per group before any join, so joins see one row per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourwise.functions.measures import average_or_zero
from hourwise.functions.time import hour_start, month_key
from hourwise.operators.dedup import canonical_events, latest_per_key
from hourwise.operators.episodes import consecutive_runs, hourly_gaps
from hourwise.operators.rollup import rollup_periods
from hourwise.plans.mart import latest_crm_of
from hourwise.settings import BATTERY_LOW_THRESHOLD, CANONICAL_EVENT_TYPES, ERROR, KEYS, MOVEMENT
from hourwise.sources.readers import Sources



def _low():
    return F.col("battery_level") < F.lit(BATTERY_LOW_THRESHOLD)


def _err():
    return F.col("event_type") == F.lit(ERROR)


def daily_device_rollup(spark: SparkSession, source_root: str) -> DataFrame:
    """The mart's six measures per calendar day and device, for long ranges.

    Averages are taken over the day's readings directly, not over hours.
    """
    return rollup_periods(canonical_events(Sources(spark, source_root).events()), "day")


def monthly_user_summary(spark: SparkSession, source_root: str) -> DataFrame:
    """Each user's telemetry per calendar month across all their devices."""
    events = canonical_events(Sources(spark, source_root).events())
    return events.groupBy("user_id", month_key("event_ts").alias("month_key")).agg(
        F.count_distinct("prosthesis_id").alias("devices"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_type") == F.lit(MOVEMENT)).alias("movements"),
        F.count_if(_err()).alias("errors"),
        F.count_if(_low()).alias("battery_low"),
        average_or_zero("signal_level").alias("avg_signal"),
    )


def fleet_hourly_summary(spark: SparkSession, source_root: str) -> DataFrame:
    """Fleet-wide totals per hour: active devices, events, errors, low battery."""
    events = canonical_events(Sources(spark, source_root).events())
    return events.groupBy(hour_start("event_ts").alias("period_start")).agg(
        F.count_distinct(*KEYS).alias("active_devices"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(_err()).alias("errors"),
        F.count_if(_low()).alias("low_battery"),
        average_or_zero("signal_level").alias("avg_signal"),
    )


def country_daily_errors(spark: SparkSession, source_root: str) -> DataFrame:
    """Daily error rates per CRM country of each device's latest record.

    Events are aggregated per day and device first, so the CRM join sees
    one row per device-day instead of one per event.
    """
    src = Sources(spark, source_root)
    per_device = canonical_events(src.events()).groupBy(
        F.to_date("event_ts").alias("day"), *KEYS
    ).agg(F.count(F.lit(1)).alias("events"), F.count_if(_err()).alias("errors"))
    crm = latest_crm_of(src.crm_snapshots(), src.crm_users()).select(*KEYS, "country")
    joined = per_device.join(crm, list(KEYS), "left")
    return joined.groupBy("day", F.coalesce("country", F.lit("")).alias("country")).agg(
        F.count(F.lit(1)).alias("devices"),
        F.sum("events").cast("long").alias("events"),
        F.sum("errors").cast("long").alias("errors"),
    ).withColumn("error_rate", F.col("errors") / F.col("events"))


def top_error_devices_daily(
    spark: SparkSession, source_root: str, top: int = 10
) -> DataFrame:
    """The ten devices with the most errors on each day.

    Ties go to more events, then user and device id.  The rank filter is
    planned as a window group limit, applied before and after the shuffle.
    """
    events = canonical_events(Sources(spark, source_root).events())
    per_device = events.groupBy(F.to_date("event_ts").alias("day"), *KEYS).agg(
        F.count_if(_err()).alias("errors"), F.count(F.lit(1)).alias("events")
    ).where(F.col("errors") > 0)
    order = [F.col("errors").desc(), F.col("events").desc(), F.col("user_id"), F.col("prosthesis_id")]
    ranked = per_device.withColumn("place", F.row_number().over(Window.partitionBy("day").orderBy(*order)))
    return ranked.where(F.col("place") <= top).select(
        "day", F.col("place").cast("int"), *KEYS, "errors", "events"
    )


def device_last_seen(spark: SparkSession, source_root: str) -> DataFrame:
    """Per device: latest event, its type and battery, last arrival, event count."""
    raw = Sources(spark, source_root).events()
    events = canonical_events(raw)
    latest = latest_per_key(
        events, list(KEYS), [F.col("event_ts").desc(), F.col("event_id").desc()]
    ).select(
        *KEYS,
        F.col("event_ts").alias("last_event_ts"),
        F.col("event_type").alias("last_event_type"),
        F.col("battery_level").alias("last_battery_level"),
    )
    counts = events.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("events"))
    arrivals = raw.groupBy(*KEYS).agg(F.max("received_at").alias("last_received_at"))
    return (
        latest.join(counts, list(KEYS))
        .join(arrivals, list(KEYS), "left")
        .select(*KEYS, "last_event_ts", "last_event_type", "last_battery_level", "last_received_at", "events")
    )


def low_battery_episodes(spark: SparkSession, source_root: str) -> DataFrame:
    """Runs of consecutive hours in which a device kept reporting low battery."""
    events = canonical_events(Sources(spark, source_root).events())
    low_hours = events.where(_low()).groupBy(*KEYS, hour_start("event_ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("low_events")
    )
    runs = consecutive_runs(low_hours, list(KEYS), "hour", "low_events")
    return runs.select(
        *KEYS, F.col("run_start").alias("episode_start"), F.col("periods").alias("hours"), "low_events"
    )


def device_hourly_gaps(spark: SparkSession, source_root: str) -> DataFrame:
    """Hours without events inside each device's active span.

    Hours in which the whole fleet was silent point to a delivery outage,
    the others to an idle device.
    """
    events = canonical_events(Sources(spark, source_root).events())
    active = events.where(F.col("event_ts").isNotNull()).select(*KEYS, hour_start("event_ts").alias("hour"))
    return hourly_gaps(active.distinct(), list(KEYS))


def event_type_profile(spark: SparkSession, source_root: str) -> DataFrame:
    """Every delivered ``event_type`` spelling with its row and event counts."""
    raw = Sources(spark, source_root).events()
    return raw.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("event_id").alias("events"),
    ).withColumn(
        "canonical", F.coalesce(F.col("event_type").isin(*CANONICAL_EVENT_TYPES), F.lit(False))
    )


def user_device_counts(spark: SparkSession, source_root: str) -> DataFrame:
    """Per CRM user: devices owned, devices sending telemetry, their events."""
    src = Sources(spark, source_root)
    crm = src.crm_users().select(*KEYS)
    pairs = src.events().select(*KEYS, "event_id").distinct().join(crm, list(KEYS), "left_semi")
    per_user_events = pairs.select("user_id", "event_id").distinct().groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events")
    )
    active = pairs.select(*KEYS).distinct().groupBy("user_id").agg(
        F.count(F.lit(1)).alias("active_devices")
    )
    owned = crm.groupBy("user_id").agg(F.count(F.lit(1)).alias("crm_devices"))
    return (
        owned.join(active, "user_id", "left")
        .join(per_user_events, "user_id", "left")
        .select(
            "user_id",
            "crm_devices",
            F.coalesce("active_devices", F.lit(0)).cast("long").alias("active_devices"),
            F.coalesce("events", F.lit(0)).cast("long").alias("events"),
        )
    )


def approx_distinct_devices_hourly(
    spark: SparkSession, source_root: str, relative_sd: float = 0.01
) -> DataFrame:
    """HyperLogLog estimate of distinct active devices per hour.

    With a relative standard deviation of 1%, an estimate off by more than
    5% is a five-sigma event; the sketch merges map-side, so no device list
    is ever shuffled.
    """
    raw = Sources(spark, source_root).events()
    return raw.groupBy(hour_start("event_ts").alias("period_start")).agg(
        F.approx_count_distinct(F.struct(*KEYS), relative_sd).alias("devices_estimate")
    )


def signal_percentiles_daily(
    spark: SparkSession, source_root: str, accuracy: int = 10000
) -> DataFrame:
    """Approximate daily median and 90th percentile signal per device.

    ``percentile_approx`` returns a reading of the group whose rank is
    within ``n / accuracy`` of the exact one.
    """
    events = canonical_events(Sources(spark, source_root).events()).where(
        F.col("signal_level").isNotNull()
    )
    grouped = events.groupBy(*KEYS, F.to_date("event_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx("signal_level", [0.5, 0.9], accuracy).alias("_q"),
    )
    return grouped.select(
        *KEYS, "day", "readings", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def shared_device_ids(spark: SparkSession, source_root: str) -> DataFrame:
    """Device ids reported under more than one user id, with the first owner."""
    events = canonical_events(Sources(spark, source_root).events())
    shared = events.groupBy("prosthesis_id").agg(
        F.count_distinct("user_id").alias("owners"), F.count(F.lit(1)).alias("events")
    ).where(F.col("owners") >= 2)
    candidates = events.join(shared.select("prosthesis_id"), "prosthesis_id", "left_semi")
    first = latest_per_key(
        candidates, ["prosthesis_id"], [F.col("event_ts").asc(), F.col("event_id").asc()]
    ).select("prosthesis_id", F.col("user_id").alias("first_user_id"))
    return shared.join(first, "prosthesis_id").select("prosthesis_id", "owners", "events", "first_user_id")
