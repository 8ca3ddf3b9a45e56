"""How clients use their devices, and what their devices' readings say."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourwise.functions.text import empty_if_null
from hourwise.functions.time import day_key, hour_start, to_second, wall_clock_micros
from hourwise.operators.dedup import canonical_events, first_deliveries
from hourwise.operators.medians import medians
from hourwise.operators.quality import clean_event_type, cleaned
from hourwise.plans.mart import latest_crm_of
from hourwise.settings import BATTERY_LOW_THRESHOLD, ERROR, KEYS, new_output_dir
from hourwise.sources.append_table import AppendTable
from hourwise.sources.readers import Sources

_HOUR_MICROS = 3_600_000_000


def fleet_totals(spark: SparkSession, source_root: str) -> DataFrame:
    """Devices, events and low batteries by country, event type and day, with every subtotal.

    A null stands for all values of its column. Events are first counted per device, type and day,
    so the grouping sets multiply these rows and not the events.
    """
    src = Sources(spark, source_root)
    low = F.count_if(F.col("battery_level") < BATTERY_LOW_THRESHOLD).alias("battery_low")
    per_device = canonical_events(src.events()).groupBy(*KEYS, clean_event_type().alias("event_type"), F.to_date("event_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("events"), low
    )
    crm = latest_crm_of(src.crm_snapshots(), src.crm_users()).select(*KEYS, "country")
    rows = per_device.join(crm, list(KEYS), "left").withColumn("country", empty_if_null("country"))
    return rows.cube("country", "event_type", "day").agg(
        F.count_distinct(*KEYS).alias("devices"), F.sum("events").alias("events"), F.sum("battery_low").alias("battery_low")
    )


def client_retention(spark: SparkSession, source_root: str) -> DataFrame:
    """How many clients of each first week are active in the weeks after it.

    A client is active in a week, Monday to Sunday, in which an event of theirs arrived.
    """
    events = cleaned(canonical_events(Sources(spark, source_root).events()))
    active = events.select("user_id", F.trunc(F.to_date("received_at"), "week").alias("week")).distinct()
    cohorts = active.withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    weeks = cohorts.groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("active_clients"))
    first = F.when(F.col("week") == F.col("cohort_week"), F.col("active_clients"))
    weeks = weeks.withColumn("cohort_size", F.max(first).over(Window.partitionBy("cohort_week")))
    return weeks.select("cohort_week", "week", "cohort_size", "active_clients", (F.col("active_clients") / F.col("cohort_size")).alias("share"))


def errors_before_low_battery(spark: SparkSession, source_root: str, hours: int = 6) -> DataFrame:
    """Events at which a battery runs low within ``hours`` after errors of the same device.

    A battery runs low where its level falls below the threshold from at or above it. Events without
    a level that are no errors play no part and are dropped before the sort.
    """
    events = canonical_events(Sources(spark, source_root).events())
    error = F.col("event_type") == ERROR
    events = events.where(error | F.col("battery_level").isNotNull()).select(
        "event_id", *KEYS, "event_ts", "battery_level", F.when(error, F.col("event_ts")).alias("error_ts"), wall_clock_micros("event_ts").alias("at")
    )
    device = Window.partitionBy(*KEYS)
    earlier = device.orderBy("at", "event_id").rowsBetween(Window.unboundedPreceding, -1)
    too_early = device.orderBy("at").rangeBetween(Window.unboundedPreceding, -hours * _HOUR_MICROS - 1)
    found = events.withColumns({
        "before": F.last("battery_level", ignorenulls=True).over(earlier),
        "errors": F.count("error_ts").over(earlier) - F.count("error_ts").over(too_early),
    })
    low = (F.col("battery_level") < BATTERY_LOW_THRESHOLD) & (F.col("before") >= BATTERY_LOW_THRESHOLD) & (F.col("errors") > 0)
    # Low events are put where their hours begin. Going back in time from the last error, the error met last
    # before that place is the first of those hours. Errors at the very place count.
    place = lambda at, start, error_ts: F.struct(at.alias("place"), F.lit(start).alias("start"), error_ts.alias("first_error_ts"))
    nothing = F.lit(None).cast("timestamp_ntz")
    places = F.array(F.when(low, place(F.col("at") - hours * _HOUR_MICROS, True, nothing)), F.when(F.col("error_ts").isNotNull(), place(F.col("at"), False, F.col("error_ts"))))
    back = device.orderBy(F.col("place").desc(), "start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = found.select("event_id", *KEYS, F.col("event_ts").alias("low_ts"), "errors", F.inline(F.array_compact(places)))
    return placed.withColumn("first_error_ts", F.last("first_error_ts", ignorenulls=True).over(back)).where("start").drop("place", "start")


def unusual_readings(spark: SparkSession, source_root: str, least: int = 20, factor: float = 6.0) -> DataFrame:
    """Sensor readings more than ``factor`` times the usual spread away from what is usual for the device.

    Usual is the median of a device's readings, and the spread that of their distances from it, so the
    outliers themselves move neither. Devices with fewer than ``least`` readings are left out.
    """
    events = first_deliveries(Sources(spark, source_root).events())
    sensors = F.array(*(F.struct(F.lit(name).alias("sensor"), F.col(f"{name}_level").alias("reading")) for name in ("signal", "noise")))
    readings = events.select("event_id", *KEYS, F.inline(sensors)).where(F.col("reading").isNotNull() & ~F.isnan("reading"))
    keys = [*KEYS, "sensor"]
    values = readings.groupBy(*keys, "reading").agg(F.count(F.lit(1)).alias("n"))
    usual = medians(values, keys, "reading").where(F.col("n") >= least).select(*keys, F.col("median").alias("usual"))
    distances = values.join(usual, keys).withColumn("distance", F.abs(F.col("reading") - F.col("usual")))
    distances = distances.groupBy(*keys, "usual", "distance").agg(F.sum("n").alias("n"))
    spread = medians(distances, [*keys, "usual"], "distance").select(*keys, "usual", F.col("median").alias("spread"))
    far = F.abs(F.col("reading") - F.col("usual")) > factor * F.col("spread")
    return readings.join(spread, keys).where(far).select("event_id", "sensor", *KEYS, "reading", "usual", "spread")


# -- the CRM's details over time ----------------------------------------------

_DETAILS = ("client_name", "email", "country")


def detail_periods(snapshots: DataFrame) -> DataFrame:
    """Each device's CRM details as periods: ``keys``, ``period``, ``valid_from``, ``valid_to`` and the details.

    Known at any time is the version with the greatest update time of those staged by then, ties going to
    the later load. Period 0 is the time before the first load, without details.
    """
    device = Window.partitionBy(*KEYS)
    version = F.struct(to_second("updated_at").alias("_u"), "load_seq", *(empty_if_null(c).alias(c) for c in _DETAILS))
    # Loads staged at the same time are one step: the frame takes in all rows of that time.
    known = snapshots.select(*KEYS, "loaded_at", F.max(version).over(device.orderBy("loaded_at")).alias("v")).distinct()
    known = known.select(*KEYS, F.col("loaded_at").alias("valid_from"), F.struct(*(F.col(f"v.{c}").alias(c) for c in _DETAILS)).alias("d"))
    none = F.struct(*(F.lit("").alias(c) for c in _DETAILS))
    start = snapshots.select(*KEYS).distinct().select(*KEYS, F.lit(None).cast("timestamp_ntz").alias("valid_from"), none.alias("d"))
    in_time = device.orderBy(F.col("valid_from").asc_nulls_first())
    last, from_start = F.lag("d").over(in_time), F.row_number().over(in_time) == 2
    changes = start.union(known).withColumn("changed", F.coalesce(last != F.col("d"), F.lit(True)) | from_start).where("changed")
    return changes.select(
        *KEYS, (F.row_number().over(in_time) - 1).alias("period"), "valid_from", F.lead("valid_from").over(in_time).alias("valid_to"), "d.*"
    )


def client_history(spark: SparkSession, source_root: str) -> DataFrame:
    """Store each device's CRM details as dated periods, and count the telemetry of each.

    Events meet only the periods of their own device, which are as many as its details had changes.
    """
    src = Sources(spark, source_root)
    out = new_output_dir(spark, "client_history")
    detail_periods(src.crm_snapshots()).write.mode("errorifexists").parquet(out)
    periods = spark.read.parquet(out)
    events = canonical_events(src.events()).select(*KEYS, "event_ts", (F.col("event_type") == ERROR).alias("error"))
    spans = periods.select(*(F.col(k).alias(f"_{k}") for k in KEYS), "period", "valid_from", "valid_to")
    within = (F.col("valid_from").isNull() | (F.col("event_ts") >= F.col("valid_from"))) & (F.col("valid_to").isNull() | (F.col("event_ts") < F.col("valid_to")))
    own = (F.col(KEYS[0]) == F.col(f"_{KEYS[0]}")) & (F.col(KEYS[1]) == F.col(f"_{KEYS[1]}"))
    counts = events.join(spans, own & within, "left").groupBy(*KEYS, F.coalesce("period", F.lit(0)).alias("period")).agg(
        F.count(F.lit(1)).alias("events"), F.count_if("error").alias("errors")
    )
    zero = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return periods.join(counts, [*KEYS, "period"], "full_outer").select(
        *KEYS, "period", "valid_from", "valid_to", *(empty_if_null(c).alias(c) for c in _DETAILS), zero("events"), zero("errors")
    )


# -- active devices from stored summaries -------------------------------------

# Registers of a summary as a power of two; gives a standard error of 0.8 %.
SKETCH_SIZE = 14

DEVICE_SKETCHES = T.StructType([
    T.StructField("period_start", T.TimestampNTZType()),
    T.StructField("devices", T.BinaryType()),
    T.StructField("period_day", T.IntegerType()),
])


def sketch_table(spark: SparkSession, root: str) -> AppendTable:
    """The table of hourly summaries below ``root``, created if absent."""
    return AppendTable(spark, root, "device_sketches", DEVICE_SKETCHES, ("period_day",)).ensure()


def add_to_sketches(sketches: AppendTable, events: DataFrame) -> None:
    """Bring the devices of ``events`` into the summaries of their hours.

    A device counts once however often it is added, so events may repeat. Only days that the events
    lie in are read and written, and there only the hours of the events change.
    """
    new = events.groupBy(hour_start("event_ts").alias("period_start")).agg(F.hll_sketch_agg(F.xxhash64(*KEYS), SKETCH_SIZE).alias("devices"))
    new = new.withColumn("period_day", day_key("period_start"))
    scratch = new_output_dir(sketches.spark, "device_sketches")
    new.write.mode("errorifexists").parquet(f"{scratch}/new")
    new = sketches.spark.read.parquet(f"{scratch}/new")
    stored = sketches.read().join(new.select("period_day").distinct(), "period_day", "left_semi").select(new.columns)
    joined = stored.union(new).groupBy("period_start", "period_day").agg(F.hll_union_agg("devices").alias("devices"))
    joined.write.mode("errorifexists").parquet(f"{scratch}/joined")
    sketches.replace_partitions(sketches.spark.read.parquet(f"{scratch}/joined"))


def active_devices(sketches: DataFrame, days: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """Distinct devices of each active day and of the periods of so many ``days`` that end with it."""
    daily = sketches.groupBy(F.to_date("period_start").alias("active")).agg(F.hll_union_agg("devices").alias("devices"))
    spread = daily.select("active", "devices", F.explode(F.sequence(F.lit(0), F.lit(max(days) - 1))).alias("ago"))
    counts = [F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("ago") < n, F.col("devices")))).alias(f"devices_{n}d") for n in days]
    totals = spread.groupBy(F.date_add("active", F.col("ago")).alias("day")).agg(F.min("ago").alias("_ago"), *counts)
    return totals.where("_ago = 0").drop("_ago")


def active_devices_rolling(spark: SparkSession, source_root: str) -> DataFrame:
    """Daily, weekly and monthly active devices, from summaries stored per hour."""
    sketches = sketch_table(spark, new_output_dir(spark, "active_devices_rolling"))
    add_to_sketches(sketches, Sources(spark, source_root).events())
    return active_devices(sketches.read())
