"""Operations over the scheduler's run log and delivery times.

Which hours were built, which were missed or went stale because events
arrived after their build, what a catch-up must rebuild, how late events
arrive, and what the mart looked like as the hourly builds produced it.

An event is one ``event_id`` arriving at its earliest ``received_at``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourwise.functions.text import empty_if_null
from hourwise.functions.time import hour_start, ntz, parse_ntz, seconds_between
from hourwise.operators.asof import load_as_of, load_grid, records_by_load
from hourwise.operators.dedup import canonical_events, first_deliveries
from hourwise.operators.rollup import rollup_periods
from hourwise.operators.runs import SUCCESS, aligned_runs, hour_spine, last_builds, latest_run_per_hour
from hourwise.plans.mart import mart_from_sources
from hourwise.settings import KEYS
from hourwise.sources.readers import Sources
from hourwise.sources.schemas import MART_COLUMNS

SPAN_START = "2025-03-01 00:00:00"
SPAN_END = "2025-05-01 00:00:00"


def _in_span(start: dt.datetime, end: dt.datetime) -> F.Column:
    return (F.col("period_start") >= ntz(start)) & (F.col("period_start") < ntz(end))


def run_interval_check(spark: SparkSession, source_root: str) -> DataFrame:
    """Runs whose interval is not one aligned hour, with the problem found."""
    runs = Sources(spark, source_root).etl_runs()
    start = F.col("data_interval_start")
    problem = (
        F.when(hour_start(start) != start, F.lit("unaligned"))
        .when(F.col("data_interval_end") != F.timestamp_add("HOUR", F.lit(1), start), F.lit("not_one_hour"))
    )
    return runs.select(
        "run_id", "run_type", "data_interval_start", "data_interval_end", problem.alias("problem")
    ).where(F.col("problem").isNotNull())


def window_status(
    spark: SparkSession, source_root: str, span_start: str = SPAN_START, span_end: str = SPAN_END
) -> DataFrame:
    """Every hour of the span: aligned runs, successes, state of the latest run."""
    start, end = parse_ntz(span_start), parse_ntz(span_end)
    runs = aligned_runs(Sources(spark, source_root).etl_runs())
    counts = runs.groupBy("period_start").agg(
        F.count(F.lit(1)).alias("runs"), F.count_if(F.col("state") == SUCCESS).alias("successes")
    )
    last = latest_run_per_hour(runs).select("period_start", F.col("state").alias("last_state"))
    return (
        hour_spine(spark, start, end)
        .join(counts, "period_start", "left")
        .join(last, "period_start", "left")
        .select(
            "period_start",
            F.coalesce("runs", F.lit(0)).cast("long").alias("runs"),
            F.coalesce("successes", F.lit(0)).cast("long").alias("successes"),
            "last_state",
        )
    )


def missed_windows(
    spark: SparkSession, source_root: str, span_start: str = SPAN_START, span_end: str = SPAN_END
) -> DataFrame:
    """Hours of the span holding events that no aligned run built successfully."""
    start, end = parse_ntz(span_start), parse_ntz(span_end)
    src = Sources(spark, source_root)
    events = src.events().where((F.col("event_ts") >= ntz(start)) & (F.col("event_ts") < ntz(end)))
    per_hour = events.groupBy(hour_start("event_ts").alias("period_start")).agg(
        F.count_distinct("event_id").alias("events")
    )
    runs = aligned_runs(src.etl_runs()).groupBy("period_start").agg(
        F.count(F.lit(1)).alias("runs"), F.count_if(F.col("state") == SUCCESS).alias("_ok")
    )
    joined = per_hour.join(runs, "period_start", "left")
    return joined.where(F.coalesce("_ok", F.lit(0)) == 0).select(
        "period_start", "events", F.coalesce("runs", F.lit(0)).cast("long").alias("runs")
    )


def _hourly_arrivals(events: DataFrame) -> DataFrame:
    """First deliveries with their hour: ``event_id``, ``period_start``, ``arrived``."""
    return first_deliveries(events).select(
        "event_id", hour_start("event_ts").alias("period_start"), F.col("received_at").alias("arrived")
    )


def stale_windows(spark: SparkSession, source_root: str) -> DataFrame:
    """Built hours that received events at or after their last successful build."""
    src = Sources(spark, source_root)
    builds = last_builds(src.etl_runs())
    arrivals = _hourly_arrivals(src.events()).join(builds, "period_start")
    per_hour = arrivals.groupBy("period_start", "built_at").agg(
        F.count_if(F.col("arrived") >= F.col("built_at")).alias("late_events"),
        F.count(F.lit(1)).alias("total_events"),
    )
    return per_hour.where(F.col("late_events") > 0)


def rebuild_plan(
    spark: SparkSession, source_root: str, span_start: str = SPAN_START, span_end: str = SPAN_END
) -> DataFrame:
    """Hours of the span that need a rebuild, to plan a catch-up."""
    return hours_to_rebuild(Sources(spark, source_root), parse_ntz(span_start), parse_ntz(span_end))


def hours_to_rebuild(src: Sources, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Hours of ``[start, end)`` that were never built, or got events since their last build."""
    arrivals = _hourly_arrivals(src.events()).where(_in_span(start, end))
    per_hour = arrivals.groupBy("period_start").agg(F.max("arrived").alias("_last_arrival"))
    joined = per_hour.join(last_builds(src.etl_runs()), "period_start", "left")
    reason = (
        F.when(F.col("built_at").isNull(), F.lit("never_built"))
        .when(F.col("_last_arrival") >= F.col("built_at"), F.lit("late_events"))
    )
    return joined.select("period_start", reason.alias("reason")).where(F.col("reason").isNotNull())


def late_arrivals_hourly(spark: SparkSession, source_root: str) -> DataFrame:
    """Per hour of event time: events, events arriving after the hour closed, max delay."""
    events = canonical_events(Sources(spark, source_root).events())
    hour = hour_start("event_ts")
    return events.groupBy(hour.alias("period_start")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("received_at") >= F.timestamp_add("HOUR", F.lit(1), hour)).alias("late_events"),
        F.max(seconds_between("received_at", "event_ts")).alias("max_delay_seconds"),
    )


def arrival_lag_quantiles(spark: SparkSession, source_root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate daily 50th, 95th and 99th percentile delivery delay in seconds."""
    events = canonical_events(Sources(spark, source_root).events())
    delays = events.select(
        F.to_date("event_ts").alias("day"), seconds_between("received_at", "event_ts").alias("delay")
    )
    grouped = delays.groupBy("day").agg(
        F.count(F.lit(1)).alias("events"),
        F.percentile_approx("delay", [0.5, 0.95, 0.99], accuracy).alias("_q"),
    )
    return grouped.select(
        "day", "events", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99")
    )


def hours_touched_by_arrivals(
    spark: SparkSession,
    source_root: str,
    arrival_start: str = "2025-04-14 00:00:00",
    arrival_end: str = "2025-04-15 00:00:00",
) -> DataFrame:
    """Event hours touched by deliveries in an arrival interval.

    Only the ids delivered in the interval are looked up in the whole table
    (event id and arrival columns only) to find which of them arrived for
    the first time, instead of deduplicating every event.
    """
    start, end = parse_ntz(arrival_start), parse_ntz(arrival_end)
    raw = Sources(spark, source_root).events()
    delivered = raw.where((F.col("received_at") >= ntz(start)) & (F.col("received_at") < ntz(end)))
    ids = delivered.select("event_id").distinct()
    first = (
        raw.select("event_id", "received_at")
        .join(ids, "event_id", "left_semi")
        .groupBy("event_id")
        .agg(F.min("received_at").alias("_first"))
        .where((F.col("_first") >= ntz(start)) & (F.col("_first") < ntz(end)))
        .select("event_id", F.lit(True).alias("_new"))
    )
    rows = delivered.select("event_id", hour_start("event_ts").alias("period_start")).join(
        first, "event_id", "left"
    )
    return rows.groupBy("period_start").agg(
        F.count(F.lit(1)).alias("arrivals"),
        F.count_distinct(F.when(F.col("_new"), F.col("event_id"))).alias("new_events"),
    )


def as_built_frame(src: Sources) -> DataFrame:
    """The mart of every successfully built hour, as its last build saw it.

    A build sees the events that arrived before ``built_at`` and the CRM
    loads staged at or before it.
    """
    snapshots = src.crm_snapshots()
    builds = load_as_of(last_builds(src.etl_runs()), load_grid(snapshots), "built_at")
    seen = (
        first_deliveries(src.events())
        .withColumn("period_start", hour_start("event_ts"))
        .join(builds.select("period_start", "built_at"), "period_start")
        .where(F.col("received_at") < F.col("built_at"))
    )
    rollup = rollup_periods(seen, "hour").join(builds, "period_start")
    known = records_by_load(snapshots)
    joined = rollup.join(known, [*KEYS, "as_of_load"], "left")
    return joined.select(
        *[
            empty_if_null(c[len("crm_"):]).alias(c) if c.startswith("crm_") else F.col(c)
            for c in MART_COLUMNS
        ],
        "built_at",
    )


def mart_as_built(spark: SparkSession, source_root: str) -> DataFrame:
    """Reconstruct the mart as the scheduled hourly builds produced it."""
    return as_built_frame(Sources(spark, source_root))


def mart_drift(spark: SparkSession, source_root: str) -> DataFrame:
    """Mart rows of built hours that a full rebuild would change."""
    src = Sources(spark, source_root)
    built = as_built_frame(src).select(
        "period_start",
        *KEYS,
        F.col("telemetry_events_count").alias("built_events"),
        *[F.col(c).alias(f"b_{c}") for c in ("crm_client_name", "crm_email", "crm_country")],
    )
    hours = last_builds(src.etl_runs()).select("period_start")
    full = mart_from_sources(src).join(hours, "period_start", "left_semi")
    joined = full.join(built, ["period_start", *KEYS], "left")
    crm_changed = F.lit(False)
    for c in ("crm_client_name", "crm_email", "crm_country"):
        crm_changed = crm_changed | (F.col(c) != F.col(f"b_{c}"))
    present = F.col("built_events").isNotNull()
    changed = present & crm_changed
    differs = ~present | (F.col("built_events") != F.col("telemetry_events_count")) | changed
    return joined.where(differs).select(
        "period_start",
        *KEYS,
        F.coalesce("built_events", F.lit(0)).cast("long").alias("built_events"),
        F.col("telemetry_events_count").alias("full_events"),
        changed.alias("crm_changed"),
    )
