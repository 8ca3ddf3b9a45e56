"""Streaming feeds over delivered events: the event store, late events,
low-battery alerts and fleet-wide hourly totals.

Every feed keeps a delivery ledger (the event store): a batch's events are
compared with it to find first deliveries, so copies delivered in later
batches are never counted again.  The ledger is written first, marked with
the batch, and the sinks are derived from what it holds for that batch, so a
replay after a failure anywhere in between gives the same totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourwise.functions.time import hour_start, month_key, seconds_between
from hourwise.settings import BATTERY_LOW_THRESHOLD, ERROR, KEYS, new_output_dir
from hourwise.sources.append_table import AppendTable
from hourwise.sources.event_store import EventStore
from hourwise.streaming.runner import run_batches, source_event_stream

LATE_FEED = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("event_ts", T.TimestampNTZType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("prosthesis_id", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("delay_seconds", T.DoubleType()),
        T.StructField("event_month", T.IntegerType()),
    ]
)

LOW_BATTERY_DELTAS = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("prosthesis_id", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("first_low_ts", T.TimestampNTZType()),
        T.StructField("min_battery", T.IntegerType()),
        T.StructField("low_events", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

FLEET_DELTAS = T.StructType(
    [
        T.StructField("period_start", T.TimestampNTZType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("prosthesis_id", T.StringType()),
        T.StructField("events", T.LongType()),
        T.StructField("errors", T.LongType()),
        T.StructField("low_battery", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def _checkpoint(root: str, name: str) -> str:
    return f"{root}/_checkpoints/{name}"


# -- event store --------------------------------------------------------------


def ingest_stream(store: EventStore, stream: DataFrame, checkpoint: str, available_now: bool = True):
    """Continuously load deliveries into the event store, new event ids only."""
    return run_batches(stream, lambda batch, _: store.load(batch), checkpoint, available_now)


def ingest_events_stream(spark: SparkSession, source_root: str) -> DataFrame:
    """Stream the delivered events into a fresh event store and return it."""
    root = new_output_dir(spark, "ingest_events_stream")
    store = EventStore(spark, root).ensure()
    stream = source_event_stream(spark, source_root)
    ingest_stream(store, stream, _checkpoint(root, "ingest"))
    return store.read()


# -- late events --------------------------------------------------------------


def late_first_deliveries(new_events: DataFrame) -> DataFrame:
    """First deliveries that arrived at or after their hour had closed."""
    closes = F.timestamp_add("HOUR", F.lit(1), hour_start("event_ts"))
    return new_events.where(F.col("received_at") >= closes).select(
        "event_id",
        "event_ts",
        *KEYS,
        "received_at",
        seconds_between("received_at", "event_ts").alias("delay_seconds"),
        month_key("event_ts").alias("event_month"),
    )


def late_feed_stream(
    store: EventStore, feed: AppendTable, stream: DataFrame, checkpoint: str, available_now: bool = True
):
    """Append each late event to ``feed`` exactly once.

    The ledger is written first and tells what the batch brought; a replay
    finds the feed rows that are there and writes the others.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        late = late_first_deliveries(store.load_batch(batch, batch_id))
        written = feed.read().select("event_month", "event_id")
        feed.append(late.join(written, ["event_month", "event_id"], "left_anti"))

    return run_batches(stream, handle, checkpoint, available_now)


def late_event_feed(spark: SparkSession, source_root: str) -> DataFrame:
    """Stream the deliveries and return the feed of late first deliveries."""
    root = new_output_dir(spark, "late_event_feed")
    store = EventStore(spark, root, "delivery_ledger").ensure()
    feed = AppendTable(spark, root, "late_events", LATE_FEED, ("event_month",)).ensure()
    stream = source_event_stream(spark, source_root)
    late_feed_stream(store, feed, stream, _checkpoint(root, "late_events"))
    return feed.read().select(*[c for c in LATE_FEED.fieldNames() if c != "event_month"])


# -- low battery --------------------------------------------------------------


def low_battery_stream(
    store: EventStore,
    deltas: AppendTable,
    stream: DataFrame,
    checkpoint: str,
    available_now: bool = True,
    threshold: int = BATTERY_LOW_THRESHOLD,
):
    """Record, per batch, the new low readings per device and day.

    Each batch writes its own partition of ``deltas`` (replaced on replay);
    the alert table is their aggregate (``low_battery_alerts_of``).
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        low = store.load_batch(batch, batch_id).where(F.col("battery_level") < F.lit(threshold))
        per_day = low.groupBy(*KEYS, F.to_date("event_ts").alias("day")).agg(
            F.min("event_ts").alias("first_low_ts"),
            F.min("battery_level").alias("min_battery"),
            F.count(F.lit(1)).alias("low_events"),
        )
        deltas.replace_partitions(per_day.withColumn("batch_id", F.lit(batch_id).cast("long")))

    return run_batches(stream, handle, checkpoint, available_now)


def low_battery_alerts_of(deltas: DataFrame) -> DataFrame:
    """One alert per device and day from the per-batch records."""
    return deltas.groupBy(*KEYS, "day").agg(
        F.min("first_low_ts").alias("first_low_ts"),
        F.min("min_battery").alias("min_battery"),
        F.sum("low_events").cast("long").alias("low_events"),
    )


def battery_low_alerts(spark: SparkSession, source_root: str) -> DataFrame:
    """Stream the deliveries and return the low-battery alerts per device and day."""
    root = new_output_dir(spark, "battery_low_alerts")
    store = EventStore(spark, root, "delivery_ledger").ensure()
    deltas = AppendTable(spark, root, "low_battery_batches", LOW_BATTERY_DELTAS, ("batch_id",)).ensure()
    stream = source_event_stream(spark, source_root)
    low_battery_stream(store, deltas, stream, _checkpoint(root, "low_battery"))
    return low_battery_alerts_of(deltas.read())


# -- fleet hourly totals -------------------------------------------------------


def fleet_stream(
    store: EventStore,
    deltas: AppendTable,
    stream: DataFrame,
    checkpoint: str,
    available_now: bool = True,
    lateness_hours: int = 2,
    threshold: int = BATTERY_LOW_THRESHOLD,
):
    """Count each new event for its hour if it arrived in time.

    An event is accepted until ``lateness_hours`` after its hour ends
    (arrival before hour start + 1 + lateness); later events are dropped.
    Per batch, accepted events are summed per hour and device into the
    batch's own partition of ``deltas``.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        hour = hour_start("event_ts")
        accepted = store.load_batch(batch, batch_id).where(
            F.col("received_at") < F.timestamp_add("HOUR", F.lit(1 + lateness_hours), hour)
        )
        per_device = accepted.groupBy(hour.alias("period_start"), *KEYS).agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(F.col("event_type") == F.lit(ERROR)).alias("errors"),
            F.count_if(F.col("battery_level") < F.lit(threshold)).alias("low_battery"),
        )
        deltas.replace_partitions(per_device.withColumn("batch_id", F.lit(batch_id).cast("long")))

    return run_batches(stream, handle, checkpoint, available_now)


def fleet_totals_of(deltas: DataFrame) -> DataFrame:
    """Hourly fleet totals from the per-batch, per-device records."""
    return deltas.groupBy("period_start").agg(
        F.count_distinct(*KEYS).alias("active_devices"),
        F.sum("events").cast("long").alias("events"),
        F.sum("errors").cast("long").alias("errors"),
        F.sum("low_battery").cast("long").alias("low_battery"),
    )


def fleet_hourly_stream(spark: SparkSession, source_root: str) -> DataFrame:
    """Stream the deliveries and return the hourly fleet totals."""
    root = new_output_dir(spark, "fleet_hourly_stream")
    store = EventStore(spark, root, "delivery_ledger").ensure()
    deltas = AppendTable(spark, root, "fleet_batches", FLEET_DELTAS, ("batch_id",)).ensure()
    stream = source_event_stream(spark, source_root)
    fleet_stream(store, deltas, stream, _checkpoint(root, "fleet"))
    return fleet_totals_of(deltas.read())
