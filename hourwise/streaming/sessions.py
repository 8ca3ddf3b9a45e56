"""Streams that follow each device: its sessions of use, and alarms when it falls silent.

Sessions are stored by the batch that last changed them. A batch joins its events with the sessions
within reach and writes those that result; what they replace lies inside them, so the newest row of
each stretch is the session. Nothing is overwritten but the batch's own rows, and a batch that is
replayed joins the same events with the same earlier rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourwise.operators.sessions import joined_sessions
from hourwise.settings import ERROR, KEYS, MOVEMENT, new_output_dir
from hourwise.sources.append_table import AppendTable
from hourwise.sources.event_store import EventStore
from hourwise.streaming.runner import run_batches, source_event_stream

COUNTS = ("events", "movements", "errors")
PAUSE_SECONDS = 3600
SILENCE_SECONDS = 72 * 3600


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in fields])


_DEVICE = [(key, T.StringType()) for key in KEYS]
SESSIONS = _schema(
    *_DEVICE,
    ("session_start", T.TimestampNTZType()),
    ("session_end", T.TimestampNTZType()),
    *((name, T.LongType()) for name in COUNTS),
    ("batch_id", T.LongType()),
)
ALARMS = _schema(*_DEVICE, ("last_arrival", T.TimestampNTZType()), ("alarm_at", T.TimestampNTZType()), ("batch_id", T.LongType()))
PROGRESS = _schema(("read_upto", T.TimestampNTZType()), ("batch_id", T.LongType()))


def current_sessions(stored: DataFrame) -> DataFrame:
    """The newest row of every stretch of stored sessions that overlap."""
    device = Window.partitionBy(*KEYS)
    order = device.orderBy("session_start", "session_end")
    before = F.max("session_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    new = F.coalesce(F.col("session_start") > before, F.lit(True)).cast("int")
    stretches = stored.withColumn("_new", new).withColumn("_stretch", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    newest = F.row_number().over(Window.partitionBy(*KEYS, "_stretch").orderBy(F.desc("batch_id")))
    return stretches.withColumn("_newest", newest).where("_newest = 1").select(*stored.columns)


def update_sessions(sessions: AppendTable, events: DataFrame, time_col: str, pause_seconds: int, batch_id: int) -> None:
    """Store the sessions that ``events``, which a batch brought, start, lengthen or join."""
    pieces = events.groupBy(*KEYS, F.col(time_col).alias("session_start")).agg(
        F.count(F.lit(1)).alias("events"), F.count_if(F.col("event_type") == MOVEMENT).alias("movements"), F.count_if(F.col("event_type") == ERROR).alias("errors")
    ).withColumn("session_end", F.col("session_start"))
    new = joined_sessions(pieces, list(KEYS), pause_seconds, list(COUNTS))
    # Only sessions that a new stretch reaches can change; the span of the batch lets the scan skip files.
    span = new.agg(F.min("session_start").alias("low"), F.max("session_end").alias("high")).first()
    if span.low is None:
        return
    within = lambda seconds, time: F.timestamp_add("SECOND", F.lit(seconds), time)
    stored = sessions.read().where(F.col("batch_id") < batch_id)
    near = (F.col("session_end") >= within(-pause_seconds, _time(span.low))) & (F.col("session_start") <= within(pause_seconds, _time(span.high)))
    stored = current_sessions(stored.where(near).join(new.select(*KEYS).distinct(), list(KEYS), "left_semi"))
    both = stored.select(*new.columns, F.lit(0).alias("new")).union(new.withColumn("new", F.lit(1)))
    joined = joined_sessions(both, list(KEYS), pause_seconds, [*COUNTS, "new"]).where("new > 0").drop("new")
    sessions.replace_partitions(joined.withColumn("batch_id", F.lit(batch_id).cast("long")))


def _time(value) -> Column:
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def session_stream(
    store: EventStore, sessions: AppendTable, stream: DataFrame, checkpoint: str, available_now: bool = True, pause_seconds: int = PAUSE_SECONDS
):
    """Keep ``sessions`` up to date with the events of ``stream``, however late they come."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        update_sessions(sessions, store.load_batch(batch, batch_id), "event_ts", pause_seconds, batch_id)

    return run_batches(stream, handle, checkpoint, available_now)


def device_sessions(spark: SparkSession, source_root: str) -> DataFrame:
    """Stream the deliveries and return every device's sessions of use."""
    root = new_output_dir(spark, "device_sessions")
    store = EventStore(spark, root, "delivery_ledger").ensure()
    sessions = AppendTable(spark, root, "device_sessions", SESSIONS, ("batch_id",)).ensure()
    session_stream(store, sessions, source_event_stream(spark, source_root), f"{root}/_checkpoints/device_sessions")
    return current_sessions(sessions.read()).drop("batch_id")


# -- silent devices ------------------------------------------------------------


class SilenceTables:
    """What the alarms are made from: stretches of arrivals, how far the stream was read, and the alarms."""

    def __init__(self, spark: SparkSession, root: str):
        table = lambda name, schema: AppendTable(spark, root, name, schema, ("batch_id",)).ensure()
        self.arrivals, self.progress, self.alarms = table("arrivals", SESSIONS), table("progress", PROGRESS), table("alarms", ALARMS)


def silence_stream(
    store: EventStore, tables: SilenceTables, stream: DataFrame, checkpoint: str, available_now: bool = True, silence_seconds: int = SILENCE_SECONDS
):
    """Raise an alarm for every device from which nothing arrived for longer than ``silence_seconds``.

    Time passes with the arrivals of the whole fleet, so a device need not report again for its alarm. Arrivals
    of a device form stretches without such a silence; a stretch that ended long enough ago gives one alarm.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        number = F.lit(batch_id).cast("long").alias("batch_id")
        tables.progress.replace_partitions(batch.agg(F.max("received_at").alias("read_upto")).select("read_upto", number))
        update_sessions(tables.arrivals, store.load_batch(batch, batch_id), "received_at", silence_seconds, batch_id)
        progress = tables.progress.read()
        now = progress.where(F.col("batch_id") <= batch_id).agg(F.max("read_upto")).first()[0]
        before = progress.where(F.col("batch_id") < batch_id).agg(F.max("read_upto")).first()[0]
        if now is None:
            return
        alarm_at = F.timestamp_add("SECOND", F.lit(silence_seconds), F.col("session_end"))
        stretches = tables.arrivals.read().where(F.col("batch_id") <= batch_id)
        if before is not None:  # older ends raised their alarm before
            stretches = stretches.where(F.timestamp_add("SECOND", F.lit(silence_seconds), F.col("session_end")) >= _time(before))
        due = current_sessions(stretches).where(alarm_at < _time(now)).select(*KEYS, F.col("session_end").alias("last_arrival"), alarm_at.alias("alarm_at"))
        raised = tables.alarms.read().where(F.col("batch_id") < batch_id).select(*KEYS, "last_arrival")
        tables.alarms.replace_partitions(due.join(raised, [*KEYS, "last_arrival"], "left_anti").withColumn("batch_id", number))

    return run_batches(stream, handle, checkpoint, available_now)


def silent_device_alarms(spark: SparkSession, source_root: str) -> DataFrame:
    """Stream the deliveries and return the alarms of devices that had fallen silent."""
    root = new_output_dir(spark, "silent_device_alarms")
    store, tables = EventStore(spark, root, "delivery_ledger").ensure(), SilenceTables(spark, root)
    silence_stream(store, tables, source_event_stream(spark, source_root), f"{root}/_checkpoints/silent_devices")
    return tables.alarms.read().drop("batch_id")
