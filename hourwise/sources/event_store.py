"""The event store: delivered telemetry, one row per event, by event month and day.

Loading is idempotent: a load keeps each event's first delivery and adds
only events whose id is not stored yet, so reloading the same input, or a
stream batch that is replayed after a failure, changes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourwise.functions.time import day_key, month_key, ntz
from hourwise.operators.dedup import canonical_events, first_deliveries
from hourwise.sources.schemas import TELEMETRY_EVENTS, ddl
from hourwise.sources.tables import create_table, database_for, fresh_table, insert_rows

EVENT_COLUMNS = TELEMETRY_EVENTS.fieldNames()

# How far a load goes back before the last delivery that an earlier one read.
OVERLAP = dt.timedelta(hours=1)


class EventStore:
    """A Parquet table of events partitioned by ``event_month`` (``yyyyMM``)
    and, below it, ``event_day`` (``yyyyMMdd``).

    The day level keeps the duplicate check of a load and the reads of a
    window to the days they touch, however long the store's history is.
    """

    def __init__(self, spark: SparkSession, root: str, name: str = "telemetry_events"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.name = name
        self.table = f"`{database_for(self.root)}`.`{name}`"

    def ensure(self) -> EventStore:
        """Create the store if absent; existing events are kept."""
        columns = f"{ddl(TELEMETRY_EVENTS)}, batch_id bigint, event_month int, event_day int"
        create_table(self.spark, self.root, self.name, columns, ("event_month", "event_day"))
        return self

    def read(self) -> DataFrame:
        """All stored events (without the partition column)."""
        return fresh_table(self.spark, self.table).select(*EVENT_COLUMNS)

    def read_partitioned(self, session: SparkSession | None = None) -> DataFrame:
        """All stored events with their partition columns, in the given session."""
        return fresh_table(session or self.spark, self.table)

    def read_window(self, start: dt.datetime, end: dt.datetime) -> DataFrame:
        """Stored events with ``start <= event_ts < end``.

        The month partitions of the range are pruned and the time filter is
        pushed into the Parquet scan.
        """
        last = end - dt.timedelta(microseconds=1)
        months = (F.col("event_month") >= start.year * 100 + start.month) & (
            F.col("event_month") <= last.year * 100 + last.month
        )
        days = (F.col("event_day") >= int(start.strftime("%Y%m%d"))) & (
            F.col("event_day") <= int(last.strftime("%Y%m%d"))
        )
        rows = fresh_table(self.spark, self.table).where(months & days)
        rows = rows.where((F.col("event_ts") >= ntz(start)) & (F.col("event_ts") < ntz(end)))
        return rows.select(*EVENT_COLUMNS)

    def new_events(self, delivered: DataFrame, once: Callable[[DataFrame], DataFrame] = canonical_events) -> DataFrame:
        """First deliveries of ``delivered`` whose event id is not stored yet.

        Copies share ``event_ts``, so the stored ids are looked up only in
        the days the input touches: the join on the partition columns lets
        Spark prune the other days at run time.  ``once`` keeps the first delivery of each event.
        """
        first = once(delivered.select(*EVENT_COLUMNS)).select(
            *EVENT_COLUMNS, month_key("event_ts").alias("event_month"), day_key("event_ts").alias("event_day")
        )
        if delivered.sparkSession.sql(f"SHOW PARTITIONS {self.table}").isEmpty():
            return first
        stored = fresh_table(delivered.sparkSession, self.table).select("event_month", "event_day", "event_id")
        days = first.select("event_month", "event_day").distinct()
        stored = stored.join(days, ["event_month", "event_day"], "left_semi")
        return first.join(stored, ["event_month", "event_day", "event_id"], "left_anti")

    def load(self, delivered: DataFrame, batch_id: int | None = None) -> None:
        """Append the new events of ``delivered``, sorted by month and time.

        Rows are dealt out by day before the write, so a task writes few
        days; Spark splits a large day over several tasks and joins small
        ones.  ``batch_id`` marks the rows with the stream batch that
        brought them.
        """
        once = first_deliveries if batch_id is None else canonical_events  # a stream's batch is small
        rows = self.new_events(delivered, once).hint("rebalance", F.col("event_month"), F.col("event_day"))
        rows = rows.sortWithinPartitions("event_month", "event_day", "event_ts")
        insert_rows(
            rows.select(*EVENT_COLUMNS, F.lit(batch_id).cast("long").alias("batch_id"), "event_month", "event_day"),
            f"INSERT INTO TABLE {self.table} SELECT * FROM {{rows}}",
        )

    def load_new(self, delivered: DataFrame) -> DataFrame:
        """Load the deliveries that arrived since the last call; return what was read.

        How far earlier calls came is kept beside the events. Deliveries from up to ``OVERLAP`` before that are
        read once more, for those that were under way; the check of stored ids skips them. The
        filter on the arrival time reaches the scan, so files of older deliveries are left out.
        """
        marks = f"{database_for(self.root)}.{self.name}_read_upto"
        create_table(self.spark, self.root, f"{self.name}_read_upto", "read_upto timestamp_ntz, part int", ("part",))
        upto = fresh_table(self.spark, marks).agg(F.max("read_upto")).first()[0]
        arrived = F.col("received_at")
        if upto is not None:
            delivered = delivered.where(arrived.isNull() | (arrived >= ntz(upto - OVERLAP)))
        newest = delivered.agg(F.max("received_at")).first()[0]
        if newest is not None:  # what arrives during the load is left for the next call
            delivered = delivered.where(arrived.isNull() | (arrived <= ntz(newest)))
        self.load(delivered)
        if newest is not None:
            mark = self.spark.range(1).select(ntz(newest).alias("read_upto"))
            insert_rows(mark, f"INSERT OVERWRITE TABLE {marks} PARTITION (part=0) SELECT * FROM {{rows}}")
        return delivered

    def load_batch(self, delivered: DataFrame, batch_id: int) -> DataFrame:
        """Load a stream batch and return all the events that it brought.

        They are read back by ``batch_id``, so a batch that is replayed after
        it was stored in full or in part gives the same events again.
        """
        self.load(delivered, batch_id)
        days = delivered.select(month_key("event_ts").alias("event_month"), day_key("event_ts").alias("event_day"))
        stored = fresh_table(delivered.sparkSession, self.table).where(F.col("batch_id") == batch_id)
        return stored.join(days.distinct(), ["event_month", "event_day"], "left_semi").select(*EVENT_COLUMNS)

    def add_feed(self, feed: DataFrame) -> None:
        """Append readings that have no event id yet, each under a new id.

        ``feed`` holds the other event columns.  Nothing is dropped: adding
        the same feed again stores its readings once more.
        """
        last = F.coalesce(self.read().select(F.max("event_id")).scalar(), F.lit(0))
        rows = feed.withColumn("event_id", last + F.monotonically_increasing_id() + 1).select(
            *EVENT_COLUMNS,
            F.lit(None).cast("long").alias("batch_id"),
            month_key("event_ts").alias("event_month"),
            day_key("event_ts").alias("event_day"),
        )
        insert_rows(
            rows.hint("rebalance", F.col("event_month"), F.col("event_day")),
            f"INSERT INTO TABLE {self.table} SELECT * FROM {{rows}}",
        )
