"""Build, rebuild and refresh the hourly mart.

The mart holds one row per hour window, user and device that has events:
the hour's six measures plus the device's CRM name, email and country.

* ``mart_frame`` is the declarative definition over the sources (lazy).
* ``hourly_mart`` builds every hour in one pass and stores it.
* ``run_window`` is the hourly scheduled job: stage CRM and one window's
  rollup, then rebuild that window of the mart; repeating it is harmless.
* ``backfill_hours`` rebuilds a range of windows in one job.
* ``reenrich_mart`` refreshes the CRM attributes of every stored row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourwise.functions.text import empty_if_null
from hourwise.functions.time import day_key, hour_key, hour_start, month_key, ntz, parse_ntz, to_second
from hourwise.operators.dedup import crm_versions, first_deliveries, latest_crm
from hourwise.operators.enrich import enrich
from hourwise.operators.rollup import rollup_periods, rollup_window
from hourwise.settings import BATTERY_LOW_THRESHOLD, new_output_dir
from hourwise.sources.event_store import EventStore
from hourwise.sources.readers import Sources
from hourwise.sources.schemas import CRM_STAGING
from hourwise.sources.tables import (
    LATEST,
    MART_TABLE,
    ROLLUP_TABLE,
    STAGING,
    Warehouse,
    check_aligned,
)

HOUR = dt.timedelta(hours=1)


# -- definitions ------------------------------------------------------------


def latest_crm_of(snapshots: DataFrame, current: DataFrame | None) -> DataFrame:
    """Latest CRM record per device over staged loads plus the current CRM."""
    return latest_crm(crm_versions(snapshots, current))


def mart_frame(
    events: DataFrame,
    crm: DataFrame,
    battery_threshold: int = BATTERY_LOW_THRESHOLD,
) -> DataFrame:
    """The mart over all events: hourly rollup left-joined to ``crm``.

    ``crm`` holds one row per device (see ``latest_crm_of``).  The rollup is
    aggregated before the join, so the join sees one row per hour and device
    rather than one per event.
    """
    rollup = rollup_periods(first_deliveries(events), "hour", battery_threshold)
    return enrich(rollup, crm)


def mart_from_sources(src: Sources) -> DataFrame:
    """``mart_frame`` over a deployment's source tables."""
    return mart_frame(src.events(), latest_crm_of(src.crm_snapshots(), src.crm_users()))


def staged_load(current: DataFrame, load_seq: int, loaded_at: dt.datetime) -> DataFrame:
    """The current CRM as the staging load ``load_seq``.

    Ids and names are kept exactly; a null email or country becomes '' and
    ``updated_at`` is truncated to whole seconds, as the staging table
    stores them.
    """
    return current.select(
        F.lit(load_seq).cast("long").alias("load_seq"),
        ntz(loaded_at).alias("loaded_at"),
        "user_id",
        "prosthesis_id",
        "client_name",
        empty_if_null("email").alias("email"),
        empty_if_null("country").alias("country"),
        to_second("updated_at").alias("updated_at"),
    )


def keep_latest_crm(warehouse: Warehouse) -> int | None:
    """Bring the table of latest CRM versions up to the last staged load.

    Only loads staged since the last call are read, and merged with the rows
    kept after the load before them.  A call that was stopped is made good by
    the next one.  Returns the last load, or None when nothing is staged.
    """
    newest = max(warehouse.partition_values(STAGING, "load_seq"), default=None)
    kept = max(warehouse.partition_values(LATEST, "as_of_load"), default=None)
    if newest is None or newest == kept:
        return newest
    versions = crm_versions(warehouse.read(STAGING))
    if kept is not None:
        before = warehouse.read(LATEST).where(F.col("as_of_load") == kept)
        versions = versions.where(F.col("load_seq") > kept).unionByName(crm_versions(before))
    warehouse.write_latest(
        latest_crm(versions)
        .withColumn("email", empty_if_null("email"))
        .withColumn("country", empty_if_null("country"))
        .withColumn("updated_at", to_second("updated_at"))
        .withColumn("as_of_load", F.lit(newest).cast("long"))
    )
    return newest


def staging_crm(warehouse: Warehouse) -> DataFrame:
    """Latest CRM record per device over the staged loads, one row per device."""
    last = keep_latest_crm(warehouse)
    return warehouse.read(LATEST).where(F.col("as_of_load") == F.lit(last))


# -- jobs on a warehouse ----------------------------------------------------


def stage_crm(warehouse: Warehouse, current: DataFrame, loaded_at: dt.datetime) -> None:
    """Append the current CRM to staging as a new load; empty adds nothing.

    The load's number follows from the list of partitions, so no earlier load is read.
    """
    last = max(warehouse.partition_values(STAGING, "load_seq"), default=0)
    warehouse.append_load(staged_load(current, last + 1, loaded_at))


def import_crm_history(warehouse: Warehouse, snapshots: DataFrame) -> None:
    """Load earlier CRM extracts into staging, unchanged."""
    warehouse.append_load(snapshots.select(*CRM_STAGING.fieldNames()))


def stage_window(
    warehouse: Warehouse,
    store: EventStore,
    start: dt.datetime,
    battery_threshold: int = BATTERY_LOW_THRESHOLD,
) -> DataFrame:
    """Roll up ``[start, start + 1h)`` and replace that window of the rollup.

    Events come from the event store, which holds each event once (its
    first delivery), so the window is read with partition pruning and a
    pushed-down time filter, and needs no deduplication of its own.
    """
    check_aligned(start)
    rows = rollup_window(store.read_window(start, start + HOUR), start, start + HOUR, battery_threshold)
    warehouse.replace_window(ROLLUP_TABLE, rows, start)
    return warehouse.read_windows(ROLLUP_TABLE, start, start + HOUR)


def build_window(warehouse: Warehouse, start: dt.datetime) -> DataFrame:
    """Rebuild one mart window from the staged rollup and staged CRM."""
    rollup = warehouse.read_windows(ROLLUP_TABLE, start, start + HOUR)
    warehouse.replace_window(MART_TABLE, enrich(rollup, staging_crm(warehouse)), start)
    return warehouse.read_windows(MART_TABLE, start, start + HOUR)


def run_window_on(
    warehouse: Warehouse,
    store: EventStore,
    current_crm: DataFrame,
    start: dt.datetime,
    loaded_at: dt.datetime | None = None,
    battery_threshold: int = BATTERY_LOW_THRESHOLD,
) -> DataFrame:
    """The hourly job: ensure tables, stage CRM and rollup, rebuild the window.

    A start that is not on a whole hour is rejected before anything changes.
    """
    check_aligned(start)
    warehouse.ensure_tables()
    stage_crm(warehouse, current_crm, loaded_at or start + HOUR)
    stage_window(warehouse, store, start, battery_threshold)
    return build_window(warehouse, start)


def backfill_on(
    warehouse: Warehouse,
    store: EventStore,
    current_crm: DataFrame,
    start: dt.datetime,
    end: dt.datetime,
    loaded_at: dt.datetime | None = None,
    battery_threshold: int = BATTERY_LOW_THRESHOLD,
) -> DataFrame:
    """Rebuild every window of ``[start, end)`` in one job.

    Windows of the range without events are cleared; other windows stay.
    The windows that have events are read from the event store's time
    column alone (one value per hour of the range), so both tables are
    written once, without a scratch copy.
    """
    check_aligned(start)
    check_aligned(end)
    warehouse.ensure_tables()
    stage_crm(warehouse, current_crm, loaded_at or end)
    events = store.read_window(start, end)
    filled = {row[0] for row in events.select(hour_key("event_ts")).distinct().collect()}
    rollup = rollup_periods(events, "hour", battery_threshold)
    warehouse.replace_range(ROLLUP_TABLE, rollup, start, end, filled=filled)
    staged = warehouse.read_windows(ROLLUP_TABLE, start, end)
    warehouse.replace_range(MART_TABLE, enrich(staged, staging_crm(warehouse)), start, end, filled=filled)
    return warehouse.read_windows(MART_TABLE, start, end)


def rebuild_hours(
    warehouse: Warehouse,
    store: EventStore,
    hours: DataFrame,
    battery_threshold: int = BATTERY_LOW_THRESHOLD,
) -> None:
    """Rebuild the mart hours listed in ``hours`` (``period_start``) from the stored events.

    Only the days of those hours are read; all other hours keep their rows.
    Rows are read in the session of ``hours``, which inside a stream's batch
    function is the stream's own.
    """
    wanted = hours.select("period_start").distinct()
    days = wanted.select(
        month_key("period_start").alias("event_month"), day_key("period_start").alias("event_day")
    ).distinct()
    stored = store.read_partitioned(hours.sparkSession).join(days, ["event_month", "event_day"], "left_semi")
    events = stored.withColumn("period_start", hour_start("event_ts")).join(wanted, "period_start", "left_semi")
    rows = enrich(rollup_periods(events, "hour", battery_threshold), staging_crm(warehouse))
    warehouse.overwrite_windows(MART_TABLE, rows)


def reenrich(warehouse: Warehouse, crm: DataFrame) -> DataFrame:
    """Replace the CRM attributes of every stored mart row; keep measures.

    The table is read and overwritten by one query, without a copy in between: a dynamic
    overwrite moves the new files into place only after all rows have been read and written.
    """
    rollup = warehouse.read(MART_TABLE).drop("crm_client_name", "crm_email", "crm_country")
    warehouse.overwrite_windows(MART_TABLE, enrich(rollup, crm))
    return warehouse.read(MART_TABLE)


# -- the jobs as queries over a source folder ---------------------------------


def hourly_mart(spark: SparkSession, source_root: str) -> DataFrame:
    """Build the whole mart in one pass and store it, partitioned by month and hour."""
    warehouse = Warehouse(spark, new_output_dir(spark, "hourly_mart")).ensure_tables()
    warehouse.overwrite_windows(MART_TABLE, mart_from_sources(Sources(spark, source_root)))
    return warehouse.read(MART_TABLE)


def _warehouse_with_history(spark: SparkSession, src: Sources, job: str) -> Warehouse:
    warehouse = Warehouse(spark, new_output_dir(spark, job)).ensure_tables()
    import_crm_history(warehouse, src.crm_snapshots())
    return warehouse


def _loaded_store(warehouse: Warehouse, src: Sources) -> EventStore:
    """The warehouse's event store, loaded with the delivered events."""
    store = EventStore(warehouse.spark, warehouse.root).ensure()
    store.load(src.events())
    return store


def run_window(
    spark: SparkSession, source_root: str, window_start: str = "2025-04-14 09:00:00"
) -> DataFrame:
    """Run the hourly job for one window over a fresh warehouse."""
    start = parse_ntz(window_start)
    check_aligned(start)
    src = Sources(spark, source_root)
    warehouse = _warehouse_with_history(spark, src, "run_window")
    return run_window_on(warehouse, _loaded_store(warehouse, src), src.crm_users(), start)


def backfill_hours(
    spark: SparkSession,
    source_root: str,
    range_start: str = "2025-04-01 00:00:00",
    range_end: str = "2025-05-01 00:00:00",
) -> DataFrame:
    """Rebuild the windows of a range over a fresh warehouse."""
    start, end = parse_ntz(range_start), parse_ntz(range_end)
    check_aligned(start)
    check_aligned(end)
    src = Sources(spark, source_root)
    warehouse = _warehouse_with_history(spark, src, "backfill_hours")
    store = _loaded_store(warehouse, src)
    return backfill_on(warehouse, store, src.crm_users(), start, end)


def stage_crm_snapshot(
    spark: SparkSession, source_root: str, load_time: str = "2025-05-01 00:05:00"
) -> DataFrame:
    """Append the current CRM to staging (which holds the earlier loads)."""
    src = Sources(spark, source_root)
    warehouse = _warehouse_with_history(spark, src, "stage_crm_snapshot")
    stage_crm(warehouse, src.crm_users(), parse_ntz(load_time))
    return warehouse.read(STAGING)


def stage_telemetry_window(
    spark: SparkSession, source_root: str, window_start: str = "2025-04-14 09:00:00"
) -> DataFrame:
    """Stage one window's rollup in a fresh warehouse and return it."""
    start = parse_ntz(window_start)
    check_aligned(start)
    warehouse = Warehouse(spark, new_output_dir(spark, "stage_telemetry_window")).ensure_tables()
    return stage_window(warehouse, _loaded_store(warehouse, Sources(spark, source_root)), start)


def reenrich_mart(spark: SparkSession, source_root: str) -> DataFrame:
    """Build the mart against staged CRM, then refresh it with the current CRM."""
    src = Sources(spark, source_root)
    warehouse = _warehouse_with_history(spark, src, "reenrich_mart")
    warehouse.overwrite_windows(MART_TABLE, mart_frame(src.events(), staging_crm(warehouse)))
    stage_crm(warehouse, src.crm_users(), dt.datetime(2025, 5, 1, 0, 5))
    return reenrich(warehouse, staging_crm(warehouse))


def ensure_tables(spark: SparkSession, source_root: str) -> DataFrame:
    """Create the warehouse, load CRM history, create again; data is kept.

    Returns one row per table with its row count after the second create.
    """
    src = Sources(spark, source_root)
    warehouse = _warehouse_with_history(spark, src, "ensure_tables")
    warehouse.ensure_tables()
    counts = [
        warehouse.read(t).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("table_name"), "rows")
        for t in (STAGING, ROLLUP_TABLE, MART_TABLE)
    ]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


def mart_month_summary(spark: SparkSession, source_root: str) -> DataFrame:
    """Control totals of the mart per monthly partition key."""
    mart = mart_from_sources(Sources(spark, source_root))
    unmatched = (
        (F.col("crm_client_name") == "") & (F.col("crm_email") == "") & (F.col("crm_country") == "")
    )
    return mart.groupBy(month_key("period_start").alias("month_key")).agg(
        F.count(F.lit(1)).alias("mart_rows"),
        F.count_distinct("period_start").alias("hours"),
        F.count_distinct("user_id", "prosthesis_id").alias("devices"),
        F.sum("telemetry_events_count").cast("long").alias("events"),
        F.count_if(unmatched).alias("unmatched"),
    )


def crm_latest_by_load(spark: SparkSession, source_root: str) -> DataFrame:
    """The latest CRM version of every device after each load, kept load by load.

    Each load is merged with the rows kept after the load before it, as the
    hourly job does; earlier loads are not read again.
    """
    src = Sources(spark, source_root)
    warehouse = Warehouse(spark, new_output_dir(spark, "crm_latest_by_load")).ensure_tables()
    snapshots = src.crm_snapshots()
    for row in snapshots.select("load_seq").distinct().orderBy("load_seq").collect():
        import_crm_history(warehouse, snapshots.where(F.col("load_seq") == row.load_seq))
        keep_latest_crm(warehouse)
    stage_crm(warehouse, src.crm_users(), dt.datetime(2025, 5, 1, 0, 5))
    keep_latest_crm(warehouse)
    return warehouse.read(LATEST)
