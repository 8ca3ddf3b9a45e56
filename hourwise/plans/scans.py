"""Building blocks of the mart pipeline, each run over whole source tables.

These expose the intermediate results of the jobs: the source scans, the
hourly rollup before enrichment, the latest CRM record per device, the
enriched mart before storage, a scan of the stored mart and the removal of
one stored window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from hourwise.functions.time import parse_ntz
from hourwise.operators.dedup import first_deliveries
from hourwise.operators.rollup import in_window, rollup_periods
from hourwise.plans.mart import latest_crm_of, mart_from_sources
from hourwise.settings import new_output_dir
from hourwise.sources.readers import Sources
from hourwise.sources.schemas import CRM_SNAPSHOTS
from hourwise.sources.tables import MART_TABLE, Warehouse, check_aligned

HOUR = dt.timedelta(hours=1)


def crm_snapshot_scan(spark: SparkSession, source_root: str) -> DataFrame:
    """The whole current CRM, all six columns, read with the declared schema."""
    return Sources(spark, source_root).crm_users()


def telemetry_window_scan(
    spark: SparkSession, source_root: str, window_start: str = "2025-04-14 09:00:00"
) -> DataFrame:
    """Raw deliveries of one window ``[start, start + 1h)``; the filter reaches the scan."""
    start = parse_ntz(window_start)
    return in_window(Sources(spark, source_root).events(), start, start + HOUR)


def hourly_rollup(spark: SparkSession, source_root: str) -> DataFrame:
    """The staged rollup of every hour: six measures per hour, user and device."""
    return rollup_periods(first_deliveries(Sources(spark, source_root).events()), "hour")


def latest_per_key(spark: SparkSession, source_root: str) -> DataFrame:
    """The whole latest CRM version per device over staged loads and the current CRM.

    ``load_seq`` is null for a version taken from the current CRM.
    """
    src = Sources(spark, source_root)
    latest = latest_crm_of(src.crm_snapshots(), src.crm_users())
    return latest.select(*[c for c in CRM_SNAPSHOTS.fieldNames() if c != "loaded_at"])


def enrich_left_join(spark: SparkSession, source_root: str) -> DataFrame:
    """The enriched mart rows as the join produces them, before storage."""
    return mart_from_sources(Sources(spark, source_root))


def _stored_mart(spark: SparkSession, source_root: str, job: str) -> Warehouse:
    warehouse = Warehouse(spark, new_output_dir(spark, job)).ensure_tables()
    warehouse.overwrite_windows(MART_TABLE, mart_from_sources(Sources(spark, source_root)))
    return warehouse


def mart_scan(
    spark: SparkSession,
    source_root: str,
    range_start: str = "2025-04-01 00:00:00",
    range_end: str = "2025-05-01 00:00:00",
) -> DataFrame:
    """Store the mart, then read back the windows of a range with partition pruning."""
    warehouse = _stored_mart(spark, source_root, "mart_scan")
    return warehouse.read_windows(MART_TABLE, parse_ntz(range_start), parse_ntz(range_end))


def delete_window(
    spark: SparkSession, source_root: str, window_start: str = "2025-04-14 09:00:00"
) -> DataFrame:
    """Store the mart, delete one window's rows, and return the stored mart."""
    start = parse_ntz(window_start)
    check_aligned(start)
    warehouse = _stored_mart(spark, source_root, "delete_window")
    empty = spark.createDataFrame([], warehouse.read(MART_TABLE).schema)
    warehouse.replace_window(MART_TABLE, empty, start)
    return warehouse.read(MART_TABLE)
