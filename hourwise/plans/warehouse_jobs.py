"""Scheduled jobs on a warehouse that is kept between runs.

Each job takes the source tables and the warehouse's folder, creates what is
missing there and leaves everything else as it was:

* ``run_windows`` runs the hourly job for chosen hours;
* ``backfill`` rebuilds a range of hours;
* ``catch_up`` rebuilds the hours that were never built or got events since;
* ``apply_crm_edits`` carries CRM changes through to the stored mart;
* ``stored_report`` answers a report from the stored mart alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from hourwise.functions.time import parse_ntz
from hourwise.operators.crm import CRM_COLUMNS, rejected_batches, upsert
from hourwise.operators.reports import check_report_args
from hourwise.operators.reports import user_report as report_rows
from hourwise.plans.mart import (
    backfill_on,
    import_crm_history,
    rebuild_hours,
    reenrich,
    run_window_on,
    stage_crm,
    staging_crm,
)
from hourwise.plans.operations import SPAN_END, SPAN_START, hours_to_rebuild
from hourwise.settings import REPORT_LIMIT, new_output_dir
from hourwise.sources.event_store import EventStore
from hourwise.sources.readers import Sources
from hourwise.sources.tables import MART_TABLE, STAGING, Warehouse, check_aligned


def open_warehouse(src: Sources, root: str) -> tuple[Warehouse, EventStore]:
    """The warehouse below ``root`` with all delivered events in its event store.

    Only deliveries since the last call are read.  Earlier CRM extracts are
    loaded only while nothing is staged.
    """
    warehouse = Warehouse(src.spark, root).ensure_tables()
    if not warehouse.partition_values(STAGING, "load_seq"):
        import_crm_history(warehouse, src.crm_snapshots())
    store = EventStore(src.spark, root).ensure()
    store.load_new(src.events())
    return warehouse, store


def run_windows(src: Sources, root: str, windows: list[str | dt.datetime]) -> DataFrame:
    """Run the hourly job for each window start; return the whole stored mart.

    All starts are checked before anything changes.
    """
    starts = [parse_ntz(w) for w in windows]
    for start in starts:
        check_aligned(start)
    warehouse, store = open_warehouse(src, root)
    for start in starts:
        run_window_on(warehouse, store, src.crm_users(), start)
    return warehouse.read(MART_TABLE)


def backfill(src: Sources, root: str, start: str | dt.datetime, end: str | dt.datetime) -> DataFrame:
    """Rebuild every hour of ``[start, end)``; return the rows of that range."""
    first, last = parse_ntz(start), parse_ntz(end)
    check_aligned(first)
    check_aligned(last)
    warehouse, store = open_warehouse(src, root)
    return backfill_on(warehouse, store, src.crm_users(), first, last)


def catch_up(src: Sources, root: str, span_start: str = SPAN_START, span_end: str = SPAN_END) -> DataFrame:
    """Rebuild the hours that the run log shows as unbuilt or outdated; return the mart."""
    start, end = parse_ntz(span_start), parse_ntz(span_end)
    plan = new_output_dir(src.spark, "catch_up")
    hours_to_rebuild(src, start, end).write.mode("errorifexists").parquet(plan)
    warehouse, store = open_warehouse(src, root)
    stage_crm(warehouse, src.crm_users(), end)
    rebuild_hours(warehouse, store, src.spark.read.parquet(plan))
    return warehouse.read(MART_TABLE)


def apply_crm_edits(warehouse: Warehouse, current: DataFrame, changes: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Apply change batches to the CRM, stage the result and refresh the mart's client attributes.

    The updated CRM and the rejected batches are written to a new folder.
    An edit dated before the staged version of its device changes the CRM
    and not the mart, which shows the latest version by update time.
    """
    spark = warehouse.spark
    out = new_output_dir(spark, "apply_crm_edits")
    rejected_batches(changes).write.mode("errorifexists").parquet(f"{out}/rejected_batches")
    upsert(current, changes).write.mode("errorifexists").parquet(f"{out}/crm_users")
    stage_crm(warehouse, spark.read.parquet(f"{out}/crm_users").select(*CRM_COLUMNS), loaded_at)
    return reenrich(warehouse, staging_crm(warehouse))


def stored_report(
    spark: SparkSession,
    root: str,
    user_id: str,
    from_ts: str | None = None,
    to_ts: str | None = None,
    fmt: str | None = "json",
    limit: int = REPORT_LIMIT,
) -> DataFrame:
    """One user's report over the stored hours; only the period's partitions are read."""
    check_report_args(user_id, fmt)
    start = None if from_ts is None else parse_ntz(from_ts)
    end = None if to_ts is None else parse_ntz(to_ts)
    mart = Warehouse(spark, root).ensure_tables().read_windows(MART_TABLE, start, end)
    return report_rows(mart, user_id, start, end, fmt, limit)
