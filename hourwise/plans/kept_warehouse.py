"""Queries whose job works on a warehouse that already holds data.

Each function first fills a new warehouse from the source tables and then
calls the library's job on it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from hourwise.plans import warehouse_jobs as jobs
from hourwise.plans.mart import mart_from_sources, stage_crm
from hourwise.plans.operations import mart_as_built
from hourwise.settings import new_output_dir
from hourwise.sources.readers import Sources
from hourwise.sources.tables import MART_TABLE, Warehouse


def report_from_warehouse(
    spark: SparkSession,
    sf_dir: str,
    warehouse: str | None = None,
    windows: tuple[str, ...] = ("2025-04-14 09:00:00", "2025-04-14 10:00:00"),
    user_id: str = "u-000000007",
    from_ts: str | None = "2025-04-01 00:00:00",
    to_ts: str | None = None,
    fmt: str | None = "json",
) -> DataFrame:
    """Run two hours into a warehouse filled up to them, then read one user's report from it."""
    src = Sources(spark, sf_dir)
    if warehouse is None:
        warehouse = new_output_dir(spark, "report_from_warehouse")
        jobs.backfill(src, warehouse, "2025-03-01 00:00:00", "2025-04-14 09:00:00")
    jobs.run_windows(src, warehouse, list(windows))
    return jobs.stored_report(spark, warehouse, user_id, from_ts, to_ts, fmt)


def catch_up_mart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Catch up a mart that holds what the logged runs built."""
    root = new_output_dir(spark, "catch_up_mart")
    built = mart_as_built(spark, sf_dir).drop("built_at")
    Warehouse(spark, root).ensure_tables().overwrite_windows(MART_TABLE, built)
    return jobs.catch_up(Sources(spark, sf_dir), root)


def crm_edits_to_mart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the change batches to a warehouse that holds the whole mart and the current CRM."""
    src = Sources(spark, sf_dir)
    warehouse, _ = jobs.open_warehouse(src, new_output_dir(spark, "crm_edits_to_mart"))
    stage_crm(warehouse, src.crm_users(), dt.datetime(2025, 5, 1, 0, 5))
    warehouse.overwrite_windows(MART_TABLE, mart_from_sources(src))
    return jobs.apply_crm_edits(warehouse, src.crm_users(), src.crm_upserts(), dt.datetime(2025, 5, 1, 1, 5))
