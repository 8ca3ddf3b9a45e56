"""Catalog of the jobs and reports by name, and a command-line runner.

Every entry is a function of ``(spark, source_root)`` that reads the source
tables below ``source_root`` and returns its result as a DataFrame; jobs
that write tables put them below ``spark.checkpoint.dir``.

    python -m hourwise hourly_mart /data/telemetry --out /data/out/mart

With ``--warehouse`` a job works on a warehouse that is kept between runs:

    python -m hourwise run_window /data/telemetry --warehouse /data/dwh --window "2025-04-14 09:00"
    python -m hourwise backfill_hours /data/telemetry --warehouse /data/dwh --from 2025-04-01 --to 2025-04-14
    python -m hourwise catch_up /data/telemetry --warehouse /data/dwh
    python -m hourwise user_report /data/telemetry --warehouse /data/dwh --user u-1 --format csv --out /data/out/u-1
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hourwise.plans import analytics, client_data, crm, forecast, kept_warehouse, mart, operations, quality, reporting, scans, upkeep, usage, warehouse_jobs
from hourwise.settings import DEFAULT_REPORT_FORMAT, REPORT_FORMATS
from hourwise.sources.readers import Sources
from hourwise.streaming import feeds, refresh, sessions

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    "hourly_mart": mart.hourly_mart,
    "run_window": mart.run_window,
    "backfill_hours": mart.backfill_hours,
    "stage_crm_snapshot": mart.stage_crm_snapshot,
    "stage_telemetry_window": mart.stage_telemetry_window,
    "reenrich_mart": mart.reenrich_mart,
    "ensure_tables": mart.ensure_tables,
    "mart_month_summary": mart.mart_month_summary,
    "daily_device_rollup": analytics.daily_device_rollup,
    "monthly_user_summary": analytics.monthly_user_summary,
    "fleet_hourly_summary": analytics.fleet_hourly_summary,
    "country_daily_errors": analytics.country_daily_errors,
    "top_error_devices_daily": analytics.top_error_devices_daily,
    "device_last_seen": analytics.device_last_seen,
    "low_battery_episodes": analytics.low_battery_episodes,
    "event_type_profile": analytics.event_type_profile,
    "device_hourly_gaps": analytics.device_hourly_gaps,
    "user_device_counts": analytics.user_device_counts,
    "approx_distinct_devices_hourly": analytics.approx_distinct_devices_hourly,
    "signal_percentiles_daily": analytics.signal_percentiles_daily,
    "shared_device_ids": analytics.shared_device_ids,
    "compact_crm_staging": crm.compact_crm_staging,
    "crm_latest_by_load": mart.crm_latest_by_load,
    "crm_snapshot_diff": crm.crm_snapshot_diff,
    "crm_deleted_devices": crm.crm_deleted_devices,
    "orphan_devices": crm.orphan_devices,
    "idle_devices": crm.idle_devices,
    "crm_upsert_rejects": crm.crm_upsert_rejects,
    "apply_defaults": crm.apply_defaults,
    "crm_upsert": crm.crm_upsert,
    "check_contracts": quality.check_contracts,
    "quarantine_events": quality.quarantine_events,
    "ingest_events": quality.ingest_events,
    "conform_events": quality.conform_events,
    "seed_telemetry": quality.seed_telemetry,
    "user_report": reporting.user_report,
    "reports_for_all_users": reporting.reports_for_all_users,
    "export_report_csv": reporting.export_report_csv,
    "export_report_json": reporting.export_report_json,
    "validate_report_requests": reporting.validate_report_requests,
    "report_truncation_audit": reporting.report_truncation_audit,
    "report_csv_batch": reporting.report_csv_batch,
    "report_json_batch": reporting.report_json_batch,
    "request_volume_daily": reporting.request_volume_daily,
    "report_requests_per_user_daily": reporting.report_requests_per_user_daily,
    "run_interval_check": operations.run_interval_check,
    "window_status": operations.window_status,
    "missed_windows": operations.missed_windows,
    "stale_windows": operations.stale_windows,
    "rebuild_plan": operations.rebuild_plan,
    "late_arrivals_hourly": operations.late_arrivals_hourly,
    "arrival_lag_quantiles": operations.arrival_lag_quantiles,
    "hours_touched_by_arrivals": operations.hours_touched_by_arrivals,
    "mart_as_built": operations.mart_as_built,
    "mart_drift": operations.mart_drift,
    "expand_series": crm.expand_series,
    "incremental_refresh": refresh.incremental_refresh,
    "ingest_events_stream": feeds.ingest_events_stream,
    "late_event_feed": feeds.late_event_feed,
    "battery_low_alerts": feeds.battery_low_alerts,
    "fleet_hourly_stream": feeds.fleet_hourly_stream,
    "crm_snapshot_scan": scans.crm_snapshot_scan,
    "telemetry_window_scan": scans.telemetry_window_scan,
    "mart_scan": scans.mart_scan,
    "append_snapshot": mart.stage_crm_snapshot,
    "write_clustered": mart.hourly_mart,
    "delete_window": scans.delete_window,
    "replace_window": mart.run_window,
    "export_csv": reporting.export_report_csv,
    "export_json": reporting.export_report_json,
    "hourly_rollup": scans.hourly_rollup,
    "latest_per_key": scans.latest_per_key,
    "enrich_left_join": scans.enrich_left_join,
    "newest_first_limit": reporting.user_report,
    "union_all_feeds": quality.seed_telemetry,
    "fleet_totals": usage.fleet_totals,
    "client_retention": usage.client_retention,
    "client_history": usage.client_history,
    "active_devices_rolling": usage.active_devices_rolling,
    "errors_before_low_battery": usage.errors_before_low_battery,
    "unusual_readings": usage.unusual_readings,
    "erase_departed_users": upkeep.erase_departed_users,
    "repair_owner_ids": upkeep.repair_owner_ids,
    "device_sessions": sessions.device_sessions,
    "silent_device_alarms": sessions.silent_device_alarms,
    "report_from_warehouse": kept_warehouse.report_from_warehouse,
    "catch_up_mart": kept_warehouse.catch_up_mart,
    "crm_edits_to_mart": kept_warehouse.crm_edits_to_mart,
    "battery_forecast": forecast.battery_forecast,
    "export_client_data": client_data.export_client_data,
}


# Jobs that --warehouse runs on a stored warehouse, and the options that each needs.
WAREHOUSE_JOBS = {
    "run_window": ("window",),
    "backfill_hours": ("from_ts", "to_ts"),
    "catch_up": (),
    "user_report": ("user",),
}


def run_on_warehouse(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """The result of one warehouse job with the options of the command line."""
    src = Sources(spark, args.source_root)
    if args.query == "run_window":
        return warehouse_jobs.run_windows(src, args.warehouse, args.window)
    if args.query == "backfill_hours":
        return warehouse_jobs.backfill(src, args.warehouse, args.from_ts, args.to_ts)
    if args.query == "catch_up":
        return warehouse_jobs.catch_up(src, args.warehouse)
    return warehouse_jobs.stored_report(spark, args.warehouse, args.user, args.from_ts, args.to_ts, args.format)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="hourwise", description=__doc__.splitlines()[0])
    parser.add_argument("query", choices=sorted(QUERIES | WAREHOUSE_JOBS))
    parser.add_argument("source_root", help="folder holding <table>.parquet for each source table, or jdbc: URL of a database")
    parser.add_argument("--out", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--warehouse", help="folder of a warehouse that is kept between runs")
    parser.add_argument("--window", action="append", help="start of an hour to run; may be repeated")
    parser.add_argument("--from", dest="from_ts", help="start of the range or period")
    parser.add_argument("--to", dest="to_ts", help="end of the range or period")
    parser.add_argument("--user", help="owner of the report")
    parser.add_argument("--format", choices=REPORT_FORMATS, default=DEFAULT_REPORT_FORMAT, help="format of the report")
    args = parser.parse_args(argv)
    if args.warehouse is None:
        if args.query not in QUERIES or args.window or args.from_ts or args.to_ts or args.user:
            parser.error("this job or option needs --warehouse")
    elif args.query not in WAREHOUSE_JOBS:
        parser.error(f"--warehouse goes with {', '.join(WAREHOUSE_JOBS)}")
    elif any(getattr(args, option) is None for option in WAREHOUSE_JOBS[args.query]):
        parser.error(f"{args.query} needs {' and '.join('--' + o.removesuffix('_ts') for o in WAREHOUSE_JOBS[args.query])}")
    spark = SparkSession.builder.appName(f"hourwise-{args.query}").getOrCreate()
    if args.warehouse is None:
        result = QUERIES[args.query](spark, args.source_root)
    else:
        result = run_on_warehouse(spark, args)
    if args.out and args.warehouse and args.query == "user_report":
        reporting.write_report(result, args.user, args.format, args.out)
    elif args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(50, truncate=False)


if __name__ == "__main__":
    main()
