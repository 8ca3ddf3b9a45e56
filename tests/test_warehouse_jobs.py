"""Jobs on a kept warehouse, time zones, missing columns and the layout of large hours.

All events, names and emails are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from hourwise.operators.rollup import rollup_periods
from hourwise.plans import analytics, mart, quality, warehouse_jobs
from hourwise.settings import new_output_dir, shared_root
from hourwise.sources.event_store import EventStore
from hourwise.sources.readers import Sources
from hourwise.sources.tables import LATEST, MART_TABLE, ROLLUP_TABLE, STAGING, Warehouse, rewrite_partitions, session_conf
from tests.fixtures import EDGE_EVENTS, EDGE_SNAPSHOTS, crm_version, event, ts, write_sources
from tests.test_plans import plan_of


@pytest.fixture(scope="module")
def edge_source(spark):
    return write_sources(spark, {"telemetry_events": EDGE_EVENTS, "crm_snapshots": EDGE_SNAPSHOTS})


def test_report_period_limits_stored_hours(spark, edge_source):
    root = new_output_dir(spark, "test-period")
    warehouse_jobs.backfill(Sources(spark, edge_source), root, "2024-01-31 22:00", "2024-02-01 01:00")
    rows = warehouse_jobs.stored_report(spark, root, "a", "2024-01-31 22:30", "2024-02-01 00:00").collect()
    assert [(r.period_start, r.prosthesis_id, r.position) for r in rows] == [
        (ts("2024-01-31 23:00"), "d1", 1),
        (ts("2024-01-31 23:00"), "d2", 2),
    ]


def test_unaligned_hour_changes_nothing(spark, edge_source):
    root = new_output_dir(spark, "test-unaligned")
    src = Sources(spark, edge_source)
    before = warehouse_jobs.run_windows(src, root, ["2024-01-31 23:00"]).collect()
    with pytest.raises(ValueError):
        warehouse_jobs.run_windows(src, root, ["2024-02-01 00:00", "2024-01-31 23:30"])
    assert sorted(map(tuple, Warehouse(spark, root).read(MART_TABLE).collect())) == sorted(map(tuple, before))


def test_the_next_run_reads_only_new_deliveries(spark, monkeypatch):
    read = []
    load = EventStore.load
    monkeypatch.setattr(EventStore, "load", lambda self, rows, *batch: (read.append(sorted(r.event_id for r in rows.collect())), load(self, rows, *batch)))
    first = [event(k, f"2024-01-31 {k:02d}:10", "a", "d1", "other", 1.0, 1.0, 50) for k in range(10)]
    late = event(90, "2024-01-31 01:20", "a", "d1", "error", 1.0, 1.0, 50, received="2024-01-31 10:30")
    source = write_sources(spark, {"telemetry_events": first})
    root = new_output_dir(spark, "test-new-deliveries")
    warehouse_jobs.run_windows(Sources(spark, source), root, ["2024-01-31 01:00"])
    later = write_sources(spark, {"telemetry_events": [*first, late, event(91, "2024-01-31 10:20", "a", "d1", "other", 1.0, 1.0, 50)]})
    mart = warehouse_jobs.run_windows(Sources(spark, later), root, ["2024-01-31 10:00", "2024-01-31 01:00"])
    assert read == [list(range(10)), [8, 9, 90, 91]]
    assert {r.period_start.hour: r.telemetry_events_count for r in mart.collect()} == {1: 2, 10: 1}
    filtered = plan_of(Sources(spark, later).events().where("received_at is null or received_at >= timestamp_ntz'2024-01-31 09:00:00'"))
    assert "received_at" in filtered.split("PushedFilters")[1].split("ReadSchema")[0]


def test_later_load_is_merged_with_kept_versions_only(spark, edge_source):
    warehouse, _ = warehouse_jobs.open_warehouse(Sources(spark, edge_source), new_output_dir(spark, "test-latest"))
    assert mart.keep_latest_crm(warehouse) == 3
    schema = Sources(spark, edge_source).crm_snapshots().schema
    newer = [crm_version(4, "b", "d1", "Newest", "b@example.com", "EU", "2024-02-01 00:00:00")]
    mart.import_crm_history(warehouse, spark.createDataFrame(newer, schema))
    latest = mart.staging_crm(warehouse)
    assert {(r.user_id, r.prosthesis_id, r.client_name) for r in latest.collect()} == {
        ("a", "d1", 'Doe, "J"'), ("b", "d1", "Newest"), ("c", "d9", "Idle"),
    }
    assert "as_of_load" in plan_of(latest) and "crm_staging" not in plan_of(latest)
    assert sorted(warehouse.partition_values(LATEST, "as_of_load")) == [3, 4]


def test_renamed_source_column_is_an_error(spark, edge_source):
    source = new_output_dir(spark, "test-renamed")
    events = spark.read.parquet(f"{edge_source}/telemetry_events.parquet").withColumnRenamed("event_type", "kind")
    events.write.parquet(f"{source}/telemetry_events.parquet")
    with pytest.raises(AnalysisException, match="event_type"):
        Sources(spark, source).events()


def test_gaps_tell_idle_devices_from_silent_fleets(spark):
    rows = [
        event(1, "2025-01-01 00:10", "a", "d1", "other", 1.0, 1.0, 50),
        event(2, "2025-01-01 04:10", "a", "d1", "other", 1.0, 1.0, 50),
        event(3, "2025-01-01 02:10", "b", "d1", "other", 1.0, 1.0, 50),
        event(4, "2025-01-01 03:10", "b", "d1", "other", 1.0, 1.0, 50),
    ]
    source = write_sources(spark, {"telemetry_events": rows})
    got = [tuple(r) for r in analytics.device_hourly_gaps(spark, source).collect()]
    assert got == [("a", "d1", ts("2025-01-01 01:00"), ts("2025-01-01 04:00"), 3, 1)]


def test_large_hour_is_written_as_several_files(spark):
    """One hour far above the partition size, beside a small one."""
    events = spark.range(200_000).selectExpr(
        "id as event_id", "if(id = 0, timestamp_ntz'2150-01-01 00:00:00', timestamp_ntz'2025-01-01 00:00:00') as event_ts",
        "sha2(string(id), 256) as user_id", "sha2(string(-id), 256) as prosthesis_id", "'error' as event_type",
        "1.0D as signal_level", "1.0D as noise_level", "5 as battery_level",
    )
    warehouse = Warehouse(spark, new_output_dir(spark, "test-large-hour")).ensure_tables()
    with session_conf(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "2m"):
        warehouse.overwrite_windows(ROLLUP_TABLE, rollup_periods(events, "hour"))
    files = glob.glob(f"{warehouse.location(ROLLUP_TABLE).removeprefix('file:')}/*/*/*.parquet")
    assert len([f for f in files if "period_hour=2025010100" in f]) > 2
    assert len([f for f in files if "period_hour=2150010100" in f]) == 1
    assert warehouse.read(ROLLUP_TABLE).count() == 200_000


def test_seeded_readings_get_new_ids_and_keep_stored_events(spark, duck):
    crm = [("a", "d1", "Ann", None, None, ts("2024-01-01 00:00")), ("b", "d2", "Ben", None, None, ts("2024-01-01 00:00"))]
    columns = [f.name for f in Sources(spark, write_sources(spark, {})).crm_users().schema]
    order = [("user_id", "prosthesis_id", "client_name", "email", "country", "updated_at").index(c) for c in columns]
    source = write_sources(spark, {"telemetry_events": EDGE_EVENTS, "crm_users": [tuple(r[i] for i in order) for r in crm]})
    rows = quality.seed_telemetry(spark, source).collect()
    assert len(rows) == len({r.event_id for r in rows}) == len(EDGE_EVENTS) + 240
    assert {tuple(r) for r in rows} >= set(EDGE_EVENTS)


def test_many_emptied_hours_are_cleared_and_others_keep_their_rows(spark):
    hours = [ts("2024-03-01 00:00") + dt.timedelta(hours=n) for n in range(12)]
    source = write_sources(spark, {"telemetry_events": [event(n, str(hour), "a", "d1", "movement", 1.0, 1.0, 50) for n, hour in enumerate(hours)]})
    warehouse = Warehouse(spark, new_output_dir(spark, "test-emptied")).ensure_tables()
    rows = rollup_periods(Sources(spark, source).events(), "hour").cache()
    warehouse.overwrite_windows(ROLLUP_TABLE, rows)
    warehouse.replace_range(ROLLUP_TABLE, rows.where(F.col("period_start") == hours[4]), hours[1], hours[11], filled={2024030104})
    kept = sorted(row.period_start for row in warehouse.read(ROLLUP_TABLE).collect())
    assert kept == [hours[0], hours[4], hours[11]]


def test_refreshed_mart_is_written_to_its_table_alone(spark, edge_source):
    assert mart.reenrich_mart(spark, edge_source).count() > 0
    jobs = f"{shared_root(spark)}/hourwise/reenrich_mart"
    files = glob.glob(f"{jobs}/*/**/*.parquet", recursive=True)
    assert {os.path.relpath(f, jobs).split("/")[1] for f in files} <= {STAGING, LATEST, MART_TABLE}


def test_rows_between_two_writes_are_stored_compressed(spark, edge_source):
    store = EventStore(spark, new_output_dir(spark, "test-rewrite")).ensure()
    store.load(Sources(spark, edge_source).events())
    stored = store.read_partitioned()
    between = rewrite_partitions(stored, store.table, ("event_month", "event_day"), stored, lambda rows: rows)
    assert between.inputFiles() and all(f.endswith(".zstd.parquet") for f in between.inputFiles())
    assert store.read().count() == between.count()
