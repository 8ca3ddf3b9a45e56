"""Boundaries, NULLs, ties, orphans, ranges, quoting and rewrites on a tiny fixture."""

from __future__ import annotations

import csv
import glob
import io
import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from hourwise.operators.crm import upsert
from hourwise.plans import mart
from hourwise.settings import new_output_dir
from hourwise.sources.event_store import EventStore
from hourwise.sources.readers import Sources
from hourwise.sources.schemas import CRM_UPSERTS, CRM_USERS
from hourwise.sources.tables import MART_TABLE, STAGING, Warehouse
from tests.fixtures import EDGE_EVENTS, EDGE_SNAPSHOTS, ts, write_sources

WINDOW = ts("2024-01-31 23:00:00")


@pytest.fixture(scope="module")
def edge_root(spark):
    return write_sources(spark, {"telemetry_events": EDGE_EVENTS, "crm_snapshots": EDGE_SNAPSHOTS})


def _window_rows(df):
    return {
        (r.user_id, r.prosthesis_id): r
        for r in df.where(F.col("period_start") == F.lit(WINDOW)).collect()
    }


def test_window_measures_and_crm(spark, edge_root):
    rows = _window_rows(mart.hourly_mart(spark, edge_root))
    assert set(rows) == {("a", "d1"), ("a", "d2"), ("b", "d1")}
    a1 = rows[("a", "d1")]
    assert (a1.crm_client_name, a1.crm_email, a1.crm_country) == ('Doe, "J"', "", "RU")
    assert (a1.telemetry_events_count, a1.movements_count, a1.errors_count, a1.battery_low_events) == (3, 1, 1, 1)
    assert (a1.avg_signal_level, a1.avg_noise_level) == (15.0, 0.0)
    assert a1.period_end == ts("2024-02-01 00:00:00")
    a2 = rows[("a", "d2")]
    assert (a2.crm_client_name, a2.crm_email, a2.crm_country) == ("", "", "")
    assert (a2.telemetry_events_count, a2.avg_signal_level, a2.avg_noise_level, a2.battery_low_events) == (1, 5.0, 2.0, 1)
    b1 = rows[("b", "d1")]
    assert (b1.crm_client_name, b1.crm_email, b1.crm_country) == ("O'Neil", "b@example.com", "")
    assert (b1.errors_count, b1.battery_low_events) == (1, 0)


def test_mart_partitions_by_month_of_window_start(spark, edge_root):
    stored = mart.hourly_mart(spark, edge_root)
    months = {f.split("period_month=")[1].split("/")[0] for f in stored.inputFiles()}
    assert months == {"202401", "202402"}


def test_run_window_is_repeatable_and_clears_empty_windows(spark, edge_root):
    src = Sources(spark, edge_root)
    warehouse = Warehouse(spark, new_output_dir(spark, "test-run-window")).ensure_tables()
    mart.import_crm_history(warehouse, src.crm_snapshots())
    store = EventStore(spark, warehouse.root).ensure()
    store.load(src.events())
    for hour in ("2024-01-31 22:00:00", "2024-01-31 23:00:00", "2024-02-01 00:00:00"):
        mart.run_window_on(warehouse, store, src.crm_users(), ts(hour))
    hourly = sorted(map(tuple, warehouse.read(MART_TABLE).collect()))
    assert hourly == sorted(map(tuple, mart.mart_from_sources(src).collect()))
    first = sorted(map(tuple, mart.run_window_on(warehouse, store, src.crm_users(), WINDOW).collect()))
    again = sorted(map(tuple, mart.run_window_on(warehouse, store, src.crm_users(), WINDOW).collect()))
    assert first == again and len(first) == 3

    quiet = write_sources(spark, {"telemetry_events": [e for e in EDGE_EVENTS if e[0] in (1, 5)]})
    empty_store = EventStore(spark, new_output_dir(spark, "test-empty-store")).ensure()
    empty_store.load(Sources(spark, quiet).events())
    assert mart.run_window_on(warehouse, empty_store, src.crm_users(), WINDOW).count() == 0
    hours = {r.period_start for r in warehouse.read(MART_TABLE).collect()}
    assert hours == {ts("2024-01-31 22:00:00"), ts("2024-02-01 00:00:00")}


def test_unaligned_window_is_rejected_without_change(spark, edge_root):
    with pytest.raises(ValueError):
        mart.run_window(spark, edge_root, "2024-01-31 23:30:00")


def test_backfill_clears_range_and_keeps_outside(spark, edge_root):
    src = Sources(spark, edge_root)
    warehouse = Warehouse(spark, new_output_dir(spark, "test-backfill")).ensure_tables()
    mart.import_crm_history(warehouse, src.crm_snapshots())
    store = EventStore(spark, warehouse.root).ensure()
    store.load(src.events())
    start, end = ts("2024-01-31 22:00:00"), ts("2024-02-01 01:00:00")
    built = mart.backfill_on(warehouse, store, src.crm_users(), start, end)
    assert built.count() == 5
    quiet = write_sources(spark, {"telemetry_events": [e for e in EDGE_EVENTS if e[0] in (1, 5)]})
    other = EventStore(spark, new_output_dir(spark, "test-backfill-store")).ensure()
    other.load(Sources(spark, quiet).events())
    rebuilt = mart.backfill_on(warehouse, other, src.crm_users(), WINDOW, ts("2024-02-01 00:00:00"))
    assert rebuilt.count() == 0
    left = {(r.period_start, r.prosthesis_id) for r in warehouse.read(MART_TABLE).collect()}
    assert left == {(ts("2024-01-31 22:00:00"), "d1"), (ts("2024-02-01 00:00:00"), "d1")}


def test_empty_crm_extract_changes_nothing(spark, edge_root):
    src = Sources(spark, edge_root)
    warehouse = Warehouse(spark, new_output_dir(spark, "test-staging")).ensure_tables()
    mart.import_crm_history(warehouse, src.crm_snapshots())
    before = sorted(map(tuple, warehouse.read(STAGING).collect()))
    mart.stage_crm(warehouse, spark.createDataFrame([], CRM_USERS), ts("2024-02-02 00:00:00"))
    assert sorted(map(tuple, warehouse.read(STAGING).collect())) == before


def test_upsert_overwrites_even_with_older_timestamp(spark):
    target = spark.createDataFrame(
        [("a", "d1", "New", "n@example.com", "RU", ts("2024-01-02 00:00:00"))], CRM_USERS
    )
    changes = spark.createDataFrame(
        [(1, ts("2024-01-03 00:00:00"), "a", "d1", "Older", None, "EU", ts("2024-01-01 00:00:00")),
         (2, ts("2024-01-04 00:00:00"), "x", "d7", "Twice", None, None, None),
         (2, ts("2024-01-04 00:00:00"), "x", "d7", "Twice", None, None, None),
         (3, ts("2024-01-05 00:00:00"), "y", "d8", "Fresh", None, None, None)],
        CRM_UPSERTS,
    )
    rows = {(r.user_id, r.prosthesis_id): r for r in upsert(target, changes).collect()}
    assert rows[("a", "d1")].client_name == "Older" and rows[("a", "d1")].email is None
    assert ("x", "d7") not in rows
    assert rows[("y", "d8")].updated_at == ts("2024-01-05 00:00:00")


REPORT_CASES = [
    ({}, [("2024-02-01 00:00:00", "d1"), ("2024-01-31 23:00:00", "d1"), ("2024-01-31 23:00:00", "d2"), ("2024-01-31 22:00:00", "d1")]),
    ({"from_ts": "2024-01-31 23:00:00", "to_ts": "2024-02-01 00:00:00"}, [("2024-01-31 23:00:00", "d1"), ("2024-01-31 23:00:00", "d2")]),
    ({"from_ts": "2024-01-31 23:00:01"}, [("2024-02-01 00:00:00", "d1")]),
    ({"to_ts": "2024-01-31 23:59:59"}, [("2024-01-31 22:00:00", "d1")]),
    ({"limit": 2}, [("2024-02-01 00:00:00", "d1"), ("2024-01-31 23:00:00", "d1")]),
    ({"from_ts": "2024-02-01 00:00:00", "to_ts": "2024-01-31 23:00:00"}, []),
]


def test_recreated_tables_keep_their_data(spark, edge_root):
    src = Sources(spark, edge_root)
    root = new_output_dir(spark, "test-ensure")
    warehouse = Warehouse(spark, root).ensure_tables()
    mart.import_crm_history(warehouse, src.crm_snapshots())
    warehouse.overwrite_windows(MART_TABLE, mart.mart_from_sources(src))
    staged, built = warehouse.read(STAGING).count(), warehouse.read(MART_TABLE).count()
    for table in (STAGING, MART_TABLE):
        spark.sql(f"DROP TABLE {warehouse.name(table)}")
    again = Warehouse(spark, root).ensure_tables()
    assert again.read(STAGING).count() == staged == len(EDGE_SNAPSHOTS)
    assert again.read(MART_TABLE).count() == built == 5
