"""Sessions, alarms, active devices, erased clients and repaired owners on small tables.

All events, names and ids are made up for the tests.
"""

from __future__ import annotations

import glob
import os
import time

import pytest
from pyspark.sql import functions as F

from hourwise.plans import upkeep, usage
from hourwise.sources.append_table import AppendTable
from hourwise.sources.readers import Sources
from hourwise.sources.schemas import TELEMETRY_EVENTS
from hourwise.sources.tables import MART_TABLE, STAGING
from hourwise.streaming import sessions
from tests.conftest import data_dir
from tests.fixtures import crm_version, event, ts, write_sources


def reading(event_id, when, kind="other", battery=50, user="a", device="d1", received=None, signal=1.0):
    return event(event_id, when, user, device, kind, signal, None, battery, received)


@pytest.fixture(scope="module")
def landing(spark):
    """The deliveries of a small source in six files by arrival; the third file comes twice."""
    events = Sources(spark, data_dir("sf0.001")).events()
    micros = F.unix_micros(F.col("received_at").cast("timestamp"))
    cuts = events.select(F.percentile_approx(micros, [k / 6 for k in range(1, 6)]).alias("q")).first().q
    part = sum(((micros > cut).cast("int") for cut in cuts), F.lit(0))
    return [events.where(part == k) for k in (0, 1, 2, 3, 2, 4, 5)]


def test_a_late_event_joins_two_sessions_and_a_replay_changes_nothing(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "sessions", sessions.SESSIONS, ("batch_id",)).ensure()
    batches = [
        [reading(1, "2025-01-01 10:00", "error"), reading(2, "2025-01-01 11:00"), reading(3, "2025-01-01 12:30")],
        [reading(4, "2025-01-01 11:45", "movement"), reading(5, "2025-01-01 10:00", user="b")],
    ]
    for number in (0, 1, 1):
        sessions.update_sessions(table, spark.createDataFrame(batches[number], TELEMETRY_EVENTS), "event_ts", 3600, number)
        found = sorted(tuple(r)[:7] for r in sessions.current_sessions(table.read()).collect())
        if number == 0:
            assert found == [
                ("a", "d1", ts("2025-01-01 10:00"), ts("2025-01-01 11:00"), 2, 0, 1),
                ("a", "d1", ts("2025-01-01 12:30"), ts("2025-01-01 12:30"), 1, 0, 0),
            ]
        else:
            assert found == [
                ("a", "d1", ts("2025-01-01 10:00"), ts("2025-01-01 12:30"), 4, 1, 1),
                ("b", "d1", ts("2025-01-01 10:00"), ts("2025-01-01 10:00"), 1, 0, 0),
            ]


def test_active_devices_are_within_five_per_cent(spark, duck):
    exact = """
        WITH days AS (SELECT DISTINCT CAST(event_ts AS DATE) AS day, user_id, prosthesis_id FROM telemetry_events)
        SELECT d.day, count(DISTINCT CASE WHEN e.day = d.day THEN (e.user_id, e.prosthesis_id) END),
               count(DISTINCT CASE WHEN e.day > d.day - 7 THEN (e.user_id, e.prosthesis_id) END), count(DISTINCT (e.user_id, e.prosthesis_id))
        FROM (SELECT DISTINCT day FROM days) d JOIN days e ON e.day <= d.day AND e.day > d.day - 30 GROUP BY d.day"""
    expected = {row[0]: row[1:] for row in duck("sf0.01").execute(exact).fetchall()}
    found = {row.day: tuple(row)[1:] for row in usage.active_devices_rolling(spark, data_dir("sf0.01")).collect()}
    assert found.keys() == expected.keys()
    assert all(abs(a - b) <= 0.05 * b for day in found for a, b in zip(found[day], expected[day]))


def test_adding_events_changes_only_the_summaries_of_their_hours(spark, tmp_path):
    table = usage.sketch_table(spark, str(tmp_path))
    old = [reading(k, f"2025-01-0{1 + k % 3} 10:00", device=f"d{k}") for k in range(9)]
    usage.add_to_sketches(table, spark.createDataFrame(old, TELEMETRY_EVENTS))
    before = {r.period_start: bytes(r.devices) for r in table.read().collect()}
    files = set(glob.glob(f"{tmp_path}/device_sketches/*/*.parquet"))
    new = [reading(20, "2025-01-02 11:00"), reading(21, "2025-01-02 10:30", device="d99"), old[0]]
    usage.add_to_sketches(table, spark.createDataFrame(new[:2], TELEMETRY_EVENTS))
    after = {r.period_start: bytes(r.devices) for r in table.read().collect()}
    assert {at for at in after if after[at] != before.get(at)} == {ts("2025-01-02 10:00"), ts("2025-01-02 11:00")}
    assert {f.split("/")[-2] for f in files - set(glob.glob(f"{tmp_path}/device_sketches/*/*.parquet"))} == {"period_day=20250102"}
    usage.add_to_sketches(table, spark.createDataFrame(new + old, TELEMETRY_EVENTS))
    assert sorted((r.day.day, r.devices_1d, r.devices_7d) for r in usage.active_devices(table.read()).collect()) == [(1, 3, 3), (2, 4, 7), (3, 3, 10)]


def test_errors_in_the_hours_before_a_battery_runs_low(spark):
    rows = [
        reading(1, "2025-01-01 03:59:59.999999", "error", None),
        reading(2, "2025-01-01 04:00", "error", 20),
        reading(3, "2025-01-01 10:00", "error", 14),  # runs low; its own error doesn't count
        reading(4, "2025-01-01 10:05", "other", 13),  # is low already
        reading(5, "2025-01-01 10:06", "other", 15),
        reading(6, "2025-01-01 10:06", "error", 2),  # at the same time, but later in order
        reading(7, "2025-01-01 10:10", "other", 1, device="d2"),  # a first reading
    ]
    source = write_sources(spark, {"telemetry_events": rows})
    found = sorted(tuple(r) for r in usage.errors_before_low_battery(spark, source).collect())
    assert found == [
        (3, "a", "d1", ts("2025-01-01 10:00"), 1, ts("2025-01-01 04:00")),
        (6, "a", "d1", ts("2025-01-01 10:06"), 1, ts("2025-01-01 10:00")),
    ]


def test_first_errors_are_found_without_searching_the_hours_of_each_event(spark):
    # One made-up device that sends a reading every 0.2 seconds: each has 108,000 others in the six hours before it.
    n = 200_000
    level = F.when(F.col("id") == n - 1, 5).otherwise(50)
    kind = F.when(F.col("id") % 1000 == 0, "error").otherwise("other")
    at = F.timestamp_add("SECOND", F.floor(F.col("id") / 5), F.lit("2025-01-01").cast("timestamp_ntz"))
    none = F.lit(None).cast("double")
    events = spark.range(n).select(
        F.col("id").alias("event_id"), at.alias("event_ts"), F.lit("a").alias("user_id"), F.lit("d1").alias("prosthesis_id"), kind.alias("event_type"),
        none.alias("signal_level"), none.alias("noise_level"), level.alias("battery_level"), at.alias("received_at"),
    )
    source = write_sources(spark, {})
    events.write.mode("append").parquet(f"{source}/telemetry_events.parquet")
    began = time.monotonic()
    (found,) = usage.errors_before_low_battery(spark, source).collect()
    assert (found.event_id, found.errors, found.first_error_ts) == (n - 1, 108, ts("2025-01-01 05:06:40"))
    assert time.monotonic() - began < 30


def test_outliers_do_not_hide_themselves(spark):
    signals = [10.0, 11.0, 12.0, 13.0] * 5 + [1e6, float("nan"), None]
    rows = [reading(k, f"2025-01-01 10:{k:02d}", signal=x) for k, x in enumerate(signals)]
    rows += [reading(100 + k, f"2025-01-01 10:{k:02d}", device="quiet", signal=5.0 + (k == 7)) for k in range(20)]
    rows += [reading(200 + k, f"2025-01-01 10:{k:02d}", device="new", signal=5.0 * k) for k in range(19)]
    found = usage.unusual_readings(spark, write_sources(spark, {"telemetry_events": rows})).collect()
    assert sorted((r.event_id, r.sensor, r.reading, r.usual, r.spread) for r in found) == [(20, "signal", 1e6, 12.0, 1.0), (107, "signal", 6.0, 5.0, 0.0)]


def files_of(warehouse, store):
    return {f: os.path.getmtime(f) for f in glob.glob(f"{warehouse.root.removeprefix('file:')}/*/**/*.parquet", recursive=True)}


def test_erasing_leaves_other_partitions_alone_and_is_done_once(spark):
    loads = [crm_version(1, user, "d1", "Made Up", None, None, "2024-01-01") for user in ("Gone ", "a", "b")] + [crm_version(2, "a", "d1", "A", None, None, "2024-01-02")]
    events = [reading(1, "2025-01-01 10:00", user="gone"), reading(2, "2025-01-01 10:00"), reading(3, "2025-01-02 10:00"), reading(4, "2025-01-03 10:00", user="GONE\t"), reading(5, "2025-01-04 10:00", user="never")]
    current = [tuple(row[2:]) for row in loads if row[2] in ("a", "b")][:2]
    source = write_sources(spark, {"telemetry_events": events, "crm_snapshots": loads, "crm_users": current})
    src, warehouse, store = upkeep._filled(spark, source, "test-erase")
    before = files_of(warehouse, store)
    found = {r.table_name: (r.rows_removed, r.rows_left) for r in upkeep.erase_users(warehouse, store, src.crm_users()).collect()}
    assert found == {"telemetry_events": (2, 3), "stg_crm_users": (1, 3), "stg_telemetry_hourly": (2, 3), MART_TABLE: (2, 3)}
    assert {r.user_id for r in store.read().union(store.read()).collect()} == {"a", "never"}
    assert warehouse.read(STAGING).where("lower(user_id) like 'gone%'").count() == 0
    gone = {os.path.dirname(f).split("/", 3)[-1].split("/")[-1] for f in before.keys() - files_of(warehouse, store).keys()}
    assert gone == {"event_day=20250101", "event_day=20250103", "period_hour=2025010110", "period_hour=2025010310", "as_of_load=2", "load_seq=1"}
    assert all(r.rows_removed == 0 for r in upkeep.erase_users(warehouse, store, src.crm_users()).collect())


def test_events_go_back_to_their_owner_once(spark):
    crm = [(user, device, "Made Up", None, None, ts("2024-01-01")) for user, device in (("u-10", "d1"), ("u-20", "d1"), ("u-30", "d2"))]
    events = [
        reading(1, "2025-01-01 10:00", user="U-10"),
        reading(2, "2025-01-01 10:30", user="u-10"),
        reading(3, "2025-01-01 11:00", user="u-00"),  # as close to u-10 as to u-20
        reading(4, "2025-01-01 12:00", user="u-3", device="d2"),
        reading(5, "2025-01-01 13:00", user="u-3", device="d1"),
    ]
    source = write_sources(spark, {"telemetry_events": events, "crm_users": crm})
    src, warehouse, store = upkeep._filled(spark, source, "test-repair")
    found = sorted(tuple(r) for r in upkeep.repair_owners(warehouse, store, src.crm_users()).collect())
    assert found == [("U-10", "d1", "u-10", 1, 1), ("u-3", "d2", "u-30", 1, 1)]
    assert {r.event_id: r.user_id for r in store.read().collect()} == {1: "u-10", 2: "u-10", 3: "u-00", 4: "u-30", 5: "u-3"}
    mart = {(r.user_id, r.period_start.hour): r.telemetry_events_count for r in warehouse.read(MART_TABLE).collect()}
    assert mart == {("u-10", 10): 2, ("u-00", 11): 1, ("u-30", 12): 1, ("u-3", 13): 1}
    assert upkeep.repair_owners(warehouse, store, src.crm_users()).count() == 0
