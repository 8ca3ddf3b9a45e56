"""Analytics and cleaning on a few made-up events, against results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from hourwise.plans import analytics, quality
from tests.fixtures import event, ts, write_sources

NEW_YEAR, NEXT_DAY = dt.date(2025, 1, 1), dt.date(2025, 1, 2)


def at(hour, day=1):
    return ts(f"2025-01-{day:02}T{hour:02}:00")


EVENTS = [
    event(1, "2025-01-01 10:05", "a", "d1", "movement", 10.0, 1.0, 50),
    event(2, "2025-01-01 10:45", "a", "d1", "error", None, 1.0, 14),
    event(2, "2025-01-01 10:45", "a", "d1", "error", None, 1.0, 14, received="2025-01-03 00:00"),  # delivered twice
    event(3, "2025-01-01 11:10", "a", "d1", "error", 20.0, 1.0, 10),
    event(4, "2025-01-01 13:00", "a", "d1", "other", 40.0, 1.0, None),
    event(5, "2025-01-01 10:30", "b", "d1", "movement", 6.0, 1.0, 0),
    event(6, "2025-01-02 00:00", "b", "d2", "Error", 5.0, 1.0, 101),
]

CRM = [
    ("a", "d1", "Ann", None, "RU", ts("2024-12-01")),
    ("b", "d2", "Bob", None, None, ts("2024-12-01")),
    ("c", "d3", "Cy", None, "EU", ts("2024-12-01")),
]

EXPECTED = {
    "low_battery_episodes": {("a", "d1", at(10), 2, 2), ("b", "d1", at(10), 1, 1)},
    "device_hourly_gaps": {("a", "d1", at(12), at(13), 1, 1)},
    "country_daily_errors": {(NEW_YEAR, "RU", 1, 4, 2, 0.5), (NEW_YEAR, "", 1, 1, 0, 0.0), (NEXT_DAY, "", 1, 1, 0, 0.0)},
    "top_error_devices_daily": {(NEW_YEAR, 1, "a", "d1", 2, 4)},
    "device_last_seen": {
        ("a", "d1", at(13), "other", None, at(0, 3), 4),
        ("b", "d1", ts("2025-01-01 10:30"), "movement", 0, ts("2025-01-01 10:31"), 1),
        ("b", "d2", at(0, 2), "Error", 101, ts("2025-01-02 00:01"), 1),
    },
    "event_type_profile": {("movement", 2, 2, True), ("error", 3, 2, True), ("other", 1, 1, True), ("Error", 1, 1, False)},
    "user_device_counts": {("a", 1, 1, 4), ("b", 1, 1, 1), ("c", 1, 0, 0)},
    "shared_device_ids": {("d1", 2, 5, "a")},
    "fleet_hourly_summary": {(at(10), 2, 3, 1, 2, 8.0), (at(11), 1, 1, 1, 1, 20.0), (at(13), 1, 1, 0, 0, 40.0), (at(0, 2), 1, 1, 0, 0, 5.0)},
    "monthly_user_summary": {("a", 202501, 1, 4, 1, 2, 2, 70 / 3), ("b", 202501, 2, 2, 1, 0, 1, 5.5)},
}


@pytest.fixture(scope="module")
def source(spark):
    return write_sources(spark, {"telemetry_events": EVENTS, "crm_users": CRM})


@pytest.mark.parametrize("name", EXPECTED)
def test_analytics(spark, source, name):
    rows = [tuple(row) for row in getattr(analytics, name)(spark, source).collect()]
    assert len(rows) == len(EXPECTED[name]) and set(rows) == EXPECTED[name]


def test_cleaned_events(spark):
    raw = [
        event(1, "2025-01-01 10:00", " A\t", "D1", "MOVEMENT\n", 9999.0, None, 100),
        event(1, "2025-01-01 10:00", "z", "D1", "error", 9999.0, None, 100, received="2025-01-02 00:00"),  # later copy
        event(2, "1970-01-01 00:00", None, "d2", None, -1.0, 0.0, -1),
        event(3, "2025-01-01 10:00", "b", "d2", " err or", None, 0.0, 101),
    ]
    found = {row.event_id: tuple(row)[2:8] for row in quality.conform_events(spark, write_sources(spark, {"telemetry_events": raw})).collect()}
    assert found == {
        1: ("a", "D1", "movement", 9999.0, None, 100),
        2: (None, "d2", "other", -1.0, 0.0, None),
        3: ("b", "d2", "other", None, 0.0, None),
    }
