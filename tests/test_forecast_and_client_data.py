"""Battery forecasts and clients' copies of their data. All rows here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import pathlib

import pytest

from hourwise.plans import forecast
from hourwise.operators.dedup import canonical_events
from hourwise.sources.readers import Sources
from tests.conftest import data_dir
from tests.fixtures import event, write_sources

START, END = "2025-04-24 00:00:00", "2025-05-01 00:00:00"


def charged_every(hours, device, offset, first, last, every, number):
    """Readings of a battery that runs empty in ``hours`` and is then charged at once."""
    at, rows = dt.datetime.fromisoformat(first), []
    while at < dt.datetime.fromisoformat(last):
        passed = (at - dt.datetime(2025, 1, 1)).total_seconds() / 3600 + offset
        rows.append(event(number + len(rows), at.isoformat(), "a", device, "other", 1.0, 1.0, int(100 - passed % hours / hours * 100)))
        at += dt.timedelta(hours=every)
    return rows


def test_forecasts_follow_each_device_and_ignore_what_is_not_known_yet(spark, tmp_path):
    rows = charged_every(31, "d1", 0, "2025-03-10", END, 5, 1000) + charged_every(31, "d2", 11, "2025-03-10", END, 7, 3000)
    rows += charged_every(31, "new", 4, "2025-04-28", END, 5, 5000)
    rows += [event(9000, "2025-04-25 10:00:00", "b", "silent", "other", 1.0, 1.0, 255)]
    found = {r.event_id: r.forecast for r in forecast.battery_forecast(spark, write_sources(spark, {"telemetry_events": rows})).collect()}
    week = {r[0]: r for r in rows if r[1] >= dt.datetime.fromisoformat(START)}
    assert found.keys() == week.keys() and all(0 <= x <= 100 for x in found.values())
    apart = lambda i: min(abs(found[i] - week[i][7]), 100 - abs(found[i] - week[i][7]))  # just charged is next to empty
    assert all(apart(i) < 4 for i in week if i not in (5000, 9000))
    # Levels from the week's last three hours on can't change any forecast.
    late = dt.datetime.fromisoformat("2025-04-30 21:00:00")
    other = [(*r[:7], 3, r[8]) if r[1] >= late else r for r in rows]
    again = forecast.battery_forecast(spark, write_sources(spark, {"telemetry_events": other}))
    assert {r.event_id: r.forecast for r in again.collect()} == pytest.approx(found)


def test_forecast_error_is_at_most_a_third_of_repeating_the_last_reading(spark):
    readings = forecast.battery_readings(canonical_events(Sources(spark, data_dir("sf0.01")).events())).cache()
    per_hour = forecast.cycles_per_hour(readings, START)
    week = forecast.with_older_reading(readings, START, END, 3)
    levels = forecast.forecast_levels(week, forecast.device_phases(readings, per_hour, START), per_hour, 50.0)
    error = forecast.forecast_errors(levels).first()
    readings.unpersist()
    assert error.readings > 1000 and error.forecast_error <= error.repeat_error / 3
