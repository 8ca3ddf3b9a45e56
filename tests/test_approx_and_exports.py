"""Approximate queries against exact answers; documents against report rows."""

from __future__ import annotations

import csv
import io
import json
import math

import pytest

from hourwise.jobs import QUERIES
from hourwise.plans import crm
from hourwise.sources.readers import Sources
from tests.conftest import data_dir

SCALE = "sf0.01"


def test_distinct_devices_within_five_percent(spark, duck):
    got = {r.period_start: r.devices_estimate for r in QUERIES["approx_distinct_devices_hourly"](spark, data_dir(SCALE)).collect()}
    exact = duck(SCALE).execute(
        "SELECT date_trunc('hour', event_ts) AS h, count(DISTINCT (user_id, prosthesis_id)) AS n "
        "FROM telemetry_events GROUP BY 1"
    ).fetchall()
    assert len(got) == len(exact)
    for hour, n in exact:
        assert abs(got[hour] - n) <= 0.05 * n, (hour, got[hour], n)


def _rank_ok(value, values, q):
    values = sorted(values)
    n = len(values)
    ranks = [i + 1 for i, v in enumerate(values) if v == value]
    lo, hi = math.floor(q * n - 0.01 * n), math.ceil(q * n + 0.01 * n)
    return any(lo <= r <= hi for r in ranks)


def test_signal_percentiles_have_valid_ranks(spark, duck):
    got = QUERIES["signal_percentiles_daily"](spark, data_dir(SCALE)).collect()
    readings = {}
    rows = duck(SCALE).execute(
        "SELECT user_id, prosthesis_id, CAST(event_ts AS DATE), signal_level FROM ("
        " SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at, event_ts, user_id, prosthesis_id,"
        " event_type, signal_level, noise_level, battery_level) AS rn FROM telemetry_events) WHERE rn = 1"
        " AND signal_level IS NOT NULL"
    ).fetchall()
    for user, device, day, value in rows:
        readings.setdefault((user, device, day), []).append(value)
    assert len(got) == len(readings)
    for r in got:
        values = readings[(r.user_id, r.prosthesis_id, r.day)]
        assert r.readings == len(values)
        assert _rank_ok(r.p50, values, 0.5) and _rank_ok(r.p90, values, 0.9)


def test_arrival_lag_quantiles_have_valid_ranks(spark, duck):
    got = QUERIES["arrival_lag_quantiles"](spark, data_dir(SCALE)).collect()
    rows = duck(SCALE).execute(
        "SELECT CAST(event_ts AS DATE), (epoch_us(received_at) - epoch_us(event_ts)) / 1e6 FROM ("
        " SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn FROM telemetry_events)"
        " WHERE rn = 1"
    ).fetchall()
    delays = {}
    for day, delay in rows:
        delays.setdefault(day, []).append(delay)
    assert len(got) == len(delays)
    for r in got:
        values = delays[r.day]
        assert r.events == len(values)
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert _rank_ok(v, [round(x, 6) for x in values], q) or _rank_ok(round(v, 6), [round(x, 6) for x in values], q)


def test_apply_defaults_keeps_rows_and_gives_unique_ids(spark):
    got = crm.apply_defaults(spark, data_dir("odd")).collect()
    source = Sources(spark, data_dir("odd")).crm_upserts().collect()
    assert len(got) == len(source)
    assert len({r.change_id for r in got}) == len(got)
    assert all(r.updated_at is not None for r in got)
    strip = sorted((r.batch_id, r.user_id, r.prosthesis_id, r.client_name, str(r.updated_at or r.submitted_at)) for r in source)
    assert strip == sorted((r.batch_id, r.user_id, r.prosthesis_id, r.client_name, str(r.updated_at)) for r in got)
