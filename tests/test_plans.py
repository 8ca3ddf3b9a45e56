"""Physical plans: filters reach the scan, partitions are pruned, no Python runs."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

import pytest

from hourwise.jobs import QUERIES
from hourwise.operators.dedup import first_deliveries
from hourwise.settings import new_output_dir
from hourwise.sources.event_store import EventStore
from hourwise.sources.readers import Sources
from hourwise.sources.tables import  small_parts
from tests.conftest import data_dir


def plan_of(df) -> str:
    """The physical plan text, as ``explain()`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_dedup_cuts_copies_before_the_shuffle(spark):
    plan = plan_of(QUERIES["daily_device_rollup"](spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_window_read_prunes_months_and_pushes_time_filter(spark):
    store = EventStore(spark, new_output_dir(spark, "test-plan-store")).ensure()
    store.load(Sources(spark, data_dir("sf0.001")).events())
    df = store.read_window(dt.datetime(2025, 4, 14, 9), dt.datetime(2025, 4, 14, 10))
    plan = plan_of(df)
    assert "PartitionFilters: [isnotnull(event_month" in plan
    assert "PushedFilters: [IsNotNull(event_ts), GreaterThanOrEqual(event_ts" in plan


def test_mart_as_built_rolls_events_up_once(spark):
    source = data_dir("sf0.001")
    scans = lambda df: plan_of(df).count("telemetry_events.parquet")
    assert scans(QUERIES["mart_as_built"](spark, source)) == scans(first_deliveries(Sources(spark, source).events()))


def test_stored_tables_are_sorted_in_small_parts(spark):
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    seen = []
    with small_parts(spark):
        seen.append(spark.conf.get(key))
    before = spark.conf.get(key)
    spark.conf.set(key, "2m")
    with small_parts(spark):
        seen.append(spark.conf.get(key))
    spark.conf.unset(key)
    assert seen == ["16m", "2m"] and spark.conf.get(key) == before
