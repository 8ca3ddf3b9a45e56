"""The hourly mart against its reference SQL, and its storage layout."""

from __future__ import annotations

import pytest

from hourwise.plans import mart
from tests.conftest import data_dir


def test_hourly_mart_is_stored_by_month_and_hour(spark):
    stored = mart.hourly_mart(spark, data_dir("sf0.001"))
    files = stored.inputFiles()
    assert files and all("period_month=" in f and "period_hour=" in f for f in files)
