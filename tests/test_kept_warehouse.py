"""Jobs that work on a filled warehouse, against the same jobs over the source tables."""

from __future__ import annotations

from hourwise.jobs import QUERIES
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def test_catch_up_gives_the_measures_of_a_full_build(spark):
    source = data_dir("sf0.001")
    crm = ("crm_client_name", "crm_email", "crm_country")
    span = "period_start >= '2025-03-01' and period_start < '2025-05-01'"
    caught_up = QUERIES["catch_up_mart"](spark, source).drop(*crm).where(span)
    full = QUERIES["hourly_mart"](spark, source).drop(*crm).where(span)
    assert_same_rows(caught_up.toPandas(), full.toPandas())


def test_crm_edits_keep_measures_and_reach_the_mart(spark):
    source = data_dir("sf0.01")
    crm = ("crm_client_name", "crm_email", "crm_country")
    edited, full = QUERIES["crm_edits_to_mart"](spark, source), QUERIES["hourly_mart"](spark, source)
    assert_same_rows(edited.drop(*crm).toPandas(), full.drop(*crm).toPandas())
    assert edited.select("period_start", "user_id", "prosthesis_id", *crm).exceptAll(
        full.select("period_start", "user_id", "prosthesis_id", *crm)
    ).count() > 0
