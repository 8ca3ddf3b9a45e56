"""Every query that has reference SQL returns exactly what the SQL states."""

from __future__ import annotations

import pytest

from hourwise.jobs import QUERIES
from hourwise.plans.sql import reference_sql, reference_sql_names
from tests.compare import assert_same_rows
from tests.conftest import data_dir

# The mart itself is checked in test_mart; the rest are checked here.
NAMES = [n for n in reference_sql_names() if n in QUERIES and n != "hourly_mart"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_query_matches_reference_sql(spark, duck, name, scale):
    got = QUERIES[name](spark, data_dir(scale)).toPandas()
    expected = duck(scale).execute(reference_sql(name)).df()
    assert_same_rows(got, expected)


def test_every_reference_sql_belongs_to_a_query():
    assert set(reference_sql_names()) <= set(QUERIES)
