"""Reading the source tables from a database: which connection and scans each table gets.

Addresses, names and passwords are made up for the tests.
"""

from __future__ import annotations

import pytest

from hourwise.operators.rollup import in_window
from hourwise.sources import readers
from hourwise.sources.readers import Sources, jdbc_options
from tests.fixtures import EDGE_EVENTS, ts, write_sources

URL = "jdbc:postgresql://telemetry.example/telemetry"


def test_settings_of_a_table_go_before_common_ones():
    settings = {
        "spark.hourwise.jdbc.user": "reader",
        "spark.hourwise.jdbc.password": "made-up",
        "spark.hourwise.jdbc.crm_users.url": "jdbc:postgresql://crm.example/crm",
        "spark.hourwise.jdbc.crm_users.user": "crm-reader",
        "spark.app.name": "jobs",
    }
    events, crm = (jdbc_options(settings, URL, table) for table in ("telemetry_events", "crm_users"))
    assert (events["url"], events["user"], events["password"]) == (URL, "reader", "made-up")
    assert (crm["url"], crm["user"], crm["password"]) == ("jdbc:postgresql://crm.example/crm", "crm-reader", "made-up")
    assert set(events) == set(crm) == {"url", "user", "password", "preferTimestampNTZ", "fetchsize"}


class Connection:
    """Stands in for Spark's JDBC reader: answers from files and notes the options of every scan."""

    def __init__(self, spark, folder, scans):
        self.spark, self.folder, self.scans, self.given = spark, folder, scans, {}
        self.conf, self.read = spark.conf, self

    def format(self, name):
        assert name == "jdbc"
        return Connection(self.spark, self.folder, self.scans)

    def options(self, **given):
        self.given |= given
        return self

    def option(self, name, value):
        return self.options(**{name: value})

    def load(self):
        self.scans.append(self.given)
        table = self.spark.read.parquet(f"{self.folder}/telemetry_events.parquet")
        return table.selectExpr("min(event_id) AS low", "max(event_id) AS high") if "query" in self.given else table


def test_events_are_read_in_ranges_that_hold_every_id(spark):
    folder, scans = write_sources(spark, {"telemetry_events": EDGE_EVENTS}), []
    events = Sources(Connection(spark, folder, scans), URL).events()
    assert events.count() == len(EDGE_EVENTS)
    ids = [row.event_id for row in events.collect()]
    bounds, scan = scans
    assert "min(event_id)" in bounds["query"] and "query" not in scan
    assert (scan["dbtable"], scan["partitionColumn"], scan["numPartitions"]) == ("telemetry_events", "event_id", str(readers.JDBC_SCANS))
    assert (scan["lowerBound"], scan["upperBound"]) == (min(ids), max(ids) + 1)
    start, end = ts("2024-02-01 00:00"), ts("2024-02-01 01:00")
    assert in_window(events, start, end).count() == sum(start <= row.event_ts < end for row in events.collect())
