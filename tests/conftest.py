"""Shared fixtures: one local Spark session and DuckDB over the same files."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = (
    "telemetry_events",
    "crm_users",
    "crm_snapshots",
    "crm_upserts",
    "report_requests",
    "etl_runs",
)


def data_dir(scale: str) -> str:
    """Folder of one scale (``sf0.01``, ``odd``, ...) below TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[8]")
        .appName("hourwise-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.sources.parallelPartitionDiscovery.parallelism", "16")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="hourwise-tests-"))
    yield session


@pytest.fixture(scope="session")
def duck():
    """A function giving a DuckDB connection with the tables of one scale as views."""
    connections = {}

    def connect(scale: str) -> duckdb.DuckDBPyConnection:
        if scale not in connections:
            con = duckdb.connect()
            con.execute("SET TimeZone = 'UTC'")
            for table in TABLES:
                path = os.path.join(data_dir(scale), f"{table}.parquet")
                con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
            connections[scale] = con
        return connections[scale]

    yield connect
    for con in connections.values():
        con.close()
