"""Readers for the source tables: Parquet folders or a JDBC database.

Both return DataFrames with the declared schemas, so every job is written
once against ``Sources`` and runs unchanged over either storage.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from hourwise.sources.schemas import SOURCE_SCHEMAS, conform

# Session settings below this prefix are options of the database connection.
JDBC_SETTINGS = "spark.hourwise.jdbc."
# Parallel scans of the event table, unless the setting numPartitions says otherwise.
JDBC_SCANS = 8


def jdbc_options(settings: Mapping[str, str], url: str, table: str) -> dict[str, str]:
    """Connection options of ``table``: the common settings, and over them those that name the table.

    ``spark.hourwise.jdbc.user`` holds for all tables and ``spark.hourwise.jdbc.crm_users.url`` for one,
    so that the CRM and the telemetry can lie in two databases.
    """
    own = {k.removeprefix(JDBC_SETTINGS): v for k, v in settings.items() if k.startswith(JDBC_SETTINGS)}
    common = {k: v for k, v in own.items() if "." not in k}
    named = {k.removeprefix(f"{table}."): v for k, v in own.items() if k.startswith(f"{table}.")}
    # Some drivers hold a whole scan in memory unless a number of rows to fetch at a time is given.
    return {"url": url, "preferTimestampNTZ": "true", "fetchsize": "10000"} | common | named


def read_database(spark: SparkSession, url: str, table: str) -> DataFrame:
    """``table`` of a database; the events in parallel scans of equal ranges of ``event_id``.

    Filters that a job applies to the result become part of each scan's WHERE clause.
    """
    options = jdbc_options(spark.conf.getAll, url, table)
    scans = options.pop("numPartitions", str(JDBC_SCANS))
    reader = spark.read.format("jdbc").options(**options)
    if table == "telemetry_events":
        query = f"SELECT min(event_id) AS low, max(event_id) AS high FROM {table}"
        low, high = spark.read.format("jdbc").options(**options, query=query).load().first()
        if low is not None:
            reader = reader.options(partitionColumn="event_id", lowerBound=low, upperBound=int(high) + 1, numPartitions=scans)
    return reader.option("dbtable", table).load()


class Sources:
    """The source tables of one deployment.

    ``root`` is a folder holding ``<table>.parquet`` for each table, or the
    ``jdbc:`` URL of a database that has the tables.  Reads select the
    declared columns from those that are there, so a missing or renamed
    column is an error and not a column of nulls.  Spark still prunes
    columns and pushes filters into the scan.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        schema = SOURCE_SCHEMAS.get(name)
        if self.root.startswith("jdbc:"):
            df = read_database(self.spark, self.root, name)
        else:
            df = self.spark.read.parquet(self.path(name))
        return conform(df, schema) if schema is not None else df

    def events(self) -> DataFrame:
        return self.table("telemetry_events")

    def crm_users(self) -> DataFrame:
        return self.table("crm_users")

    def crm_snapshots(self) -> DataFrame:
        return self.table("crm_snapshots")

    def crm_upserts(self) -> DataFrame:
        return self.table("crm_upserts")

    def report_requests(self) -> DataFrame:
        return self.table("report_requests")

    def etl_runs(self) -> DataFrame:
        return self.table("etl_runs")
