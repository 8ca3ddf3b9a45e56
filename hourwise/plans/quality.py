"""Source validation and event loading jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourwise.functions.time import ntz
from hourwise.operators.dedup import canonical_events
from hourwise.operators.quality import cleaned, contract_violations, quarantine_reasons
from hourwise.operators.series import expand_series
from hourwise.settings import new_output_dir
from hourwise.sources.event_store import EventStore
from hourwise.sources.readers import Sources


def check_contracts(spark: SparkSession, source_root: str) -> DataFrame:
    """Required-column and primary-key violations of the event and CRM sources."""
    src = Sources(spark, source_root)
    events = contract_violations(
        src.events(),
        "telemetry_events",
        ["event_id", "event_ts", "user_id", "prosthesis_id", "event_type"],
        ["event_id"],
    )
    crm = contract_violations(
        src.crm_users(),
        "crm_users",
        ["user_id", "prosthesis_id", "client_name", "updated_at"],
        ["user_id", "prosthesis_id"],
    )
    return events.unionByName(crm)


def quarantine_events(spark: SparkSession, source_root: str) -> DataFrame:
    """Flag events breaking the source rules and write them to a quarantine table."""
    out = new_output_dir(spark, "quarantine_events")
    flagged = quarantine_reasons(Sources(spark, source_root).events())
    flagged.write.mode("errorifexists").partitionBy("reason").parquet(out)
    return spark.read.parquet(out).select("event_id", "reason", "copies")


def ingest_events(spark: SparkSession, source_root: str) -> DataFrame:
    """Load the delivered events into a fresh event store and return it."""
    store = EventStore(spark, new_output_dir(spark, "ingest_events")).ensure()
    store.load(Sources(spark, source_root).events())
    return store.read()


def conform_events(spark: SparkSession, source_root: str) -> DataFrame:
    """Write a cleaned copy of the events beside the raw ones, one row per event, and return it."""
    out = new_output_dir(spark, "conform_events")
    cleaned(canonical_events(Sources(spark, source_root).events())).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def seed_telemetry(
    spark: SparkSession, source_root: str, n: int = 120, anchor: str = "2025-05-01 00:00:00"
) -> DataFrame:
    """Store the delivered events and add a demo feed for every CRM device, for trials and load tests."""
    src = Sources(spark, source_root)
    store = EventStore(spark, new_output_dir(spark, "seed_telemetry")).ensure()
    store.load(src.events())
    store.add_feed(expand_series(src.crm_users(), n, anchor).drop("i").withColumn("received_at", ntz(anchor)))
    return store.read()
