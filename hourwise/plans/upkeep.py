"""Changes to data that is stored already: erasing clients, and giving telemetry back to its owner.

Both jobs rewrite only the partitions that hold rows to change, and repeating them changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourwise.functions.time import hour_start
from hourwise.operators.enrich import enrich
from hourwise.operators.quality import plain_text
from hourwise.operators.rollup import rollup_periods
from hourwise.plans.mart import import_crm_history, stage_crm, staging_crm
from hourwise.settings import new_output_dir
from hourwise.sources.event_store import EventStore
from hourwise.sources.readers import Sources
from hourwise.sources.tables import LATEST, MART_TABLE, ROLLUP_TABLE, STAGING, Warehouse, fresh_table, rewrite_partitions

_PARTITIONS = ("event_month", "event_day")

# What the tables are called in the report on an erasure.
_REPORTED = {STAGING: "stg_crm_users", ROLLUP_TABLE: "stg_telemetry_hourly", MART_TABLE: MART_TABLE}


def _filled(spark: SparkSession, source_root: str, job: str) -> tuple[Sources, Warehouse, EventStore]:
    """A fresh warehouse with the delivered events, all CRM loads, the rollup and the mart."""
    src = Sources(spark, source_root)
    warehouse = Warehouse(spark, new_output_dir(spark, job)).ensure_tables()
    import_crm_history(warehouse, src.crm_snapshots())
    store = EventStore(spark, warehouse.root).ensure()
    store.load(src.events())
    warehouse.overwrite_windows(ROLLUP_TABLE, rollup_periods(store.read(), "hour"))
    warehouse.overwrite_windows(MART_TABLE, enrich(warehouse.read(ROLLUP_TABLE), staging_crm(warehouse)))
    return src, warehouse, store


# -- erasing clients who have left ---------------------------------------------


def departed_users(staged: DataFrame, current: DataFrame) -> DataFrame:
    """``who``: users of staged CRM loads that the current CRM has no device of, ids spelled one way."""
    return staged.select(plain_text("user_id").alias("who")).distinct().join(
        current.select(plain_text("user_id").alias("who")).distinct(), "who", "left_anti"
    )


def erase_users(warehouse: Warehouse, store: EventStore, current: DataFrame) -> DataFrame:
    """Delete all rows of departed users from every table of the warehouse.

    Returns ``table_name``, ``rows_removed`` and ``rows_left`` of the events, CRM staging, rollup and
    mart. The kept latest CRM versions are erased too. CRM staging goes last, because it is what names
    the departed: a run that was stopped is made good by the next one.
    """
    spark = warehouse.spark
    out = new_output_dir(spark, "erase_users")
    departed_users(warehouse.read(STAGING), current).write.mode("errorifexists").parquet(f"{out}/departed")
    departed = spark.read.parquet(f"{out}/departed")
    theirs = plain_text("user_id") == F.col("who")
    tables = [(store.table, _PARTITIONS, store.name)]
    tables += [(warehouse.name(t), warehouse.partitions(t), _REPORTED.get(t)) for t in (ROLLUP_TABLE, MART_TABLE, LATEST, STAGING)]
    for table, partitions, reported in tables:
        rows = fresh_table(spark, table)
        if reported:
            counts = rows.join(departed, theirs, "left").agg(
                F.count("who").alias("rows_removed"), (F.count(F.lit(1)) - F.count("who")).alias("rows_left")
            )
            counts.select(F.lit(reported).alias("table_name"), "*").write.mode("append").parquet(f"{out}/report")
        rewrite_partitions(rows, table, partitions, rows.join(departed, theirs, "left_semi"), lambda old: old.join(departed, theirs, "left_anti"))
    return spark.read.parquet(f"{out}/report")


def erase_departed_users(spark: SparkSession, source_root: str) -> DataFrame:
    """Erase the clients who have left the CRM from a warehouse that holds all deliveries and loads."""
    src, warehouse, store = _filled(spark, source_root, "erase_departed_users")
    return erase_users(warehouse, store, src.crm_users())


# -- misspelled owners ---------------------------------------------------------


def right_owners(events: DataFrame, crm: DataFrame, most_edits: int = 2) -> DataFrame:
    """The CRM owner that a misspelled ``user_id`` stands for: ``crm_user_id``, ``edits`` and ``events``.

    Only owners of the same device are compared, so the pairs are few. The closest one is right if it is
    at most ``most_edits`` away and no other is as close.
    """
    owners = crm.select("prosthesis_id", F.col("user_id").alias("crm_user_id")).distinct()
    pairs = events.groupBy("user_id", "prosthesis_id").agg(F.count(F.lit(1)).alias("events"))
    unknown = pairs.join(crm.select("user_id").distinct(), "user_id", "left_anti")
    edits = F.levenshtein("user_id", "crm_user_id", most_edits)
    near = unknown.join(owners, "prosthesis_id").withColumn("edits", edits).where("edits >= 0")
    closest = near.groupBy("user_id", "prosthesis_id", "events", "edits").agg(F.min("crm_user_id").alias("crm_user_id"), F.count(F.lit(1)).alias("n"))
    best = closest.groupBy("user_id", "prosthesis_id", "events").agg(F.min(F.struct("edits", "crm_user_id", "n")).alias("best"))
    return best.where("best.n = 1").select("user_id", "prosthesis_id", "best.crm_user_id", "best.edits", "events")


def repair_owners(warehouse: Warehouse, store: EventStore, crm: DataFrame) -> DataFrame:
    """Correct misspelled owners in the stored events, and the mart hours of their events.

    Returns what was corrected (see ``right_owners``). The mart goes first and is built from the
    corrected events, so a run that was stopped finds the same misspellings again.
    """
    spark = warehouse.spark
    out = new_output_dir(spark, "repair_owners")
    right_owners(store.read(), crm).write.mode("errorifexists").parquet(out)
    repairs = spark.read.parquet(out)
    names = repairs.select("user_id", "prosthesis_id", "crm_user_id")

    def corrected(events: DataFrame) -> DataFrame:
        own = F.coalesce("crm_user_id", "user_id").alias("user_id")
        return events.join(names, ["user_id", "prosthesis_id"], "left").select(*(own if c == "user_id" else F.col(c) for c in events.columns))

    stored = store.read_partitioned()
    wrong = stored.join(names, ["user_id", "prosthesis_id"], "left_semi")
    hour: Column = hour_start("event_ts")
    hours = wrong.select(*_PARTITIONS, hour.alias("hour")).distinct()
    concerned = stored.withColumn("hour", hour).join(hours, [*_PARTITIONS, "hour"], "left_semi").select(*stored.columns)
    warehouse.overwrite_windows(MART_TABLE, enrich(rollup_periods(corrected(concerned), "hour"), staging_crm(warehouse)))
    rewrite_partitions(stored, store.table, _PARTITIONS, wrong, corrected)
    return repairs


def repair_owner_ids(spark: SparkSession, source_root: str) -> DataFrame:
    """Give events sent under a misspelled owner back to their client, in a warehouse with all deliveries."""
    src, warehouse, store = _filled(spark, source_root, "repair_owner_ids")
    stage_crm(warehouse, src.crm_users(), dt.datetime(2025, 5, 1, 0, 5))
    return repair_owners(warehouse, store, src.crm_users())
