"""CRM jobs: compaction, change batches, snapshot history and coverage.

Keys are always the exact pair ``(user_id, prosthesis_id)``; differently
spelled ids do not match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourwise.functions.time import to_second
from hourwise.operators.crm import CRM_COLUMNS, rejected_batches, snapshot_diff, upsert, with_defaults
from hourwise.operators import series
from hourwise.operators.dedup import latest_per_key
from hourwise.settings import KEYS, new_output_dir
from hourwise.sources.readers import Sources
from hourwise.sources.schemas import CRM_STAGING


def compact_staging(staging: DataFrame) -> DataFrame:
    """One row per device: the whole latest staged version.

    The greatest ``updated_at`` truncated to seconds wins, ties go to the
    later load; all eight columns come from that row.
    """
    order = [to_second("updated_at").desc_nulls_last(), F.col("load_seq").desc()]
    return latest_per_key(staging, list(KEYS), order).select(*CRM_STAGING.fieldNames())


def compact_crm_staging(spark: SparkSession, source_root: str) -> DataFrame:
    """Compact the staged CRM loads and write them to a new location."""
    out = new_output_dir(spark, "compact_crm_staging")
    compact_staging(Sources(spark, source_root).crm_snapshots()).write.mode(
        "errorifexists"
    ).parquet(out)
    return spark.read.schema(CRM_STAGING).parquet(out)


def crm_snapshot_diff(spark: SparkSession, source_root: str) -> DataFrame:
    """Devices added, removed or changed by each CRM load."""
    return snapshot_diff(Sources(spark, source_root).crm_snapshots())


def crm_deleted_devices(spark: SparkSession, source_root: str) -> DataFrame:
    """Staged devices that are no longer in the current CRM, with their last load."""
    src = Sources(spark, source_root)
    last = latest_per_key(src.crm_snapshots(), list(KEYS), [F.col("load_seq").desc()])
    gone = last.join(src.crm_users().select(*KEYS), list(KEYS), "left_anti")
    return gone.select(*KEYS, F.col("load_seq").alias("last_load_seq"), "client_name")


def orphan_devices(spark: SparkSession, source_root: str) -> DataFrame:
    """Devices that send telemetry but have no CRM record anywhere."""
    src = Sources(spark, source_root)
    known = src.crm_users().select(*KEYS).unionByName(src.crm_snapshots().select(*KEYS))
    per_device = src.events().groupBy(*KEYS).agg(
        F.count_distinct("event_id").alias("events"),
        F.min("event_ts").alias("first_event_ts"),
        F.max("event_ts").alias("last_event_ts"),
    )
    return per_device.join(known, list(KEYS), "left_anti")


def idle_devices(spark: SparkSession, source_root: str) -> DataFrame:
    """CRM devices that never sent an event."""
    src = Sources(spark, source_root)
    active = src.events().select(*KEYS).distinct()
    return src.crm_users().join(active, list(KEYS), "left_anti").select(
        *KEYS, "client_name", "updated_at"
    )


def crm_upsert_rejects(spark: SparkSession, source_root: str) -> DataFrame:
    """Change batches that repeat a device key and must be rejected."""
    return rejected_batches(Sources(spark, source_root).crm_upserts())


def apply_defaults(spark: SparkSession, source_root: str) -> DataFrame:
    """Change rows ready to load: default update time and a unique change id."""
    return with_defaults(Sources(spark, source_root).crm_upserts())


def crm_upsert(spark: SparkSession, source_root: str) -> DataFrame:
    """Apply every change batch to the current CRM and store the result.

    Rejected batches are written next to the updated CRM table.
    """
    src = Sources(spark, source_root)
    out = new_output_dir(spark, "crm_upsert")
    changes = src.crm_upserts()
    rejected_batches(changes).write.mode("errorifexists").parquet(f"{out}/rejected_batches")
    upsert(src.crm_users(), changes).write.mode("errorifexists").parquet(f"{out}/crm_users")
    return spark.read.parquet(f"{out}/crm_users").select(*CRM_COLUMNS)



def expand_series(
    spark: SparkSession, source_root: str, n: int = 120, anchor: str = "2025-05-01 00:00:00"
) -> DataFrame:
    """A deterministic demo feed for every CRM device, one reading per minute."""
    return series.expand_series(Sources(spark, source_root).crm_users(), n, anchor)
