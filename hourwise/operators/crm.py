"""CRM maintenance: change batches, upserts and snapshot comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourwise.settings import KEYS

CRM_COLUMNS = ["user_id", "prosthesis_id", "client_name", "email", "country", "updated_at"]
_COMPARED = ["client_name", "email", "country", "updated_at"]


def with_defaults(changes: DataFrame) -> DataFrame:
    """Fill an omitted ``updated_at`` with the row's submission time.

    Each row also gets a unique ``change_id``.  The id is taken from the
    row's position in the scan (partition and offset), with no shuffle and
    no global ordering, so it costs nothing at any size and is stable
    when a lost partition is recomputed from the same files.
    """
    return changes.select(
        F.monotonically_increasing_id().alias("change_id"),
        "batch_id",
        "submitted_at",
        *KEYS,
        "client_name",
        "email",
        "country",
        F.coalesce("updated_at", "submitted_at").alias("updated_at"),
    )


def batch_key_counts(changes: DataFrame) -> DataFrame:
    """Per batch: its row count and how many device keys it repeats."""
    per_key = changes.groupBy("batch_id", *KEYS).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.groupBy("batch_id").agg(
        F.sum("_n").cast("long").alias("batch_rows"),
        F.count_if(F.col("_n") > 1).alias("repeated_keys"),
    )


def rejected_batches(changes: DataFrame) -> DataFrame:
    """Batches that repeat a device key; such a batch is rejected whole."""
    return batch_key_counts(changes).where(F.col("repeated_keys") > 0)


def upsert(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply change batches in ascending ``batch_id`` to ``target``.

    Batches that repeat a key are dropped whole.  Each remaining row
    inserts its key or overwrites all four attributes of the existing row,
    whatever its ``updated_at``; a later batch overrides an earlier one.
    Applying the batches one after another equals taking, per key, the row
    of the last accepted batch that holds it, so the whole history is
    applied in one declarative pass instead of a loop over batches.
    """
    prepared = with_defaults(changes)
    accepted = prepared.join(rejected_batches(changes).select("batch_id"), "batch_id", "left_anti")
    last = F.row_number().over(Window.partitionBy(*KEYS).orderBy(F.col("batch_id").desc()))
    final = accepted.withColumn("_last", last).where(F.col("_last") == 1).select(*CRM_COLUMNS)
    kept = target.select(*CRM_COLUMNS).join(final.select(*KEYS), list(KEYS), "left_anti")
    return kept.unionByName(final)


def snapshot_diff(snapshots: DataFrame) -> DataFrame:
    """Devices added, removed or changed between each load and the previous one.

    Load ``L`` is compared with load ``L - 1`` for every load above the
    first.  Attributes are compared null-safely; unchanged keys give no row.
    """
    current = snapshots.select("load_seq", *KEYS, *[F.col(c).alias(f"cur_{c}") for c in _COMPARED])
    previous = snapshots.select(
        (F.col("load_seq") + 1).alias("load_seq"), *KEYS, *[F.col(c).alias(f"prev_{c}") for c in _COMPARED]
    ).withColumn("_in_prev", F.lit(True))
    current = current.withColumn("_in_cur", F.lit(True))
    joined = current.join(previous, ["load_seq", *KEYS], "full_outer")
    loads = snapshots.select("load_seq").distinct()
    first = snapshots.select(F.min("load_seq")).scalar()
    joined = joined.where(F.col("load_seq") > first).join(loads, "load_seq", "left_semi")
    differs = F.lit(False)
    for c in _COMPARED:
        differs = differs | ~F.col(f"cur_{c}").eqNullSafe(F.col(f"prev_{c}"))
    change = (
        F.when(F.col("_in_prev").isNull(), F.lit("added"))
        .when(F.col("_in_cur").isNull(), F.lit("removed"))
        .when(differs, F.lit("changed"))
    )
    return joined.select("load_seq", *KEYS, change.alias("change")).where(F.col("change").isNotNull())
