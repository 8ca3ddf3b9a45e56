"""CRM attributes as they were known at a given staging load.

For a device and a load ``L``, the known record is the latest version
(greatest ``updated_at`` truncated to seconds, ties to the later load)
among the device's versions staged in loads up to ``L``.  Rather than
joining every fact row to every older version, each device's winner is
carried forward over the small grid of loads, so facts find their record
with an equality join on ``(device, load)``.  Loads are numbered by the time they
were staged, so "loaded by time t" is a prefix of them even if a rerun staged
a later ``load_seq`` earlier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourwise.functions.time import to_second
from hourwise.settings import KEYS

ATTRIBUTES = ("client_name", "email", "country")


def load_grid(snapshots: DataFrame) -> DataFrame:
    """One row per staged load: ``load_seq``, ``loaded_at`` and its place in time."""
    loads = snapshots.groupBy("load_seq").agg(F.max("loaded_at").alias("loaded_at"))
    return loads.withColumn("load_order", F.row_number().over(Window.orderBy("loaded_at", "load_seq")))


def load_as_of(facts: DataFrame, loads: DataFrame, time_col: str) -> DataFrame:
    """Add ``as_of_load``: the last load staged at or before ``time_col``.

    Each distinct time takes the last load before it in one pass over both in order; there are as many
    of them as builds and loads, not as facts.
    """
    times = facts.select(F.col(time_col).alias("_at"), F.lit(None).cast("int").alias("_l")).distinct()
    both = times.union(loads.select(F.col("loaded_at").alias("_at"), F.col("load_order").alias("_l")))
    last = F.max("_l").over(Window.orderBy("_at"))  # rows of the same time see each other
    mapping = both.select("_at", "_l", last.alias("as_of_load")).where("_l is null").select(F.col("_at").alias(time_col), "as_of_load")
    return facts.join(mapping, time_col, "left")


def records_by_load(snapshots: DataFrame, keys: tuple[str, ...] = KEYS) -> DataFrame:
    """Per device and load from its first appearance on: the known record.

    Returns ``keys``, ``as_of_load`` and the CRM attributes.
    """
    grid = load_grid(snapshots).select("load_seq", "load_order")
    versions = snapshots.join(grid, "load_seq").select(
        *keys,
        "load_order",
        F.struct(
            to_second("updated_at").alias("u"),
            F.col("load_seq").alias("l"),
            *[F.col(a).alias(a) for a in ATTRIBUTES],
        ).alias("_v"),
    )
    by_load = Window.partitionBy(*keys).orderBy("load_order")
    running = versions.select(
        *keys,
        "load_order",
        F.max("_v").over(by_load.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_best"),
        F.lead("load_order").over(by_load).alias("_next"),
    )
    end = F.coalesce(F.col("_next") - 1, grid.select(F.max("load_order")).scalar())
    spread = running.withColumn("as_of_load", F.explode(F.sequence("load_order", end)))
    return spread.select(*keys, "as_of_load", *[F.col(f"_best.{a}").alias(a) for a in ATTRIBUTES])
