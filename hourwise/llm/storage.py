"""Intermediate tables in the cluster's shared folder, joins with a checked size, and ranks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourwise.settings import new_output_dir

# A side of a join is sent to every executor only up to this many rows of a few numbers each.
BROADCAST_ROWS = 1_000_000


def stored(frame: DataFrame, name: str, folders: str | None = None) -> DataFrame:
    """Write ``frame`` below spark.checkpoint.dir and read it back.

    This cuts the lineage: a lost executor costs no more than the tasks since this table. The
    folder belongs to the cluster's checkpoint clean-up, because lazy results may still read it.
    ``folders`` names a column of which each value gets a folder of its own.
    """
    spark = frame.sparkSession
    path = new_output_dir(spark, name)
    writer = frame.write.partitionBy(folders) if folders else frame.write
    writer.parquet(path)
    return spark.read.schema(frame.schema).parquet(path).select(*frame.columns)


def small_side(table: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast if the stored ``table`` has at most ``limit`` rows, else leave it as it is."""
    return F.broadcast(table) if table.count() <= limit else table


def ranked(rows: DataFrame, group: str, order: list[str], name: str, folders: bool = False) -> DataFrame:
    """``rows``, stored in order, with ``rank`` in their ``group``, from 0 on without gaps, and its size ``of``.

    The rows are sorted by ranges of ``group`` and ``order``, so a group of any size is spread over
    many tasks. Only the number of rows of each group in each range is added up afterwards. ``group``
    must not be null; rows that tie get ranks in any order. With ``folders``, each group has its own.
    """
    place = F.monotonically_increasing_id()  # the range in the upper bits, then the row within it
    in_order = stored(rows.orderBy(group, *order).withColumn("place", place), name, group if folders else None)
    in_order = in_order.withColumn("range", F.shiftright("place", 33))
    ranges = in_order.groupBy(group, "range").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    own = Window.partitionBy(group)
    before = F.sum("n").over(own.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    ranges = ranges.withColumns({"before": F.coalesce(before, F.lit(0)), "of": F.sum("n").over(own)}).drop("n")
    found = in_order.join(small_side(stored(ranges, name)), [group, "range"])
    return found.select(*rows.columns, (F.col("place") - F.col("first") + F.col("before")).alias("rank"), "of")
