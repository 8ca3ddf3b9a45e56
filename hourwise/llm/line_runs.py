"""Removing runs of lines that stand earlier in the corpus.

The lines of all documents form one text, and a suffix starts at each line. Prefix doubling ranks the
suffixes by their first 1, 2, 4, ... lines: two equal halves make an equal whole. Suffixes of equal
rank are an interval of the suffix array in which the common prefix is at least that long, so the run
is repeated. The first place of each interval keeps its lines and the later ones lose them.

A suffix whose rank is unique can't be part of a repeat and takes no part in later rounds. A repeat
longer than the least length is made up of repeats of just that length, which overlap, so ranks by
more lines would delete the same ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourwise.llm.storage import small_side, stored

MIN_LINES = 2
# A single line of this many characters is a run as well.
LONG_LINE_CHARS = 30


def _ranked(suffixes: DataFrame, *keys: str) -> DataFrame:
    """The suffixes whose ``keys`` are not unique, with a ``rank`` in place of these.

    Ranks follow the order of the keys and are equal only for equal keys. Only distinct keys are
    sorted, so a line that fills a third of the corpus is one row of the sort.
    """
    repeated = suffixes.groupBy(*keys).agg(F.count("*").alias("n")).where("n > 1").select(*keys)
    order = stored(repeated.orderBy(*keys).withColumn("place", F.monotonically_increasing_id()), "line_ranks")
    others = [c for c in suffixes.columns if c not in keys]
    return stored(suffixes.join(small_side(order), list(keys)).select(*others, F.col("place").alias("rank")), "line_ranks")


def _doubled(ranks: DataFrame, step: int) -> DataFrame:
    """Ranks by the suffix's own first lines and those that start ``step`` lines later."""
    later = ranks.select("id", (F.col("pos") - step).alias("pos"), F.col("rank").alias("then"))
    return _ranked(ranks.select("id", "pos", "rank").join(later, ["id", "pos"]), "rank", "then")


def _later(ranks: DataFrame, depth: int) -> DataFrame:
    """(id, pos, stop) of every run of ``depth`` lines but the first of its rank."""
    first = ranks.groupBy("rank").agg(F.min(F.struct("id", "pos")).alias("first"))
    later = ranks.join(small_side(stored(first, "line_ranks")), "rank").where(F.struct("id", "pos") > F.col("first"))
    return later.select("id", "pos", (F.col("pos") + depth).alias("stop"))


def repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_lines: int | None = None) -> DataFrame:
    """(id_col, runs): the lines of each document to delete, as (first line, line after the last).

    A run is deleted if it stands earlier, by id and line, and has ``MIN_LINES`` lines or more or is
    one line of at least ``LONG_LINE_CHARS`` characters. With ``min_lines``, that number alone decides.
    """
    least = min_lines or MIN_LINES
    lines = docs.select(F.col(id_col).alias("id"), F.posexplode(F.split(text_col, "\n", -1)).alias("pos", "line"))
    long = F.length(F.trim("line")) >= LONG_LINE_CHARS
    lines = lines.where("id is not null").select("id", "pos", F.xxhash64("line").alias("key"), long.alias("long")).distinct()
    ranks, depth = _ranked(lines, "key"), 1
    single = _later(ranks.where("long"), depth)
    while depth < least:
        step = min(depth, least - depth)
        ranks, depth = _doubled(ranks, step), depth + step
    later = _later(ranks, depth)
    if min_lines is None:
        later = later.union(single)
    order = Window.partitionBy("id").orderBy("pos")
    before = F.max("stop").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = later.withColumn("new", F.coalesce(F.col("pos") > before, F.lit(True)).cast("int"))
    runs = starts.withColumn("run", F.sum("new").over(order)).groupBy("id", "run")
    runs = runs.agg(F.min("pos").alias("start"), F.max("stop").alias("stop"))
    return runs.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("start", "stop"))).alias("runs")).withColumnRenamed("id", id_col)


def kept_lines(lines: Column, runs: Column) -> Column:
    """The ``lines`` between one of the ``runs`` and the next, so that each line is looked at once."""
    begins = F.concat(F.array(F.lit(0)), runs["stop"])
    ends = F.concat(runs["start"], F.array(F.size(lines)))
    return F.flatten(F.zip_with(begins, ends, lambda a, b: F.slice(lines, a + 1, b - a)))


def without_repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_lines: int | None = None) -> DataFrame:
    """(id_col, n_lines, n_removed, kept_text) for every row of ``docs``.

    Lines end at line feeds, and empty lines are lines. A null text has none and stays null.
    Documents without an id are left whole; rows that repeat an id count as one document.
    """
    runs = repeated_runs(docs, id_col, text_col, min_lines).select(F.col(id_col).alias("id"), "runs")
    texts = docs.select(F.col(id_col).alias("id"), F.split(text_col, "\n", -1).alias("lines")).join(runs, "id", "left")

    kept = F.when(F.col("runs").isNull(), F.col("lines")).otherwise(kept_lines(F.col("lines"), F.col("runs")))
    return texts.withColumn("kept", kept).select(
        F.col("id").alias(id_col),
        F.coalesce(F.size("lines"), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size("lines") - F.size("kept"), F.lit(0)).cast("long").alias("n_removed"),
        F.when(F.col("lines").isNotNull(), F.array_join("kept", "\n")).alias("kept_text"),
    )
