"""How filters interact, in every order in which they could be applied.

A document fails some set of the filters, its mask, and the first of these in an order removes it. In
the lexicographic list of all orders, those that begin alike stand together. So the orders in which a
mask is removed at some step are a few intervals, known from the beginnings alone. Documents are counted
by mask; each count is added where such an interval begins and taken off after its end, and running sums
over the list then give every order's numbers. No order is ever applied to a document.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourwise.llm.storage import stored

FILTERS = "ABCDE"
_SPACE = r"[\x20\x09-\x0D]+"
_COUNTS = ("n", "good", "toxic")


def _flags(text: Column) -> list[Column]:
    """Whether a text fails each filter that looks at it alone.

    Too few words, too few different ones, too many capitals, and signs of markup or code.
    """
    words = F.array_remove(F.split(text, _SPACE), "")
    return [
        F.size(words) < 50,
        100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        100 * F.regexp_count(text, F.lit("[A-Z]")) > 5 * F.length(text),
        text.rlike("[#$%&*|]"),
    ]


def masks(docs: DataFrame, labels: DataFrame, part_col: str = "source", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(part, mask, n, good, toxic): documents by the set of filters that they fail.

    Bit k of ``mask`` stands for filter k of ``FILTERS``; the last one fails copies, that is documents whose
    text a smaller id has too. ``good`` and ``toxic`` count those labelled quality = 1 and toxic = 1. A
    null text is empty and so is a null part. A null id is smaller than all others. Of rows that
    repeat both id and text, one counts as the first.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    mask = sum((flag.cast("int") * (1 << k) for k, flag in enumerate(_flags(text))), F.lit(0))
    known = labels.groupBy(F.col("doc_id").alias("id")).agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic")
    )
    rows = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"), mask.alias("mask"), F.unhex(F.sha2(text, 256)).alias("same")
    )
    rows = rows.join(known, "id", "left").fillna(0, ["good", "toxic"]).withColumn("n", F.lit(1).cast("long"))
    rows = stored(rows, "filter_audit")
    sums = [F.sum(c).alias(c) for c in _COUNTS]
    # All documents count as copies at first; then the first one of each text is moved.
    copy = 1 << len(FILTERS) - 1
    everyone = rows.groupBy("part", (F.col("mask") + copy).alias("mask")).agg(*sums)
    first = rows.groupBy("same").agg(F.min(F.struct("id", "part", "mask", *_COUNTS)).alias("first")).select("first.*")
    first = stored(first.groupBy("part", "mask").agg(*sums), "filter_audit")
    moved = first.select("part", (F.col("mask") + copy).alias("mask"), *(-F.col(c) for c in _COUNTS))
    return everyone.union(moved).union(first).groupBy("part", "mask").agg(*sums).where("n > 0")


def removals(filters: int) -> Iterator[tuple[int, int, int, int]]:
    """(mask, step, first order, order after the last) of all intervals in which a step removes a mask."""
    for step in range(1, filters + 1):
        for begin in permutations(range(filters), step):
            rank = sum(
                sum(other < at for other in set(range(filters)) - set(begin[:k])) * factorial(filters - 1 - k) for k, at in enumerate(begin)
            )
            spared = sum(1 << at for at in begin[:-1])
            for mask in range(1 << filters):
                if mask >> begin[-1] & 1 and not mask & spared:
                    yield mask, step, rank, rank + factorial(filters - step)


def interactions(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What every step of every order of the ``filters`` does, from documents by mask (see ``masks``).

    One row per part, ``filter_order`` and ``step``: documents ``kept`` after it and ``removed`` by it;
    ``redundant``, which fail its filter but went earlier; ``unique_fails``, which fail no other filter;
    ``good_lost`` and ``toxic_lost`` among those removed; and ``shapley``, what the filter removes in all
    orders together. No documents give no rows.
    """
    spark, orders = counts.sparkSession, ["".join(x) for x in permutations(filters)]
    counts = stored(counts, "filter_audit")
    ends = [end for mask, step, start, stop in removals(len(filters)) for end in ((mask, step, start, 1), (mask, step, stop, -1))]
    ends = spark.createDataFrame(ends, "mask int, step int, place int, sign int")  # the same few thousand rows at any size
    changes = counts.join(F.broadcast(ends), "mask").groupBy("part", "step", "place").agg(*(F.sum(F.col(c) * F.col("sign")).alias(c) for c in _COUNTS))

    fails = [F.sum(F.when(F.col("mask").bitwiseAND(1 << k) > 0, F.col("n")).otherwise(0)) for k in range(len(filters))]
    alone = [F.sum(F.when(F.col("mask") == 1 << k, F.col("n")).otherwise(0)) for k in range(len(filters))]
    parts = counts.groupBy("part").agg(F.sum("n").alias("total"), F.array(*fails).alias("fails"), F.array(*alone).alias("alone"))
    steps = parts.select("*", F.posexplode(F.array(*map(F.lit, orders))).alias("place", "filter_order"))
    steps = steps.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))))
    steps = steps.withColumn("filter", F.substring("filter_order", F.col("step"), F.lit(1)))

    along = Window.partitionBy("part", "step").orderBy("place")  # at most one row per order
    sums = {c: F.sum(F.coalesce(c, F.lit(0))).over(along) for c in _COUNTS}
    steps = steps.join(changes, ["part", "step", "place"], "left").withColumns(sums)
    at = F.instr(F.lit(filters), F.col("filter")) - 1
    gone = F.sum("n").over(Window.partitionBy("part", "place").orderBy("step"))
    return steps.select(
        "part",
        "filter_order",
        "step",
        (F.col("total") - gone).alias("kept"),
        F.col("n").alias("removed"),
        (F.get("fails", at) - F.col("n")).alias("redundant"),
        F.get("alone", at).alias("unique_fails"),
        F.col("good").alias("good_lost"),
        F.col("toxic").alias("toxic_lost"),
        F.sum("n").over(Window.partitionBy("part", "filter")).alias("shapley"),
    )
