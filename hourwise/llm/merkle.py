"""A content-addressed manifest of a dataset, with proofs that a row belongs to it.

Every row is a leaf. Runs of ``FANOUT`` nodes get a parent, first within each group and then, once
every group has one root, over all groups. The manifest stores a record for each parent: its digest and
those of its children. So a digest names a whole subtree, and equal subtrees share a record.

A proof is found by descent from the root. The digits of a leaf's rank name the child to follow at each
node, and the other children are collected. Leaves that are asked for together descend together: a
record is looked up once, however many of them lie below it. Read backwards, the collected digests lead
from the leaf to the root.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourwise.llm.storage import ranked, stored

FANOUT = 16


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of a row in hex: each value as its number of bytes, a colon and its text; null as ``-``."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def group_name(value: Column) -> Column:
    """A group's value as text that is never null; sorts null first and then by bytes."""
    return F.coalesce(F.concat(F.lit("="), value.cast("string")), F.lit(""))


@dataclass
class Manifest:
    """The tables of a manifest.

    ``leaves``: the rows, with ``rank`` in their group. ``records``: (digest, children).
    ``groups``: (name, rank, digest, height) of each group's root, ``height`` being the number of records
    above a leaf. ``root``: the same for the tree over all groups; no row if there are no leaves.
    """

    leaves: DataFrame
    records: DataFrame
    groups: DataFrame
    root: DataFrame


def _tree(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Records by level, and (name, digest, height) of each root, from leaves (name, rank, of, digest)."""
    records, roots, level, height = [], [], leaves.select("name", "rank", "of", "digest"), 0
    while True:
        roots.append(level.where("of = 1").select("name", "digest", F.lit(height).alias("height")))
        level = level.where("of > 1")
        if level.isEmpty():
            return records, reduce(DataFrame.union, roots)
        nodes = level.groupBy("name", F.floor(F.col("rank") / FANOUT).alias("rank"), F.ceil(F.col("of") / FANOUT).alias("of")).agg(
            F.array_sort(F.collect_list(F.struct("rank", "digest")))["digest"].alias("children")
        )
        level, height = stored(nodes.withColumn("digest", F.sha2(F.array_join("children", ""), 256)), "merkle"), height + 1
        records.append(level.select("digest", "children"))


def build(rows: DataFrame, order: list[str]) -> Manifest:
    """The manifest of ``rows``, which hold a group ``name`` and a leaf ``digest``.

    Leaves are in the order of the columns ``order``, groups in that of their names (see
    ``group_name``). Rows that repeat one another are leaves of their own.
    """
    leaves = ranked(stored(rows, "merkle"), "name", order, "merkle")
    records, groups = _tree(leaves)
    groups = ranked(groups.withColumn("all", F.lit("")), "all", ["name"], "merkle")
    upper, root = _tree(groups.select(F.col("all").alias("name"), "rank", "of", "digest"))
    records = [frame.groupBy("digest").agg(F.first("children").alias("children")) for frame in records + upper]
    empty = rows.sparkSession.createDataFrame([], "digest string, children array<string>")
    return Manifest(leaves, stored(reduce(DataFrame.union, records, empty), "merkle"), groups.drop("all", "of"), root)


def _siblings(children: Column, digit: Column) -> Column:
    """The other children of a node, joined: those to the left and those to the right."""
    left, right = F.slice(children, 1, digit), F.slice(children, digit + 2, FANOUT)
    return F.struct(F.array_join(left, "").alias("left"), F.array_join(right, "").alias("right"))


def _descended(starts: DataFrame, records: DataFrame, wanted: DataFrame, end: int) -> DataFrame:
    """Nodes of height ``end`` above the ``wanted`` (name, rank), from ``starts`` at or above that height.

    Nodes have (name, rank, digest, path, root, top); ``path`` gains the siblings of each step.
    """
    columns = ["name", "rank", "digest", "path", "root", "top"]
    height = starts.agg(F.coalesce(F.max("height"), F.lit(0))).first()[0]
    level = starts.where(F.col("height") == height).select(*columns)
    while height > end:
        height -= 1
        step = level.join(records, "digest").select(*columns, "children", F.posexplode("children").alias("digit", "child"))
        path = F.concat("path", F.array(_siblings(F.col("children"), F.col("digit"))))
        step = step.select("name", (F.col("rank") * FANOUT + F.col("digit")).alias("rank"), F.col("child").alias("digest"), path.alias("path"), "root", "top")
        asked = wanted.select("name", F.floor(F.col("rank") / FANOUT**height).alias("rank")).distinct()
        level = step.join(asked, ["name", "rank"], "left_semi").union(starts.where(F.col("height") == height).select(*columns))
    return level


def prove(manifest: Manifest, wanted: DataFrame) -> DataFrame:
    """``wanted``, which holds ``name`` and ``rank`` of leaves, with their digests and proofs.

    Adds ``leaf``, ``top`` (its group's root), ``root`` and ``path``: (left, right) at each step from the leaf
    to the root, the digests of the siblings on either side joined. Each wanted leaf gives one row.
    """
    none = F.array().cast("array<struct<left:string,right:string>>")
    start = manifest.root.select("name", F.lit(0).cast("long").alias("rank"), "digest", none.alias("path"), F.col("digest").alias("root"), F.lit("").alias("top"), "height")
    groups = manifest.groups.join(wanted.select("name").distinct(), "name", "left_semi")
    tops = _descended(start, manifest.records, groups.select(F.lit("").alias("name"), "rank"), 0)
    tops = groups.select("name", F.col("rank").alias("place"), "height").join(tops.drop("name", "top"), F.col("place") == F.col("rank"))
    tops = stored(tops.select("name", F.lit(0).cast("long").alias("rank"), "digest", "path", "root", F.col("digest").alias("top"), "height"), "merkle")
    # The nodes right above the leaves are opened where the leaves are: one row each, not one per leaf.
    above = _descended(tops.where("height > 0"), manifest.records, wanted, 1).join(manifest.records, "digest")
    lone = tops.where("height = 0").withColumn("children", F.lit(None).cast("array<string>"))
    nodes = above.select("name", "rank", "digest", "path", "root", "top", "children").unionByName(lone.drop("height"))
    others = F.struct(*wanted.columns)
    runs = wanted.groupBy("name", F.floor(F.col("rank") / FANOUT).alias("rank")).agg(F.collect_list(others).alias("own"))
    found = runs.join(nodes, ["name", "rank"]).select("digest", "path", "root", "top", "children", F.explode("own").alias("own"))
    digit = F.pmod(F.col("own.rank"), F.lit(FANOUT)).cast("int")
    last = F.when(F.col("children").isNull(), none).otherwise(F.array(_siblings(F.col("children"), digit)))
    leaf = F.coalesce(F.get("children", digit), F.col("digest"))
    return found.select("own.*", leaf.alias("leaf"), "top", "root", F.reverse(F.concat("path", last)).alias("path"))


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and the siblings on its path."""
    return F.aggregate(path, leaf, lambda own, step: F.sha2(F.concat(step["left"], own, step["right"]), 256))


def siblings_digest(path: Column) -> Column:
    """Digest of all siblings on a path, from the leaf to the root and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)
