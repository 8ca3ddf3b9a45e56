"""Near-duplicate vectors by a forest of random-projection trees.

Every tree splits the space again and again at the median along a random direction. Vectors close to
a split go to both sides, so near neighbours are seldom parted in every tree. Vectors are compared
exactly within each leaf, which shows which of them hang together.

A large group is split up like everything else, so many of its pairs share no leaf. Links are thus
counted afterwards, between all members of each group that hangs together.

No split can part equal vectors, so they go through the forest as one row with their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourwise.llm.components import connected_components
from hourwise.llm.storage import small_side, stored

MIN_COSINE = 0.9
TREES = 12
# Vectors on average in a leaf, before those near a split are added.
LEAF_ROWS = 256
# A leaf with more vectors than this is split on by the task that compares them.
MOST_LEAF_ROWS = 1024
# Share of the spread along a direction, on either side of a split, that goes both ways.
SPILL = 0.1
# The splits are placed by this many vectors; every vector is then sent down every tree.
SAMPLE_ROWS = 20_000
SEED = 7
# Vectors whose links one task counts; a larger group is compared in pairs of blocks.
BLOCK_ROWS = 16_384
_BLOCK = 1024


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Rows of equal length as doubles."""
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # so that squares stay finite
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


class _Forest:
    """Directions by tree and level, and the place and half-width of each split."""

    def __init__(self, sample: np.ndarray, rows: int):
        depth = max(0, int(np.ceil(np.log2(max(1, rows / LEAF_ROWS)))))
        self.depth = min(depth, int(np.log2(max(1, len(sample) / 4))))
        random = np.random.default_rng(SEED)
        self.directions = random.standard_normal((TREES, self.depth, sample.shape[1]))
        self.splits = np.zeros((TREES, 1 << self.depth))
        self.widths = np.zeros((TREES, 1 << self.depth))
        for tree in range(TREES):
            node = np.ones(len(sample), np.int64)
            for level in range(self.depth):
                along = sample @ self.directions[tree, level]
                for at in range(1 << level, 2 << level):
                    own = along[node == at]
                    if len(own):
                        self.splits[tree, at], self.widths[tree, at] = np.median(own), SPILL * own.std()
                node = 2 * node + (along >= self.splits[tree, node])

    def leaves(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, leaf) for every leaf of every tree that a row reaches."""
        rows, leaves = [], []
        for tree in range(TREES):
            row, node = np.arange(len(unit)), np.ones(len(unit), np.int64)
            for level in range(self.depth):
                beyond = (unit @ self.directions[tree, level])[row] - self.splits[tree, node]
                left, right = beyond < self.widths[tree, node], beyond >= -self.widths[tree, node]
                row, node = np.concatenate([row[left], row[right]]), np.concatenate([2 * node[left], 2 * node[right] + 1])
            rows.append(row)
            leaves.append(node + (tree << self.depth + 1))
        return np.concatenate(rows), np.concatenate(leaves)


def _router(forest: _Forest):
    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, _BLOCK):
                batch = whole.slice(at, _BLOCK)
                rows, leaves = forest.leaves(_unit(_matrix(batch.column(1))))
                take = pa.array(rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(leaves.astype(np.int32)), batch.column(0).take(take), batch.column(1).take(take)], ["leaf", "id", "vector"]
                )

    return route


def _linked(unit: np.ndarray, left: slice, right: slice, min_cosine: float) -> Iterator[tuple[slice, np.ndarray]]:
    """Some rows of ``left`` at a time, and which of ``right`` each is linked with; none with itself."""
    for at in range(left.start, left.stop, _BLOCK):
        rows = slice(at, min(at + _BLOCK, left.stop))
        linked = unit[rows] @ unit[right].T >= min_cosine
        if left == right:
            own = np.arange(len(linked))
            linked[own, at - left.start + own] = False
        yield rows, linked


def _small_leaves(unit: np.ndarray, random: np.random.Generator) -> Iterator[np.ndarray]:
    """Rows of a leaf, split on in the same way until each part is small.

    The forest is fitted on a sample and has only so many leaves, so these grow with the table.
    """
    waiting = [np.arange(len(unit))]
    while waiting:
        rows = waiting.pop()
        if len(rows) > MOST_LEAF_ROWS:
            along = unit[rows] @ random.standard_normal(unit.shape[1])
            beyond, width = along - np.median(along), SPILL * along.std()
            parts = [rows[beyond < width], rows[beyond >= -width]]
            if max(map(len, parts)) < len(rows):
                waiting += parts
                continue
        yield rows


def _comparer(min_cosine: float):
    """The vectors of a leaf that have links, with the smallest id that each can reach there."""

    def roots(ids: np.ndarray, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        near = np.concatenate([linked.any(axis=1) for _, linked in _linked(unit, slice(0, len(ids)), slice(0, len(ids)), min_cosine)])
        ids, unit = ids[near], unit[near]
        everyone, label, settled = slice(0, len(ids)), np.arange(len(ids)), False
        while not settled:
            last = label.copy()
            for rows, linked in _linked(unit, everyone, everyone, min_cosine):
                label[rows] = np.minimum(label[rows], np.where(linked, label, len(ids)).min(axis=1))
            label = label[label]
            settled = (label == last).all()
        return ids, ids[label]

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        ids, unit = table.column("id").to_numpy(), _unit(_matrix(table.column("vector").combine_chunks()))
        leaves = _small_leaves(unit, np.random.default_rng([SEED, table.column("leaf")[0].as_py()]))
        found = [roots(ids[rows], unit[rows]) for rows in leaves]
        return pa.table(dict(zip(("id", "root"), map(np.concatenate, zip(*found)))))

    return compare


def _counter(min_cosine: float):
    """Links within each component of a task, or between two blocks of one component."""

    def count(table: pa.Table) -> pa.Table:
        place = table.column("place")[0].as_py()
        part = "component" if place["b"] == place["c"] else "block"
        table = table.select(["id", "vector", "copies", "component", "block"]).sort_by(part)
        copies = table.column("copies").to_numpy()
        parts, unit = table.column(part).to_numpy(), _unit(_matrix(table.column("vector").combine_chunks()))
        edges = np.flatnonzero(np.concatenate([[True], parts[1:] != parts[:-1], [True]])).tolist()
        own = [slice(a, b) for a, b in zip(edges[:-1], edges[1:])]
        pairs = [(x, x) for x in own] if part == "component" else [(x, y) for x in own for y in own if x != y]
        n_links = np.zeros(len(parts), np.int64)
        for left, right in pairs:
            for rows, linked in _linked(unit, left, right, min_cosine):
                n_links[rows] += linked @ copies[right]
        return pa.table({"id": table.column("id"), "n_links": n_links})

    return count


def _exact_links(vectors: DataFrame, members: DataFrame, min_cosine: float) -> DataFrame:
    """(id, n_links) of the ``members``: copies of the other vectors of their component that are near."""
    sizes = members.groupBy("component").agg(F.count("*").alias("n"))
    sizes = stored(sizes.withColumn("blocks", F.ceil(F.col("n") / BLOCK_ROWS).cast("int")), "near_vectors")
    total = sizes.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    tasks = max(int(total // BLOCK_ROWS * 2) + 1, vectors.sparkSession.sparkContext.defaultParallelism * 2)
    whole = F.struct(F.pmod(F.xxhash64("component"), F.lit(tasks)).alias("a"), F.lit(-1).alias("b"), F.lit(-1).alias("c"))
    # Every two blocks of a large component meet in one task.
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda k: F.struct(F.col("component").alias("a"), F.least(own, k).alias("b"), F.greatest(own, k).alias("c")),
    )
    places = F.when(F.col("blocks") > 1, pairs).otherwise(F.array(whole))
    placed = members.join(small_side(sizes), "component").select("id", "component", own.alias("block"), places.alias("places"))
    meeting = vectors.join(placed, "id").select("id", "vector", "copies", "component", "block", F.explode("places").alias("place"))
    counted = meeting.groupBy("place").applyInArrow(_counter(min_cosine), "id long, n_links long")
    return counted.groupBy("id").agg(F.sum("n_links").alias("n_links"))


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", min_cosine: float = MIN_COSINE) -> DataFrame:
    """(id_col, n_links, component_id, kept) for every row of ``vectors`` that has an id.

    Two vectors are linked if their cosine, in double precision, is at least ``min_cosine``.
    Components grow by the links found in leaves, and ``n_links`` counts all of a vector's links
    within its component. ``component_id`` is the smallest id in reach and ``kept`` marks its bearer. Vectors that are null, empty or zero, or hold a null or
    a value that isn't finite, are linked with nothing, and so are those of another length than
    most. Ids must be whole numbers; of rows that repeat an id, the smallest usable vector counts.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")).where("id is not null")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    usable = rows.where(F.coalesce(finite, F.lit(False))).groupBy("id").agg(F.min("vector").alias("vector"))
    sizes = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    everyone = rows.select("id").distinct()
    if sizes is None:
        found = everyone.select("id", F.col("id").alias("component"), F.lit(0).cast("long").alias("n_links")).where("false")
    else:
        usable = usable.where(F.size("vector") == sizes["size"])
        # Two hashes with different seeds, so that unequal vectors don't meet.
        usable = usable.withColumn("same", F.array(F.xxhash64("vector"), F.xxhash64(F.lit(1), "vector")))
        distinct = usable.groupBy("same").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.min("vector").alias("vector"))
        distinct = stored(distinct, "near_vectors")
        sample = distinct.orderBy(F.xxhash64("id")).limit(SAMPLE_ROWS).select("vector").toArrow()
        forest = _Forest(_unit(_matrix(sample.column(0).combine_chunks())), distinct.count())
        kind = usable.schema["vector"].dataType.simpleString()
        routed = distinct.select("id", "vector").mapInArrow(_router(forest), f"leaf int, id long, vector {kind}")
        leaves = stored(routed.groupBy("leaf").applyInArrow(_comparer(min_cosine), "id long, root long"), "near_vectors")
        found = connected_components(leaves, "id", "root").select(F.col("node").alias("id"), "component")
        found = stored(found, "near_vectors")
        links = _exact_links(distinct, found, min_cosine)
        found = distinct.join(found, "id", "left").join(links, "id", "left").select(
            "same", F.coalesce("component", "id").alias("component"), (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
        )
        found = usable.select("id", "same").join(small_side(stored(found, "near_vectors")), "same").drop("same")
    component = F.coalesce("component", "id")
    return everyone.join(found, "id", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("id")).alias("kept")
    )
