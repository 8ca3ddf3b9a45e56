"""Near-duplicate documents by min-max hashing.

One multiplication per shingle and permutation gives two signature values, the minimum and the
maximum, so a signature of 2k values costs k hash evaluations. Bands of the signature find
documents that may be alike; full shingle sets decide.

Work on copies stays in proportion to their number: documents with equal sets count once, a bucket
links its members to one of them only, and the families that result are compared as wholes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourwise.llm.components import connected_components
from hourwise.llm.storage import small_side, stored
from hourwise.llm.words import U64, give_back, index_words, mix, slabs, tidy

SHINGLE_WORDS = 5
BANDS = 20
# Shingles that one task compares at a time; a larger family is compared in pairs of blocks.
BLOCK_SHINGLES = 4_000_000

# Each band takes the minima and maxima of two permutations: four values.
_PERMUTATIONS_PER_BAND = 2


def _distinct(shingles: np.ndarray) -> np.ndarray:
    own = np.sort(shingles)
    return own[np.concatenate([[True], own[1:] != own[:-1]])] if len(own) else own


def _shingle_sets(texts: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct shingle fingerprints) of every text, A-Z lower-cased."""
    for row, stop in slabs(texts):
        shingles, first = index_words(texts.slice(row, stop - row), lower=True).shingles(words)
        for i in range(stop - row):
            yield row + i, _distinct(shingles[first[i] : first[i + 1]])


def _signer(words: int, bands: int):
    factors = mix(np.arange(1, bands * _PERMUTATIONS_PER_BAND + 1, dtype=U64)) | U64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.columns
            for row, stop in slabs(texts):
                shingles, first = index_words(texts.slice(row, stop - row), lower=True).shingles(words)
                sizes, digests = np.zeros(stop - row, np.int64), []
                for i in range(stop - row):
                    own = _distinct(shingles[first[i] : first[i + 1]])
                    sizes[i] = len(own)
                    digests.append(xxhash.xxh3_128_digest(own.tobytes()) if len(own) else None)
                full = np.flatnonzero(sizes)
                keys = np.zeros((len(full), bands), U64)
                if len(full):
                    for k, factor in enumerate(factors):
                        values = shingles * factor
                        for reduce in (np.minimum, np.maximum):
                            keys[:, k // _PERMUTATIONS_PER_BAND] = mix(
                                keys[:, k // _PERMUTATIONS_PER_BAND] * U64(3) + reduce.reduceat(values, first[full])
                            )
                ends = np.concatenate([[0], np.cumsum((sizes > 0) * bands)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.slice(row, stop - row),
                        pa.array(sizes),
                        pa.array(digests, pa.binary()),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.view(np.int64).ravel())),
                    ],
                    ["id", "n_shingles", "same", "bands"],
                )

    return sign


def _linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first index of its component under the exact similarity limit.

    Follows links from each set to those not reached yet, so a group of near copies takes a few
    passes over its shingles instead of a comparison per pair.
    """
    root = np.full(len(sets), -1)
    sizes = np.array([len(x) for x in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    left = np.arange(len(sets))  # not reached yet
    first = np.concatenate([[0], np.cumsum(sizes)])
    own = [codes[first[i] : first[i + 1]] for i in range(len(sets))]
    marked = np.zeros(int(codes.max()) + 1, bool)
    held, begins = codes, first[:-1]  # the shingles of those in left
    for i in range(len(sets)):
        if root[i] >= 0:
            continue
        root[i] = i
        queue = [i]
        while queue and len(left):
            at = queue.pop()
            marked[own[at]] = True
            both = np.add.reduceat(marked[held], begins, dtype=np.int64)
            marked[own[at]] = False
            near = 100 * both >= percent * (sizes[at] + sizes[left] - both)
            found = left[near & (root[left] < 0)]
            root[found] = i
            queue += found.tolist()
            if (keep := root[left] < 0).sum() < 0.7 * len(left) or len(left) < 3:
                left = left[keep]
                if len(left):
                    held = np.concatenate([own[k] for k in left])
                    begins = np.concatenate([[0], np.cumsum(sizes[left])[:-1]])
    return root


def _comparer(words: int, percent: int):
    def compare(table: pa.Table) -> pa.Table:
        families = table.column("family").to_numpy()
        ids = table.column("id").to_numpy()
        order = np.lexsort((ids, families))
        table, families, ids = table.take(pa.array(order)), families[order], ids[order]
        sets = [s for _, s in _shingle_sets(table.column("text").combine_chunks(), words)]
        roots = np.empty_like(ids)
        edges = np.flatnonzero(np.concatenate([[True], families[1:] != families[:-1], [True]]))
        for a, b in zip(edges[:-1], edges[1:]):
            roots[a:b] = ids[a:b][_linked(sets[a:b], percent)]
        del sets
        give_back()
        return pa.table({"id": ids, "root": roots})

    return compare


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    percent: int = 80,
    words: int = SHINGLE_WORDS,
    bands: int = BANDS,
) -> DataFrame:
    """(id_col, n_shingles, component_id, kept) for every row of ``docs`` that has an id.

    Two documents are linked if their sets of ``words``-word shingles share at least ``percent``
    per cent of their union. A document with fewer words has its whole sequence as one shingle;
    a null, empty or blank one has none and is linked with nothing. ``component_id`` is the
    smallest id in reach, and ``kept`` marks the document that bears it. Ids must be whole
    numbers and identify a document; rows that repeat an id are copies and get the same answer.
    A pair at the limit of 80 per cent shares no band once in about 40,000 times.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    signed = stored(
        texts.mapInArrow(tidy(_signer(words, bands)), "id long, n_shingles long, same binary, bands array<long>"),
        "near_duplicates",
    )
    distinct = signed.where("same is not null").groupBy("same").agg(F.min("id").alias("id"), F.first("bands").alias("bands"))
    distinct = stored(distinct, "near_duplicates")
    keys = distinct.select("id", F.posexplode("bands").alias("band", "key"))
    hubs = keys.groupBy("band", "key").agg(F.min("id").alias("hub"), F.count("*").alias("n")).where("n > 1")
    rough = keys.join(hubs, ["band", "key"]).where("id != hub").select("id", "hub")
    members = connected_components(rough, "id", "hub").select(F.col("node").alias("id"), F.col("component").alias("family"))
    members = stored(members.join(signed.groupBy("id").agg(F.max("n_shingles").alias("n_shingles")), "id"), "near_duplicates")
    exact = _exact_links(texts, members, percent, words)
    copies = signed.join(distinct.select("same", F.col("id").alias("copy_of")), "same", "left")
    found = copies.join(exact.select(F.col("id").alias("copy_of"), "root"), "copy_of", "left")
    component = F.coalesce("root", "copy_of", "id")
    return found.select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), (component == F.col("id")).alias("kept")
    )


def _exact_links(texts: DataFrame, members: DataFrame, percent: int, words: int) -> DataFrame:
    """(id, root): components of the documents in families under exact similarity."""
    families = members.groupBy("family").agg(F.sum("n_shingles").alias("size"))
    families = stored(families.withColumn("blocks", F.ceil(F.col("size") * 2 / BLOCK_SHINGLES).cast("int")), "near_duplicates")
    total, most = families.agg(F.coalesce(F.sum("size"), F.lit(0)), F.coalesce(F.max("blocks"), F.lit(0))).first()
    split = most > 2
    tasks = max(int(total // BLOCK_SHINGLES * 2) + 1, texts.sparkSession.sparkContext.defaultParallelism * 2)
    whole = F.struct(F.pmod(F.xxhash64("family"), F.lit(tasks)).alias("a"), F.lit(-1).alias("b"), F.lit(-1).alias("c"))
    # Every two blocks of a large family meet in one task.
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda k: F.struct(F.col("family").alias("a"), F.least(own, k).alias("b"), F.greatest(own, k).alias("c")),
    )
    placed = members.join(families, "family").select("id", "family", F.when(F.col("blocks") > 2, pairs).otherwise(F.array(whole)).alias("places"))
    meeting = texts.join(small_side(stored(placed, "near_duplicates")), "id").select("id", "family", "text", F.explode("places").alias("place"))
    found = stored(meeting.groupBy("place").applyInArrow(_comparer(words, percent), "id long, root long"), "near_duplicates")
    if not split:
        return found.groupBy("id").agg(F.min("root").alias("root"))
    joined = connected_components(found, "id", "root")
    return joined.select(F.col("node").alias("id"), F.col("component").alias("root"))
