"""Finding benchmark items in training documents by greedy string tiling.

Rolling fingerprints of ``tile`` words are the seeds. Where a document and an item share enough of
them, the longest match that is still free on both sides is marked, again and again. What counts is
the share of an item that the tiles cover, in whatever order its passages stand in the document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourwise.llm.words import index_words, slabs, tidy

TILE_WORDS = 5
MIN_COVERED = 0.5
# Benchmark text that goes to every executor at a time; a larger benchmark takes several passes.
BLOCK_BYTES = 8_000_000

# Fingerprints of the word sequences from some places to others, exclusive.
Sequences = Callable[[np.ndarray, np.ndarray], np.ndarray]


def _runs(free: np.ndarray) -> np.ndarray:
    """For each place, how many free ones follow without a gap, itself included."""
    at = np.arange(len(free))
    taken = np.where(free, len(free), at)
    return np.minimum.accumulate(taken[::-1])[::-1] - at


def tiled(item: Sequences, n_item: int, doc: Sequences, places: np.ndarray, tile: int) -> int:
    """Words of an item that greedy tiles of at least ``tile`` words cover.

    ``item`` and ``doc`` fingerprint the words from one place to another; ``places`` are those of the
    document, in order, where a seed of the item starts. The longest length that both sides still
    have in common is looked for, all its matches are marked from left to right, and so on down to
    ``tile``. Every length takes one pass, so text that repeats itself costs no more than other text.
    """
    # Words in reach of the seeds, in stretches that are parted by one taken place each.
    far = np.concatenate([[tile], np.minimum(np.diff(places), tile + 1)])
    spot = np.cumsum(far) - tile
    words = np.zeros(int(spot[-1]) + tile, np.int64)
    free = np.zeros(len(words), bool)
    for k in range(tile):
        words[spot + k] = places + k
        free[spot + k] = True
    left = np.ones(n_item, bool)

    def common(length: int) -> tuple[np.ndarray, ...]:
        """(places in the item, their keys, places in ``words``, their keys) of shared windows."""
        own, other = np.flatnonzero(_runs(left) >= length), np.flatnonzero(_runs(free) >= length)
        own_keys, keys = item(own, own + length), doc(words[other], words[other] + length)
        both = np.isin(keys, own_keys)
        return own, own_keys, other[both], keys[both]

    longest = n_item
    while True:
        low, high = tile - 1, min(longest, int(_runs(left).max()), int(_runs(free).max()))
        while low < high:  # a shared window holds shared ones of every lower length
            middle = (low + high + 1) // 2
            low, high = (middle, high) if len(common(middle)[2]) else (low, middle - 1)
        if low < tile:
            return n_item - int(left.sum())
        longest = low
        own, own_keys, other, keys = common(longest)
        waiting: dict[int, list[int]] = {}
        for key, at in zip(own_keys[::-1].tolist(), own[::-1].tolist()):
            waiting.setdefault(key, []).append(at)
        done, n_waiting = 0, len(own)
        for key, at in zip(keys.tolist(), other.tolist()):
            if not n_waiting:
                break
            stack = waiting[key]
            while at >= done and stack:
                start = stack.pop()
                n_waiting -= 1
                if left[start : start + longest].all():
                    left[start : start + longest] = free[at : at + longest] = False
                    done = at + longest


def _scanner(items: list[tuple[int | None, str]], tile: int, min_covered: float):
    words = index_words(pa.array([text for _, text in items], pa.string()), lower=True)
    at = words.windows(tile)
    owner, every = words.text_of_word()[at], words.sequences(at, at + tile)
    first = np.searchsorted(owner, np.arange(len(items) + 1))
    # One entry for each seed of an item, with its number of places there.
    order = np.lexsort((owner, every))
    seeds, owner = every[order], owner[order]
    new = np.flatnonzero(np.concatenate([[True], (seeds[1:] != seeds[:-1]) | (owner[1:] != owner[:-1])])) if len(seeds) else order
    seeds, owner, times = seeds[new], owner[new], np.diff(np.append(new, len(seeds)))
    lengths = words.counts()

    def found(texts: pa.Array) -> Iterator[tuple[int, int, int]]:
        own = index_words(texts, lower=True)
        at = own.windows(tile)
        keys = own.sequences(at, at + tile)
        hit = np.flatnonzero(seeds[np.minimum(np.searchsorted(seeds, keys), len(seeds) - 1)] == keys)
        if not len(hit):
            return
        at, keys = at[hit], keys[hit]
        doc = own.text_of_word()[at]
        edges = np.searchsorted(doc, np.arange(len(texts) + 1))
        # Pairs of a document and an item that share enough seeds; each seed of a document counts once.
        order = np.lexsort((keys, doc))
        new = order[np.concatenate([[True], (doc[order][1:] != doc[order][:-1]) | (keys[order][1:] != keys[order][:-1])])]
        low = np.searchsorted(seeds, keys[new])
        many = np.searchsorted(seeds, keys[new], side="right") - low
        entry = np.repeat(low - np.concatenate([[0], np.cumsum(many)[:-1]]), many) + np.arange(many.sum())
        pair, place = np.unique(np.repeat(doc[new], many) * len(items) + owner[entry], return_inverse=True)
        reach = np.bincount(place, weights=times[entry]) * tile
        for text, item in zip(*np.divmod(pair[reach >= min_covered * lengths[pair % len(items)]], len(items))):
            places = slice(edges[text], edges[text + 1])
            places = at[places][np.isin(keys[places], every[first[item] : first[item + 1]])]
            begin = words.first[item]
            covered = tiled(lambda a, b: words.sequences(begin + a, begin + b), int(lengths[item]), own.sequences, places, tile)
            if covered >= min_covered * lengths[item]:
                yield int(text), int(item), covered

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, stop in slabs(batch.column(1)):
                rows = list(found(batch.column(1).slice(row, stop - row)))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array([row + doc for doc, _, _ in rows], pa.int64())),
                        pa.array([items[item][0] for _, item, _ in rows], pa.int64()),
                        pa.array([covered for _, _, covered in rows], pa.int64()),
                        pa.array([int(lengths[item]) for _, item, _ in rows], pa.int64()),
                    ],
                    ["id", "item_id", "n_covered", "n_item_words"],
                )

    return tidy(scan) if len(seeds) else None


def contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    tile: int = TILE_WORDS,
    min_covered: float = MIN_COVERED,
) -> DataFrame:
    """(id_col, item_id, n_covered, n_item_words) for every document that holds a benchmark item.

    ``benchmark`` has the columns item_id and text. A document holds an item if tiles of at least
    ``tile`` words cover ``min_covered`` of the item's words; case A-Z doesn't count. Items with
    fewer words than a tile can't be told from chance and are never found, nor are null texts.
    The benchmark is compared in blocks of bounded size with all documents; rows that repeat an id
    are judged one by one.
    """
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text")).where("text is not null").distinct()
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = size // BLOCK_BYTES + 1
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {texts.schema['id'].dataType.simpleString()}, item_id long, n_covered long, n_item_words long"
    found = [docs.sparkSession.createDataFrame([], schema)]
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        own = sorted(map(tuple, own), key=lambda item: (item[0] is None, item[0] or 0, item[1]))
        if own and (scan := _scanner(own, tile, min_covered)):
            found.append(texts.mapInArrow(scan, schema))
    return reduce(DataFrame.union, found[1:] or found).withColumnRenamed("id", id_col)
