"""Removing word passages that an earlier document already holds.

The suffixes of all documents are split by their first words, as many as a window has, whatever
white space stands between them. So equal windows always meet, and frequent first words are told
apart by what follows them. Each group is small enough for the memory of one task,
which sorts the fingerprints of its windows. Equal ones are what a suffix tree holds below one node
at the depth of a window. No deeper node is needed: it would only repeat the verdict for a longer
passage, which that passage's next window gives as well.

Copies within one task's documents are settled there, so only the first document of each passage
sends it on: a passage that a third of all documents share reaches its group once per task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourwise.llm.words import U64, gathered, give_back, index_words, mix, slabs, tidy

WINDOW_WORDS = 13
# Text of one group of suffixes, and of the documents that a task settles together.
GROUP_BYTES = 20_000_000
CHUNK_BYTES = 14_000_000


def _suffixes(texts: pa.Array, window: int) -> tuple[np.ndarray, ...]:
    """(text, first word within it, fingerprint of the window) per suffix."""
    parts = []
    for row, stop in slabs(texts):
        words = index_words(texts.slice(row, stop - row))
        at = words.windows(window)
        if len(at):
            text = words.text_of_word()[at]
            parts.append(((text + row).astype(np.int32), (at - words.first[text]).astype(np.int32), words.sequences(at, at + window)))
    return tuple(map(np.concatenate, zip(*parts))) if parts else (np.zeros(0, np.int32),) * 2 + (np.zeros(0, U64),)


def _lists(values: np.ndarray, begins: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(begins, len(values)).astype(np.int32)), pa.array(values))


def _splitter(window: int, groups: int):
    """Per task: the suffixes for each group, and the repeats that are certain already."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in gathered(batches, "text", CHUNK_BYTES):
            table = table.sort_by("id")
            ids = table.column("id").to_numpy()
            text, word, key = _suffixes(table.column("text").combine_chunks(), window)
            if not len(key):
                continue
            # Texts are in the order of their ids, so the first of equal windows has the lowest.
            order = np.argsort(key, kind="stable")
            ordered, own = key[order], ids[text[order]]
            runs = np.concatenate([[True], ordered[1:] != ordered[:-1]])
            later = np.zeros(len(key), bool)
            later[order] = own > own[np.flatnonzero(runs)][np.cumsum(runs) - 1]
            group = (key % U64(groups)).astype(np.int32)
            # Repeats that are certain are dealt out by document, so a common passage fills no group.
            group[later] = -1 - (mix(ids[text[later]].astype(U64)) % U64(groups)).astype(np.int32)
            order = np.argsort(group.astype(np.int16) if groups < 32_000 else group, kind="stable")
            group, text, word, key = group[order], text[order], word[order], key[order]
            edges = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1], [True]]))
            for a, b in zip(edges[:-1], edges[1:]):
                new = np.flatnonzero(np.concatenate([[True], text[a:b][1:] != text[a:b][:-1]]))
                sure = bool(group[a] < 0)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([groups - 1 - group[a] if sure else group[a]], pa.int32()),
                        pa.array([None if sure else key[a:b].tobytes()], pa.binary()),
                        _lists(ids[text[a:b]][new], np.zeros(1)),
                        _lists(np.diff(np.append(new, b - a)).astype(np.int32), np.zeros(1)),
                        # Gaps between words take a byte each once the shuffle has compressed them.
                        pa.array([_planes(np.diff(word[a:b], prepend=np.int32(0)))], pa.binary()),
                    ],
                    ["part", "keys", "ids", "counts", "words"],
                )

    return split


def _planes(values: np.ndarray) -> bytes:
    return values.astype(np.int32).view(np.uint8).reshape(-1, 4).T.tobytes()


def _unplanes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view(np.int32).ravel()


def _unpacked(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """(id, first word) of every window in the rows of ``table``."""
    ids, words = [], []
    for row in range(table.num_rows):
        own, counts = (table.column(name)[row].values.to_numpy() for name in ("ids", "counts"))
        ids.append(np.repeat(own, counts))
        words.append(np.cumsum(_unplanes(table.column("words")[row].as_buffer()), dtype=np.int32))
    return np.concatenate(ids), np.concatenate(words)


def _finder(groups: int):
    """Windows of one group that start in a document with a lower id as well.

    They are dealt out by document, in as many rows as there are groups.
    """

    def find(table: pa.Table) -> pa.Table:
        give_back()  # what the group before needed
        ids, words = _unpacked(table)
        known = table.column("keys").is_null().to_numpy()
        known = np.repeat(known, [int(np.sum(x.values.to_numpy())) for x in table.column("counts")])
        if not known.all():
            keys = np.concatenate([np.frombuffer(x.as_buffer(), U64) for x in table.column("keys") if x.is_valid])
            order = np.argsort(keys)
            ordered, own = keys[order], ids[~known][order]
            runs = np.concatenate([[True], ordered[1:] != ordered[:-1]])
            later = np.zeros(len(keys), bool)
            later[order] = own > np.minimum.reduceat(own, np.flatnonzero(runs))[np.cumsum(runs) - 1]
            known[~known] = later
        ids, words = ids[known], words[known]
        place = (mix(ids.astype(U64)) % U64(groups)).astype(np.int32)
        order = np.lexsort((ids, place))
        place, ids, words = place[order], ids[order], words[order]
        edges = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1], [True]])) if len(ids) else np.zeros(1, np.int64)
        rows = []
        for a, b in zip(edges[:-1], edges[1:]):
            new = np.flatnonzero(np.concatenate([[True], ids[a:b][1:] != ids[a:b][:-1]]))
            counts = np.diff(np.append(new, b - a)).astype(np.int32)
            rows.append((place[a], ids[a:b][new], counts, _planes(np.diff(words[a:b], prepend=np.int32(0)))))
        kinds = {"place": pa.int32(), "ids": pa.list_(pa.int64()), "counts": pa.list_(pa.int32()), "words": pa.binary()}
        return pa.table({name: pa.array([row[k] for row in rows], kind) for k, (name, kind) in enumerate(kinds.items())})

    return find


def _by_document(table: pa.Table) -> pa.Table:
    """(id, words): all repeated windows of each document."""
    ids, words = _unpacked(table)
    order = np.argsort(ids, kind="stable")
    ids, words = ids[order], words[order]
    new = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]]))
    return pa.table({"id": ids[new], "words": _lists(words, new)})


def _remover(window: int):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, removed, kept_texts = [], [], []
            for text, starts in zip(batch.column(1), batch.column(2)):
                words = text.as_py().encode().split() if text.is_valid else []
                totals.append(len(words))
                if starts.is_valid and len(starts):
                    steps = np.zeros(len(words) + 1, np.int32)
                    own = np.unique(starts.values.to_numpy())
                    own = own[own <= len(words) - window]
                    steps[own] += 1
                    steps[own + window] -= 1
                    keep = np.cumsum(steps[:-1]) == 0
                    words = list(compress(words, keep.tolist()))
                removed.append(totals[-1] - len(words))
                kept_texts.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept_texts, pa.binary()).cast(pa.string())],
                ["id", "n_words", "n_removed", "kept_text"],
            )

    return remove


def without_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW_WORDS
) -> DataFrame:
    """(id_col, n_words, n_removed, kept_text) for every row of ``docs``.

    Words are runs of characters other than ASCII white space. A window is ``window`` consecutive
    words of one document. Each word is removed that lies in a window whose word sequence also
    starts in a document with a smaller id; windows are judged on the input, not on what is left.
    ``kept_text`` joins the other words by one space. Null texts have no words. Documents without
    an id neither remove nor lose anything; rows that repeat an id count as one document.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    groups = size // GROUP_BYTES + 1
    parts = texts.where("id is not null").mapInArrow(
        tidy(_splitter(window, groups)), "part int, keys binary, ids array<long>, counts array<int>, words binary"
    )
    found = parts.groupBy("part").applyInArrow(_finder(groups), "place int, ids array<long>, counts array<int>, words binary")
    found = found.groupBy("place").applyInArrow(_by_document, "id long, words array<int>")
    result = texts.join(found, "id", "left").select("id", "text", "words")
    result = result.mapInArrow(tidy(_remover(window)), "id long, n_words long, n_removed long, kept_text string")
    return result.withColumnRenamed("id", id_col)
