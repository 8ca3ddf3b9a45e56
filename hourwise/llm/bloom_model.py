"""Scoring text with an n-gram model held in log-frequency Bloom filters.

A filter stores each n-gram once per doubling of its count, so that repeated probes give the count's
size class. The filters hold every n-gram of the training texts, however rare, and so grow with the
corpus. They are cut into segments by the n-grams' fingerprints, and each segment stays in the task
that fills it. Documents are taken together in chunks: a chunk asks every segment once for each of
its distinct n-grams, and gets back one byte for it.

The text's probability is that of its single tokens, from exact counts, times how much more or less
likely each token is after the one before it, from the filters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourwise.llm.storage import stored
from hourwise.llm.words import U64, Words, give_back, index_words, mix, slabs

SMOOTHING = 0.1
# Weight of the token before in the model.
CONTEXT_WEIGHT = 0.2
# At least; a segment's size is the next power of two. Gives at most 2 to 3 % false answers.
BITS_PER_ENTRY = 8
PROBES = 4
# Text of the documents of one chunk, and of the n-grams of one segment.
CHUNK_BYTES = 12_000_000
SEGMENT_BYTES = 24_000_000

_END = mix(np.array([0x454E44], U64))


def _tokens(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(fingerprints with one end after every text, first token of each text and the total)."""
    ends = words.first[1:]
    return np.insert(words.hashes, ends, _END[0]), words.first + np.arange(len(words.first))


def _pairs(tokens: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(tokens that follow another one in their text, fingerprints of each with that one)."""
    after = np.ones(len(tokens), bool)
    after[first[:-1]] = False
    at = np.flatnonzero(after)
    return at, mix(tokens[at - 1] * U64(3) + tokens[at])


def _counted(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sums of their weights."""
    if not len(keys):
        return keys, weights.astype(np.int64)
    order = np.argsort(keys)
    keys = keys[order]
    new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[new], np.add.reduceat(weights[order].astype(np.int64), new)


def _packed(keys: np.ndarray) -> bytes:
    """Keys in order as their distances, byte by byte, so that the shuffle drops the empty upper bytes."""
    return np.diff(keys, prepend=U64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(data: pa.Buffer) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(U64).ravel(), dtype=U64)


def _joined(column: pa.ChunkedArray, kind) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *(np.frombuffer(x.as_buffer(), kind) for x in column)])


class _Filter:
    """One segment of a log-frequency Bloom filter."""

    def __init__(self, entries: int):
        self.data = np.zeros(max(1, (1 << (max(1, BITS_PER_ENTRY * entries) - 1).bit_length()) // 8), np.uint8)

    def _places(self, keys: np.ndarray, level: int) -> Iterator[np.ndarray]:
        spread = mix(keys + U64(level * 0x9E3779B97F4A7C15 % (1 << 64)))
        step, last = (spread >> U64(32)) | U64(1), U64(8 * len(self.data) - 1)
        for k in range(PROBES):
            yield (spread + U64(k) * step) & last

    def add(self, keys: np.ndarray, level: int) -> None:
        for at in self._places(keys, level):
            np.bitwise_or.at(self.data, (at >> U64(3)).astype(np.int64), np.uint8(1) << (at & U64(7)).astype(np.uint8))

    def has(self, keys: np.ndarray, level: int) -> np.ndarray:
        found = np.ones(len(keys), bool)
        for at in self._places(keys, level):
            found &= (self.data[(at >> U64(3)).astype(np.int64)] >> (at & U64(7)).astype(np.uint8)) & 1 == 1
        return found

    def levels(self, keys: np.ndarray, most: int) -> np.ndarray:
        """Size class of each n-gram, 0 if absent: the last of its levels that the filter has."""
        out, left = np.zeros(len(keys), np.uint8), np.arange(len(keys))
        for level in range(1, most + 1):
            left = left[self.has(keys[left], level)]
            out[left] = level
        return out


def _token_slabs(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first text, text after the last, tokens, first token of each text) of some texts at a time."""
    for row, stop in slabs(texts):
        yield row, stop, *_tokens(index_words(texts.slice(row, stop - row), lower=True))


def _asker(segments: int):
    """The distinct n-grams of a chunk for each segment, with their counts in its training texts."""
    edges = np.array([k * (1 << 64) // segments for k in range(segments)], U64)

    def ask(table: pa.Table) -> pa.Table:
        give_back()  # what the chunk before needed
        training, found = table.column("training").to_numpy(), ([], [])
        for row, stop, tokens, first in _token_slabs(table.column("text").combine_chunks()):
            learnt = np.repeat(training[row:stop], np.diff(first))
            at, pairs = _pairs(tokens, first)
            found[0].append(_counted(tokens, learnt))
            found[1].append(_counted(pairs, learnt[at]))
        rows = []
        for pair, parts in enumerate(found):
            keys, learnt = _counted(*map(np.concatenate, zip(*parts)))
            bounds = np.append(np.searchsorted(keys, edges), len(keys))
            for segment in np.flatnonzero(np.diff(bounds)):
                own = slice(bounds[segment], bounds[segment + 1])
                rows.append((segment, bool(pair), _packed(keys[own]), learnt[own].astype("<u4").tobytes()))
        columns = [pa.array(x, kind) for x, kind in zip(zip(*rows), (pa.int32(), pa.bool_(), pa.binary(), pa.binary()))]
        chunk = pa.array(np.full(len(rows), table.column("chunk")[0].as_py()), pa.int64())
        return pa.Table.from_arrays([chunk, *columns], ["chunk", "segment", "pair", "keys", "learnt"])

    return ask


def _answer(table: pa.Table) -> pa.Table:
    """Fill one segment from all chunks, and look up the n-grams of each; single words get exact counts too."""
    give_back()
    asked = [_unpacked(x.as_buffer()) for x in table.column("keys")]
    keys, counts = _counted(np.concatenate(asked), _joined(table.column("learnt"), "<u4"))
    held = counts > 0
    classes = np.zeros(len(keys), np.int64)
    classes[held] = np.floor(np.log2(counts[held])).astype(np.int64) + 1
    most = int(classes.max())
    segment = _Filter(int(classes.sum()))
    for level in range(1, most + 1):
        segment.add(keys[classes >= level], level)
    levels = segment.levels(keys, most)
    places = [np.searchsorted(keys, own) for own in asked]
    single = not table.column("pair")[0].as_py()
    # The totals of the segment stand in its first row.
    total = lambda n: pa.array([int(n) if single else 0] + [0] * (len(places) - 1), pa.int64())
    return pa.table(
        {
            "chunk": table.column("chunk"),
            "segment": table.column("segment"),
            "pair": table.column("pair"),
            "levels": pa.array([levels[own].tobytes() for own in places], pa.binary()),
            "counts": pa.array([counts[own].astype("<i8").tobytes() if single else None for own in places], pa.binary()),
            "n_tokens": total(counts.sum()),
            "n_distinct": total(held.sum()),
        }
    )


def _scorer(train_tokens: int):
    """(id, n_tokens, n_known, base, context) of the documents of a chunk, from the answers it got."""

    def score(docs: pa.Table, answers: pa.Table) -> pa.Table:
        give_back()
        answers = answers.sort_by("segment")
        pair = answers.column("pair").to_numpy()
        levels, pair_levels = (_joined(answers.column("levels").filter(pa.array(own)), np.uint8) for own in (~pair, pair))
        counts = _joined(answers.column("counts").filter(pa.array(~pair)), "<i8")
        # The answers are in the order of the distinct n-grams.
        held = [(*_pairs(tokens, first), tokens, first) for _, _, tokens, first in _token_slabs(docs.column("text").combine_chunks())]
        words = np.unique(np.concatenate([np.unique(tokens) for _, _, tokens, _ in held]))
        pairs = np.unique(np.concatenate([np.unique(own) for _, own, _, _ in held]))
        sums = []
        for at, own, tokens, first in held:
            place = np.searchsorted(words, tokens)
            count = counts[place]
            level = pair_levels[np.searchsorted(pairs, own)].astype(np.float64)
            factor = np.ones(len(tokens))
            factor[at] = 1 - CONTEXT_WEIGHT
            at, level = at[level > 0], level[level > 0]
            share = np.exp2(np.maximum(levels[place], 1) - 0.5)
            factor[at] += CONTEXT_WEIGHT * np.minimum(np.exp2(level - 0.5) / share[at - 1], 1.0) * train_tokens / share[at]
            values = ((count > 0).astype(np.int64), np.log10(count + SMOOTHING), np.log10(factor))
            sums.append((np.diff(first), *(np.add.reduceat(x, first[:-1]) for x in values)))
        columns = map(np.concatenate, zip(*sums))
        return pa.table(dict(zip(("id", "n_tokens", "n_known", "base", "context"), (docs.column("id"), *columns))))

    return score


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, n_tokens, n_known, train_tokens, base_score, score) per document of ``docs``.

    The model learns from the rows for which ``training`` is true. Tokens are the words, A-Z
    lower-cased, and an end after each text; null texts are only an end. ``n_known`` counts tokens
    seen in training and ``train_tokens`` all of those. ``base_score`` adds up
    log10((c + 0.1) / (train_tokens + 0.1 (v + 1))) for a token seen c times among v distinct ones;
    ``score`` is the log10 probability under the bigram model. Rows without an id are left out;
    those of rows that repeat an id are added up.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    texts = texts.where("id is not null")
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    # A row's chunk depends on its contents alone, so both passes find the same chunks.
    texts = texts.withColumn("chunk", F.pmod(F.xxhash64("id", "text"), F.lit(size // CHUNK_BYTES + 1)))
    asked = texts.groupBy("chunk").applyInArrow(_asker(size // SEGMENT_BYTES + 1), "chunk long, segment int, pair boolean, keys binary, learnt binary")
    answers = asked.groupBy("segment", "pair").applyInArrow(
        _answer, "chunk long, segment int, pair boolean, levels binary, counts binary, n_tokens long, n_distinct long"
    )
    answers = stored(answers, "ngram_levels")
    tokens, distinct = answers.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("n_tokens", "n_distinct"))).first()
    sums = texts.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        _scorer(max(1, tokens)), "id long, n_tokens long, n_known long, base double, context double"
    )
    sums = sums.groupBy("id").agg(*(F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base", "context")))
    # With nothing learnt all tokens are equally unlikely.
    base = F.col("base") - F.col("n_tokens") * F.log10(F.lit(float(tokens + SMOOTHING * (distinct + 1))))
    return sums.select(
        F.col("id").alias(id_col), "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), base.alias("base_score"), (base + F.col("context")).alias("score")
    )
