"""The n-gram model's scores against a plain count of words and pairs."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from hourwise.llm import bloom_model


def brute_force_scores(texts, training):
    """(words known, log10 of count + smoothing, log10 of what the word before changes) per text."""
    rows = [[*text.lower().split(), None] for text in texts]
    words = Counter(w for row, learnt in zip(rows, training) if learnt for w in row)
    pairs = Counter(p for row, learnt in zip(rows, training) if learnt for p in zip(row, row[1:]))
    total = sum(words.values())
    size = lambda n: 2 ** (math.floor(math.log2(n)) + 0.5)
    for row in rows:
        context = 0.0
        for before, word in zip(row, row[1:]):
            factor = 1 - bloom_model.CONTEXT_WEIGHT
            if pairs[before, word]:
                chance = min(1.0, size(pairs[before, word]) / size(words[before]))
                factor += bloom_model.CONTEXT_WEIGHT * chance * total / size(words[word])
            context += math.log10(factor)
        yield sum(words[w] > 0 for w in row), sum(math.log10(words[w] + bloom_model.SMOOTHING) for w in row), context


@pytest.mark.parametrize("segments, chunks", [(1, 1), (5, 3)])
def test_scores_equal_a_plain_count(monkeypatch, segments, chunks):
    monkeypatch.setattr(bloom_model, "BITS_PER_ENTRY", 200)  # leaves next to no room for false answers
    rng = random.Random(5)
    vocabulary = [f"{a}{b}" for a in "bdgkl" for b in ("a", "en", "io", "É")]
    texts = ["", "one", "a a a a", *(" ".join(rng.choices(vocabulary, range(1, 21), k=rng.randint(1, 300))) for _ in range(40))]
    training = [i % 3 != 0 for i in range(len(texts))]
    docs = [
        pa.table({"chunk": pa.array([c] * len(texts[c::chunks]), pa.int64()), "id": range(c, len(texts), chunks), "text": texts[c::chunks], "training": training[c::chunks]})
        for c in range(chunks)
    ]
    asked = pa.concat_tables(map(bloom_model._asker(segments), docs)).to_pylist()
    kinds = {"chunk": pa.int64(), "segment": pa.int32(), "pair": pa.bool_(), "keys": pa.binary(), "learnt": pa.binary()}
    answers = []
    for segment in range(segments):
        for pair in (False, True):
            own = [row for row in asked if (row["segment"], row["pair"]) == (segment, pair)]
            answers.append(bloom_model._answer(pa.Table.from_pylist(own, pa.schema(kinds))))
    answers = pa.concat_tables(answers)
    total = sum(answers.column("n_tokens").to_pylist())
    assert total == sum(len(text.split()) + 1 for text, learnt in zip(texts, training) if learnt)
    expected = list(brute_force_scores(texts, training))
    for c, table in enumerate(docs):
        own = answers.filter(np.array(answers.column("chunk")) == c)
        for row in bloom_model._scorer(total)(table, own).to_pylist():
            assert (row["n_known"], row["base"], row["context"]) == pytest.approx(expected[row["id"]])


def test_a_filter_never_forgets_and_seldom_invents():
    keys = bloom_model.mix(np.arange(1, 40_001, dtype=np.uint64))
    segment = bloom_model._Filter(30_000)
    segment.add(keys[:20_000], 1)
    segment.add(keys[:10_000], 2)
    levels = segment.levels(keys, 2)
    assert (levels[:10_000] == 2).all() and (levels[10_000:20_000] >= 1).all()
    assert (levels[20_000:] > 0).mean() < 0.03 and (levels[10_000:20_000] > 1).mean() < 0.03
