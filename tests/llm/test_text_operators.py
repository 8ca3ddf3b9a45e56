"""Each text operator against a plain, slow version on small rows, odd ones included.

All texts, addresses, numbers and tokens here are made up for the tests.
"""

from __future__ import annotations

import random
import re
import time

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from hourwise.llm import (
    bloom_model,
    byte_bpe,
    decontamination,
    languages,
    line_runs,
    minmax_dedup,
    packing,
    personal_data,
    suffix_trees,
)

# The clashing columns carry names that operators use for their own results.
SCHEMA = "doc_id long, text string, id string, component_id long, spans int, runs string"


def words_of(text):
    return [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]


def corpus():
    rng = random.Random(3)
    vocabulary = [f"{a}{b}" for a in "bdgklmnprst" for b in ("a", "en", "io", "ust", "é")]
    passage = " ".join(rng.choices(vocabulary, k=40))
    texts = [None, "", " \n\t ", "one", "Two words", "one", "\n", "a\n\na\n\na\n\na", "x " * 30, "漢字 😀 é" * 3]
    for k in range(25):
        text = "\n".join(" ".join(rng.choices(vocabulary, k=9)) for _ in range(rng.randint(1, 9)))
        texts += [text, text] if k % 6 == 0 else [text + "\n" + passage + "\nend"] if k % 4 == 0 else [text]
    base = rng.choices(vocabulary, k=120)
    for k in range(12):  # near copies of one document
        own = base[:]
        own[10 * k] = "changed"
        texts.append(" ".join(own))
    texts.append(" ".join(rng.choices(vocabulary, k=60_000)))
    return [(3 * i + 1, text) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return corpus()


@pytest.fixture(scope="module")
def docs(spark, rows):
    data = [(i, t, "x", 5, 7, None) for i, t in rows]
    return spark.createDataFrame([*data, data[12], (None, rows[20][1], None, None, None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(frame, key="doc_id"):
    return {row[key]: row for row in frame.collect() if row[key] is not None}


def test_near_duplicates_match_all_pairs(docs, none, rows):
    sets = {}
    for i, text in rows:
        own = words_of(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(own[k : k + 5]) for k in range(max(1, len(own) - 4))} if own else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[i]] == root[i] for i in root):
            break
    found = minmax_dedup.near_duplicates(docs)
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in by_id(found).items()} == {
        i: (len(sets[i]), root[i], root[i] == i) for i in sets
    }
    assert minmax_dedup.near_duplicates(none).count() == 0


def test_large_families_are_compared_in_blocks(docs, monkeypatch):
    whole = {i: r.component_id for i, r in by_id(minmax_dedup.near_duplicates(docs)).items()}
    monkeypatch.setattr(minmax_dedup, "BLOCK_SHINGLES", 300)
    assert {i: r.component_id for i, r in by_id(minmax_dedup.near_duplicates(docs)).items()} == whole


def test_repeated_passages_are_removed(docs, none, rows):
    first, expected = {}, {}
    for i, text in sorted(rows):
        own = words_of(text)
        keep = [True] * len(own)
        for k in range(len(own) - 12):
            if first.setdefault(tuple(own[k : k + 13]), i) < i:
                keep[k : k + 13] = [False] * 13
        expected[i] = (len(own), len(own) - sum(keep), " ".join(w for w, k in zip(own, keep) if k))
    found = suffix_trees.without_repeated_passages(docs)
    assert {i: (r.n_words, r.n_removed, r.kept_text) for i, r in by_id(found).items()} == expected
    assert suffix_trees.without_repeated_passages(none).count() == 0


def test_reflowed_passages_meet_in_many_groups(spark, monkeypatch):
    monkeypatch.setattr(suffix_trees, "GROUP_BYTES", 300)
    monkeypatch.setattr(suffix_trees, "CHUNK_BYTES", 200)
    rng = random.Random(5)
    texts = []
    for _ in range(20):
        words = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 6))) for _ in range(30)]
        texts += [" ".join(words), "".join(w + rng.choice([" ", "  ", "\r\n", "\n        "]) for w in words)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = by_id(suffix_trees.without_repeated_passages(docs))
    assert [found[i].n_removed for i in range(40)] == [0, 30] * 20


@pytest.mark.parametrize("least", [1, 2, 3])
def test_repeated_line_runs_are_removed(docs, none, rows, least):
    first, expected = {}, {}
    for i, text in sorted(rows):
        lines = (text or "").split("\n")
        keep = [True] * len(lines)
        for k in range(len(lines) - least + 1):
            if text is not None and first.setdefault(tuple(lines[k : k + least]), (i, k)) != (i, k):
                keep[k : k + least] = [False] * least
        expected[i] = None if text is None else "\n".join(x for x, k in zip(lines, keep) if k)
    found = line_runs.without_repeated_runs(docs, min_lines=least)
    assert {i: r.kept_text for i, r in by_id(found).items()} == expected
    assert line_runs.without_repeated_runs(none).count() == 0


def test_a_long_line_is_a_run_of_its_own(spark):
    long, other = "one line that is long enough to count alone", "長い行は空白がなくても一つの繰り返しとして数えられるので二度目からは消える"
    texts = [f"a\n{long}\nb", f"c\n{long}\nd\n{other}", f"b\n{other}\n{long}\nb\n{long}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.kept_text for _, r in sorted(by_id(line_runs.without_repeated_runs(docs)).items())] == [texts[0], f"c\nd\n{other}", "b"]


def test_benchmark_items_are_found_in_any_order(spark, none):
    item = "red fox jumps over nine lazy dogs while two grey cats sleep under old trees"
    own = item.split()
    texts = {
        1: f"some text before {item.upper()} and after",
        2: " ".join(["so", *own[8:], "and", "then", *own[:8]]),  # its halves change places
        3: " ".join(own[:5]) + " and nothing more of it",
        4: None,
        5: "",
        6: "red fox " * 500,
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, None), (9, "too short"), (7, item)], "item_id long, text string")
    found = decontamination.contaminated(docs, items).collect()
    assert sorted((r.doc_id, r.item_id, r.n_covered, r.n_item_words) for r in found) == [(1, 7, 15, 15), (2, 7, 15, 15)]
    assert decontamination.contaminated(none, items).count() == 0
    assert decontamination.contaminated(docs, items.where("false")).count() == 0


def plain_tiles(item, doc, tile):
    """Words of ``item`` covered by greedy string tiling, one longest match at a time."""
    left, free = [True] * len(item), [True] * len(doc)
    while True:
        best = (tile - 1, 0, 0)
        for a in range(len(item)):
            for b in range(len(doc)):
                n = 0
                while a + n < len(item) and b + n < len(doc) and left[a + n] and free[b + n] and item[a + n] == doc[b + n]:
                    n += 1
                best = max(best, (n, -b, -a))
        if best[0] < tile:
            return left.count(False)
        n, b, a = best[0], -best[1], -best[2]
        left[a : a + n] = free[b : b + n] = [False] * n


def test_tiles_equal_a_plain_search(spark):
    rng = random.Random(8)
    texts, items = [], []
    for k in range(60):
        item = rng.choices("abcdefgh"[: rng.randint(2, 8)], k=rng.randint(3, 24))
        parts = [item[: len(item) // 2], item[len(item) // 2 :], rng.choices("abc", k=9), ["x", "y"]]
        rng.shuffle(parts)
        items.append((k, " ".join(item)))
        texts.append((k, " ".join(sum(parts, []))))
    docs, frame = spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.contaminated(docs, frame, tile=3, min_covered=0.6).collect()
    expected = set()
    for doc, text in texts:
        for item, own in items:
            covered, n = plain_tiles(own.split(), text.split(), 3), len(own.split())
            if covered >= max(3, 0.6 * n):
                expected.add((doc, item, covered, n))
    # Where several tiles of one length compete, another choice can leave a few words more or less.
    same = {x[:2] for x in expected} ^ {(r.doc_id, r.item_id) for r in found}
    assert len(expected) > 100 and len(same) <= 0.03 * len(expected)
    assert len({tuple(r) for r in found} & expected) >= 0.95 * len(expected)


def test_repeated_words_cost_no_more_than_others(spark):
    docs = spark.createDataFrame([(1, "so " * 60_000), (2, "so " * 10)], "doc_id long, text string")
    items = spark.createDataFrame([(None, "so " * 1000)], "item_id long, text string")
    began = time.monotonic()
    assert [tuple(r) for r in decontamination.contaminated(docs, items).collect()] == [(1, None, 1000, 1000)]
    assert time.monotonic() - began < 15


def test_encoding_equals_the_library_and_decodes(docs, none, rows):
    data = byte_bpe.read_ranks()
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=byte_bpe.parse_ranks(data), special_tokens={})
    found = by_id(byte_bpe.decode(byte_bpe.encode(docs)))
    for i, text in rows:
        assert np.frombuffer(found[i].ids, "<u4").tolist() == library.encode_ordinary(text or "")
        assert (found[i].n_tokens, found[i].text) == (len(found[i].ids) // 4, text or "")
    assert byte_bpe.encode(none).count() == 0
    encoder, rng = byte_bpe.Encoder(byte_bpe.parse_ranks(data)), random.Random(1)
    for _ in range(3000):
        text = "".join(rng.choices("abcdehinorst'ABé漢😀ß019.,=_-  \n\t\x1c\x85", k=rng.randint(0, 30)))
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode_ordinary(text)


def test_an_encoder_that_must_forget_stays_small_and_right():
    ranks, rng = byte_bpe.parse_ranks(byte_bpe.read_ranks()), random.Random(2)
    encoder, large = byte_bpe.Encoder(ranks, max_states=300, max_stretches=50), byte_bpe.Encoder(ranks)
    for _ in range(2000):
        text = "".join(rng.choices("abcdehinorst'ABé漢019.- ", k=rng.randint(0, 30)))
        assert encoder.encode(text) == large.encode(text)
    assert 180 <= len(encoder.transducer.states) < 400 < len(large.transducer.states)


def test_decoding_joins_characters_split_between_blocks():
    data = "é漢😀".encode()
    blocks = [np.array([byte]) for byte in data]
    assert "".join(byte_bpe.decoded(blocks, lambda byte: bytes([byte]))) == "é漢😀"
    assert "".join(byte_bpe.decoded(blocks[:-1], lambda byte: bytes([byte]))) == "é漢�"


def test_packing_loses_nothing(docs, none, rows):
    parts: dict = {}
    for row in packing.pack(docs, row_tokens=64).collect():
        ids = np.frombuffer(row.token_ids, "<u4")
        assert len(ids) == 64 and row.position_resets == row.segment_ends[:-1]
        for k, (doc, start) in enumerate(zip(row.doc_ids, row.doc_starts)):
            parts.setdefault(doc, {})[start] = ids[row.segment_ends[k] : row.segment_ends[k + 1]].tolist()
    encoded = by_id(byte_bpe.encode(docs))
    for i, _ in rows:
        joined = [token for _, own in sorted(parts[i].items()) for token in own]
        assert joined == [*np.frombuffer(encoded[i].ids, "<u4").tolist(), 50256]
    assert packing.pack(none).count() == 0


def test_packing_joins_the_words_of_one_short_text(spark):
    (row,) = packing.pack(spark.createDataFrame([(1, "one two one")], "doc_id long, text string"), row_tokens=8).collect()
    library = byte_bpe.Encoder(byte_bpe.parse_ranks(byte_bpe.read_ranks()))
    assert row.token_ids[:12] == library.encode("one two one") and row.segment_ends == [0, 4]


def test_best_fit_takes_the_fullest_row_with_room():
    rng = np.random.default_rng(0)
    lengths = rng.integers(1, 101, 500)
    free, expected = [], []
    for i in np.argsort(-lengths, kind="stable"):
        room = min((r for r in free if r >= lengths[i]), default=None)
        free.remove(room) if room is not None else None
        free.append((100 if room is None else room) - lengths[i])
        expected.append(room is None)
    assert len(packing.best_fit(lengths, 100)) == sum(expected)


def test_languages_of_held_out_text(spark, none):
    rng = random.Random(5)
    parts = {"aa": ["the", "of", "and", "ing", "ther", "ent"], "bb": ["der", "und", "sch", "ein", "zu", "öß"]}
    text = lambda lang: " ".join("".join(rng.choices(parts[lang], k=rng.randint(1, 3))) for _ in range(60))
    data = [(k, text(lang), lang) for k, lang in enumerate(["aa", "bb"] * 60)]
    docs = spark.createDataFrame([*data, (900, None, "aa"), (901, "12 34 !", "bb"), (902, text("aa"), None)], "doc_id long, text string, lang string")
    learnt = languages.train(docs, F.col("doc_id") < 80)
    found = by_id(languages.identify(docs, learnt))
    assert sum(found[k].lang_pred == lang for k, _, lang in data[80:]) >= 39
    assert [(found[k].lang_pred, found[k].accepted) for k in (900, 901, 902)] == [("und", False), ("und", False), ("aa", True)]
    assert all(0 <= row.score <= 1 for row in found.values())
    assert languages.identify(none, learnt).count() == 0 and languages.train(docs, F.lit(False)) == {}
    assert languages.identify(docs, {}).where("lang_pred != 'und'").count() == 0


def test_every_script_and_every_language_is_learnt(spark):
    rng = random.Random(9)
    latin, cyrillic = ["dobar", "dan", "kako", "reka", "grad", "šuma"], ["добар", "дан", "како", "река", "град", "шума"]
    rows = [(k, " ".join("".join(rng.choices(own, k=2)) for _ in range(90)), "sr") for k in range(800) for own in [(latin, cyrillic)[k % 2]]]
    names = [f"l{k}" for k in range(250)]
    for k, name in enumerate(names):  # rarer languages, each of its own words
        words = ["".join(rng.choices("bcdfghjklmnprstvwaeiou", k=6)) for _ in range(12)]
        rows += [(1000 + 4 * k + i, " ".join(rng.choices(words, k=40)), name) for i in range(4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    learnt = languages.train(docs, F.col("doc_id") % 4 != 3)
    assert set(learnt) == {"sr", *names}
    assert all(sum(word.encode() in learnt["sr"] for word in own) > 4 for own in (latin, cyrillic))
    found = by_id(languages.identify(docs.where("doc_id % 4 = 3"), learnt))
    assert sum(found[i].lang_pred == lang for i, _, lang in rows if i % 4 == 3) >= 0.98 * len(found)


def test_strict_personal_data_and_credentials(spark, none):
    secret = "9f3a77c1e05b42d8a6f01c9b3e7d5a2048cc61fe"
    texts = {
        1: "ä a.b+c@d-e.org, x@y and +1 (609) 555-7932; 10.0.0.255 or 10.0.0.256",
        2: "4111 1111 1111 1111 not 4111 1111 1111 1112",
        3: f'token = "{secret}" here',
        4: None,
        5: "a@b.c@d.e f_g@h.i_j@k.l " + "word " * 20_000,
    }
    docs = spark.createDataFrame([*texts.items(), (None, "a@b.cd")], "doc_id long, text string")
    found = {i: [(s.kind, texts[i][s.start : s.stop]) for s in r.spans] for i, r in by_id(personal_data.personal_data(docs)).items()}
    assert found[1] == [("email", "a.b+c@d-e.org"), ("ip", "10.0.0.255"), ("phone", "+1 (609) 555-7932")]
    assert found[2] == [("card", "4111 1111 1111 1111")]
    assert found[3] == [("credential", secret)]
    assert found[4] == []
    assert found[5] == [("email", m[0]) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", texts[5])]
    assert personal_data.personal_data(none).count() == 0


def test_strict_rules_equal_plain_patterns():
    patterns = [
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        r"[0-9]([\x20-]?[0-9])+",
        r"\+[0-9][\x20().0-9-]+[0-9]",
    ]

    def counts(kind, found):
        digits = re.sub("[^0-9]", "", found)
        if kind == 1:
            return all(int(part) <= 255 for part in found.split("."))
        doubled = sum(int(c) for d in digits[-2::-2] for c in str(2 * int(d))) + sum(map(int, digits[::-2]))
        return kind == 0 or (13 <= len(digits) <= 19 and doubled % 10 == 0 if kind == 2 else 9 <= len(digits) <= 15)

    rng = random.Random(4)
    signs = ["@", ".", ".", " ", "-", "+", "_", "(", ")", "a", "b.c", "é", "0", "00", "7", "12", "255", "4111", "1111 1111 1111", "\n", ".1.20", "9.0"]
    seen = [0] * 4
    for _ in range(20_000):
        text = "".join(rng.choices(signs, k=rng.randint(1, 24)))
        expected = [(k, *m.span()) for k, p in enumerate(patterns) for m in re.finditer(p, text) if counts(k, m[0])]
        assert personal_data.strict_spans(text) == expected
        for kind, _, _ in expected:
            seen[kind] += 1
    assert min(seen) > 50


@pytest.mark.parametrize("text", ["1" * 1_000_000, "0" * 5000 + ".1.1.1", "a" * 500_000 + "@", "a1 " * 200_000, "1.1.1.1 " * 50_000 + "555 123 4567 " * 20_000])
def test_long_runs_take_linear_time(text):
    began = time.monotonic()
    personal_data.proposals(text, personal_data.strict_spans(text))
    assert time.monotonic() - began < 3


def test_estimated_reliability_follows_agreement():
    votes = np.array([[1, 1, 1, -1], [-1, -1, -1, 1], [1, 1, 0, 1], [-1, 0, -1, -1]])
    right = personal_data.estimate(votes, np.array([50, 50, 30, 30]))
    assert right[0] > 0.9 and right[2] > 0.9 and right[1] < 0.1 and right[3] < 0.1


def test_base_score_is_exact_and_known_pairs_score_higher(spark, docs, none, rows):
    found = by_id(bloom_model.score_texts(docs.dropDuplicates(["doc_id"]), F.col("doc_id") % 2 == 0))
    lower = lambda text: [*words_of(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]
    counts: dict = {}
    for i, text in rows:
        for word in lower(text) if i % 2 == 0 else ():
            counts[word] = counts.get(word, 0) + 1
    total = sum(counts.values())
    for i, text in rows:
        own = lower(text)
        score = sum(np.log10((counts.get(w, 0) + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own)
        assert found[i].base_score == pytest.approx(score) and np.isfinite(found[i].score)
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(own), sum(w in counts for w in own), total)
    assert bloom_model.score_texts(none, F.lit(True)).count() == 0
    pairs = spark.createDataFrame([(1, "a b c d " * 50), (2, "a b c d"), (3, "d b a c")], "doc_id long, text string")
    scores = by_id(bloom_model.score_texts(pairs, F.col("doc_id") == 1))
    assert scores[2].base_score == pytest.approx(scores[3].base_score) and scores[2].score > scores[3].score


def test_rare_pairs_count_in_a_large_corpus(spark):
    many = spark.range(10, 100).select(F.col("id").alias("doc_id"), F.expr("repeat('x ', 100000)").alias("text"))
    docs = spark.createDataFrame([(1, "a b c d"), (2, "a b c d"), (3, "d b a c")], "doc_id long, text string").union(many)
    scores = by_id(bloom_model.score_texts(docs, ~F.col("doc_id").isin(2, 3)))
    assert scores[2].train_tokens > 9_000_000
    assert scores[2].base_score == pytest.approx(scores[3].base_score) and scores[2].score > scores[3].score + 1
