"""The dataset manifest, the filter audit and the change of shards against plain, slow versions.

All texts and labels here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from hourwise.llm import filter_audit, merkle, queries, resharding

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, name string, rank int, mask int, size string, shard int"


@pytest.fixture(scope="module")
def documents():
    rng = random.Random(11)
    texts = [None, "", " \n ", "SHOUT " * 60, "a b c " * 20, "price $5 & more", "漢字 é 😀"] * 3
    words = [f"{a}{b}" for a in "bdgklmnprst" for b in ("a", "en", "io", "ust", "É", "Q")]
    texts += [" ".join(rng.choices(words, k=rng.choice([5, 49, 50, 80, 300]))) for _ in range(560)]
    texts += rng.choices(texts, k=80) + ["x " * 40_000]
    sources = [None, "", "a", "é", "b", "crawl", "crawl", "crawl", "crawl"]
    ids = rng.sample(range(5000), len(texts))
    out = [(i, t, rng.choice(["en", None]), rng.choice(sources), None if t is None else len(t)) for i, t in zip(ids, texts)]
    out[0] = (*out[0][:3], "lone", None)
    return out


@pytest.fixture(scope="module")
def folder(spark, documents, tmp_path_factory):
    """A source folder with the documents in three files, and labels of some of them."""
    path = str(tmp_path_factory.mktemp("documents"))
    extra = ("n", 1, 2, "s", 3)
    spark.createDataFrame([(*row, *extra) for row in documents], SCHEMA).repartition(3).write.parquet(f"{path}/documents.parquet")
    labels = [(row[0], k % 2, int(k % 3 == 0)) for k, row in enumerate(documents) if k % 4]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes):
    """(root, proof of each node) as lists of (siblings to the left, to the right)."""
    at, proofs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        runs = [nodes[k : k + 16] for k in range(0, len(nodes), 16)]
        for leaf, k in enumerate(at):
            run, digit = runs[k // 16], k % 16
            proofs[leaf].append((run[:digit], run[digit + 1 :]))
        at, nodes = [k // 16 for k in at], [sha(*run) for run in runs]
    return nodes[0], proofs


def test_proofs_equal_those_of_a_plain_tree(spark, documents, folder):
    def leaf(row, text):
        values = (row[0], row[3], row[2], row[4], text)
        return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    groups = {}
    for row in sorted(documents, key=lambda row: row[0]):
        groups.setdefault(row[3], []).append(row)
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = {name: plain_tree([leaf(row, row[1]) for row in groups[name]]) for name in names}
    root, above = plain_tree([trees[name][0] for name in names])
    expected = {}
    for name, upper in zip(names, above):
        for row, own in zip(groups[name], trees[name][1]):
            lower = row[1] and re.sub("[A-Z]", lambda m: m[0].lower(), row[1])
            told = leaf(row, lower if zlib.crc32(str(row[0]).encode()) % 5 == 0 else row[1])
            at, seen = told, []
            for left, right in own + upper:
                at, seen = sha(*left, at, *right), seen + left + right
            expected[row[0]] = (leaf(row, row[1]), trees[name][0], root, sha(*seen), at, at == root)
    found = {row[0]: tuple(row)[1:] for row in queries.prove_documents(spark, folder).collect()}
    assert found == expected and {x[-1] for x in expected.values()} == {True, False}


def test_proofs_of_a_few_leaves_and_of_none(spark, documents):
    rows = spark.createDataFrame([(k, f"={k % 3}", sha(str(k % 40))) for k in range(900)] + [(None, "", sha("x"))] * 2, "id long, name string, digest string")
    manifest = merkle.build(rows, ["id"])
    wanted = manifest.leaves.where("id in (7, 300, 899) or id is null")
    found = merkle.prove(manifest, wanted.select("id", "name", "rank", "digest"))
    found = found.select("id", F.col("digest") == F.col("leaf"), merkle.folded(F.col("leaf"), F.col("path")) == F.col("root")).collect()
    assert sorted(map(tuple, found), key=str) == sorted([(7, True, True), (300, True, True), (899, True, True), (None, True, True), (None, True, True)], key=str)
    empty = merkle.build(rows.where("false"), ["id"])
    assert merkle.prove(empty, empty.leaves.select("id", "name", "rank")).count() == 0


def test_every_order_equals_applying_the_filters(spark, documents, folder):
    labels = {row[0]: (k % 2, int(k % 3 == 0)) for k, row in enumerate(documents) if k % 4}
    first, rows = {}, []
    for i, text, _, source, _ in sorted(documents, key=lambda row: row[0]):
        text = text or ""
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
        fails = "A" * (len(words) < 50) + "B" * (100 * len(set(words)) < 65 * len(words))
        fails += "C" * (100 * len(re.findall("[A-Z]", text)) > 5 * len(text)) + "D" * bool(re.search("[#$%&*|]", text))
        fails += "E" * (first.setdefault(text, i) != i)
        rows.append((source or "", fails, *labels.get(i, (0, 0))))
    expected, totals = {}, {}
    for part in {row[0] for row in rows}:
        for order in map("".join, itertools.permutations("ABCDE")):
            left = [row for row in rows if row[0] == part]
            everyone = left
            for step, name in enumerate(order, 1):
                gone, left = [r for r in left if name in r[1]], [r for r in left if name not in r[1]]
                failing = sum(name in r[1] for r in everyone)
                totals[part, name] = totals.get((part, name), 0) + len(gone)
                expected[part, order, step] = (len(left), len(gone), failing - len(gone), sum(r[1] == name for r in everyone), sum(r[2] for r in gone), sum(r[3] for r in gone))
    found = queries.audit_filters(spark, folder).collect()
    assert len(found) == len(expected)
    for row in found:
        assert tuple(row)[3:] == (*expected[tuple(row)[:3]], totals[row.part, row.filter_order[row.step - 1]])
    assert filter_audit.interactions(filter_audit.masks(spark.read.parquet(f"{folder}/documents.parquet").where("false"), spark.read.parquet(f"{folder}/labels.parquet"))).count() == 0


def test_shards_are_even_and_complete(spark, documents, folder):
    found = {row.doc_id: row for row in queries.shard_documents(spark, folder).collect()}
    assert {i: (r.size, r.text_crc32, r.law, r.grown_shard) for i, r in found.items()} == {
        i: (len((text or "").encode()) + 16, zlib.crc32((text or "").encode()), "bytes", None) for i, text, *_ in documents
    }
    shards = {}
    for row in sorted(found.values(), key=lambda row: row.slot):
        shards.setdefault(row.shard, []).append(row)
    assert sorted(shards) == list(range(40))
    assert all([row.slot for row in own] == list(range(len(own))) for own in shards.values())
    sizes = sorted(sum(row.size for row in own) for own in shards.values())
    assert sizes[-1] == 80_016 and sizes[-2] - sizes[0] <= 0.02 * sizes[0]  # one document fills a shard alone


def test_few_bytes_move(spark):
    rng = random.Random(2)
    blocks = [(at, rng.randint(1, 50)) for at in range(6) for _ in range(300 * (at + 1))]
    to, sizes = resharding.plan(blocks, 8), [0] * 8
    for (_, size), shard in zip(blocks, to):
        sizes[shard] += size
    share = sum(sizes) / 8
    assert max(sizes) - min(sizes) <= 50
    leaving = sum(max(0, sum(s for a, s in blocks if a == at) - share) for at in range(6))
    assert leaving <= sum(size for (at, size), shard in zip(blocks, to) if at != shard) <= leaving + 6 * 50
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"), (F.col("id") % 4).alias("at"))
    again = resharding.reshard(docs, F.col("at"), 4)
    assert again.where("was != shard").count() == 0 and again.groupBy("shard").agg(F.max("slot")).where("`max(slot)` = 999").count() == 4
    assert resharding.reshard(docs.where("false"), F.col("at"), 4).count() == 0
