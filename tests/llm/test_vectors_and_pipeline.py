"""Near vectors against brute force, components of graphs, and the corpus pipeline on small tables."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hourwise.llm import vector_forest
from hourwise.llm.components import connected_components
from tests.conftest import data_dir


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(20, 60)] + [(3, 3), (None, 4), (60, 59), (5, 1), (1, 5)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    expected = {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(20, 61)]} | {1: 1, 5: 1}
    assert len(found) == len(expected) and {r.node: r.component for r in found} == expected


def test_near_vectors_against_all_pairs(spark):
    rng = np.random.default_rng(2)
    rows = rng.standard_normal((3000, 16))
    for k in range(0, 2000, 2):
        rows[k + 1] = rows[k] + rng.standard_normal(16) * rng.uniform(0, 0.6)
    rows[2000:2200] = rows[2000] + rng.standard_normal((200, 16)) * 0.1
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    links = unit @ unit.T >= 0.9
    np.fill_diagonal(links, False)
    odd = [(9001, None), (9002, []), (9003, [0.0] * 16), (9004, [float("nan")] * 16), (9005, [None] * 16), (9006, [1.0] * 3), (None, [1.0] * 16)]
    frame = spark.createDataFrame([*((i, x.tolist()) for i, x in enumerate(rows)), *odd], "vec_id long, embedding array<double>")
    found = {r.vec_id: r for r in vector_forest.near_vectors(frame).collect()}
    assert len(found) == 3006
    counts = np.array([found[i].n_links for i in range(3000)])
    assert (counts <= links.sum(axis=1)).all() and counts.sum() >= 0.95 * links.sum()
    assert {found[i].component_id for i in range(2000, 2200)} == {2000}
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i in range(9001, 9007))
    assert vector_forest.near_vectors(frame.where("false")).count() == 0


def test_links_of_a_group_much_larger_than_a_leaf(spark, monkeypatch):
    monkeypatch.setattr(vector_forest, "BLOCK_ROWS", 1000)
    rng = np.random.default_rng(4)
    rows = rng.standard_normal((9000, 16))
    rows[3000:6000] = rows[3000] + rng.standard_normal((3000, 16)) * 0.2
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    links = (unit[3000:6000] @ unit.T >= 0.9).sum(axis=1) - 1
    frame = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(rows)], "vec_id long, embedding array<double>")
    found = {r.vec_id: r for r in vector_forest.near_vectors(frame).collect()}
    assert links.min() > 2000 and [found[i].n_links for i in range(3000, 6000)] == links.tolist()


def test_equal_vectors_go_through_the_forest_once(spark, monkeypatch):
    compare = vector_forest._comparer

    def small_leaves_only(min_cosine):
        run = compare(min_cosine)

        def checked(table):
            assert table.num_rows < 1500
            return run(table)

        return checked

    monkeypatch.setattr(vector_forest, "_comparer", small_leaves_only)
    rng = np.random.default_rng(6)
    rows = rng.standard_normal((3000, 16))
    rows[500:2500] = rows[500]
    rows[2500] = rows[500] * 1.001 + 0.001  # near all the copies
    rows[2600] = rows[2601]
    frame = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(rows)], "vec_id long, embedding array<double>")
    found = {r.vec_id: r for r in vector_forest.near_vectors(frame).collect()}
    assert {(found[i].n_links, found[i].component_id) for i in range(500, 2501)} == {(2000, 500)}
    assert [(found[i].n_links, found[i].component_id, found[i].kept) for i in (2600, 2601)] == [(1, 2600, True), (1, 2600, False)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_pipeline_keeps_columns_and_only_loses_documents(spark, scale):
    source = data_dir(scale)
    docs = before = spark.read.parquet(os.path.join(source, "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES:
        docs, last = corpus_pipeline.stored(stage(spark, docs, source), name), docs
        assert docs.join(last, "doc_id", "left_anti").count() == 0
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == before.columns
    assert 0 < docs.count() < before.count()


def test_pipeline_of_no_documents(spark):
    source = data_dir("sf0.001")
    docs = spark.read.parquet(os.path.join(source, "documents.parquet")).where("false")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, source)
    assert docs.count() == 0


def test_pipeline_judges_every_row_by_itself(spark):
    source = data_dir("sf0.001")
    docs = spark.read.parquet(os.path.join(source, "documents.parquet"))
    good = "The quick survey of river towns was made in spring, and nobody had walked that road before us."
    odd = [
        (None, good, "alone"),
        (None, "Nothing at all is known about the second harbour, which the maps of that time leave out.", "other text"),
        (None, "12 34 56", "no letter"),
        (7, "Seven ships left at dawn with salt, wool and copper for the markets beyond the northern cape.", "id twice"),
        (7, "A letter from the same year tells how the bridge was built and who had paid for its stones.", "id twice, other text"),
        (8, good, "copy"),
    ]
    extra = "n_lines int, n_removed int, kept_text string, runs int, row int, key int, doc string"
    frame = spark.createDataFrame([(i, text, "en", name, len(text), 1, 2, "x", 4, 5, 6, "y") for i, text, name in odd], f"doc_id long, text string, lang string, source string, n_chars long, {extra}")
    for column in frame.columns[5:]:
        docs = docs.withColumn(column, F.lit(None).cast(frame.schema[column].dataType))
    docs = corpus_pipeline.stored(docs.select(*frame.columns).union(frame), "odd_documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, source), name)
        assert docs.columns == frame.columns
    left = docs.where("kept_text = 'x'").collect()
    assert {r.source for r in left} - {"alone", "copy"} == {"other text", "id twice", "id twice, other text"}
    assert len(left) == 4 and all((r.n_lines, r.runs, r.row, r.doc) == (1, 4, 5, "y") for r in left)
