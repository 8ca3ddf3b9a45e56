"""How many near pairs still share a leaf when a forest is deep, and how large leaves get."""

from __future__ import annotations

import numpy as np

from hourwise.llm import vector_forest


def near_pairs(random, n, size, cosine):
    """Two matrices of unit rows; each row has the given cosine with its partner."""
    left = vector_forest._unit(random.standard_normal((n, size)))
    other = random.standard_normal((n, size))
    other = vector_forest._unit(other - (other * left).sum(axis=1, keepdims=True) * left)
    return left, cosine * left + np.sqrt(1 - cosine**2) * other


def test_near_pairs_share_a_leaf_at_full_depth():
    random = np.random.default_rng(3)
    left, right = near_pairs(random, 2000, 64, 0.9)
    sample = vector_forest._unit(random.standard_normal((vector_forest.SAMPLE_ROWS, 64)))
    forest = vector_forest._Forest(sample, rows=20_000_000)
    assert forest.depth == 12
    places = [set(zip(*(x.tolist() for x in forest.leaves(own)))) for own in (left, right)]
    assert len({row for row, _ in places[0] & places[1]}) >= 0.97 * len(left)


def test_large_leaves_are_split_on_without_parting_near_pairs():
    random = np.random.default_rng(4)
    left, right = near_pairs(random, 6000, 64, 0.9)
    unit, shared = np.concatenate([left, right]), np.zeros(len(left), bool)
    for _ in range(vector_forest.TREES):
        seen = np.zeros(len(unit), bool)
        for rows in vector_forest._small_leaves(unit, random):
            assert len(rows) <= vector_forest.MOST_LEAF_ROWS
            here = np.zeros(len(unit), bool)
            here[rows] = seen[rows] = True
            shared |= here[: len(left)] & here[len(left) :]
        assert seen.all()
    assert shared.mean() >= 0.97


def test_a_leaf_that_no_split_can_part_stays_whole():
    unit = np.tile(vector_forest._unit(np.ones((1, 8))), (3000, 1))
    assert [len(rows) for rows in vector_forest._small_leaves(unit, np.random.default_rng(1))] == [3000]
