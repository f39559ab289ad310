"""Hard negatives against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from stockwatch.llm.hard_negatives import PackedProducts, hard_negatives

VECTOR = "vec_id long, embedding array<float>, label int, score int, rank int"


@pytest.mark.parametrize("high", [0, 1, 200, 40_000, 10_000_000])
def test_packed_products_are_exact(high):
    rng = np.random.default_rng(high)
    anchors, candidates = rng.integers(-high, high + 1, (7, 24)), rng.integers(-high, high + 1, (23, 24))
    candidates[0], anchors[0] = high, -high
    assert (PackedProducts(candidates, -high, high).scores(anchors) == anchors @ candidates.T).all()


def _expected(rows):
    rows = {i: (label, np.floor(256 * np.array(list(x) + [0.0] * (6 - len(x))))) for i, x, label, *_ in rows}
    for a in (i for i in rows if i % 10 == 0):
        score = {i: int(rows[a][1] @ x) for i, (_, x) in rows.items()}
        order = sorted(rows, key=lambda i: (-score[i], i))
        for p in [i for i in order if i != a and rows[i][0] == rows[a][0]][:5]:
            inside = [i for i in order if rows[i][0] != rows[a][0] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            yield from ((a, p, k + 1, n, score[p], score[n]) for k, n in enumerate(inside[:10]))


def test_hard_negatives_against_all_pairs(spark):
    rng = random.Random(4)
    rows = [(i, [rng.choice((-0.3, 0.1, 0.2, 0.55)) for _ in range(6)], rng.randrange(4) % 3, 1, 1) for i in range(-40, 360)]
    rows[7] = (rows[7][0], rows[7][1][:4], rows[7][2], 1, 1)
    odd = [(1000, None, 1, 1, 1), (1010, [0.5] * 6, None, 1, 1), (1020, [0.5, None] * 3, 1, 1, 1), (1030, [float("nan")] * 6, 1, 1, 1),
           (1040, [float("-inf")] * 6, 1, 1, 1), (None, [0.5] * 6, 1, 1, 1), rows[3], rows[3], rows[50]]
    vectors = spark.createDataFrame(rows + odd, VECTOR).repartition(7)
    expected = sorted(_expected(rows))
    assert len(expected) > 500
    for per_block in (16_384, 9):
        assert sorted(map(tuple, hard_negatives(vectors, F.col("vec_id") % 10 == 0, per_block).collect())) == expected


def test_vectors_without_pairs(spark):
    for rows in ([], [(10, [0.5], 1, 1, 1)], [(10, [], 1, 1, 1), (11, [], 1, 1, 1)], [(10, [0.5], 1, 1, 1), (11, [0.4], 2, 1, 1)]):
        assert hard_negatives(spark.createDataFrame(rows, VECTOR), F.col("vec_id") % 10 == 0).count() == 0
