"""Hard negatives against a brute-force search over all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplake.llm import hard_negatives as mining

SCHEMA = "id long, label int, vector array<long>, size string"


def brute_force(rows, is_anchor, positives=5, negatives=5, percent=80):
    rows = [r for r in rows if None not in r[:3]]
    out = []
    for anchor, label, vector, _ in (r for r in rows if is_anchor(r[0])):
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for i, other, v, _ in rows if i != anchor and len(v) == len(vector))
        for high, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fit = [(s, i) for s, i, other in scored if other != label and percent * -high <= 100 * -s <= 100 * -high]
            out += [(anchor, positive, rank, i, -high, -s) for rank, (s, i) in enumerate(fit[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("shape", [(1, 1, 1), (33, 64, 70), (129, 65, 131), (200, 7, 50)])
def test_product_is_exact(shape):
    draw = np.random.default_rng(1)
    a, b = draw.integers(-2**24, 2**24, shape[:2]), draw.integers(-2**24, 2**24, shape[1:])
    assert (mining.product(a, b) == a @ b).all()


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(mining, "ANCHOR_BLOCK", 20)
    monkeypatch.setattr(mining, "ROW_BLOCK", 100)
    monkeypatch.setattr(mining, "TILE", 16)
    draw = np.random.default_rng(2)
    rows = [(i, int(draw.integers(0, 3)), [int(x) for x in draw.integers(-3, 6, 6)], "x") for i in range(400)]
    rows += [(400 + i, i % 2, [2, 2, 2, 2, 2, 2], "x") for i in range(100)]  # equal vectors: many ties
    rows += [(600, None, [1] * 6, "x"), (601, 1, None, "x"), (602, 1, [5, 5], "x"), (603, 2, [4, 4], "x"), (609, 1, [], "x"), (None, 1, [1] * 6, "x")]
    vectors = spark.createDataFrame(rows, SCHEMA)
    found = mining.hard_negatives(vectors, F.col("id") % 3 == 0)
    expected = brute_force(rows, lambda i: i % 3 == 0)
    assert len(expected) > 1000
    assert sorted(map(tuple, found.collect())) == expected


def test_repeated_rows_count_once(spark):
    rows = [(0, 1, [3, 3], "x")] * 3 + [(1, 1, [2, 2], "x"), (2, 2, [2, 2], "x"), (2, 2, [2, 2], "y")]
    found = mining.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("id") == 0).collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 2, 12, 12)]


def test_empty_table_and_scores_beyond_bounds(spark):
    assert mining.hard_negatives(spark.createDataFrame([], SCHEMA), F.col("id") == 0).collect() == []
    huge = spark.createDataFrame([(0, 1, [2**62], "x")], SCHEMA)
    with pytest.raises(ValueError, match="scale the vectors down"):
        mining.hard_negatives(huge, F.col("id") == 0)
