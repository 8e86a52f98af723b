"""Hard negatives and whitened vectors against dense computations."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyspark.llm.negatives import hard_negatives, packed_products
from tallyspark.llm.whitening import whiten

ODD = [(900, 1, None), (901, None, [1] * 6), (902, 1, [1, None, 1, 1, 1, 1]), (903, 1, [1, 2]), (None, 1, [9] * 6)]


@pytest.mark.parametrize("size", [1, 1000, 1 << 20, 1 << 26])
def test_packed_products_are_exact(size):
    random = np.random.default_rng(size)
    anchors, rows = random.integers(-size, size, (5, 64)), random.integers(-size // 2, size + 1, (5000, 64))
    assert (np.array(list(packed_products(anchors, rows))) == anchors @ rows.T).all()


def test_hard_negatives_equal_all_scores(spark):
    random = np.random.default_rng(4)
    vectors = random.integers(-6, 9, (400, 6))
    vectors[100:160] = vectors[99]
    labels = np.where(random.random(400) < 0.4, 0, random.integers(1, 5, 400))
    rows = [(i, int(label), v.tolist()) for i, (label, v) in enumerate(zip(labels, vectors))]
    df = spark.createDataFrame([(*r, 0) for r in rows + ODD], "vec_id long, label int, vector array<long>, rank int")
    found = hard_negatives(df, F.col("vec_id") % 10 == 0, block_rows=90, slice_rows=15)
    scores, want = vectors @ vectors.T, []
    for a in range(0, 400, 10):
        best = np.lexsort((np.arange(400), -scores[a])).tolist()
        for p in [i for i in best if labels[i] == labels[a] and i != a][:5]:
            limit = scores[a, p]
            near = [i for i in best if labels[i] != labels[a] and 30 * limit <= 100 * scores[a, i] <= 90 * limit][:10]
            want += [(a, p, rank, i, limit, scores[a, i]) for rank, i in enumerate(near, 1)]
    assert sorted(map(tuple, found.collect())) == sorted(want) and want
    assert hard_negatives(df.limit(0), F.lit(True)).isEmpty()


def test_whitened_vectors_equal_a_dense_decomposition(spark):
    random = np.random.default_rng(2)
    vectors = (random.standard_normal((700, 12)) * np.linspace(300, 20, 12) + 100_000).astype(int)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(i, v, "x") for i, _, v in ODD[:4]]
    found = whiten(spark.createDataFrame(rows, "vec_id long, vector array<long>, n string").repartition(5), 4).collect()
    assert len(found) == 2800 and {r.n for r in found} == {700}
    values, axes = np.linalg.eigh(np.cov(vectors.T, bias=True))
    whitened = np.zeros((700, 4))
    for r in found:
        whitened[r.vec_id, r.component - 1] = r.whitened
        assert r.deviation == ((700 * vectors[r.vec_id] - vectors.sum(0)) ** 2).sum()
        assert abs(r.explained - values[-r.component] / values.sum()) < 1e-12 and r.identity_error < 1e-9
    want = (vectors - vectors.mean(0)) @ axes[:, :-5:-1] / np.sqrt(values[:-5:-1])
    assert np.allclose(whitened, want * np.sign((whitened * want).sum(0)), atol=1e-9)


def test_whitening_finds_equal_components_and_stops_where_there_is_no_more(spark):
    # Each of three directions has the same spread, the fourth has none.
    rows = [(i, v) for i, v in enumerate([[s * (i == j) for i in range(3)] + [7] for j in range(3) for s in (-10, 10)])]
    found = whiten(spark.createDataFrame(rows, "vec_id long, vector array<long>")).collect()
    assert {r.component for r in found} == {1, 2, 3} and max(r.identity_error for r in found) < 1e-12
    assert whiten(spark.createDataFrame([(1, [2, 3])] * 3, "vec_id long, vector array<long>")).isEmpty()
    assert whiten(spark.createDataFrame([], "vec_id long, vector array<long>")).isEmpty()
