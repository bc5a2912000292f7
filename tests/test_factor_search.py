"""The blocked product finds the same best items as a full sort, whatever the tiles."""

from __future__ import annotations

import numpy as np
import pytest

from cadenza.operators import factors


@pytest.mark.parametrize("k", [3, 20])
def test_search_in_tiles_equals_a_full_sort(monkeypatch, k):
    monkeypatch.setattr(factors, "COLUMNS", 16)
    rng = np.random.default_rng(3)
    items, queries = rng.integers(-2, 3, (150, 4)).astype(float), rng.normal(size=(9, 4)).round(1)     # many equal scores
    queries[0] = 0
    skip_rows, skip_cols = np.repeat(np.arange(9), 5), np.concatenate([rng.choice(150, 5, False) for _ in range(9)])
    rows, cols, scores = factors._search(queries, items, skip_rows, skip_cols, k)
    for q in range(9):
        left = np.setdiff1d(np.arange(150), skip_cols[skip_rows == q])
        exact = np.round(items @ queries[q], 9)
        best = left[np.lexsort((left, -exact[left]))][:k]
        assert cols[rows == q].tolist() == best.tolist()
        np.testing.assert_allclose(scores[rows == q], exact[best], atol=2e-9)


def test_close_scores_are_told_apart_in_double_precision(monkeypatch):
    monkeypatch.setattr(factors, "COLUMNS", 64)
    rng = np.random.default_rng(5)
    queries = rng.normal(size=(300, 8))     # more than are searched at a time
    items = rng.normal(size=8) + rng.integers(0, 50, (1000, 8)) * 1e-8      # equal in single precision
    products = []
    monkeypatch.setattr(factors.np, "round", lambda x, places, plain=np.round: products.append(x.size) or plain(x, places))
    none = np.zeros(0, np.int64)
    rows, cols, _ = factors._search(queries, items, none, none, 5)
    exact = (queries @ items.T).round(9)
    for q in range(300):
        assert cols[rows == q].tolist() == np.lexsort((np.arange(1000), -exact[q]))[:5].tolist()
    products.clear()
    spread = rng.normal(size=(1000, 8))
    factors._search(queries, spread, none, none, 5)
    assert sum(products) < queries.shape[0] * 1000 / 5      # the others were left out in single precision


def test_the_fit_has_one_block_per_core_at_most(spark, monkeypatch):
    asked = {}

    class Recorded(factors.ALS):
        def __init__(self, **settings):
            asked.update(settings)
            super().__init__(**settings)

    monkeypatch.setattr(factors, "ALS", Recorded)
    spark.conf.set("spark.sql.shuffle.partitions", "48")
    try:
        counts = spark.createDataFrame([(n % 5, n % 7, 1 + n % 3) for n in range(35)], "user_code int, item_code int, plays long")
        factors.fit_als(counts, rank=2, iterations=1)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert asked["numUserBlocks"] == asked["numItemBlocks"] == spark.sparkContext.defaultParallelism
