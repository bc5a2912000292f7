"""Pairs counted and added inside tasks: equal to brute force, and no pair becomes a shuffled row."""

from __future__ import annotations

import contextlib
import io
import random
from collections import Counter, defaultdict
from math import sqrt

import pytest
from pyspark.sql import functions as F

from cadenza.operators import blocks, content, features
from cadenza.operators.topk import rank_per_group


@pytest.fixture(scope="module")
def plays():
    """Invented histories: 60 listeners with up to 25 plays of 40 tracks, track 1 played by nearly all."""
    rng = random.Random(7)
    rows = [(user, 1 if n == 0 and user % 10 else rng.randint(1, 40)) for user in range(60) for n in range(rng.randint(1, 25))]
    return [(user, item, item - 1) for user, item in rows]


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("entries, most", [(1 << 26, 1 << 22), (1 << 26, 50), (200, 50)])
def test_shared_listeners(spark, plays, entries, most):
    listeners = defaultdict(set)
    for user, item, _ in plays:
        listeners[item].add(user)
    history = spark.createDataFrame(plays, "user_id bigint, item_id bigint, item_code int")
    found = defaultdict(dict)
    for r in blocks.shared_users(history, 5, entries, most).collect():
        found[r.item_id][r.similar_item_id] = (r.together, r.product)
    for i, users in listeners.items():
        both = {j: (len(users & other), len(users) * len(other)) for j, other in listeners.items() if j != i and users & other}
        best = sorted(both, key=lambda j: (-round(both[j][0] / sqrt(both[j][1]), 9), j))[:5]
        # Tracks with very many listeners return all others; the five best are among them.
        assert {j: both[j] for j in best}.items() <= found[i].items()
        assert all(both[j] == pair for j, pair in found[i].items())


def test_shared_listeners_are_not_joined_as_rows(spark, plays):
    history = spark.createDataFrame(plays, "user_id bigint, item_id bigint, item_code int")
    assert "Join" not in plan(content.colistened(history, 5))


@pytest.mark.parametrize("most", [1 << 22, 30])
def test_sums_over_neighbours(spark, plays, most):
    rng = random.Random(8)
    near = {i: {j: rng.randint(1, 8) / 4 for j in rng.sample(range(1, 60), 6)} for i in range(1, 38)}
    counts, seen, sums = Counter((u, i) for u, i, _ in plays), defaultdict(set), defaultdict(Counter)
    for (u, i), n in counts.items():
        seen[u].add(i)
        for j, sim in near.get(i, {}).items():
            sums[u][j] += n * sim
    expected = {(u, j, s, rank) for u in sums for rank, (j, s) in enumerate(
        sorted(((j, s) for j, s in sums[u].items() if j not in seen[u]), key=lambda x: (-x[1], x[0]))[:7], 1)}
    got = blocks.best_by_neighbors(
        spark.createDataFrame([(u, i, n) for (u, i), n in counts.items()], "user_id bigint, key bigint, plays bigint"),
        spark.createDataFrame([(i, j, s) for i in near for j, s in near[i].items()], "key bigint, neighbor_id bigint, sim double"),
        spark.createDataFrame([r[:2] for r in plays], "user_id bigint, item_id bigint"), 7, most)
    assert {tuple(r) for r in got.collect()} == expected


def test_sums_over_neighbours_are_not_grouped_as_rows(spark, plays):
    history = spark.createDataFrame([r[:2] for r in plays], "user_id bigint, item_id bigint")
    near = spark.createDataFrame([(1, 2, 0.5)], "item_id bigint, neighbor_id bigint, sim double")
    counts = history.groupBy("user_id", "item_id").count().withColumnRenamed("count", "plays")
    assert "FlatMapCoGroupsInArrow" in plan(content.recommend_from_neighbors(counts, near, history, 7))


def test_neighbours_of_genre_lists_form_no_pairs_as_rows(spark):
    rng = random.Random(5)
    rows = [(n, [rng.randint(1, 9) for _ in range(rng.randint(1, 4))]) for n in range(400)]
    items = spark.createDataFrame(rows, "item_id bigint, genres array<bigint>")
    weights = content.bm25_weights(features.item_tag_matrix(items), items)
    table, entries = content.signature_vectors(items, weights, 10)
    found = content.signature_neighbors(table, entries, 10)
    assert "FlatMapCoGroupsInArrow" in plan(found)
    whole = sorted(tuple(map(str, r)) for r in found.collect())
    vectors = entries.groupBy("sig").agg(F.collect_list("genre_id").alias("tags"), F.collect_list(F.abs("weight")).alias("weights"))
    parts = blocks.closest_groups(vectors.join(table.withColumnRenamed("first_ids", "ids"), "sig"), 10, 40, ids_at_once=50)
    best = rank_per_group(parts.withColumn("sim", F.round("sim", 9)), "sig", [F.col("sim").desc(), F.col("neighbor_id").asc()], k=10)
    assert sorted(tuple(map(str, r)) for r in best.collect()) == whole
