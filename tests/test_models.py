"""Laws of the model-based jobs, whose exact values depend on the fit."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from cadenza.operators import factors as factor_steps
from cadenza.plans import factors
from cadenza.plans.features import user_item_counts
from cadenza.plans.stages import stages_for


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_als_candidates_are_unseen_clean_and_bounded(spark, small):
    st = stages_for(spark, small)
    cands = factors.als_personal_candidates(spark, small)
    rows = cands.collect()
    assert rows
    assert all(math.isfinite(r.score) for r in rows)
    per_user = cands.groupBy("user_id").count()
    assert per_user.agg(F.max("count")).first()[0] <= 30
    assert cands.select("user_id", "item_id").distinct().count() == len(rows)
    assert cands.join(st.history(), ["user_id", "item_id"], "left_semi").isEmpty()
    assert cands.join(st.clean_tracks(), "item_id", "left_anti").isEmpty()
    users = {r.user_id for r in st.history().select("user_id").distinct().collect()}
    assert {r.user_id for r in per_user.collect()} == users


def test_similar_tracks_laws(spark, small):
    st = stages_for(spark, small)
    sim = factors.als_similar_tracks(spark, small)
    assert sim.groupBy("item_id").count().agg(F.max("count")).first()[0] <= 20
    bounds = sim.agg(F.min("score"), F.max("score")).first()
    assert -1.0 - 1e-6 <= bounds[0] and bounds[1] <= 1.0 + 1e-6
    with_factor = (st.item_codes().join(factors.item_factors(spark, small), "code")
                   .where(F.aggregate("features", F.lit(0.0), lambda a, x: a + F.abs(x)) > 0)
                   .select(F.col("id").alias("item_id")))
    firsts = sim.where("rank = 1").join(with_factor, "item_id", "left_semi").collect()
    assert firsts and all(r.similar_item_id == r.item_id and abs(r.score - 1.0) < 1e-5 for r in firsts)
    assert sim.select("item_id").distinct().count() == st.clean_tracks().count()


def test_folding_in_the_training_plays_gives_the_fitted_factors(spark, small):
    st = stages_for(spark, small)
    counts = user_item_counts(spark, small)
    found = factor_steps.fold_in(counts, factors.item_factors(spark, small), factors.RANK,
                                 factors.fit_penalty(spark, small).first()[0])
    fitted = factors.named_users(factors.user_factors(spark, small), st.user_codes()).withColumnRenamed("features", "f")
    rows = found.join(fitted, "user_id").collect()
    assert len(rows) == fitted.count() > 0
    assert max(abs(a - b) for r in rows for a, b in zip(r.features, r.f)) < 1e-4


def _planted_tables(folder: str) -> None:
    """Made-up catalogue and play log for the test: 200 users and 200 tracks in four taste
    groups; each user plays 30 distinct tracks, 27 from their own group, dated so that 20
    fall in training, 5 in the label period and 5 in the holdout."""
    import datetime as dt

    import numpy as np
    import pyarrow as pa
    import pyarrow.parquet as pq

    rng = np.random.default_rng(42)
    os.makedirs(folder, exist_ok=True)
    tracks = pa.table({
        "track_id": pa.array(range(1, 201), pa.int64()),
        "albums": pa.array([[1000 + t] for t in range(1, 201)], pa.list_(pa.int64())),
        "artists": pa.array([[2000 + t % 40] for t in range(1, 201)], pa.list_(pa.int64())),
        "genres": pa.array([[1 + (t - 1) // 50] for t in range(1, 201)], pa.list_(pa.int64())),
    })
    pq.write_table(tracks, os.path.join(folder, "tracks.parquet"))
    days = ([dt.datetime(2022, 11, 1) + dt.timedelta(days=i) for i in range(20)]
            + [dt.datetime(2022, 12, 17) + dt.timedelta(days=i) for i in range(5)]
            + [dt.datetime(2022, 12, 24) + dt.timedelta(days=i) for i in range(5)])
    users, items, seqs, times = [], [], [], []
    for u in range(1, 201):
        group = (u - 1) % 4
        own = rng.choice(np.arange(1 + 50 * group, 51 + 50 * group), 27, replace=False)
        other = rng.choice([t for t in range(1, 201) if (t - 1) // 50 != group], 3, replace=False)
        picks = rng.permutation(np.concatenate([own, other]))
        for i, (item, when) in enumerate(zip(picks, days)):
            users.append(u)
            items.append(int(item))
            seqs.append(i + 1)
            times.append(when)
    plays = pa.table({
        "user_id": pa.array(users, pa.int64()), "track_id": pa.array(items, pa.int64()),
        "track_seq": pa.array(seqs, pa.int32()), "started_at": pa.array(times, pa.timestamp("us")),
        "__index_level_0__": pa.array(range(len(users)), pa.int64()),
    })
    pq.write_table(plays, os.path.join(folder, "interactions.parquet"))
