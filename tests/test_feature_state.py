"""Feature tables brought forward day by day equal those of a single run over all plays."""

from __future__ import annotations

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from cadenza.operators import features, split
from cadenza.plans.catalogue import merge_live_plays
from cadenza.plans.features import update_feature_tables
from cadenza.streaming import feature_state

SCHEMA = "user_id long, item_id long, track_seq int, started_at timestamp_ntz"


def rounded(table):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in table.collect())


def test_any_order_of_days_gives_the_same_tables(spark, tmp_path, monkeypatch):
    rng, plays = random.Random(5), []
    for user in range(40):          # invented plays; some users have too few, some more than the cap
        for seq in range(rng.choice([2, 4, 6, 15, 30])):
            day = None if rng.random() < 0.05 else dt.datetime(2022, 3, 1) + dt.timedelta(days=rng.randrange(9))
            plays.append((user, rng.randrange(12), seq, day))
    table = spark.createDataFrame(plays, SCHEMA)
    history = split.active_history(table, 10, 5)
    want = rounded(features.item_features(history, history.select(F.max("started_at")).scalar()))
    batches = [table.where(F.pmod("track_seq", F.lit(4)) == k) for k in range(4)]
    monkeypatch.setattr(feature_state, "SNAPSHOT_EVERY", 3)
    for n, order in enumerate(([0, 1, 2, 3], [3, 1, 0, 2])):
        folder = str(tmp_path / str(n))
        for k in order:
            feature_state.add_plays(batches[k], f"part {k}", folder, 10, 5)
        feature_state.add_plays(batches[0], "part 0", folder, 10, 5)            # skipped
        feature_state.add_plays(batches[1], "part 1 again", folder, 10, 5)      # changes nothing
        assert rounded(feature_state.track_features(feature_state.track_days(spark, folder))) == want
        kept = feature_state.stored_history(spark, folder)
        assert kept.count() == history.count() and kept.exceptAll(history.select(*feature_state.HISTORY)).isEmpty()


def test_nightly_update_equals_a_single_run(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    got = rounded(update_feature_tables(spark, folder))
    history = split.active_history(merge_live_plays(spark, folder), 100, 5)
    assert got and got == rounded(features.item_features(history, history.select(F.max("started_at")).scalar()))
