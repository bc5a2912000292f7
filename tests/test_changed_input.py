"""Jobs answer for the input as it is now, and keep every play a request asks for."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest

from cadenza.operators.factors import with_own_item
from cadenza.operators.lists import recent_for_requests
from cadenza.plans import catalogue, streams
from cadenza.sources.tables import MissingColumnError

DAY = dt.datetime(2022, 5, 1)


def write_tables(spark, folder, plays):
    """A small made-up catalogue and play log."""
    lists = "track_id long, albums array<long>, artists array<long>, genres array<long>"
    spark.createDataFrame([(1, [1], [1], [5]), (2, [1], [1], [5])], lists).write.mode("overwrite").parquet(
        f"{folder}/tracks.parquet")
    spark.createDataFrame([(1, "track", "a")], "id long, type string, name string").write.mode("overwrite").parquet(
        f"{folder}/catalog_names.parquet")
    rows = [(7, 1 + k % 2, k, DAY, k) for k in range(plays)]
    schema = "user_id long, track_id long, track_seq int, started_at timestamp_ntz, __index_level_0__ long"
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{folder}/interactions.parquet")


@pytest.mark.parametrize("scheme", ["", "file://"])
def test_changed_files_give_new_rows(spark, tmp_path, scheme):
    write_tables(spark, tmp_path, 4)
    assert catalogue.clean_play_log(spark, f"{scheme}{tmp_path}").count() == 4
    write_tables(spark, tmp_path, 9)
    assert catalogue.clean_play_log(spark, f"{scheme}{tmp_path}").count() == 9


def test_clean_catalog_publishes_and_checks_names(spark, tmp_path):
    write_tables(spark, tmp_path / "in", 4)
    spark.conf.set("spark.cadenza.publishUri", f"file://{tmp_path}/out")
    try:
        catalogue.clean_catalog(spark, str(tmp_path / "in"))
        assert spark.read.parquet(f"{tmp_path}/out/items").count() == 2
        assert spark.read.parquet(f"{tmp_path}/out/events").count() == 4
        spark.createDataFrame([(1,)], "id long").write.mode("overwrite").parquet(f"{tmp_path}/in/catalog_names.parquet")
        with pytest.raises(MissingColumnError):
            catalogue.clean_catalog(spark, str(tmp_path / "in"))
    finally:
        spark.conf.unset("spark.cadenza.publishUri")


def test_long_requests_use_all_their_plays(spark):
    plays = spark.createDataFrame([(1, s, s) for s in range(400)] + [(2, s, s) for s in range(5)],
                                  "user_id long, item_id long, seq long")
    wanted = spark.createDataFrame([(1, 150), (1, 3), (2, 10)], "user_id long, k int")
    got = recent_for_requests(plays, wanted).toPandas()
    sizes = got.groupby(["user_id", "k"]).seq.agg(["count", "max"]).to_dict("index")
    assert sizes == {(1, 150): {"count": 150, "max": 399}, (1, 3): {"count": 3, "max": 399},
                     (2, 10): {"count": 5, "max": 4}}


def test_items_stay_in_their_own_neighbour_lists(spark):
    queries = spark.createDataFrame([(i, [1.0, 0.0] if i < 30 else [0.0, 0.0]) for i in range(32)],
                                    "qid long, features array<float>")
    top = spark.createDataFrame([(q, c, 1.0 if q < 30 else 0.0, c + 1) for q in range(32) for c in range(20)],
                                "qid long, code int, score double, rank int")
    got = with_own_item(top, queries, 20).toPandas()
    assert (got.groupby("qid").size() == 20).all()
    own = got[got.code == got.qid].set_index("qid").score
    assert len(own) == 32 and (own[:30] == 1).all() and (own[30:] == 0).all()


def test_streaming_store_goes_on_after_a_stop(spark, data_root, tmp_path):
    source = os.path.join(data_root, "sf0.001", "live_plays.parquet")
    plays = spark.read.parquet(source)
    folder = tmp_path / "in" / "live_plays.parquet"
    plays.where("seq % 2 = 0").coalesce(1).write.parquet(str(folder))
    spark.conf.set("spark.cadenza.streamDir", str(tmp_path / "kept"))
    try:
        streams.recent_plays_state(spark, str(tmp_path / "in"))
        plays.where("seq % 2 = 1").coalesce(1).write.parquet(str(tmp_path / "later"))
        for part in (tmp_path / "later").glob("part-*.parquet"):
            shutil.copy(part, folder)
        resumed = streams.recent_plays_state(spark, str(tmp_path / "in"))
        batches = [p.name for p in (tmp_path / "kept" / "recent-plays" / "table").glob("batch=*")]
        assert sorted(batches) == ["batch=0", "batch=1"]
    finally:
        spark.conf.unset("spark.cadenza.streamDir")
    whole = streams.recent_plays_state(spark, os.path.join(data_root, "sf0.001"))
    assert sorted(map(tuple, resumed.collect())) == sorted(map(tuple, whole.collect()))
