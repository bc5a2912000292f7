"""The streaming jobs equal their batch forms for any micro-batch split and across a
stop and restart from the checkpoint."""

from __future__ import annotations

import os
import posixpath

import pyarrow.parquet as pq

from cadenza.operators import lists
from cadenza.plans.streams import live_play_stream
from cadenza.session import new_run_dir
from cadenza.sources.tables import read_raw
from cadenza.streaming import daily_chart, recent_plays, refresh


def _split_into_files(spark, data_dir, folder, parts=5):
    """Write the live plays as ``parts`` files plus a file of redelivered posts."""
    table = read_raw(spark, data_dir, "live_plays").toArrow()
    os.makedirs(folder, exist_ok=True)
    n = table.num_rows
    bounds = [n * i // parts for i in range(parts + 1)]
    names = []
    for i in range(parts):
        name = os.path.join(folder, f"part-{i}.parquet")
        pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]), name)
        names.append(name)
    # Redelivered copies of early posts, arriving last.
    name = os.path.join(folder, f"part-{parts}.parquet")
    pq.write_table(table.slice(0, min(25, n)), name)
    names.append(name)
    return names


def _stage_files(names, folder, upto):
    os.makedirs(folder, exist_ok=True)
    for src in names[:upto]:
        dst = os.path.join(folder, os.path.basename(src))
        if not os.path.exists(dst):
            pq.write_table(pq.read_table(src), dst)


def test_recent_plays_store_equals_batch_across_restart(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    run = new_run_dir(spark, "test-stream")
    files = _split_into_files(spark, data_dir, posixpath.join(run, "all"))
    watched = posixpath.join(run, "watched")
    table, ckpt = posixpath.join(run, "table"), posixpath.join(run, "ckpt")
    _stage_files(files, watched, 3)
    recent_plays.run_recent_plays(spark, live_play_stream(spark, watched, 1), table, ckpt)
    _stage_files(files, watched, len(files))
    got = recent_plays.run_recent_plays(spark, live_play_stream(spark, watched, 2), table, ckpt)
    plays = lists.dedup_live_plays(read_raw(spark, data_dir, "live_plays"))
    expected = lists.recent_events(plays, 11, 11).select("user_id", "pos", "item_id", "seq")
    assert sorted(got.collect()) == sorted(expected.collect())


def test_refreshed_lists_equal_batch_lists(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    run = new_run_dir(spark, "test-refresh")
    files = _split_into_files(spark, data_dir, posixpath.join(run, "all"), parts=3)
    watched = posixpath.join(run, "watched")
    _stage_files(files, watched, len(files))
    similar = read_raw(spark, data_dir, "served_similar")
    personal = read_raw(spark, data_dir, "served_recs")
    popular = spark.createDataFrame([(1000 + i, i + 1) for i in range(20)], "item_id bigint, rank int")
    got = refresh.run_refresh(spark, live_play_stream(spark, watched, 1), similar, personal, popular,
                              posixpath.join(run, "table"), posixpath.join(run, "ckpt"))
    plays = lists.dedup_live_plays(read_raw(spark, data_dir, "live_plays"))
    recent = lists.recent_events(plays, 11, 11)
    expected = refresh.blended_for_users(recent, similar, personal, popular)
    assert sorted(got.select("user_id", "rank", "item_id").collect()) == sorted(expected.collect())
    users_with_plays = {r.user_id for r in plays.select("user_id").distinct().collect()}
    assert {r.user_id for r in got.select("user_id").distinct().collect()} <= users_with_plays


def test_served_table_reads_from_its_last_whole_version(spark, tmp_path):
    table = str(tmp_path / "served")
    rows = lambda *pairs: spark.createDataFrame(pairs, "user_id long, item_id long")
    batches = [rows((1, 10), (1, 11), (2, 20)), rows((2, 21)), rows((3, 30)), rows((1, 12))]
    for number, changed in enumerate(batches):
        recent_plays.upsert_batch(changed, table, number, every=2)
    recent_plays.upsert_batch(batches[2], table, 2, every=2)    # a repeated batch changes nothing
    assert sorted(map(tuple, recent_plays.read_served(spark, table, every=2).collect())) == [(1, 12), (2, 21), (3, 30)]
    whole = spark.read.parquet(table).where("batch = 2").select("user_id", "item_id")
    assert sorted(map(tuple, whole.collect())) == [(1, 10), (1, 11), (2, 21), (3, 30)]


def test_daily_chart_goes_on_after_a_stop(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    run = new_run_dir(spark, "test-chart")
    files = _split_into_files(spark, data_dir, posixpath.join(run, "all"), parts=3)
    tracks = read_raw(spark, data_dir, "live_plays").select("item_id").distinct().where("item_id % 3 > 0")
    watched = posixpath.join(run, "watched")
    for upto in (1, len(files)):
        _stage_files(files, watched, upto)
        got = daily_chart.run_daily_chart(spark, live_play_stream(spark, watched, 1), tracks,
                                          posixpath.join(run, "table"), posixpath.join(run, "ckpt"), size=5)
    counts = {}
    for r in lists.dedup_live_plays(read_raw(spark, data_dir, "live_plays")).where("item_id % 3 > 0").collect():
        day = counts.setdefault(r.received_at.date(), {})
        day[r.item_id] = day.get(r.item_id, 0) + 1
    expected = [(day, rank, item, n) for day, items in counts.items()
                for rank, (item, n) in enumerate(sorted(items.items(), key=lambda x: (-x[1], x[0]))[:5], start=1)]
    assert sorted(map(tuple, got.select("day", "rank", "item_id", "listenings").collect())) == sorted(expected)
