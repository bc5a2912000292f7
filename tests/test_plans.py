"""Physical plan checks: pushdown and pruning reach the scan, per-group limits run before
the shuffle, and no row-at-a-time Python UDF appears in the jobs."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from cadenza.operators import cleaning, split
from cadenza.plans import catalogue, content, features, serving
from cadenza.sources.tables import read_raw


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_play_log_scan_prunes_columns_and_pushes_the_null_filter(spark, folder):
    text = plan(cleaning.clean_play_log(read_raw(spark, folder, "interactions"),
                                        cleaning.clean_catalog(read_raw(spark, folder, "tracks"))))
    scan = [line for line in text.splitlines() if "ReadSchema" in line and "track_seq" in line]
    assert scan and "__index_level_0__" not in scan[0]
    assert "IsNotNull(track_id)" in text


def test_plays_are_dealt_out_before_repeats_are_looked_for(spark, folder):
    text = plan(cleaning.dedup_plays(read_raw(spark, folder, "interactions")))
    tree = text[:text.index("(1)")] if "(1)" in text else text
    assert "REPARTITION_BY_NUM" in text and "HashAggregate" not in tree[tree.index("Exchange"):]


def test_history_cap_is_limited_before_the_shuffle(spark, folder):
    plays = read_raw(spark, folder, "interactions").withColumnRenamed("track_id", "item_id")
    assert "WindowGroupLimit" in plan(split.cap_history(plays, 100))


@pytest.mark.parametrize("job", [catalogue.top_genres, catalogue.artist_popularity, features.user_feature_table,
                                 features.track_trend_series, serving.blended_lists, content.content_candidates])
def test_no_row_at_a_time_python(spark, folder, job):
    text = plan(job(spark, folder))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
