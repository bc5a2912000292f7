"""Laws of the ranker's jobs, fitted with few rounds, and of lists made from saved models."""

from __future__ import annotations

import os
import shutil

import pytest
from cadenza.plans import stages
from cadenza.plans import ranking as jobs
from cadenza.plans.catalogue import holdout_audience
from cadenza.plans.stages import stages_for

ROUNDS = 5


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def lists_are_ranked(lists, history, tracks):
    """Ranks 1..n by falling score, no track twice, none from the history, only clean ones."""
    by_user = {}
    for r in lists.collect():
        by_user.setdefault(r.user_id, []).append((r["rank"], r.cb_score, r.item_id))
    assert by_user
    for rows in by_user.values():
        rows.sort()
        assert [r[0] for r in rows] == list(range(1, len(rows) + 1)) and len(rows) <= 100
        assert all((-a[1], a[2]) < (-b[1], b[2]) for a, b in zip(rows, rows[1:]))
        assert all(0 <= r[1] <= 1 for r in rows) and len({r[2] for r in rows}) == len(rows)
    assert lists.join(history, ["user_id", "item_id"], "left_semi").isEmpty()
    assert lists.join(tracks, "item_id", "left_anti").isEmpty()
    return set(by_user)


def test_final_lists(spark, small):
    st = stages_for(spark, small)
    lists = jobs.rerank_recommendations(spark, small, ROUNDS)
    users = lists_are_ranked(lists, st.history(), st.clean_tracks())
    assert users <= {r.user_id for r in holdout_audience(spark, small).collect()}


def test_metrics_equal_those_computed_directly(spark, small):
    st = stages_for(spark, small)
    truth = {}
    for r in st.part("holdout").select("user_id", "item_id").collect():
        truth.setdefault(r.user_id, set()).add(r.item_id)
    lists = {}
    for r in jobs.rerank_recommendations(spark, small, ROUNDS).where("rank <= 10").collect():
        lists.setdefault(r.user_id, set()).add(r.item_id)
    hits = {u: len(items & truth[u]) for u, items in lists.items()}
    got = {(r.model, r.mode): r for r in jobs.evaluate_recommenders(spark, small, ROUNDS).collect()}
    assert len(got) == 6
    final = got["reranked", "distinct"]
    assert final.users == len(lists) and final.novelty_at_10 == 1
    assert final.precision_at_10 == pytest.approx(sum(hits[u] / len(lists[u]) for u in lists) / len(lists))
    assert final.recall_at_10 == pytest.approx(sum(hits[u] / min(len(truth[u]), 10) for u in lists) / len(lists))
    alone = {r.mode: r for r in jobs.reranked_metrics(spark, small, ROUNDS).collect()}
    assert alone["distinct"].precision_at_10 == final.precision_at_10


def copied_tables(source, folder):
    for name in ("tracks", "interactions", "live_plays"):
        shutil.copyfile(os.path.join(source, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))


def test_files_are_listed_once_per_query(spark, small, monkeypatch):
    calls = []
    listing = stages.table_files
    monkeypatch.setattr(stages, "table_files", lambda *a: calls.append(a) or listing(*a))
    jobs.evaluate_recommenders(spark, small, ROUNDS)
    assert len(calls) == 1


def test_three_sources(spark, small):
    st = stages_for(spark, small)
    lists = jobs.rerank_three_sources(spark, small, ROUNDS)
    lists_are_ranked(lists, st.history(), st.clean_tracks())
    rows = lists.collect()
    assert all((r.als_score, r.cnt_score, r.colisten_score) != (None, None, None) for r in rows)
    assert {r.colisten_score is None for r in rows} == {True, False}
    recall = {r.source: r for r in jobs.candidate_source_recall(spark, small).collect()}
    parts = [recall[s] for s in ("als", "content", "colistened")]
    assert max(r.found for r in parts) <= recall["all"].found <= sum(r.found for r in parts)
    assert recall["all"].only_here == recall["all"].found and len({r.pairs for r in recall.values()}) == 1
