"""The approximate profiles stay within their error bounds against exact counts."""

from __future__ import annotations

import math
import os

import pytest

from cadenza.plans import catalogue
from tests.compare import duck


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_listener_estimates_within_bounds(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    got = {r.track_id: r.listeners_estimate
           for r in catalogue.listener_cardinality_approx(spark, folder).collect()}
    exact = dict(duck(folder).execute(
        "SELECT track_id, count(DISTINCT user_id) FROM interactions WHERE track_id IS NOT NULL "
        "GROUP BY track_id").fetchall())
    assert set(got) == set(exact)
    errors = []
    for track, n in exact.items():
        if n < 100:
            assert got[track] == n
        err = abs(got[track] - n) / n
        assert err <= 0.15
        errors.append(err)
    assert sum(e <= 0.05 for e in errors) >= 0.99 * len(errors)


def test_activity_quantiles_within_one_percent_of_rank(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = {r.q: r.plays_at_q for r in catalogue.activity_quantiles_approx(spark, folder).collect()}
    plays = sorted(v for (v,) in duck(folder).execute(
        "SELECT count(track_id) FROM (SELECT DISTINCT * FROM interactions) GROUP BY user_id "
        "HAVING count(track_id) >= 1").fetchall())
    n = len(plays)
    assert sorted(got) == [0.5, 0.9, 0.99, 0.999]
    for q, value in got.items():
        target = math.ceil(q * n)
        ranks = [i + 1 for i, v in enumerate(plays) if v == value]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n
