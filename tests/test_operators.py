"""Hand-worked cases for the operators whose semantics are easy to get wrong."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadenza.operators import content, factors, features, lists, profile, split
from cadenza.operators.dictionary import id_dictionary
from cadenza.operators.factors import top_k_by_factors
from cadenza.operators.topk import rank_per_group
from cadenza.session import new_run_dir


def d(day: str) -> dt.datetime:
    return dt.datetime.fromisoformat(day)


def test_time_split_puts_cutoffs_and_nulls_in_the_later_part(spark):
    rows = [(1, d("2022-12-16")), (2, d("2022-12-17")), (3, d("2022-12-23")),
            (4, d("2022-12-24")), (5, None)]
    df = spark.createDataFrame(rows, "track_seq int, started_at timestamp_ntz")
    got = dict(split.time_split(df).select("track_seq", "part").collect())
    assert got == {1: "train", 2: "labels", 3: "labels", 4: "holdout", 5: "holdout"}


def test_trailing_counts_include_the_lower_bound(spark):
    rows = [(1, d(x)) for x in ("2022-12-16", "2022-12-09", "2022-12-08", "2022-11-16", "2022-11-15")]
    rows.append((2, d("2022-11-15")))
    df = spark.createDataFrame(rows, "item_id bigint, started_at timestamp_ntz")
    got = features.item_recent_counts(df, F.lit("2022-12-16 00:00:00").cast("timestamp_ntz")).collect()
    assert [(r.item_id, r.weekly_listenings, r.monthly_listenings) for r in got] == [(1, 2, 4)]


def test_trend_indicators_on_the_last_row_ignore_date_gaps(spark):
    plays = [1, 2, 3, 4, 5, 6, 7, 8, 10]
    days = [dt.date(2022, 1, 1) + dt.timedelta(days=3 * i + (i % 2)) for i in range(len(plays))]
    daily = spark.createDataFrame([(7, dd, p) for dd, p in zip(days, plays)],
                                  "item_id bigint, day date, plays bigint")
    last = features.trend_series(daily).orderBy(F.col("day").desc()).first()
    assert last.moving_avg_7d == pytest.approx(6.142857, abs=1e-6)
    assert last.velocity == pytest.approx(1.627904, abs=1e-6)
    assert last.absolute_growth == 8
    assert last.ewma_3 == pytest.approx(8.518591, abs=1e-6)
    assert last.ewma_7 == pytest.approx(7.000916, abs=1e-6)
    assert last.momentum == pytest.approx(1.216781, abs=1e-6)
    summary = features.latest_trends(daily).first()
    assert summary.moving_avg_7d == pytest.approx(last.moving_avg_7d)
    assert summary.velocity == pytest.approx(last.velocity)
    assert summary.absolute_growth == 8
    assert summary.momentum == pytest.approx(last.momentum)


def test_absolute_growth_is_zero_on_the_first_seven_rows(spark):
    daily = spark.createDataFrame([(1, dt.date(2022, 1, i + 1), i + 1) for i in range(8)],
                                  "item_id bigint, day date, plays bigint")
    growth = [r.absolute_growth for r in features.trend_series(daily).orderBy("day").collect()]
    assert growth == [0] * 7 + [7]


def _bm25_items(spark):
    rows = [(1, [10]), (2, [10, 20]), (3, [20]), (4, [20, 30]), (5, [30]), (6, [40])]
    return spark.createDataFrame(rows, "item_id bigint, genres array<bigint>")


def test_bm25_weights_and_neighbours(spark):
    items = _bm25_items(spark)
    w = content.bm25_weights(features.item_tag_matrix(items), items)
    weights = {(r.item_id, r.genre_id): r.weight for r in w.collect()}
    assert weights[(1, 10)] == pytest.approx(0.772113, abs=1e-6)
    assert weights[(2, 10)] == pytest.approx(0.575443, abs=1e-6)
    assert weights[(2, 20)] == pytest.approx(0.336613, abs=1e-6)
    nb = content.content_neighbors(items, w, k=100)
    two = [(r.neighbor_id, round(r.sim, 6)) for r in nb.where("item_id = 2").orderBy("rank").collect()]
    assert two == [(2, 0.444443), (1, 0.444307), (3, 0.152034), (4, 0.113308)]
    assert [r.neighbor_id for r in nb.where("item_id = 6").collect()] == [6]


def test_bm25_neighbours_match_brute_force_with_ties_and_shallow_lists(spark):
    # Made-up catalogue: many tracks share a genre list, so ties are common and the
    # first search depth cannot settle every query.
    rng = np.random.default_rng(7)
    rows = []
    for i in range(300):
        n = int(rng.integers(1, 4))
        rows.append((1000 + i, [int(g) for g in rng.choice([1, 2, 3, 4, 5, 6], size=n)]))
    items = spark.createDataFrame(rows, "item_id bigint, genres array<bigint>")
    w = content.bm25_weights(features.item_tag_matrix(items), items)
    table, sig_rows = content.signature_vectors(items, w, 7)
    nb = content.signature_neighbors(table, sig_rows, k=7, depth=1)
    sig = items.select("item_id", content.signature(F.col("genres")).alias("sig"))
    got = sig.join(nb, "sig").select("item_id", "neighbor_id", "sim", "rank")
    a, b = w.alias("a"), w.alias("b")
    pairs = (a.join(b, "genre_id").groupBy(F.col("a.item_id").alias("item_id"), F.col("b.item_id").alias("neighbor_id"))
             .agg(F.round(F.sum(F.col("a.weight") * F.col("b.weight")), 9).alias("sim")))
    brute = rank_per_group(pairs, "item_id", [F.col("sim").desc(), F.col("neighbor_id").asc()], k=7)
    left = sorted((r.item_id, r.rank, r.neighbor_id) for r in got.collect())
    right = sorted((r.item_id, r.rank, r.neighbor_id) for r in brute.collect())
    assert left == right


def test_recent_plays_keep_eleven_and_return_ten(spark):
    plays = spark.createDataFrame([(s, 1, s) for s in range(1, 14)], "seq bigint, user_id bigint, item_id bigint")
    state = lists.recent_events(plays, 11, 11)
    assert [r.item_id for r in state.orderBy("pos").collect()] == list(range(13, 2, -1))
    top = lists.recent_events(plays, 10, 11)
    assert [r.item_id for r in top.orderBy("pos").collect()] == list(range(13, 3, -1))


def test_blend_alternates_dedups_and_cuts(spark):
    on = spark.createDataFrame([(1, 4, r, i) for r, i in enumerate([1, 2, 3, 4], 1)],
                               "request_id bigint, k int, rank int, item_id bigint")
    off = spark.createDataFrame([(1, 4, r, i) for r, i in enumerate([2, 9], 1)],
                                "request_id bigint, k int, rank int, item_id bigint")
    got = lists.blend_lists(on, off, "request_id", "k").orderBy("rank")
    assert [r.item_id for r in got.collect()] == [1, 2, 9, 3]


def test_three_serving_scenarios(spark):
    popular = spark.createDataFrame([(90 + i, i + 1) for i in range(5)], "item_id bigint, rank int")
    personal = spark.createDataFrame(
        [(398979, i, r) for r, i in enumerate([50, 51, 52], 1)] + [(5, i, r) for r, i in enumerate([1, 60, 61], 1)],
        "user_id bigint, item_id bigint, rank bigint")
    similar = spark.createDataFrame(
        [(1, 1, 1.0, 1), (1, 7, 0.9, 2), (1, 8, 0.5, 3), (2, 2, 1.0, 1), (2, 8, 0.8, 2), (2, 9, 0.6, 3)],
        "item_id bigint, similar_item_id bigint, score float, rank int")
    plays = spark.createDataFrame([(1, 5, 1), (2, 5, 2)], "seq bigint, user_id bigint, item_id bigint")
    requests = spark.createDataFrame([(1, 999999999, 4), (2, 398979, 4), (3, 5, 4)],
                                     "request_id bigint, user_id bigint, k int")
    recent = lists.recent_events(plays, 4, None)
    online = lists.online_lists(recent, similar, 4)
    assert [r.item_id for r in online.where("user_id = 5").orderBy("rank").collect()] == [2, 1, 7, 8]
    online_req = requests.join(online, "user_id").select("request_id", "k", "rank", "item_id")
    offline = lists.offline_lists(requests, personal, popular)
    blended = lists.blend_lists(online_req, offline.join(requests.select("request_id", "k"), "request_id")
                                .select("request_id", "k", "rank", "item_id"), "request_id", "k")
    got = {}
    for r in blended.orderBy("request_id", "rank").collect():
        got.setdefault(r.request_id, []).append(r.item_id)
    assert got == {1: [90, 91, 92, 93], 2: [50, 51, 52], 3: [2, 1, 60, 7]}


def test_dense_codes_follow_id_order_across_buckets(spark):
    ids = spark.createDataFrame([(int(x),) for x in np.random.default_rng(3).choice(10**9, 500, replace=False)]
                                + [(None,), (5,), (5,)], "v bigint")
    codes = id_dictionary(ids, "v", buckets=7).collect()
    ordered = sorted(r.id for r in codes)
    assert sorted((r.id, r.code) for r in codes) == [(v, i) for i, v in enumerate(ordered)]


def test_histogram_puts_everyone_in_bin_one_when_all_equal(spark):
    per_user = spark.createDataFrame([(i, 7) for i in range(5)], "user_id bigint, plays bigint")
    rows = profile.activity_histogram(per_user, 20).orderBy("bin").collect()
    assert len(rows) == 20 and rows[0].users == 5 and sum(r.users for r in rows) == 5


def test_numeric_ranges_choose_the_narrowest_type(spark):
    df = spark.createDataFrame([(1, 200, None, -40000), (2, 3, None, 5)], "a bigint, b bigint, c bigint, d bigint")
    got = {r.column_name: r.narrow_type for r in profile.numeric_ranges(df).collect()}
    assert got == {"a": "tinyint", "b": "smallint", "c": "tinyint", "d": "int"}


def test_approximate_listeners_are_exact_when_small(spark):
    df = spark.range(0, 20000).select((F.col("id") % 3).alias("k"), F.col("id").alias("u")).union(
        spark.range(0, 50).select(F.lit(7).cast("long").alias("k"), F.col("id").alias("u")))
    got = {r.k: r.estimate for r in profile.approx_distinct_per_key(df, "k", "u").collect()}
    assert got[7] == 50
    for k in range(3):
        assert abs(got[k] - 20000 / 3) / (20000 / 3) < 0.05


def test_factor_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(11)
    rank, n_items = 4, 40
    items = rng.normal(size=(n_items, rank)).round(1)
    items[5] = 0.0
    users = rng.normal(size=(9, rank)).round(1)
    users[3] = 0.0
    missing = {7, 8}
    cand = spark.createDataFrame([(i, [float(x) for x in items[i]]) for i in range(n_items) if i not in missing],
                                 "code int, features array<float>")
    exclude = {u: sorted(rng.choice(n_items, 5, replace=False).tolist()) for u in range(9)}
    queries = spark.createDataFrame([(u, [float(x) for x in users[u]], exclude[u]) for u in range(9)],
                                    "qid long, features array<float>, exclude array<int>")
    out = new_run_dir(spark, "test-topk")
    got = top_k_by_factors(queries, cand, n_items, rank, 6, out, chunk_bytes=rank * 8 * 15)
    items32 = np.array([[np.float32(x) for x in row] for row in items], dtype=np.float64)
    items32[list(missing)] = 0.0
    users32 = np.array([[np.float32(x) for x in row] for row in users], dtype=np.float64)
    for u in range(9):
        scores = np.round(users32[u] @ items32.T, 9)
        order = sorted((c for c in range(n_items) if c not in exclude[u]), key=lambda c: (-scores[c], c))[:6]
        mine = [r.code for r in got.where(F.col("qid") == u).orderBy("rank").collect()]
        assert mine == order


def test_short_vectors_are_skipped_and_the_result_stays_exact(spark, monkeypatch):
    rng = np.random.default_rng(8)
    items = (rng.normal(size=(400, 4)) * rng.pareto(1.5, (400, 1))).astype(np.float32).astype(float)   # few long vectors
    users = rng.normal(size=(60, 4)).astype(np.float32).astype(float)
    asked = []
    seen = factors.reachable
    monkeypatch.setattr(factors, "reachable", lambda *a: asked.append(seen(*a)) or asked[-1])
    table = spark.createDataFrame([(c, row.tolist()) for c, row in enumerate(items)], "code int, features array<float>")
    queries = spark.createDataFrame([(u, row.tolist()) for u, row in enumerate(users)], "qid long, features array<float>")
    got = top_k_by_factors(queries, table, 400, 4, 5, new_run_dir(spark, "test-topk")).toPandas()
    scores = np.round(users @ items.T, 9)
    for u, rows in got.sort_values("rank").groupby("qid"):
        assert list(rows.code) == sorted(range(400), key=lambda c: (-scores[u, c], c))[:5]
    assert got.qid.nunique() == 60
    assert asked[0].select(F.avg(F.size("levels"))).first()[0] < 1      # of two further levels


def test_ewma_matches_the_all_rows_formula_across_blocks(spark):
    rng = np.random.default_rng(5)
    xs = rng.integers(0, 50, size=200).astype(float)
    df = spark.createDataFrame([(1, i, float(v)) for i, v in enumerate(xs)], "k int, t int, v double")
    got = [r.ewma_3 for r in features.ewma_columns(df, "k", "t", "v", spans=(3,), block=8).orderBy("t").collect()]
    d = 0.5
    for n in range(len(xs)):
        wts = d ** np.arange(n, -1, -1)
        assert got[n] == pytest.approx(float((wts * xs[:n + 1]).sum() / wts.sum()), rel=1e-12)


def test_density_matches_a_direct_kernel_sum(spark):
    counts = [1, 2, 2, 3, 5, 8, 13, 21, 34, 55, 89]
    per_user = spark.createDataFrame([(i, c) for i, c in enumerate(counts)], "user_id bigint, plays bigint")
    got = profile.activity_density(per_user, points=50).orderBy("point").collect()
    x = np.log10(np.array(counts, dtype=float))
    h = x.std(ddof=1) * len(x) ** -0.2
    grid = np.linspace(x.min() - 3 * h, x.max() + 3 * h, 50)
    want = np.exp(-0.5 * ((grid[:, None] - x[None, :]) / h) ** 2).sum(1) / (len(x) * h * np.sqrt(2 * np.pi))
    assert [r.log10_plays for r in got] == pytest.approx(grid.tolist(), abs=1e-9)
    assert [r.density for r in got] == pytest.approx(want.tolist(), rel=1e-9)


def test_blend_matches_the_rule_on_random_lists(spark):
    rng = np.random.default_rng(17)
    on_rows, off_rows, expected = [], [], {}
    for req in range(60):
        k = int(rng.integers(1, 9))
        online = [int(x) for x in rng.choice(15, int(rng.integers(0, 10)), replace=False)]
        offline = [int(x) for x in rng.choice(15, int(rng.integers(0, 10)), replace=False)]
        on_rows += [(req, k, r, i) for r, i in enumerate(online, 1)]
        off_rows += [(req, k, r, i) for r, i in enumerate(offline, 1)]
        a, b = online[:k], offline[:k]
        m = min(len(a), len(b))
        merged = [x for pair in zip(a[:m], b[:m]) for x in pair] + a[m:] + b[m:]
        seen, out = set(), []
        for x in merged:
            if x not in seen:
                seen.add(x)
                out.append(x)
        if out[:k]:
            expected[req] = out[:k]
    schema = "request_id bigint, k int, rank int, item_id bigint"
    got = {}
    for r in lists.blend_lists(spark.createDataFrame(on_rows, schema), spark.createDataFrame(off_rows, schema),
                               "request_id", "k").orderBy("request_id", "rank").collect():
        got.setdefault(r.request_id, []).append(r.item_id)
    assert got == expected


def test_online_lists_match_the_rule_on_random_plays(spark):
    rng = np.random.default_rng(23)
    neighbours = {}
    sim_rows = []
    for seed in range(1, 13):
        items = [int(x) for x in rng.choice(np.arange(1, 30), int(rng.integers(1, 6)), replace=False)]
        scores = sorted((float(s) for s in rng.choice([0.5, 0.6, 0.7, 0.8, 0.9, 1.0], len(items))), reverse=True)
        neighbours[seed] = list(zip(items, scores))
        sim_rows += [(seed, i, s, r) for r, (i, s) in enumerate(neighbours[seed], 1)]
    play_rows, seq = [], 0
    for user in range(1, 9):
        for _ in range(int(rng.integers(1, 14))):
            seq += 1
            play_rows.append((seq, user, int(rng.integers(1, 15))))
    k = 4
    expected = {}
    for user in range(1, 9):
        recent = sorted([p for p in play_rows if p[1] == user], key=lambda p: -p[0])[:k]
        best = {}
        for s, _, seed in recent:
            for nrank, (item, score) in enumerate(neighbours.get(seed, [])[:k], 1):
                key = (-score, -s, nrank)
                if item not in best or key < best[item]:
                    best[item] = key
        ranked = sorted(best, key=lambda i: (best[i], i))[:k]
        if ranked:
            expected[user] = ranked
    similar = spark.createDataFrame(sim_rows, "item_id bigint, similar_item_id bigint, score float, rank int")
    plays = spark.createDataFrame(play_rows, "seq bigint, user_id bigint, item_id bigint")
    got = {}
    for r in lists.online_lists(lists.recent_events(plays, k, None), similar, k).orderBy("user_id", "rank").collect():
        got.setdefault(r.user_id, []).append(r.item_id)
    assert got == expected


def test_offline_lists_match_the_rule_on_random_requests(spark):
    rng = np.random.default_rng(41)
    personal = {u: [int(x) for x in rng.choice(50, int(rng.integers(1, 8)), replace=False)] for u in range(0, 10, 2)}
    popular = list(range(100, 112))
    requests = [(r, int(rng.integers(0, 12)), int(rng.integers(1, 10))) for r in range(40)]
    expected = {}
    for rid, user, k in requests:
        source = "personal" if user in personal else "default"
        items = (personal[user] if user in personal else popular)[:k]
        expected[rid] = [(i, source) for i in items]
    got = {}
    out = lists.offline_lists(
        spark.createDataFrame(requests, "request_id bigint, user_id bigint, k int"),
        spark.createDataFrame([(u, i, r) for u, items in personal.items() for r, i in enumerate(items, 1)],
                              "user_id bigint, item_id bigint, rank bigint"),
        spark.createDataFrame([(i, r) for r, i in enumerate(popular, 1)], "item_id bigint, rank int"))
    for r in out.orderBy("request_id", "rank").collect():
        got.setdefault(r.request_id, []).append((r.item_id, r.source))
    assert got == expected


def test_narrow_types_hold_every_value(spark):
    rows = [(1, 200, 0.123, 123456.123, 1e300, float("nan"), "a"), (100, None, 0.5, 1.0, None, float("inf"), "b")]
    df = spark.createDataFrame(rows, "a long, b int, c double, d double, e double, f double, g string")
    types = profile.narrow_types(df)
    assert types == {"a": ("bigint", "tinyint"), "b": ("int", "smallint"), "c": ("double", "float"),
                     "d": ("double", "double"), "e": ("double", "double"), "f": ("double", "float")}
    narrow = profile.downcast_numeric(df)
    assert [t for _, t in narrow.dtypes] == ["tinyint", "smallint", "float", "double", "double", "float", "string"]
    assert [(r.a, r.b, r.d, r.g) for r in narrow.collect()] == [(r[0], r[1], r[3], r[6]) for r in rows]
    assert set(profile.narrow_types(df.limit(0)).values()) == {("bigint", "tinyint"), ("int", "tinyint"), ("double", "float")}


def test_active_history_equals_filter_then_cap(spark):
    plays = spark.range(300).selectExpr("floor(sqrt(id)) as user_id", "id as item_id", "cast(id as int) as track_seq",
                                        "cast(null as timestamp) as started_at")
    got = split.active_history(plays, 7, 5)
    expected = split.cap_history(split.keep_active_users(plays, 5), 7)
    assert sorted(got.collect()) == sorted(expected.collect())
