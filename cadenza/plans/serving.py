"""Serving lists computed for whole tables of users and requests.

Inputs are the served snapshots (personal lists, item neighbours), the live play log and
the list requests; the popular fallback comes from the batch job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators import lists, profile
from cadenza.plans.catalogue import apply_catalog_updates, top_popular_tracks
from cadenza.plans.stages import stages_for
from cadenza.sources.tables import read_table, table_path


def _live(st) -> DataFrame:
    return lists.dedup_live_plays(st.raw("live_plays"))


def _requests(st) -> DataFrame:
    """Requests once per id, with the list length k (10 when not given)."""
    return (st.raw("rec_requests").dropDuplicates(["request_id"])
            .select("request_id", "user_id",
                    F.coalesce(F.col("count"), F.lit(lists.DEFAULT_K)).alias("k")))


def similar_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every track played live, its first ten stored neighbours."""
    st = stages_for(spark, data_dir)
    seeds = st.raw("live_plays").select("item_id")
    return lists.lookup_similar(seeds, st.raw("served_similar"), lists.DEFAULT_K).select(
        "item_id", "similar_item_id", "score", "rank")


def recent_plays_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's newest ten live plays, newest first (store capacity 11)."""
    st = stages_for(spark, data_dir)
    return lists.recent_events(_live(st), lists.DEFAULT_K, lists.STORE_CAPACITY).select(
        "user_id", "pos", "item_id")


def online_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracks similar to each user's ten latest live plays, best similarity first."""
    st = stages_for(spark, data_dir)
    recent = lists.recent_events(_live(st), lists.DEFAULT_K, capacity=None)
    return lists.online_lists(recent, st.raw("served_similar"), lists.DEFAULT_K).select(
        "user_id", "rank", "item_id", "score")


def offline_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request answered from the user's served list or from the popular list."""
    st = stages_for(spark, data_dir)
    popular = top_popular_tracks(spark, st)
    return lists.offline_lists(_requests(st), st.raw("served_recs"), popular)


def blended_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request answered with online and offline lists alternated, online first.

    Online lists depend on the requested length, so they are computed once per distinct
    (user, k) among the requests and joined back.
    """
    st = stages_for(spark, data_dir)
    requests = _requests(st)
    wanted = requests.select("user_id", "k").distinct()
    recent = lists.recent_for_requests(_live(st), wanted)
    online = lists.online_lists(recent, st.raw("served_similar"), keys=("user_id", "k"), k_col="k")
    online_req = requests.join(online, ["user_id", "k"]).select("request_id", "k", "rank", "item_id")
    offline = lists.offline_lists(requests, st.raw("served_recs"), top_popular_tracks(spark, st))
    offline_req = offline.join(requests.select("request_id", "k"), "request_id").select(
        "request_id", "k", "rank", "item_id")
    blended = lists.blend_lists(online_req, offline_req, "request_id", "k")
    return blended.join(requests.select("request_id", "user_id"), "request_id").select(
        "request_id", "user_id", "rank", "item_id")


def fallback_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and users answered from personal lists versus the popular fallback."""
    st = stages_for(spark, data_dir)
    return lists.fallback_stats(_requests(st), st.raw("served_recs"))


def list_uptake_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often users go on to play a track of the list they asked for, by source and position."""
    st = stages_for(spark, data_dir)
    requests = st.raw("rec_requests").dropDuplicates(["request_id"])
    return lists.uptake_by_position(offline_lists(spark, st), requests, st.raw("live_plays"))


def pack_lists_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's served list as one ordered array row (written as an export table)."""
    st = stages_for(spark, data_dir)
    return st.stage("packed_lists", lambda: lists.pack_lists(st.raw("served_recs")), reads=("served_recs",))


def compact_served_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both served snapshots written in the narrowest types that hold their values, so that
    serving needs less memory; returns each column's stored and new type."""
    st = stages_for(spark, data_dir)
    rows = []
    for name in ("served_recs", "served_similar"):
        table = read_table(spark, table_path(st.data_dir, name))
        types = profile.narrow_types(table)
        st.stage(f"compact_{name}", lambda: profile.downcast_numeric(table, types), reads=(name,))
        rows += [(name, column, *kinds) for column, kinds in types.items()]
    return spark.createDataFrame(
        rows, "table_name string, column_name string, stored_type string, narrow_type string")


def withdraw_served_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both served snapshots without the tracks that later deliveries took out of the catalogue.

    The snapshots are written anew with their own columns; the result shows them in one table.
    """
    st = stages_for(spark, data_dir)
    catalogue = apply_catalog_updates(spark, st)
    parts = []
    for name, kind, owner, item, score in (("served_recs", "personal", "user_id", "item_id", "cb_score"),
                                           ("served_similar", "similar", "item_id", "similar_item_id", "score")):
        current = st.stage(f"current_{name}", lambda: lists.withdraw_items(
            st.raw(name), catalogue, owner, tuple({"item_id", item})), reads=(name, "catalog_updates"))
        parts.append(current.select(
            F.lit(kind).alias("list"), F.col(owner).alias("owner_id"), F.col("rank").cast("int").alias("rank"),
            F.col(item).alias("item_id"), F.col(score).cast("double").alias("score")))
    return parts[0].unionByName(parts[1])


def recommendation_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Served top-10 rows with their holdout plays and history rows of the same pair."""
    st = stages_for(spark, data_dir)
    recs = st.raw("served_recs").where(F.col("rank") <= 10).select("user_id", "rank", "item_id")
    out = lists.mark_hits(recs, st.part("holdout"), "holdout_hits")
    out = lists.mark_hits(out, st.history(), "history_hits")
    return out.select("user_id", "rank", "item_id", "holdout_hits", "history_hits")
