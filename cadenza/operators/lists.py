"""Recommendation lists for a table of users or requests.

A lookup service answers one key at a time; here every list is computed for all keys in
one job. Lists are bounded (k neighbours of k recent plays), so per-key work is bounded
even for a user with many plays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.operators.parts import deal_out
from cadenza.operators.topk import rank_per_group

DEFAULT_K = 10
STORE_CAPACITY = 11


def lookup_similar(seeds: DataFrame, similar: DataFrame, k: int = DEFAULT_K,
                   key: str = "item_id") -> DataFrame:
    """The first k stored neighbours of each seed; unknown seeds give no rows."""
    return (similar.where(F.col("rank") <= k)
            .join(seeds.select(key).distinct(), "item_id", "left_semi"))


def dedup_live_plays(plays: DataFrame) -> DataFrame:
    """A redelivered post (same ``seq``) once."""
    return plays.dropDuplicates(["seq"])


def recent_events(plays: DataFrame, k: int | Column = DEFAULT_K,
                  capacity: int | None = STORE_CAPACITY) -> DataFrame:
    """Each user's newest plays by ``seq`` (pos 1 = newest), at most min(k, capacity).

    The per-user limit is planned as a map-side group limit before the shuffle.
    """
    limit = k if capacity is None else (min(k, capacity) if isinstance(k, int) else F.least(k, F.lit(capacity)))
    if isinstance(limit, int):
        ranked = rank_per_group(plays, "user_id", [F.col("seq").desc()], k=limit, rank_col="pos",
                                salt_by=["seq"])
        return ranked.withColumn("pos", F.col("pos").cast("int"))
    w = Window.partitionBy("user_id").orderBy(F.col("seq").desc())
    return (plays.withColumn("pos", F.row_number().over(w).cast("int"))
            .where(F.col("pos") <= limit))


def recent_for_requests(plays: DataFrame, wanted: DataFrame, salt_buckets: int = 64) -> DataFrame:
    """For each (user_id, k) in ``wanted``, the user's k newest plays by ``seq`` (pos 1 = newest).

    Plays of users who ask for nothing are dropped first. A hot user's plays are cut to the
    largest k asked for within hash buckets before they meet in one task.
    """
    most = wanted.groupBy("user_id").agg(F.max("k").alias("_most"))
    asked = plays.join(most, "user_id").withColumn("_salt", F.pmod(F.xxhash64("seq"), F.lit(salt_buckets)))
    newest = F.col("seq").desc()
    cut = (asked.withColumn("_r", F.row_number().over(Window.partitionBy("user_id", "_salt").orderBy(newest)))
           .where("_r <= _most"))
    placed = (cut.withColumn("pos", F.row_number().over(Window.partitionBy("user_id").orderBy(newest)).cast("int"))
              .where("pos <= _most").drop("_most", "_salt", "_r"))
    return placed.join(wanted, "user_id").where("pos <= k")


def online_lists(recent: DataFrame, similar: DataFrame, k: int = DEFAULT_K,
                 keys: tuple[str, ...] = ("user_id",), k_col: str | None = None) -> DataFrame:
    """Neighbours of each key's recent plays, best similarity first.

    ``recent`` holds (keys..., seq, item_id) for the plays to use. Each play adds its
    seed's first k stored neighbours; a track keeps its highest score, and ties go to
    the newer play, then the lower neighbour rank, then the lower track id. With
    ``k_col`` the list length is read per row instead of the constant ``k``.
    """
    kk = F.col(k_col) if k_col else F.lit(k)
    plays = recent.select(*keys, "seq", F.col("item_id").alias("_seed"), *([k_col] if k_col else []))
    nb = similar.select(F.col("item_id").alias("_seed"), F.col("similar_item_id").alias("item_id"),
                        "score", F.col("rank").alias("_nrank"))
    cand = plays.join(nb, "_seed").where(F.col("_nrank") <= kk)
    best = cand.groupBy(*keys, "item_id", *([k_col] if k_col else [])).agg(
        F.min(F.struct((-F.col("score")).alias("neg_score"), (-F.col("seq")).alias("neg_seq"),
                       F.col("_nrank").alias("nrank"))).alias("_b"))
    w = Window.partitionBy(*keys).orderBy(F.col("_b").asc(), F.col("item_id").asc())
    ranked = best.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= kk)
    return ranked.select(*keys, "rank", "item_id", (-F.col("_b.neg_score")).cast("float").alias("score"))


def popular_array(popular: DataFrame) -> Column:
    """The popular list (bounded, e.g. 100 rows) as one sorted array, a scalar subquery."""
    return popular.select(F.sort_array(F.collect_list(F.struct("rank", "item_id")))).scalar()


def offline_lists(requests: DataFrame, personal: DataFrame, popular: DataFrame,
                  k_col: str = "k") -> DataFrame:
    """First k personal items of each request's user, or the first k popular items when
    the user has no personal list. A short personal list is not topped up.

    ``requests`` holds (request_id, user_id, k); ``personal`` (user_id, item_id, rank);
    ``popular`` (item_id, rank).
    """
    kk = F.col(k_col)
    served = personal.select("user_id", "item_id", F.col("rank").alias("_r"))
    own = (requests.join(served, "user_id").where(F.col("_r") <= kk)
           .withColumn("source", F.lit("personal")))
    users = personal.select("user_id").distinct()
    fallback = (requests.join(users, "user_id", "left_anti")
                .select("request_id", "user_id", kk.alias(k_col),
                        F.posexplode(popular_array(popular)).alias("_p", "_e"))
                .where(F.col("_p") < kk)
                .select("request_id", "user_id", F.col("_e.item_id").alias("item_id"),
                        F.col("_e.rank").alias("_r"), F.lit("default").alias("source")))
    both = own.select("request_id", "user_id", "item_id", "_r", "source").unionByName(fallback)
    w = Window.partitionBy("request_id").orderBy("_r", "item_id")
    return both.select("request_id", "user_id", F.row_number().over(w).cast("int").alias("rank"),
                       "item_id", "source")


def dedup_ranked(lists: DataFrame, key: str, order: Column, k_col: str | None = None,
                 k: int | None = None) -> DataFrame:
    """Keep each item's first occurrence per ``key`` in ``order``, renumber, cut to k."""
    first = lists.groupBy(key, "item_id", *([k_col] if k_col else [])).agg(F.min(order).alias("_o"))
    w = Window.partitionBy(key).orderBy("_o", "item_id")
    ranked = first.withColumn("rank", F.row_number().over(w).cast("int"))
    limit = F.col(k_col) if k_col else F.lit(k)
    return ranked.where(F.col("rank") <= limit).drop("_o")


def blend_lists(online: DataFrame, offline: DataFrame, key: str = "request_id",
                k_col: str = "k") -> DataFrame:
    """Alternate online and offline lists (online first), append the longer tail, keep
    each item's first occurrence and the first k.

    Ordering by (rank, side) is exactly the alternation: after the shorter list ends the
    longer one's remaining ranks follow in order.
    """
    on = online.select(key, k_col, "item_id", F.struct(F.col("rank"), F.lit(0).alias("side")).alias("_o"))
    off = offline.select(key, k_col, "item_id", F.struct(F.col("rank"), F.lit(1).alias("side")).alias("_o"))
    both = on.unionByName(off).where(F.col("_o.rank") <= F.col(k_col))
    return dedup_ranked(both, key, F.col("_o"), k_col=k_col)


def fallback_stats(requests: DataFrame, personal: DataFrame) -> DataFrame:
    """Requests (and distinct users) answered from a personal list or the fallback."""
    users = personal.select("user_id").distinct().withColumn("_p", F.lit(True))
    tagged = requests.join(users, "user_id", "left").select(
        "user_id", F.when(F.col("_p"), "personal").otherwise("default").alias("source"))
    return tagged.groupBy("source").agg(F.count(F.lit(1)).alias("requests"),
                                        F.count_distinct("user_id").alias("users"))


def pack_lists(ranked: DataFrame, key: str = "user_id", item: str = "item_id",
               score: str = "cb_score") -> DataFrame:
    """One row per key: items ordered by rank, scores in the same order, and the length.

    Lists are bounded by construction (ranked top-k), so each group is small.
    """
    g = ranked.groupBy(key).agg(F.sort_array(F.collect_list(
        F.struct(F.col("rank").alias("r"), F.col(item).alias("i"), F.col(score).alias("s")))).alias("_l"))
    return g.select(key, F.transform("_l", lambda e: e["i"]).alias("recs"),
                    F.transform("_l", lambda e: e["s"]).alias("scores"),
                    F.size("_l").cast("int").alias("n"))


def mark_hits(recs: DataFrame, events: DataFrame, out: str, distinct: bool = False) -> DataFrame:
    """Count, per recommended row, the matching (user, item) rows of ``events``."""
    ev = deal_out(events.select("user_id", "item_id"), events.count(), "user_id", "item_id")
    if distinct:
        ev = ev.distinct()
    counts = ev.groupBy("user_id", "item_id").agg(F.count(F.lit(1)).alias(out))
    return recs.join(counts, ["user_id", "item_id"], "left").withColumn(
        out, F.coalesce(F.col(out), F.lit(0)).cast("bigint"))


def uptake_by_position(lists: DataFrame, requests: DataFrame, plays: DataFrame) -> DataFrame:
    """Per list source and rank: lists that reach the rank, and those whose track was played later.

    A user's latest play of a track decides whether one came at or after the request, so plays
    are reduced to one row per (user, track) before the join.
    """
    latest = plays.groupBy("user_id", "item_id").agg(F.max("received_at").alias("_last"))
    hit = F.coalesce(F.col("_last") >= F.col("requested_at"), F.lit(False))
    return (lists.join(requests.select("request_id", "requested_at"), "request_id")
            .join(latest, ["user_id", "item_id"], "left")
            .groupBy("source", "rank").agg(F.count(F.lit(1)).alias("lists"), F.count_if(hit).alias("played"))
            .withColumn("uptake", F.col("played") / F.col("lists")))


def withdraw_items(served: DataFrame, items: DataFrame, owner: str, columns: tuple[str, ...]) -> DataFrame:
    """Stored lists without the rows that name an item missing from ``items`` in one of ``columns``.

    The rest moves up, so ranks stay gapless from 1; lists are not topped up.
    """
    kept = served
    for column in columns:
        kept = kept.join(items.select(F.col("item_id").alias(column)), column, "left_semi")
    ranked = rank_per_group(kept.withColumnRenamed("rank", "_stored"), owner, [F.col("_stored").asc()])
    return ranked.withColumn("rank", F.col("rank").cast(served.schema["rank"].dataType)).select(*served.columns)
