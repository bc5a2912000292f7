"""Streaming refresh of blended lists: each micro-batch of live plays updates the recent
plays of the users it touches, then recomputes those users' blended lists against the
static neighbour table, personal lists and popular list, and upserts them.

Ranking windows are not allowed on a stream, so list assembly runs per micro-batch in
``foreachBatch`` on the (bounded) changed users only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators import lists
from cadenza.streaming.recent_plays import CAPACITY, read_served, track_recent_events, upsert_batch


def blended_for_users(recent: DataFrame, similar: DataFrame, personal: DataFrame,
                      popular: DataFrame, k: int = lists.DEFAULT_K) -> DataFrame:
    """Blended lists of length k for the users in ``recent`` (user_id, pos, item_id, seq)."""
    plays = recent.where(F.col("pos") <= k).select("user_id", "seq", "item_id")
    online = lists.online_lists(plays, similar, k).withColumn("k", F.lit(k))
    users = recent.select("user_id").distinct().select(
        F.col("user_id").alias("request_id"), "user_id", F.lit(k).alias("k"))
    # Only the changed users' lists are read further, however many the snapshot holds.
    own = personal.join(users.select("user_id"), "user_id", "left_semi")
    offline = lists.offline_lists(users, own, popular).withColumn("k", F.lit(k))
    blended = lists.blend_lists(online.withColumnRenamed("user_id", "request_id"),
                                offline.select("request_id", "k", "rank", "item_id"), "request_id", "k")
    return blended.select(F.col("request_id").alias("user_id"), "rank", "item_id")


def run_refresh(spark: SparkSession, source: DataFrame, similar: DataFrame, personal: DataFrame,
                popular: DataFrame, table_dir: str, checkpoint_dir: str,
                k: int = lists.DEFAULT_K) -> DataFrame:
    """Run the refresh over everything available in ``source``; returns the served table."""
    def refresh(changed: DataFrame, batch_id: int) -> None:
        changed = changed.persist()
        upsert_batch(blended_for_users(changed, similar, personal, popular, k), table_dir, batch_id)
        changed.unpersist()

    query = (track_recent_events(source, CAPACITY).writeStream
             .foreachBatch(refresh)
             .option("checkpointLocation", checkpoint_dir)
             .outputMode("update")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_served(spark, table_dir)
