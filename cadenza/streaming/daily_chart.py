"""Streaming chart of the most played tracks of each day of live plays.

Redelivered posts are dropped by ``seq`` however late they come, and no play is too late to
count, so the state keeps every ``seq`` and every (day, track) count. Counts of changed pairs
are upserted after each micro-batch, and the charts of their days are drawn up anew.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators.topk import rank_per_group
from cadenza.streaming.recent_plays import read_served, upsert_batch

CHART_SIZE = 100
PAIR = ("day", "item_id")


def daily_counts(stream: DataFrame, tracks: DataFrame) -> DataFrame:
    """Streaming (day, item_id, listenings) of live plays of the given tracks."""
    return (stream.dropDuplicates(["seq"]).join(tracks.select("item_id"), "item_id", "left_semi")
            .groupBy(F.to_date("received_at").alias("day"), "item_id").agg(F.count(F.lit(1)).alias("listenings")))


def run_daily_chart(spark: SparkSession, source: DataFrame, tracks: DataFrame, table_dir: str,
                    checkpoint_dir: str, size: int = CHART_SIZE) -> DataFrame:
    """Run the chart over everything available in ``source``; returns the served chart
    (day, rank, item_id, listenings), ties by the lower track id."""
    counts_dir, chart_dir = posixpath.join(table_dir, "counts"), posixpath.join(table_dir, "chart")

    def refresh(changed: DataFrame, batch_id: int) -> None:
        changed = changed.persist()
        upsert_batch(changed, counts_dir, batch_id, PAIR)
        days = changed.select("day").distinct()
        current = read_served(changed.sparkSession, counts_dir, PAIR).join(days, "day", "left_semi")
        chart = rank_per_group(current, "day", [F.desc("listenings"), F.asc("item_id")], k=size)
        upsert_batch(chart, chart_dir, batch_id, ("day",))
        changed.unpersist()

    query = (daily_counts(source, tracks).writeStream
             .foreachBatch(refresh)
             .option("checkpointLocation", checkpoint_dir)
             .outputMode("update")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_served(spark, chart_dir, ("day",))
