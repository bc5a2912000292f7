"""Feature tables that are brought forward by new plays, without reading the old ones again.

The state lies in a folder and has two parts. ``histories`` holds each user's latest plays; as a
history is capped, new plays can push old ones out, and that takes nothing but the history itself.
``track_days`` holds the plays of each track on each day over the histories of active users, as
changes: a run adds the difference that the changed users make. Each run writes a new version of
both, and every ``SNAPSHOT_EVERY`` versions a whole one, so readers need few of them. A run counts
once its row in ``runs`` is written; what a stopped run left is overwritten by the next.

Plays are dated by day, at midnight. The result does not depend on the order in which plays are
added, and adding the same plays twice changes nothing.
"""

from __future__ import annotations

import posixpath

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.operators.features import latest_trends
from cadenza.operators.split import cap_history
from cadenza.sources.tables import write_table
from cadenza.streaming.recent_plays import SNAPSHOT_EVERY, read_served, upsert_batch

HISTORY = ("user_id", "item_id", "track_seq", "started_at")


def added(spark: SparkSession, folder: str) -> list[str]:
    """Labels of the plays added so far; there is one for each run."""
    try:
        rows = spark.read.schema("label string, run int").parquet(posixpath.join(folder, "runs"))
        return [r.label for r in rows.orderBy("run").collect()]
    except AnalysisException:
        return []


def _active(history: DataFrame, min_events: int) -> DataFrame:
    """Plays of users who hold at least ``min_events``; the cap is higher, so the held plays tell."""
    held = F.count(F.lit(1)).over(Window.partitionBy("user_id"))
    return history.withColumn("_n", held).where(F.col("_n") >= min_events).drop("_n")


def _per_day(history: DataFrame, sign: int) -> DataFrame:
    return history.where("started_at is not null").select(
        "item_id", F.to_date("started_at").alias("day"), F.lit(sign).cast("long").alias("plays"))


def add_plays(plays: DataFrame, label: str, folder: str, cap: int = 100, min_events: int = 5) -> None:
    """Bring the state in ``folder`` forward by ``plays`` (user_id, item_id, track_seq, started_at).

    (user_id, track_seq) names a play. ``label`` names the batch; one that was added is skipped.
    Only the histories of users with a new play are read.
    """
    spark, plays = plays.sparkSession, plays.select(*HISTORY)
    labels = added(spark, folder)
    if label in labels:
        return
    run, histories, days = len(labels), posixpath.join(folder, "histories"), posixpath.join(folder, "track_days")
    if run:
        old = read_served(spark, histories, every=SNAPSHOT_EVERY, before=run).select(*HISTORY).join(
            plays.select("user_id").distinct(), "user_id", "left_semi")
        plays = old.unionByName(plays.join(old.select("user_id", "track_seq"), ["user_id", "track_seq"], "left_anti"))
    rows = None if run else plays.count()       # later runs hold few plays beside the capped histories
    upsert_batch(cap_history(plays, cap, rows=rows), histories, run, every=SNAPSHOT_EVERY)
    changed = _per_day(_active(read_version(spark, histories, run, plays), min_events), 1)
    if run:
        changed = changed.unionByName(_per_day(_active(old, min_events), -1))
        if run % SNAPSHOT_EVERY == 0:
            changed = changed.unionByName(track_days(spark, folder, run))
    write_table(changed.groupBy("item_id", "day").agg(F.sum("plays").alias("plays")).where("plays <> 0"),
                posixpath.join(days, f"batch={run}"))
    spark.createDataFrame([(label, run)], "label string, run int").coalesce(1).write.mode("append").parquet(
        posixpath.join(folder, "runs"))


def read_version(spark: SparkSession, histories: str, run: int, users: DataFrame) -> DataFrame:
    """The histories that run ``run`` wrote for ``users``; a whole version holds others too."""
    written = spark.read.parquet(posixpath.join(histories, f"batch={run}"))
    if run == 0 or run % SNAPSHOT_EVERY:
        return written
    return written.join(users.select("user_id").distinct(), "user_id", "left_semi")


def track_days(spark: SparkSession, folder: str, before: int | None = None) -> DataFrame:
    """(item_id, day, plays) over the stored histories of active users (before run ``before``)."""
    runs = before if before is not None else len(added(spark, folder))
    whole = (runs - 1) // SNAPSHOT_EVERY * SNAPSHOT_EVERY
    changes = spark.read.parquet(posixpath.join(folder, "track_days")).where(F.col("batch").between(whole, runs - 1))
    return changes.groupBy("item_id", "day").agg(F.sum("plays").alias("plays")).where("plays <> 0")


def stored_history(spark: SparkSession, folder: str, min_events: int = 5) -> DataFrame:
    """The capped histories of active users as they are after the last run."""
    served = read_served(spark, posixpath.join(folder, "histories"), every=SNAPSHOT_EVERY,
                         before=len(added(spark, folder)))
    return _active(served.select(*HISTORY), min_events)


def track_features(daily: DataFrame) -> DataFrame:
    """The ranker's track features from plays per track and day."""
    latest = daily.select(F.max("day")).scalar()
    since = {d: F.col("day") >= F.date_sub(latest, d) for d in (7, 30)}
    recent = daily.where(since[30]).groupBy("item_id").agg(
        F.coalesce(F.sum(F.when(since[7], F.col("plays"))), F.lit(0)).cast("long").alias("weekly_listenings"),
        F.sum("plays").alias("monthly_listenings"))
    return recent.join(latest_trends(daily), "item_id").select(
        "item_id", "weekly_listenings", "monthly_listenings", "moving_avg_7d", "velocity", "absolute_growth", "momentum")
