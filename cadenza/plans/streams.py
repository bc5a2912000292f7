"""Streaming jobs over the live play log: the recent-plays store, the blended-list refresh
and the daily chart. Each run reads the log as a file stream and drains what is available."""

from __future__ import annotations

import os
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.plans.catalogue import top_popular_tracks
from cadenza.plans.stages import stages_for
from cadenza.session import new_run_dir
from cadenza.sources.schemas import LIVE_PLAYS
from cadenza.sources.tables import table_path
from cadenza.streaming import daily_chart, recent_plays, refresh

FILES_PER_BATCH = 1000      # bounds the first micro-batch over a long backlog


def live_play_stream(spark: SparkSession, path: str, files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """The live play log read as a stream of Parquet files, with its declared schema.

    ``path`` is a folder of files (new files are new micro-batches) or a single file,
    which is then watched through its folder with a name filter.
    """
    reader = spark.readStream.schema(LIVE_PLAYS).option("maxFilesPerTrigger", files_per_trigger)
    if "://" not in path and os.path.isfile(path):
        folder, name = os.path.split(os.path.abspath(path))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def job_dir(spark: SparkSession, label: str) -> str:
    """Where a streaming job keeps its table and checkpoint.

    With ``spark.cadenza.streamDir`` set, a later call finds them there and goes on with the
    files it has not read yet; otherwise each call starts afresh.
    """
    kept = spark.conf.get("spark.cadenza.streamDir", None)
    return posixpath.join(kept, label) if kept else new_run_dir(spark, label)


def recent_plays_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final per-user store of the 11 newest live plays after draining the stream."""
    run = job_dir(spark, "recent-plays")
    out = recent_plays.run_recent_plays(
        spark, live_play_stream(spark, table_path(data_dir, "live_plays")),
        posixpath.join(run, "table"), posixpath.join(run, "checkpoint"))
    return out.select("user_id", "pos", "item_id", "seq")


def refresh_blended_lists_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final served table of blended lists (k = 10) after draining the live play stream."""
    st = stages_for(spark, data_dir)
    run = job_dir(spark, "refresh-lists")
    out = refresh.run_refresh(
        spark, live_play_stream(spark, table_path(data_dir, "live_plays")),
        st.raw("served_similar"), st.raw("served_recs"), top_popular_tracks(spark, st),
        posixpath.join(run, "table"), posixpath.join(run, "checkpoint"))
    return out.select("user_id", "rank", "item_id")


def daily_live_chart_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most played clean tracks of each day after draining the live play stream."""
    run = job_dir(spark, "daily-chart")
    out = daily_chart.run_daily_chart(
        spark, live_play_stream(spark, table_path(data_dir, "live_plays")),
        stages_for(spark, data_dir).clean_tracks(), posixpath.join(run, "table"), posixpath.join(run, "checkpoint"))
    return out.select("day", F.col("rank").cast("int").alias("rank"), "item_id", "listenings")
