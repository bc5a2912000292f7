"""Cleaning, splitting and catalogue reports.

Every function takes a session and the folder holding the input tables
(``<name>.parquet``) and returns a DataFrame; stage tables are written once per
session under the shared checkpoint folder (see ``Stages``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators import cleaning, popularity, profile, split
from cadenza.operators.lists import dedup_live_plays
from cadenza.operators.topk import global_top_k
from cadenza.plans.stages import stages_for
from cadenza.sources.tables import publish_tables, read_table, table_path

TOP_POPULAR = 100


def clean_catalog(spark: SparkSession, data_dir: str, publish_uri: str | None = None) -> DataFrame:
    """Tracks with at least one genre (``item_id`` plus the three lists as stored).

    Writes the cleaned catalogue and play log as stage tables, writes a one-row report of
    the plays dropped as orphans (``orphan_play_count``) beside them, and publishes both
    tables under ``publish_uri`` (any Hadoop URI), by default the session setting
    ``spark.cadenza.publishUri`` or a folder beside the stage tables. A required column
    missing from any of the three raw tables is an error.
    """
    st = stages_for(spark, data_dir)
    st.raw("catalog_names")
    tracks, plays = st.clean_tracks(), st.clean_plays()
    st.stage("clean_report", lambda: orphan_play_count(spark, st))
    prefix = publish_uri or spark.conf.get("spark.cadenza.publishUri", None) or st.path("published")
    publish_tables({"items": tracks, "events": plays}, prefix)
    return tracks


def apply_catalog_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean catalogue after later deliveries, with what happened to each track; written."""
    st = stages_for(spark, data_dir)
    return st.stage("updated_catalogue", lambda: cleaning.apply_updates(
        st.raw("tracks"), read_table(spark, table_path(st.data_dir, "catalog_updates"))), reads=("catalog_updates",))


def genre_cold_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre, how many catalogue tracks nobody played in the training period."""
    st = stages_for(spark, data_dir)
    played = read_table(spark, table_path(st.data_dir, "interactions")).where(
        F.col("started_at") < F.lit(split.TRAIN_END.isoformat(sep=" ")).cast("timestamp_ntz"))
    return popularity.cold_tracks_by_tag(apply_catalog_updates(spark, st), played)


def clean_play_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct plays of clean tracks, renamed; written as a stage table."""
    return stages_for(spark, data_dir).clean_plays()


def merge_live_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean play log with the live plays folded in, written for the next training run."""
    st = stages_for(spark, data_dir)
    return st.stage("merged_plays", lambda: cleaning.append_live_plays(
        st.clean_plays(), dedup_live_plays(st.raw("live_plays")), st.raw("interactions"), st.clean_tracks()),
        reads=("live_plays",))


def split_play_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean plays tagged train / labels / holdout; written partitioned by period."""
    return stages_for(spark, data_dir).split_plays().select(
        "user_id", "item_id", "track_seq", "started_at", "part")


def build_training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest 100 training plays of users with at least 5, with dense user and item codes.

    The code dictionaries are written beside the history for reuse at inference.
    """
    return stages_for(spark, data_dir).history()


def id_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """User, track and genre code dictionaries in one table, told apart by ``kind``."""
    st = stages_for(spark, data_dir)
    return (st.user_codes().select(F.lit("user").alias("kind"), "id", "code")
            .unionByName(st.item_codes().select(F.lit("item").alias("kind"), "id", "code"))
            .unionByName(st.genre_codes().select(F.lit("genre").alias("kind"), "id", "code")))


def top_popular_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most played clean tracks over all periods: the fallback list (written)."""
    st = stages_for(spark, data_dir)
    return st.stage("top_popular", lambda: popularity.top_popular(
        st.clean_plays(), TOP_POPULAR).select("item_id", "listenings",
                                              F.col("rank").cast("int").alias("rank")))


def top_tracks_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most played tracks with their names as stored."""
    st = stages_for(spark, data_dir)
    top = top_popular_tracks(spark, st).where(F.col("rank") <= 10)
    named = popularity.attach_names(top, st.raw("catalog_names"), "track", "item_id")
    return named.select("rank", "item_id", "listenings", "name")


def top_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten genres with most clean plays, with names; a play counts once per genre."""
    st = stages_for(spark, data_dir)
    return popularity.top_tags(st.clean_plays(), st.clean_tracks(), st.raw("catalog_names"), 10)


def artist_popularity(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The most played artists over clean plays, with names and distinct listeners.

    Plays are counted per track before artists are attached; distinct listeners are
    computed only for the k winning artists.
    """
    st = stages_for(spark, data_dir)
    plays, tracks = st.clean_plays(), st.clean_tracks()
    per_artist = popularity.tag_popularity(plays, tracks, col="artists", tag="artist_id")
    top = global_top_k(per_artist, [F.col("plays").desc(), F.col("artist_id").asc()], k)
    # Only plays of the winners' tracks are read for listeners: tracks are matched to the k
    # winning artists first (a broadcast of k ids), then the plays are joined to them.
    winners = F.broadcast(top.select("artist_id"))
    winner_tracks = (tracks.select("item_id", F.explode(F.array_distinct("artists")).alias("artist_id"))
                     .join(winners, "artist_id", "left_semi"))
    listeners = (plays.select("user_id", "item_id").join(winner_tracks, "item_id")
                 .groupBy("artist_id").agg(F.count_distinct("user_id").alias("listeners")))
    named = popularity.attach_names(top, st.raw("catalog_names"), "artist", "artist_id")
    return (named.join(listeners, "artist_id", "left")
            .select(F.col("rank").cast("int").alias("rank"), "artist_id", "name", "plays",
                    F.coalesce("listeners", F.lit(0)).cast("bigint").alias("listeners")))


def least_popular_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five least played clean tracks among those played at least once."""
    st = stages_for(spark, data_dir)
    return popularity.least_popular(st.clean_plays(), 5).select(
        F.col("rank").cast("int").alias("rank"), "item_id", "plays")


def unplayed_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean tracks that no play of the raw log refers to."""
    st = stages_for(spark, data_dir)
    return cleaning.unplayed_items(st.clean_tracks().select("item_id"), st.raw("interactions"),
                                   events_key="track_id")


def _distinct_raw_plays(st) -> DataFrame:
    return cleaning.dedup_plays(st.raw("interactions"))


def track_play_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays per played track id of the raw log (repeated rows once, catalogue ignored)."""
    st = stages_for(spark, data_dir)
    return popularity.item_popularity(_distinct_raw_plays(st), "track_id", "plays")


def plays_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays per user in the raw log; plays with a null track do not count."""
    st = stages_for(spark, data_dir)
    return profile.plays_per_user(_distinct_raw_plays(st))


def orphan_play_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays (repeats once, non-null track) and those whose track is not a clean track."""
    st = stages_for(spark, data_dir)
    plays = _distinct_raw_plays(st).where(F.col("track_id").isNotNull()).select("track_id")
    clean = st.clean_tracks().select(F.col("item_id").alias("track_id"), F.lit(True).alias("_clean"))
    flagged = plays.join(clean, "track_id", "left")
    orphan = F.col("_clean").isNull()
    return flagged.agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_if(orphan).alias("orphan_plays"),
        F.count_distinct(F.when(orphan, F.col("track_id"))).alias("orphan_tracks"))


def genre_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct genres of the clean catalogue with the number of tracks listing each."""
    st = stages_for(spark, data_dir)
    return (st.clean_tracks().select("item_id", F.explode(F.array_distinct("genres")).alias("genre_id"))
            .where(F.col("genre_id").isNotNull())
            .groupBy("genre_id").agg(F.count(F.lit(1)).alias("tracks")))


def numeric_downcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Narrowest integer type holding each integer column of the raw play log."""
    raw = spark.read.parquet(table_path(data_dir, "interactions"))
    return profile.numeric_ranges(raw)


def catalog_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored column of the raw catalogue and play log: type, nulls, empty lists, max."""
    tracks = spark.read.parquet(table_path(data_dir, "tracks"))
    plays = spark.read.parquet(table_path(data_dir, "interactions"))
    return profile.profile_table(tracks, "tracks").unionByName(
        profile.profile_table(plays, "interactions"))


def _named(name_col):
    """A name that is non-null and not empty once white space is stripped from both ends."""
    return name_col.isNotNull() & (F.regexp_replace(name_col, r"^\s+|\s+$", "") != F.lit(""))


def catalog_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per object type of the names dictionary: rows, distinct ids, ids with a name."""
    names = stages_for(spark, data_dir).raw("catalog_names")
    return names.groupBy("type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("id").alias("ids"),
        F.count_distinct(F.when(_named(F.col("name")), F.col("id"))).alias("named"))


def catalogue_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row quality report of the raw tables before cleaning.

    Each figure is an aggregate evaluated as a scalar subquery; the row is assembled
    without joining the tables to one another.
    """
    st = stages_for(spark, data_dir)
    tracks, names, plays = st.raw("tracks"), st.raw("catalog_names"), st.raw("interactions")
    distinct_plays = cleaning.dedup_plays(plays)
    untagged = F.col("genres").isNull() | (F.size("genres") == 0)
    named_tracks = names.where((F.col("type") == "track") & _named(F.col("name"))).select(
        F.col("id").alias("track_id"))
    orphans = cleaning.orphan_events(distinct_plays.where(F.col("track_id").isNotNull()), tracks,
                                     key="track_id", items_key="track_id")
    # One aggregate per table; each figure is then a field of a one-row scalar subquery.
    t = tracks.agg(F.count(F.lit(1)).alias("tracks"), F.count_if(untagged).alias("untagged_tracks"))
    p = plays.agg(F.count(F.lit(1)).alias("plays"),
                  (F.count(F.lit(1)) - F.count_distinct("user_id", "track_seq")).alias("repeated_plays"),
                  F.count_if(F.col("track_id").isNull()).alias("null_track_plays"),
                  F.count_if(F.col("started_at").isNull()).alias("null_time_plays"))
    n = names.agg((F.count(F.lit(1)) - F.count_distinct("id", "type")).alias("repeated_names"))
    o = orphans.agg(F.count(F.lit(1)).alias("orphan_plays"))
    u = tracks.join(named_tracks, "track_id", "left_anti").agg(F.count(F.lit(1)).alias("unnamed_tracks"))
    whole = {"t": t.select(F.struct("*")).scalar(), "p": p.select(F.struct("*")).scalar(),
             "n": n.select(F.struct("*")).scalar(), "o": o.select(F.struct("*")).scalar(),
             "u": u.select(F.struct("*")).scalar()}
    order = [("tracks", "t"), ("untagged_tracks", "t"), ("plays", "p"), ("repeated_plays", "p"),
             ("null_track_plays", "p"), ("null_time_plays", "p"), ("orphan_plays", "o"),
             ("unnamed_tracks", "u"), ("repeated_names", "n")]
    return spark.range(1).select(*[whole[src][name].cast("bigint").alias(name) for name, src in order])


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays, users, tracks, null-time plays and first and last day of each period."""
    st = stages_for(spark, data_dir)
    stats = st.split_plays().groupBy("part").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("item_id").alias("tracks"),
        F.count_if(F.col("started_at").isNull()).alias("null_time_plays"),
        F.min(F.to_date("started_at")).alias("first_day"),
        F.max(F.to_date("started_at")).alias("last_day"))
    parts = spark.createDataFrame([(p,) for p in split.PARTS], "part string")
    zero = F.lit(0).cast("bigint")
    return parts.join(stats, "part", "left").select(
        "part",
        *[F.coalesce(c, zero).alias(c) for c in ("plays", "users", "tracks", "null_time_plays")],
        "first_day", "last_day")


def holdout_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with a holdout play: their plays, distinct tracks and presence in the history."""
    st = stages_for(spark, data_dir)
    per_user = st.part("holdout").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("holdout_plays"),
        F.count_distinct("item_id").alias("holdout_tracks"))
    known = st.history().select("user_id").distinct().withColumn("_in", F.lit(True))
    return per_user.join(known, "user_id", "left").select(
        "user_id", "holdout_plays", "holdout_tracks",
        F.coalesce("_in", F.lit(False)).alias("in_history"))


def extended_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The capped history plus the label-period plays of the same users (bag union)."""
    st = stages_for(spark, data_dir)
    hist = st.history().select("user_id", "item_id", "track_seq", "started_at")
    labels = st.part("labels").join(hist.select("user_id").distinct(), "user_id", "left_semi")
    return split.append_rows(hist, labels.select(*hist.columns))


def activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty log-scale bins of plays per user (users with at least one play)."""
    return profile.activity_histogram(plays_per_user(spark, data_dir), 20)


def activity_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian density of log10(plays per user) on a 200-point grid."""
    return profile.activity_density(plays_per_user(spark, data_dir))


def activity_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 50/90/99/99.9% quantiles of plays per user."""
    return profile.approx_quantiles(plays_per_user(spark, data_dir))


def listener_cardinality_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct listeners per played track of the raw log (exact when small)."""
    plays = stages_for(spark, data_dir).raw("interactions").where(F.col("track_id").isNotNull())
    return profile.approx_distinct_per_key(plays, "track_id", "user_id",
                                           out="listeners_estimate")
