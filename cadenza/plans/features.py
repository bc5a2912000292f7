"""Feature tables and their building blocks over the capped training history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators import features, profile
from cadenza.operators.parts import deal_out
from cadenza.plans.stages import HISTORY_CAP, MIN_TRAIN_PLAYS, stages_for
from cadenza.session import new_run_dir
from cadenza.streaming import feature_state


def user_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays per (user, track) of the history with both dense codes: the ALS input."""
    st = stages_for(spark, data_dir)
    return st.stage("user_item_counts", lambda: features.interaction_counts(st.history())).select(
        "user_id", "item_id", "user_code", "item_code", "plays")


def item_genre_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track x genre incidence of the clean catalogue with dense genre codes."""
    st = stages_for(spark, data_dir)
    m = features.item_tag_matrix(st.clean_tracks())
    codes = st.genre_codes().select(F.col("id").alias("genre_id"), F.col("code").alias("genre_code"))
    return m.join(codes, "genre_id").select("item_id", "genre_id", "genre_code", "value")


def daily_track_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays per track per calendar day of the history."""
    return features.daily_item_plays(stages_for(spark, data_dir).history())


def track_recent_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays of each track in the 7 and 30 days ending at the history's latest play."""
    st = stages_for(spark, data_dir)
    return features.item_recent_counts(st.history(), st.history_max_time())


def track_trend_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily trend indicators per track: moving average, velocity, growth, EWMAs, momentum."""
    st = stages_for(spark, data_dir)
    return features.trend_series(deal_out(daily_track_plays(spark, st), st.history().count(), "item_id"))


def item_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Popularity and trend features of recently played tracks (written)."""
    st = stages_for(spark, data_dir)
    return st.stage("item_features", lambda: features.item_features(st.history(), st.history_max_time()))


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user plays, distinct tracks, first and last play, lifetime, recency, replay rate."""
    st = stages_for(spark, data_dir)
    return features.user_activity(st.history(), st.history_max_time())


def user_recent_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user plays in the last 7 and 30 days of the history (0 when idle)."""
    st = stages_for(spark, data_dir)
    return features.user_recent_counts(st.history(), st.history_max_time())


def user_genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays per user and genre over the history."""
    st = stages_for(spark, data_dir)
    return features.user_tag_counts(st.history(), st.clean_tracks())


def user_genre_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the catalogue's genres each user has played."""
    st = stages_for(spark, data_dir)
    vocab = profile.cardinality(st.clean_tracks(), "genres")
    return features.user_tag_ratio(user_genre_counts(spark, st), vocab)


def user_top_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's three most played genres as columns."""
    return features.pivot_top_tags(features.user_top_tags(user_genre_counts(spark, data_dir)))


def user_unique_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct artists over each user's distinct history tracks."""
    st = stages_for(spark, data_dir)
    return features.user_unique_artists(st.history(), st.clean_tracks())


def user_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twelve per-user ranker features (written)."""
    st = stages_for(spark, data_dir)
    vocab = profile.cardinality(st.clean_tracks(), "genres")
    return st.stage("user_features", lambda: features.user_features(
        st.history(), st.clean_tracks(), st.history_max_time(), vocab))


def update_feature_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The track features after the live plays, with the user features written beside them.

    The stored state starts with the play log; then each day of live plays that it lacks is added
    in a run of its own. ``spark.cadenza.featureDir`` names the folder in which the state is kept
    between calls; without it each change of the input starts afresh.
    """
    from cadenza.plans.catalogue import merge_live_plays

    st = stages_for(spark, data_dir)

    def build() -> DataFrame:
        folder = spark.conf.get("spark.cadenza.featureDir", None) or new_run_dir(spark, "feature-state")
        plays = merge_live_plays(spark, st)
        live = plays.where("source = 'live'").withColumn("day", F.to_date("started_at"))
        if "log" not in feature_state.added(spark, folder):
            feature_state.add_plays(plays.where("source = 'log'"), "log", folder, HISTORY_CAP, MIN_TRAIN_PLAYS)
        for row in live.select("day").distinct().orderBy("day").collect():
            feature_state.add_plays(live.where(F.col("day") == row.day), f"{row.day}", folder, HISTORY_CAP, MIN_TRAIN_PLAYS)
        history = st.stage("updated_history", lambda: feature_state.stored_history(spark, folder, MIN_TRAIN_PLAYS),
                           reads=("live_plays",))
        tracks, latest = st.clean_tracks(), history.select(F.max("started_at")).scalar()
        st.stage("updated_user_features", lambda: features.user_features(
            history, tracks, latest, profile.cardinality(tracks, "genres")), reads=("live_plays",))
        return feature_state.track_features(feature_state.track_days(spark, folder))
    return st.stage("updated_item_features", build, reads=("live_plays",))


def genre_daily_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily plays per genre over clean plays with a seven-row moving average."""
    st = stages_for(spark, data_dir)
    return features.tag_daily_trends(st.clean_plays(), st.clean_tracks()).select(
        "genre_id", "day", "plays", "moving_avg_7d")
