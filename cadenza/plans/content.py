"""Genre-based candidates: BM25 weights, content neighbours, candidates and their labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators import content, features, ranking
from cadenza.plans.evaluation import evaluate_lists
from cadenza.plans.stages import stages_for
from cadenza.sources import schemas

NEIGHBOURS = 100
CANDIDATES = 30
COLISTENED = 20


def bm25_genre_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """BM25 weight of each genre in each clean track."""
    st = stages_for(spark, data_dir)

    def build():
        tracks = st.clean_tracks()
        return content.bm25_weights(features.item_tag_matrix(tracks), tracks)
    return st.stage("bm25", build)


def signature_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    st = stages_for(spark, data_dir)

    def build():
        table, rows = content.signature_vectors(st.clean_tracks(), bm25_genre_weights(spark, st),
                                                NEIGHBOURS)
        return content.signature_neighbors(table, rows, NEIGHBOURS)
    return st.stage("signature_neighbors", build)


def content_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 tracks with the most similar genre profile for each clean track."""
    st = stages_for(spark, data_dir)
    sig = st.clean_tracks().select("item_id", content.signature(F.col("genres")).alias("sig"))
    return sig.join(signature_neighbors(spark, st), "sig").select(
        "item_id", "neighbor_id", "sim", "rank")


def colistened_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty tracks most shared by each track's listeners, written as a neighbour table."""
    st = stages_for(spark, data_dir)
    return st.stage("colistened", lambda: content.colistened(st.history(), COLISTENED))


def colistened_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each history user's 30 best unseen tracks by the plays of tracks that share listeners
    with them (written)."""
    st = stages_for(spark, data_dir)

    def build():
        neighbors = colistened_tracks(spark, st).select(
            "item_id", F.col("similar_item_id").alias("neighbor_id"), F.col("score").alias("sim"))
        counts = features.interaction_counts(st.history()).select("user_id", "item_id", "plays")
        return content.recommend_from_neighbors(counts, neighbors, st.history(), CANDIDATES)
    return st.stage("colistened_candidates", build)


def recommend_by_content(history: DataFrame, tracks: DataFrame, neighbors: DataFrame) -> DataFrame:
    """Each user's 30 best unseen tracks by the plays of tracks with a similar genre profile.

    Plays are summed per (user, signature) first, because tracks with one signature share
    their neighbour list. The capped history (at most 100 rows per user) is hash-partitioned
    by user once; per-signature counts, per-(user, track) sums and the per-user top 30 then
    all reuse that partitioning when the neighbour table is broadcast.
    """
    hist = history.repartition("user_id")
    sig = tracks.select("item_id", content.signature(F.col("genres")).alias("sig"))
    counts = hist.join(sig, "item_id").groupBy("user_id", "sig").agg(F.count(F.lit(1)).alias("plays"))
    recs = content.recommend_from_neighbors(counts, neighbors, hist, CANDIDATES, key="sig")
    return recs.select("user_id", "item_id", "score", F.col("rank").cast("int").alias("rank"))


def content_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unseen tracks scored by the user's plays of content-similar tracks; 30 per user.

    The candidates are also written with the fixed (id, id, float) schema for serving.
    """
    st = stages_for(spark, data_dir)
    out = st.stage("content_candidates", lambda: recommend_by_content(
        st.history(), st.clean_tracks(), signature_neighbors(spark, st)))
    st.stage("content_recs", lambda: out, schema=schemas.SCORES)
    return out


def label_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Content candidates marked 1 when the user played the track in the label period."""
    st = stages_for(spark, data_dir)
    cands = content_candidates(spark, st).select("user_id", "item_id", "score")
    return ranking.label_candidates(cands, st.part("labels"))


def sample_negatives(spark: SparkSession, data_dir: str, n: int = 4, seed: int = 42) -> DataFrame:
    """Users with a positive candidate: all positives and up to four seeded negatives."""
    labeled = label_candidates(spark, data_dir)
    return ranking.sample_negatives(labeled, n, seed).select("user_id", "item_id", "score", "target")


def content_candidate_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics at 10 of the content candidates of holdout users."""
    st = stages_for(spark, data_dir)
    return evaluate_lists(st, content_candidates(spark, st))
