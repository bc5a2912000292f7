"""Collaborative candidates: implicit ALS on the capped history, personal candidates and
item-to-item neighbours by factor cosine."""

from __future__ import annotations

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators import factors, metrics
from cadenza.plans.features import user_item_counts
from cadenza.plans.stages import stages_for
from cadenza.sources import schemas

RANK = 32
ITERATIONS = 10
REG = 0.05
PERSONAL = 30
SIMILAR = 20

# Settings compared before the final fit.
TUNED_FACTORS = (16, 32, 64)
TUNED_REGULARISATION = (0.01, 0.05, 0.25)


def als_model(spark: SparkSession, data_dir: str) -> ALSModel:
    """The fitted factorisation, saved under the run folder (fitted once per input)."""
    st = stages_for(spark, data_dir)

    def build():
        path = st.path("als_model")
        if not st.done(path):
            model = factors.fit_als(user_item_counts(spark, st), RANK, ITERATIONS, REG)
            model.write().overwrite().save(path)
            st.mark_done(path)
        return ALSModel.load(path)
    return st.memo("als_model", build)


def _n_items(item_codes: DataFrame) -> int:
    """Number of item codes (a one-row summary)."""
    return item_codes.agg(F.coalesce(F.max("code"), F.lit(-1))).first()[0] + 1


def item_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """(code, features) of the fitted item factors, written."""
    st = stages_for(spark, data_dir)
    return st.stage("item_factors", lambda: als_model(spark, st).itemFactors.select(
        F.col("id").alias("code"), "features"))


def user_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """(code, features) of the fitted user factors, written."""
    st = stages_for(spark, data_dir)
    return st.stage("user_factors", lambda: als_model(spark, st).userFactors.select(
        F.col("id").alias("code"), "features"))


def named_users(users: DataFrame, user_codes: DataFrame) -> DataFrame:
    """(user_id, features) of factors known by code."""
    return users.join(user_codes, "code").select(F.col("id").alias("user_id"), "features")


def fit_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row, the penalty per rating of the fit; folding in new plays needs the same."""
    st = stages_for(spark, data_dir)
    return st.stage("als_penalty", lambda: spark.createDataFrame(
        [(factors.row_penalty(user_item_counts(spark, st), REG),)], "penalty double"))


def recommend_by_factors(history: DataFrame, users: DataFrame, items: DataFrame, item_codes: DataFrame,
                         k: int, out_path: str, rank: int = RANK) -> DataFrame:
    """(user_id, item_id, score, rank): the ``k`` tracks outside each user's history with the
    highest predicted preference, for the history users that have factors.

    ``users`` holds (user_id, features), ``items`` (code, features), ``item_codes`` (id, code).
    Working rows are written to ``out_path``.
    """
    tracks = item_codes.select("code", F.col("id").alias("item_id"))
    seen = history.select("user_id", "item_id").join(tracks, "item_id", "left").groupBy("user_id").agg(
        F.collect_set("code").alias("exclude"))
    queries = users.join(seen, "user_id").select(F.col("user_id").alias("qid"), "features", "exclude")
    top = factors.top_k_by_factors(queries, items, _n_items(item_codes), rank, k, out_path)
    return top.withColumnRenamed("qid", "user_id").join(tracks, "code").select("user_id", "item_id", "score", "rank")


def als_personal_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each history user's 30 best tracks by predicted preference, history tracks excluded.

    Written with the fixed (id, id, float) schema.
    """
    st = stages_for(spark, data_dir)
    return st.stage("als_candidates", lambda: recommend_by_factors(
        st.history(), named_users(user_factors(spark, st), st.user_codes()), item_factors(spark, st),
        st.item_codes(), PERSONAL, st.path("als_topk")), schema=schemas.SCORES)


def tune_factorisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall at 10 on the label period for each setting of the factorisation.

    ``best`` marks the highest recall, then fewer factors, then the higher regularisation.
    Only users with a label-period play are given lists, since no others are scored.
    """
    st = stages_for(spark, data_dir)

    def build():
        counts, truth = user_item_counts(spark, st), st.part("labels").select("user_id", "item_id")
        judged = metrics.restrict_audience(st.history(), truth)
        rows = []
        for rank in TUNED_FACTORS:
            for reg in TUNED_REGULARISATION:
                model = factors.fit_als(counts, rank, ITERATIONS, reg)
                users, items = (f.withColumnRenamed("id", "code") for f in (model.userFactors, model.itemFactors))
                lists = recommend_by_factors(judged, named_users(users, st.user_codes()), items,
                                             st.item_codes(), 10, st.path(f"tuning_topk_{rank}_{reg}"), rank)
                found = metrics.evaluate(lists, truth, judged, F.lit(1), distinct=True).select(
                    "precision_at_10", "recall_at_10", "users").first()
                rows.append((rank, reg, *found))
        best = max(rows, key=lambda r: (r[3] or 0.0, -r[0], r[1]))
        return spark.createDataFrame(
            [(*r, r is best) for r in rows], "factors int, regularisation double, precision_at_10 double, "
            "recall_at_10 double, users bigint, best boolean")
    return st.stage("factor_tuning", build)


def als_similar_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 clean tracks with the highest factor cosine for each clean track (itself
    included); a track without a learned factor has a zero vector and scores 0.

    Written with the fixed neighbour schema.
    """
    st = stages_for(spark, data_dir)

    def build():
        codes = st.item_codes()
        queries = (codes.join(item_factors(spark, st), "code", "left")
                   .select(F.col("code").cast("long").alias("qid"), "features"))
        found = factors.top_k_by_factors(queries, item_factors(spark, st), _n_items(codes), RANK,
                                         SIMILAR, st.path("similar_topk"), normalize=True)
        top = factors.with_own_item(found, queries, SIMILAR)
        ids = codes.select(F.col("code").cast("long").alias("qid"), F.col("id").alias("item_id"))
        nbs = codes.select(F.col("code"), F.col("id").alias("similar_item_id"))
        return (top.join(ids, "qid").join(nbs, "code")
                .select("item_id", "similar_item_id", "score", "rank"))
    return st.stage("als_similar", build, schema=schemas.NEIGHBOURS)
