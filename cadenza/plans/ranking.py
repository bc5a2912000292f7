"""Second stage: train a boosted-tree re-ranker on labelled candidates and produce, score
and evaluate the final personal lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators import intervals, metrics, popularity, ranking, trees
from cadenza.plans.content import colistened_candidates, content_candidates
from cadenza.plans.evaluation import evaluate_lists
from cadenza.plans.factors import als_personal_candidates
from cadenza.plans.features import item_feature_table, user_feature_table
from cadenza.plans.stages import Stages, stages_for

ROUNDS = 1000
RATE = 0.1
DEPTH = 6
FINAL_K = 100


def _als(st: Stages) -> DataFrame:
    return als_personal_candidates(st.spark, st)


def _content(st: Stages) -> DataFrame:
    return content_candidates(st.spark, st).select("user_id", "item_id", "score")


def _colistened(st: Stages) -> DataFrame:
    return colistened_candidates(st.spark, st).select("user_id", "item_id", "score")


# Candidate sources by the name of their score. Any (user_id, item_id, score) table can be one.
SOURCES = {"als_score": _als, "cnt_score": _content}
THREE_SOURCES = {**SOURCES, "colisten_score": _colistened}


def _candidates(st: Stages, sources: dict, audience: DataFrame | None = None) -> dict[str, DataFrame]:
    found = {name: source(st) for name, source in sources.items()}
    if audience is None:
        return found
    return {name: table.join(audience, "user_id", "left_semi") for name, table in found.items()}


def _label(sources: dict) -> str:
    """Distinguishes the stage tables made from other than the two standard sources."""
    return "" if sources is SOURCES else "-" + "-".join(sources)


def _training_set(st: Stages, sources: dict = SOURCES) -> DataFrame:
    return st.stage("training_set" + _label(sources), lambda: ranking.training_set(
        _candidates(st, sources), st.part("labels"),
        user_feature_table(st.spark, st), item_feature_table(st.spark, st)).hint("rebalance"))


def ranker_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled, negatively sampled candidate pairs with both scores and all features."""
    return _training_set(stages_for(spark, data_dir))


def ranker(spark: SparkSession, data_dir: str, rounds: int = ROUNDS, sources: dict = SOURCES) -> DataFrame:
    """The fitted re-ranker's trees, fitted once per training input and saved as they are made."""
    st = stages_for(spark, data_dir)
    return st.memo(f"ranker-{rounds}" + _label(sources), lambda: ranking.fit_ranker(
        _training_set(st, sources), st.path("ranker" + _label(sources)), rounds, RATE, DEPTH,
        ranking.ranker_features(sources)))


def fit_reranker(spark: SparkSession, data_dir: str, rounds: int = ROUNDS) -> DataFrame:
    """Train the re-ranker (1000 rounds, rate 0.1, depth 6); returns its feature importances."""
    model = ranker(spark, data_dir, rounds)
    rows = [(name, share, rounds, DEPTH, RATE) for name, share in trees.importances(model, ranking.FEATURES)]
    return spark.createDataFrame(
        rows, "feature string, importance double, rounds int, depth int, learning_rate double")


def ranker_learning_curve(spark: SparkSession, data_dir: str, rounds: int = ROUNDS) -> DataFrame:
    """Training log-loss after each boosting round."""
    st = stages_for(spark, data_dir)
    return ranking.learning_curve(ranker(spark, st, rounds), _training_set(st))


def _audience(st) -> DataFrame:
    return st.part("holdout").select("user_id").distinct()


def _audience_candidates(st: Stages, sources: dict = SOURCES) -> DataFrame:
    """Merged candidates of holdout users with all features (missing values 0)."""
    def build():
        merged = ranking.merge_candidates(_candidates(st, sources, _audience(st)))
        return ranking.attach_features(merged, user_feature_table(st.spark, st),
                                       item_feature_table(st.spark, st)).select(
            "user_id", "item_id", *ranking.ranker_features(sources))
    return st.stage("audience_candidates" + _label(sources), build)


def score_candidates(spark: SparkSession, data_dir: str, rounds: int = ROUNDS) -> DataFrame:
    """Re-ranker probability for each merged candidate pair of the holdout audience."""
    st = stages_for(spark, data_dir)
    scored = ranking.score_candidates(ranker(spark, st, rounds), _audience_candidates(st))
    return scored.select("user_id", "item_id", "probability")


def final_lists(scored: DataFrame) -> DataFrame:
    """Up to 100 tracks of each user by ``cb_score``, in the order of user and rank."""
    return _by_user(ranking.rerank(scored, FINAL_K).select(
        "user_id", "item_id", "cb_score", F.col("rank").cast("int").alias("rank")))


def _by_user(lists: DataFrame) -> DataFrame:
    return lists.repartitionByRange("user_id").sortWithinPartitions("user_id", "rank")


def rerank_recommendations(spark: SparkSession, data_dir: str, rounds: int = ROUNDS) -> DataFrame:
    """Final ranked personal lists of holdout users (up to 100), written sorted by user
    and rank."""
    st = stages_for(spark, data_dir)

    def build():
        scored = score_candidates(spark, st, rounds).select(
            "user_id", "item_id", F.col("probability").alias("cb_score"))
        return final_lists(scored)
    return st.stage(f"recommendations-{rounds}", build)


def rerank_three_sources(spark: SparkSession, data_dir: str, rounds: int = ROUNDS) -> DataFrame:
    """Personal lists of holdout users from three candidate sources: factors, genres and
    co-listening. The scores tell which source proposed a track (null: it did not); none is cut."""
    st = stages_for(spark, data_dir)

    def build():
        columns = ranking.ranker_features(THREE_SOURCES)
        scored = ranking.score_candidates(ranker(spark, st, rounds, THREE_SOURCES),
                                          _audience_candidates(st, THREE_SOURCES), columns)
        proposed = ranking.merge_candidates(_candidates(st, THREE_SOURCES, _audience(st)))
        lists = proposed.join(scored.select("user_id", "item_id", F.col("probability").alias("cb_score")),
                              ["user_id", "item_id"])
        return _by_user(ranking.rerank(lists, None).select(
            "user_id", "item_id", F.col("als_score").cast("float").alias("als_score"), "cnt_score",
            "colisten_score", "cb_score", F.col("rank").cast("int").alias("rank")))
    return st.stage(f"recommendations-three-{rounds}", build)


def candidate_source_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many label-period plays of new tracks each candidate source finds, alone and together."""
    st = stages_for(spark, data_dir)
    history = st.history().select("user_id", "item_id").distinct()
    truth = (st.part("labels").select("user_id", "item_id").distinct()
             .join(history.select("user_id").distinct(), "user_id", "left_semi")
             .join(history, ["user_id", "item_id"], "left_anti"))
    found = _candidates(st, THREE_SOURCES)
    return metrics.source_recall({"als": found["als_score"], "content": found["cnt_score"],
                                  "colistened": found["colisten_score"]}, truth)


def als_candidate_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics at 10 of the ALS candidate lists alone (top 10 by predicted preference)."""
    st = stages_for(spark, data_dir)
    als = ranking.rerank(als_personal_candidates(spark, st).withColumnRenamed("score", "cb_score"), 10)
    return evaluate_lists(st, als.select("user_id", "item_id", "rank"))


def reranked_metrics(spark: SparkSession, data_dir: str, rounds: int = ROUNDS) -> DataFrame:
    """Metrics at 10 of the final re-ranked lists, to follow ranking quality between runs."""
    st = stages_for(spark, data_dir)
    final = rerank_recommendations(spark, st, rounds).where(F.col("rank") <= 10)
    return evaluate_lists(st, final.select("user_id", "item_id", "rank"))


def _compared_lists(st: Stages, rounds: int) -> dict[str, DataFrame]:
    """The first ten tracks that each recommender gives the holdout users."""
    als = ranking.rerank(als_personal_candidates(st.spark, st).withColumnRenamed("score", "cb_score"), 10)
    return {
        "popular": metrics.popular_for_users(_audience(st), popularity.top_popular(st.part("train"), 10), 10),
        "als": als,
        "reranked": rerank_recommendations(st.spark, st, rounds),
    }


def evaluate_recommenders(spark: SparkSession, data_dir: str, rounds: int = ROUNDS) -> DataFrame:
    """Precision, recall, coverage and novelty at 10 of the popular, ALS and re-ranked
    lists on holdout users, both counting modes."""
    st, out = stages_for(spark, data_dir), None
    for name, recs in _compared_lists(st, rounds).items():
        part = evaluate_lists(st, recs.select("user_id", "item_id", "rank")).select(
            F.lit(name).alias("model"), "*")
        out = part if out is None else out.unionByName(part)
    return out


def recommender_intervals(spark: SparkSession, data_dir: str, rounds: int = ROUNDS) -> DataFrame:
    """95% confidence intervals of the three recommenders' metrics and of their differences."""
    st = stages_for(spark, data_dir)
    history = st.history().select("user_id", "item_id")
    scores = {name: metrics.user_scores(recs, st.part("holdout"), history)
              for name, recs in _compared_lists(st, rounds).items()}
    return intervals.bootstrap_intervals(scores, [("als", "popular"), ("reranked", "als"), ("reranked", "popular")])
