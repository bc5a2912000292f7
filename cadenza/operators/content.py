"""Genre-based similarity: BM25 weights, exact top-k neighbours and content candidates.

Tracks are documents and genres are terms. Tracks with the same genre multiset (their
*signature*) have the same weight vector, so neighbours are computed once per signature.

A self-join on genre would emit every pair of signatures that share a genre, which is quadratic
in the largest genre. Instead each task receives all vectors once, adds up the products of its own
signatures with numpy and returns only the best, so no pair becomes a row. All products of weights
within a genre share one sign, so every contribution is non-negative.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.operators import blocks
from cadenza.operators.dictionary import id_dictionary
from cadenza.operators.topk import rank_per_group, round9

K1 = 1.2
B = 0.75


def signature(genres: Column) -> Column:
    """Genre multiset of a track, in a canonical order."""
    return F.sort_array(F.filter(genres, lambda g: g.isNotNull()))


def bm25_weights(matrix: DataFrame, documents: DataFrame | None = None, k1: float = K1,
                 b: float = B, tag: str = "genre_id", tf: str = "value") -> DataFrame:
    """BM25 weight of each (item, tag) of a term-frequency matrix.

    idf = ln(N) - ln(1 + items with the tag); norm = 1 - b + b * len / mean len;
    weight = idf * tf * (k1 + 1) / (k1 * norm + tf). N (the rows of ``documents``, or the
    items of the matrix) and the mean length are scalar subqueries; document frequencies
    are a group-by over tags.
    """
    lengths = matrix.groupBy("item_id").agg(F.sum(tf).alias("_len"))
    docs = documents if documents is not None else lengths
    n_items = docs.select(F.count(F.lit(1))).scalar()
    avg_len = matrix.select(F.sum(tf)).scalar() / n_items.cast("double")
    df = matrix.groupBy(tag).agg(F.count(F.lit(1)).alias("_df"))
    idf = F.log(n_items.cast("double")) - F.log(F.lit(1.0) + F.col("_df"))
    norm = F.lit(1.0 - b) + F.lit(b) * F.col("_len") / avg_len
    x = F.col(tf).cast("double")
    weight = idf * x * F.lit(k1 + 1.0) / (F.lit(k1) * norm + x)
    return (matrix.join(lengths, "item_id").join(df, tag)
            .select("item_id", tag, weight.alias("weight")))


def signature_vectors(items: DataFrame, weights: DataFrame, k: int,
                      tag: str = "genre_id") -> tuple[DataFrame, DataFrame]:
    """Per signature its ``k`` smallest item ids; and the (signature, tag, weight) rows."""
    sig = items.select("item_id", signature(F.col("genres")).alias("sig"))
    first_ids = rank_per_group(sig, "sig", [F.col("item_id").asc()], k=k, rank_col="_r",
                               salt_by=["item_id"])
    ids = first_ids.groupBy("sig").agg(F.sort_array(F.collect_list("item_id")).alias("first_ids"))
    rows = (weights.join(sig, "item_id").groupBy("sig", tag)
            .agg(F.first("weight").alias("weight")))
    return ids, rows


def signature_neighbors(table: DataFrame, rows: DataFrame, k: int = 100, depth: int | None = None,
                        tag: str = "genre_id") -> DataFrame:
    """Top-k item neighbours of every signature: (sig, neighbor_id, sim, rank).

    ``sim`` is the unnormalised BM25 dot product rounded to 9 places; ties go to the
    lower item id; the query's own items are eligible. The ``depth`` signatures with the greatest
    weight in each genre (default 4k) give the score that all others must reach.
    """
    entries = F.sort_array(F.collect_list(F.struct(F.col(tag).alias("tag"), F.abs("weight").alias("weight"))))
    vectors = rows.groupBy("sig").agg(entries.alias("v")).join(table, "sig").select(
        "sig", F.col("v.tag").alias("tags"), F.col("v.weight").alias("weights"), F.col("first_ids").alias("ids"))
    found = blocks.closest_groups(vectors, k, depth or 4 * k).withColumn("sim", round9("sim"))
    best = rank_per_group(found, "sig", [F.col("sim").desc(), F.col("neighbor_id").asc()], k=k)
    return best.select("sig", "neighbor_id", "sim", F.col("rank").cast("int").alias("rank"))


def content_neighbors(items: DataFrame, weights: DataFrame, k: int = 100) -> DataFrame:
    """Top-k neighbours of every item: (item_id, neighbor_id, sim, rank)."""
    table, rows = signature_vectors(items, weights, k)
    nb = signature_neighbors(table, rows, k)
    sig = items.select("item_id", signature(F.col("genres")).alias("sig"))
    return sig.join(nb, "sig").select("item_id", "neighbor_id", "sim", "rank")


def recommend_from_neighbors(counts: DataFrame, neighbors: DataFrame, seen: DataFrame,
                             n: int = 30, key: str = "item_id") -> DataFrame:
    """score(u, j) = sum_i plays(u, i) * sim(i, j); top n unseen j per user, ties by id.

    ``counts`` (user_id, key, plays); ``neighbors`` (key, neighbor_id, sim); ``seen``
    (user_id, item_id) pairs to drop. A user's rows must be bounded, as in a capped history. Keys
    that are no whole numbers, such as signatures, are numbered first.
    """
    if counts.schema[key].dataType != T.LongType():
        codes = id_dictionary(neighbors, key, id_name=key, code_name="_code")
        counts, neighbors = (df.join(codes, key).drop(key).withColumnRenamed("_code", key) for df in (counts, neighbors))
    best = blocks.best_by_neighbors(counts.withColumnRenamed(key, "key"), neighbors.withColumnRenamed(key, "key"), seen, n)
    return best.withColumn("score", round9("score"))


def colistened(history: DataFrame, k: int) -> DataFrame:
    """The ``k`` tracks that share most listeners with each track, by cosine.

    ``history`` (user_id, item_id, item_code) holds a bounded number of plays per user. Shared
    listeners are counted inside tasks, so the pairs of a user's tracks are never shuffled.
    """
    shared = blocks.shared_users(history, k)
    scored = shared.select("item_id", "similar_item_id", "together",
                           round9(F.col("together") / F.sqrt(F.col("product").cast("double"))).alias("score"))
    return rank_per_group(scored, "item_id", [F.col("score").desc(), F.col("similar_item_id").asc()], k=k)
