"""Implicit-feedback matrix factorisation and exact top-k over learned factors.

Fitting is MLlib's distributed ALS. Scoring every user (or item) against every item is
quadratic arithmetic, as in any exact method. Queries and candidates are cut into blocks of
bounded size, and a shuffle brings each query block together with each candidate chunk. The
two are multiplied, excluded items are masked, and only a top-k per query comes out, so no
all-pairs table is ever formed and no factors pass through Spark's driver. A final
per-query top-k merges the chunks.
Ties are broken by the lower item code, which follows the item id order.
"""

from __future__ import annotations

import posixpath
import sys
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.operators.topk import rank_per_group

# Functions of this module run inside tasks; ship them by value so executors need only
# numpy and pyarrow, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_CHUNK_BYTES = 64 << 20
LEVEL_SHARES = (1 / 16, 1 / 4)      # of all candidates, by vector length, at the bounds of the levels
QUERY_BLOCK = 8192
ROWS, COLUMNS = 256, 1 << 13          # of the scores held at a time
_RESULT_SCHEMA = T.StructType([
    T.StructField("qid", T.LongType()),
    T.StructField("code", T.IntegerType()),
    T.StructField("score", T.DoubleType()),
])


def row_penalty(counts: DataFrame, reg: float) -> float:
    """The penalty per rating that keeps the average penalty of a user at ``reg``.

    MLlib multiplies the penalty by each row's number of ratings, hence the division by their
    mean number per user (one bounded summary).
    """
    per_user = counts.groupBy("user_code").agg(F.count(F.lit(1)).alias("_n"))
    return reg / float(per_user.agg(F.avg("_n")).first()[0] or 1.0)


def fit_als(counts: DataFrame, rank: int = 32, iterations: int = 10, reg: float = 0.05,
            seed: int = 42, checkpoint_interval: int = 5) -> ALSModel:
    """Implicit ALS on (user_code, item_code, plays) with confidence equal to the play count.

    Spark's confidence is 1 + alpha * r, so r = plays - 1 + 1e-6 with alpha = 1 gives
    confidence = plays and preference 1 for every observed pair.
    """
    ratings = counts.select(F.col("user_code").alias("user"), F.col("item_code").alias("item"),
                            (F.col("plays") - F.lit(1.0) + F.lit(1e-6)).cast("float").alias("rating"))
    # One block per core at most: every pass sends a user's or track's factors once to each block
    # that needs them, so more blocks mean more copies.
    spark = counts.sparkSession
    blocks = max(1, min(int(spark.conf.get("spark.sql.shuffle.partitions", "10")), spark.sparkContext.defaultParallelism))
    als = ALS(numUserBlocks=blocks, numItemBlocks=blocks, rank=rank, maxIter=iterations,
              regParam=row_penalty(counts, reg), implicitPrefs=True, alpha=1.0, seed=seed, userCol="user",
              itemCol="item", ratingCol="rating", checkpointInterval=checkpoint_interval, coldStartStrategy="nan")
    return als.fit(ratings)


def _gram(items: DataFrame, rank: int) -> np.ndarray:
    """Sum of the outer products of all item factors; each task sends one small matrix."""
    def run(batches):
        total = np.zeros((rank, rank))
        for batch in batches:
            rows = _matrix(pa.chunked_array([batch.column(0)]), rank, False)
            total += rows.T @ rows
        yield pa.RecordBatch.from_pydict({"part": [total.ravel().tolist()]})
    parts = items.select("features").mapInArrow(run, "part array<double>")
    sums = parts.select(F.posexplode("part").alias("at", "x")).groupBy("at").agg(F.sum("x").alias("x"))
    return np.array([r.x for r in sums.orderBy("at").collect()] or [0.0] * rank ** 2).reshape(rank, rank)


def fold_in(counts: DataFrame, items: DataFrame, rank: int, penalty: float) -> DataFrame:
    """(user_id, features): the factors that the plays in ``counts`` (user_id, item_code, plays) give
    their users while the item factors ``items`` (code, features) stay as they are.

    It is the closed-form user step of the factorisation, so users unknown at the fit get factors as
    well and known ones follow their newest plays. Items without factors don't count; a user
    with none else has no row. A user's pairs must be bounded, as in a capped history.
    """
    gram = _gram(items, rank)

    def run(batches):
        for batch in batches:
            out = []
            for plays, vectors in zip(batch.column("plays").to_pylist(), batch.column("vectors")):
                rows = np.asarray(vectors.values.flatten(), np.float64).reshape(-1, rank)
                weight = np.array(plays) - 1.0 + 1e-6
                left = gram + (rows.T * weight) @ rows + penalty * len(rows) * np.eye(rank)
                out.append(np.linalg.solve(left, rows.T @ (1.0 + weight)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("user_id"), pa.array(out, pa.list_(pa.float32()))], ["user_id", "features"])
    known = counts.join(items.select(F.col("code").alias("item_code"), "features"), "item_code")
    lists = known.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("item_code", "plays", "features"))).alias("_r"))
    return lists.select("user_id", F.col("_r.plays").alias("plays"), F.col("_r.features").alias("vectors")).mapInArrow(
        run, T.StructType([lists.schema["user_id"], T.StructField("features", T.ArrayType(T.FloatType()))]))


def _select_top(S: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column indices of the k largest finite entries per row, ties by lower column."""
    m = S.shape[1]
    kk = min(k, m)
    kth = np.partition(S, m - kk, axis=1)[:, m - kk]
    above = S > kth[:, None]
    ties = S == kth[:, None]
    need = kk - above.sum(axis=1)
    take = above | (ties & (np.cumsum(ties, axis=1) <= need[:, None]))
    take &= np.isfinite(S)
    return np.nonzero(take)


def _search(Q: np.ndarray, mat: np.ndarray, skip_rows: np.ndarray, skip_cols: np.ndarray,
            k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, columns and scores of the ``k`` best products of each row of ``Q`` with the rows of ``mat``.

    ``skip_rows`` is sorted. Products in single precision tell which columns may be among the best; only
    these are worked out in double precision, so the result is that of double precision throughout.
    """
    single, found = mat.astype(np.float32), []
    longest = np.sqrt(np.einsum("ij,ij->i", mat, mat).max(initial=0.0))
    for s in range(0, len(Q), ROWS):
        here = slice(*np.searchsorted(skip_rows, [s, s + ROWS]))
        r, c, scores = _search_rows(Q[s:s + ROWS], mat, single, longest, skip_rows[here] - s, skip_cols[here], k)
        found.append((r + s, c, scores))
    rows, cols, scores = (np.concatenate(part) for part in zip(*found))
    return rows, cols, scores


def _search_rows(Q: np.ndarray, mat: np.ndarray, single: np.ndarray, longest: float, skip_rows: np.ndarray,
                 skip_cols: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``_search`` for a few rows, with ``mat`` in single precision and the length of its longest row.

    Columns are searched in tiles. After the first, short one only scores above a row's k-th best so far count;
    an equal score comes later and loses the tie.
    """
    rows, cols, scores = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    bar, short = np.full(len(Q), -np.inf), Q.astype(np.float32)
    # How far a product in single precision can be off, and what rounding to 9 places adds.
    margin = (Q.shape[1] + 4) * 2.0 ** -24 * np.linalg.norm(Q, axis=1) * longest - 4e-10
    for start, end in pairwise([0, *range(max(1, COLUMNS // 8), len(mat), COLUMNS), len(mat)]):
        tile = slice(start, end)
        inside = (skip_cols >= start) & (skip_cols < end)
        skipped = skip_rows[inside], skip_cols[inside] - start
        if start:
            S = short @ single[tile].T
            S[skipped] = -np.inf
            least = np.nextafter((bar - margin).astype(np.float32), np.float32(-np.inf))
            r, c = np.divmod(np.flatnonzero(S > least[:, None]), S.shape[1])
        if start and len(r) * 8 <= S.size:
            new = np.round(np.einsum("ij,ij->i", Q[r], mat[tile][c]), 9)
        else:       # the first tile, or many ties
            S = Q @ mat[tile].T
            S[skipped] = -np.inf
            S = np.round(S, 9)
            r, c = _select_top(S, k)
            new = S[r, c]
        better = new > bar[r]
        if not better.any():
            continue
        rows, cols = np.concatenate([rows, r[better]]), np.concatenate([cols, c[better] + start])
        scores = np.concatenate([scores, new[better]])
        order = np.lexsort((cols, -scores, rows))
        rows, cols, scores = rows[order], cols[order], scores[order]
        rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
        rows, cols, scores, rank = (x[rank < k] for x in (rows, cols, scores, rank))
        bar[rows[rank == k - 1]] = scores[rank == k - 1]
    return rows, cols, scores


def _matrix(features: pa.ChunkedArray, rank: int, normalize: bool) -> np.ndarray:
    """Feature lists as rows of a matrix, scaled to length 1 (or left at zero) if asked."""
    flat = features.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    rows = np.asarray(flat, dtype=np.float64).reshape(len(features), rank)
    if normalize:
        norms = np.linalg.norm(rows, axis=1)[:, None]
        rows = np.divide(rows, norms, out=np.zeros_like(rows), where=norms > 0)
    return rows


def _block_topk(k: int, rank: int, normalize: bool):
    """Cogroup body: the top k of one candidate chunk for each query of one block."""
    result = pa.schema([("qid", pa.int64()), ("code", pa.int32()), ("score", pa.float64())])

    def run(key, queries, candidates):
        m, n = candidates.num_rows, queries.num_rows
        if n == 0 or m == 0:
            return result.empty_table()
        codes = candidates["code"].to_numpy()
        order = np.argsort(codes)       # ties go to the lower code, so columns follow the codes
        codes, mat = codes[order], _matrix(candidates["features"], rank, normalize)[order]
        Q, qid = _matrix(queries["features"], rank, normalize), queries["qid"].to_numpy()
        skip = queries["exclude"].combine_chunks()
        skip_rows = np.repeat(np.arange(n), skip.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        skip_codes = skip.flatten().to_numpy(zero_copy_only=False)
        skip_cols = np.minimum(np.searchsorted(codes, skip_codes), m - 1)
        inside = codes[skip_cols] == skip_codes
        skip_rows, skip_cols = skip_rows[inside], skip_cols[inside]
        rows, cols, scores = _search(Q, mat, skip_rows, skip_cols, k)
        columns = qid[rows], codes[cols], scores
        return pa.table([pa.array(col, field.type) for col, field in zip(columns, result)], schema=result)
    return run


def with_own_item(top: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Item neighbours in which each item is always among its own ``k``.

    Items with equal factors tie at score 1, and a zero vector ties with everything, so the
    item itself could fall out of a plain top k. It scores 1, or 0 if its vector is zero.
    """
    moved = F.exists(F.coalesce("features", F.array().cast("array<float>")), lambda x: x != 0)
    own = queries.select("qid", F.col("qid").cast("int").alias("code"),
                         F.when(moved, 1.0).otherwise(0.0).alias("score"))
    both = top.where("code <> qid").select("qid", "code", "score").unionByName(own)
    order = [F.col("score").desc(), F.col("code").asc()]
    kept = rank_per_group(both, "qid", [(F.col("code") == F.col("qid")).desc(), *order], k=k)
    return rank_per_group(kept.drop("rank"), "qid", order)


def _length(features: Column) -> Column:
    return F.sqrt(F.aggregate(features, F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))


def _levels(items: DataFrame, normalize: bool) -> list[tuple[float, float, int]]:
    """(least length, greatest length, items) of the length levels, longest vectors first."""
    if normalize:       # all lengths are equal then
        return [(0.0, 1.0, items.count())]
    cuts = items.agg(F.percentile_approx("length", [1 - share for share in LEVEL_SHARES], 10_000)).first()[0] or []
    bounds = sorted({*cuts, 0.0}, reverse=True)
    level = F.size(F.filter(F.array(*map(F.lit, bounds)), lambda b: F.col("length") < b)).alias("level")
    found = {r.level: r for r in items.groupBy(level).agg(F.max("length").alias("top"), F.count(F.lit(1)).alias("n")).collect()}
    return [(bounds[n], found[n].top, found[n].n) for n in sorted(found)]


def top_k_by_factors(queries: DataFrame, candidates: DataFrame, n_codes: int, rank: int, k: int,
                     out_path: str, normalize: bool = False,
                     chunk_bytes: int = DEFAULT_CHUNK_BYTES) -> DataFrame:
    """Exact top-k candidates per query by dot product (cosine with ``normalize``).

    ``queries``: (qid, features[, exclude array<int> of candidate codes to skip]).
    ``candidates``: (code, features) with codes in [0, n_codes); a code without a row
    has a zero vector. The result (qid, code, score, rank) is written to ``out_path``
    and read back.

    Candidates are split into levels by vector length. The longest vectors are searched for all
    queries; a query goes on to a further level only if the product of its own length and the
    greatest one there can still reach its k-th best score (``reachable``).
    """
    spark = queries.sparkSession
    per_chunk, n = max(1, chunk_bytes // (rank * 8)), queries.count()
    zero = F.array_repeat(F.lit(0.0).cast("float"), rank)
    items = (spark.range(n_codes).select(F.col("id").cast("int").alias("code")).join(candidates, "code", "left")
             .select("code", F.coalesce("features", zero).alias("features")).withColumn("length", _length(F.col("features"))))
    exclude = F.col("exclude") if "exclude" in queries.columns else F.array().cast("array<int>")
    asked = queries.select("qid", F.coalesce("features", zero).alias("features"), exclude.alias("exclude"))
    levels = _levels(items, normalize) if n_codes else []

    def search(users: DataFrame, which: list[int]) -> DataFrame:
        """Top k of the given levels; ``users`` names in ``levels`` those that each query needs."""
        chunks = {level: -(-levels[level][2] // per_chunk) for level in which}
        # Each query block receives a copy of every chunk, so blocks are as large as chunks; a small
        # input is cut finer to keep all cores busy.
        busy = min(-(-n // QUERY_BLOCK), -(-spark.sparkContext.defaultParallelism // sum(chunks.values())))
        blocks = max(1, busy, -(-n // per_chunk))
        parts = F.create_map(*(F.lit(x) for pair in chunks.items() for x in pair))
        left = (users.withColumn("level", F.explode("levels")).withColumn(
            "chunk", F.explode(F.sequence(F.lit(0), parts[F.col("level")] - 1)))
            .withColumn("block", F.pmod(F.xxhash64("qid"), F.lit(blocks)).cast("int"))
            .select("qid", "features", "exclude", "level", "chunk", "block"))
        level = F.lit(-1)
        for one in reversed(which):
            level = F.when((F.col("length") >= levels[one][0]) & (F.col("length") <= levels[one][1]), one).otherwise(level)
        right = (items.withColumn("level", level if not normalize else F.lit(0)).where("level >= 0").select(
            "code", "features", "level", F.pmod(F.xxhash64("code"), parts[F.col("level")]).cast("int").alias("chunk"),
            F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")))
        keys = ("level", "chunk", "block")
        return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
            _block_topk(k, rank, normalize), _RESULT_SCHEMA)

    order = [F.col("score").desc(), F.col("code").asc()]
    found = spark.createDataFrame([], _RESULT_SCHEMA)
    if levels:
        found = search(asked.withColumn("levels", F.array(F.lit(0))), [0])
    if len(levels) > 1:
        first = posixpath.join(out_path, "longest")
        rank_per_group(found, "qid", order, k=k).write.mode("overwrite").parquet(first)
        found = spark.read.parquet(first).drop("rank")
        more = search(reachable(asked, found, [top for _, top, _ in levels], k), list(range(1, len(levels))))
        found = found.unionByName(more)
    best = posixpath.join(out_path, "best")
    rank_per_group(found, "qid", order, k=k).write.mode("overwrite").parquet(best)
    return spark.read.parquet(best)


def reachable(asked: DataFrame, found: DataFrame, tops: list[float], k: int) -> DataFrame:
    """The queries with ``levels``, those after the first that may hold one of their ``k`` best.

    ``found`` holds the best of the first level, ``tops`` the greatest vector length of each level.
    Scores are compared after rounding to 9 places, hence the margin.
    """
    bar = found.groupBy("qid").agg(F.when(F.count(F.lit(1)) >= k, F.min("score")).alias("bar"))
    open_level = [F.when(F.col("bar").isNull() | (_length(F.col("features")) * top * (1 + 1e-9) >= F.col("bar") - 2e-9), n)
                  for n, top in enumerate(tops) if n]
    return asked.join(bar, "qid", "left").withColumn("levels", F.array_compact(F.array(*open_level))).drop("bar")
