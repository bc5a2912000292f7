"""Ranking helpers: per-group and global top-k with a total order.

Every ordering ends in an ascending id, so ties never depend on partitioning. Per-group
limits on ``row_number`` are planned by Spark as a map-side ``WindowGroupLimit`` before
the shuffle, so a hot group sends at most k rows per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.operators.parts import deal_out


def rank_per_group(df: DataFrame, group: list[str] | str, order: list[Column],
                   k: int | None = None, rank_col: str = "rank",
                   salt_by: list[str] | None = None, salt_buckets: int = 64,
                   rows: int | None = None) -> DataFrame:
    """Number rows from 1 within each group by ``order``; keep ranks <= k when given.

    With ``salt_by`` (columns that vary within a group), a hot group is first cut to its
    top k inside each of ``salt_buckets`` hash buckets and only then ranked as a whole, so
    the final window task of any group sees at most k * salt_buckets rows. This is exact
    because ``order`` is total (it ends in a unique id).

    For large tables whose groups are mostly small, ``rows`` (at most so many are in ``df``) has
    them dealt out into parts of bounded size before they are sorted.
    """
    group = [group] if isinstance(group, str) else group
    if k is not None and salt_by:
        salt = F.pmod(F.xxhash64(*[F.col(c) for c in salt_by]), F.lit(salt_buckets))
        inner = Window.partitionBy(*group, "_salt").orderBy(*order)
        df = df.withColumn("_salt", salt)
        if rows is not None:
            df = deal_out(df, rows, *group, "_salt")
        df = df.withColumn("_r0", F.row_number().over(inner)).where(F.col("_r0") <= k).drop("_salt", "_r0")
    if rows is not None:
        df = deal_out(df, rows, *group)
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    if k is not None:
        ranked = ranked.where(F.col(rank_col) <= k)
    return ranked


def global_top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows by ``order`` with ranks 1..k.

    ``orderBy().limit()`` plans as a distributed partial top-k (TakeOrderedAndProject);
    numbering then runs on at most k rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def round9(col: Column | str) -> Column:
    """Scores are compared after rounding to 9 places, so summation order cannot break ties."""
    return F.round(F.col(col) if isinstance(col, str) else col, 9)
