"""Time split, activity filter, capped history and bag union of play tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.operators.topk import rank_per_group

# Cutoffs of the training, label and holdout periods (midnight, zone-less).
TRAIN_END = dt.datetime(2022, 12, 17)
LABELS_END = dt.datetime(2022, 12, 24)
PARTS = ("train", "labels", "holdout")


def time_split(plays: DataFrame, train_end: dt.datetime = TRAIN_END,
               labels_end: dt.datetime = LABELS_END, col: str = "started_at",
               out: str = "part") -> DataFrame:
    """Add ``part``: train before ``train_end``, labels before ``labels_end``, else holdout.

    A play on a cutoff goes to the later part, and a null time falls to holdout
    (the ``otherwise`` branch), so the parts always partition the input.
    """
    ts = F.col(col)
    # Zone-less cutoffs parsed from text, so the session and machine time zones play no part.
    first = F.lit(train_end.isoformat(sep=" ")).cast("timestamp_ntz")
    second = F.lit(labels_end.isoformat(sep=" ")).cast("timestamp_ntz")
    part = (F.when(ts < first, "train").when(ts < second, "labels").otherwise("holdout"))
    return plays.withColumn(out, part)


def keep_active_users(events: DataFrame, min_events: int = 5, user: str = "user_id",
                      counted: DataFrame | None = None) -> DataFrame:
    """Rows of ``events`` whose user has at least ``min_events`` plays in ``counted``
    (default: ``events`` itself; repeats count).

    Counting is a partially aggregated group-by; the semi join is skew-split by adaptive
    execution for heavy users.
    """
    source = counted if counted is not None else events
    active = (source.groupBy(user).agg(F.count(F.lit(1)).alias("_n"))
              .where(F.col("_n") >= min_events).select(user))
    return events.join(active, user, "left_semi")


def cap_history(events: DataFrame, n: int = 100, user: str = "user_id", rows: int | None = None) -> DataFrame:
    """Each user's latest ``n`` plays by ``started_at`` then ``track_seq``, newest first.

    ``rows``, the number of events, keeps the parts of a large table small.
    """
    ranked = rank_per_group(events, user, [F.col("started_at").desc(), F.col("track_seq").desc()],
                            k=n, rank_col="_r", salt_by=["track_seq"], rows=rows)
    return ranked.drop("_r")


def active_history(events: DataFrame, n: int = 100, min_events: int = 5, user: str = "user_id") -> DataFrame:
    """Latest ``n`` plays of each user with at least ``min_events`` plays (``min_events`` <= ``n``).

    The capped rows tell who is active, and they already lie together by user, so the events
    are read once. Counting them first is quick for a stored table.
    """
    held = F.count(F.lit(1)).over(Window.partitionBy(user))
    return cap_history(events, n, user, events.count()).withColumn("_n", held).where(F.col("_n") >= min_events).drop("_n")


def append_rows(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df)
    return out


def distinct_pairs(events: DataFrame, user: str = "user_id", item: str = "item_id") -> DataFrame:
    """Distinct (user, item) pairs."""
    return events.select(user, item).distinct()
