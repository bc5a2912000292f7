"""Item popularity and trend features, user activity, recency and taste features.

Trend windows run over per-item *daily* series, whose length is bounded by the number
of active days, so a hot item does not make a large window partition. Per-user
aggregates are partial group-bys; the latest play time is one scalar subquery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions import scalar
from cadenza.operators.cleaning import explode_tags
from cadenza.operators.parts import deal_out
from cadenza.operators.split import distinct_pairs
from cadenza.operators.topk import rank_per_group


def interaction_counts(history: DataFrame, keys=("user_id", "item_id", "user_code", "item_code")) -> DataFrame:
    """Sparse user x item matrix: plays per pair (repeated plays summed)."""
    return history.groupBy(*keys).agg(F.count(F.lit(1)).alias("plays"))


def item_tag_matrix(items: DataFrame, col: str = "genres", tag: str = "genre_id") -> DataFrame:
    """Sparse item x tag matrix; a tag listed twice has value 2."""
    return (items.select("item_id", F.explode(col).alias(tag)).where(F.col(tag).isNotNull())
            .groupBy("item_id", tag).agg(F.count(F.lit(1)).cast("int").alias("value")))


def daily_item_plays(history: DataFrame) -> DataFrame:
    """Plays per (item, calendar day); days without plays have no row."""
    return (history.where(F.col("started_at").isNotNull())
            .groupBy("item_id", F.to_date("started_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("plays")))


def _since(latest: Column, days: int) -> Column:
    return latest - F.make_dt_interval(F.lit(days))


def item_recent_counts(history: DataFrame, latest: Column, days=(7, 30),
                       names=("weekly_listenings", "monthly_listenings")) -> DataFrame:
    """Plays per item with ``started_at >= latest - d days`` (bound included); only items
    played in the longest window get a row."""
    longest = max(days)
    recent = history.where(F.col("started_at") >= _since(latest, longest))
    return recent.groupBy("item_id").agg(*[
        F.count_if(F.col("started_at") >= _since(latest, d)).alias(n) for d, n in zip(days, names)])


def trend_series(daily: DataFrame, rows: int = 7, spans=(3, 7)) -> DataFrame:
    """Per-item trend indicators on every daily row, in date order ('rows', not days).

    moving_avg_7d: mean of this and up to 6 earlier rows; velocity; absolute_growth: plays
    minus plays 7 rows earlier (0 when none); ewma_3 and ewma_7 over all earlier rows
    (older rows than the weight horizon add less than double precision); momentum.
    """
    w = Window.partitionBy("item_id").orderBy("day")
    x = F.col("plays")
    out = daily.withColumn("moving_avg_7d", F.avg(x).over(w.rowsBetween(-(rows - 1), 0)))
    out = out.withColumn("velocity", scalar.velocity(x, F.col("moving_avg_7d")))
    out = out.withColumn("absolute_growth", F.coalesce(x - F.lag(x, rows).over(w), F.lit(0)).cast("bigint"))
    out = ewma_columns(out, "item_id", "day", "plays", spans)
    return out.withColumn("momentum", scalar.momentum(F.col(f"ewma_{spans[0]}"), F.col(f"ewma_{spans[1]}")))


def ewma_columns(df: DataFrame, key: str, order: str, value: str, spans=(3, 7),
                 block: int = 256) -> DataFrame:
    """Add ``ewma_<span>`` = sum d^a x / sum d^a over this and all earlier rows of the key
    (a = age in rows), with running window sums only: O(rows), no collected frames.

    Rows are numbered in blocks (at least ``block`` rows, and never fewer than the rows
    after which a weight falls below 1e-18). Inside a block the sums are taken with weights
    d^-offset, which stay finite, and scaled back by d^offset; the value at the end of the
    previous block is carried in with weight d^(offset+1). Blocks further back weigh less
    than 1e-18 relative, beneath double precision.
    """
    w = Window.partitionBy(key).orderBy(order)
    out = df.withColumn("_rn", (F.row_number().over(w) - 1).cast("long"))
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    x = F.col(value).cast("double")
    for s in spans:
        size = max(block, scalar.ewma_horizon(s))
        d = F.lit(scalar.ewma_decay(s))
        out = out.withColumn("_blk", F.floor(F.col("_rn") / size)).withColumn(
            "_off", F.col("_rn") - F.col("_blk") * size)
        off = F.col("_off").cast("double")
        in_block = Window.partitionBy(key, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
        out = (out.withColumn("_n", F.pow(d, off) * F.sum(x * F.pow(d, -off)).over(in_block))
               .withColumn("_d", F.pow(d, off) * F.sum(F.pow(d, -off)).over(in_block)))
        end = F.col("_off") == F.lit(size - 1)
        carry_n = F.coalesce(F.last(F.when(end, F.col("_n")), ignorenulls=True).over(before), F.lit(0.0))
        carry_d = F.coalesce(F.last(F.when(end, F.col("_d")), ignorenulls=True).over(before), F.lit(0.0))
        lift = F.pow(d, off + 1)
        out = (out.withColumn(f"ewma_{s}", (F.col("_n") + lift * carry_n) / (F.col("_d") + lift * carry_d))
               .drop("_n", "_d", "_blk", "_off"))
    return out.drop("_rn")


def latest_trends(daily: DataFrame, rows: int = 7, spans=(3, 7)) -> DataFrame:
    """The trend indicators read on each item's own last day, exactly, in one group-by.

    Rows are aged from the newest (age 0); the EWMA is sum d^age x / sum d^age, whose
    weights only shrink, so nothing overflows.
    """
    age = F.row_number().over(Window.partitionBy("item_id").orderBy(F.col("day").desc())) - 1
    aged = daily.withColumn("_age", age)
    x = F.col("plays").cast("double")
    aggs = [
        F.max(F.when(F.col("_age") == 0, F.col("plays"))).alias("_last"),
        F.max(F.when(F.col("_age") == rows, F.col("plays"))).alias("_prev"),
        F.avg(F.when(F.col("_age") < rows, x)).alias("moving_avg_7d"),
    ]
    for s in spans:
        weight = F.pow(F.lit(scalar.ewma_decay(s)), F.col("_age").cast("double"))
        aggs += [F.sum(weight * x).alias(f"_n{s}"), F.sum(weight).alias(f"_d{s}")]
    g = aged.groupBy("item_id").agg(*aggs)
    ew = {s: F.col(f"_n{s}") / F.col(f"_d{s}") for s in spans}
    return g.select(
        "item_id", "moving_avg_7d",
        scalar.velocity(F.col("_last"), F.col("moving_avg_7d")).alias("velocity"),
        F.coalesce(F.col("_last") - F.col("_prev"), F.lit(0)).cast("bigint").alias("absolute_growth"),
        scalar.momentum(ew[spans[0]], ew[spans[1]]).alias("momentum"))


def item_features(history: DataFrame, latest: Column) -> DataFrame:
    """Popularity and trend features of items played in the last 30 days of the history."""
    recent = item_recent_counts(history, latest)
    trends = latest_trends(daily_item_plays(history))
    return recent.join(trends, "item_id", "left").select(
        "item_id", "weekly_listenings", "monthly_listenings", "moving_avg_7d", "velocity",
        "absolute_growth", "momentum")


def user_activity(history: DataFrame, latest: Column, with_recent: bool = False) -> DataFrame:
    """Per user: plays, distinct items, first and last play, lifetime and recency in whole
    days to the latest play of any user, and replay rate; with ``with_recent`` also the
    plays of the last 7 and 30 days, in the same aggregate."""
    recent = [F.count_if(F.col("started_at") >= _since(latest, d)).alias(n)
              for d, n in ((7, "last_7d"), (30, "last_30d"))] if with_recent else []
    g = history.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("item_id").alias("unique_tracks"),
        F.min("started_at").alias("first_play"),
        F.max("started_at").alias("last_play"), *recent)
    return g.select(
        "user_id", "plays", "unique_tracks", "first_play", "last_play",
        scalar.whole_days(F.col("first_play"), latest).alias("lifetime_days"),
        scalar.whole_days(F.col("last_play"), latest).alias("days_since_last"),
        scalar.replay_rate(F.col("plays"), F.col("unique_tracks")).alias("replay_rate"),
        *[F.col(n) for n in (("last_7d", "last_30d") if with_recent else ())])


def user_recent_counts(history: DataFrame, latest: Column, days=(7, 30),
                       names=("last_7d", "last_30d")) -> DataFrame:
    """Per user plays in each trailing window ending at ``latest``; idle users get 0."""
    return history.groupBy("user_id").agg(*[
        F.count_if(F.col("started_at") >= _since(latest, d)).alias(n) for d, n in zip(days, names)])


def user_tag_counts(history: DataFrame, items: DataFrame, col: str = "genres",
                    tag: str = "genre_id") -> DataFrame:
    """Plays per (user, tag); a play counts once per distinct tag of its item."""
    return _tag_counts(deal_out(history.select("user_id", "item_id"), history.count(), "user_id"), items, col, tag)


def _tag_counts(history: DataFrame, items: DataFrame, col: str = "genres", tag: str = "genre_id") -> DataFrame:
    """Plays are first counted per (user, item), so the explode runs over pairs."""
    pairs = history.groupBy("user_id", "item_id").agg(F.count(F.lit(1)).alias("_n"))
    return (explode_tags(pairs, items, col=col, tag=tag).groupBy("user_id", tag)
            .agg(F.sum("_n").alias("plays")))


def user_tag_ratio(tag_counts: DataFrame, vocabulary_size: Column, tag: str = "genre_id") -> DataFrame:
    """Distinct tags per user over the catalogue's vocabulary size."""
    return tag_counts.groupBy("user_id").agg(F.count_distinct(tag).alias("genres")).select(
        "user_id", "genres", (F.col("genres") / vocabulary_size.cast("double")).alias("genre_ratio"))


def user_top_tags(tag_counts: DataFrame, n: int = 3, tag: str = "genre_id") -> DataFrame:
    """Each user's n most played tags ranked from 1 (ties by ascending tag id)."""
    return rank_per_group(tag_counts, "user_id", [F.col("plays").desc(), F.col(tag).asc()], k=n)


def pivot_top_tags(top: DataFrame, n: int = 3, tag: str = "genre_id",
                   prefix: str = "top_genre_") -> DataFrame:
    """Ranked tags become columns top_genre_1..n, null where a user has fewer.

    The ranks are a fixed list, so conditional aggregates replace a data-driven pivot.
    """
    return top.groupBy("user_id").agg(*[
        F.max(F.when(F.col("rank") == r, F.col(tag))).alias(f"{prefix}{r}") for r in range(1, n + 1)])


def user_unique_artists(history: DataFrame, items: DataFrame) -> DataFrame:
    """Distinct artists over each user's distinct items; 0 when none is credited."""
    pairs = distinct_pairs(history)
    artists = (explode_tags(pairs, items, col="artists", tag="artist_id")
               .groupBy("user_id").agg(F.count_distinct("artist_id").alias("_a")))
    users = history.select("user_id").distinct()
    return users.join(artists, "user_id", "left").select(
        "user_id", F.coalesce("_a", F.lit(0)).cast("bigint").alias("artists"))


def user_features(history: DataFrame, items: DataFrame, latest: Column,
                  vocabulary_size: Column) -> DataFrame:
    """The twelve per-user features for the ranker, one row per history user.

    A user's plays are brought together once, in parts of bounded size that all aggregates share.
    """
    history = deal_out(history.select("user_id", "item_id", "started_at"), history.count(), "user_id")
    # Activity and recency come from one aggregate over the history.
    act = user_activity(history, latest, with_recent=True)
    counts = _tag_counts(history, items)
    top = pivot_top_tags(user_top_tags(counts))
    ratio = user_tag_ratio(counts, vocabulary_size)
    artists = user_unique_artists(history, items)
    out = (act.join(top, "user_id", "left")
           .join(ratio, "user_id", "left").join(artists, "user_id", "left"))
    zero = F.lit(0).cast("bigint")
    return out.select(
        "user_id",
        F.col("plays").alias("user_total_listens"),
        F.col("unique_tracks").alias("user_unique_tracks"),
        "top_genre_1", "top_genre_2", "top_genre_3",
        F.coalesce("genre_ratio", F.lit(0.0)).alias("genre_ratio"),
        F.coalesce("last_7d", zero).alias("user_listens_last_7d"),
        F.coalesce("last_30d", zero).alias("user_listens_last_30d"),
        F.col("lifetime_days").alias("user_lifetime_days"),
        F.col("days_since_last").alias("user_days_since_last_listen"),
        F.coalesce("artists", zero).alias("user_unique_artists"),
        F.col("replay_rate").alias("user_replay_rate"))


def tag_daily_trends(plays: DataFrame, items: DataFrame, rows: int = 7, col: str = "genres",
                     tag: str = "genre_id") -> DataFrame:
    """Daily plays per tag (a play counts once per distinct tag of its item) with the mean
    of this and up to ``rows - 1`` earlier rows of the same tag.

    Plays are counted per (item, day) before tags are attached; each tag's series is
    bounded by the number of days, so the window partitions stay small.
    """
    daily = daily_item_plays(plays)
    per_tag = (explode_tags(daily, items, col=col, tag=tag)
               .groupBy(tag, "day").agg(F.sum("plays").alias("plays")))
    w = Window.partitionBy(tag).orderBy("day").rowsBetween(-(rows - 1), 0)
    return per_tag.withColumn("moving_avg_7d", F.avg("plays").over(w))
