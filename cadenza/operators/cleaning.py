"""Cleaning of the catalogue and the play log (projection, filters, semi and anti joins)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.operators.parts import deal_out


def drop_untagged(tracks: DataFrame, col: str = "genres") -> DataFrame:
    """Keep rows whose list ``col`` is non-null and non-empty; other lists may be empty."""
    return tracks.where(F.col(col).isNotNull() & (F.size(col) > 0))


def clean_catalog(tracks: DataFrame) -> DataFrame:
    """Tracks with at least one genre, ``track_id`` renamed to ``item_id``; lists unchanged."""
    return drop_untagged(tracks).select(
        F.col("track_id").alias("item_id"), "albums", "artists", "genres")


def normalize_columns(interactions: DataFrame) -> DataFrame:
    """The play log with ``track_id`` renamed to ``item_id`` and the export index dropped."""
    return interactions.select(
        "user_id", F.col("track_id").alias("item_id"), "track_seq", "started_at")


def dedup_plays(interactions: DataFrame, rows: int | None = None) -> DataFrame:
    """Exact repeats of a play once. Rows equal in (user_id, track_seq) are copies.

    Repeats are few, so looking for them before the shuffle would only fill memory and disk: plays
    are dealt out first, into parts of bounded size. ``rows`` says how many there are at most
    (default: they are counted, which is quick for a stored table).
    """
    rows = interactions.count() if rows is None else rows
    return deal_out(interactions, rows, "user_id", "track_seq").dropDuplicates(["user_id", "track_seq"])


def keep_known_items(events: DataFrame, items: DataFrame, key: str = "item_id",
                     items_key: str = "item_id") -> DataFrame:
    """Plays whose item is in ``items`` (left semi join; the catalogue side is broadcast
    by adaptive execution when its measured size allows, else skew-split sort-merge)."""
    return events.join(items.select(F.col(items_key).alias(key)), key, "left_semi")


def clean_play_log(interactions: DataFrame, clean_tracks: DataFrame) -> DataFrame:
    """Distinct plays of clean tracks, renamed; a null ``started_at`` is kept.

    The semi join runs before the deduplication so the shuffle carries fewer rows.
    """
    plays = interactions.where(F.col("track_id").isNotNull())
    plays = keep_known_items(plays, clean_tracks, key="track_id")
    return normalize_columns(dedup_plays(plays, interactions.count()))


def orphan_events(events: DataFrame, items: DataFrame, key: str = "item_id",
                  items_key: str = "item_id") -> DataFrame:
    """Plays whose item is not in ``items`` (left anti join)."""
    return events.join(items.select(F.col(items_key).alias(key)), key, "left_anti")


def unplayed_items(items: DataFrame, events: DataFrame, key: str = "item_id",
                   events_key: str = "item_id") -> DataFrame:
    """Items no play refers to. Plays are reduced to distinct non-null ids first."""
    played = (events.where(F.col(events_key).isNotNull())
              .select(F.col(events_key).alias(key)).distinct())
    return items.join(played, key, "left_anti")


def explode_tags(df: DataFrame, items: DataFrame, col: str = "genres", tag: str = "genre_id",
                 distinct: bool = True, key: str = "item_id") -> DataFrame:
    """Attach an item's ``col`` list and emit one row per tag.

    With ``distinct`` a tag listed twice in one list counts once. Null lists and null
    tags drop out.
    """
    tags = F.array_distinct(F.col(col)) if distinct else F.col(col)
    joined = df.join(items.select(key, col), key)
    return (joined.select(*[c for c in df.columns], F.explode(tags).alias(tag))
            .where(F.col(tag).isNotNull()))


def apply_updates(tracks: DataFrame, updates: DataFrame) -> DataFrame:
    """The tagged catalogue after deliveries of complete entries.

    A track's delivery with the highest ``update_id`` replaces its whole entry or adds it;
    tracks left without a genre are dropped. ``change`` is 'added', 'replaced' or 'kept'.
    """
    entry = F.struct("albums", "artists", "genres")
    latest = updates.groupBy("track_id").agg(F.max_by(entry, "update_id").alias("_new"))
    both = tracks.select("track_id", entry.alias("_old")).join(latest, "track_id", "full")
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "kept").otherwise("replaced")
    return (both.select(F.col("track_id").alias("item_id"), F.coalesce("_new", "_old").alias("_e"), change.alias("change"))
            .where(F.size("_e.genres") > 0).select("item_id", "_e.albums", "_e.artists", "_e.genres", "change"))


def append_live_plays(log: DataFrame, live: DataFrame, raw_log: DataFrame, tracks: DataFrame,
                      block: int = 1 << 20) -> DataFrame:
    """Clean plays followed by live plays of clean tracks, which continue each user's numbering.

    ``live`` holds each delivery (``seq``) once. Positions count within blocks of ``seq`` values
    first and are then shifted by the user's earlier blocks, so no task sorts more than
    ``block`` plays of one user.
    """
    blocked = live.withColumn("_block", F.floor(F.col("seq") / block))
    earlier = Window.partitionBy("user_id").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (blocked.groupBy("user_id", "_block").agg(F.count(F.lit(1)).alias("_n"))
              .select("user_id", "_block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_shift")))
    last = raw_log.groupBy("user_id").agg(F.max("track_seq").alias("_last"))
    inside = Window.partitionBy("user_id", "_block").orderBy("seq")
    numbered = (blocked.withColumn("_pos", F.row_number().over(inside)).join(shifts, ["user_id", "_block"])
                .join(tracks.select("item_id"), "item_id", "left_semi").join(last, "user_id", "left"))
    added = numbered.select(
        "user_id", "item_id", (F.coalesce("_last", F.lit(0)) + F.col("_shift") + F.col("_pos")).cast("int")
        .alias("track_seq"), F.to_date("received_at").cast("timestamp_ntz").alias("started_at"),
        F.lit("live").alias("source"))
    return log.select("user_id", "item_id", "track_seq", "started_at", F.lit("log").alias("source")).unionByName(added)
