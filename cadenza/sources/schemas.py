"""Declared schemas of the raw tables and of the typed sinks.

Each raw table lists the columns a job requires; reading fails when one is missing
rather than silently filling it with nulls.
"""

from pyspark.sql import types as T

LONG_ARRAY = T.ArrayType(T.LongType())

TRACKS = T.StructType([
    T.StructField("track_id", T.LongType()),
    T.StructField("albums", LONG_ARRAY),
    T.StructField("artists", LONG_ARRAY),
    T.StructField("genres", LONG_ARRAY),
])

CATALOG_NAMES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("type", T.StringType()),
    T.StructField("name", T.StringType()),
])

INTERACTIONS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("track_id", T.LongType()),
    T.StructField("track_seq", T.IntegerType()),
    T.StructField("started_at", T.TimestampNTZType()),
])

LIVE_PLAYS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

REC_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("count", T.IntegerType()),
    T.StructField("requested_at", T.TimestampNTZType()),
])

SERVED_RECS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("cb_score", T.DoubleType()),
    T.StructField("rank", T.LongType()),
])

SERVED_SIMILAR = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("similar_item_id", T.LongType()),
    T.StructField("score", T.FloatType()),
    T.StructField("rank", T.IntegerType()),
])

RAW_TABLES = {
    "tracks": TRACKS,
    "catalog_names": CATALOG_NAMES,
    "interactions": INTERACTIONS,
    "live_plays": LIVE_PLAYS,
    "rec_requests": REC_REQUESTS,
    "served_recs": SERVED_RECS,
    "served_similar": SERVED_SIMILAR,
}
CATALOG_UPDATES_TABLE = "catalog_updates"

# Fixed (id, id, float) schema of candidate and neighbour tables written for serving.
SCORES = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("score", T.FloatType()),
])

NEIGHBOURS = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("similar_item_id", T.LongType()),
    T.StructField("score", T.FloatType()),
    T.StructField("rank", T.IntegerType()),
])
