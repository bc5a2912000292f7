"""Streaming per-user store of the newest plays, and the served-table sink.

The store keeps, per user, the ``capacity`` plays with the highest arrival ``seq``. A
redelivered post repeats a ``seq`` and is ignored, and the result does not depend on how
the stream is cut into micro-batches or on arrival order inside one: the state is a
function of the set of plays seen. Nothing expires, so state is bounded per user by
``capacity``. Each changed user's list is emitted in update mode.
"""

from __future__ import annotations

import posixpath
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

# The state function runs inside tasks; ship it by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CAPACITY = 11
SNAPSHOT_EVERY = 50     # every so many versions, a served table's version holds all its keys
STATE_SCHEMA = "seqs array<bigint>, items array<bigint>"
OUTPUT_SCHEMA = "user_id bigint, pos int, item_id bigint, seq bigint"


def _newest(capacity: int):
    """State update: merge the batch into the kept plays, dedup by seq, keep the newest."""
    def update(key, batches, state):
        if state.exists:
            seqs, items = state.get
            s = np.asarray(seqs, dtype=np.int64)
            it = np.asarray(items, dtype=np.int64)
        else:
            s = np.empty(0, dtype=np.int64)
            it = np.empty(0, dtype=np.int64)
        for pdf in batches:
            s = np.concatenate([s, pdf["seq"].to_numpy(dtype=np.int64)])
            it = np.concatenate([it, pdf["item_id"].to_numpy(dtype=np.int64)])
            s, first = np.unique(s, return_index=True)
            it = it[first]
            if len(s) > capacity:
                s, it = s[-capacity:], it[-capacity:]
        state.update((s.tolist(), it.tolist()))
        n = len(s)
        yield pd.DataFrame({"user_id": np.full(n, key[0], dtype=np.int64),
                            "pos": np.arange(1, n + 1, dtype=np.int32),
                            "item_id": it[::-1], "seq": s[::-1]})
    return update


def _cut(capacity: int):
    """Keep each user's newest plays of every Arrow batch, so a hot user sends few rows to
    the shuffle; the newest of the whole set are always among them."""
    def newest(batches):
        for pdf in batches:
            yield pdf.drop_duplicates("seq").sort_values("seq").groupby("user_id", dropna=False).tail(capacity)
    return newest


def track_recent_events(stream: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Streaming (user_id, pos, item_id, seq) lists of users changed by each micro-batch."""
    plays = stream.select("user_id", "item_id", "seq").mapInPandas(
        _cut(capacity), "user_id bigint, item_id bigint, seq bigint")
    return plays.groupBy("user_id").applyInPandasWithState(
        _newest(capacity), OUTPUT_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout)


def upsert_batch(df: DataFrame, table_dir: str, batch_id: int, keys: tuple[str, ...] = ("user_id",),
                 every: int = SNAPSHOT_EVERY) -> None:
    """Write one micro-batch's rows, all rows of each changed key, as version ``batch_id`` of a
    served table.

    Every ``every`` versions the unchanged keys are written too, so that readers need no older
    version. Re-running a batch overwrites the same version, so the sink is idempotent per batch.
    """
    path = posixpath.join(table_dir, f"batch={batch_id}")
    if batch_id == 0 or batch_id % every:
        df.write.mode("overwrite").parquet(path)
        return
    df = df.persist()
    unchanged = read_served(df.sparkSession, table_dir, keys, every, before=batch_id).join(
        df.select(*keys).distinct(), list(keys), "left_anti")
    df.unionByName(unchanged).write.mode("overwrite").parquet(path)
    df.unpersist()


def read_served(spark: SparkSession, table_dir: str, keys: tuple[str, ...] = ("user_id",),
                every: int = SNAPSHOT_EVERY, before: int | None = None) -> DataFrame:
    """The served table: for each key, the rows of the newest version (below ``before``, if
    given) that wrote it. Versions older than the last whole one are not read."""
    versions = spark.read.parquet(table_dir)
    if before is not None:
        versions = versions.where(F.col("batch") < before)
    newest = versions.select((F.max("batch") - F.max("batch") % every).alias("whole")).scalar()
    current = versions.where(F.col("batch") >= newest)
    latest = current.groupBy(*keys).agg(F.max("batch").alias("batch"))
    return current.join(latest, [*keys, "batch"]).drop("batch")


def run_recent_plays(spark: SparkSession, source: DataFrame, table_dir: str, checkpoint_dir: str,
                     capacity: int = CAPACITY) -> DataFrame:
    """Run the store over everything available in ``source`` (a streaming DataFrame),
    upserting changed users into ``table_dir``; returns the served table."""
    query = (track_recent_events(source, capacity).writeStream
             .foreachBatch(lambda df, batch_id: upsert_batch(df, table_dir, batch_id))
             .option("checkpointLocation", checkpoint_dir)
             .outputMode("update")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_served(spark, table_dir)
