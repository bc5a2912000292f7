"""Dense integer codes 0..n-1 in ascending id order, computed without a single-task sort.

Distinct ids are range-partitioned once (sampling fixes the boundaries), numbered inside
each range by a local sort, and shifted by the sizes of the lower ranges. The numbered
ranges are checkpointed so the boundaries cannot change between the two uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def id_dictionary(df: DataFrame, col: str, buckets: int | None = None,
                  id_name: str = "id", code_name: str = "code") -> DataFrame:
    """(id, code) for the distinct non-null values of ``col``; codes are INT."""
    spark = df.sparkSession
    n = buckets or max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "8")))
    ids = df.select(F.col(col).alias("_id")).where(F.col("_id").isNotNull()).distinct()
    ranged = (ids.repartitionByRange(n, "_id").sortWithinPartitions("_id")
              .select("_id", F.spark_partition_id().alias("_b"),
                      F.monotonically_increasing_id().alias("_m")))
    ranged = ranged.checkpoint(eager=True)
    local = ranged.select("_id", "_b",
                          (F.col("_m") - F.shiftleft(F.col("_b").cast("long"), 33)).alias("_i"))
    sizes = local.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    # At most ``n`` rows: one per range bucket.
    offsets = sizes.select(
        "_b", (F.sum("_n").over(Window.orderBy("_b")) - F.col("_n")).alias("_off"))
    return (local.join(F.broadcast(offsets), "_b")
            .select(F.col("_id").alias(id_name),
                    (F.col("_off") + F.col("_i")).cast("int").alias(code_name)))


def encode(df: DataFrame, dictionary: DataFrame, col: str, code_col: str,
           id_name: str = "id", code_name: str = "code") -> DataFrame:
    """Add ``code_col`` for ``col``; ids missing from the dictionary get null."""
    d = dictionary.select(F.col(id_name).alias(col), F.col(code_name).alias(code_col))
    return df.join(d, col, "left")


def decode(df: DataFrame, dictionary: DataFrame, code_col: str, col: str,
           id_name: str = "id", code_name: str = "code") -> DataFrame:
    """Add ``col`` back from ``code_col``."""
    d = dictionary.select(F.col(code_name).alias(code_col), F.col(id_name).alias(col))
    return df.join(d, code_col, "left")
