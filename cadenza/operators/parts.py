"""How finely rows are dealt out before they are sorted or grouped.

A session has one number of shuffle partitions for all its tables. With it the rows of one part, and
so the memory or spilled rows of one task, grow with the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_PART = 1 << 20


def deal_out(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df`` by ``keys`` in as many parts as the session's shuffles have, or in more if one would
    then hold over ``ROWS_PER_PART`` of the ``rows`` rows."""
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return df.repartition(max(usual, -(-rows // ROWS_PER_PART)), *keys)
