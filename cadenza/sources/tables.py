"""Reading and writing tables (scan, typed sinks, publishing).

``read_table`` checks the stored schema (a footer read, no data scan) against the declared
one, then projects and casts, so Catalyst still prunes columns and pushes filters into
the Parquet scan.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.sources import schemas


class MissingColumnError(ValueError):
    """A required column is absent from a stored table."""


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return posixpath.join(data_dir.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None,
               columns: list[str] | None = None) -> DataFrame:
    """Scan a Parquet table, optionally checking and casting to a declared schema.

    With ``schema`` every declared column must exist in the files; the result has
    exactly the declared columns and types. ``columns`` narrows the projection.
    """
    df = spark.read.parquet(path)
    if schema is not None:
        present = set(df.columns)
        missing = [f.name for f in schema.fields if f.name not in present]
        if missing:
            raise MissingColumnError(f"{path}: missing required columns {missing}")
        df = df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    if columns is not None:
        df = df.select(*columns)
    return df


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one of the raw tables by name with its declared schema."""
    return read_table(spark, table_path(data_dir, name), schemas.RAW_TABLES[name])


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "overwrite") -> str:
    """Parquet sink for a stage result; returns the path."""
    writer = df.write.mode(mode).option("compression", "snappy")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project and cast ``df`` to ``schema`` (column names must exist)."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_scores(df: DataFrame, path: str, schema: T.StructType = schemas.SCORES) -> str:
    """Sink with a fixed schema, e.g. (user_id BIGINT, item_id BIGINT, score FLOAT)."""
    return write_table(conform(df, schema), path)


def publish_tables(tables: dict[str, DataFrame], base_uri: str) -> dict[str, str]:
    """Write each named table under a storage prefix (any Hadoop URI: s3a://, hdfs://, file://).

    Returns the written location per table name.
    """
    written = {}
    for name, df in tables.items():
        written[name] = write_table(df, posixpath.join(base_uri.rstrip("/"), name))
    return written
