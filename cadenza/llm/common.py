"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.session import new_run_dir


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def materialise(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` under the cluster's shared folder and read it back.

    Cuts lineage: what follows never recomputes ``df``, and a lost executor only repeats
    reads of files that every machine sees.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ascii_lower(text: Column) -> Column:
    """Lower-case the letters A-Z only."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def once(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed a single time per row.

    An expression used inside an array lambda is otherwise evaluated for every element.
    """
    return F.transform(F.array(value), body)[0]


def numbered(df: DataFrame, groups: list[str], order: list[str], label: str,
             name: str = "number", cells: int = 256) -> DataFrame:
    """Add ``name``: a gapless number from 0 within each group, in ``cells`` parallel ranges.

    Rows of a group are dealt to hash cells, numbered inside their cell and shifted by the
    sizes of the cells before, so no task sorts a whole group however many rows it has.
    ``df`` must give the same rows each time it is read (a written table).
    """
    celled = df.withColumn("_cell", F.pmod(F.xxhash64(*order), F.lit(cells)).cast("int"))
    sizes = celled.groupBy(*groups, "_cell").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*groups).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    # At most ``cells`` rows a group, materialised so that the sizes are counted once.
    shifts = materialise(sizes.select(*groups, "_cell", F.coalesce(F.sum("_n").over(before), F.lit(0))
                                      .alias("_shift")), f"{label}-shifts")
    inside = Window.partitionBy(*groups, "_cell").orderBy(*order)
    return (celled.join(shifts, [*groups, "_cell"])
            .withColumn(name, F.col("_shift") + F.row_number().over(inside) - 1)
            .drop("_cell", "_shift"))
