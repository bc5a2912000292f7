"""Data profiles: per-column summaries, cardinalities, activity distributions.

Each profile is one pass of aggregate expressions; per-column rows are produced from
the single aggregate row with ``inline`` instead of one job per column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
TIMESTAMPS = (T.TimestampType, T.TimestampNTZType)

# Integer types from narrowest to widest with their value ranges.
NARROW_TYPES = [
    ("tinyint", -(2 ** 7), 2 ** 7 - 1),
    ("smallint", -(2 ** 15), 2 ** 15 - 1),
    ("int", -(2 ** 31), 2 ** 31 - 1),
    ("bigint", -(2 ** 63), 2 ** 63 - 1),
]


def profile_table(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: type, row count, nulls, empty lists and maximum, from one aggregate.

    ``empty_count`` is set for list columns only; ``max_value`` for integer and
    timestamp columns only (timestamps as 'yyyy-MM-dd HH:mm:ss').
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"_null{i}"))
        if isinstance(f.dataType, T.ArrayType):
            aggs.append(F.count_if(F.size(c) == 0).alias(f"_empty{i}"))
        if isinstance(f.dataType, INTEGRAL):
            aggs.append(F.max(c).cast("string").alias(f"_max{i}"))
        elif isinstance(f.dataType, TIMESTAMPS):
            aggs.append(F.date_format(F.max(c), "yyyy-MM-dd HH:mm:ss").alias(f"_max{i}"))
    row = df.agg(*aggs)
    entries = []
    for i, f in enumerate(df.schema.fields):
        is_list = isinstance(f.dataType, T.ArrayType)
        has_max = isinstance(f.dataType, INTEGRAL + TIMESTAMPS)
        entries.append(F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString().lower()).alias("data_type"),
            F.col("_rows").alias("row_count"),
            F.col(f"_null{i}").alias("null_count"),
            (F.col(f"_empty{i}") if is_list else F.lit(None).cast("bigint")).alias("empty_count"),
            (F.col(f"_max{i}") if has_max else F.lit(None).cast("string")).alias("max_value"),
        ))
    return row.select(F.inline(F.array(*entries)))


def distinct_values(df: DataFrame, col: str, out: str = "value") -> DataFrame:
    """Distinct non-null values of a column; list columns are flattened first."""
    c = F.col(col)
    if isinstance(df.schema[col].dataType, T.ArrayType):
        c = F.explode(c)
    return df.select(c.alias(out)).where(F.col(out).isNotNull()).distinct()


def cardinality(df: DataFrame, col: str) -> Column:
    """Number of distinct non-null values of a column, as a scalar subquery column."""
    return distinct_values(df, col).select(F.count(F.lit(1))).scalar()


def narrowest_integer(lo: Column, hi: Column) -> Column:
    """Name of the first integer type whose range holds both bounds; null bounds fit any type."""
    narrow: Column = F.lit("bigint")
    for name, tmin, tmax in reversed(NARROW_TYPES[:-1]):
        narrow = F.when(lo.isNull() | ((lo >= tmin) & (hi <= tmax)), F.lit(name)).otherwise(narrow)
    return narrow


def numeric_ranges(df: DataFrame) -> DataFrame:
    """For each integer column: minimum, maximum and the narrowest integer type holding both.

    A column with only nulls gets the narrowest type.
    """
    fields = [f for f in df.schema.fields if isinstance(f.dataType, INTEGRAL)]
    aggs = []
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`").cast("long")
        aggs += [F.min(c).alias(f"_min{i}"), F.max(c).alias(f"_max{i}")]
    row = df.agg(*aggs)
    entries = []
    for i, f in enumerate(fields):
        lo, hi = F.col(f"_min{i}"), F.col(f"_max{i}")
        entries.append(F.struct(F.lit(f.name).alias("column_name"), lo.alias("min_value"),
                                hi.alias("max_value"), narrowest_integer(lo, hi).alias("narrow_type")))
    return row.select(F.inline(F.array(*entries)))


def narrow_types(df: DataFrame, tolerance: float = 0.0005) -> dict[str, tuple[str, str]]:
    """Stored type and narrowest sufficient type of each numeric column, from one aggregate row.

    A double column becomes float where single precision moves no finite value by more than
    ``tolerance``; NaN and infinite values fit both.
    """
    stored, narrow = {}, []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, INTEGRAL):
            best = narrowest_integer(F.min(c).cast("long"), F.max(c).cast("long"))
        elif isinstance(f.dataType, T.DoubleType):
            finite = ~F.isnan(c) & (F.abs(c) != float("inf"))
            moved = finite & (F.abs(c.cast("float").cast("double") - c) > tolerance)
            best = F.when(F.count_if(moved) > 0, "double").otherwise("float")
        elif isinstance(f.dataType, T.FloatType):
            best = F.lit("float")
        else:
            continue
        stored[f.name] = f.dataType.simpleString()
        narrow.append(best.alias(f"_{len(narrow)}"))
    row = df.agg(*narrow).first() if narrow else ()
    return {name: (kind, best) for (name, kind), best in zip(stored.items(), row)}


def downcast_numeric(df: DataFrame, types: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """Cast each numeric column to its narrowest type (default: as :func:`narrow_types` finds it)."""
    types = narrow_types(df) if types is None else types
    return df.select([F.col(f"`{c}`").cast(types[c][1]).alias(c) if c in types else F.col(f"`{c}`")
                      for c in df.columns])


def plays_per_user(plays: DataFrame, user: str = "user_id", item: str = "track_id") -> DataFrame:
    """Plays per user; a play with a null item does not count, so a user can have 0."""
    return plays.groupBy(user).agg(F.count(item).alias("plays"))


def activity_histogram(per_user: DataFrame, bins: int = 20, value: str = "plays") -> DataFrame:
    """Log10-scale histogram of a positive count: ``bins`` equal-width bins between the
    log of the minimum and of the maximum, the maximum in the last bin, empty bins kept.
    """
    spark = per_user.sparkSession
    positive = per_user.where(F.col(value) >= 1).select(F.log10(F.col(value)).alias("_x"))
    lo = positive.select(F.min("_x")).scalar()
    hi = positive.select(F.max("_x")).scalar()
    width = (hi - lo) / F.lit(float(bins))
    raw_bin = F.floor((F.col("_x") - lo) / width).cast("int") + 1
    binned = positive.select(
        F.when(hi == lo, F.lit(1)).otherwise(F.least(raw_bin, F.lit(bins))).alias("bin"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("users"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    b = F.col("bin").cast("double")
    return (grid.join(counts, "bin", "left")
            .select("bin",
                    F.pow(F.lit(10.0), lo + (b - 1) * width).alias("lower_plays"),
                    F.pow(F.lit(10.0), lo + b * width).alias("upper_plays"),
                    F.coalesce("users", F.lit(0)).cast("bigint").alias("users")))


def activity_density(per_user: DataFrame, points: int = 200, cut: float = 3.0,
                     value: str = "plays") -> DataFrame:
    """Gaussian kernel density of log10(count) on an even grid (Scott's bandwidth).

    Users are first reduced to distinct counts with multiplicities, then each distinct
    value adds its kernel to every grid point through an array transform; the grid size
    is a parameter, so the work stays linear in the distinct values.
    """
    xs = per_user.where(F.col(value) >= 1).select(F.log10(F.col(value)).alias("_x"))
    stats = xs.agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("_x").alias("sd"),
                   F.min("_x").alias("lo"), F.max("_x").alias("hi"))
    n = stats.select("n").scalar()
    sd = stats.select("sd").scalar()
    lo = stats.select("lo").scalar()
    hi = stats.select("hi").scalar()
    # Scott's rule; a degenerate sample falls back to a unit bandwidth.
    h = F.when(F.coalesce(sd, F.lit(0.0)) > 0, sd * F.pow(n.cast("double"), F.lit(-0.2))).otherwise(F.lit(1.0))
    start = lo - F.lit(cut) * h
    step = (hi - lo + F.lit(2 * cut) * h) / F.lit(float(points - 1))
    weights = (xs.groupBy("_x").agg(F.count(F.lit(1)).alias("_w"))
               .select("_x", "_w", start.alias("_start"), step.alias("_step"), h.alias("_h")))
    contrib = weights.select(F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(points - 1)),
        lambda i: F.col("_w") * F.exp(
            -0.5 * F.pow((F.col("_start") + i * F.col("_step") - F.col("_x")) / F.col("_h"), 2)),
    )).alias("point", "_k"))
    dens = contrib.groupBy("point").agg(F.sum("_k").alias("_s"))
    norm = F.lit(1.0) / (n * h * F.lit((2 * 3.141592653589793) ** 0.5))
    return dens.select(
        F.col("point").cast("int").alias("point"),
        (start + F.col("point") * step).alias("log10_plays"),
        F.pow(F.lit(10.0), start + F.col("point") * step).alias("plays"),
        (F.col("_s") * norm).alias("density"))


def approx_quantiles(per_user: DataFrame, qs=(0.5, 0.9, 0.99, 0.999), accuracy: int = 10000,
                     value: str = "plays") -> DataFrame:
    """Approximate quantiles (Greenwald-Khanna sketch, mergeable across partitions):
    the rank error is at most 1/accuracy of the row count."""
    pct = per_user.where(F.col(value) >= 1).agg(
        F.percentile_approx(value, list(qs), accuracy).alias("_p"))
    return pct.select(F.inline(F.arrays_zip(
        F.array(*[F.lit(float(q)) for q in qs]).alias("q"),
        F.col("_p").cast("array<bigint>").alias("plays_at_q"))))


def approx_distinct_per_key(df: DataFrame, key: str, value: str, log_entries: int = 14,
                            out: str = "estimate") -> DataFrame:
    """Distinct ``value`` per ``key`` from one theta sketch each, merged across partitions.

    A sketch is exact up to 2 ** log_entries values and beyond that off by about one in the
    square root of that number.
    """
    sketch = F.theta_sketch_agg(value, log_entries)
    return df.groupBy(key).agg(F.theta_sketch_estimate(sketch).cast("bigint").alias(out))
