"""Shards of near-equal bytes whose documents are alike in their metadata.

A k-d tree splits the corpus: each node is cut along the metadata dimension in which its
documents are spread widest, at the weighted median of the bytes, until a leaf holds the
bytes of one shard. Medians are found by distributed histograms that zoom in on the cut, so
the driver sees a fixed number of sums whatever the size of the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from cadenza.llm.common import materialise, numbered, read_input

DIMENSIONS = ("source", "lang", "n_chars")
SHARDS = 24
BINS = 1024
TOLERANCE = 0.0005      # of a shard's bytes: how far a cut may be off
PLACE_BITS, TIE_BITS, REPEAT_BITS = 25, 18, 20


def with_positions(rows: DataFrame, dimensions: tuple[str, ...]) -> DataFrame:
    """Replace each dimension by ``_p0``, ``_p1`` ...: a number in its order, null for null.

    Numbers stay as they are. Other values are sorted in ranges spread over the cluster and
    numbered, so that values which begin alike are as far apart as any.
    """
    for k, column in enumerate(dimensions):
        if isinstance(rows.schema[column].dataType, NumericType):
            rows = rows.withColumn(f"_p{k}", F.col(column).cast("double"))
            continue
        value = F.col(column).cast("string")
        values = materialise(rows.select(value.alias("_value")).where("_value is not null").distinct()
                             .repartitionByRange("_value").withColumn("_range", F.spark_partition_id()), "values")
        sizes = sorted(values.groupBy("_range").count().collect())      # one row a range
        before = {r["_range"]: sum(s["count"] for s in sizes[:n]) for n, r in enumerate(sizes)}
        shift = F.create_map(*(F.lit(x) for pair in before.items() for x in pair)) if before else F.create_map(F.lit(0), F.lit(0))
        inside = F.row_number().over(Window.partitionBy("_range").orderBy("_value"))
        rows = rows.join(values.select("_value", (F.try_element_at(shift, F.col("_range")) + inside).cast("double")
                                       .alias(f"_p{k}")), value == F.col("_value"), "left").drop("_value")
    return rows


def _split_keys(df: DataFrame, dimensions: tuple[str, ...], identity: list[str]) -> DataFrame:
    """Replace ``dimensions`` by ``keys``: for each a sortable number that also orders ties.

    The place within the dimension's range comes first (nulls at the start), then a hash of the
    text, which keeps equal texts together, then a hash of the row, which lets a cut part them.
    """
    wanted = df.select(*identity, "size", *(F.col(d).alias(f"_d{k}") for k, d in enumerate(dimensions)))
    places = [f"_p{k}" for k in range(len(dimensions))]
    placed = materialise(with_positions(wanted, tuple(f"_d{k}" for k in range(len(dimensions))))
                         .select(*identity, "size", *places, F.monotonically_increasing_id().alias("row_id")), "positions")
    ends = placed.agg(*(f(p) for p in places for f in (F.min, F.max))).first()
    tie = (F.shiftleft(F.xxhash64("text_crc32").bitwiseAND(F.lit((1 << TIE_BITS) - 1)), REPEAT_BITS)
           + F.xxhash64("row_id").bitwiseAND(F.lit((1 << REPEAT_BITS) - 1)))
    keys = []
    for k in range(len(dimensions)):
        low, high = ends[2 * k] or 0.0, ends[2 * k + 1] or 0.0
        share = F.coalesce((F.col(f"_p{k}") - low) / (high - low), F.lit(0.0)) if high > low else F.lit(0.0)
        place = F.when(F.isnan(share), 0).otherwise(share * ((1 << PLACE_BITS) - 2)).cast("long")
        keys.append(F.shiftleft(place, TIE_BITS + REPEAT_BITS) + tie)
    return placed.select(*identity, "size", "row_id", F.array(*keys).alias("keys"))


def per_node(values: dict[int, int]) -> Column:
    """The value of the row's ``node``; null for a node that has none."""
    pairs = F.create_map(*(F.lit(x).cast("long") for pair in values.items() for x in pair))
    return F.try_element_at(pairs, F.col("node").cast("long"))


def node_of(tree: dict[int, tuple[int, int]]) -> Column:
    """The row's node in ``tree``: node -> (dimension, key from which rows go right).

    Node 1 is the root; the children of node n are 2n and 2n + 1.
    """
    slots = max(tree, default=0) + 1
    dimension = F.array(*(F.lit(tree[n][0] if n in tree else None).cast("int") for n in range(slots)))
    cut = F.array(*(F.lit(tree[n][1] if n in tree else None).cast("long") for n in range(slots)))

    def step(node: Column, _: Column) -> Column:
        right = F.get("keys", F.get(dimension, node)) >= F.get(cut, node)
        return F.when(right, 2 * node + 1).when(~right, 2 * node).otherwise(node).cast("int")

    return F.aggregate(F.sequence(F.lit(1), F.lit(slots.bit_length())), F.lit(1), step)


def _cuts(rows: DataFrame, goals: dict[int, float], ranges: dict[int, tuple[int, int]],
          tolerance: float) -> dict[int, int]:
    """For each node the key at which the bytes before it come within ``tolerance`` of its goal."""
    low = {n: r[0] for n, r in ranges.items()}
    step = {n: max(1, -(-(r[1] + 1 - r[0]) // BINS)) for n, r in ranges.items()}
    before = dict.fromkeys(goals, 0.0)
    found: dict[int, int] = {}
    while len(found) < len(goals):
        open_nodes = [n for n in goals if n not in found]
        place = F.expr("(key - low) div step")
        # At most BINS rows a node.
        sums = (rows.where(F.col("node").isin(open_nodes)).withColumn("low", per_node(low))
                .withColumn("step", per_node(step)).where("key >= low").withColumn("bin", place)
                .where(F.col("bin") < BINS).groupBy("node", "bin").agg(F.sum("size").alias("bytes")).collect())
        bins: dict[int, list[tuple[int, int]]] = {n: [] for n in open_nodes}
        for r in sums:
            bins[r["node"]].append((r["bin"], r["bytes"]))
        for n in open_nodes:
            for at, size in sorted(bins[n]):
                if before[n] + size > goals[n] + tolerance:
                    break
                before[n] += size
            else:
                at = BINS
            low[n] += at * step[n]
            if step[n] == 1 or at == BINS or abs(goals[n] - before[n]) <= tolerance:
                # A single row across the goal goes to the nearer side.
                if step[n] == 1 and at < BINS and before[n] + size - goals[n] < goals[n] - before[n]:
                    low[n] += 1
                found[n] = low[n]
            else:
                step[n] = max(1, -(-step[n] // BINS))
    return found


def balanced_shards(docs: DataFrame, shards: int = SHARDS, dimensions: tuple[str, ...] = DIMENSIONS,
                    carry: tuple[str, ...] = ()) -> DataFrame:
    """(doc_id, text_crc32, size, carried columns, shard, slot) for every document.

    ``size`` is the text's UTF-8 bytes plus 8 (null text: 8), ``slot`` a gapless number from 0
    in the shard. Null metadata sorts first. Repeated rows may go to different shards.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.withColumns({"size": F.octet_length(text).cast("long") + 8, "text_crc32": F.crc32(text.cast("binary"))})
    keyed = materialise(_split_keys(rows, dimensions, ["doc_id", "text_crc32", *carry]), "shard-keys")
    total = keyed.agg(F.sum("size")).first()[0] or 0
    tolerance = TOLERANCE * total / shards
    leaves = {1: shards}        # node -> shards below it
    tree: dict[int, tuple[int, int]] = {}
    while total and any(below > 1 for below in leaves.values()):
        rows = keyed.withColumn("node", node_of(tree))
        inner = {r["node"]: r for r in rows.groupBy("node").agg(F.sum("size").alias("bytes"), *(  # one row a node
            f(F.col("keys")[k]).alias(f"{name}{k}") for k in range(len(dimensions))
            for name, f in (("min", F.min), ("max", F.max)))).collect() if leaves[r["node"]] > 1}
        if not inner:
            break
        spread = lambda r, k: (r[f"max{k}"] >> TIE_BITS + REPEAT_BITS) - (r[f"min{k}"] >> TIE_BITS + REPEAT_BITS)
        widest = {n: max(range(len(dimensions)), key=lambda k: spread(r, k)) for n, r in inner.items()}
        cuts = _cuts(rows.withColumn("key", F.get("keys", per_node(widest).cast("int"))),
                     {n: r["bytes"] * (leaves[n] // 2) / leaves[n] for n, r in inner.items()},
                     {n: (r[f"min{widest[n]}"], r[f"max{widest[n]}"]) for n, r in inner.items()}, tolerance)
        tree |= {n: (widest[n], cuts[n]) for n in cuts}
        leaves = {child: size for n, below in leaves.items() for child, size in (
            ((2 * n, below // 2), (2 * n + 1, below - below // 2)) if n in cuts else ((n, below),))}
    order = sorted(leaves, key=lambda n: f"{n:b}")
    shard = per_node({n: k for k, n in enumerate(order)}).cast("int")
    placed = materialise(keyed.withColumn("node", node_of(tree)).withColumn("shard", shard).drop("keys", "node"),
                         "shards")
    return numbered(placed, ["shard"], ["doc_id", "text_crc32", "row_id"], "shards", "slot").drop("row_id")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document; shards hold nearly equal bytes."""
    placed = balanced_shards(read_input(spark, data_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
