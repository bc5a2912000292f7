"""Near-duplicate documents by SimHash, searched with a Gray-order hierarchical index.

A document's fingerprint has the majority bit of its shingle hashes at each place. Documents
whose fingerprints differ in few bits are linked, and linked documents form components.

To find the links, fingerprints are dealt to cells that share some bits. Two fingerprints
that differ in at most ``d`` of 64 bits agree completely on one of ``d + 1`` bit blocks, so
each fingerprint goes to one cell a block and no link is lost. Within a cell, fingerprints
are sorted by Gray rank, which puts those with common bit patterns next to each other. The
patterns that a run of neighbours shares are factored into the nodes of a tree, upper nodes
first; a search adds up differences on the way down and drops a whole node once they exceed
``d``. Cells report only enough links to connect their members, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.common import materialise, read_input
from cadenza.llm.components import connected

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
CELL_TARGET = 1024      # fingerprints a cell should hold
CELL_LIMIT = 4096       # beyond this, a cell is searched in parts of this size, every part with every other
FAN_OUT = 16


def fingerprint(text: bytes | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text over word shingles; letters A-Z count as a-z.

    A text with fewer words than a shingle is one shingle; without words it gives zero.
    """
    tokens = (text or b"").lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends.tolist()[min(words, len(tokens)) - 1:]
    digest, seed = xxhash.xxh64_intdigest, HASH_SEED
    total, shingles = np.zeros(64, dtype=np.int64), len(ends)
    for lo in range(0, shingles, 65536):
        hashes = np.array([digest(joined[s:e], seed) for s, e in
                           zip(starts[lo:lo + 65536], ends[lo:lo + 65536])], dtype=">u8")
        total += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * total > shingles).tobytes(), "big")


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, text_key, fp): one row per document; ``text_key`` tells apart texts that share an id."""
    def hashed(batches):
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), words) for t in batch["text"]], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_key"], pa.array(prints.view(np.int64))],
                                             ["doc_id", "text_key", "fp"])

    return (docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"),
                        F.col("text").cast("binary").alias("text"))
            .mapInArrow(hashed, "doc_id long, text_key long, fp long"))


def gray_order(prints: np.ndarray) -> np.ndarray:
    """Positions that sort fingerprints by their rank in the reflected Gray code."""
    rank = prints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return np.argsort(rank, kind="stable")


def index_levels(prints: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """(pattern, mask) of the nodes on each level, the top first; the last level is the fingerprints.

    A node's mask marks the bits on which all below it agree and that no node above already
    holds; its pattern has their values.
    """
    all_one, any_one = prints, prints
    levels = [(prints, ~np.zeros_like(prints))]
    while len(all_one) > FAN_OUT:
        cuts = np.arange(0, len(all_one), FAN_OUT)
        all_one, any_one = np.bitwise_and.reduceat(all_one, cuts), np.bitwise_or.reduceat(any_one, cuts)
        levels.append((all_one, ~(all_one ^ any_one)))
    levels.reverse()
    residual = [levels[0]]
    for (_, above), (pattern, mask) in zip(levels, levels[1:]):
        residual.append((pattern, mask & ~np.repeat(above, FAN_OUT)[:len(mask)]))
    return residual


def near_pairs(prints: np.ndarray, distance: int, queries: int = 256) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (i, j), i < j, of sorted fingerprints within ``distance`` bits, some queries at a time."""
    levels = index_levels(prints)
    for lo in range(0, len(prints), queries):
        hi = min(lo + queries, len(prints))
        asked, node = (x.ravel() for x in np.meshgrid(np.arange(lo, hi), np.arange(len(levels[0][0])), indexing="ij"))
        apart = np.zeros(len(asked), dtype=np.uint8)
        for depth, (pattern, mask) in enumerate(levels):
            below = FAN_OUT ** (len(levels) - 1 - depth)
            apart = apart + np.bitwise_count((prints[asked] ^ pattern[node]) & mask[node])
            keep = (apart <= distance) & ((node + 1) * below > asked)
            asked, node, apart = asked[keep], node[keep], apart[keep]
            if depth + 1 < len(levels):
                size = len(levels[depth + 1][0])
                node = (node[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
                asked, apart = np.repeat(asked, FAN_OUT), np.repeat(apart, FAN_OUT)
                inside = node < size
                asked, node, apart = asked[inside], node[inside], apart[inside]
        other = node > asked
        yield asked[other], node[other]


def connecting_links(prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Enough links to connect everything that is within ``distance`` in steps: one fewer than
    the members of each group."""
    prints = np.unique(prints)
    prints = prints[gray_order(prints)]
    group = np.arange(len(prints))
    left, right = [], []
    for i, j in near_pairs(prints, distance):
        new = group[i] != group[j]
        i, j = i[new], j[new]
        while len(i):
            # One link for each pair of groups, then the groups are merged and the rest looked at again.
            _, first = np.unique(group[i], return_index=True)
            for a, b in zip(i[first].tolist(), j[first].tolist()):
                if group[a] != group[b]:
                    left.append(a)
                    right.append(b)
                    group[group == group[b]] = group[a]
            new = group[i] != group[j]
            i, j = i[new], j[new]
    return prints[left], prints[right]


def fingerprint_links(prints: DataFrame, distance: int = MAX_DISTANCE, cell_target: int = CELL_TARGET,
                      cell_limit: int = CELL_LIMIT) -> DataFrame:
    """Links (a, b) connecting the distinct fingerprints ``fp`` within ``distance`` bits.

    The number of shared key bits follows from the number of fingerprints, so cells keep
    their size as the input grows. Cells that stay large (many similar fingerprints) are
    split into parts, and each pair of parts is searched on its own.
    """
    blocks = distance + 1
    width = 64 // blocks
    count = prints.count()
    bits = min(width, max(0, int(np.ceil(np.log2(max(count, 1) / cell_target)))))
    keys = [F.shiftrightunsigned("fp", b * width).bitwiseAND(F.lit((1 << bits) - 1)) for b in range(blocks)]
    celled = prints.select("fp", F.posexplode(F.array(*keys) if bits else F.array(F.lit(0).cast("long")))
                           .alias("block", "key"))
    parts = (celled.groupBy("block", "key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > cell_limit)
             .select("block", "key", F.ceil(F.col("n") / cell_limit).cast("int").alias("parts")))
    own = F.pmod(F.xxhash64("fp"), F.col("parts")).cast("int")
    cells = (celled.join(parts, ["block", "key"], "left").fillna(1, ["parts"])
             .withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("block", "key", F.least("own", "other").alias("p"), F.greatest("own", "other").alias("q"), "fp"))

    def search(table: pa.Table) -> pa.Table:
        found = connecting_links(table["fp"].to_numpy().view(np.uint64), distance)
        return pa.table([pa.array(x.view(np.int64)) for x in found], names=["a", "b"])

    return cells.groupBy("block", "key", "p", "q").applyInArrow(search, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """(doc_id, text_key, fp, root, component_id) for every document.

    ``component_id`` is the smallest doc_id that links lead to, ``root`` the component's own
    key. Texts without words (null, blank) share fingerprint zero. Null ids never become a
    component_id unless the component has no other. Every input row gives one row.
    """
    prints = materialise(fingerprints(docs, words), "fingerprints")
    lowest = materialise(prints.groupBy("fp").agg(F.min("doc_id").alias("lowest")), "distinct-fingerprints")
    roots = connected(fingerprint_links(lowest.select("fp"), distance))
    rooted = (lowest.join(roots.withColumnRenamed("node", "fp"), "fp", "left")
              .select("fp", "lowest", F.coalesce("root", "fp").alias("root")))
    named = rooted.groupBy("root").agg(F.min("lowest").alias("component_id"))
    return prints.join(rooted.drop("lowest").join(named, "root"), "fp")


def keep_one_of_each(docs: DataFrame, words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """The documents left when each component keeps one: that with the smallest (doc_id, text key)."""
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("k")
    kept = materialise(near_duplicates(docs, words, distance).groupBy("root").agg(first)
                       .select(F.col("k.doc_id").alias("_id"), F.col("k.text_key").alias("_key")), "kept")
    rows = docs.select(F.struct("*").alias("_row"), F.col("doc_id").cast("long").alias("_id"),
                       F.xxhash64("text").alias("_key"))
    matched = rows.join(kept, rows["_id"].eqNullSafe(kept["_id"]) & (rows["_key"] == kept["_key"]), "left_semi")
    return matched.dropDuplicates(["_id", "_key"]).select("_row.*")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = near_duplicates(read_input(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
