"""How far the word use of each source of a language lies from its other sources.

Each group (a source within a language) gives every kept term a smoothed share that depends
only on the group and on how often the term occurs there, its *level*. For a block of terms,
the indicator columns of all (group, level) pairs, multiplied by their transpose, count for any
two groups the terms that have one level here and another there. These joint tables, priced with
the difference of the two shares, add up to the distance of the groups. All sums are whole
numbers and exact.
"""

from __future__ import annotations

import sys
from collections import Counter, defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.llm.common import materialise, read_input

# Functions of this module run inside tasks; ship them by value so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_DOCUMENTS = 30      # documents of a language that must hold a term
PRIOR = 5               # occurrences added to every count
SCALE = 1_000_000_000   # shares are whole numbers of this part
TOP_TERMS = 50
BLOCK_TERMS = 256
PANEL_CELLS = 1 << 22   # cells of the joint tables held at a time
BUFFERED_TERMS = 500_000

# Letters A-Z in lower case; a-z and all bytes of other characters as they are; the rest is space.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
COUNTS = "lang string, source string, term string, n long, docs long"
DISTANCES = "lang string, source string, part string, item string, value long"


def _count_terms(batches):
    """Occurrences and documents per (lang, source, term), added up within the task as far as its
    buffer allows; a row without a term tells that the group exists."""
    totals, documents = defaultdict(Counter), defaultdict(Counter)

    def rows():
        for (lang, source), counts in totals.items():
            held = documents[lang, source]
            terms = [None, *counts]
            size = len(terms)
            yield pa.RecordBatch.from_arrays([
                pa.array([lang] * size), pa.array([source] * size), pa.array(terms, pa.binary()).cast(pa.string()),
                pa.array([0, *counts.values()], pa.int64()), pa.array([0, *(held[t] for t in counts)], pa.int64())],
                ["lang", "source", "term", "n", "docs"])
        totals.clear()
        documents.clear()

    for batch in batches:
        for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
            terms = text.translate(TERM_BYTES).split()
            totals[lang, source].update(terms)
            documents[lang, source].update(set(terms))
        if sum(map(len, totals.values())) > BUFFERED_TERMS:
            yield from rows()
    yield from rows()


def _shares(counts: np.ndarray, total: int, terms: int) -> np.ndarray:
    return 1 + SCALE * (counts + PRIOR) // (total + PRIOR * terms)


def _group_distances(counts: np.ndarray, totals: np.ndarray, terms: int) -> np.ndarray:
    """Sum over a block's terms of the share difference of any two groups.

    ``counts`` has a row per term and a column per group, ``totals`` the groups' sizes.
    """
    indicator, owner, prices = [], [], []
    for g in range(counts.shape[1]):
        levels, place = np.unique(counts[:, g], return_inverse=True)
        indicator.append((np.arange(len(levels))[:, None] == place).astype(np.float32))     # exact up to 2 ** 24 terms
        owner.append(np.full(len(levels), g))
        prices.append(_shares(levels, int(totals[g]), terms))
    starts = np.cumsum([0, *map(len, owner[:-1])])
    indicator, owner, prices = map(np.concatenate, (indicator, owner, prices))
    out, panel = np.zeros((counts.shape[1],) * 2, np.int64), max(1, PANEL_CELLS // len(prices))
    for start in range(0, len(prices), panel):
        here = slice(start, start + panel)
        joint = (indicator[here] @ indicator.T).astype(np.int64)
        joint *= np.abs(prices[here, None] - prices)
        np.add.at(out, owner[here], np.add.reduceat(joint, starts, axis=1))
    return out


def _compare_groups(batches, top: int):
    """For each block of terms, its share of the distances and each group's most typical terms."""
    for batch in batches:
        for row in batch.to_pylist():
            names = [g["source"] for g in row["groups"]]
            totals = np.array([g["total"] for g in row["groups"]], np.int64)
            place, block = {name: i for i, name in enumerate(names)}, row["terms"] or []
            counts = np.zeros((len(block), len(names)), np.int64)
            for t, term in enumerate(block):
                for use in term["uses"]:
                    counts[t, place[use["source"]]] = use["n"]
            distance = np.zeros((len(names),) * 2, np.int64)
            rows = []
            if block:
                distance = _group_distances(counts, totals, row["kept"])
                overall = _shares(counts.sum(axis=1), int(totals.sum()), row["kept"])
                for g, name in enumerate(names):
                    ahead = np.where(counts[:, g] > 0, _shares(counts[:, g], int(totals[g]), row["kept"]) - overall, 0)
                    # Terms come in order, so equal values keep it.
                    best = [t for t in np.argsort(-ahead, kind="stable")[:top] if ahead[t] > 0]
                    rows += [(name, "term", block[t]["term"], int(ahead[t])) for t in best]
            rows += [(a, "pair", b, int(distance[i, j])) for i, a in enumerate(names) for j, b in enumerate(names)
                     if i != j]
            if rows:
                source, part, item, value = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["lang"]] * len(rows)), pa.array(source), pa.array(part), pa.array(item),
                     pa.array(value, pa.int64())], ["lang", "source", "part", "item", "value"])


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank) for ``docs`` with text, lang and source.

    Part ``pair`` ranks the other sources of the language by distance, part ``term`` the terms that a
    source uses more than its language does. Nulls count as empty strings, and an empty string is a
    language or source like any other; without documents there are no rows. A source whose language
    keeps no term is at distance 0 from the others. Ties go to the lower item.
    """
    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")),
                        F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    counts = materialise(texts.mapInArrow(_count_terms, COUNTS).groupBy("lang", "source", "term").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs")), "term-counts")
    kept = counts.where("term is not null").groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("n").alias("total"),
        F.collect_list(F.struct("source", "n")).alias("uses")).where(F.col("docs") >= min_documents)
    # Terms of similar frequency share a block, since their counts then take few levels.
    kept = materialise(kept.select("lang", F.floor(F.log2("total") * 4).alias("size"), "term", "uses"), "kept-terms")
    sizes = kept.groupBy("lang", "size").agg(F.ceil(F.count(F.lit(1)) / BLOCK_TERMS).alias("blocks"))
    blocks = (kept.join(sizes, ["lang", "size"])
              .groupBy("lang", "size", F.pmod(F.xxhash64("term"), F.col("blocks")).alias("block"))
              .agg(F.sort_array(F.collect_list(F.struct("term", "uses"))).alias("terms")))
    totals = kept.select("lang", F.inline("uses")).groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = (counts.where("term is null").select("lang", "source").join(totals, ["lang", "source"], "left")
              .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct(
                  "source", F.coalesce("total", F.lit(0)).alias("total")))).alias("groups")))
    vocabulary = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("kept"))
    whole = groups.join(vocabulary, "lang", "left").join(blocks.select("lang", "terms"), "lang", "left")
    # Few bytes, but much arithmetic: without a number these rows would be put into one task.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = whole.select("lang", "groups", "kept", "terms").repartition(tasks).mapInArrow(partial(_compare_groups, top=top), DISTANCES)
    summed = found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return summed.withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= top))


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distances between the sources of each language in ``documents``, and their typical terms."""
    return source_divergence(read_input(spark, data_dir, "documents"))
