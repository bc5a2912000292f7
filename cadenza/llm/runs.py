"""Stretches of a text that repeat themselves with a fixed period, and texts without them.

A run of period q is a stretch of at least two periods in which words q apart are equal, as long
as it can be. Let two places match over L words. If no third place between them matches both that
far, and their distance is at most L, they are one period apart in a run. So classes of places
are united from the longest match down (Kruskal's order, taken from the sorted suffixes), each
class keeps its places in order, and the neighbours that a place meets in its new class are the
only pairs to look at. A match ends exactly where its run ends, and a run is taken up where the
match can't be moved to the left, so each run is found once. Matches shorter than half the
smallest run wanted are never needed, which spares most texts the whole search.
"""

from __future__ import annotations

import sys
from bisect import bisect_left, insort
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Functions of this module run inside tasks; ship them by value so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_WORDS = 12
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
RUN = "struct<start:bigint,length:bigint,period:bigint>"


def repeats(words: np.ndarray, length: int) -> bool:
    """Whether some ``length`` words may occur twice (by hash: false alarms only)."""
    if len(words) <= length:
        return False
    mixed = np.zeros(len(words) - length + 1, np.uint64)
    for k in range(length):
        mixed = mixed * MULTIPLIER + words[k:k + len(mixed)].astype(np.uint64)
    mixed.sort()
    return bool((mixed[1:] == mixed[:-1]).any())


def sorted_suffixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start places in the order of the suffixes, and the match length of each with the next.

    Ranks of stretches of 1, 2, 4, ... words are kept, from which match lengths are read off.
    """
    n, step = len(words), 1
    ranks = [np.unique(words, return_inverse=True)[1].astype(np.int64) + 1]
    while ranks[-1].max() < n:
        after = np.zeros(n, np.int64)
        after[:n - step] = ranks[-1][step:]
        ranks.append(np.unique(ranks[-1] * (n + 1) + after, return_inverse=True)[1] + 1)
        step *= 2
    order = np.empty(n, np.int64)
    order[ranks[-1] - 1] = np.arange(n)
    a, b = order[:-1].copy(), order[1:].copy()
    match = np.zeros(n - 1, np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        inside = (a < n) & (b < n)
        same = np.zeros(n - 1, bool)
        same[inside] = ranks[level][a[inside]] == ranks[level][b[inside]]
        match += same.astype(np.int64) << level
        a += same.astype(np.int64) << level
        b += same.astype(np.int64) << level
    return order, match


def find_runs(words: np.ndarray, min_words: int = MIN_WORDS) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs of at least ``min_words`` words, in that order.

    ``words`` are numbers that are equal where the words are.
    """
    shortest = max(1, -(-min_words // 2))
    if not repeats(words, shortest):
        return []
    order, match = sorted_suffixes(words)
    edges = np.nonzero(match >= shortest)[0]
    edges = edges[np.argsort(-match[edges], kind="stable")]
    word, places, home, found = words.tolist(), {}, {}, []
    for a, b, length in zip(order[edges].tolist(), order[edges + 1].tolist(), match[edges].tolist()):
        big, small = home.setdefault(a, a), home.setdefault(b, b)
        into, new = places.pop(big, None) or [a], places.pop(small, None) or [b]
        if len(new) > len(into):
            big, into, new = small, new, into
        places[big] = into
        for place in new:
            home[place] = big
            insort(into, place)
        moved = set(new)
        for place in new:
            at = bisect_left(into, place)
            for i, j in ((at - 1, at), (at, at + 1)):
                if i < 0 or j == len(into) or (into[i] in moved and into[j] in moved):
                    continue
                i, j = into[i], into[j]
                whole = j - i + length
                if j - i <= length and whole >= min_words and (i == 0 or word[i - 1] != word[j - 1]):
                    found.append((i, whole, j - i))
    return sorted(found)


def _collapse(batches, min_words: int):
    for batch in batches:
        runs, texts = [], []
        for text in batch.column("text").to_pylist():
            words = (text or b"").split()      # bytes split at the six ASCII spaces only
            numbers = {}
            found = find_runs(np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64), min_words)
            if found:
                kept = np.ones(len(words), bool)
                for start, length, period in found:
                    kept[start + period:start + length] = False
                words = [w for w, keep in zip(words, kept.tolist()) if keep]
            runs.append([dict(zip(("start", "length", "period"), run)) for run in found])
            texts.append(b" ".join(words))
        columns = [batch.column(c) for c in batch.schema.names if c != "text"]
        run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
        yield pa.RecordBatch.from_arrays(
            [*columns, pa.array(runs, pa.list_(run)), pa.array(texts, pa.binary()).cast(pa.string())],
            [*(c for c in batch.schema.names if c != "text"), "runs", "collapsed"])


def repeated_runs(docs: DataFrame, key: str = "doc_id", min_words: int = MIN_WORDS) -> DataFrame:
    """(key, runs, collapsed): per document its runs by start and period, and its words with
    each run cut to its first period.

    A run has at least ``min_words`` words and its smallest period. Null, empty and blank texts have no
    runs and collapse to an empty text; repeated rows stay. Memory and time follow the longest
    text, and a text without a repeat of half of ``min_words`` words costs a single pass.
    """
    schema = T.StructType([T.StructField(key, docs.schema[key].dataType),
                           *T._parse_datatype_string(f"runs array<{RUN}>, collapsed string").fields])
    return docs.select(key, F.col("text").cast("binary").alias("text")).mapInArrow(
        partial(_collapse, min_words=min_words), schema)


def run_summary(found: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row per document: number of runs, the longest one, and digests of all runs and of
    the collapsed text."""
    best = F.array_sort("runs", lambda a, b: F.when(a.length != b.length, F.sign(b.length - a.length)).when(
        a.start != b.start, F.sign(a.start - b.start)).otherwise(F.sign(a.period - b.period)).cast("int"))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return found.select(key, F.size("runs").cast("long").alias("n_runs"), F.get(best, F.lit(0)).alias("_run"),
                        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
                        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256")).select(
        key, "n_runs", "_run.start", "_run.length", "_run.period",
        F.floor(F.lit(1000) * F.col("_run.length") / F.col("_run.period")).alias("exponent_milli"),
        "runs_sha256", "collapsed_sha256")
