"""Packing documents into fixed-length token sequences as a cutting-stock problem.

Each document's ids are cut into whole sequences and one remainder. The histogram of
remainder lengths (in steps of ``step`` ids, so its size is fixed) is the demand of a
cutting-stock problem: which combinations of lengths fill a sequence, and how often to use
each. The linear program over such patterns is solved by column generation, with a knapsack
dynamic program finding the pattern worth adding next; rounding down leaves a few items,
which are placed first-fit. Documents are then ranked within their length and handed to the
pattern slots by rank. Only the histogram reaches the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.llm.common import materialise, read_input
from cadenza.llm.tokens import document_ids, vocabulary_path

SEQUENCE_LENGTH = 1024
LENGTH_STEP = 8

PIECE_SCHEMA = ("doc_id long, start long, length long, doc_tokens long, ids binary, units int, "
                "part int, part_rank long")


def document_pieces(docs: DataFrame, tokenizer_dir: str | None = None,
                    sequence_length: int = SEQUENCE_LENGTH, step: int = LENGTH_STEP) -> DataFrame:
    """Tokenise (doc_id, text) and cut every document at multiples of ``sequence_length``.

    One row per piece with its ids (little-endian unsigned 32-bit), its length in ``units`` of
    ``step`` ids (rounded up) and ``part_rank``, its number among the task's pieces of equal
    units. A null text is empty: one piece holding the separator.
    """
    ranks_path = vocabulary_path(tokenizer_dir)

    def cut(batches):
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        seen = np.zeros(-(-sequence_length // step) + 1, dtype=np.int64)
        schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                            ("doc_tokens", pa.int64()), ("ids", pa.binary()), ("units", pa.int32()),
                            ("part", pa.int32()), ("part_rank", pa.int64())])
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = document_ids(ranks_path, text.as_py())
                for start in range(0, len(ids), sequence_length):
                    piece = ids[start:start + sequence_length]
                    units = -(-len(piece) // step)
                    rows.append((doc_id, start, len(piece), len(ids), piece.tobytes(), units, part,
                                 int(seen[units])))
                    seen[units] += 1
                if len(rows) >= 4096:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                    rows = []
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECE_SCHEMA)


def best_pattern(values: np.ndarray, capacity: int) -> np.ndarray:
    """How many items of each length 1..capacity fill ``capacity`` with the largest value.

    Unbounded knapsack: ``values[l - 1]`` is the value of an item of length ``l``.
    """
    best = np.zeros(capacity + 1)
    choice = np.zeros(capacity + 1, dtype=int)
    for room in range(1, capacity + 1):
        totals = values[:room] + best[room - 1::-1]
        pick = int(np.argmax(totals))
        if totals[pick] > best[room - 1] + 1e-12:
            best[room], choice[room] = totals[pick], pick + 1
        else:
            best[room] = best[room - 1]
    pattern = np.zeros(capacity, dtype=np.int64)
    room = capacity
    while room > 0:
        if choice[room]:
            pattern[choice[room] - 1] += 1
            room -= choice[room]
        else:
            room -= 1
    return pattern


def cutting_plan(demand: np.ndarray, max_columns: int = 5000) -> list[tuple[np.ndarray, int]]:
    """Patterns and how often to use each, covering ``demand`` exactly.

    ``demand[l - 1]`` items have length ``l``; a sequence holds ``len(demand)``. Any stop
    before the optimum (``max_columns``) still covers everything, with a few more sequences.
    """
    capacity = len(demand)
    lengths = np.flatnonzero(demand)
    if not len(lengths):
        return []
    wanted = demand[lengths].astype(float)
    basis = np.diag((capacity // (lengths + 1)).astype(float))
    for _ in range(max_columns):
        used = np.linalg.solve(basis, wanted)
        prices = np.linalg.solve(basis.T, np.ones(len(lengths)))
        values = np.full(capacity, -1.0)
        values[lengths] = prices
        column = best_pattern(values, capacity)[lengths].astype(float)
        if prices @ column <= 1 + 1e-7:
            break
        change = np.linalg.solve(basis, column)
        ratios = np.full(len(lengths), np.inf)
        ratios[change > 1e-9] = np.maximum(used[change > 1e-9], 0) / change[change > 1e-9]
        basis[:, int(np.argmin(ratios))] = column
    times = np.floor(np.linalg.solve(basis, wanted) + 1e-6).clip(0).astype(np.int64)
    patterns = basis.round().astype(np.int64)
    left = demand[lengths] - patterns @ times
    while (left < 0).any():  # a rounding error gave one use too many
        times[int(np.argmax((patterns[left < 0][0] > 0) * times))] -= 1
        left = demand[lengths] - patterns @ times
    plan = []
    for k in np.flatnonzero(times):
        full = np.zeros(capacity, dtype=np.int64)
        full[lengths] = patterns[:, k]
        plan.append((full, int(times[k])))
    rest = np.zeros(capacity, dtype=np.int64)
    rest[lengths] = left
    while rest.any():  # what rounding left over: longest item first, into what room remains
        full, room = np.zeros(capacity, dtype=np.int64), capacity
        for length in range(capacity, 0, -1):
            fits = min(rest[length - 1], room // length)
            full[length - 1] += fits
            room -= fits * length
        uses = int((rest[full > 0] // full[full > 0]).min())
        plan.append((full, uses))
        rest -= full * uses
    return plan


@dataclass
class SlotTable:
    """For each length, which sequences its ranked items go to (sizes fixed by the histogram)."""
    first_rank: dict[int, np.ndarray]
    per_sequence: dict[int, np.ndarray]
    first_sequence: dict[int, np.ndarray]

    @classmethod
    def of(cls, plan: list[tuple[np.ndarray, int]]) -> "SlotTable":
        rows: dict[int, list[tuple[int, int, int]]] = {}
        given: dict[int, int] = {}
        sequence = 0
        for pattern, uses in plan:
            for k in np.flatnonzero(pattern):
                units, each = int(k) + 1, int(pattern[k])
                rows.setdefault(units, []).append((given.get(units, 0), each, sequence))
                given[units] = given.get(units, 0) + each * uses
            sequence += uses
        columns = {u: [np.array(c, dtype=np.int64) for c in zip(*r)] for u, r in rows.items()}
        return cls(*({u: c[i] for u, c in columns.items()} for i in range(3)))

    def sequence(self, units: np.ndarray, rank: np.ndarray) -> np.ndarray:
        out = np.empty(len(units), dtype=np.int64)
        for u in np.unique(units):
            at = units == u
            row = np.searchsorted(self.first_rank[u], rank[at], side="right") - 1
            out[at] = (self.first_sequence[u][row]
                       + (rank[at] - self.first_rank[u][row]) // self.per_sequence[u][row])
        return out


def pack_pieces(pieces: DataFrame, sequence_length: int = SEQUENCE_LENGTH,
                step: int = LENGTH_STEP) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces (see :func:`document_pieces`).

    ``pieces`` must be a written table. Other columns pass through. Offsets are gapless from
    0 in each sequence; what is left at a sequence's end is padding.
    """
    capacity = sequence_length // step
    sizes = pieces.groupBy("units", "part").agg(F.count(F.lit(1)).alias("_n"))
    demand = np.zeros(capacity, dtype=np.int64)
    for row in sizes.groupBy("units").agg(F.sum("_n").alias("n")).collect():  # one row a length
        demand[row["units"] - 1] = row["n"]
    whole = int(demand[-1])
    demand[-1] = 0
    plan = cutting_plan(demand)
    if whole:
        plan.append((np.eye(1, capacity, capacity - 1, dtype=np.int64)[0], whole))
    slots = SlotTable.of(plan)

    @F.pandas_udf("long")
    def sequence_of(units: pd.Series, rank: pd.Series) -> pd.Series:
        return pd.Series(slots.sequence(units.to_numpy(), rank.to_numpy()))

    before = Window.partitionBy("units").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.select("units", "part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_shift"))
    # A sequence holds at most ``capacity`` pieces, so this window stays small.
    inside = (Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "part", "part_rank")
              .rowsBetween(Window.unboundedPreceding, -1))
    return (pieces.join(shifts, ["units", "part"])
            .withColumn("sequence_id", sequence_of("units", F.col("part_rank") + F.col("_shift")))
            .withColumn("offset", F.coalesce(F.sum("length").over(inside), F.lit(0)))
            .drop("units", "part", "part_rank", "_shift"))


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None,
                   sequence_length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Pack documents; one row per piece with its token ids, sequence and offset.

    An empty table gives an empty result; repeated rows are packed as often as they occur; a
    null doc_id stays null; columns besides doc_id and text are ignored.
    """
    pieces = materialise(document_pieces(docs, tokenizer_dir, sequence_length), "pieces")
    return pack_pieces(pieces, sequence_length)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its ids."""
    pieces = document_pieces(read_input(spark, data_dir, "documents"))
    summed = materialise(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces")
    return pack_pieces(summed).select("doc_id", "start", "length", "ids_crc32", "doc_tokens",
                                      "sequence_id", "offset")
