"""Token sequences written in the shuffled order in which training reads them.

Every sequence gets a global slot from a keyed permutation of 0..n-1: a Feistel network on
the smallest even number of bits that covers n, walked again while the result is n or more.
No shuffle by random numbers and no global sort is needed, and the order follows from the
key alone. Slots are then dealt to equal ranges, and each range becomes blocks of
fixed-stride records, so a reader that stopped at some slot finds the next one by division.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.common import materialise, read_input
from cadenza.llm.tokens import document_ids, vocabulary_path

SEQUENCE_LENGTH = 512
BLOCK_SEQUENCES = 1024      # records in one stored block: 1 MB of two-byte ids
SHARD_BLOCKS = 8            # blocks in one shard, the range that one task writes
ORDER_KEY = 20_240_501
FEISTEL_ROUNDS = 6

SEQUENCE_SCHEMA = "part int, part_row long, doc_id long, start long, length int, record binary"
BLOCK_SCHEMA = ("shard long, first_slot long, n_sequences int, stride int, doc_ids array<long>, "
                "starts array<long>, lengths array<int>, payload binary")


def _mixed(value: np.ndarray, key: int) -> np.ndarray:
    """A 64-bit hash of ``value`` under ``key`` (multiply and fold)."""
    with np.errstate(over="ignore"):
        h = (value + np.uint64(key & (2**64 - 1))) * np.uint64(0x9E3779B97F4A7C15)
        h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return h ^ (h >> np.uint64(32))


def permuted(index: np.ndarray, n: int, key: int = ORDER_KEY) -> np.ndarray:
    """The slot of each ``index`` in a permutation of 0..n-1 chosen by ``key``."""
    half = np.uint64(max(1, -(-max(n - 1, 1).bit_length() // 2)))
    low = np.uint64((1 << int(half)) - 1)
    out = index.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & low
        for turn in range(FEISTEL_ROUNDS):
            left, right = right, left ^ (_mixed(right, key * 31 + turn) & low)
        out[todo] = (left << half) | right
        todo = todo[out[todo] >= n]
    return out.astype(np.int64)


def token_sequences(docs: DataFrame, tokenizer_dir: str | None = None,
                    sequence_length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Each document's ids in records of ``sequence_length`` two-byte ids, zero-padded."""
    ranks_path = vocabulary_path(tokenizer_dir)

    def encode(batches):
        from pyspark import TaskContext

        part, row = TaskContext.get().partitionId(), 0
        types = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary()]
        names = ["part", "part_row", "doc_id", "start", "length", "record"]

        def packed(rows):
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = document_ids(ranks_path, text.as_py()).astype("<u2")
                for start in range(0, len(ids), sequence_length):
                    piece = ids[start:start + sequence_length]
                    rows.append((part, row, doc_id, start, len(piece),
                                 piece.tobytes().ljust(2 * sequence_length, b"\0")))
                    row += 1
                if len(rows) >= 4096:
                    yield packed(rows)
                    rows = []
            if rows:
                yield packed(rows)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, SEQUENCE_SCHEMA)


def in_training_order(sequences: DataFrame, key: int = ORDER_KEY, block: int = BLOCK_SEQUENCES,
                      shard_blocks: int = SHARD_BLOCKS) -> DataFrame:
    """Blocks of consecutive slots from a written table of :func:`token_sequences`."""
    counts = sorted((r["part"], r["n"]) for r in  # one row for each task that wrote sequences
                    sequences.groupBy("part").agg(F.count(F.lit(1)).alias("n")).collect())
    total = sum(n for _, n in counts)
    first = np.zeros(max((p for p, _ in counts), default=0) + 1, dtype=np.int64)
    running = 0
    for part, n in counts:
        first[part] = running
        running += n

    @F.pandas_udf("long")
    def slot_of(part: pd.Series, row: pd.Series) -> pd.Series:
        return pd.Series(permuted(first[part.to_numpy()] + row.to_numpy(), total, key))

    per_shard = block * shard_blocks
    shards = max(1, -(-total // per_shard))

    def to_blocks(batches):
        names = ["shard", "first_slot", "n_sequences", "stride", "doc_ids", "starts", "lengths", "payload"]
        types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.list_(pa.int64()),
                 pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary()]
        held: list[tuple] = []

        def stored():
            slots, doc_ids, starts, lengths, records = zip(*held)
            row = (slots[0] // per_shard, slots[0], len(held), len(records[0]), list(doc_ids),
                   list(starts), list(lengths), b"".join(records))
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names)

        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in ("slot", "doc_id", "start", "length", "record"))):
                if held and row[0] // block != held[0][0] // block:
                    yield stored()
                    held.clear()
                held.append(row)
        if held:
            yield stored()

    return (sequences.select(slot_of("part", "part_row").alias("slot"), "doc_id", "start", "length", "record")
            .repartitionById(shards, (F.col("slot") / per_shard).cast("int"))
            .sortWithinPartitions("slot")
            .mapInArrow(to_blocks, BLOCK_SCHEMA))


def read_from(blocks: DataFrame, slot: int = 0) -> DataFrame:
    """(slot, doc_id, start, ids) from ``slot`` on; earlier blocks are skipped at the scan."""
    def unpack(batches):
        for batch in batches:
            for b in batch.to_pylist():
                ids = np.frombuffer(b["payload"], "<u2").reshape(b["n_sequences"], -1)
                rows = [(b["first_slot"] + k, b["doc_ids"][k], b["starts"][k], ids[k, :n].tolist())
                        for k, n in enumerate(b["lengths"]) if b["first_slot"] + k >= slot]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(),
                                                                 pa.list_(pa.int32())))],
                    ["slot", "doc_id", "start", "ids"])

    later = blocks.where(F.col("first_slot") + F.col("n_sequences") > slot)
    return later.mapInArrow(unpack, "slot long, doc_id long, start long, ids array<int>")


def ordered_sequences(docs: DataFrame, tokenizer_dir: str | None = None,
                      key: int = ORDER_KEY) -> DataFrame:
    """Tokenise documents and return their sequences as blocks in training order.

    A null text gives one sequence holding the separator; repeated rows are kept; an empty
    table gives no blocks; columns besides doc_id and text are ignored.
    """
    return in_training_order(materialise(token_sequences(docs, tokenizer_dir), "sequences"), key)


def training_order_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as fixed-stride token blocks in training order."""
    return ordered_sequences(read_input(spark, data_dir, "documents"))
