"""Personal data in texts: known forms, and identifiers learned from the words around known ones.

E-mail addresses, IP addresses, card and phone numbers are found by their form and serve as
seeds. The words they stand between ("contact:", "reach me at", "user * signed in") are patterns.
Patterns and values form a graph that Spark scores in turns: a pattern is trusted if nearly all
its places hold trusted values, a value if most of its places are behind trusted patterns. Values
found so are seeds of the next turn, until no new ones appear.

Texts are searched for patterns through a bit filter of fixed size, and what passes it is joined
with the patterns themselves. So neither patterns nor values are gathered on one machine.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.common import materialise, read_input
from cadenza.llm.spans import Span, digest, furthest_end, joined

# Each pattern takes a whole run of characters at once, so long runs cost linear time.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
IP = re.compile(r"[0-9]++((?:\.[0-9]+){3})?")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
WORD = r"[^\x00-\x20:=#]+[:=#]*|[:=#]+"       # the same words in characters and in UTF-8 bytes
WORDS, WORD_BYTES = re.compile(WORD), re.compile(WORD.encode())
AROUND = "\"'`()<>[]{}.,;!?:=#"                 # no part of a value at its ends
DIGIT = re.compile(r"[0-9]")
KINDS = ("email", "ip", "card", "phone")

# Words before and after a value that make up a pattern.
SHAPES = ((1, 0), (2, 0), (3, 0), (1, 1), (2, 1), (1, 2))
BORDER = 3              # places without a word between two texts

MIN_SEEDS = 5           # different trusted values in a pattern before it is trusted
MIN_TRUST = 0.8         # share of a pattern's places that hold trusted values
MIN_SHARE = 0.5         # share of a value's places that are behind trusted patterns
MIN_LENGTH = 4          # characters of a learned value
FILTER_BITS = 24        # the filter takes 2 MB, however many keys it holds
CHUNK = 1 << 21         # bytes of text searched at a time; a longer text is a chunk of its own


def passes_luhn(digits: str) -> bool:
    """Check digit of card numbers: every second digit from the right counts twice."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def known_spans(text: str) -> list[Span]:
    """Values found by form, by kind and then start."""
    found: list[Span] = []
    if "@" in text:
        found += [("email", *m.span()) for m in EMAIL.finditer(text) if m[1]]
    if DIGIT.search(text):
        if "." in text:
            found += [("ip", *m.span()) for m in IP.finditer(text)
                      if m[1] and all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
        for m in CARD.finditer(text):
            digits = re.sub("[^0-9]", "", m[0])
            if 13 <= len(digits) <= 19 and passes_luhn(digits):
                found.append(("card", *m.span()))
        if "+" in text:
            found += [("phone", *m.span()) for m in PHONE.finditer(text)
                      if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def pattern_keys(hashes: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A key for each shape of pattern around the words ``first`` to ``last``; 0 where a text ends."""
    keys = np.empty((len(first), len(SHAPES)), np.uint64)
    for k, (before, after) in enumerate(SHAPES):
        key, whole = np.full(len(first), k + 1, np.uint64), np.ones(len(first), bool)
        for place in [*(first - n for n in range(1, before + 1)), *(last + n for n in range(1, after + 1))]:
            word = hashes[place]
            key = (key ^ (key >> np.uint64(29)) ^ word) * np.uint64(0x9E3779B97F4A7C15)
            whole &= word != 0
        keys[:, k] = np.where(whole, key, 0)
    return keys


def seed_patterns(text: str, known: list[Span]) -> list[tuple[int, list[int]]]:
    """(value, pattern keys) for every known value of a text, as signed 64-bit numbers."""
    if not known:
        return []
    places = np.array([m.span() for m in WORDS.finditer(text)])
    none = np.zeros(BORDER, np.uint64)
    hashes = np.concatenate([none, word_hashes(WORD_BYTES.findall(text.encode().lower())), none])
    first = np.searchsorted(places[:, 1], [a for _, a, _ in known], "right") + BORDER
    last = np.searchsorted(places[:, 0], [b for _, _, b in known], "left") - 1 + BORDER
    values = word_hashes([text[a:b].lower().encode() for _, a, b in known]).view(np.int64)
    return [(v, [k for k in keys if k]) for v, keys in
            zip(values.tolist(), pattern_keys(hashes, first, last).view(np.int64).tolist())]


def key_filter(keys: DataFrame) -> np.ndarray:
    """A bit for the leading FILTER_BITS bits of each ``key``; at most 512 rows of 4 KB reach the driver."""
    slot = F.shiftrightunsigned("key", 64 - FILTER_BITS) + 1
    rows = (keys.groupBy(F.bitmap_bucket_number(slot).alias("part"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect())
    bits = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for r in rows:
        bits[(r["part"] - 1) * 4096:r["part"] * 4096] = np.frombuffer(r["bits"], np.uint8)
    return bits


def patterns_here(words: list[bytes], hashes: np.ndarray) -> np.ndarray:
    """Keys of the patterns around each word."""
    places = np.arange(len(words) - 2 * BORDER) + BORDER
    keys = np.zeros((len(words), len(SHAPES)), np.uint64)
    keys[BORDER:-BORDER] = pattern_keys(hashes, places, places)
    keys[hashes == 0] = 0
    return keys


def values_here(words: list[bytes], hashes: np.ndarray) -> np.ndarray:
    """The key of each word as a value."""
    around = AROUND.encode()
    return np.where(hashes == 0, 0, word_hashes([w.strip(around) for w in words]))[:, None]


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[tuple[str, bytes]], list[bytes], np.ndarray, np.ndarray]]:
    """Texts with their ids, all their words with borders between, word hashes, each text's first place."""
    def chunk(rows):
        words, starts = [b""] * BORDER, []
        for _, text in rows:
            starts.append(len(words))
            words += WORD_BYTES.findall(text.lower())
            words += [b""] * BORDER
        hashes = word_hashes(words)
        for at in (*starts, len(words)):
            hashes[at - BORDER:at] = 0
        return rows, words, hashes, np.array(starts)

    for batch in batches:
        rows, size = [], 0
        for text_id, text in zip(batch["text_id"], batch["text"].cast(pa.binary())):
            rows.append((text_id.as_py(), text.as_py()))
            size += len(rows[-1][1])
            if size >= CHUNK:
                yield chunk(rows)
                rows, size = [], 0
        if rows:
            yield chunk(rows)


def _passing(keys: np.ndarray, bits: np.ndarray) -> np.ndarray:
    slot = keys >> np.uint64(64 - FILTER_BITS)
    return ((bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1).astype(bool) & (keys != 0)


Keyed = Callable[[list[bytes], np.ndarray], np.ndarray]


def place_counts(texts: DataFrame, wanted: DataFrame, keyed: Keyed) -> DataFrame:
    """(key, places): how many places of all texts have each ``key`` of ``wanted``."""
    shared = texts.sparkSession.sparkContext.broadcast(key_filter(wanted))

    def count(batches):
        for _, words, hashes, _ in _chunks(batches):
            keys = keyed(words, hashes)
            found, n = np.unique(keys[_passing(keys, shared.value)], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["key", "n"])

    return (texts.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("places"))
            .join(wanted.select("key"), "key", "left_semi"))


def places(texts: DataFrame, wanted: DataFrame, keyed: Keyed) -> DataFrame:
    """Every value outside the known forms at a place that has a ``key`` of ``wanted``.

    Columns: key, text_id, place (a number of its own), start, end, value, patterns (around it).
    """
    shared = texts.sparkSession.sparkContext.broadcast(key_filter(wanted))
    types = {"key": pa.int64(), "text_id": pa.string(), "place": pa.int64(), "start": pa.int32(), "end": pa.int32(),
             "value": pa.int64(), "patterns": pa.list_(pa.int64())}

    def find(batches):
        from pyspark import TaskContext

        place = TaskContext.get().partitionId() << 40
        for rows, words, hashes, starts in _chunks(batches):
            keys, out, text_at = keyed(words, hashes), [], -1
            at, column = np.nonzero(_passing(keys, shared.value))
            around = pattern_keys(hashes, at, at).view(np.int64).tolist()
            hit = keys[at, column].view(np.int64).tolist()
            for k, (word, row) in enumerate(zip(at.tolist(), (np.searchsorted(starts, at, "right") - 1).tolist())):
                if row != text_at:
                    text_at, text = row, rows[row][1].decode()
                    spans = [m.span() for m in WORDS.finditer(text)]
                    reach = furthest_end((a, b) for _, a, b in known_spans(text))
                start, end = spans[word - starts[row]]
                taken = reach(end - 1) > start
                start += len(text[start:end]) - len(text[start:end].lstrip(AROUND))
                value = text[start:end].rstrip(AROUND)
                if not taken and len(value) >= MIN_LENGTH:
                    key = xxhash.xxh3_64_intdigest(value.encode().lower())
                    out.append((hit[k], rows[row][0], place + word, start, start + len(value),
                                key - (key >> 63 << 64), [p for p in around[k] if p]))
            place += len(words)
            columns = zip(*out) if out else [[]] * len(types)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values())], list(types))

    found = texts.mapInArrow(find, "key long, text_id string, place long, start int, end int, value long, patterns array<long>")
    return found.join(wanted.select("key"), "key", "left_semi")


def learned_values(texts: DataFrame, seeds: DataFrame) -> DataFrame | None:
    """(text_id, start, end) of values in trusted patterns; None if no pattern is trusted.

    ``texts`` has text_id and text, ``seeds`` a row (value, key) for each pattern around each
    known value. More trusted values can only raise the other scores, so the turns come to an end.
    """
    def counted(rows: DataFrame) -> DataFrame:
        return rows.groupBy("key", "value").agg(F.count(F.lit(1)).alias("n"))

    known = materialise(counted(seeds), "seed-patterns")
    evidence, before, result = known, 0, None
    while True:
        patterns = materialise(evidence.groupBy("key").agg(F.count(F.lit(1)).alias("values"), F.sum("n").alias("n"))
                               .where(F.col("values") >= MIN_SEEDS), "patterns")
        if patterns.isEmpty():
            return result
        trusted = materialise(patterns.join(place_counts(texts, patterns, patterns_here), "key")
                              .where(F.col("n") >= MIN_TRUST * F.col("places")).select("key"), "trusted-patterns")
        if trusted.isEmpty():
            return result
        found = materialise(places(texts, trusted, patterns_here).select("text_id", "place", "start", "end", "value")
                            .distinct(), "pattern-values")
        behind = materialise(found.groupBy(F.col("value").alias("key")).agg(F.count(F.lit(1)).alias("n")), "values")
        values = materialise(behind.join(place_counts(texts, behind, values_here), "key")
                             .where(F.col("n") >= MIN_SHARE * F.col("places")).select("key"), "trusted-values")
        result = found.join(values.withColumnRenamed("key", "value"), "value", "left_semi").select("text_id", "start", "end")
        now = values.count()
        if now == before:
            return result
        before = now
        more = places(texts, values, values_here).select("value", F.explode("patterns").alias("key"))
        evidence = known.unionByName(counted(more))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Counts by kind, a digest of the known spans, and all spans, for every document.

    A null text is empty. Repeated rows each get their result.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")) \
        .withColumn("text_id", F.md5(F.col("text").cast("binary")))

    def scan(batches):
        seed = pa.struct([("value", pa.int64()), ("patterns", pa.list_(pa.int64()))])
        names = [*(f"n_{k}" for k in KINDS), "base_sha256", "known", "seeds"]
        types = [*[pa.int64()] * 4, pa.string(), pa.string(), pa.list_(seed)]
        for batch in batches:
            rows = []
            for text in batch["text"]:
                text = text.as_py()
                spans = known_spans(text)
                kinds = [kind for kind, _, _ in spans]
                rows.append((*map(kinds.count, KINDS), digest(spans), joined(spans),
                             [{"value": v, "patterns": p} for v, p in seed_patterns(text, spans)]))
            columns = zip(*rows) if rows else [[]] * len(types)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_id"], *(pa.array(c, t) for c, t in zip(columns, types))],
                                             ["doc_id", "text_id", *names])

    found = materialise(texts.mapInArrow(
        scan, "doc_id long, text_id string, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, "
              "known string, seeds array<struct<value:long,patterns:array<long>>>"), "personal-data")
    seeds = found.select(F.explode("seeds").alias("s")).select("s.value", F.explode("s.patterns").alias("key"))
    learned = learned_values(texts.select("text_id", "text"), seeds)
    known = F.when(F.col("known") != "", F.col("known"))
    if learned is None:
        return found.withColumn("spans", F.coalesce(known, F.lit(""))).drop("text_id", "known", "seeds")
    spans = (learned.groupBy("text_id")
             .agg(F.array_join(F.transform(F.array_sort(F.collect_set(F.struct("start", "end"))),
                                           lambda s: F.concat_ws(":", F.lit("learned"), s["start"], s["end"])), ",")
                  .alias("learned")))
    return (found.drop("seeds").join(spans, "text_id", "left").withColumn("spans", F.concat_ws(",", known, "learned"))
            .drop("text_id", "known", "learned"))


def personal_data_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document."""
    return find_personal_data(read_input(spark, data_dir, "documents"))
