"""Benchmark questions inside documents, also with changed numbers, names and units.

Texts become templates: numbers, names and units turn into typed placeholders. Windows of
template words are hashed and joined with the windows of the benchmark. Where a document
follows an item for long enough, the values in the placeholders are compared: a question that
was given new parameters uses one new value wherever the item repeats one. Windows of the words
as they are, in lower case, are joined too: they find copies whose names or numbers do not show.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.common import materialise, once, read_input

WINDOW_WORDS = 8
MIN_PASSAGE_WORDS = 13
MIN_QUOTED_WORDS = 3    # shorter items would match ordinary prose
MAX_BROADCAST_WINDOWS = 1_000_000   # 16 MB of hashes; larger benchmarks are joined by shuffling

UNITS = ("km m cm mm kg g mg l ml s h min mph kmh meters metres miles feet inches pounds ounces grams litres liters "
         "seconds minutes hours days weeks months years dollars euros cents percent degrees").split()
NUMBER, NAME, UNIT, JOINED = "\u0001", "\u0002", "\u0003", "\u0004"


def template_words(text: Column, values: bool = False) -> Column:
    """Lower-case words with a mark in place of each number, name and unit.

    A name is a capitalised word that does not start a sentence; a unit follows a number. With
    ``values`` the mark is followed by what stood there; words keep their places either way.
    """
    keep = lambda mark, group: f"{mark}${group}" if values else mark
    # Each pattern begins with the character it is about, so that most places fail at once.
    steps = [
        (r"[.,:/](?<=\p{N}.)(?=\p{N})", JOINED),
        (rf"(\p{{N}}(?<![\p{{L}}\p{{N}}{JOINED}].)[\p{{N}}{JOINED}]*)(?![\p{{L}}\p{{N}}])", keep(NUMBER, 1)),
        (rf"\p{{Lu}}(?<=[\p{{Ll}}\p{{N}},;{NUMBER}] .)\p{{Ll}}+", keep(NAME, 0)),
        (rf"({NUMBER}[\p{{N}}{JOINED}]*) ({'|'.join(UNITS)})(?![\p{{L}}\p{{N}}])", "$1 " + keep(UNIT, 2)),
        (rf"[^\p{{L}}\p{{N}}{NUMBER}-{JOINED}]+", " "),
    ]
    out = F.coalesce(text, F.lit(""))
    for pattern, replacement in steps:
        out = F.regexp_replace(out, F.lit(pattern), F.lit(replacement))
    return F.array_remove(F.split(F.lower(out), " "), "")


def window_hashes(words: Column, length: int = WINDOW_WORDS) -> Column:
    """Hash of the ``length`` words from each place on; empty for shorter texts."""
    return once(words, lambda w: F.when(F.size(w) >= length, F.transform(
        F.sequence(F.lit(1), F.size(w) - length + 1), lambda i: F.xxhash64(F.slice(w, i, length))))
        .otherwise(F.array().cast("array<bigint>")))


def _is_slot(word: Column) -> Column:
    return F.substring(word, 1, 1).isin(NUMBER, NAME, UNIT)


def _template_hashes(words: Column) -> Column:
    return F.transform(words, lambda w: F.xxhash64(F.when(_is_slot(w), F.substring(w, 1, 1)).otherwise(w)))


def _exact_hashes(words: Column) -> Column:
    return F.transform(words, lambda w: F.xxhash64(F.translate(w, NUMBER + NAME + UNIT, "")))


def short_windows(words: Column, length: int) -> Column:
    """Hashes for whole items of ``length`` words; the shortest ones only count as a whole text."""
    found = window_hashes(_exact_hashes(words), length)
    return found if length >= MIN_QUOTED_WORDS else F.when(F.size(words) == length, found).otherwise(
        F.array().cast("array<bigint>"))


def all_hashes(text: Column, short: list[int]) -> Column:
    """Hashes of all template windows, exact windows and windows of ``short`` lengths."""
    return once(template_words(text, values=True), lambda words: F.concat(
        window_hashes(_template_hashes(words)), window_hashes(_exact_hashes(words)),
        *(short_windows(words, n) for n in short)))


def valued_windows(texts: DataFrame, keys: list[str], short: list[int]) -> DataFrame:
    """(keys, n_text_words, place, hash, slots): windows of templates and of exact words.

    Template windows come with the values in their placeholders, exact ones with null. A window
    without placeholders is both, and comes once.
    """
    def windows(words: Column) -> Column:
        slots = lambda i: F.filter(F.slice(words, i + 1, WINDOW_WORDS), _is_slot)
        row = lambda h, i, values: F.struct(i.alias("place"), h.alias("hash"), values.alias("slots"))
        exact = lambda h, i: row(h, i, F.lit(None).cast("array<string>"))
        return F.struct(F.size(words).alias("n_text_words"), F.concat(
            F.transform(window_hashes(_template_hashes(words)), lambda h, i: row(h, i, slots(i))),
            F.filter(F.transform(window_hashes(_exact_hashes(words)), exact), lambda w: F.size(slots(w["place"])) > 0),
            *(F.transform(short_windows(words, n), exact) for n in short)).alias("windows"))

    found = texts.select(*keys, once(template_words(F.col("text"), values=True), windows).alias("_found"))
    return (found.select(*keys, "_found.n_text_words", F.explode("_found.windows").alias("_w"))
            .select(*keys, "n_text_words", "_w.*"))


def benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, text_key, item_id, n_words, first_word, reworded): items found in documents.

    A passage counts from MIN_PASSAGE_WORDS words on, or when it is the whole item. Windows made
    mostly of placeholders, and items under WINDOW_WORDS words, are too unspecific as templates
    and match word for word, in any case and with any line breaks. Items under MIN_QUOTED_WORDS
    words only match a text that has nothing else. Repeated rows give one result; a null text
    matches nothing.
    """
    lengths = benchmark.select(F.size(template_words(F.col("text"))).alias("n")).where(f"n between 1 and {WINDOW_WORDS - 1}")
    short = sorted(r["n"] for r in lengths.distinct().collect())       # at most WINDOW_WORDS - 1 rows
    own_length = F.least("n_text_words", F.lit(WINDOW_WORDS))
    texts = benchmark.select("item_id", "text")
    parts = valued_windows(texts, ["item_id"], []).where(F.col("slots").isNull() | (F.size("slots") <= WINDOW_WORDS // 2))
    for n in short:
        parts = parts.union(valued_windows(texts, ["item_id"], [n]).where(F.col("n_text_words") == n))
    items = materialise(parts.select("item_id", (F.col("n_text_words") - own_length + 1).alias("item_windows"),
                                     own_length.alias("window_words"), F.col("place").alias("item_place"), "hash",
                                     F.col("slots").alias("item_slots")), "benchmark-windows")
    wanted = items.select("hash").distinct()
    if items.count() <= MAX_BROADCAST_WINDOWS:
        wanted = F.broadcast(wanted)
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    hits = materialise(texts.select("doc_id", "text_key", F.explode(all_hashes(F.col("text"), short)).alias("hash"))
                       .join(wanted, "hash", "left_semi").select("doc_id", "text_key").distinct(), "benchmark-documents")
    same = texts["doc_id"].eqNullSafe(hits["doc_id"]) & (texts["text_key"] == hits["text_key"])
    found = valued_windows(texts.join(hits, same, "left_semi").dropDuplicates(["doc_id", "text_key"]),
                           ["doc_id", "text_key"], short)
    # On one diagonal a document follows an item word by word, so a group has at most the item's windows.
    aligned = (found.join(items, "hash").groupBy("doc_id", "text_key", "item_id", "item_windows", "window_words",
                                                 (F.col("place") - F.col("item_place")).alias("diagonal"))
               .agg(F.size(F.collect_set("place")).alias("windows"), F.min("place").alias("first_word"),
                    F.array_distinct(F.flatten(F.collect_set(F.arrays_zip("item_slots", "slots")))).alias("pairs")))
    consistent = F.size(F.array_distinct(F.transform("pairs", lambda p: p["item_slots"]))) == F.size("pairs")
    long_enough = F.col("windows") >= F.least("item_windows", F.lit(MIN_PASSAGE_WORDS - WINDOW_WORDS + 1))
    reworded = F.exists("pairs", lambda p: p["item_slots"] != p["slots"])
    best = F.struct((F.col("windows") + F.col("window_words") - 1).alias("n_words"), (-F.col("first_word")).alias("_first"),
                    reworded.alias("reworded"))
    return (aligned.where(consistent & long_enough).groupBy("doc_id", "text_key", "item_id").agg(F.max(best).alias("b"))
            .select("doc_id", "text_key", "item_id", "b.n_words", (-F.col("b._first")).alias("first_word"), "b.reworded"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without a benchmark passage, unchanged."""
    found = materialise(benchmark_passages(docs, benchmark).select(
        F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct(), "contaminated")
    rows = docs.select(F.struct("*").alias("_row"), F.col("doc_id").alias("_doc"), F.xxhash64("text").alias("_text"))
    return (rows.join(found, rows["_doc"].eqNullSafe(found["_id"]) & (rows["_text"] == found["_key"]), "left_anti")
            .select("_row.*"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each benchmark item that a document contains, with its length and place."""
    return benchmark_passages(read_input(spark, data_dir, "documents"),
                              read_input(spark, data_dir, "benchmark")).drop("text_key")
