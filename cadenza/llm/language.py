"""The language of a text, told by which language's sample compresses it best.

For each language a sample of its texts serves as a raw-content dictionary for zstandard: what a
text shares with the sample costs little. Each whole text is compressed once per language, and the
smallest result names it. When the next best is nearly as small, the answer is rejected.
"""

from __future__ import annotations

import random
import re
import sys
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.llm.common import read_input

# Functions of this module run inside tasks; ship them by value so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

UNKNOWN = "und"
SAMPLE_ROWS = 400           # labelled texts per language, picked by hash; the model never grows beyond them
EXCERPT_CHARS = 2_000       # what one text gives to the sample
SAMPLE_BYTES = 110_000
LEVEL = 9
MARGIN = 0.01               # a next best within this share of the smallest size is too close
# Zstandard stores very short inputs as they are; behind a filler they are compressed. A
# normalised text has no digit, so the filler costs the same in every language.
FILLER = b"0" * 200

LETTER = re.compile(r"[^\W\d_]")
LETTERS_ONLY = bytes(b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def normalised(text: str) -> bytes:
    """The lower-case words of a text between single spaces, without digits and ASCII signs."""
    return b" %s " % b" ".join(text.lower().encode().translate(LETTERS_ONLY).split())


def _coders(samples: dict[str, bytes]) -> dict[str, zstandard.ZstdCompressor]:
    return {lang: zstandard.ZstdCompressor(
        level=LEVEL, write_content_size=False, write_dict_id=False,
        dict_data=zstandard.ZstdCompressionDict(samples[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT))
        for lang in sorted(samples)}


def language_samples(labelled: DataFrame, key: str = "doc_id") -> dict[str, bytes]:
    """For each ``lang`` of ``labelled``, up to ``SAMPLE_BYTES`` of words from its texts.

    The words are shuffled: a passage that texts of several languages share would otherwise draw
    all of them to the language whose sample holds it.
    Rows without a language or a letter teach nothing. The sample is bounded for each language, so
    it may pass through the driver.
    """
    texts = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select(
        F.col("lang").cast("string").alias("lang"), F.xxhash64(key).alias("pick"),
        F.substring("text", 1, EXCERPT_CHARS).alias("text"))
    order = Window.partitionBy("lang").orderBy("pick", "text")
    rows = texts.withColumn("n", F.row_number().over(order)).where(F.col("n") <= SAMPLE_ROWS).orderBy("lang", "n")
    texts = {}
    for row in rows.collect():
        if LETTER.search(row.text):
            texts.setdefault(row.lang, {})[normalised(row.text)] = None       # copies count once
    samples = {}
    for lang, some in texts.items():
        words = b"".join(some).split()
        random.Random(0).shuffle(words)
        samples[lang] = b" %s " % b" ".join(words)[:SAMPLE_BYTES]
    return samples


def _name_languages(batches, samples: dict[str, bytes], margin: float):
    coders = _coders(samples)
    languages, coders = list(coders), list(coders.values())
    for batch in batches:
        names, scores, accepted = [], [], []
        for text in batch.column(1).to_pylist():
            if not coders or text is None or not LETTER.search(text):
                names.append(UNKNOWN)
                scores.append(0.0)
                accepted.append(False)
                continue
            known = FILLER + normalised(text)
            sizes = np.array([len(coder.compress(known)) for coder in coders], float)
            best = int(sizes.argmin())
            names.append(languages[best])
            scores.append(1.0 / np.exp(sizes[best] - sizes).sum())
            accepted.append(bool((np.delete(sizes, best) > sizes[best] * (1 + margin)).all()))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64()),
                                          pa.array(accepted, pa.bool_())], ["key", "lang_pred", "score", "accepted"])


def identify_languages(docs: DataFrame, samples: dict[str, bytes], key: str = "doc_id",
                       margin: float = MARGIN) -> DataFrame:
    """(key, lang_pred, score, accepted) for every row of ``docs``.

    ``score`` weighs the best language against all others by the bytes that they need more, from
    0 to 1. ``accepted`` is false where the next best is within ``margin``. A null text, one without a
    letter, and every text if there is no sample, are ``und`` with score 0 and not accepted.
    Ties go to the first language by name.
    """
    schema = T.StructType([T.StructField("key", docs.schema[key].dataType),
                           *T._parse_datatype_string("lang_pred string, score double, accepted boolean").fields])
    return docs.select(key, "text").mapInArrow(
        partial(_name_languages, samples=samples, margin=margin), schema).withColumnRenamed("key", key)


def held_out(key: str = "doc_id"):
    """A quarter of all documents, by a hash of the id, that no sample is taken from."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of three quarters of them."""
    docs = read_input(spark, data_dir, "documents").select("doc_id", "text", "lang")
    found = identify_languages(docs, language_samples(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "accepted")
