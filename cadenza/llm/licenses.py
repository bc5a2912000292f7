"""Licence names and notices in files, found through a positional index of rare words.

Names are short and must stand word for word. Notices are longer and may be altered: each is
indexed under its rarest words, measured by how many files of the corpus hold them. Where a file
has one of these words, others of them must stand at about the matching distances; then most of the
notice's words must be in place, and its key phrases, which also tell versions apart, word for word.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.common import ascii_lower, once, read_input

NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
INDEX_WORDS = 8         # rarest words under which a notice is indexed
MIN_INDEX_WORDS = 2     # index words at matching distances before a notice is compared
MIN_AGREEMENT = 0.8     # share of a notice's word weight that must stand in place
SLACK = 6               # words by which added or missing words may shift a place

# Licence names that count wherever their words stand one after another.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Further names and fixed phrases.
MORE_NAMES = {
    "gnu affero general public license": "agpl",
    "gnu lesser general public license": "lgpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "redistribution and use in source and binary forms": "bsd",
    "apache license version 2 0": "apache-notice",
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "all rights reserved": "all-rights-reserved",
}

GNU_NOTICE = ("is free software you can redistribute it and or modify it under the terms of the {0} as published by the "
              "free software foundation either version {1} of the license or at your option any later version")
BSD_NOTICE = ("redistributions of source code must retain the above copyright notice this list of conditions and the "
              "following disclaimer redistributions in binary form must reproduce the above copyright notice this list "
              "of conditions and the following disclaimer in the documentation and or other materials provided with the "
              "distribution ")

# (label, notice, phrases of it that must be there word for word).
NOTICES = (
    *((label, GNU_NOTICE.format(name, version), (name, f"version {version} of the license")) for label, name, version in (
        ("gpl-2", "gnu general public license", "2"), ("gpl-3", "gnu general public license", "3"),
        ("lgpl-2.1", "gnu lesser general public license", "2 1"), ("lgpl-3", "gnu lesser general public license", "3"),
        ("agpl-3", "gnu affero general public license", "3"))),
    ("bsd-2", BSD_NOTICE + "this software is provided by the copyright holders and contributors as is",
     ("redistributions in binary form must reproduce", "with the distribution this software is provided")),
    ("bsd-3", BSD_NOTICE + "neither the name of the copyright holder nor the names of its contributors may be used to "
     "endorse or promote products derived from this software without specific prior written permission",
     ("redistributions in binary form must reproduce", "neither the name of")),
    ("mit-notice", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
     "associated documentation files the software to deal in the software without restriction",
     ("permission is hereby granted free of charge",)),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
     "granted provided that the above copyright notice and this permission notice appear in all copies",
     ("permission to use copy modify",)),
    ("apache-2", "licensed under the apache license version 2 0 the license you may not use this file except in "
     "compliance with the license you may obtain a copy of the license at", ("apache license version 2 0",)),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0 if a copy of the mpl was "
     "not distributed with this file you can obtain one at", ("mozilla public license v 2 0",)),
    ("unlicense", "this is free and unencumbered software released into the public domain",
     ("free and unencumbered software",)),
)


def file_words(text: Column) -> Column:
    """Words of a text: runs of a-z (A-Z lower-cased), digits and characters beyond ASCII."""
    return F.array_remove(F.split(F.regexp_replace(ascii_lower(F.coalesce(text, F.lit(""))), NOT_WORD, " "), " "), "")


def word_weights(files: DataFrame, vocabulary: list[str], text: str = "text") -> dict[str, float]:
    """Inverse document frequency of each vocabulary word over all files."""
    held = F.array_intersect(file_words(F.col(text)), F.array(*map(F.lit, vocabulary)))
    # One row for each vocabulary word, and the number of files under the empty word.
    found = (files.select(F.explode(F.concat(held, F.array(F.lit("")))).alias("w"))
             .groupBy("w").agg(F.count(F.lit(1)).alias("n")).collect())
    counts = {r["w"]: r["n"] for r in found}
    total = counts.get("", 0)
    return {w: math.log((total + 1) / (counts.get(w, 0) + 1)) + 1 for w in vocabulary}


def name_index(weight: dict[str, float]) -> Column:
    """The names as a constant array, each with its rarest word and that word's place."""
    def entry(name: str, label: str) -> Column:
        words = name.split()
        rarest = max(range(len(words)), key=lambda k: (weight[words[k]], -k))
        return F.struct(F.lit(label).alias("label"), F.lit(name in NAMES).alias("named"),
                        F.array(*map(F.lit, words)).alias("words"), F.lit(words[rarest]).alias("word"),
                        F.lit(rarest).alias("at"))

    return F.array(*(entry(*item) for item in (NAMES | MORE_NAMES).items()))


def index_words(text: str, weight: dict[str, float]) -> list[str]:
    """A notice's rarest words, in its order. A repeated word has no one place and isn't taken."""
    words = text.split()
    return sorted(sorted((w for w in words if words.count(w) == 1), key=lambda w: -weight[w])[:INDEX_WORDS], key=words.index)


def notice_index(weight: dict[str, float]) -> tuple[Column, Column]:
    """The postings (index word, notice, place) and the notices they lead to, as constant arrays."""
    postings, notices = [], []
    for number, (label, text, phrases) in enumerate(NOTICES):
        words, rarest = text.split(), index_words(text, weight)
        total = sum(weight[w] for w in words)
        postings += [F.struct(F.lit(w).alias("word"), F.lit(number).alias("notice"), F.lit(words.index(w)).alias("at"),
                              F.lit(k + 1).alias("nth")) for k, w in enumerate(rarest)]
        word = lambda w, at: F.struct(F.lit(w).alias("word"), F.lit(at).alias("at"), F.lit(weight[w] / total).alias("share"))
        notices.append(F.struct(
            F.lit(label).alias("label"), F.array(*(word(w, words.index(w)) for w in rarest)).alias("rarest"),
            F.array(*(word(w, at) for at, w in enumerate(words))).alias("words"),
            F.array(*(F.lit(f" {p} ") for p in phrases)).alias("phrases")))
    return F.array(*postings), F.array(*notices)


def _around(words: Column, start: Column, length: Column) -> Column:
    """``length`` words from ``start`` on, and SLACK more on both sides."""
    low = F.greatest(start - SLACK, F.lit(0))
    return F.slice(words, low + 1, F.greatest(start + length + SLACK - low, F.lit(0)))


def licence_matches(files: DataFrame, text: str = "text") -> DataFrame:
    """Add to each row of ``files`` a struct ``licence`` with n_words and matches.

    A match is (label, named, start, agreement): every place of a licence name, and every notice
    whose key phrases are there and whose words in place hold at least MIN_AGREEMENT of its
    weight. ``named`` marks the names of NAMES. A null text has no words.
    """
    vocabulary = {w for name in NAMES | MORE_NAMES for w in name.split()} | {w for _, t, _ in NOTICES for w in t.split()}
    weight = word_weights(files, sorted(vocabulary), text)
    names, (postings, notices) = name_index(weight), notice_index(weight)
    searched = sorted({max(name.split(), key=lambda w: weight[w]) for name in NAMES | MORE_NAMES}
                      | {w for _, text, _ in NOTICES for w in index_words(text, weight)})

    def match(label: Column, named: Column, start: Column, agreement: Column) -> Column:
        return F.struct(label.alias("label"), named.alias("named"), start.cast("long").alias("start"),
                        agreement.alias("agreement"))

    def matches(words: Column) -> Column:
        def names_here(place: Column) -> Column:
            here = F.filter(names, lambda t: (t["word"] == F.get(words, place)) & F.when(
                place >= t["at"], F.slice(words, place - t["at"] + 1, F.size(t["words"])) == t["words"]).otherwise(False))
            return F.transform(here, lambda t: match(t["label"], t["named"], place - t["at"], F.lit(1.0)))

        def in_place(start: Column, wanted: Column) -> Column:
            return F.transform(wanted, lambda w: F.array_contains(_around(words, start + w["at"], F.lit(1)), w["word"]))

        def notices_here(place: Column) -> Column:
            def candidate(posting: Column) -> Column:
                return F.struct(F.get(notices, posting["notice"]).alias("notice"), (place - posting["at"]).alias("start"),
                                posting["nth"].alias("nth"))

            def meets(c: Column) -> Column:
                # A notice counts once, at the first of its index words that is there.
                return once(in_place(c["start"], c["notice"]["rarest"]), lambda there: (
                    F.array_position(there, True) == c["nth"]) & (F.size(F.filter(there, lambda x: x)) >= MIN_INDEX_WORDS))

            def has_phrases(c: Column) -> Column:
                passage = F.array_join(_around(words, c["start"], F.size(c["notice"]["words"])), " ")
                return once(F.concat(F.lit(" "), passage, F.lit(" ")), lambda text: F.forall(
                    c["notice"]["phrases"], lambda phrase: F.contains(text, phrase)))

            def compared(c: Column) -> Column:
                shares = F.zip_with(in_place(c["start"], c["notice"]["words"]), c["notice"]["words"],
                                    lambda there, w: F.when(there, w["share"]).otherwise(0.0))
                agreement = F.aggregate(shares, F.lit(0.0), lambda total, x: total + x)
                return match(c["notice"]["label"], F.lit(False), F.greatest(c["start"], F.lit(0)), F.least(agreement, F.lit(1.0)))

            here = F.transform(F.filter(postings, lambda p: p["word"] == F.get(words, place)), candidate)
            here = F.transform(F.filter(F.filter(here, meets), has_phrases), compared)
            return F.filter(here, lambda m: m["agreement"] >= MIN_AGREEMENT)

        places = F.array_compact(F.transform(words, lambda w, i: F.when(w.isin(searched), i)))
        found = F.flatten(F.transform(places, lambda place: F.concat(names_here(place), notices_here(place))))
        return F.struct(F.size(words).cast("long").alias("n_words"), found.alias("matches"))

    return files.withColumn("licence", once(file_words(F.col(text)), matches))


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence names and notices of every document, with a score for the strongest match."""
    found = licence_matches(read_input(spark, data_dir, "documents").select("doc_id", "text"))
    matches = F.col("licence.matches")
    names = F.filter(matches, lambda m: m["named"])
    starts = F.transform(names, lambda m: m["start"])
    labels = lambda ms: F.array_join(F.array_sort(F.array_distinct(F.transform(ms, lambda m: m["label"]))), ",")
    return found.select(
        "doc_id", F.col("licence.n_words").alias("n_words"), F.size(names).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(names).alias("base_labels"), labels(matches).alias("labels"),
        F.coalesce(F.array_max(F.transform(matches, lambda m: m["agreement"])), F.lit(0.0)).alias("score"))
