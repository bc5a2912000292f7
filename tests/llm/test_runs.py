"""Repeated runs against a search of every period, and the texts without them."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from cadenza.llm.runs import find_runs, repeated_runs, run_summary


def plain_runs(words, min_words):
    """Every period is tried at every place; of equal stretches the smallest period counts."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i - start + q >= max(min_words, 2 * q):
                found.setdefault((start, i - start + q), q)
            i += i == start or i + q < len(words)
    return sorted((start, length, q) for (start, length), q in found.items())


def test_runs_equal_a_search_of_every_period():
    rng = random.Random(1)
    for _ in range(2000):
        n, letters = rng.randint(0, 70), rng.choice([1, 2, 2, 3, 4])
        words = [rng.randrange(letters) for _ in range(n)]
        if n > 4 and rng.random() < 0.5:
            start = rng.randrange(n)
            period = rng.randint(1, max(1, (n - start) // 2))
            words = [words[i] if i < start else words[start + (i - start) % period] for i in range(n)]
        for min_words in (2, 5, 12):
            assert find_runs(np.array(words, np.int64), min_words) == plain_runs(words, min_words)


def test_documents_keep_one_period_of_each_run(spark):
    once = [f"w{k}" for k in range(9)]
    texts = {1: " ".join(["start", *once * 3, "end"]), 2: None, 3: " \n\t", 4: "a b é " * 20, 5: "x " * 50_000,
             6: " ".join(f"v{k}" for k in range(500))}
    rows = [(i, t, 7) for i, t in texts.items()] + [(6, texts[6], 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs long")
    got = {r.doc_id: r for r in repeated_runs(docs).collect()}
    assert [tuple(r) for r in got[1].runs] == [(1, 27, 9)] and got[1].collapsed == " ".join(["start", *once, "end"])
    assert got[2].collapsed == got[3].collapsed == "" and not got[2].runs and not got[3].runs
    assert got[4].collapsed == "a b é" and got[5].collapsed == "x" and got[6].collapsed == texts[6]
    summary = {r.doc_id: r for r in run_summary(repeated_runs(docs)).collect()}
    first, none = summary[1], summary[2]
    assert (first.n_runs, first.start, first.length, first.period, first.exponent_milli) == (1, 1, 27, 9, 3000)
    assert first.runs_sha256 == hashlib.sha256(b"1,27,9\n").hexdigest()
    assert first.collapsed_sha256 == hashlib.sha256(got[1].collapsed.encode()).hexdigest()
    assert none.n_runs == 0 and none.start is none.length is none.period is none.exponent_milli is None
    assert none.runs_sha256 == none.collapsed_sha256 == hashlib.sha256(b"").hexdigest()
    assert repeated_runs(docs.where("doc_id < 0")).isEmpty()
    assert repeated_runs(docs).count() == len(rows)
