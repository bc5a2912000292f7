"""Distances between sources against a plain count of every term."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from cadenza.llm import divergence

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "text string, lang string, source string, term string, n long"


def plain(rows, min_documents, top):
    counts, documents, found = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in rows:
        terms = [t.translate(LOWER) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    for lang, source in counts:
        kept = [t for t, n in documents[lang].items() if n >= min_documents]

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10 ** 9 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}
        groups = {s: shares(c) for (where, s), c in counts.items() if where == lang}
        own, overall = groups[source], shares(sum((c for (where, _), c in counts.items() if where == lang), Counter()))
        pairs = [(-sum(abs(own[t] - p[t]) for t in kept), s.encode()) for s, p in groups.items() if s != source]
        terms = [(overall[t] - own[t], t.encode()) for t in kept if counts[lang, source][t] and own[t] > overall[t]]
        for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
            found |= {(lang, source, part, item.decode(), -v, i + 1) for i, (v, item) in enumerate(items)}
    return found


def audit(spark, rows, *limits):
    docs = spark.createDataFrame([(*row, "clash", 1) for row in rows], SCHEMA)
    got = [tuple(r) for r in divergence.source_divergence(docs, *limits).collect()]
    assert len(got) == len(set(got))
    return set(got)


def test_distances_equal_a_plain_count(spark, monkeypatch):
    rng, words = random.Random(4), [f"{a}{b}" for a in "aÉzÄ漢" for b in "Bcdeé"]
    rows = [(" 1,".join(rng.choices(words, [k % 9 + 1 for k in range(len(words))], k=rng.randint(0, 40))),
             rng.choice(["en", "de", None]), rng.choice(["a", "b", "ü", None])) for _ in range(150)]
    rows += [("lone words", "fr", "a"), (None, "fr", "b"), ("", "fr", None)] + [("same text", "en", "a")] * 20
    monkeypatch.setattr(divergence, "BLOCK_TERMS", 7)       # several blocks per language
    monkeypatch.setattr(divergence, "PANEL_CELLS", 50)      # several panels per block
    monkeypatch.setattr(divergence, "BUFFERED_TERMS", 40)
    assert audit(spark, rows, 5, 4) == plain(rows, 5, 4)
    assert {r[4] for r in plain(rows, 5, 4) if r[0] == "fr"} == {0}     # no term is kept there


def test_no_documents_give_no_rows(spark):
    assert audit(spark, []) == set()
