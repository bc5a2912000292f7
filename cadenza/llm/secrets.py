"""Secrets in texts: known forms, and values that would be hard to guess.

Key assignments, access key ids and long hexadecimal strings are found by their form. Other
values count if they stand where a credential is expected ("pwd is ...", "login: ...") and are
costly to guess. Ordinary words, however long, and addresses are none. The cost is the cheapest way to put the value together from common words,
dates, repeats, keyboard walks and single characters, found by dynamic programming.
"""

from __future__ import annotations

import math
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.common import read_input
from cadenza.llm.spans import Span, digest, furthest_end, joined

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                      re.IGNORECASE | re.ASCII)
ACCESS_ID = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
# A bare "bearer" also stands in prose, so what follows it needs a digit or a capital inside.
CONTEXT = re.compile(r"""(?:(?:password|passwd|secret|token|api[_-]?key|(?<![A-Za-z0-9])(?:pwd|passphrase|passcode|"""
                     r"""credentials?|login|auth|bearer|private[_-]?key|pin))["']?(?:\x20{0,3}(?:[:=]|=>)\x20{0,3}|\x20is\x20)"""
                     r"""|authorization["']?\x20{0,3}[:=]\x20{0,3}["']?(?:bearer|basic|token)\x20{1,3}"""
                     r"""|(?<![A-Za-z0-9])bearer\x20{1,3}(?=\S*(?:[0-9]|(?-i:[a-z][A-Z]))))["']?([^\s"'<>,;]{6,})""",
                     re.IGNORECASE | re.ASCII)
KINDS = ("assign", "access", "hex", "guess")
MIN_COST = 9.5          # a value counts from 10 ** MIN_COST guesses on; random ones of 8 characters reach it
REDACTED = "[secret]"
WORD_PAIRS = 0.6        # share of usual letter pairs from which letters count as a word
NO_VOWEL = re.compile("[^aeiouy]{5}")
SIGNS = re.compile(r"[-_/.:!?()\[\]{}*’–—…]+")
# A web address without a password in it, or an e-mail address.
ADDRESS = re.compile(r"(?:[a-z][a-z0-9+.-]*://|www\.)(?![^/?#]*:[^/?#]*@)|[^@\s:]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+\.?$", re.IGNORECASE)

# Common words and names in passwords, most frequent first; the place in the list is the guess cost.
COMMON_WORDS = (
    "password welcome admin love user test hello login master dragon monkey sunshine princess football baseball "
    "shadow superman michael jordan letmein secret summer winter spring autumn flower freedom computer internet "
    "service server system access public private example default change guest root mother family friend happy "
    "money power magic soccer hockey killer pepper ginger cookie orange purple yellow silver golden january "
    "february march april june july august september october november december monday friday sunday "
    "required incorrect invalid protected undefined optional encrypted missing expired correct stored generated "
    "changed wrong valid needed empty hidden unknown created").split()
# Pairs of letters that are frequent in ordinary words; they make the second letter easier to guess.
LETTER_PAIRS = frozenset(
    "th he in er an re on at en nd ti es or te of ed is it al ar st to nt ng se ha as ou io le ve co me de hi ri ro ic ne "
    "ea ra ce li ch ll be ma si om ur ca el ta la ns di fo ho pe ec pr no ct us ac ot il tr ly nc et ut ss so rs un lo wa "
    "ge ie wh ee wi em ad ol rt po we na ul ni ts mo ow pa im mi ai sh ir su id os iv ia am fi ci vi pl ig tu ev ld ry mp "
    "fe bl ab gh ty op wo sa ay ex ke fr oo av ag if ap gr od bo sp rd do uc bu ei ov by rm ep tt oc fa ef cu rn".split())
KEY_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")

_RANK = {word: math.log10(place + 2) for place, word in enumerate(COMMON_WORDS)}
_LONGEST_WORD = max(map(len, COMMON_WORDS))
_NEXT_KEY = {a + b for row in KEY_ROWS for line in (row, row[::-1]) for a, b in zip(line, line[1:])}
_DATE = re.compile(r"(?:(?:19|20)\d\d[-/.]?[01]\d[-/.]?[0-3]\d|[0-3]\d[-/.]?[01]\d[-/.]?(?:19|20)?\d\d|(?:19|20)\d\d)")


def alphabet_size(value: str) -> int:
    """How many characters there are of the kinds that ``value`` is made of."""
    kinds = {"a" if c.islower() else "A" if c.isupper() else "0" if c.isdigit() else "#" for c in value}
    return sum({"a": 26, "A": 26, "0": 10, "#": 33}[kind] for kind in kinds)


def guess_cost(value: str) -> float:
    """Decimal logarithm of the guesses for the cheapest way to build ``value``."""
    lower = value.lower()
    a_character = math.log10(alphabet_size(value.rstrip(".,:!?")) or 10)
    cost = [0.0] + [math.inf] * len(value)
    repeat = walk = 0       # where the run of equal characters, and of neighbouring keys, began
    for end in range(1, len(value) + 1):
        last = end - 1
        easy = lower[last - 1:end] in LETTER_PAIRS if last else False
        cost[end] = cost[last] + (1.0 if easy else a_character)     # brute force
        if last and lower[last] != lower[last - 1]:
            repeat = last
        if last and lower[last - 1:end] not in _NEXT_KEY:
            walk = last
        if end - repeat >= 3:
            cost[end] = min(cost[end], cost[repeat] + 1.0 + math.log10(end - repeat))
        if end - walk >= 3:
            cost[end] = min(cost[end], cost[walk] + 2.0 + math.log10(end - walk))
        for start in range(max(0, end - _LONGEST_WORD), end - 3):
            if lower[start:end] in _RANK:
                capitals = 0.0 if value[start:end] == lower[start:end] else 0.3
                cost[end] = min(cost[end], cost[start] + _RANK[lower[start:end]] + capitals)
        if value[last].isdigit():
            for size in (4, 6, 8, 10):
                if size <= end and _DATE.fullmatch(value, end - size, end):
                    cost[end] = min(cost[end], cost[end - size] + (2.0 if size == 4 else 4.6))
    return cost[-1]


def is_word(value: str) -> bool:
    """Whether letters alone, in the case of a word, follow each other as they do in words.

    Someone who guesses tries all words of a language first, long ones too.
    """
    if not value.isalpha() or not (value[1:].islower() or len(value) == 1 or value.isupper()):
        return False
    lower = value.lower()
    if not lower.isascii():
        return True         # the letter pairs are those of unaccented words
    usual = sum(a + b in LETTER_PAIRS for a, b in zip(lower, lower[1:]))
    return len(lower) < 4 or usual >= WORD_PAIRS * (len(lower) - 1) and not NO_VOWEL.search(lower)


def is_plain(value: str) -> bool:
    """Whether ``value`` is a word, words joined by signs as in prose and paths, or an address."""
    if ADDRESS.match(value):
        return True
    parts = [part for part in SIGNS.split(value) if part]
    return all(map(is_word, parts))


def without_closing(value: str) -> str:
    """``value`` without brackets at its end that were opened before it."""
    while value and value[-1] in ")]}" and value.count(value[-1]) > value.count("([{"[")]}".index(value[-1])]):
        value = value[:-1]
    return value


def secret_spans(text: str) -> list[tuple[Span, int]]:
    """(span, start of the secret value) by start, then kind."""
    found: list[tuple[Span, int]] = []
    if ":" in text or "=" in text:
        found += [(("assign", *m.span()), m.start(2)) for m in ASSIGNED.finditer(text) if m.end(2) - m.start(2) >= 6]
    if "AKIA" in text:
        found += [(("access", *m.span()), m.start()) for m in ACCESS_ID.finditer(text)]
    found += [(("hex", *m.span()), m.start()) for m in HEX.finditer(text)]
    reach = furthest_end((start, span[2]) for span, start in found)
    for m in CONTEXT.finditer(text):
        start, end = m.start(1), m.start(1) + len(without_closing(m[1]))
        # A known form may hold only a part of the value; then the whole value counts as well.
        if reach(start) < end and not is_plain(text[start:end]) and guess_cost(text[start:end]) >= MIN_COST:
            found.append((("guess", start, end), start))
    return sorted(found, key=lambda f: (f[0][1], KINDS.index(f[0][0])))


def redacted(text: str) -> str:
    """``text`` with every secret value replaced."""
    out, done = [], 0
    for start, end in sorted((value, span[2]) for span, value in secret_spans(text)):
        if start >= done:
            out += [text[done:start], REDACTED]
        done = max(done, end)
    return "".join([*out, text[done:]])


def redact_secrets(docs: DataFrame) -> DataFrame:
    """All documents, with secret values in ``text`` replaced and ``n_chars``, if there, brought up to date.

    Null texts stay null; other columns stay as they are.
    """
    @F.pandas_udf("string")
    def clean(texts):
        return texts.map(redacted, na_action="ignore")

    changed = docs.withColumn("text", clean("text"))
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.when(F.col("text").isNull(), F.col("n_chars")).otherwise(
            F.char_length("text")).cast(docs.schema["n_chars"].dataType))
    return changed


def find_secrets(docs: DataFrame) -> DataFrame:
    """Counts by kind and all spans for every document; a null text is empty."""
    def scan(batches):
        names = ["doc_id", "n_assign", "n_access", "n_hex", "n_guess", "base_sha256", "spans"]
        for batch in batches:
            rows = []
            for text in batch["text"]:
                spans = [span for span, _ in secret_spans(text.as_py() or "")]
                kinds = [kind for kind, _, _ in spans]
                rows.append((*map(kinds.count, KINDS), digest([s for s in spans if s[0] != "guess"]), joined(spans)))
            types = [*[pa.int64()] * 4, pa.string(), pa.string()]
            columns = zip(*rows) if rows else [[]] * len(types)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array(c, t) for c, t in zip(columns, types))], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, "doc_id long, n_assign long, n_access long, n_hex long, n_guess long, base_sha256 string, spans string")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document."""
    return find_secrets(read_input(spark, data_dir, "documents"))
