"""Document quality by weak supervision.

Each rule looks at one measure of a text and votes good, bad or not at all. No rule is taken
as the truth: expectation-maximisation over all documents estimates how often each rule is
right on good and on bad text, and a document is kept if its votes make good quality more
likely than not. Only how often each combination of votes occurs reaches the driver, a
number of rows bounded by the number of rules.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.common import materialise, once, read_input

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

LISTED_LANGUAGES = ("en", "de", "fr", "es", "it", "pt")
# Frequent short words of English, German, French, Spanish, Italian and Portuguese.
FUNCTION_WORDS = (
    "the of and to in is that for was with as on be by it this are from at or an not "
    "der die das und ist von zu den mit ein eine für auf im dem nicht "
    "le la les de des et est un une que du pour dans qui sur pas "
    "el los en y las por con para del se lo no una "
    "il di che per non sono della o a os da em um uma").split()


@dataclass(frozen=True)
class Rule:
    """Votes bad where ``bad`` holds, good where ``good`` holds, otherwise abstains."""
    name: str
    bad: str
    good: str


RULES = (
    Rule("symbols", "n_symbols > 0.1 * n_words", "n_symbols <= 0.02 * n_words"),
    Rule("repeated_lines", "n_dup_lines > 0.3 * n_lines", "n_dup_lines = 0 and n_lines > 1"),
    Rule("repeated_words", "n_repeat_words > 0.1 * n_words", "n_repeat_words <= 0.02 * n_words"),
    Rule("word_length", "word_chars > 11 * n_words or word_chars < 2.5 * n_words",
         "word_chars between 3 * n_words and 9 * n_words"),
    Rule("capitals", "n_capitals > 0.3 * word_chars", "n_capitals <= 0.1 * word_chars"),
    # In a language without a list, good prose has none of these words.
    Rule("function_words", "listed_language and n_words >= 50 and n_function_words < 0.02 * n_words",
         "n_function_words >= 0.06 * n_words"),
    Rule("sentence_ends", "n_ends = 0 or n_ends > 0.5 * n_words", "n_ends between 0.02 * n_words and 0.3 * n_words"),
)


def repeated_window_words(words: Column, size: int = WINDOW_WORDS) -> Column:
    """Words inside a window of ``size`` words that the text has twice or more.

    Windows are compared by 64-bit hash. Only texts with a repeat pay for finding its places.
    """
    def hashes(w: Column) -> Column:
        return F.when(F.size(w) >= size, F.transform(
            F.sequence(F.lit(1), F.size(w) - size + 1), lambda i: F.xxhash64(F.slice(w, i, size))))

    def places(h: Column) -> Column:
        by_hash = F.array_sort(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))

        def repeated(s: Column) -> Column:
            def twin(x: Column, k: Column) -> Column:
                return (F.coalesce(F.get(s, k - 1)["h"] == x["h"], F.lit(False))
                        | F.coalesce(F.get(s, k + 1)["h"] == x["h"], F.lit(False)))
            return F.sort_array(F.transform(F.filter(s, twin), lambda x: x["i"]))
        return once(by_hash, repeated)

    def covered(p: Column) -> Column:
        gaps = F.transform(p, lambda x, k: F.least(F.coalesce(F.get(p, k + 1) - x, F.lit(size)), F.lit(size)))
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap)

    def counted(h: Column) -> Column:
        return F.when(F.size(F.array_distinct(h)) < F.size(h), once(places(h), covered)).otherwise(F.lit(0))

    return F.coalesce(once(words, lambda w: once(hashes(w), counted)), F.lit(0)).cast("long")


def listed_language(docs: DataFrame) -> Column:
    """Whether the text's language has a list of function words: by ``lang`` if the document has one,
    otherwise unless most characters take two bytes or more, as in other scripts."""
    latin = F.octet_length("_text") < 1.5 * F.char_length("_text")
    if "lang" not in docs.columns:
        return latin
    return F.coalesce(F.col("row.lang").cast("string").isin(*LISTED_LANGUAGES) & latin, latin)


def measured(docs: DataFrame) -> DataFrame:
    """(row, measures...): each document's own columns as ``row`` beside its measures.

    A null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split("_text", "\n", -1), lambda line: F.regexp_replace(line, SPACE, "") != "")
    length = lambda c: F.char_length(c).cast("long")
    return (docs.select(F.struct("*").alias("row"), text.alias("_text"))
            .select("row", "_text", F.array_remove(F.split("_text", SPACE), "").alias("_words"), lines.alias("_lines"))
            .select(
                "row",
                F.size("_words").cast("long").alias("n_words"),
                length(F.translate("_text", " \t\n\u000b\f\r", "")).alias("word_chars"),
                (length("_text") - length(F.translate("_text", SYMBOLS, ""))).alias("n_symbols"),
                (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
                repeated_window_words(F.col("_words")).alias("n_repeat_words"),
                listed_language(docs).alias("listed_language"),
                F.size("_lines").cast("long").alias("n_lines"),
                (length("_text") - length(F.regexp_replace("_text", r"\p{Lu}+", ""))).alias("n_capitals"),
                F.size(F.filter("_words", lambda w: w.isin(FUNCTION_WORDS))).cast("long").alias("n_function_words"),
                (length("_text") - length(F.translate("_text", ".!?,;:。！？", ""))).alias("n_ends")))


def votes() -> Column:
    """One character a rule: 1 good, 0 bad, - no vote. Texts without words get no votes."""
    vote = [F.when(F.expr(r.bad), "0").when(F.expr(r.good), "1").otherwise("-") for r in RULES]
    return F.when(F.col("n_words") > 0, F.concat(*vote)).otherwise("-" * len(RULES))


def base_failed() -> Column:
    return ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))


@dataclass(frozen=True)
class LabelModel:
    """Share of good documents, and for each rule P(votes good | good) and P(votes good | bad)."""
    good_share: float
    if_good: tuple[float, ...]
    if_bad: tuple[float, ...]

    def log_odds(self, pattern: str) -> float:
        total = math.log(self.good_share / (1 - self.good_share))
        for vote, g, b in zip(pattern, self.if_good, self.if_bad):
            if vote != "-":
                total += math.log(g / b) if vote == "1" else math.log((1 - g) / (1 - b))
        return total

    def posterior(self, pattern: Column) -> Column:
        """Probability of good quality given the votes."""
        score = F.lit(math.log(self.good_share / (1 - self.good_share)))
        for k, (g, b) in enumerate(zip(self.if_good, self.if_bad), start=1):
            vote = F.substring(pattern, k, 1)
            score += (F.when(vote == "1", math.log(g / b)).when(vote == "0", math.log((1 - g) / (1 - b)))
                      .otherwise(0.0))
        return 1 / (1 + F.exp(-score))


def fit_label_model(patterns: dict[str, int], rounds: int = 200) -> LabelModel:
    """Expectation-maximisation from vote patterns and their counts.

    Bad documents tend to break one or two rules and pass the others, so a good vote starts as
    weak evidence and a bad vote as strong evidence. The same beliefs, worth a few votes,
    smooth the counts and decide only where data is scarce.
    """
    n_rules = len(next(iter(patterns), ""))
    model = LabelModel(0.8, (0.95,) * n_rules, (0.6,) * n_rules)
    for _ in range(rounds if patterns else 0):
        good, total = 4.0, 5.0
        hits = [[19.0, 20.0, 12.0, 20.0] for _ in range(n_rules)]
        for pattern, count in patterns.items():
            p = 1 / (1 + math.exp(-max(-500.0, min(500.0, model.log_odds(pattern)))))
            good, total = good + p * count, total + count
            for k, vote in enumerate(pattern):
                if vote != "-":
                    hits[k][1] += p * count
                    hits[k][3] += (1 - p) * count
                    if vote == "1":
                        hits[k][0] += p * count
                        hits[k][2] += (1 - p) * count
        new = LabelModel(good / total, tuple(h[0] / h[1] for h in hits), tuple(h[2] / h[3] for h in hits))
        if abs(new.good_share - model.good_share) < 1e-9:
            return new
        model = new
    return model


def judged(measures: DataFrame) -> DataFrame:
    """Add votes, quality, base_failed and kept to the output of :func:`measured`."""
    stored = materialise(measures.withColumn("votes", votes()), "quality-measures")
    patterns = {r["votes"]: r["n"] for r in  # at most 3 ** len(RULES) rows
                stored.groupBy("votes").agg(F.count(F.lit(1)).alias("n")).collect()}
    quality = fit_label_model(patterns).posterior(F.col("votes"))
    return (stored.withColumn("quality", quality).withColumn("base_failed", base_failed())
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5)))


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents of good quality, unchanged. Repeated rows are judged alike."""
    return judged(measured(docs)).where("kept").select("row.*")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures, votes and verdict for every document."""
    measures = measured(read_input(spark, data_dir, "documents"))
    return judged(measures.withColumn("row", F.col("row.doc_id"))).select(
        F.col("row").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "votes", "quality")
