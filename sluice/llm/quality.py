"""Quality rules combined by weak supervision.

Every rule looks at one property of a text and votes that the text is junk,
votes that it is sound, or abstains.  No single rule decides.  How far each
vote can be trusted is estimated from the votes of all documents together,
without labels: expectation-maximisation alternates between the probability
that each document is sound and the accuracy of each rule.  A document's
probability then weighs all of its votes.

Everything runs as DataFrame expressions.  The estimation works on the counts
of distinct vote patterns: with R rules, 2**R rows at most.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.storage import new_folder, stored
from sluice.operators.membership import rows_without
from sluice.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Frequent function words of English, French, German and Spanish.
FUNCTION_WORDS = (
    "the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "on", "with", "as", "was", "be", "this", "are",
    "de", "la", "le", "les", "et", "des", "en", "un", "une", "du", "dans", "est", "que", "pour", "par", "au",
    "der", "die", "und", "das", "den", "von", "zu", "mit", "ein", "eine", "ist", "im", "dem", "für", "auf",
    "el", "los", "las", "y", "una", "por", "con", "del", "se", "para", "es")

JUNK, ABSTAIN, SOUND = -1, 0, 1

# Each rule: a measure, the value from which it votes, its vote, and how far the
# vote is trusted before any document has been seen.  Below that value, and where
# the measure is null, the rule abstains.
RULES = {
    "symbols": ("symbol_share", 0.06, JUNK, 0.9),
    "repetition": ("repeat_share", 0.3, JUNK, 0.9),
    "capitals": ("capital_share", 0.5, JUNK, 0.8),
    "exclamation": ("exclamation_share", 0.1, JUNK, 0.8),
    "repeated_lines": ("dup_line_share", 0.6, JUNK, 0.6),
    "word_length": ("word_length", 15.0, JUNK, 0.7),
    "prose": ("function_word_share", 0.1, SOUND, 0.7),
    "plain": ("plain_share", 0.98, SOUND, 0.6),
}


def repeated_words(words: str) -> Column:
    """How many words lie in a 3-word window that occurs twice or more.

    If no two windows share a 32-bit hash, the answer is 0.  Otherwise windows
    are compared by a 64-bit hash: sorting brings equal ones together, their
    positions are sorted again, and each position adds the words that the next
    one does not cover."""
    n = F.greatest(F.size(words) - 2, F.lit(0))
    triples = F.arrays_zip(F.slice(words, 1, n).alias("a"), F.slice(words, 2, n).alias("b"),
                           F.slice(words, 3, n).alias("c"))
    short = F.array_distinct(F.transform(triples, lambda w: F.hash(w["a"], w["b"], w["c"])))
    windows = F.transform(triples, lambda w, i: F.struct(F.xxhash64(w).alias("h"), i.alias("i")))

    def covered(ordered: Column) -> Column:
        pairs = F.zip_with(ordered, F.slice(ordered, 2, F.greatest(F.size(ordered), F.lit(1))),
                           lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])))
        return F.sort_array(F.array_distinct(F.flatten(F.filter(pairs, lambda p: p.isNotNull()))))

    def total(at: Column) -> Column:
        steps = F.zip_with(at, F.slice(at, 2, F.greatest(F.size(at), F.lit(1))), lambda a, b: F.least(F.lit(3), b - a))
        return F.aggregate(steps, F.lit(0), lambda s, x: s + x)

    # A lambda's variable is computed once, however often its body uses it.
    once = F.transform(F.array(F.sort_array(windows)), covered)
    return F.when(F.size(short) == n, 0).otherwise(F.transform(once, total)[0])


def measured(documents: DataFrame, text: str = "text") -> DataFrame:
    """Adds the counts of each text and its rule measures; a null text counts as empty."""
    df = documents.withColumn("_text", F.coalesce(F.col(text), F.lit("")))
    df = df.withColumn("_words", F.array_remove(F.split("_text", r"[\x20\x09-\x0D]+"), ""))
    df = df.withColumn("_lines", F.filter(F.split("_text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
    df = df.select(
        "*", F.size("_words").cast("bigint").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("bigint").alias("word_chars"),
        F.regexp_count("_text", F.lit(f"[{SYMBOLS}]")).cast("bigint").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
        F.size("_lines").alias("_n_lines"),
        repeated_words("_words").cast("bigint").alias("n_repeat_words"),
        F.regexp_count("_text", F.lit(r"\p{Lu}")).alias("_capitals"),
        F.regexp_count("_text", F.lit("!")).alias("_exclamations"),
        F.size(F.filter("_words", lambda w: w.isin(*FUNCTION_WORDS))).alias("_function_words"))
    words, chars = F.nullif("n_words", F.lit(0)), F.nullif("word_chars", F.lit(0))
    clear = (F.col("n_repeat_words") <= 0.1 * F.col("n_words")) & (F.col("n_symbols") <= 0.02 * F.col("word_chars"))
    return df.select(
        "*", (F.col("n_symbols") / chars).alias("symbol_share"), (F.col("n_repeat_words") / words).alias("repeat_share"),
        F.when(F.col("_n_lines") >= 3, F.col("n_dup_lines") / F.col("_n_lines")).alias("dup_line_share"),
        (F.col("_capitals") / chars).alias("capital_share"), (F.col("_exclamations") / chars).alias("exclamation_share"),
        (chars / words).alias("word_length"), F.when(clear, F.col("_function_words") / words).alias("function_word_share"),
        F.when(clear, 1 - (F.col("n_symbols") + F.col("_exclamations")) / chars).alias("plain_share")
    ).drop("_text", "_words", "_lines", "_n_lines", "_capitals", "_exclamations", "_function_words")


def voted(df: DataFrame) -> DataFrame:
    """Replaces the measures by each rule's vote."""
    votes = [F.when(F.col(m) >= least, vote).otherwise(ABSTAIN).alias(f"vote_{rule}")
             for rule, (m, least, vote, _) in RULES.items()]
    return df.select("*", *votes).drop(*[m for m, *_ in RULES.values()])


def base_failed() -> Column:
    """Texts under 50 words, or with over half of their words in repeated windows."""
    return ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))


def sound_probability(accuracies: Mapping[str, float]) -> Column:
    """The probability that a document is sound: even odds, changed by each vote
    as far as its rule is right.  Without votes it is a half."""
    odds = F.lit(0.0)
    for rule, (_, _, vote, _) in RULES.items():
        weight = vote * math.log(accuracies[rule] / (1 - accuracies[rule]))
        odds = odds + F.when(F.col(f"vote_{rule}") != ABSTAIN, weight).otherwise(0.0)
    return 1 / (1 + F.exp(-odds))


def fit_accuracies(votes: DataFrame, tolerance: float = 1e-4) -> dict[str, float]:
    """How often each rule's votes are right, estimated from all documents.

    Expectation: each document's probability, given the accuracies so far.
    Maximisation: a rule's accuracy is the mean probability that its votes are
    right.  The first belief in a rule counts as much as all votes it casts, so
    a rule that nobody else confirms or denies keeps it, whatever the number of
    documents.  It ends when no accuracy changes by ``tolerance``.  Each round is
    one aggregate over the distinct vote patterns."""
    patterns = (votes.groupBy(*[f"vote_{rule}" for rule in RULES]).agg(F.count(F.lit(1)).alias("n"))
                .coalesce(1).persist())
    now = {rule: belief for rule, (*_, belief) in RULES.items()}
    while True:
        sums = []
        for rule, (_, _, vote, _) in RULES.items():
            cast = F.col(f"vote_{rule}") != ABSTAIN
            right = F.col("p") if vote == SOUND else 1 - F.col("p")
            sums += [F.sum(F.when(cast, F.col("n"))).alias(f"{rule}_cast"),
                     F.sum(F.when(cast, F.col("n") * right)).alias(f"{rule}_right")]
        got = patterns.withColumn("p", sound_probability(now)).agg(*sums).first()
        before, now = now, {
            rule: (got[f"{rule}_right"] / got[f"{rule}_cast"] + belief) / 2 if got[f"{rule}_cast"] else belief
            for rule, (*_, belief) in RULES.items()}
        if max(abs(now[rule] - before[rule]) for rule in RULES) < tolerance:
            patterns.unpersist()
            return now


def judged(votes: DataFrame, accuracies: Mapping[str, float]) -> DataFrame:
    """Adds ``base_failed``, ``sound_probability`` and ``kept``."""
    return (votes.withColumn("base_failed", base_failed()).withColumn("sound_probability", sound_probability(accuracies))
            .withColumn("kept", ~F.col("base_failed") & (F.col("sound_probability") >= 0.5)))


def sound_documents(documents: DataFrame) -> DataFrame:
    """The documents that are more likely sound than not, with their own columns.

    The votes decide alone, so short texts are judged like all others; null texts and
    those without words are left out.  Equal texts get equal votes: what is stored is a
    hash of each text with its votes, and junk is told by that hash, so texts are
    measured once and not copied."""
    key = F.xxhash64("text").alias("text_key")
    folder = new_folder(documents.sparkSession, "quality")
    votes = stored(voted(measured(documents.select("text", key))).drop("text"), folder, "votes")
    junk = stored(judged(votes, fit_accuracies(votes)).where("n_words = 0 or sound_probability < 0.5")
                  .select("text_key").distinct(), folder, "junk")
    beside = documents.select(F.struct("*").alias("row"), key)
    return rows_without(beside, junk, ["text_key"]).select("row.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's counts, rule votes and verdict."""
    documents = read_table(spark, data_dir, "documents", ("doc_id", "text"))
    votes = stored(voted(measured(documents)).drop("text"), new_folder(spark, "quality"), "votes")
    first = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    result = judged(votes, fit_accuracies(votes))
    return result.select(*first, *[c for c in result.columns if c not in first])
