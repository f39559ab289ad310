"""Quality rules whose cutoffs are chosen so that few good documents are lost, with a guarantee.

Each rule rejects documents with too much of something: symbols, repetition, capitals. How much is too
much is decided on labelled documents, separately for each stratum (such as a language). From loose to
strict, a cutoff is accepted while an exact binomial test shows that the share of good documents it
rejects stays below the allowed one; the first cutoff that fails the test ends the search. Such a
sequence needs no correction for its own length. The tests of all strata and rules share the error
probability between them, so all guarantees hold together. A stratum with too few labels to pass any test
has no cutoffs.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwatch.sources.store import checkpoint_root

#: Largest share of a stratum's good documents that all rules together may reject, and the
#: probability that this fails anywhere.
MAX_FALSE_REJECTION, ERROR_PROBABILITY = 0.05, 0.05
MIN_WORDS, MAX_REPEATED_PERCENT = 50, 50
CUTOFFS = (0.9, 0.8, 0.7, 0.6, 0.5, 0.45, 0.4, 0.35, 0.3, 0.25, 0.2, 0.17, 0.14, 0.12, 0.1, 0.08, 0.06, 0.05, 0.04, 0.03, 0.02, 0.01)
_SPACE, _SYMBOLS, _CAPITALS = " \t\n\u000b\f\r", "#*$%&|<>", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Shares between 0 and 1; more is worse.
RULES = {
    "symbols": "n_symbols / word_chars",
    "repeated_words": "n_repeat_words / n_words",
    "repeated_lines": "n_dup_lines / n_lines",
    "capitals": "n_capitals / word_chars",
    "exclamations": "n_exclamations / word_chars",
}


def _without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def counted(docs: DataFrame) -> DataFrame:
    """`docs` with its text replaced by counts.

    n_words, word_chars (code points in words), n_symbols, n_dup_lines (lines equal to an earlier one),
    n_repeat_words (words in a run of three that occurs again in the text), and what the rules need
    besides. Repeated runs are found by sorting a text's runs, in n log n steps for n words.
    """
    text, rest = F.coalesce("text", F.lit("")), [c for c in docs.columns if c != "text"]
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    simple = docs.select(
        *rest, words.alias("words"), lines.alias("lines"), _without(text, _SPACE).cast("long").alias("word_chars"),
        (F.length(text) - _without(text, _SYMBOLS)).cast("long").alias("n_symbols"),
        (F.length(text) - _without(text, _CAPITALS)).alias("n_capitals"), (F.length(text) - _without(text, "!")).alias("n_exclamations"))
    run = lambda w, i: F.struct(F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)).alias("run"), i.alias("at"))
    kept = [*rest, "word_chars", "n_symbols", "n_capitals", "n_exclamations"]
    runs = simple.select(
        *kept, F.size("words").cast("long").alias("n_words"), F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.sort_array(F.slice(F.transform("words", run), F.lit(1), F.greatest(F.size("words") - 2, F.lit(0)))).alias("runs"))
    near = lambda x, i: (x["run"] == F.get("runs", i - 1)["run"]) | (x["run"] == F.get("runs", i + 1)["run"])
    again = F.sort_array(F.transform(F.filter("runs", lambda x, i: F.coalesce(near(x, i), F.lit(False))), lambda x: x["at"]))
    covered = F.aggregate(again, F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")), lambda seen, at: F.struct(
        (seen["n"] + F.least(F.lit(3), at - seen["last"])).alias("n"), at.alias("last")), lambda seen: seen["n"])
    return runs.select(*kept, "n_words", "n_lines", "n_dup_lines", covered.cast("long").alias("n_repeat_words"))


def binomial_tail(k: int, n: int, p: float) -> float:
    """The probability of at most k successes in n trials, summed from the largest term that matters."""
    if k >= n:
        return 1.0
    term = math.exp(math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) + k * math.log(p) + (n - k) * math.log1p(-p))
    total, i = 0.0, k
    while i >= 0 and term > 1e-12 * total:
        total += term
        term *= i * (1 - p) / ((n - i + 1) * p)
        i -= 1
    return min(total, 1.0)


def strictest(rejected: list[int], n: int, share: float, error: float) -> float | None:
    """The last of CUTOFFS before the first one that may reject more than `share` of good documents."""
    accepted = None
    for cutoff, k in zip(CUTOFFS, rejected):
        if k > share * n or binomial_tail(k, n, share) > error:
            break
        accepted = cutoff
    return accepted


def choose_cutoffs(labelled: DataFrame) -> dict[str | None, dict[str, float | None]]:
    """Cutoffs per stratum and rule, from good documents (stratum, and the counts); None rejects nothing.

    Strata that would fail every test even if no good document were rejected are left out, so that they take
    no part of the error probability.
    """
    share = MAX_FALSE_REJECTION / len(RULES)
    least = math.log(ERROR_PROBABILITY / len(RULES)) / math.log1p(-share)
    above = [F.count_if(F.expr(RULES[rule]) > cutoff) for rule in RULES for cutoff in CUTOFFS]
    rows = labelled.groupBy("stratum").agg(F.count("*").alias("n"), *above).where(F.col("n") >= least).collect()
    error = ERROR_PROBABILITY / max(1, len(rows) * len(RULES))
    step = len(CUTOFFS)
    return {stratum: {rule: strictest(list(k[i * step:(i + 1) * step]), n, share, error) for i, rule in enumerate(RULES)}
            for stratum, n, *k in rows}


def apply_rules(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """Judge documents (doc_id, text, <stratum>) by basic rules and by cutoffs learnt from labels (doc_id, quality).

    Returns doc_id, the five COUNTS, base_failed (under 50 words, or more than half of them repeated) and
    kept (false if base_failed or if a rule rejects the document). One row per input row, so repeated rows
    stay. Null texts have no words. A null stratum is one like any other; where a stratum has too few labels,
    only the basic rules reject anything. Cutoffs are learnt from documents that pass the basic rules.
    """
    checkpoint_root(docs.sparkSession)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    seen = (counted(docs.select("doc_id", "text", F.col(stratum).cast("string").alias("stratum")))
            .withColumn("base_failed", failed).checkpoint())
    good = labels.where("quality = 1").select("doc_id").distinct()
    cutoffs = choose_cutoffs(seen.where("not base_failed").join(good, "doc_id"))
    rejected = F.lit(False)
    for rule, value in RULES.items():
        known = [F.lit(x) for own, chosen in cutoffs.items() if own is not None for x in (own, chosen[rule] or math.inf)]
        cutoff = F.when(F.col("stratum").isNull(), F.lit(cutoffs.get(None, {}).get(rule) or math.inf))
        if known:
            cutoff = F.coalesce(cutoff, F.create_map(*known)[F.col("stratum")])
        rejected |= F.expr(value) > F.coalesce(cutoff, F.lit(math.inf))
    return seen.select("doc_id", *COUNTS, "base_failed", F.when(F.col("base_failed"), False).otherwise(~rejected).alias("kept"))
