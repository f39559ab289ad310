"""Toxic passages by maximum-scoring segments over word log-odds.

Words, and their first few bytes, get the log-odds of occurring in toxic rather than clean documents,
shrunk by a Dirichlet prior that follows their frequency in the whole corpus. Every other word costs a
little, so runs of suspicious words stand out as segments with a positive sum; one scan finds all
maximal ones. How often clean documents of that length reach such a sum by chance gives a passage's
weight (the tail of an extreme-value distribution), and a document's strongest passages count together.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwatch.llm.labels import for_calibration, isotonic, with_labels
from stockwatch.llm.words import Splitter, Words, mix, pieces
from stockwatch.sources.store import checkpoint_root

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Beginnings of words, in bytes, that are counted besides the whole words.
PREFIX_BYTES = (4, 6, 8)
#: Terms are counted by hash, so the lexicon has a fixed size.
BUCKETS = 1 << 21
#: The prior weighs as much as this number of documents, or as a fifth of the labelled ones if that's less.
PRIOR_DOCUMENTS = 500.0
#: A term counts if its log-odds are so many standard deviations above 0.
SIGNIFICANCE = 2.6
#: And if they are at least this high after taking off one. With many labels, common words that hardly differ are
#: significant too, and would add up over any long text.
LEAST_ODDS = float(np.log(4))
WORD_COST = 0.1
#: Sums from here on follow the tail that chance is judged by.
LEAST_SUM = 1.0
#: A passage is reported if clean texts of that length have fewer such passages than this.
MOST_EXPECTED = 0.05
#: The most segments of a text that are judged together.
MOST_TOGETHER = 50
_NO_EVIDENCE = -20.0

PASSAGES = "array<struct<start int, end int, total double, expected double>>"


def _terms(words: Words) -> np.ndarray:
    """Buckets of each word and its beginnings, one column per kind."""
    kinds = [words.hashes, *words.prefixes]
    return np.stack([(x + np.uint64(k * 0x9E3779B9)) % np.uint64(BUCKETS) for k, x in enumerate(kinds)], axis=1).astype(np.int64)


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(text, label) to the number of documents with each term: toxic, clean, and all."""
    splitter, counts = Splitter(PREFIX_BYTES), np.zeros((3, BUCKETS), np.int32)
    for batch in batches:
        labels = batch.column(1).fill_null(-1).to_numpy(zero_copy_only=False)
        for first, end, data, bounds in pieces(batch.column(0)):
            words = splitter.split(data, bounds)
            rows = np.repeat(np.arange(first, end), np.diff(words.bounds))
            seen = np.unique(rows[:, None] * BUCKETS + _terms(words))
            term, label = seen % BUCKETS, labels[seen // BUCKETS]
            for k, own in enumerate((term[label == 1], term[label == 0], term)):
                np.add.at(counts[k], own, 1)
    term = np.flatnonzero(counts[2])
    yield pa.RecordBatch.from_arrays([pa.array(term), *(pa.array(c[term]) for c in counts)], ["term", "toxic", "clean", "total"])


def _sightings(terms: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(text, label) to a row per document and given term in it, with a hash of the words around one of its places.

    The place is the one with the lowest hash, so copies of a document agree on it, also if they differ elsewhere. The
    term BUCKETS stands for any word.
    """
    wanted = np.zeros(BUCKETS, bool)
    wanted[terms] = True

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = Splitter(PREFIX_BYTES)
        for batch in batches:
            labels = batch.column(1).to_numpy(zero_copy_only=False)
            for first, end, data, bounds in pieces(batch.column(0)):
                words = splitter.split(data, bounds)
                rows = np.repeat(np.arange(first, end), np.diff(words.bounds))
                around = np.zeros(len(rows) + 2, np.uint64)
                around[1:-1] = words.hashes
                around = mix(around[:-2] * np.uint64(3) + around[1:-1] * np.uint64(5) + around[2:]).view(np.int64)
                buckets = _terms(words)
                at, kind = np.nonzero(wanted[buckets])
                at, term = np.concatenate([at, np.arange(len(rows))]), np.concatenate([buckets[at, kind], np.full(len(rows), BUCKETS)])
                key = rows[at] * (BUCKETS + 1) + term
                order = np.lexsort((around[at], key))
                lowest = order[np.flatnonzero(np.diff(key[order], prepend=-1))]
                yield pa.RecordBatch.from_arrays([pa.array(labels[rows[at[lowest]]].astype(np.int32)), pa.array(term[lowest]),
                                                  pa.array(around[at[lowest]])], ["label", "term", "around"])

    return found


def maximal_segments(gains: list[float], places: list[int], cost: float) -> list[tuple[int, int, float]]:
    """All maximal-sum runs of a sequence that gains `gains` at `places` and loses `cost` elsewhere.

    Returns (index of the first gain, of the last, sum), in order; runs don't overlap. The links lead to
    the nearest earlier run that begins lower, so the time is linear in the number of gains.
    """
    runs: list[tuple[float, float, int, int, int]] = []  # sum before, sum after, first, last, link
    total, previous = 0.0, -1
    for k, (gain, place) in enumerate(zip(gains, places)):
        total -= cost * (place - previous - 1)
        before, after, first, previous = total, total + gain, k, place
        total = after
        link = len(runs) - 1
        while True:
            while link >= 0 and runs[link][0] >= before:
                link = runs[link][4]
            if link < 0 or runs[link][1] >= after:
                break
            before, _, first, _, below = runs[link]
            del runs[link:]
            link = below
        runs.append((before, after, first, k, link))
    return [(first, last, after - before) for before, after, first, last, _ in runs]


@dataclass
class ToxicityModel:
    """Word log-odds, the tail of chance sums in clean text, and the map to probabilities."""

    terms: np.ndarray
    odds: np.ndarray
    per_word: float = 1e-4
    decay: float = 1.0
    points: tuple[np.ndarray, np.ndarray] = (np.zeros(1), np.full(1, 0.5))

    def expected(self, total: float, n_words: int) -> float:
        """How many passages with at least this sum clean text of this length has by chance."""
        return self.per_word * n_words * np.exp(-self.decay * (total - LEAST_SUM))

    def segments(self, texts: Iterator[pa.Array]) -> Iterator[list[tuple[int, list[tuple[int, int, float]]]]]:
        """Per text: the number of words, and (first byte, end, sum) of each segment worth a look."""
        splitter, gain = Splitter(PREFIX_BYTES), np.zeros(BUCKETS)
        gain[self.terms] = self.odds
        for column in texts:
            found = []
            for _, _, data, bounds in pieces(column):
                words = splitter.split(data, bounds)
                gains = gain[_terms(words)].max(axis=1)
                hits = np.flatnonzero(gains)
                cuts = np.searchsorted(hits, words.bounds)
                for row, (a, b) in enumerate(zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist())):
                    own = hits[cuts[row]:cuts[row + 1]]
                    runs = maximal_segments(gains[own].tolist(), (own - a).tolist(), WORD_COST) if len(own) else []
                    found.append((b - a, [(int(words.starts[own[i]] - bounds[row]), int(words.ends[own[j]] - bounds[row]), total)
                                          for i, j, total in runs if total >= LEAST_SUM]))
            yield found

    def evidence(self, n_words: int, totals: list[float]) -> float:
        """How unlikely a text's segments are by chance, as a negative logarithm.

        The r strongest segments are judged together, with the chance that r sums reach their total, for the r that
        says most; so several moderate passages add up.
        """
        if not len(totals):
            return _NO_EVIDENCE
        together = np.cumsum(-np.log(self.expected(np.sort(totals)[::-1][:MOST_TOGETHER], n_words)))
        more = np.arange(len(together))
        orders = np.cumsum(np.log(np.maximum(more, 1)))  # log of r - 1 factorial
        return float(np.max(together - more * np.log(np.maximum(together, 1)) + 2 * orders + np.log(more + 1)))

    def judge(self, text: str = "text") -> Column:
        """A struct: score (probability of toxicity) and passages (byte range, sum, expected by chance).

        Null and empty texts have no passages and the score of other texts without any.
        """
        def judged(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for found in self.segments(texts):
                scores = np.interp([self.evidence(n, [s[2] for s in segments]) for n, segments in found], *self.points)
                passages = [[{"start": a, "end": b, "total": total, "expected": e} for a, b, total in segments
                             if (e := float(self.expected(total, n))) <= MOST_EXPECTED] for n, segments in found]
                yield pa.StructArray.from_arrays(
                    [pa.array(scores, pa.float64()),
                     pa.array(passages, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()),
                                                            ("total", pa.float64()), ("expected", pa.float64())])))],
                    ["score", "passages"])

        return F.arrow_udf(judged, f"score double, passages {PASSAGES}")(text)


def _lexicon(docs: DataFrame, labels: DataFrame, usable: Column) -> tuple[np.ndarray, np.ndarray]:
    """Terms whose log-odds are surely positive, and their log-odds less one standard deviation.

    Copies of a document say no more than one of them. So the terms that seem toxic are counted again, copies once.
    """
    counted = with_labels(docs, labels, "toxic", usable & ~for_calibration(), "left").select("text", "label")
    totals = counted.agg(F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0), F.count("*")).first()
    toxic, clean, every = (max(1, n) for n in totals)
    terms = (counted.mapInArrow(_document_counts, "term long, toxic int, clean int, total int").groupBy("term")
             .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"), F.sum("total").alias("total"))
             .where("toxic > 0").withColumn("share", F.col("total") / every))
    likely = _surely_toxic(terms, toxic, clean).select("term", "share").checkpoint()
    once = (counted.where("label is not null")
            .mapInArrow(_sightings(likely.select("term").toPandas()["term"].to_numpy(np.int64)), "label int, term long, around long")
            .distinct().groupBy("term").agg(F.count_if(F.col("label") == 1).alias("toxic"), F.count_if(F.col("label") == 0).alias("clean"))
            .checkpoint())
    toxic, clean = (max(1, n) for n in once.where(F.col("term") == BUCKETS).select("toxic", "clean").first() or (1, 1))
    sure = (_surely_toxic(likely.join(once, "term"), toxic, clean)
            .select("term", (F.col("odds") - F.col("deviation")).alias("odds")).toPandas())
    return sure["term"].to_numpy(), sure["odds"].to_numpy()


def _surely_toxic(terms: DataFrame, toxic: int, clean: int) -> DataFrame:
    """The terms (toxic, clean, share of all documents) whose log-odds are far enough above 0 for their standard deviation."""
    weight = min(PRIOR_DOCUMENTS, (toxic + clean) / 5)
    terms = terms.withColumn("prior", weight * F.col("share"))
    odds = lambda count, n: F.log((F.col(count) + F.col("prior")) / F.greatest(n + weight - F.col(count) - F.col("prior"), F.lit(0.5)))
    deviation = F.sqrt(1 / (F.col("toxic") + F.col("prior")) + 1 / (F.col("clean") + F.col("prior")))
    return (terms.withColumns({"odds": odds("toxic", toxic) - odds("clean", clean), "deviation": deviation})
            .where((F.col("odds") > SIGNIFICANCE * F.col("deviation")) & (F.col("odds") - F.col("deviation") > LEAST_ODDS)))


def train_toxicity_model(docs: DataFrame, labels: DataFrame, usable: Column | None = None) -> ToxicityModel:
    """Learn from all documents (doc_id, text) and the labels (doc_id, toxic) that `usable` allows.

    `usable` is a condition on doc_id. Without labels no text has passages and every score is 0.5.
    """
    checkpoint_root(docs.sparkSession)
    docs, usable = docs.select("doc_id", "text"), F.lit(True) if usable is None else usable
    model = ToxicityModel(*_lexicon(docs, labels, usable))

    def summed(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for found in model.segments(texts):
            yield pa.StructArray.from_arrays(
                [pa.array([n for n, _ in found], pa.int64()), pa.array([[s[2] for s in segments] for _, segments in found], pa.list_(pa.float64()))],
                ["n_words", "totals"])

    seen = (with_labels(docs, labels, "toxic", usable).withColumn("calibrates", for_calibration())
            .select("label", "calibrates", F.arrow_udf(summed, "n_words long, totals array<double>")("text").alias("found"))
            .select("label", "calibrates", "found.*").checkpoint())
    chance = seen.where("label = 0").agg(
        F.sum("n_words"), F.sum(F.size("totals")),
        F.sum(F.aggregate("totals", F.lit(0.0), lambda total, x: total + x - LEAST_SUM))).first()
    if chance[0]:
        model.per_word = (chance[1] + 0.5) / (chance[0] + 1)
        model.decay = min(1.0, (chance[1] + 1) / (chance[2] + 1))
    unseen = seen.where("calibrates") if not seen.where("calibrates").isEmpty() else seen
    evidence = F.arrow_udf(lambda n, totals: pa.array([model.evidence(*row) for row in zip(n.to_pylist(), totals.to_pylist())], pa.float64()), "double")
    model.points = isotonic(unseen.select(evidence("n_words", "totals").alias("raw"), "label").checkpoint())
    return model
