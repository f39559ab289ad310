"""Text quality from document statistics: kernel ridge regression on random Fourier features.

Cosines of random projections approximate a Gaussian kernel, so a kernel model becomes a linear one
whose normal equations are sums over rows. Each partition adds up its part, and the driver solves one
system of a fixed size. The raw scores are then mapped to probabilities by isotonic regression on
labelled documents that the regression hasn't seen.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwatch.llm.labels import for_calibration, isotonic, with_labels
from stockwatch.llm.sums import sum_over_partitions
from stockwatch.llm.words import Splitter, pieces, random_odd, windows
from stockwatch.sources.store import checkpoint_root

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FOURIER_FEATURES = 256
RIDGE = 1.0
#: Characters counted as shares of a text's bytes.
CHARACTER_GROUPS = (b"#*$%&|<>!{}[]\\^~_=+@/", b".,;:?", bytes(range(65, 91)), bytes(range(48, 58)), b"\n",
                    bytes(range(128, 256)))
N_STATISTICS = len(CHARACTER_GROUPS) + 9


def statistics(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The statistics of each text: lengths, shares of characters, and how much words repeat."""
    splitter, three = Splitter(), random_odd(3, 3)
    groups = np.zeros((len(CHARACTER_GROUPS), 256), np.int64)
    for group, characters in zip(groups, CHARACTER_GROUPS):
        group[list(characters)] = 1
    for column in texts:
        found = np.zeros((len(column), N_STATISTICS), np.float32)
        for first, end, data, bounds in pieces(column):
            words = splitter.split(data, bounds)
            length = np.maximum(np.diff(bounds), 1)
            for k, group in enumerate(groups):
                found[first:end, k] = np.diff(np.concatenate([[0], np.cumsum(group[data])])[bounds]) / length
            sizes, symbols = words.ends - words.starts, np.isin(data[words.ends - 1], list(CHARACTER_GROUPS[0]))
            triples = windows(words.hashes, three)
            for row, (a, b) in enumerate(zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()), first):
                if a == b:
                    continue
                n, own, size = b - a, words.hashes[a:b], sizes[a:b]
                counts = np.unique(own, return_counts=True)[1]
                runs = n - 2
                found[row, len(groups):] = (
                    np.log1p(n), size.mean(), size.std(), (size == 1).mean(), symbols[a:b].mean(), len(counts) / n,
                    counts.max() / n, (own[1:] == own[:-1]).sum() / n, len(np.unique(triples[a:a + runs])) / runs if runs > 0 else 1)
        yield pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * N_STATISTICS, pa.array(found.ravel()))


def _matrix(lists: pa.Array) -> np.ndarray:
    return np.asarray(lists.flatten(), float).reshape(len(lists), N_STATISTICS)


@dataclass
class QualityModel:
    """Maps statistics to a probability of good quality."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    points: tuple[np.ndarray, np.ndarray]

    def features(self, found: np.ndarray) -> np.ndarray:
        """1, the standardised statistics, and cosines that approximate a Gaussian kernel on them."""
        x = np.clip((found - self.centre) / self.scale, -6, 6)
        rng = np.random.default_rng(7)
        turns = rng.normal(0, 1 / np.sqrt(N_STATISTICS), (N_STATISTICS, FOURIER_FEATURES))
        waves = np.cos(x @ turns + rng.uniform(0, 2 * np.pi, FOURIER_FEATURES)) * np.sqrt(2 / FOURIER_FEATURES)
        return np.hstack([np.ones((len(x), 1)), x, waves])

    def raw(self, found: np.ndarray) -> np.ndarray:
        return self.features(found) @ self.weights

    def score(self, text: str = "text") -> Column:
        """The probability (0 to 1) that a text is good; null and empty texts have one too."""
        def scored(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for found in statistics(texts):
                yield pa.array(np.interp(self.raw(_matrix(found)), *self.points))

        return F.arrow_udf(scored, "double")(text)


def train_quality_model(docs: DataFrame, labels: DataFrame, usable: Column | None = None) -> QualityModel:
    """Learn from documents (doc_id, text) with a label in `labels` (doc_id, quality).

    `usable` is a condition on doc_id that labels must meet to be read at all. If no label is left,
    every score is 0.5. Null texts count as empty; repeated rows count as often as they occur.
    """
    checkpoint_root(docs.sparkSession)
    usable = F.lit(True) if usable is None else usable
    train = (with_labels(docs.select("doc_id", "text"), labels, "quality", usable)
             .select(F.arrow_udf(statistics, "array<float>")("text").alias("found"), "label",
                     for_calibration().alias("calibrates")).checkpoint())
    each = [F.col("found")[k] for k in range(N_STATISTICS)]
    fitted = train.where("not calibrates")
    moments = fitted.agg(F.count("*"), *map(F.avg, each), *map(F.stddev_pop, each)).first()
    size = 1 + N_STATISTICS + FOURIER_FEATURES
    if not moments[0]:
        return QualityModel(np.zeros(N_STATISTICS), np.ones(N_STATISTICS), np.zeros(size), (np.zeros(1), np.full(1, 0.5)))
    centre, scale = np.array(moments[1:], float).reshape(2, N_STATISTICS)
    model = QualityModel(centre, np.maximum(scale, 1e-6), np.zeros(size), (np.zeros(1), np.full(1, 0.5)))

    def add(total: np.ndarray, batches: Iterator[pa.RecordBatch]) -> None:
        products = total.reshape(size, size + 1)
        for batch in batches:
            x = model.features(_matrix(batch.column(0)))
            products += x.T @ np.column_stack([x, np.asarray(batch.column(1), float)])

    equations = sum_over_partitions(fitted.select("found", "label"), add, size * (size + 1)).reshape(size, size + 1)
    model.weights = np.linalg.solve(equations[:, :size] + RIDGE * np.eye(size), equations[:, size])

    def raw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(model.raw(_matrix(batch.column(0)))), batch.column(1)], ["raw", "label"])

    unseen = train.where("calibrates") if not train.where("calibrates").isEmpty() else train
    model.points = isotonic(unseen.select("found", "label").mapInArrow(raw, "raw double, label int"))
    return model
