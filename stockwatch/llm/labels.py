"""Labelled documents for training, and the calibration of scores on them."""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Most labelled documents that a classifier is fitted on; beyond it, those with the lowest hash are taken.
MAX_LABELLED = 200_000
_CALIBRATION_BINS = 400


def with_labels(docs: DataFrame, labels: DataFrame, label: str, usable: Column, how: str = "inner",
                most: int = MAX_LABELLED) -> DataFrame:
    """`docs` with an integer column `label` from the usable rows of `labels` (doc_id, <label>).

    At most `most` labelled rows are taken, so they can be sent to every task and the texts need no
    shuffle. `usable` is a condition on doc_id. A document labelled twice counts by its higher label.
    """
    chosen = (labels.select("doc_id", F.col(label).cast("int").alias("label"))
              .where(F.col("doc_id").isNotNull() & F.col("label").isNotNull() & usable)
              .groupBy("doc_id").agg(F.max("label").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    return docs.join(F.broadcast(chosen), "doc_id", how)


def for_calibration(doc_id: str = "doc_id") -> Column:
    """True for the fifth of the documents that fits no model but sets its scores' scale."""
    return F.pmod(F.xxhash64(F.lit("calibration"), doc_id), F.lit(5)) == 0


def isotonic(scored: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """A rising map from raw scores to the share of label 1, from rows (raw, label).

    Rows are counted in equal bins between the lowest and the highest score, so what reaches the
    driver doesn't grow with them; neighbouring bins whose shares fall are then pooled. Returns
    points for numpy.interp. Without rows the map is 0.5 everywhere.
    """
    low, high, n, positive = scored.agg(F.min("raw"), F.max("raw"), F.count("raw"), F.sum("label")).first()
    if not n:
        return np.zeros(1), np.full(1, 0.5)
    width = max((high - low) / _CALIBRATION_BINS, 1e-12)
    bins = (scored.groupBy(F.floor((F.col("raw") - low) / width).alias("bin"))
            .agg(F.avg("raw"), F.count("*"), F.sum("label")).orderBy("bin").collect())
    prior = (positive + 0.5) / (n + 1)
    pools: list[list[float]] = []
    for _, at, count, ones in bins:
        pools.append([at * count, count, ones])
        while len(pools) > 1 and pools[-2][2] * pools[-1][1] >= pools[-1][2] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [x + y for x, y in zip(pools[-1], last)]
    weighted, counts, ones = np.array(pools, float).T
    return weighted / counts, (ones + prior) / (counts + 1)
