"""Hard negatives: for pairs of similar vectors with one label, the most similar vectors of other labels.

Components are integers, so similarities (inner products) are exact and ties are real. Products are computed for
several candidates at once: each component of theirs is raised above zero and put into a field of one wide number,
wide enough that sums never reach the next field. One product with an anchor's component then serves all of them,
and the sums are cut out of the fields at the end. The wide numbers fit the whole range that a double holds exactly.

Anchors are taken in blocks of a fixed size, each of which goes to all tasks; the other vectors stay where they
are. Each task keeps the best of its own vectors only, and Spark ranks these. Vectors are read twice
per block: for the positives, and for the negatives, whose range depends on them.
"""

from __future__ import annotations

import sys
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwatch.sources.store import checkpoint_root

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SCALE = 256
#: Anchors that are sent to all tasks at once, and those whose products are held in memory together.
ANCHORS_PER_BLOCK, ANCHORS_PER_STEP = 16_384, 64
POSITIVES, NEGATIVES = 5, 10
#: A negative's score lies between these percentages of the positive's.
LEAST_PERCENT, MOST_PERCENT = 30, 90
_EXACT_BITS = 53

PAIRS = "anchor_id long, other_id long, score long"


def whole_components(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """(vec_id, label, components): the vectors that can take part, with components floor(scale * x).

    Rows with a null in vec_id, label or embedding, or a component that is null or not finite, take no part. Of rows
    with one vec_id, the one with the lowest label and components counts.
    """
    x = F.col("embedding").cast("array<double>")
    usable = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & x.isNotNull() & usable)
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.struct(F.col("label").cast("long").alias("label"), F.transform(x, lambda v: F.floor(v * scale)).alias("components")).alias("row"))
            .groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"))


def _matrix(components: pa.Array, width: int) -> np.ndarray:
    """One row per vector; shorter vectors end in zeros."""
    if isinstance(components, pa.ChunkedArray):
        components = components.combine_chunks()
    sizes = np.diff(components.offsets.to_numpy())
    matrix = np.zeros((len(components), width), np.int64)
    matrix[np.arange(width) < sizes[:, None]] = components.flatten().to_numpy()
    return matrix


class PackedProducts:
    """Exact inner products of anchors with many candidates, several candidates in each multiplication.

    All components lie between `low` and `high`. If one sum needs more bits than a double has, products are computed
    with plain 64-bit integers; scores must fit these.
    """

    def __init__(self, candidates: np.ndarray, low: int, high: int):
        self.n, self.width = candidates.shape
        self.low = low
        self.bits = int(self.width * (high - low) ** 2).bit_length()
        self.fields = _EXACT_BITS // max(self.bits, 1)
        self.candidates = candidates
        if self.fields:
            raised = np.zeros((-(-self.n // self.fields) * self.fields, self.width))
            raised[:self.n] = candidates - low
            scales = 2.0 ** (self.bits * np.arange(self.fields))
            self.packed = np.tensordot(scales, raised.reshape(self.fields, -1, self.width), 1).T
            self.sums = candidates.sum(1)

    def scores(self, anchors: np.ndarray) -> np.ndarray:
        """[anchor, candidate]"""
        if not self.fields:
            return anchors @ self.candidates.T
        wide = ((anchors - self.low).astype(float) @ self.packed).astype(np.int64)
        mask = (1 << self.bits) - 1
        raised = np.concatenate([(wide >> (self.bits * k)) & mask for k in range(self.fields)], 1)[:, :self.n]
        # (a - low)(c - low) summed is the score, less low times both sums, plus low squared for each component.
        return raised + self.low * (anchors.sum(1)[:, None] + self.sums) - self.width * self.low ** 2


class _Block:
    """One block of anchors, as it is sent to the tasks."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, matrix: np.ndarray, low: int, high: int):
        self.ids, self.labels, self.matrix, self.low, self.high = ids, labels, matrix, low, high

    def best(self, batches: Iterator[pa.RecordBatch], same_label: bool, most: int, limits: np.ndarray) -> Iterator[pa.RecordBatch]:
        """For each anchor and limit, the `most` best of a partition's vectors that don't score above the limit.

        `limits` is [anchor, limit], sorted or not; a vector that is among the best for several of them comes once.
        """
        kept = None
        for batch in batches:
            for start in range(0, batch.num_rows, 8192):
                part = batch.slice(start, 8192)
                ids, labels = (part.column(c).to_numpy() for c in ("vec_id", "label"))
                order = np.argsort(ids)
                ids, labels = ids[order], labels[order]
                products = PackedProducts(_matrix(part.column("components"), self.matrix.shape[1])[order], self.low, self.high)
                found = [self._step(a, ids, labels, products, same_label, most, limits) for a in range(0, len(self.ids), ANCHORS_PER_STEP)]
                kept = self._merged([*([kept] if kept else []), *found], most, limits)
        if kept:
            anchor, other, score = kept
            yield pa.RecordBatch.from_arrays([pa.array(self.ids[anchor]), pa.array(other), pa.array(score)], ["anchor_id", "other_id", "score"])

    def _step(self, first: int, ids: np.ndarray, labels: np.ndarray, products: PackedProducts, same_label: bool, most: int,
              limits: np.ndarray) -> tuple[np.ndarray, ...]:
        mine = slice(first, first + ANCHORS_PER_STEP)
        scores = products.scores(self.matrix[mine])
        wanted = (labels == self.labels[mine, None]) == same_label
        if same_label:
            wanted &= ids != self.ids[mine, None]
        anchor, other = np.nonzero(wanted)
        return self._merged([(anchor + first, ids[other], scores[anchor, other])], most, limits)

    def _merged(self, parts: list[tuple[np.ndarray, ...]], most: int, limits: np.ndarray) -> tuple[np.ndarray, ...]:
        anchor, other, score = (np.concatenate(x) for x in zip(*parts))
        order = np.lexsort((other, -score, anchor))
        anchor, other, score = anchor[order], other[order], score[order]
        chosen = np.zeros(len(anchor), bool)
        begins = np.searchsorted(anchor, anchor)
        for limit in limits.T:
            above = score > limit[anchor]
            passed = np.concatenate([[0], np.cumsum(above)])
            place = np.arange(len(anchor)) - begins - (passed[:-1] - passed[begins])
            chosen |= ~above & (place < most)
        return anchor[chosen], other[chosen], score[chosen]


def _ranked(pairs: DataFrame, by: list[str], most: int) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.desc("score"), "other_id")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(vectors: DataFrame, is_anchor: Column, anchors_per_block: int = ANCHORS_PER_BLOCK) -> DataFrame:
    """The hard negatives of every anchor and each of its positives.

    `vectors` has vec_id, embedding and label; `is_anchor` is a condition on vec_id. An anchor's positives are the
    best scoring other vectors of its label, its negatives for each of them the best scoring of other labels within
    LEAST_PERCENT to MOST_PERCENT of the positive's score. Higher scores come first, then lower ids. Returns
    anchor_id, positive_id, rank, negative_id, positive_score, negative_score; pairs without such a vector give no
    row. Rows that `whole_components` leaves out take no part; vectors of unequal length count as ending in zeros; other columns
    don't matter.
    """
    spark = vectors.sparkSession
    root = checkpoint_root(spark)
    usable = whole_components(vectors).checkpoint()
    component = usable.select(F.array_min("components").alias("low"), F.array_max("components").alias("high"), F.size("components").alias("width"))
    low, high, width = component.agg(F.min("low"), F.max("high"), F.max("width")).first()
    low, high, width = min(low or 0, 0), max(high or 0, 0), max(width or 0, 1)  # shorter vectors end in zeros
    anchors = usable.where(is_anchor)
    blocks = -(-anchors.count() // anchors_per_block)
    folder = f"{root}/hard-negatives-{uuid.uuid4().hex}"
    result = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    for number in range(blocks):
        # Blocks are cut by hash, so one may hold a little more than the others.
        rows = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number).toArrow()
        block = _Block(rows["vec_id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows["components"], width), low, high)
        _negatives(usable, block).write.parquet(f"{folder}/{number}")
    if not blocks:
        return spark.createDataFrame([], result)
    return spark.read.schema(result).parquet(*[f"{folder}/{number}" for number in range(blocks)])


def _negatives(usable: DataFrame, block: _Block) -> DataFrame:
    no_limit = np.full((len(block.ids), 1), np.iinfo(np.int64).max)
    positives = _ranked(usable.mapInArrow(lambda rows: block.best(rows, True, POSITIVES, no_limit), PAIRS), ["anchor_id"], POSITIVES).checkpoint()
    # A block has a fixed number of anchors and each a fixed number of positives, so this is bounded.
    known = positives.select("anchor_id", "rank", "score").toArrow()
    order = np.argsort(block.ids)
    at = order[np.searchsorted(block.ids, known["anchor_id"].to_numpy(), sorter=order)]
    limits = np.full((len(block.ids), POSITIVES), np.iinfo(np.int64).min)
    limits[at, known["rank"].to_numpy() - 1] = known["score"].to_numpy() * MOST_PERCENT // 100
    others = usable.mapInArrow(lambda rows: block.best(rows, False, NEGATIVES, limits), PAIRS)
    pairs = positives.select("anchor_id", F.col("other_id").alias("positive_id"), F.col("score").alias("positive_score"))
    hundredfold = F.col("score") * 100
    inside = (hundredfold >= F.col("positive_score") * LEAST_PERCENT) & (hundredfold <= F.col("positive_score") * MOST_PERCENT)
    return (_ranked(others.join(pairs, "anchor_id").where(inside), ["anchor_id", "positive_id"], NEGATIVES)
            .select("anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
