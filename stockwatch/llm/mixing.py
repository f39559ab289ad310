"""Mixing sources for training: temperature weights, realised as blocks with a fixed share of each source.

A source with T words gets a weight in proportion to T to the power of a. With a = 1 the corpus stays as
it is; a lower exponent favours small sources, whose documents are then repeated. The exponent is the
lowest that respects a limit: on how often a document is repeated, or on the entropy of the mix.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from stockwatch.sources.store import checkpoint_root

MAX_REPEATS = 2.0
BLOCK_WORDS = 1_000_000
#: Parts that a source is cut into, so that no task has to order all of it.
SOURCE_PARTS = 1 << 16
_SECTIONS, _PASSES = 16, 5
_OWN = ["_source", "_order", "_part", "_words", "_before", "_within", "_total", "_share"]


def _exponent(sources: DataFrame, meets: Callable[[float, Row], bool]) -> float:
    """The lowest exponent from 0 to 1 whose mix `meets` the limit, by repeated section of the range.

    Each pass sums up what the limit needs for several exponents at once, over all sources.
    """
    low, high = 0.0, 1.0
    for _ in range(_PASSES):
        tried = [low + (high - low) * k / _SECTIONS for k in range(_SECTIONS)]
        power = lambda a: F.pow("words", F.lit(a))
        sums = sources.agg(*(F.struct(F.sum(power(a)).alias("total"), F.sum(power(a) * F.log("words")).alias("logs"),
                                      F.min("words").alias("least"), F.max("words").alias("most")) for a in tried)).first()
        met = next((k for k, (a, row) in enumerate(zip(tried, sums)) if meets(a, row)), _SECTIONS)
        low, high = (tried[met - 1] if met else low), (tried[met] if met < _SECTIONS else high)
        if not met:
            break
    return high


def _entropy(a: float, sums: Row) -> float:
    """Of weights in proportion to words ** a, in nats."""
    return math.log(sums["total"]) - a * sums["logs"] / sums["total"]


def mix_sources(docs: DataFrame, max_repeats: float = MAX_REPEATS, most_entropy: float | None = None,
                budget: int | None = None, seed: int = 0) -> DataFrame:
    """The training order of `docs` (text, source, any other columns): a row for each time a document is read.

    Adds n_words, epoch (how often the document was read before), block and place (its order in the block).
    The lowest exponent is taken for which no document is read more than `max_repeats` times and the
    entropy of the source weights is at most `most_entropy` nats, if given. `budget` is the number of
    words in the mix; without it, the largest source is read exactly once, so that nothing is left out.
    With a budget too small for that, a source's documents are left out at random, to within one document.

    Every source is read in random order, again and again until its share of the budget is used up. Blocks
    of about BLOCK_WORDS take the same share of every source, and are shuffled within.

    Documents without words are left out. A null source is a source of its own. Repeated rows are separate
    documents. The columns n_words, epoch, block and place replace columns of these names.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.drop("n_words", "epoch", "block", "place")
    words = F.size(F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != ""))
    order = F.xxhash64(F.lit(seed), *(c for c in docs.columns if c in ("doc_id", "source")), F.length("text"))
    sized = (docs.withColumns({"_source": F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")),
                               "_order": order, "_words": words})
             .withColumn("_part", F.pmod("_order", F.lit(SOURCE_PARTS))))
    parts = sized.groupBy("_source", "_part").agg(F.sum("_words").alias("words")).checkpoint()
    sources = parts.groupBy("_source").agg(F.sum("words").alias("words")).where("words > 0").checkpoint()
    totals = sources.agg(F.sum("words"), F.max("words")).first()
    if not totals[0]:
        return sized.where("false").drop(*_OWN).select("*", *(F.lit(0).cast(t).alias(c) for c, t in (
            ("n_words", "int"), ("epoch", "int"), ("block", "long"), ("place", "long"))))

    def within_limits(a: float, sums: Row) -> bool:
        largest_share = sums["most"] ** a / sums["total"]
        mixed = budget or sums["most"] / largest_share
        repeats = mixed * sums["least"] ** (a - 1) / sums["total"]
        return repeats <= max(max_repeats, mixed / totals[0]) and (most_entropy is None or _entropy(a, sums) <= most_entropy)

    exponent = _exponent(sources, within_limits)
    weights = sources.withColumn("_weight", F.pow("words", F.lit(exponent)))
    weight_sum, largest = weights.agg(F.sum("_weight"), F.max("_weight")).first()
    mixed = budget or totals[1] * weight_sum / largest
    shares = weights.select("_source", F.col("words").alias("_total"), (F.col("_weight") * (mixed / weight_sum)).alias("_share"))
    earlier = Window.partitionBy("_source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (parts.withColumn("_before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
              .drop("words").join(shares, "_source"))

    inside = Window.partitionBy("_source", "_part").orderBy("_order").rowsBetween(Window.unboundedPreceding, 0)
    placed = sized.withColumn("_within", F.sum("_words").over(inside) - F.col("_words")).join(
        starts, ["_source", "_part"]).where("_words > 0")
    # Each time, a source is begun elsewhere, so copies of a document don't keep their neighbours.
    begun = F.floor(F.col("_total") * F.pmod(F.col("epoch") * 0.6180339887, F.lit(1.0)))
    at = F.col("epoch") * F.col("_total") + F.pmod(F.col("_before") + F.col("_within") + begun, F.col("_total"))
    blocks = max(1, round(mixed / BLOCK_WORDS))
    return (placed.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.floor(F.col("_share") / F.col("_total")).cast("int"))))
            .withColumn("_at", at).where(F.col("_at") < F.round("_share"))
            .withColumns({"n_words": F.col("_words"), "block": F.floor(F.col("_at") / F.greatest("_share", F.lit(1.0)) * blocks),
                          "place": F.xxhash64(F.lit(seed), "_order", "epoch")})
            .drop(*_OWN, "_at"))
