"""Surrogate keys for new rows: dense, increasing in a sort order, above the highest so far.

A global ``row_number()`` would run on one task, and ``monotonically_increasing_id`` alone leaves
partition-sized gaps. Instead rows are range-partitioned on the sort key and sorted within each
range; each row's position inside its range comes from the per-partition counter, the ranges'
row counts (one small row per partition, a size bounded by the partition count) give each range
its offset, and offset + position + 1 is the id. The positioned rows are checkpointed to the
shared checkpoint folder first, so a lost executor cannot reshuffle rows between ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwatch.sources.store import checkpoint_root

_INDEX_BITS = 33  # monotonically_increasing_id keeps the row index in its lower 33 bits


def assign_ids(df: DataFrame, id_col: str, order_by: list[Column | str], start: Column | int = 0,
               partitions: int | None = None) -> DataFrame:
    """Add `id_col` = start + 1-based position of each row in `order_by` order (keys unique)."""
    spark = df.sparkSession
    checkpoint_root(spark)
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    positioned = ranged.select(
        "*",
        F.spark_partition_id().alias("_range"),
        (F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _INDEX_BITS) - 1))).alias("_pos"),
    ).checkpoint(eager=True)
    sizes = positioned.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_range",
        F.coalesce(F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"),
    )
    base = start if isinstance(start, Column) else F.lit(start)
    return (positioned.join(F.broadcast(offsets), "_range")
            .withColumn(id_col, (base.cast("long") + F.col("_offset") + F.col("_pos") + 1).cast("long"))
            .drop("_range", "_pos", "_offset"))


def max_id(df: DataFrame, col: str) -> int:
    """Highest existing key (0 for an empty table), read as one scalar aggregate."""
    value = df.agg(F.max(col)).first()[0]
    return int(value) if value is not None else 0
