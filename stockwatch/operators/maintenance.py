"""Product removal with its cascade."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def id_list(spark: SparkSession, ids) -> DataFrame:
    """A one-column DataFrame of distinct product ids from a Python list."""
    rows = [(int(i),) for i in dict.fromkeys(ids)]
    return spark.createDataFrame(rows, T.StructType([T.StructField("product_id", T.LongType())]))


def delete_products(tables: dict[str, DataFrame], ids: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Remove listed products with their batches, policies and alerts unless the movement log references them.

    A product is blocked when a transaction names it or one of its batches. Returns
    (product_id, outcome) per listed id, outcome unknown / blocked / deleted, and the remaining
    products, inventory, reorder_points and alerts.
    """
    products, inventory, transactions = tables["products"], tables["inventory"], tables["transactions"]
    listed = ids.select("product_id").distinct()
    known = listed.join(products.select("product_id"), "product_id", "left_semi")
    listed_batches = inventory.join(listed, "product_id", "left_semi").select("inventory_id", "product_id")
    by_product = transactions.select("product_id").join(listed, "product_id", "left_semi")
    by_batch = (transactions.select("inventory_id").join(listed_batches, "inventory_id")
                .select("product_id"))
    blocked = by_product.unionByName(by_batch).distinct().withColumn("_blocked", F.lit(True))
    outcome = (listed.join(known.withColumn("_known", F.lit(True)), "product_id", "left")
               .join(blocked, "product_id", "left")
               .select("product_id",
                       F.when(F.col("_known").isNull(), F.lit("unknown"))
                       .when(F.col("_blocked"), F.lit("blocked")).otherwise(F.lit("deleted")).alias("outcome"))
               .checkpoint())  # read once per table below
    deleted = outcome.where(F.col("outcome") == "deleted").select("product_id")
    remaining = {name: tables[name].join(deleted, "product_id", "left_anti")
                 for name in ("products", "inventory", "reorder_points", "alerts")}
    return outcome, remaining
