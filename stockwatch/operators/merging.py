"""Folding products that were entered twice into one."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwatch.functions import norm
from stockwatch.operators.ingest import ingest_products

#: Tables whose rows name a product, with the count that each adds to and the column in which copies of a row agree.
DEPENDENT_TABLES = {"inventory": ("batches", None), "reorder_points": ("policies", None), "transactions": ("movements", "transaction_id"),
                    "alerts": ("alerts", None), "stock_updates": ("feed_rows", "seq"), "stock_receipts": ("feed_rows", None),
                    "stock_counts": ("feed_rows", None)}


@dataclass
class MergedProducts:
    moved: DataFrame                # a row per removed product, with what moved from it
    tables: dict[str, DataFrame]    # products without them, and the other tables naming the kept ones


def same_products(products: DataFrame) -> DataFrame:
    """(product_id, kept_product_id) for every product whose SKU, trimmed and in any case, another one keeps.

    The valid product with the lowest id keeps it, or the one with the lowest id if none is valid. A null or blank SKU equals nothing.
    """
    skus = products.select("product_id", norm("sku").alias("sku")).where("sku <> ''")
    valid = ingest_products(products)[0].select("product_id", F.lit(True).alias("valid"))
    kept = (skus.join(valid, "product_id", "left").groupBy("sku")
            .agg(F.coalesce(F.min(F.when(F.col("valid"), F.col("product_id"))), F.min("product_id")).alias("kept_product_id")))
    return skus.join(kept, "sku").where("product_id <> kept_product_id").select("product_id", "kept_product_id")


def merge_duplicate_products(tables: dict[str, DataFrame]) -> MergedProducts:
    """Remove products that repeat another one's SKU, and give all that belongs to them to the kept product.

    `tables` holds products and the DEPENDENT_TABLES. Their rows keep all other values, and none is lost; copies of a row
    count once. Products that nothing names have counts of 0.
    """
    merged = same_products(tables["products"]).checkpoint()
    result = {"products": tables["products"].join(merged, "product_id", "left_anti").select(*tables["products"].columns)}
    names = list(dict.fromkeys(count for count, _ in DEPENDENT_TABLES.values()))
    moved = merged.select("product_id", *(F.lit(0).cast("long").alias(name) for name in names))
    for table, (count, key) in DEPENDENT_TABLES.items():
        rows = tables[table]
        named = rows.join(merged, "product_id", "left")
        result[table] = named.select(*(F.coalesce("kept_product_id", "product_id").alias(c) if c == "product_id" else c for c in rows.columns))
        own = rows.join(merged, "product_id", "left_semi")
        own = own.select("product_id", key).distinct() if key else own
        moved = moved.unionByName(own.groupBy("product_id").agg(F.count("*").alias(count))
                                  .select("product_id", *(count if name == count else F.lit(0).cast("long").alias(name) for name in names)))
    totals = moved.groupBy("product_id").agg(*(F.sum(name).alias(name) for name in names))
    return MergedProducts(merged.join(totals, "product_id").select("product_id", "kept_product_id", *names), result)
