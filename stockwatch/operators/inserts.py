"""Inserting new rows into a table: keys, defaults, and references to parents that got new keys themselves."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwatch import schemas
from stockwatch.operators import ingest
from stockwatch.operators.ids import assign_ids
from stockwatch.operators.snapshot import DEFAULT_AS_OF, midnight


def insert_rows(table: str, given: DataFrame, order_by: list[str], now, start: int = 0) -> DataFrame:
    """`given` as new rows of `table`, with keys from `start` + 1 on in the order of `order_by`.

    A column that `given` doesn't have was left out of the insert and takes its default, or null without one. A
    null that is given stays null, whatever the default. Columns unknown to the table, such as
    the rows' old keys, stay in front.
    """
    key = schemas.PRIMARY_KEYS[table]
    if key in given.columns:
        raise ValueError(f"{key} is assigned here; pass the old key under another name")
    defaults = {c: F.lit(now) if v is schemas.NOW else F.lit(v) for c, v in schemas.DEFAULTS[table].items()}
    declared = dict(schemas.columns(table))
    rows = assign_ids(given, key, order_by, start=start)
    return rows.select(*[c for c in given.columns if c not in declared],
                       *[(F.col(c) if c in rows.columns else defaults.get(c, F.lit(None))).cast(kind).alias(c) for c, kind in declared.items()])


@dataclass
class Catalogue:
    products: DataFrame            # new rows, with their old ids in source_product_id
    policies: DataFrame            # new rows of reorder_points, pointing at the new products
    rejected_products: DataFrame
    rejected_policies: DataFrame

    def listing(self) -> DataFrame:
        """One row per inserted product with its policy's columns, which are null if it has none."""
        return self.products.join(self.policies, "product_id", "left").select(
            "source_product_id", *schemas.column_names("products"), *[c for c in schemas.column_names("reorder_points") if c != "product_id"])


PRODUCT_VALUES = ["sku", "product_name", "category", "unit_price", "shelf_life_months", "seasonality"]
POLICY_VALUES = ["min_stock", "max_stock", "reorder_point", "seasonal_multiplier"]


def seed_catalogue(products: DataFrame, reorder_points: DataFrame, now=None) -> Catalogue:
    """A fresh catalogue from an existing one: its valid products and policies as new rows of empty tables."""
    now = now or midnight(DEFAULT_AS_OF)
    accepted, rejected_products = ingest.ingest_products(products)
    valid, rejected_policies = ingest.ingest_reorder_points(reorder_points, accepted)
    inserted = insert_rows("products", accepted.select(F.col("product_id").alias("source_product_id"), *PRODUCT_VALUES), ["source_product_id"], now)
    new_ids = inserted.select("source_product_id", F.col("product_id").alias("_new"))
    moved = valid.join(new_ids, F.col("product_id") == F.col("source_product_id")).select(
        F.col("reorder_id").alias("_old"), F.col("_new").alias("product_id"), *POLICY_VALUES)
    return Catalogue(inserted, insert_rows("reorder_points", moved, ["_old"], now).drop("_old"), rejected_products, rejected_policies)
