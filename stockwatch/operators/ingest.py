"""Loading raw tables into clean ones: normalise enums, keep valid rows, set the rest aside.

Each `ingest_*` function returns `(accepted, rejected)`. Accepted rows keep the table's columns
with enum text trimmed and upper-cased; rejected rows keep their columns plus `reasons`, an array
holding every reason that applies, so one look at the quarantine explains a row fully.
Products come first: every other table keeps only rows of accepted products.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwatch import schemas
from stockwatch.functions import available, norm
from stockwatch.operators.integrity import row_violations


def _reason_texts(df: DataFrame, table: str) -> Column:
    return F.transform(row_violations(df, table), lambda v: F.concat(v["rule"], F.lit(":"), v["column_name"]))


def _with_reasons(df: DataFrame, extra: list[Column]) -> DataFrame:
    reasons = F.filter(F.concat(*extra) if len(extra) > 1 else extra[0], lambda x: x.isNotNull())
    return df.withColumn("reasons", reasons)


def _split(df: DataFrame, columns: list[str], normalised: dict[str, Column]) -> tuple[DataFrame, DataFrame]:
    ok = F.size("reasons") == 0
    accepted = df.where(ok).select(*[normalised[c].alias(c) if c in normalised else F.col(c) for c in columns])
    rejected = df.where(~ok).select(*columns, "reasons")
    return accepted, rejected


def _one_reason(cond: Column, reason: str) -> Column:
    return F.array(F.when(cond, F.lit(reason)))


def ingest_products(products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid products; among valid rows each SKU (trimmed, any case) keeps its lowest product_id."""
    cols = schemas.column_names("products")
    checked = products.withColumn("_rules", _reason_texts(products, "products")).withColumn("_sku", norm("sku"))
    firsts = (checked.where(F.size("_rules") == 0).groupBy("_sku").agg(F.min("product_id").alias("_first")))
    joined = checked.join(firsts, "_sku", "left")
    duplicate = (F.size("_rules") == 0) & (F.col("product_id") != F.col("_first"))
    df = _with_reasons(joined, [F.col("_rules"), _one_reason(duplicate, "duplicate:sku")])
    return _split(df, cols, {"category": norm("category"), "seasonality": norm("seasonality")})


def ingest_inventory(inventory: DataFrame, accepted_products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid batches of accepted products, status normalised, with available units added."""
    known = accepted_products.select(F.col("product_id").alias("_pid"), F.lit(True).alias("_known"))
    joined = inventory.join(known, F.col("product_id") == F.col("_pid"), "left")
    df = _with_reasons(joined, [_reason_texts(inventory, "inventory"),
                                _one_reason(F.col("_known").isNull(), "unknown:product_id")])
    accepted, rejected = _split(df, schemas.INVENTORY_COLUMNS, {"status": norm("status")})
    cols = accepted.columns
    at = cols.index("reserved_quantity") + 1
    accepted = accepted.select(*cols[:at], available("quantity", "reserved_quantity").alias("available_quantity"),
                               *cols[at:])
    return accepted, rejected


def ingest_reorder_points(reorder_points: DataFrame, accepted_products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """At most one valid policy per accepted product: the lowest reorder_id."""
    cols = schemas.column_names("reorder_points")
    known = accepted_products.select(F.col("product_id").alias("_pid"), F.lit(True).alias("_known"))
    joined = reorder_points.join(known, F.col("product_id") == F.col("_pid"), "left")
    base = F.filter(F.concat(_reason_texts(reorder_points, "reorder_points"),
                             _one_reason(F.col("_known").isNull(), "unknown:product_id")), lambda x: x.isNotNull())
    checked = joined.withColumn("_rules", base)
    firsts = (checked.where(F.size("_rules") == 0).groupBy(F.col("product_id").alias("_fp"))
              .agg(F.min("reorder_id").alias("_first")))
    joined2 = checked.join(firsts, F.col("product_id") == F.col("_fp"), "left")
    duplicate = (F.size("_rules") == 0) & (F.col("reorder_id") != F.col("_first"))
    df = _with_reasons(joined2, [F.col("_rules"), _one_reason(duplicate, "duplicate:product_id")])
    return _split(df, cols, {})


def ingest_transactions(transactions: DataFrame, accepted_products: DataFrame,
                        accepted_inventory: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct movement rows whose product and batch were accepted; type normalised."""
    cols = schemas.column_names("transactions")
    rows = transactions.distinct()
    known_p = accepted_products.select(F.col("product_id").alias("_pid"), F.lit(True).alias("_kp"))
    known_i = accepted_inventory.select(F.col("inventory_id").alias("_iid"), F.lit(True).alias("_ki"))
    joined = (rows.join(known_p, F.col("product_id") == F.col("_pid"), "left")
              .join(known_i, F.col("inventory_id") == F.col("_iid"), "left"))
    df = _with_reasons(joined, [_reason_texts(rows, "transactions"),
                                _one_reason(F.col("_kp").isNull(), "unknown:product_id"),
                                _one_reason(F.col("_ki").isNull(), "unknown:inventory_id")])
    return _split(df, cols, {"transaction_type": norm("transaction_type")})


def ingest_alerts(alerts: DataFrame, accepted_products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid alerts of accepted products, type and severity normalised."""
    cols = schemas.column_names("alerts")
    known = accepted_products.select(F.col("product_id").alias("_pid"), F.lit(True).alias("_known"))
    joined = alerts.join(known, F.col("product_id") == F.col("_pid"), "left")
    df = _with_reasons(joined, [_reason_texts(alerts, "alerts"),
                                _one_reason(F.col("_known").isNull(), "unknown:product_id")])
    return _split(df, cols, {"alert_type": norm("alert_type"), "severity": norm("severity")})
