"""Rules over a stock snapshot: stock position, the four daily checks, stock-take reconciliation.

All are lazy DataFrame transforms that take their clock (`as_of`, `now`) as an argument. Batches
are aggregated per product before any join (map-side partial aggregation absorbs hot products),
and date filters are written on the bare `expiry_date` column so they reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwatch.functions import available, norm
from stockwatch.functions import messages as M
from stockwatch.operators.ids import assign_ids

DEFAULT_AS_OF = dt.date(2025, 2, 1)
COLD_MONTHS = (12, 1, 2)


def as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) and not isinstance(value, dt.datetime) else (
        value.date() if isinstance(value, dt.datetime) else dt.date.fromisoformat(str(value)))


def midnight(day) -> dt.datetime:
    d = as_date(day)
    return dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc)


def with_available_quantity(inventory: DataFrame) -> DataFrame:
    """Every batch with its stored generated column: quantity - reserved_quantity."""
    cols = inventory.columns
    at = cols.index("reserved_quantity") + 1
    return inventory.select(*cols[:at], available("quantity", "reserved_quantity").alias("available_quantity"),
                            *cols[at:])


def stock_position(products: DataFrame, inventory: DataFrame) -> DataFrame:
    """Per product: total available and total on-hand units over its AVAILABLE batches (0 if none)."""
    per_product = (
        inventory.where(norm("status") == "AVAILABLE")
        .groupBy("product_id")
        .agg(F.sum(F.col("quantity").cast("long") - F.col("reserved_quantity").cast("long")).alias("_avail"),
             F.sum(F.col("quantity").cast("long")).alias("_qty"))
    )
    return (products.select("product_id").join(per_product, "product_id", "left")
            .select("product_id",
                    F.coalesce("_avail", F.lit(0)).cast("long").alias("total_available"),
                    F.coalesce("_qty", F.lit(0)).cast("long").alias("total_quantity")))


def policies(reorder_points: DataFrame) -> DataFrame:
    """The policy of each product: its reorder_points row, the lowest reorder_id if several."""
    cols = [c for c in reorder_points.columns if c != "product_id"]
    return (reorder_points.where(F.col("product_id").isNotNull())
            .groupBy("product_id")
            .agg(F.min_by(F.struct(*cols), "reorder_id").alias("_p"))
            .select("product_id", "_p.*"))


def low_stock_alerts(products: DataFrame, inventory: DataFrame, reorder_points: DataFrame) -> DataFrame:
    """Products whose total available stock is below their reorder point, with the order size."""
    pos = stock_position(products, inventory)
    pol = policies(reorder_points).select("product_id", "reorder_point")
    size = F.col("reorder_point").cast("long") - F.col("total_available")
    return (products.select("product_id", "product_name").join(pos, "product_id").join(pol, "product_id")
            .where(F.col("reorder_point").isNotNull() & (F.col("total_available") < F.col("reorder_point")))
            .select("product_id", "total_available", "reorder_point",
                    F.lit("LOW_STOCK").alias("alert_type"), F.lit("CRITICAL").alias("severity"),
                    M.low_stock_message("product_name", "total_available").alias("message"),
                    M.low_stock_action(size).alias("recommended_action")))


def _stocked_available_batches(inventory: DataFrame) -> DataFrame:
    return inventory.where((F.col("quantity") > 0) & (norm("status") == "AVAILABLE"))


def near_expiry_alerts(products: DataFrame, inventory: DataFrame, as_of=DEFAULT_AS_OF, days: int = 60) -> DataFrame:
    """AVAILABLE batches with stock that expire 1 to `days` days after `as_of` (inclusive)."""
    d = as_date(as_of)
    batches = (_stocked_available_batches(inventory)
               .where(F.col("expiry_date").between(F.lit(d + dt.timedelta(days=1)), F.lit(d + dt.timedelta(days=days)))))
    days_col = F.datediff("expiry_date", F.lit(d)).cast("int")
    return (batches.join(products.select("product_id", "product_name"), "product_id")
            .select("inventory_id", "product_id", days_col.alias("days_to_expiry"),
                    F.lit("EXPIRY").alias("alert_type"), F.lit("WARNING").alias("severity"),
                    M.near_expiry_message("product_name", "batch_number", days_col).alias("message"),
                    F.lit(M.NEAR_EXPIRY_ACTION).alias("recommended_action")))


def expired_alerts(products: DataFrame, inventory: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """AVAILABLE batches with stock whose expiry date is before `as_of`; status is left alone."""
    d = as_date(as_of)
    batches = _stocked_available_batches(inventory).where(F.col("expiry_date") < F.lit(d))
    return (batches.join(products.select("product_id", "product_name"), "product_id")
            .select("inventory_id", "product_id", "expiry_date",
                    F.lit("EXPIRY").alias("alert_type"), F.lit("CRITICAL").alias("severity"),
                    M.expired_message("product_name", "batch_number", "expiry_date").alias("message"),
                    F.lit(M.EXPIRED_ACTION).alias("recommended_action")))


def overstock_alerts(products: DataFrame, inventory: DataFrame, reorder_points: DataFrame,
                     as_of=DEFAULT_AS_OF) -> DataFrame:
    """In December to February only: SUMMER products holding more units than their policy maximum."""
    in_season = as_date(as_of).month in COLD_MONTHS
    summer = products.where(F.lit(in_season) & (norm("seasonality") == "SUMMER")).select("product_id", "product_name")
    pos = stock_position(summer, inventory)
    pol = policies(reorder_points).select("product_id", "max_stock")
    return (summer.join(pos, "product_id").join(pol, "product_id")
            .where(F.col("max_stock").isNotNull() & (F.col("total_quantity") > F.col("max_stock")))
            .select("product_id", "total_quantity", "max_stock",
                    F.lit("OVERSTOCK").alias("alert_type"), F.lit("WARNING").alias("severity"),
                    M.overstock_message("product_name", "total_quantity").alias("message"),
                    F.lit(M.OVERSTOCK_ACTION).alias("recommended_action")))


HEALTH_RULES = ["low_stock", "near_expiry", "expired", "overstock"]


def health_check_rows(products: DataFrame, inventory: DataFrame, reorder_points: DataFrame,
                      as_of=DEFAULT_AS_OF) -> DataFrame:
    """The four daily checks as one set of alert rows (rule, product, batch, texts), no de-duplication."""
    def shape(df: DataFrame, rule: str, batch: bool) -> DataFrame:
        return df.select(F.lit(rule).alias("rule"), "product_id",
                         (F.col("inventory_id") if batch else F.lit(None).cast("long")).alias("inventory_id"),
                         "alert_type", "severity", "message", "recommended_action")

    return (shape(low_stock_alerts(products, inventory, reorder_points), "low_stock", False)
            .unionByName(shape(near_expiry_alerts(products, inventory, as_of), "near_expiry", True))
            .unionByName(shape(expired_alerts(products, inventory, as_of), "expired", True))
            .unionByName(shape(overstock_alerts(products, inventory, reorder_points, as_of), "overstock", False)))


def numbered_alerts(found: DataFrame, order_by: list[str], last_alert_id: int) -> DataFrame:
    """New alerts with ids above `last_alert_id`, in the given order."""
    return assign_ids(found, "alert_id", order_by, start=last_alert_id)


def health_check_alerts(products: DataFrame, inventory: DataFrame, reorder_points: DataFrame, as_of, last_alert_id: int) -> DataFrame:
    """The four daily checks at `as_of` as new, open alerts, numbered by rule, product and batch."""
    rank = F.array_position(F.array(*[F.lit(r) for r in HEALTH_RULES]), F.col("rule"))
    rows = health_check_rows(products, inventory, reorder_points, as_of).select(
        "*", rank.alias("_rank"), F.lit(False).alias("is_resolved"), F.lit(midnight(as_of)).cast("timestamp").alias("created_at"),
        F.lit(None).cast("timestamp").alias("resolved_at"), F.lit(None).cast("string").alias("resolved_by"))
    return numbered_alerts(rows, ["_rank", "product_id", "inventory_id"], last_alert_id).select(
        "rule", "alert_id", "product_id", "inventory_id", "alert_type", "severity", "message", "recommended_action",
        "is_resolved", "created_at", "resolved_at", "resolved_by")


def reconcile_counts(products: DataFrame, inventory: DataFrame, counts: DataFrame, tolerance: int = 5) -> DataFrame:
    """Compare each physical count with the system's available units; flag gaps over `tolerance`.

    A gap within tolerance, or a missing count, is RECONCILED with difference 0. An unknown
    product has no name and a system count of 0. Stock itself is not changed.
    """
    pos = stock_position(products, inventory).select("product_id", "total_available")
    named = products.select("product_id", "product_name").join(pos, "product_id")
    gap = F.col("system_count") - F.col("physical_count").cast("long")
    flagged = F.abs(gap) > tolerance
    return (counts.select("count_id", "product_id", "physical_count")
            .join(named, "product_id", "left")
            .withColumn("system_count", F.coalesce("total_available", F.lit(0)).cast("long"))
            .select("count_id", "product_id", "product_name", "system_count", "physical_count",
                    F.when(flagged, gap).otherwise(F.lit(0)).cast("long").alias("difference"),
                    F.when(flagged, F.lit("DISCREPANCY_DETECTED")).otherwise(F.lit("RECONCILED")).alias("status")))


def reconcile_alerts(reconciled: DataFrame, products: DataFrame, now=None) -> DataFrame:
    """One critical discrepancy alert per detected gap on a known product."""
    now = now or midnight(DEFAULT_AS_OF)
    known = reconciled.where(F.col("status") == "DISCREPANCY_DETECTED").join(
        products.select("product_id"), "product_id", "left_semi")
    return known.select("count_id", "product_id",
                        F.lit("DISCREPANCY").alias("alert_type"), F.lit("CRITICAL").alias("severity"),
                        M.reconcile_message("product_name", "system_count", "physical_count").alias("message"),
                        F.lit(M.RECONCILE_ACTION).alias("recommended_action"),
                        F.lit(now).cast("timestamp").alias("created_at"))
