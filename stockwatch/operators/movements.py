"""The movement log set against the stock changes that should have produced it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwatch.functions import messages as M
from stockwatch.functions import norm


def movement_summary(transactions: DataFrame, changes: DataFrame) -> DataFrame:
    """Log and change totals per product, transaction type and UTC day, with the gaps between them.

    `transactions` is the movement log, in which repeated deliveries of a row count once; `changes` are the
    movement rows that the stock changes call for (`change_rules.transaction_log`). Both sides are added up in one
    grouping, so a group found on one side only is kept, with 0 for the other.
    """
    group = [F.col("product_id"), norm("transaction_type").alias("transaction_type"), F.to_date("created_at").alias("movement_date"),
             F.col("quantity").cast("long").alias("quantity")]
    log = (transactions.select("transaction_id", *group, F.coalesce(norm("performed_by") == M.SYSTEM_USER, F.lit(False)).alias("_system"))
           .dropDuplicates(["transaction_id"]).drop("transaction_id").withColumn("_logged", F.lit(True)))
    due = changes.select(*group, F.lit(False).alias("_system"), F.lit(False).alias("_logged"))

    def totals(name: str, side: Column) -> list[Column]:
        return [F.count(F.when(side, 1)).alias(f"{name}_rows"),
                F.coalesce(F.sum(F.when(side, F.col("quantity"))), F.lit(0)).cast("long").alias(f"{name}_quantity")]

    return (log.unionByName(due).groupBy("product_id", "transaction_type", "movement_date")
            .agg(*totals("logged", F.col("_logged")), *totals("system", F.col("_system")), *totals("change", ~F.col("_logged")))
            .withColumn("row_gap", F.col("system_rows") - F.col("change_rows"))
            .withColumn("quantity_gap", F.col("system_quantity") - F.col("change_quantity")))
