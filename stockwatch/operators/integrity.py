"""Table integrity: column rules, repeated keys and orphaned foreign keys of the five core tables.

Files carry no constraints, so the declared NOT NULL, enum, length, key and foreign-key rules are
checked here and reported as rows instead of aborting a load. Each table is scanned once per
check family; rule columns are built as one array per row and exploded, so adding a rule adds
no pass over the data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwatch import schemas
from stockwatch.functions import norm

_VIOLATION = "array<struct<column_name:string,rule:string>>"


def row_violations(df: DataFrame, table: str) -> Column:
    """Array of (column_name, rule) for every declared column rule the row breaks (maybe empty)."""
    checks = []
    for c in schemas.REQUIRED.get(table, []):
        checks.append(F.when(F.col(c).isNull(), F.struct(F.lit(c).alias("column_name"), F.lit("not_null").alias("rule"))))
    for c, values in schemas.ENUMS.get(table, {}).items():
        bad = F.col(c).isNotNull() & ~norm(c).isin(values)
        checks.append(F.when(bad, F.struct(F.lit(c).alias("column_name"), F.lit("enum").alias("rule"))))
    for c, limit in schemas.MAX_LENGTHS.get(table, {}).items():
        checks.append(F.when(F.length(c) > limit, F.struct(F.lit(c).alias("column_name"), F.lit("length").alias("rule"))))
    if not checks:
        return F.array().cast(_VIOLATION)
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def domain_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per distinct (table_name, row_key, column_name, rule) over the core tables."""
    parts = []
    for table in schemas.CORE_TABLES:
        df = tables[table]
        key = schemas.PRIMARY_KEYS[table]
        parts.append(df.select(F.lit(table).alias("table_name"), F.col(key).cast("long").alias("row_key"),
                               F.explode(row_violations(df, table)).alias("_v"))
                     .select("table_name", "row_key", "_v.column_name", "_v.rule"))
    return reduce(DataFrame.unionByName, parts).distinct()


# Keys the source declares unique: (table, column, how the key compares).
UNIQUE_KEYS = [
    ("products", "product_id", None),
    ("products", "sku", "normalised"),
    ("inventory", "inventory_id", None),
    ("reorder_points", "reorder_id", None),
    ("reorder_points", "product_id", None),
    ("transactions", "transaction_id", None),
    ("alerts", "alert_id", None),
]


def duplicate_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values held by two or more rows (copies included); SKUs compare trimmed, any case."""
    parts = []
    for table, column, how in UNIQUE_KEYS:
        key = norm(column) if how == "normalised" else F.col(column).cast("string")
        parts.append(tables[table].select(key.alias("key_value")).where(F.col("key_value").isNotNull())
                     .groupBy("key_value").agg(F.count(F.lit(1)).alias("row_count"))
                     .where(F.col("row_count") > 1)
                     .select(F.lit(table).alias("table_name"), F.lit(column).alias("key_column"),
                             "key_value", "row_count"))
    return reduce(DataFrame.unionByName, parts)


def orphan_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose non-NULL foreign key names no parent row (one row per distinct finding)."""
    parts = []
    for child, column, parent, parent_col in schemas.FOREIGN_KEYS:
        key = schemas.PRIMARY_KEYS[child]
        parents = tables[parent].select(F.col(parent_col).alias("_parent"))
        parts.append(tables[child].where(F.col(column).isNotNull())
                     .select(F.col(key).cast("long").alias("row_key"), F.col(column).cast("long").alias("missing_id"))
                     .join(parents, F.col("missing_id") == F.col("_parent"), "left_anti")
                     .select(F.lit(child).alias("table_name"), "row_key", F.lit(column).alias("column_name"),
                             "missing_id"))
    return reduce(DataFrame.unionByName, parts).distinct()


def table_integrity_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Findings per (table_name, check_name, column_name) across all three check families."""
    domain = (domain_violations(tables).groupBy("table_name", F.col("rule").alias("check_name"), "column_name")
              .agg(F.count(F.lit(1)).alias("findings")).withColumn("affected_rows", F.col("findings")))
    dupes = (duplicate_keys(tables)
             .groupBy("table_name", F.lit("duplicate").alias("check_name"), F.col("key_column").alias("column_name"))
             .agg(F.count(F.lit(1)).alias("findings"), F.sum("row_count").cast("long").alias("affected_rows")))
    orphans = (orphan_rows(tables).groupBy("table_name", F.lit("orphan").alias("check_name"), "column_name")
               .agg(F.count(F.lit(1)).alias("findings")).withColumn("affected_rows", F.col("findings")))
    return domain.unionByName(dupes).unionByName(orphans)
