"""Runnable jobs: each takes a SparkSession and a data folder and returns its result DataFrame.

A data folder holds one Parquet table per name (`products.parquet`, `stock_updates.parquet`,
...). Jobs that change a table write a new version of it into the versioned store (see
`stockwatch.sources.store`) under the session's warehouse, in a folder named for the data
folder, and return the rows they wrote, read back from storage. The operators themselves are
lazy and write nothing; these functions are where reading, parameters and writing meet.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwatch import schemas
from stockwatch.operators import alerts as A
from stockwatch.operators import change_rules as C
from stockwatch.operators import changes, incidents, ingest, inserts, integrity, maintenance, merging, movements, receipts, seasonal
from stockwatch.operators import snapshot as S
from stockwatch.operators.ids import max_id
from stockwatch.plans import backfill
from stockwatch.plans.period_close import close_period
from stockwatch.plans.process_changes import INVENTORY_FEED_COLUMNS, received_batches
from stockwatch.plans.process_changes import inventory_change_feed as period_feed
from stockwatch.plans.process_changes import process_changes as run_period
from stockwatch.session import prepare
from stockwatch.sources.store import TableStore, checkpoint_root, input_key, warehouse_root
from stockwatch.sources.tables import CurrentTables, Tables, arrival

AS_OF = S.DEFAULT_AS_OF
NOW = S.midnight(AS_OF)
YEAR_END = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


#: Set to true, jobs go on from the tables as earlier jobs left them, and store their changes there.
CONTINUE_CONF = "spark.stockwatch.continue"


def _open(spark: SparkSession, data_dir: str, job: str = "") -> tuple[Tables, TableStore]:
    """The tables to read, and the store to write to.

    By default a job reads the data folder and has a store of its own, so jobs never touch each other's
    tables and a rerun gives the same rows. With CONTINUE_CONF, all jobs share one store and read from it.
    """
    prepare(spark)
    root = f"{warehouse_root(spark)}/{input_key(data_dir)}"
    if spark.conf.get(CONTINUE_CONF, "false").lower() == "true":
        store = TableStore(spark, f"{root}/current")
        return CurrentTables(spark, data_dir, store), store
    return Tables(spark, data_dir), TableStore(spark, f"{root}/{job}")


def _extend(store: TableStore, t: Tables, *names: str) -> None:
    """Let the next append to a table go on from the rows that the job reads."""
    for name in names:
        store.register(name, t.path(name), anew=not isinstance(t, CurrentTables))


def _core(t: Tables) -> dict[str, DataFrame]:
    return {name: getattr(t, name) for name in schemas.CORE_TABLES}


def _read_back(store: TableStore, written: dict[str, str], name: str, df: DataFrame) -> DataFrame:
    return store.spark.read.schema(df.schema).parquet(written[name])


def _current(store: TableStore, t: Tables, name: str) -> DataFrame:
    """The store's current version of a table, or the input table if it was never written."""
    stored = store.read(name, schemas.struct_type(name))
    return stored if stored is not None else getattr(t, name)


def _feed(t: Tables, with_links: bool = False) -> DataFrame:
    return changes.change_feed(t.inventory, t.stock_updates, with_links=with_links)


# --- snapshot rules --------------------------------------------------------------------------

def with_available_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    t, _ = _open(spark, data_dir)
    return S.with_available_quantity(t.inventory)


def stock_position(spark: SparkSession, data_dir: str) -> DataFrame:
    t, _ = _open(spark, data_dir)
    return S.stock_position(t.products, t.inventory)


def low_stock_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    t, _ = _open(spark, data_dir)
    return S.low_stock_alerts(t.products, t.inventory, t.reorder_points)


def near_expiry_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    t, _ = _open(spark, data_dir)
    return S.near_expiry_alerts(t.products, t.inventory, AS_OF)


def expired_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    t, _ = _open(spark, data_dir)
    return S.expired_alerts(t.products, t.inventory, AS_OF)


def overstock_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    t, _ = _open(spark, data_dir)
    return S.overstock_alerts(t.products, t.inventory, t.reorder_points, AS_OF)


def daily_health_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily checks and append the new alerts to the alerts table as a new version.

    Each run adds its alerts to those of earlier runs.
    """
    t, store = _open(spark, data_dir, "daily_health_check")
    store.register("alerts", t.path("alerts"))
    raised = S.health_check_alerts(t.products, t.inventory, t.reorder_points, AS_OF, max_id(_current(store, t, "alerts"), "alert_id"))
    written = store.commit(append={"alerts": raised.select(*schemas.column_names("alerts"))},
                           replace={"health_check_runs": raised})
    return _read_back(store, written, "health_check_runs", raised)


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stock-take and append the discrepancy alerts to the alerts table."""
    t, store = _open(spark, data_dir, "reconcile_counts")
    result = S.reconcile_counts(t.products, t.inventory, t.stock_counts)
    _extend(store, t, "alerts")
    new_alerts = _reconcile_alert_rows(t, store, result)
    written = store.commit(append={"alerts": new_alerts}, replace={"reconciliations": result})
    return _read_back(store, written, "reconciliations", result)


def _reconcile_alert_rows(t: Tables, store: TableStore, reconciled: DataFrame) -> DataFrame:
    found = S.reconcile_alerts(reconciled, t.products, NOW)
    base = max_id(_current(store, t, "alerts"), "alert_id")
    return S.numbered_alerts(found, ["count_id"], base).select(
        "alert_id", "product_id", "alert_type", "severity", "message", "recommended_action",
        F.lit(False).alias("is_resolved"), F.lit(None).cast("timestamp").alias("resolved_at"),
        F.lit(None).cast("string").alias("resolved_by"), "created_at")


def reconcile_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    t, _ = _open(spark, data_dir)
    return S.reconcile_alerts(S.reconcile_counts(t.products, t.inventory, t.stock_counts), t.products, NOW)


def seasonal_reorder_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """This month's review, written as a new version of the policies."""
    t, store = _open(spark, data_dir, "seasonal_reorder_update")
    result = seasonal.seasonal_reorder_update(t.reorder_points, t.products, AS_OF)
    written = store.commit(replace={"reorder_points": result})
    return _read_back(store, written, "reorder_points", result)


REPLAY_DATES = [dt.date(2025, m, 1) for m in range(2, 13)] + [dt.date(2026, 1, 1)]


def seasonal_reorder_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    t, _ = _open(spark, data_dir)
    return seasonal.seasonal_reorder_replay(t.reorder_points, t.products, REPLAY_DATES)


# --- alerts ----------------------------------------------------------------------------------

def active_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    t, _ = _open(spark, data_dir)
    return A.active_alerts(t.alerts, t.products, NOW)


def resolve_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the resolution requests and write the alerts as a new version."""
    t, store = _open(spark, data_dir, "resolve_alerts")
    result = A.resolve_alerts(t.alerts, t.alert_resolutions)
    written = store.commit(replace={"alerts": result})
    return _read_back(store, written, "alerts", result)


def alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t, _ = _open(spark, data_dir)
    return A.alert_summary(t.alerts)


def product_alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t, _ = _open(spark, data_dir)
    return A.product_alert_summary(t.alerts, t.products)


def latest_alert_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    t, _ = _open(spark, data_dir)
    return A.latest_alert_by_type(t.alerts)


def recent_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    t, _ = _open(spark, data_dir)
    return A.recent_alerts(t.alerts, 10)


def next_unresolved_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    t, _ = _open(spark, data_dir)
    return A.next_unresolved_alert(t.alerts)


def alert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated alerts grouped into incidents, so that each problem is seen once."""
    t, _ = _open(spark, data_dir)
    return incidents.alert_incidents(t.alerts)


def purge_latest_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the top 20 alert ids and write the remaining alerts as a new version."""
    t, store = _open(spark, data_dir, "purge_latest_alerts")
    result = A.purge_latest_alerts(t.alerts, 20)
    written = store.commit(replace={"alerts": result})
    return _read_back(store, written, "alerts", result)


# --- change feed and per-write rules ---------------------------------------------------------

def stock_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    t, _ = _open(spark, data_dir)
    return _feed(t)


def apply_stock_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the whole update feed and write the snapshot as a new inventory version."""
    t, store = _open(spark, data_dir, "apply_stock_updates")
    result = changes.apply_stock_updates(t.inventory, t.stock_updates)
    written = store.commit(replace={"inventory": result})
    return _read_back(store, written, "inventory", result)


def inventory_at_seq(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot right after the last update written before the new year (by seq)."""
    t, _ = _open(spark, data_dir)
    upto = t.stock_updates.where(F.col("changed_at") < F.lit(YEAR_END)).agg(F.max("seq")).first()[0]
    return changes.inventory_at_seq(t.inventory, t.stock_updates, int(upto) if upto is not None else -1)


def validate_stock_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the update feed and quarantine the updates that would not apply."""
    t, store = _open(spark, data_dir, "validate_stock_updates")
    result = changes.validate_stock_updates(t.stock_updates, t.inventory)
    rejected = changes.rejected_updates(t.stock_updates, result)
    written = store.commit(replace={"update_checks": result, "quarantine_stock_updates": rejected})
    return _read_back(store, written, "update_checks", result)


def late_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Updates delivered after a later one of the same batch; rows arrive in the order of the feed's files."""
    t, _ = _open(spark, data_dir)
    columns = schemas.column_names("stock_updates")
    arrived = spark.read.schema(schemas.struct_type("stock_updates")).parquet(t.path("stock_updates"))
    return changes.late_updates(t.inventory, arrived.select(*columns, arrival()))


def low_stock_on_update(spark: SparkSession, data_dir: str) -> DataFrame:
    t, _ = _open(spark, data_dir)
    return C.low_stock_on_update(_feed(t), t.products, t.reorder_points)


def out_of_stock_on_update(spark: SparkSession, data_dir: str) -> DataFrame:
    t, _ = _open(spark, data_dir)
    return C.out_of_stock_on_update(_feed(t), t.products)


def count_discrepancies(spark: SparkSession, data_dir: str) -> DataFrame:
    t, _ = _open(spark, data_dir)
    return C.count_discrepancies(_feed(t), t.products)


def transaction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    t, _ = _open(spark, data_dir)
    return C.transaction_log(_feed(t))


def movement_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The movement log reconciled with the changes of the update feed."""
    t, _ = _open(spark, data_dir)
    return movements.movement_summary(t.transactions, C.transaction_log(_feed(t)))


def fifo_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """FIFO warnings; the change feed is checkpointed once, as the rule reads it three times."""
    t, _ = _open(spark, data_dir)
    checkpoint_root(spark)
    feed = _feed(t, with_links=True).checkpoint(eager=True)
    return C.fifo_violations(feed, t.inventory, t.products)


def low_stock_with_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    t, _ = _open(spark, data_dir)
    return backfill.low_stock_with_reviews(t.inventory, t.stock_updates, t.products, t.reorder_points,
                                           backfill.DEFAULT_REVIEW_DATES)


def health_check_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily checks for every day of the feed period, written partitioned by as_of."""
    t, store = _open(spark, data_dir, "health_check_backfill")
    dates = backfill.default_backfill_dates()
    result = backfill.health_check_backfill(t.inventory, t.stock_updates, t.products, t.reorder_points, dates)
    return store.replace_days("health_check_backfill", result, "as_of", dates).select(*result.columns)


# --- receipts and the period job -------------------------------------------------------------

def _accepted_receipts(t: Tables) -> tuple[DataFrame, DataFrame]:
    return receipts.split_receipts(t.stock_receipts, t.products)


def assign_receipt_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    t, _ = _open(spark, data_dir)
    accepted, _ = _accepted_receipts(t)
    return receipts.assign_receipt_ids(accepted, max_id(t.inventory, "inventory_id"))


def append_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert accepted receipts into inventory (a new version) and quarantine the rest."""
    t, store = _open(spark, data_dir, "append_receipts")
    accepted, rejected = _accepted_receipts(t)
    ids = receipts.assign_receipt_ids(accepted, max_id(t.inventory, "inventory_id"))
    rows = receipts.receipt_batches(accepted, ids)
    result = rows.select("seq", *schemas.INVENTORY_WITH_AVAILABLE)
    _extend(store, t, "inventory")
    written = store.commit(append={"inventory": rows.select(*schemas.INVENTORY_COLUMNS)},
                           replace={"received_batches": result, "quarantine_stock_receipts": rejected})
    return _read_back(store, written, "received_batches", result)


def expired_on_receipt(spark: SparkSession, data_dir: str) -> DataFrame:
    t, _ = _open(spark, data_dir)
    return receipts.expired_on_receipt(_accepted_receipts(t)[0], t.products)


def near_expiry_on_receipt(spark: SparkSession, data_dir: str) -> DataFrame:
    t, _ = _open(spark, data_dir)
    return receipts.near_expiry_on_receipt(_accepted_receipts(t)[0], t.products)


def process_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the period's receipts and updates; write inventory, alerts and movements together."""
    t, store = _open(spark, data_dir, "process_changes")
    effect = run_period(_core(t), t.stock_updates, t.stock_receipts)
    _extend(store, t, "alerts", "transactions")
    written = store.commit(
        replace={"inventory": effect.inventory, "raised_alerts": effect.raised,
                 "quarantine_stock_receipts": effect.rejected_receipts,
                 "quarantine_stock_updates": effect.rejected_updates},
        append={"alerts": effect.alerts, "transactions": effect.transactions})
    return _read_back(store, written, "raised_alerts", effect.raised)


def period_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close the period; write inventory, movements, policies and alerts together."""
    t, store = _open(spark, data_dir, "period_close")
    closed = close_period(_core(t), t.stock_updates, t.stock_receipts, t.stock_counts, t.alert_resolutions, AS_OF)
    _extend(store, t, "transactions")
    written = store.commit(
        replace={"closed_alerts": closed.alerts, "alerts": closed.alerts.select(*schemas.column_names("alerts")),
                 "inventory": closed.inventory, "reorder_points": closed.reorder_points,
                 "quarantine_stock_receipts": closed.effect.rejected_receipts,
                 "quarantine_stock_updates": closed.effect.rejected_updates},
        append={"transactions": closed.effect.transactions})
    return _read_back(store, written, "closed_alerts", closed.alerts)


def _inventory_feed(t: Tables) -> DataFrame:
    received, _ = received_batches(t.stock_receipts, t.products, max_id(t.inventory, "inventory_id"))
    return period_feed(t.inventory, t.stock_updates, received).select(*INVENTORY_FEED_COLUMNS)


def inventory_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every insert and update of a stock batch in the period, with its values before and after."""
    t, _ = _open(spark, data_dir)
    return _inventory_feed(t)


def shortage_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often, how long and how badly each product ran short during the period."""
    t, _ = _open(spark, data_dir)
    checkpoint_root(spark)
    changed = _inventory_feed(t).checkpoint()  # its steps are scanned several times
    return incidents.shortage_periods(changed, t.inventory, t.products, t.reorder_points)


# --- ingestion, integrity and upkeep ---------------------------------------------------------

def _ingest_all(t: Tables):
    products, rejected_products = ingest.ingest_products(t.products)
    inventory, rejected_inventory = ingest.ingest_inventory(t.inventory, products)
    return products, rejected_products, inventory, rejected_inventory


def ingest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    t, store = _open(spark, data_dir, "ingest_products")
    accepted, rejected = ingest.ingest_products(t.products)
    written = store.commit(replace={"clean_products": accepted, "quarantine_products": rejected})
    return _read_back(store, written, "clean_products", accepted)


def seed_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set up new products and reorder_points tables from the given ones, and quarantine what they can't take."""
    t, store = _open(spark, data_dir, "seed_catalogue")
    seeded = inserts.seed_catalogue(t.products, t.reorder_points, NOW)
    listing = seeded.listing()
    written = store.commit(replace={
        "products": seeded.products.select(*schemas.column_names("products")), "reorder_points": seeded.policies, "seeded_products": listing,
        "quarantine_products": seeded.rejected_products, "quarantine_reorder_points": seeded.rejected_policies})
    return _read_back(store, written, "seeded_products", listing)


def ingest_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    t, store = _open(spark, data_dir, "ingest_inventory")
    products, _, accepted, rejected = _ingest_all(t)
    written = store.commit(replace={"clean_inventory": accepted, "quarantine_inventory": rejected})
    return _read_back(store, written, "clean_inventory", accepted)


def ingest_reorder_points(spark: SparkSession, data_dir: str) -> DataFrame:
    t, store = _open(spark, data_dir, "ingest_reorder_points")
    products, _ = ingest.ingest_products(t.products)
    accepted, rejected = ingest.ingest_reorder_points(t.reorder_points, products)
    written = store.commit(replace={"clean_reorder_points": accepted, "quarantine_reorder_points": rejected})
    return _read_back(store, written, "clean_reorder_points", accepted)


def ingest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    t, store = _open(spark, data_dir, "ingest_transactions")
    products, _, inventory, _ = _ingest_all(t)
    accepted, rejected = ingest.ingest_transactions(t.transactions, products, inventory)
    # Rows of a date come together, so its folder gets few files; a very large date is split over tasks.
    dated = accepted.withColumn("created_date", F.to_date("created_at")).hint("rebalance", "created_date")
    written = store.commit(replace={"clean_transactions": dated, "quarantine_transactions": rejected},
                           partition_by={"clean_transactions": ["created_date"]})
    return store.spark.read.parquet(written["clean_transactions"]).select(*accepted.columns)


def ingest_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    t, store = _open(spark, data_dir, "ingest_alerts")
    products, _ = ingest.ingest_products(t.products)
    accepted, rejected = ingest.ingest_alerts(t.alerts, products)
    written = store.commit(replace={"clean_alerts": accepted, "quarantine_alerts": rejected})
    return _read_back(store, written, "clean_alerts", accepted)


def domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    t, _ = _open(spark, data_dir)
    return integrity.domain_violations(_core(t))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    t, _ = _open(spark, data_dir)
    return integrity.duplicate_keys(_core(t))


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    t, _ = _open(spark, data_dir)
    return integrity.orphan_rows(_core(t))


def table_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t, _ = _open(spark, data_dir)
    return integrity.table_integrity_report(_core(t))


def _every_referenced_product(t: Tables) -> DataFrame:
    """Every product id the products and inventory tables name (orphan ids included)."""
    return t.products.select("product_id").unionByName(t.inventory.select("product_id")).where(
        F.col("product_id").isNotNull()).distinct()


def delete_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decommission every referenced product that the movement log allows; write new versions."""
    t, store = _open(spark, data_dir, "delete_products")
    checkpoint_root(spark)
    outcome, remaining = maintenance.delete_products(_core(t), _every_referenced_product(t))
    written = store.commit(replace={**remaining, "deletions": outcome})
    return _read_back(store, written, "deletions", outcome)


def merge_duplicate_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold products with the same SKU into one; write all tables that name them together."""
    t, store = _open(spark, data_dir, "merge_duplicate_products")
    checkpoint_root(spark)
    merged = merging.merge_duplicate_products({name: getattr(t, name) for name in ["products", *merging.DEPENDENT_TABLES]})
    written = store.commit(replace={**merged.tables, "merged_products": merged.moved})
    return _read_back(store, written, "merged_products", merged.moved)


def product_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every batch of the products that have an open alert."""
    t, _ = _open(spark, data_dir)
    open_products = t.alerts.where(F.col("is_resolved") == F.lit(False)).select("product_id")
    return t.inventory.join(open_products.distinct(), "product_id", "left_semi").select(*schemas.INVENTORY_COLUMNS)
