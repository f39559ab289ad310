"""Runnable streaming jobs: read a data folder's feeds as streams, run until caught up, return results.

Each job runs with an `availableNow` trigger: it processes whatever has arrived and stops,
which suits scheduled runs and catch-up after an outage; a long-running deployment uses the same
query with a processing-time trigger. Outputs live in the versioned store and stream checkpoints
beside them (or under `spark.sql.streaming.checkpointLocation` when the session names one), in
folders named for the data folder, so a rerun resumes where the last run stopped without losing
or repeating rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwatch import schemas
from stockwatch.jobs import CONTINUE_CONF
from stockwatch.operators import alerts as A
from stockwatch.operators import change_rules as C
from stockwatch.operators import changes, receipts
from stockwatch.operators import snapshot as S
from stockwatch.operators.ids import max_id
from stockwatch.plans import backfill
from stockwatch.plans.process_changes import process_changes as run_period
from stockwatch.session import prepare
from stockwatch.sources.store import TableStore, checkpoint_root, input_key, warehouse_root
from stockwatch.sources.tables import Tables, stream_table
from stockwatch.streaming.current import keep_current, most_targets, nth_target, numbered

STATE_VERSION = "v3"


class StreamRun:
    """Where one streaming job of one data folder keeps its checkpoint and outputs."""

    def __init__(self, spark: SparkSession, data_dir: str, name: str, max_files: int | None = None):
        prepare(spark)
        self.spark = spark
        self.tables = Tables(spark, data_dir)
        key = input_key(data_dir)
        shared = spark.conf.get(CONTINUE_CONF, "false").lower() == "true"  # then other jobs read what the stream stores
        self.store = TableStore(spark, f"{warehouse_root(spark)}/{key}/{'current' if shared else f'stream_{name}'}")
        self.out = self.store.folder(f"streams/{name}-{STATE_VERSION}")
        shared = spark.conf.get("spark.sql.streaming.checkpointLocation", None)
        self.checkpoint = (f"{shared.rstrip('/')}/stockwatch/{key}/{name}-{STATE_VERSION}" if shared
                           else self.store.folder(f"_stream_checkpoints/{name}-{STATE_VERSION}"))
        checkpoint_root(spark)
        self.max_files = max_files

    def stream(self, table: str, with_arrival: bool = False) -> DataFrame:
        return stream_table(self.spark, table, self.tables.path(table), self.max_files, with_arrival)

    def joins(self, table: str) -> None:
        """Let the stream's rows be stored as parts of a core table, beside those it has already."""
        self.store.register(table, self.tables.path(table))

    def to_files(self, df: DataFrame, sub: str = "rows") -> str:
        """Append a stream to a Parquet file sink (exactly-once through the sink's own log)."""
        path = f"{self.out}/{sub}"
        (df.writeStream.format("parquet").option("checkpointLocation", f"{self.checkpoint}/{sub}")
         .outputMode("append").trigger(availableNow=True).start(path).awaitTermination())
        return path

    def each_batch(self, df: DataFrame, fn, mode: str = "append", sub: str = "batches") -> None:
        (df.writeStream.foreachBatch(fn).option("checkpointLocation", f"{self.checkpoint}/{sub}")
         .outputMode(mode).trigger(availableNow=True).start().awaitTermination())

    def read(self, path: str, schema) -> DataFrame:
        """Stored rows in the columns of `schema`, without the number of the micro-batch that brought them."""
        return self.spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def _feed(inventory: DataFrame, updates: DataFrame, with_links: bool = False) -> DataFrame:
    return changes.change_feed(inventory, updates.drop("arrival"), with_links=with_links)


def stream_change_feed(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """The change feed kept up to date as updates stream in.

    Updates that arrived after a higher seq of the same batch are stored as `late_updates`.
    """
    run = StreamRun(spark, data_dir, "change_feed", max_files)

    def late(inventory: DataFrame, updates: DataFrame, _) -> DataFrame:
        return changes.late_updates(inventory, updates).join(inventory.select("inventory_id", "product_id"), "inventory_id")

    return keep_current(run, {"change_feed": lambda inventory, updates, _: _feed(inventory, updates), "late_updates": late})["change_feed"]


def stream_update_alerts(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Low-stock, out-of-stock and count-discrepancy alerts as updates stream in, stored in the alerts table."""
    run = StreamRun(spark, data_dir, "update_alerts", max_files)
    t = run.tables
    run.joins("alerts")
    last_id, most = max_id(t.alerts, "alert_id"), most_targets(t.inventory)
    rules = {"low_stock": lambda feed: C.low_stock_on_update(feed, t.products, t.reorder_points),
             "out_of_stock": lambda feed: C.out_of_stock_on_update(feed, t.products),
             "discrepancy": lambda feed: C.count_discrepancies(feed, t.products)}

    def raised(inventory: DataFrame, updates: DataFrame, _) -> DataFrame:
        feed = _feed(inventory, updates).checkpoint()
        alerts = None
        for rank, (name, rule) in enumerate(rules.items()):
            rows = rule(feed).withColumns({"rule": F.lit(name), "_rank": F.lit(rank)})
            alerts = rows if alerts is None else alerts.unionByName(rows)
        found = alerts.join(nth_target(feed), ["seq", "inventory_id"]).withColumn("created_at", F.col("changed_at"))
        return numbered(run, found, "alerts", most, last_id, F.col("_rank"), len(rules)).drop("_rank")

    return keep_current(run, {"alerts/updates": raised})["alerts/updates"].select(
        "seq", "inventory_id", "rule", "product_id", "changed_at", "alert_type", "severity", "message", "recommended_action")


def stream_transaction_log(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Movements as updates stream in, stored in the movement log."""
    run = StreamRun(spark, data_dir, "transaction_log", max_files)
    run.joins("transactions")
    last_id, most = max_id(run.tables.transactions, "transaction_id"), most_targets(run.tables.inventory)

    def logged(inventory: DataFrame, updates: DataFrame, _) -> DataFrame:
        feed = _feed(inventory, updates).checkpoint()
        return numbered(run, C.transaction_log(feed).join(nth_target(feed), ["seq", "inventory_id"]), "transactions", most, last_id)

    return keep_current(run, {"transactions/updates": logged})["transactions/updates"].select(
        "seq", *[c for c in schemas.column_names("transactions") if c != "transaction_id"])


#: The first day on which stock is watched as it changes: the feed's first.
FIRST_WATCHED_DAY = dt.date(2024, 11, 1)


def stream_health_check(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """The daily health check kept current: an alert is stored as soon as a day's stock meets a rule."""
    run = StreamRun(spark, data_dir, "health_check", max_files)
    t, dates = run.tables, backfill.default_backfill_dates(FIRST_WATCHED_DAY)

    def check(inventory: DataFrame, updates: DataFrame, products: DataFrame) -> DataFrame:
        named = t.products.join(products, "product_id", "left_semi")
        return backfill.continuous_health_check(inventory, updates.drop("arrival"), named, t.reorder_points, dates)

    return keep_current(run, {"health_check": check}, from_start=True)["health_check"]


def stream_fifo_violations(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """FIFO warnings as updates stream in, each pick judged against its product's batches just before it."""
    run = StreamRun(spark, data_dir, "fifo_violations", max_files)

    def violations(inventory: DataFrame, updates: DataFrame, _) -> DataFrame:
        return C.fifo_violations(_feed(inventory, updates, with_links=True).checkpoint(), inventory, run.tables.products)

    return keep_current(run, {"fifo_violations": violations})["fifo_violations"]


def stream_receipt_alerts(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Expired and near-expiry alerts as receipts stream in (each judged on its own day)."""
    run = StreamRun(spark, data_dir, "receipt_alerts", max_files)
    t = run.tables
    accepted, _ = receipts.split_receipts(run.stream("stock_receipts"), t.products)
    rows = receipts.receipt_expiry_alerts(accepted, t.products)
    path = run.to_files(rows)
    return run.read(path, rows.schema)


def stream_alert_summary(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Running counts per alert type and severity; each micro-batch writes the full, current table."""
    run = StreamRun(spark, data_dir, "alert_summary", max_files)
    alerts = run.stream("alerts")
    counts = (alerts.groupBy(F.upper(F.trim("alert_type")).alias("alert_type"),
                             F.upper(F.trim("severity")).alias("severity"))
              .agg(F.count(F.lit(1)).alias("count"),
                   F.sum(F.when(F.col("is_resolved") == F.lit(False), 1).otherwise(0)).cast("long").alias("unresolved")))
    folder = f"{run.out}/summary"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")

    run.each_batch(counts, write, mode="complete")
    done = [int(p.split("=")[1]) for p in run.store._fs.list_names(folder) if p.startswith("batch_id=")]
    if not done:
        return spark.createDataFrame([], counts.schema)
    return run.read(f"{folder}/batch_id={max(done)}", counts.schema)


def stream_resolve_alerts(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Resolution requests applied as they stream in; each micro-batch writes a new alerts version."""
    run = StreamRun(spark, data_dir, "resolve_alerts", max_files)
    t = run.tables
    winners = (run.stream("alert_resolutions").where(F.col("alert_id").isNotNull())
               .groupBy("alert_id").agg(F.max(F.struct("seq", "resolved_at", "resolved_by")).alias("_w"))
               .select("alert_id", "_w.seq", "_w.resolved_at", "_w.resolved_by"))
    folder = f"{run.out}/winners"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")
        run.store.commit(replace={"alerts": A.resolve_alerts(t.alerts, run.read(folder, batch.schema))})

    run.each_batch(winners, write, mode="update")
    current = run.store.read("alerts", schemas.struct_type("alerts"))
    return current if current is not None else t.alerts


def stream_reconcile_counts(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Stock-take results reconciled as they stream in; discrepancy alerts appended per micro-batch."""
    run = StreamRun(spark, data_dir, "reconcile_counts", max_files)
    t = run.tables
    run.joins("alerts")
    reconciled = S.reconcile_counts(t.products, t.inventory, run.stream("stock_counts"))
    last_id = max_id(t.alerts, "alert_id")
    folder = f"{run.out}/reconciled"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")
        found = S.reconcile_alerts(run.read(f"{folder}/batch_id={batch_id}", batch.schema), t.products, S.midnight(S.DEFAULT_AS_OF))
        given = {"alert_id": F.lit(last_id) + F.col("count_id"), "is_resolved": F.lit(False)}
        alerts = found.select(*[(F.col(c) if c in found.columns else given.get(c, F.lit(None))).cast(kind).alias(c) for c, kind in schemas.columns("alerts")])
        run.store.commit(parts={"alerts/counts": (alerts.withColumn("part", F.lit(batch_id)), "part", [batch_id])})

    run.each_batch(reconciled, write)
    return run.read(folder, reconciled.schema)


def _writes(updates: DataFrame, receipts_stream: DataFrame) -> DataFrame:
    """Updates and receipts as one stream of writes in a shared shape (`kind` U or R)."""
    upd_cols = schemas.column_names("stock_updates")
    rec_cols = schemas.column_names("stock_receipts")
    rec_prefixed = {c: f"r_{c}" for c in rec_cols if c not in ("seq", "changed_at")}
    upd = updates.select(F.lit("U").alias("kind"), *upd_cols,
                         *[F.lit(None).cast(receipts_stream.schema[c].dataType).alias(p) for c, p in rec_prefixed.items()])
    rec = receipts_stream.select(F.lit("R").alias("kind"), "seq", "changed_at",
                                 *[F.lit(None).cast(updates.schema[c].dataType).alias(c)
                                   for c in upd_cols if c not in ("seq", "changed_at")],
                                 *[F.col(c).alias(p) for c, p in rec_prefixed.items()])
    return upd.unionByName(rec)


def stream_process_changes(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Receipts and updates as streams; each micro-batch commits inventory, alerts and movements together.

    Every micro-batch first stores its raw writes under its own batch id (a retry overwrites
    them), then replays the starting tables with all writes received so far in seq order, so
    late rows land in their place; the three outputs and the raised alerts become visible in one
    commit.
    """
    run = StreamRun(spark, data_dir, "process_changes", max_files)
    t = run.tables
    writes = _writes(run.stream("stock_updates"), run.stream("stock_receipts"))
    folder = f"{run.out}/received"
    upd_cols = schemas.column_names("stock_updates")
    rec_cols = schemas.column_names("stock_receipts")
    core = {name: getattr(t, name) for name in schemas.CORE_TABLES}

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")
        received = spark.read.schema(batch.schema).parquet(folder)
        updates = received.where(F.col("kind") == "U").select(*upd_cols).dropDuplicates(["seq"])
        got = received.where(F.col("kind") == "R").select(
            "seq", "changed_at", *[F.col(f"r_{c}").alias(c) for c in rec_cols if c not in ("seq", "changed_at")])
        effect = run_period(core, updates, got.dropDuplicates(["seq"]))
        run.store.commit(replace={
            "inventory": effect.inventory, "raised_alerts": effect.raised,
            "alerts": core["alerts"].unionByName(effect.alerts),
            "transactions": core["transactions"].unionByName(effect.transactions),
            "quarantine_stock_receipts": effect.rejected_receipts,
            "quarantine_stock_updates": effect.rejected_updates})

    run.each_batch(writes, write)
    raised = run.store.read("raised_alerts")
    if raised is None:
        return spark.createDataFrame([], "seq BIGINT, inventory_id BIGINT, product_id BIGINT, rule STRING, "
                                         "alert_id BIGINT, alert_type STRING, severity STRING, message STRING, "
                                         "recommended_action STRING, created_at TIMESTAMP, is_resolved BOOLEAN")
    return raised
