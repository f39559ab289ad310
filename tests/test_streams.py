"""Streaming jobs end with the same rows as their batch twins, whatever the micro-batch split.

The update feed is cut into several files in an order different from seq order, with some rows
delivered twice, and read one file per micro-batch; a second run after more files arrive
checks resuming from the checkpoint.
"""

from __future__ import annotations

import os
import shutil

import pytest

from compare import diff
from pyspark.sql import functions as F
from rows import D, batch, product, table, update
from stockwatch import jobs, schemas
from stockwatch.sources.store import TableStore, input_key
from stockwatch.sources.tables import Tables, read_table
from stockwatch.streaming import jobs as stream_jobs

TABLES = ["products", "inventory", "reorder_points", "transactions", "alerts", "stock_updates", "stock_receipts",
          "stock_counts", "alert_resolutions"]
STREAMED = {"stock_updates", "stock_receipts", "alerts", "alert_resolutions", "stock_counts"}


def _split_copy(spark, data_dir: str, target: str, parts: int, only_first: int | None = None) -> None:
    """Copy the tables; streamed tables become folders of files that each hold every n-th key.

    Each file spans the whole key range, so later files bring rows older than ones already
    read (late rows); the last file of the update feed repeats rows already delivered.
    """
    from pyspark.sql import functions as F

    for name in TABLES:
        src = os.path.join(data_dir, f"{name}.parquet")
        dst = os.path.join(target, f"{name}.parquet")
        if name not in STREAMED:
            if not os.path.exists(dst):
                shutil.copy(src, dst)
            continue
        df = read_table(spark, data_dir, name)
        key = F.col(schemas.column_names(name)[0])
        blocks = [df.where(F.pmod(F.xxhash64(key), F.lit(parts)) == i) for i in range(parts)]
        if name == "stock_updates":
            blocks.append(df.where(F.pmod(F.xxhash64(key), F.lit(7)) == 0))
        os.makedirs(dst, exist_ok=True)
        for i, block in enumerate(blocks):
            if only_first is not None and i >= only_first:
                break
            path = os.path.join(dst, f"part-{i:03d}.parquet")
            if os.path.exists(path):
                continue
            staging = os.path.join(target, f"staging-{name}-{i}")
            block.coalesce(1).write.parquet(staging)
            produced = [f for f in os.listdir(staging) if f.endswith(".parquet")][0]
            os.rename(os.path.join(staging, produced), path)


PAIRS = [
    ("stream_change_feed", "stock_change_feed"),
    ("stream_transaction_log", "transaction_log"),
    ("stream_fifo_violations", "fifo_violations"),
    ("stream_update_alerts", None),
    ("stream_receipt_alerts", None),
    ("stream_alert_summary", "alert_summary"),
    ("stream_resolve_alerts", "resolve_alerts"),
    ("stream_reconcile_counts", "reconcile_counts"),
]


def _update_alerts_batch(spark, data_dir):
    from pyspark.sql import functions as F

    parts = [(jobs.low_stock_on_update, "low_stock"), (jobs.out_of_stock_on_update, "out_of_stock"),
             (jobs.count_discrepancies, "discrepancy")]
    out = None
    for fn, rule in parts:
        df = fn(spark, data_dir).select("seq", "inventory_id", F.lit(rule).alias("rule"), "product_id", "changed_at",
                                        "alert_type", "severity", "message", "recommended_action")
        out = df if out is None else out.unionByName(df)
    return out


def test_stream_process_changes_equals_batch(spark, data_dir, scratch_dir):
    _split_copy(spark, data_dir, scratch_dir, parts=3)
    got = stream_jobs.stream_process_changes(spark, scratch_dir, max_files=2).drop("alert_id").toPandas()
    want = jobs.process_changes(spark, data_dir).drop("alert_id").toPandas()
    assert diff(got, want) is None


def test_late_rows_are_reported(spark, data_dir, scratch_dir):
    _split_copy(spark, data_dir, scratch_dir, parts=4)
    assert jobs.late_updates(spark, scratch_dir).count() > 0


def test_older_stock_from_an_earlier_micro_batch_still_counts(spark, data_dir, scratch_dir):
    tables = {"products": [product(9)], "inventory": [batch(1, 9, 50, made=D(2024, 1, 1)), batch(2, 9, 50, made=D(2024, 5, 1), expiry=D(2026, 1, 1))]}
    for name, rows in tables.items():
        table(spark, name, rows).write.parquet(f"{scratch_dir}/{name}.parquet")
    feed = f"{scratch_dir}/stock_updates.parquet"
    table(spark, "stock_updates", [update(3, 1, quantity_delta=-1)]).coalesce(1).write.parquet(feed)
    assert stream_jobs.stream_fifo_violations(spark, scratch_dir).count() == 0
    table(spark, "stock_updates", [update(5, 2, quantity_delta=-5)]).coalesce(1).write.mode("append").parquet(feed)
    assert [r.seq for r in stream_jobs.stream_fifo_violations(spark, scratch_dir).collect()] == [5]


def test_stream_rows_reach_the_stored_tables(spark, data_dir, scratch_dir):
    """Alerts and movements of streams stand beside the given ones, once each, and stay resolved."""
    spark.conf.set("spark.stockwatch.warehouse", f"{scratch_dir}/warehouse")
    spark.conf.set(jobs.CONTINUE_CONF, "true")
    try:
        given = Tables(spark, data_dir)
        _split_copy(spark, data_dir, scratch_dir, parts=2, only_first=1)
        before = jobs.active_alerts(spark, scratch_dir).count()
        stream_jobs.stream_update_alerts(spark, scratch_dir)
        assert jobs.active_alerts(spark, scratch_dir).count() > before
        store = TableStore(spark, f"{scratch_dir}/warehouse/{input_key(scratch_dir)}/current")
        everything = store.read("alerts", schemas.struct_type("alerts"))
        store.commit(replace={"alerts": everything.withColumn("is_resolved", F.lit(True))})
        _split_copy(spark, data_dir, scratch_dir, parts=2)
        stream_jobs.stream_update_alerts(spark, scratch_dir)
        stream_jobs.stream_transaction_log(spark, scratch_dir)
        after = store.read("alerts", schemas.struct_type("alerts"))
        assert after.count() == after.select("alert_id").distinct().count() > everything.count() == after.where("is_resolved").count()
        moved = store.read("transactions", schemas.struct_type("transactions")).distinct()
        assert moved.count() == given.transactions.distinct().count() + jobs.transaction_log(spark, data_dir).count()
    finally:
        spark.conf.unset(jobs.CONTINUE_CONF)
        spark.conf.unset("spark.stockwatch.warehouse")


def test_late_updates_do_not_depend_on_the_split(spark, data_dir, scratch_dir):
    found = []
    _split_copy(spark, data_dir, scratch_dir, parts=3)
    for max_files in (1, 9):
        spark.conf.set("spark.stockwatch.warehouse", f"{scratch_dir}/warehouse-{max_files}")
        stream_jobs.stream_change_feed(spark, scratch_dir, max_files=max_files)
        store = TableStore(spark, f"{scratch_dir}/warehouse-{max_files}/{input_key(scratch_dir)}/stream_change_feed")
        found.append(sorted(map(tuple, store.read("late_updates").select("seq", "inventory_id").collect())))
    spark.conf.unset("spark.stockwatch.warehouse")
    want = sorted(map(tuple, jobs.late_updates(spark, scratch_dir).select("seq", "inventory_id").collect()))
    assert found == [want, want] and want
