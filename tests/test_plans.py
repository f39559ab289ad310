"""Plan checks: batch jobs stay in the JVM, join on keys, and push filters to the scan."""

from __future__ import annotations

import pytest

from stockwatch import jobs

BATCH_JOBS = ["stock_position", "low_stock_alerts", "near_expiry_alerts", "expired_alerts", "overstock_alerts",
              "reconcile_counts", "active_alerts", "alert_summary", "product_alert_summary", "latest_alert_by_type",
              "stock_change_feed", "low_stock_on_update", "transaction_log", "fifo_violations", "domain_violations",
              "duplicate_keys", "orphan_rows", "validate_stock_updates", "seasonal_reorder_replay"]
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct",
             "BroadcastNestedLoopJoin"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_or_cross_products(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir))
    for op in FORBIDDEN:
        assert op not in plan, f"{name}: {op}"


def test_expiry_filter_reaches_the_scan(spark, data_dir):
    plan = _plan(jobs.near_expiry_alerts(spark, data_dir))
    pushed = [part for part in plan.split("PushedFilters: ")[1:] if "expiry_date" in part.split("]")[0]]
    assert pushed and "GreaterThan(quantity,0)" in pushed[0] and "GreaterThanOrEqual(expiry_" in pushed[0]


def test_scan_reads_only_needed_columns(spark, data_dir):
    plan = _plan(jobs.stock_position(spark, data_dir))
    assert "warehouse_location" not in plan and "batch_number" not in plan
