"""Incidents, shortage periods and merged products, by hand and against plain Python."""

from __future__ import annotations

import os
from decimal import Decimal

from conftest import data_root
from rows import batch, collect, policy, product, table, update
from stockwatch import jobs
from stockwatch.operators import merging
from stockwatch.operators.snapshot import low_stock_alerts


def _alert(i, at, resolved=None, until=None, severity="INFO", kind="EXPIRY"):
    return {"alert_id": i, "product_id": 1, "alert_type": kind, "severity": severity, "message": "m", "is_resolved": resolved,
            "resolved_at": until, "created_at": at}


def _walk(feed, opening, limits):
    """Periods of each product, by going through its writes one after another."""
    found = []
    for product_id, limit in limits.items():
        steps = {}
        for r in feed:
            if r.product_id == product_id:
                units = lambda status, q, reserved: q - reserved if status == "AVAILABLE" and None not in (q, reserved) else 0
                change, at = steps.get(r.seq, (0, r.changed_at))
                steps[r.seq] = (change + units(r.new_status, r.new_quantity, r.new_reserved_quantity)
                                - units(r.old_status, r.old_quantity, r.old_reserved_quantity), max(at, r.changed_at))
        total, latest, current = opening[product_id], None, None
        if total < limit:
            current = [product_id, None, None, None, None, total]
        for seq, (change, at) in sorted(steps.items()):
            total, latest = total + change, max(latest or at, at)
            if total < limit:
                current = current or [product_id, seq, None, latest, None, total]
                current[5] = min(current[5], total)
            elif current:
                current[2], current[4] = seq, latest
                found.append(tuple(current))
                current = None
        if current:
            found.append(tuple(current))
    return found


def test_merged_products_keep_all_their_rows(spark):
    rows = {name: [] for name in merging.DEPENDENT_TABLES}
    rows["products"] = [product(i, unit_price=Decimal(1), sku=sku) for i, sku in [(2, "a"), (3, " A "), (4, "b"), (5, None), (6, None), (7, " "), (8, " ")]]
    rows["products"] += [product(1, sku="A"), product(10, sku="c"), product(9, sku="C")]  # without a price, so not valid
    rows["inventory"] = [batch(1, 1, 5), batch(2, 3, 5), batch(3, 3, 5), batch(4, 99, 5)]
    rows["reorder_points"] = [policy(1, 2, 5), policy(2, 3, 5)]
    rows["transactions"] = [{"transaction_id": 1, "product_id": 3}] * 2 + [{"transaction_id": 2, "product_id": 4}]
    rows["stock_updates"] = [update(1, product_id=10, batch_number="x")] * 2 + [update(2, 4)]
    rows["stock_counts"] = [{"count_id": 1, "product_id": 10}]
    tables = {name: table(spark, name, given) for name, given in rows.items()}
    merged = merging.merge_duplicate_products(tables)
    assert [tuple(r) for r in merged.moved.orderBy("product_id").collect()] == [(1, 2, 1, 0, 0, 0, 0), (3, 2, 2, 1, 1, 0, 0), (10, 9, 0, 0, 0, 0, 2)]
    assert collect(merged.tables["products"], "product_id") == [(i,) for i in (2, 4, 5, 6, 7, 8, 9)]
    assert collect(merged.tables["inventory"], "inventory_id", "product_id") == [(1, 2), (2, 2), (3, 2), (4, 99)]
    assert all(merged.tables[name].count() == len(given) and merged.tables[name].columns == tables[name].columns
               for name, given in rows.items() if name != "products")
    assert merging.merge_duplicate_products(merged.tables).moved.count() == 0


def test_a_second_merge_of_the_stored_tables_finds_nothing(spark, tmp_path):
    data_dir = os.path.join(data_root(), "sf0.01")  # the smallest folder has no repeated SKU
    settings = {"spark.stockwatch.warehouse": str(tmp_path), "spark.stockwatch.continue": "true"}
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        moved = jobs.merge_duplicate_products(spark, data_dir).count()
        assert moved > 0 and jobs.merge_duplicate_products(spark, data_dir).count() == 0
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
