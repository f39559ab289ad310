"""Boundaries and deliberate quirks of the rules, on small tables built here."""

from __future__ import annotations

import datetime as dt
import random

from rows import D, batch, collect, policy, product, table, ts, update
from pyspark.sql import functions as F
from stockwatch import schemas
from stockwatch.operators import changes, maintenance
from stockwatch.operators import snapshot as S

AS_OF = D(2025, 2, 1)


def test_expiry_boundaries(spark):
    days = [-1, 0, 1, 60, 61, None]
    inv = table(spark, "inventory", [
        batch(i + 1, 1, 10, expiry=None if d is None else AS_OF + dt.timedelta(days=d)) for i, d in enumerate(days)])
    prods = table(spark, "products", [product(1)])
    near = collect(S.near_expiry_alerts(prods, inv, AS_OF), "inventory_id", "days_to_expiry")
    expired = collect(S.expired_alerts(prods, inv, AS_OF), "inventory_id")
    assert near == [(3, 1), (4, 60)]
    assert expired == [(1,)]


def test_low_stock_boundaries(spark):
    prods = table(spark, "products", [product(1), product(2), product(3)])
    inv = table(spark, "inventory", [batch(1, 1, 50), batch(2, 3, 1)])
    pols = table(spark, "reorder_points", [policy(1, 1, 50), policy(2, 2, 40)])
    got = collect(S.low_stock_alerts(prods, inv, pols), "product_id", "total_available", "recommended_action")
    assert got == [(2, 0, "Order 40 units immediately.")]


def test_overstock_only_in_cold_months(spark):
    prods = table(spark, "products", [product(1, season="SUMMER"), product(2, season=" summer ")])
    inv = table(spark, "inventory", [batch(1, 1, 100), batch(2, 2, 101)])
    pols = table(spark, "reorder_points", [policy(1, 1, 5, max_stock=100), policy(2, 2, 5, max_stock=100)])
    assert collect(S.overstock_alerts(prods, inv, pols, D(2025, 2, 10)), "product_id") == [(2,)]
    assert S.overstock_alerts(prods, inv, pols, D(2025, 3, 1)).count() == 0


def test_reconcile_gaps(spark):
    prods = table(spark, "products", [product(1)])
    inv = table(spark, "inventory", [batch(1, 1, 20)])
    counts = table(spark, "stock_counts", [
        {"count_id": 1, "product_id": 1, "physical_count": 15, "counted_at": ts(2025, 1, 5)},
        {"count_id": 2, "product_id": 1, "physical_count": 14, "counted_at": ts(2025, 1, 5)},
        {"count_id": 3, "product_id": 1, "physical_count": 26, "counted_at": ts(2025, 1, 5)},
        {"count_id": 4, "product_id": 1, "physical_count": None, "counted_at": ts(2025, 1, 5)},
        {"count_id": 5, "product_id": 99, "physical_count": 30, "counted_at": ts(2025, 1, 5)}])
    got = S.reconcile_counts(prods, inv, counts)
    assert collect(got, "count_id", "system_count", "difference", "status") == [
        (1, 20, 0, "RECONCILED"), (2, 20, 6, "DISCREPANCY_DETECTED"), (3, 20, -6, "DISCREPANCY_DETECTED"),
        (4, 20, 0, "RECONCILED"), (5, 0, -30, "DISCREPANCY_DETECTED")]
    assert collect(S.reconcile_alerts(got, prods), "count_id") == [(2,), (3,)]


def _feed(spark, inv_rows, upd_rows):
    inv = table(spark, "inventory", inv_rows)
    return inv, changes.change_feed(inv, table(spark, "stock_updates", upd_rows), with_links=True)


def test_feed_targets_names_dedupes_and_rejects_bad_status(spark):
    inv_rows = [batch(1, 1, 10, number="LOT-A"), batch(2, 1, 10, number=" lot-a "), batch(3, 1, 10, number="LOT-B")]
    upd_rows = [update(1, product_id=1, batch_number="Lot-A", quantity_delta=-2),
                update(1, product_id=1, batch_number="Lot-A", quantity_delta=-2),
                update(2, 3, set_status="LOST"), update(3, 99, set_quantity=1), update(4, 3, set_quantity=5,
                                                                                          quantity_delta=2)]
    inv, feed = _feed(spark, inv_rows, upd_rows)
    assert collect(feed, "seq", "inventory_id", "old_quantity", "new_quantity") == [
        (1, 1, 10, 8), (1, 2, 10, 8), (4, 3, 10, 7)]
    checks = changes.validate_stock_updates(table(spark, "stock_updates", upd_rows), inv)
    assert collect(checks, "seq", "deliveries", "matched_batches", "outcome") == [
        (1, 2, 2, "applied"), (2, 1, 1, "bad_status"), (3, 1, 0, "no_match"), (4, 1, 1, "applied")]


def test_feed_is_the_same_for_any_chunking(spark):
    inv = table(spark, "inventory", [batch(1, 1, 10), batch(2, 1, None)])
    rows = [update(s, 1 + s % 2, set_quantity=(s if s % 3 == 0 else None), quantity_delta=(-1 if s % 2 else 2),
                   set_reserved_quantity=(s % 4 if s % 5 == 0 else None)) for s in range(1, 40)]
    ups = table(spark, "stock_updates", rows)
    whole = collect(changes.change_feed(inv, ups), "seq", "inventory_id", "old_quantity", "new_quantity",
                    "new_reserved_quantity")
    for chunk in (1, 3, 7):
        assert collect(changes.change_feed(inv, ups, seqs_per_chunk=chunk), "seq", "inventory_id", "old_quantity",
                       "new_quantity", "new_reserved_quantity") == whole


def test_delete_products_blocks_referenced_ones(spark):
    tables = {
        "products": table(spark, "products", [product(1), product(2), product(3)]),
        "inventory": table(spark, "inventory", [batch(10, 1, 5), batch(20, 2, 5), batch(30, 3, 5)]),
        "reorder_points": table(spark, "reorder_points", [policy(1, 1, 5), policy(2, 2, 5)]),
        "alerts": table(spark, "alerts", [{"alert_id": 1, "product_id": 2, "alert_type": "EXPIRY",
                                           "severity": "WARNING", "message": "m"}]),
        "transactions": table(spark, "transactions", [
            {"transaction_id": 1, "product_id": 1, "inventory_id": 10, "transaction_type": "SOLD", "quantity": 1,
             "performed_by": "SYSTEM", "created_at": ts(2025, 1, 1)},
            {"transaction_id": 2, "product_id": 9, "inventory_id": 30, "transaction_type": "SOLD", "quantity": 1,
             "performed_by": "SYSTEM", "created_at": ts(2025, 1, 1)}]),
    }
    outcome, remaining = maintenance.delete_products(tables, maintenance.id_list(spark, [1, 2, 3, 4]))
    assert collect(outcome, "product_id", "outcome") == [(1, "blocked"), (2, "deleted"), (3, "blocked"),
                                                         (4, "unknown")]
    assert collect(remaining["products"], "product_id") == [(1,), (3,)]
    assert remaining["alerts"].count() == 0 and remaining["reorder_points"].count() == 1


def test_late_updates_are_those_behind_a_higher_seq(spark):
    rng = random.Random(3)
    arrived = [(rng.randrange(60), rng.choice([1, 1, 1, 2, 7])) for _ in range(80)]
    arrived = [(seq, {s: b for s, b in arrived}[seq]) for seq, _ in arrived]  # a repeated seq is the same update
    expected, seen = set(), set()
    for seq, batch in arrived:
        if seq not in {s for s, _ in seen} and batch != 7 and any(s > seq and b == batch for s, b in seen):
            expected.add((seq, batch))
        seen.add((seq, batch))
    inventory = spark.createDataFrame([(i, i) for i in (1, 2)], "inventory_id long, product_id long")
    inventory = inventory.select(*(F.col(f.name) if f.name in inventory.columns else F.lit(None).cast(f.dataType).alias(f.name)
                                   for f in schemas.struct_type("inventory")))
    updates = spark.createDataFrame([(s, b, i) for i, (s, b) in enumerate(arrived)], "seq long, inventory_id long, arrival int")
    updates = updates.select("arrival", *(F.col(f.name) if f.name in updates.columns else F.lit(None).cast(f.dataType).alias(f.name)
                                          for f in schemas.struct_type("stock_updates")))
    for chunk in (1 << 22, 7):
        found = {(r.seq, r.inventory_id) for r in changes.late_updates(inventory, updates, chunk).collect()}
        assert found == expected and expected
