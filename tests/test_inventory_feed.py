"""The feed of inserts and updates, rules on feeds from elsewhere, new rows, and the movement log's gaps."""

from __future__ import annotations

from decimal import Decimal

import pytest
from compare import diff
from rows import D, policy, product, table, ts
from stockwatch import schemas
from stockwatch.operators import changes
from stockwatch.operators.inserts import insert_rows, seed_catalogue
from stockwatch.operators.movements import movement_summary


RECEIPT = {"product_id": 1, "manufacturing_date": D(2024, 1, 1), "warehouse_location": "W", "received_date": D(2025, 1, 5)}


def test_links_across_ranges(spark):
    feed = spark.createDataFrame([(s, i) for i in (1, 2) for s in (1, 4, 5, 23, 24, 90)][1:], "seq long, inventory_id long")
    rows = {(r.inventory_id, r.seq): (r.prev_seq, r.next_seq) for r in changes.linked(feed, 10).collect()}
    assert rows[2, 5] == (4, 23) and rows[2, 1] == (None, 4) and rows[2, 90] == (24, None) and rows[1, 4] == (None, 5)


def test_columns_left_out_take_defaults_and_given_nulls_stay(spark):
    given = spark.createDataFrame([("b", 1, None), ("a", 2, "SUMMER")], "old string, shelf_life_months int, seasonality string")
    rows = insert_rows("products", given, ["old"], ts(2025, 2, 1), start=7).orderBy("product_id").collect()
    assert [(r.old, r.product_id, r.seasonality, r.created_at.day, r.sku) for r in rows] == [("a", 8, "SUMMER", 1, None), ("b", 9, None, 1, None)]
    (left_out,) = insert_rows("products", given.limit(1).drop("seasonality"), ["old"], ts(2025, 2, 1)).collect()
    assert left_out.seasonality == "YEAR_ROUND"
    (policy_row,) = insert_rows("reorder_points", spark.createDataFrame([(5,)], "min_stock int"), ["min_stock"], ts(2025, 2, 1)).collect()
    assert (policy_row.reorder_id, policy_row.lead_time_days, str(policy_row.seasonal_multiplier)) == (1, 7, "1.00")
    with pytest.raises(ValueError):
        insert_rows("products", spark.createDataFrame([(5,)], "product_id long"), ["product_id"], ts(2025, 2, 1))


def test_seeded_policies_follow_their_products(spark):
    products = table(spark, "products", [{**product(p), "unit_price": Decimal(5)} for p in (30, 10, 20)] + [product(5)])
    policies = table(spark, "reorder_points", [policy(9, 10, 1), policy(4, 30, 2), policy(3, 5, 3), policy(8, 30, 4)])
    seeded = seed_catalogue(products.repartition(3), policies.repartition(2), ts(2025, 2, 1))
    assert sorted((r.source_product_id, r.product_id, r.reorder_id, r.reorder_point) for r in seeded.listing().collect()) == [
        (10, 1, 2, 1), (20, 2, None, None), (30, 3, 1, 2)]
    assert {r.reorder_id: r.reasons for r in seeded.rejected_policies.collect()} == {3: ["unknown:product_id"], 8: ["duplicate:product_id"]}
    assert [r.reasons for r in seeded.rejected_products.collect()] == [["not_null:unit_price"]]


def test_movement_gaps(spark):
    """Logged twice, logged by a clerk, never logged, logged without a change, and with another quantity."""
    moved = lambda i, product_id, quantity, by="SYSTEM", kind="SOLD": {
        "transaction_id": i, "product_id": product_id, "inventory_id": 1, "transaction_type": kind, "quantity": quantity, "performed_by": by, "created_at": ts(2025, 1, 3, 23)}
    log = table(spark, "transactions", [moved(1, 1, 5), moved(1, 1, 5), moved(2, 1, 7, "kim"), moved(3, 3, 4, " system "), moved(4, 4, 9), moved(5, 5, None, kind=" lost")])
    due = table(spark, "transactions", [moved(None, 1, 5), moved(None, 2, 3), moved(None, 4, 8)])
    columns = ["logged_rows", "logged_quantity", "system_rows", "system_quantity", "change_rows", "change_quantity", "row_gap", "quantity_gap"]
    got = {(r.product_id, r.transaction_type): tuple(r[c] for c in columns) for r in movement_summary(log, due).collect()}
    assert got == {(1, "SOLD"): (2, 12, 1, 5, 1, 5, 0, 0), (2, "SOLD"): (0, 0, 0, 0, 1, 3, -1, -3), (3, "SOLD"): (1, 4, 1, 4, 0, 0, 1, 4),
                   (4, "SOLD"): (1, 9, 1, 9, 1, 8, 0, 1), (5, "LOST"): (1, 0, 1, 0, 0, 0, 1, 0)}
    assert set(schemas.DEFAULTS) == set(schemas.CORE_TABLES)
