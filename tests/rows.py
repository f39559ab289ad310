"""Building small tables for tests from dicts, with the declared schemas (missing columns NULL)."""

from __future__ import annotations

import datetime as dt

from stockwatch import schemas

D = dt.date
UTC = dt.timezone.utc


def ts(*args) -> dt.datetime:
    return dt.datetime(*args, tzinfo=UTC)


def table(spark, name: str, rows: list[dict]):
    schema = schemas.struct_type(name)
    names = schema.fieldNames()
    unknown = {k for r in rows for k in r} - set(names)
    assert not unknown, unknown
    return spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], schema)


def product(pid, name="Unit", season="YEAR_ROUND", category="FILTER", **kw):
    return {"product_id": pid, "sku": f"SKU-{pid}", "product_name": name, "category": category,
            "unit_price": None, "seasonality": season, "created_at": ts(2024, 1, 1), **kw}


def batch(iid, pid, qty, reserved=0, made=D(2024, 1, 1), expiry=None, status="AVAILABLE", number=None, **kw):
    return {"inventory_id": iid, "product_id": pid, "batch_number": number or f"B-{iid}", "manufacturing_date": made,
            "expiry_date": expiry, "quantity": qty, "reserved_quantity": reserved, "warehouse_location": "W-1",
            "received_date": made, "status": status, "created_at": ts(2024, 1, 1), **kw}


def policy(rid, pid, reorder_point, max_stock=1000, min_stock=1):
    return {"reorder_id": rid, "product_id": pid, "min_stock": min_stock, "max_stock": max_stock,
            "reorder_point": reorder_point}


def update(seq, iid=None, at=None, **kw):
    return {"seq": seq, "changed_at": at or ts(2024, 12, 1, 0, 0, seq % 60), "inventory_id": iid, **kw}


def collect(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())
