"""A plain sequential model of the stock rules, used as the brute-force check of the Spark jobs.

It replays updates one at a time over a dict of batches, exactly as a row-at-a-time store with
triggers would, and records before and after images and FIFO checks. Only for small test data.
"""

from __future__ import annotations

import math

import pandas as pd

STATUSES = {"AVAILABLE", "RESERVED", "EXPIRED", "DAMAGED", "SOLD"}


def _none(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    return v


def _norm(v):
    v = _none(v)
    return None if v is None else str(v).strip(" ").upper()


def _avail(q, r):
    return None if q is None or r is None else q - r


def replay(inventory: pd.DataFrame, updates: pd.DataFrame):
    """Return (feed rows, fifo rows) from a sequential replay in seq order."""
    batches = {}
    by_name = {}
    for row in inventory.to_dict("records"):
        b = {k: _none(v) for k, v in row.items()}
        b["status"] = _norm(b["status"])
        batches[b["inventory_id"]] = b
        if b["product_id"] is not None and b["batch_number"] is not None:
            by_name.setdefault((b["product_id"], _norm(b["batch_number"])), []).append(b["inventory_id"])
    by_product = {}
    for b in batches.values():
        by_product.setdefault(b["product_id"], []).append(b["inventory_id"])
    ups = updates.drop_duplicates(subset=["seq"]).sort_values("seq")
    feed, fifo = [], []
    for u in ups.to_dict("records"):
        u = {k: _none(v) for k, v in u.items()}
        if u["set_status"] is not None and _norm(u["set_status"]) not in STATUSES:
            continue
        if u["inventory_id"] is not None:
            targets = [u["inventory_id"]] if u["inventory_id"] in batches else []
        elif u["product_id"] is not None and u["batch_number"] is not None:
            targets = sorted(by_name.get((u["product_id"], _norm(u["batch_number"])), []))
        else:
            targets = []
        # every target sees the state with lower seq applied: judge all before applying any
        olds = {t: dict(batches[t]) for t in targets}
        news = {}
        for t in targets:
            b = dict(olds[t])
            if u["set_quantity"] is not None:
                b["quantity"] = int(u["set_quantity"])
            if u["quantity_delta"] is not None and b["quantity"] is not None:
                b["quantity"] = b["quantity"] + int(u["quantity_delta"])
            if u["set_reserved_quantity"] is not None:
                b["reserved_quantity"] = int(u["set_reserved_quantity"])
            if u["set_status"] is not None:
                b["status"] = _norm(u["set_status"])
            if u["set_last_physical_count"] is not None:
                b["last_physical_count"] = u["set_last_physical_count"]
            news[t] = b
        for t in targets:
            o, n = olds[t], news[t]
            feed.append({
                "seq": u["seq"], "inventory_id": t, "changed_at": u["changed_at"], "product_id": o["product_id"],
                "batch_number": o["batch_number"], "manufacturing_date": o["manufacturing_date"],
                "expiry_date": o["expiry_date"],
                "old_quantity": o["quantity"], "new_quantity": n["quantity"],
                "old_reserved_quantity": o["reserved_quantity"], "new_reserved_quantity": n["reserved_quantity"],
                "old_available": _avail(o["quantity"], o["reserved_quantity"]),
                "new_available": _avail(n["quantity"], n["reserved_quantity"]),
                "old_status": o["status"], "new_status": n["status"],
                "old_last_physical_count": o["last_physical_count"],
                "new_last_physical_count": n["last_physical_count"],
            })
            picked = (n["quantity"] is not None and o["quantity"] is not None and n["quantity"] < o["quantity"]
                      and o["expiry_date"] is not None)
            if picked and o["manufacturing_date"] is not None:
                for other in by_product.get(o["product_id"], []):
                    ob = batches[other]
                    a = _avail(ob["quantity"], ob["reserved_quantity"])
                    if (other != t and ob["manufacturing_date"] is not None
                            and ob["manufacturing_date"] < o["manufacturing_date"] and a is not None and a > 0):
                        fifo.append({"seq": u["seq"], "inventory_id": t, "product_id": o["product_id"]})
                        break
        for t in targets:
            batches[t] = news[t]
    return pd.DataFrame(feed), pd.DataFrame(fifo)
