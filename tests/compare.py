"""Helpers to compare a Spark result with reference rows, ignoring row order."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import pandas as pd


def _cell(v) -> str:
    if v is None or v is pd.NaT or v is pd.NA:
        return "None"
    if isinstance(v, float):
        if math.isnan(v):
            return "None"
        return str(int(v)) if v.is_integer() else repr(round(v, 9))
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        if v.time() == dt.time(0):
            return v.date().isoformat()
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f")
    if hasattr(v, "item"):
        return _cell(v.item())
    return str(v)


def canonical_rows(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    pdf = pdf[columns]
    rows = [tuple(_cell(v) for v in rec) for rec in pdf.astype(object).itertuples(index=False, name=None)]
    return sorted(rows)


def diff(spark_pdf: pd.DataFrame, ref_pdf: pd.DataFrame) -> str | None:
    """None when both hold the same rows (as multisets), else a short description."""
    cols = list(spark_pdf.columns)
    if list(ref_pdf.columns) != cols:
        return f"columns differ: {cols} vs {list(ref_pdf.columns)}"
    a, b = canonical_rows(spark_pdf, cols), canonical_rows(ref_pdf, cols)
    if a == b:
        return None
    sa, sb = set(a), set(b)
    only_a, only_b = sorted(sa - sb)[:3], sorted(sb - sa)[:3]
    return f"rows {len(a)} vs {len(b)}; only spark: {only_a}; only reference: {only_b}"
