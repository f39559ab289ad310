"""Alert and audit wordings.

These strings must match the wording operators already know from the alert history, down to
the final full stop; the daily checks and the per-write rules word the same alert slightly
differently. Each builder uses `concat`, so a NULL placeholder makes the whole text NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockwatch.functions.columns import text


def _t(*parts) -> Column:
    """Fixed text (str) and values (Column) joined; NULL in any value makes the text NULL."""
    return F.concat(*[F.lit(p) if isinstance(p, str) else text(p) for p in parts])


def _c(value) -> Column:
    """A placeholder value: a column name or a Column."""
    return F.col(value) if isinstance(value, str) else value


# Daily health check wordings (per product or per batch, as of a date).
def low_stock_message(name, total) -> Column:
    return _t("LOW STOCK: ", _c(name), " has only ", _c(total), " units available.")


def low_stock_action(size) -> Column:
    return _t("Order ", _c(size), " units immediately.")


def near_expiry_message(name, batch, days) -> Column:
    return _t("NEARING EXPIRY: ", _c(name), " (Batch: ", _c(batch), ") expires in ", _c(days), " days.")


NEAR_EXPIRY_ACTION = "Priority sale needed. Consider markdown."


def expired_message(name, batch, expiry) -> Column:
    return _t("EXPIRED: ", _c(name), " (Batch: ", _c(batch), ") expired on ", _c(expiry), ".")


EXPIRED_ACTION = "Remove from inventory immediately. Dispose properly."


def overstock_message(name, quantity) -> Column:
    return _t("OVERSTOCK: ", _c(name), " has ", _c(quantity), " units in storage.")


OVERSTOCK_ACTION = "Review storage costs. Consider promotions or reduce future orders."


def reconcile_message(name, system, physical) -> Column:
    return _t("INVENTORY DISCREPANCY: ", _c(name), " System: ", _c(system), ", Physical: ", _c(physical))


RECONCILE_ACTION = "Immediate investigation required. Check for theft, damage, or misplacement."


# Per-write rule wordings (one alert per qualifying insert or update).
def low_stock_update_message(name, avail) -> Column:
    return _t("LOW STOCK ALERT: ", _c(name), " has only ", _c(avail), " units available.")


def low_stock_update_action(name, size) -> Column:
    return _t("Immediately reorder ", _c(name), ". Recommended order: ", _c(size), " units.")


def out_of_stock_message(name) -> Column:
    return _t("OUT OF STOCK: ", _c(name), " is completely depleted!")


def out_of_stock_action(name) -> Column:
    return _t("URGENT: Place emergency order for ", _c(name))


def expired_receipt_message(name, batch, expiry) -> Column:
    return _t("EXPIRED: ", _c(name), " (Batch: ", _c(batch), ") expired on ", _c(expiry))


EXPIRED_RECEIPT_ACTION = "Remove this batch immediately. Dispose properly."


def near_expiry_receipt_message(name, batch, days) -> Column:
    return _t("NEARING EXPIRY: ", _c(name), " (Batch: ", _c(batch), ") expires in ", _c(days), " days")


NEAR_EXPIRY_RECEIPT_ACTION = "Prioritize this batch for sale. Consider discount promotion."


def fifo_message(name, batch) -> Column:
    return _t("FIFO VIOLATION: Newer batch of ", _c(name), " (Batch: ", _c(batch), ") being picked before older stock")


FIFO_ACTION = "Retrieve from older batches first. Check warehouse location."


def count_discrepancy_message(name, system, physical) -> Column:
    return _t("INVENTORY DISCREPANCY: ", _c(name), " System: ", _c(system), ", Physical: ", _c(physical))


COUNT_DISCREPANCY_ACTION = "Immediate investigation required. Check for theft or misplacement."


# Movement-log wordings for automatically logged stock changes.
def auto_reference(ts) -> Column:
    return F.concat(F.lit("AUTO-"), F.date_format(_c(ts), "yyyyMMddHHmmss"))


def auto_notes(batch) -> Column:
    return _t("Auto-log for batch: ", _c(batch))


SYSTEM_USER = "SYSTEM"
