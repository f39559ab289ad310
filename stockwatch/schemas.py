"""Declared table definitions: column types, required columns, enums, text limits, defaults.

Every table is read with these schemas rather than an inferred one, so a file with a drifting
type fails loudly at scan time instead of silently changing a rule's meaning.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import types as T

# Enum values in their declared order. Order matters: sorting by an enum sorts by position.
CATEGORIES = ["AC_UNIT", "AIR_PURIFIER", "FILTER", "THERMOSTAT"]
SEASONALITIES = ["SUMMER", "WINTER", "YEAR_ROUND"]
STATUSES = ["AVAILABLE", "RESERVED", "EXPIRED", "DAMAGED", "SOLD"]
TRANSACTION_TYPES = ["RECEIVED", "SOLD", "RESERVED", "RETURNED", "ADJUSTED", "EXPIRED", "DAMAGED"]
ALERT_TYPES = ["LOW_STOCK", "EXPIRY", "DISCREPANCY", "OVERSTOCK", "FIFO_WARNING"]
SEVERITIES = ["INFO", "WARNING", "CRITICAL"]

PRODUCTS = "product_id BIGINT, sku STRING, product_name STRING, category STRING, sub_category STRING, unit_price DECIMAL(10,2), weight_kg DECIMAL(8,2), shelf_life_months INT, seasonality STRING, created_at TIMESTAMP, updated_at TIMESTAMP"
INVENTORY = "inventory_id BIGINT, product_id BIGINT, batch_number STRING, manufacturing_date DATE, expiry_date DATE, quantity INT, reserved_quantity INT, warehouse_location STRING, received_date DATE, last_physical_count DATE, status STRING, created_at TIMESTAMP, updated_at TIMESTAMP"
REORDER_POINTS = "reorder_id BIGINT, product_id BIGINT, min_stock INT, max_stock INT, reorder_point INT, seasonal_multiplier DECIMAL(3,2), lead_time_days INT, last_review_date DATE"
TRANSACTIONS = "transaction_id BIGINT, product_id BIGINT, inventory_id BIGINT, transaction_type STRING, quantity INT, reference_number STRING, notes STRING, performed_by STRING, created_at TIMESTAMP"
ALERTS = "alert_id BIGINT, product_id BIGINT, alert_type STRING, severity STRING, message STRING, recommended_action STRING, is_resolved BOOLEAN, resolved_at TIMESTAMP, resolved_by STRING, created_at TIMESTAMP"
STOCK_UPDATES = "seq BIGINT, changed_at TIMESTAMP, inventory_id BIGINT, product_id BIGINT, batch_number STRING, set_quantity INT, quantity_delta INT, set_reserved_quantity INT, set_status STRING, set_last_physical_count DATE"
STOCK_RECEIPTS = "seq BIGINT, changed_at TIMESTAMP, product_id BIGINT, batch_number STRING, manufacturing_date DATE, expiry_date DATE, quantity INT, reserved_quantity INT, warehouse_location STRING, received_date DATE, last_physical_count DATE, status STRING"
STOCK_COUNTS = "count_id BIGINT, product_id BIGINT, physical_count INT, counted_at TIMESTAMP, counted_by STRING"
ALERT_RESOLUTIONS = "seq BIGINT, alert_id BIGINT, resolved_by STRING, resolved_at TIMESTAMP, notes STRING"

DDL = {
    "products": PRODUCTS,
    "inventory": INVENTORY,
    "reorder_points": REORDER_POINTS,
    "transactions": TRANSACTIONS,
    "alerts": ALERTS,
    "stock_updates": STOCK_UPDATES,
    "stock_receipts": STOCK_RECEIPTS,
    "stock_counts": STOCK_COUNTS,
    "alert_resolutions": ALERT_RESOLUTIONS,
}

# The five core tables whose column rules, keys and foreign keys are checked.
CORE_TABLES = ["products", "inventory", "reorder_points", "transactions", "alerts"]

# Columns that the source declares NOT NULL (keys excluded: they are checked as keys).
REQUIRED = {
    "products": ["sku", "product_name", "category", "unit_price"],
    "inventory": ["product_id", "batch_number", "manufacturing_date", "quantity", "warehouse_location", "received_date"],
    "reorder_points": ["product_id", "min_stock", "max_stock", "reorder_point"],
    "transactions": ["product_id", "inventory_id", "transaction_type", "quantity", "performed_by"],
    "alerts": ["product_id", "alert_type", "severity", "message"],
}

# Enum-typed columns per table, with their allowed values.
ENUMS = {
    "products": {"category": CATEGORIES, "seasonality": SEASONALITIES},
    "inventory": {"status": STATUSES},
    "transactions": {"transaction_type": TRANSACTION_TYPES},
    "alerts": {"alert_type": ALERT_TYPES, "severity": SEVERITIES},
}

# Maximum text lengths, in characters, declared by the source.
MAX_LENGTHS = {
    "products": {"sku": 50, "product_name": 200, "sub_category": 100},
    "inventory": {"batch_number": 50, "warehouse_location": 50},
    "transactions": {"reference_number": 100, "performed_by": 100},
    "alerts": {"resolved_by": 100},
}

# What a column takes when an insert leaves it out; all other columns take null. NOW stands for the time of the insert.
NOW = object()
DEFAULTS = {
    "products": {"seasonality": "YEAR_ROUND", "created_at": NOW, "updated_at": NOW},
    "inventory": {"quantity": 0, "reserved_quantity": 0, "status": "AVAILABLE", "created_at": NOW, "updated_at": NOW},
    "reorder_points": {"seasonal_multiplier": Decimal("1.00"), "lead_time_days": 7},
    "transactions": {"created_at": NOW},
    "alerts": {"is_resolved": False, "created_at": NOW},
}

# Primary keys: the first column of every table.
PRIMARY_KEYS = {
    "products": "product_id",
    "inventory": "inventory_id",
    "reorder_points": "reorder_id",
    "transactions": "transaction_id",
    "alerts": "alert_id",
}

# Foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS = [
    ("inventory", "product_id", "products", "product_id"),
    ("reorder_points", "product_id", "products", "product_id"),
    ("alerts", "product_id", "products", "product_id"),
    ("transactions", "product_id", "products", "product_id"),
    ("transactions", "inventory_id", "inventory", "inventory_id"),
]


_TYPES = {
    "BIGINT": T.LongType(), "INT": T.IntegerType(), "STRING": T.StringType(), "DATE": T.DateType(),
    "TIMESTAMP": T.TimestampType(), "BOOLEAN": T.BooleanType(),
    "DECIMAL(10,2)": T.DecimalType(10, 2), "DECIMAL(8,2)": T.DecimalType(8, 2), "DECIMAL(3,2)": T.DecimalType(3, 2),
}


def columns(table: str) -> list[tuple[str, str]]:
    """(column, SQL type) pairs of a table in declared order."""
    return [tuple(part.strip().split(" ", 1)) for part in DDL[table].split(", ")]


def struct_type(table: str) -> T.StructType:
    """The declared schema of a table as a StructType (every column nullable, as files are read)."""
    return T.StructType([T.StructField(name, _TYPES[sql], True) for name, sql in columns(table)])


def column_names(table: str) -> list[str]:
    return [name for name, _ in columns(table)]


INVENTORY_COLUMNS = column_names("inventory")

# The inventory columns with the stored generated column in its declared place.
INVENTORY_WITH_AVAILABLE = (
    INVENTORY_COLUMNS[: INVENTORY_COLUMNS.index("reserved_quantity") + 1]
    + ["available_quantity"]
    + INVENTORY_COLUMNS[INVENTORY_COLUMNS.index("reserved_quantity") + 1:]
)
