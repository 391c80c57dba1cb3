"""What each daily extract must contain, and the reconciliation vocabulary.

A daily delivery consists of three CSV extracts per feed and business date.
Each extract has a fixed set of required columns (bound by header name, in any
order), one key column that must be unique within a delivery, and a few
numeric columns that arrive as text and must convert cleanly.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Extract:
    """One extract kind: its landing table, required columns and typing rules."""

    source: str
    table: str
    columns: tuple[str, ...]
    key: str
    integers: tuple[str, ...] = ()
    decimals: tuple[str, ...] = ()
    date_column: str = ""

    @property
    def numerics(self) -> tuple[str, ...]:
        return tuple(c for c in self.columns if c in self.integers or c in self.decimals)


SALES = Extract(
    source="sales_orders",
    table="order_lines",
    columns=(
        "order_id",
        "order_date",
        "sku",
        "product_name",
        "quantity_sold",
        "unit_price",
        "channel",
        "status",
    ),
    key="order_id",
    integers=("quantity_sold",),
    decimals=("unit_price",),
    date_column="order_date",
)

INVENTORY = Extract(
    source="inventory_snapshot",
    table="stock_snapshots",
    columns=(
        "snapshot_date",
        "sku",
        "product_name",
        "opening_stock",
        "received_qty",
        "system_closing_stock",
        "warehouse_count",
    ),
    key="sku",
    integers=("opening_stock", "received_qty", "system_closing_stock", "warehouse_count"),
    date_column="snapshot_date",
)

ADJUSTMENTS = Extract(
    source="warehouse_adjustments",
    table="stock_adjustments",
    columns=(
        "adjustment_id",
        "adjustment_date",
        "sku",
        "adjustment_qty",
        "reason",
        "posted_to_erp",
    ),
    key="adjustment_id",
    integers=("adjustment_qty",),
    date_column="adjustment_date",
)

EXTRACTS: tuple[Extract, ...] = (SALES, INVENTORY, ADJUSTMENTS)
BY_SOURCE = {e.source: e for e in EXTRACTS}

# Unit prices are typed with six decimals; money in reports has two.
PRICE_TYPE = "decimal(18,6)"
MONEY_TYPE = "decimal(38,2)"

# Exact, case-sensitive flag values the reconciliation rules recognise.
COMPLETED = "Completed"
POSTED = "Yes"
UNPOSTED = "No"

# Values senders are expected to use; anything else is reported as unrecognised.
KNOWN_STATUSES = ("Completed", "Cancelled")
KNOWN_CHANNELS = ("Online", "Retail", "Wholesale")
KNOWN_POSTED_FLAGS = ("Yes", "No")

# Reconciliation statuses. The exception statuses are listed in rule priority
# order: the first rule that holds decides a SKU's single reported status.
MATCHED = "MATCHED"
MISSING_INVENTORY_RECORD = "MISSING_INVENTORY_RECORD"
OVERSELL_RISK = "OVERSELL_RISK"
UNPOSTED_WAREHOUSE_ADJUSTMENT = "UNPOSTED_WAREHOUSE_ADJUSTMENT"
SYSTEM_STOCK_MISMATCH = "SYSTEM_STOCK_MISMATCH"
WAREHOUSE_COUNT_MISMATCH = "WAREHOUSE_COUNT_MISMATCH"

RULE_PRIORITY = (
    MISSING_INVENTORY_RECORD,
    OVERSELL_RISK,
    UNPOSTED_WAREHOUSE_ADJUSTMENT,
    SYSTEM_STOCK_MISMATCH,
    WAREHOUSE_COUNT_MISMATCH,
)
ALL_STATUSES = (MATCHED,) + RULE_PRIORITY

# Violation rule names.
MISSING_COLUMN = "missing_column"
BLANK_VALUE = "blank_value"
BAD_NUMBER = "bad_number"
DUPLICATE_KEY = "duplicate_key"

# The fifteen reconciliation columns, in report order.
RECONCILIATION_COLUMNS = (
    "sku",
    "product_name",
    "opening_stock",
    "received_qty",
    "sold_qty",
    "posted_adjustment_qty",
    "system_closing_stock",
    "warehouse_count",
    "sales_value",
    "unposted_adjustment_qty",
    "unposted_reasons",
    "expected_closing_stock",
    "system_variance",
    "warehouse_variance",
    "reconciliation_status",
)

SUMMARY_COLUMNS = (
    "reconciliation_status",
    "sku_count",
    "sales_value",
    "absolute_system_variance",
    "absolute_warehouse_variance",
)
