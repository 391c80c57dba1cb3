"""The reconciliation: expected closing stock, variances and one status per day and SKU.

Plan shape (per day and SKU):

    snapshot rows ------------------------+
                                          +- FULL JOIN -+
    completed sales -> sum by key --------+             +- LEFT JOIN -> derive -> classify
    adjustments -> one conditional sum by key ----------+

Every movement is aggregated before any join, so the joins are one-to-one on
(business_date, sku) and never multiply rows. Adjustments stay on a left join:
an adjustment for a SKU that is neither stocked nor sold is not reconciled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktally.contracts import (
    MATCHED,
    MISSING_INVENTORY_RECORD,
    MONEY_TYPE,
    OVERSELL_RISK,
    RECONCILIATION_COLUMNS,
    RULE_PRIORITY,
    SYSTEM_STOCK_MISMATCH,
    UNPOSTED_WAREHOUSE_ADJUSTMENT,
    WAREHOUSE_COUNT_MISMATCH,
)
from stocktally.operators.movements import (
    KEYS,
    adjustment_totals,
    completed_sales,
    sales_by_sku,
)

UNKNOWN_PRODUCT = "Unknown SKU"

STOCK_COLUMNS = ("opening_stock", "received_qty", "system_closing_stock", "warehouse_count")


def _zero(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0).cast("bigint"))


def rule_conditions() -> dict[str, Column]:
    """Each exception rule as a predicate over a reconciliation row, in priority order."""
    return {
        MISSING_INVENTORY_RECORD: ~F.col("in_inventory"),
        OVERSELL_RISK: F.col("expected_closing_stock") < 0,
        UNPOSTED_WAREHOUSE_ADJUSTMENT: F.col("unposted_adjustment_qty") != 0,
        SYSTEM_STOCK_MISMATCH: F.col("system_variance") != 0,
        WAREHOUSE_COUNT_MISMATCH: F.col("warehouse_variance") != 0,
    }


def classify() -> Column:
    """The first rule that holds, else MATCHED."""
    conditions = rule_conditions()
    status = None
    for name in RULE_PRIORITY:
        cond = conditions[name]
        status = F.when(cond, F.lit(name)) if status is None else status.when(cond, F.lit(name))
    return status.otherwise(F.lit(MATCHED))


def rules_hit() -> Column:
    """Every rule that holds, in priority order (empty for a clean row)."""
    conditions = rule_conditions()
    return F.array_compact(
        F.array(*[F.when(conditions[name], F.lit(name)) for name in RULE_PRIORITY])
    )


def reconcile_rows(
    sales: DataFrame,
    inventory: DataFrame,
    adjustments: DataFrame,
    keys: tuple[str, ...] = KEYS,
) -> DataFrame:
    """Reconcile typed inputs that share the key columns ``keys``.

    ``inventory`` must hold at most one row per key. Returns the key columns, the
    reconciliation columns after ``sku``, and two helper flags: in_inventory and
    has_sales.
    """
    stock = inventory.select(
        *keys,
        F.col("product_name").alias("_stock_name"),
        *STOCK_COLUMNS,
        F.lit(True).alias("in_inventory"),
    )
    sold = sales_by_sku(completed_sales(sales), keys).select(
        *keys,
        F.col("product_name").alias("_sales_name"),
        "sold_qty",
        "sales_value",
        F.lit(True).alias("has_sales"),
    )
    moved = adjustment_totals(adjustments, keys).select(
        *keys, "posted_adjustment_qty", "unposted_adjustment_qty", "unposted_reasons"
    )
    joined = stock.join(sold, list(keys), "full").join(moved, list(keys), "left")
    filled = joined.select(
        *keys,
        F.coalesce("_stock_name", "_sales_name", F.lit(UNKNOWN_PRODUCT)).alias("product_name"),
        *[_zero(c).alias(c) for c in ("opening_stock", "received_qty", "sold_qty")],
        _zero("posted_adjustment_qty").alias("posted_adjustment_qty"),
        *[_zero(c).alias(c) for c in ("system_closing_stock", "warehouse_count")],
        F.coalesce("sales_value", F.lit(0).cast(MONEY_TYPE)).cast(MONEY_TYPE).alias("sales_value"),
        _zero("unposted_adjustment_qty").alias("unposted_adjustment_qty"),
        F.coalesce("unposted_reasons", F.lit("")).alias("unposted_reasons"),
        F.coalesce("in_inventory", F.lit(False)).alias("in_inventory"),
        F.coalesce("has_sales", F.lit(False)).alias("has_sales"),
    )
    expected = (
        F.col("opening_stock")
        + F.col("received_qty")
        - F.col("sold_qty")
        + F.col("posted_adjustment_qty")
    )
    derived = (
        filled.withColumn("expected_closing_stock", expected)
        .withColumn(
            "system_variance", F.col("system_closing_stock") - F.col("expected_closing_stock")
        )
        .withColumn("warehouse_variance", F.col("warehouse_count") - F.col("system_closing_stock"))
    )
    return derived.withColumn("reconciliation_status", classify()).select(
        *keys, *RECONCILIATION_COLUMNS[1:], "in_inventory", "has_sales"
    )


def reconciliation_columns(keys: tuple[str, ...] = KEYS) -> list[str]:
    return [*keys, *RECONCILIATION_COLUMNS[1:]]


# The published reconciliation's columns and types.
RECONCILIATION_SCHEMA = (
    "business_date date, sku string, product_name string, opening_stock bigint, "
    "received_qty bigint, sold_qty bigint, posted_adjustment_qty bigint, "
    "system_closing_stock bigint, warehouse_count bigint, sales_value decimal(38,2), "
    "unposted_adjustment_qty bigint, unposted_reasons string, expected_closing_stock bigint, "
    "system_variance bigint, warehouse_variance bigint, reconciliation_status string"
)
