"""Stock movements per day and SKU: completed sales and warehouse adjustments.

The filters are exact, case-sensitive matches on stripped text. Aggregations
group by (business_date, sku) and rely on Spark's map-side partial
aggregation, so a SKU that carries a large share of all sales lines is folded
on every partition before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktally.contracts import COMPLETED, MONEY_TYPE, POSTED, UNPOSTED

KEYS = ("business_date", "sku")

# Unposted reasons are joined in two steps: first within groups of adjustment
# ids that share this many leading characters, then across those groups. Both
# steps keep adjustment_id order, because a fixed-length prefix never orders
# two ids the other way round. The split keeps a SKU with very many
# adjustments from being joined in a single task.
REASON_GROUP_PREFIX = 12


def completed_sales(sales: DataFrame) -> DataFrame:
    """Sales lines that count as sales: status exactly 'Completed'."""
    return sales.where(F.col("status") == F.lit(COMPLETED))


def posted_adjustments(adjustments: DataFrame) -> DataFrame:
    """Adjustments already posted to the stock system: flag exactly 'Yes'."""
    return adjustments.where(F.col("posted_to_erp") == F.lit(POSTED))


def unposted_adjustments(adjustments: DataFrame) -> DataFrame:
    """Adjustments not yet posted: flag exactly 'No' (not the complement of posted)."""
    return adjustments.where(F.col("posted_to_erp") == F.lit(UNPOSTED))


def money(total: Column) -> Column:
    """An exact decimal sum rounded half-up to cents, once."""
    return F.round(total, 2).cast(MONEY_TYPE)


def line_value() -> Column:
    return F.col("quantity_sold") * F.col("unit_price")


def sales_by_sku(sales: DataFrame, keys: tuple[str, ...] = KEYS) -> DataFrame:
    """Completed sales per key: greatest name, units and value (rounded after summing).

    ``sales`` must already be filtered to completed sales.
    """
    # The greatest text needs a sort. Summing by name first leaves it few rows.
    by_name = sales.groupBy(*keys, "product_name").agg(
        F.sum("quantity_sold").alias("sold_qty"), F.sum(line_value()).alias("sales_value")
    )
    return by_name.groupBy(*keys).agg(
        F.max("product_name").alias("product_name"),
        F.sum("sold_qty").alias("sold_qty"),
        money(F.sum("sales_value")).alias("sales_value"),
    )


def _joined_reasons(order: str) -> Column:
    return F.expr(f"listagg(_reason, '; ') WITHIN GROUP (ORDER BY {order})")


def adjustment_totals(adjustments: DataFrame, keys: tuple[str, ...] = KEYS) -> DataFrame:
    """Posted and unposted totals per key, with the unposted reasons joined by '; '.

    Columns: keys, adjustments, net_qty, posted_adjustment_qty, posted_adjustments,
    unposted_adjustment_qty, unposted_adjustments, unposted_reasons. Quantity sums
    are null when the key has no such rows; reasons are ordered by adjustment_id
    (then reason) and null when there are none.
    """
    flag = F.col("posted_to_erp")
    qty = F.col("adjustment_qty")
    pieces = (
        adjustments.select(
            *keys,
            F.substring("adjustment_id", 1, REASON_GROUP_PREFIX).alias("_group"),
            "adjustment_id",
            qty,
            flag,
            F.when(flag == UNPOSTED, F.col("reason")).alias("_reason"),
        )
        .groupBy(*keys, "_group")
        .agg(
            F.count(F.lit(1)).alias("adjustments"),
            F.sum(qty).alias("net_qty"),
            F.sum(F.when(flag == POSTED, qty)).alias("posted_qty"),
            F.count_if(flag == POSTED).alias("posted_n"),
            F.sum(F.when(flag == UNPOSTED, qty)).alias("unposted_qty"),
            F.count_if(flag == UNPOSTED).alias("unposted_n"),
            _joined_reasons("adjustment_id, _reason").alias("_reasons"),
        )
    )
    return (
        pieces.withColumnRenamed("_reasons", "_reason")
        .groupBy(*keys)
        .agg(
            F.sum("adjustments").alias("adjustments"),
            F.sum("net_qty").alias("net_qty"),
            F.sum("posted_qty").alias("posted_adjustment_qty"),
            F.sum("posted_n").alias("posted_adjustments"),
            F.sum("unposted_qty").alias("unposted_adjustment_qty"),
            F.sum("unposted_n").alias("unposted_adjustments"),
            _joined_reasons("_group").alias("unposted_reasons"),
        )
    )


def posted_by_sku(adjustments: DataFrame, keys: tuple[str, ...] = KEYS) -> DataFrame:
    """Signed total and count of posted adjustments per key with at least one."""
    return posted_adjustments(adjustments).groupBy(*keys).agg(
        F.sum("adjustment_qty").alias("posted_adjustment_qty"),
        F.count(F.lit(1)).alias("adjustments"),
    )


def unposted_by_sku(adjustments: DataFrame, keys: tuple[str, ...] = KEYS) -> DataFrame:
    """Signed total and count of unposted adjustments per key with at least one."""
    return unposted_adjustments(adjustments).groupBy(*keys).agg(
        F.sum("adjustment_qty").alias("unposted_adjustment_qty"),
        F.count(F.lit(1)).alias("adjustments"),
    )


def unposted_reasons_by_sku(adjustments: DataFrame, keys: tuple[str, ...] = KEYS) -> DataFrame:
    """Unposted reasons per key, joined with '; ' in adjustment_id order, repeats kept."""
    totals = adjustment_totals(unposted_adjustments(adjustments), keys)
    return totals.select(*keys, "unposted_reasons")
