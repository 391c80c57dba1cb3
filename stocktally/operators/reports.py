"""Reports over reconciliation rows: exceptions, review order, summaries and totals.

All functions take the reconciliation rows (business_date, sku, the fifteen
report columns and, where noted, the in_inventory and has_sales flags) and
return DataFrames. Per-day orderings use window functions partitioned by
business date over exceptions only, which are a small share of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocktally.contracts import (
    ALL_STATUSES,
    MATCHED,
    MISSING_INVENTORY_RECORD,
    MONEY_TYPE,
    OVERSELL_RISK,
    SYSTEM_STOCK_MISMATCH,
    UNPOSTED_WAREHOUSE_ADJUSTMENT,
    WAREHOUSE_COUNT_MISMATCH,
)
from stocktally.operators.ranking import ranked_within_day, top_k_within_day
from stocktally.operators.reconcile import rules_hit


def is_exception() -> F.Column:
    return F.col("reconciliation_status") != F.lit(MATCHED)


def exceptions(rows: DataFrame) -> DataFrame:
    """Rows whose status is not MATCHED."""
    return rows.where(is_exception())


def review_sort_keys() -> list[F.Column]:
    """Reviewers' order: status text descending, larger system variance first, then SKU."""
    return [
        F.col("reconciliation_status").desc(),
        F.abs("system_variance").desc(),
        F.col("sku").asc(),
    ]


def review_order(rows: DataFrame) -> DataFrame:
    """Each day's exceptions numbered in review order (review_rank from 1).

    Ranked with a range-partitioned sort, so a day with very many exceptions is
    spread over many tasks instead of one window partition.
    """
    return ranked_within_day(exceptions(rows), review_sort_keys(), "review_rank")


def status_summary(rows: DataFrame) -> DataFrame:
    """Per day and status: SKU count, sales value and the sums of absolute variances."""
    return rows.groupBy("business_date", "reconciliation_status").agg(
        F.count(F.lit(1)).alias("sku_count"),
        F.sum("sales_value").cast(MONEY_TYPE).alias("sales_value"),
        F.sum(F.abs("system_variance")).alias("absolute_system_variance"),
        F.sum(F.abs("warehouse_variance")).alias("absolute_warehouse_variance"),
    )


def day_totals(rows: DataFrame) -> DataFrame:
    """Per day: SKUs reconciled, SKUs matched, exceptions and total sales value."""
    return rows.groupBy("business_date").agg(
        F.count(F.lit(1)).alias("total_skus"),
        F.count_if(~is_exception()).alias("matched_skus"),
        F.count_if(is_exception()).alias("exceptions"),
        F.sum("sales_value").cast(MONEY_TYPE).alias("sales_value"),
    )


def run_totals(days: DataFrame, counts: DataFrame, rows: DataFrame) -> DataFrame:
    """Exactly one row of totals over the whole period.

    ``days`` is the day acceptance table, ``counts`` the per day and source load
    counts and ``rows`` the reconciliation rows. Global aggregates always return
    one row, so an empty period gives zeros.
    """
    day_part = days.agg(
        F.count_if("accepted").alias("days_accepted"),
        F.count_if(~F.col("accepted")).alias("days_rejected"),
    )
    accepted_counts = counts.join(days.where("accepted"), "business_date", "left_semi")
    count_part = accepted_counts.agg(
        *[
            F.coalesce(F.sum(F.when(F.col("source") == s, F.col("records"))), F.lit(0))
            .cast("bigint")
            .alias(name)
            for s, name in (
                ("sales_orders", "sales_rows"),
                ("inventory_snapshot", "inventory_rows"),
                ("warehouse_adjustments", "adjustment_rows"),
            )
        ]
    )
    row_part = rows.agg(
        F.count(F.lit(1)).alias("skus_reconciled"),
        F.count_if(is_exception()).alias("exceptions_found"),
        F.coalesce(F.sum("sales_value"), F.lit(0)).cast(MONEY_TYPE).alias("total_sales_value"),
    )
    # Each side is a global aggregate of exactly one row.
    return day_part.crossJoin(count_part).crossJoin(row_part)


def status_distribution(summary: DataFrame) -> DataFrame:
    """SKU count per status and day as a percentage of the day's largest status (one decimal)."""
    largest = F.max("sku_count").over(Window.partitionBy("business_date"))
    pct = F.round(F.col("sku_count").cast("decimal(20,0)") * 100 / largest, 1).cast("double")
    return summary.select(
        "business_date", "reconciliation_status", "sku_count", pct.alias("pct_of_largest")
    )


def daily_status_trend(days: DataFrame, rows: DataFrame) -> DataFrame:
    """Every accepted day crossed with all six statuses, with SKU counts and shares."""
    statuses = F.array(*[F.lit(s) for s in ALL_STATUSES])
    grid = days.where("accepted").select(
        "business_date", F.explode(statuses).alias("reconciliation_status")
    )
    counts = rows.groupBy("business_date", "reconciliation_status").agg(
        F.count(F.lit(1)).alias("sku_count")
    )
    totals = rows.groupBy("business_date").agg(F.count(F.lit(1)).alias("day_rows"))
    out = grid.join(counts, ["business_date", "reconciliation_status"], "left").join(
        totals, "business_date", "left"
    )
    n = F.coalesce("sku_count", F.lit(0)).cast("bigint")
    return out.select(
        "business_date",
        "reconciliation_status",
        n.alias("sku_count"),
        F.when(F.coalesce("day_rows", F.lit(0)) > 0, n / F.col("day_rows"))
        .otherwise(F.lit(0.0))
        .alias("share"),
    )


def weekly_status_rollup(rows: DataFrame) -> DataFrame:
    """Per week (starting Monday) and status, plus an 'ALL' line per week."""
    # Folded per SKU first, with the days of the week as bits: then only SKUs are left to count
    # as distinct, and few rows are repeated for the two levels.
    by_sku = (
        rows.withColumn("week_start", F.date_trunc("week", "business_date").cast("date"))
        .groupBy("week_start", "reconciliation_status", "sku")
        .agg(
            F.count(F.lit(1)).alias("sku_days"),
            F.bit_or(F.expr("shiftleft(1, weekday(business_date))")).alias("_days"),
            F.sum("sales_value").alias("sales_value"),
        )
    )
    levels = [["week_start", "reconciliation_status"], ["week_start"]]
    out = by_sku.groupingSets(levels, *levels[0]).agg(
        F.sum("sku_days").alias("sku_days"),
        F.count_distinct("sku").alias("skus"),
        F.bit_count(F.bit_or("_days")).cast("bigint").alias("days"),
        F.sum("sales_value").cast(MONEY_TYPE).alias("sales_value"),
        F.grouping_id().alias("_level"),
    )
    return out.select(
        "week_start",
        F.when(F.col("_level") == 1, F.lit("ALL"))
        .otherwise(F.col("reconciliation_status"))
        .alias("reconciliation_status"),
        "sku_days",
        "skus",
        "days",
        "sales_value",
    )


def exception_follow_up(rows: DataFrame, owners: DataFrame) -> DataFrame:
    """Each exception with the owning team and action from the fixed owner lookup.

    The lookup has one row per status (a handful of rows that does not grow), so it
    is broadcast; it is first reduced to one row per status so no exception can
    be duplicated.
    """
    lookup = owners.groupBy("reconciliation_status").agg(
        F.first("owner").alias("owner"), F.first("action").alias("action")
    )
    return exceptions(rows).join(F.broadcast(lookup), "reconciliation_status", "left").select(
        "business_date",
        "sku",
        "reconciliation_status",
        "system_variance",
        "warehouse_variance",
        "owner",
        "action",
    )


def all_rule_hits(rows: DataFrame) -> DataFrame:
    """Every rule each row breaks, in priority order, and how many the status hides."""
    hits = rows.withColumn("rules_hit", rules_hit())
    return hits.select(
        "business_date",
        "sku",
        "rules_hit",
        "reconciliation_status",
        F.greatest(F.size("rules_hit") - 1, F.lit(0)).cast("int").alias("hidden_rules"),
    )


def rule_missing_inventory(rows: DataFrame) -> DataFrame:
    return rows.where(~F.col("in_inventory")).select(
        "business_date", "sku", "sold_qty", "sales_value", "posted_adjustment_qty"
    )


def rule_oversell_risk(rows: DataFrame) -> DataFrame:
    available = F.col("opening_stock") + F.col("received_qty") + F.col("posted_adjustment_qty")
    return (
        rows.withColumn("available_qty", available)
        .where(F.col("available_qty") < F.col("sold_qty"))
        .select(
            "business_date",
            "sku",
            "available_qty",
            "sold_qty",
            (F.col("sold_qty") - F.col("available_qty")).alias("shortfall"),
            "reconciliation_status",
        )
    )


def rule_unposted_adjustment(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("unposted_adjustment_qty") != 0).select(
        "business_date", "sku", "unposted_adjustment_qty", "unposted_reasons", "reconciliation_status"
    )


def rule_system_mismatch(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("system_variance") != 0).select(
        "business_date",
        "sku",
        "expected_closing_stock",
        "system_closing_stock",
        "system_variance",
        "reconciliation_status",
    )


def rule_warehouse_mismatch(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("warehouse_variance") != 0).select(
        "business_date",
        "sku",
        "system_closing_stock",
        "warehouse_count",
        "warehouse_variance",
        "reconciliation_status",
    )


def top_variance_skus(rows: DataFrame, top: int = 10) -> DataFrame:
    """Per day, the ``top`` SKUs with the largest absolute system variance (ties by SKU)."""
    order = [F.abs("system_variance").desc(), F.col("sku").asc()]
    best = top_k_within_day(rows.where(F.col("system_variance") != 0), order, "sku", top, "variance_rank")
    return best.select(
        "business_date",
        F.col("variance_rank").cast("int"),
        "sku",
        "system_variance",
        "reconciliation_status",
    )


def negative_system_stock(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("in_inventory") & (F.col("system_closing_stock") < 0)).select(
        "business_date",
        "sku",
        "system_closing_stock",
        "expected_closing_stock",
        "warehouse_count",
        "reconciliation_status",
    )


def unsold_stocked_skus(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("in_inventory") & ~F.col("has_sales")).select(
        "business_date", "sku", "system_closing_stock", "warehouse_count", "reconciliation_status"
    )


def sku_universe(rows: DataFrame) -> DataFrame:
    return rows.select("business_date", "sku", "in_inventory", "has_sales")


STATUS_COUNT_COLUMNS = (
    ("missing", MISSING_INVENTORY_RECORD),
    ("oversell", OVERSELL_RISK),
    ("unposted", UNPOSTED_WAREHOUSE_ADJUSTMENT),
    ("system", SYSTEM_STOCK_MISMATCH),
    ("warehouse", WAREHOUSE_COUNT_MISMATCH),
)

