"""Analyses across business dates: streaks, transitions, chronic SKUs, stock continuity.

These look at one SKU over many days. Windows are partitioned by SKU, so a
window holds at most one row per accepted day for one SKU (bounded by the
calendar, never by data volume). Day ordering uses a small table of accepted
days with their position, joined back by broadcast because its size is
bounded by the number of calendar days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocktally.contracts import MATCHED


def accepted_day_index(days: DataFrame) -> DataFrame:
    """Accepted business dates numbered 1, 2, ... in date order (business_date, day_index).

    One row per accepted calendar day, so the single-partition window is over a
    table whose size is bounded by the calendar.
    """
    return days.where("accepted").select(
        "business_date",
        F.row_number().over(Window.orderBy("business_date")).alias("day_index"),
    )


def _exceptions_with_index(days: DataFrame, rows: DataFrame) -> DataFrame:
    return rows.where(F.col("reconciliation_status") != MATCHED).join(
        F.broadcast(accepted_day_index(days)), "business_date"
    )


def exception_runs(days: DataFrame, rows: DataFrame) -> DataFrame:
    """Each exception row tagged with the first day of its run of consecutive accepted days.

    Gaps and islands: within a run, day_index minus the row's rank per SKU is
    constant, so that difference identifies the run.
    """
    tagged = _exceptions_with_index(days, rows)
    w = Window.partitionBy("sku").orderBy("day_index")
    tagged = tagged.withColumn("_run", F.col("day_index") - F.row_number().over(w))
    first = F.min("business_date").over(Window.partitionBy("sku", "_run"))
    return tagged.withColumn("first_seen_date", first)


def sku_exception_streaks(days: DataFrame, rows: DataFrame) -> DataFrame:
    """Maximal runs of consecutive accepted days on which a SKU is in exception."""
    tagged = _exceptions_with_index(days, rows)
    w = Window.partitionBy("sku").orderBy("day_index")
    tagged = tagged.withColumn("_run", F.col("day_index") - F.row_number().over(w))
    return tagged.groupBy("sku", "_run").agg(
        F.min("business_date").alias("streak_start"),
        F.max("business_date").alias("streak_end"),
        F.count(F.lit(1)).alias("days"),
        F.array_sort(F.collect_set("reconciliation_status")).alias("statuses"),
    ).drop("_run")


def status_transitions(rows: DataFrame) -> DataFrame:
    """Counts of (previous status, status) pairs between a SKU's consecutive reconciliations."""
    w = Window.partitionBy("sku").orderBy("business_date")
    pairs = rows.select(
        "sku",
        F.lag("reconciliation_status").over(w).alias("from_status"),
        F.col("reconciliation_status").alias("to_status"),
    ).where(F.col("from_status").isNotNull())
    return pairs.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("sku").alias("skus")
    )


def chronic_exception_skus(rows: DataFrame, min_days: int = 5) -> DataFrame:
    """SKUs in exception on at least ``min_days`` days, with their commonest exception."""
    per_status = rows.groupBy("sku", "reconciliation_status").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.abs("system_variance")).alias("abs_var"),
    )
    is_exc = F.col("reconciliation_status") != MATCHED
    # Commonest exception status: the smallest (-rows, status) pair, so ties go
    # to the smaller status text.
    return (
        per_status.groupBy("sku")
        .agg(
            F.sum("n").alias("days_seen"),
            F.sum(F.when(is_exc, F.col("n")).otherwise(0)).alias("exception_days"),
            F.min(
                F.when(is_exc, F.struct((-F.col("n")).alias("neg_n"), F.col("reconciliation_status")))
            ).alias("_top"),
            F.sum("abs_var").alias("total_abs_system_variance"),
        )
        .where(F.col("exception_days") >= min_days)
        .select(
            "sku",
            F.col("days_seen").cast("bigint"),
            F.col("exception_days").cast("bigint"),
            F.col("_top.reconciliation_status").alias("top_status"),
            F.col("total_abs_system_variance").cast("bigint"),
        )
    )


def stock_continuity_breaks(days: DataFrame, inventory: DataFrame) -> DataFrame:
    """SKUs whose opening stock differs from the previous calendar day's system closing stock.

    Both days must be accepted; ``inventory`` is the staged snapshot table, which
    holds one row per accepted day and SKU.
    """
    today = inventory.select("business_date", "sku", "opening_stock")
    previous = inventory.select(
        F.date_add("business_date", 1).alias("business_date"),
        "sku",
        F.col("system_closing_stock").alias("previous_closing"),
    )
    return (
        today.join(previous, ["business_date", "sku"])
        .where(F.col("opening_stock") != F.col("previous_closing"))
        .select(
            "business_date",
            "sku",
            "previous_closing",
            "opening_stock",
            (F.col("opening_stock") - F.col("previous_closing")).alias("gap"),
        )
    )


def stock_roll_forward(rows: DataFrame) -> DataFrame:
    """Stock rolled forward from each SKU's first snapshot by recorded movements only."""
    stocked = rows.where("in_inventory")
    w = Window.partitionBy("sku").orderBy("business_date")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    movement = F.col("received_qty") - F.col("sold_qty") + F.col("posted_adjustment_qty")
    projected = F.first("opening_stock").over(w) + F.sum(movement).over(running)
    return stocked.select(
        "business_date",
        "sku",
        projected.alias("projected_closing"),
        "system_closing_stock",
    ).withColumn("drift", F.col("system_closing_stock") - F.col("projected_closing"))


def sku_latest_status(rows: DataFrame) -> DataFrame:
    """Each SKU's latest reconciliation row plus days_seen and exception_days.

    Computed as one aggregation (max_by on business_date), which Spark folds
    map-side, rather than a per-SKU window.
    """
    columns = [c for c in rows.columns if c not in ("in_inventory", "has_sales")]
    latest = F.max_by(F.struct(*columns), F.col("business_date"))
    out = rows.groupBy("sku").agg(
        latest.alias("_row"),
        F.count(F.lit(1)).alias("days_seen"),
        F.count_if(F.col("reconciliation_status") != MATCHED).alias("exception_days"),
    )
    return out.select("_row.*", "days_seen", "exception_days")


def stock_value_at_risk(rows: DataFrame) -> DataFrame:
    """Money value of each exception's variances, so reviewers can rank exceptions by money.

    A SKU's unit value on a day is its average completed-sale price over its
    reconciliations up to and including that day (total sales value over total
    units sold, days without sales adding nothing); null until the SKU has sold.
    The window is per SKU, so it holds at most one row per accepted day.
    """
    w = Window.partitionBy("sku").orderBy("business_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    sold = F.when(F.col("sold_qty") > 0, F.col("sold_qty"))
    value = F.when(F.col("sold_qty") > 0, F.col("sales_value"))
    units = F.sum(sold).over(w)
    # An estimate, so a double: the price is an average, not a booked amount.
    unit_value = F.when(units > 0, F.sum(value).over(w).cast("double") / units)
    priced = rows.withColumn("unit_value", unit_value)
    at_risk = [
        F.round(F.abs(F.col(c)) * F.col("unit_value"), 2).alias(f"{c.split('_')[0]}_value_at_risk")
        for c in ("system_variance", "warehouse_variance")
    ]
    return priced.where(F.col("reconciliation_status") != MATCHED).select(
        "business_date", "sku", "reconciliation_status", "unit_value", *at_risk
    )
