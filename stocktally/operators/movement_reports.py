"""Reports on the sales and adjustment records themselves.

They explain things the single-status reconciliation hides: flag values the
exact-match rules ignore, order lines re-sent on later days, adjustments that
never reach a reconciled SKU, names that differ for one SKU, and which feed a
reconciled row came from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktally.contracts import (
    COMPLETED,
    KNOWN_CHANNELS,
    KNOWN_POSTED_FLAGS,
    KNOWN_STATUSES,
    MATCHED,
    POSTED,
    SALES,
    UNPOSTED,
)
from stocktally.functions.text import parse_iso_date
from stocktally.operators.movements import adjustment_totals, completed_sales, line_value, money
from stocktally.operators.reports import STATUS_COUNT_COLUMNS


def unrecognised_flag_values(current_sales: DataFrame, current_adjustments: DataFrame) -> DataFrame:
    """Stripped status, channel and posted flag values the rules do not recognise.

    Inputs are stripped records of current files of all days.
    """
    checks = [
        (current_sales, "status", KNOWN_STATUSES),
        (current_sales, "channel", KNOWN_CHANNELS),
        (current_adjustments, "posted_to_erp", KNOWN_POSTED_FLAGS),
    ]
    parts = []
    for df, column, known in checks:
        value = F.col(column)
        parts.append(
            df.where(value.isNotNull() & (value != "") & ~value.isin(*known)).select(
                F.lit(column).alias("column_name"), value.alias("value"), "business_date"
            )
        )
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return rows.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("business_date").alias("business_dates")
    )


def cross_file_duplicate_orders(current_sales: DataFrame) -> DataFrame:
    """Order ids found in current sales files of two or more business dates.

    The ids are found by their first and last date alone; only their records are
    then compared whole.
    """
    first, last = F.min("business_date"), F.max("business_date")
    sent_again = (
        current_sales.where(F.col("order_id") != "")
        .groupBy("order_id")
        .agg(first.alias("first_date"), last.alias("last_date"))
        .where(F.col("first_date") < F.col("last_date"))
        .select("order_id")
    )
    row_value = F.struct(*[F.col(c) for c in SALES.columns])
    return (
        current_sales.join(sent_again, "order_id", "left_semi")
        .groupBy("order_id")
        .agg(
            F.count_distinct("business_date").alias("days"),
            first.alias("first_date"),
            last.alias("last_date"),
            F.count(F.lit(1)).alias("records"),
            F.min(row_value).eqNullSafe(F.max(row_value)).alias("identical"),
        )
    )


def late_order_lines(sales: DataFrame) -> DataFrame:
    """Staged sales lines per business date and lag (business date minus order date) in days."""
    lag = F.date_diff("business_date", parse_iso_date("order_date")).cast("int")
    completed = F.col("status") == COMPLETED
    return (
        sales.withColumn("lag_days", lag)
        .groupBy("business_date", "lag_days")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.coalesce(F.sum(F.when(completed, F.col("quantity_sold"))), F.lit(0))
            .cast("bigint")
            .alias("completed_qty"),
        )
    )


def adjustment_reason_summary(adjustments: DataFrame) -> DataFrame:
    """Staged adjustments by reason and posting (posted, unposted or other)."""
    flag = F.col("posted_to_erp")
    posting = (
        F.when(flag == POSTED, F.lit("posted"))
        .when(flag == UNPOSTED, F.lit("unposted"))
        .otherwise(F.lit("other"))
    )
    return (
        adjustments.withColumn("posting", posting)
        .groupBy("reason", "posting")
        .agg(
            F.count(F.lit(1)).alias("adjustments"),
            F.sum("adjustment_qty").alias("net_qty"),
            F.sum(F.abs("adjustment_qty")).alias("abs_qty"),
            F.count_distinct("sku").alias("skus"),
        )
    )


def completed_sales_by_channel(sales: DataFrame) -> DataFrame:
    """Completed sales per business date and channel: lines, units and value."""
    return (
        completed_sales(sales)
        .groupBy("business_date", "channel")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("quantity_sold").alias("units"),
            money(F.sum(line_value())).alias("sales_value"),
        )
    )


def dropped_adjustment_skus(adjustments: DataFrame, universe: DataFrame) -> DataFrame:
    """Adjustments of SKUs that are neither stocked nor sold that day, per day and SKU."""
    totals = adjustment_totals(adjustments)
    zero = F.lit(0).cast("bigint")
    return totals.join(universe.select("business_date", "sku"), ["business_date", "sku"], "left_anti").select(
        "business_date",
        "sku",
        "adjustments",
        "net_qty",
        F.coalesce("posted_adjustment_qty", zero).alias("posted_qty"),
        F.coalesce("unposted_adjustment_qty", zero).alias("unposted_qty"),
    )


def ignored_adjustment_flags(adjustments: DataFrame, universe: DataFrame) -> DataFrame:
    """Adjustments whose flag is neither exactly 'Yes' nor exactly 'No', per day and SKU."""
    flag = F.col("posted_to_erp")
    ignored = adjustments.where(~flag.isin(POSTED, UNPOSTED))
    per_sku = ignored.groupBy("business_date", "sku").agg(
        F.count(F.lit(1)).alias("adjustments"),
        F.sum("adjustment_qty").alias("ignored_qty"),
        F.array_sort(F.collect_set(flag)).alias("flags"),
    )
    marker = universe.select("business_date", "sku", F.lit(True).alias("in_universe"))
    return per_sku.join(marker, ["business_date", "sku"], "left").select(
        "business_date",
        "sku",
        "adjustments",
        "ignored_qty",
        "flags",
        F.coalesce("in_universe", F.lit(False)).alias("in_universe"),
    )


def product_name_conflicts(sales: DataFrame, inventory: DataFrame) -> DataFrame:
    """SKUs with two or more distinct names over staged sales and snapshot rows of accepted days.

    Distinct (sku, name) pairs are formed first, so a SKU on many sales lines is
    folded map-side before it is counted.
    """
    names = (
        sales.select("sku", F.col("product_name").alias("name"))
        .unionByName(inventory.select("sku", F.col("product_name").alias("name")))
        .distinct()
        .groupBy("sku")
        .agg(F.count(F.lit(1)).alias("names"))
        .where(F.col("names") >= 2)
    )
    latest_snapshot = inventory.groupBy("sku").agg(
        F.max(F.struct("business_date", "product_name")).alias("_latest")
    )
    sales_name = completed_sales(sales).groupBy("sku").agg(
        F.max("product_name").alias("greatest_sales_name")
    )
    out = names.join(latest_snapshot, "sku", "left").join(sales_name, "sku", "left")
    snapshot_name = F.col("_latest.product_name")
    return out.select(
        "sku",
        "names",
        snapshot_name.alias("snapshot_name"),
        "greatest_sales_name",
        F.coalesce(snapshot_name, F.col("greatest_sales_name")).alias("reported_name"),
    )


def exceptions_by_feed(rows: DataFrame, sales: DataFrame, inventory: DataFrame) -> DataFrame:
    """Reconciled SKUs and exceptions per delivery feed and day.

    A row belongs to the feed of its snapshot file, else to the smallest feed
    among current sales files with a completed sale of it that day. ``sales`` and
    ``inventory`` are staged with lineage (they carry ``feed``).
    """
    stock_feed = inventory.select("business_date", "sku", F.col("feed").alias("_stock_feed"))
    sales_feed = completed_sales(sales).groupBy("business_date", "sku").agg(
        F.min("feed").alias("_sales_feed")
    )
    owned = (
        rows.select("business_date", "sku", "reconciliation_status")
        .join(stock_feed, ["business_date", "sku"], "left")
        .join(sales_feed, ["business_date", "sku"], "left")
        .withColumn("feed", F.coalesce("_stock_feed", "_sales_feed"))
    )
    status = F.col("reconciliation_status")
    return owned.groupBy("feed", "business_date").agg(
        F.count(F.lit(1)).alias("skus"),
        F.count_if(status != MATCHED).alias("exceptions"),
        *[F.count_if(status == name).alias(alias) for alias, name in STATUS_COUNT_COLUMNS],
    )



def adjustment_posting_lag(adjustments: DataFrame) -> DataFrame:
    """Posted adjustments by reason and lag: business date of the delivery that posted them
    minus their own adjustment date, in days (null when the date is not yyyy-mm-dd).

    Shows which kinds of correction wait longest before they reach the stock system.
    """
    lag = F.date_diff("business_date", parse_iso_date("adjustment_date")).cast("int")
    return (
        adjustments.where(F.col("posted_to_erp") == POSTED)
        .withColumn("lag_days", lag)
        .groupBy("reason", "lag_days")
        .agg(
            F.count(F.lit(1)).alias("adjustments"),
            F.sum("adjustment_qty").alias("net_qty"),
            F.count_distinct("sku").alias("skus"),
        )
    )
