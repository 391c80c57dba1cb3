"""Closing calendar months: one stock statement per SKU that ties opening to closing stock.

    opening_stock + received_qty - sold_qty + posted_adjustment_qty
        + carryover_gap + system_variance = system_closing_stock

``carryover_gap`` is stock that appeared or vanished between one snapshot and the
next, ``system_variance`` what no movement explains within the days. Sales on days
without a stock record stay outside the equation, in ``unstocked_sold_qty``.

The statements are CSV files in a :class:`~stocktally.sinks.tables.DayStore`, which
keeps each month under its first day and replaces it whole when it is closed again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stocktally.contracts import MONEY_TYPE
from stocktally.sinks.reports import CSV_OPTIONS, READ_OPTIONS
from stocktally.sinks.tables import DayStore, overwrite_days

STATEMENT_SCHEMA = (
    "month_start date, sku string, opening_stock bigint, received_qty bigint, sold_qty bigint, "
    "posted_adjustment_qty bigint, carryover_gap bigint, system_variance bigint, "
    "system_closing_stock bigint, warehouse_count bigint, unstocked_sold_qty bigint, "
    f"sales_value {MONEY_TYPE}"
)


def _month(day: str) -> F.Column:
    return F.trunc(day, "month")


def month_statements(rows: DataFrame) -> DataFrame:
    """One statement per calendar month and SKU with a reconciliation row in it.

    ``rows`` are those of the reconciliation with its flags. A SKU without a stock
    record in a month keeps the stock of its latest record before, or 0.
    """
    earlier = Window.partitionBy("sku").orderBy("business_date").rowsBetween(Window.unboundedPreceding, -1)
    stocked, day, zero = F.col("in_inventory"), F.col("business_date"), F.lit(0).cast("bigint")
    stock = F.when(stocked, F.struct("system_closing_stock", "warehouse_count"))
    days = rows.withColumn("before", F.last(stock, True).over(earlier))
    stocked_day = F.when(stocked, day)  # rows without one are passed over by min_by and max_by
    gap = F.col("opening_stock") - F.coalesce("before.system_closing_stock", "opening_stock")

    def total(value: str | F.Column, condition: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(condition, F.col(value) if isinstance(value, str) else value)), zero)

    months = days.groupBy(_month("business_date").alias("month_start"), "sku").agg(
        F.min_by("before", day).alias("before"),
        F.min_by("opening_stock", stocked_day).alias("first_opening"),
        F.max_by(stock, stocked_day).alias("last"),
        *[total(c, stocked).alias(c) for c in ("received_qty", "sold_qty", "posted_adjustment_qty", "system_variance")],
        total(gap, stocked).alias("carryover_gap"),
        total("sold_qty", ~stocked).alias("unstocked_sold_qty"),
        F.sum("sales_value").cast(MONEY_TYPE).alias("sales_value"),
    )
    return months.select(
        "month_start",
        "sku",
        F.coalesce("before.system_closing_stock", "first_opening", zero).alias("opening_stock"),
        *["received_qty", "sold_qty", "posted_adjustment_qty", "carryover_gap", "system_variance"],
        *[F.coalesce(f"last.{c}", f"before.{c}", zero).alias(c) for c in ("system_closing_stock", "warehouse_count")],
        "unstocked_sold_qty",
        "sales_value",
    )


def close_months(store: DayStore, rows: DataFrame, days: DataFrame) -> None:
    """Write the statements of all months that ``days`` (business_date) fall in, and publish them.

    A month closed before is replaced, also by nothing if none of its days has rows any more.
    """
    run = store.new_run()
    closed = days.select(_month("business_date").alias("business_date")).distinct()
    statements = month_statements(rows).withColumn("business_date", F.col("month_start"))
    statements = statements.join(closed, "business_date", "left_semi")
    overwrite_days(statements, store.path("statements", run), "csv", **CSV_OPTIONS)
    store.publish(closed, run)


def read_statements(spark: SparkSession, folder: str) -> DataFrame:
    """The current statement of every closed month."""
    schema = f"{STATEMENT_SCHEMA}, business_date date"
    return DayStore(spark, folder).read("statements", schema, fmt="csv", **READ_OPTIONS).drop("business_date")
