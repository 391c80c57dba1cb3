"""Reconciliation at the grain of SKU per calendar day, using each record's own date.

The daily job reconciles what one delivery reports. This view pools the
staged records of all accepted days and regroups them by the date written on
each record (order_date, snapshot_date, adjustment_date), so a sale reported a
day late counts on the day it happened. Records whose date is not a valid
yyyy-mm-dd date are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktally.contracts import ADJUSTMENTS, INVENTORY, SALES, Extract
from stocktally.functions.text import parse_iso_date
from stocktally.operators.reconcile import reconcile_rows, reconciliation_columns


def by_record_date(staged: DataFrame, extract: Extract) -> DataFrame:
    """Staged rows re-keyed by their own date; rows without a valid date are dropped.

    The file's business date is kept as ``file_business_date``.
    """
    day = parse_iso_date(extract.date_column)
    return (
        staged.withColumnRenamed("business_date", "file_business_date")
        .withColumn("business_date", day)
        .where(F.col("business_date").isNotNull())
    )


def one_snapshot_per_day(inventory: DataFrame) -> DataFrame:
    """Keep one snapshot row per day and SKU: the latest file business date, then the
    smallest file_id, then the smallest record_no.

    An aggregation (min of an ordering struct) rather than a window, so it folds
    map-side however many rows share a day and SKU.
    """
    pick = F.min(
        F.struct(
            F.negative(F.unix_date("file_business_date")).alias("_d"),
            F.col("file_id"),
            F.col("record_no"),
            *[F.col(c) for c in INVENTORY.columns if c != "sku"],
        )
    )
    chosen = inventory.groupBy("business_date", "sku").agg(pick.alias("_p"))
    return chosen.select(
        "business_date", "sku", *[F.col(f"_p.{c}").alias(c) for c in INVENTORY.columns if c != "sku"]
    )


def reconcile_by_day(sales: DataFrame, inventory: DataFrame, adjustments: DataFrame) -> DataFrame:
    """Reconcile staged rows (with lineage: file_id, record_no) by each record's own date."""
    rows = reconcile_rows(
        by_record_date(sales, SALES),
        one_snapshot_per_day(by_record_date(inventory, INVENTORY)),
        by_record_date(adjustments, ADJUSTMENTS),
    )
    return rows.select(reconciliation_columns())
