"""Persistent tables maintained day by day: exception history and each SKU's latest status.

Exception history
    A day store holding the exceptions of each merged (accepted) day. Merging a
    day again replaces its rows, also when it has no exceptions any more, and
    never touches other days. ``first_seen_date`` is derived when the history is
    read, so merging an earlier day again also changes the runs of later days.

Latest status per SKU
    One row per SKU with its latest reconciliation row, plus the dates it was
    seen and in exception. An upsert merges new days into the previous version
    with a full outer join on SKU and writes a new version; the per-SKU date
    sets make reapplying a day idempotent and the result independent of the
    order in which days are applied; a day applied again with another status
    counts by its new one. The sets are bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktally.contracts import MATCHED
from stocktally.operators.history import exception_runs
from stocktally.operators.reconcile import RECONCILIATION_SCHEMA, reconciliation_columns
from stocktally.sinks.tables import DayStore, overwrite_days, table_exists


def merge_exception_history(history_dir: str, rows: DataFrame, merged_days: DataFrame) -> None:
    """Merge the reconciliation ``rows`` of ``merged_days`` (accepted days) into the history."""
    store = DayStore(rows.sparkSession, history_dir)
    run = store.new_run()
    exceptions = rows.where(F.col("reconciliation_status") != MATCHED).select(reconciliation_columns())
    overwrite_days(exceptions.join(merged_days, "business_date", "left_semi"), store.path("exceptions", run))
    store.publish(merged_days, run)


def read_exception_history(spark: SparkSession, history_dir: str) -> DataFrame:
    """The history: every merged day's exceptions with first_seen_date."""
    store = DayStore(spark, history_dir)
    exceptions = store.read("exceptions", RECONCILIATION_SCHEMA)
    days = store.last().select("business_date", F.lit(True).alias("accepted"))
    return exception_runs(days, exceptions).select(*reconciliation_columns(), "first_seen_date")


def _day_rows_as_latest(rows: DataFrame) -> DataFrame:
    columns = reconciliation_columns()
    latest = F.max_by(F.struct(*columns), F.col("business_date"))
    exc = F.col("reconciliation_status") != MATCHED
    return rows.groupBy("sku").agg(
        latest.alias("row"),
        F.array_sort(F.collect_set("business_date")).alias("seen_dates"),
        F.array_sort(F.collect_set(F.when(exc, F.col("business_date")))).alias("exception_dates"),
    )


def upsert_latest_status(spark: SparkSession, table_dir: str, rows: DataFrame) -> str:
    """Merge reconciliation ``rows`` (one or more days) into the latest-status table.

    Returns the folder of the new version. For each SKU the row of the later
    business date wins; the date sets grow by the days applied, so applying a day twice or in
    any order gives the same table.
    """
    incoming = _day_rows_as_latest(rows)
    versions = f"{table_dir}/versions"
    previous_version = _current_version(spark, table_dir)
    if previous_version is None:
        merged = incoming
        version = 1
    else:
        old = spark.read.parquet(f"{versions}/{previous_version:08d}")
        a, b = old.alias("a"), incoming.alias("b")
        pick_new = F.col("a.row").isNull() | (
            F.col("b.row").isNotNull() & (F.col("b.row.business_date") >= F.col("a.row.business_date"))
        )

        def dates(name: str) -> Column:
            return F.coalesce(F.col(name), F.array().cast("array<date>"))

        merged = a.join(b, "sku", "full").select(
            "sku",
            F.when(pick_new, F.col("b.row")).otherwise(F.col("a.row")).alias("row"),
            F.array_sort(F.array_union(dates("a.seen_dates"), dates("b.seen_dates"))).alias("seen_dates"),
            F.array_sort(
                F.array_union(
                    F.array_except(dates("a.exception_dates"), dates("b.seen_dates")), dates("b.exception_dates")
                )
            ).alias("exception_dates"),
        )
        version = previous_version + 1
    path = f"{versions}/{version:08d}"
    merged.write.mode("errorifexists").parquet(path)
    spark.createDataFrame([(version,)], "version int").write.mode("append").parquet(f"{table_dir}/_versions")
    return path


def _current_version(spark: SparkSession, table_dir: str) -> int | None:
    if not table_exists(spark, f"{table_dir}/_versions"):
        return None
    row = spark.read.parquet(f"{table_dir}/_versions").agg(F.max("version")).first()
    return None if row is None else row[0]


def read_latest_status(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current version: each SKU's latest row with days_seen and exception_days."""
    version = _current_version(spark, table_dir)
    if version is None:
        raise FileNotFoundError(f"no latest-status table under {table_dir}")
    table = spark.read.parquet(f"{table_dir}/versions/{version:08d}")
    return table.select(
        "row.*",
        F.size("seen_dates").cast("bigint").alias("days_seen"),
        F.size("exception_dates").cast("bigint").alias("exception_days"),
    )
