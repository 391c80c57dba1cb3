"""How feeds deliver: arrival delays, re-deliveries, delivery quality and hourly flow.

File-level questions are answered on the file table (one row per delivered
file); record-level ones fold records per file first, so only small per-file
tables are joined.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocktally.contracts import EXTRACTS
from stocktally.functions.text import strip
from stocktally.sources.landing import Landing

SECONDS_PER_HOUR = 3600.0


def day_end(business_date: str | Column = "business_date") -> Column:
    """Midnight that ends the business date, as a timestamp without time zone (like arrived_at)."""
    d = F.col(business_date) if isinstance(business_date, str) else business_date
    return F.date_add(d, 1).cast("timestamp_ntz")


def _hours(later: Column, earlier: Column) -> Column:
    micros = F.timestamp_diff("MICROSECOND", earlier, later)
    return micros.cast("double") / F.lit(SECONDS_PER_HOUR * 1_000_000)


def extract_arrival_delays(files: DataFrame) -> DataFrame:
    """Per source, feed and business date: first and last arrival, revisions and delays in hours."""
    latest = F.max_by(F.col("arrived_at"), F.struct("revision", "file_id"))
    out = files.groupBy("source", "feed", "business_date").agg(
        F.min("arrived_at").alias("first_arrival"),
        latest.alias("last_arrival"),
        F.count(F.lit(1)).alias("revisions"),
    )
    return out.select(
        "source",
        "feed",
        "business_date",
        "first_arrival",
        "last_arrival",
        "revisions",
        _hours(F.col("first_arrival"), day_end()).alias("hours_after_day_end"),
        _hours(F.col("last_arrival"), F.col("first_arrival")).alias("correction_hours"),
    )


def feed_delivery_quality(files: DataFrame, late_hours: float = 24.0) -> DataFrame:
    """Per feed: slots, files, faulty first deliveries, corrected and uncorrected slots, late slots.

    ``files`` is the checked file table (with is_current and violations).
    """
    faulty = F.col("violations") > 0
    slots = files.groupBy("feed", "source", "business_date").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if((F.col("revision") == 1) & faulty).alias("faulty_first"),
        F.max(F.when(F.col("is_current"), faulty)).alias("current_faulty"),
        F.max(F.when(~F.col("is_current"), faulty)).alias("earlier_faulty"),
        F.min("arrived_at").alias("first_arrival"),
    )
    late = _hours(F.col("first_arrival"), day_end()) > late_hours
    return slots.groupBy("feed").agg(
        F.count(F.lit(1)).alias("slots"),
        F.sum("files").cast("bigint").alias("files"),
        F.sum("faulty_first").cast("bigint").alias("faulty_first"),
        F.count_if(~F.col("current_faulty") & F.coalesce("earlier_faulty", F.lit(False))).alias(
            "corrected"
        ),
        F.count_if(F.col("current_faulty")).alias("uncorrected"),
        F.count_if(late).alias("late"),
    )


def redelivery_changes(landing: Landing) -> DataFrame:
    """For each re-delivered file, how its records differ from the revision it replaces.

    Records are compared as multisets of stripped required values. Each record
    is tagged with the (new file) pair it belongs to, then all records of both
    sides are counted per distinct value tuple in one aggregation.
    """
    files = landing.files
    w = Window.partitionBy("source", "feed", "business_date").orderBy("revision", "file_id")
    chained = files.select(
        "file_id",
        "source",
        "header",
        "revision",
        F.lag("file_id").over(w).alias("previous_file_id"),
        F.lag("header").over(w).alias("previous_header"),
    )
    pairs = chained.where((F.col("revision") > 1) & F.col("previous_file_id").isNotNull())

    parts = []
    for e in EXTRACTS:
        values = landing.records(e).select(
            "file_id", F.array(*[strip(c) for c in e.columns]).alias("_values")
        )
        mine = pairs.where(F.col("source") == e.source).select("file_id", "previous_file_id")
        new_side = values.join(mine, "file_id").select(
            F.col("file_id").alias("pair"), "_values", F.lit(1).alias("new_n"), F.lit(0).alias("old_n")
        )
        old_side = values.join(
            mine.withColumnRenamed("file_id", "pair").withColumnRenamed("previous_file_id", "file_id"),
            "file_id",
        ).select("pair", "_values", F.lit(0).alias("new_n"), F.lit(1).alias("old_n"))
        parts.append(new_side.unionByName(old_side))
    counted = (
        reduce(DataFrame.unionByName, parts)
        .groupBy("pair", "_values")
        .agg(F.sum("new_n").alias("new_n"), F.sum("old_n").alias("old_n"))
        .groupBy("pair")
        .agg(
            F.sum("old_n").alias("old_records"),
            F.sum("new_n").alias("new_records"),
            F.sum(F.greatest(F.col("new_n") - F.col("old_n"), F.lit(0))).alias("records_added"),
            F.sum(F.greatest(F.col("old_n") - F.col("new_n"), F.lit(0))).alias("records_removed"),
        )
        .withColumnRenamed("pair", "file_id")
    )
    out = pairs.join(counted, "file_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "file_id",
        "previous_file_id",
        F.coalesce(F.col("old_records").cast("bigint"), zero).alias("old_records"),
        F.coalesce(F.col("new_records").cast("bigint"), zero).alias("new_records"),
        F.coalesce(F.col("records_added").cast("bigint"), zero).alias("records_added"),
        F.coalesce(F.col("records_removed").cast("bigint"), zero).alias("records_removed"),
        (~F.col("header").eqNullSafe(F.col("previous_header"))).alias("header_changed"),
    )


def hourly_arrivals(files: DataFrame) -> DataFrame:
    """Files, records and zero-byte files per hour of arrival and source.

    ``files`` is the checked file table, which carries each file's record count.
    """
    hour = F.window("arrived_at", "1 hour")
    return (
        files.groupBy(hour.alias("w"), "source")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.sum("records").cast("bigint").alias("records"),
            F.count_if(F.col("byte_count") == 0).alias("zero_byte"),
        )
        .select(F.col("w.start").alias("window_start"), "source", "files", "records", "zero_byte")
    )
