"""Per-day ranking, top-k and running totals without putting a whole group into one task.

A window partitioned by day alone sends every row of a day to one task. The
distributed alternatives:

* ``ranked_within_day``: range-partition all rows by (day, sort keys), number
  them inside each sorted partition, and add, per partition and day, the count
  of that day's rows in earlier partitions. The offsets come from a table with
  one row per (partition, day), which is tiny, and is broadcast.
* ``top_k_within_day``: keep the top k per (day, hash bucket of the tie-break
  key) first, then the top k per day among those few rows.
* ``running_total``: range-partition by group and order, so a large group spans
  several partitions, and add the totals of its earlier partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocktally.session import materialize

BUCKETS = 64


def ranked_within_day(
    df: DataFrame, order: list[Column], name: str, partitions: int | None = None
) -> DataFrame:
    """``df`` plus ``name``: 1-based position of each row within its business_date by ``order``.

    ``order`` must be a total order within a day. The sorted, numbered rows are
    written once to the shared checkpoint folder, so the counts and the final
    numbering read the very same partitioning.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col("business_date").asc(), *order]
    tagged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_seq", F.monotonically_increasing_id())
    )
    tagged = materialize(tagged, "ranking")
    blocks = tagged.groupBy("_part", "business_date").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first")
    )
    before = Window.partitionBy("business_date").orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = blocks.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    # One row per (partition, day): bounded by partitions times calendar days.
    joined = tagged.join(F.broadcast(offsets.drop("_n")), ["_part", "business_date"])
    position = F.col("_offset") + (F.col("_seq") - F.col("_first")) + 1
    return joined.withColumn(name, position.cast("int")).drop("_part", "_seq", "_first", "_offset")


def top_k_within_day(
    df: DataFrame, order: list[Column], tie_key: str, k: int, name: str, buckets: int = BUCKETS
) -> DataFrame:
    """The first ``k`` rows of each business_date by ``order``, numbered 1..k in ``name``."""
    bucket = F.pmod(F.xxhash64(F.col(tie_key)), F.lit(buckets))
    local = Window.partitionBy("business_date", "_bucket").orderBy(*order)
    candidates = (
        df.withColumn("_bucket", bucket)
        .withColumn("_local", F.row_number().over(local))
        .where(F.col("_local") <= k)
        .drop("_bucket", "_local")
    )
    final = Window.partitionBy("business_date").orderBy(*order)
    return candidates.withColumn(name, F.row_number().over(final)).where(F.col(name) <= k)


def running_total(df: DataFrame, keys: list[str], order: str, value: str, name: str) -> DataFrame:
    """``df`` plus ``name``: the sum of ``value`` up to and including each row of its group.

    Groups are given by ``keys``; ``order`` must be unique within one. The ranges
    are written once to the shared checkpoint folder, so the totals before each
    range and those within it come from the very same partitioning.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = df.repartitionByRange(n, *keys, order).withColumn("_part", F.spark_partition_id())
    ranges = materialize(ranges, "running-total")
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranges.groupBy("_part", *keys).agg(F.sum(value).alias("_sum"))
    before = totals.select("_part", *keys, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("_part", *keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    summed = ranges.withColumn(name, F.sum(value).over(within)).join(before, ["_part", *keys])
    return summed.withColumn(name, F.col(name) + F.col("_before")).drop("_part", "_before")
