"""Estimates and forecasts over reconciliation history.

* Sketch-based answers (distinct counts, quantiles) use Spark's HyperLogLog++
  and percentile sketches, which merge partial results map-side.
* The demand forecast and the count-mismatch risk are simple, explainable
  models fitted per SKU with aggregations over the daily history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktally.contracts import WAREHOUSE_COUNT_MISMATCH
from stocktally.operators.history import accepted_day_index

QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_skus_sold(completed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct SKUs with a completed sale, per day (HyperLogLog++)."""
    return completed.groupBy("business_date").agg(
        F.approx_count_distinct("sku", rsd).alias("skus_sold")
    )


def approx_variance_quantiles(rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per day, approximate quantiles of absolute system variance (rank error about 1/accuracy)."""
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    per_day = rows.groupBy("business_date").agg(
        F.percentile_approx(F.abs("system_variance"), qs, accuracy).alias("_values")
    )
    return per_day.select(
        "business_date",
        F.posexplode("_values").alias("_i", "value"),
    ).select(
        "business_date",
        F.element_at(qs, F.col("_i") + 1).cast("double").alias("q"),
        F.col("value").cast("bigint").alias("value"),
    )


def top_selling_skus(sales_by_sku: DataFrame, min_share: float = 0.01) -> DataFrame:
    """SKUs carrying at least ``min_share`` of a day's completed units.

    Exact per-SKU totals are cheap here because partial aggregation has already
    folded each SKU's lines; the day totals are a small aggregate joined back.
    """
    totals = sales_by_sku.groupBy("business_date").agg(F.sum("sold_qty").alias("_total"))
    return (
        sales_by_sku.join(totals, "business_date")
        .where((F.col("_total") > 0) & (F.col("sold_qty") >= F.col("_total") * F.lit(min_share)))
        .select("business_date", "sku", F.col("sold_qty").alias("est_units"))
    )


def _daily_series(days: DataFrame, rows: DataFrame, value: Column) -> DataFrame:
    """A dense per-SKU series over accepted days from each SKU's first appearance on.

    Days on which a SKU has no reconciliation row count as 0. The series is
    bounded by the calendar for each SKU.
    """
    index = F.broadcast(accepted_day_index(days))
    observed = rows.join(index, "business_date").select("sku", "day_index", value.alias("value"))
    first = observed.groupBy("sku").agg(F.min("day_index").alias("_first"))
    last_day = index.agg(F.max("day_index").alias("_last"))
    # last_day is a single-row aggregate; attaching it to every SKU is linear.
    grid = first.crossJoin(F.broadcast(last_day)).select(
        "sku", F.explode(F.sequence("_first", "_last")).alias("day_index")
    )
    return grid.join(observed, ["sku", "day_index"], "left").select(
        "sku", "day_index", F.coalesce("value", F.lit(0)).cast("double").alias("value")
    )


def sku_demand_forecast(days: DataFrame, rows: DataFrame, alpha: float = 0.3) -> DataFrame:
    """Forecast each SKU's completed units on the next business date.

    Exponentially weighted average of the SKU's daily completed units over
    accepted days (weight ``alpha`` on the latest day), computed as one
    aggregation: sum(w_i * x_i) / sum(w_i) with w_i = (1 - alpha)^(age_i).
    """
    series = _daily_series(days, rows, F.col("sold_qty"))
    last = accepted_day_index(days).agg(
        F.max("day_index").alias("_last"), F.max("business_date").alias("_last_date")
    )
    age = F.col("_last") - F.col("day_index")
    weight = F.pow(F.lit(1.0 - alpha), age)
    # ``last`` is a single-row aggregate, broadcast to every row.
    fitted = series.crossJoin(F.broadcast(last)).groupBy("sku", "_last_date").agg(
        (F.sum(weight * F.col("value")) / F.sum(weight)).alias("forecast_units"),
        F.avg("value").alias("mean_units"),
        F.count(F.lit(1)).alias("history_days"),
    )
    return fitted.select(
        "sku",
        F.date_add("_last_date", 1).alias("forecast_date"),
        F.round("forecast_units", 3).alias("forecast_units"),
        F.round("mean_units", 3).alias("mean_units"),
        "history_days",
    )


def count_mismatch_risk(days: DataFrame, rows: DataFrame, prior_weight: float = 10.0) -> DataFrame:
    """Each stocked SKU's probability of a warehouse count mismatch on the next day.

    Fitted from past reconciliations as a smoothed rate: the SKU's share of
    stocked days whose physical count differed from system stock, shrunk toward
    the overall rate with ``prior_weight`` pseudo-days, and weighted toward
    recent days. Cycle counts start with the highest risk.
    """
    index = F.broadcast(accepted_day_index(days))
    stocked = rows.where("in_inventory").join(index, "business_date")
    hit = (F.col("warehouse_variance") != 0).cast("double")
    overall = stocked.agg(F.avg(hit).alias("_base"), F.max("day_index").alias("_last"))
    weight = F.pow(F.lit(0.9), F.col("_last") - F.col("day_index"))
    # ``overall`` is a single-row aggregate, broadcast to every row.
    per_sku = stocked.crossJoin(F.broadcast(overall)).groupBy("sku", "_base").agg(
        F.count(F.lit(1)).alias("stocked_days"),
        F.sum(hit).cast("bigint").alias("mismatch_days"),
        F.sum(weight * hit).alias("_wh"),
        F.sum(weight).alias("_w"),
        F.count_if(F.col("reconciliation_status") == WAREHOUSE_COUNT_MISMATCH).alias("reported_days"),
        F.max("business_date").alias("last_stocked_date"),
    )
    risk = (F.col("_wh") + F.lit(prior_weight) * F.col("_base")) / (F.col("_w") + F.lit(prior_weight))
    scored = per_sku.select(
        "sku",
        "last_stocked_date",
        "stocked_days",
        "mismatch_days",
        "reported_days",
        F.round(risk, 4).alias("risk"),
    )
    return scored
