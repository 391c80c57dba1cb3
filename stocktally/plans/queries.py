"""Named jobs over a folder of landing tables.

Each function takes a SparkSession and the folder holding the landing tables
(``extract_files``, ``order_lines``, ``stock_snapshots``, ``stock_adjustments``
and ``status_owners`` as Parquet) and returns a lazy DataFrame. Jobs that
publish files write them under a fresh folder inside the session's shared
checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktally.contracts import ADJUSTMENTS, INVENTORY, SALES, Extract
from stocktally.operators import by_day
from stocktally.operators import delivery as dl
from stocktally.operators import estimates as es
from stocktally.operators import history as hs
from stocktally.operators import movement_reports as mr
from stocktally.operators import movements as mv
from stocktally.operators import reports as rp
from stocktally.operators import validation as vd
from stocktally.operators.acceptance import load_counts as _load_counts
from stocktally.operators.linking import connected_sku_groups, name_links
from stocktally.operators.staging import current_stripped, staged, staged_schema
from stocktally.plans.context import Reconciliation
from stocktally.plans.month_end import close_months, read_statements
from stocktally.plans.provisional import publish_provisional, read_provisional
from stocktally.plans.redelivery import arrivals_store, read_published, rerun_arrivals
from stocktally.plans.redelivery import restated_results as restated_since_first
from stocktally.plans.history_tables import (
    merge_exception_history as merge_history,
    read_exception_history,
    read_latest_status,
    upsert_latest_status,
)
from stocktally.session import materialize, new_work_dir
from stocktally.sinks.tables import DayStore, overwrite_days, read_days
from stocktally.sources.landing import load_landing, load_status_owners


def _ctx(spark: SparkSession, folder: str) -> Reconciliation:
    return Reconciliation.from_folder(spark, folder)


# --- validation --------------------------------------------------------------


def extract_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Every rule violation in every delivered file, superseded revisions included."""
    return vd.extract_violations(load_landing(spark, folder))


def check_required_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered file: whether it has a header and which required columns it lacks."""
    files = vd.header_checks(load_landing(spark, folder).files)
    return files.select(
        "file_id",
        "file_name",
        "source",
        "has_header",
        "missing_columns",
        F.col("header_ok").alias("ok"),
    )


def check_blank_values(spark: SparkSession, folder: str) -> DataFrame:
    """Every required value that is blank after stripping, in files with a complete header."""
    return vd.blank_values(load_landing(spark, folder))


def cast_numeric_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-blank numeric value converted, with a flag for values that do not convert."""
    return vd.numeric_values(load_landing(spark, folder))


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """Keys repeated within a delivered file."""
    return vd.key_repeats(load_landing(spark, folder))


def locate_first_blank(spark: SparkSession, folder: str) -> DataFrame:
    """The first blank value of each faulty file, and how many blanks it has."""
    return vd.first_blank_per_file(load_landing(spark, folder))


def run_acceptance(spark: SparkSession, folder: str) -> DataFrame:
    """Per business date: may the daily run proceed, and if not, why."""
    return _ctx(spark, folder).days


def load_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records and files per business date and source of the current files."""
    return _load_counts(_ctx(spark, folder).validated)


# --- staging and movements ---------------------------------------------------


def stage_sales_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the sales extract of accepted days as a day-partitioned table; return it read back."""
    return _staged_table(spark, folder, SALES)


def stage_inventory_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the snapshot extract of accepted days as a day-partitioned table; return it read back."""
    return _staged_table(spark, folder, INVENTORY)


def stage_warehouse_adjustments(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the adjustment extract of accepted days as a day-partitioned table; return it read back."""
    return _staged_table(spark, folder, ADJUSTMENTS)


def filter_completed_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Staged sales lines that count as sales: status exactly 'Completed'."""
    return mv.completed_sales(_ctx(spark, folder).sales)


def filter_posted_adjustments(spark: SparkSession, folder: str) -> DataFrame:
    """Staged adjustments already posted to the stock system: flag exactly 'Yes'."""
    return mv.posted_adjustments(_ctx(spark, folder).adjustments)


def filter_unposted_adjustments(spark: SparkSession, folder: str) -> DataFrame:
    """Staged adjustments not yet posted: flag exactly 'No' (not the complement of posted)."""
    return mv.unposted_adjustments(_ctx(spark, folder).adjustments)


def sales_by_sku(spark: SparkSession, folder: str) -> DataFrame:
    """Completed sales per accepted day and SKU: greatest name, units and value."""
    return mv.sales_by_sku(mv.completed_sales(_ctx(spark, folder).sales))


def posted_adjustments_by_sku(spark: SparkSession, folder: str) -> DataFrame:
    """Signed total and count of posted adjustments per accepted day and SKU."""
    return mv.posted_by_sku(_ctx(spark, folder).adjustments)


def unposted_adjustments_by_sku(spark: SparkSession, folder: str) -> DataFrame:
    """Signed total and count of unposted adjustments per accepted day and SKU."""
    return mv.unposted_by_sku(_ctx(spark, folder).adjustments)


def unposted_reasons_by_sku(spark: SparkSession, folder: str) -> DataFrame:
    """Unposted reasons per accepted day and SKU, joined in adjustment_id order."""
    return mv.unposted_reasons_by_sku(_ctx(spark, folder).adjustments)


# --- reconciliation and its rules -------------------------------------------


def reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship: one row per accepted day and SKU with expected stock, variances and status."""
    return _ctx(spark, folder).reconciliation


def sku_universe(spark: SparkSession, folder: str) -> DataFrame:
    """The SKUs each accepted day reconciles, and whether they are stocked and sold."""
    return rp.sku_universe(_ctx(spark, folder).rows)


def rule_missing_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """SKUs sold on an accepted day without a snapshot row that day."""
    return rp.rule_missing_inventory(_ctx(spark, folder).rows)


def rule_oversell_risk(spark: SparkSession, folder: str) -> DataFrame:
    """SKUs whose completed sales exceed available stock, whatever their final status."""
    return rp.rule_oversell_risk(_ctx(spark, folder).rows)


def rule_unposted_adjustment(spark: SparkSession, folder: str) -> DataFrame:
    """SKUs whose unposted adjustments do not net to zero, whatever their final status."""
    return rp.rule_unposted_adjustment(_ctx(spark, folder).rows)


def rule_system_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """SKUs whose system stock differs from expected stock, whatever their final status."""
    return rp.rule_system_mismatch(_ctx(spark, folder).rows)


def rule_warehouse_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """SKUs whose physical count differs from system stock, whatever their final status."""
    return rp.rule_warehouse_mismatch(_ctx(spark, folder).rows)


def all_rule_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Every rule each SKU breaks per accepted day, including those hidden by the status."""
    return rp.all_rule_hits(_ctx(spark, folder).rows)


def exceptions(spark: SparkSession, folder: str) -> DataFrame:
    """The exception list: reconciliation rows whose status is not MATCHED."""
    return rp.exceptions(_ctx(spark, folder).reconciliation)


def review_order(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's exceptions numbered in the order reviewers read them."""
    ranked = rp.review_order(_ctx(spark, folder).rows)
    return ranked.select(
        "business_date", "sku", F.col("review_rank").cast("int"), "reconciliation_status", "system_variance"
    )


def status_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per accepted day and status: SKU count, sales value and absolute variances."""
    return rp.status_summary(_ctx(spark, folder).rows)


def run_totals(spark: SparkSession, folder: str) -> DataFrame:
    """One row of totals over the whole period."""
    ctx = _ctx(spark, folder)
    return rp.run_totals(ctx.days, _load_counts(ctx.validated), ctx.rows)


def status_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard bars: SKU count per status and its share of the day's largest status."""
    return rp.status_distribution(rp.status_summary(_ctx(spark, folder).rows))


def business_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard headline per accepted day: SKUs, matched, exceptions and sales value."""
    return rp.day_totals(_ctx(spark, folder).rows)


def exception_follow_up(spark: SparkSession, folder: str) -> DataFrame:
    """Each exception with the team that owns it and the action to take."""
    return rp.exception_follow_up(_ctx(spark, folder).rows, load_status_owners(spark, folder))


def top_variance_skus(spark: SparkSession, folder: str) -> DataFrame:
    """Per accepted day, the ten SKUs with the largest absolute system variance."""
    return rp.top_variance_skus(_ctx(spark, folder).rows)


def negative_system_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Stocked SKUs whose system closing stock is negative on an accepted day."""
    return rp.negative_system_stock(_ctx(spark, folder).rows)


def unsold_stocked_skus(spark: SparkSession, folder: str) -> DataFrame:
    """Stocked SKUs without a completed sale on an accepted day."""
    return rp.unsold_stocked_skus(_ctx(spark, folder).rows)


def daily_status_trend(spark: SparkSession, folder: str) -> DataFrame:
    """A dense day-by-status series of SKU counts and shares for trend charts."""
    ctx = _ctx(spark, folder)
    return rp.daily_status_trend(ctx.days, ctx.rows)


def weekly_status_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly results per status plus an 'ALL' line per week."""
    return rp.weekly_status_rollup(_ctx(spark, folder).rows)


# --- across days ---------------------------------------------------------------


def sku_exception_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive accepted days on which a SKU stays in exception."""
    ctx = _ctx(spark, folder)
    return hs.sku_exception_streaks(ctx.days, ctx.rows)


def status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """How SKUs move between statuses from one reconciliation to their next."""
    return hs.status_transitions(_ctx(spark, folder).rows)


def chronic_exception_skus(spark: SparkSession, folder: str) -> DataFrame:
    """SKUs in exception on at least five accepted days, with their commonest problem."""
    return hs.chronic_exception_skus(_ctx(spark, folder).rows)


def stock_value_at_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Money value of each exception's system and warehouse variances, at the SKU's average price."""
    return hs.stock_value_at_risk(_ctx(spark, folder).rows)


def stock_continuity_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """SKUs whose opening stock differs from the previous day's system closing stock."""
    ctx = _ctx(spark, folder)
    return hs.stock_continuity_breaks(ctx.days, ctx.inventory)


def stock_roll_forward(spark: SparkSession, folder: str) -> DataFrame:
    """Stock rolled forward from each SKU's first snapshot, and the drift of system stock."""
    return hs.stock_roll_forward(_ctx(spark, folder).rows)


# --- records and deliveries ------------------------------------------------------


def unrecognised_flag_values(spark: SparkSession, folder: str) -> DataFrame:
    """Status, channel and posted-flag values the exact-match rules do not recognise."""
    v = _ctx(spark, folder).validated
    return mr.unrecognised_flag_values(current_stripped(v, SALES), current_stripped(v, ADJUSTMENTS))


def cross_file_duplicate_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Order ids sent again in current sales files of other business dates."""
    return mr.cross_file_duplicate_orders(current_stripped(_ctx(spark, folder).validated, SALES))


def late_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Staged sales lines per business date and lag behind their order date."""
    return mr.late_order_lines(_ctx(spark, folder).sales)


def adjustment_reason_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Staged adjustments by reason and posting flag over all accepted days."""
    return mr.adjustment_reason_summary(_ctx(spark, folder).adjustments)


def adjustment_posting_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Posted adjustments by reason and days between their own date and the posting delivery."""
    return mr.adjustment_posting_lag(_ctx(spark, folder).adjustments)


def completed_sales_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Completed sales per accepted day and channel: lines, units and value."""
    return mr.completed_sales_by_channel(_ctx(spark, folder).sales)


def dropped_adjustment_skus(spark: SparkSession, folder: str) -> DataFrame:
    """Adjustments of SKUs neither stocked nor sold that day, which reconciliation ignores."""
    ctx = _ctx(spark, folder)
    return mr.dropped_adjustment_skus(ctx.adjustments, ctx.rows)


def ignored_adjustment_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Adjustments whose flag is neither exactly 'Yes' nor exactly 'No'."""
    ctx = _ctx(spark, folder)
    return mr.ignored_adjustment_flags(ctx.adjustments, ctx.rows)


def product_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """SKUs with several product names, and the name reconciliation reports."""
    ctx = _ctx(spark, folder)
    return mr.product_name_conflicts(ctx.sales, ctx.inventory)


def exceptions_by_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Reconciled SKUs and exceptions per delivery feed and accepted day."""
    ctx = _ctx(spark, folder)
    return mr.exceptions_by_feed(
        ctx.rows, staged(ctx.validated, SALES, lineage=True), staged(ctx.validated, INVENTORY, lineage=True)
    )


def extract_arrival_delays(spark: SparkSession, folder: str) -> DataFrame:
    """How late each day's extracts landed and how long corrections took."""
    return dl.extract_arrival_delays(load_landing(spark, folder).files)


def feed_delivery_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each feed's delivery record: faults, corrections and late files."""
    return dl.feed_delivery_quality(_ctx(spark, folder).files)


def redelivery_changes(spark: SparkSession, folder: str) -> DataFrame:
    """How each re-delivered file differs from the revision it replaces."""
    return dl.redelivery_changes(load_landing(spark, folder))


# --- jobs that publish files -----------------------------------------------------


def _staged_table(spark: SparkSession, folder: str, extract: Extract) -> DataFrame:
    out = new_work_dir(spark, "staged")
    overwrite_days(staged(_ctx(spark, folder).validated, extract), out)
    return read_days(spark, out, staged_schema(extract))


# --- persistent tables -------------------------------------------------------------


def merge_exception_history(spark: SparkSession, folder: str) -> DataFrame:
    """Merge every accepted day into a fresh exception history table; return the history."""
    ctx = _ctx(spark, folder)
    history = new_work_dir(spark, "exception-history")
    merge_history(history, ctx.reconciliation, ctx.validated.accepted_days())
    return read_exception_history(spark, history)


def upsert_sku_latest_status(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert every accepted day into a fresh latest-status table; return the table."""
    table = new_work_dir(spark, "latest-status")
    upsert_latest_status(spark, table, _ctx(spark, folder).reconciliation)
    return read_latest_status(spark, table)


# --- other grains, estimates and models ---------------------------------------------


def reconcile_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile by each record's own calendar date instead of the delivery's business date."""
    v = _ctx(spark, folder).validated
    return by_day.reconcile_by_day(
        staged(v, SALES, lineage=True), staged(v, INVENTORY, lineage=True), staged(v, ADJUSTMENTS, lineage=True)
    )


def approx_distinct_skus_sold(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct SKUs sold per accepted day."""
    return es.approx_distinct_skus_sold(mv.completed_sales(_ctx(spark, folder).sales))


def approx_variance_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of absolute system variance per day."""
    return es.approx_variance_quantiles(_ctx(spark, folder).rows)


def approx_top_selling_skus(spark: SparkSession, folder: str) -> DataFrame:
    """SKUs carrying at least one percent of a day's completed units."""
    return es.top_selling_skus(mv.sales_by_sku(mv.completed_sales(_ctx(spark, folder).sales)))


def sku_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Each SKU's forecast completed units for the next business date."""
    ctx = _ctx(spark, folder)
    return es.sku_demand_forecast(ctx.days, ctx.rows)


def count_mismatch_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Each stocked SKU's risk of a count mismatch on the next day, for cycle counts."""
    ctx = _ctx(spark, folder)
    return es.count_mismatch_risk(ctx.days, ctx.rows)


def product_name_sku_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SKUs linked directly or through others by sharing a (lower-cased) product name."""
    ctx = _ctx(spark, folder)
    return connected_sku_groups(spark, name_links(ctx.sales, ctx.inventory))


def _rerun_store(spark: SparkSession, folder: str) -> DayStore:
    store = arrivals_store(spark, new_work_dir(spark, "reruns"))
    rerun_arrivals(load_landing(spark, folder), store)
    return store


def rerun_after_redelivery(spark: SparkSession, folder: str) -> DataFrame:
    """The reconciliation published after every arrival, each day as of its last accepted rerun."""
    return read_published(_rerun_store(spark, folder))


def restated_results(spark: SparkSession, folder: str) -> DataFrame:
    """Results that changed after their day was first published, so figures reported since can be corrected."""
    return restated_since_first(_rerun_store(spark, folder))


# --- investigations ----------------------------------------------------------


# --- month end and rejected days ---------------------------------------------


def month_end_close(spark: SparkSession, folder: str) -> DataFrame:
    """Close every calendar month: one CSV statement per month, read back, with a row for each SKU."""
    ctx, statements = _ctx(spark, folder), new_work_dir(spark, "month-end")
    close_months(DayStore(spark, statements), ctx.rows, ctx.days)
    return read_statements(spark, statements)


def provisional_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile rejected days from their sound records; the others go to quarantine."""
    provisional = new_work_dir(spark, "provisional")
    publish_provisional(_ctx(spark, folder).validated, DayStore(spark, provisional))
    return read_provisional(spark, provisional)
