"""What keeps jobs fast on large tables, and that results stay right. All rows are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from builders import DAY, File, landing, sale, stock
from stocktally.contracts import SALES
from stocktally.functions.text import parse_decimal, parse_integer
from stocktally.operators.reports import weekly_status_rollup
from stocktally.operators.validation import file_table, landing_of_same_days, repeated_key_records, value_stats
from stocktally.sources.landing import id_ranges


def test_records_of_other_days_are_left_out_by_ranges_of_file_ids(spark):
    next_day = DAY + dt.timedelta(days=1)
    landed = landing(spark, [
        File("sales_orders", [sale("SO-1", "S1", 1, "1.00")], DAY, file_id=1),
        File("sales_orders", [sale("SO-2", "S1", 1, "1.00")], next_day, file_id=2),
        File("inventory_snapshot", [stock("S1", 5, 0, 4, 4)], DAY, file_id=11),
        File("inventory_snapshot", [stock("S1", 5, 0, 4, 4)], next_day, file_id=12),
    ]).of_days([DAY])
    assert [r["order_id"] for r in landed.order_lines.collect()] == ["SO-1"]
    assert landed.stock_snapshots.count() == 1
    plan = landed.order_lines._jdf.queryExecution().analyzed().toString()
    assert "<= cast(1 as bigint)" in plan and "<= cast(11 as bigint)" in plan


def test_ranges_hold_all_ids_and_part_at_the_widest_gaps():
    assert id_ranges([66, 1, 2, 3, 130, 65, 5], most=3) == [(1, 5), (65, 66), (130, 130)]
    assert id_ranges([7]) == [(7, 7)]
    assert id_ranges([]) == []


def test_ids_that_follow_each_other_share_a_range():
    assert id_ranges([3, 1, 2, 10, 11]) == [(1, 3), (10, 11)]


def test_bad_values_are_summed_column_by_column(spark):
    landed = landing(spark, [File("sales_orders", [sale("SO-1", " ", "x", "1.00"), sale("", "S1", 1, "")], DAY, file_id=1)])
    stats = value_stats(landed.order_lines, SALES)
    assert [tuple(r) for r in stats.collect()] == [(1, 2, 4)]
    plan = stats._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("sum(") == len(SALES.columns)


def test_only_plain_numbers_are_taken(spark):
    whole = {"5": 5, "+5": 5, "-05": -5, "": None, "5.0": None, "1e2": None, "\x005": None, "٣": None, "1٣1": None, "9" * 19: None}
    got = spark.createDataFrame([(t,) for t in whole], "t string").select("t", parse_integer("t").alias("n")).collect()
    assert {r["t"]: r["n"] for r in got} == whole
    prices = {"5.": "5.00", ".5": "0.50", "1e2": "100.00", "0.005": "0.01", ".": None, "nan": None, "5\x00": None, "1٣1": None}
    df = spark.createDataFrame([(t,) for t in prices], "t string")
    got = df.select("t", parse_decimal("t", "decimal(18,2)").cast("string").alias("n")).collect()
    assert {r["t"]: r["n"] for r in got} == prices


def test_weekly_rollup_folds_skus_before_it_repeats_rows(spark):
    monday = dt.date(2025, 3, 3)
    rows = spark.createDataFrame(
        [
            (monday, "S1", "MATCHED", "1.00"),
            (monday + dt.timedelta(days=6), "S1", "MATCHED", "2.00"),
            (monday + dt.timedelta(days=6), "S2", "OVERSELL_RISK", "4.00"),
            (monday + dt.timedelta(days=7), "S1", "MATCHED", "8.00"),
        ],
        "business_date date, sku string, reconciliation_status string, sales_value string",
    ).selectExpr("business_date", "sku", "reconciliation_status", "cast(sales_value AS decimal(38,2)) AS sales_value")
    weekly = weekly_status_rollup(rows)
    got = {tuple(r)[:5] + (str(r["sales_value"]),) for r in weekly.collect()}
    following = monday + dt.timedelta(days=7)
    assert got == {
        (monday, "MATCHED", 2, 1, 2, "3.00"),
        (monday, "OVERSELL_RISK", 1, 1, 1, "4.00"),
        (monday, "ALL", 3, 2, 2, "7.00"),
        (following, "MATCHED", 1, 1, 1, "8.00"),
        (following, "ALL", 1, 1, 1, "8.00"),
    }
    plan = weekly._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [" in plan[plan.rindex("Expand ["):]


def test_only_keys_that_may_repeat_are_counted_and_compared(spark):
    def sales(ids, **file):
        return File("sales_orders", [sale(i, "S1", 1, "1.00") for i in ids], **file)

    landed = landing(spark, [
        sales(["SO-1", "SO-2", "SO-3", " SO-3"], file_id=1),
        sales(["SO-1", "SO-2", "SO-3"], file_id=2, revision=2),
        sales(["SO-2", "SO-4", ""], file_id=3, feed="fd001"),
        sales(["SO-1", "SO-4"], file_id=4, business_date=DAY + dt.timedelta(days=1)),
    ])
    repeats = repeated_key_records(landed)
    found = {(r["file_id"], r["record_no"], r["record_key"]) for r in repeats["sales_orders"].collect()}
    assert found == {(1, 3, "SO-2"), (2, 3, "SO-2"), (3, 2, "SO-2"), (1, 4, "SO-3"), (1, 5, "SO-3"), (2, 4, "SO-3")}
    files = file_table(landed, repeats).orderBy("file_id").collect()
    got = [(r["records"], r["violations"], r["cross_file_duplicates"]) for r in files]
    assert got == [(4, 2, 0), (3, 0, 1), (3, 1, 1), (2, 0, 0)]


def test_only_days_with_repeated_keys_are_read_again(spark):
    def sales(file_id, day, *ids):
        return File("sales_orders", [sale(i, "S1", 1, "1.00") for i in ids], DAY + dt.timedelta(days=day), file_id=file_id)

    landed = landing(spark, [sales(1, 0, "SO-1"), sales(2, 1, "SO-1", "SO-1"), sales(3, 2, "SO-2"), sales(4, 3, "SO-3", "SO-3")])
    no_date = F.when(F.col("file_id") < 4, F.col("business_date")).alias("business_date")
    landed = landed.with_files(landed.files.select(*[no_date if c == "business_date" else c for c in landed.files.columns]))
    ids = spark.createDataFrame([(2,), (2,), (4,)], "file_id bigint")
    again = landing_of_same_days(landed, ids)
    assert sorted(r["file_id"] for r in again.order_lines.collect()) == [2, 2, 4, 4]
    # The records of a file without a date are found as well.
    repeats = repeated_key_records(landed)["sales_orders"]
    assert sorted(r["file_id"] for r in repeats.collect()) == [2, 2, 4, 4]
    sound = landing(spark, [sales(1, 0, "SO-1"), sales(2, 1, "SO-1")])
    assert repeated_key_records(sound)["sales_orders"].count() == 0
