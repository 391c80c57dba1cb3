"""Multi-day tables, estimates and SKU grouping on made-up data, against brute-force answers."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from builders import DAY, day_files, landing, sale, stock, adjustment
from stocktally.operators import estimates as es
from stocktally.operators import history as hs
from stocktally.operators import movements as mv
from stocktally.operators.by_day import reconcile_by_day
from stocktally.operators.linking import connected_sku_groups
from stocktally.operators.staging import staged
from stocktally.contracts import ADJUSTMENTS, INVENTORY, SALES
from stocktally.plans.context import Reconciliation
from stocktally.plans.history_tables import (
    merge_exception_history,
    read_exception_history,
    read_latest_status,
    upsert_latest_status,
)

DAYS = [DAY + dt.timedelta(days=i) for i in range(6)]


def _multi_day(spark, seed=7):
    rng = random.Random(seed)
    files = []
    n = 0
    for d in DAYS:
        sales, stocks, adjs = [], [], []
        for sku in ("S1", "S2", "S3", "S4"):
            opening = rng.randint(0, 9)
            system = opening + rng.choice([0, 0, 1, -1])
            stocks.append(stock(sku, opening, 0, system, system + rng.choice([0, 0, 2])))
            for _ in range(rng.randint(0, 3)):
                n += 1
                sales.append(sale(f"SO-{n}", sku, rng.randint(1, 4), "1.50", date=d.isoformat()))
        n += 1
        adjs.append(adjustment(f"ADJ-{n}", "S2", rng.choice([-1, 1]), rng.choice(["Yes", "No"])))
        files += day_files(sales, stocks, adjs, day=d)
    return Reconciliation(landing(spark, files))


def test_history_merge_is_per_day_and_idempotent(spark, out_dir):
    ctx = _multi_day(spark)
    rows, days = ctx.reconciliation, ctx.validated.accepted_days()
    all_at_once = out_dir + "/all"
    merge_exception_history(all_at_once, rows, days)
    expected = sorted(map(tuple, read_exception_history(spark, all_at_once).collect()))
    one_by_one = out_dir + "/daily"
    for d in reversed(DAYS):
        one_day = F.col("business_date") == F.lit(d)
        merge_exception_history(one_by_one, rows.where(one_day), days.where(one_day))
    merge_exception_history(one_by_one, rows.where(F.col("business_date") == F.lit(DAYS[2])), days.where(F.col("business_date") == F.lit(DAYS[2])))
    assert sorted(map(tuple, read_exception_history(spark, one_by_one).collect())) == expected
    streaks = hs.sku_exception_streaks(ctx.days, ctx.rows).collect()
    starts = {(r["sku"], r["streak_start"]) for r in streaks}
    for r in read_exception_history(spark, all_at_once).collect():
        assert (r["sku"], r["first_seen_date"]) in starts


def test_corrected_day_replaces_history_and_counts(spark, out_dir):
    def day(count):
        files = day_files([sale("SO-1", "S1", 1, "1.00")], [stock("S1", 3, 0, 2, count)])
        return Reconciliation(landing(spark, files))

    for ctx in (day(1), day(2)):
        merge_exception_history(out_dir + "/history", ctx.reconciliation, ctx.validated.accepted_days())
        upsert_latest_status(spark, out_dir + "/latest", ctx.reconciliation)
    assert read_exception_history(spark, out_dir + "/history").count() == 0
    (latest,) = read_latest_status(spark, out_dir + "/latest").collect()
    assert (latest["reconciliation_status"], latest["days_seen"], latest["exception_days"]) == ("MATCHED", 1, 0)


def test_latest_status_upsert_order_free(spark, out_dir):
    ctx = _multi_day(spark)
    rows = ctx.reconciliation
    batch = out_dir + "/batch"
    upsert_latest_status(spark, batch, rows)
    expected = sorted(map(tuple, read_latest_status(spark, batch).collect()))
    shuffled = out_dir + "/shuffled"
    for d in [DAYS[3], DAYS[0], DAYS[5], DAYS[1], DAYS[4], DAYS[2], DAYS[0]]:
        upsert_latest_status(spark, shuffled, rows.where(F.col("business_date") == F.lit(d)))
    assert sorted(map(tuple, read_latest_status(spark, shuffled).collect())) == expected
    latest = {r["sku"]: r for r in read_latest_status(spark, batch).collect()}
    assert all(r["business_date"] == DAYS[-1] and r["days_seen"] == len(DAYS) for r in latest.values())


def test_estimates_within_bounds(spark):
    ctx = _multi_day(spark)
    completed = mv.completed_sales(ctx.sales)
    exact = {r["business_date"]: r["n"] for r in completed.groupBy("business_date").agg(F.count_distinct("sku").alias("n")).collect()}
    for r in es.approx_distinct_skus_sold(completed).collect():
        assert abs(r["skus_sold"] - exact[r["business_date"]]) <= 0.05 * exact[r["business_date"]]
    values = {}
    for r in ctx.rows.collect():
        values.setdefault(r["business_date"], []).append(abs(r["system_variance"]))
    for r in es.approx_variance_quantiles(ctx.rows).collect():
        v = sorted(values[r["business_date"]])
        n = len(v)
        target = -(-r["q"] * n // 1)
        ranks = [i + 1 for i, x in enumerate(v) if x == r["value"]]
        assert any(abs(rank - target) <= max(0.01 * n, 1) for rank in ranks)


def _steady_demand(spark, days=12, seed=11):
    """Made-up sales where each SKU has its own stable daily demand level."""
    rng = random.Random(seed)
    levels = {"S1": 8, "S2": 4, "S3": 1, "S4": 0}
    files, n = [], 0
    for i in range(days):
        d = DAY + dt.timedelta(days=i)
        sales = []
        for sku, level in levels.items():
            qty = max(0, level + rng.choice([-1, 0, 1])) if level else 0
            if qty:
                n += 1
                sales.append(sale(f"SO-{n}", sku, qty, "1.00", date=d.isoformat()))
        stocks = [stock(sku, 50, 0, 50, 50) for sku in levels]
        files += day_files(sales, stocks, [], day=d)
    return Reconciliation(landing(spark, files))


def test_forecast_on_held_out_days(spark):
    ctx = _steady_demand(spark)
    rows, days = ctx.rows.cache(), ctx.days.cache()
    all_days = sorted(r["business_date"] for r in days.collect())
    err_model = err_zero = err_pooled = 0.0
    for held_out in all_days[-3:]:
        before = F.col("business_date") < F.lit(held_out)
        forecast = {r["sku"]: r for r in es.sku_demand_forecast(days.where(before), rows.where(before)).collect()}
        actual = {
            r["sku"]: r["sold_qty"]
            for r in rows.where(F.col("business_date") == F.lit(held_out)).collect()
        }
        assert set(forecast) == set(actual)
        assert all(r["forecast_date"] == held_out for r in forecast.values())
        pooled = rows.where(before).agg(F.avg("sold_qty")).first()[0]
        err_model += sum(abs(forecast[s]["forecast_units"] - actual[s]) for s in actual)
        err_zero += sum(abs(actual[s]) for s in actual)
        err_pooled += sum(abs(pooled - actual[s]) for s in actual)
    # Learning each SKU's own level beats forecasting nothing and beats one
    # level shared by all SKUs.
    assert err_model < err_zero and err_model < err_pooled
    risk = es.count_mismatch_risk(ctx.days, ctx.rows).collect()
    assert all(0.0 <= r["risk"] <= 1.0 for r in risk)


def _union_find(links):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_name = {}
    for sku, name in links:
        find(sku)
        if name in by_name:
            a, b = find(sku), find(by_name[name])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            by_name[name] = sku
    groups = {}
    for sku in parent:
        groups.setdefault(find(sku), set()).add(sku)
    return {s: (min(g), len(g)) for g in groups.values() if len(g) > 1 for s in g}


def test_sku_groups_match_union_find(spark):
    rng = random.Random(3)
    skus = [f"K{i:03d}" for i in range(60)]
    names = [f"name {j}" for j in range(45)]
    links = {(rng.choice(skus), rng.choice(names)) for _ in range(70)}
    links |= {("Z1", "chain a"), ("Z2", "chain a"), ("Z2", "chain b"), ("Z3", "chain b"), ("Z3", "chain c"), ("Z4", "chain c")}
    df = spark.createDataFrame(sorted(links), "sku string, name string")
    got = {r["sku"]: (r["group_id"], r["group_size"]) for r in connected_sku_groups(spark, df).collect()}
    assert got == _union_find(sorted(links))
    assert got["Z4"] == ("Z1", 4)


def test_reconcile_by_record_date(spark):
    late = sale("SO-L", "S1", 2, "1.00", date=(DAY - dt.timedelta(days=1)).isoformat())
    odd_date = sale("SO-X", "S1", 5, "1.00", date="2025/03/03")
    files = day_files(
        [sale("SO-1", "S1", 1, "1.00"), late, odd_date],
        [stock("S1", 5, 0, 4, 4)],
        [adjustment("A-1", "S1", 1, "No")],
    )
    ctx = Reconciliation(landing(spark, files))
    v = ctx.validated
    rows = reconcile_by_day(staged(v, SALES, True), staged(v, INVENTORY, True), staged(v, ADJUSTMENTS, True))
    got = {(r["business_date"], r["sku"]): r for r in rows.collect()}
    assert got[(DAY, "S1")]["sold_qty"] == 1
    assert got[(DAY - dt.timedelta(days=1), "S1")]["reconciliation_status"] == "MISSING_INVENTORY_RECORD"
    assert len(got) == 2
