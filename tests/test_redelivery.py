"""Publishing on every arrival, checked against a brute-force rerun after each arrival."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from builders import DAY, File, adjustment, landing, sale, stock
from stocktally.operators.acceptance import validate
from stocktally.plans.context import Reconciliation
from stocktally.plans.redelivery import (
    arrivals_store,
    published_reconciliation,
    read_published,
    rerun_arrivals,
    restated_results,
)

A, B, C, D = (DAY + dt.timedelta(days=i) for i in range(4))


def _at(day, hour):
    return dt.datetime.combine(day + dt.timedelta(days=1), dt.time(hour, 0))


def _files():
    def s(oid, sku="S1", qty=1):
        return sale(oid, sku, qty, "2.00")

    inv = [stock("S1", 10, 0, 9, 9), stock("S2", 4, 0, 4, 4)]
    return [
        # A: clean at the third arrival, then a faulty re-delivery of sales.
        File("sales_orders", [s("A-1")], A, arrived_at=_at(A, 1)),
        File("inventory_snapshot", inv, A, arrived_at=_at(A, 2)),
        File("warehouse_adjustments", [adjustment("J-1", "S1", 1, "No")], A, arrived_at=_at(A, 3)),
        File("sales_orders", [s("A-1", qty="x")], A, revision=2, arrived_at=_at(A, 4)),
        # B: faulty first sales, fixed by revision 2.
        File("sales_orders", [s("B-1", qty="1.5")], B, arrived_at=_at(B, 1)),
        File("inventory_snapshot", inv, B, arrived_at=_at(B, 2)),
        File("warehouse_adjustments", [], B, arrived_at=_at(B, 3)),
        File("sales_orders", [s("B-1", qty=3)], B, revision=2, arrived_at=_at(B, 5)),
        # C: a second feed arrives later and repeats a key of the first feed.
        File("sales_orders", [s("C-1")], C, arrived_at=_at(C, 1)),
        File("inventory_snapshot", inv, C, arrived_at=_at(C, 2)),
        File("warehouse_adjustments", [], C, arrived_at=_at(C, 3)),
        File("sales_orders", [s("C-1", "S2")], C, feed="fd001", arrived_at=_at(C, 4)),
        File("inventory_snapshot", [stock("S3", 1, 0, 1, 1)], C, feed="fd001", arrived_at=_at(C, 5)),
        File("warehouse_adjustments", [], C, feed="fd001", arrived_at=_at(C, 6)),
        # D: inventory never arrives.
        File("sales_orders", [s("D-1")], D, arrived_at=_at(D, 1)),
        File("warehouse_adjustments", [], D, arrived_at=_at(D, 2)),
    ]


def _brute_force(spark, land):
    """Rerun the day of every arrival over the files arrived so far; keep accepted reruns."""
    files = land.files.orderBy("arrived_at", "file_id").collect()
    published = {}
    for i, f in enumerate(files):
        arrived_ids = [g["file_id"] for g in files[: i + 1] if g["business_date"] == f["business_date"]]
        subset = land.files.where(F.col("file_id").isin(arrived_ids))
        ctx = Reconciliation(land.with_files(subset), validated=validate(land.with_files(subset), materialize=False))
        day = [r for r in ctx.days.collect() if r["business_date"] == f["business_date"]][0]
        if day["accepted"]:
            published[f["business_date"]] = {
                r["sku"]: r.asDict() for r in ctx.reconciliation.collect()
            }
    return published


def test_matches_rerun_on_every_arrival(spark):
    land = landing(spark, _files())
    expected = _brute_force(spark, land)
    got = {}
    for r in published_reconciliation(land).collect():
        got.setdefault(r["business_date"], {})[r["sku"]] = r.asDict()
    assert set(expected) == {A, B, C}
    assert got == expected
    # A stays as published before its faulty re-delivery; B uses revision 2.
    assert got[A]["S1"]["sold_qty"] == 1
    assert got[B]["S1"]["sold_qty"] == 3
    assert "S3" not in got[C]


def _rows(df):
    return sorted((r.asDict() for r in df.collect()), key=lambda r: (r["business_date"], r["sku"]))


def test_stored_publications_follow_new_arrivals_only(spark, out_dir):
    files = _files()
    land, store = landing(spark, files), arrivals_store(spark, out_dir)
    rerun_arrivals(land, store, days_per_batch=2, stop_after_batches=1)
    assert {r["business_date"] for r in store.last().collect()} == {A, B}
    rerun_arrivals(land, store)
    assert _rows(read_published(store)) == _rows(published_reconciliation(land))
    assert store.log().count() == 4  # each day once, the unaccepted one too

    # B is corrected again and D completed; the other days are not handled again.
    files += [
        File("sales_orders", [sale("B-1", "S2", 4, "2.00")], B, revision=3, arrived_at=_at(B, 9)),
        File("inventory_snapshot", [stock("S1", 1, 0, 0, 0)], D, arrived_at=_at(D, 9)),
    ]
    land = landing(spark, files)
    rerun_arrivals(land, store)
    assert store.log().groupBy("business_date").count().where("count = 2").count() == 2
    assert _rows(read_published(store)) == _rows(published_reconciliation(land))
    rerun_arrivals(land, store)
    assert store.log().count() == 6


def test_restated_results_compare_first_and_last_publication(spark, out_dir):
    def sales(*lines, revision=1):
        return File("sales_orders", [sale(f"X-{i}", *line) for i, line in enumerate(lines)], A, revision=revision,
                    arrived_at=_at(A, 2 + revision))

    stocks = [stock("S1", 10, 0, 9, 9), stock("S2", 4, 0, 4, 4)]
    files = [
        File("inventory_snapshot", stocks, A, arrived_at=_at(A, 1)),
        File("warehouse_adjustments", [], A, arrived_at=_at(A, 2)),
        sales(("S1", 1, "2.00"), ("S3", 1, "5.00")),  # the first publication
        sales(("S1", 3, "2.00"), ("S3", 1, "5.00"), revision=2),
        sales(("S1", 2, "2.00"), ("S4", 1, "1.00"), revision=3),  # the last one
        sales(("S1", "x", "2.00"), revision=4),  # rejected
        # Sent again unchanged, so nothing is restated.
        *[File(f.source, f.records, B, arrived_at=_at(B, i)) for i, f in enumerate(_files()[:3])],
        File("sales_orders", _files()[0].records, B, revision=2, arrived_at=_at(B, 7)),
    ]
    store = arrivals_store(spark, out_dir)
    rerun_arrivals(landing(spark, files), store)
    rows = {r["sku"]: r for r in restated_results(store).collect()}
    assert set(rows) == {"S1", "S3", "S4"}
    assert rows["S1"][2:8] == (_at(A, 3), _at(A, 5), "MATCHED", "SYSTEM_STOCK_MISMATCH", 1, 2)
    assert rows["S3"]["first_status"] == "MISSING_INVENTORY_RECORD" and rows["S3"]["last_status"] is None
    assert rows["S4"]["first_sold_qty"] is None and str(rows["S4"]["last_sales_value"]) == "1.00"
