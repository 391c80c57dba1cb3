"""Monthly stock statements and provisional figures on small made-up deliveries, worked out by hand."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from builders import DAY, File, adjustment, by_sku, day_files, landing, sale, stock
from stocktally.plans.context import Reconciliation
from stocktally.plans.month_end import close_months, read_statements
from stocktally.plans.provisional import publish_provisional, read_provisional, read_quarantine
from stocktally.sinks.tables import DayStore

MARCH, APRIL = dt.date(2025, 3, 1), dt.date(2025, 4, 1)


def deliveries(april_stock: int) -> list[File]:
    later = dt.date(2025, 3, 20)
    return [
        *day_files([sale("O-1", "S1", 2, "1.50")], [stock("S1", 10, 1, 8, 7), stock('S"2\n', 4, 0, 4, 4)], [], DAY),
        *day_files([], [stock("S1", 9, 0, 9, 9)], [adjustment("J-1", "S1", 1)], later),
        *day_files([sale("O-2", "S1", 3, "2.00"), sale("O-3", "S9", 1, "1.00")], [], [], APRIL),
        *day_files([], [stock("S1", april_stock, 0, 5, 5)], [], dt.date(2025, 4, 2)),
    ]


def test_statements_tie_opening_to_closing_and_are_replaced(spark, out_dir):
    for april_stock in (6, 7):
        ctx = Reconciliation(landing(spark, deliveries(april_stock)))
        close_months(DayStore(spark, out_dir), ctx.rows, ctx.days)
        rows = {(r["month_start"], r["sku"]): tuple(r)[2:-1] for r in read_statements(spark, out_dir).collect()}
        # opening, received, sold, posted, gap, variance, closing, count, sold without a stock record
        assert rows == {
            (MARCH, "S1"): (10, 1, 2, 1, 1, -2, 9, 9, 0),
            (MARCH, 'S"2'): (4, 0, 0, 0, 0, 0, 4, 4, 0),
            (APRIL, "S1"): (9, 0, 0, 0, april_stock - 9, 5 - april_stock, 5, 5, 3),
            (APRIL, "S9"): (0, 0, 0, 0, 0, 0, 0, 0, 1),
        }
    # Without its last two days April has no rows any more.
    ctx = Reconciliation(landing(spark, [*deliveries(6)[:6], File("sales_orders", [], APRIL)]))
    close_months(DayStore(spark, out_dir), ctx.rows, ctx.days)
    assert {r["month_start"] for r in read_statements(spark, out_dir).collect()} == {MARCH}
    assert all(p.read_text().startswith("month_start,sku,") for p in Path(out_dir).rglob("*.csv"))


def test_sound_records_of_rejected_days_are_reconciled(spark, out_dir):
    lines = [sale("O-1", "S1", 2, "1.00"), sale("O-2", "S1", "two", "1.00"), sale("O-3", "S2", 1, "1.00"),
             sale("O-3", "S2", 1, "1.00"), sale("O-4", "S3", 1, "1.00"), sale("O-5", "S4", 1, "1.00")]
    files = [
        *day_files(lines, [stock("S1", 5, 0, 3, 3), stock("S2", 1, 0, 1, 1)], [adjustment("J-1", "S1", 1, reason=" ")]),
        *day_files([sale("P-1", "S1", 1, "1.00")], [], [], feed="fd001"),
        File("sales_orders", [sale("O-4", "S7", 1, "1.00")], feed="fd002"),  # takes no part: two extracts are missing
        *day_files([sale("O-1", "S1", 1, "1.00")], [], [], DAY + dt.timedelta(days=1)),  # an accepted day
    ]
    store = DayStore(spark, out_dir)
    publish_provisional(Reconciliation(landing(spark, files)).validated, store)
    rows = by_sku(read_provisional(spark, out_dir))
    assert {s: (r["sold_qty"], r["reconciliation_status"], r["quarantined_records"]) for s, r in rows.items()} == {
        "S1": (3, "SYSTEM_STOCK_MISMATCH", 2), "S2": (0, "MATCHED", 2), "S4": (1, "MISSING_INVENTORY_RECORD", 0),
    }
    broken = sorted((r["source"], r["record_no"], r["rule"]) for r in read_quarantine(spark, out_dir).collect())
    assert broken == [
        ("sales_orders", 3, "bad_number"), ("sales_orders", 4, "duplicate_key"), ("sales_orders", 5, "duplicate_key"),
        ("sales_orders", 6, "key_in_several_files"), ("warehouse_adjustments", 2, "blank_value"),
    ]
    corrected = [*files, *day_files([lines[0]], [], [], revision=2), *day_files([], [], [], feed="fd002", revision=2)]
    publish_provisional(Reconciliation(landing(spark, corrected)).validated, store)
    assert read_provisional(spark, out_dir).count() == read_quarantine(spark, out_dir).count() == 0
