"""Reconciliation by calendar day on hand-made deliveries."""

from __future__ import annotations

import datetime as dt

from builders import adjustment, day_files, landing, sale, stock
from stocktally.contracts import ADJUSTMENTS, INVENTORY, SALES
from stocktally.operators.acceptance import validate
from stocktally.operators.by_day import reconcile_by_day
from stocktally.operators.staging import staged

MONDAY, TUESDAY = dt.date(2025, 2, 3), dt.date(2025, 2, 4)


def test_the_latest_delivery_gives_the_snapshot_of_a_day_and_late_sales_count_when_sold(spark):
    files = day_files(
        [sale("o1", "A", 2, "1.00", date="2025-02-03")], [stock("A", 10, 0, 8, 8, date="2025-02-03")], day=MONDAY
    ) + day_files(
        [sale("o2", "A", 1, "1.00", date="2025-02-03"), sale("o3", "A", 5, "1.00", date="2025/02/04")],
        [stock("A", 10, 0, 7, 7, date="2025-02-03")],  # Monday's stock again, corrected a day later
        [adjustment("a1", "A", 4, date="2025-02-04")],
        day=TUESDAY,
    )
    delivered = validate(landing(spark, files))
    rows = reconcile_by_day(*[staged(delivered, extract, lineage=True) for extract in (SALES, INVENTORY, ADJUSTMENTS)]).collect()
    assert [(r["business_date"], r["sku"], r["sold_qty"], r["system_closing_stock"], r["system_variance"]) for r in rows] == [
        (MONDAY, "A", 3, 7, 0)
    ]
    assert rows[0]["reconciliation_status"] == "MATCHED"
