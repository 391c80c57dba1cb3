"""Reconciliation rules on hand-made cases: one SKU per case, all on one accepted day."""

from __future__ import annotations

from decimal import Decimal

import pytest

from builders import adjustment, by_sku, day_files, landing, sale, stock
from stocktally.operators import reports as rp
from stocktally.plans.context import Reconciliation

CASES = {
    # sku: (stock, sales, adjustments, (expected, system_var, warehouse_var), value, status)
    "A-NOFANOUT": (
        (20, 5, 19, 19),
        [(3, "2.50"), (4, "1.25")],
        [(2, "Yes"), (-1, "Yes")],
        (19, 0, 0),
        "12.50",
        "MATCHED",
    ),
    "B-COUNT": ((10, 0, 8, 7), [(2, "1.00")], [], (8, 0, -1), "2.00", "WAREHOUSE_COUNT_MISMATCH"),
    "C-SYSHIGH": ((10, 0, 13, 13), [], [], (10, 3, 0), "0.00", "SYSTEM_STOCK_MISMATCH"),
    "D-SYSLOW": ((10, 0, 7, 10), [], [], (10, -3, 3), "0.00", "SYSTEM_STOCK_MISMATCH"),
    "E-SYSFAR": ((10, 0, 5, 5), [], [], (10, -5, 0), "0.00", "SYSTEM_STOCK_MISMATCH"),
    "F-UNPOSTED": ((10, 0, 9, 9), [], [(-1, "No")], (10, -1, 0), "0.00", "UNPOSTED_WAREHOUSE_ADJUSTMENT"),
    "G-CANCELS": ((6, 0, 6, 6), [], [(2, "No"), (-2, "No")], (6, 0, 0), "0.00", "MATCHED"),
    "H-SELLOUT": ((3, 1, 0, 0), [(5, "1.00")], [(1, "Yes")], (0, 0, 0), "5.00", "MATCHED"),
    "I-OVERSELL": ((3, 0, 0, 0), [(4, "1.00")], [(1, "No")], (-1, 1, 0), "4.00", "OVERSELL_RISK"),
    "J-NEGAVAIL": ((1, 0, -2, -2), [], [(-3, "Yes")], (-2, 0, 0), "0.00", "OVERSELL_RISK"),
    "K-MISSING": (None, [(4, "3.00")], [(1, "Yes")], (-3, 3, 0), "12.00", "MISSING_INVENTORY_RECORD"),
    "L-ZERO": ((0, 0, 0, 0), [], [], (0, 0, 0), "0.00", "MATCHED"),
    "O-FLAGS": ((5, 0, 5, 5), [(2, "1.00", "completed")], [(3, "Pending"), (1, "yes")], (5, 0, 0), "0.00", "MATCHED"),
    "P-NEGSALE": ((5, 0, 7, 7), [(-2, "4.00")], [], (7, 0, 0), "-8.00", "MATCHED"),
    "Q-ROUNDSUM": ((3, 0, 0, 0), [(1, "0.004"), (1, "0.004"), (1, "0.004")], [], (0, 0, 0), "0.01", "MATCHED"),
    "R-HALFCENT": ((1, 0, 0, 0), [(1, "1.005")], [], (0, 0, 0), "1.01", "MATCHED"),
}


@pytest.fixture(scope="module")
def reconciled(spark):
    sales, stocks, adjs = [], [], []
    n = 0
    for sku, (st, sl, ad, *_rest) in CASES.items():
        if st is not None:
            stocks.append(stock(sku, *st))
        for s in sl:
            n += 1
            status = s[2] if len(s) > 2 else "Completed"
            sales.append(sale(f"SO-{n:04d}", sku, s[0], s[1], status))
        for a in ad:
            n += 1
            adjs.append(adjustment(f"ADJ-{n:04d}", sku, a[0], a[1], reason=f"reason {n}"))
    # Adjustment-only and cancelled-only SKUs are never reconciled.
    adjs.append(adjustment("ADJ-9001", "M-ADJONLY", 5, "No"))
    sales.append(sale("SO-9002", "N-CANCELLED", 2, "1.00", "Cancelled"))
    ctx = Reconciliation(landing(spark, day_files(sales, stocks, adjs)))
    return ctx, by_sku(ctx.reconciliation)


@pytest.mark.parametrize("sku", sorted(CASES))
def test_case(reconciled, sku):
    _, rows = reconciled
    _, _, _, (expected, sys_var, wh_var), value, status = CASES[sku]
    row = rows[sku]
    assert row["expected_closing_stock"] == expected
    assert row["system_variance"] == sys_var
    assert row["warehouse_variance"] == wh_var
    assert row["sales_value"] == Decimal(value)
    assert row["reconciliation_status"] == status


def test_unreconciled_skus_absent(reconciled):
    _, rows = reconciled
    assert "M-ADJONLY" not in rows and "N-CANCELLED" not in rows
    assert len(rows) == len(CASES)


def test_no_nulls_and_identities(reconciled):
    _, rows = reconciled
    for row in rows.values():
        assert all(v is not None for v in row.values())
        assert row["system_variance"] + row["warehouse_variance"] == (
            row["warehouse_count"] - row["expected_closing_stock"]
        )


def test_reasons_keep_repeats_and_order(reconciled):
    _, rows = reconciled
    assert rows["G-CANCELS"]["unposted_reasons"].count("; ") == 1
    assert rows["L-ZERO"]["unposted_reasons"] == ""


def test_summary_sums_absolute_variances(reconciled):
    ctx, _ = reconciled
    summary = {r["reconciliation_status"]: r for r in rp.status_summary(ctx.rows).collect()}
    assert summary["SYSTEM_STOCK_MISMATCH"]["absolute_system_variance"] == 11
    assert summary["SYSTEM_STOCK_MISMATCH"]["sku_count"] == 3


def test_review_order(reconciled):
    ctx, _ = reconciled
    ranked = rp.review_order(ctx.rows).orderBy("review_rank").collect()
    order = [r["sku"] for r in ranked]
    assert order[:1] == ["B-COUNT"]
    system = [s for s in order if s in ("C-SYSHIGH", "D-SYSLOW", "E-SYSFAR")]
    assert system == ["E-SYSFAR", "C-SYSHIGH", "D-SYSLOW"]
    assert order[-1] == "K-MISSING"


def test_name_choice(spark):
    sales = [
        sale("SO-1", "S1", 1, "1.00", name="Zebra"),
        sale("SO-2", "S1", 1, "1.00", name="apple"),
        sale("SO-3", "S2", 1, "1.00", name="Sales name"),
    ]
    stocks = [stock("S2", 5, 0, 4, 4, name="Stock name")]
    rows = by_sku(Reconciliation(landing(spark, day_files(sales, stocks))).reconciliation)
    assert rows["S1"]["product_name"] == "apple"
    assert rows["S2"]["product_name"] == "Stock name"


def test_empty_inputs(spark):
    ctx = Reconciliation(landing(spark, day_files()))
    assert ctx.reconciliation.count() == 0
    assert rp.status_summary(ctx.rows).count() == 0
    from stocktally.operators.acceptance import load_counts

    totals = rp.run_totals(ctx.days, load_counts(ctx.validated), ctx.rows).collect()
    assert len(totals) == 1
    assert totals[0]["skus_reconciled"] == 0 and totals[0]["total_sales_value"] == Decimal("0.00")
