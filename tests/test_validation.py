"""Header, value and key checks, and day acceptance, on made-up files."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from builders import DAY, File, adjustment, day_files, landing, sale, stock
from stocktally.contracts import SALES
from stocktally.operators import validation as vd
from stocktally.operators.acceptance import validate

SALES_HEADER = ",".join(SALES.columns)


def _header_rows(spark, headers):
    files = [File("sales_orders", [], header=h, business_date=DAY, revision=1, feed=f"f{i}") for i, h in enumerate(headers)]
    checked = vd.header_checks(landing(spark, files).files).orderBy("file_id").collect()
    return [(r["has_header"], r["missing_columns"], r["header_ok"]) for r in checked]


def test_headers(spark):
    reordered = ",".join(reversed(SALES.columns)) + ",source_system"
    rows = _header_rows(
        spark,
        [
            SALES_HEADER,
            "\ufeff" + SALES_HEADER,
            reordered,
            SALES_HEADER.replace("sku", "SKU"),
            SALES_HEADER.replace(",sku,", ", sku,"),
            SALES_HEADER.replace(",channel,status", ""),
            SALES_HEADER + ",sku",
            None,
            "",
        ],
    )
    assert rows[0] == (True, "", True)
    assert rows[1] == (True, "", True)
    assert rows[2] == (True, "", True)
    assert rows[3] == (True, "sku", False)
    assert rows[4] == (True, "sku", False)
    assert rows[5] == (True, "channel, status", False)
    assert rows[6] == (True, "sku", False)
    everything = ", ".join(sorted(SALES.columns))
    assert rows[7] == (False, everything, False)
    assert rows[8] == (False, everything, False)


def test_blank_values_and_numbers(spark):
    records = [
        sale("SO-1", "\tS1 ", "+5", "12e0"),
        sale("SO-2", "S2", "007", "1.0000005"),
        sale("SO-3", " \u001c ", "1.0", "nan"),
        sale("SO-4", "S4", "1,000", "inf"),
        sale("SO-5", "S5", "1_000", "$4.99"),
        sale("SO-6", "S6", "9223372036854775808", "12.5.0"),
        sale("SO-7", "S7", "abc", "-0.5", channel=" "),
    ]
    land = landing(spark, [File("sales_orders", records)])
    blanks = {(r["record_no"], r["column_name"]) for r in vd.blank_values(land).collect()}
    assert blanks == {(4, "sku"), (8, "channel")}
    values = {
        (r["record_no"], r["column_name"]): (r["value"], r["valid"])
        for r in vd.numeric_values(land).collect()
    }
    assert values[(2, "quantity_sold")] == (Decimal(5), True)
    assert values[(2, "unit_price")] == (Decimal(12), True)
    assert values[(3, "quantity_sold")] == (Decimal(7), True)
    assert values[(3, "unit_price")] == (Decimal("1.000001"), True)
    for rec in (4, 5, 6, 7):
        assert values[(rec, "quantity_sold")][1] is False
        assert values[(rec, "unit_price")][1] is False
    assert values[(8, "quantity_sold")][1] is False
    assert values[(8, "unit_price")] == (Decimal("-0.5"), True)
    first = vd.first_blank_per_file(land).collect()[0]
    assert (first["record_no"], first["column_name"], first["blank_count"]) == (4, "sku", 2)


def test_duplicate_keys(spark):
    same = sale("SO-1", "S1", 1, "1.00")
    records = [same, dict(same), sale(" SO-1", "S2", 1, "1.00"), sale("SO-2", "S1", 1, "1.00"), sale("so-2", "S1", 1, "1.00")]
    land = landing(spark, [File("sales_orders", records)])
    repeats = vd.key_repeats(land).collect()
    assert len(repeats) == 1
    r = repeats[0]
    assert (r["record_key"], r["occurrences"], r["identical"], r["first_record_no"]) == ("SO-1", 3, False, 2)
    violations = vd.extract_violations(land).where("rule = 'duplicate_key'").collect()
    assert sorted(v["record_no"] for v in violations) == [2, 3, 4]
    assert {v["raw_value"] for v in violations} == {"SO-1", " SO-1"}


def test_missing_column_hides_other_checks(spark):
    header = SALES_HEADER.replace(",status", "")
    land = landing(spark, [File("sales_orders", [sale("SO-1", "", "x", "y")], header=header)])
    rules = [(r["rule"], r["column_name"], r["record_no"]) for r in vd.extract_violations(land).collect()]
    assert rules == [("missing_column", "status", 1)]


def test_day_acceptance(spark):
    d1, d2, d3, d4 = (DAY + dt.timedelta(days=i) for i in range(4))
    files = (
        # d1: clean
        day_files([sale("SO-1", "S1", 1, "1.00")], [stock("S1", 5, 0, 4, 4)], day=d1)
        # d2: faulty first delivery corrected by revision 2
        + day_files([sale("SO-2", "S1", "x", "1.00")], [stock("S1", 5, 0, 4, 4)], day=d2)
        + [File("sales_orders", [sale("SO-2", "S1", 1, "1.00")], d2, revision=2)]
        # d3: a second feed sends only sales, repeating a key of the first feed
        + day_files([sale("SO-3", "S1", 1, "1.00")], [stock("S1", 5, 0, 4, 4)], day=d3)
        + [File("sales_orders", [sale("SO-3", "S9", 1, "1.00")], d3, feed="fd001")]
        # d4: inventory never arrives
        + [File("sales_orders", [], d4), File("warehouse_adjustments", [adjustment("A", "S1", 1)], d4)]
    )
    days = {r["business_date"]: r for r in validate(landing(spark, files), materialize=False).days.collect()}
    assert days[d1]["accepted"] and days[d1]["violation_count"] == 0
    assert days[d2]["accepted"] and days[d2]["current_files"] == 3
    assert not days[d3]["accepted"]
    # two missing extracts of fd001 plus two records sharing a key across files
    assert days[d3]["violation_count"] == 4
    assert days[d3]["missing_sources"] == "inventory_snapshot, warehouse_adjustments"
    assert not days[d4]["accepted"] and days[d4]["missing_sources"] == "inventory_snapshot"
