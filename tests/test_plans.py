"""Physical plan checks: the reconciliation stays in the JVM, prunes columns and never funnels
all rows through one partition."""

from __future__ import annotations

import re

from builders import adjustment, day_files, landing, sale, stock
from stocktally.contracts import EXTRACTS
from stocktally.operators.reconcile import reconcile_rows
from stocktally.operators.staging import staged_schema
from stocktally.plans.context import Reconciliation
from stocktally.sinks.tables import overwrite_days, read_days


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _top_level(plan: str) -> str:
    """The plan without pruning subqueries (they re-read a side only to prune partitions)."""
    kept, skip_below = [], None
    for line in plan.splitlines():
        indent = len(line) - len(line.lstrip(" :+-"))
        if skip_below is not None and indent > skip_below:
            continue
        skip_below = None
        if "Subquery" in line:
            skip_below = indent
            continue
        kept.append(line)
    return "\n".join(kept)


def _staged_tables(spark, out_dir):
    files = day_files(
        [sale("SO-1", "S1", 2, "1.00"), sale("SO-2", "S2", 1, "3.00", "Cancelled")],
        [stock("S1", 5, 0, 3, 3)],
        [adjustment("A-1", "S1", 1, "No")],
    )
    ctx = Reconciliation(landing(spark, files))
    tables = {}
    for e, df in zip(EXTRACTS, (ctx.sales, ctx.inventory, ctx.adjustments)):
        overwrite_days(df, f"{out_dir}/{e.source}")
        tables[e.source] = read_days(spark, f"{out_dir}/{e.source}", staged_schema(e))
    return tables


def test_reconcile_plan_shape(spark, out_dir):
    t = _staged_tables(spark, out_dir)
    rows = reconcile_rows(t["sales_orders"], t["inventory_snapshot"], t["warehouse_adjustments"])
    full = _plan(rows)
    plan = _top_level(full)
    assert len(re.findall(r"FileScan parquet", plan)) == 3
    # Adjustment partitions are pruned by the days on the other side of the join.
    assert "dynamicpruning" in full
    joins = re.findall(r"(SortMergeJoin|BroadcastHashJoin|ShuffledHashJoin)", plan)
    assert len(joins) == 2
    assert "Python" not in full and "ArrowEval" not in full
    assert "SinglePartition" not in full
    assert rows.count() == 1


def test_scans_prune_and_push_down(spark, out_dir):
    t = _staged_tables(spark, out_dir)
    completed = t["sales_orders"].where("status = 'Completed'").groupBy("sku").sum("quantity_sold")
    plan = _plan(completed)
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,Completed)]" in scan
    read = re.search(r"ReadSchema: struct<([^>]*)>", scan).group(1)
    assert set(c.split(":")[0] for c in read.split(",")) == {"sku", "quantity_sold", "status"}
