"""The records of large deliveries are read no more often than needed. The deliveries are made up."""

from __future__ import annotations

from builders import adjustment, day_files, landing, sale, stock
from stocktally.plans.redelivery import arrival_steps


def test_arrivals_start_from_the_written_file_table(spark):
    files = day_files([sale("SO-1", "S1", 4, "2.50")], [stock("S1", 9, 0, 4, 4)], [adjustment("A-1", "S1", -1)])
    steps = arrival_steps(landing(spark, files))
    assert "quantity_sold" not in steps._jdf.queryExecution().executedPlan().toString()
    assert [r["accepted"] for r in steps.orderBy("k").collect()] == [False, False, True]
