"""Records meet the row of their file without being shuffled. The deliveries are made up."""

from __future__ import annotations

import pytest

from builders import adjustment, day_files, landing, sale, stock
from stocktally.contracts import SALES
from stocktally.functions.text import STRIP_CHARS, is_blank, strip
from stocktally.operators.acceptance import validate
from stocktally.operators.staging import current_stripped, staged
from stocktally.operators.validation import file_table


@pytest.fixture
def two_feeds(spark):
    first = day_files([sale("SO-1", "S1", 1, "1.00")], [stock("S1", 5, 0, 4, 4)], [adjustment("A-1", "S1", 1)])
    second = day_files(
        [sale("SO-1", "S2", " 1\n", "1.00"), sale("SO-2", "S2", "x", "")], [stock("S2", 5, 0, 4, 4)], [], feed="fd001"
    )
    return landing(spark, first + second)


def test_staged_records_are_not_shuffled(spark, two_feeds):
    validated = validate(two_feeds)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for rows in (staged(validated, SALES), current_stripped(validated, SALES)):
            assert "BroadcastHashJoin [file_id" in rows._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_faults_and_keys_of_several_files_are_counted(two_feeds):
    rows = file_table(two_feeds).where("source = 'sales_orders'").orderBy("feed").collect()
    assert [(r["records"], r["violations"], r["cross_file_duplicates"]) for r in rows] == [(1, 0, 1), (2, 2, 1)]


def test_white_space_of_every_kind_is_removed(spark):
    texts = ["", " ", "a", "　a ", "é ", "a\x1f", "! b\n", "\x7f", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select("t", strip("t").alias("s"), is_blank("t").alias("b")).collect()
    for row in got:
        expected = None if row["t"] is None else row["t"].strip(STRIP_CHARS)
        assert (row["s"], row["b"]) == (expected, not expected)
