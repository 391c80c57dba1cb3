"""Long chains of linked SKUs, and landing tables that change between two jobs."""

from __future__ import annotations

from stocktally.operators.linking import connected_sku_groups
from stocktally.sources.landing import load_landing


def test_a_chain_of_500_skus_is_one_group(spark):
    links = [(f"SKU-{i:03}", f"name {i + step}") for i in range(500) for step in (0, 1)]
    groups = connected_sku_groups(spark, spark.createDataFrame(links, "sku string, name string")).collect()
    assert len(groups) == 500
    assert {(r["group_id"], r["group_size"]) for r in groups} == {("SKU-000", 500)}


def test_records_that_land_later_are_read(spark, data_dir, out_dir):
    for table in ("extract_files", "order_lines", "stock_snapshots", "stock_adjustments"):
        spark.read.parquet(str(data_dir / "sf0.001" / f"{table}.parquet")).write.parquet(f"{out_dir}/{table}.parquet")
    before = load_landing(spark, out_dir).order_lines.count()
    lines = spark.read.parquet(str(data_dir / "sf0.001" / "order_lines.parquet")).limit(5)
    lines.write.mode("append").parquet(f"{out_dir}/order_lines.parquet")
    assert load_landing(spark, out_dir).order_lines.count() == before + 5
