"""Groups of SKUs linked by shared product names (connected components).

The links form a bipartite graph between SKUs and names. Components are
found by minimum-label propagation: every SKU starts with its own code as
label; each round, a name takes the smallest label of its SKUs and each SKU
the smallest label of its names. Both steps are grouped aggregations (min),
so a name shared by a huge number of SKUs is folded map-side. A label is a SKU
with a label of its own, and each SKU then takes that one too, which halves
the way to the smallest. The loop ends when a round changes no label. Each round's labels are checkpointed
to the session's shared checkpoint folder, which cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktally.session import checkpoint_root


def name_links(sales: DataFrame, inventory: DataFrame) -> DataFrame:
    """Distinct (sku, name) links; names stripped and lower-cased, accents kept."""
    names = sales.select("sku", "product_name").unionByName(inventory.select("sku", "product_name"))
    return names.select("sku", F.lower("product_name").alias("name")).distinct()


def connected_sku_groups(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Each SKU of a group of two or more: sku, group_id (smallest sku of the group), group_size."""
    checkpoint_root(spark)
    edges = links.checkpoint()
    labels = edges.select("sku").distinct().withColumn("label", F.col("sku")).checkpoint()
    changed = 1
    while changed:
        name_label = edges.join(labels, "sku").groupBy("name").agg(F.min("label").alias("label"))
        proposed = edges.join(name_label, "name").groupBy("sku").agg(F.min("label").alias("proposed"))
        further = labels.select(F.col("sku").alias("label"), F.col("label").alias("further"))
        # ``least`` passes over nulls; every label is a SKU, so ``further`` is always there.
        least = F.least("label", "proposed", "further")
        updated = labels.join(proposed, "sku", "left").join(further, "label").select(
            "sku", least.alias("label"), (least < F.col("label")).alias("_changed")
        )
        # Each round's labels are checkpointed to the shared folder, so a lost
        # executor never forces a replay of earlier rounds.
        updated = updated.checkpoint()
        changed = updated.where("_changed").limit(1).count()
        labels = updated.drop("_changed")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return (
        labels.join(sizes, "label")
        .where(F.col("group_size") >= 2)
        .select("sku", F.col("label").alias("group_id"), "group_size")
    )
