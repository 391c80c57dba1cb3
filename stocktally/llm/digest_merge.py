"""Exact duplicates by merging sorted digest runs up a tree.

Documents are dealt into runs. Each run is reduced to one entry per digest,
then in every round a few neighbouring runs merge into one: entries with the
same digest become one that keeps the greatest identifier and the sum of
copies. Equal digests meet early, so a text with very many copies is a handful
of entries long before the last round. The way back down the same tree tells
every document which copy stays, without one task holding a whole group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktally.llm.frames import keyed_texts
from stocktally.session import materialize

#: Runs at the bottom of the tree, and how many merge into one in a round.
RUNS, FAN_IN = 64, 8


def merge_runs(entries: DataFrame, fan_in: int) -> DataFrame:
    """One round: runs ``fan_in * k`` to ``fan_in * k + fan_in - 1`` become run ``k``.

    Entries merge only if digest and byte length both agree.
    """
    return entries.groupBy(
        F.floor(F.col("run") / fan_in).alias("run"), "digest", "n_bytes"
    ).agg(F.max("keep").alias("keep"), F.sum("copies").alias("copies"))


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", runs: int = RUNS, key_col: str | None = None
) -> DataFrame:
    """Which document stays for every document: the one with the greatest id of equal texts.

    Returns ``row`` (the row key, from ``key_col`` if given), ``id``, ``keep_id``, ``copies``, ``kept`` and
    ``digest`` (SHA-256, binary), one row per document. A null text counts as
    empty. Of rows repeated with the same id one stays, and a null id is less
    than any other. An empty table gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    digests = materialize(
        keyed_texts(docs, id_col, text_col, key_col).select(
            "row", "id",
            F.unhex(F.sha2(text, 256)).alias("digest"),
            F.octet_length(text).alias("n_bytes"),
            F.pmod(F.xxhash64("row"), F.lit(runs)).alias("run"),
        ),
        "digests",
    )
    bottom = digests.groupBy("run", "digest", "n_bytes").agg(
        F.max(F.struct("id", "row")).alias("keep"), F.count("*").alias("copies")
    )
    top, left = bottom, runs
    while left > 1:
        top, left = merge_runs(top, FAN_IN), -(-left // FAN_IN)
    repeated = top.where("copies > 1").drop("run")
    down = bottom.select("run", "digest", "n_bytes").join(repeated, ["digest", "n_bytes"])
    return digests.join(down, ["run", "digest", "n_bytes"], "left").select(
        "row", "id",
        F.when(F.col("copies").isNull(), F.col("id")).otherwise(F.col("keep.id")).alias("keep_id"),
        F.coalesce("copies", F.lit(1)).alias("copies"),
        F.coalesce(F.col("keep.row") == F.col("row"), F.lit(True)).alias("kept"),
        "digest",
    )
