"""Readers for the landing tables of a daily stock reconciliation.

A landing step records every delivered extract file in ``extract_files`` and
every CSV record of it, still as text, in one table per extract kind
(``order_lines``, ``stock_snapshots``, ``stock_adjustments``). Nothing in
these tables is validated or cleaned yet.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktally.contracts import EXTRACTS, Extract

LANDING_TABLES = ("extract_files", "order_lines", "stock_snapshots", "stock_adjustments")


@dataclass(frozen=True)
class Landing:
    """The landed files and their records, one DataFrame per table."""

    files: DataFrame
    order_lines: DataFrame
    stock_snapshots: DataFrame
    stock_adjustments: DataFrame

    def records(self, extract: Extract) -> DataFrame:
        return getattr(self, extract.table)

    def with_files(self, files: DataFrame) -> "Landing":
        """The same records seen through another set of delivered files."""
        return Landing(files, self.order_lines, self.stock_snapshots, self.stock_adjustments)

    def restricted_to(self, files: DataFrame) -> "Landing":
        """Only ``files`` and their records (a semi join on file_id).

        ``files`` are those of a few days. Their ids, one for each delivered file, are
        read at once: the ranges they lie in are a filter of the scans, which then skip
        the records of most other files before anything else looks at them.
        """
        chosen = files.select("file_id")
        ranges = id_ranges([r["file_id"] for r in chosen.collect()])
        near = reduce(or_, [F.col("file_id").between(*r) for r in ranges], F.lit(False))
        ids = F.broadcast(chosen)
        return Landing(
            files,
            **{e.table: self.records(e).where(near).join(ids, "file_id", "left_semi") for e in EXTRACTS},
        )

    def of_days(self, days: list) -> "Landing":
        """Only the files of the given business dates and their records."""
        return self.restricted_to(self.files.where(F.col("business_date").isin(days)))


def id_ranges(ids: list[int], most: int = 32) -> list[tuple[int, int]]:
    """At most ``most`` ranges (first, last) that hold all ``ids``, parted at the widest gaps between them.

    Ids that follow each other stay in one range: every range is compared with every record.
    """
    ids = sorted(ids)
    gaps = [i for i in range(1, len(ids)) if ids[i] - ids[i - 1] > 1]
    widest = sorted(gaps, key=lambda i: ids[i - 1] - ids[i])[: most - 1]
    starts = sorted({0, *widest}) if ids else []
    return [(ids[a], ids[b - 1]) for a, b in zip(starts, [*starts[1:], len(ids)])]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def load_landing(spark: SparkSession, folder: str) -> Landing:
    """Read the four landing tables stored as Parquet under ``folder``."""
    return Landing(
        files=read_table(spark, folder, "extract_files"),
        **{e.table: read_table(spark, folder, e.table) for e in EXTRACTS},
    )


def load_status_owners(spark: SparkSession, folder: str) -> DataFrame:
    """The fixed lookup of which team follows up each exception status."""
    return read_table(spark, folder, "status_owners")
