"""Which files are current, and which business dates may be reconciled.

A day's current files are, per source, feed and business date, the highest
revision delivered. A day is accepted only if its current files carry no
violation, every feed that delivered anything that day delivered all three
extracts, and no key of one current file repeats in another current file of
the same source and day.

All outputs here are small (one row per file or per day); the heavy work is
the per-file folding of record checks in :mod:`stocktally.operators.validation`.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktally.contracts import EXTRACTS, Extract
from stocktally.operators.validation import extract_violations, file_table
from stocktally.session import materialize as materialize_table
from stocktally.sources.landing import Landing

#: The rule that a record breaks whose key is also in another current file of its source and day.
KEY_IN_SEVERAL_FILES = "key_in_several_files"


def missing_sources(files: DataFrame) -> DataFrame:
    """Per business date: how many (feed, source) extracts are missing and which sources.

    A feed is expected on a day if it delivered any file for it; it then owes
    all three extracts.
    """
    all_sources = F.array(*[F.lit(e.source) for e in EXTRACTS])
    slots = files.groupBy("business_date", "feed").agg(F.collect_set("source").alias("sent"))
    absent = slots.select(
        "business_date", F.explode(F.array_except(all_sources, F.col("sent"))).alias("source")
    )
    return absent.groupBy("business_date").agg(
        F.count(F.lit(1)).alias("missing_count"),
        F.array_join(F.array_sort(F.collect_set("source")), ", ").alias("missing_sources"),
    )


def day_acceptance(files: DataFrame) -> DataFrame:
    """One row per business date of the checked file table (see ``file_table``):
    business_date, accepted, violation_count, missing_sources, current_files.

    Reads only the file table, one row per delivered file.
    """
    current = files.where("is_current").groupBy("business_date").agg(
        F.count(F.lit(1)).alias("current_files"),
        F.sum("violations").alias("file_violations"),
        F.sum("cross_file_duplicates").alias("duplicate_records"),
    )
    days = files.select("business_date").distinct()
    out = days.join(current, "business_date", "left").join(
        missing_sources(files), "business_date", "left"
    )
    count = (
        F.coalesce("file_violations", F.lit(0))
        + F.coalesce("missing_count", F.lit(0))
        + F.coalesce("duplicate_records", F.lit(0))
    ).cast("bigint")
    return out.select(
        "business_date",
        (count == 0).alias("accepted"),
        count.alias("violation_count"),
        F.coalesce("missing_sources", F.lit("")).alias("missing_sources"),
        F.coalesce("current_files", F.lit(0)).cast("bigint").alias("current_files"),
    )


@dataclass(frozen=True)
class Validated:
    """The landing tables with their file checks and day decisions."""

    landing: Landing
    files: DataFrame
    days: DataFrame

    def accepted_days(self) -> DataFrame:
        return self.days.where("accepted").select("business_date")

    def current_files(self, extract: Extract | None = None) -> DataFrame:
        current = self.files.where("is_current")
        if extract is not None:
            current = current.where(F.col("source") == extract.source)
        return current

    def accepted_files(self, extract: Extract) -> DataFrame:
        """Current files of ``extract`` on accepted days (file_id, business_date, feed)."""
        return self.current_files(extract).join(
            self.accepted_days(), "business_date", "left_semi"
        ).select("file_id", "business_date", "feed")


def validate(landing: Landing, materialize: bool = True) -> Validated:
    """Check every delivered file and decide every day.

    With ``materialize`` the file table (one row per delivered file) is written
    to the session's shared checkpoint folder, so every job that starts from it
    reads the records for validation once and survives the loss of an executor
    without redoing it. The day decisions are a small aggregate of that table.
    """
    files = file_table(landing)
    if materialize:
        files = materialize_table(files, "file-checks")
    return Validated(landing, files, day_acceptance(files))


def rejection_reasons(validated: Validated, repeats: dict[str, DataFrame]) -> DataFrame:
    """Everything that keeps the rejected days from being accepted.

    The violations of their current files, in the columns of ``extract_violations``, and

    * ``missing_source``: a feed sent something that day, but not this extract;
      raw_value names the feed and there is no file_name;
    * ``key_in_several_files``: a record whose key is also in another current
      file of its source and day.

    Keys are compared among ``repeats``, the landing tables' ``repeated_key_records``.
    """
    rejected = validated.days.where(~F.col("accepted")).select("business_date")
    files = validated.current_files().join(rejected, "business_date", "left_semi")
    landing = validated.landing.restricted_to(files.select(*validated.landing.files.columns))
    parts = [extract_violations(landing, repeats)]
    none = F.lit(None).cast("string")
    sources = F.array(*[F.lit(e.source) for e in EXTRACTS])
    sent = files.groupBy("business_date", "feed").agg(F.collect_set("source").alias("sent"))
    parts.append(
        sent.select("business_date", "feed", F.explode(F.array_except(sources, "sent")).alias("source")).select(
            none.alias("file_name"),
            "business_date",
            "source",
            F.lit("missing_source").alias("rule"),
            none.alias("column_name"),
            F.lit(None).cast("bigint").alias("record_no"),
            none.alias("record_key"),
            F.col("feed").alias("raw_value"),
        )
    )
    for e in EXTRACTS:
        keyed = repeats[e.source].join(
            F.broadcast(files.select("file_id", "file_name", "business_date", "source")), "file_id"
        )
        shared = (
            keyed.groupBy("business_date", "record_key")
            .agg(F.min("file_id").alias("first"), F.max("file_id").alias("last"))
            .where(F.col("first") != F.col("last"))
        )
        parts.append(
            keyed.join(shared, ["business_date", "record_key"], "left_semi")
            .withColumn("rule", F.lit(KEY_IN_SEVERAL_FILES))
            .withColumn("column_name", F.lit(e.key))
            .select(parts[0].columns)
        )
    return reduce(DataFrame.unionByName, parts)


def load_counts(validated: Validated) -> DataFrame:
    """Records and files per business date and source over current files, before any filter,
    rejected days included: business_date, source, files, records."""
    return (
        validated.current_files()
        .groupBy("business_date", "source")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.sum("records").cast("bigint").alias("records"),
        )
    )
