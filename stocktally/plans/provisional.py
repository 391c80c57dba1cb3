"""Provisional figures for rejected days, from the records that are sound.

A rejected day has no reconciliation until corrected files arrive. Meanwhile its
sound records are reconciled, and the others are put into quarantine with the rules
they break. A feed takes part if it sent all three extracts with complete headers.

Results lie in a store of their own, never among the published ones: tables
``quarantine`` and ``reconciliation``. Once a day is accepted, the next run
empties both for it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stocktally.contracts import ADJUSTMENTS, DUPLICATE_KEY, EXTRACTS, INVENTORY, SALES, Extract
from stocktally.functions.text import is_blank, strip
from stocktally.operators.acceptance import KEY_IN_SEVERAL_FILES, Validated
from stocktally.operators.reconcile import RECONCILIATION_SCHEMA, reconcile_rows, reconciliation_columns
from stocktally.operators.staging import typed_records
from stocktally.operators.validation import value_problems
from stocktally.sinks.tables import DayStore, overwrite_days, read_days

QUARANTINE_SCHEMA = (
    "business_date date, source string, file_id bigint, file_name string, record_no bigint, sku string, "
    "record_key string, rule string, column_name string, raw_value string"
)
PROVISIONAL_SCHEMA = f"{RECONCILIATION_SCHEMA}, quarantined_records bigint"


def files_of_rejected_days(validated: Validated) -> DataFrame:
    """Current files of rejected days; ``takes_part`` tells whether their feed can be reconciled."""
    rejected = validated.days.where(~F.col("accepted")).select("business_date")
    files = validated.current_files().join(rejected, "business_date", "left_semi")
    feed = Window.partitionBy("business_date", "feed")
    complete = (F.size(F.collect_set("source").over(feed)) == len(EXTRACTS)) & F.bool_and("header_ok").over(feed)
    return files.select("file_id", "file_name", "source", "feed", "business_date", complete.alias("takes_part"))


def checked_records(records: DataFrame, files: DataFrame, extract: Extract) -> DataFrame:
    """Records of the feeds that take part, with ``broken``: the rules each one breaks.

    Keys are compared with those of all ``files``, also of feeds that do not take
    part. They are counted per file first, so the window holds one row per file.
    """
    found = records.join(files.where(F.col("source") == extract.source), "file_id").withColumn(
        "record_key", strip(extract.key)
    )
    per_file = found.where(~is_blank(extract.key)).groupBy("business_date", "record_key", "file_id").agg(
        (F.count("*") > 1).alias("in_file")
    )
    holders = F.count("*").over(Window.partitionBy("business_date", "record_key"))
    repeats = per_file.withColumn("in_others", holders > 1).where("in_file OR in_others").drop("business_date")

    def broken(rule: F.Column, column: F.Column, value: F.Column) -> F.Column:
        return F.struct(rule.alias("rule"), column.alias("column_name"), value.alias("raw_value"))

    def key_rule(condition: str, rule: str) -> F.Column:
        return F.when(F.col(condition), broken(F.lit(rule), F.lit(extract.key), F.col(extract.key)))

    values = F.transform(value_problems(extract), lambda p: broken(p["rule"], p["column_name"], p["raw_value"]))
    keys = F.array_compact(F.array(key_rule("in_file", DUPLICATE_KEY), key_rule("in_others", KEY_IN_SEVERAL_FILES)))
    return (
        found.where("takes_part")
        .join(repeats, ["file_id", "record_key"], "left")
        .withColumn("broken", F.concat(values, keys))
    )


def publish_provisional(validated: Validated, store: DayStore) -> None:
    """Write the quarantined records and the provisional reconciliation of all rejected days."""
    spark, run = store.spark, store.new_run()
    files = files_of_rejected_days(validated)
    checked = {e: checked_records(validated.landing.records(e), files, e) for e in EXTRACTS}
    quarantined = [
        rows.select(
            "business_date", "source", "file_id", "file_name", "record_no", strip("sku").alias("sku"), "record_key",
            F.inline("broken"),
        )
        for rows in checked.values()
    ]
    overwrite_days(reduce(DataFrame.unionByName, quarantined), store.path("quarantine", run))

    sound = {e: typed_records(rows.where(F.size("broken") == 0), e) for e, rows in checked.items()}
    held_back = (
        read_days(spark, store.path("quarantine", run), QUARANTINE_SCHEMA)
        .groupBy("business_date", "sku")
        .agg(F.count_distinct("file_id", "record_no").alias("quarantined_records"))
    )
    rows = reconcile_rows(sound[SALES], sound[INVENTORY], sound[ADJUSTMENTS]).select(reconciliation_columns())
    rows = rows.join(held_back, ["business_date", "sku"], "left").withColumn(
        "quarantined_records", F.coalesce("quarantined_records", F.lit(0).cast("bigint"))
    )
    overwrite_days(rows, store.path("reconciliation", run))
    store.publish(validated.days.select("business_date"), run)


def read_provisional(spark: SparkSession, folder: str) -> DataFrame:
    """The provisional reconciliation of all days that are still rejected."""
    return DayStore(spark, folder).read("reconciliation", PROVISIONAL_SCHEMA)


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each rule that a quarantined record breaks."""
    return DayStore(spark, folder).read("quarantine", QUARANTINE_SCHEMA)
