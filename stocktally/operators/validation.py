"""Whole-table validation of delivered extract files.

Every rule of the daily job is checked for every file at once, as Spark jobs:

* header checks run on the small file table (one row per delivered file);
* blank and number checks are row-local expressions over the record tables,
  folded per file with map-side partial aggregation;
* repeated keys are searched for by their hash first. Few keys share one with another
  record that matters, and only their records are counted by key and compared.

Nothing is collected to the driver; the outputs are DataFrames.
"""

from __future__ import annotations

from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocktally.contracts import (
    BAD_NUMBER,
    BLANK_VALUE,
    DUPLICATE_KEY,
    EXTRACTS,
    MISSING_COLUMN,
    PRICE_TYPE,
    Extract,
)
from stocktally.functions.text import (
    BYTE_ORDER_MARK,
    STRIP_CHARS,
    is_blank,
    parse_decimal,
    parse_integer,
    strip,
)
from stocktally.session import materialize
from stocktally.sources.landing import Landing


def _by_source(values: dict[str, Column], default: Column) -> Column:
    expr = None
    for source, value in values.items():
        cond = F.col("source") == F.lit(source)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr.otherwise(default)


def required_columns_of_source() -> Column:
    """The required column names of a file's source, as an array, in contract order."""
    return _by_source(
        {e.source: F.array(*[F.lit(c) for c in e.columns]) for e in EXTRACTS},
        F.array().cast("array<string>"),
    )


def header_checks(files: DataFrame) -> DataFrame:
    """Add has_header, missing (sorted array), missing_columns and header_ok to the file table.

    The header is split on commas after dropping one leading byte-order mark.
    Names match exactly; a required name that is absent or appears twice is
    missing. A file without a header misses every required column.
    """
    names = F.split(
        F.regexp_replace(F.col("header"), F.lit("^" + BYTE_ORDER_MARK), F.lit("")), ",", -1
    )
    names = F.coalesce(F.when(F.length("header") > 0, names), F.array().cast("array<string>"))
    required = required_columns_of_source()
    missing = F.array_sort(
        F.filter(required, lambda c: F.size(F.filter(names, lambda n: n == c)) != 1)
    )
    return (
        files.withColumn("has_header", F.coalesce(F.length("header") > 0, F.lit(False)))
        .withColumn("missing", missing)
        .withColumn("missing_columns", F.array_join("missing", ", "))
        .withColumn("header_ok", F.size("missing") == 0)
    )


def numeric_value(extract: Extract, column: str, stripped: Column) -> Column:
    """The typed value of a numeric column (decimal(38,6) for prices, bigint otherwise)."""
    if column in extract.decimals:
        return parse_decimal(stripped, "decimal(38,6)")
    return parse_integer(stripped)


def fits(extract: Extract, column: str, stripped: Column) -> Column:
    """True when a value converts to the type it is staged with. Prices of 13 or more integer
    digits are numbers but do not fit, and would be staged as null."""
    if column in extract.decimals:
        return parse_decimal(stripped, PRICE_TYPE).isNotNull()
    return parse_integer(stripped).isNotNull()


def value_problems(extract: Extract) -> Column:
    """Array of (position, column_name, rule, raw_value) for each bad value of a record.

    blank_value for a required value that is null or blank after stripping;
    bad_number for a non-blank numeric value that does not convert.
    """
    items = []
    for pos, c in enumerate(extract.columns):
        blank = is_blank(c)
        rule = F.when(blank, F.lit(BLANK_VALUE))
        if c in extract.numerics:
            rule = rule.when(~fits(extract, c, strip(c)), F.lit(BAD_NUMBER))
        items.append(
            F.when(
                rule.isNotNull(),
                F.struct(
                    F.lit(pos).alias("position"),
                    F.lit(c).alias("column_name"),
                    rule.alias("rule"),
                    F.col(c).alias("raw_value"),
                ),
            )
        )
    return F.array_compact(F.array(*items))


#: Prices of this form convert to the type they are staged with; others may.
PLAIN_PRICE = r"^[+-]?[0-9]{1,12}([.][0-9]{0,6})?$"


def is_bad_value(extract: Extract, column: str) -> Column:
    """True when a required value of a record is blank, or is numeric and does not convert.

    Nearly all numbers are plain and pass as they are; only the others are trimmed. Integers are
    converted at once, which is cheaper than a look at their form.
    """
    if column not in extract.numerics:
        return is_blank(column)
    plain = F.col(column).rlike(PLAIN_PRICE) if column in extract.decimals else parse_integer(column).isNotNull()
    trimmed = F.btrim(F.col(column), F.lit(STRIP_CHARS))
    return F.when(plain, F.lit(False)).otherwise(~fits(extract, column, trimmed))


def value_violation_rows(records: DataFrame, extract: Extract) -> DataFrame:
    """One row per blank or non-numeric value: file_id, record_no, position, column_name, rule,
    raw_value and record_key (stripped key).

    Few records have such a value. The others are left out before any problem is described.
    """
    return records.where(reduce(or_, [is_bad_value(extract, c) for c in extract.columns])).select(
        "file_id",
        "record_no",
        strip(extract.key).alias("record_key"),
        F.inline(value_problems(extract)),
    )


def repeated_keys(records: DataFrame, extract: Extract) -> DataFrame:
    """The stripped keys on two or more records of a file (file_id, record_key). Blank keys are left out.

    Counts only, so the records are folded map-side without being sorted, also
    when one key covers a large part of a file.
    """
    counts = key_counts(keyed_records(records, extract))
    return counts.where(F.col("n") > 1).select("file_id", "record_key")


def duplicate_keys(records: DataFrame, extract: Extract) -> DataFrame:
    """Keys that repeat within a file: one row per (file_id, record_key) on two or more records.

    occurrences counts the records, first_record_no is the smallest record_no and
    identical tells whether all of them carry equal stripped values. Only records
    with a repeated key are compared.
    """
    row_value = F.struct(*[strip(c).alias(c) for c in extract.columns])
    return (
        records.withColumn("record_key", strip(extract.key))
        .join(repeated_keys(records, extract), ["file_id", "record_key"], "left_semi")
        .groupBy("file_id", "record_key")
        .agg(
            F.count(F.lit(1)).alias("occurrences"),
            F.min(row_value).eqNullSafe(F.max(row_value)).alias("identical"),
            F.min("record_no").alias("first_record_no"),
        )
    )


def value_stats(records: DataFrame, extract: Extract) -> DataFrame:
    """Per file: its records and their bad values. Folded map-side, so hardly a row is shuffled.

    Each column has a sum of its own: one expression over all columns becomes a single large
    method, which runs slowly until it is compiled.
    """
    bad = [F.sum(is_bad_value(extract, c).cast("int")) for c in extract.columns]
    return records.groupBy("file_id").agg(F.count(F.lit(1)).alias("records"), reduce(add, bad).alias("bad_values"))


def keyed_records(records: DataFrame, extract: Extract) -> DataFrame:
    """The records that have a key: file_id, record_no, record_key (stripped) and raw_value (as sent)."""
    return records.where(~is_blank(extract.key)).select(
        "file_id", "record_no", strip(extract.key).alias("record_key"), F.col(extract.key).alias("raw_value")
    )


def hashed_keys(landing: Landing) -> DataFrame:
    """The ``keyed_records`` of all extracts with their source, business_date and ``_hash``, which
    equal keys of one source and day share."""
    keyed = reduce(
        DataFrame.unionByName,
        [keyed_records(landing.records(e), e).withColumn("source", F.lit(e.source)) for e in EXTRACTS],
    ).join(F.broadcast(landing.files.select("file_id", "business_date")), "file_id")  # a row per file
    return keyed.withColumn("_hash", F.xxhash64("source", "business_date", "record_key"))


def landing_of_same_days(landing: Landing, files: DataFrame) -> Landing:
    """Only the files, and their records, that have the business date of one of ``files`` (file_id).

    Files without a date belong together, as if that were a date too.
    """
    days = landing.files.join(F.broadcast(files.distinct()), "file_id", "left_semi")
    days = days.select(F.col("business_date").alias("_day")).distinct()
    same_day = F.col("business_date").eqNullSafe(F.col("_day"))
    return landing.restricted_to(landing.files.join(F.broadcast(days), same_day, "left_semi"))


def repeated_key_records(landing: Landing) -> dict[str, DataFrame]:
    """Per source, the ``keyed_records`` whose key may repeat in their file or in another feed's file of their day.

    All records of such a key are there. So are those of a few other keys: keys are searched
    for by a hash, which leaves it to the reader to compare them. What is found is written
    to the session's shared checkpoint folder, so that the record tables are not read again.
    """
    found = (
        hashed_keys(landing)
        .groupBy("_hash")
        .agg(F.count(F.lit(1)).alias("n"), F.min("file_id").alias("first"), F.max("file_id").alias("last"))
        .where(F.col("n") > 1)
    )
    for end in ("first", "last"):
        feeds = landing.files.select(F.col("file_id").alias(end), F.col("feed").alias(f"{end}_feed"))
        found = found.join(F.broadcast(feeds), end)
    # Once in a file and once in its correction is no repeat.
    corrected = (F.col("n") == 2) & (F.col("first") != F.col("last")) & (F.col("first_feed") == F.col("last_feed"))
    hashes = materialize(found.where(~corrected).select("_hash", "first"), "repeated-keys")
    # Keys are compared within a day, and few days have repeated ones: only their records are read again.
    again = hashed_keys(landing_of_same_days(landing, hashes.select(F.col("first").alias("file_id"))))
    repeats = materialize(
        again.join(hashes, "_hash", "left_semi").drop("_hash", "business_date"), "repeated-key-records", "source"
    )
    return {e.source: repeats.where(F.col("source") == e.source).drop("source") for e in EXTRACTS}


def key_counts(keyed: DataFrame) -> DataFrame:
    """The number ``n`` of ``keyed_records`` per file_id and record_key."""
    return keyed.groupBy("file_id", "record_key").agg(F.count(F.lit(1)).alias("n"))


def key_stats(counts: DataFrame) -> DataFrame:
    """Per file, from its key counts: records with a repeated key.

    With ``holders`` (see ``with_holders``) also its records whose key is in another file.
    """
    elsewhere = F.col("holders") > 1 if "holders" in counts.columns else F.lit(False)
    return counts.groupBy("file_id").agg(
        F.sum(F.when(F.col("n") > 1, F.col("n"))).alias("duplicate_records"),
        F.sum(F.when(elsewhere, F.col("n"))).alias("cross_file_duplicates"),
    )


def shared_days(files: DataFrame) -> DataFrame:
    """The current files whose source has another current file on their day: file_id, source, business_date.

    Only these can have a key in common with another current file.
    """
    current = files.where("is_current").select("file_id", "source", "business_date")
    of_day = F.count(F.lit(1)).over(Window.partitionBy("source", "business_date"))
    return current.withColumn("_files", of_day).where(F.col("_files") > 1).drop("_files")


def with_holders(counts: DataFrame, shared: DataFrame) -> DataFrame:
    """Key counts plus ``holders``: how many of the ``shared`` files of one day hold the key (else 1).

    The window per key has one row per file that carries it, so its size is
    bounded by the number of files of one day, never by the number of records.
    """
    # One small row per delivered file.
    dated = counts.join(F.broadcast(shared.select("file_id", "business_date")), "file_id", "left")
    place = F.coalesce(F.col("business_date").cast("string"), F.col("file_id").cast("string"))
    holders = F.count(F.lit(1)).over(Window.partitionBy("_place", "record_key"))
    return dated.withColumn("_place", place).withColumn("holders", holders).drop("_place", "business_date")


def file_table(
    landing: Landing, repeats: dict[str, DataFrame] | None = None, across_files: bool = True
) -> DataFrame:
    """One row per delivered file with header checks, currency and record statistics.

    is_current marks the highest revision per source, feed and business date.
    violations counts every violation of the file: its missing columns, or, when
    the header is complete, its bad values and records with repeated keys.
    cross_file_duplicates (current files only) counts its records whose key
    also occurs in another current file of the same source and day; it is 0
    without ``across_files``. ``repeats`` are the ``repeated_key_records``, if known.
    """
    repeats = repeated_key_records(landing) if repeats is None else repeats
    counts = {source: key_counts(keyed) for source, keyed in repeats.items()}
    files = header_checks(landing.files).withColumn("is_current", is_current_file())
    if across_files:
        shared = shared_days(files)
        counts = {s: with_holders(c, shared.where(F.col("source") == s)) for s, c in counts.items()}
    values = reduce(DataFrame.unionByName, [value_stats(landing.records(e), e) for e in EXTRACTS])
    keys = reduce(DataFrame.unionByName, [key_stats(c) for c in counts.values()])
    return (
        files.join(values, "file_id", "left")
        .join(keys, "file_id", "left")
        .withColumn("records", F.coalesce("records", F.lit(0)))
        .withColumn(
            "violations",
            F.when(~F.col("header_ok"), F.size("missing").cast("bigint")).otherwise(
                F.coalesce("bad_values", F.lit(0)) + F.coalesce("duplicate_records", F.lit(0))
            ),
        )
        .withColumn(
            "cross_file_duplicates", F.coalesce("cross_file_duplicates", F.lit(0)).cast("bigint")
        )
    )


def is_current_file() -> Column:
    """True for the highest revision of its source, feed and business date (ties: larger file_id)."""
    version = F.struct("revision", "file_id")
    return version == F.max(version).over(Window.partitionBy("source", "feed", "business_date"))


def extract_violations(landing: Landing, repeats: dict[str, DataFrame] | None = None) -> DataFrame:
    """Every rule violation of every delivered file, superseded revisions included.

    Columns: file_name, business_date, source, rule, column_name, record_no,
    record_key, raw_value. Repeated keys are searched for among ``repeats``
    (see ``repeated_key_records``) if given, else among all records.
    """
    files = header_checks(landing.files)
    missing = files.select(
        "file_name",
        "business_date",
        "source",
        F.lit(MISSING_COLUMN).alias("rule"),
        F.explode("missing").alias("column_name"),
        F.lit(1).cast("bigint").alias("record_no"),
        F.lit(None).cast("string").alias("record_key"),
        F.lit(None).cast("string").alias("raw_value"),
    )
    complete = files.where("header_ok").select("file_id", "file_name", "business_date", "source")
    parts = [missing]
    for e in EXTRACTS:
        records = landing.records(e)
        values = value_violation_rows(records, e).select(
            "file_id", "rule", "column_name", "record_no", "record_key", "raw_value"
        )
        keyed = keyed_records(records, e) if repeats is None else repeats[e.source]
        repeated = key_counts(keyed).where(F.col("n") > 1)
        dups = keyed.join(repeated, ["file_id", "record_key"], "left_semi").select(
            "file_id",
            F.lit(DUPLICATE_KEY).alias("rule"),
            F.lit(e.key).alias("column_name"),
            "record_no",
            "record_key",
            "raw_value",
        )
        parts.append(
            values.unionByName(dups)
            .join(F.broadcast(complete.where(F.col("source") == e.source)), "file_id")  # a row per file
            .select(missing.columns)
        )
    return reduce(DataFrame.unionByName, parts)


def blank_values(landing: Landing) -> DataFrame:
    """Every required value that is null or blank after stripping, in files with a complete
    header: file_id, record_no, column_name, raw_value."""
    complete = header_checks(landing.files).where("header_ok").select("file_id")
    parts = []
    for e in EXTRACTS:
        rows = value_violation_rows(landing.records(e), e).where(F.col("rule") == BLANK_VALUE)
        parts.append(rows.select("file_id", "record_no", "column_name", "raw_value"))
    return reduce(DataFrame.unionByName, parts).join(complete, "file_id", "left_semi")


def first_blank_per_file(landing: Landing) -> DataFrame:
    """For each file with a blank value, the first one (by record, then column order) and the
    count of all its blanks: file_name, record_no, column_name, blank_count."""
    files = header_checks(landing.files).where("header_ok").select("file_id", "file_name")
    parts = []
    for e in EXTRACTS:
        rows = value_violation_rows(landing.records(e), e).where(F.col("rule") == BLANK_VALUE)
        parts.append(rows.select("file_id", "record_no", "position", "column_name"))
    first = (
        reduce(DataFrame.unionByName, parts)
        .groupBy("file_id")
        .agg(
            F.min(F.struct("record_no", "position", "column_name")).alias("first"),
            F.count(F.lit(1)).alias("blank_count"),
        )
    )
    return first.join(files, "file_id").select(
        "file_name",
        F.col("first.record_no").alias("record_no"),
        F.col("first.column_name").alias("column_name"),
        "blank_count",
    )


def numeric_values(landing: Landing) -> DataFrame:
    """Every non-blank numeric value of every record, converted:
    file_id, record_no, column_name, raw_value, value decimal(38,6), valid."""
    parts = []
    for e in EXTRACTS:
        items = [
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(c).alias("raw_value"),
                numeric_value(e, c, strip(c)).cast("decimal(38,6)").alias("value"),
            )
            for c in e.numerics
        ]
        rows = landing.records(e).select("file_id", "record_no", F.inline(F.array(*items)))
        parts.append(rows.where(~is_blank("raw_value")))
    return reduce(DataFrame.unionByName, parts).withColumn("valid", F.col("value").isNotNull())


def key_repeats(landing: Landing) -> DataFrame:
    """Keys that repeat within a file, over all three extracts:
    file_id, record_key, occurrences, identical, first_record_no."""
    return reduce(
        DataFrame.unionByName, [duplicate_keys(landing.records(e), e) for e in EXTRACTS]
    )
