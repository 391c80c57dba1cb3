"""Stripped, typed records of the current files of accepted days.

Values are bound by column name (the landing tables already hold one column
per header name), stripped of surrounding white space, and typed: integers to
bigint, unit prices to decimal(18,6) rounded half-up. Date text stays text;
``business_date`` is the business date of the file the record came from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktally.contracts import INVENTORY, PRICE_TYPE, SALES, ADJUSTMENTS, Extract
from stocktally.functions.text import parse_decimal, parse_integer, strip
from stocktally.operators.acceptance import Validated


def _typed_value(extract: Extract, column: str) -> Column:
    if column in extract.integers:
        return parse_integer(column).alias(column)
    if column in extract.decimals:
        return parse_decimal(column, PRICE_TYPE).alias(column)
    return F.col(column)


def typed_records(records: DataFrame, extract: Extract, extra: tuple[str, ...] = ()) -> DataFrame:
    """business_date, the stripped and typed columns of ``extract``, and ``extra`` columns as they are.

    Values are stripped first and typed next: in one expression each number would be stripped several times.
    """
    stripped = records.select("business_date", *[strip(c).alias(c) for c in extract.columns], *extra)
    return stripped.select("business_date", *[_typed_value(extract, c) for c in extract.columns], *extra)


def staged_schema(extract: Extract) -> str:
    """The staged table's columns and types, as a DDL string."""
    def kind(c: str) -> str:
        if c in extract.integers:
            return "bigint"
        if c in extract.decimals:
            return PRICE_TYPE
        return "string"

    return ", ".join(["business_date date", *[f"{c} {kind(c)}" for c in extract.columns]])


def stage_records(
    records: DataFrame, files: DataFrame, extract: Extract, lineage: bool = False
) -> DataFrame:
    """Typed records of the chosen ``files`` (file_id, business_date, feed).

    With ``lineage`` the file_id, record_no and feed of each record are kept too.
    """
    # One small row per delivered file: the records need not be shuffled to meet them.
    chosen = records.join(F.broadcast(files.select("file_id", "business_date", "feed")), "file_id")
    return typed_records(chosen, extract, ("file_id", "record_no", "feed") if lineage else ())


def staged(validated: Validated, extract: Extract, lineage: bool = False) -> DataFrame:
    """The staged table of ``extract``: business_date plus its typed columns.

    Only current files of accepted days are staged; rejected days contribute nothing.
    """
    return stage_records(
        validated.landing.records(extract), validated.accepted_files(extract), extract, lineage
    )


def staged_sales(validated: Validated, lineage: bool = False) -> DataFrame:
    return staged(validated, SALES, lineage)


def staged_inventory(validated: Validated, lineage: bool = False) -> DataFrame:
    return staged(validated, INVENTORY, lineage)


def staged_adjustments(validated: Validated, lineage: bool = False) -> DataFrame:
    return staged(validated, ADJUSTMENTS, lineage)


def current_stripped(validated: Validated, extract: Extract) -> DataFrame:
    """Stripped (untyped) records of current files of all days, accepted or not:
    business_date, file_id, record_no, feed and the required columns as text."""
    files = validated.current_files(extract).select("file_id", "business_date", "feed")
    return (
        validated.landing.records(extract)
        .join(F.broadcast(files), "file_id")
        .select(
            "business_date",
            "file_id",
            "record_no",
            "feed",
            *[strip(c).alias(c) for c in extract.columns],
        )
    )
