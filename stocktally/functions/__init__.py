"""Reusable column expressions."""

from stocktally.functions.text import (
    STRIP_CHARS,
    is_blank,
    parse_decimal,
    parse_integer,
    parse_iso_date,
    strip,
)

__all__ = ["STRIP_CHARS", "is_blank", "parse_decimal", "parse_integer", "parse_iso_date", "strip"]
