"""Column expressions for cleaning and typing extract text.

All of these are built-in Spark expressions, so they run inside whole-stage
codegen on the executors; no value ever passes through Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of every value: Unicode white space
# (tab, line breaks, space, next line, no-break space, the Unicode space
# separators, line and paragraph separators) plus the information separators
# U+001C to U+001F.
STRIP_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

BYTE_ORDER_MARK = "\ufeff"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def begins_visibly(text: Column) -> Column:
    """True when the first character is a visible ASCII one. Comparing bytes is far cheaper than a pattern."""
    return (text >= F.lit("!")) & (text < F.lit("\x7f"))


def has_visible_ends(text: Column) -> Column:
    """True when the first and the last character are visible ASCII ones, so there is nothing to trim.

    The last byte tells that of the last character. Finding the character itself means counting all of them.
    """
    last = F.substring(text.cast("binary"), -1, 1)
    return begins_visibly(text) & (last >= F.lit(b"!")) & (last < F.lit(b"\x7f"))


def strip(c: str | Column) -> Column:
    """Remove leading and trailing white space, keeping inner text as is.

    Trimming a list of characters is slow, and most values have none to trim: those
    that begin and end with a visible ASCII character are taken as they are.
    """
    text = col(c)
    return F.when(has_visible_ends(text), text).otherwise(F.btrim(text, F.lit(STRIP_CHARS)))


def is_blank(c: str | Column) -> Column:
    """True for null, empty, or white-space-only text. Only text with an unusual first character is searched."""
    text = col(c)
    return ~F.coalesce(begins_visibly(text) | text.rlike(f"[^{STRIP_CHARS}]"), F.lit(False))


def parse_integer(stripped: str | Column) -> Column:
    """Stripped text to bigint; null unless it is an optional sign and ASCII digits, in range.

    The cast takes just that form, but first trims control characters, which are no white space here.
    """
    s = col(stripped)
    return F.when(has_visible_ends(s), s.try_cast("bigint"))


def parse_decimal(stripped: str | Column, type_name: str = "decimal(38,6)") -> Column:
    """Stripped text to a decimal rounded half-up; null unless it is a plain number.

    That is an optional sign, ASCII digits with an optional fraction, and an optional
    exponent. The cast takes digits of other scripts too, so the text must be ASCII.
    """
    s = col(stripped)
    ascii_only = F.octet_length(s) == F.char_length(s)
    return F.when(has_visible_ends(s) & ascii_only, s.try_cast(type_name))


def parse_iso_date(stripped: str | Column) -> Column:
    """Text of the form yyyy-mm-dd to a date; null for any other text or an invalid day."""
    s = col(stripped)
    return F.when(
        s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(s, "yyyy-MM-dd")
    )
