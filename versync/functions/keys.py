"""Column expressions for comparing keys, statuses and numeric text.

The source database compares text without case and ignores trailing spaces,
so every join and filter on codes goes through these helpers.  All of them
are built-in Spark expressions and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Persian and Arabic-Indic digits, mapped to ASCII digits in the same order.
PERSIAN_DIGITS = "۰۱۲۳۴۵۶۷۸۹٠١٢٣٤٥٦٧٨٩"
ASCII_DIGITS = "01234567890123456789"

INTEGER_TEXT = r"^ *[+-]?[0-9]+ *$"
DIGITS_ONLY = r"^[0-9]+$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def guid(c: str | Column) -> Column:
    """A GUID as compared: case ignored."""
    return F.lower(col(c))


def loose(c: str | Column) -> Column:
    """Text as compared by the source database: case and trailing spaces ignored."""
    return F.lower(F.rtrim(col(c)))


def status_is(c: str | Column, status: str) -> Column:
    """Status equality ignoring case and trailing spaces (NULL is never equal)."""
    return F.upper(F.rtrim(col(c))) == status


def is_pending(c: str | Column = "fetchStatus") -> Column:
    """Pending: status NULL, or SKIPPED ignoring case and trailing spaces."""
    c = col(c)
    return c.isNull() | status_is(c, "SKIPPED")


def is_exactly_pending(c: str | Column = "fetchStatus") -> Column:
    """Pending as the row-level query sees it: NULL or exactly 'SKIPPED'."""
    c = col(c)
    return c.isNull() | (c == "SKIPPED")


def usable_target(c: str | Column) -> Column:
    """A stored target id other than NULL and the placeholders 0 and 1."""
    c = col(c)
    return c.isNotNull() & (c != 0) & (c != 1)


def present_target(c: str | Column) -> Column:
    """A dependency's target id: anything but NULL and 0 (1 passes)."""
    c = col(c)
    return c.isNotNull() & (c != 0)


def integer_text(c: str | Column, to: str = "bigint") -> Column:
    """Text holding an optional sign and ASCII digits, padded by spaces, as a number; else NULL."""
    c = col(c)
    return F.when(c.rlike(INTEGER_TEXT), F.trim(c).try_cast(to))


def digits_text(c: str | Column) -> Column:
    """Non-empty text of ASCII digits only, as a number; else NULL."""
    c = col(c)
    return F.when(c.rlike(DIGITS_ONLY), c.try_cast("bigint"))


def ascii_digits(c: str | Column) -> Column:
    """Replaces Persian and Arabic-Indic digits by ASCII digits."""
    return F.translate(col(c), PERSIAN_DIGITS, ASCII_DIGITS)


def blank(c: str | Column) -> Column:
    """NULL or the empty string."""
    c = col(c)
    return c.isNull() | (c == "")
