"""Jalali (Persian solar) calendar conversion as Spark column expressions.

The conversion uses the 33-year arithmetic cycle anchored at Gregorian
1600-03-20 = Jalali 979/01/01.  Months 1-6 have 31 days, 7-11 have 30 and
month 12 has 29, or 30 in a leap year.  Everything is integer arithmetic on
built-in expressions, so no Python runs per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from versync.functions.keys import ascii_digits, col

EPOCH = dt.date(1600, 3, 20)
FIRST_YEAR = 979
# Highest Jalali year the conversion accepts.
LAST_YEAR = 9377
# Remainders of (year mod 33) that make a Jalali year leap.
LEAP_REMAINDERS = (1, 5, 9, 13, 17, 22, 26, 30)
DAYS_PER_CYCLE = 12053  # days in 33 Jalali years
DAYS_PER_QUAD = 1461


def _div(a: Column, b: int) -> Column:
    return F.floor(a / F.lit(b)).cast("int")


def is_leap(year: Column) -> Column:
    return F.pmod(year, F.lit(33)).isin(*LEAP_REMAINDERS)


def month_length(year: Column, month: Column) -> Column:
    return (
        F.when(month <= 6, 31)
        .when(month <= 11, 30)
        .when(is_leap(year), 30)
        .otherwise(29)
    )


def to_gregorian(year: Column, month: Column, day: Column) -> Column:
    """Jalali (year, month, day) integers to a Gregorian DATE; NULL when impossible."""
    y = year.cast("int")
    m = month.cast("int")
    d = day.cast("int")
    valid = (
        y.between(FIRST_YEAR, LAST_YEAR)
        & m.between(1, 12)
        & (d >= 1)
        & (d <= month_length(y, m))
    )
    cy = y - FIRST_YEAR
    before_month = F.when(m <= 7, (m - 1) * 31).otherwise(186 + (m - 7) * 30)
    days = cy * 365 + _div(cy, 33) * 8 + _div(F.pmod(cy, F.lit(33)) + 3, 4) + before_month + d - 1
    return F.when(valid, F.date_add(F.lit(EPOCH), days.cast("int")))


def parse_jalali_text(text: str | Column) -> Column:
    """Jalali 'y/m/d' or 'y-m-d' text to a Gregorian DATE.

    The text is trimmed, split on '/' when that gives three parts, else on
    '-'; every part, trimmed, must be an integer (Persian digits allowed).
    Anything else, including a trailing time, gives NULL.
    """
    t = F.trim(ascii_digits(col(text)))
    slash = F.split(t, "/")
    dash = F.split(t, "-")
    parts = F.when(F.size(slash) == 3, slash).when(F.size(dash) == 3, dash)
    number = r"^\s*[+-]?[0-9]+\s*$"

    def part(i: int) -> Column:
        p = F.element_at(parts, i)
        return F.when(p.rlike(number), F.trim(p).try_cast("bigint"))

    y, m, d = part(1), part(2), part(3)
    ok = y.isNotNull() & m.isNotNull() & d.isNotNull() & y.between(FIRST_YEAR, LAST_YEAR)
    return F.when(ok, to_gregorian(y, m, d))


def jalali_parts(day: str | Column) -> tuple[Column, Column, Column]:
    """Gregorian DATE to Jalali (year, month, day) integer columns."""
    n = F.datediff(col(day), F.lit(EPOCH))
    cycle = _div(n, DAYS_PER_CYCLE)
    in_cycle = F.pmod(n, F.lit(DAYS_PER_CYCLE))
    quad_year = FIRST_YEAR + cycle * 33 + _div(in_cycle, DAYS_PER_QUAD) * 4
    r0 = F.pmod(in_cycle, F.lit(DAYS_PER_QUAD))
    year = F.when(r0 >= 366, quad_year + _div(r0 - 1, 365)).otherwise(quad_year)
    r = F.when(r0 >= 366, F.pmod(r0 - 1, F.lit(365))).otherwise(r0)
    month = F.when(r < 186, _div(r, 31) + 1).otherwise(_div(r - 186, 30) + 7)
    dom = F.when(r < 186, F.pmod(r, F.lit(31)) + 1).otherwise(F.pmod(r - 186, F.lit(30)) + 1)
    valid = n >= 0
    return F.when(valid, year), F.when(valid, month), F.when(valid, dom)


def jalali_stamp(ts: str | Column) -> Column:
    """A wall-clock TIMESTAMP_NTZ (or DATE, read as midnight) as Jalali 'MM_dd_yyyy HH:mm'."""
    t = col(ts).cast("timestamp_ntz")
    year, month, dom = jalali_parts(F.to_date(t))
    text = F.format_string("%02d_%02d_%04d %02d:%02d", month, dom, year, F.hour(t), F.minute(t))
    return F.when(year.isNotNull() & t.isNotNull(), text)


def jalali_literal_stamp(moment: dt.datetime) -> str:
    """The Jalali 'MM_dd_yyyy HH:mm' text of one wall-clock moment, computed in Python."""
    n = (moment.date() - EPOCH).days
    cycle, in_cycle = divmod(n, DAYS_PER_CYCLE)
    quad, r = divmod(in_cycle, DAYS_PER_QUAD)
    year = FIRST_YEAR + 33 * cycle + 4 * quad
    if r >= 366:
        year += (r - 1) // 365
        r = (r - 1) % 365
    if r < 186:
        month, day = r // 31 + 1, r % 31 + 1
    else:
        month, day = (r - 186) // 30 + 7, (r - 186) % 30 + 1
    return f"{month:02d}_{day:02d}_{year:04d} {moment.hour:02d}:{moment.minute:02d}"
