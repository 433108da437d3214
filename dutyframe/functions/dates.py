"""Date parsing, quarters and code vintages."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day zero of spreadsheet serial dates.
SERIAL_EPOCH = "1899-12-30"

# First day of each code vintage after HS2012, in order.
VINTAGE_STARTS = (("HS2017", "2017-01-01"), ("HS2022", "2022-01-01"))
FIRST_VINTAGE = "HS2012"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_date(c) -> Column:
    """Strict ``yyyy-MM-dd``; anything else (blank, 'TBD', 2021-02-30) is null."""
    col = _col(c)
    return F.when(col.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(col, "yyyy-MM-dd"))


def parse_mdy_date(c) -> Column:
    """The ``M/D/YYYY`` date part of a schedule date, ignoring a trailing time."""
    part = F.regexp_extract(_col(c), r"^\s*(\d{1,2}/\d{1,2}/\d{4})(\s|$)", 1)
    return F.when(part != "", F.try_to_date(part, "M/d/yyyy"))


def quarter_start(c) -> Column:
    """First day of the quarter holding a date."""
    return F.trunc(_col(c), "quarter")


def serial_to_date(c) -> Column:
    """Spreadsheet day serial to a calendar date (serial 43831 is 2020-01-01)."""
    return F.date_add(F.lit(SERIAL_EPOCH).cast("date"), _col(c).cast("int"))


def date_to_serial(c) -> Column:
    """Calendar date to a spreadsheet day serial."""
    return F.datediff(_col(c), F.lit(SERIAL_EPOCH).cast("date"))


def vintage_at(c, starts=VINTAGE_STARTS, first: str = FIRST_VINTAGE) -> Column:
    """Code vintage in force on a date: HS2012 before 2017, HS2017 before 2022, else HS2022.

    A null date gives null.
    """
    col = _col(c)
    expr = F.when(col.isNull(), F.lit(None).cast("string"))
    names = [first] + [name for name, _ in starts]
    bounds = [start for _, start in starts]
    for name, bound in zip(names, bounds):
        expr = expr.when(col < F.lit(bound).cast("date"), F.lit(name))
    return expr.otherwise(F.lit(names[-1]))


def to_date(value) -> _dt.date:
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def quarter_starts(first, last) -> list[_dt.date]:
    """Quarter start dates from ``first`` to ``last`` inclusive (both quarter starts)."""
    a, b = to_date(first), to_date(last)
    out = []
    y, m = a.year, (a.month - 1) // 3 * 3 + 1
    while _dt.date(y, m, 1) <= b:
        out.append(_dt.date(y, m, 1))
        m += 3
        if m > 12:
            y, m = y + 1, 1
    return out
