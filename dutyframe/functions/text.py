"""Text clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Figure dash, en dash, em dash and horizontal bar (U+2012 to U+2015): typed in
# place of a hyphen in code ranges.
UNICODE_DASHES = "‒–—―"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def squeeze(c) -> Column:
    """Trim and collapse inner runs of white space to one space."""
    return F.trim(F.regexp_replace(_col(c), r"\s+", " "))


def unify_dashes(c) -> Column:
    """Replace the Unicode dashes U+2012 to U+2015 by '-'."""
    return F.translate(_col(c), UNICODE_DASHES, "-" * len(UNICODE_DASHES))


def blank_to_null(c) -> Column:
    col = _col(c)
    return F.when(F.trim(col) != "", col)


def strip(c) -> Column:
    """Remove leading and trailing white space of any kind (tabs and newlines too)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def parse_decimal(c) -> Column:
    """A decimal number written in plain digits, after trimming; anything else is null."""
    s = strip(c)
    return F.when(s.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"), s.cast("double"))
