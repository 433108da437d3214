"""Product code normalisation.

Codes are text and keep their leading zeros.  Raw inputs lose zeros (numeric
storage), carry dots or run longer than their level; these expressions bring
them back to fixed-width digit strings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_code(c, width: int) -> Column:
    """Digits only, first ``width`` digits, left-padded with zeros.

    ``7208`` becomes ``007208`` at width 6; ``0101.21.00`` and ``1012100``
    both become ``01012100`` at width 8.  A value without digits is null.
    """
    digits = F.regexp_replace(_col(c), r"[^0-9]", "")
    return F.when(F.length(digits) > 0, F.lpad(F.substring(digits, 1, width), width, "0"))


def pad_code(c, width: int) -> Column:
    """Left-pad a code with zeros to ``width`` without touching its characters."""
    col = _col(c)
    return F.when(F.length(col) >= width, col).otherwise(F.lpad(col, width, "0"))


def hts10_text(commodity) -> Column:
    """A numeric commodity as ten-digit text: integer digits, left-padded with zeros.

    ``101210010.0`` gives ``0101210010``.
    """
    return F.lpad(F.floor(_col(commodity)).cast("long").cast("string"), 10, "0")
