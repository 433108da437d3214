"""Column expressions shared by the operators."""

from dutyframe.functions.codes import hts10_text, normalize_code, pad_code
from dutyframe.functions.dates import (
    parse_iso_date,
    parse_mdy_date,
    quarter_start,
    vintage_at,
)
from dutyframe.functions.rates import ad_valorem_equivalent
from dutyframe.functions.text import squeeze, unify_dashes

__all__ = [
    "ad_valorem_equivalent",
    "hts10_text",
    "normalize_code",
    "pad_code",
    "parse_iso_date",
    "parse_mdy_date",
    "quarter_start",
    "squeeze",
    "unify_dashes",
    "vintage_at",
]
