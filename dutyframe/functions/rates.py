"""Ad valorem equivalents of schedule duties."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stand-in unit values (value per first and second quantity unit) used when no
# measured unit values are supplied.
STAND_IN_U1 = 10.0
STAND_IN_U2 = 20.0


def _col(c) -> Column:
    if isinstance(c, Column):
        return c
    if isinstance(c, str):
        return F.col(c)
    return F.lit(c)


def ad_valorem_equivalent(rate_type, ad_val, specific, other, u1=STAND_IN_U1, u2=STAND_IN_U2) -> Column:
    """Duty as a fraction of value from the schedule's rate type code.

    With a = ad valorem, s = specific, o = other and u1, u2 the unit values of
    the line's two quantity units: type 0 is 0; 1 is s/u1; 2 is s/u2; 3 is
    s/u1 + o/u2; 4 is s/u1 + a; 5 is s/u2 + a; 6 is s/u1 + o/u2 + a; 7 is a.
    Any other code, or a null part the formula needs, gives null.  Division by
    a zero or null unit value gives null.
    """
    t = F.trim(_col(rate_type))
    a, s, o = _col(ad_val).cast("double"), _col(specific).cast("double"), _col(other).cast("double")
    s1 = F.try_divide(s, _col(u1))
    s2 = F.try_divide(s, _col(u2))
    o2 = F.try_divide(o, _col(u2))
    return (
        F.when(t == "0", F.lit(0.0))
        .when(t == "1", s1)
        .when(t == "2", s2)
        .when(t == "3", s1 + o2)
        .when(t == "4", s1 + a)
        .when(t == "5", s2 + a)
        .when(t == "6", s1 + o2 + a)
        .when(t == "7", a)
        .otherwise(F.lit(None).cast("double"))
    )
