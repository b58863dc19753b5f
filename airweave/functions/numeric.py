"""Rounding rules of the stored columns.

Integer columns round half away from zero through an exact decimal, since a
plain cast would truncate.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(value: Column) -> Column:
    """Exact decimal to BIGINT, half away from zero (2.5 -> 3, -2.5 -> -3, 0.4 -> 0)."""
    return F.round(value, 0).try_cast("bigint")


def exact_decimal(value: Column) -> Column:
    """A double or integer measure as ``decimal(38,10)``, so sums do not depend on order."""
    return value.cast("decimal(38,10)")
