"""Age bands used by the demographic reports.

Two bandings exist. The per-customer report closes the top band at 70 and
labels every other age ''. The per-purchase report ends in a catch-all band
that takes every non-null age outside 10..59.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Band labels, lowest first: ages 10..59 by tens, then the top band.
DECADE_BANDS = ["[10 to 20)", "[20 to 30)", "[30 to 40)", "[40 to 50)", "[50 to 60)"]
TOP_BAND_CLOSED = "[60 to 70]"
TOP_BAND_CATCH_ALL = "[60 to 70)"


def _decades(age: Column) -> Column:
    expr = None
    for i, label in enumerate(DECADE_BANDS):
        low = 10 * (i + 1)
        cond = (age >= low) & (age < low + 10)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def age_band_strict(age: Column) -> Column:
    """'[10 to 20)'..'[50 to 60)', '[60 to 70]' for 60..70, '' otherwise (null too)."""
    return (_decades(age)
            .when((age >= 60) & (age <= 70), TOP_BAND_CLOSED)
            .otherwise(""))


def age_band_catch_all(age: Column) -> Column:
    """The five decades, then '[60 to 70)' for any other non-null age; null stays null."""
    return _decades(age).when(age.isNotNull(), TOP_BAND_CATCH_ALL)
