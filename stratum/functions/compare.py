"""Null-safe comparison and NaN handling helpers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The nine numeric measures of a housing district, in their standard order.
MEASURES = (
    "longitude",
    "latitude",
    "housing_median_age",
    "total_rooms",
    "total_bedrooms",
    "population",
    "households",
    "median_income",
    "median_house_value",
)


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null, so Spark aggregates skip it the way pandas does."""
    x = col_of(c)
    return F.nanvl(x, F.lit(None).cast("double"))


def same_values(left: Iterable[Column], right: Iterable[Column]) -> Column:
    """True when every pair is equal, null equal to null.

    Spark's ``<=>`` already treats NaN as equal to NaN.
    """
    conds = [l.eqNullSafe(r) for l, r in zip(left, right)]
    if not conds:
        return F.lit(True)
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def same_struct_fields(a: Column, b: Column, fields: Iterable[str]) -> Column:
    """Null-safe equality of the named fields of two struct columns."""
    fields = list(fields)
    return same_values([a[f] for f in fields], [b[f] for f in fields])
