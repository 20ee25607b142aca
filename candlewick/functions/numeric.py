"""Small numeric expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sign(col: Column) -> Column:
    """-1, 0 or 1 as an int (null stays null)."""
    return F.signum(col).cast("int")


def dot(a: Column, b: Column) -> Column:
    """Dot product of two equally long double arrays."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def nan_to_null(col: Column) -> Column:
    return F.when(~F.isnan(col), col)
