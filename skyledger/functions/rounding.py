"""Decimal rounding with explicitly chosen semantics.

Spark's round()/bround() round the shortest decimal representation of a
double. Python's round() and Java's DecimalFormat round its exact binary
value instead, which matters for values such as 2.675 (stored just below).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_exact(col: Column, digits: int) -> Column:
    """Round half to even on the exact binary value of the double."""
    return F.regexp_replace(F.format_number(col, digits), ",", "").try_cast("double")


def round_half_even(col: Column, digits: int) -> Column:
    """Round half to even on the decimal value."""
    return F.bround(col, digits)


def round_half_up(col: Column, digits: int) -> Column:
    """Round half away from zero on the decimal value."""
    return F.round(col, digits)
