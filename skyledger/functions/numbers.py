"""Numeric parsing that refuses what a strict decimal reader refuses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.text import strip_unicode

# Optional sign, digits, optional fraction, optional exponent. A plain cast
# would also accept 'NaN', 'Infinity', '1d' and '5f', which are not numbers here.
NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def parse_number(col: Column) -> Column:
    """Trimmed text to double; anything that is not a plain decimal is NULL."""
    text = strip_unicode(col)
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
