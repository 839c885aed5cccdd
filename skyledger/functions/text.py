"""Text cleaning expressions."""

import html

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Every Unicode white space, including tabs and no-break spaces, which a plain
# trim() would leave behind. Trimming a list of characters looks at the ends
# only, where a pattern would be tried at every character.
_WHITE_SPACE = " \t\n\x0b\x0c\r\x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200b))) + "\u2028\u2029\u202f\u205f\u3000"


def strip_unicode(col: Column) -> Column:
    """Remove Unicode white space at both ends; NULL stays NULL."""
    return F.btrim(col, F.lit(_WHITE_SPACE))


def normalize_text(col: Column) -> Column:
    """Strip Unicode white space at both ends, then lower-case."""
    return F.lower(strip_unicode(col))


def _make_unescape_udf():
    # Built in a closure so that it is shipped to the Python workers by value
    # and needs nothing but the standard library and pandas there.
    def unescape_series(values: pd.Series) -> pd.Series:
        return values.map(html.unescape, na_action="ignore")

    return F.pandas_udf(unescape_series, StringType())


def decode_html_entities(col: Column) -> Column:
    """Decode named and numeric HTML character references (``&amp;``,
    ``&ccedil;``, ``&#44`` with or without ``;``) as HTML5 parsers do.

    The standard library's decoder is the specification, so this is the one
    Python expression of the package. It is an Arrow-batched pandas UDF; only
    values holding ``&`` are sent to it.
    """
    return F.coalesce(_make_unescape_udf()(F.when(col.contains("&"), col)), col)
