"""Dictionary recoding as a JVM map lookup."""

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F


def map_values(col: Column, mapping: dict, default=None) -> Column:
    """Look ``col`` up in ``mapping``; missing keys and NULL give ``default``."""
    lookup = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    found = F.try_element_at(lookup, col)
    return found if default is None else F.coalesce(found, F.lit(default))
