"""Connected components of a link table, by alternating star operations.

Every step is a grouped minimum (combined before the shuffle) and a join on
the same key, so a node with very many links never gathers them in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.session import materialize


def _to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours to the smallest node around it.

    ``larger_only`` moves the neighbours above the node (large star);
    otherwise those below it, and the node itself (small star).
    """
    if larger_only:
        both = links.union(links.select("b", "a").toDF("a", "b"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        moved = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            least.select("a", F.col("m").alias("b")))
    return moved.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links``.

    ``links`` has two columns of longs in any order and direction; repeated
    and self links are ignored, and null ends link nothing. ``component`` is
    the smallest node reachable. A node that has only a link to itself is not
    returned. An empty table gives an empty result.
    """
    a, b = links.columns
    links = materialize(links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct())
    state = None
    while True:
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        state = now
        links = materialize(_to_smallest(_to_smallest(links, True), False))
