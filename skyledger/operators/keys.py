"""Dense surrogate keys 1..N in a given order, computed without one task.

A global ``row_number()`` window moves every row into one partition, and
``monotonically_increasing_id()`` leaves gaps. Instead the rows are range
partitioned and sorted by the order, each row records its position inside
its partition, and the (few) per-partition counts give each partition's
offset. Range boundaries are sampled, so the positioned rows are
checkpointed before counting: a recomputation after a lost executor reads
the checkpoint and cannot renumber anything.
"""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.session import materialize

_POS = "__sk_pos"
_POS_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def _order_columns(order) -> list:
    return [F.col(o) if isinstance(o, str) else o for o in order]


def assign_surrogate_key(df: DataFrame, name: str, order, *, partitions: int | None = None,
                         dtype: str = "int", bounded: bool = False) -> DataFrame:
    """Add ``name`` = 1..N following ``order`` (column names or sort Columns).

    ``bounded=True`` declares that the input is small by construction (a
    parameter caps it), which allows a single-partition window instead.
    The key column comes first, followed by the input columns.
    """
    cols = _order_columns(order)
    if bounded:
        key = F.row_number().over(Window.orderBy(*cols)).cast(dtype)
        return df.select(key.alias(name), *df.columns)

    # Without an explicit count, adaptive execution sizes the range
    # partitions (coalescing small ones); positions are taken afterwards.
    ranged = df.repartitionByRange(partitions, *cols) if partitions else df.repartitionByRange(*cols)
    positioned = materialize(
        ranged.sortWithinPartitions(*cols).withColumn(_POS, F.monotonically_increasing_id()))
    part = F.shiftright(F.col(_POS), _POS_BITS)
    counts = dict(positioned.groupBy(part.alias("p")).count().collect())
    if not counts:
        return positioned.select(F.lit(None).cast(dtype).alias(name), *df.columns)
    sizes = [counts.get(p, 0) for p in range(max(counts) + 1)]
    offsets = [0] + list(accumulate(sizes))[:-1]
    offset: Column = F.element_at(F.array(*[F.lit(o) for o in offsets]), (part + 1).cast("int"))
    row_in_part = F.col(_POS).bitwiseAND(F.lit((1 << _POS_BITS) - 1))
    key = (offset + row_in_part + 1).cast(dtype)
    return positioned.select(key.alias(name), *df.columns)


def number_by_line(df: DataFrame, name: str, line: str, order, width: int = 1 << 16) -> DataFrame:
    """Add ``name`` = 1..N (long) in the order of ``line``, a position in a file, then ``order``.

    Lines come in fixed ranges of ``width``, so their bounds need no sample and
    no checkpoint: rows are dealt out by range once and numbered there. How many
    rows come before each range is known from a count, which moves no rows.
    Rows without a line come first; equal rows may swap numbers. ``df`` is
    evaluated twice.
    """
    ranged = df.withColumn("__range", F.coalesce(F.floor(F.col(line) / width), F.lit(-1)))
    counts = ranged.groupBy("__range").agg(F.count(F.lit(1)).alias("n"))  # one row for every ``width`` lines
    before = F.coalesce(F.sum("n").over(Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = counts.select(F.col("__range").alias("__of"), before.alias("__before"))
    local = F.row_number().over(Window.partitionBy("__range").orderBy(line, *_order_columns(order)))
    return ranged.withColumn(_POS, local).join(offsets, F.col("__range") == F.col("__of")).select(
        (F.col("__before") + F.col(_POS)).alias(name), *df.columns)
