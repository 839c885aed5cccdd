"""Contiguous shards of near equal size in bytes.

Documents stand in the order of their ids. Every range partition of that
order reports its total size; the totals before it say where its documents
begin in the whole, and equal targets cut the whole into shards. Texts are
measured where they are read and never move.
"""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.session import materialize

_ORDER = ["doc_id", "text_crc32", "size"]


def _by_partition(values: dict[int, int]) -> Column:
    """A constant per partition, looked up by ``_part``."""
    filled = [values.get(p, 0) for p in range(max(values, default=0) + 1)]
    return F.get(F.split(F.lit(",".join(map(str, filled))), ",").cast("array<bigint>"), F.col("_part"))


def _starts(sizes: dict[int, int]) -> dict[int, int]:
    return dict(zip(sorted(sizes), accumulate((sizes[p] for p in sorted(sizes)), initial=0)))


def assign_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Shard and place of every document, by ``doc_id`` and ``text``.

    A document's size is the UTF-8 bytes of its text and one more; null texts
    count as empty. It goes to the shard whose range of bytes holds its middle,
    so no shard misses its target by more than one document's size.

    Returns ``doc_id``, ``size``, ``text_crc32`` (long), ``shard`` (int, from
    0) and ``slot`` (long, from 0 without gaps in every shard), one row per
    input row. Rows without ``doc_id`` come first; rows of one ``doc_id`` are
    ordered by checksum and size, and equal rows stand side by side. With
    fewer documents than shards some shards stay empty. An empty table gives
    an empty result. Bytes times shards must stay under 4 * 10**18.
    """
    text = F.coalesce("text", F.lit(""))
    measured = docs.select("doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
                           F.crc32(text.cast("binary")).alias("text_crc32"))
    # Range bounds are sampled, so the dealt rows are written once before they are counted.
    dealt = materialize(measured.repartitionByRange(*_ORDER).withColumn("_part", F.spark_partition_id()))
    totals = dealt.groupBy("_part").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows")).collect()
    whole = max(1, sum(t.bytes for t in totals))
    bytes_before = _by_partition(_starts({t._part: t.bytes for t in totals}))
    rows_before = _by_partition(_starts({t._part: t.rows for t in totals}))

    order = Window.partitionBy("_part").orderBy(*_ORDER)
    upto = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = dealt.select("doc_id", "size", "text_crc32", (bytes_before + upto).alias("_end"),
                          (rows_before + F.row_number().over(order) - 1).alias("_at"))
    cut = placed.withColumn("shard", F.expr(f"int((2 * _end - size) * {shards} div {2 * whole})"))
    first = cut.groupBy("shard").agg(F.min("_at").alias("_first"))  # one row per shard
    return cut.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("_at") - F.col("_first")).alias("slot"))


def write_shards(docs: DataFrame, folder: str, shards: int = 16, rows_per_file: int = 1_000_000) -> None:
    """Write ``docs`` to a new folder as Parquet, in one subfolder ``shard=<n>`` per shard.

    Shards are contiguous, so the smallest ``doc_id`` of each tells every
    document's shard. Rows of one ``doc_id`` stay in one shard here. A column
    named ``shard`` is replaced.
    """
    firsts = assign_shards(docs, shards).groupBy("shard").agg(F.min("doc_id").alias("first")).orderBy("shard").collect()
    shard = F.lit(min((f.shard for f in firsts), default=0))
    for f in firsts:
        shard = F.when(F.col("doc_id") >= F.lit(f.first), F.lit(f.shard)).otherwise(shard) if f.first is not None else shard
    docs.withColumn("shard", shard).repartitionByRange("shard", "doc_id").sortWithinPartitions("shard", "doc_id").write.option(
        "maxRecordsPerFile", rows_per_file).partitionBy("shard").parquet(folder)
