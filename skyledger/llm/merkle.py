"""A Merkle tree over a table: one digest for the whole, and a proof for every row.

The rows of each language are the leaves of a tree, ordered by ``doc_id``;
the tops of these trees are the leaves of one more. The trees are worked
through forward in time. Nodes have labels in an order in which children come
before their parents, and a node's digest is sent to its parent through a
priority queue ordered by label, so that a parent finds its children's digests
at the head of the queue when its turn comes. A second sweep in reversed
order sends every node the rest of its proof, from its parent.

Trees of any size are cut into blocks of 4,096 neighbours and twelve levels. A
block's queue is a heap in one task; between blocks Spark's shuffle, which
sorts and spills to disk, delivers the messages.
"""

from collections.abc import Iterator
from hashlib import sha256
from heapq import heappop, heappush
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.operators.keys import assign_surrogate_key
from skyledger.session import materialize

_NODE = "_tree long, _at long, _width long, _digest string"
_PATH = "_tree long, _at long, _steps array<string>, _subroot string"


def leaf_digest(*values: Column) -> Column:
    """Digest of a row: each value as its UTF-8 byte count, a colon and the value, or ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)).cast("binary"), 256)


def fold(digest: Column, proof: Column) -> Column:
    """The root that a leaf's digest leads to: each step of a proof holds the siblings, and ``_`` where the node stands."""
    return F.aggregate(proof, digest, lambda d, step: F.sha2(F.replace(step, F.lit("_"), d).cast("binary"), 256))


def proof_digest(proof: Column) -> Column:
    """Digest of all siblings in a proof, from the leaf to the root."""
    return F.sha2(F.replace(F.array_join(proof, ""), F.lit("_"), F.lit("")).cast("binary"), 256)


def _first_labels(leaves: int, width: int, height: int) -> list[int]:
    """Label of the first node of each level in a block, leaves first; then the number of nodes.

    ``width`` is the number of nodes in the whole tree's level that the leaves
    belong to: a block of a wider tree has all ``height`` levels, even above one node.
    """
    widths = [leaves]
    for _ in range(min(height, (width - 1).bit_length())):
        widths.append((widths[-1] + 1) // 2)
    return list(accumulate(widths, initial=0))


def _families(first: list[int]) -> Iterator[tuple[int, int]]:
    """(label, parent's label) of every node of a block but the top, in ascending order."""
    for low, high, up in zip(first, first[1:], first[1:-1]):
        for label in range(low, high):
            yield label, up + (label - low) // 2


def _sweep(leaves: list[str], first: list[int]) -> tuple[list[str], list[list[int]]]:
    """Digest and children of every node of a block, by label."""
    parent = dict(_families(first))
    digests, children, queue = [], [], []
    for label in range(first[-1]):
        mine = []
        while queue and queue[0][0] == label:
            mine.append(heappop(queue)[1])
        digests.append(sha256("".join(digests[c] for c in mine).encode()).hexdigest() if mine else leaves[label])
        children.append(mine)
        if label in parent:
            heappush(queue, (parent[label], label))
    return digests, children


def _top(block: pa.Table, height: int) -> pa.Table:
    """The one node that a block comes down to, as a leaf of the next block."""
    block = block.sort_by("_at")
    tree, at, width = (block.column(c)[0].as_py() for c in ("_tree", "_at", "_width"))
    digests, _ = _sweep(block.column("_digest").to_pylist(), _first_labels(len(block), width, height))
    return pa.table({"_tree": [tree], "_at": [at >> height], "_width": [((width - 1) >> height) + 1], "_digest": digests[-1:]})


def _steps(block: pa.Table, above: pa.Table, height: int) -> pa.Table:
    """Add the steps to the root and the tree's top to every leaf of a block, from those of the block's top."""
    block = block.sort_by("_at")
    first = _first_labels(len(block), block.column("_width")[0].as_py(), height)
    digests, children = _sweep(block.column("_digest").to_pylist(), first)
    steps, queue = [[]] * len(block), [(1 - first[-1], above.column("_steps")[0].as_py())]
    while queue:
        label, path = heappop(queue)
        family = children[-label]
        if not family:
            steps[-label] = path
        for child in family:
            step = "".join("_" if c == child else digests[c] for c in family)
            heappush(queue, (-child, [step, *path]))
    return block.append_column("_steps", pa.array(steps, pa.list_(pa.string()))).append_column(
        "_subroot", pa.array([above.column("_subroot")[0].as_py()] * len(block), pa.string()))


def _blocks(nodes: DataFrame, height: int):
    return nodes.groupBy("_tree", F.shiftright("_at", height).alias("_block"))


def _levels(nodes: DataFrame, widest: int, height: int) -> list[DataFrame]:
    """The nodes, then the tops of their blocks, and so on up to one node for each tree."""
    levels = [nodes]
    while widest > 1:
        nodes = materialize(_blocks(nodes, height).applyInArrow(lambda block: _top(block, height), _NODE))
        levels.append(nodes)
        widest = ((widest - 1) >> height) + 1
    return levels


def _deliver(levels: list[DataFrame], paths: DataFrame, height: int) -> DataFrame:
    """Steps of all nodes of the lowest level, from those of the trees' tops."""
    for nodes in reversed(levels):
        schema = StructType(nodes.schema.fields + paths.select("_steps", "_subroot").schema.fields)
        paths = _blocks(nodes, height).cogroup(paths.groupBy("_tree", F.col("_at").alias("_block"))).applyInArrow(
            lambda block, above: _steps(block, above, height), schema)
    return paths


def prove_rows(docs: DataFrame, columns: list[str], keep: list[str] = (), height: int = 12) -> DataFrame:
    """Leaf, tops and proof of every row, with the digests of ``columns`` as leaves.

    ``docs`` has ``lang`` and ``doc_id``. Pairs of neighbours have one parent,
    and a last single node has a parent of its own, until one node is left. The
    languages' tops stand in bytewise order of ``lang``, null first.

    Returns ``doc_id``, ``lang``, the columns named in ``keep``, ``leaf``,
    ``subroot``, ``root`` (lowercase hexadecimal) and ``proof`` (array of
    strings, see ``fold``), one row per input row. Rows of one ``doc_id``
    are ordered by their digests, rows without one come first. A table of one
    row has its leaf as root and an empty proof; an empty table gives an empty
    result. Names in ``keep`` must not begin with an underscore. A task works on
    blocks of 2 ** ``height`` leaves.
    """
    rows = docs.select("lang", "doc_id", *keep, leaf_digest(*(F.col(c) for c in columns)).alias("_digest"))
    numbered = assign_surrogate_key(rows, "_key", [F.asc_nulls_first("lang"), F.asc_nulls_first("doc_id"), "_digest"], dtype="bigint")
    trees = materialize(numbered.groupBy("lang").agg(F.min("_key").alias("_tree"), F.count(F.lit(1)).alias("_width")))
    langs, widest = trees.agg(F.count(F.lit(1)), F.max("_width")).first()
    leaves = numbered.join(trees.withColumnRenamed("lang", "_lang"), F.col("lang").eqNullSafe(F.col("_lang"))).select(
        "_tree", (F.col("_key") - F.col("_tree")).alias("_at"), "_width", "_digest", "doc_id", "lang", *keep)
    levels = _levels(leaves, widest or 0, height)

    # The languages' tops are the leaves of the last tree, whose number is 0.
    tops = assign_surrogate_key(levels[-1].select("_tree", "_digest"), "_key", ["_tree"], dtype="bigint")
    last = _levels(tops.select(F.lit(0).cast("long").alias("_tree"), (F.col("_key") - 1).alias("_at"),
                               F.lit(langs).cast("long").alias("_width"), "_digest", F.col("_tree").alias("_of")), langs, height)
    root = (last[-1].select("_digest").first() or [None])[0]
    nothing = tops.sparkSession.createDataFrame([(0, 0, [], None)] if langs else [], _PATH)
    subroots = _deliver(last, nothing, height).select(
        F.col("_of").alias("_tree"), F.lit(0).cast("long").alias("_at"), "_steps", F.col("_digest").alias("_subroot"))
    return _deliver(levels, subroots, height).select(
        "doc_id", "lang", *keep, F.col("_digest").alias("leaf"), F.col("_subroot").alias("subroot"), F.lit(root).alias("root"),
        F.col("_steps").alias("proof"))
