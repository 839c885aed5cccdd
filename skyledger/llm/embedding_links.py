"""Exact links between near-duplicate embeddings, by dual traversal of cover trees.

Vectors of one label are cut into chunks around pivots. Each chunk becomes a
cover tree: nested levels of nodes whose radius halves from level to level.
Two trees are walked together from the top. A pair of nodes farther apart
than their covering radii and the link distance is dropped with everything
below it; a pair so close that all their vectors must be linked is counted
as a whole; only the rest is opened. Chunks whose covering balls are too far
apart never meet. On the unit sphere, cosine and distance order pairs alike.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.components import components
from skyledger.session import materialize

_RADII = (1.0, 0.5, 0.25, 0.125, 0.0625, 0.0)  # the last level holds single points
_PIVOTS = 64       # cells that a label is cut into at most; larger cells are cut by a hash
_SLACK = 1e-7      # keeps rounding from deciding a pair before its cosine is computed
_AT_ONCE = 100_000  # node pairs opened at once


class Level(NamedTuple):
    center: np.ndarray  # point at each node's centre
    radius: np.ndarray  # distance from there to its farthest point
    begin: np.ndarray   # its points, as a range of the tree's order
    size: np.ndarray
    child: np.ndarray   # its first node on the next level, and the end


def cover_tree(points: np.ndarray) -> tuple[np.ndarray, list[Level]]:
    """Order of the points, and the levels of their cover tree from the top."""
    groups, nested = [np.arange(len(points))], []
    for radius in _RADII:
        parts, child = [], [0]
        for group in groups:
            while len(group) > 1 and radius:
                near = ((points[group] - points[group[0]]) ** 2).sum(1) <= radius * radius
                near[0] = True
                parts.append(group[near])
                group = group[~near]
            parts.extend(group[i:i + 1] for i in range(len(group)))
            child.append(len(parts))
        nested.append((parts, np.array(child)))
        groups = parts
    order = np.concatenate(groups)
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    levels = []
    for i, (parts, _) in enumerate(nested):
        size = np.array([len(p) for p in parts])
        begin = np.cumsum(size) - size
        center = place[np.array([p[0] for p in parts])]
        of = np.repeat(center, size)
        radius = np.maximum.reduceat(np.sqrt(((points[order] - points[order][of]) ** 2).sum(1)), begin)
        child = nested[i + 1][1] if i + 1 < len(nested) else np.arange(len(parts) + 1)
        levels.append(Level(center, radius, begin, size, child))
    return order, levels


def _spread(begin: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every number of the ranges, and the range it comes from."""
    of = np.repeat(np.arange(len(size)), size)
    return np.arange(len(of)) - (np.cumsum(size) - size)[of] + begin[of], of


def linked_pairs(a, b, cosine: float, same: bool):
    """Count links between the points of two trees.

    ``a`` and ``b`` are (points in tree order, levels). Returns the number of
    links of each point of ``a`` and of ``b``, and enough linked pairs to
    connect all that are linked. With ``same``, both are one tree.
    """
    (x, up), (y, down) = a, b
    reach = np.sqrt(max(0.0, 2 - 2 * cosine))
    counts = np.zeros(len(x) + 1, np.int64), np.zeros(len(y) + 1, np.int64)
    edges = []
    top = np.sqrt(np.maximum(0, 2 - 2 * x[up[0].center] @ y[down[0].center].T))
    todo = [(0, *np.nonzero(top <= up[0].radius[:, None] + down[0].radius[None, :] + reach + _SLACK))]
    while todo:
        level, i, j = todo.pop()
        if len(i) > _AT_ONCE:
            todo += [(level, i[_AT_ONCE:], j[_AT_ONCE:])]
            i, j = i[:_AT_ONCE], j[:_AT_ONCE]
        p, q = up[level], down[level]
        dot = np.einsum("ij,ij->i", x[p.center[i]], y[q.center[j]])
        if level == len(_RADII) - 1:
            whole = dot >= cosine
            if same:
                whole &= i != j
            rest = np.zeros(len(i), bool)
        else:
            apart = np.sqrt(np.maximum(0, 2 - 2 * dot))
            radii = p.radius[i] + q.radius[j]
            whole = apart + radii <= reach - _SLACK
            rest = ~whole & (apart <= radii + reach + _SLACK)
        left, right = i[whole], j[whole]
        for (count, node, own, other, mate) in ((counts[0], p, left, right, q), (counts[1], q, right, left, p)):
            more = mate.size[other] - (left == right if same and level < len(_RADII) - 1 else 0)
            np.add.at(count, node.begin[own], more)
            np.subtract.at(count, node.begin[own] + node.size[own], more)
        at, of = _spread(p.begin[left], p.size[left])
        edges.append(np.stack([at, q.center[right][of]]))
        at, of = _spread(q.begin[right], q.size[right])
        edges.append(np.stack([p.center[left][of], at]))
        i, j = i[rest], j[rest]
        if len(i):
            n, m = p.child[i + 1] - p.child[i], q.child[j + 1] - q.child[j]
            at, of = _spread(np.zeros(len(i), np.int64), n * m)
            todo.append((level + 1, p.child[i][of] + at // m[of], q.child[j][of] + at % m[of]))
    return np.cumsum(counts[0])[:-1], np.cumsum(counts[1])[:-1], np.hstack(edges) if edges else np.zeros((2, 0), np.int64)


def _units(column) -> np.ndarray:
    v = np.stack([np.asarray(e, np.float64) for e in column.to_numpy(zero_copy_only=False)])
    v = v / np.abs(v).max(1, keepdims=True)  # very large and very small components stay finite
    return v / np.linalg.norm(v, axis=1, keepdims=True)


def _nearest(members: pa.Table, pivots: pa.Table) -> pa.Table:
    """Deal vectors to the cell of their nearest pivot."""
    cell = np.zeros(0, np.int64)
    if members.num_rows:
        cell = (_units(members["embedding"]) @ _units(pivots["embedding"]).T).argmax(1)
    return members.select(["kind", "vec_id", "embedding"]).append_column("cell", pa.array(cell, pa.int64()))


def _pack(table: pa.Table) -> pa.Table:
    """One row for a chunk: its vectors, and the ball that covers them."""
    x = _units(table["embedding"])
    center = x.mean(0)
    radius = float(np.sqrt(((x - center) ** 2).sum(1).max()))
    return pa.table({"kind": table["kind"].slice(0, 1), "chunk": table["chunk"].slice(0, 1), "center": [center.tolist()], "radius": [radius],
                     "ids": pa.array([table["vec_id"].to_numpy().tobytes()], pa.binary()),
                     "points": pa.array([x.tobytes()], pa.binary())})


def _meet(cosine: float):
    def meet(table: pa.Table) -> pa.Table:
        """Links between two chunks, or within one: per vector their number and the smallest vector connected."""
        row = table.to_pylist()[0]
        same = row["a"] == row["b"]
        trees, ids = [], []
        for side in ("a",) if same else ("a", "b"):
            own = np.frombuffer(row[f"{side}_ids"], np.int64)
            x = np.frombuffer(row[f"{side}_points"], np.float64).reshape(len(own), -1)
            order, levels = cover_tree(x)
            trees.append((x[order], levels))
            ids.append(own[order])
        n, m, edges = linked_pairs(trees[0], trees[-1], cosine, same)
        if same:
            names, links = ids[0], n
        else:
            names, links = np.concatenate(ids), np.concatenate([n, m])
            edges = edges + np.array([[0], [len(n)]])
        hook = names.copy()
        while edges.shape[1]:
            before = hook.copy()
            np.minimum.at(hook, edges[0], hook[edges[1]])
            np.minimum.at(hook, edges[1], hook[edges[0]])
            if (hook == before).all():
                break
        use = links > 0
        return pa.table({"vec_id": names[use], "links": links[use], "hook": hook[use]})
    return meet


def link_embeddings(vectors: DataFrame, cosine: float = 0.98, chunk: int = 2048) -> DataFrame:
    """Link embeddings of equal label whose cosine is ``cosine`` or more, and group what is linked.

    ``vectors`` has ``vec_id`` (long), ``embedding`` (array of numbers) and
    ``label``. Cosines are computed in double precision. A vector that is
    null, empty, zero or holds null or non-finite numbers links with nothing,
    nor does one without label or ``vec_id``; vectors of different length
    don't link. ``chunk`` is the number of vectors in one tree and doesn't
    change the result.

    Returns one row per input row: ``vec_id``, ``n_links`` (other vectors
    linked directly), ``component_id`` (smallest ``vec_id`` reachable, itself
    included) and ``kept`` (it is its component's smallest). Rows that share a
    ``vec_id`` are linked as vectors of their own and get the sum of their
    links. An empty table gives an empty result.
    """
    finite = F.forall("embedding", lambda e: e.isNotNull() & ~F.isnan(e.cast("double")) & (F.abs(e.cast("double")) < float("inf")))
    usable = vectors.where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite &
        F.exists("embedding", lambda e: e != 0)).select(
        "vec_id", "embedding", F.xxhash64("label", F.size("embedding")).alias("kind"))
    slots = materialize(usable.groupBy("kind").agg(F.ceil(F.count(F.lit(1)) / chunk).alias("slots")))
    pick = F.xxhash64("vec_id", F.lit(1))
    dealt = usable.join(slots, "kind").withColumn("salt", F.pmod(F.xxhash64("vec_id"), "slots"))
    pivots = dealt.groupBy("kind", "slots", F.col("salt").alias("slot")).agg(F.max_by("embedding", pick).alias("embedding"))
    pivots = pivots.where(F.col("slot") < _PIVOTS).withColumn("salt", F.explode(F.sequence(F.lit(0), F.col("slots") - 1)))
    pivots = pivots.select("kind", "salt", "embedding").toDF("kind", "salt", "embedding")
    element = usable.schema["embedding"].dataType.simpleString()
    cells = materialize(dealt.groupBy("kind", "salt").cogroup(pivots.groupBy("kind", "salt")).applyInArrow(
        _nearest, f"kind long, vec_id long, embedding {element}, cell long"))
    parts = cells.groupBy("kind", "cell").agg(F.ceil(F.count(F.lit(1)) / chunk).alias("parts"))
    packed = cells.join(parts, ["kind", "cell"]).withColumn(
        "chunk", F.xxhash64("kind", "cell", F.pmod(F.xxhash64("vec_id", F.lit(2)), "parts")))
    chunks = materialize(packed.select("kind", "chunk", "vec_id", "embedding").groupBy("kind", "chunk").applyInArrow(
        _pack, "kind long, chunk long, center array<double>, radius double, ids binary, points binary"))
    a = chunks.select("kind", *(F.col(c).alias(f"a_{c}") for c in ("center", "radius")), F.col("chunk").alias("a"))
    b = a.toDF("kind", "b_center", "b_radius", "b")
    apart = F.sqrt(F.aggregate(F.zip_with("a_center", "b_center", lambda p, q: (p - q) * (p - q)), F.lit(0.0), lambda s, d: s + d))
    reach = float(np.sqrt(max(0.0, 2 - 2 * cosine))) + _SLACK
    pairs = a.join(b, "kind").where((F.col("a") <= F.col("b")) & (apart <= F.col("a_radius") + F.col("b_radius") + reach))
    held = chunks.select("chunk", "ids", "points")
    met = pairs.select("a", "b").join(held.toDF("a", "a_ids", "a_points"), "a").join(held.toDF("b", "b_ids", "b_points"), "b")
    links = materialize(met.groupBy("a", "b").applyInArrow(_meet(cosine), "vec_id long, links long, hook long"))
    groups = components(links.select("vec_id", "hook"))
    counted = links.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    found = counted.join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
    component = F.coalesce("component", "vec_id")
    return vectors.select("vec_id").join(found, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))
