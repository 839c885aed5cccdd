"""Exact Jaccard similarity join of documents on their word shingles.

Jaccard distance is a metric, so documents can be split into Voronoi regions
around pivots: a document belongs to its nearest pivot's region and is also
copied to every region whose pivot is at most twice the join distance
farther, where by the triangle inequality any partner may be at home. Regions
that are still large are split again around pivots of their own.

Unrelated documents are all at distance one from each other, which no pivot
can tell apart. The first regions therefore come from the shingles
themselves. All sets are put in one order, rare shingles first; two linked
sets share so many shingles that their first few must have one in common. What
two sets have apart is at least the difference of their profiles, the number
of shingles in each of 256 buckets; pairs that differ too much by that are
dropped. Documents connected by the pairs that are left form a region.
Documents with the same set are one node throughout, so copies cost one row
each.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.components import components
from skyledger.llm.words import Words, mix, signed, slices, split_words
from skyledger.session import materialize

_PIVOTS = 8   # pivots that split a large region
_COUNTERS = 1 << 22  # counters that tell common shingles from rare ones, 4 bytes each
_PART = 1 << 16      # counters that are added up together
_BUCKETS = 256       # buckets of a profile, one byte each
_CROWD = 64          # sets with a rare shingle in common beyond which they are linked without a look at their profiles
_NODE = "region long, node long, n int, copies long, shingles binary, within array<long>, homes array<long>, side int"


def _shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every distinct shingle, ordered by text."""
    n_words = np.diff(words.first)
    at = np.arange(max(0, len(words.hash) - size + 1))
    at = at[words.row[at] == words.row[at + size - 1]]
    short = np.flatnonzero((n_words > 0) & (n_words < size))
    row = np.concatenate([words.row[at], short])
    start = np.concatenate([at, words.first[short]])
    length = np.concatenate([np.full(len(at), size), n_words[short]])
    h = words.sequences(start, start + length)
    order = np.lexsort((h, row))
    row, h = row[order], h[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (h[1:] != h[:-1])
    return row[new], h[new]


def _nodes(row: np.ndarray, h: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Set size and set hash of each text."""
    total = np.zeros(rows, np.uint64)
    np.add.at(total, row, mix(h))
    size = np.bincount(row, minlength=rows)
    return size, mix(total + size.astype(np.uint64))


def _set_rows(size: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            n, node = _nodes(*_shingles(split_words(batch["text"], lower=True), size), len(batch))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n), pa.array(signed(node), mask=n == 0)], ["doc_id", "n_shingles", "node"])
    return rows


def _counter(h: np.ndarray) -> np.ndarray:
    return (h % np.uint64(_COUNTERS)).astype(np.int64)


def _count_rows(size: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_COUNTERS, np.uint32)
        for batch in slices(batches):
            _, h = _shingles(split_words(batch["text"], lower=True), size)
            counts += np.bincount(_counter(h), minlength=_COUNTERS).astype(np.uint32)
        parts = counts.reshape(-1, _PART)
        used = np.flatnonzero(parts.any(1))
        # Most counts are small: their bytes, lowest first, pack well.
        packed = [pa.compress(parts[i].view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True) for i in used]
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(packed, pa.binary())], ["part", "counts"])
    return rows


def _add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = {}
    for batch in batches:
        for part, packed in zip(batch["part"].to_pylist(), batch["counts"].to_pylist()):
            planes = np.frombuffer(pa.decompress(packed, _PART * 4, "zstd"), np.uint8).reshape(4, -1)
            counts = np.ascontiguousarray(planes.T).view(np.uint32)[:, 0]
            total[part] = total.get(part, 0) + counts.astype(np.int64)
    sums = [np.minimum(counts, 2**32 - 1).astype(np.uint32).tobytes() for counts in total.values()]
    yield pa.RecordBatch.from_arrays([pa.array(total, pa.int32()), pa.array(sums, pa.binary())], ["part", "counts"])


def _shingle_counts(docs: DataFrame, size: int) -> np.ndarray:
    """How often the shingles of each counter occur in all documents.

    The table has the same size for any corpus. Shingles that share a counter
    are taken for as common as both together; that can make regions larger,
    and never parts linked documents.
    """
    counts = np.zeros((_COUNTERS // _PART, _PART), np.uint32)
    parts = docs.mapInArrow(_count_rows(size), "part int, counts binary").repartition("part")
    for row in parts.mapInArrow(_add_counts, "part int, counts binary").collect():
        counts[row.part] = np.frombuffer(row.counts, np.uint32)
    return counts.ravel()


def _rarest(row: np.ndarray, h: np.ndarray, n: np.ndarray, common: np.ndarray, percent: int) -> np.ndarray:
    """Positions of each set's rarest shingles, of which linked sets share one at least.

    A partner holds ``percent`` / 100 of the set or more, so it can miss all
    but one of these at most.
    """
    order = np.lexsort((h, common[_counter(h)], row))
    rank = np.arange(len(row)) - (np.cumsum(n) - n)[row]
    return order[rank <= (n - -(-n * percent // 100))[row]]


def _cell_rows(size: int, percent: int, common: Broadcast):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()  # a set comes once from every task, however many copies it has there
        for batch in slices(batches):
            row, h = _shingles(split_words(batch["text"], lower=True), size)
            n, node = _nodes(row, h, len(batch))
            rare = _rarest(row, h, n, common.value, percent)
            new = np.zeros(len(batch), bool)
            for i, value in enumerate(node.tolist()):
                if value not in seen:
                    seen.add(value)
                    new[i] = True
            rare = rare[new[row[rare]]]
            row = row[rare]
            yield pa.RecordBatch.from_arrays(
                [pa.array(signed(h[rare])), pa.array(n[row].astype(np.int32)), pa.array(signed(node[row]))], ["cell", "n", "node"])
    return rows


def _profile_rows(size: int):
    """Number of a set's shingles in each bucket, modulo 256."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            row, h = _shingles(split_words(batch["text"], lower=True), size)
            _, node = _nodes(row, h, len(batch))
            bucket = (mix(h) % np.uint64(_BUCKETS)).astype(np.int64)
            counts = np.bincount(row * _BUCKETS + bucket, minlength=len(batch) * _BUCKETS).astype(np.uint8)
            offsets = np.arange(len(batch) + 1, dtype=np.int32) * _BUCKETS
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(signed(node)), pa.BinaryArray.from_buffers(
                pa.binary(), len(batch), [None, pa.py_buffer(offsets), pa.py_buffer(counts)])], ["doc_id", "node", "profile"])
    return rows


def _near_profiles(percent: int):
    """Keep the pairs whose profiles don't rule out that they link."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint8).reshape(-1, _BUCKETS) for c in ("p", "q"))
            apart = np.minimum(left - right, right - left).sum(1, dtype=np.int64)  # the shorter way round modulo 256
            near = (100 + percent) * apart <= (100 - percent) * batch["total"].to_numpy()
            yield batch.select(["node", "first"]).filter(pa.array(near))
    return rows


def _first_of_run(percent: int):
    """Link the nodes of a cell whose sizes allow it; rows come sorted by cell and size.

    Where the next larger set is too large for the one before it, it is for
    all smaller ones too, and a new run begins.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell_before, n_before, first_before = None, 0, 0
        for batch in batches:
            if not len(batch):
                continue
            cell, n, node = (batch[c].to_numpy() for c in ("cell", "n", "node"))
            begins = np.ones(len(cell), bool)
            begins[1:] = (cell[1:] != cell[:-1]) | (100 * n[:-1].astype(np.int64) < percent * n[1:].astype(np.int64))
            goes_on = cell[0] == cell_before and 100 * int(n_before) >= percent * int(n[0])
            first = node[np.maximum.accumulate(np.where(begins, np.arange(len(cell)), 0))]
            if goes_on:
                later = np.flatnonzero(begins[1:])
                first[:later[0] + 1 if len(later) else len(first)] = first_before
            cell_before, n_before, first_before = cell[-1], n[-1], first[-1]
            other = node != first
            yield pa.RecordBatch.from_arrays([pa.array(node[other]), pa.array(first[other])], ["node", "first"])
    return rows


def _member_rows(size: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            row, h = _shingles(split_words(batch["text"], lower=True), size)
            n, node = _nodes(row, h, len(batch))
            offsets = np.concatenate([[0], np.cumsum(n * 8)]).astype(np.int32)
            sets = pa.BinaryArray.from_buffers(pa.binary(), len(batch), [None, pa.py_buffer(offsets), pa.py_buffer(h)])
            empty = pa.array([[]] * len(batch), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [batch["region"], batch["node"], pa.array(n.astype(np.int32)), batch["copies"], sets, empty, empty,
                 pa.nulls(len(batch), pa.int32())],
                ["region", "node", "n", "copies", "shingles", "within", "homes", "side"]).filter(
                pa.array(signed(node) == batch["node"].to_numpy()))  # another text may have the same doc_id
    return rows


def _common(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of every left with every right set."""
    a, b = np.concatenate(left), np.concatenate(right)
    values, seen = np.unique(np.concatenate([a, b]), return_inverse=True)
    used = np.zeros((2, len(values)), bool)
    used[0, seen[:len(a)]] = used[1, seen[len(a):]] = True
    number = np.cumsum(used.all(0)) - 1  # only shingles of both sides count
    number[~used.all(0)] = -1
    sides = []
    for sets, part in ((left, seen[:len(a)]), (right, seen[len(a):])):
        row, col = np.repeat(np.arange(len(sets)), [len(s) for s in sets]), number[part]
        order = np.argsort(col, kind="stable")
        sides.append((row[order], col[order]))
    total = np.zeros((len(left), len(right)), np.float32)
    for begin in range(0, int(number.max(initial=-1)) + 1, 4096):
        block = []
        for (row, col), sets in zip(sides, (left, right)):
            lo, hi = np.searchsorted(col, [begin, begin + 4096])
            m = np.zeros((len(sets), 4096), np.float32)
            m[row[lo:hi], col[lo:hi] - begin] = 1
            block.append(m)
        total += block[0] @ block[1].T
    return total.astype(np.int64)


def _sets(table: pa.Table) -> list[np.ndarray]:
    return [np.frombuffer(x, np.uint64) for x in table["shingles"].to_pylist()]


def _link_region(percent: int):
    def link(table: pa.Table) -> pa.Table:
        sets, n = _sets(table), table["n"].to_numpy()
        common = _common(sets, sets)
        linked = 100 * common >= percent * (n[:, None] + n[None, :] - common)
        np.fill_diagonal(linked, False)
        # A pair that meets in several regions counts in the first of its two homes.
        within, homes = table["within"][0].as_py(), np.array(table["homes"].to_pylist(), np.int64)
        for level, region in enumerate(within):
            linked &= np.minimum(homes[:, None, level], homes[None, :, level]) == region
        if table["side"].null_count == 0:
            side = table["side"].to_numpy()
            linked &= side[:, None] != side[None, :]
        label = np.arange(len(n))
        while True:
            least = np.minimum(label, np.where(linked, label[None, :], len(n)).min(1))
            if (least == label).all():
                break
            label = least
        node, links = table["node"].to_numpy(), linked @ table["copies"].to_numpy()
        return pa.table({"node": node, "links": links.astype(np.int64), "hook": node[label]})
    return link


def _assign(percent: int):
    def assign(members: pa.Table, pivots: pa.Table) -> pa.Table:
        """Home region of each member, and the regions a partner may be at home in."""
        if not len(members) or not len(pivots):
            return members.drop_columns(["salt"]).slice(0, 0)
        common = _common(_sets(members), _sets(pivots))
        distance = 1 - common / (members["n"].to_numpy()[:, None] + pivots["n"].to_numpy()[None, :] - common)
        home = distance.argmin(1)
        reach = distance.min(1) + 2 * (1 - percent / 100) + 1e-9
        row, to = np.nonzero(distance <= reach[:, None])
        parent = members["region"][0].as_py()
        key = signed(mix(pivots["node"].to_numpy().view(np.uint64) + np.uint64(parent % (1 << 64))))
        out = members.drop_columns(["salt"]).take(pa.array(row))
        add = lambda name, values: pa.array(
            [a + [int(v)] for a, v in zip(out[name].to_pylist(), values)], pa.list_(pa.int64()))
        return out.set_column(0, "region", pa.array(key[to])).set_column(
            5, "within", add("within", key[to])).set_column(6, "homes", add("homes", key[home[row]]))
    return assign


def _sizes(members: DataFrame, limit: int) -> DataFrame:
    """Large regions: number of nodes, and the parts they need."""
    need = F.greatest(F.count(F.lit(1)) / limit, F.sum("n") / (limit * 2000))
    return members.groupBy("region").agg(F.count(F.lit(1)).alias("size"), F.ceil(need).alias("parts")).where("parts > 1")


def _first_regions(docs: DataFrame, nodes: DataFrame, percent: int, size: int) -> DataFrame:
    """``nodes`` with their region, without those that link with nothing."""
    common = docs.sparkSession.sparkContext.broadcast(_shingle_counts(docs, size))
    cells = docs.mapInArrow(_cell_rows(size, percent, common), "cell long, n int, node long")
    cells = cells.repartition(F.col("cell")).distinct().withColumn("k", F.count(F.lit(1)).over(Window.partitionBy("cell")))
    shared = materialize(cells.where("k > 1"))

    crowds = shared.where(F.col("k") > _CROWD).select("cell", "n", "node").repartition(F.col("cell")).sortWithinPartitions(
        "cell", "n", "node").mapInArrow(_first_of_run(percent), "node long, first long")
    few = shared.where(F.col("k") <= _CROWD)
    fits = (F.col("a.node") > F.col("b.node")) & (100 * F.least("a.n", "b.n") >= percent * F.greatest("a.n", "b.n"))
    pairs = materialize(few.alias("a").join(few.alias("b"), "cell").where(fits).select(
        F.col("a.node").alias("node"), F.col("b.node").alias("first"), (F.col("a.n") + F.col("b.n")).alias("total")).distinct())
    asked = pairs.select("node").union(pairs.select("first")).distinct().join(nodes, "node").select("node", "doc_id")
    profiles = materialize(docs.mapInArrow(_profile_rows(size), "doc_id long, node long, profile binary").join(
        asked, ["doc_id", "node"]))
    near = pairs.join(profiles.select("node", F.col("profile").alias("p")), "node").join(
        profiles.select(F.col("node").alias("first"), F.col("profile").alias("q")), "first").mapInArrow(
        _near_profiles(percent), "node long, first long")
    return nodes.join(components(crowds.union(near)).toDF("node", "region"), "node")


def _in_blocks(members: DataFrame, large: DataFrame) -> DataFrame:
    """Cut regions that pivots cannot split into blocks, and meet every two blocks once."""
    own, other = F.pmod(F.xxhash64("node"), "blocks"), F.col("other")
    blocks = members.join(large.select("region", (F.col("parts") * 2).alias("blocks")), "region")
    return blocks.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        F.xxhash64("region", F.least("own", other), F.greatest("own", other)).alias("region"),
        "node", "n", "copies", "shingles", "within", "homes",
        F.when(F.col("own") != other, (F.col("own") > other).cast("int")).alias("side"))


def _link(members: DataFrame, percent: int, limit: int) -> DataFrame:
    """(node, links, hook) of all regions, splitting those of more than ``limit`` nodes."""
    ready = []
    while True:
        large = materialize(_sizes(members, limit))
        if not large.count():
            break
        ready.append(members.join(large, "region", "left_anti"))
        rest = members.join(large.select("region", F.col("parts").alias("salts")), "region")
        slot = F.pmod(F.xxhash64("node"), F.lit(_PIVOTS))
        pivots = rest.groupBy("region", "salts", slot.alias("slot")).agg(
            F.max_by(F.struct("node", "n", "shingles"), F.struct("copies", "node")).alias("p"))
        pivots = pivots.withColumn("salt", F.explode(F.sequence(F.lit(0), F.col("salts") - 1))).select(
            "region", "salt", "p.*").toDF("region", "salt", "node", "n", "shingles")
        salted = rest.withColumn("salt", F.pmod(F.xxhash64("node", F.lit(1)), "salts")).drop("salts")
        split = materialize(salted.withColumn("parent", F.col("region")).groupBy("region", "salt").cogroup(
            pivots.groupBy("region", "salt")).applyInArrow(_assign(percent), _NODE + ", parent long"))
        largest = split.groupBy("parent", "region").count().groupBy("parent").agg(F.max("count").alias("most"))
        dense = large.join(largest, large.region == largest.parent).where("most > 0.7 * size").select("region", "parts")
        ready.append(_in_blocks(members.join(large, "region", "left_semi"), dense))
        members = split.join(dense.select(F.col("region").alias("parent")), "parent", "left_anti").drop("parent")
    for part in ready:
        members = members.unionByName(part)
    return members.groupBy("region").applyInArrow(_link_region(percent), "node long, links long, hook long")


def jaccard_groups(docs: DataFrame, percent: int = 90, size: int = 3, limit: int = 1500) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    Words are runs of bytes other than ASCII white space, with A to Z in lower
    case. A document's set holds its distinct ``size``-word shingles; with
    fewer words, its whole word sequence. Two documents link when
    100 * intersection >= ``percent`` * union, counted exactly. ``limit`` is
    the number of distinct sets that one task compares; it doesn't change the
    result.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    Returns one row per input row: ``doc_id``, ``n_shingles`` (long),
    ``component_id`` (smallest ``doc_id`` reachable by links, itself included)
    and ``n_links`` (rows linked directly). Null or empty texts have an empty
    set and link with nothing. A row without ``doc_id`` links with nothing and
    has a null component. An empty table gives an empty result.
    """
    docs = docs.select("doc_id", "text")
    keyed = docs.where("doc_id is not null")
    sets = docs.mapInArrow(_set_rows(size), "doc_id long, n_shingles long, node long")
    nodes = materialize(sets.where("node is not null and doc_id is not null").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies")))
    members = _first_regions(keyed, nodes, percent, size)
    members = materialize(keyed.join(members, "doc_id").mapInArrow(_member_rows(size), _NODE))
    linked = materialize(_link(members, percent, limit))
    groups = components(linked.select("node", "hook"))

    links = linked.groupBy("node").agg(F.sum("links").alias("links"))
    named = nodes.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = named.join(least, "component").join(links, "node", "left").select(
        "node", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    known = F.col("doc_id").isNotNull()
    return sets.join(named, "node", "left").select(
        "doc_id", "n_shingles", F.when(known, F.coalesce("component_id", "doc_id")).alias("component_id"),
        F.when(known, F.coalesce("n_links", F.lit(0))).otherwise(0).alias("n_links"))
