"""Integer k-means whose search for the nearest centroid stops early.

Vectors and centroids go through an exact integer Walsh-Hadamard transform,
which keeps squared distances up to a constant factor. Differences are summed
from coarse coefficients to fine ones. The sum so far is the least a distance
can be, and the energy of the coefficients still to come bounds the most it
can be, so centroids that are certainly worse than another drop out before
all coefficients are read. All arithmetic is on integers: results don't
depend on how rows are dealt.
"""

from decimal import Decimal
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_LARGEST = 1 << 27     # from here on squared distances may not fit a long
_SAFE = 1 << 23        # integers below it can't overflow 64 bits in the search
_STEPS = (4, 16, 32)   # coefficients read before centroids are ruled out


def _butterflies(rows: np.ndarray) -> np.ndarray:
    half = 1
    while half < rows.shape[1]:
        pairs = rows.reshape(len(rows), -1, 2, half)
        left, right = pairs[:, :, 0], pairs[:, :, 1]
        rows = np.stack([left + right, left - right], 2).reshape(rows.shape)
        half *= 2
    return rows


@cache
def _coarse_first(size: int) -> np.ndarray:
    """The order of coefficients by the number of sign changes in their patterns."""
    return np.argsort((np.diff(_butterflies(np.eye(size, dtype=int)), axis=0) != 0).sum(0))


def transform(rows: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of integer rows, coarse coefficients first."""
    return _butterflies(rows)[:, _coarse_first(rows.shape[1])]


def nearest(rows: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centroid of every row, the first of equally near ones, and its squared distance."""
    if max(abs(rows).max(initial=0), abs(centroids).max(initial=0)) >= _SAFE:
        rows, centroids = rows.astype(object), centroids.astype(object)
    size = rows.shape[1]
    points, centres = transform(rows), transform(centroids)
    point, centre = (x.ravel() for x in np.indices((len(rows), len(centroids))))
    found = np.zeros(len(point), rows.dtype)
    begin = 0
    for end in [*(s for s in _STEPS if s < size), size]:
        gap = points[point, begin:end] - centres[centre, begin:end]
        found = found + (gap * gap).sum(1)
        # |a - b|^2 <= 2 |a|^2 + 2 |b|^2 for the coefficients still to come.
        rest = 2 * ((points[:, end:] ** 2).sum(1)[point] + (centres[:, end:] ** 2).sum(1)[centre])
        first = np.flatnonzero(np.diff(point, prepend=-1))
        least = np.minimum.reduceat(found + rest, first) if len(first) else found
        stay = found <= np.repeat(least, np.diff([*first, len(point)]))
        point, centre, found = point[stay], centre[stay], found[stay]
        begin = end
    first = np.flatnonzero(np.diff(point, prepend=-1))
    return centre[first].astype(np.int32), (found[first] // size).astype(np.int64)


def _rows(batch: pa.RecordBatch, size: int) -> np.ndarray:
    return batch.column("x").flatten().to_numpy().astype(np.int64).reshape(-1, size)


def _totals(vectors: DataFrame, centroids: np.ndarray) -> dict[tuple[int, int], int]:
    """Sum of every component by (cluster, component); then, at -1 and -2, its vectors and their distances."""
    k, size = centroids.shape

    def add_up(batches):
        sums = np.zeros((k, size + 2), object)
        for batch in batches:
            rows = _rows(batch, size)
            cluster, distance = nearest(rows, centroids)
            for c in np.unique(cluster):
                mine = cluster == c
                sums[c] += [*map(int, rows[mine].sum(0)), sum(distance[mine].tolist()), int(mine.sum())]
        yield pa.RecordBatch.from_arrays([
            pa.array(np.repeat(np.arange(k), size + 2), pa.int32()), pa.array([*range(size), -2, -1] * k, pa.int32()),
            pa.array([Decimal(x) for x in sums.ravel()], pa.decimal128(38, 0))], ["cluster", "item", "value"])

    parts = vectors.select("x").mapInArrow(add_up, "cluster int, item int, value decimal(38,0)")
    return {(r.cluster, r.item): int(r.value) for r in parts.groupBy("cluster", "item").agg(F.sum("value").alias("value")).collect()}


def cluster_vectors(vectors: DataFrame, k: int = 8, rounds: int = 10, scale: int = 1024, size: int = 64,
                    seed: int = 3) -> DataFrame:
    """Clusters of ``embedding`` after ``rounds`` rounds of k-means on integers.

    Every component x becomes floor(``scale`` * x). The ``k`` vectors whose
    ``vec_id`` has the smallest hash (with ``seed``) are the first centroids.
    A round assigns every vector to its nearest centroid, the smaller number
    on a tie, and moves each centroid to the floor of its vectors' mean;
    empty clusters keep theirs. ``size``, the number of components, must be a
    power of two.

    Returns ``vec_id``, ``cluster`` (int), ``distance`` (long, squared),
    ``cluster_inertia`` and ``inertia`` (long, distances summed over the
    cluster and over all, at most the largest long) and ``centroid``
    (array of longs), one row per usable vector: null vectors and those with
    another number of components, or with one that is null, not finite or (as
    an integer) 2**27 or more in size, give no row. Repeated rows count each
    time. Fewer than ``k`` vectors give fewer clusters, an empty table none.
    """
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double") * scale) < _LARGEST, F.lit(False)))
    kept = vectors.where((F.size("embedding") == size) & usable).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("x"))
    starts = kept.withColumn("_hash", F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)).orderBy(
        F.asc_nulls_last("_hash"), "x").limit(k).collect()
    centroids = np.array([r.x for r in starts], np.int64).reshape(-1, size)
    if not len(centroids):
        return kept.select("vec_id", F.lit(0).alias("cluster"), *(F.lit(0).cast("long").alias(c) for c in (
            "distance", "cluster_inertia", "inertia")), F.col("x").alias("centroid"))
    for number in range(rounds + 1):
        sums = _totals(kept, centroids)
        moved = np.array([[sums[c, i] // sums[c, -1] for i in range(size)] if sums[c, -1] else centroids[c]
                          for c in range(len(centroids))], np.int64)
        if number == rounds or (moved == centroids).all():
            break
        centroids = moved

    def assign(batches):
        for batch in batches:
            cluster, distance = nearest(_rows(batch, size), centroids)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster), pa.array(distance)],
                                             ["vec_id", "cluster", "distance"])

    inertia = [sums[c, -2] for c in range(len(centroids))]
    fit = (1 << 63) - 1
    constants = F.array(*(F.struct(F.lit(min(i, fit)).cast("long").alias("inertia"), F.split(F.lit(
        ",".join(map(str, c.tolist()))), ",").cast("array<bigint>").alias("centroid")) for i, c in zip(inertia, centroids)))
    ids = kept.schema["vec_id"].dataType.simpleString()
    return kept.mapInArrow(assign, f"vec_id {ids}, cluster int, distance long").withColumn(
        "_of", F.get(constants, F.col("cluster"))).select(
        "vec_id", "cluster", "distance", F.col("_of.inertia").alias("cluster_inertia"),
        F.lit(min(sum(inertia), fit)).cast("long").alias("inertia"), F.col("_of.centroid").alias("centroid"))
