"""Exact spatial joins on the sphere without comparing every pair.

Points become 3-D unit vectors and are bucketed in cubes of side ``h``. Two
points whose straight-line (chord) distance is at most ``h`` lie in the same
or adjacent cubes, so copying each site into the 27 cubes around its own and
equi-joining on the cube finds every site within chord ``h`` of a point. The
vectors have no seam at the antimeridian and no singularity at the poles.
"""

import itertools
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.geo import chord_for_km, haversine_km, unit_vector
from skyledger.session import materialize

_NEIGHBOURS = list(itertools.product((-1, 0, 1), repeat=3))


def _with_vector(df: DataFrame, lat: str, lon: str, prefix: str) -> DataFrame:
    x, y, z = unit_vector(F.col(lat), F.col(lon))
    return df.withColumns({f"{prefix}x": x, f"{prefix}y": y, f"{prefix}z": z})


def _cells(prefix: str, h: float):
    return [F.floor(F.col(f"{prefix}{a}") / F.lit(h)).cast("long") for a in "xyz"]


def _site_copies(sites: DataFrame, h: float) -> DataFrame:
    """Each site once per cube of its 3x3x3 neighbourhood."""
    cx, cy, cz = _cells("s_", h)
    offsets = F.array(*[F.array(F.lit(a), F.lit(b), F.lit(c)) for a, b, c in _NEIGHBOURS])
    return (sites.withColumn("__o", F.explode(offsets))
            .withColumns({"__cx": cx + F.col("__o")[0], "__cy": cy + F.col("__o")[1],
                          "__cz": cz + F.col("__o")[2]})
            .drop("__o"))


def _point_cells(points: DataFrame, h: float) -> DataFrame:
    cx, cy, cz = _cells("p_", h)
    return points.withColumns({"__cx": cx, "__cy": cy, "__cz": cz})


def _candidates(points: DataFrame, sites: DataFrame, h: float) -> DataFrame:
    pairs = _point_cells(points, h).join(_site_copies(sites, h), ["__cx", "__cy", "__cz"])
    chord = F.sqrt(F.pow(F.col("p_x") - F.col("s_x"), 2) + F.pow(F.col("p_y") - F.col("s_y"), 2)
                   + F.pow(F.col("p_z") - F.col("s_z"), 2))
    return pairs.withColumns({
        "__km": haversine_km(F.col("p_lat"), F.col("p_lon"), F.col("s_lat"), F.col("s_lon")),
        "__chord": chord})


def _finest_occupied(points: DataFrame, sites: DataFrame) -> DataFrame:
    """Add ``__level``, the finest level whose cube around the point holds a site; 0 if there is none."""
    levels = F.explode(F.sequence(F.lit(0), F.lit(_LEVELS - 1))).alias("__l")

    def cubes(df: DataFrame, prefix: str, *cols) -> DataFrame:
        at = df.select(*cols, levels, *(F.col(f"{prefix}{a}") for a in "xyz"))
        return at.select(*cols, "__l", *(F.floor(F.col(f"{prefix}{a}") / _cube_side(F.col("__l"))).alias(f"__c{a}") for a in "xyz"))

    held = cubes(sites, "s_").distinct()
    # Each site stands in one cube a level, which size estimates don't count: without a hint, very many could be broadcast.
    finest = cubes(points, "p_", "__pid").join(held.hint("shuffle_hash"), ["__l", "__cx", "__cy", "__cz"]).groupBy("__pid").agg(F.max("__l").alias("__level"))
    return points.join(finest, "__pid", "left").withColumn("__level", F.coalesce("__level", F.lit(0)))


_LEVELS = 16  # cubes from the whole sphere down to some 400 m


def _cube_side(level):
    return F.pow(F.lit(2.0), 1 - level)


def nearest_site(points: DataFrame, sites: DataFrame, point_id: str, site_id: str,
                 point_lat: str, point_lon: str, site_lat: str, site_lon: str, site_cols=()) -> DataFrame:
    """Exact nearest site of every point by haversine distance, no distance
    limit; ties go to the smaller ``site_id``.

    Returns (point_id, site_id, *site_cols, distance_km). Points with NULL
    coordinates are skipped; without sites there are no rows. Each point looks
    at the finest cube around it that holds a site: the nearest one can't be
    farther than that cube's diagonal. So where sites are dense a point meets
    only those close by, and where they are sparse it looks as far as it must.
    """
    site_cols = [c for c in site_cols if c not in (site_id,)]
    pts = _with_vector(
        points.where(F.col(point_lat).isNotNull() & F.col(point_lon).isNotNull())
        .select(F.col(point_id).alias("__pid"), F.col(point_lat).alias("p_lat"),
                F.col(point_lon).alias("p_lon")), "p_lat", "p_lon", "p_")
    sts = _with_vector(
        sites.where(F.col(site_lat).isNotNull() & F.col(site_lon).isNotNull())
        .select(F.col(site_id).alias("__sid"), F.col(site_lat).alias("s_lat"),
                F.col(site_lon).alias("s_lon"), *site_cols), "s_lat", "s_lon", "s_")
    # Search cubes are more than twice as wide as the ball to look through, which so reaches into eight at most.
    reach = _cube_side(F.col("__level")) * (math.sqrt(3) * (1 + 1e-9))
    width = _cube_side(F.col("__level")) * 4
    asked = _finest_occupied(pts, sts)
    for a in "xyz":
        at = F.col(f"p_{a}")
        asked = asked.withColumn(f"__c{a}", F.explode(F.sequence(F.floor((at - reach) / width), F.floor((at + reach) / width))))
    placed = sts.withColumn("__level", F.explode(F.sequence(F.lit(0), F.lit(_LEVELS - 1)))).withColumns(
        {f"__c{a}": F.floor(F.col(f"s_{a}") / width) for a in "xyz"})
    # The cubes reach much farther than the ball: most of their sites go before distances are taken and sorted.
    chord = sum((F.col(f"p_{a}") - F.col(f"s_{a}")) * (F.col(f"p_{a}") - F.col(f"s_{a}")) for a in "xyz")
    near = asked.join(placed.hint("merge"), ["__level", "__cx", "__cy", "__cz"]).where(chord <= reach * reach).withColumn(
        "__km", haversine_km(F.col("p_lat"), F.col("p_lon"), F.col("s_lat"), F.col("s_lon")))
    best = near.groupBy("__pid").agg(F.min_by(F.struct("__sid", *site_cols, "__km"), F.struct("__km", "__sid")).alias("b"))
    return best.select(F.col("__pid").alias(point_id), F.col("b.__sid").alias(site_id),
                       *(F.col(f"b.{c}").alias(c) for c in site_cols), F.col("b.__km").alias("distance_km"))


def sites_within(points: DataFrame, sites: DataFrame, point_id: str, site_id: str,
                 point_lat: str, point_lon: str, site_lat: str, site_lon: str,
                 radius_km: float, site_cols=()) -> DataFrame:
    """Every (point, site) pair within ``radius_km`` by haversine distance.

    Cubes have the chord of the radius as side, so the join only emits
    candidate pairs from adjacent cubes, not all pairs.
    Returns (point_id, site_id, *site_cols, distance_km).
    """
    site_cols = [c for c in site_cols if c != site_id]
    pts = _with_vector(
        points.where(F.col(point_lat).isNotNull() & F.col(point_lon).isNotNull())
        .select(F.col(point_id).alias("__pid"), F.col(point_lat).alias("p_lat"),
                F.col(point_lon).alias("p_lon")), "p_lat", "p_lon", "p_")
    sts = _with_vector(
        sites.where(F.col(site_lat).isNotNull() & F.col(site_lon).isNotNull())
        .select(F.col(site_id).alias("__sid"), F.col(site_lat).alias("s_lat"),
                F.col(site_lon).alias("s_lon"), *site_cols), "s_lat", "s_lon", "s_")
    h = min(max(chord_for_km(radius_km) * (1 + 1e-9), 1e-6), 2.0)
    cand = _candidates(pts, sts, h).where(F.col("__km") <= F.lit(float(radius_km)))
    return cand.select(F.col("__pid").alias(point_id), F.col("__sid").alias(site_id),
                       *site_cols, F.col("__km").alias("distance_km"))


def pairs_nearby(left: DataFrame, right: DataFrame, seconds: int, km: float, time: str = "second") -> DataFrame:
    """Pairs of rows at most ``seconds`` apart in time and ``km`` on the sphere.

    Both sides have ``id``, ``second`` (long), ``latitude`` and ``longitude``; rows with
    a NULL in the last three match nothing. ``time`` names another column to
    take for ``second``, in whatever unit ``seconds`` is then given. Time and space are cut together
    into boxes wider than the limits: twice in time, four times in space. A right
    row stands in its own box, a left row in the boxes its limits reach into, two
    at most along each axis and fewer in wide ones, so each pair meets once and
    one place or one hour alone never fills a box.
    Returns (left_id, right_id, seconds = right minus left, km); with another
    ``time`` column the difference has its name.
    """
    reach = min(max(chord_for_km(km) * (1 + 1e-9), 1e-6), 2.0)
    apart = "seconds" if time == "second" else time
    sizes = [("x", reach, 4), ("y", reach, 4), ("z", reach, 4), (time, seconds, 2)]

    def placed(df: DataFrame, prefix: str) -> DataFrame:
        known = df.dropna(subset=[time, "latitude", "longitude"])
        return _with_vector(known, "latitude", "longitude", "").select(
            *(F.col(c).alias(f"{prefix}{c}") for c in ("id", "latitude", "longitude", time, "x", "y", "z")))

    def box(column, width):
        return F.floor(column / width).cast("long")

    a, b = placed(left, "a_"), placed(right, "b_")
    for name, size, times in sizes:
        at = F.col(f"a_{name}")
        a = a.withColumn(f"__{name}", F.explode(F.sequence(box(at - size, times * size), box(at + size, times * size))))
        b = b.withColumn(f"__{name}", box(F.col(f"b_{name}"), times * size))
    # Boxes reach farther than the limits: most of their pairs go before distances on the sphere are taken.
    chord = sum((F.col(f"a_{c}") - F.col(f"b_{c}")) * (F.col(f"a_{c}") - F.col(f"b_{c}")) for c in "xyz")
    close = (F.abs(F.col(f"b_{time}") - F.col(f"a_{time}")) <= seconds) & (chord <= reach * reach)
    pairs = a.join(b, [f"__{name}" for name, *_ in sizes]).where(close).select(
        F.col("a_id").alias("left_id"), F.col("b_id").alias("right_id"), (F.col(f"b_{time}") - F.col(f"a_{time}")).alias(apart),
        haversine_km(F.col("a_latitude"), F.col("a_longitude"), F.col("b_latitude"), F.col("b_longitude")).alias("km"))
    return pairs.where(F.col("km") <= float(km))


def groups_nearby(points: DataFrame, km: float, seconds: int | None = None) -> DataFrame:
    """Groups of points linked by chains of neighbours at most ``km``, and ``seconds``, apart.

    ``points`` has ``id`` (unique), ``latitude``, ``longitude`` and, with ``seconds``, ``second``.
    Points that share a box too small to hold two unlinked ones are one node
    from the start, so a crowd at one place costs one node and not all its pairs;
    only links between nodes are searched. Returns (id, group), the group's
    smallest id; points with a NULL coordinate or time are left out.
    """
    known = points.dropna(subset=["latitude", "longitude"] + (["second"] if seconds is not None else []))
    if seconds is None:
        known = known.withColumn("second", F.lit(0).cast("long"))
    side = max(chord_for_km(km) * (1 - 1e-9) / math.sqrt(3), 1e-9)
    x, y, z = (F.floor(v / side) for v in unit_vector(F.col("latitude"), F.col("longitude")))
    boxed = known.select("id", "latitude", "longitude", "second", x.alias("x"), y.alias("y"), z.alias("z"),
                         F.floor(F.col("second") / ((seconds or 0) + 1)).alias("t"))
    nodes = boxed.groupBy("x", "y", "z", "t").agg(F.min("id").alias("node"))
    placed = materialize(boxed.join(nodes, ["x", "y", "z", "t"]).select("id", "node", "latitude", "longitude", "second"))
    spots = placed.select(F.col("node").alias("id"), "latitude", "longitude", "second").distinct()
    links = pairs_nearby(spots, spots, max(seconds or 0, 1), km).where("left_id < right_id").select("left_id", "right_id").distinct()
    groups = connected_groups(links)
    return placed.join(groups, F.col("node") == F.col("member"), "left").select(
        "id", F.coalesce("group", "node").alias("group"))


def connected_groups(links: DataFrame) -> DataFrame:
    """(member, group) for every node in a table of links, two columns of ids; the group is its smallest id.

    Labels start as the nodes themselves. In each round a node takes the
    smallest label around it, then its label's label, which halves the way to
    go; every round is checkpointed. Ends when no label changes. The joins are
    merged on the executors: broadcasts of every round would pile up on the driver.
    """
    a, b = links.columns
    edges = materialize(links.select(F.col(a).alias("src"), F.col(b).alias("dst")).union(links.select(b, a)))
    labels = materialize(edges.groupBy(F.col("src").alias("member")).agg(F.min("dst").alias("group")).select(
        "member", F.least("member", "group").alias("group")))
    while True:
        around = edges.join(labels.hint("merge"), F.col("dst") == F.col("member")).groupBy("src").agg(F.min("group").alias("near"))
        least = labels.join(around.hint("merge"), F.col("member") == F.col("src")).select(
            "member", F.least("group", "near").alias("group"), F.col("group").alias("old"))
        jumped = materialize(least.alias("a").join(least.alias("b").hint("merge"), F.col("a.group") == F.col("b.member")).select(
            F.col("a.member").alias("member"), F.least("a.group", "b.group").alias("group"), F.col("a.old").alias("old")))
        labels = jumped.select("member", "group")
        if jumped.where("group <> old").isEmpty():
            return labels
