"""Operators on small inputs built by the tests, including odd rows."""

import datetime as dt
import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skyledger.operators.aggregates import dedup_keep_first, describe_column, histogram, top_k_groups
from skyledger.operators.cleaning import (band_values, climate_normals, extract_mission, flag_and_cap,
                                          parse_launch_date, snap_to_grid)
from skyledger.operators.joins import join_nearest_date
from skyledger.operators.keys import assign_surrogate_key
from skyledger.operators.spatial import nearest_site, sites_within
from skyledger.plans.dimensions import build_dim_time


def test_flag_and_cap(spark):
    df = spark.createDataFrame([(None,), (-5.0,), (86400.0,), (86401.0,)], "d double")
    got = [tuple(r) for r in flag_and_cap(df, "d", "f").select("d", "f").collect()]
    assert got == [(None, False), (0.0, False), (86400.0, False), (86400.0, True)]


def test_extract_mission_default_and_literal(spark):
    df = spark.createDataFrame([("Rocket 9 | Payload M1", " Acme "), ("Solo ", "x")], "detail string, company_name string")
    assert [r.missao for r in extract_mission(df).collect()] == ["M1", ""]
    assert [r.missao for r in extract_mission(df, literal_separator=True).collect()][0] == "Payload M1"
    assert extract_mission(df).first().agencia == "Acme"


def test_parse_launch_date(spark):
    df = spark.createDataFrame([("Fri Aug 07, 2020 05:12 UTC",), ("Fri Aug 07, 2020",), ("TBD",), (None,),
                                ("2020-08-07",)], "datum string")
    got = [r.data_lancamento for r in parse_launch_date(df).collect()]
    assert got == [dt.date(2020, 8, 7), dt.date(2020, 8, 7), None, None, None]


def test_snap_to_grid_build_and_probe(spark):
    df = spark.createDataFrame([(40.5, -72.5)], "latitude double, longitude double")
    assert tuple(snap_to_grid(df).select("lat_r", "lon_r").first()) == (40.0, -72.0)
    assert tuple(snap_to_grid(df, mode="half_up").select("lat_r", "lon_r").first()) == (41.0, -73.0)


def test_climate_at_equator_in_march(spark):
    df = spark.createDataFrame([(0.0, 3)], "lat_r double, mes int")
    row = band_values(climate_normals(df), "cobertura_nuvens").first()
    assert (row.temperatura, row.cobertura_nuvens, row.vento, row.visibilidade, row.codigo_clima) == \
        (30.0, 80.0, 5.0, 10.0, "3")



def test_dim_time(spark):
    cal = build_dim_time(spark)
    assert cal.count() == 1113241
    first = cal.where("sk_tempo = 1").first()
    assert first.data_completa == dt.datetime(1900, 1, 1) and first.dia_semana == "Segunda-feira"
    last = cal.where("sk_tempo = 1113241").first()
    assert last.data_completa == dt.datetime(2026, 12, 31)


def test_histogram_bins_and_equal_values(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (10.0,), (None,)], "x double")
    assert [r.qtd for r in histogram(df, "x", 5).orderBy("bin").collect()] == [2, 0, 0, 0, 1]
    same = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    rows = histogram(same, "x", 2).orderBy("bin").collect()
    assert [(r.inicio, r.fim, r.qtd) for r in rows] == [(2.5, 3.0, 0), (3.0, 3.5, 2)]
    empty = spark.createDataFrame([(None,)], "x double")
    assert histogram(empty, "x", 3).count() == 0


def test_describe_median_interpolates(spark):
    df = spark.createDataFrame([(float(v),) for v in (0, 1, 2, 3)], "x double")
    row = describe_column(df, "x").first()
    assert (row.contagem, row.mediana, row.q1, row.q3, row.minimo, row.maximo) == (4, 1.5, 0.8, 2.2, 0.0, 3.0)
    one = describe_column(spark.createDataFrame([(5.0,)], "x double"), "x").first()
    assert one.desvio is None


def test_dedup_keep_first_null_keys_equal(spark):
    df = spark.createDataFrame([(None, 3, "c"), (None, 1, "a"), ("k", 2, "b"), ("k", 5, "e")], "k string, o int, v string")
    got = sorted((tuple(r) for r in dedup_keep_first(df, ["k"], "o").select("k", "o", "v").collect()), key=repr)
    assert got == sorted([(None, 1, "a"), ("k", 2, "b")], key=repr)


def test_top_k_ties_go_to_lower_key(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), (None,), (None,), (None,)], "k string")
    assert [tuple(r) for r in top_k_groups(df, ["k"], 2).collect()] == [("c", 2), ("a", 1)]


def test_surrogate_keys_dense_and_independent_of_partitions(spark):
    df = spark.range(0, 500).select(((F.col("id") * 7919) % 500).alias("v"))
    for parts in (1, 3, 17, None):
        keyed = assign_surrogate_key(df.repartition(parts or 5), "sk", ["v"], partitions=parts)
        rows = keyed.collect()
        assert sorted(r.sk for r in rows) == list(range(1, 501))
        assert all(r.sk == r.v + 1 for r in rows)


def test_nearest_date_window_and_ties(spark):
    events = spark.createDataFrame(
        [(1, dt.date(2000, 1, 31)), (2, dt.date(2001, 1, 1)), (3, dt.date(2002, 1, 4)), (4, dt.date(2001, 12, 29))],
        "sk int, data date")
    facts = spark.createDataFrame(
        [(1, dt.datetime(2000, 1, 1, 5)), (2, dt.datetime(2000, 12, 1, 0)), (3, dt.datetime(2002, 1, 1, 23))],
        "id int, ts timestamp_ntz")
    got = dict(tuple(r) for r in join_nearest_date(facts, events, "ts", "data", "sk").select("id", "sk").collect())
    # 30 days away matches; 31 days away does not; +-3 days goes to the earlier launch.
    assert got == {1: 1, 2: None, 3: 4}


def _brute_nearest(points, sites):
    out = {}
    for pid, plat, plon in points:
        best = None
        for sid, slat, slon in sites:
            p1, p2 = math.radians(plat), math.radians(slat)
            a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(
                (math.radians(slon) - math.radians(plon)) / 2) ** 2
            km = 2 * 6371.0 * math.asin(min(1.0, math.sqrt(a)))
            if best is None or (km, sid) < best:
                best = (km, sid)
        out[pid] = best
    return out


coords = st.tuples(st.floats(-90, 90, allow_nan=False), st.floats(-180, 180, allow_nan=False))
edge = st.sampled_from([(90.0, 0.0), (-90.0, 10.0), (0.0, 179.9), (0.0, -179.9), (89.99, 45.0), (10.0, 10.0)])


@settings(max_examples=8, deadline=None)
@given(st.lists(st.one_of(coords, edge), min_size=1, max_size=12),
       st.lists(st.one_of(coords, edge), min_size=1, max_size=15))
def test_nearest_site_equals_brute_force(spark, pts, sts):
    points = [(i, a, b) for i, (a, b) in enumerate(pts)]
    sites = [(100 + i, a, b) for i, (a, b) in enumerate(sts)]
    pdf = spark.createDataFrame(points, "pid long, lat double, lon double")
    sdf = spark.createDataFrame(sites, "sid long, slat double, slon double")
    got = nearest_site(pdf, sdf, "pid", "sid", "lat", "lon", "slat", "slon").collect()
    want = _brute_nearest(points, sites)
    assert len(got) == len(points)
    for r in got:
        km, sid = want[r.pid]
        assert r.sid == sid or abs(r.distance_km - km) < 1e-9
        assert abs(r.distance_km - km) < 1e-6


def test_sites_within_radius_equals_brute_force(spark):
    points = [(1, 0.0, 179.99), (2, 45.0, 10.0), (3, 89.999, 0.0)]
    sites = [(10, 0.0, -179.99), (11, 45.2, 10.0), (12, 45.0, 10.7), (13, 89.999, 180.0), (14, 0.0, 0.0)]
    pdf = spark.createDataFrame(points, "pid long, lat double, lon double")
    sdf = spark.createDataFrame(sites, "sid long, slat double, slon double")
    got = sorted((r.pid, r.sid) for r in sites_within(pdf, sdf, "pid", "sid", "lat", "lon", "slat", "slon", 50.0).collect())
    want = sorted((p, s) for p, plat, plon in points for s, slat, slon in sites
                  if _brute_nearest([(p, plat, plon)], [(s, slat, slon)])[p][0] <= 50.0)
    assert got == want


def test_nearest_site_broadcasts_no_site_copies(spark):
    """Each site stands in many cubes, so its copies can outgrow the driver though the table is small."""
    points = spark.createDataFrame([(1, 0.0, 0.0)], "pid long, lat double, lon double")
    sites = spark.createDataFrame([(10, 1.0, 1.0)], "sid long, slat double, slon double")
    nearest = nearest_site(points, sites, "pid", "sid", "lat", "lon", "slat", "slon")
    placed = nearest._jdf.queryExecution().executedPlan().toString().split("Generate explode(sequence(floor(")[0]
    assert "SortMergeJoin" in placed and "Broadcast" not in placed
