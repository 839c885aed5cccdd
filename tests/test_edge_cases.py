"""The whole warehouse on a handful of made-up rows that hit its edge cases."""

import datetime as dt
import json
import os
import tempfile

import pytest

from skyledger.plans.warehouse import Warehouse, refresh_warehouse
from skyledger.schemas import RAW_SCHEMAS


def _km(a, b, c, d):
    import math
    p1, p2 = math.radians(a), math.radians(c)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((math.radians(d) - math.radians(b)) / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))


def _line(n, when, city, state, lat, lon, shape="disk", posted="1/1/2030"):
    return (n, when, city, state, "us", shape, "60", "1 min", "made up", posted, lat, lon)


@pytest.fixture(scope="module")
def warehouse(spark):
    raw = tempfile.mkdtemp(prefix="run-")
    # Made-up report lines for the test.
    reports = [
        _line(1, "3/1/2000 20:00", "alpha", "tx", "10", "10"),
        _line(2, "3/2/2000 21:00", "alpha", "tx", "20", "20", shape="blob"),
        _line(3, "3/3/2000 22:00", "nullstate", None, "30", "30"),
        _line(4, "12/31/2026 1:00", "late", "tx", "31", "31"),
        _line(5, "4/10/2001 10:00", "edge", "tx", "0", "179.5"),
        _line(6, "7/12/2001 10:00", "far", "tx", "40", "40"),
        _line(7, "1/4/2005 10:00", "tie", "tx", "41", "41"),
        _line(8, "1/15/2018 10:00", "views", "tx", "42", "42"),
        _line(8, "1/15/2018 10:00", "views", "tx", "42", "42"),
    ]
    spark.createDataFrame(reports, RAW_SCHEMAS["sighting_reports"]).write.parquet(f"{raw}/sighting_reports.parquet")
    sites = [(1, "A1", "small_airport", "West Field", 0.0, -179.5, None, None, None, None, None, None),
             (2, "A2", "small_airport", "East Field", 0.0, 177.0, None, None, None, None, None, None),
             (3, "A3", "heliport", "Pad", 10.0, 10.0, None, None, None, None, None, None)]
    spark.createDataFrame(sites, RAW_SCHEMAS["airport_sites"]).write.parquet(f"{raw}/airport_sites.parquet")
    # Launches: 30 days after report 5, 31 days before report 6, +-3 days around report 7.
    launches = [(0, "Acme", "pad", "Thu May 10, 2001", "R | M1", None, None, "Success"),
                (1, "Acme", "pad", "Mon Jun 11, 2001 05:12 UTC", "R | M2", None, None, "Success"),
                (2, "Acme", "pad", "Fri Jan 07, 2005", "R | M3", None, None, "Success"),
                (3, "Acme", "pad", "Sat Jan 01, 2005", "R | M4", None, None, "Success"),
                (4, "Acme", "pad", "TBD", "R | M5", None, None, "Success")]
    spark.createDataFrame(launches, RAW_SCHEMAS["launch_records"]).write.parquet(f"{raw}/launch_records.parquet")
    body = lambda views: json.dumps({"items": [{"timestamp": "2018010100", "views": views}]})
    responses = [(1, "UFO", "en", 200, dt.datetime(2025, 1, 1), body(100)),
                 (2, "UFO", "en", 200, dt.datetime(2025, 1, 2), body(101)),
                 (3, "UFO", "en", 404, dt.datetime(2025, 1, 3), '{"title": "Not found."}')]
    spark.createDataFrame(responses, RAW_SCHEMAS["pageview_responses"]).write.parquet(
        f"{raw}/pageview_responses.parquet")
    refresh_warehouse(spark, raw, "edge_cases", os.path.join(raw, "wh"))
    return Warehouse(spark, "edge_cases")


def test_null_state_is_a_place_but_not_a_fact(warehouse):
    assert warehouse["dim_local"].where("cidade = 'nullstate' AND estado IS NULL").count() == 1
    staged = warehouse["staging"].where("cidade = 'nullstate'").count()
    assert staged == 1
    place = warehouse["dim_local"].where("cidade = 'nullstate'").first().sk_local
    assert warehouse["fato_avistamento"].where(f"sk_local = {place}").count() == 0


def test_hour_after_calendar_end_is_staged_not_fact(warehouse):
    assert warehouse["staging"].where("cidade = 'late'").count() == 1
    place = warehouse["dim_local"].where("cidade = 'late'").first().sk_local
    assert warehouse["fato_avistamento"].where(f"sk_local = {place}").count() == 0


def test_shapes_and_groups(warehouse):
    rows = {r.shape_original: (r.shape_normalizado, r.grupo_formato) for r in warehouse["dim_formato"].collect()}
    assert rows == {"disk": ("disco", "Circular"), "blob": ("desconhecido", "Indefinido")}


def test_airport_across_antimeridian_and_first_coordinates(warehouse):
    spark = warehouse.spark
    rows = spark.table("edge_cases.ponte_aeroporto").join(warehouse["dim_aeroporto"], "sk_aeroporto").collect()
    by_city = {r.cidade: r for r in rows}
    assert by_city["edge"].aeroporto_mais_proximo == "West Field" and by_city["edge"].distancia_km == 111.19
    # alpha is measured from its first report at (10, 10), not its mean (15, 15):
    # from there the nearest named airport is East Field.
    assert by_city["alpha"].aeroporto_mais_proximo == "East Field"
    assert by_city["alpha"].distancia_km == round(_km(10, 10, 0, 177.0), 2)
    assert by_city["alpha"].distancia_km != round(_km(15, 15, 0, 177.0), 2)
    mean = warehouse["dim_local"].where("cidade = 'alpha'").first()
    assert (mean.latitude, mean.longitude) == (15.0, 15.0)


def test_launch_window_and_ties(warehouse):
    launches = {r.missao: r.sk_evento_espacial for r in warehouse["dim_evento_espacial"].collect()}
    assert set(launches) == {"M1", "M2", "M3", "M4"}
    facts = warehouse["fato_avistamento"].join(warehouse["dim_local"], "sk_local").select(
        "cidade", "sk_evento_espacial").collect()
    got = {r.cidade: r.sk_evento_espacial for r in facts}
    assert got["edge"] == launches["M1"]          # exactly 30 days
    assert got["far"] is None                     # 31 days
    assert got["tie"] == launches["M4"]           # +-3 days: the earlier launch


def test_two_view_counts_duplicate_the_report(warehouse):
    facts = warehouse["fato_avistamento"].join(warehouse["dim_local"], "sk_local").where("cidade = 'views'")
    assert facts.count() == 2
    assert sorted(r.sk_avistamento for r in warehouse["fato_avistamento"].collect()) == \
        list(range(1, warehouse["fato_avistamento"].count() + 1))
