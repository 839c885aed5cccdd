"""Column expressions on literal edge cases."""

import datetime as dt

from pyspark.sql import functions as F

from skyledger.functions import (decode_html_entities, haversine_km, normalize_text, parse_number,
                                 round_exact)
from skyledger.functions.dates import lag_days, parse_us_date, parse_us_datetime
from skyledger.operators.cleaning import country_from_city


def _one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_datetime_rejects_hour_24_and_impossible_dates(spark):
    got = _one_col(spark, ["3/4/2001 24:00", "2/30/2011 10:00", "bad", "", None, "1/2/2003 7:05",
                           "12/31/2026 23:59", "10/1/1979 0:00", "1/1/2001 7:5"], parse_us_datetime)
    assert got == [None, None, None, None, None, dt.datetime(2003, 1, 2, 7, 5),
                   dt.datetime(2026, 12, 31, 23, 59), dt.datetime(1979, 10, 1, 0, 0), None]


def test_parse_datetime_floors_to_hour(spark):
    got = _one_col(spark, ["1/2/2003 7:59", "1/2/2003 7:60"], lambda c: parse_us_datetime(c, floor_hour=True))
    assert got == [dt.datetime(2003, 1, 2, 7, 0), None]


def test_parse_number_is_strict(spark):
    got = _one_col(spark, [" 7 ", "2x", "1d", "NaN", "inf", "1,200", "-5", "\t45 ", "", None, "1e3", "33q.2"],
                   parse_number)
    assert got == [7.0, None, None, None, None, None, -5.0, 45.0, None, None, 1000.0, None]


def test_lag_is_floored_from_unfloored_time(spark):
    # Seen 2000-01-01 20:00, posted on Jan 1, 2 and 3.
    df = spark.createDataFrame([("1/1/2000 20:00", p) for p in ("1/1/2000", "1/2/2000", "1/3/2000")], "s string, p string")
    got = [r[0] for r in df.select(lag_days(parse_us_datetime(F.col("s")), parse_us_date(F.col("p")))).collect()]
    assert got == [-1, 0, 1]


def test_normalize_then_decode_keeps_decoded_case(spark):
    got = _one_col(spark, [" &Ccedil;A ", "&#199;A", "a&#44 b", "\tx &amp; y\t", None],
                   lambda c: decode_html_entities(normalize_text(c)))
    assert got == ["ça", "Ça", "a, b", "x & y", None]


def test_country_from_city_uses_list_order(spark):
    got = _one_col(spark, ["x (ukraine)", "x (canada/mexico)", "x (france) y", None, "x (new mexico)",
                           "x (indiana)", "y"], country_from_city)
    assert got == ["gb", "mx", None, None, "mx", "in", None]


def test_haversine_across_antimeridian(spark):
    df = spark.createDataFrame([(0.0, 179.5, 0.0, -179.5)], "a double, b double, c double, d double")
    km = df.select(haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).first()[0]
    assert round(km, 2) == 111.19


def test_round_exact_uses_binary_value(spark):
    got = _one_col(spark, [2.675, 0.125, 1.005, -2.675], lambda c: round_exact(c, 2), "double")
    assert got == [round(2.675, 2), round(0.125, 2), round(1.005, 2), round(-2.675, 2)]


def test_hours_since_ignores_session_time_zone(spark):
    from skyledger.functions.dates import hours_since, year_month
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        values = [dt.datetime(2000, 7, 1, 0, 0), dt.datetime(2021, 3, 14, 2, 0), dt.datetime(1900, 1, 1, 0, 0)]
        df = spark.createDataFrame([(v,) for v in values], "v timestamp_ntz")
        got = df.select(hours_since(F.col("v"), "1900-01-01 00:00:00").alias("h"), year_month(F.col("v")).alias("m")).collect()
        base = dt.datetime(1900, 1, 1)
        assert [r.h for r in got] == [int((v - base).total_seconds() // 3600) for v in values]
        assert [r.m for r in got] == ["200007", "202103", "190001"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_staging_parses_each_sighting_time_few_times(spark):
    """Every copy of the parser in the plan costs time on every line."""
    from skyledger.plans.staging import stage_reports
    from skyledger.schemas import SIGHTING_REPORTS
    plan = stage_reports(spark.createDataFrame([], SIGHTING_REPORTS))._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < plan.count("RLIKE(datetime") <= 3


def test_staging_looks_for_white_space_at_the_ends_only(spark):
    """A pattern would be tried at every character of every field."""
    from skyledger.plans.staging import stage_reports
    from skyledger.schemas import SIGHTING_REPORTS
    plan = stage_reports(spark.createDataFrame([], SIGHTING_REPORTS))._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp_replace(city" not in plan and plan.count("RLIKE(datetime") <= 2
    spaces = "\x85\xa0\u1680\u2003\u2028\u3000 \t\r\n"
    assert _one_col(spark, [f"{spaces}a{spaces}b{spaces}", spaces, "\u200bc", None], normalize_text) == [f"a{spaces}b", "", "\u200bc", None]
