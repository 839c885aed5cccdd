"""Peaks, their explanations and the tables published for them, on made-up rows."""

from datetime import date, datetime

import pytest

from skyledger import schemas
from skyledger.plans import peaks
from skyledger.plans.places import weather_requests
from skyledger.plans.publish import dashboard_cube


def _staging(spark, rows):
    """Rows of (date, latitude, longitude[, city])."""
    return spark.createDataFrame([
        (i, day, (*more, "reno")[0], None, "us", "disk", 1.0, False, 0, lat, lon, "NUFORC") for i, (day, lat, lon, *more) in enumerate(rows)],
        schemas.STAGING.struct)


def test_a_peak_needs_three_times_the_mean_of_twelve_calendar_months(spark):
    # The first cell's 30 reports are thirteen months old and don't count; the second cell had one too many in the year before.
    rows = [(datetime(1999, 12, 31), 10.4, 20.0)] * 30 + [(datetime(2000, 1, 1), 10.4, 20.0)] * 20 + [(datetime(2001, 1, 5), 10.0, 20.4)] * 5
    rows += [(datetime(2000, 2, 1), 50.0, 20.0)] * 21 + [(datetime(2001, 1, 5), 50.0, 20.0)] * 5 + [(datetime(2001, 1, 5), None, 20.0)] * 9
    got = peaks.report_peaks(_staging(spark, rows)).where("month > 2000 * 12 + 1").collect()
    assert [tuple(r) for r in got] == [(10.0, 20.0, 2001 * 12, 5, 20)]


def test_late_reports_carry_recent_months_on(spark):
    # Month 1 had 2 reports at once, 2 a month later; month 2 the same, month 3 only those at once.
    rows = [(datetime(2000, m, 3), date(2000, p, 9), 1) for m, p in [(1, 1), (1, 1), (1, 2), (1, 2), (2, 2), (2, 2), (2, 3), (2, 3), (3, 3), (3, 3)]]
    reports = spark.createDataFrame(rows + [(datetime(1999, 1, 1), date(2001, 1, 1), 1), (datetime(2000, 1, 1), None, None)],
                                    "momento timestamp_ntz, postagem date, lag_reporte_dias int")
    got = peaks.completed_months(reports, "2000-01-01").orderBy("ano_mes").collect()
    assert [tuple(r) for r in got] == [("200001", 4, 4.0), ("200002", 4, 4.0), ("200003", 2, 4.0)]
    assert peaks.completed_months(reports.limit(0)).count() == 0


def test_launches_count_reports_near_their_pad(spark):
    bodies = ['{"results": [{"id": "a", "net": "2020-01-01T00:00:00Z", "pad": {"latitude": "0", "longitude": "0"}},'
              ' {"id": "b", "net": "soon", "pad": {"latitude": "1", "longitude": "1"}}]}',
              '{"results": [{"id": "a", "net": "2020-06-10T23:30:00Z", "pad": {"latitude": "0.0", "longitude": "179.9"}},'
              ' {"id": "c", "net": "2020-06-10T23:30:00Z", "pad": {"latitude": "60", "longitude": "0"}}, {"net": "2020-06-10T23:30:00Z"}]}']
    launches = peaks.latest_launches(spark.createDataFrame([(2, bodies[1]), (1, bodies[0])], "fetch_no long, body string"))
    near = [(datetime(2020, 6, 9, 1), 0.0, -179.0), (datetime(2020, 6, 11), 1.0, 179.0), (datetime(2020, 5, 11), 1.0, 179.0)]
    far = [(datetime(2020, 5, 10), 1.0, 179.0), (datetime(2020, 6, 10), 0.0, 160.0)]
    got = sorted(map(tuple, peaks.launch_effect(_staging(spark, near + far), launches).collect()))
    at = datetime(2020, 6, 10, 23, 30)
    assert got == [("a", at, 2, 3, pytest.approx(2 / 3 / (3 / 61))), ("c", at, 0, 0, None)]


def test_weather_requests_fill_their_lots(spark):
    rows = [(datetime(2000, 1, d, h), lat, 2.0, city) for d in (1, 2, 3) for h in (1, 5) for city, lat in (("reno", 1.0), (None, None), ("elko", 3.0))]
    staging = _staging(spark, rows)
    places = spark.createDataFrame([("reno", None, "us", 1.0, 2.0), (None, None, "us", None, 2.0), ("elko", None, "us", 3.0, 2.0)],
                                   "cidade string, estado string, pais string, latitude double, longitude double")
    got = weather_requests(staging, places, lot_size=4).orderBy("lote", "cidade", "dia").collect()
    assert [(r.cidade, r.dia.day, r.latitude, r.relatos, r.lote) for r in got] == [
        ("elko", 1, 3.0, 2, 1), ("elko", 2, 3.0, 2, 1), ("elko", 3, 3.0, 2, 1), ("reno", 1, 1.0, 2, 1), ("reno", 2, 1.0, 2, 2), ("reno", 3, 1.0, 2, 2)]


def test_cube_counts_a_place_once_in_every_total(spark):
    facts = spark.createDataFrame([(1, 1, 1, 2, 4.0, True), (9000, 1, 1, 1, None, False), (1, 2, 1, 1, 8.0, False)],
                                  "sk_tempo int, sk_local int, sk_formato int, quantidade_relato int, duracao_segundos double, duracao_suspeita boolean")
    tables = {"fato_avistamento": facts, "dim_local": spark.createDataFrame([(1, "us"), (2, "us")], "sk_local int, pais string"),
              "dim_formato": spark.createDataFrame([(1, "Luz")], "sk_formato int, grupo_formato string")}
    got = {tuple(r)[:3]: tuple(r)[3:] for r in dashboard_cube(tables).collect()}
    assert got[None, None, None] == got[None, "us", "Luz"] == (4, 2, 6.0, 1)
    assert got[1900, "us", "Luz"] == (3, 2, 6.0, 1) and got[1901, None, None] == (1, 1, None, 0)
    assert len(got) == 12


def test_launches_meet_only_reports_of_their_time(spark):
    launches = spark.createDataFrame([("a", datetime(2020, 1, 1), 0.0, 0.0)], "id string, lancamento timestamp_ntz, latitude double, longitude double")
    plan = peaks.launch_effect(_staging(spark, [(datetime(1990, 1, 1), 0.0, 0.0)]), launches)._jdf.queryExecution().optimizedPlan().toString()
    assert any("__time" in line and "__x" in line for line in plan.splitlines() if "Join Inner" in line)
