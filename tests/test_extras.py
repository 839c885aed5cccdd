"""Queries without a SQL statement: checked against brute force, exact
round trips or stated error bounds."""

import math

import numpy as np
from pyspark.sql import functions as F

from skyledger.functions.geo import EARTH_RADIUS_KM
from skyledger.plans import jobs
from skyledger.plans.publish import read_export_csv
from skyledger import schemas


def _km(a, b, c, d):
    p1, p2 = math.radians(a), math.radians(c)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((math.radians(d) - math.radians(b)) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(min(1.0, math.sqrt(h)))


def test_approx_distinct_places_within_five_percent(spark, data_dir):
    raw = f"{data_dir}/sf0.01"
    staging = jobs.stage_sighting_reports(spark, raw)
    exact = dict(staging.groupBy(F.year("data_completa").alias("ano")).agg(
        F.count_distinct(F.struct("cidade", "estado", "pais")).alias("n")).collect())
    got = dict(jobs.approx_distinct_places_by_year(spark, raw).collect())
    assert set(got) == set(exact)
    for year, n in exact.items():
        assert math.floor(n * 0.95) <= got[year] <= math.ceil(n * 1.05) and got[year] >= 1


def test_approx_quantiles_rank_error(spark, data_dir):
    raw = f"{data_dir}/sf0.01"
    values = sorted(r[0] for r in jobs.stage_sighting_reports(spark, raw).select("duracao_segundos").collect()
                    if r[0] is not None)
    n = len(values)
    rows = sorted(jobs.approx_duration_quantiles(spark, raw).collect())
    assert [r.p for r in rows] == [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
    prev = -math.inf
    for p, v in rows:
        below = sum(1 for x in values if x < v) / n
        at_or_below = sum(1 for x in values if x <= v) / n
        assert below <= p + 0.01 and at_or_below >= p - 0.01 and v in values and v >= prev
        prev = v


def test_sample_is_reproducible_and_sized(spark, data_dir):
    raw = f"{data_dir}/sf0.01"
    n = jobs.stage_sighting_reports(spark, raw).count()
    a = sorted(r.line_no for r in jobs.sample_reports_bernoulli(spark, raw).collect())
    b = sorted(r.line_no for r in jobs.sample_reports_bernoulli(spark, raw).collect())
    assert a == b and len(set(a)) == len(a)
    assert abs(len(a) - n * 0.01) <= 4 * math.sqrt(n * 0.01 * 0.99) + 1


def test_components_equal_union_find(spark, data_dir):
    raw = f"{data_dir}/sf0.01"
    places = [r for r in jobs.build_dim_local(spark, raw).collect() if r.latitude is not None and r.longitude is not None]
    parent = {p.sk_local: p.sk_local for p in places}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, a in enumerate(places):
        for b in places[i + 1:]:
            if _km(a.latitude, a.longitude, b.latitude, b.longitude) <= 5.0:
                ra, rb = find(a.sk_local), find(b.sk_local)
                parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for p in places:
        members.setdefault(find(p.sk_local), []).append(p.sk_local)
    want = {m: (min(ms), len(ms)) for ms in members.values() for m in ms}
    got = {r.sk_local: (r.componente, r.tamanho) for r in jobs.place_proximity_components(spark, raw).collect()}
    assert got == want


def test_component_sizes_are_not_gathered_by_component(spark, capsys):
    from skyledger.plans.places import proximity_components
    rows = [(i, 10.0, i * 0.02) for i in range(1, 21)] + [(30, 50.0, 0.0), (31, None, None)]
    found = proximity_components(spark.createDataFrame(rows, "sk_local int, latitude double, longitude double"))
    assert {tuple(r) for r in found.collect()} == {(i, 1, 20) for i in range(1, 21)} | {(30, 30, 1)}
    found.explain()
    assert "Window" not in capsys.readouterr().out


def test_forecast_covers_next_year(spark, data_dir):
    rows = jobs.forecast_monthly_reports(spark, f"{data_dir}/sf0.01").collect()
    assert len(rows) == 12 and all(r.previsao >= 0 for r in rows)


def test_kmeans_counts_every_located_report(spark, data_dir):
    raw = f"{data_dir}/sf0.001"
    located = jobs.stage_sighting_reports(spark, raw).where("latitude IS NOT NULL AND longitude IS NOT NULL").count()
    rows = jobs.kmeans_report_hotspots(spark, raw).collect()
    assert sum(r.qtd for r in rows) == located and all(-90 <= r.latitude <= 90 for r in rows)


def test_export_round_trips(spark, data_dir):
    raw = f"{data_dir}/odd"
    counts = {r.tabela: (r.linhas_csv, r.linhas_parquet) for r in jobs.export_warehouse(spark, raw).collect()}
    wh = jobs.warehouse(spark, raw)
    for t in schemas.STAR_TABLES:
        if t.name == "dim_tempo":
            continue
        n = wh[t.name].count()
        assert counts[t.name] == (n, n)
        back = read_export_csv(spark, f"{wh.root}/exports/csv/{t.name}", t)
        assert back.exceptAll(schemas.conform(wh[t.name], t)).count() == 0
        assert schemas.conform(wh[t.name], t).exceptAll(back).count() == 0


def test_bi_views_follow_tables(spark, data_dir):
    raw = f"{data_dir}/sf0.001"
    rows = {r.visao: r.qtd for r in jobs.publish_bi_views(spark, raw).collect()}
    assert rows["fato_avistamento"] == jobs.build_fato_avistamento(spark, raw).count()
    assert len(rows) == 9


def test_json_lines_are_parsed_once_to_be_judged(spark):
    from skyledger.sources.json_sources import parse_json_lines
    lines = spark.createDataFrame([(1, "{}")], "line_no long, json string")
    assert parse_json_lines(lines)[1]._jdf.queryExecution().optimizedPlan().toString().count("VariantExpressionEvalUtils.parseJson") == 1
