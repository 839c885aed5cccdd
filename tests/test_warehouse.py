"""The warehouse jobs against their DuckDB statements, on the smallest
tables and on the odd copy (nulls, repeated rows and keys)."""

import pytest

from oracle import compare, duckdb_rows
from skyledger.plans import jobs
from skyledger.plans import sql as statements

NAMES = statements.names()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_queries_match_duckdb(spark, data_dir, folder):
    raw = f"{data_dir}/{folder}"
    failures = {}
    for name in NAMES:
        job = getattr(jobs, name)
        df = job(spark, raw)
        cols, rows = duckdb_rows(raw, name)
        assert df.columns == cols, name
        diffs = compare(df.collect(), rows)
        if diffs:
            failures[name] = diffs
    assert not failures


def test_refresh_twice_equals_once(spark, data_dir):
    raw = f"{data_dir}/sf0.001"
    first = sorted(map(tuple, jobs.refresh(spark, raw).collect()))
    fact1 = sorted(map(tuple, jobs.build_fato_avistamento(spark, raw).collect()))
    second = sorted(map(tuple, jobs.refresh(spark, raw).collect()))
    fact2 = sorted(map(tuple, jobs.build_fato_avistamento(spark, raw).collect()))
    assert first == second and fact1 == fact2


def test_sorted_outputs_keep_their_order(spark, data_dir):
    raw = f"{data_dir}/sf0.001"
    years = [r.ano for r in jobs.reports_by_year(spark, raw).collect()]
    assert years == sorted(years)
    listing = [(r.grupo_formato, r.shape_normalizado, r.shape_original) for r in jobs.shape_listing(spark, raw).collect()]
    assert listing == sorted(listing)
    shapes = [(-r.qtd, r.shape_normalizado) for r in jobs.reports_by_shape(spark, raw).collect()]
    assert shapes == sorted(shapes)


def test_all_sources_account_for_every_line(spark, data_dir):
    raw = f"{data_dir}/odd"
    first = sorted(map(tuple, jobs.refresh_all_sources(spark, raw).collect()))
    assert first == sorted(map(tuple, jobs.refresh_all_sources(spark, raw).collect())) and len(first) == 10
    lines = {"NUFORC": set(), "HuggingFace": set()}
    for table, source in (("sighting_reports", "NUFORC"), ("report_updates", "NUFORC"), ("extra_report_lines", "HuggingFace")):
        lines[source] |= {r.line_no for r in spark.read.parquet(f"{raw}/{table}.parquet").select("line_no").collect()}
    ends = {(source, end): (n, facts) for source, end, n, facts in first}
    for source, numbers in lines.items():
        assert sum(n for (s, _), (n, _) in ends.items() if s == source) == len(numbers)
        assert ends[source, "fato"][1] >= ends[source, "fato"][0] > 0
    matched = jobs.link_complementary_reports(spark, raw).count()
    assert ends["NUFORC", "ja_relatada"] == (0, 0) and ends["HuggingFace", "ja_relatada"][0] >= matched // 2
