"""Physical plans: no Python except the entity decoder, no cartesian
products, filters and projections reach the Parquet scan."""

from skyledger.plans import jobs
from skyledger.plans.fact import build_fact
from skyledger.plans.staging import stage_reports
from skyledger.sources.raw import read_raw


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_is_built_without_python_and_dealt_out_once(spark, data_dir):
    wh = jobs.warehouse(spark, f"{data_dir}/sf0.001")
    fact = build_fact(wh["staging"], wh["dim_local"], wh["dim_formato"], wh["dim_fonte"], dim_airport=wh["ponte_aeroporto"],
                      dim_launch=wh["dim_evento_espacial"], dim_interest=wh["dim_interesse_cultural"], climate_lookup=wh["clima_lookup"])
    plan = _plan(fact)
    assert "Cartesian" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # One exchange moves the rows, one their counts by range.
    assert plan.count("Exchange hashpartitioning(__range") == 2 and "rangepartitioning" not in plan


def test_places_are_found_without_sorting_the_reports(spark, data_dir):
    wh = jobs.warehouse(spark, f"{data_dir}/sf0.001")
    plan = _plan(build_fact(wh["staging"], wh["dim_local"], wh["dim_formato"], wh["dim_fonte"]))
    assert "ShuffledHashJoin [cidade" in plan and "SortMergeJoin [cidade" not in plan


def test_staging_uses_one_arrow_udf_and_no_row_udf(spark, data_dir):
    plan = _plan(stage_reports(read_raw(spark, f"{data_dir}/sf0.001", "sighting_reports")))
    assert "BatchEvalPython" not in plan
    assert plan.count("ArrowEvalPython") == 1


def test_queries_prune_columns_at_the_scan(spark, data_dir):
    df = jobs.reports_by_year(spark, f"{data_dir}/sf0.001")
    plan = _plan(df)
    assert "ReadSchema: struct<sk_tempo:int>" in plan
    assert "CartesianProduct" not in plan


def test_queries_count_the_fact_before_shuffling(spark, data_dir):
    raw = f"{data_dir}/sf0.001"
    for job in (jobs.reports_by_year, jobs.top_countries, jobs.peak_hour_by_shape_group):
        df = job(spark, raw)
        df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString()
        fact_scan = plan.index("fato_avistamento")
        # The partial count sits directly above the fact scan, below any exchange.
        below_scan = plan[:fact_scan]
        assert "partial_count" in below_scan[below_scan.rfind("Exchange"):]
