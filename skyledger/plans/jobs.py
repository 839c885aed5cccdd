"""Runnable jobs: each takes a Spark session and the folder of landed raw
tables and returns the job's result as a DataFrame.

The jobs that read the warehouse share one refreshed warehouse per raw folder
and session. It is built once by ``refresh_warehouse`` into a catalog
database whose files live under the session's checkpoint folder (the shared
folder the cluster names), then read as tables.
"""

import hashlib

from pyspark.sql import DataFrame, SparkSession

from skyledger import schemas
from skyledger.plans import analytics as q
from skyledger.plans import dimensions as dims
from skyledger.plans import matching, peaks, quality
from skyledger.plans.staging import distinct_lines, outlier_counts, quarantine_reasons, stage_reports, type_reports
from skyledger.plans import warehouse as wh_plans
from skyledger.plans.warehouse import Warehouse
from skyledger.session import checkpoint_dir, materialize
from skyledger.sources.raw import read_raw

_WAREHOUSES: dict = {}


def warehouse_location(spark: SparkSession, raw_dir: str) -> tuple[str, str]:
    """(database, root folder) of the warehouse built from ``raw_dir``."""
    slug = hashlib.sha1(raw_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"skyledger_{slug}", f"{checkpoint_dir(spark)}/warehouse/{slug}"


def refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Full refresh of the warehouse of ``raw_dir``; table counts."""
    database, root = warehouse_location(spark, raw_dir)
    counts = wh_plans.refresh_warehouse(spark, raw_dir, database, root)
    _WAREHOUSES[(spark.sparkContext.applicationId, raw_dir)] = Warehouse(spark, database, root)
    return counts


def warehouse(spark: SparkSession, raw_dir: str) -> Warehouse:
    """The warehouse of ``raw_dir``, refreshed once per session."""
    wh = _WAREHOUSES.get((spark.sparkContext.applicationId, raw_dir))
    if wh is None or not wh.exists(schemas.FACT):
        refresh(spark, raw_dir)
        wh = _WAREHOUSES[(spark.sparkContext.applicationId, raw_dir)]
    return wh


def helper_tables(spark: SparkSession, raw_dir: str) -> Warehouse:
    """The same database as a place for helper tables, without a refresh."""
    database, root = warehouse_location(spark, raw_dir)
    wh_plans.create_star_schema(spark, database, root, tables=())
    return Warehouse(spark, database, root)


# -- single tables, built from the raw tables they need --------------------

def stage_sighting_reports(spark, raw_dir):
    """Staging table: typed, cleaned, de-duplicated report lines."""
    return stage_reports(read_raw(spark, raw_dir, "sighting_reports"))


def build_dim_local(spark, raw_dir):
    """Places of the staged reports, with mean coordinates and region."""
    return dims.build_dim_place(stage_sighting_reports(spark, raw_dir))


def build_dim_formato(spark, raw_dir):
    """Reported shapes with their normalised name and group."""
    return dims.build_dim_shape(stage_sighting_reports(spark, raw_dir))


def build_dim_clima(spark, raw_dir):
    """Climate dimension beside its cell and month."""
    return dims.build_dim_climate(stage_sighting_reports(spark, raw_dir))[0]


def build_dim_aeroporto(spark, raw_dir):
    """Airport dimension beside the place each row belongs to."""
    staging = materialize(stage_sighting_reports(spark, raw_dir).select(
        "line_no", *dims.PLACE, "latitude", "longitude"))
    return dims.build_dim_airport(staging, read_raw(spark, raw_dir, "airport_sites"))


def build_dim_evento_espacial(spark, raw_dir):
    """Dated launches, one per mission and day."""
    return dims.build_dim_launch(read_raw(spark, raw_dir, "launch_records"))


def build_dim_interesse_cultural(spark, raw_dir):
    """Monthly page views of the followed articles."""
    return dims.build_dim_interest(read_raw(spark, raw_dir, "pageview_responses"))


# -- the whole warehouse ---------------------------------------------------

def build_fato_avistamento(spark, raw_dir):
    """The fact, whose keys need every dimension."""
    return warehouse(spark, raw_dir)["fato_avistamento"]


def refresh_warehouse(spark, raw_dir):
    """Rebuild every table from the raw folder; (tabela, qtd, vazia)."""
    return refresh(spark, raw_dir)


def refresh_all_sources(spark, raw_dir):
    """Rebuild a warehouse of its own from all report sources; where every line ended."""
    from skyledger.plans.all_sources import refresh_all_sources as run
    database, root = warehouse_location(spark, raw_dir)
    return run(spark, raw_dir, f"{database}_all", f"{root}_all")


# -- analytic queries ------------------------------------------------------

def reports_by_year(spark, raw_dir):
    return q.reports_by_year(warehouse(spark, raw_dir))


def reports_by_month(spark, raw_dir):
    return q.reports_by_month(warehouse(spark, raw_dir))


def reports_by_hour(spark, raw_dir):
    return q.reports_by_hour(warehouse(spark, raw_dir))


def reports_by_weekday(spark, raw_dir):
    return q.reports_by_weekday(warehouse(spark, raw_dir))


def top_countries(spark, raw_dir):
    return q.top_countries(warehouse(spark, raw_dir))


def top_states(spark, raw_dir):
    return q.top_states(warehouse(spark, raw_dir))


def reports_by_shape(spark, raw_dir):
    return q.reports_by_shape(warehouse(spark, raw_dir))


def reports_by_shape_group(spark, raw_dir):
    return q.reports_by_shape_group(warehouse(spark, raw_dir))


def shape_group_share(spark, raw_dir):
    return q.shape_group_share(warehouse(spark, raw_dir))


def shape_listing(spark, raw_dir):
    return q.shape_listing(warehouse(spark, raw_dir)["dim_formato"])


def preview_fact_rows(spark, raw_dir):
    return q.preview_rows(warehouse(spark, raw_dir)["fato_avistamento"], 5)


def duration_histogram(spark, raw_dir):
    return q.duration_histogram(warehouse(spark, raw_dir))


def duration_summary(spark, raw_dir):
    return q.duration_summary(warehouse(spark, raw_dir))


def airport_distance_histogram(spark, raw_dir):
    return q.airport_distance_histogram(warehouse(spark, raw_dir))


def airport_distance_summary(spark, raw_dir):
    return q.airport_distance_summary(warehouse(spark, raw_dir))


def reports_by_airport_type(spark, raw_dir):
    return q.reports_by_airport_type(warehouse(spark, raw_dir))


def interest_series(spark, raw_dir):
    return q.interest_series(warehouse(spark, raw_dir)["dim_interesse_cultural"])


def monthly_reports_vs_interest(spark, raw_dir):
    return q.monthly_reports_vs_interest(warehouse(spark, raw_dir))


def interest_report_correlation(spark, raw_dir):
    return q.interest_report_correlation(warehouse(spark, raw_dir))


def reports_by_climate_code(spark, raw_dir):
    return q.reports_by_climate_code(warehouse(spark, raw_dir))


def daily_report_spikes(spark, raw_dir):
    return q.daily_report_spikes(warehouse(spark, raw_dir))


def rolling_12_month_trend(spark, raw_dir):
    return q.rolling_12_month_trend(warehouse(spark, raw_dir))


def year_over_year_by_region(spark, raw_dir):
    return q.year_over_year_by_region(warehouse(spark, raw_dir))


def hotspot_cells_by_decade(spark, raw_dir):
    return q.hotspot_cells_by_decade(warehouse(spark, raw_dir))


def report_lag_by_sighting_year(spark, raw_dir):
    return q.report_lag_by_sighting_year(warehouse(spark, raw_dir))


def peak_hour_by_shape_group(spark, raw_dir):
    return q.peak_hour_by_shape_group(warehouse(spark, raw_dir))


def suspicious_duration_share_by_country(spark, raw_dir):
    return q.suspicious_duration_share_by_country(warehouse(spark, raw_dir))


def top_places(spark, raw_dir):
    return q.top_places(warehouse(spark, raw_dir))


def reports_by_year_region(spark, raw_dir):
    return q.reports_by_year_region(warehouse(spark, raw_dir))


def launch_offset_distribution(spark, raw_dir):
    return q.launch_offset_distribution(warehouse(spark, raw_dir))


def top_climate_cells(spark, raw_dir):
    return q.top_climate_cells(warehouse(spark, raw_dir)["staging"])


# -- quality checks --------------------------------------------------------

def table_counts(spark, raw_dir):
    return wh_plans.table_counts(warehouse(spark, raw_dir))


def orphan_report(spark, raw_dir):
    return quality.orphan_report(warehouse(spark, raw_dir))


def key_coverage(spark, raw_dir):
    return wh_plans.key_coverage(warehouse(spark, raw_dir)["fato_avistamento"])


def fact_quality_profile(spark, raw_dir):
    return quality.fact_quality(warehouse(spark, raw_dir)["fato_avistamento"])


def staging_outlier_report(spark, raw_dir):
    """Outlier counts over all distinct lines, before undated ones are dropped."""
    typed = type_reports(distinct_lines(read_raw(spark, raw_dir, "sighting_reports")))
    return outlier_counts(typed)


def constraint_violations(spark, raw_dir):
    wh = warehouse(spark, raw_dir)
    return quality.constraint_violations(wh.tables([schemas.STAGING.name, *schemas.STAR]))


def model_checklist(spark, raw_dir):
    return quality.model_checklist(warehouse(spark, raw_dir))


def interest_month_conflicts(spark, raw_dir):
    return quality.interest_month_conflicts(warehouse(spark, raw_dir)["dim_interesse_cultural"])


def quarantine_bad_reports(spark, raw_dir):
    """Raw lines staging drops or partly nulls, with the reason, written to
    their own table."""
    wh = helper_tables(spark, raw_dir)
    wh.write_table("quarentena_relatos", quarantine_reasons(read_raw(spark, raw_dir, "sighting_reports")))
    return wh["quarentena_relatos"]


# -- spatial ---------------------------------------------------------------

def nearest_airport_per_report(spark, raw_dir):
    from skyledger.plans.places import nearest_airport_per_report as run
    return run(warehouse(spark, raw_dir)["staging"], read_raw(spark, raw_dir, "airport_sites"))


def sites_within_radius_per_place(spark, raw_dir):
    from skyledger.plans.places import sites_within_radius_per_place as run
    return run(warehouse(spark, raw_dir)["dim_local"], read_raw(spark, raw_dir, "airport_sites"))


def place_proximity_components(spark, raw_dir):
    from skyledger.plans.places import proximity_components
    return proximity_components(warehouse(spark, raw_dir)["dim_local"])


# -- sketches, samples, duplicates -----------------------------------------

def approx_distinct_places_by_year(spark, raw_dir):
    from skyledger.plans import sketches
    return sketches.approx_distinct_places_by_year(warehouse(spark, raw_dir)["staging"])


def approx_duration_quantiles(spark, raw_dir):
    from skyledger.plans import sketches
    return sketches.approx_duration_quantiles(warehouse(spark, raw_dir)["staging"])


def approx_top_places(spark, raw_dir):
    from skyledger.plans import sketches
    return sketches.frequent_places(warehouse(spark, raw_dir)["staging"])


def sample_reports_bernoulli(spark, raw_dir):
    from skyledger.plans import sketches
    return sketches.sample_rows(warehouse(spark, raw_dir)["staging"], 0.01, seed=42)


def content_duplicate_reports(spark, raw_dir):
    from skyledger.plans import sketches
    return sketches.content_duplicates(warehouse(spark, raw_dir)["staging"])


# -- JSON sources ----------------------------------------------------------

def explode_pageview_responses(spark, raw_dir):
    """Monthly page-view rows of the landed responses, written as a table."""
    from skyledger.sources.json_sources import explode_pageviews
    wh = helper_tables(spark, raw_dir)
    wh.write_table("visualizacoes_paginas", explode_pageviews(read_raw(spark, raw_dir, "pageview_responses")))
    return wh["visualizacoes_paginas"]


def parse_extra_reports(spark, raw_dir):
    """Typed complementary reports; malformed lines go to a quarantine table."""
    from skyledger.plans.ingest import parse_extra_reports as parse
    wh = helper_tables(spark, raw_dir)
    parsed, bad = parse(read_raw(spark, raw_dir, "extra_report_lines"))
    wh.write_table("quarentena_relatos_extras", bad)
    return parsed


def merge_complementary_reports(spark, raw_dir):
    """Current staging plus the complementary reports, upserted by
    (fonte, line_no) and stored as the combined staging table."""
    from skyledger.plans.ingest import MERGED_COLUMNS, merge_by_key, parse_extra_reports as parse, stage_extra_reports
    wh = warehouse(spark, raw_dir)
    table = "staging_combinada"
    parsed, _ = parse(read_raw(spark, raw_dir, "extra_report_lines"))
    # The merge reads the complementary reports twice: parse them once.
    merged = merge_by_key(wh["staging"].select(*MERGED_COLUMNS), materialize(stage_extra_reports(parsed)))
    wh.write_table(table, merged, reads_itself=False)
    return wh[table]


def flatten_launch_pages(spark, raw_dir):
    """One row per launch of the landed launch-API pages, nested objects
    flattened to dotted columns."""
    from skyledger.sources.json_sources import flatten_json_pages
    return flatten_json_pages(read_raw(spark, raw_dir, "launch_pages"))


# -- reports of the same sighting ------------------------------------------

def link_complementary_reports(spark, raw_dir):
    """The main-source report of the same sighting for each complementary report."""
    from skyledger.plans.ingest import parse_extra_reports as parse
    extra, _ = parse(read_raw(spark, raw_dir, "extra_report_lines"))
    return matching.link_complementary(matching.timed_reports(read_raw(spark, raw_dir, "sighting_reports")), extra)


def find_shared_sightings(spark, raw_dir):
    """Sightings that several reports tell of."""
    return matching.shared_sightings(materialize(matching.timed_reports(read_raw(spark, raw_dir, "sighting_reports"))))


def reconcile_new_delivery(spark, raw_dir):
    """What each line of the later delivery means for those already landed."""
    return matching.reconcile_delivery(read_raw(spark, raw_dir, "sighting_reports"), read_raw(spark, raw_dir, "report_updates"))


# -- peaks -----------------------------------------------------------------

def explain_report_peaks(spark, raw_dir):
    """Places and months with unusually many reports, beside what may explain them."""
    return peaks.explain_peaks(warehouse(spark, raw_dir), read_raw(spark, raw_dir, "airport_sites"))


def measure_launch_effect(spark, raw_dir):
    """Reports near each launch's pad around launch day, against the usual number there."""
    return peaks.launch_effect(stage_sighting_reports(spark, raw_dir), materialize(
        peaks.latest_launches(read_raw(spark, raw_dir, "launch_pages"))))


def complete_recent_months(spark, raw_dir):
    """Reports per sighting month, with those still to be posted estimated."""
    return peaks.completed_months(matching.timed_reports(read_raw(spark, raw_dir, "sighting_reports")))


def plan_weather_requests(spark, raw_dir):
    """Weather requests by place and day, written as a table with one partition per lot."""
    from skyledger.plans.places import weather_requests
    wh = warehouse(spark, raw_dir)
    wh.write_table("pedidos_clima", weather_requests(wh["staging"], wh["dim_local"]), partition_by="lote")
    return wh["pedidos_clima"]


# -- models ----------------------------------------------------------------

def kmeans_report_hotspots(spark, raw_dir):
    from skyledger.plans.models import kmeans_hotspots
    return kmeans_hotspots(warehouse(spark, raw_dir)["staging"])


def explain_monthly_reports_regression(spark, raw_dir):
    from skyledger.plans.models import least_squares, regression_rows
    wh = warehouse(spark, raw_dir)
    return least_squares(regression_rows(q.monthly_reports_vs_interest(wh), wh["dim_evento_espacial"]))


def forecast_monthly_reports(spark, raw_dir):
    from skyledger.plans.models import seasonal_forecast
    wh = warehouse(spark, raw_dir)
    return seasonal_forecast(q.rolling_12_month_trend(wh).select("ano", "mes", "qtd"))


# -- publishing ------------------------------------------------------------

def export_warehouse(spark, raw_dir):
    from skyledger.plans.publish import export_tables
    wh = warehouse(spark, raw_dir)
    return export_tables(wh.tables(), f"{wh.root}/exports")


def publish_dashboard_cube(spark, raw_dir):
    """All totals and subtotals of the dashboards, written as one small table."""
    from skyledger.plans.publish import dashboard_cube
    wh = warehouse(spark, raw_dir)
    wh.write_table("cubo_painel", dashboard_cube(wh))
    return wh["cubo_painel"]


def publish_bi_views(spark, raw_dir):
    from skyledger.plans.publish import publish_views
    wh = warehouse(spark, raw_dir)
    return publish_views(spark, wh.database, "public", location=f"{wh.root}/_public")
