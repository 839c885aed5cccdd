"""Builders of the eight dimensions.

Keys are dense 1..N in a data-defined order (never file order), assigned by
``assign_surrogate_key`` so that no step funnels the rows through one task.
Dimensions derived from staging read the written staging table once.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger import schemas, vocab
from skyledger.functions import map_values, round_exact
from skyledger.operators.aggregates import dedup_keep_first, group_centroid, top_k_groups
from skyledger.operators.cleaning import (band_values, climate_normals, extract_mission,
                                          filter_airports, parse_launch_date, snap_to_grid)
from skyledger.operators.joins import expand_months
from skyledger.operators.keys import assign_surrogate_key
from skyledger.operators.spatial import nearest_site
from skyledger.sources.json_sources import explode_pageviews

PLACE = ["cidade", "estado", "pais"]

CALENDAR_START = "1900-01-01 00:00:00"
CALENDAR_END = "2026-12-31 00:00:00"


def calendar_hours(start: str = CALENDAR_START, end: str = CALENDAR_END) -> int:
    from datetime import datetime
    a, b = (datetime.fromisoformat(x) for x in (start, end))
    return int((b - a).total_seconds() // 3600) + 1


def build_dim_time(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """Hourly calendar from ``start`` to ``end`` inclusive; ``sk_tempo`` is
    hours since ``start`` plus one, so the fact can compute it directly."""
    n = calendar_hours(start, end)
    ts = F.timestamp_add("HOUR", F.col("id"), F.lit(start).cast("timestamp_ntz"))
    weekday = F.element_at(F.array(*[F.lit(d) for d in vocab.WEEKDAYS]), F.weekday("data_completa") + 1)
    return (spark.range(0, n).select((F.col("id") + 1).cast("int").alias("sk_tempo"), ts.alias("data_completa"))
            .select("sk_tempo", "data_completa",
                    F.year("data_completa").alias("ano"), F.month("data_completa").alias("mes"),
                    F.dayofmonth("data_completa").alias("dia"), F.hour("data_completa").alias("hora"),
                    weekday.alias("dia_semana"), F.quarter("data_completa").alias("trimestre")))


def region_of(country) -> "F.Column":
    mapping = {code: region for region, codes in vocab.REGIONS.items() for code in codes}
    return map_values(country, mapping, vocab.OTHER_REGION)


def build_dim_place(staging: DataFrame) -> DataFrame:
    """One row per (city, state, country), NULL parts forming their own
    groups, with mean coordinates and world region; keys follow ascending
    (city, state, country) by code point, NULLs last."""
    places = group_centroid(staging, PLACE).withColumn("regiao", region_of(F.col("pais")))
    keyed = assign_surrogate_key(places, "sk_local", [F.asc_nulls_last(c) for c in PLACE])
    return schemas.conform(keyed, schemas.DIM_LOCAL)


def build_dim_shape(staging: DataFrame) -> DataFrame:
    """Each staged shape with its normalised name and group; keys follow the
    smallest line at which the shape first appears."""
    shapes = staging.groupBy(F.col("shape").alias("shape_original")).agg(F.min("line_no").alias("__first"))
    named = shapes.withColumn("shape_normalizado", map_values(F.col("shape_original"), vocab.SHAPE_NAMES,
                                                              vocab.UNKNOWN_SHAPE))
    grouped = named.withColumn("grupo_formato", map_values(F.col("shape_normalizado"), vocab.SHAPE_GROUPS,
                                                           vocab.OTHER_SHAPE_GROUP))
    keyed = assign_surrogate_key(grouped, "sk_formato", ["__first", "shape_original"])
    return schemas.conform(keyed, schemas.DIM_FORMATO)


def build_dim_source(spark: SparkSession) -> DataFrame:
    """The report sources, keyed 1..3."""
    rows = [(i + 1, name) for i, name in enumerate(vocab.SOURCES)]
    return spark.createDataFrame(rows, "sk_fonte int, nome_fonte string")


def top_cells(staging: DataFrame, k: int = 200) -> DataFrame:
    """The k one-degree cells (coordinates rounded half to even) with the
    most staged rows; ties by ascending (lat_r, lon_r). Adds ``rank``."""
    top = top_k_groups(snap_to_grid(staging.select("latitude", "longitude")), ["lat_r", "lon_r"], k)
    return assign_surrogate_key(top, "rank", [F.desc("qtd"), "lat_r", "lon_r"], bounded=True)


def build_dim_climate(staging: DataFrame, top: int = 200) -> tuple[DataFrame, DataFrame]:
    """Climate estimates for the ``top`` busiest cells x 12 months.

    Returns (dimension with lat_r/lon_r/mes, lookup (lat_r, lon_r, mes, sk_clima));
    ``sk_clima = 12 * (rank - 1) + month``. At most 12 * ``top`` rows.
    """
    cells = expand_months(top_cells(staging, top))
    normals = band_values(climate_normals(cells), "cobertura_nuvens")
    dim = normals.select(
        (F.lit(12) * (F.col("rank") - 1) + F.col("mes")).cast("int").alias("sk_clima"),
        "lat_r", "lon_r", "mes", "cobertura_nuvens", "visibilidade", "vento", "temperatura", "codigo_clima")
    lookup = dim.select("lat_r", "lon_r", "mes", "sk_clima")
    return dim, lookup


def first_located_reports(staging: DataFrame) -> DataFrame:
    """Per place (NULL parts equal), its located report with the smallest line."""
    located = staging.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return dedup_keep_first(located.select(*PLACE, "line_no", "latitude", "longitude"), PLACE, "line_no")


def build_dim_airport(staging: DataFrame, airports: DataFrame) -> DataFrame:
    """Nearest airfield of each place's first located report.

    Returns the dimension columns plus the place (the bridge); keys follow
    that report's line. Distances are rounded to 2 decimals on the exact
    binary value.
    """
    places = first_located_reports(staging)
    sites = filter_airports(airports).select("id", "name", "type", "latitude_deg", "longitude_deg")
    nearest = nearest_site(places, sites, "line_no", "id", "latitude", "longitude",
                           "latitude_deg", "longitude_deg", site_cols=["name", "type"])
    joined = places.join(nearest, "line_no")
    keyed = assign_surrogate_key(joined, "sk_aeroporto", ["line_no"])
    return keyed.select(
        "sk_aeroporto", F.col("name").alias("aeroporto_mais_proximo"),
        round_exact(F.col("distance_km"), 2).alias("distancia_km"),
        F.col("type").alias("tipo_aeroporto"), *PLACE)


def build_dim_launch(launches: DataFrame, literal_separator: bool = False) -> DataFrame:
    """Launches with a parsable date, one per (mission, date) keeping the
    smallest export row; keys follow the export row."""
    parsed = parse_launch_date(extract_mission(launches, literal_separator=literal_separator))
    dated = parsed.where(F.col("data_lancamento").isNotNull()).select(
        "missao", "agencia", "data_lancamento", "launch_row")
    first = dedup_keep_first(dated, ["missao", "data_lancamento"], "launch_row")
    keyed = assign_surrogate_key(first, "sk_evento_espacial", ["launch_row"])
    return schemas.conform(keyed.withColumn("distancia_janela", F.lit(None).cast("double")),
                           schemas.DIM_EVENTO_ESPACIAL)


def build_dim_interest(responses: DataFrame) -> DataFrame:
    """Distinct (month, views, term, language, platform) rows of the landed
    page-view responses; keys follow first occurrence (fetch, then element)."""
    items = explode_pageviews(responses, keep_position=True).where(F.col("pageviews").isNotNull())
    cols = ["ano_mes", "pageviews", "termo", "idioma", "plataforma"]
    first = items.groupBy(*cols).agg(F.min(F.struct("fetch_id", "__pos")).alias("__first"))
    keyed = assign_surrogate_key(first, "sk_interesse_cultural", ["__first"])
    return schemas.conform(keyed.withColumnRenamed("pageviews", "pageviews_mensais"),
                           schemas.DIM_INTERESSE_CULTURAL)
