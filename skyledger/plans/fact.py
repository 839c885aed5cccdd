"""The sighting fact: one row per staged report that resolves its required
keys, with four optional keys and the report's measures.

Plan shape: the time key is arithmetic (hours since the calendar start), so
the 1.1-million-row calendar is never joined. Place and airport share one
natural key and are resolved by a single join with a place table that
carries both keys; its places are hashed in each task, so that the reports,
which are far more, are never sorted for it, and adaptive execution splits a
hot place. Shape, launch-by-day, interest-by-month and climate lookups are
joined without hints: Spark broadcasts what its own size check allows. The rows
are dealt out once, by ranges of line numbers, to get their keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.functions.dates import hours_since, year_month
from skyledger.operators.joins import join_grid_month, join_nearest_date
from skyledger.operators.keys import number_by_line
from skyledger.plans.dimensions import CALENDAR_END, CALENDAR_START, PLACE


def place_keys(dim_local: DataFrame, dim_airport: DataFrame) -> DataFrame:
    """Place -> (sk_local, sk_aeroporto). The bridge is joined NULL-safely
    because it is keyed by the same distinct places as the dimension."""
    bridge = dim_airport.select(*[F.col(c).alias(f"__b_{c}") for c in PLACE], "sk_aeroporto")
    cond = None
    for c in PLACE:
        term = F.col(c).eqNullSafe(F.col(f"__b_{c}"))
        cond = term if cond is None else cond & term
    return (dim_local.select("sk_local", *PLACE).join(bridge, cond, "left")
            .select("sk_local", *PLACE, "sk_aeroporto"))


def build_fact(staging: DataFrame, dim_local: DataFrame, dim_shape: DataFrame, dim_source: DataFrame,
               dim_airport: DataFrame | None = None, dim_launch: DataFrame | None = None,
               dim_interest: DataFrame | None = None, climate_lookup: DataFrame | None = None,
               calendar_start: str = CALENDAR_START, calendar_end: str = CALENDAR_END,
               launch_window_days: int = 30, interest_filter: dict | None = None,
               consistent_rounding: bool = False) -> DataFrame:
    """Resolve keys and carry measures; see the module docstring for the plan.

    Required: hour within the calendar, (city, state, country) with plain
    equality (a NULL part never matches), shape and source. Optional (NULL
    when unmatched): airport via the place bridge; interest for the filter
    (default wikipedia/en/UFO) on the report's yyyyMM, every match counting;
    nearest launch within +-30 days; climate cell and month.
    ``sk_avistamento`` numbers rows by line, then interest key.
    """
    start = F.lit(calendar_start).cast("timestamp_ntz")
    end = F.lit(calendar_end).cast("timestamp_ntz")
    facts = (staging.where(F.col("data_completa").between(start, end))
             .withColumn("sk_tempo", (hours_since(F.col("data_completa"), calendar_start) + 1).cast("int")))

    places = place_keys(dim_local, dim_airport) if dim_airport is not None else \
        dim_local.select("sk_local", *PLACE).withColumn("sk_aeroporto", F.lit(None).cast("int"))
    facts = facts.join(places.hint("shuffle_hash"), PLACE, "inner")

    shapes = dim_shape.select(F.col("shape_original").alias("shape"), "sk_formato")
    sources = F.broadcast(dim_source.select(F.col("nome_fonte").alias("fonte"), "sk_fonte"))
    facts = facts.join(shapes, "shape").join(sources, "fonte")

    if dim_interest is not None:
        flt = interest_filter or {"plataforma": "wikipedia", "idioma": "en", "termo": "UFO"}
        series = dim_interest
        for c, v in flt.items():
            series = series.where(F.col(c) == v)
        series = series.select(F.col("ano_mes").alias("__ym"), "sk_interesse_cultural")
        facts = (facts.withColumn("__ym", year_month(F.col("data_completa")))
                 .join(series, "__ym", "left").drop("__ym"))
    else:
        facts = facts.withColumn("sk_interesse_cultural", F.lit(None).cast("int"))

    if dim_launch is not None:
        facts = join_nearest_date(facts, dim_launch, "data_completa", "data_lancamento",
                                  "sk_evento_espacial", launch_window_days)
    else:
        facts = facts.withColumn("sk_evento_espacial", F.lit(None).cast("int"))

    facts = join_grid_month(facts, climate_lookup, consistent_rounding=consistent_rounding)
    facts = facts.withColumn("quantidade_relato", F.lit(1))
    keyed = number_by_line(facts, "sk_avistamento", "line_no", [F.asc_nulls_first("sk_interesse_cultural")])
    return schemas.conform(keyed, schemas.FATO_AVISTAMENTO)
