"""Spatial queries: nearest airfield per report, airfields near each place,
clusters of nearby places, and weather requests by place. All are exact and avoid comparing every pair
(see ``skyledger.operators.spatial``)."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions import round_exact
from skyledger.operators.cleaning import filter_airports
from skyledger.operators.keys import assign_surrogate_key
from skyledger.operators.spatial import groups_nearby, nearest_site, sites_within
from skyledger.plans.dimensions import PLACE
from skyledger.session import materialize


def nearest_airport_per_report(staging: DataFrame, airports: DataFrame) -> DataFrame:
    """Nearest named airport (small, medium or large) of every located report,
    by its own coordinates; ties to the smaller site id.

    Many reports share coordinates (one place holds a tenth of them), so the
    search runs once per distinct coordinate pair and the answer is joined
    back; that join is broadcast when the distinct pairs are few enough.
    """
    located = staging.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    points = (located.select("latitude", "longitude").distinct()
              .withColumn("__pt", F.struct("latitude", "longitude")))
    sites = filter_airports(airports).select("id", "name", "type", "latitude_deg", "longitude_deg")
    nearest = nearest_site(points, sites, "__pt", "id", "latitude", "longitude", "latitude_deg",
                           "longitude_deg", site_cols=["name", "type"])
    answers = nearest.select(F.col("__pt.latitude").alias("latitude"), F.col("__pt.longitude").alias("longitude"),
                             F.col("id").alias("id_aeroporto"), F.col("name").alias("nome"),
                             F.col("type").alias("tipo"), round_exact(F.col("distance_km"), 2).alias("distancia_km"))
    answers = materialize(answers)
    return (located.select("line_no", "latitude", "longitude")
            .join(answers, ["latitude", "longitude"])
            .select("line_no", "id_aeroporto", "nome", "tipo", "distancia_km"))


def sites_within_radius_per_place(dim_local: DataFrame, airports: DataFrame, radius_km: float = 50.0) -> DataFrame:
    """Per place (mean coordinates) and airfield type: how many airfields of
    any type lie within ``radius_km``, and the nearest one's distance."""
    places = dim_local.select("sk_local", "latitude", "longitude")
    sites = airports.select("id", "type", "latitude_deg", "longitude_deg")
    pairs = sites_within(places, sites, "sk_local", "id", "latitude", "longitude", "latitude_deg",
                         "longitude_deg", radius_km, site_cols=["type"])
    return pairs.groupBy("sk_local", F.col("type").alias("tipo")).agg(
        F.count(F.lit(1)).alias("qtd"), round_exact(F.min("distance_km"), 2).alias("mais_proximo_km"))


def proximity_components(dim_local: DataFrame, radius_km: float = 5.0) -> DataFrame:
    """Connected components of places linked when within ``radius_km``.

    Returns (sk_local, componente = smallest key of the component, tamanho);
    places without coordinates are left out.
    """
    groups = materialize(groups_nearby(dim_local.select(F.col("sk_local").alias("id"), "latitude", "longitude"), radius_km))
    # Written first, so that adaptive execution can split a giant component's rows in the join.
    sizes = materialize(groups.groupBy("group").agg(F.count(F.lit(1)).alias("tamanho")))
    return groups.join(sizes, "group").select(
        F.col("id").cast("int").alias("sk_local"), F.col("group").cast("int").alias("componente"), "tamanho")


def weather_requests(staging: DataFrame, dim_local: DataFrame, lot_size: int = 10_000) -> DataFrame:
    """One historical-weather request per place and day of its reports, in lots of ``lot_size``.

    Each place asks for its mean coordinates; places without any ask for
    nothing. Requests are numbered in the order of place and day, so ``lote``
    (from 1) has no gaps and only the last lot can be smaller.
    """
    wanted = staging.groupBy(*PLACE, F.to_date("data_completa").alias("dia")).agg(F.count(F.lit(1)).alias("relatos"))
    places = dim_local.dropna(subset=["latitude", "longitude"]).select(
        "latitude", "longitude", *(F.col(c).alias(f"__{c}") for c in PLACE))
    located = wanted.join(places, reduce(and_, (F.col(c).eqNullSafe(F.col(f"__{c}")) for c in PLACE)))
    numbered = assign_surrogate_key(located, "__n", [*PLACE, "dia"], dtype="bigint")
    return numbered.select(*PLACE, "dia", "latitude", "longitude", "relatos",
                           F.ceil(F.col("__n") / lot_size).cast("int").alias("lote"))
