"""Incremental merge of newly landed report lines into the warehouse.

Each micro-batch is staged like the batch job; lines already in staging are
skipped. New places, shapes and airport rows get keys after the current
maximum (existing keys never change), the centroids of places that received
reports are recomputed from all their staged rows, and the new reports'
fact rows are appended with keys after the largest fact key. Dimension
tables are rewritten from a checkpoint; staging and the fact are appended.
A batch log makes a replayed micro-batch a no-op. Before a batch changes any
table, its lines and the last fact key are noted down; when the batch is run
again after a failure, its staging and fact rows are taken out first.

Differences from a full refresh, by design: new keys follow arrival, not the
global sort order, a place's airport stays the one found for the first
located report seen, and the climate cells (the busiest cells at the last
full refresh) are not re-ranked.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger import schemas
from skyledger.operators.joins import join_composite_key
from skyledger.operators.keys import assign_surrogate_key
from skyledger.plans import dimensions as dims
from skyledger.plans.fact import build_fact
from skyledger.plans.staging import type_reports
from skyledger.plans.warehouse import Warehouse
from skyledger.session import materialize
from skyledger.streaming.staging_stream import report_line_stream

PLACE = dims.PLACE
LOG = "lotes_incorporados"
BEGUN = "lote_iniciado"


def _null_safe(left: DataFrame, right: DataFrame, cols) -> "F.Column":
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond


def _next_keys(df: DataFrame, name: str, start: int, order) -> DataFrame:
    """Keys start+1.. over a batch's new rows, in ``order``."""
    keyed = assign_surrogate_key(df, name, order)
    return keyed.withColumn(name, (F.col(name) + F.lit(start)).cast("int"))


def _max(df: DataFrame, col: str) -> int:
    return df.agg(F.max(col)).first()[0] or 0


def _undo_begun(wh: Warehouse, batch_id: int) -> None:
    """Take out the staging and fact rows of an earlier, unfinished run of this batch."""
    if not wh.exists(BEGUN):
        return
    begun = wh[BEGUN].where(F.col("batch_id") == batch_id)
    first = begun.first()
    if first is not None:
        wh.replace("staging", materialize(wh["staging"].join(begun.select("line_no"), "line_no", "left_anti")))
        wh.replace(schemas.FACT, materialize(wh[schemas.FACT].where(F.col("sk_avistamento") <= first["ultima_chave"])))


def merge_batch(wh: Warehouse, lines: DataFrame, batch_id: int, airports: DataFrame) -> None:
    """Merge one batch of raw report lines into the warehouse ``wh``."""
    wh = wh.in_session(lines.sparkSession)
    spark = wh.spark
    if wh.exists(LOG) and wh[LOG].where(F.col("batch_id") == batch_id).limit(1).count():
        return
    _undo_begun(wh, batch_id)
    staged = schemas.conform(type_reports(lines.dropDuplicates(["line_no"])).where(
        F.col("data_completa").isNotNull()), schemas.STAGING)
    new = materialize(staged.join(wh["staging"].select("line_no"), "line_no", "left_anti"))
    if new.isEmpty():
        wh.write_table(LOG, spark.createDataFrame([(batch_id,)], "batch_id long").unionByName(
            wh[LOG] if wh.exists(LOG) else spark.createDataFrame([], "batch_id long")))
        return
    top = _max(wh[schemas.FACT], "sk_avistamento")
    wh.write_table(BEGUN, new.select(F.lit(batch_id).cast("long").alias("batch_id"), "line_no",
                                     F.lit(top).cast("long").alias("ultima_chave")))
    wh.append("staging", new)
    staging = wh["staging"]

    # Places: new ones get new keys; touched ones get fresh centroids.
    local = wh["dim_local"]
    touched = new.select(*PLACE).distinct()
    fresh = staging.join(touched, _null_safe(staging, touched, PLACE), "left_semi")
    # Written first: four joins read them, and each would scan all of staging again.
    centroids = materialize(fresh.groupBy(*PLACE).agg(F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude")))
    known = local.join(centroids.select(*PLACE), _null_safe(local, centroids, PLACE), "left_semi")
    added = centroids.join(local.select(*PLACE), _null_safe(centroids, local, PLACE), "left_anti")
    added = _next_keys(added, "sk_local", _max(local, "sk_local"), [F.asc_nulls_last(c) for c in PLACE])
    updated = join_composite_key(known.drop("latitude", "longitude"), centroids, PLACE, null_safe=True)
    untouched = local.join(centroids.select(*PLACE), _null_safe(local, centroids, PLACE), "left_anti")
    for part in (updated, added):
        part = part.withColumn("regiao", dims.region_of(F.col("pais")))
        untouched = untouched.unionByName(schemas.conform(part, schemas.DIM_LOCAL))
    wh.write_table("dim_local", untouched)

    # Shapes.
    shapes = wh["dim_formato"]
    new_shapes = new.groupBy(F.col("shape").alias("shape_original")).agg(F.min("line_no").alias("__first")).join(
        shapes.select("shape_original"), "shape_original", "left_anti")
    new_shapes = _next_keys(new_shapes, "sk_formato", _max(shapes, "sk_formato"), ["__first", "shape_original"])
    new_shapes = new_shapes.withColumn("shape_normalizado", dims.map_values(
        F.col("shape_original"), dims.vocab.SHAPE_NAMES, dims.vocab.UNKNOWN_SHAPE)).withColumn(
        "grupo_formato", dims.map_values(F.col("shape_normalizado"), dims.vocab.SHAPE_GROUPS,
                                         dims.vocab.OTHER_SHAPE_GROUP))
    wh.write_table("dim_formato", shapes.unionByName(schemas.conform(new_shapes, schemas.DIM_FORMATO)))

    # Airports of places seen located for the first time.
    bridge = wh["ponte_aeroporto"]
    candidates = dims.first_located_reports(new)
    candidates = materialize(candidates.join(bridge.select(*PLACE), _null_safe(candidates, bridge, PLACE), "left_anti"))
    if not candidates.isEmpty():
        from skyledger.functions import round_exact
        from skyledger.operators.cleaning import filter_airports
        from skyledger.operators.spatial import nearest_site

        sites = filter_airports(airports).select("id", "name", "type", "latitude_deg", "longitude_deg")
        found = nearest_site(candidates, sites, "line_no", "id", "latitude", "longitude", "latitude_deg",
                             "longitude_deg", site_cols=["name", "type"])
        rows = _next_keys(candidates.join(found, "line_no"), "sk_aeroporto", _max(bridge, "sk_aeroporto"),
                          ["line_no"]).select(
            "sk_aeroporto", F.col("name").alias("aeroporto_mais_proximo"),
            round_exact(F.col("distance_km"), 2).alias("distancia_km"), F.col("type").alias("tipo_aeroporto"),
            *PLACE)
        rows = materialize(rows)
        # The bridge comes last: an unfinished run leaves no airport that it would not find again.
        known_keys = F.col("sk_aeroporto") <= _max(bridge, "sk_aeroporto")
        wh.write_table("dim_aeroporto", wh["dim_aeroporto"].where(known_keys).unionByName(
            schemas.conform(rows, schemas.DIM_AEROPORTO)))
        wh.write_table("ponte_aeroporto", bridge.unionByName(rows.select(*bridge.columns)))

    # Fact rows of the new reports, keyed after the current maximum.
    rows = build_fact(new, wh["dim_local"], wh["dim_formato"], wh["dim_fonte"], dim_airport=wh["ponte_aeroporto"],
                      dim_launch=wh["dim_evento_espacial"], dim_interest=wh["dim_interesse_cultural"],
                      climate_lookup=wh["clima_lookup"])
    rows = rows.withColumn("sk_avistamento", F.col("sk_avistamento") + F.lit(top))
    wh.append(schemas.FACT, rows)
    log = spark.createDataFrame([(batch_id,)], "batch_id long")
    wh.write_table(LOG, log.unionByName(wh[LOG]) if wh.exists(LOG) else log)


def start_fact_upsert(spark: SparkSession, wh: Warehouse, landing_dir: str, airports: DataFrame, checkpoint: str,
                      max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Merge report lines landing under ``landing_dir`` into ``wh``. After the
    query stops, call ``wh.refresh()`` before reading the tables in ``spark``."""
    lines = report_line_stream(spark, landing_dir, max_files_per_trigger)
    writer = (lines.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, batch_id: merge_batch(wh, batch, batch_id, airports)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
