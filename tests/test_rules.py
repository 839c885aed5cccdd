"""Rules stated as literal expected rows."""

from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.plans import dimensions, jobs, publish, sketches
from skyledger.plans.warehouse import ALL_TABLES, Warehouse, create_star_schema
from skyledger.sources.raw import read_raw
from skyledger.streaming import upsert


def test_regions(spark):
    codes = ["us", "mx", "br", "ru", "jp", "nz", "tr", "za", "xx", None]
    rows = spark.createDataFrame([(c,) for c in codes], "pais string").select(dimensions.region_of(F.col("pais")))
    assert [r[0] for r in rows.collect()] == [
        "America do Norte", "America Central", "America do Sul", "Europa", "Asia", "Oceania", "Outros", "Outros",
        "Outros", "Outros"]


def test_sample_does_not_depend_on_partitions(spark):
    rows = spark.range(20_000).withColumnRenamed("id", "line_no")
    one, many = (sorted(r[0] for r in sketches.sample_rows(rows.repartition(n), 0.05).collect()) for n in (1, 7))
    assert one == many and 850 < len(one) < 1150


def test_csv_export_keeps_spaces(spark, tmp_path):
    table = schemas.DIM_FORMATO
    row = spark.createDataFrame([(1, " a ", "luz", "\tx ")], "sk_formato int, shape_original string, "
                                "shape_normalizado string, grupo_formato string")
    publish.export_tables({table.name: row}, str(tmp_path), [table])
    back = publish.read_export_csv(spark, f"{tmp_path}/csv/{table.name}", table).first()
    assert (back.shape_original, back.grupo_formato) == (" a ", "\tx ")


def test_retried_batch_replaces_itself(spark, data_dir, tmp_path, monkeypatch):
    """A merge that fails before its fact rows are written, and is run again,
    leaves every place and every fact row, also those without state or city."""
    raw = f"{data_dir}/sf0.001"
    lines = read_raw(spark, raw, "sighting_reports")
    built = jobs.warehouse(spark, raw)
    places, facts = built["dim_local"].count(), built[schemas.FACT].count()
    create_star_schema(spark, "retried", str(tmp_path))
    wh = Warehouse(spark, "retried", str(tmp_path))
    for table in ALL_TABLES:
        if table.name not in ("staging", schemas.FACT, "dim_local"):
            wh.replace(table.name, built[table.name])
    append = Warehouse.append

    def failing(self, name, df):
        if name == schemas.FACT:
            raise RuntimeError("lost")
        append(self, name, df)

    airports = read_raw(spark, raw, "airport_sites")
    monkeypatch.setattr(Warehouse, "append", failing)
    try:
        upsert.merge_batch(wh, lines, 1, airports)
    except RuntimeError:
        pass
    monkeypatch.setattr(Warehouse, "append", append)
    written, write = [], upsert.materialize
    monkeypatch.setattr(upsert, "materialize", lambda df: written.append(df.columns) or write(df))
    upsert.merge_batch(wh, lines, 1, airports)
    assert [*upsert.PLACE, "latitude", "longitude"] in written  # centroids: staging is scanned once for them
    upsert.merge_batch(wh, lines, 1, airports)
    wh.refresh()
    assert wh["dim_local"].count() == places
    assert wh[schemas.FACT].count() == facts
    assert wh["staging"].count() == built["staging"].count()
