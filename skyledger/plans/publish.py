"""Publishing the warehouse: file exports, BI views, JDBC loads, truncation
and schema migration of stored tables."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.plans.analytics import sighting_year

log = logging.getLogger(__name__)


def export_tables(tables: dict, dest: str, defs=None) -> DataFrame:
    """Write each star table as ';'-delimited CSV with a header and as
    Parquet under ``dest/csv/<table>`` and ``dest/parquet/<table>``, replacing
    earlier exports of that table, and count the rows read back from both.

    NULL is an empty field, an empty string is written quoted, and values
    holding ';', quotes or line breaks are quoted. Only the tables passed in
    are exported (no helper views or bridges).
    """
    dest = dest.rstrip("/")
    spark = None
    rows = []
    for t in defs or schemas.STAR_TABLES:
        df = tables.get(t.name)
        if df is None:
            continue
        spark = df.sparkSession
        df = schemas.conform(df, t)
        csv_path, pq_path = f"{dest}/csv/{t.name}", f"{dest}/parquet/{t.name}"
        (df.write.mode("overwrite").option("sep", ";").option("header", True)
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .option("escape", '"').csv(csv_path))
        df.write.mode("overwrite").parquet(pq_path)
        rows.append((t.name, read_export_csv(spark, csv_path, t).count(),
                     spark.read.parquet(pq_path).count()))
    if spark is None:
        raise ValueError("no table to export")
    return spark.createDataFrame(rows, "tabela string, linhas_csv bigint, linhas_parquet bigint")


def read_export_csv(spark: SparkSession, path: str, table: schemas.TableDef) -> DataFrame:
    """Read an exported CSV back with the table's schema."""
    return (spark.read.schema(table.struct).option("sep", ";").option("header", True)
            .option("escape", '"').option("multiLine", True).csv(path))


def publish_views(spark: SparkSession, source_db: str, target: str = "public", tables=None,
                  location: str | None = None) -> DataFrame:
    """Create ``target`` if absent (at ``location`` when given) and one view
    per star table, named as the table, selecting all its columns;
    (esquema, visao, qtd)."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{target}`{where}")
    parts = []
    for name in tables or [t.name for t in schemas.STAR_TABLES]:
        spark.sql(f"CREATE OR REPLACE VIEW `{target}`.`{name}` AS SELECT * FROM `{source_db}`.`{name}`")
        parts.append(spark.table(f"`{target}`.`{name}`").agg(F.count(F.lit(1)).alias("qtd")).select(
            F.lit(target).alias("esquema"), F.lit(name).alias("visao"), "qtd"))
    return reduce(DataFrame.unionByName, parts)


def dashboard_cube(wh) -> DataFrame:
    """Totals of the fact by sighting year, country and shape group, with all subtotals.

    A column summed over is NULL. The fact is first counted by year, place and
    shape; the subtotals are then built from those counts in one pass.
    ``locais`` counts a place once in every total that it belongs to.
    """
    counted = wh[schemas.FACT].groupBy(sighting_year(), "sk_local", "sk_formato").agg(
        F.sum("quantidade_relato").alias("n"), F.sum("duracao_segundos").alias("seconds"),
        F.count("duracao_segundos").alias("timed"), F.count_if("duracao_suspeita").alias("suspect"))
    named = counted.join(wh["dim_local"].select("sk_local", "pais"), "sk_local").join(
        wh["dim_formato"].select("sk_formato", "grupo_formato"), "sk_formato")
    return named.cube("ano", "pais", "grupo_formato").agg(
        F.sum("n").alias("relatos"), F.count_distinct("sk_local").alias("locais"),
        F.try_divide(F.sum("seconds"), F.sum("timed")).alias("duracao_media"), F.sum("suspect").alias("suspeitas"))


def truncate_warehouse(wh) -> DataFrame:
    """Empty the fact, then every dimension, keeping table definitions;
    (tabela, qtd) afterwards, by table name."""
    wh.empty(schemas.FACT)
    for name in schemas.DIMENSIONS:
        wh.empty(name)
    parts = [wh[t.name].agg(F.count(F.lit(1)).alias("qtd")).select(F.lit(t.name).alias("tabela"), "qtd")
             for t in schemas.STAR_TABLES]
    return reduce(DataFrame.unionByName, parts).orderBy("tabela")


def add_column_default(df: DataFrame, name: str, dtype: str, default) -> DataFrame:
    """Add ``name`` with a constant default when ``df`` lacks it."""
    if name in df.columns:
        return df
    return df.withColumn(name, F.lit(default).cast(dtype))


def add_table_column_default(spark: SparkSession, table: str, name: str, dtype: str, default_sql: str) -> None:
    """``ALTER TABLE ... ADD COLUMNS`` with a default, so that rows written
    before the column existed read it as the default. No-op when present."""
    if name in spark.table(table).columns:
        return
    spark.sql(f"ALTER TABLE {table} ADD COLUMNS (`{name}` {dtype} DEFAULT {default_sql})")


def migrate_fact_flag(spark: SparkSession, table: str) -> DataFrame:
    """Give a stored fact the suspect-duration flag (default false) and
    return it in the fact's column order."""
    add_table_column_default(spark, table, "duracao_suspeita", "BOOLEAN", "false")
    fact = spark.table(table)
    return schemas.conform(fact.withColumn("duracao_suspeita", F.coalesce("duracao_suspeita", F.lit(False))),
                           schemas.FATO_AVISTAMENTO)


def load_jdbc(tables: dict, url: str, properties: dict, truncate: bool = False,
              dimension_batch: int = 10000, fact_batch: int = 5000) -> DataFrame:
    """Append the dimensions, then the fact, to same-named tables of a JDBC
    database, DDL columns only, and read the counts back.

    The connection is checked first with a one-row query. With ``truncate``
    each target table is emptied by the driver's TRUNCATE and rows are sent
    with overwrite semantics (definitions kept); otherwise rows are appended.
    Executors send rows in parallel, in batches of ``dimension_batch`` or
    ``fact_batch``. Tables absent from ``tables`` are skipped; columns that a
    table lacks take the database's default.
    """
    spark = next(iter(tables.values())).sparkSession
    spark.read.jdbc(url, "(SELECT 1 AS ok) probe", properties=properties).collect()
    rows = []
    for t in schemas.STAR_TABLES:
        df = tables.get(t.name)
        if df is None:
            continue
        df = df.select(*[df[c.name].cast(c.dtype).alias(c.name) for c in t.columns if c.name in df.columns])
        sent = df.count()
        batch = fact_batch if t.name == schemas.FACT else dimension_batch
        writer = df.write.option("batchsize", batch)
        if truncate:
            writer = writer.mode("overwrite").option("truncate", True)
        else:
            writer = writer.mode("append")
        writer.jdbc(url, t.name, properties=properties)
        landed = spark.read.jdbc(url, f"(SELECT COUNT(*) AS n FROM {t.name}) c", properties=properties).first()[0]
        log.info("loaded %s: %s rows sent, %s in target", t.name, sent, landed)
        rows.append((t.name, sent, int(landed)))
    return spark.createDataFrame(rows, "tabela string, linhas_enviadas bigint, linhas_no_destino bigint")
