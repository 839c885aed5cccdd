"""The warehouse as catalog tables, and its idempotent full refresh.

Tables are Parquet data-source tables at ``<root>/<table>`` registered in a
catalog database. A refresh replaces each table wholesale
(``INSERT OVERWRITE``), empties the fact before touching any dimension,
writes staging once and derives every dimension from that written copy, then
writes the dimensions (fixing their keys) and the fact last. A refresh that
stops part way therefore leaves an empty fact rather than one pointing at
older keys, and the next run yields exactly the tables of an uninterrupted run.
"""

import logging
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.operators.aggregates import count_rows
from skyledger.plans import dimensions as dims
from skyledger.plans.fact import build_fact
from skyledger.plans.staging import log_outliers, stage_reports
from skyledger.sources.raw import raw_path, read_raw

log = logging.getLogger(__name__)

HELPERS = [schemas.STAGING, schemas.AIRPORT_BRIDGE, schemas.CLIMA_LOOKUP]
ALL_TABLES = [schemas.STAGING] + schemas.STAR_TABLES + [schemas.AIRPORT_BRIDGE, schemas.CLIMA_LOOKUP]

# Bridge columns as stored: the airport key and the place it belongs to.
_BRIDGE_COLUMNS = ["sk_aeroporto", "cidade", "estado", "pais"]


def _ddl_column(col: schemas.Col) -> str:
    default = f" DEFAULT {col.default}" if col.default else ""
    return f"`{col.name}` {col.dtype.simpleString()}{default}"


def create_star_schema(spark: SparkSession, database: str, root: str, tables=None) -> list:
    """Create the database and every table that is absent (``IF NOT EXISTS``).

    Text columns are STRING: Parquet tables would enforce VARCHAR lengths on
    write, so the declared lengths are audited by the constraint check
    instead. Returns the qualified table names.
    """
    root = root.rstrip("/")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{root}'")
    names = []
    for t in ALL_TABLES if tables is None else tables:
        cols = ", ".join(map(_ddl_column, t.columns))
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{t.name}` ({cols}) "
                  f"USING parquet LOCATION '{root}/{t.name}'")
        names.append(f"{database}.{t.name}")
    return names


class Warehouse:
    """Handle on a warehouse database: ``wh[name]`` is a table's DataFrame."""

    def __init__(self, spark: SparkSession, database: str, root: str | None = None):
        self.spark, self.database, self.root = spark, database, root

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def get(self, name: str, default=None):
        return self[name] if self.exists(name) else default

    def tables(self, names=None) -> dict:
        names = names or [t.name for t in schemas.STAR_TABLES]
        return {n: self[n] for n in names if self.exists(n)}

    def replace(self, name: str, df: DataFrame) -> None:
        """Replace a table's rows with ``df`` (DDL columns, by position)."""
        table = next(t for t in ALL_TABLES if t.name == name)
        schemas.conform(df, table).write.insertInto(self.qualified(name), overwrite=True)
        self.refresh(name)

    def append(self, name: str, df: DataFrame) -> None:
        """Append ``df`` (DDL columns, by position) to a table."""
        table = next(t for t in ALL_TABLES if t.name == name)
        schemas.conform(df, table).write.insertInto(self.qualified(name))
        self.refresh(name)

    def refresh(self, name: str | None = None) -> None:
        """Drop cached file listings of one table (or all), e.g. after another
        session, such as a streaming micro-batch, wrote to it."""
        for n in [name] if name else [t.name for t in self.spark.catalog.listTables(self.database)]:
            if self.exists(n):
                self.spark.catalog.refreshTable(self.qualified(n))

    def in_session(self, spark: SparkSession) -> "Warehouse":
        """The same warehouse seen from another session."""
        return Warehouse(spark, self.database, self.root)

    def write_table(self, name: str, df: DataFrame, partition_by: str | None = None, reads_itself: bool = True) -> None:
        """Create (if absent) and replace a helper table with ``df``'s schema.

        With ``partition_by``, its last column, every value has files of its own.

        The input is checkpointed first, since it may read the table it
        replaces (an upsert); ``reads_itself=False`` says that it doesn't.
        """
        from skyledger.session import materialize

        df = materialize(df) if reads_itself else df
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
        parts = f"PARTITIONED BY (`{partition_by}`) " if partition_by else ""
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.qualified(name)} ({cols}) "
                       f"USING parquet {parts}LOCATION '{self.root}/{name}'")
        df.select(*self[name].columns).write.insertInto(self.qualified(name), overwrite=True)
        self.refresh(name)

    def empty(self, name: str) -> None:
        """Remove all rows, keeping the table definition."""
        table = next(t for t in ALL_TABLES if t.name == name)
        self.replace(name, self.spark.createDataFrame([], table.struct))


def refresh_warehouse(spark: SparkSession, raw_dir: str, database: str, root: str,
                      climate_top: int = 200, parallel_builds: int = 4) -> DataFrame:
    """Rebuild staging, the eight dimensions and the fact from the raw tables
    under ``raw_dir``; return (tabela, qtd, vazia) for the ten tables."""
    create_star_schema(spark, database, root)
    wh = Warehouse(spark, database, root)
    wh.empty(schemas.FACT)

    observation = Observation("staging_outliers")
    wh.replace("staging", stage_reports(read_raw(spark, raw_dir, "sighting_reports"), observation))
    log_outliers(observation)
    build_star(wh, wh["staging"], raw_dir, climate_top, parallel_builds)
    return table_counts(wh, ["staging"] + [t.name for t in schemas.STAR_TABLES], "qtd")


def build_star(wh: Warehouse, staging: DataFrame, raw_dir: str, climate_top: int = 200, parallel_builds: int = 4) -> None:
    """Replace the eight dimensions, then the fact, from written staging rows
    and the other raw tables. ``line_no`` must be unique in ``staging``."""
    spark = wh.spark

    def place_dimension():
        wh.replace("dim_local", dims.build_dim_place(staging))

    def climate_dimension():
        climate, lookup = dims.build_dim_climate(staging, climate_top)
        wh.replace("clima_lookup", lookup)
        wh.replace("dim_clima", climate)

    def airport_dimension():
        airport = dims.build_dim_airport(staging, read_raw(spark, raw_dir, "airport_sites"))
        wh.replace("ponte_aeroporto", airport.select(*_BRIDGE_COLUMNS))
        wh.replace("dim_aeroporto", airport)

    builders = [
        airport_dimension, place_dimension, climate_dimension,
        lambda: wh.replace("dim_tempo", dims.build_dim_time(spark)),
        lambda: wh.replace("dim_formato", dims.build_dim_shape(staging)),
        lambda: wh.replace("dim_fonte", dims.build_dim_source(spark)),
        lambda: wh.replace("dim_evento_espacial", dims.build_dim_launch(read_raw(spark, raw_dir, "launch_records"))),
        lambda: wh.replace("dim_interesse_cultural",
                           dims.build_dim_interest(read_raw(spark, raw_dir, "pageview_responses"))),
    ]
    # The dimensions are independent of each other: submit their jobs from
    # a few threads so that small jobs overlap instead of queueing.
    with ThreadPoolExecutor(max_workers=parallel_builds) as pool:
        for future in [pool.submit(build) for build in builders]:
            future.result()

    fact = build_fact(
        staging, wh["dim_local"], wh["dim_formato"], wh["dim_fonte"],
        dim_airport=wh["ponte_aeroporto"], dim_launch=wh["dim_evento_espacial"],
        dim_interest=wh["dim_interesse_cultural"], climate_lookup=wh["clima_lookup"])
    wh.replace(schemas.FACT, fact)
    coverage = key_coverage(wh[schemas.FACT]).first()
    log.info("fact: %s rows; with climate %s, launch %s, interest %s", *coverage)


def reload_table(df: DataFrame, table: str, spark: SparkSession | None = None) -> None:
    """Idempotent full refresh of catalog table ``table`` (``db.name``): keep
    the DDL columns in table order, cast to their types, and replace every
    row. DDL columns that ``df`` lacks take the table's default (NULL without one)."""
    spark = spark or df.sparkSession
    target = [f for f in spark.table(table).schema if f.name in df.columns]
    rows = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in target])
    names = ", ".join(f"`{f.name}`" for f in target)
    spark.sql(f"INSERT OVERWRITE {table} ({names}) SELECT {names} FROM {{rows}}", rows=rows)
    spark.catalog.refreshTable(table)


def processed_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The star tables that have a file ``<table>.parquet`` in ``folder``."""
    context = spark.sparkContext

    def exists(path: str) -> bool:
        path = context._jvm.org.apache.hadoop.fs.Path(path)
        return path.getFileSystem(context._jsc.hadoopConfiguration()).exists(path)

    paths = {name: raw_path(folder, name) for name in schemas.STAR}
    return {name: spark.read.parquet(path) for name, path in paths.items() if exists(path)}


def reload_warehouse(wh: Warehouse, processed: dict[str, DataFrame]) -> DataFrame:
    """Replace the rows of the star tables that ``processed`` holds, whatever columns those have.

    The fact is emptied before any dimension changes and loaded last, so an
    interrupted reload leaves no fact that points at other keys; if
    ``processed`` has no fact, the fact keeps its rows. Columns go by name:
    those the table lacks are ignored, those the file lacks take the table's
    default. Returns, for each table (``tabela``) and column (``coluna``), where its
    values come from (``origem``: ``arquivo``, ``padrao`` for defaults, ``mantida`` without a
    file), the table's rows (``linhas``) and those with a value (``preenchidas``).
    """
    if schemas.FACT in processed:
        wh.empty(schemas.FACT)
    for t in schemas.STAR_TABLES:  # the fact stands last
        if t.name in processed:
            reload_table(processed[t.name], wh.qualified(t.name), wh.spark)
    return reduce(DataFrame.unionByName, (_filled(wh[t.name], t, processed.get(t.name)) for t in schemas.STAR_TABLES))


def _filled(rows: DataFrame, table: schemas.TableDef, source: DataFrame | None) -> DataFrame:
    """One row per column of a reloaded table, counted in a single pass."""
    def origin(column: str) -> str:
        return "mantida" if source is None else "arquivo" if column in source.columns else "padrao"

    counts = rows.agg(F.count(F.lit(1)).alias("linhas"), *(F.count(c).alias(f"n_{c}") for c in table.names))
    columns = F.array(*(F.struct(F.lit(c).alias("coluna"), F.lit(origin(c)).alias("origem"),
                                 F.col(f"n_{c}").alias("preenchidas")) for c in table.names))
    return counts.select("linhas", F.explode(columns).alias("c")).select(
        F.lit(table.name).alias("tabela"), "c.coluna", "c.origem", "linhas", "c.preenchidas")


def table_counts(wh: Warehouse, names=None, count_col: str = "linhas") -> DataFrame:
    """Row count of each existing table, flagging empty ones."""
    names = names or [t.name for t in schemas.STAR_TABLES]
    return count_rows({n: wh[n] for n in names if wh.exists(n)}, names, count_col=count_col)


def key_coverage(fact: DataFrame) -> DataFrame:
    """Total rows and non-NULL counts of the climate, launch and interest keys,
    in one aggregation."""
    return fact.agg(F.count(F.lit(1)).alias("total"), F.count("sk_clima").alias("com_clima"),
                    F.count("sk_evento_espacial").alias("com_evento_espacial"),
                    F.count("sk_interesse_cultural").alias("com_interesse"))
