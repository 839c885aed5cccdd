"""Schemas of the landed inputs and DDL of the star schema.

Raw report text is always read with an explicit all-string schema, never
inferred. Each warehouse table is described once here: its columns in order,
their Spark types, which are NOT NULL, the VARCHAR lengths the DDL declares,
its primary key and any unique column set. Writers, constraint checks and the
catalog DDL are all generated from this description.
"""

from dataclasses import dataclass, field

from pyspark.sql.types import (ArrayType, BooleanType, DateType, DoubleType, IntegerType,
                               LongType, StringType, StructField, StructType,
                               TimestampNTZType)

SIGHTING_REPORTS = StructType([StructField("line_no", LongType())] + [
    StructField(c, StringType()) for c in (
        "datetime", "city", "state", "country", "shape", "duration_seconds",
        "duration_hours_min", "comments", "date_posted", "latitude", "longitude")])

EXTRA_REPORT_LINES = StructType([StructField("line_no", LongType()),
                                 StructField("json", StringType())])

AIRPORT_SITES = StructType([
    StructField("id", LongType()), StructField("ident", StringType()),
    StructField("type", StringType()), StructField("name", StringType()),
    StructField("latitude_deg", DoubleType()), StructField("longitude_deg", DoubleType()),
    StructField("elevation_ft", IntegerType()), StructField("iso_country", StringType()),
    StructField("iso_region", StringType()), StructField("municipality", StringType()),
    StructField("scheduled_service", StringType()), StructField("iata_code", StringType())])

LAUNCH_RECORDS = StructType([StructField("launch_row", LongType())] + [
    StructField(c, StringType()) for c in (
        "company_name", "location", "datum", "detail", "status_rocket", "rocket",
        "status_mission")])

PAGEVIEW_RESPONSES = StructType([
    StructField("fetch_id", LongType()), StructField("termo", StringType()),
    StructField("idioma", StringType()), StructField("status", IntegerType()),
    StructField("fetched_at", TimestampNTZType()), StructField("body", StringType())])

LAUNCH_PAGES = StructType([
    StructField("fetch_no", LongType()), StructField("page_no", IntegerType()),
    StructField("fetched_at", TimestampNTZType()), StructField("body", StringType())])

RAW_SCHEMAS = {
    "sighting_reports": SIGHTING_REPORTS,
    "report_updates": SIGHTING_REPORTS,
    "extra_report_lines": EXTRA_REPORT_LINES,
    "airport_sites": AIRPORT_SITES,
    "launch_records": LAUNCH_RECORDS,
    "pageview_responses": PAGEVIEW_RESPONSES,
    "launch_pages": LAUNCH_PAGES,
}

# Body of a monthly page-view response.
PAGEVIEW_BODY = StructType([StructField("items", ArrayType(StructType([
    StructField("project", StringType()), StructField("article", StringType()),
    StructField("granularity", StringType()), StructField("timestamp", StringType()),
    StructField("access", StringType()), StructField("agent", StringType()),
    StructField("views", LongType())])))])

# One complementary report, as a JSON object per line.
EXTRA_REPORT = StructType([
    StructField("summary", StringType()), StructField("city", StringType()),
    StructField("state", StringType()), StructField("country", StringType()),
    StructField("date_time", StringType()), StructField("posted", StringType()),
    StructField("shape", StringType()), StructField("duration", StringType()),
    StructField("duration_seconds", DoubleType()), StructField("city_latitude", DoubleType()),
    StructField("city_longitude", DoubleType()), StructField("cluster", IntegerType()),
    StructField("text", StringType())])


def _struct(**fields):
    return StructType([StructField(k, v) for k, v in fields.items()])


# One launch of the paged launch API (the fields the warehouse keeps).
LAUNCH_RESULT = _struct(
    id=StringType(), name=StringType(), net=StringType(),
    status=_struct(id=IntegerType(), name=StringType(), abbrev=StringType()),
    launch_service_provider=_struct(id=IntegerType(), name=StringType(), type=StringType()),
    rocket=_struct(id=IntegerType(), configuration=_struct(
        id=IntegerType(), name=StringType(), family=StringType())),
    mission=_struct(name=StringType(), type=StringType(),
                    orbit=_struct(name=StringType(), abbrev=StringType())),
    pad=_struct(name=StringType(), latitude=StringType(), longitude=StringType(),
                location=_struct(name=StringType(), country_code=StringType())),
    webcast_live=BooleanType(), probability=IntegerType())


@dataclass(frozen=True)
class Col:
    name: str
    dtype: object
    not_null: bool = False
    length: int | None = None  # VARCHAR(n)
    default: str | None = None  # SQL literal that rows without the column take


@dataclass(frozen=True)
class TableDef:
    name: str
    columns: list
    unique: list = field(default_factory=list)  # column sets declared UNIQUE

    @property
    def key(self) -> str:
        return self.columns[0].name

    @property
    def names(self) -> list:
        return [c.name for c in self.columns]

    @property
    def struct(self) -> StructType:
        return StructType([StructField(c.name, c.dtype, True) for c in self.columns])


def _c(name, dtype, not_null=False, length=None, default=None):
    return Col(name, dtype, not_null, length, default)


S, I, L, D, B = StringType(), IntegerType(), LongType(), DoubleType(), BooleanType()

STAGING = TableDef("staging", [
    _c("line_no", L, True), _c("data_completa", TimestampNTZType(), True),
    _c("cidade", S), _c("estado", S), _c("pais", S, True), _c("shape", S, True),
    _c("duracao_segundos", D), _c("duracao_suspeita", B, True), _c("lag_reporte_dias", I),
    _c("latitude", D), _c("longitude", D), _c("fonte", S, True)])

DIM_TEMPO = TableDef("dim_tempo", [
    _c("sk_tempo", I, True), _c("data_completa", TimestampNTZType(), True),
    _c("ano", I, True), _c("mes", I, True), _c("dia", I, True), _c("hora", I),
    _c("dia_semana", S, True, 15), _c("trimestre", I, True)], unique=[["data_completa"]])

DIM_LOCAL = TableDef("dim_local", [
    _c("sk_local", I, True), _c("cidade", S, False, 100), _c("estado", S, False, 50),
    _c("pais", S, False, 50), _c("latitude", D), _c("longitude", D),
    _c("regiao", S, False, 30)], unique=[["cidade", "estado", "pais"]])

DIM_FORMATO = TableDef("dim_formato", [
    _c("sk_formato", I, True), _c("shape_original", S, True, 50),
    _c("shape_normalizado", S, True, 50), _c("grupo_formato", S, True, 30)],
    unique=[["shape_original"]])

DIM_FONTE = TableDef("dim_fonte", [_c("sk_fonte", I, True), _c("nome_fonte", S, True, 50)],
                     unique=[["nome_fonte"]])

DIM_CLIMA = TableDef("dim_clima", [
    _c("sk_clima", I, True), _c("cobertura_nuvens", D), _c("visibilidade", D),
    _c("vento", D), _c("temperatura", D), _c("codigo_clima", S, False, 20)])

DIM_AEROPORTO = TableDef("dim_aeroporto", [
    _c("sk_aeroporto", I, True), _c("aeroporto_mais_proximo", S, True, 100),
    _c("distancia_km", D, True), _c("tipo_aeroporto", S, False, 30)])

DIM_EVENTO_ESPACIAL = TableDef("dim_evento_espacial", [
    _c("sk_evento_espacial", I, True), _c("missao", S, False, 150),
    _c("agencia", S, False, 50), _c("data_lancamento", DateType()),
    _c("distancia_janela", D)])

DIM_INTERESSE_CULTURAL = TableDef("dim_interesse_cultural", [
    _c("sk_interesse_cultural", I, True), _c("ano_mes", S, True, 6),
    _c("pageviews_mensais", I, True), _c("termo", S, True, 50),
    _c("idioma", S, True, 10), _c("plataforma", S, True, 30)])

FATO_AVISTAMENTO = TableDef("fato_avistamento", [
    _c("sk_avistamento", L, True), _c("sk_tempo", I, True), _c("sk_local", I, True),
    _c("sk_formato", I, True), _c("sk_fonte", I, True), _c("sk_clima", I),
    _c("sk_aeroporto", I), _c("sk_evento_espacial", I), _c("sk_interesse_cultural", I),
    _c("duracao_segundos", D), _c("duracao_suspeita", B, True, default="false"), _c("lag_reporte_dias", I),
    _c("latitude", D), _c("longitude", D), _c("quantidade_relato", I, True, default="1")])

# The nine star-schema tables, dimensions first and the fact last.
STAR_TABLES = [DIM_TEMPO, DIM_LOCAL, DIM_FORMATO, DIM_FONTE, DIM_CLIMA, DIM_AEROPORTO,
               DIM_EVENTO_ESPACIAL, DIM_INTERESSE_CULTURAL, FATO_AVISTAMENTO]
STAR = {t.name: t for t in STAR_TABLES}
DIMENSIONS = [t.name for t in STAR_TABLES if t.name.startswith("dim_")]
FACT = FATO_AVISTAMENTO.name

# Helper tables written beside the star: the airport bridge and climate lookup.
AIRPORT_BRIDGE = TableDef("ponte_aeroporto", [
    _c("sk_aeroporto", I, True), _c("cidade", S), _c("estado", S), _c("pais", S)])
CLIMA_LOOKUP = TableDef("clima_lookup", [
    _c("lat_r", D), _c("lon_r", D), _c("mes", I), _c("sk_clima", I, True)])


def conform(df, table: TableDef):
    """Keep the DDL columns of ``table`` in order, cast to their types."""
    return df.select(*[df[c.name].cast(c.dtype).alias(c.name) for c in table.columns])
