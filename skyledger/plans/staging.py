"""Staging: typed, cleaned report lines, one row per distinct line.

Every step is a narrow projection except the de-duplication of re-delivered
lines, which shuffles once on ``line_no`` (with map-side partial
aggregation); ``line_no`` is near-unique, so that shuffle cannot skew.
"""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from skyledger import schemas, vocab
from skyledger.functions import decode_html_entities, normalize_text, parse_number
from skyledger.functions.dates import lag_days, parse_us_date, parse_us_datetime
from skyledger.operators.cleaning import country_from_city, flag_and_cap
from skyledger.sources.raw import read_report_export

log = logging.getLogger(__name__)

MAX_DURATION_S = 86400
MAX_LAG_DAYS = 36500


# Raw columns staging reads; the free-text comments never leave the scan.
STAGING_INPUT = ["line_no", "datetime", "city", "state", "country", "shape", "duration_seconds",
                 "date_posted", "latitude", "longitude"]


def distinct_lines(raw: DataFrame, cols=STAGING_INPUT) -> DataFrame:
    """One row per line. A re-delivered line repeats its ``line_no`` with
    identical content, so distinct rows are distinct lines; a hash
    ``distinct`` aggregates map-side, where a keep-any-row de-duplication on
    ``line_no`` would sort every line."""
    return raw.select(*cols).distinct()


def type_reports(lines: DataFrame, exact_dates: bool = False) -> DataFrame:
    """Type and clean every report line, keeping undated ones (their
    ``data_completa`` is NULL) so that outliers can be counted first.

    ``data_completa`` is the full hour; ``exact_dates`` adds ``momento``, the
    sighting time as given, and ``postagem``, the posting date."""
    city = decode_html_entities(normalize_text(F.col("city")))
    duration = parse_number(F.col("duration_seconds"))
    # Dates, then the lag, get columns of their own: each is used several times.
    # The minutes are added to the parsed hour, so that a filter on ``data_completa`` holds one copy of the parser.
    minutes = F.substring(F.substring_index("datetime", ":", -1), 1, 2).try_cast("int")
    dated = lines.withColumns({"hora": parse_us_datetime(F.col("datetime"), floor_hour=True), "postagem": parse_us_date(F.col("date_posted"))}
                              ).withColumn("momento", F.timestamp_add("MINUTE", minutes, F.col("hora")))
    lag = F.col("lag")
    typed = dated.withColumn("lag", lag_days(F.col("momento"), F.col("postagem"))).select(
        "line_no",
        F.col("hora").alias("data_completa"),
        city.alias("cidade"),
        normalize_text(F.col("state")).alias("estado"),
        normalize_text(F.col("country")).alias("pais"),
        F.coalesce(normalize_text(F.col("shape")), F.lit("unknown")).alias("shape"),
        duration.alias("duracao_segundos"),
        F.when(lag.between(0, MAX_LAG_DAYS), lag).alias("lag_reporte_dias"),
        parse_number(F.col("latitude")).alias("latitude"),
        parse_number(F.col("longitude")).alias("longitude"),
        F.lit(vocab.SOURCES[0]).alias("fonte"), *(["momento", "postagem"] if exact_dates else []))
    return flag_and_cap(typed, "duracao_segundos", "duracao_suspeita", hi=MAX_DURATION_S).select(
        "line_no", "data_completa", "cidade", "estado",
        F.coalesce(F.col("pais"), country_from_city(F.col("cidade")),
                   F.lit(vocab.DEFAULT_COUNTRY)).alias("pais"),
        "shape",
        "duracao_segundos", "duracao_suspeita",
        "lag_reporte_dias", "latitude", "longitude", "fonte", *(["momento", "postagem"] if exact_dates else []))


def outlier_counts(typed: DataFrame) -> DataFrame:
    """Counts of flagged durations and NULL lags over all distinct lines,
    before undated ones are dropped, plus lines read and kept."""
    return typed.agg(
        F.count(F.lit(1)).alias("linhas_lidas"),
        F.count("data_completa").alias("linhas_mantidas"),
        F.count_if(F.col("duracao_suspeita")).alias("duracao_suspeita"),
        F.count_if(F.col("lag_reporte_dias").isNull()).alias("lag_nulo"))


def stage_reports(raw: DataFrame, observation: Observation | None = None) -> DataFrame:
    """Staging rows: one per distinct line with a valid sighting time, in the
    staging table's column order.

    With ``observation``, the outlier counts are gathered while the result is
    written, with no second scan of the input.
    """
    typed = type_reports(distinct_lines(raw))
    if observation is not None:
        typed = typed.observe(
            observation,
            F.count(F.lit(1)).alias("linhas_lidas"),
            F.count("data_completa").alias("linhas_mantidas"),
            F.count_if(F.col("duracao_suspeita")).alias("duracao_suspeita"),
            F.count_if(F.col("lag_reporte_dias").isNull()).alias("lag_nulo"))
    return schemas.conform(typed.where(F.col("data_completa").isNotNull()), schemas.STAGING)


def stage_export(spark: SparkSession, path: str, wh: "Warehouse") -> DataFrame:
    """Write the staging table from the report export at ``path``, a Latin-1 CSV file.

    ``line_no`` is a record's position in the export; a record without a
    valid sighting time is left out but keeps its position. Replaces what an
    earlier run staged.
    """
    typed = type_reports(read_report_export(spark, path).select(*STAGING_INPUT))
    wh.replace(schemas.STAGING.name, typed.where(F.col("data_completa").isNotNull()))
    return wh[schemas.STAGING.name]


def log_outliers(observation: Observation) -> dict:
    """Log the counts an observed staging write gathered."""
    counts = observation.get
    log.warning("staging: %s lines with a duration above %s s were capped and flagged",
                counts.get("duracao_suspeita"), MAX_DURATION_S)
    log.info("staging: %s lines have a NULL report lag", counts.get("lag_nulo"))
    return counts


# Reasons a raw line is quarantined, with the raw field reported for each.
QUARANTINE_RULES = [
    ("data_invalida", "datetime"), ("postagem_invalida", "date_posted"),
    ("lag_fora_do_intervalo", "date_posted"), ("duracao_invalida", "duration_seconds"),
    ("duracao_suspeita", "duration_seconds"), ("coordenada_invalida", "latitude"),
]


def quarantine_reasons(raw: DataFrame) -> DataFrame:
    """(line_no, motivo, valor) for each staging rule a distinct raw line
    breaks; lines with no fault are absent."""
    lines = distinct_lines(raw)
    sighted = parse_us_datetime(F.col("datetime"))
    posted = parse_us_date(F.col("date_posted"))
    lag = lag_days(sighted, posted)
    dur_text = F.regexp_replace(F.col("duration_seconds"), r"(?U)^\s+|\s+$", "")
    dur = parse_number(F.col("duration_seconds"))

    def bad_coord(c):
        text = F.regexp_replace(F.col(c), r"(?U)^\s+|\s+$", "")
        return (F.coalesce(text, F.lit("")) != "") & parse_number(F.col(c)).isNull()

    def empty(c):
        return F.coalesce(F.regexp_replace(F.col(c), r"(?U)^\s+|\s+$", ""), F.lit("")) == ""

    checks = {
        "data_invalida": sighted.isNull(),
        "postagem_invalida": posted.isNull(),
        "lag_fora_do_intervalo": sighted.isNotNull() & posted.isNotNull() & ~lag.between(0, MAX_LAG_DAYS),
        "duracao_invalida": (F.coalesce(dur_text, F.lit("")) != "") & dur.isNull(),
        "duracao_suspeita": F.coalesce(dur > MAX_DURATION_S, F.lit(False)),
        "coordenada_invalida": bad_coord("latitude") | bad_coord("longitude")
        | (empty("latitude") & empty("longitude")),
    }
    faults = F.array(*[
        F.when(cond, F.struct(F.lit(reason).alias("motivo"), F.col(field).alias("valor")))
        for (reason, field), cond in zip(QUARANTINE_RULES, checks.values())])
    return (lines.select("line_no", F.explode(F.array_compact(faults)).alias("f"))
            .select("line_no", "f.motivo", "f.valor"))
