"""Where and when reports peak, what may explain a peak, and how complete
the latest months are."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from skyledger import schemas
from skyledger.functions import parse_number
from skyledger.operators.cleaning import snap_to_grid
from skyledger.operators.spatial import pairs_nearby
from skyledger.plans.places import nearest_airport_per_report
from skyledger.session import materialize


def _month(date):
    """Months since year 0, so that neighbouring months differ by one."""
    return F.year(date) * 12 + F.month(date) - 1


def _month_text(month):
    return F.format_string("%04d%02d", F.floor(month / 12).cast("int"), (month % 12 + 1).cast("int"))


def report_peaks(staging: DataFrame, least: int = 5, times: int = 3) -> DataFrame:
    """Months in which a one-degree cell has ``least`` reports or more, and at
    least ``times`` its monthly mean over the twelve months before.

    Months without reports count 0 but are never stored: the window spans
    twelve months, however many rows those have. Returns (lat_r, lon_r, month,
    relatos, relatos_ano_anterior).
    """
    monthly = snap_to_grid(staging.dropna(subset=["latitude", "longitude"])).groupBy(
        "lat_r", "lon_r", _month(F.col("data_completa")).alias("month")).agg(F.count(F.lit(1)).alias("relatos"))
    year_before = Window.partitionBy("lat_r", "lon_r").orderBy("month").rangeBetween(-12, -1)
    return monthly.withColumn("relatos_ano_anterior", F.coalesce(F.sum("relatos").over(year_before), F.lit(0))).where(
        (F.col("relatos") >= least) & (12 * F.col("relatos") >= times * F.col("relatos_ano_anterior")))


def explain_peaks(wh, airports: DataFrame) -> DataFrame:
    """Every peak beside the month's launches and page views, the cell's
    climate, and the mean distance of the peak's reports to an airfield."""
    staging, peaks = wh["staging"], report_peaks(wh["staging"])
    cell = ["lat_r", "lon_r", "month"]
    launches = wh["dim_evento_espacial"].groupBy(_month(F.col("data_lancamento")).alias("month")).agg(
        F.count(F.lit(1)).alias("lancamentos"))
    views = wh["dim_interesse_cultural"].where("termo = 'UFO' AND idioma = 'en'").groupBy("ano_mes").agg(
        F.max("pageviews_mensais").cast("long").alias("pageviews"))
    climate = wh["clima_lookup"].join(wh["dim_clima"], "sk_clima").select(
        "lat_r", "lon_r", "mes", "temperatura", "cobertura_nuvens")
    reports = snap_to_grid(staging.select("line_no", "latitude", "longitude", _month(F.col("data_completa")).alias("month")))
    reports = reports.join(peaks.select(*cell), cell)
    distances = reports.join(nearest_airport_per_report(reports, airports), "line_no").groupBy(*cell).agg(
        F.avg("distancia_km").alias("distancia_media_km"))
    return (peaks.withColumns({"ano_mes": _month_text(F.col("month")), "mes": F.col("month") % 12 + 1})
            .join(launches, "month", "left").join(views, "ano_mes", "left").join(climate, ["lat_r", "lon_r", "mes"], "left")
            .join(distances, cell, "left").select(
                "lat_r", "lon_r", "ano_mes", "relatos", "relatos_ano_anterior", F.coalesce("lancamentos", F.lit(0)).alias("lancamentos"),
                "pageviews", "temperatura", "cobertura_nuvens", "distancia_media_km"))


_UTC = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$"


def latest_launches(pages: DataFrame) -> DataFrame:
    """(id, lancamento, latitude, longitude) of the launches in landed API pages.

    Where an id repeats, its last mention counts, by fetch and place in the
    page. Launches without an id, a UTC time or a located pad are left out.
    """
    body = F.from_json("body", StructType().add("results", ArrayType(schemas.LAUNCH_RESULT)))
    found = pages.select("fetch_no", F.posexplode(body["results"]).alias("at", "r")).where("r.id IS NOT NULL").groupBy(
        F.col("r.id").alias("id")).agg(F.max_by(F.struct("r.net", "r.pad.latitude", "r.pad.longitude"), F.struct("fetch_no", "at")).alias("r"))
    net = F.regexp_replace("r.net", "[TZ]", " ")
    return found.select("id", F.when(F.col("r.net").rlike(_UTC), net.substr(1, 19).try_cast("timestamp_ntz")).alias("lancamento"),
                        parse_number(F.col("r.latitude")).alias("latitude"), parse_number(F.col("r.longitude")).alias("longitude")).dropna()


def launch_effect(staging: DataFrame, launches: DataFrame, km: float = 1000.0, near_days: int = 1, far_days: int = 30) -> DataFrame:
    """Reports near each launch's pad around launch day, against the usual number there.

    Reports are counted by point and day. A launch meets only counts that are
    near in time as well as in space, so other years' reports cost it nothing.
    ``indice`` is reports per day within ``near_days`` over reports per day
    within ``far_days``, NULL without any.
    """
    daily = staging.dropna(subset=["latitude", "longitude"]).groupBy(
        "latitude", "longitude", F.to_date("data_completa").alias("dia")).agg(F.count(F.lit(1)).alias("n"))
    def placed(df: DataFrame, number: str, day) -> DataFrame:
        return df.select(F.col(number).alias("id"), F.unix_date(day).cast("long").alias("time"), "latitude", "longitude")

    pairs = pairs_nearby(placed(launches, "id", F.to_date("lancamento")), placed(daily, "n", F.col("dia")), far_days, km, time="time")
    around = pairs.groupBy(F.col("left_id").alias("id")).agg(
        F.sum(F.when(F.abs("time") <= near_days, F.col("right_id"))).alias("few"), F.sum("right_id").alias("many"))
    few, many = F.coalesce("few", F.lit(0)), F.coalesce("many", F.lit(0))
    return launches.join(around, "id", "left").select(
        "id", "lancamento", few.alias("relatos_3_dias"), many.alias("relatos_61_dias"),
        F.try_divide(few / (2 * near_days + 1), many / (2 * far_days + 1)).alias("indice"))


def completed_months(reports: DataFrame, first: str = "1998-03-01") -> DataFrame:
    """Reports of each sighting month so far, and how many it will have once late ones are posted.

    ``reports`` has ``momento``, ``postagem`` and ``lag_reporte_dias``. Earlier
    months tell how a month's reports grow from one month of delay to the
    next; each month is carried on by the growth it has yet to see. Reports are
    counted by sighting month and delay; what the growth rates are worked
    out from is one number per month of delay.
    """
    known = reports.where(F.col("lag_reporte_dias").isNotNull() & (F.col("momento") >= F.lit(first).cast("timestamp_ntz")))
    month = _month(F.col("momento"))
    counts = materialize(known.groupBy(month.alias("month"), (_month(F.col("postagem")) - month).alias("delay")).agg(
        F.count(F.lit(1)).alias("n")))
    start = int(first[:4]) * 12 + int(first[5:7]) - 1
    last = counts.agg(F.max(F.col("month") + F.col("delay"))).first()[0]
    span = last - start if last is not None else 0
    # A report counts among those known from its own delay until its month's delay would pass the last posting month.
    steps = F.explode(F.array(F.struct(F.col("delay").alias("d"), F.col("n").alias("came"), F.col("n").alias("change")),
                              F.struct((F.lit(last) - F.col("month")).alias("d"), F.lit(0).alias("came"), (-F.col("n")).alias("change"))))
    by_delay = {r.d: r for r in counts.select(steps.alias("s")).select("s.*").groupBy("d").agg(
        F.sum("came").alias("came"), F.sum("change").alias("change")).collect()}
    growth, base = [], 0
    for delay in range(span):
        base += by_delay[delay].change if delay in by_delay else 0
        came = by_delay[delay + 1].came if delay + 1 in by_delay else 0
        growth.append(1 + came / base if base else 1.0)
    factors, factor = [(span, 1.0)], 1.0
    for delay in reversed(range(span)):
        factor *= growth[delay]
        factors.append((delay, factor))
    ahead = reports.sparkSession.createDataFrame(factors, "age int, factor double")
    return counts.groupBy("month").agg(F.sum("n").alias("relatos")).withColumn("age", F.lit(last) - F.col("month")).join(
        ahead, "age").select(_month_text(F.col("month")).alias("ano_mes"), "relatos",
                             (F.col("relatos") * F.col("factor")).alias("relatos_estimados"))
