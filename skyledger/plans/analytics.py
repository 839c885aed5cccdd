"""Analytic queries over the star schema: when and where reports peak.

Each query takes a warehouse (``wh[name]`` gives a table) and returns a lazy
DataFrame. Fact rows are counted by dimension key first, partially in every
task, and only those counts are joined with dimensions.
Series that must include empty periods (days, months, years) are generated
over the observed span, which is bounded by the calendar, not by the data.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger import vocab
from skyledger.functions.dates import year_month
from skyledger.operators.aggregates import describe_column, histogram, sorted_listing
from skyledger.plans.dimensions import CALENDAR_START

FACT = "fato_avistamento"


def _fact(wh, *cols) -> DataFrame:
    return wh[FACT].select(*cols) if cols else wh[FACT]


N = "__n"


def tally(wh, by=(), time_cols=(), place_cols=(), shape_cols=(), where=None) -> DataFrame:
    """Fact row counts (column ``__n``) grouped by ``by`` (fact columns or
    expressions) and the keys of the requested dimension attributes, then
    joined with those attributes.

    Counting happens first, partially in every task, so the joins see one
    row per distinct key combination instead of one per report.
    """
    keys = [F.col(b) if isinstance(b, str) else b for b in by]
    for key, cols in (("sk_tempo", time_cols), ("sk_local", place_cols), ("sk_formato", shape_cols)):
        if cols and key not in [b for b in by if isinstance(b, str)]:
            keys.append(F.col(key))
    fact = wh[FACT] if where is None else wh[FACT].where(where)
    out = fact.groupBy(*keys).agg(F.count(F.lit(1)).alias(N))
    for key, dim, cols in (("sk_tempo", "dim_tempo", time_cols), ("sk_local", "dim_local", place_cols),
                           ("sk_formato", "dim_formato", shape_cols)):
        if cols:
            out = out.join(wh[dim].select(key, *cols), key)
    return out


def sighting_year():
    """Sighting year of a fact row, from its hour key alone: grouping by it
    counts few keys, where the hour would shuffle nearly every report."""
    start = F.lit(CALENDAR_START).cast("timestamp_ntz")
    return F.year(F.timestamp_add("HOUR", F.col("sk_tempo") - 1, start)).alias("ano")


def _total(name: str = "qtd"):
    return F.sum(N).cast("bigint").alias(name)


def _sum_by(df: DataFrame, keys, name: str = "qtd") -> DataFrame:
    return df.groupBy(*keys).agg(_total(name))


def _count(df: DataFrame, keys, name: str = "qtd") -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def reports_by_year(wh, lo: int = 1940, hi: int = 2014) -> DataFrame:
    """Reports per sighting year within [lo, hi], by year."""
    rows = tally(wh, time_cols=["ano"]).where(F.col("ano").between(lo, hi))
    return _sum_by(rows, ["ano"]).orderBy("ano")


def reports_by_month(wh) -> DataFrame:
    """Reports per calendar month over all years, by month."""
    return _sum_by(tally(wh, time_cols=["mes"]), ["mes"]).orderBy("mes")


def reports_by_hour(wh) -> DataFrame:
    """Reports per non-NULL hour of the day, by hour."""
    rows = tally(wh, time_cols=["hora"]).where(F.col("hora").isNotNull())
    return _sum_by(rows, ["hora"]).orderBy("hora")


def reports_by_weekday(wh) -> DataFrame:
    """Reports per weekday; ``dia`` is 1 for Monday to 7 for Sunday."""
    names = F.array(*[F.lit(d) for d in vocab.WEEKDAYS])
    rows = tally(wh, time_cols=["data_completa"])
    counted = _sum_by(rows.select((F.weekday("data_completa") + 1).alias("dia"), N), ["dia"])
    return counted.select("dia", F.element_at(names, F.col("dia")).alias("dia_semana"), "qtd").orderBy("dia")


def top_countries(wh, k: int = 10) -> DataFrame:
    """The k countries with the most reports; ties by ascending code."""
    rows = _sum_by(tally(wh, place_cols=["pais"]).where(F.col("pais").isNotNull()), ["pais"])
    return rows.orderBy(F.desc("qtd"), "pais").limit(k)


def top_states(wh, country: str = "us", k: int = 15) -> DataFrame:
    """The k states of ``country`` with the most reports (NULL states left out)."""
    rows = tally(wh, place_cols=["pais", "estado"]).where((F.col("pais") == country) & F.col("estado").isNotNull())
    return _sum_by(rows, ["estado"]).orderBy(F.desc("qtd"), "estado").limit(k)


def reports_by_shape(wh, k: int | None = None) -> DataFrame:
    """Reports per (normalised shape, group), most frequent first."""
    rows = tally(wh, shape_cols=["shape_normalizado", "grupo_formato"])
    out = _sum_by(rows, ["shape_normalizado", "grupo_formato"]).orderBy(
        F.desc("qtd"), "shape_normalizado", "grupo_formato")
    return out.limit(k) if k else out


def reports_by_shape_group(wh) -> DataFrame:
    """Reports per shape group, most frequent first."""
    rows = tally(wh, shape_cols=["grupo_formato"])
    return _sum_by(rows, ["grupo_formato"]).orderBy(F.desc("qtd"), "grupo_formato")


def shape_group_share(wh) -> DataFrame:
    """Each shape group's percentage of all reports (1 decimal, half up)."""
    groups = reports_by_shape_group(wh)
    total = F.sum("qtd").over(Window.partitionBy())  # over at most six aggregated rows
    return groups.select("grupo_formato", "qtd",
                         F.round(F.lit(100.0) * F.col("qtd") / total, 1).alias("pct"))


def shape_listing(dim_shape: DataFrame) -> DataFrame:
    """The shape dimension sorted by group, normalised name and raw shape."""
    return sorted_listing(dim_shape, ["grupo_formato", "shape_normalizado", "shape_original"])


def preview_rows(df: DataFrame, n: int = 5, order=None) -> DataFrame:
    """Up to n rows for a quick look; the first n of ``order`` when given."""
    return (df.orderBy(*order) if order else df).limit(n)


def _durations(wh, limit: float = 3600.0) -> DataFrame:
    d = F.col("duracao_segundos")
    return _fact(wh, "duracao_segundos").where(d.isNotNull() & (d > 0) & (d <= limit))


def duration_histogram(wh, bins: int = 60, limit: float = 3600.0) -> DataFrame:
    """Durations in (0, limit] in equal-width bins over their observed range."""
    return histogram(_durations(wh, limit), "duracao_segundos", bins)


def duration_summary(wh, limit: float = 3600.0) -> DataFrame:
    """Count, mean, spread, extremes and exact quartiles of durations in (0, limit]."""
    return describe_column(_durations(wh, limit), "duracao_segundos")


def _airport_tally(wh, *cols) -> DataFrame:
    """Reports per airport key beside airport attributes (one row per place)."""
    counts = tally(wh, ["sk_aeroporto"], where=F.col("sk_aeroporto").isNotNull())
    return counts.join(wh["dim_aeroporto"].select("sk_aeroporto", *cols), "sk_aeroporto")


def _airport_distances(wh, limit: float = 200.0) -> DataFrame:
    rows = _airport_tally(wh, "distancia_km")
    return rows.where(F.col("distancia_km") <= limit).select("distancia_km", N)


def airport_distance_histogram(wh, limit: float = 200.0, bins: int = 50) -> DataFrame:
    """Distance to the nearest airfield, one value per report, in bins.
    Reports are counted per place first, so each place's distance is
    weighted by its reports."""
    return histogram(_airport_distances(wh, limit), "distancia_km", bins, weight=N)


def airport_distance_summary(wh, limit: float = 200.0) -> DataFrame:
    """Summary statistics of report-to-nearest-airfield distances up to ``limit``."""
    return describe_column(_airport_distances(wh, limit), "distancia_km", weight=N)


def reports_by_airport_type(wh) -> DataFrame:
    """Reports per type of nearest airfield, most frequent first."""
    rows = _airport_tally(wh, "tipo_aeroporto")
    return _sum_by(rows, ["tipo_aeroporto"]).orderBy(F.desc("qtd"), "tipo_aeroporto")


def interest_series(dim_interest: DataFrame, lang: str = "en",
                    terms=("UFO", "Unidentified_flying_object")) -> DataFrame:
    """Monthly page views of ``terms`` in ``lang``, by month then term."""
    return (dim_interest.where((F.col("idioma") == lang) & F.col("termo").isin(*terms))
            .select("ano_mes", "termo", "idioma", "pageviews_mensais").orderBy("ano_mes", "termo"))


def monthly_report_counts(wh) -> DataFrame:
    """(ano_mes, qtd): fact rows per sighting month, months with reports only."""
    rows = tally(wh, time_cols=["data_completa"])
    return _sum_by(rows.select(year_month(F.col("data_completa")).alias("ano_mes"), N), ["ano_mes"])


def _views_by_month(dim_interest: DataFrame, keys=("termo", "idioma")) -> DataFrame:
    return dim_interest.groupBy(*keys, "ano_mes").agg(F.max("pageviews_mensais").cast("bigint").alias("pageviews"))


def monthly_reports_vs_interest(wh, term: str = "UFO", lang: str = "en",
                                platform: str = "wikipedia") -> DataFrame:
    """Reports per month beside that month's page views of one article."""
    interest = wh["dim_interesse_cultural"].where(
        (F.col("termo") == term) & (F.col("idioma") == lang) & (F.col("plataforma") == platform))
    views = interest.groupBy("ano_mes").agg(F.max("pageviews_mensais").cast("bigint").alias("pageviews"))
    return (monthly_report_counts(wh).join(views, "ano_mes", "full")
            .select("ano_mes", F.coalesce("qtd", F.lit(0)).alias("qtd"), "pageviews"))


def _null_nan(c):
    return F.when(~F.isnan(c), c)


def interest_report_correlation(wh) -> DataFrame:
    """Pearson correlation of monthly page views and monthly report counts,
    per (term, language), over that series' months."""
    views = _views_by_month(wh["dim_interesse_cultural"])
    joined = views.join(monthly_report_counts(wh), "ano_mes", "left").withColumn(
        "qtd", F.coalesce("qtd", F.lit(0)).cast("double"))
    corr = F.when((F.count(F.lit(1)) >= 2) & (F.stddev_pop("pageviews") > 0) & (F.stddev_pop("qtd") > 0),
                  F.corr(F.col("pageviews").cast("double"), "qtd"))
    return joined.groupBy("termo", "idioma").agg(F.count(F.lit(1)).alias("meses"),
                                                 _null_nan(corr).alias("correlacao"))


def reports_by_climate_code(wh) -> DataFrame:
    """Reports per cloud-cover code (NULL for reports outside the climate
    cells) with the mean temperature of the coded rows."""
    clima = wh["dim_clima"].select("sk_clima", "codigo_clima", "temperatura")
    rows = tally(wh, ["sk_clima"]).join(clima, "sk_clima", "left")
    mean = F.sum(F.col("temperatura") * F.col(N)) / F.sum(F.when(F.col("temperatura").isNotNull(), F.col(N)))
    return rows.groupBy("codigo_clima").agg(_total(), F.round(mean, 2).alias("temperatura_media"))


def daily_report_spikes(wh, ratio: float = 3.0, min_count: int = 5, half_window: int = 7) -> DataFrame:
    """Days whose count reaches ``ratio`` times the median of the 14
    surrounding days (7 before, 7 after; days without reports count 0).

    Each day's count is sent to the days that have it as a neighbour
    (an explode over the offsets), and every day gathers its 14 neighbour
    counts in a grouped aggregation: no window runs over the whole series.
    """
    rows = tally(wh, time_cols=["data_completa"])
    daily = _sum_by(rows.select(F.to_date("data_completa").alias("data"), N), ["data"])
    offsets = [o for o in range(-half_window, half_window + 1) if o != 0]
    contributions = daily.select(
        F.explode(F.array(*[F.lit(o) for o in offsets])).alias("__off"), F.col("data").alias("__from"), "qtd"
    ).select(F.date_add("__from", F.col("__off")).alias("data"), F.col("qtd").alias("__q"))
    neighbours = contributions.join(daily.select("data"), "data", "left_semi").groupBy("data").agg(
        F.collect_list("__q").alias("__seen"))
    size = 2 * half_window
    # Days without reports contribute zeros: pad the sorted counts in front.
    padded = F.concat(F.array_repeat(F.lit(0).cast("bigint"), F.lit(size) - F.size("__seen")),
                      F.array_sort("__seen"))
    median = (F.element_at(padded, half_window) + F.element_at(padded, half_window + 1)) / 2.0
    out = daily.join(neighbours, "data", "left").withColumn(
        "__seen", F.coalesce("__seen", F.array().cast("array<bigint>"))).withColumn(
        "vizinhanca", median.cast("double"))
    return (out.where((F.col("qtd") >= min_count) & (F.col("qtd") >= F.lit(ratio) * F.col("vizinhanca")))
            .select("data", "qtd", "vizinhanca",
                    F.when(F.col("vizinhanca") != 0, F.col("qtd") / F.col("vizinhanca")).alias("razao")))


def rolling_12_month_trend(wh, months: int = 12) -> DataFrame:
    """Monthly counts from the first to the last sighting month (empty months
    as 0) with the trailing twelve-month mean (NULL for the first 11).

    Every month's count is sent to the twelve months whose window holds it
    and summed there, so the trailing sums need no window over the series.
    """
    rows = tally(wh, time_cols=["ano", "mes"])
    monthly = _sum_by(rows.select((F.col("ano") * 12 + F.col("mes") - 1).alias("__m"), N), ["__m"])
    span = monthly.agg(F.min("__m").alias("lo"), F.max("__m").alias("hi"))
    series = span.select(F.explode(F.sequence("lo", "hi")).alias("__m"), "lo").join(monthly, "__m", "left") \
        .withColumn("qtd", F.coalesce("qtd", F.lit(0)).cast("bigint"))
    spread = monthly.select(F.explode(F.sequence(F.col("__m"), F.col("__m") + (months - 1))).alias("__m"),
                            F.col("qtd").alias("__q"))
    trailing = spread.groupBy("__m").agg(F.sum("__q").alias("__sum"))
    out = series.join(trailing, "__m", "left")
    mean = F.coalesce("__sum", F.lit(0)) / F.lit(float(months))
    return out.select(
        (F.floor(F.col("__m") / 12)).cast("int").alias("ano"), (F.col("__m") % 12 + 1).cast("int").alias("mes"),
        "qtd", F.when(F.col("__m") - F.col("lo") >= months - 1, mean).alias("media_12m"))


def year_over_year_by_region(wh) -> DataFrame:
    """Yearly counts per region from its first to its last year (empty years
    as 0) with the previous year's count and the change in percent."""
    rows = tally(wh, [sighting_year()], place_cols=["regiao"])
    yearly = _sum_by(rows, ["regiao", "ano"])
    spans = yearly.groupBy("regiao").agg(F.min("ano").alias("lo"), F.max("ano").alias("hi"))
    years = spans.select("regiao", F.explode(F.sequence("lo", "hi")).alias("ano"))
    series = years.join(yearly, ["regiao", "ano"], "left").withColumn("qtd", F.coalesce("qtd", F.lit(0)))
    prev = F.lag("qtd").over(Window.partitionBy("regiao").orderBy("ano"))
    out = series.withColumn("qtd_anterior", prev)
    return out.select("regiao", "ano", "qtd", "qtd_anterior",
                      F.when(F.col("qtd_anterior") != 0,
                             F.lit(100.0) * (F.col("qtd") - F.col("qtd_anterior")) / F.col("qtd_anterior"))
                      .alias("variacao_pct"))


def hotspot_cells_by_decade(wh, k: int = 10) -> DataFrame:
    """The k busiest one-degree cells (rounded half up) of each decade."""
    rows = tally(wh, [sighting_year(), F.round("latitude", 0).alias("lat_r"), F.round("longitude", 0).alias("lon_r")],
                 where=F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    decade = (F.floor(F.col("ano") / 10) * 10).cast("int").alias("decada")
    counted = _sum_by(rows.select(decade, "lat_r", "lon_r", N), ["decada", "lat_r", "lon_r"])
    w = Window.partitionBy("decada").orderBy(F.desc("qtd"), "lat_r", "lon_r")
    ranked = counted.withColumn("posicao", F.row_number().over(w)).where(F.col("posicao") <= k)
    return ranked.select("decada", "posicao", "lat_r", "lon_r", "qtd")


def report_lag_by_sighting_year(wh) -> DataFrame:
    """Per sighting year: count, exact median, mean and 0.9 quantile of the
    report lag in days (NULL lags ignored)."""
    rows = tally(wh, [sighting_year(), "lag_reporte_dias"], where=F.col("lag_reporte_dias").isNotNull())
    lag = F.col("lag_reporte_dias")
    q = F.percentile(lag, [0.5, 0.9], F.col(N))
    mean = F.sum(lag.cast("bigint") * F.col(N)) / F.sum(N)
    return rows.groupBy("ano").agg(_total("n"), q.alias("q"), mean.alias("media")).select(
        "ano", "n", F.col("q")[0].alias("mediana"), "media", F.col("q")[1].alias("p90"))


def peak_hour_by_shape_group(wh) -> DataFrame:
    """Per shape group, the hour with the most reports (ties to the lower
    hour), its count, the group total and its share."""
    rows = tally(wh, time_cols=["hora"], shape_cols=["grupo_formato"])
    hourly = _sum_by(rows, ["grupo_formato", "hora"])
    peak = F.max_by(F.struct("hora", "qtd"), F.struct("qtd", -F.col("hora")))
    agg = hourly.groupBy("grupo_formato").agg(peak.alias("p"), F.sum("qtd").alias("total"))
    return agg.select("grupo_formato", F.col("p.hora").alias("hora_pico"), F.col("p.qtd").alias("qtd_pico"),
                      F.col("total").cast("bigint").alias("total"),
                      F.round(F.lit(100.0) * F.col("p.qtd") / F.col("total"), 1).alias("pct_pico"))


def suspicious_duration_share_by_country(wh) -> DataFrame:
    """Per country: reports, reports with a duration above a day, and share."""
    rows = tally(wh, ["duracao_suspeita"], place_cols=["pais"])
    agg = rows.groupBy("pais").agg(_total("total"), F.sum(F.when(F.col("duracao_suspeita"), F.col(N)).otherwise(0))
                                   .cast("bigint").alias("suspeitas"))
    return agg.withColumn("pct", F.round(F.lit(100.0) * F.col("suspeitas") / F.col("total"), 2))


def top_places(wh, k: int = 20) -> DataFrame:
    """The k places with the most reports, with their region."""
    counted = _sum_by(tally(wh, ["sk_local"]), ["sk_local"])
    places = wh["dim_local"].select("sk_local", "cidade", "estado", "pais", "regiao")
    top = counted.join(places, "sk_local").orderBy(F.desc("qtd"), "cidade", "estado", "pais").limit(k)
    w = Window.orderBy(F.desc("qtd"), "cidade", "estado", "pais")  # over k rows
    return top.select(F.row_number().over(w).alias("posicao"), "sk_local", "cidade", "estado", "pais",
                      "regiao", "qtd")


def reports_by_year_region(wh) -> DataFrame:
    """Reports per (year, region) and each region's share of its year."""
    rows = tally(wh, [sighting_year()], place_cols=["regiao"])
    counted = _sum_by(rows, ["ano", "regiao"])
    total = F.sum("qtd").over(Window.partitionBy("ano"))
    return counted.withColumn("pct_do_ano", F.round(F.lit(100.0) * F.col("qtd") / total, 2))


def launch_offset_distribution(wh, days: int = 30) -> DataFrame:
    """Reports per day offset (report date minus launch date) from -days to
    +days, for reports with a nearest launch; every offset present."""
    launches = wh["dim_evento_espacial"].select("sk_evento_espacial", "data_lancamento")
    rows = tally(wh, ["sk_evento_espacial"], time_cols=["data_completa"],
                 where=F.col("sk_evento_espacial").isNotNull()).join(launches, "sk_evento_espacial")
    offset = F.datediff(F.to_date("data_completa"), "data_lancamento").alias("offset_dias")
    counted = _sum_by(rows.select(offset, N), ["offset_dias"])
    offsets = wh[FACT].sparkSession.range(-days, days + 1).select(F.col("id").cast("int").alias("offset_dias"))
    return offsets.join(counted, "offset_dias", "left").select(
        "offset_dias", F.coalesce("qtd", F.lit(0)).cast("bigint").alias("qtd"))


def top_climate_cells(staging: DataFrame, k: int = 200) -> DataFrame:
    """The k one-degree cells (half to even) with the most staged reports."""
    from skyledger.plans.dimensions import top_cells
    return top_cells(staging, k).select(F.col("rank").cast("int").alias("rank"), "lat_r", "lon_r", "qtd")
