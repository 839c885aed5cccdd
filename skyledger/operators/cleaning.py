"""Projection, parsing and cleaning operators. All are narrow (no shuffle)."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger import vocab
from skyledger.functions import map_values, round_exact, strip_unicode


def country_from_city(city: Column, names=vocab.COUNTRY_NAMES) -> Column:
    """Code of the first listed country name found inside the city's trailing
    parenthesis (substring match, in list order), else NULL."""
    inside = strip_unicode(F.lower(F.regexp_extract(city, r"(?U)\(([^)]+)\)\s*$", 1)))

    def code(text: Column) -> Column:
        found = F.lit(None).cast("string")
        for name, value in reversed(names):
            found = F.when(text.contains(name), F.lit(value)).otherwise(found)
        return F.when(text != "", found)

    # As a lambda's argument the text is extracted once, not once for every name.
    return F.transform(F.array(inside), code)[0]


def flag_and_cap(df: DataFrame, col: str, flag: str, lo: float = 0, hi: float = 86400) -> DataFrame:
    """Flag values above ``hi`` (NULL is not flagged), then clip to [lo, hi].

    The flag is computed on the unclipped value; NULL stays NULL.
    """
    c = F.col(col)
    return df.withColumns({
        flag: F.coalesce(c > hi, F.lit(False)),
        col: F.when(c < lo, F.lit(float(lo))).when(c > hi, F.lit(float(hi))).otherwise(c),
    })


def filter_airports(df: DataFrame, types=vocab.AIRPORT_TYPES) -> DataFrame:
    """Airfields of the given types that have a name and both coordinates."""
    return (df.where(F.col("type").isin(*types))
            .dropna(subset=["latitude_deg", "longitude_deg", "name"]))


def extract_mission(df: DataFrame, detail: str = "detail", company: str = "company_name",
                    literal_separator: bool = False) -> DataFrame:
    """Mission and agency of a launch export row.

    By default the mission is the text after the last single space of the
    detail (the ' | ' separator behaves as a split on spaces), so it is the
    last word. ``literal_separator`` takes the text after the last ' | '.
    Both are stripped; the mission is cut to 150 characters, the agency to 50.
    """
    sep = " | " if literal_separator else " "
    mission = strip_unicode(F.substring_index(F.col(detail), sep, -1))
    return df.withColumns({
        "missao": F.substring(mission, 1, 150),
        "agencia": F.substring(strip_unicode(F.col(company)), 1, 50),
    })


_LAUNCH_DATE = r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) ([A-Z][a-z]{2}) (\d{1,2}), (\d{4})$"
_MONTHS = {m: i + 1 for i, m in enumerate(
    ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"])}


def parse_launch_date(df: DataFrame, col: str = "datum", out: str = "data_lancamento") -> DataFrame:
    """``Fri Aug 07, 2020`` with an optional trailing ``HH:MM UTC`` to DATE.

    The weekday is matched, not parsed (a weekday pattern makes Spark's
    parser throw even in its try_ form); anything else becomes NULL.
    """
    text = F.regexp_replace(F.col(col), r"\s+\d{2}:\d{2} UTC$", "")
    month = map_values(F.regexp_extract(text, _LAUNCH_DATE, 2), _MONTHS)
    day = F.regexp_extract(text, _LAUNCH_DATE, 3).try_cast("int")
    year = F.regexp_extract(text, _LAUNCH_DATE, 4).try_cast("int")
    value = F.to_date(F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0)))
    return df.withColumn(out, F.when(text.rlike(_LAUNCH_DATE), value))


def snap_to_grid(df: DataFrame, lat: str = "latitude", lon: str = "longitude",
                 mode: str = "half_even", out=("lat_r", "lon_r")) -> DataFrame:
    """Round coordinates to a whole-degree cell.

    ``half_even`` (40.5 -> 40) is how the climate cells are built; ``half_up``
    (40.5 -> 41, half away from zero) is how reports probe them.
    """
    fn = F.bround if mode == "half_even" else F.round
    return df.withColumns({out[0]: fn(F.col(lat), 0), out[1]: fn(F.col(lon), 0)})


def climate_normals(df: DataFrame, lat: str = "lat_r", month: str = "mes") -> DataFrame:
    """Estimated monthly climate of a latitude (a simple seasonal model).

    temperatura = 30 - 0.68|lat| - 0.4|lat|cos(2pi(m - p)/12), p = 1 north, 7 south
    cobertura_nuvens = clamp(50 + 20cos(2lat deg) + 10sin(2pi m/12), 5, 95)
    vento = 5 + 15sin(|lat| deg); visibilidade = max(1, 30 - 0.25 * rounded cloud)
    Every value is rounded to one decimal on its exact binary value.
    """
    phi, m = F.col(lat), F.col(month)
    phase = F.when(phi >= 0, 1).otherwise(7)
    temp = (F.lit(30) - F.lit(0.68) * F.abs(phi)) - (F.lit(0.4) * F.abs(phi)) * F.cos(
        F.lit(2 * math.pi) * (m - phase) / 12)
    cloud_raw = (F.lit(50) + F.lit(20) * F.cos(F.radians(phi * 2))) + F.lit(10) * F.sin(
        F.lit(2 * math.pi) * m / 12)
    cloud = round_exact(F.greatest(F.lit(5.0), F.least(F.lit(95.0), cloud_raw)), 1)
    wind = F.lit(5) + F.lit(15) * F.sin(F.radians(F.abs(phi)))
    return (df.withColumn("cobertura_nuvens", cloud)
            .withColumns({
                "temperatura": round_exact(temp, 1),
                "vento": round_exact(wind, 1),
                "visibilidade": round_exact(F.greatest(F.lit(1.0), F.lit(30) - F.col("cobertura_nuvens") * 0.25), 1),
            }))


# Half-open cloud-cover bands and their weather codes; above the last, "3".
CLOUD_BANDS = [(0, 20, "0"), (20, 50, "1"), (50, 80, "2"), (80, 101, "3")]


def band_values(df: DataFrame, col: str, bands=CLOUD_BANDS, default="3",
                out: str = "codigo_clima") -> DataFrame:
    """Label half-open ranges [lo, hi) of ``col``; otherwise ``default``."""
    c = F.col(col)
    expr = None
    for lo, hi, label in bands:
        cond = (c >= lo) & (c < hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return df.withColumn(out, expr.otherwise(default))
