"""Join operators: required and optional dimension keys, nearest date,
grid lookup and orphan detection.

No side is marked for broadcast: Spark chooses by the sizes it knows, and
adaptive execution corrects the choice at run time and splits skewed keys.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_composite_key(df: DataFrame, dim: DataFrame, on, how: str = "inner",
                       null_safe: bool = False) -> DataFrame:
    """Equi-join on several columns. With plain equality a NULL part never
    matches; ``null_safe`` makes NULL equal NULL."""
    on = list(on)
    right = dim.select(*[F.col(c).alias(f"__r_{c}") for c in on],
                       *[c for c in dim.columns if c not in on])
    conds = [(F.col(c).eqNullSafe(F.col(f"__r_{c}")) if null_safe else F.col(c) == F.col(f"__r_{c}"))
             for c in on]
    joined = df.join(right, reduce(lambda a, b: a & b, conds), how)
    return joined.drop(*[f"__r_{c}" for c in on])


def nearest_date_table(events: DataFrame, date_col: str, key_col: str, days: int = 30,
                       out_date: str = "__dia") -> DataFrame:
    """For every calendar day within ``days`` of some event, the key of the
    event nearest that day: smallest |offset|, then earlier date, then lower key.

    Each event is expanded over its window and reduced per day, so the result
    has at most one row per day of the event span, whatever the event count.
    """
    off = F.explode(F.sequence(F.lit(-days), F.lit(days))).alias("__off")
    expanded = (events.where(F.col(date_col).isNotNull())
                .select(key_col, date_col, off)
                .withColumn(out_date, F.date_add(F.col(date_col), F.col("__off"))))
    best = F.min_by(F.col(key_col), F.struct(F.abs("__off"), F.col(date_col), F.col(key_col)))
    return expanded.groupBy(out_date).agg(best.alias(key_col))


def join_nearest_date(df: DataFrame, events: DataFrame, left_on: str, right_on: str,
                      key_col: str, days: int = 30) -> DataFrame:
    """Left range join: each row gets the key of the event nearest its calendar
    date within +-``days`` inclusive (ties: earlier date, then lower key)."""
    by_day = nearest_date_table(events, right_on, key_col, days)
    left = df.withColumn("__dia", F.to_date(F.col(left_on)))
    return left.join(by_day, "__dia", "left").drop("__dia")


def expand_months(df: DataFrame, out: str = "mes") -> DataFrame:
    """One copy of each row per month 1..12."""
    return df.withColumn(out, F.explode(F.sequence(F.lit(1), F.lit(12))))


def join_grid_month(df: DataFrame, lookup: DataFrame | None, ts: str = "data_completa",
                    lat: str = "latitude", lon: str = "longitude", key: str = "sk_clima",
                    consistent_rounding: bool = False) -> DataFrame:
    """Left join to a (lat_r, lon_r, mes) lookup on coordinates rounded half
    away from zero (half to even with ``consistent_rounding``, as the cells
    are built) and the month of ``ts``. Without a lookup the key is NULL."""
    if lookup is None:
        return df.withColumn(key, F.lit(None).cast("int"))
    fn = F.bround if consistent_rounding else F.round
    left = df.withColumns({"__lat_r": fn(F.col(lat), 0), "__lon_r": fn(F.col(lon), 0),
                           "__mes": F.month(F.col(ts))})
    right = lookup.select(
        F.col("lat_r").alias("__lat_r"), F.col("lon_r").alias("__lon_r"),
        F.col("mes").alias("__mes"), F.col(key))
    return left.join(right, ["__lat_r", "__lon_r", "__mes"], "left").drop("__lat_r", "__lon_r", "__mes")


def find_orphans(fact: DataFrame, dim: DataFrame, key: str, ignore_null: bool = False) -> DataFrame:
    """Fact rows whose ``key`` has no row in ``dim`` (an anti-join, so repeated
    dimension keys do not repeat fact rows). A NULL key counts as an orphan
    unless ``ignore_null``."""
    keys = dim.select(key).where(F.col(key).isNotNull()).distinct()
    missing = fact.join(keys, key, "left_anti")
    return missing.where(F.col(key).isNotNull()) if ignore_null else missing
