"""Aggregation, deduplication, ranking and distribution operators."""

import math
from functools import reduce
from itertools import accumulate
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions import round_half_even
from skyledger.session import materialize


def group_centroid(df: DataFrame, keys, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Mean latitude and longitude per key; NULL keys form their own groups
    and NULL coordinates are skipped. Partial aggregation runs map-side."""
    return df.groupBy(*keys).agg(F.avg(lat).alias(lat), F.avg(lon).alias(lon))


def dedup_keep_first(df: DataFrame, keys, order) -> DataFrame:
    """Keep the row with the smallest ``order`` per key (NULL keys equal).

    Unlike dropDuplicates, which keeps an arbitrary row, the survivor is
    determined by the data. ``order`` is a column name or a list of them.
    """
    order = [order] if isinstance(order, str) else list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.min(F.struct(*order, *rest)).alias("__first")
    return df.groupBy(*keys).agg(packed).select(*keys, *[F.col(f"__first.{c}").alias(c) for c in order + rest])


def top_k_groups(df: DataFrame, keys, k: int = 200, count_col: str = "qtd") -> DataFrame:
    """The k most frequent groups of ``keys`` with their counts; groups with a
    NULL key are excluded and ties go to the ascending key."""
    clean = df.dropna(subset=list(keys))
    counted = clean.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))
    return counted.orderBy(F.desc(count_col), *[F.asc(k_) for k_ in keys]).limit(k)


def sorted_listing(df: DataFrame, cols) -> DataFrame:
    """Rows sorted by ``cols`` ascending, NULLs last (a global sort)."""
    return df.orderBy(*[F.asc_nulls_last(c) for c in cols])


def value_range(df: DataFrame, col: str):
    """(count, min, max) of a column as Python values (one small action)."""
    row = df.agg(F.count(col).alias("n"), F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    return row["n"], row["lo"], row["hi"]


def histogram(df: DataFrame, col: str, bins: int, weight: str | None = None) -> DataFrame:
    """Counts of ``col`` in ``bins`` equal-width bins spanning its observed
    minimum to maximum, the last bin closed; empty bins included.

    When every value is equal the span is widened by 0.5 on each side.
    With ``weight`` each row stands for that many values (pre-aggregated
    input). Returns (bin, inicio, fim, qtd); no rows when there are no values.
    """
    spark = df.sparkSession
    n, lo, hi = value_range(df, col)
    if not n:
        return spark.createDataFrame([], "bin int, inicio double, fim double, qtd bigint")
    lo, hi = float(lo), float(hi)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    v = F.col(col).cast("double")
    guess = (F.floor((v - F.lit(lo)) / F.lit(width)) + 1).cast("int")
    guess = F.least(F.greatest(guess, F.lit(1)), F.lit(bins))
    start = (guess - 1) * F.lit(width) + F.lit(lo)
    end = guess * F.lit(width) + F.lit(lo)
    # Correct floating-point misses so that bin i holds [edge(i-1), edge(i)).
    idx = (F.when(v < start, guess - 1)
           .when((v >= end) & (guess < bins), guess + 1).otherwise(guess))
    w = F.col(weight) if weight else F.lit(1)
    counts = (df.where(F.col(col).isNotNull()).select(idx.alias("bin"), w.alias("__w"))
              .groupBy("bin").agg(F.sum("__w").alias("qtd")))
    edges = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    edges = edges.select(
        "bin",
        ((F.col("bin") - 1) * F.lit(width) + F.lit(lo)).alias("inicio"),
        F.when(F.col("bin") == bins, F.lit(hi)).otherwise(F.col("bin") * F.lit(width) + F.lit(lo)).alias("fim"))
    return (edges.join(counts, "bin", "left")
            .select("bin", "inicio", "fim", F.coalesce("qtd", F.lit(0)).cast("bigint").alias("qtd")))


def exact_percentiles(df: DataFrame, col: str, shares, weight: str | None = None) -> list:
    """Exact percentiles of a column (linear interpolation at position
    p * (n - 1)), None without values; NULLs don't count.

    Values are counted, dealt out into ranges and totalled by range; only the
    ranges that hold a wanted rank are then counted through. No task sees all
    distinct values, and the driver gets one total per range.
    """
    c = F.col(col).cast("double")
    counts = df.where(c.isNotNull()).groupBy(c.alias("v")).agg(F.sum(weight or F.lit(1)).cast("long").alias("n"))
    ranged = materialize(counts.repartitionByRange("v").withColumn("part", F.spark_partition_id()))
    totals = sorted(map(tuple, ranged.groupBy("part").agg(F.sum("n")).collect()))
    size = sum(n for _, n in totals)
    if not size:
        return [None] * len(shares)
    positions = [p * (size - 1) for p in shares]
    ranks = sorted({r for x in positions for r in (math.floor(x), math.ceil(x))})
    starts = dict(zip((part for part, _ in totals), accumulate((n for _, n in totals), initial=0)))
    held = {part: [r for r in ranks if starts[part] <= r < starts[part] + n] for part, n in totals}
    before = F.coalesce(*(F.when(F.col("part") == part, starts[part]) for part, found in held.items() if found))
    upto = before + F.sum("n").over(Window.partitionBy("part").orderBy("v"))
    wanted = ranged.where(F.col("part").isin([part for part, found in held.items() if found])).select("v", "n", upto.alias("upto"))
    inside = reduce(or_, ((F.col("upto") > r) & (F.col("upto") - F.col("n") <= r) for r in ranks))
    rows = wanted.where(inside).collect()
    at = {r: next(row.v for row in rows if row.upto - row.n <= r < row.upto) for r in ranks}

    def between(x: float) -> float:
        low, high = math.floor(x), math.ceil(x)
        return at[low] if low == high else (high - x) * at[low] + (x - low) * at[high]

    return [between(x) for x in positions]


SUMMARY_COLUMNS = ["contagem", "media", "desvio", "minimo", "q1", "mediana", "q3", "maximo"]


def describe_column(df: DataFrame, col: str, digits: int = 1, weight: str | None = None) -> DataFrame:
    """Count, mean, sample standard deviation, minimum, exact interpolated
    quartiles and maximum of ``col`` in one row, rounded half to even.

    Quartiles come from ``exact_percentiles``. With ``weight`` each row stands
    for that many equal values; the spread is then computed in two passes
    around the mean.
    """
    c = F.col(col).cast("double")
    if weight is None:
        stats = df.agg(F.count(c).alias("contagem"), F.avg(c).alias("media"),
                       F.stddev_samp(c).alias("desvio"), F.min(c).alias("minimo"),
                       F.max(c).alias("maximo"))
    else:
        w = F.col(weight)
        rows = df.where(c.isNotNull())
        first = rows.agg(F.sum(w).alias("n"), F.sum(w * c).alias("s")).first()
        n = first["n"] or 0
        mean = first["s"] / n if n else None
        spread = F.sum(w * F.pow(c - F.lit(mean), 2)) if n else F.lit(None)
        stats = rows.agg(
            F.coalesce(F.sum(w), F.lit(0)).cast("bigint").alias("contagem"),
            F.lit(mean).cast("double").alias("media"),
            F.sqrt(spread / F.lit(n - 1 if n > 1 else None)).alias("desvio"),
            F.min(c).alias("minimo"), F.max(c).alias("maximo"))
    quartiles = [F.lit(x).cast("double") for x in exact_percentiles(df, col, [0.25, 0.5, 0.75], weight)]

    def r(x: Column) -> Column:
        return round_half_even(x, digits)

    return stats.select(
        "contagem", r(F.col("media")).alias("media"),
        r(F.when(F.col("contagem") > 1, F.col("desvio"))).alias("desvio"),
        r(F.col("minimo")).alias("minimo"), r(quartiles[0]).alias("q1"),
        r(quartiles[1]).alias("mediana"), r(quartiles[2]).alias("q3"),
        r(F.col("maximo")).alias("maximo"))


def count_rows(tables: dict, names=None, count_col: str = "linhas", empty_col: str = "vazia",
               name_col: str = "tabela") -> DataFrame:
    """One row per table: its name, row count and whether it is empty.
    Absent tables are skipped."""
    parts = []
    for name in (names or list(tables)):
        df = tables.get(name)
        if df is None:
            continue
        parts.append(df.agg(F.count(F.lit(1)).alias(count_col))
                     .select(F.lit(name).alias(name_col), F.col(count_col)))
    if not parts:
        raise ValueError("no table to count")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn(empty_col, F.col(count_col) == 0)
