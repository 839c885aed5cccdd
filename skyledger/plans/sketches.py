"""Approximate and sampled views of staging, and duplicate detection.

The estimates use Spark's mergeable sketches (HyperLogLog++ for distinct
counts, Greenwald-Khanna for quantiles), so each task keeps a fixed-size
summary regardless of how many rows it reads.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PLACE = ["cidade", "estado", "pais"]
QUANTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def approx_distinct_places_by_year(staging: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct places per sighting year (relative standard
    deviation ``rsd``); a NULL part of a place counts as a value."""
    place = F.struct(*PLACE)
    return staging.groupBy(F.year("data_completa").alias("ano")).agg(
        F.greatest(F.lit(1), F.approx_count_distinct(place, rsd)).cast("bigint").alias("lugares_estimados"))


def approx_duration_quantiles(staging: DataFrame, probabilities=QUANTILES, accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of durations; the rank error is at most
    1/``accuracy``. One row per probability, none without durations."""
    probs = [float(p) for p in probabilities]
    est = staging.agg(F.percentile_approx("duracao_segundos", probs, accuracy).alias("v"))
    zipped = F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("v").alias("valor"))
    return (est.where(F.col("v").isNotNull()).select(F.explode(zipped).alias("z"))
            .select(F.col("z.p").alias("p"), F.col("z.valor").alias("valor")))


def frequent_places(staging: DataFrame, share: float = 0.01) -> DataFrame:
    """Places holding at least ``share`` of staged rows, with their counts.

    Counts are exact: a grouped count keeps one small row per place per
    task and spills when needed, which already bounds memory. The row total
    is one scalar aggregate.
    """
    per_place = staging.groupBy(*PLACE).agg(F.count(F.lit(1)).alias("qtd_estimada"))
    total = staging.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    return per_place.where(F.col("qtd_estimada") >= F.lit(share * total))


def sample_rows(df: DataFrame, fraction: float = 0.01, seed: int = 42, key: str = "line_no") -> DataFrame:
    """Bernoulli sample: each row kept independently with ``fraction``, by a
    hash of ``key`` and ``seed``, so the same rows are kept however the input
    is split into files and tasks."""
    draw = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(1 << 30))
    return df.where(draw < F.lit(int(fraction * (1 << 30))))


def content_duplicates(staging: DataFrame) -> DataFrame:
    """Groups of two or more staged rows with the same time, place, shape and
    duration (NULLs equal), with their size and first line."""
    keys = ["data_completa", *PLACE, "shape", "duracao_segundos"]
    agg = staging.groupBy(*keys).agg(F.count(F.lit(1)).alias("linhas"), F.min("line_no").alias("primeira_linha"))
    return agg.where(F.col("linhas") >= 2)
