"""The warehouse over all report sources: both deliveries of the report export
and the complementary reports, each sighting's report counted once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger import schemas, vocab
from skyledger.plans.dimensions import CALENDAR_END, CALENDAR_START, PLACE
from skyledger.plans.ingest import parse_extra_reports, stage_extra_reports
from skyledger.plans.matching import link_complementary, timed_reports
from skyledger.plans.warehouse import Warehouse, build_star, create_star_schema
from skyledger.session import materialize
from skyledger.sources.raw import read_raw

MAIN, EXTRA = vocab.SOURCES[:2]
#: Where a line can end, the first that applies.
ENDS = ["sem_data", "ja_relatada", "fora_do_calendario", "local_incompleto", "fato"]


def latest_lines(first: DataFrame, later: DataFrame) -> DataFrame:
    """Lines of two deliveries; where both have a number, the later version."""
    return first.join(later.select("line_no").distinct(), "line_no", "left_anti").unionByName(later)


def refresh_all_sources(spark: SparkSession, raw_dir: str, database: str, root: str) -> DataFrame:
    """Rebuild staging, dimensions and fact from all sources, and account for every line.

    Complementary reports that match a main report are left out of staging.
    Returns (fonte, destino, linhas, linhas_fato): how many lines of each source
    end where, and how many fact rows those have (more than lines where a
    month has two page-view counts).
    """
    create_star_schema(spark, database, root)
    wh = Warehouse(spark, database, root)
    wh.empty(schemas.FACT)

    lines = latest_lines(read_raw(spark, raw_dir, "sighting_reports"), read_raw(spark, raw_dir, "report_updates"))
    main = materialize(timed_reports(lines))
    extra_lines = read_raw(spark, raw_dir, "extra_report_lines")
    parsed = materialize(parse_extra_reports(extra_lines)[0])
    links = materialize(link_complementary(main, parsed).select(F.col("linha_extra").alias("line_no")))
    extra = stage_extra_reports(parsed, EXTRA).join(links, "line_no", "left_anti")
    wh.replace("staging", schemas.conform(main, schemas.STAGING).unionByName(schemas.conform(extra, schemas.STAGING)))

    # Both sources number their lines from 1; complementary lines stand behind the main ones.
    staging = wh["staging"]
    behind = (main.agg(F.max("line_no")).first()[0] or 0) + 1
    build_star(wh, staging.withColumn("line_no", F.col("line_no") + F.when(F.col("fonte") == EXTRA, behind).otherwise(0)), raw_dir)

    inside = F.col("data_completa").between(F.lit(CALENDAR_START).cast("timestamp_ntz"), F.lit(CALENDAR_END).cast("timestamp_ntz"))
    complete = F.concat(*PLACE).isNotNull()
    staged = staging.groupBy("fonte", F.when(~inside, ENDS[2]).when(~complete, ENDS[3]).otherwise(ENDS[4]).alias("destino")).count()
    found = {(r.fonte, r.destino): r["count"] for r in staged.collect()}
    found[EXTRA, "ja_relatada"] = links.count()
    for source, all_lines in ((MAIN, lines), (EXTRA, extra_lines)):
        total = all_lines.agg(F.count_distinct("line_no")).first()[0]
        found[source, "sem_data"] = total - sum(n for (fonte, _), n in found.items() if fonte == source)
    facts = dict(map(tuple, wh[schemas.FACT].groupBy("sk_fonte").count().join(wh["dim_fonte"], "sk_fonte").select(
        "nome_fonte", "count").collect()))
    return spark.createDataFrame(
        [(source, end, found.get((source, end), 0), facts.get(source, 0) if end == "fato" else 0) for source in (MAIN, EXTRA) for end in ENDS],
        "fonte string, destino string, linhas bigint, linhas_fato bigint")
