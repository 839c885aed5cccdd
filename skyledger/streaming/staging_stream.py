"""Continuous staging of report lines as files land in a folder.

The same typing and cleaning as the batch job runs on each micro-batch.
Re-delivered lines are dropped by streaming de-duplication on ``line_no``:
its state keeps every key seen, with no watermark, because a line may be
re-delivered or arrive late at any time and must still be staged once.
The Parquet sink and the checkpoint make each batch land exactly once, and
a restarted query resumes from the checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger import schemas
from skyledger.functions.dates import parse_us_date
from skyledger.plans.staging import type_reports


def _with_state_on_disk(spark: SparkSession) -> SparkSession:
    """A session whose streams keep their state in RocksDB: these streams
    remember every line number, which outgrows an executor's memory."""
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.stateStore.providerClass",
                     "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    return session


def report_line_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None,
                       glob: str = "*.parquet") -> DataFrame:
    """Report lines landing as Parquet files under ``landing_dir``."""
    reader = spark.readStream.schema(schemas.SIGHTING_REPORTS).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def staged_stream(lines: DataFrame) -> DataFrame:
    """Staging rows of a line stream, each ``line_no`` once."""
    typed = type_reports(lines.dropDuplicates(["line_no"]))
    return schemas.conform(typed.where(F.col("data_completa").isNotNull()), schemas.STAGING)


def start_staging_stream(spark: SparkSession, landing_dir: str, sink_dir: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, available_now: bool = True,
                         processing_time: str | None = None) -> StreamingQuery:
    """Start the staging stream into a Parquet sink.

    ``available_now`` processes what has landed (in as many micro-batches
    as ``max_files_per_trigger`` implies) and stops; otherwise the query
    runs every ``processing_time``.
    """
    staged = staged_stream(report_line_stream(_with_state_on_disk(spark), landing_dir, max_files_per_trigger))
    writer = (staged.writeStream.format("parquet").option("path", sink_dir)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()


def posting_day_counts(lines: DataFrame) -> DataFrame:
    """Running count of distinct lines per posting day (M/d/yyyy)."""
    distinct = lines.dropDuplicates(["line_no"])
    days = distinct.select(parse_us_date(F.col("date_posted")).alias("data_postagem")).where(
        F.col("data_postagem").isNotNull())
    return days.groupBy("data_postagem").agg(F.count(F.lit(1)).alias("qtd"))


def start_posting_day_counts(spark: SparkSession, landing_dir: str, sink_dir: str, checkpoint: str,
                             max_files_per_trigger: int | None = None,
                             available_now: bool = True) -> StreamingQuery:
    """Keep per-day counts up to date in ``sink_dir``.

    The aggregation runs in update mode: each micro-batch emits the days
    whose count changed, with their new totals, appended under
    ``sink_dir/batch_id=<n>``. A replayed batch writes the same rows again,
    so ``read_posting_day_counts`` (latest batch per day) stays exact.
    """
    counts = posting_day_counts(report_line_stream(_with_state_on_disk(spark), landing_dir, max_files_per_trigger))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").partitionBy("batch_id").parquet(sink_dir)

    writer = (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(write_batch))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_posting_day_counts(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Current counts: each day's total from the latest batch that updated it."""
    updates = spark.read.parquet(sink_dir)
    latest = updates.groupBy("data_postagem").agg(F.max_by("qtd", "batch_id").alias("qtd"))
    return latest.select("data_postagem", F.col("qtd").cast("bigint").alias("qtd"))
