"""Scans of the landed inputs (Parquet, CSV, JSON Lines).

Each landed table is one Parquet dataset named ``<table>.parquet`` under a raw
folder. Reports are read with an explicit all-string schema so that dirty
text is typed by the cleaning operators, never by inference.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.schemas import RAW_SCHEMAS, SIGHTING_REPORTS
from skyledger.sources.csv_records import scan_csv


def raw_path(raw_dir: str, table: str) -> str:
    return f"{raw_dir.rstrip('/')}/{table}.parquet"


def read_raw(spark: SparkSession, raw_dir: str, table: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    reader = spark.read
    schema = RAW_SCHEMAS.get(table)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(raw_path(raw_dir, table))


def scan_parquet(spark: SparkSession, path: str, columns=None, view: str | None = None) -> DataFrame:
    """Read Parquet, optionally only some columns, optionally as a temp view."""
    df = spark.read.parquet(path)
    if columns:
        df = df.select(*columns)
    if view:
        df.createOrReplaceTempView(view)
    return df


# Headers of the report export that differ from the landed column names.
EXPORT_HEADERS = {"duration_seconds": "duration (seconds)", "duration_hours_min": "duration (hours/min)",
                  "date_posted": "date posted", "longitude": "longitude "}


def read_report_export(spark: SparkSession, path: str, encoding: str = "latin-1") -> DataFrame:
    """The report export, a headed CSV file, as landed report lines.

    ``line_no`` is the record's position in the file, from 1. Columns that
    the export lacks are NULL.
    """
    records = scan_csv(spark, path, encoding, number="line_no")
    headers = {f.name: EXPORT_HEADERS.get(f.name, f.name) for f in SIGHTING_REPORTS}
    return records.select(*[
        (F.col(f"`{headers[f.name]}`") if headers[f.name] in records.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in SIGHTING_REPORTS])


def scan_jsonl(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read JSON Lines with a declared schema; malformed lines land in
    ``_corrupt_record``."""
    from pyspark.sql.types import StringType, StructField, StructType

    full = StructType(list(schema.fields) + [StructField("_corrupt_record", StringType())])
    return (spark.read.schema(full).option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", "_corrupt_record").json(path))


def write_parquet(df: DataFrame, path: str) -> None:
    """Save a stage as Parquet, replacing the previous output at ``path``."""
    df.write.mode("overwrite").parquet(path)
