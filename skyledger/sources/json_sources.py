"""Landed JSON payloads: page-view responses, paged launch lists and the
complementary JSON Lines reports. All are parsed with declared schemas."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from skyledger import schemas


def explode_pageviews(responses: DataFrame, keep_position: bool = False) -> DataFrame:
    """One row per returned monthly item of every successful response.

    Responses with a status other than 200 or a NULL/unparsable body give no
    rows. Columns: termo, idioma, ano_mes (first 6 characters of the item
    timestamp), pageviews (NULL when missing or not an integer), plataforma.
    ``keep_position`` adds fetch_id and the item's array position (__pos).
    """
    body = F.from_json(F.col("body"), schemas.PAGEVIEW_BODY)
    ok = responses.where((F.col("status") == 200) & F.col("body").isNotNull())
    items = ok.select("fetch_id", "termo", "idioma", F.posexplode(body["items"]).alias("__pos", "item"))
    out = items.select(
        "fetch_id", "__pos", "termo", "idioma",
        F.substring(F.col("item.timestamp"), 1, 6).alias("ano_mes"),
        F.col("item.views").alias("pageviews"),
        F.lit("wikipedia").alias("plataforma"))
    return out if keep_position else out.drop("fetch_id", "__pos")


def _flatten(schema: StructType, prefix: str = "") -> list:
    cols = []
    for f in schema.fields:
        name = f"{prefix}{f.name}"
        if isinstance(f.dataType, StructType):
            cols += _flatten(f.dataType, name + ".")
        else:
            cols.append(F.col(name).alias(name))
    return cols


def flatten_json_pages(pages: DataFrame, col: str = "body",
                       result_schema: StructType = schemas.LAUNCH_RESULT,
                       results_field: str = "results") -> DataFrame:
    """Concatenate the ``results`` arrays of landed API pages into one row per
    result, with nested objects flattened to dotted column names (arrays stay
    arrays). A page fetched twice with the same body counts once.
    """
    pages = pages.dropDuplicates([col])
    body = F.from_json(F.col(col), StructType().add(results_field, ArrayType(result_schema)))
    rows = pages.select(F.explode(body[results_field]).alias("r")).select("r.*")
    return rows.select(*_flatten(rows.schema))


def parse_json_lines(lines: DataFrame, schema: StructType = schemas.EXTRA_REPORT,
                     col: str = "json", key: str = "line_no") -> tuple[DataFrame, DataFrame]:
    """Parse one JSON object per line with a declared schema.

    Returns (parsed rows, quarantined lines). A line is quarantined when it
    is empty or not a JSON object; a missing key, JSON null or a value of the
    wrong type only nulls that field.
    """
    lines = lines.dropDuplicates([key])
    is_object = F.schema_of_variant(F.try_parse_json(F.col(col))).startswith("OBJECT")
    flagged = lines.withColumn("__ok", F.coalesce(is_object, F.lit(False)))
    good = flagged.where("__ok")
    parsed = good.select(key, F.from_json(F.col(col), schema, {"mode": "PERMISSIVE"}).alias("j")).select(key, "j.*")
    bad = flagged.where(~F.col("__ok")).select(key, col)
    return parsed, bad
