"""Labelled examples for the text classifiers, and their held-out fold."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def fold(doc_id: str = "doc_id") -> Column:
    """Fold 0 to 4 of a document, by the CRC-32 of its id's digits; fold 0 is held out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS, F.lit(1))


def training_examples(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """(text, label) of labelled documents outside the held-out fold.

    About ``most`` of them are taken when there are more, chosen by a hash of
    ``doc_id``, so that one task can hold them; the rows are returned in one
    partition. Rows with a null id or label are left out.
    """
    known = labels.select(F.col("doc_id"), F.col(label).cast("int").alias("label")).where(
        F.col("doc_id").isNotNull() & F.col("label").isNotNull() & (fold() != 0)).dropDuplicates(["doc_id"])
    share = min(1.0, most / max(1, known.count()))
    known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    return docs.select("doc_id", "text").join(known, "doc_id").repartition(1).sortWithinPartitions("doc_id").select(
        "text", "label")
