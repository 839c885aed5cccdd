"""Prepare a training corpus from the documents of a folder, stage by stage.

Every stage is a function of (spark, docs, folder) and works on all that the
stage before kept. ``run`` writes each stage's result as Parquet to the
session's checkpoint folder and reads it again, so a lost executor never
repeats an earlier stage.

Texts may be null or empty: they are neither toxic nor copies, lose nothing,
and end with no tokens. Repeated rows of one ``doc_id`` are kept or dropped
together. An empty table gives an empty result at every stage.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import bpe, jaccard_join, jobs, mixing, repeats, toxicity
from skyledger.session import checkpoint_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are not toxic. The classifier learns from the folder's labels."""
    weights = toxicity.learn_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    columns = docs.columns
    return toxicity.score_toxicity(docs, weights).where("score < 0.5").select(*columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, that with the smallest id, of every group that shares 0.8 of its five-word shingles."""
    groups = jaccard_join.jaccard_groups(docs, percent=80, size=5)
    later = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(later, "doc_id", "left_anti")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of 50 words or more that stand earlier; emptied documents go."""
    kept = repeats.remove_repeats(docs, window=50, tidy=False)
    return kept.where("n_removed = 0 or text <> ''").withColumn("n_chars", F.char_length("text").cast("long")).select(
        *docs.columns)


def mix_domains(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the training mix needs them.

    The mix is made large enough that no language has to lose documents:
    scarce languages come more than once, and only text of low quality is
    thinned out.
    """
    labelled = jobs.labelled_domains(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return mixing.draw(docs, mixing.fit_rates(docs, labelled, jobs.MIX, thin=["low_quality"]))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, as four little-endian bytes each."""
    return bpe.encode(docs, jobs.tokenizer_path()).select("doc_id", "source", "lang", "ids", "n_tokens")


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", drop_repeated_passages),
    ("mixing", mix_domains),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; returns the last one's result."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    place = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{place}/{number}")
        docs = spark.read.parquet(f"{place}/{number}")
    return docs
