"""The corpus operators over the tables of a folder, with their usual settings.

Each job is a function of (spark, folder); the folder holds ``documents``,
``labels``, ``embeddings`` and ``pages`` as ``<table>.parquet``. Tokenizer
files are looked up in the folder that ``TOKENIZER_DIR`` names.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import (backoff_lm, bpe, centroids, embedding_links, fingerprints, jaccard_join, merkle, mixing,
                           page_text, quality, repeats, shards, toxicity)
from skyledger.llm.examples import fold

#: Shares of the training mix by domain: good text of each language, and text of low quality in any.
MIX = {"en": 0.50, "de": 0.15, "fr": 0.15, "es": 0.15, "low_quality": 0.05}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings of equal label with a cosine of 0.98 or more: links and groups of each vector."""
    return embedding_links.link_embeddings(_table(spark, folder, "embeddings"), 0.98)


def article_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return page_text.extract_text(_table(spark, folder, "pages")).select("page_id", "url", "text", "n_chars")


def predictability(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model score of every document, by the rest of the corpus."""
    return backoff_lm.score_documents(_table(spark, folder, "documents"))


def tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of their decoded text."""
    encoded = bpe.encode(_table(spark, folder, "documents").select("doc_id", "text"), tokenizer_path())
    decoded = bpe.decode(encoded.select("doc_id", "n_tokens", "ids"), tokenizer_path())
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return jaccard_join.jaccard_groups(_table(spark, folder, "documents"), percent=90, size=3)


def _scored(scored: DataFrame, limit: float) -> DataFrame:
    return scored.select("doc_id", (fold() == 0).alias("held_out"), "score",
                         (F.col("score") >= limit).cast("int").alias("predicted"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    weights = toxicity.learn_toxicity(docs, _table(spark, folder, "labels"))
    return _scored(toxicity.score_toxicity(docs, weights), 0.5)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once passages that stand earlier in the corpus are gone."""
    kept = repeats.remove_repeats(_table(spark, folder, "documents").select("doc_id", "text"), window=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def labelled_domains(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, domain) of labelled documents: the language of good texts, ``low_quality`` for others."""
    domain = F.when(F.col("quality") == 1, F.col("lang")).when(F.col("quality") == 0, "low_quality")
    return docs.select("doc_id", "lang").join(labels.select("doc_id", "quality"), "doc_id").select(
        "doc_id", domain.alias("domain"))


def mix_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Rate of every document in a training mix with the weights ``MIX``."""
    docs = _table(spark, folder, "documents")
    return mixing.fit_rates(docs, labelled_domains(docs, _table(spark, folder, "labels")), MIX)


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, and how it responds to an edit of half the text."""
    return fingerprints.compare_with_edits(_table(spark, folder, "documents"))


def good_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    parameters = quality.learn_quality(docs, _table(spark, folder, "labels"))
    return _scored(quality.score_quality(docs, parameters), 0.3)


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle digests and proof of every document, and what the proofs say of a copy with changed lengths.

    In the copy, about a seventh of the documents claim one character more. Their proofs must fail, all others hold.
    """
    docs = _table(spark, folder, "documents")
    claimed = F.col("n_chars") + (F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(7)) == 0).cast("int")
    parts = ["doc_id", "source", "lang", "n_chars", "text"]
    copy = merkle.leaf_digest(*(claimed if c == "n_chars" else F.col(c) for c in parts))
    proved = merkle.prove_rows(docs.withColumn("copy", copy), parts, keep=["copy"])
    return proved.select(
        "doc_id", "leaf", "subroot", "root", merkle.proof_digest(F.col("proof")).alias("proof_sha256"),
        merkle.fold(F.col("copy"), F.col("proof")).alias("folded_root")).withColumn("verified", F.expr("folded_root = root"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and place of every document, in 16 shards of near equal size in bytes."""
    return shards.assign_shards(_table(spark, folder, "documents"), 16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every embedding after ten rounds of k-means with eight centroids."""
    found = centroids.cluster_vectors(_table(spark, folder, "embeddings"))
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                        F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))
