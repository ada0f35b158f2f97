"""The corpus operators applied to the tables of a folder.

Each function takes ``(spark, folder)`` and returns a whole table's result
with the operators' standard parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citelens.llm import (
    bpe, languages, lexical, licences, lines, near_duplicates, neighbours, packing, quality, secrets, simhash, whitening,
)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def document_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Number of BPE tokens and digests of ids and decoded text per document."""
    return bpe.encoding_digests(documents(spark, folder))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document with its training sequence and place."""
    return packing.packing_digests(documents(spark, folder))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, a third of them held out."""
    return languages.identify_held_out(documents(spark, folder))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts, tokeniser fertility and verdict of every document."""
    return quality.quality_report(documents(spark, folder))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, with widely copied examples told apart."""
    return secrets.secret_report(documents(spark, folder))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return neighbours.nearest(vectors, F.col("vec_id") % 50 == 0)


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Every paragraph of the documents that holds a licence notice."""
    return licences.find_licences(documents(spark, folder))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without lines that occur earlier in the corpus."""
    found = lines.remove_repeated_lines(documents(spark, folder))
    return found.select("doc_id", "text", "n_lines", "n_removed")


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates.near_duplicate_classes(documents(spark, folder))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return lexical.rank_documents(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of every document and its near-duplicate class."""
    return simhash.simhash_classes(documents(spark, folder))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The first eight whitened components of every vector. A ``deviation``
    that no long can hold is null."""
    found = whitening.whiten(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))
