"""From raw documents to packed training sequences.

``STAGES`` names the steps in order. Each takes ``(spark, docs, folder)`` and
works on all documents that the one before kept; all but the last return the
columns of the documents table. ``run`` applies them to the documents of a
folder and stores what each returns for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citelens.llm import lines, near_duplicates, packing, quality, secrets
from citelens.llm.storage import stored
from citelens.llm.vocabulary import read_vocabulary


def with_row(docs: DataFrame) -> DataFrame:
    """Name each row by its id and text, so that rows without an id or with a
    repeated one are told apart; equal rows are judged alike."""
    return docs.withColumn("_row", F.xxhash64("doc_id", "text"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    rows = with_row(docs)
    measured = quality.measures(rows, read_vocabulary("piece_bpe_32k.model"), key="_row")
    rejected = quality.judged(stored(measured, "quality")).where("not kept").select("_row").distinct()
    return rows.join(rejected, "_row", "left_anti").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that occur earlier in the corpus, and documents that have
    no other lines."""
    kept = lines.remove_repeated_lines(docs).where(F.trim(F.translate("text", "\n\t\r", "")) != "")
    return kept.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate class."""
    surplus = near_duplicates.near_duplicate_classes(docs).where("class_id != doc_id").select("doc_id").distinct()
    return docs.join(surplus, "doc_id", "left_anti").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts by a mask."""
    rows = with_row(docs)
    found = secrets.find_secrets(rows, F.col("source"), F.col("doc_id"), key="_row")
    spans = found.where(F.size("spans") > 0).dropDuplicates(["_row"]).withColumnRenamed("spans", "_spans")
    masked = rows.join(spans, "_row", "left").withColumn(
        "text", F.when(F.col("_spans").isNull(), F.col("text")).otherwise(secrets.masked(F.col("text"), F.col("_spans")))
    )
    return masked.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, packed into training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("secret scan", mask_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed training sequences of a folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
