"""From raw documents to packed training sequences.

Each stage takes the documents its predecessor kept, written as Parquet, and all
but the last return documents with the same columns.  ``run`` applies them to the
documents below ``sf_dir``; labels and benchmark are read from there too.  Rows
without a doc_id can't be told apart and are never removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import decontamination, packing, quality_classifier, secret_scan, simhash
from shoplens.llm.encoding import vocabulary
from shoplens.llm.storage import stored
from shoplens.sources.tables import read


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose id is not among the rejected ones."""
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop what the quality classifier, trained on the labelled documents, takes for poor text."""
    described = stored(quality_classifier.document_statistics(docs), "statistics")
    labels = read(spark, sf_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality_classifier.fit(described.join(labels, "doc_id"))
    return without(docs, quality_classifier.score(described, model).where("predicted = 0"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near copies."""
    classes = simhash.near_duplicates(docs, shingle_words=4, distance=4)
    return without(docs, classes.where("doc_id != component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return without(docs, decontamination.contamination(docs, read(spark, sf_dir, "benchmark")).where("contaminated"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts; every document stays."""
    clean = secret_scan.masked(docs, secret_scan.scan(docs))
    return clean.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else clean


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut and pack all documents into sequences of 2048 tokens."""
    return packing.pack(docs, vocabulary("byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("secret scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in turn; returns the place of every kept piece of text."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
