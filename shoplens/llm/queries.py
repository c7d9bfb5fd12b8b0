"""The text operators over stored tables: ``root`` holds documents.parquet, pages.parquet and the rest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import (
    alignment,
    decontamination,
    hard_negatives,
    html_extraction,
    nearest,
    packing,
    quality_classifier,
    quality_rules,
    secret_scan,
    simhash,
    token_counts,
    token_files,
    warc,
)
from shoplens.llm.encoding import vocabulary
from shoplens.llm.storage import stored
from shoplens.llm.vectors import finite
from shoplens.sources.tables import read


def edited_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of every document before and after contact details are masked."""
    return token_counts.counts_after_edits(read(spark, root, "documents"), vocabulary("byte_bpe_50k.json"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document lie in ten-word passages of benchmark items."""
    return decontamination.contamination(read(spark, root, "documents"), read(spark, root, "benchmark"))


def token_file_contents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place, length and checksum, read back from written token files."""
    files = token_files.write_tokens(read(spark, root, "documents"), vocabulary("word_bpe_49k.json"))
    return token_files.read_tokens(files)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its SimHash fingerprint and the class of near copies it belongs to."""
    found = simhash.near_duplicates(read(spark, root, "documents"), shingle_words=4, distance=4)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The place of every piece of every document in training sequences of 2048 tokens."""
    return packing.pack(read(spark, root, "documents"), vocabulary("byte_bpe_50k.json"))


def repetition_rules(spark: SparkSession, root: str) -> DataFrame:
    """Repetition within every document, and whether the rules keep it."""
    return quality_rules.repetition(read(spark, root, "documents"))


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of the ids, chosen by checksum, whose labels are never learnt from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """The probability that each document is of good quality, learnt from the labelled ones."""
    described = stored(quality_classifier.document_statistics(read(spark, root, "documents")), "statistics")
    labels = read(spark, root, "labels").where(~held_out()).select("doc_id", F.col("quality").alias("label"))
    scores = quality_classifier.score(described, quality_classifier.fit(described.join(labels, "doc_id")))
    return scores.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", "predicted")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page written to web archives, found through the capture index and read back."""
    pages = read(spark, root, "pages")
    captures = warc.write_archives(pages)
    found = warc.find_captures(pages, warc.write_index(captures))
    tasks = max(1, captures.select("archive").distinct().count())
    return warc.read_records(found, tasks).drop("payload")


def main_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article of every page as plain text."""
    return html_extraction.extract(read(spark, root, "pages"))


def found_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Every possible credential in the documents, scored; values are shortened to their first characters."""
    return secret_scan.scan(read(spark, root, "documents")).withColumn("value", F.concat(F.left("value", F.lit(6)), F.lit("...")))


def token_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece vocabulary line up in every document."""
    return alignment.alignment(read(spark, root, "documents"), vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model"))


def mined_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives of every hundredth embedding, on components in steps of 1/256.

    The label of every seventh embedding is moved on by one, so that labels don't follow the vectors alone.
    """
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    steps = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")).cast("double"))
    rows = read(spark, root, "embeddings").where(finite("embedding"))
    return hard_negatives.mine(rows.select("vec_id", moved.alias("label"), steps.alias("embedding")), "vec_id % 100 = 0")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest.neighbours(read(spark, root, "embeddings"), "vec_id % 20 = 0", k=20)
