"""The stages from raw documents to packed sequences, and the columns of the text queries."""

from __future__ import annotations

import re
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shoplens.llm import queries
from shoplens.session import new_run_dir

WORDS = "the quick brown fox jumps over a lazy dog while seven kind wizards vex jolly daft quails in hazy moonlight".split()


def prose(seed: int, words: int = 60) -> str:
    """Made-up text; different seeds share no run of words."""
    return " ".join(f"{WORDS[(seed * 7 + i * (seed + 1)) % len(WORDS)]}{seed}x{i}" for i in range(words))


@pytest.fixture(scope="module")
def root(spark):
    """A made-up benchmark of one passage."""
    folder = new_run_dir(spark, "benchmark")
    spark.createDataFrame([("item", prose(9, 30)), ("none", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def documents(spark, texts):
    return spark.createDataFrame(texts, "doc_id long, text string").withColumn("n_chars", F.length("text").cast("bigint")).withColumn(
        "component_id", F.lit("kept"))


def test_one_of_each_group_of_copies_stays(spark, root):
    docs = documents(spark, [(5, prose(1)), (3, prose(1).upper()), (4, prose(2)), (None, prose(1)), (8, None), (9, "")])
    kept = corpus_pipeline.drop_near_copies(spark, docs, root)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {3, 4, 8, None}


def test_benchmark_passages_go_and_clean_texts_stay(spark, root):
    docs = documents(spark, [(1, f"{prose(1)} {prose(9, 30).upper()} {prose(2)}"), (2, prose(3)), (3, None), (None, prose(4))])
    kept = corpus_pipeline.drop_contaminated(spark, docs, root)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {2, 3, None}


def test_secrets_are_masked_in_every_row(spark, root):
    # The credentials are made up for this test.
    secret = "x password=aB3xY9qLmN27pQrS81tu y"
    texts = [(None, f"{secret} one"), (None, "nothing here"), (7, f"{secret} two"), (7, "other text of the same id"), (8, None)]
    docs = documents(spark, texts + [(100 + i, f"card 1234567890123456{i:04d} of file report_2024_final_{i:06d}") for i in range(40)])
    got = corpus_pipeline.mask_secrets(spark, docs, root)
    assert got.columns == docs.columns and got.count() == docs.count()
    assert not got.where("text LIKE '%aB3xY9%'").count() and got.where("text LIKE '%password=[secret] y%'").count() == 2
    assert got.where("n_chars != length(text)").isEmpty()


def test_the_whole_pipeline_packs_what_it_keeps(spark, sf001):
    rows = corpus_pipeline.run(spark, sf001).collect()
    tokens: dict = {}
    for r in rows:
        tokens.setdefault((r["doc_id"], r["doc_tokens"]), []).append((r["start"], r["length"]))
    assert len(tokens) == len({doc_id for doc_id, _ in tokens}) > 100
    for (_, size), pieces in tokens.items():
        at = 0
        for start, length in sorted(pieces):
            assert start == at
            at += length
        assert at == size


def test_held_out_ids_and_fingerprints(spark, sf001):
    ids = spark.range(1000).select("id", queries.held_out("id").alias("held_out")).collect()
    assert all(r["held_out"] == (zlib.crc32(str(r["id"]).encode()) % 5 == 0) for r in ids)
    found = queries.near_duplicate_documents(spark, sf001).collect()
    assert found and all(re.fullmatch("[0-9a-f]{16}", r["fingerprint"]) for r in found)
    assert all(r["component_id"] <= r["doc_id"] for r in found)
