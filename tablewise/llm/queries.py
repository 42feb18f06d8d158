"""The text jobs over a folder of tables, each taking (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.llm import byte_pairs, chats, decontaminate, infill, licenses, near_duplicates, passages, quality, scoring, shards, token_counts, urls
from tablewise.session import load_table

URL_RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block")]
LICENSE_PHRASES = [licenses.Template("mit", "under the mit license"), licenses.Template("apache-2", "apache license version 2"),
                   licenses.Template("cc-by-nc", "cc by nc")]


def tokenizer_file(name: str) -> str:
    """A file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document under the pieces of a public vocabulary."""
    return token_counts.count_tokens(load_table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, each of at most 32 MiB of text."""
    return shards.assign_shards(load_table(spark, data_dir, "documents"))


def render_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training text of every logged conversation that no longer one continues."""
    return chats.render_conversations(load_table(spark, data_dir, "conversations"))


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to allow or block every page's address."""
    return urls.judge_urls(load_table(spark, data_dir, "pages"), URL_RULES)


def remove_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses when strings of 400 bytes that repeat anywhere are removed, and the text that is left."""
    return passages.remove_repeated_passages(load_table(spark, data_dir, "documents"))


def find_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that each document contains, by windows of ten words."""
    found = decontaminate.contamination(load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    coded = byte_pairs.decode_tokens(byte_pairs.encode_texts(load_table(spark, data_dir, "documents"), ranks), ranks)
    ids = F.array_join(F.col("tokens").cast("array<string>"), ",")
    return coded.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def link_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates of every document; the one with the smallest id is kept."""
    linked = near_duplicates.link_near_duplicates(load_table(spark, data_dir, "documents"))
    return linked.select("doc_id", "n_shingles", F.col("component").alias("component_id"), (F.col("doc_id") == F.col("component")).alias("kept"))


def judge_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality.judge_quality(load_table(spark, data_dir, "documents"))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of every document; a fifth of them, by a checksum of the id, is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return scoring.score_texts(load_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"), held_out)


def make_infill_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle example, with digests of the example and of the text rebuilt from it."""
    made = infill.infill_examples(load_table(spark, data_dir, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(infill.restored_text(), 256).alias("restored_sha256"))


def find_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in every document: places of the phrases that name a license outright, and all licenses found."""
    scanned = licenses.scan_licenses(load_table(spark, data_dir, "documents"), LICENSE_PHRASES + licenses.NOTICES)
    named = F.filter("notices", lambda n: n["template"] < len(LICENSE_PHRASES))
    listed = lambda notices: F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda n: n["label"]))), ",")
    return scanned.withColumn("named", named).select(
        "doc_id", "n_words", F.size("named").cast("long").alias("n_base"), F.array_min("named.start").cast("long").alias("first_word"),
        F.array_max("named.start").cast("long").alias("last_word"),
        listed("named").alias("base_labels"), listed("notices").alias("labels"), F.coalesce(F.array_max("notices.share"), F.lit(0.0)).alias("score"))
