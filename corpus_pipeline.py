"""From raw documents to token ids: the corpus pipeline, stage by stage.

Each stage takes the documents that its predecessor kept and returns the documents it keeps, with the same
columns; the last returns token ids. Stages are written as Parquet, so a lost executor repeats part of one
stage at most. Document ids may be null or repeat, so the first stage gives every row a key of its own, and
all stages but the last match rows by it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.llm import byte_pairs, decontaminate, near_duplicates, passages, quality
from tablewise.llm.queries import tokenizer_file
from tablewise.session import load_table, materialize


#: Bytes from which a repeated passage goes: less than fifty words of most languages take.
PASSAGE = 240


def _only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    return docs.join(kept.select("row_key"), "row_key", "left_semi").select(*docs.columns)


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, each with its ``row_key``."""
    # Written first: a key made anew in each pass could fall on another row.
    docs = materialize(docs.withColumn("row_key", F.monotonically_increasing_id()), "keyed_documents")
    return _only(docs, quality.judge_quality(docs, "row_key").where("kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates; one without an id only if none has one."""
    groups = near_duplicates.link_near_duplicates(docs, "row_key").select("row_key", "component")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    first = docs.select("doc_id", "row_key").join(groups, "row_key").groupBy("component").agg(F.min_by("row_key", order).alias("row_key"))
    return _only(docs, first)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that repeat; ``n_chars`` follows the text."""
    others = docs.drop("text", "n_chars")
    cut = passages.remove_repeated_passages(docs, "row_key", length=PASSAGE).select("row_key", "text", F.char_length("text").cast("long").alias("n_chars"))
    return others.join(cut, "row_key").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no window of a benchmark item."""
    found = decontaminate.contamination(docs, load_table(spark, sf_dir, "benchmark"), "row_key")
    return _only(docs, found.where("not contaminated"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the text they decode to."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    coded = byte_pairs.decode_tokens(byte_pairs.encode_texts(docs, ranks), ranks)
    return coded.select("doc_id", "tokens", F.size("tokens").cast("long").alias("n_tokens"), F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("quality rules", keep_good_texts),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
