"""Prepare a training corpus: filter, deduplicate, mix and tokenize documents.

Every stage takes the documents that the one before it kept, and is written as a table
before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.bpe import decoder, encoder, read_ranks
from linkrank.llm.jaccard import keep_first_of_groups
from linkrank.llm.mixing import mix_sources
from linkrank.llm.passages import remove_repeats
from linkrank.llm.quality import keep_good
from linkrank.llm.shared import read_table, saved


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return keep_good(docs, read_table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return keep_first_of_groups(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one holds."""
    return remove_repeats(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them."""
    return mix_sources(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoded = docs.select("doc_id", "lang", "source", "text", encoder(ranks)("text").alias("token_ids"))
    text = F.coalesce("text", F.lit("")).cast("binary")
    return encoded.select(
        "doc_id",
        "lang",
        "source",
        F.size("token_ids").alias("n_tokens"),
        (decoder(ranks)("token_ids") == text).alias("decodes"),
        "token_ids",
    )


STAGES = [
    ("quality classifier", drop_low_quality),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("substring dedup", cut_repeated_passages),
    ("mixing sources to target weights", mix_to_weights),
    ("byte-level BPE encoding and decoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
