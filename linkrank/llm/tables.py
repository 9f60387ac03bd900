"""One function per table query: each applies an operator to a whole table of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.anomalies import judge_documents
from linkrank.llm.bpe import decoder, encoder, read_ranks
from linkrank.llm.clusters import cluster_vectors
from linkrank.llm.jaccard import group_duplicates
from linkrank.llm.lines import remove_common_lines
from linkrank.llm.mixing import plan_mix
from linkrank.llm.passages import mark_repeats
from linkrank.llm.quality import score_quality
from linkrank.llm.shared import read_table
from linkrank.llm.sharding import shard_documents
from linkrank.llm.substrings import remove_repeated_strings
from linkrank.llm.warc import archive_pages, archived_pages
from linkrank.llm.whitening import whiten
from linkrank.sources.fs import new_scratch_dir


def repeated_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What exact substring dedup leaves of each document, as counts and a digest."""
    cut = remove_repeated_strings(read_table(spark, sf_dir, "documents"))
    return cut.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def anomalous_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rule counts of each document, and whether the isolation forest keeps it."""
    return judge_documents(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of each document by the votes of similar labelled ones."""
    return score_quality(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate group of each document."""
    groups = group_duplicates(read_table(spark, sf_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that the mix takes from each document."""
    plan = plan_mix(read_table(spark, sf_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document without the passages that an earlier one holds, and where they stood."""
    marked = mark_repeats(read_table(spark, sf_dir, "documents"))
    return marked.select(
        "doc_id",
        "chars_before",
        (F.col("chars_before") - F.length("text")).alias("chars_removed"),
        "removed_spans",
        "text",
    )


def page_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages as WARC files, and list the archive from its headers."""
    path = new_scratch_dir(spark, "warc")
    archive_pages(read_table(spark, sf_dir, "pages"), path)
    return archived_pages(spark, path)


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shard and slot of each document; the shards' row counts are at most one apart."""
    return shard_documents(read_table(spark, sf_dir, "documents"), level="rows").select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_tokens(spark: SparkSession, sf_dir: str, rank_file: str | None = None) -> DataFrame:
    """Digests of each document's token ids and of the bytes that they decode to."""
    ranks = read_ranks(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    ids = read_table(spark, sf_dir, "documents").select("doc_id", encoder(ranks)("text").alias("ids"))
    return ids.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(decoder(ranks)("ids"), 256).alias("decoded_sha256"),
    )


def common_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each document keeps when lines that many documents share are cut, as counts and a digest."""
    cut = remove_common_lines(read_table(spark, sf_dir, "documents"))
    kept = F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    return cut.select("doc_id", F.col("lines_before").alias("n_lines"), F.col("lines_dropped").alias("n_dropped"), kept)


def vector_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster of each embedding, with its distance and the inertia."""
    return cluster_vectors(read_table(spark, sf_dir, "embeddings"))


def whitened_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place of each embedding along the main components, whitened."""
    return whiten(read_table(spark, sf_dir, "embeddings"))
