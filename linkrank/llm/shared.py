"""Helpers that several corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.sources.fs import new_scratch_dir

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
ROWS_PER_BATCH = 1000
WHITE_SPACE = b" \t\n\x0b\x0c\r"


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    This cuts the lineage at a table that survives lost executors, and keeps
    costly columns from being computed again by every later use.
    """
    return saved_at(df, purpose)[0]


def saved_at(df: DataFrame, purpose: str) -> tuple[DataFrame, str]:
    """Like ``saved``, with the new folder's path, so that the caller can delete it."""
    spark = df.sparkSession
    path = new_scratch_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path), path


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """A table of the folder. Python workers of the session get few rows at a time, since rows hold whole texts."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_PER_BATCH)
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def lowest_hashes(rows: DataFrame, key: str, count: int, sample: int, *ties: str) -> DataFrame:
    """A sample of ``rows``, the same for the same rows: those with the ``sample`` lowest hashes of ``key``.

    ``count`` is the number of rows. Hashes that can't be among the lowest are dropped
    where the rows lie, so that all partitions together send little more than the sample.
    """
    share = min(1.0, 1.5 * sample / max(count, 1))
    highest = min(int(share * 2**64), 2**64 - 1) - 2**63
    return rows.where(F.xxhash64(key) <= highest).orderBy(F.xxhash64(key), *ties).limit(sample)


def text_key(text: Column) -> Column:
    """Tells rows apart that share an id, or have none, but differ in text."""
    return F.xxhash64(text)


def rows_of(docs: DataFrame, decisions: DataFrame, *extra: str) -> DataFrame:
    """The documents that ``decisions`` (doc_id, text_key, ``extra``) names, once each.

    Ids may be null or repeated: a document is told by its id and text. All
    columns of ``docs`` stay, whatever their names; ``extra`` columns follow.
    """
    wanted = decisions.select(
        F.col("doc_id").alias("__wanted_id"), F.col("text_key").alias("__wanted_text"), *extra
    )
    keyed = docs.withColumn("__text_key", text_key(F.col("text")))
    same = keyed["doc_id"].eqNullSafe(wanted["__wanted_id"]) & (keyed["__text_key"] == wanted["__wanted_text"])
    return keyed.join(wanted, same).dropDuplicates(["doc_id", "__text_key"]).select(*docs.columns, *extra)
