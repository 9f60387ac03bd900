"""Corpus operators: lines in, titles, links and page counts out.

A corpus is any DataFrame with a string column ``value`` holding one page per
line. Other columns (file, offset, ...) are carried along where noted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions import cut_title, has_title_tags, links_of, title_of

# The link-count table marks the row that counts non-empty lines with a null
# title and a null link.
def _no_title():
    return F.lit(None).cast("string")


def drop_empty_lines(corpus: DataFrame) -> DataFrame:
    """Remove zero-length lines; every other row and column is unchanged."""
    return corpus.where(F.length("value") > 0)


def count_pages(corpus: DataFrame) -> DataFrame:
    """One row ``n bigint``: the number of non-empty lines (the page count N).

    Repeated lines, blank titles and lines without tags all count. A global
    count is partially aggregated per task, so only one row per task moves.
    """
    return drop_empty_lines(corpus).agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def extract_titles(corpus: DataFrame) -> DataFrame:
    """``(title, value)`` for every non-empty line whose trimmed title is not blank.

    A non-empty line without ``<title>``...``</title>`` makes the query fail.
    """
    lines = drop_empty_lines(corpus).select(title_of("value").alias("title"), "value")
    return lines.where(F.col("title") != "")


def extract_links(corpus: DataFrame) -> DataFrame:
    """``(title, link)``: one row per link occurrence of every titled line."""
    lines = drop_empty_lines(corpus).select(title_of("value").alias("title"), "value")
    # A filter on the title would have its patterns run twice; no links do the same.
    links = F.when(F.col("title") == "", F.array().cast("array<string>")).otherwise(links_of("value"))
    return lines.select("title", F.explode(links).alias("link"))


def bad_lines(corpus: DataFrame) -> DataFrame:
    """Non-empty lines that would make ranking fail for lack of title tags.

    Tags match case-sensitively; a blank title between tags is fine.
    All columns are kept, so file and offset columns identify the line.
    """
    return corpus.where((F.length("value") > 0) & ~has_title_tags("value"))


def good_lines(corpus: DataFrame) -> DataFrame:
    """The complement of :func:`bad_lines` (empty lines included)."""
    return corpus.where((F.length("value") == 0) | has_title_tags("value"))


def spread_lines(corpus: DataFrame) -> DataFrame:
    """Spread the lines over all cores when the scan yields fewer partitions.

    Extraction is CPU-heavy per line. A large corpus scans into far more
    partitions than there are cores and is left as it is; a few large
    unsplittable files (one Parquet row group, one gzip file) would otherwise
    leave most cores idle, so their lines are redistributed round-robin.
    """
    if corpus.isStreaming:
        return corpus
    cores = corpus.sparkSession.sparkContext.defaultParallelism
    if corpus.rdd.getNumPartitions() >= cores:
        return corpus
    return corpus.repartition(cores)


def link_counts(corpus: DataFrame, with_titles: bool = False) -> DataFrame:
    """``(title, link, cnt)``: occurrences of each link per title, plus the page count.

    This is the one pass over the corpus that the ranking pipeline needs. Every
    non-empty line emits one marker row (null title and link) and one row per
    link of its titled page; the grouped count is partially aggregated before
    the shuffle, so a title or link that repeats across many lines costs at most
    one row per task. The marker group's ``cnt`` is the page count N.

    ``with_titles`` adds a row with a null link for every title, so that pages
    without links are known from the same pass.
    """
    lines = spread_lines(drop_empty_lines(corpus.select("value"))).select(
        title_of("value").alias("title"), "value"
    )
    marker = F.array(F.struct(_no_title().alias("title"), _no_title().alias("link")))
    if with_titles:
        named = F.array(F.struct("title", _no_title().alias("link")))
        marker = F.when(F.col("title") == "", marker).otherwise(F.concat(marker, named))
    links = F.when(F.col("title") == "", F.array().cast("array<string>")).otherwise(links_of("value"))
    pairs = F.concat(
        marker,
        F.transform(links, lambda l: F.struct(F.col("title").alias("title"), l.alias("link"))),
    )
    return (
        lines.select(F.explode(pairs).alias("p"))
        .select("p.title", "p.link")
        .groupBy("title", "link")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def page_count_of(link_counts_df: DataFrame) -> int:
    """The page count N held in a link-count table (0 for an empty corpus)."""
    row = link_counts_df.where(F.col("title").isNull()).agg(F.sum("cnt").alias("n")).first()
    return int(row["n"] or 0)


def links_only(link_counts_df: DataFrame) -> DataFrame:
    """The link rows of a link-count table, without the rows that mark the page count and titles."""
    return link_counts_df.where(F.col("link").isNotNull())


def titles_of(link_counts_df: DataFrame) -> DataFrame:
    """``(title)``: the distinct titles of a link-count table, cut at their first tab."""
    return link_counts_df.where(F.col("title").isNotNull()).select(cut_title("title").alias("title")).distinct()
