"""Reports on input files and rankings: what a ranking would fail on, its top pages and their backlinks,
links to missing pages and how to mend them, and what a new dump changes."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.functions import cut_title, has_title_tags, target_text
from linkrank.operators.corpus import count_pages, extract_titles, link_counts, titles_of
from linkrank.operators.graph import corpus_rank_graph, resolve
from linkrank.operators.spelling import near_titles
from linkrank.plans.pipeline import rank_corpus
from linkrank.sources.fs import new_scratch_dir, scratch_dir, stored
from linkrank.sources.text import input_files, path_below

#: Values are compared after rounding to so many decimals, so that rounding noise decides nothing.
DECIMALS = 9


def inspect_files(spark: SparkSession, paths: str | list[str], below: str = "") -> DataFrame:
    """What a ranking would read from each input file: ``(file, lines, pages, bad_lines)``.

    ``paths`` is as the ranking takes it; a file that two entries name is read and counted
    twice. ``lines`` counts all lines, ``pages`` those that aren't empty, and ``bad_lines``
    those without title tags, on which a ranking fails. Files without a line have zeros.
    ``file`` is the path without ``below``, where it begins so.
    """
    lines = spark.read.option("lineSep", "\n").text(input_files(spark, paths))
    filled = F.length("value") > 0
    counts = (
        lines.select(path_below(below).alias("file"), filled.alias("page"), (filled & ~has_title_tags("value")).alias("bad"))
        .groupBy("file")
        .agg(F.count("*").alias("lines"), F.count_if("page").alias("pages"), F.count_if("bad").alias("bad_lines"))
    )
    # A file without lines gives no rows, but it is in the listing that the scan starts from.
    names = spark.createDataFrame([(f,) for f in lines.inputFiles()], "path string").distinct().select(path_below(below, "path").alias("file"))
    return names.join(counts, "file", "left").na.fill(0)


def _ranked_edges(corpus: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ranks ``(title, rank)`` and links ``(target, links, sent)``, both saved.

    ``links`` counts a target over all pages, and ``sent`` is the rank that goes to it.
    """
    spark = corpus.sparkSession
    out = new_scratch_dir(spark, "report")
    ranked = rank_corpus(corpus)
    try:
        ranked.ranks.write.parquet(f"{out}/ranks")
        ranks = spark.read.parquet(f"{out}/ranks")
        graph = ranked.prepared.source
        unit = graph.vertices.where("deg > 0").join(ranks, "title")
        unit = unit.select(F.col("title").alias("src"), (F.col("rank") / F.col("deg")).alias("unit"))
        sent = F.sum(F.col("m") * F.col("unit")).alias("sent")
        links = graph.edges.join(unit, "src").groupBy(F.col("dst").alias("target"))
        links.agg(F.sum("m").alias("links"), sent).write.parquet(f"{out}/links")
        return ranks, spark.read.parquet(f"{out}/links")
    finally:
        ranked.release()


def _highest(value: str, name: str) -> list[Column]:
    return [F.round(value, DECIMALS).desc(), F.col(name).asc()]


def top_pages(corpus: DataFrame, top: int = 50) -> DataFrame:
    """The ``top`` highest pages in order: title, rank, in_links, and their share of all rank."""
    ranks, links = _ranked_edges(corpus)
    total = ranks.agg(F.sum("rank")).first()[0]
    chosen = ranks.orderBy(*_highest("rank", "title")).limit(top)
    return (
        chosen.join(links, F.col("title") == F.col("target"), "left")
        .select("title", "rank", F.coalesce("links", F.lit(0)).alias("in_links"), (F.col("rank") / total).alias("share"))
        .orderBy(*_highest("rank", "title"))
    )


def missing_pages(corpus: DataFrame) -> DataFrame:
    """Link targets that name no page, by the rank they lose: target, links, lost_rank.

    A page is named by its title without spaces and brackets, whether it has links or not.
    """
    _, links = _ranked_edges(corpus)
    pages = extract_titles(corpus.select("value")).select(F.translate(cut_title("title"), " []", "").alias("target"))
    missing = links.join(pages.distinct(), "target", "left_anti")
    return missing.select("target", "links", F.col("sent").alias("lost_rank")).orderBy(*_highest("lost_rank", "target"))


def top_backlinks(corpus: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` ranked pages that send each ranked page the most: ``(title, linked_from, share)``.

    Shares are those of one more round; equal ones go by name. Every task keeps the ``top``
    rows of each page before they meet, so no task sorts all links of a hub.
    """
    ranked = rank_corpus(corpus)
    try:
        graph = ranked.prepared.source
        unit = graph.vertices.where("deg > 0").join(ranked.ranks, "title")
        unit = unit.select(F.col("title").alias("src"), F.col("rank"), F.col("deg"))
        share = (F.col("m") * F.col("rank") / F.col("deg")).alias("share")
        sent = resolve(graph).join(unit, "src").select(F.col("dst").alias("title"), F.col("src").alias("linked_from"), share)
        place = F.row_number().over(Window.partitionBy("title").orderBy(*_highest("share", "linked_from")))
        best = sent.withColumn("place", place).where(F.col("place") <= top).drop("place")
        return stored(best, new_scratch_dir(corpus.sparkSession, "backlinks"))
    finally:
        ranked.release()


def link_fixes(corpus: DataFrame) -> DataFrame:
    """Pages that a misspelled link may mean: ``(target, suggestion, links)``.

    For every link target that names no page, all titles that are one typing error away;
    ``links`` counts the target over all pages. Targets without such a title have no row.
    """
    spark = corpus.sparkSession
    counts = link_counts(corpus.select("value"), with_titles=True).persist(StorageLevel.MEMORY_AND_DISK)
    graph = corpus_rank_graph(counts)
    try:
        with scratch_dir(spark, "missing") as work:
            pages = stored(titles_of(counts), f"{work}/pages")
            targets = graph.edges.groupBy(F.col("dst").alias("target")).agg(F.sum("m").alias("links"))
            missing = targets.join(pages.select(target_text("title").alias("target")), "target", "left_anti")
            missing = stored(missing, f"{work}/targets")
            near = near_titles(missing, pages).join(missing, "target")
            return stored(near.select("target", F.col("title").alias("suggestion"), "links"), new_scratch_dir(spark, "link-fixes"))
    finally:
        graph.release()
        counts.unpersist()


def rank_changes(earlier: DataFrame, everything: DataFrame) -> DataFrame:
    """How ranks move between two states of a corpus: title, rank_before, rank_after, delta.

    A page that was not ranked before has null in rank_before and delta.
    """
    spark = everything.sparkSession
    out = new_scratch_dir(spark, "changes")
    for name, corpus in (("before", earlier), ("after", everything)):
        if name == "before" and count_pages(corpus).first()["n"] == 0:
            spark.createDataFrame([], "title string, rank double").write.parquet(f"{out}/{name}")
            continue
        ranked = rank_corpus(corpus)
        try:
            ranked.ranks.write.parquet(f"{out}/{name}")
        finally:
            ranked.release()
    before, after = (
        spark.read.parquet(f"{out}/{n}").withColumnRenamed("rank", f"rank_{n}") for n in ("before", "after")
    )
    delta = F.round(F.col("rank_after") - F.col("rank_before"), DECIMALS) + F.lit(0.0)
    return after.join(before, "title", "left").select("title", "rank_before", "rank_after", delta.alias("delta"))


def _wiki(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/wiki_lines.parquet")


def top_pages_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 highest-ranked pages of ``wiki_lines``."""
    return top_pages(_wiki(spark, tables_dir))


def missing_pages_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link targets of ``wiki_lines`` that name no page."""
    return missing_pages(_wiki(spark, tables_dir))


def latest_dump_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the dumps of ``wiki_lines`` that landed last change the ranking."""
    lines = _wiki(spark, tables_dir)
    latest = lines.agg(F.max("loaded_at").alias("latest"))
    earlier = lines.join(F.broadcast(latest), F.col("loaded_at") < F.col("latest"))
    return rank_changes(earlier.select("value"), lines.select("value"))


def top_backlinks_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three pages that send each page of ``wiki_lines`` the most rank."""
    return top_backlinks(_wiki(spark, tables_dir))


def link_fixes_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles one typing error away from the missing link targets of ``wiki_lines``."""
    return link_fixes(_wiki(spark, tables_dir))
