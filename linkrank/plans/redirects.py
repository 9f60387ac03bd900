"""Rank pages by where their current links really lead, through labels, anchors and redirects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions import links_of, strip_controls
from linkrank.operators.corpus import extract_titles
from linkrank.operators.graph import RankGraph
from linkrank.operators.rank import DEFAULT_DAMPING, DEFAULT_ITERATIONS, init_ranks, iterate_ranks, prepare_graph, sort_ranks
from linkrank.operators.revisions import newest_lines
from linkrank.plans.jobs import Corpus, _corpus, refuse_existing
from linkrank.sources.fs import scratch_dir, stored
from linkrank.sources.text import write_ranking

#: The start of a redirect page's text, with the page that it leads to.
REDIRECT = r"(?s)<text>#REDIRECT \[\[.*?\]\]"
REDIRECT_OPEN = "<text>#REDIRECT [["


def page_name(text: Column) -> Column:
    """A title or link as readers see it: underscores are spaces, and runs of spaces are one."""
    return strip_controls(F.regexp_replace(F.translate(text, "_", " "), " +", " "))


def link_name(link: Column) -> Column:
    """The page that a link names, without its label and anchor."""
    return page_name(F.substring_index(F.substring_index(link, "|", 1), "#", 1))


def follow_redirects(redirects: DataFrame, work: str) -> DataFrame:
    """``(name, to)`` with every redirect led to its end; null for those that run in a loop.

    Each round joins the redirects with themselves and so doubles the steps followed. While
    chains are left, some redirect comes to its end in each round; what is left when none
    does is a loop, or leads into one.
    """
    name, left, rounds = F.col("name"), None, 0
    redirects = stored(redirects.select("name", "to"), f"{work}/redirects-0")
    while True:
        further = redirects.select(F.col("name").alias("to"), F.col("to").alias("beyond"), F.lit(True).alias("open"))
        joined = redirects.join(further, "to", "left")
        now = joined.where("open").count()
        if now == 0 or now == left:
            return joined.select(name, F.when(F.col("open").isNull(), F.col("to")).alias("to"))
        left, rounds = now, rounds + 1
        led = joined.select(name, F.when(F.col("open"), F.col("beyond")).otherwise(F.col("to")).alias("to"))
        redirects = stored(led, f"{work}/redirects-{rounds}")


def current_link_graph(corpus: DataFrame, work: str) -> tuple[RankGraph, int]:
    """The graph of pages by name and its page count: the newest line of each page, redirects followed.

    Pages with links that aren't redirects are vertices. Every link counts in their degree;
    those that lead to no vertex have no edge.
    """
    named = extract_titles(corpus.select("value")).select(page_name(F.col("title")).alias("name"), "value")
    found = F.regexp_substr("value", F.lit(REDIRECT))
    start = len(REDIRECT_OPEN) + 1
    pages = newest_lines(named.where("name != ''"), "name").select(
        "name",
        F.filter(F.transform(links_of("value"), link_name), lambda x: x != "").alias("links"),
        found.isNotNull().alias("redirects"),
        link_name(F.substring(found, F.lit(start), F.length(found) - start - 1)).alias("to"),
    )
    pages = stored(pages, f"{work}/pages")
    ends = follow_redirects(pages.where("redirects"), work)
    ends = stored(ends.select(F.col("name").alias("dst"), "to", F.lit(True).alias("led")), f"{work}/ends")
    vertices = pages.where("not redirects and size(links) > 0").select(F.col("name").alias("title"), F.size("links").cast("long").alias("deg"))
    links = pages.where("not redirects").select(F.col("name").alias("src"), F.explode("links").alias("dst"))
    links = links.groupBy("src", "dst").agg(F.count("*").alias("m")).join(ends, "dst", "left")
    edges = links.select("src", F.when(F.col("led"), F.col("to")).otherwise(F.col("dst")).alias("dst"), "m")
    edges = edges.where("dst is not null").groupBy("src", "dst").agg(F.sum("m").alias("m"))
    return RankGraph(vertices=vertices, edges=edges), pages.count()


def rank_with_redirects_job(
    spark: SparkSession, corpus: Corpus, output_path: str, iterations: int = DEFAULT_ITERATIONS, damping: float = DEFAULT_DAMPING
) -> None:
    """Rank the pages of a corpus by their current links and write ``name<TAB>rank`` lines in rank order."""
    refuse_existing(spark, output_path)
    with scratch_dir(spark, "redirects") as work:
        graph, pages = current_link_graph(_corpus(spark, corpus), work)
        if pages == 0:
            raise ValueError("the corpus has no titled page to rank")
        prepared = prepare_graph(graph)
        try:
            ranks = iterate_ranks(prepared, init_ranks(prepared.vertices, pages), iterations, damping, checkpoint_dir=work)
            write_ranking(sort_ranks(ranks), output_path)
        finally:
            prepared.release()
