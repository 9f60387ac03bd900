"""The network of pages: which page leads to which, and what follows from that.

A page leads to another if one of its rank targets names the other page, that is, equals
its title without spaces and brackets. Pages are numbered once, so the loops below move
numbers instead of titles. Every loop writes its state to a scratch table each round,
which keeps plans short and survives lost executors. The links themselves stay in one
table: a small state is broadcast to them, and for a large one the join splits up hubs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.functions import target_text
from linkrank.operators.corpus import link_counts, titles_of
from linkrank.operators.graph import corpus_rank_graph
from linkrank.sources.fs import new_scratch_dir, scratch_dir, stored

@dataclass(frozen=True)
class PageNetwork:
    """``pages(id, title, ranked, links_out)`` and ``links(src, dst)`` between page ids.

    ``ranked`` tells whether the page has links and so takes part in a ranking;
    ``links_out`` counts its targets, repeats and missing pages included. A link is listed
    once for each pair of pages; links of a page to itself are listed too.
    """

    pages: DataFrame
    links: DataFrame


def page_network(corpus: DataFrame) -> PageNetwork:
    """The pages of a corpus ``(value)`` and the links between them, from one pass over the lines.

    Pages without links are included. Fails on a non-empty line without title tags.
    """
    spark = corpus.sparkSession
    out = new_scratch_dir(spark, "network")
    counts = link_counts(corpus.select("value"), with_titles=True).persist(StorageLevel.MEMORY_AND_DISK)
    graph = corpus_rank_graph(counts)
    try:
        pages = titles_of(counts).join(graph.vertices, "title", "left").select(
            F.monotonically_increasing_id().alias("id"),
            "title",
            F.col("deg").isNotNull().alias("ranked"),
            F.coalesce("deg", F.lit(0)).cast("long").alias("links_out"),
        )
        pages = stored(pages, f"{out}/pages")
        named = pages.select(F.col("id").alias("to"), target_text("title").alias("dst"))
        source = pages.select(F.col("id").alias("from"), F.col("title").alias("src"))
        links = graph.edges.join(named, "dst").join(source, "src").select(F.col("from").alias("src"), F.col("to").alias("dst"))
        return PageNetwork(pages, stored(links, f"{out}/links"))
    finally:
        graph.release()
        counts.unpersist()


def link_audit(network: PageNetwork) -> DataFrame:
    """``(title, ranked, links_out, linked_from)``, one row per page.

    ``linked_from`` counts the other pages that lead to it. A page with 0 there is an
    orphan; one with 0 in ``links_out`` is a dead end.
    """
    inward = network.links.where("src != dst").groupBy(F.col("dst").alias("id")).agg(F.count("*").alias("n"))
    pages = network.pages.join(inward, "id", "left")
    return pages.select("title", "ranked", "links_out", F.coalesce("n", F.lit(0)).cast("long").alias("linked_from"))


def click_distance(network: PageNetwork, start: str = "Main_Page") -> DataFrame:
    """``(title, clicks)``: the fewest links to follow from ``start`` to each page.

    Null where no chain of links leads to the page, or no page is titled ``start``. Each
    round follows the links of the pages that the one before it reached first, until it
    reaches no new page; chains may have any length.
    """
    spark = network.pages.sparkSession
    found = new_scratch_dir(spark, "clicks")
    schema = "id long, clicks int"
    latest = network.pages.where(F.col("title") == start).select("id")
    clicks = 0
    while True:
        latest = stored(latest, f"{found}/clicks={clicks}")
        reached = spark.read.schema(schema).parquet(found)
        if latest.isEmpty():
            break
        further = network.links.join(latest, F.col("src") == F.col("id")).select(F.col("dst").alias("id")).distinct()
        latest = further.join(reached.select("id"), "id", "left_anti")
        clicks += 1
    return network.pages.join(reached, "id", "left").select("title", "clicks")


def _without_loose_ends(links: DataFrame, work: str) -> DataFrame:
    """Links of pages that are both entered and left by others, trimmed until nothing more falls off.

    A page that no link enters, or none leaves, leads back to itself through no other page.
    """
    before = links.count()
    trims = 0
    while before:
        entered = links.select(F.col("dst").alias("id")).distinct()
        inner = links.select(F.col("src").alias("id")).distinct().join(entered, "id", "left_semi")
        inner = stored(inner, f"{work}/inner-{trims}")
        links = links.join(inner, F.col("src") == F.col("id"), "left_semi")
        links = stored(links.join(inner, F.col("dst") == F.col("id"), "left_semi"), f"{work}/trimmed-{trims}")
        now = links.count()
        if now == before:
            break
        before, trims = now, trims + 1
    return links


def _shuffled(number: Column, turn: int) -> Column:
    """Another order of the page numbers for each turn; different numbers stay different."""
    bits = 7 + 11 * (turn % 5)
    return F.shiftleft(number, bits).bitwiseOR(F.shiftrightunsigned(number, 64 - bits))


def _least_each_way(links: DataFrame, turn: int, work: str) -> DataFrame:
    """``(id, up, down)``: the least label that leads to each page, and the least that it leads to."""
    pages = links.select(F.col("src").alias("id")).union(links.select(F.col("dst").alias("id"))).distinct()
    own = _shuffled(F.col("id"), turn)
    new = F.lit(True)
    state = pages.select("id", own.alias("up"), own.alias("down"), new.alias("up_new"), new.alias("down_new"))
    state = stored(state, f"{work}/labels-0")
    none = F.lit(None).cast("long")
    rounds = 0
    while not state.where("up_new or down_new").isEmpty():
        up = state.where("up_new").select(F.col("id").alias("src"), F.col("up").alias("label"))
        down = state.where("down_new").select(F.col("id").alias("dst"), F.col("down").alias("label"))
        told = links.join(up, "src").select(F.col("dst").alias("to"), F.col("label").alias("a"), none.alias("b"))
        told = told.union(links.join(down, "dst").select("src", none, "label"))
        told = told.groupBy("to").agg(F.min("a").alias("a"), F.min("b").alias("b"))
        lower = state.join(told, F.col("id") == F.col("to"), "left").select(
            "id",
            F.least("up", "a").alias("up"),
            F.least("down", "b").alias("down"),
            F.coalesce(F.col("a") < F.col("up"), F.lit(False)).alias("up_new"),
            F.coalesce(F.col("b") < F.col("down"), F.lit(False)).alias("down_new"),
        )
        rounds += 1
        state = stored(lower, f"{work}/labels-{rounds}")
    return state.select("id", "up", "down")


def mutual_groups(links: DataFrame) -> DataFrame:
    """``(id, root)``: pages that all lead to one another share a root; pages without a partner are left out.

    Every turn spreads the least label forwards and backwards along the links. Where both
    agree, that page leads to all the others and they lead to it: a group. Two pages of one
    group always agree in both labels, so links between pages that differ are cut, and the
    rest is searched again under other labels.
    """
    spark = links.sparkSession
    found = new_scratch_dir(spark, "groups")
    links = links.where("src != dst")
    schema = "id long, root long"
    stored(spark.createDataFrame([], schema), f"{found}/turn=none")
    with scratch_dir(spark, "mutual") as work:
        turn = 0
        while True:
            links = _without_loose_ends(links, f"{work}/{turn}")
            if links.isEmpty():
                break
            labels = _least_each_way(links, turn, f"{work}/{turn}")
            members = labels.where("up = down").select("id", "up")
            roots = members.groupBy("up").agg(F.min("id").alias("root"), F.count("*").alias("n"))
            together = members.join(roots.where("n > 1"), "up").select("id", "root")
            stored(together, f"{found}/turn={turn}")
            rest = labels.where("up != down")
            one = rest.select(F.col("id").alias("src"), F.struct("up", "down").alias("a"))
            other = rest.select(F.col("id").alias("dst"), F.struct("up", "down").alias("b"))
            links = stored(links.join(one, "src").join(other, "dst").where("a = b").select("src", "dst"), f"{work}/{turn}/open")
            turn += 1
    return spark.read.schema(f"{schema}, turn string").parquet(found).select("id", "root")


def link_groups(network: PageNetwork) -> DataFrame:
    """``(title, group_title, pages, closed)``: pages that all lead to one another, directly or not.

    A page without such a partner is a group of its own. ``group_title`` is the first title
    of the group and ``closed`` tells that no page of it leads out of it.
    """
    spark = network.pages.sparkSession
    groups = mutual_groups(network.links)
    placed = network.pages.join(groups, "id", "left").select("id", "title", F.coalesce("root", "id").alias("root"))
    placed = stored(placed, new_scratch_dir(spark, "placed"))
    one = placed.select(F.col("id").alias("src"), F.col("root").alias("a"))
    other = placed.select(F.col("id").alias("dst"), F.col("root").alias("b"))
    leaving = network.links.join(one, "src").join(other, "dst").where("a != b").select(F.col("a").alias("root")).distinct()
    about = placed.groupBy("root").agg(F.min("title").alias("group_title"), F.count("*").alias("pages"))
    about = about.join(leaving.withColumn("leaves", F.lit(True)), "root", "left")
    return placed.join(about, "root").select("title", "group_title", "pages", F.col("leaves").isNull().alias("closed"))


def link_cores(network: PageNetwork) -> DataFrame:
    """``(title, neighbours, core)``: how deep each page sits in the net of links, direction aside.

    A page's core is the greatest k for which some set of pages holds it and gives each of
    its members k neighbours within the set. It starts at the number of neighbours; then each
    round lowers it to the greatest h for which h neighbours have at least h, until nothing
    changes. Neighbours are counted by value, so a hub's many neighbours are summed up before
    they meet. Each round merges sorted rows, since a broadcast would send the state of all
    pages through the driver again and again.
    """
    spark = network.pages.sparkSession
    out = new_scratch_dir(spark, "cores")
    with scratch_dir(spark, "core-rounds") as work:
        ways = network.links.where("src != dst")
        links = stored(ways.union(ways.select("dst", "src")).distinct(), f"{work}/links")
        state = links.groupBy(F.col("src").alias("id")).agg(F.count("*").alias("neighbours"))
        state = stored(state.withColumn("core", F.col("neighbours")), f"{work}/0")
        rounds, total = 0, None
        while total != (now := state.agg(F.sum("core")).first()[0]):
            total, rounds = now, rounds + 1
            near = links.join(state.select(F.col("id").alias("dst"), F.col("core").alias("value")).hint("merge"), "dst")
            own = state.select(F.col("id").alias("src"), F.col("core").alias("own"))
            counted = near.groupBy("src", "value").agg(F.count("*").alias("n")).join(own.hint("merge"), "src")
            # What a neighbour has beyond a page's own value changes nothing.
            counted = counted.groupBy("src", F.least("value", "own").alias("value")).agg(F.sum("n").alias("n"))
            falling = Window.partitionBy("src").orderBy(F.desc("value"))
            h = counted.select(F.col("src").alias("id"), F.least("value", F.sum("n").over(falling)).alias("h"))
            lowered = h.groupBy("id").agg(F.max("h").alias("core"))
            state = stored(state.drop("core").join(lowered.hint("merge"), "id"), f"{work}/{rounds}")
        none = F.lit(0).cast("long")
        pages = network.pages.join(state.hint("merge"), "id", "left").select("title", *(F.coalesce(c, none).alias(c) for c in ("neighbours", "core")))
        return stored(pages, out)
