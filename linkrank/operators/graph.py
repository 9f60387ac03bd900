"""Link-graph operators: adjacency rows, cleaned rank targets and edges.

Two shapes of the same graph are offered:

* array rows ``(title, links)`` / ``(title, targets)``, the shape users read and
  write, built only where a query returns that shape;
* the edge form :class:`RankGraph` -- ``vertices(title, deg)`` and
  ``edges(src, dst, m)`` with ``m`` the multiplicity of a target -- which the
  rank rounds use. It is computed from per-link counts without ever gathering
  one page's links into a single row, so a title that owns a large share of
  the corpus (a sandbox page with many revisions) does not become one huge
  array or one huge task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions import (
    clean_link_list,
    cut_title,
    drop_trailing_commas,
    split_drop_trailing,
    split_keep_empty,
    strip_controls,
    strip_controls_left,
    strip_controls_right,
    target_text,
)
from linkrank.operators.corpus import links_only

def _empty_strings():
    return F.array().cast("array<string>")


@dataclass(frozen=True)
class RankGraph:
    """A graph ready for ranking.

    ``vertices(title string, deg bigint)``: one row per vertex; ``deg`` counts
    every target entry, including repeats, empty strings and names that are not
    vertices. ``edges(src string, dst string, m bigint)``: one row per distinct
    (source, target) pair with its multiplicity; targets that are not vertices
    are still listed here (see :func:`resolve`).
    """

    vertices: DataFrame
    edges: DataFrame
    held: tuple[DataFrame, ...] = ()

    def release(self) -> None:
        """Unpersist intermediate tables persisted while building the graph."""
        for df in self.held:
            df.unpersist()


# ---------------------------------------------------------------------------
# Array shapes


def link_graph_from_counts(link_counts_df: DataFrame) -> DataFrame:
    """``(title, links)`` from a link-count table: all links of a title, sorted.

    Repeated links are collected once with their count and expanded after the
    sort, so the grouped state holds distinct links only.
    """
    lc = links_only(link_counts_df)
    grouped = lc.groupBy("title").agg(
        F.sort_array(F.collect_list(F.struct("link", F.col("cnt").cast("int").alias("cnt")))).alias("lc")
    )
    return grouped.select(
        "title",
        F.flatten(F.transform("lc", lambda x: F.array_repeat(x["link"], x["cnt"]))).alias("links"),
    )


def build_link_graph(links: DataFrame) -> DataFrame:
    """``(title, links)`` from ``(title, link)`` rows; lines sharing a title merge.

    Links are sorted by UTF-8 bytes and repeats are kept. Titles without a link
    have no row.
    """
    counts = links.groupBy("title", "link").agg(F.count(F.lit(1)).alias("cnt"))
    return link_graph_from_counts(counts)


def normalize_targets(link_graph: DataFrame) -> DataFrame:
    """``(title, targets)``: rank targets per vertex from ``(title, links)`` rows.

    Titles are cut at their first tab. A title or link holding a tab gives an
    empty list. When several titles cut to the same vertex, the targets of the
    one without a tab win (empty if there is none).
    """
    tabbed = F.col("title").contains("\t") | F.exists("links", lambda x: x.contains("\t"))
    rows = link_graph.select(
        cut_title("title").alias("vertex"),
        (~F.col("title").contains("\t")).cast("int").alias("untabbed"),
        F.when(tabbed, _empty_strings()).otherwise(clean_link_list("links")).alias("targets"),
    )
    return rows.groupBy("vertex").agg(F.max_by("targets", "untabbed").alias("targets")).select(
        F.col("vertex").alias("title"), "targets"
    )


# ---------------------------------------------------------------------------
# Edge form


# A title counts as heavy when it has more distinct links than this many times
# the average per partition (and at least HEAVY_MIN_LINKS).
HEAVY_FACTOR = 4
HEAVY_MIN_LINKS = 100_000
# Upper bound, in bytes, of the per-title rows broadcast for heavy titles.
HEAVY_BROADCAST_BYTES = 64 << 20


def _heavy_titles(info: DataFrame, threshold: int) -> DataFrame | None:
    """Titles with more than ``threshold`` distinct links, as a broadcastable set.

    The rows broadcast for them (title, smallest and largest link, last
    non-empty item) are bounded by title bytes plus twice the longest link;
    that bound is measured, and the threshold raised until it fits.
    """
    while True:
        heavy = info.where(F.col("nlinks") > threshold)
        row = heavy.agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.octet_length("title") + 2 * F.col("maxlen") + 64).alias("b"),
        ).first()
        if int(row["n"]) == 0:
            return None
        if int(row["b"]) <= HEAVY_BROADCAST_BYTES:
            return heavy.select("title").persist(StorageLevel.MEMORY_AND_DISK)
        threshold *= 4


def _join_per_title(rows: DataFrame, per_title: DataFrame, how: str, heavy: DataFrame | None) -> DataFrame:
    """``rows JOIN per_title USING (title)`` that keeps heavy titles off one task.

    Rows of heavy titles stay where they are and meet their (few, bounded)
    per-title rows through a broadcast; the rest is a normal shuffle join.
    """
    if heavy is None:
        return rows.join(per_title, "title", how)
    hot = F.broadcast(heavy)
    light = rows.join(hot, "title", "left_anti").join(per_title, "title", how)
    small = per_title.join(hot, "title", "left_semi")
    return light.unionByName(rows.join(hot, "title", "left_semi").join(F.broadcast(small), "title", how))


def corpus_rank_graph(link_counts_df: DataFrame, heavy_links: int | None = None) -> RankGraph:
    """The edge form of :func:`normalize_targets` computed from link counts.

    Per title the targets are the pieces of its sorted links after deleting
    brackets and spaces and splitting on commas, except at the two ends of the
    sorted list: the first link occurrence is trimmed on the left, the last on
    the right, and trailing empty pieces of the whole list are dropped. Those
    end effects are found with two per-title aggregates (min/max link, and the
    last item that still holds a non-empty piece) joined back to the link
    counts, so only grouped, partially aggregated data moves. Titles with a
    huge number of distinct links (more than ``heavy_links``, by default a
    multiple of the average per partition) join those aggregates through a
    size-bounded broadcast instead of a shuffle, so no task holds all of
    one such title.
    """
    lc = links_only(link_counts_df)
    info = (
        lc.groupBy("title")
        .agg(
            F.min("link").alias("lmin"),
            F.max("link").alias("lmax"),
            F.sum("cnt").alias("k"),
            F.max(F.col("link").contains("\t").cast("int")).alias("link_tab"),
            F.count(F.lit(1)).alias("nlinks"),
            F.max(F.octet_length("link")).alias("maxlen"),
        )
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    threshold = heavy_links
    if threshold is None:
        parts = int(lc.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        row = info.agg(F.sum("nlinks").alias("r"), F.max("nlinks").alias("top")).first()
        threshold = max(HEAVY_MIN_LINKS, HEAVY_FACTOR * int(row["r"] or 0) // parts)
        heavy = _heavy_titles(info, threshold) if int(row["top"] or 0) > threshold else None
    else:
        heavy = _heavy_titles(info, threshold)
    clean = info.where((F.col("link_tab") == 0) & ~F.col("title").contains("\t")).select(
        "title", "lmin", "lmax", "k"
    )

    text = target_text("link")
    first = (F.col("link") == F.col("lmin")).cast("long")
    last = ((F.col("link") == F.col("lmax")) & (F.col("k") > 1)).cast("long")
    first_text = F.when(F.col("k") == 1, strip_controls(text)).otherwise(strip_controls_left(text))
    # Items in list order: ko 0 = first occurrence of the smallest link,
    # 1 = the other occurrences, 2 = last occurrence of the largest link.
    item_array = F.array(
        F.struct(F.lit(0).alias("ko"), first.alias("mult"), first_text.alias("text")),
        F.struct(F.lit(1).alias("ko"), (F.col("cnt") - first - last).alias("mult"), text.alias("text")),
        F.struct(F.lit(2).alias("ko"), last.alias("mult"), strip_controls_right(text).alias("text")),
    )
    items = (
        _join_per_title(lc, clean, "inner", heavy)
        .select("title", "link", F.explode(item_array).alias("it"))
        .select("title", "link", "it.ko", "it.mult", "it.text")
        .where(F.col("mult") > 0)
    )

    # The last item (in list order) that holds a non-empty piece; everything
    # after it contributes only trailing empty pieces, which are dropped.
    last_full = (
        items.where(F.col("text").rlike("[^,]"))
        .groupBy("title")
        .agg(F.max(F.struct("link", "ko")).alias("g"))
    )
    key = F.struct("link", "ko")
    full = F.struct(F.col("mult").alias("mult"), split_keep_empty("text").alias("pieces"))
    rest = F.struct((F.col("mult") - 1).alias("mult"), split_keep_empty("text").alias("pieces"))
    cut = F.struct(F.lit(1).cast("long").alias("mult"), split_keep_empty(drop_trailing_commas("text")).alias("pieces"))
    none = F.array().cast("array<struct<mult:bigint,pieces:array<string>>>")
    parts = (
        F.when(F.col("g").isNull() | (key > F.col("g")), none)
        .when(key < F.col("g"), F.array(full))
        .otherwise(F.array(rest, cut))
    )
    # Without heavy titles, items and their per-title aggregate are both
    # partitioned by title, so the grouping by (src, dst) below needs no
    # further shuffle. The edge table is read twice (degrees, and the edges
    # themselves), so it is kept.
    edges = (
        _join_per_title(items, last_full, "left", heavy)
        .select("title", F.explode(parts).alias("p"))
        .where(F.col("p.mult") > 0)
        .select(F.col("title").alias("src"), F.col("p.mult").alias("mult"), F.explode("p.pieces").alias("dst"))
        .groupBy("src", "dst")
        .agg(F.sum("mult").alias("m"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )

    degrees = edges.groupBy("src").agg(F.sum("m").alias("deg"))
    vertices = (
        info.select(cut_title("title").alias("title"))
        .distinct()
        .join(degrees.withColumnRenamed("src", "title"), "title", "left")
        .select("title", F.coalesce("deg", F.lit(0).cast("long")).alias("deg"))
    )
    held = (edges, info) if heavy is None else (edges, info, heavy)
    return RankGraph(vertices=vertices, edges=edges, held=held)


def rank_graph_from_targets(targets: DataFrame) -> RankGraph:
    """The edge form of ``(title, targets)`` rows (one row per vertex)."""
    vertices = targets.select("title", F.size("targets").cast("long").alias("deg"))
    edges = (
        targets.select(F.col("title").alias("src"), F.explode("targets").alias("dst"))
        .groupBy("src", "dst")
        .agg(F.count(F.lit(1)).alias("m"))
    )
    return RankGraph(vertices=vertices, edges=edges)


def resolve(graph: RankGraph) -> DataFrame:
    """Edges whose target is a vertex (exact byte comparison)."""
    return graph.edges.join(graph.vertices.select(F.col("title").alias("dst")), "dst", "left_semi")


# ---------------------------------------------------------------------------
# Per-edge views of a rank state ``(title, rank, targets)``


def edges_with_degree(state: DataFrame) -> DataFrame:
    """``(src, dst, out_degree)``: one row per target entry of each vertex.

    ``out_degree`` is the full length of the source's list, so it counts
    repeats, empty strings and targets that name no vertex.
    """
    return state.select(
        F.col("title").alias("src"),
        F.explode("targets").alias("dst"),
        F.size("targets").alias("out_degree"),
    )


def contributions(state: DataFrame) -> DataFrame:
    """``(src, dst, share)``: the rank each edge sends, ``rank / out_degree``."""
    return state.select(
        F.col("title").alias("src"),
        F.explode("targets").alias("dst"),
        F.when(F.size("targets") > 0, F.col("rank") / F.size("targets")).alias("share"),
    )


def resolve_targets(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Edges whose ``dst`` equals a vertex title; degrees are not recounted."""
    return edges.join(vertices.select(F.col("title").alias("dst")), "dst", "left_semi").select(edges.columns)


def unresolved_edges(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Edges whose ``dst`` equals no vertex title (their share is lost)."""
    return edges.join(vertices.select(F.col("title").alias("dst")), "dst", "left_anti").select(edges.columns)


def setup_rank_state(graph_lines: DataFrame, page_count: int) -> DataFrame:
    """``(title, rank, targets)``: the initial state of a saved link graph.

    ``graph_lines`` holds ``title\\t[link, link]`` lines in ``value``. Title:
    the text before the first tab. Tabs at the end of a line are dropped. With
    exactly one tab left, targets are the text after it with brackets deleted,
    trimmed, spaces deleted and split on commas (trailing empty pieces dropped);
    with more tabs the list is empty, and a line with none left makes the query
    fail. Every vertex starts at ``1.0 / page_count``.
    """
    if page_count < 1:
        raise ValueError(f"page count must be at least 1, got {page_count}")
    v = F.rtrim(F.col("value"), F.lit("\t"))
    tabs = F.size(F.split(v, "\t", -1)) - 1
    rest = F.substring(v, F.instr(v, "\t") + 1, F.length(v))
    cleaned = F.translate(strip_controls(F.translate(rest, "[]", "")), " ", "")
    return graph_lines.select(
        F.when(tabs > 0, F.substring_index(v, "\t", 1))
        .otherwise(F.raise_error(F.concat(F.lit("link-graph line without a tab: "), F.substring(v, 1, 120))))
        .alias("title"),
        F.lit(1.0 / page_count).alias("rank"),
        F.when(tabs == 1, split_drop_trailing(cleaned)).otherwise(_empty_strings()).alias("targets"),
    )
