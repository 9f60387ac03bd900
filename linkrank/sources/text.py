"""Text sources and sinks for the corpus, link-graph, rank-state and ranking forms.

Text forms (``\\t`` is a tab):

* corpus: one page per line, ``<title>T</title>...[[link]]...``;
* link graph: ``title\\t[link, link]``;
* rank state: ``title\\trank###LINKS###t1,t2``;
* ranking: ``title\\trank``, highest rank first.

Every writer refuses an output path that already exists.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions import (
    LINKS_MARKER,
    link_graph_line,
    ranking_line,
    split_drop_trailing,
    state_line,
)
from linkrank.sources.fs import without_partition_folders


def _entries(paths: str | list[str] | tuple[str, ...]) -> list[str]:
    if isinstance(paths, str):
        return [p for p in re.split(r",(?![^{]*\})", paths) if p]
    return [p for p in paths if p]


def input_files(spark: SparkSession, paths: str | list[str] | tuple[str, ...]) -> list[str]:
    """The entries of an input list, each one as a path of its own that Spark reads as it is."""
    entries = _entries(paths)
    if not entries:
        raise ValueError("no input paths given")
    return [path for entry in entries for path in without_partition_folders(spark, entry)]


def path_below(folder: str, path: str = "_metadata.file_path") -> Column:
    """The path of the file that a row was read from, without ``folder`` and the slash after it.

    ``path`` is the column that holds it as a URL, as Spark gives it.
    """
    plain = F.url_decode(F.replace(F.col(path), F.lit("+"), F.lit("%2B")))
    # ``file:/a`` and ``file:///a`` are the same path, and Spark gives both forms.
    short = F.replace(plain, F.lit(":///"), F.lit(":/"))
    top = f"{folder.rstrip('/')}/".replace(":///", ":/")
    inside = F.instr(short, top) if folder else F.lit(0)
    return F.when(inside > 0, F.substring(short, inside + len(top), F.length(short))).otherwise(plain)


def read_lines(spark: SparkSession, paths: str | list[str] | tuple[str, ...]) -> DataFrame:
    """Lines of text files as ``value``: files, folders and globs, as a union.

    ``paths`` is a list, or one string of entries separated by commas; a comma
    within braces, as in ``{a,b}.txt``, belongs to its glob. Compressed
    files are decoded by extension (``.gz``, ``.bz2``, ...). Only ``\\n`` ends a
    line, so ``\\r``, U+0085 and U+2028 stay inside values. All entries are one scan
    that keeps repeats: a file listed twice, or matched by two entries, contributes
    its lines twice. Folders named ``key=value`` are read like any other.
    """
    return spark.read.option("lineSep", "\n").text(input_files(spark, paths)).select("value")


def read_corpus(spark: SparkSession, paths: str | list[str] | tuple[str, ...]) -> DataFrame:
    """The corpus ``(value)`` from text dump files; see :func:`read_lines`."""
    return read_lines(spark, paths)


def write_lines(lines: DataFrame, path: str) -> None:
    """Write a one-column string DataFrame as text lines; fails if ``path`` exists."""
    lines.write.mode("errorifexists").option("lineSep", "\n").text(path)


# ---------------------------------------------------------------------------
# Link graph


def link_graph_lines(link_graph: DataFrame) -> DataFrame:
    """``value`` lines ``title\\t[link, link]`` of ``(title, links)`` rows."""
    return link_graph.select(link_graph_line("title", "links").alias("value"))


def write_link_graph(link_graph: DataFrame, path: str) -> None:
    write_lines(link_graph_lines(link_graph), path)


def parse_link_graph(lines: DataFrame) -> DataFrame:
    """``(title, links)`` from ``title\\t[link, link]`` lines.

    The title is the text before the first tab; the rest loses one leading
    ``[`` and one trailing ``]`` and is split on ``", "``. Further tabs stay in
    the links. A line without a tab makes the query fail.
    """
    v = F.col("value")
    pos = F.instr(v, "\t")
    rest = F.substring(v, pos + 1, F.length(v))
    rest = F.regexp_replace(F.regexp_replace(rest, r"\A\[", ""), r"\]\z", "")
    links = F.when(rest == "", F.array().cast("array<string>")).otherwise(F.split(rest, ", ", -1))
    return lines.select(
        F.when(pos > 0, F.substring_index(v, "\t", 1))
        .otherwise(F.raise_error(F.concat(F.lit("link-graph line without a tab: "), F.substring(v, 1, 120))))
        .alias("title"),
        links.alias("links"),
    )


def read_link_graph(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    return parse_link_graph(read_lines(spark, paths))


# ---------------------------------------------------------------------------
# Rank state


def rank_state_lines(state: DataFrame) -> DataFrame:
    """``value`` lines ``title\\trank###LINKS###t1,t2`` of ``(title, rank, targets)``.

    A target holding a tab, a comma or the marker cannot be written in this
    form, and makes the write fail.
    """
    return state.select(state_line("title", "rank", "targets").alias("value"))


def write_rank_state(state: DataFrame, path: str) -> None:
    write_lines(rank_state_lines(state), path)


def parse_rank_state(lines: DataFrame) -> DataFrame:
    """``(title, rank, targets)`` from ``title\\trank###LINKS###t1,t2`` lines.

    Title: the text before the first tab. Rank: the text up to the first
    marker, parsed as a double. Targets:
    the text after the marker split on commas, trailing empty pieces removed.
    A line without a tab, the marker or a readable rank makes the query fail.
    """
    v = F.col("value")
    tab = F.instr(v, "\t")
    after_tab = F.substring(v, tab + 1, F.length(v))
    marker = F.instr(after_tab, LINKS_MARKER)
    ok = (tab > 0) & (marker > 0)
    fail = F.raise_error(F.concat(F.lit("malformed rank-state line: "), F.substring(v, 1, 120)))
    rank_txt = F.substring(after_tab, 1, marker - 1)
    targets_txt = F.substring(after_tab, marker + len(LINKS_MARKER), F.length(v))
    rank = rank_txt.try_cast("double")
    return lines.select(
        F.when(ok, F.substring_index(v, "\t", 1)).otherwise(fail).alias("title"),
        F.when(ok & rank.isNotNull(), rank).otherwise(fail).alias("rank"),
        F.when(ok, split_drop_trailing(targets_txt)).alias("targets"),
    )


def read_rank_state(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    return parse_rank_state(read_lines(spark, paths))


# ---------------------------------------------------------------------------
# Ranking


def ranking_lines(sorted_ranks: DataFrame) -> DataFrame:
    """``value`` lines ``title\\trank`` in the order of ``sorted_ranks``."""
    return sorted_ranks.select(ranking_line("title", "rank").alias("value"))


def write_ranking(sorted_ranks: DataFrame, path: str) -> None:
    """Write an ordered ranking; part files in name order follow rank order."""
    write_lines(ranking_lines(sorted_ranks), path)


def parse_ranking(lines: DataFrame) -> DataFrame:
    """``(title, rank)`` from ``title\\trank`` lines (the last tab splits)."""
    v = F.col("value")
    return lines.select(
        F.regexp_extract(v, r"(?s)\A(.*)\t[^\t]*\z", 1).alias("title"),
        F.regexp_extract(v, r"\t([^\t]*)\z", 1).cast("double").alias("rank"),
    )


def read_ranking(spark: SparkSession, path: str) -> DataFrame:
    """A written ranking as ``(title, rank)``, ordered by rank then title."""
    return parse_ranking(read_lines(spark, path)).orderBy(F.col("rank").desc(), F.col("title").asc())
