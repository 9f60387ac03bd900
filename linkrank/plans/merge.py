"""Rank several saved link graphs at once, merging pages that share a title.

Each graph is a set of ``title<TAB>[link, link]`` lines. Every line is turned
into rank targets with the setup rule (brackets and spaces deleted, split on
commas, a line with more than one tab gets no targets). A title that occurs in
several graphs -- or on several lines -- is one vertex whose targets are the
concatenation of all its lines' targets, so its out-degree is the sum of
theirs. The page count N is the number of distinct titles. Ranking then
follows the usual ten damped rounds.

The merge never gathers a title's targets into one row: each line is exploded
into edges and the edges of equal titles meet in the grouped edge table. That table
is kept, since titles, degrees and links are all read from it.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators.graph import RankGraph, setup_rank_state
from linkrank.operators.rank import DEFAULT_DAMPING, DEFAULT_ITERATIONS, init_ranks, iterate_ranks, prepare_graph
from linkrank.operators.rank import sort_ranks, validate_parameters
from linkrank.plans.jobs import _with_scratch, refuse_existing
from linkrank.sources.text import write_ranking


def merged_rank_graph(graphs: list[DataFrame]) -> RankGraph:
    """Edge form of several link graphs given as ``value`` line DataFrames."""
    lines = graphs[0].select("value")
    for g in graphs[1:]:
        lines = lines.unionByName(g.select("value"))
    targets = setup_rank_state(lines, 1).select("title", "targets")
    # A line without targets keeps its title by a row without ``dst``.
    found = (
        targets.select(F.col("title").alias("src"), F.explode_outer("targets").alias("dst"))
        .groupBy("src", "dst")
        .agg(F.count(F.lit(1)).alias("m"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    degree = F.sum(F.when(F.col("dst").isNotNull(), F.col("m")).otherwise(0)).alias("deg")
    vertices = found.groupBy(F.col("src").alias("title")).agg(degree)
    return RankGraph(vertices=vertices, edges=found.where("dst is not null"), held=(found,))


def merge_link_graphs_job(
    spark: SparkSession,
    graphs: list[DataFrame],
    output_path: str,
    iterations: int = DEFAULT_ITERATIONS,
    damping: float = DEFAULT_DAMPING,
) -> None:
    """Merge saved link graphs by title, rank them and write the ranking."""
    validate_parameters(iterations, damping)
    if not graphs:
        raise ValueError("no link graphs given")
    refuse_existing(spark, output_path)

    def body(scratch: str) -> None:
        prepared = prepare_graph(merged_rank_graph(graphs))
        try:
            n = prepared.vertices.count()
            ranks = iterate_ranks(prepared, init_ranks(prepared.vertices, n), iterations, damping,
                                  checkpoint_dir=scratch)
            write_ranking(sort_ranks(ranks), output_path)
        finally:
            prepared.release()

    _with_scratch(spark, "merge", body)

