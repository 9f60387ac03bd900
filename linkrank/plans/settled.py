"""Rankings that are settled: further rounds no longer change them.

A settled ranking depends neither on the page count nor on where it started, so it can go
on from saved ranks when new dumps land. Every vertex keeps the part of its rank that it
hasn't passed on yet. Only vertices with a part that still matters send it along their
links, so an update costs little where little has changed.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from linkrank.operators.corpus import link_counts, page_count_of
from linkrank.operators.graph import RankGraph, corpus_rank_graph
from linkrank.operators.rank import DEFAULT_DAMPING, arriving, prepare_graph
from linkrank.plans.jobs import Corpus, _corpus, refuse_existing
from linkrank.sources.fs import scratch_dir, stored

#: Largest error of a settled rank, as a share of its value.
TOLERANCE = 1e-6
#: After so many rounds, what pages that link in a circle would still send each other is added up.
LOOK_AHEAD = 6


def settle_ranks(
    graph: RankGraph, output_path: str, saved: DataFrame | None = None, tolerance: float = TOLERANCE, damping: float = DEFAULT_DAMPING
) -> DataFrame:
    """Write the settled ranking ``(title, rank)`` of a graph as a table, and read it back.

    ``saved`` holds ranks ``(title, rank)`` to start from; vertices that it lacks start at the
    least rank. What is left unsent at the end is below ``tolerance`` of the least rank at
    every vertex, and so the error is below that share of each rank. ``damping`` is below 1.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must lie in [0, 1), got {damping!r}")
    least = 1.0 - damping
    inflow = F.coalesce("inflow", F.lit(0.0))
    sends = F.abs("unsent") > least * tolerance / 2
    prepared = prepare_graph(graph)

    def per_link(amount: Column) -> DataFrame:
        return state.where(F.col("deg") > 0).select(F.col("title").alias("src"), (amount / F.col("deg")).alias("unit")).where("unit != 0")

    def following(rank: Column, kept: Column, sent: DataFrame) -> tuple[DataFrame, int]:
        after = state.join(arriving(prepared, sent), "title", "left").select(
            "title", "deg", rank.alias("rank"), (kept + damping * inflow).alias("unsent"), F.col("unsent").alias("before")
        )
        active = Observation()
        after = stored(after.observe(active, F.count_if(sends).alias("n")), f"{work}/{rounds}")
        return after, active.get["n"]

    try:
        with scratch_dir(graph.vertices.sparkSession, "settle") as work:
            rounds = 0
            state = prepared.vertices.withColumns({"rank": F.lit(0.0), "unsent": F.lit(least), "before": F.lit(0.0)})
            active = 1
            if saved is not None:
                state = prepared.vertices.join(saved.select("title", "rank"), "title", "left")
                state = state.select("title", "deg", F.coalesce("rank", F.lit(least)).alias("rank"), F.lit(0.0).alias("unsent"))
                state = stored(state, f"{work}/saved")
                state, active = following(F.col("rank"), least - F.col("rank"), per_link(F.col("rank")))
            while active:
                rounds += 1
                moved = F.col("unsent")
                if rounds % LOOK_AHEAD == 0:
                    # Pages that only link to each other pass the same rank round and round. What comes
                    # back to them in all later rounds is a geometric series, added up here at once.
                    ahead = (F.col("unsent") + damping**2 * F.col("before")) / (1 - damping**2)
                    moved = F.when(F.col("unsent") / F.nullif("before", F.lit(0.0)) > 0.5, ahead).otherwise(moved)
                moved = F.when(sends, moved).otherwise(0.0)
                state, active = following(F.col("rank") + moved, F.col("unsent") - moved, per_link(moved))
            return stored(state.select("title", (F.col("rank") + F.col("unsent")).alias("rank")), output_path)
    finally:
        prepared.release()


def update_ranking_job(
    spark: SparkSession, corpus: Corpus, output_path: str, saved_path: str | None = None, tolerance: float = TOLERANCE
) -> None:
    """Settle the ranking of a corpus, going on from the one saved at ``saved_path``, and save it as a table.

    The result is the ``saved_path`` of the next update. Fails on a line without title tags,
    on a corpus without a non-empty line, and on an output path that exists.
    """
    refuse_existing(spark, output_path)
    counts = link_counts(_corpus(spark, corpus)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if page_count_of(counts) == 0:
            raise ValueError("page count N is 0: the corpus has no non-empty line to rank")
        saved = None if saved_path is None else spark.read.parquet(saved_path)
        settle_ranks(corpus_rank_graph(counts), output_path, saved, tolerance)
    finally:
        counts.unpersist()
