"""Whole jobs: text files in, text files out.

Each job takes input paths (a list, or one comma-separated string of files,
folders and globs) and an output folder that must not exist yet. Scratch data
goes to a fresh folder under the session's checkpoint folder and is removed
when the job ends, so repeated runs never collide and nothing is left behind.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators.corpus import bad_lines, count_pages, good_lines, link_counts
from linkrank.operators.graph import link_graph_from_counts, setup_rank_state
from linkrank.operators.rank import DEFAULT_DAMPING, DEFAULT_ITERATIONS, sort_ranks, validate_parameters
from linkrank.operators.revisions import latest_revisions
from linkrank.plans.pipeline import Ranked, next_state, rank_corpus, rank_targets
from linkrank.sources.fs import exists, new_scratch_dir, remove_own_tree
from linkrank.sources.text import (
    read_corpus,
    read_lines,
    read_rank_state,
    write_lines,
    write_link_graph,
    write_rank_state,
    write_ranking,
)

Corpus = DataFrame | str | list[str]


def _corpus(spark: SparkSession, corpus: Corpus) -> DataFrame:
    return corpus.select("value") if isinstance(corpus, DataFrame) else read_corpus(spark, corpus)


def refuse_existing(spark: SparkSession, path: str) -> None:
    """Fail before any work when an output path already exists."""
    if exists(spark, path):
        raise FileExistsError(f"output path already exists: {path}")


def _with_scratch(spark: SparkSession, purpose: str, body: Callable[[str], None]) -> None:
    scratch = new_scratch_dir(spark, purpose)
    try:
        body(scratch)
    finally:
        remove_own_tree(spark, scratch)


def rank_corpus_job(
    spark: SparkSession,
    corpus: Corpus,
    output_path: str,
    iterations: int = DEFAULT_ITERATIONS,
    damping: float = DEFAULT_DAMPING,
) -> None:
    """Rank a corpus and write ``title<TAB>rank`` lines, highest rank first."""
    validate_parameters(iterations, damping)
    refuse_existing(spark, output_path)

    def body(scratch: str) -> None:
        ranked = rank_corpus(_corpus(spark, corpus), iterations, damping, checkpoint_dir=scratch)
        try:
            write_ranking(ranked.sorted(), output_path)
        finally:
            ranked.release()

    _with_scratch(spark, "rank", body)


def build_link_graph_job(spark: SparkSession, corpus: Corpus, output_path: str) -> None:
    """Extract the link graph and write ``title<TAB>[link, link]`` lines."""
    refuse_existing(spark, output_path)
    write_link_graph(link_graph_from_counts(link_counts(_corpus(spark, corpus))), output_path)


def count_pages_job(spark: SparkSession, corpus: Corpus) -> int:
    """The page count N: non-empty lines of the corpus, as a 64-bit integer."""
    return int(count_pages(_corpus(spark, corpus)).first()["n"])


def latest_revisions_job(spark: SparkSession, corpus: Corpus, output_path: str) -> None:
    """Write the newest line of every title, as a corpus that all other jobs read."""
    refuse_existing(spark, output_path)
    write_lines(latest_revisions(_corpus(spark, corpus)).select("value"), output_path)


def setup_rank_state_job(
    spark: SparkSession, graph_paths: str | list[str], page_count: int, output_path: str
) -> None:
    """Seed a saved link graph with ``1 / page_count`` and write the state lines."""
    if page_count < 1:
        raise ValueError(f"page count must be at least 1, got {page_count}")
    refuse_existing(spark, output_path)
    write_rank_state(setup_rank_state(read_lines(spark, graph_paths), page_count), output_path)


State = DataFrame | str | list[str]


def _state(spark: SparkSession, state: State) -> DataFrame:
    return state if isinstance(state, DataFrame) else read_rank_state(spark, state)


def rank_round_job(spark: SparkSession, state: State, output_path: str, damping: float = DEFAULT_DAMPING) -> None:
    """One damped round on a saved state; writes the next state lines.

    ``state`` is a list of state-line paths or a ``(title, rank, targets)``
    DataFrame.
    """
    validate_parameters(1, damping)
    refuse_existing(spark, output_path)
    rows = _state(spark, state).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_rank_state(next_state(rows, damping), output_path)
    finally:
        rows.unpersist()


def sort_rank_state_job(spark: SparkSession, state: State, output_path: str) -> None:
    """Order a saved state by rank and write ``title<TAB>rank`` lines."""
    refuse_existing(spark, output_path)
    write_ranking(sort_ranks(_state(spark, state)), output_path)


def rank_state_job(
    spark: SparkSession,
    state: DataFrame,
    output_path: str,
    iterations: int,
    damping: float = DEFAULT_DAMPING,
) -> None:
    """Run rounds from a state ``(title, rank, targets)`` and write the ranking."""
    validate_parameters(iterations, damping)
    refuse_existing(spark, output_path)

    def body(scratch: str) -> None:
        ranked = rank_targets(state, iterations, damping, checkpoint_dir=scratch)
        try:
            write_ranking(ranked.sorted(), output_path)
        finally:
            ranked.release()

    _with_scratch(spark, "rank", body)


def resume_ranking_job(
    spark: SparkSession,
    state: State,
    output_path: str,
    remaining_rounds: int,
    damping: float = DEFAULT_DAMPING,
) -> None:
    """Continue a stopped ranking from saved state lines and write the ranking."""
    rank_state_job(spark, _state(spark, state), output_path, remaining_rounds, damping)


def rank_link_graph_job(
    spark: SparkSession,
    graph_paths: str | list[str],
    output_path: str,
    iterations: int = DEFAULT_ITERATIONS,
    damping: float = DEFAULT_DAMPING,
    page_count: int | None = None,
) -> None:
    """Rank a saved link graph without its corpus.

    ``page_count`` defaults to the number of graph lines.
    """
    validate_parameters(iterations, damping)
    lines = read_lines(spark, graph_paths).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = page_count if page_count is not None else lines.count()
        rank_state_job(spark, setup_rank_state(lines, n), output_path, iterations, damping)
    finally:
        lines.unpersist()


def rank_merged_corpus_job(
    spark: SparkSession,
    corpora: list[DataFrame],
    output_path: str,
    quarantine_path: str,
    iterations: int = DEFAULT_ITERATIONS,
    damping: float = DEFAULT_DAMPING,
) -> None:
    """Merge corpora, set aside lines without title tags, rank the rest.

    Each corpus has ``value`` plus ``file`` and ``line_offset`` columns that
    identify a line; the lines without title tags are written, with those
    columns, as Parquet to ``quarantine_path``. They are neither counted in N
    nor ranked. If ranking fails, the quarantine of this run goes again, so that the
    job can be rerun with the same paths.
    """
    validate_parameters(iterations, damping)
    refuse_existing(spark, output_path)
    refuse_existing(spark, quarantine_path)
    cols = ["file", "line_offset", "value"]
    merged = corpora[0].select(cols)
    for other in corpora[1:]:
        merged = merged.unionByName(other.select(cols))
    good = good_lines(merged).select("value")
    if good.where("value != ''").isEmpty():
        raise ValueError("page count N is 0: no corpus has a line to rank")
    bad_lines(merged).write.mode("errorifexists").parquet(quarantine_path)
    try:
        rank_corpus_job(spark, good, output_path, iterations, damping)
    except Exception:
        remove_own_tree(spark, quarantine_path)
        raise


def quarantine_table(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """The quarantined lines written by :func:`rank_merged_corpus_job`."""
    return spark.read.parquet(quarantine_path).select("file", F.col("line_offset").cast("bigint"), "value")


__all__ = [
    "Ranked",
    "build_link_graph_job",
    "count_pages_job",
    "latest_revisions_job",
    "quarantine_table",
    "rank_corpus_job",
    "rank_link_graph_job",
    "rank_merged_corpus_job",
    "rank_round_job",
    "rank_state_job",
    "refuse_existing",
    "resume_ranking_job",
    "setup_rank_state_job",
    "sort_rank_state_job",
]
