"""A ranking that saves its state after every round and resumes after a stop.

Layout of a state folder (all Parquet, each complete when Spark has written
its ``_SUCCESS`` marker, i.e. after the write job committed):

* ``graph-<id>/vertices``  ``(title, deg)``
* ``graph-<id>/edges``     ``(src, dst, m)`` -- the targets in edge form
* ``graph-<id>/meta``      ``(n, iterations, damping, corpus)``, written last
* ``round-<k>-<id>``       ``(title, rank)`` after round ``k``

The state of round k is the graph plus ``round-k``: per vertex its title,
``r_k`` and its unchanged targets. The graph is stored once instead of with
every round. A restart takes the first complete graph and the highest
complete round, and continues from there; a round is only ever computed from
the previous round's saved output. Folders of a run that was cut short are
ignored, never deleted.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators.corpus import link_counts, page_count_of
from linkrank.operators.graph import RankGraph, corpus_rank_graph
from linkrank.operators.rank import (
    DEFAULT_DAMPING,
    DEFAULT_ITERATIONS,
    init_ranks,
    iterate_ranks,
    prepare_graph,
    sort_ranks,
    validate_parameters,
)
from linkrank.plans.jobs import Corpus, _corpus, refuse_existing
from linkrank.sources.fs import exists, list_names
from linkrank.sources.text import write_ranking

_ROUND = re.compile(r"round-(\d{4})-[0-9a-f]{32}")
_GRAPH = re.compile(r"graph-[0-9a-f]{32}")


def _complete(spark: SparkSession, path: str) -> bool:
    return exists(spark, f"{path}/_SUCCESS")


def _saved_graph(spark: SparkSession, state_dir: str) -> str | None:
    for name in list_names(spark, state_dir):
        if _GRAPH.fullmatch(name) and _complete(spark, f"{state_dir}/{name}/meta"):
            return f"{state_dir}/{name}"
    return None


def last_complete_round(spark: SparkSession, state_dir: str) -> tuple[int, str | None]:
    """``(k, folder)`` of the highest fully written round, or ``(0, None)``."""
    best: tuple[int, str | None] = (0, None)
    for name in list_names(spark, state_dir):
        m = _ROUND.fullmatch(name)
        if m and int(m.group(1)) > best[0] and _complete(spark, f"{state_dir}/{name}"):
            best = (int(m.group(1)), f"{state_dir}/{name}")
    return best


def _identity(corpus: DataFrame) -> str:
    """Number and hash of the lines, whatever their order."""
    line = F.xxhash64("value").cast("decimal(38,0)")
    return "{}/{}".format(*corpus.agg(F.count(F.lit(1)), F.coalesce(F.sum(line), F.lit(0))).first())


def _save_graph(
    spark: SparkSession, corpus: DataFrame, state_dir: str, iterations: int, damping: float, identity: str
) -> str:
    counts = link_counts(corpus).persist()
    graph = None
    try:
        n = page_count_of(counts)
        if n == 0:
            raise ValueError("page count N is 0: the corpus has no non-empty line to rank")
        graph = corpus_rank_graph(counts)
        path = f"{state_dir}/graph-{uuid.uuid4().hex}"
        graph.vertices.write.parquet(f"{path}/vertices")
        graph.edges.write.parquet(f"{path}/edges")
        spark.createDataFrame(
            [(n, iterations, damping, identity)], "n bigint, iterations int, damping double, corpus string"
        ).write.parquet(f"{path}/meta")
        return path
    finally:
        if graph is not None:
            graph.release()
        counts.unpersist()


def rank_corpus_restartable_job(
    spark: SparkSession,
    corpus: Corpus,
    output_path: str,
    state_dir: str,
    iterations: int = DEFAULT_ITERATIONS,
    damping: float = DEFAULT_DAMPING,
    max_rounds_this_run: int | None = None,
) -> bool:
    """Rank with a saved state per round; returns True once the ranking is written.

    ``state_dir`` keeps the state between runs. Calling the job again with the
    same ``state_dir`` after a stop continues from the last complete round; a
    corpus with other lines is refused.
    ``max_rounds_this_run`` ends this run early (state saved, no output),
    e.g. to fit a time slot; the next call carries on.
    """
    validate_parameters(iterations, damping)
    refuse_existing(spark, output_path)
    lines = _corpus(spark, corpus)
    identity = _identity(lines)
    graph_path = _saved_graph(spark, state_dir)
    if graph_path is None:
        graph_path = _save_graph(spark, lines, state_dir, iterations, damping, identity)
    meta = spark.read.parquet(f"{graph_path}/meta").first()
    if meta["iterations"] != iterations or meta["damping"] != damping:
        raise ValueError(
            f"state folder {state_dir} belongs to a run with iterations={meta['iterations']}, "
            f"damping={meta['damping']}"
        )
    if meta["corpus"] != identity:
        raise ValueError(f"state folder {state_dir} belongs to a corpus with other lines")
    graph = RankGraph(
        vertices=spark.read.parquet(f"{graph_path}/vertices"),
        edges=spark.read.parquet(f"{graph_path}/edges"),
    )
    prepared = prepare_graph(graph)
    try:
        done, path = last_complete_round(spark, state_dir)
        ranks = spark.read.parquet(path) if path else init_ranks(prepared.vertices, int(meta["n"]))
        todo = iterations - done
        if max_rounds_this_run is not None:
            todo = min(todo, max_rounds_this_run)

        def save(k: int, state: DataFrame) -> DataFrame:
            target = f"{state_dir}/round-{k:04d}-{uuid.uuid4().hex}"
            state.write.parquet(target)
            return spark.read.parquet(target)

        ranks = iterate_ranks(prepared, ranks, todo, damping, on_round=save, first_round=done + 1)
        if done + todo < iterations:
            return False
        write_ranking(sort_ranks(ranks), output_path)
        return True
    finally:
        prepared.release()
