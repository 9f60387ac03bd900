"""Rank operators: seeding, one damped round, the round loop and the ordering.

The round rule, for every vertex v::

    r_k(v) = (1 - d) + d * sum over vertices u of m(u, v) * r_{k-1}(u) / deg(u)

``deg(u)`` counts every target of u, also the ones that are not vertices, whose
share is lost; nothing is redistributed, and the seed is ``1 / N``. With no
inflow a vertex gets exactly ``1 - d`` (``0.15000000000000002`` for 0.85).

Layout of the loop: the static edges are hash-partitioned by source and the
vertex table by title, with the same partition count, and both are persisted
in that order. The count follows the measured size of the graph. Where it exceeds
the session's shuffle partitions, the summed inflow moves once more.
Each round's state ``(title, deg, rank)`` comes out of ``vertices LEFT JOIN
inflow`` and so keeps the vertex partitioning; the next round joins it to the
edges without moving either side. The only shuffle per round is the grouped
sum of shares by target, which is partially aggregated first, so a hub with a
huge in-degree receives at most one row per task. Every ``checkpoint_every``
rounds the state is written to the checkpoint folder and read back: that
bounds lineage if executors are lost, and keeps the plan (and adaptive
re-planning after each stage) from growing with the round count.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators.graph import RankGraph, resolve
from linkrank.sources.fs import checkpoint_root

DEFAULT_DAMPING = 0.85
DEFAULT_ITERATIONS = 10


def validate_parameters(iterations: int, damping: float) -> None:
    """Reject a round count below 1 or a damping factor outside [0, 1]."""
    if not isinstance(iterations, int) or isinstance(iterations, bool) or iterations < 1:
        raise ValueError(f"iterations must be an integer of at least 1, got {iterations!r}")
    if not (0.0 <= float(damping) <= 1.0):
        raise ValueError(f"damping must lie in [0, 1], got {damping!r}")


def init_ranks(vertices: DataFrame, page_count: int) -> DataFrame:
    """``(title, rank)`` with every vertex at ``1.0 / page_count``."""
    if page_count < 1:
        raise ValueError("page count N is 0: the corpus has no non-empty line to rank")
    return vertices.select("title", F.lit(1.0 / page_count).alias("rank"))


def sum_inflow(edges: DataFrame, ranks: DataFrame, vertices: DataFrame) -> DataFrame:
    """``(title, inflow)``: shares arriving at each vertex over resolved edges.

    ``edges`` is the edge form ``(src, dst, m)``; ``vertices`` supplies the
    full out-degree ``deg`` of each source.
    """
    senders = ranks.join(vertices.where(F.col("deg") > 0), "title").select(
        F.col("title").alias("src"), (F.col("rank") / F.col("deg")).alias("unit")
    )
    resolved = edges.join(vertices.select(F.col("title").alias("dst")), "dst", "left_semi")
    return (
        resolved.join(senders, "src")
        .select("dst", (F.col("m") * F.col("unit")).alias("share"))
        .groupBy("dst")
        .agg(F.sum("share").alias("inflow"))
        .withColumnRenamed("dst", "title")
    )


def damp(inflow: str = "inflow", damping: float = DEFAULT_DAMPING):
    """The new rank from an inflow column that may be null (no inflow)."""
    return F.lit(1.0 - damping) + F.lit(damping) * F.coalesce(F.col(inflow), F.lit(0.0))


def rank_step(graph: RankGraph, ranks: DataFrame, damping: float = DEFAULT_DAMPING) -> DataFrame:
    """One synchronous round: ``(title, rank)`` in, ``(title, rank)`` out.

    Vertices without inflow keep the constant term; vertices without targets
    receive rank and send none.
    """
    inflow = sum_inflow(graph.edges, ranks, graph.vertices)
    return graph.vertices.join(inflow, "title", "left").select("title", damp("inflow", damping).alias("rank"))


#: Edge bytes that one partition of the round loop should hold at most.
PARTITION_BYTES = 64 << 20


def _partitions(spark: SparkSession, vertices: int, title_bytes: int, targets: int) -> int:
    """Partitions of the round loop: the session's number, or more if the edges need it."""
    edge_bytes = targets * (2 * title_bytes // max(vertices, 1) + 32)
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-edge_bytes // PARTITION_BYTES))


@dataclass
class PreparedGraph:
    """A :class:`RankGraph` laid out for the round loop.

    ``vertices(title, deg)`` is hash-partitioned by title and ``edges(src, dst,
    m)`` -- resolved to vertex targets -- by source, with the same partition
    count; both are persisted. Call :meth:`release` when done.
    """

    vertices: DataFrame
    edges: DataFrame
    source: RankGraph | None = None
    broadcast_state: bool = False
    heavy: DataFrame | None = None
    heavy_edges: DataFrame | None = None

    def release(self) -> None:
        self.vertices.unpersist()
        self.edges.unpersist()
        for df in (self.heavy, self.heavy_edges):
            if df is not None:
                df.unpersist()
        if self.source is not None:
            self.source.release()


_UNITS = {"": 1, "b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20, "g": 1 << 30, "gb": 1 << 30}

# A source counts as heavy when its out-degree exceeds this many times the
# average number of edges per partition (and at least HEAVY_MIN_DEGREE).
HEAVY_FACTOR = 4
HEAVY_MIN_DEGREE = 100_000


def _broadcast_limit(spark: SparkSession) -> int:
    """The session's broadcast threshold in bytes (-1 when broadcasts are off)."""
    text = str(spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760")).strip().lower()
    digits = text.rstrip("abcdefghijklmnopqrstuvwxyz")
    return int(float(digits) * _UNITS.get(text[len(digits):], 1)) if digits.lstrip("-") else -1


def _heavy_sources(
    vertices: DataFrame, threshold: int, budget: int
) -> tuple[DataFrame | None, int]:
    """Titles with ``deg > threshold`` whose total size fits ``budget`` bytes.

    At most ``sum(deg) / threshold`` titles qualify. If their measured size
    exceeds the budget the threshold is raised until it fits, so the set that
    is broadcast every round has a proven bound.
    """
    while True:
        row = vertices.where(F.col("deg") > threshold).agg(
            F.count(F.lit(1)).alias("n"), F.sum(F.octet_length("title")).alias("b")
        ).first()
        n, size = int(row["n"]), int(row["b"] or 0) + 16 * int(row["n"])
        if n == 0:
            return None, threshold
        if size <= budget:
            heavy = vertices.where(F.col("deg") > threshold).select(F.col("title").alias("src"))
            return heavy.persist(StorageLevel.MEMORY_AND_DISK), threshold
        threshold *= 4


def _laid_out(df: DataFrame, parts: int, *keys: str) -> DataFrame:
    """Partitioned and sorted by the keys once, so that merge joins can stream and spill."""
    return df.repartition(parts, *keys).sortWithinPartitions(*keys).persist(StorageLevel.MEMORY_AND_DISK)


def prepare_graph(
    graph: RankGraph,
    partitions: int | None = None,
    broadcast_bytes: int | None = None,
    heavy_degree: int | None = None,
) -> PreparedGraph:
    """Partition and persist a graph once, before the rounds reuse it.

    The exact size of the per-round state -- vertex count and title bytes,
    measured here -- decides the join strategy of the rounds: a state within
    ``broadcast_bytes`` (default: the session's broadcast threshold) is
    broadcast to the edges; a larger one stays co-partitioned with them.

    Co-partitioning puts all edges of one source in one partition, so a source
    with a huge out-degree would make one task do its work every round. Such
    heavy sources (out-degree above ``heavy_degree``, by default a multiple of
    the average edges per partition) are split off: their edges are spread by
    (source, target) and meet their ranks through a broadcast of the heavy
    sources' per-round shares, whose size is measured and bounded.
    """
    spark = graph.vertices.sparkSession
    stats = graph.vertices.agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.octet_length("title")).alias("b"), F.sum("deg").alias("e")
    ).first()
    parts = partitions or _partitions(spark, int(stats["n"]), int(stats["b"] or 0), int(stats["e"] or 0))
    vertices = _laid_out(graph.vertices, parts, "title")
    state_bytes = int(stats["b"] or 0) + 32 * int(stats["n"])
    limit = _broadcast_limit(spark) if broadcast_bytes is None else broadcast_bytes
    small = 0 <= state_bytes <= limit
    resolved = resolve(graph)
    heavy = None
    if not small:
        threshold = heavy_degree
        if threshold is None:
            threshold = max(HEAVY_MIN_DEGREE, HEAVY_FACTOR * int(stats["e"] or 0) // parts)
        heavy, _ = _heavy_sources(vertices, threshold, max(limit, 1 << 20))
    if heavy is None:
        edges = _laid_out(resolved, parts, "src")
        return PreparedGraph(vertices=vertices, edges=edges, source=graph, broadcast_state=small)
    light = resolved.join(F.broadcast(heavy), "src", "left_anti")
    edges = _laid_out(light, parts, "src")
    heavy_edges = (
        resolved.join(F.broadcast(heavy), "src", "left_semi")
        .repartition(parts, "src", "dst")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    return PreparedGraph(
        vertices=vertices, edges=edges, source=graph, broadcast_state=False, heavy=heavy, heavy_edges=heavy_edges
    )


def arriving(prepared: PreparedGraph, unit: DataFrame) -> DataFrame:
    """``(title, inflow)``: what reaches each vertex when every link of ``src`` carries ``unit``.

    ``unit`` is ``(src, unit)``. A small state is broadcast to the edges; otherwise both
    sides are merged in the partitioning and order that they already have.
    """
    small = prepared.broadcast_state
    shares = prepared.edges.join(F.broadcast(unit) if small else unit.hint("merge"), "src").select(
        "dst", (F.col("m") * F.col("unit")).alias("share")
    )
    if prepared.heavy is not None:
        heavy_units = unit.join(F.broadcast(prepared.heavy), "src", "left_semi")
        shares = shares.unionByName(
            prepared.heavy_edges.join(F.broadcast(heavy_units), "src").select(
                "dst", (F.col("m") * F.col("unit")).alias("share")
            )
        )
    return shares.groupBy("dst").agg(F.sum("share").alias("inflow")).withColumnRenamed("dst", "title")


def _step(prepared: PreparedGraph, state: DataFrame, damping: float) -> DataFrame:
    """One round on ``state(title, deg, rank)``; returns the same shape.

    ``state`` keeps the vertex partitioning (it comes out of the left join
    with the vertex table), so joining it to the edges moves neither side.
    """
    unit = state.where(F.col("deg") > 0).select(
        F.col("title").alias("src"), (F.col("rank") / F.col("deg")).alias("unit")
    )
    inflow = arriving(prepared, unit)
    # The inflow comes out of its aggregation hash-partitioned by target, like
    # the vertex table by title, so this join needs no exchange either way.
    return prepared.vertices.join(inflow.hint("merge"), "title", "left").select(
        "title", "deg", damp("inflow", damping).alias("rank")
    )


def _with_degree(prepared: PreparedGraph, ranks: DataFrame) -> DataFrame:
    return prepared.vertices.join(ranks.select("title", "rank"), "title").select("title", "deg", "rank")


def round_from(prepared: PreparedGraph, state: DataFrame, damping: float) -> DataFrame:
    """One round on a prepared graph; ``state`` is ``(title, rank)``."""
    return _step(prepared, _with_degree(prepared, state), damping).select("title", "rank")


def iterate_ranks(
    graph: RankGraph | PreparedGraph,
    ranks: DataFrame,
    iterations: int = DEFAULT_ITERATIONS,
    damping: float = DEFAULT_DAMPING,
    *,
    checkpoint_dir: str | None = None,
    checkpoint_every: int = 2,
    on_round: Callable[[int, DataFrame], DataFrame | None] | None = None,
    first_round: int = 1,
) -> DataFrame:
    """Apply the round rule ``iterations`` times; returns ``(title, rank)``.

    ``checkpoint_dir``: a folder on shared storage under which every
    ``checkpoint_every`` rounds the state is written and read back. That cuts
    the lineage (a lost executor costs at most that many rounds) and keeps the
    query plan small; without it the plan grows with every round. The caller
    owns the folder and removes it when the result is no longer needed.
    ``on_round(k, state)`` is called after round k (numbered from
    ``first_round``) with the ``(title, rank)`` state; a DataFrame it returns
    becomes the state (used to save every round and continue from the saved
    copy).
    """
    if iterations < 0:
        raise ValueError("iterations must not be negative")
    prepared = graph if isinstance(graph, PreparedGraph) else prepare_graph(graph)
    spark = ranks.sparkSession
    state = _with_degree(prepared, ranks) if "deg" not in ranks.columns else ranks.select("title", "deg", "rank")
    run_id = uuid.uuid4().hex
    last = first_round + iterations - 1
    # With heavy sources split off, a round reads its input state twice, so
    # the plan must be cut after every round or it would double each time.
    every = 1 if prepared.heavy is not None else checkpoint_every
    for k in range(first_round, last + 1):
        state = _step(prepared, state, damping)
        if on_round is not None:
            replaced = on_round(k, state.select("title", "rank"))
            if replaced is not None:
                state = _with_degree(prepared, replaced)
        elif every > 0 and (k - first_round + 1) % every == 0 and k < last:
            if checkpoint_dir is not None:
                path = f"{checkpoint_dir.rstrip('/')}/ranks-{run_id}-round-{k:04d}"
                state.write.parquet(path)
                state = spark.read.parquet(path)
            elif prepared.heavy is not None:
                checkpoint_root(spark)
                state = state.checkpoint()
    return state.select("title", "rank")


def sort_ranks(ranks: DataFrame) -> DataFrame:
    """``(title, rank)`` ordered by rank descending, equal ranks by title.

    A global sort: Spark range-partitions on the sort key, so the output parts
    in name order are in rank order and no single task sees all rows.
    """
    return ranks.select("title", "rank").orderBy(F.col("rank").desc(), F.col("title").asc())
