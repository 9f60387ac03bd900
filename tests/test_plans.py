"""Plan checks: built-in expressions only, and one shuffle per rank round."""

import re

from linkrank.operators.corpus import link_counts, page_count_of
from linkrank.operators.graph import corpus_rank_graph
from linkrank.operators.rank import _step, _with_degree, init_ranks, prepare_graph
from tests.conftest import corpus
from tests.test_fixtures import MARKUP, REPEATS


def plan_nodes(df):
    """``(node name, partitioning)`` of the executed plan of ``df``.

    Adaptive stages are followed into their plans; cached inputs are leaves.
    """
    found = []

    def walk(node):
        name = node.nodeName()
        found.append((name, str(node.outputPartitioning())))
        if name == "AdaptiveSparkPlan":
            walk(node.executedPlan())
        elif name in ("ShuffleQueryStage", "BroadcastQueryStage", "ResultQueryStage"):
            walk(node.plan())
        children = node.children()
        for k in range(children.size()):
            walk(children.apply(k))

    walk(df._jdf.queryExecution().executedPlan())
    return found


def test_no_python_udf_in_the_pipeline(spark):
    counts = link_counts(corpus(spark, REPEATS + MARKUP))
    graph = corpus_rank_graph(counts)
    for df in (counts, graph.edges, graph.vertices):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert not re.search(r"BatchEvalPython|ArrowEvalPython|PythonUDF", plan)
    graph.release()


def test_a_round_shuffles_only_the_inflow(spark):
    counts = link_counts(corpus(spark, REPEATS + MARKUP)).cache()
    prepared = prepare_graph(corpus_rank_graph(counts), broadcast_bytes=-1)
    assert not prepared.broadcast_state
    seeded = _with_degree(prepared, init_ranks(prepared.vertices, page_count_of(counts)))
    state = _step(prepared, seeded, 0.85).cache()  # a state that came out of a round
    state.count()
    nxt = _step(prepared, state, 0.85)
    nxt.collect()
    nodes = plan_nodes(nxt)
    exchanges = [(name, part) for name, part in nodes if name.endswith("Exchange")]
    # The state and the edge table stay where they are; the only data that
    # moves is the partially aggregated inflow, keyed by target.
    assert len(exchanges) == 1
    assert exchanges[0][1].startswith("hashpartitioning(dst")
    assert ("TableCacheQueryStage" in {name for name, _ in nodes})
    state.unpersist()
    prepared.release()
    counts.unpersist()


def test_a_small_state_is_broadcast_by_measured_size(spark):
    counts = link_counts(corpus(spark, REPEATS + MARKUP)).cache()
    prepared = prepare_graph(corpus_rank_graph(counts), broadcast_bytes=1 << 20)
    assert prepared.broadcast_state
    prepared.release()
    counts.unpersist()


def test_lines_are_spread_only_when_the_scan_is_narrow(spark):
    from linkrank.operators.corpus import spread_lines

    cores = spark.sparkContext.defaultParallelism
    narrow = corpus(spark, REPEATS).coalesce(1)
    assert spread_lines(narrow).rdd.getNumPartitions() == cores
    wide = corpus(spark, REPEATS * 10).repartition(cores * 2)
    assert spread_lines(wide).rdd.getNumPartitions() == cores * 2


def test_edge_table_reuses_the_title_partitioning(spark):
    counts = link_counts(corpus(spark, REPEATS + MARKUP)).cache()
    graph = corpus_rank_graph(counts, heavy_links=10**9)
    graph.edges.collect()
    shuffle_keys = [part for name, part in plan_nodes(graph.edges) if name == "Exchange"]
    # Link counts and the per-title aggregates are shuffled by title; the
    # grouping into (src, dst) edges adds no shuffle of its own.
    assert not any(p.startswith("hashpartitioning(src") for p in shuffle_keys)
    graph.release()
    counts.unpersist()
