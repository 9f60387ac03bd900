"""Rank rounds on random small graphs against exact rational arithmetic."""

import random
from fractions import Fraction

import pytest

from linkrank.operators.graph import rank_graph_from_targets
from linkrank.operators.rank import init_ranks, iterate_ranks, prepare_graph


def exact_rounds(targets, seed, rounds, damping):
    d = Fraction(damping)
    rank = {t: Fraction(seed) for t in targets}
    for _ in range(rounds):
        inflow = {t: Fraction(0) for t in targets}
        for src, outs in targets.items():
            for dst in outs:
                if dst in inflow:
                    inflow[dst] += rank[src] / len(outs)
        rank = {t: (1 - d) + d * inflow[t] for t in targets}
    return rank


def random_graph(rng, n):
    names = [f"p{i}" for i in range(n)]
    return {
        name: [rng.choice(names + ["missing", ""]) for _ in range(rng.randint(0, 4))]
        for name in names
    }


@pytest.mark.parametrize("seed", [1, 2])
def test_rounds_match_exact_fractions(spark, seed):
    rng = random.Random(seed)
    targets = random_graph(rng, 12)
    df = spark.createDataFrame(list(targets.items()), "title string, targets array<string>")
    prepared = prepare_graph(rank_graph_from_targets(df))
    got = {r.title: r.rank for r in iterate_ranks(prepared, init_ranks(prepared.vertices, 20), 6, 0.85).collect()}
    prepared.release()
    want = exact_rounds(targets, Fraction(1, 20), 6, Fraction(85, 100))
    assert set(got) == set(want)
    for title, value in want.items():
        assert got[title] == pytest.approx(float(value), rel=1e-12)
        assert got[title] >= 0.15 - 1e-12


def test_partition_count_does_not_change_ranks(spark):
    rng = random.Random(4)
    targets = random_graph(rng, 10)
    df = spark.createDataFrame(list(targets.items()), "title string, targets array<string>")
    results = []
    for parts in (1, 7):
        prepared = prepare_graph(rank_graph_from_targets(df.repartition(parts)), partitions=parts)
        results.append({r.title: r.rank for r in iterate_ranks(prepared, init_ranks(prepared.vertices, 10), 5).collect()})
        prepared.release()
    assert results[0] == pytest.approx(results[1], rel=1e-12)


def test_heavy_sources_split_off_give_the_same_ranks(spark):
    rng = random.Random(5)
    targets = random_graph(rng, 12)
    # One hub page with many targets, made up for the test.
    targets["hub"] = [f"p{i % 12}" for i in range(40)] + ["missing"] * 5
    df = spark.createDataFrame(list(targets.items()), "title string, targets array<string>")
    plain = prepare_graph(rank_graph_from_targets(df), broadcast_bytes=-1)
    split = prepare_graph(rank_graph_from_targets(df), broadcast_bytes=-1, heavy_degree=10)
    assert plain.heavy is None and split.heavy is not None
    assert {r.src for r in split.heavy.collect()} == {"hub"}
    a = {r.title: r.rank for r in iterate_ranks(plain, init_ranks(plain.vertices, 13), 5).collect()}
    b = {r.title: r.rank for r in iterate_ranks(split, init_ranks(split.vertices, 13), 5).collect()}
    plain.release()
    split.release()
    assert a == pytest.approx(b, rel=1e-12)


def test_single_round_operators_match_exact_fractions(spark):
    from linkrank.operators.rank import rank_step, sum_inflow

    rng = random.Random(6)
    targets = random_graph(rng, 9)
    df = spark.createDataFrame(list(targets.items()), "title string, targets array<string>")
    graph = rank_graph_from_targets(df)
    ranks = init_ranks(graph.vertices, 9)
    want = exact_rounds(targets, Fraction(1, 9), 1, Fraction(85, 100))
    got = {r.title: r.rank for r in rank_step(graph, ranks).collect()}
    assert got == pytest.approx({t: float(v) for t, v in want.items()}, rel=1e-12)
    inflow = {r.title: r.inflow for r in sum_inflow(graph.edges, ranks, graph.vertices).collect()}
    for title, value in want.items():
        received = (value - Fraction(15, 100)) / Fraction(85, 100)
        assert inflow.get(title, 0.0) == pytest.approx(float(received), abs=1e-12)
