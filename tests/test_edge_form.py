"""The scalable edge form of the corpus graph against the plain array form.

Random pages with awkward links (commas, brackets, spaces, control
characters, tabs, repeats) are built here; both paths start from the same
extracted links and must give the same multiset of (source, target) edges and
the same out-degrees.
"""

import random
from collections import Counter

import pytest

from linkrank.operators.corpus import link_counts
from linkrank.operators.graph import corpus_rank_graph, link_graph_from_counts, normalize_targets
from tests.conftest import corpus

ALPHABET = ["a", "b", "B", ",", ",", "[", "]", " ", "\x01", "\x0b", "é", "|", "\t"]


def random_link(rng):
    return "".join(rng.choice(ALPHABET) for _ in range(rng.randint(1, 5)))


def random_corpus(rng, pages=60):
    lines = []
    titles = [f"T{i}" for i in range(12)] + ["T1\tx", " T2 "]
    for _ in range(pages):
        links = " ".join(f"[[{random_link(rng)}]]" for _ in range(rng.randint(0, 6)))
        lines.append(f"<title>{rng.choice(titles)}</title><text>{links}</text>")
    lines += ["", "<title> </title>[[a]]"]
    return lines


@pytest.mark.parametrize("heavy_links", [None, 3])
def test_edge_form_equals_array_form(spark, heavy_links):
    rng = random.Random(7)
    for _ in range(2):
        counts = link_counts(corpus(spark, random_corpus(rng))).cache()
        arrays = normalize_targets(link_graph_from_counts(counts)).collect()
        want_edges = Counter()
        want_deg = {}
        for r in arrays:
            want_deg[r.title] = len(r.targets)
            for t in r.targets:
                want_edges[(r.title, t)] += 1
        graph = corpus_rank_graph(counts, heavy_links=heavy_links)
        got_edges = Counter({(r.src, r.dst): r.m for r in graph.edges.collect()})
        got_deg = {r.title: r.deg for r in graph.vertices.collect()}
        graph.release()
        counts.unpersist()
        assert got_deg == want_deg
        assert got_edges == want_edges


def test_link_counts_carry_the_page_count(spark):
    lines = ["<title>A</title>[[B]] [[B]]", "", "<title> </title>[[A]]", "<title>A</title>[[C]]"]
    rows = {(r.title, r.link): r.cnt for r in link_counts(corpus(spark, lines)).collect()}
    assert rows == {(None, None): 3, ("A", "B"): 2, ("A", "C"): 1}
