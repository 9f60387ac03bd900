"""The network of pages on small graphs, against plain versions and hand-checked cases."""

import random

import pytest

from linkrank.operators import network as network_ops
from linkrank.operators.network import click_distance, link_audit, link_cores, link_groups, page_network
from tests.conftest import corpus


def lines_of(links, pages=()):
    """Corpus lines for ``{page: [linked pages]}``; ``pages`` have no link."""
    return [f"<title>{p}</title>{''.join(f'[[{q}]]' for q in to)}" for p, to in [*links.items(), *((p, ()) for p in pages)]]


def random_links(seed, n, m):
    rng = random.Random(seed)
    links = {f"P{i:02d}": [] for i in range(n)}
    for _ in range(m):
        links[f"P{rng.randrange(n):02d}"].append(f"P{min(rng.randrange(n), rng.randrange(n)):02d}")
    return links


def reach(links, start):
    seen, todo = {start}, [start]
    while todo:
        for q in links[todo.pop()]:
            if q not in seen:
                seen.add(q)
                todo.append(q)
    return seen


def peeled(links):
    near = {p: set() for p in links}
    for p, to in links.items():
        for q in to:
            if p != q:
                near[p].add(q)
                near[q].add(p)
    neighbours = {p: len(n) for p, n in near.items()}
    core, k = {}, 0
    while near:
        p = min(near, key=lambda x: len(near[x]))
        k = max(k, len(near[p]))
        core[p] = k
        for q in near.pop(p):
            near[q].discard(p)
    return {p: (neighbours[p], core[p]) for p in links}


@pytest.mark.parametrize(("seed", "n", "m"), [(1, 24, 34)])
def test_groups_and_cores_equal_plain_versions_on_random_graphs(spark, seed, n, m):
    links = random_links(seed, n, m)
    network = page_network(corpus(spark, lines_of(links)))
    to = {p: reach(links, p) for p in links}
    mates = {p: {q for q in to[p] if p in to[q]} for p in links}
    expected = {p: (min(mates[p]), len(mates[p]), all(to[q] <= mates[p] for q in mates[p])) for p in links}
    assert {r.title: (r.group_title, r.pages, r.closed) for r in link_groups(network).collect()} == expected
    assert {r.title: (r.neighbours, r.core) for r in link_cores(network).collect()} == peeled(links)


def test_clicks_have_no_upper_limit(spark):
    chain = {f"C{i}": [f"C{i + 1}", f"C{i}", "C0"] for i in range(50)}
    network = page_network(corpus(spark, lines_of(chain, ["C50", "Island"])))
    clicks = {r.title: r.clicks for r in click_distance(network, "C0").collect()}
    assert clicks == {f"C{i}": i for i in range(51)} | {"Island": None}


def test_no_page_has_the_start_title(spark):
    network = page_network(corpus(spark, lines_of({"A": ["B"], "B": ["A"]})))
    assert {r.clicks for r in click_distance(network).collect()} == {None}


def test_a_target_names_every_title_that_differs_in_spaces(spark):
    lines = ["<title>A</title>[[New York]][[New York]][[A]]", "<title>New York</title>", "<title>NewYork</title>[[Gone]]", "", "<title> </title>"]
    rows = {r.title: tuple(r)[1:] for r in link_audit(page_network(corpus(spark, lines))).collect()}
    assert rows == {"A": (True, 3, 0), "New York": (False, 0, 1), "NewYork": (True, 1, 1)}


def test_pages_without_any_link_are_alone(spark):
    network = page_network(corpus(spark, ["<title>A</title>", "<title>B</title>"]))
    assert sorted(map(tuple, link_groups(network).collect())) == [("A", "A", 1, True), ("B", "B", 1, True)]
    assert sorted(map(tuple, link_cores(network).collect())) == [("A", 0, 0), ("B", 0, 0)]


def test_a_line_without_title_tags_fails(spark):
    with pytest.raises(Exception, match="title"):
        link_audit(page_network(corpus(spark, ["no tags"]))).collect()


def test_core_rounds_do_not_send_the_pages_through_the_driver(spark, monkeypatch):
    network = page_network(corpus(spark, lines_of({"A": ["B", "C"], "B": ["C"], "C": ["D"], "D": []})))
    plans, stored = [], network_ops.stored

    def noted(df, path):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stored(df, path)

    monkeypatch.setattr(network_ops, "stored", noted)
    assert {r.title: r.core for r in link_cores(network).collect()} == {"A": 2, "B": 2, "C": 2, "D": 1}
    assert len(plans) > 3 and not [plan for plan in plans if "Broadcast" in plan]
