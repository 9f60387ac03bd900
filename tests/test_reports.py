"""Ranking reports on small corpora with values worked out by hand."""

import pytest

from linkrank.plans.reports import missing_pages, rank_changes, top_pages
from tests.conftest import corpus

# A links to B twice and to a missing page; B links to A. C has no link and is a page all the same.
LINES = ["<title>A</title>[[B]][[B]][[Gone]][[C]]", "<title>B</title>[[A]]", "<title>C</title>"]


def expected():
    a = b = 1 / 3
    for _ in range(10):
        a, b = 0.15 + 0.85 * b, 0.15 + 0.85 * a / 2
    return a, b


def test_top_pages_hold_shares_of_all_rank(spark):
    a, b = expected()
    rows = top_pages(corpus(spark, LINES)).collect()
    assert [(r.title, r.in_links) for r in rows] == [("A", 1), ("B", 2)]
    assert [r.rank for r in rows] == pytest.approx([a, b])
    assert [r.share for r in rows] == pytest.approx([a / (a + b), b / (a + b)])
    assert [r.title for r in top_pages(corpus(spark, LINES), top=1).collect()] == ["A"]


def test_missing_pages_lose_a_quarter_of_their_source(spark):
    rows = missing_pages(corpus(spark, LINES)).collect()
    assert [(r.target, r.links) for r in rows] == [("Gone", 1)]
    assert rows[0].lost_rank == pytest.approx(expected()[0] / 4)


def test_changes_mark_new_pages_and_keep_old_ones(spark):
    a, b = expected()
    rows = {r.title: r for r in rank_changes(corpus(spark, LINES[1:]), corpus(spark, LINES)).collect()}
    assert rows["A"].rank_before is None and rows["A"].delta is None
    assert rows["B"].rank_before == pytest.approx(0.15) and rows["B"].delta == pytest.approx(b - 0.15, abs=1e-8)
    none = rank_changes(corpus(spark, [""]), corpus(spark, LINES)).collect()
    assert {r.rank_before for r in none} == {None}
