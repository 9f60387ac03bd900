"""Small hand-checked corpora: the rank rule, markup rules and failures."""

import pytest

from linkrank.operators.corpus import count_pages, extract_links, extract_titles
from linkrank.operators.graph import build_link_graph, normalize_targets
from tests.conftest import corpus

TWO_CYCLE = ["<title>A</title><text>[[B]]</text>", "<title>B</title><text>[[A]]</text>"]
CLOSED = [
    "<title>A</title><text>[[B]] [[C]]</text>",
    "<title>B</title><text>[[C]]</text>",
    "<title>C</title><text>[[A]]</text>",
    "<title>D</title><text>[[C]]</text>",
]
REPEATS = [
    "<title>A</title><text>[[B]] [[B]] [[A]] [[Sink]]</text>",
    "<title>B</title><text>[[A]]</text>",
    "",
    "<title>Sink</title><text>no links</text>",
    "<title> </title><text>[[A]]</text>",
    "<title> A </title><text>[[Ghost]] [[]] [[ ]]</text>",
]
MARKUP = [
    "<title>Hub</title><text>[[New York]] [[Paris, Texas]] [[Paris|city]] [[paris]] "
    "[[File:x|see [[Paris]] too]] [[[Paris]]]</text>",
    "<title>New York</title><text>[[Hub]]</text>",
    "<title>NewYork</title><text>[[Hub]]</text>",
    "<title>Paris</title><comment>[[Hub]]</comment><text></text>",
]
DELIMITERS = [
    "<title>A</title><text>[[B]] [[C]] [[,D]]</text>",
    "<title>B</title><text>[[A]] [[x\ty]]</text>",
    "<title>C\tz</title><text>[[A]]</text>",
    "<title>D</title><text>[[,]]</text>",
]


def check(got, expected):
    assert [t for t, _ in got] == [t for t, _ in expected]
    for (_, a), (_, b) in zip(got, expected):
        assert a == pytest.approx(b, abs=1e-9)


def test_line_without_title_tags_fails(spark):
    bad = ["<title>A</title>[[B]]", "no tags here [[A]]"]
    assert count_pages(corpus(spark, bad)).first()["n"] == 2
    with pytest.raises(Exception, match="without <title>"):
        extract_titles(corpus(spark, bad)).collect()
    with pytest.raises(Exception, match="without <title>"):
        extract_titles(corpus(spark, ["   "])).collect()


def test_trailing_comma_counts_inner_empty_piece(spark):
    graph = build_link_graph(extract_links(corpus(spark, ["<title>P</title>[[a,]] [[b]]"])))
    assert normalize_targets(graph).first().targets == ["a", "", "b"]


def test_tabbed_title_collides_with_plain_title(spark):
    lines = ["<title>C</title>[[X]] [[Y]]", "<title>C\tz</title>[[Q]]"]
    graph = build_link_graph(extract_links(corpus(spark, lines)))
    assert [(r.title, r.targets) for r in normalize_targets(graph).collect()] == [("C", ["X", "Y"])]


def test_marker_text_is_an_ordinary_target(spark):
    lines = ["<title>A</title>[[x###LINKS###y]] [[B]]", "<title>B</title>[[A]]"]
    graph = build_link_graph(extract_links(corpus(spark, lines)))
    targets = {r.title: r.targets for r in normalize_targets(graph).collect()}
    assert targets["A"] == ["B", "x###LINKS###y"]
