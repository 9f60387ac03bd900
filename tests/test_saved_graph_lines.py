"""Saved link-graph lines: tabs at their ends, and how often a merge reads them."""

import os

import pytest

from linkrank.operators.graph import setup_rank_state
from linkrank.plans.merge import merge_link_graphs_job
from linkrank.sources.text import read_ranking
from tests.conftest import corpus


def test_tabs_at_the_end_do_not_count(spark):
    lines = ["A\t[x, y]\t", "B\t[x]\t\t", "C\t[x\ty]"]
    rows = {r.title: list(r.targets) for r in setup_rank_state(corpus(spark, lines), 3).collect()}
    assert rows == {"A": ["x", "y"], "B": ["x"], "C": []}


def test_a_line_without_a_tab_before_its_end_fails(spark):
    with pytest.raises(Exception, match="without a tab"):
        setup_rank_state(corpus(spark, ["A\t"]), 1).collect()


def test_merged_graphs_are_read_once(spark, tmp_dir):
    read = spark.sparkContext.accumulator(0)

    def seen(row):
        read.add(1)
        return row

    lines = [("A\t[B, B, Gone]",), ("B\t[A]",), ("C\t[]",)]
    graph = spark.createDataFrame(spark.sparkContext.parallelize(lines, 1).map(seen), "value string")
    out = os.path.join(tmp_dir, "ranking")
    merge_link_graphs_job(spark, [graph, spark.createDataFrame([("A\t[C]",)], "value string")], out)
    assert {r.title for r in read_ranking(spark, out).collect()} == {"A", "B", "C"}
    assert read.value == len(lines)
