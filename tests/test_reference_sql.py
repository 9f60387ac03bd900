"""Table queries against reference SQL run by DuckDB over the same tables."""

import math
import os
from collections import Counter

import duckdb
import pytest

from linkrank.plans import reports, tables
from linkrank.plans.reference_sql import BY_QUERY

TABLES = ["wiki_lines", "upload_lines", "graph_lines", "state_lines"]

QUERIES = {
    "extract_titles": tables.extract_titles,
    "extract_links": tables.extract_links,
    "build_link_graph": tables.build_link_graph,
    "count_pages": tables.count_pages,
    "drop_empty_lines": tables.drop_empty_lines,
    "check_corpus": tables.check_corpus,
    "normalize_targets": tables.normalize_targets,
    "init_ranks": tables.init_ranks,
    "iterate_ranks": tables.iterate_ranks,
    "rank_corpus": tables.rank_corpus_table,
    "rank_merged_corpus": tables.rank_merged_corpus,
    "write_link_graph": tables.write_link_graph,
    "read_rank_state": tables.read_rank_state,
    "edges_with_degree": tables.edges_with_degree,
    "contributions": tables.contributions,
    "resolve_targets": tables.resolve_targets,
    "unresolved_edges": tables.unresolved_edges,
    "sum_inflow": tables.sum_inflow,
    "rank_round": tables.rank_round,
    "resume_ranking": tables.resume_ranking,
    "sort_rank_state": tables.sort_rank_state,
    "read_link_graph": tables.read_link_graph,
    "setup_rank_state": tables.setup_rank_state,
    "rank_link_graph": tables.rank_link_graph,
    "click_distance": tables.click_distance,
    "page_link_audit": tables.page_link_audit,
    "link_groups": tables.link_groups,
    "latest_revisions": tables.latest_revisions,
    "link_history": tables.link_history,
    "top_backlinks": reports.top_backlinks_table,
    "suggest_link_fixes": reports.link_fixes_table,
}


# Queries whose rows come in rank order (rank descending, then title).
ORDERED = {"rank_corpus", "rank_merged_corpus", "resume_ranking", "sort_rank_state", "rank_link_graph"}


def _norm(v):
    if isinstance(v, float):
        return float(f"{v:.10g}") if math.isfinite(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


@pytest.fixture(scope="module")
def duck(data_root):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_root, "sf0.001", f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_reference_sql(spark, duck, data_root, name):
    sql = BY_QUERY[name]
    expected = [tuple(r) for r in duck.execute(sql).fetchall()]
    got = [tuple(r) for r in QUERIES[name](spark, os.path.join(data_root, "sf0.001")).collect()]
    assert Counter(_norm(r) for r in got) == Counter(_norm(r) for r in expected)
    if name in ORDERED:
        assert [_norm(r) for r in got] == [_norm(r) for r in expected]


ODD_QUERIES = ["extract_titles", "build_link_graph", "normalize_targets", "check_corpus", "read_rank_state",
               "setup_rank_state", "rank_corpus", "click_distance", "page_link_audit", "latest_revisions",
               "link_history", "suggest_link_fixes"]


@pytest.mark.parametrize("name", ODD_QUERIES)
def test_query_matches_reference_sql_on_odd_tables(spark, data_root, name):
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables next to the scale folders")
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    expected = [tuple(r) for r in con.execute(BY_QUERY[name]).fetchall()]
    got = [tuple(r) for r in QUERIES[name](spark, folder).collect()]
    assert Counter(_norm(r) for r in got) == Counter(_norm(r) for r in expected)


def test_written_state_reads_back_as_seeded_targets(spark, duck, data_root):
    from linkrank.sources.text import parse_rank_state

    lines = tables.write_rank_state(spark, os.path.join(data_root, "sf0.001"))
    got = {r.title: (r.rank, tuple(r.targets)) for r in parse_rank_state(lines).collect()}
    n = duck.execute(BY_QUERY["count_pages"]).fetchall()[0][0]
    want = {}
    for title, targets in duck.execute(BY_QUERY["normalize_targets"]).fetchall():
        kept = list(targets)
        while kept and kept[-1] == "":
            kept.pop()
        want[title] = (1.0 / n, tuple(kept))
    assert got == want


def test_written_ranking_lines_parse_back_in_rank_order(spark, duck, data_root):
    lines = [r.value for r in tables.write_ranking(spark, os.path.join(data_root, "sf0.001")).collect()]
    parsed = [(line.rsplit("\t", 1)[0], float(line.rsplit("\t", 1)[1])) for line in lines]
    expected = duck.execute(BY_QUERY["rank_corpus"]).fetchall()
    assert [t for t, _ in parsed] == [t for t, _ in expected]
    for (_, a), (_, b) in zip(parsed, expected):
        assert a == pytest.approx(b, rel=1e-9)
