"""Sources, sinks and whole jobs over files in a fresh temporary folder."""

import gzip
import os

import pytest

from linkrank.plans import jobs
from linkrank.plans.restartable import last_complete_round, rank_corpus_restartable_job
from linkrank.sources.text import (
    read_corpus,
    read_link_graph,
    read_lines,
    read_rank_state,
    read_ranking,
    write_rank_state,
)
from tests.test_fixtures import CLOSED, MARKUP, REPEATS


def write_file(path, lines, compress=False):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    data = "".join(line + "\n" for line in lines).encode("utf-8")
    if compress:
        with gzip.open(path, "wb") as f:
            f.write(data)
    else:
        with open(path, "wb") as f:
            f.write(data)


def test_read_lines_union_keeps_repeats(spark, tmp_dir):
    write_file(f"{tmp_dir}/d/a.txt", ["one", "", "two\rstill two and\u0085more"])
    write_file(f"{tmp_dir}/d/b.txt.gz", ["three"], compress=True)
    write_file(f"{tmp_dir}/e/c.txt", ["four"])
    entries = [f"{tmp_dir}/d/a.txt", f"{tmp_dir}/d/*.gz", f"{tmp_dir}/e", f"{tmp_dir}/d/a.txt"]
    values = sorted(r.value for r in read_lines(spark, entries).collect())
    assert values == sorted(["one", "", "two\rstill two and\u0085more"] * 2 + ["three", "four"])
    # A comma-separated string is a list of entries.
    assert read_corpus(spark, f"{tmp_dir}/e,{tmp_dir}/d/b.txt.gz").count() == 2


def test_ranking_job_writes_ordered_lines_and_refuses_existing_output(spark, tmp_dir):
    write_file(f"{tmp_dir}/in/part-0.txt", CLOSED[:2])
    write_file(f"{tmp_dir}/in/part-1.txt.gz", CLOSED[2:], compress=True)
    out = f"{tmp_dir}/out"
    jobs.rank_corpus_job(spark, [f"{tmp_dir}/in"], out)
    lines = []
    for name in sorted(os.listdir(out)):
        if name.startswith("part-"):
            with open(f"{out}/{name}", encoding="utf-8") as f:
                lines += f.read().splitlines()
    assert [line.split("\t")[0] for line in lines] == ["C", "A", "B", "D"]
    assert lines[-1] == "D\t0.15000000000000002"
    with pytest.raises(FileExistsError):
        jobs.rank_corpus_job(spark, [f"{tmp_dir}/in"], out)
    # A second run to another folder gives the same result and leaves no scratch.
    jobs.rank_corpus_job(spark, [f"{tmp_dir}/in"], f"{tmp_dir}/out2")
    assert read_ranking(spark, out).collect() == read_ranking(spark, f"{tmp_dir}/out2").collect()
    root = spark.sparkContext.getCheckpointDir().replace("file:", "")
    assert not [n for n in os.listdir(root) if n.startswith("linkrank-rank-")]


def test_link_graph_text_round_trip(spark, tmp_dir):
    write_file(f"{tmp_dir}/in/c.txt", MARKUP)
    jobs.build_link_graph_job(spark, f"{tmp_dir}/in", f"{tmp_dir}/graph")
    graph = {r.title: r.links for r in read_link_graph(spark, f"{tmp_dir}/graph").collect()}
    assert set(graph) == {"Hub", "New York", "NewYork", "Paris"}
    # "Paris, Texas" held ", " and comes back as two pieces.
    assert graph["Hub"] == ["File:x|see Paris", "New York", "Paris", "Texas", "Paris|city", "[Paris", "paris"]


def test_rank_state_round_trip_and_rejects_bad_targets(spark, tmp_dir):
    state = spark.createDataFrame(
        [("A", 0.25, ["B", "", "C"]), ("B", 1.2345e-4, []), ("C", 0.15000000000000002, ["A"])],
        "title string, rank double, targets array<string>",
    )
    write_rank_state(state, f"{tmp_dir}/state")
    back = {r.title: (r.rank, r.targets) for r in read_rank_state(spark, f"{tmp_dir}/state").collect()}
    assert back == {"A": (0.25, ["B", "", "C"]), "B": (1.2345e-4, []), "C": (0.15000000000000002, ["A"])}
    bad = spark.createDataFrame([("A", 0.5, ["x###LINKS###y"])], "title string, rank double, targets array<string>")
    with pytest.raises(Exception, match="cannot hold"):
        write_rank_state(bad, f"{tmp_dir}/bad")


def test_read_rank_state_fails_on_malformed_lines(spark, tmp_dir):
    write_file(f"{tmp_dir}/s/p.txt", ["A\t0.5###LINKS###B", "no tab here"])
    with pytest.raises(Exception, match="malformed"):
        read_rank_state(spark, f"{tmp_dir}/s").collect()
    write_file(f"{tmp_dir}/t/p.txt", ["A\tnot-a-number###LINKS###B"])
    with pytest.raises(Exception):
        read_rank_state(spark, f"{tmp_dir}/t").collect()


def test_setup_round_and_sort_chain_through_text(spark, tmp_dir):
    write_file(f"{tmp_dir}/g/part-r-00000", ["A\t[B, C]", "B\t[C]", "C\t[A]", "D\t[C, x\ty]"])
    jobs.setup_rank_state_job(spark, f"{tmp_dir}/g", 4, f"{tmp_dir}/s0")
    s0 = {r.title: (r.rank, r.targets) for r in read_rank_state(spark, f"{tmp_dir}/s0").collect()}
    assert s0 == {"A": (0.25, ["B", "C"]), "B": (0.25, ["C"]), "C": (0.25, ["A"]), "D": (0.25, [])}
    jobs.rank_round_job(spark, f"{tmp_dir}/s0", f"{tmp_dir}/s1")
    s1 = {r.title: r.rank for r in read_rank_state(spark, f"{tmp_dir}/s1").collect()}
    assert s1["C"] == pytest.approx(0.15 + 0.85 * (0.125 + 0.25))
    assert s1["D"] == 0.15000000000000002
    jobs.sort_rank_state_job(spark, f"{tmp_dir}/s1", f"{tmp_dir}/sorted")
    assert [r.title for r in read_ranking(spark, f"{tmp_dir}/sorted").collect()][0] == "C"
    with pytest.raises(ValueError):
        jobs.setup_rank_state_job(spark, f"{tmp_dir}/g", 0, f"{tmp_dir}/s-bad")


def test_restartable_ranking_resumes_from_last_complete_round(spark, tmp_dir):
    write_file(f"{tmp_dir}/in/c.txt", REPEATS + MARKUP)
    state_dir = f"{tmp_dir}/state"
    assert not rank_corpus_restartable_job(
        spark, [f"{tmp_dir}/in"], f"{tmp_dir}/out", state_dir, max_rounds_this_run=3
    )
    assert last_complete_round(spark, state_dir)[0] == 3
    assert rank_corpus_restartable_job(spark, [f"{tmp_dir}/in"], f"{tmp_dir}/out", state_dir)
    assert last_complete_round(spark, state_dir)[0] == 10
    jobs.rank_corpus_job(spark, [f"{tmp_dir}/in"], f"{tmp_dir}/direct")
    resumed = read_ranking(spark, f"{tmp_dir}/out").collect()
    direct = read_ranking(spark, f"{tmp_dir}/direct").collect()
    assert [r.title for r in resumed] == [r.title for r in direct]
    assert [r.rank for r in resumed] == pytest.approx([r.rank for r in direct], rel=1e-12)


def test_merged_corpus_quarantines_untagged_lines(spark, tmp_dir):
    wiki = spark.createDataFrame(
        [("w", 0, CLOSED[0]), ("w", 1, CLOSED[1]), ("w", 2, CLOSED[2]), ("w", 3, CLOSED[3])],
        "file string, line_offset bigint, value string",
    )
    # Made-up uploaded lines: one good page, a cut tag, upper-case tags, blank.
    uploads = spark.createDataFrame(
        [("u", 0, "<title>E</title>[[C]]"), ("u", 9, "<title>F</titl [[C]]"), ("u", 20, "<TITLE>G</TITLE>"),
         ("u", 30, " "), ("u", 31, "")],
        "file string, line_offset bigint, value string",
    )
    out, quarantine = f"{tmp_dir}/out", f"{tmp_dir}/q"
    jobs.rank_merged_corpus_job(spark, [wiki, uploads], out, quarantine)
    bad = sorted((r.file, r.line_offset) for r in jobs.quarantine_table(spark, quarantine).collect())
    assert bad == [("u", 9), ("u", 20), ("u", 30)]
    assert {r.title for r in read_ranking(spark, out).collect()} == {"A", "B", "C", "D", "E"}


def test_merged_link_graphs_share_titles(spark, tmp_dir):
    from fractions import Fraction

    from linkrank.plans.merge import merge_link_graphs_job
    from tests.test_rank_properties import exact_rounds

    first = spark.createDataFrame([("A\t[B]",), ("B\t[A, C]",)], "value string")
    second = spark.createDataFrame([("A\t[C, Missing]",), ("C\t[A]",)], "value string")
    merge_link_graphs_job(spark, [first, second], f"{tmp_dir}/out")
    got = {r.title: r.rank for r in read_ranking(spark, f"{tmp_dir}/out").collect()}
    targets = {"A": ["B", "C", "Missing"], "B": ["A", "C"], "C": ["A"]}
    want = exact_rounds(targets, Fraction(1, 3), 10, Fraction(85, 100))
    assert got == pytest.approx({t: float(v) for t, v in want.items()}, rel=1e-12)


def test_saved_graph_is_merged_with_the_corpus_graph(spark, tmp_dir):
    from fractions import Fraction

    from linkrank.plans.tables import merge_link_graphs
    from tests.test_rank_properties import exact_rounds

    page = "<title>A</title><text>[[B]] [[C]]</text>"
    spark.createDataFrame([("d", 0, page)], "dump string, line_offset long, value string").write.parquet(f"{tmp_dir}/wiki_lines.parquet")
    saved = [("g", 0, "A\t[B]"), ("g", 1, "B\t[A]")]
    spark.createDataFrame(saved, "file string, line_offset long, value string").write.parquet(f"{tmp_dir}/graph_lines.parquet")
    ranks = {r.title: r.rank for r in merge_link_graphs(spark, tmp_dir).collect()}
    want = exact_rounds({"A": ["B", "C", "B"], "B": ["A"]}, Fraction(1, 2), 10, Fraction(85, 100))
    assert ranks == pytest.approx({t: float(v) for t, v in want.items()}, rel=1e-12)


def test_pages_are_counted_over_all_files(spark, tmp_dir):
    write_file(f"{tmp_dir}/in/a.txt", [*CLOSED, "", " "])
    write_file(f"{tmp_dir}/in/b.txt.gz", ["", CLOSED[0]], compress=True)
    assert jobs.count_pages_job(spark, f"{tmp_dir}/in") == len(CLOSED) + 2
    assert jobs.count_pages_job(spark, [f"{tmp_dir}/in/b.txt.gz"] * 2) == 2
    assert jobs.count_pages_job(spark, spark.createDataFrame([], "value string")) == 0


def test_saved_graph_and_stopped_ranking_end_like_a_whole_run(spark, tmp_dir):
    from fractions import Fraction

    from tests.test_rank_properties import exact_rounds

    write_file(f"{tmp_dir}/g/part-r-00000", ["A\t[B, C]", "B\t[C]", "C\t[A]", "D\t[C, Missing]"])
    targets = {"A": ["B", "C"], "B": ["C"], "C": ["A"], "D": ["C", "Missing"]}

    def ranks(path):
        return {r.title: r.rank for r in read_ranking(spark, path).collect()}

    def want(page_count):
        exact = exact_rounds(targets, Fraction(1, page_count), 4, Fraction(85, 100))
        return pytest.approx({t: float(v) for t, v in exact.items()}, rel=1e-12)

    jobs.rank_link_graph_job(spark, f"{tmp_dir}/g", f"{tmp_dir}/whole", iterations=4)
    assert ranks(f"{tmp_dir}/whole") == want(4)
    jobs.rank_link_graph_job(spark, f"{tmp_dir}/g", f"{tmp_dir}/counted", iterations=4, page_count=10)
    assert ranks(f"{tmp_dir}/counted") == want(10)
    jobs.setup_rank_state_job(spark, f"{tmp_dir}/g", 4, f"{tmp_dir}/s0")
    jobs.rank_round_job(spark, f"{tmp_dir}/s0", f"{tmp_dir}/s1")
    jobs.resume_ranking_job(spark, f"{tmp_dir}/s1", f"{tmp_dir}/resumed", remaining_rounds=3)
    assert ranks(f"{tmp_dir}/resumed") == want(4)
    with pytest.raises(FileExistsError):
        jobs.resume_ranking_job(spark, f"{tmp_dir}/s1", f"{tmp_dir}/resumed", remaining_rounds=3)
