"""Streaming jobs over dump files landing one at a time."""

import glob
import os
import shutil

from linkrank.operators.corpus import extract_links
from linkrank.streaming import jobs
from linkrank.streaming.jobs import (
    _snapshot_path,
    count_pages_stream,
    extract_links_stream,
    latest_snapshot,
    link_graph_stream,
    rerank_stream,
)
from tests.conftest import corpus
from tests.test_fixtures import CLOSED, REPEATS

DUMPS = [CLOSED[:2], REPEATS, CLOSED[2:] + ["<title>A</title>[[D]]"]]


def land_and_run(tmp_dir, start):
    landing, out, ck = f"{tmp_dir}/landing", f"{tmp_dir}/out", f"{tmp_dir}/ck"
    os.makedirs(landing)
    os.makedirs(f"{tmp_dir}/stage")
    for i, lines in enumerate(DUMPS):
        staged = f"{tmp_dir}/stage/dump-{i}.txt"
        with open(staged, "w", encoding="utf-8") as f:
            f.write("".join(line + "\n" for line in lines))
        shutil.move(staged, f"{landing}/dump-{i}.txt")
        query = start(landing, out, ck)
        query.awaitTermination()
        assert query.exception() is None
    return out


def all_lines():
    return [line for dump in DUMPS for line in dump]


def test_link_stream_appends_every_occurrence(spark, tmp_dir):
    out = land_and_run(tmp_dir, lambda l, o, c: extract_links_stream(spark, l, o, c, {"availableNow": True}))
    got = sorted(tuple(r) for r in spark.read.parquet(out).select("title", "link").collect())
    want = sorted(tuple(r) for r in extract_links(corpus(spark, all_lines())).collect())
    assert got == want


def test_link_stream_reads_files_that_landed_together_in_one_trigger(spark, tmp_dir):
    os.makedirs(f"{tmp_dir}/landing")
    for i, lines in enumerate(DUMPS):
        with open(f"{tmp_dir}/landing/dump-{i}.txt", "w", encoding="utf-8") as f:
            f.write("".join(line + "\n" for line in lines))
    query = extract_links_stream(spark, f"{tmp_dir}/landing", f"{tmp_dir}/out", f"{tmp_dir}/ck", {"availableNow": True})
    query.awaitTermination()
    assert os.listdir(f"{tmp_dir}/ck/commits").count("0") == 1 and "1" not in os.listdir(f"{tmp_dir}/ck/commits")
    assert spark.read.parquet(f"{tmp_dir}/out").count() == extract_links(corpus(spark, all_lines())).count()


def test_page_count_stream_keeps_running_total(spark, tmp_dir):
    out = land_and_run(tmp_dir, lambda l, o, c: count_pages_stream(spark, l, o, c, {"availableNow": True}))
    assert spark.read.parquet(latest_snapshot(spark, out)).first()["n"] == sum(1 for x in all_lines() if x)


def test_link_graph_stream_merges_titles_across_dumps(spark, tmp_dir):
    out = land_and_run(tmp_dir, lambda l, o, c: link_graph_stream(spark, l, o, c, {"availableNow": True}))
    graph = {r.title: r.links for r in spark.read.parquet(latest_snapshot(spark, out)).collect()}
    # Page A occurs in the first, second and third dump.
    assert graph["A"] == sorted(["B", "C", "B", "B", "A", "Sink", "Ghost", "D"])


def test_link_graph_stream_saves_only_changed_counts(spark, tmp_dir):
    land_and_run(tmp_dir, lambda l, o, c: link_graph_stream(spark, l, o, c, {"availableNow": True}))
    assert glob.glob(f"{tmp_dir}/ck/state/**/*.changelog", recursive=True)


def test_a_finished_snapshot_is_found_in_any_folder(spark, tmp_dir):
    out = f"{tmp_dir}/out{{a,b}}[1]*"
    assert _snapshot_path(spark, out, 3) is not None
    spark.range(1).write.parquet(_snapshot_path(spark, out, 3))
    assert _snapshot_path(spark, out, 3) is None
    assert _snapshot_path(spark, out, 4) is not None


def test_rerank_stream_plans_the_rounds_once(spark, tmp_dir, monkeypatch):
    adaptive, rank = [], jobs.rank_link_counts

    def noted(counts, *args, **options):
        adaptive.append(counts.sparkSession.conf.get("spark.sql.adaptive.enabled"))
        return rank(counts, *args, **options)

    monkeypatch.setattr(jobs, "rank_link_counts", noted)
    monkeypatch.setattr("tests.test_streaming.DUMPS", DUMPS[:1])
    land_and_run(tmp_dir, lambda l, o, c: rerank_stream(spark, l, o, c, trigger={"availableNow": True}))
    assert adaptive == ["false"]
