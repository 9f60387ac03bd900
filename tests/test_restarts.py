"""Late files, restarts with another corpus, and reruns after a failure."""

import os
import time

import pytest

from linkrank.operators.rank import _heavy_sources
from linkrank.plans import tables
from linkrank.plans.jobs import rank_merged_corpus_job
from linkrank.plans.restartable import rank_corpus_restartable_job
from linkrank.sources.text import parse_rank_state, read_corpus, read_ranking
from linkrank.streaming.jobs import extract_links_stream, latest_snapshot, link_graph_stream
from tests.conftest import corpus

X = ["<title>A</title>[[B]]", "<title>B</title>[[A]]"]
Y = ["<title>X</title>[[Y]]", "<title>Y</title>[[X]]"]


def write(path, lines, days_old=0):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write("".join(line + "\n" for line in lines))
    os.utime(path, (time.time() - days_old * 86400,) * 2)


@pytest.mark.parametrize("stream", [extract_links_stream, link_graph_stream])
def test_a_file_dated_long_ago_still_arrives(spark, tmp_dir, stream):
    for name, lines, age in (("new", X, 0), ("old", Y, 30)):
        write(f"{tmp_dir}/in/{name}.txt", lines, age)
        stream(spark, f"{tmp_dir}/in", f"{tmp_dir}/out", f"{tmp_dir}/ck", {"availableNow": True}).awaitTermination()
    out = f"{tmp_dir}/out" if stream is extract_links_stream else latest_snapshot(spark, f"{tmp_dir}/out")
    assert {r.title for r in spark.read.parquet(out).collect()} == {"A", "B", "X", "Y"}


def test_state_of_another_corpus_is_refused_and_nothing_stays_cached(spark, tmp_dir):
    spark.catalog.clearCache()
    held = spark.sparkContext._jsc.getPersistentRDDs().size()
    out, state = f"{tmp_dir}/out", f"{tmp_dir}/state"
    assert not rank_corpus_restartable_job(spark, corpus(spark, X), out, state, max_rounds_this_run=2)
    with pytest.raises(ValueError, match="other lines"):
        rank_corpus_restartable_job(spark, corpus(spark, Y), out, state)
    assert rank_corpus_restartable_job(spark, corpus(spark, X), out, state)
    assert {r.title for r in read_ranking(spark, out).collect()} == {"A", "B"}
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == held


def test_a_merge_without_pages_can_be_rerun(spark, tmp_dir):
    def lines(values):
        return spark.createDataFrame([("f", i, v) for i, v in enumerate(values)], "file string, line_offset long, value string")

    out, aside = f"{tmp_dir}/out", f"{tmp_dir}/aside"
    with pytest.raises(ValueError):
        rank_merged_corpus_job(spark, [lines(["no tags"])], out, aside)
    rank_merged_corpus_job(spark, [lines([*X, "no tags"])], out, aside)
    assert read_ranking(spark, out).count() == 2 and spark.read.parquet(aside).count() == 1


def test_one_scan_reads_braces_repeats_and_keyed_folders(spark, tmp_dir):
    write(f"{tmp_dir}/a.txt", ["a"])
    write(f"{tmp_dir}/b.txt", ["b"])
    write(f"{tmp_dir}/keyed/dt=1/c.txt", ["c"])
    write(f"{tmp_dir}/keyed/d.txt", ["d"])
    read = read_corpus(spark, f"{tmp_dir}/{{a,b}}.txt,{tmp_dir}/a.txt,{tmp_dir}/keyed")
    assert read.columns == ["value"]
    assert sorted(r.value for r in read.collect()) == ["a", "a", "b", "c", "d"]


def test_an_unreadable_rank_fails_in_any_session(spark):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(Exception, match="malformed rank-state line"):
            parse_rank_state(corpus(spark, ["A\tabc###LINKS###B"])).collect()
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_the_heavy_threshold_rises_until_the_set_fits(spark):
    vertices = spark.createDataFrame([(f"title{k:04d}", 4**k) for k in range(8)], "title string, deg long")
    heavy, threshold = _heavy_sources(vertices, 3, 60)
    assert threshold == 3 * 4**5 and {r.src for r in heavy.collect()} == {"title0006", "title0007"}
    heavy.unpersist()


def test_custom_ranking_runs_twenty_rounds(spark, data_root):
    rows = tables.rank_corpus_custom(spark, os.path.join(data_root, "sf0.001")).collect()
    assert min(r.rank for r in rows) == pytest.approx(0.1)
    assert [r.rank for r in rows] == sorted((r.rank for r in rows), reverse=True)
