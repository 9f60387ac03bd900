"""The whole corpus pipeline, and the sample that its classifier learns from, on tables made up for the test."""

import random

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from linkrank.llm.shared import lowest_hashes

GOOD = "river valley harbour garden teacher library winter letter journey market bridge village".split()
BAD = "click buy cheap winner casino bonus prize deal subscribe offer viagra jackpot".split()


def text(words, seed, n=80):
    chosen = random.Random(seed)
    return " ".join(f"{chosen.choice(words)} {chosen.choice(words)}{chosen.randrange(40)}" for _ in range(n // 2))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """200 own texts, half of them bad, ten near copies, two that share a passage, and a null text."""
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, text(BAD if i % 2 else GOOD, i), f"s{i % 3}") for i in range(200)]
    rows += [(200 + i, text(GOOD, 2 * i) + " changed", "s0") for i in range(10)]
    passage = text(GOOD, 999, 60)
    rows += [(300 + i, f"{text(GOOD, 500 + i)}\n{passage}\n{text(GOOD, 600 + i)}", "s1") for i in range(2)]
    rows += [(400, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    docs = docs.select("doc_id", "text", F.lit("en").alias("lang"), "source", F.length("text").cast("long").alias("n_chars"))
    docs.write.parquet(f"{path}/documents.parquet")
    labels = [(i, 1 - i % 2, 0) for i in range(200)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_each_stage_works_on_what_the_one_before_kept(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == columns
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    good, single, cut, mixed = kept.values()
    assert {i for i in good if i < 200} == set(range(0, 200, 2))
    assert set(single) == set(good) - set(range(200, 210))
    assert set(cut) == set(single)
    assert cut[300] == single[300] and len(cut[301]) < len(single[301])
    assert set(mixed) <= set(cut)


def test_pipeline_ends_in_tokens_that_decode(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    assert rows and all(r.decodes and r.n_tokens == len(r.token_ids) for r in rows)


def test_sample_holds_the_lowest_hashes(spark):
    rows = spark.range(20_000)
    hashed = sorted((r.h, r.id) for r in rows.select("id", F.xxhash64("id").alias("h")).collect())
    for sample in (1000, 20_000, 30_000):
        found = [r.id for r in lowest_hashes(rows, "id", 20_000, sample).collect()]
        assert found == [i for _, i in hashed[:sample]]
    assert lowest_hashes(rows.where("id < 0"), "id", 0, 10).count() == 0
