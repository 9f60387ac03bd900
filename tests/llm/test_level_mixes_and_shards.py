"""Mixing and sharding of small tables in which few documents hold most of the words."""

import random

import pytest
from pyspark.sql import functions as F

from linkrank.llm import mixing, sharding


def uneven(spark, seed):
    """Sources of ten documents, one of them as large as the rest of its source together."""
    chosen = random.Random(seed)
    rows = []
    for source in range(12):
        sizes = [chosen.randint(20, 400) for _ in range(9)]
        rows += [(f"s{source:02}", n) for n in [*sizes, sum(sizes)]]
    table = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, source string, n int")
    return table.select("doc_id", "source", F.repeat(F.lit("w "), F.col("n")).alias("text"))


def test_small_sources_come_near_their_targets(spark):
    docs = uneven(spark, 1)
    plan = mixing.plan_mix(docs).join(docs.select("doc_id", "source"), "doc_id").toPandas()
    assert len(plan) == docs.count() and plan["copies"].between(0, 3).all()
    for _, rows in plan.groupby("source"):
        assert (rows["copies"] * rows["size"]).sum() == pytest.approx(rows["target"].iloc[0], rel=0.05)


@pytest.mark.parametrize("seed", range(5))
def test_whole_copies_leave_a_total_within_reach(spark, seed):
    """What is missed is at most half of what one document is larger than all copies of those after it."""
    chosen = random.Random(seed)
    sizes = sorted((chosen.randint(1, 500) for _ in range(5)), reverse=True)
    target = sum(sizes) * chosen.uniform(0.1, 3)
    table = spark.createDataFrame([([(n,) for n in sizes], target, sum(sizes))], "large array<struct<size: long>>, t double, s long")
    found = table.select(mixing.whole_copies(F.col("large"), F.col("t"), F.col("s"), 3).alias("x")).first().x
    taken = sum(n * c for n, c in zip(sizes, found.copies, strict=True))
    assert found.rest == 0 and found.left == pytest.approx(target - taken)
    gaps = [(n - 3 * sum(sizes[i + 1 :])) / 2 for i, n in enumerate(sizes)]
    assert abs(target - taken) <= max(gaps) + 1e-6


@pytest.mark.parametrize("n_shards", [1, 7, 16])
def test_row_counts_of_shards_are_at_most_one_apart(spark, n_shards):
    docs = uneven(spark, 2)
    placed = sharding.shard_documents(docs, n_shards, level="rows").toPandas()
    counts = placed.groupby("shard").size().reindex(range(n_shards), fill_value=0)
    assert len(placed) == docs.count() and counts.max() - counts.min() <= 1
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in placed.groupby("shard")["slot"])


def test_few_documents_move_when_a_shard_joins(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"))
    before, after = (sharding.shard_documents(docs, n, level="rows").toPandas().set_index("doc_id")["shard"] for n in (15, 16))
    assert (before != after.reindex(before.index)).mean() < 0.3
