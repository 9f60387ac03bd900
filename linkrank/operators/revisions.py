"""Page histories: the newest revision of each page, and when its links came and went."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.functions import links_of
from linkrank.operators.corpus import extract_titles
from linkrank.sources.fs import new_scratch_dir, scratch_dir, stored

OPEN, CLOSE = "<timestamp>", "</timestamp>"


def time_of(value: str | Column) -> Column:
    """Text between the first ``<timestamp>`` of a line and the next ``</timestamp>``; null without both."""
    found = F.regexp_substr(F.col(value) if isinstance(value, str) else value, F.lit(f"(?s){OPEN}.*?{CLOSE}"))
    return F.substring(found, F.lit(len(OPEN) + 1), F.length(found) - len(OPEN) - len(CLOSE))


def newest_lines(lines: DataFrame, key: str) -> DataFrame:
    """``(key, value)``: the line with the greatest timestamp of each key.

    A line without a timestamp is the oldest, and the greatest line wins among equal times.
    Every task first keeps one line for each key, so a page's whole history never meets.
    """
    newest = F.max(F.struct(time_of("value").alias("time"), "value"))
    return lines.groupBy(key).agg(newest.alias("newest")).select(key, "newest.value")


def latest_revisions(corpus: DataFrame) -> DataFrame:
    """``(title, value)``: the newest line of every title, unchanged; blank titles have none."""
    return newest_lines(extract_titles(corpus.select("value")), "title")


def numbered(rows: DataFrame, work: str, *order: str) -> DataFrame:
    """``rows`` with ``at``, the place in the order of the whole table.

    Rows are dealt out by ranges and counted by range, so no task sorts more than one range,
    however many rows share their first columns.
    """
    dealt = stored(rows.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), work)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each partition
    starts = dealt.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("part").orderBy(*order))
    return dealt.withColumn("place", place).join(F.broadcast(starts), "part").select(
        *rows.columns, (F.col("start") + F.col("place")).alias("at")
    )


def dated_links(corpus: DataFrame) -> DataFrame:
    """``(title, time, link)``: the links of every titled line with its time, or a null link if it has none.

    The time is read before the links are listed: next to the explode, it would be looked for
    again in the whole line for each link.
    """
    lines = extract_titles(corpus.select("value")).select(
        "title", F.coalesce(time_of("value"), F.lit("")).alias("time"), links_of("value").alias("links")
    )
    return lines.select("title", "time", F.explode_outer("links").alias("link"))


def link_history(corpus: DataFrame) -> DataFrame:
    """``(title, link, added, removed)``: one row for each unbroken run of revisions with a link.

    Lines of a title with equal timestamps are one revision, which holds all their links.
    ``added`` is the time of a run's first revision and ``removed`` that of the title's next
    revision after it, null if there is none. Revisions are numbered over the whole table, so
    a run begins where the revision numbered one less doesn't hold the link: no join gathers
    the history of a page or of a link.
    """
    spark = corpus.sparkSession
    with scratch_dir(spark, "history") as work:
        held = stored(dated_links(corpus).distinct(), f"{work}/held")
        revisions = stored(numbered(held.select("title", "time").distinct(), f"{work}/times", "title", "time"), f"{work}/revisions")
        following = revisions.select("title", (F.col("at") - 1).alias("at"), F.col("time").alias("next_time"))
        placed = held.where("link is not null").join(revisions, ["title", "time"]).select("title", "link", "at")
        placed = stored(placed, f"{work}/placed")

        def edge(step: int) -> DataFrame:
            beside = placed.select("title", "link", (F.col("at") + step).alias("at"))
            return placed.join(beside, ["title", "link", "at"], "left_anti").withColumn("ends", F.lit(step < 0))

        # In order, every run gives its first revision and then its last one.
        edges = numbered(edge(1).union(edge(-1)).withColumnRenamed("at", "revision"), f"{work}/edges", "title", "link", "revision", "ends")
        edges = stored(edges, f"{work}/numbered")
        ends = edges.where("ends").select((F.col("at") - 1).alias("at"), F.col("revision").alias("last"))
        runs = edges.where("not ends").join(ends, "at")
        runs = runs.join(revisions.select(F.col("at").alias("revision"), F.col("time").alias("added")), "revision")
        runs = runs.join(following.withColumnRenamed("at", "last"), ["title", "last"], "left")
        return stored(runs.select("title", "link", "added", F.col("next_time").alias("removed")), new_scratch_dir(spark, "link-history"))
