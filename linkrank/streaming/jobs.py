"""Structured Streaming jobs over corpus dump files as they land in a folder.

The source is Spark's file stream over a landing folder: every new file (plain
or compressed by extension) is picked up once, oldest first, and its lines
become rows. Dump files must appear in the folder atomically (written
elsewhere and moved in), as for any file stream. Progress and aggregation
state live in the checkpoint location, so a stopped query started again with
the same checkpoint continues where it stopped without losing or repeating a
file.

* :func:`extract_links_stream` appends ``(title, link)`` rows to a Parquet table.
* :func:`count_pages_stream` keeps the running page count N.
* :func:`link_graph_stream` keeps per-(title, link) counts as state and
  publishes the whole link graph after each trigger.
* :func:`rerank_stream` keeps the same counts and publishes a fresh full
  ranking after each trigger.

Published snapshots go to ``<output>/snapshot-<batch>``; readers take the
highest complete one (:func:`latest_snapshot`).
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from linkrank.operators.corpus import count_pages, extract_links, link_counts, page_count_of
from linkrank.operators.graph import link_graph_from_counts
from linkrank.operators.rank import DEFAULT_DAMPING, DEFAULT_ITERATIONS
from linkrank.plans.pipeline import rank_link_counts
from linkrank.sources.fs import any_match, exists, list_names, new_scratch_dir, remove_own_tree
from linkrank.sources.text import ranking_lines, read_ranking

_SNAPSHOT = re.compile(r"snapshot-(\d{10})-[0-9a-f]{32}")


#: Files count as new whatever their date: one moved in keeps its old modification time.
#: Spark remembers the names of all files that are younger than this, so that list keeps growing.
ANY_AGE = "36500d"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
#: Each trigger saves the counts that it changed, not the whole state.
CHANGELOG = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"


def corpus_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Streaming corpus ``(value)`` over the files landing in ``landing_dir``."""
    return (
        spark.readStream.format("text")
        .option("lineSep", "\n")
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("maxFileAge", ANY_AGE)
        .load(landing_dir)
    )


def _start(writer, trigger: dict | None) -> StreamingQuery:
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def _start_with_disk_state(spark: SparkSession, writer, trigger: dict | None) -> StreamingQuery:
    """Start a query whose state, a count for every (title, link), outgrows executor memory."""
    wanted = {STATE_STORE: ROCKSDB, CHANGELOG: "true"}
    before = {key: spark.conf.get(key, None) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        return _start(writer, trigger)
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _snapshot_path(spark: SparkSession, output_dir: str, batch_id: int) -> str | None:
    """A new folder for the snapshot of ``batch_id``; None if a replayed batch
    already has a complete one."""
    name = f"snapshot-{batch_id:010d}"
    if any_match(spark, output_dir, f"{name}-*/_SUCCESS"):
        return None
    return f"{output_dir.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def latest_snapshot(spark: SparkSession, output_dir: str) -> str | None:
    """Path of the newest fully written snapshot under ``output_dir``."""
    best: tuple[int, str | None] = (-1, None)
    for name in list_names(spark, output_dir):
        m = _SNAPSHOT.fullmatch(name)
        if m and int(m.group(1)) > best[0] and exists(spark, f"{output_dir}/{name}/_SUCCESS"):
            best = (int(m.group(1)), f"{output_dir}/{name}")
    return best[1]


def extract_links_stream(
    spark: SparkSession,
    landing_dir: str,
    output_path: str,
    checkpoint_location: str,
    trigger: dict | None = None,
    max_files_per_trigger: int = 1000,
) -> StreamingQuery:
    """Append a row per link occurrence of each arriving line to ``output_path``.

    Lines are independent, so this is a stateless append stream; the file
    sink's commit log makes a restart neither lose nor repeat rows. Files that
    have landed by a trigger are read together, so that they share all cores. A line
    without title tags fails the query.
    """
    links = extract_links(corpus_stream(spark, landing_dir, max_files_per_trigger))
    writer = (
        links.writeStream.format("parquet")
        .option("path", output_path)
        .option("checkpointLocation", checkpoint_location)
        .outputMode("append")
    )
    return _start(writer, trigger)


def count_pages_stream(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    checkpoint_location: str,
    trigger: dict | None = None,
    max_files_per_trigger: int = 1,
) -> StreamingQuery:
    """Keep the running count ``n`` of non-empty lines; one snapshot per trigger."""
    counts = count_pages(corpus_stream(spark, landing_dir, max_files_per_trigger))

    def publish(batch: DataFrame, batch_id: int) -> None:
        path = _snapshot_path(spark, output_dir, batch_id)
        if path is not None:
            batch.write.parquet(path)

    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_location)
        .foreachBatch(publish)
    )
    return _start(writer, trigger)


def link_graph_stream(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    checkpoint_location: str,
    trigger: dict | None = None,
    max_files_per_trigger: int = 1,
) -> StreamingQuery:
    """Maintain the link graph; publish all ``(title, links)`` rows per trigger.

    The state holds one count per distinct (title, link), so repeated links
    and revisions of a page cost no extra state; a title seen in an early and
    a late dump has one row holding both lines' links.
    """
    counts = link_counts(corpus_stream(spark, landing_dir, max_files_per_trigger))

    def publish(batch: DataFrame, batch_id: int) -> None:
        path = _snapshot_path(spark, output_dir, batch_id)
        if path is not None:
            link_graph_from_counts(batch).write.parquet(path)

    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_location)
        .foreachBatch(publish)
    )
    return _start_with_disk_state(spark, writer, trigger)


def rerank_stream(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    checkpoint_location: str,
    iterations: int = DEFAULT_ITERATIONS,
    damping: float = DEFAULT_DAMPING,
    trigger: dict | None = None,
    max_files_per_trigger: int = 1,
) -> StreamingQuery:
    """Publish a full ranking of all lines delivered so far after each trigger.

    The incremental part is the per-(title, link) count state; each trigger
    re-runs the rounds over the whole current graph, as ranks change globally
    when any page arrives. Snapshots are ``title<TAB>rank`` text in rank order.
    """
    counts = link_counts(corpus_stream(spark, landing_dir, max_files_per_trigger))

    def publish(batch: DataFrame, batch_id: int) -> None:
        path = _snapshot_path(spark, output_dir, batch_id)
        if path is None:
            return
        # The counts are written once and ranked from the written table: that
        # cuts the micro-batch lineage, and the ranking then runs as an
        # ordinary batch job. It does so in the session of the stream, which
        # plans a query once instead of again after each of its many short stages,
        # so that more rounds fit into one query.
        scratch = new_scratch_dir(spark, "rerank")
        try:
            batch.write.parquet(f"{scratch}/counts")
            counts_table = batch.sparkSession.read.parquet(f"{scratch}/counts")
            if page_count_of(counts_table) == 0:
                return
            ranked = rank_link_counts(
                counts_table, iterations, damping, checkpoint_dir=scratch, checkpoint_every=5
            )
            try:
                ranking_lines(ranked.sorted()).write.option("lineSep", "\n").text(path)
            finally:
                ranked.release()
        finally:
            remove_own_tree(spark, scratch)

    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_location)
        .foreachBatch(publish)
    )
    return _start_with_disk_state(spark, writer, trigger)


def read_published_ranking(spark: SparkSession, output_dir: str) -> DataFrame:
    """The newest ranking published by :func:`rerank_stream`."""
    path = latest_snapshot(spark, output_dir)
    if path is None:
        raise FileNotFoundError(f"no complete ranking snapshot under {output_dir}")
    return read_ranking(spark, path)
