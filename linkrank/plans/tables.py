"""Queries over a folder of Parquet tables, one function per query.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame. The
folder holds the line tables of the ranking workload:

* ``wiki_lines(dump, line_offset, value, loaded_at)``: the corpus;
* ``upload_lines(file, line_offset, value)``: user-uploaded corpus lines;
* ``graph_lines(file, line_offset, value)``: a saved link graph;
* ``state_lines(file, line_offset, value)``: a saved rank state.

Whole jobs write their text output to a fresh folder under the session's
checkpoint folder and return what they wrote, read back, so the result is
what a downstream reader of the files would see.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators import corpus as corpus_ops
from linkrank.operators import graph as graph_ops
from linkrank.operators import network, revisions
from linkrank.functions import cut_title
from linkrank.operators.corpus import link_counts, links_only, page_count_of
from linkrank.operators.graph import link_graph_from_counts
from linkrank.operators.rank import init_ranks as seed_ranks
from linkrank.plans import jobs
from linkrank.plans.merge import merge_link_graphs_job
from linkrank.plans.pipeline import rank_corpus
from linkrank.plans.redirects import rank_with_redirects_job
from linkrank.plans.settled import update_ranking_job
from linkrank.plans.restartable import rank_corpus_restartable_job
from linkrank.sources.fs import new_scratch_dir
from linkrank.sources import text as text_io
from linkrank.sources.text import parse_link_graph, parse_rank_state, rank_state_lines, read_lines, read_ranking, write_lines


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def wiki_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _table(spark, tables_dir, "wiki_lines")


def _wiki_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wiki_lines(spark, tables_dir).select("value")


def _state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_rank_state(_table(spark, tables_dir, "state_lines").select("value"))


def _out(spark: SparkSession, purpose: str) -> str:
    return new_scratch_dir(spark, purpose)


def _ordered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Ranking lines read back, in rank order."""
    lines = read_lines(spark, path)
    rank = F.regexp_extract("value", r"\t([^\t]*)\z", 1).cast("double")
    title = F.regexp_extract("value", r"(?s)\A(.*)\t[^\t]*\z", 1)
    return lines.orderBy(rank.desc(), title.asc())


# ---------------------------------------------------------------------------
# Corpus queries


def extract_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title of every non-empty line, blank titles dropped: ``(title, value)``."""
    return corpus_ops.extract_titles(_wiki_corpus(spark, tables_dir))


def extract_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per link occurrence with its page title: ``(title, link)``."""
    return corpus_ops.extract_links(_wiki_corpus(spark, tables_dir))


def drop_empty_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-empty corpus lines: ``(dump, line_offset, value)``."""
    return corpus_ops.drop_empty_lines(wiki_lines(spark, tables_dir).select("dump", "line_offset", "value"))


def count_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The page count N: ``(n)``."""
    return corpus_ops.count_pages(_wiki_corpus(spark, tables_dir))


def check_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploaded lines without title tags: ``(file, line_offset, value)``."""
    uploads = _table(spark, tables_dir, "upload_lines").select("file", "line_offset", "value")
    return corpus_ops.bad_lines(uploads)


def build_link_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All links of every linked title, sorted: ``(title, links)``."""
    return link_graph_from_counts(link_counts(_wiki_corpus(spark, tables_dir)))


def normalize_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned rank targets per vertex: ``(title, targets)``."""
    return graph_ops.normalize_targets(build_link_graph(spark, tables_dir))


def init_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vertex at ``1 / N``, written and read back: ``(title, rank)``."""
    counts = link_counts(_wiki_corpus(spark, tables_dir)).persist()
    try:
        titles = links_only(counts).select(cut_title("title").alias("title")).distinct()
        out = _out(spark, "seeds")
        seed_ranks(titles, page_count_of(counts)).write.parquet(out)
        return spark.read.parquet(out)
    finally:
        counts.unpersist()


def iterate_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank after four rounds, unsorted: ``(title, rank)``."""
    return rank_corpus(_wiki_corpus(spark, tables_dir), 4, 0.85, checkpoint_dir=_out(spark, "iterate")).ranks


def rank_corpus_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship ranking: ten rounds, written as text, read back in rank order."""
    out = _out(spark, "ranking")
    jobs.rank_corpus_job(spark, _wiki_corpus(spark, tables_dir), out)
    return read_ranking(spark, out)


def rank_corpus_custom(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranking with 20 rounds and damping 0.9, written and read back."""
    out = _out(spark, "ranking")
    jobs.rank_corpus_job(spark, _wiki_corpus(spark, tables_dir), out, iterations=20, damping=0.9)
    return read_ranking(spark, out)


def rank_corpus_restartable(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranking that stops after round 4 and resumes from the saved state."""
    out = _out(spark, "ranking")
    state_dir = _out(spark, "state")
    corpus = _wiki_corpus(spark, tables_dir)
    finished = rank_corpus_restartable_job(spark, corpus, out, state_dir, max_rounds_this_run=4)
    if not finished:
        finished = rank_corpus_restartable_job(spark, corpus, out, state_dir)
    if not finished:
        raise RuntimeError("restartable ranking did not finish")
    return read_ranking(spark, out)


def rank_merged_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus plus uploads, lines without title tags quarantined, ranked."""
    wiki = wiki_lines(spark, tables_dir).select(F.col("dump").alias("file"), "line_offset", "value")
    uploads = _table(spark, tables_dir, "upload_lines").select("file", "line_offset", "value")
    out = _out(spark, "ranking")
    jobs.rank_merged_corpus_job(spark, [wiki, uploads], out, _out(spark, "quarantine"))
    return read_ranking(spark, out)


# ---------------------------------------------------------------------------
# Text exports of the corpus


def write_link_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The link graph as ``title<TAB>[link, link]`` lines, written and read back."""
    out = _out(spark, "graph")
    jobs.build_link_graph_job(spark, _wiki_corpus(spark, tables_dir), out)
    return read_lines(spark, out)


def write_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ranking as ``title<TAB>rank`` lines, written and read back in order."""
    out = _out(spark, "ranking")
    jobs.rank_corpus_job(spark, _wiki_corpus(spark, tables_dir), out)
    return _ordered_lines(spark, out)


def write_rank_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The initial state as ``title<TAB>rank###LINKS###targets`` lines."""
    corpus = _wiki_corpus(spark, tables_dir)
    counts = link_counts(corpus).persist()
    n = page_count_of(counts)
    if n == 0:
        counts.unpersist()
        raise ValueError("page count N is 0: the corpus has no non-empty line to rank")
    targets = graph_ops.normalize_targets(link_graph_from_counts(counts))
    state = targets.select("title", F.lit(1.0 / n).alias("rank"), "targets")
    out = _out(spark, "state")
    write_lines(rank_state_lines(state), out)
    counts.unpersist()
    return read_lines(spark, out)


# ---------------------------------------------------------------------------
# Saved link graph


def read_link_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved link-graph lines as ``(title, links)``."""
    return parse_link_graph(_table(spark, tables_dir, "graph_lines").select("value"))


def _graph_file_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _table(spark, tables_dir, "graph_lines").select("file", "line_offset", "value")


def setup_rank_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Initial state of the saved graph, n = its line count, written and read back."""
    lines = _graph_file_list(spark, tables_dir).select("value")
    n = lines.count()
    out = _out(spark, "state")
    write_lines(rank_state_lines(graph_ops.setup_rank_state(lines, n)), out)
    return text_io.read_rank_state(spark, out)


def rank_link_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten rounds on the saved graph, written as text and read back in order."""
    lines = _graph_file_list(spark, tables_dir).select("value")
    n = lines.count()
    out = _out(spark, "ranking")
    jobs.rank_state_job(spark, graph_ops.setup_rank_state(lines, n), out, 10)
    return read_ranking(spark, out)


def merge_link_graphs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank the saved link graph and that of the corpus together, pages with equal titles merged."""
    own = text_io.link_graph_lines(build_link_graph(spark, tables_dir))
    out = _out(spark, "ranking")
    merge_link_graphs_job(spark, [own, _graph_file_list(spark, tables_dir)], out)
    return read_ranking(spark, out)


# ---------------------------------------------------------------------------
# Saved rank state


def read_rank_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved state lines as ``(title, rank, targets)``."""
    return _state(spark, tables_dir)


def edges_with_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One edge per target entry with the source's out-degree."""
    return graph_ops.edges_with_degree(_state(spark, tables_dir))


def contributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The share of rank each edge sends: ``(src, dst, share)``."""
    return graph_ops.contributions(_state(spark, tables_dir))


def resolve_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges whose target is a vertex, degrees counted before dropping."""
    state = _state(spark, tables_dir)
    return graph_ops.resolve_targets(graph_ops.edges_with_degree(state), state)


def unresolved_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges whose target is no vertex, with the share each one loses."""
    state = _state(spark, tables_dir)
    return graph_ops.unresolved_edges(graph_ops.contributions(state), state)


def sum_inflow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of shares over resolved edges per receiving vertex: ``(title, inflow)``."""
    state = _state(spark, tables_dir)
    # Summed before the join, a hub's links reach its partition as one row per task.
    sums = graph_ops.contributions(state).groupBy(F.col("dst").alias("title")).agg(F.sum("share").alias("inflow"))
    return sums.join(state.select("title"), "title", "left_semi")


def rank_round(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One round on the saved state, written as state lines and read back."""
    out = _out(spark, "state")
    jobs.rank_round_job(spark, _state(spark, tables_dir), out)
    return text_io.read_rank_state(spark, out)


def resume_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved round-6 state run for the four remaining rounds, in rank order."""
    out = _out(spark, "ranking")
    jobs.rank_state_job(spark, _state(spark, tables_dir), out, 4)
    return read_ranking(spark, out)


def sort_rank_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved state ordered by rank, written as ranking lines and read back."""
    out = _out(spark, "ranking")
    jobs.sort_rank_state_job(spark, _state(spark, tables_dir), out)
    return read_ranking(spark, out)


# ---------------------------------------------------------------------------
# The network of pages and its history


def click_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks from the main page to every page: ``(title, clicks)``."""
    return network.click_distance(network.page_network(_wiki_corpus(spark, tables_dir)))


def page_link_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links into and out of every page: ``(title, ranked, links_out, linked_from)``."""
    return network.link_audit(network.page_network(_wiki_corpus(spark, tables_dir)))


def link_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages that all lead to one another: ``(title, group_title, pages, closed)``."""
    return network.link_groups(network.page_network(_wiki_corpus(spark, tables_dir)))


def link_cores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How deep each page sits in the net of links: ``(title, neighbours, core)``."""
    return network.link_cores(network.page_network(_wiki_corpus(spark, tables_dir)))


def latest_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest line of every title, written as a corpus and read back: ``(title, value)``."""
    out = _out(spark, "latest")
    jobs.latest_revisions_job(spark, _wiki_corpus(spark, tables_dir), out)
    return corpus_ops.extract_titles(read_lines(spark, out))


def link_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each link was added and removed: ``(title, link, added, removed)``."""
    return revisions.link_history(_wiki_corpus(spark, tables_dir))


def rank_with_redirects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ranking by current links with redirects followed, written and read back in order."""
    out = _out(spark, "ranking")
    rank_with_redirects_job(spark, _wiki_corpus(spark, tables_dir), out)
    return read_ranking(spark, out)


def update_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The settled ranking of the earlier dumps, updated when the latest ones land: ``(title, rank)``."""
    lines = wiki_lines(spark, tables_dir)
    latest = lines.agg(F.max("loaded_at").alias("latest"))
    earlier = lines.join(F.broadcast(latest), F.col("loaded_at") < F.col("latest")).select("value")
    saved, out = None, _out(spark, "settled")
    if not corpus_ops.drop_empty_lines(earlier).isEmpty():
        saved = _out(spark, "settled-before")
        update_ranking_job(spark, earlier, saved)
    update_ranking_job(spark, lines.select("value"), out, saved)
    return spark.read.parquet(out)
