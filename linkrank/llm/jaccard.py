"""Near-duplicate documents by the exact Jaccard similarity of their word 5-grams.

The overlaps of all documents are the product of the document by n-gram incidence matrix
with its transpose. It is taken in blocks: only documents that share some of their rarest
columns come together, since similar ones must, as follows from their sizes. First each
document is compared with a few others of its columns, which joins up most copies. Then the
blocks of those that are not joined up yet are multiplied, and pairs below the wanted
similarity are discarded where they are counted. Documents with equal sets are one row of the
matrix.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructType

from linkrank.llm.components import connected_components
from linkrank.llm.rolling import mixed, running_sums, stretch_hashes
from linkrank.llm.shared import WHITE_SPACE, rows_of, saved, text_key
from linkrank.sources.fs import scratch_dir, stored

WORDS = 5
#: Two documents are linked when 100 * overlap >= PERCENT * union.
PERCENT = 80
#: Similar documents share this percentage of a document's columns, and one more, among the rarest of both.
SHARED_PERCENT = 5
#: Members of each column that all its other members are compared with first.
CENTRES = 6
#: Columns are counted in a table of 2 ** BUCKET_BITS buckets, whatever the size of the corpus.
BUCKET_BITS = 20
#: Sets, and n-grams in them, that one block of the last product holds about.
BLOCK_SETS, BLOCK_CELLS = 512, 1 << 20
#: Columns that more sets than this have are multiplied as a dense block of so many columns.
FEW, BLOCK_COLUMNS = 16, 2048
#: The hash of a longer word is not taken from running sums, since those can be equal for words built to that end.
LONG_WORD = 32
IS_SPACE = np.isin(np.arange(256), np.frombuffer(WHITE_SPACE, np.uint8))
WEIGHTS = mixed(np.arange(1, WORDS + 1, dtype=np.uint64)) | np.uint64(1)


def shingles(text: str | None) -> np.ndarray:
    """Sorted hashes of the distinct n-grams of words, A-Z in lower case.

    A text with fewer words has one n-gram, the whole sequence; one without words has none.
    """
    data = np.frombuffer((text or "").encode().lower(), np.uint8)
    edges = np.flatnonzero(np.diff(np.concatenate([[True], IS_SPACE[data], [True]])))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    words = stretch_hashes(running_sums(data), starts, ends)
    for i in np.flatnonzero(ends - starts > LONG_WORD):
        words[i] = int.from_bytes(blake2b(data[starts[i] : ends[i]], digest_size=8).digest(), "little")
    length = min(WORDS, len(words))
    grams = np.full(len(words) - length + 1, np.uint64(length))
    for k in range(length):
        grams += words[k : k + len(grams)] * WEIGHTS[k]
    return np.unique(mixed(grams))


def _bucket(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)


@F.pandas_udf(ArrayType(IntegerType()))
def buckets(text: pd.Series) -> pd.Series:
    return pd.Series([_bucket(shingles(t)) for t in text], dtype=object)


@F.pandas_udf(BinaryType())
def whole_sets(text: pd.Series) -> pd.Series:
    return pd.Series([shingles(t).tobytes() for t in text], dtype=object)


@F.pandas_udf(LongType())
def overlaps(a: pd.Series, b: pd.Series) -> pd.Series:
    """Size of the intersection of two sets."""

    def overlap(x: bytes, y: bytes) -> int:
        both = np.sort(np.concatenate([np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)]))
        return int((both[1:] == both[:-1]).sum())

    return pd.Series(map(overlap, a, b), dtype="int64")


def column_counts(docs: DataFrame) -> np.ndarray:
    """How many documents have an n-gram in each bucket, over the whole corpus."""
    counts = np.zeros(1 << BUCKET_BITS, np.int64)
    rows = docs.select(F.explode(buckets("text")).alias("bucket")).groupBy("bucket").count().toArrow()
    counts[rows["bucket"].to_numpy()] = rows["count"].to_numpy()
    return counts


def fewest_shared(size):
    """How many of its rarest columns a set shares with any similar one."""
    return 1 + size * SHARED_PERCENT // 100


def set_columns(docs: DataFrame, counts: np.ndarray) -> Callable[[Column], Column]:
    """A column function: text to the size and hash of its set, and the set's rarest columns.

    With the columns of every set in one order, two sets of the wanted similarity share at
    least k of their first ``size - ceil(size * PERCENT / 100) + k``, for k as in
    ``fewest_shared``. Any order is right; the rarest first keeps lines that many documents
    share out of the way.
    """
    shared = docs.sparkSession.sparkContext.broadcast(counts)
    schema = StructType().add("size", IntegerType()).add("hash", LongType()).add("columns", ArrayType(LongType()))

    @F.pandas_udf(schema)
    def columns(text: pd.Series) -> pd.DataFrame:
        rows = []
        for t in text:
            grams = shingles(t)
            size = len(grams)
            first = size + (-size * PERCENT // 100) + fewest_shared(size) if size else 0
            order = np.lexsort((grams, shared.value[_bucket(grams)]))
            whole = mixed(np.add.reduce(mixed(grams + np.uint64(size)), keepdims=True)).view(np.int64)[0]
            rows.append((size, whole, grams[order[:first]].view(np.int64)))
        return pd.DataFrame(rows, columns=["size", "hash", "columns"])

    return columns


def shared_columns(sets: DataFrame, work: str) -> DataFrame:
    """(column, node, size) of the columns that meet in several sets, for sets that share enough of them."""
    cells = sets.select("node", "size", F.explode("columns").alias("column"))
    often = cells.groupBy(F.col("column").alias("of")).count().where("count > 1").select("of")
    met = stored(cells.join(often, F.col("column") == F.col("of")).drop("of").distinct(), f"{work}/shared-columns")
    joint = met.groupBy(F.col("column").alias("of")).agg(F.min("node").alias("x"), F.max("node").alias("y")).where("x != y")
    met = met.join(joint.select("of"), F.col("column") == F.col("of"), "left_semi")
    busy = met.groupBy(F.col("node").alias("busy")).agg(F.count("*").alias("n"), F.first("size").alias("size"))
    busy = busy.where(F.col("n") >= 1 + F.floor(F.col("size") * SHARED_PERCENT / 100)).select("busy")
    return stored(met.join(busy, F.col("node") == F.col("busy"), "left_semi"), f"{work}/busy-columns")


def must_share(size_a: Column, size_b: Column) -> Column:
    """How many of their first columns two similar sets share at least, by their sizes.

    Of the set whose first columns end sooner in the common order, the other set can hold
    only shared first columns and columns left out of the first ones.
    """
    overlap = F.ceil(PERCENT * (size_a + size_b) / (100 + PERCENT))
    left_out = (F.ceil(s * PERCENT / 100) - 1 - F.floor(s * SHARED_PERCENT / 100) for s in (size_a, size_b))
    return overlap - F.greatest(*left_out)


def similar_pairs(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Those of the pairs (a, b, size_a, size_b) whose whole sets are similar enough."""
    left = members.select(F.col("node").alias("a"), F.col("members").alias("members_a"))
    right = members.select(F.col("node").alias("b"), F.col("members").alias("members_b"))
    overlap = pairs.join(left, "a").join(right, "b").withColumn("overlap", overlaps("members_a", "members_b"))
    union = F.col("size_a") + F.col("size_b") - F.col("overlap")
    return overlap.where(100 * F.col("overlap") >= PERCENT * union).select("a", "b")


def block_pairs(placed: DataFrame, work: str) -> DataFrame:
    """Sets that may still be similar to one of another component, by blocks: (family, i, j, node, root).

    ``placed`` has (column, node, size, root). Of the columns that two similar sets must
    share, the rarest has all the others behind it in both sets, when each set's columns
    are ordered by how many sets have them. So the most common columns bring no sets together.
    Columns with the same first set are one family: copies of a text share most of their
    columns and meet in few families. The sets of a family are dealt into blocks, and every
    two blocks are a task's worth of work, however large the family.
    """
    spread = placed.groupBy(F.col("column").alias("of")).agg(
        F.min("root").alias("x"), F.max("root").alias("y"), F.count("*").alias("sets")
    )
    still_open = placed.join(spread.where("x != y"), F.col("column") == F.col("of"))
    most_common_first = Window.partitionBy("node").orderBy(F.desc("sets"), F.desc("column"))
    still_open = still_open.withColumn("behind", F.row_number().over(most_common_first) - 1)
    cells = stored(still_open.where(F.col("behind") >= F.floor(F.col("size") * SHARED_PERCENT / 100)).select("column", "node", "size", "root"), f"{work}/open-columns")
    family = cells.groupBy(F.col("column").alias("of")).agg(F.min("node").alias("family"))
    members = cells.join(family, F.col("column") == F.col("of")).select("family", "node", "size", "root").distinct()
    members = stored(members, f"{work}/families")
    about = members.groupBy(F.col("family").alias("of")).agg(
        F.min("root").alias("x"), F.max("root").alias("y"), F.count("*").alias("sets"), F.sum("size").alias("cells")
    )
    blocks = F.ceil(F.greatest(F.col("sets") / BLOCK_SETS, F.col("cells") / BLOCK_CELLS)).cast("int")
    about = about.where("x != y").select("of", blocks.alias("blocks"))
    own, other = F.pmod(F.xxhash64("node", F.lit(1)), F.col("blocks")).cast("int"), F.col("other")
    dealt = members.join(about, F.col("family") == F.col("of")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return dealt.select("family", F.least(own, other).alias("i"), F.greatest(own, other).alias("j"), "node", "root")


def overlap_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections: the product of the sets' incidence matrix with its transpose.

    Columns that few sets have add to single entries; the others are multiplied in blocks.
    """
    n = len(sets)
    rows, cells = np.repeat(np.arange(n), [len(s) for s in sets]), np.concatenate(sets)
    order = np.argsort(cells, kind="stable")
    rows, cells = rows[order], cells[order]
    first = np.concatenate([[True], cells[1:] != cells[:-1]])
    column = np.cumsum(first) - 1
    held_by = np.bincount(column)[column]
    counts = np.zeros(n * n, np.int64)
    few = (held_by > 1) & (held_by <= FEW)
    few_rows, few_columns = rows[few], column[few]
    for apart in range(1, min(FEW, len(few_rows))):
        same = few_columns[apart:] == few_columns[:-apart]
        if not same.any():
            break
        counts += np.bincount(few_rows[:-apart][same] * n + few_rows[apart:][same], minlength=n * n)
    counts = counts.reshape(n, n)
    counts += counts.T
    many_rows, many_columns = rows[held_by > FEW], np.unique(column[held_by > FEW], return_inverse=True)[1]
    for start in range(0, int(many_columns.max(initial=-1)) + 1, BLOCK_COLUMNS):
        part = (many_columns >= start) & (many_columns < start + BLOCK_COLUMNS)
        incidence = np.zeros((n, BLOCK_COLUMNS), np.float32)
        incidence[many_rows[part], many_columns[part] - start] = 1
        counts += (incidence @ incidence.T).astype(np.int64)
    return counts


def joined_sets(roots: np.ndarray, sets: list[np.ndarray]) -> np.ndarray:
    """For each set, the first one that links of similar sets lead it to; links within a component are left out."""
    sizes = np.array([len(s) for s in sets])
    overlap = overlap_counts(sets)
    linked = (100 * overlap >= PERCENT * (sizes[:, None] + sizes - overlap)) & (roots[:, None] != roots)
    first = np.arange(len(sets))
    while linked.any():
        now = np.minimum(first, np.where(linked, first, len(sets)).min(axis=1))
        if (now == first).all():
            break
        first = now
    return first


def _link_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links (a, b) that join up the similar sets of each two blocks; rows come sorted by blocks."""
    rows = chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns), strict=True) for batch in batches)
    for _, group in groupby(rows, key=itemgetter(0, 1, 2)):
        _, _, _, nodes, roots, members = zip(*group, strict=True)
        if len(set(roots)) > 1:
            first = joined_sets(np.array(roots), [np.frombuffer(m, np.uint64) for m in members])
            joined = np.flatnonzero(first != np.arange(len(first)))
            if len(joined):
                node = np.array(nodes)
                yield pa.RecordBatch.from_arrays([pa.array(node[joined]), pa.array(node[first[joined]])], ["a", "b"])


def link_sets(docs: DataFrame, sets: DataFrame, work: str) -> DataFrame:
    """Components of the distinct sets: (node, root), for linked sets only.

    ``sets`` has (doc_id, text_key, node, size, columns), where a node is a set's hash. Tables
    in the folder ``work`` are not needed afterwards.
    """
    met = shared_columns(sets, work)
    busy = met.select("node").distinct()
    chosen = sets.join(busy, "node", "left_semi").groupBy("node").agg(F.min(F.struct("doc_id", "text_key")).alias("d"))
    texts = rows_of(docs.select("doc_id", "text"), chosen.select("d.doc_id", "d.text_key", "node"), "node")
    members = stored(texts.select("node", whole_sets("text").alias("members")), f"{work}/set-members")

    # First each set against a few random members of its columns: enough to join up most copies.
    centres = [F.min_by(F.struct("node", "size"), F.xxhash64("node", F.lit(k))) for k in range(CENTRES)]
    found = met.groupBy(F.col("column").alias("of")).agg(F.array_distinct(F.array(*centres)).alias("centres"))
    to_centres = met.join(found, F.col("column") == F.col("of")).withColumn("centre", F.explode("centres"))
    to_centres = to_centres.select(
        F.col("node").alias("a"), F.col("centre.node").alias("b"), F.col("size").alias("size_a"), F.col("centre.size").alias("size_b")
    )
    size_a, size_b = F.col("size_a"), F.col("size_b")
    to_centres = to_centres.where("a != b").where(100 * F.least(size_a, size_b) >= PERCENT * F.greatest(size_a, size_b))
    near = to_centres.groupBy("a", "b", "size_a", "size_b").count()
    near = near.where(F.col("count") * CENTRES >= must_share(size_a, size_b)).drop("count")
    roots = connected_components(similar_pairs(near, members))

    # Then all sets that are not joined up yet, in blocks.
    placed = met.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    blocks = block_pairs(placed, work).join(members, "node").select("family", "i", "j", "node", "root", "members")
    rest = blocks.repartition("family", "i", "j").sortWithinPartitions("family", "i", "j").mapInArrow(_link_blocks, "a bigint, b bigint")
    return connected_components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).union(rest))


def group_duplicates(docs: DataFrame) -> DataFrame:
    """The near-duplicate group of every row of ``docs`` (doc_id, text).

    Returns doc_id, text_key, n_shingles, component_id (the smallest doc_id reachable by
    links) and first (the row of the group that ranks first). Null, empty and blank texts
    have no set and are linked with nothing. Rows without an id belong to groups like any
    other; a group of such rows only has a null component_id.
    """
    columns = set_columns(docs, column_counts(docs))
    keyed = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), columns(F.col("text")).alias("s"))
    with scratch_dir(docs.sparkSession, "similar-sets") as work:
        sets = stored(keyed.select("doc_id", "text_key", F.col("s.hash").alias("node"), "s.size", "s.columns"), f"{work}/sets")
        roots = link_sets(docs, sets.where("size > 0"), work)
        sets = saved(sets.drop("columns"), "set-sizes")
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    alone = F.when(F.col("size") == 0, row)  # keeps empty texts apart
    placed = sets.join(roots, "node", "left")
    placed = placed.select("doc_id", "text_key", "size", F.struct(F.coalesce("root", "node"), alone).alias("group"))
    firsts = placed.groupBy(F.col("group").alias("of")).agg(F.min(row).alias("first"))
    return placed.join(firsts, F.col("group").eqNullSafe(F.col("of"))).select(
        "doc_id",
        "text_key",
        F.col("size").cast("long").alias("n_shingles"),
        F.col("first.doc_id").alias("component_id"),
        "first",
    )


def keep_first_of_groups(docs: DataFrame) -> DataFrame:
    """One document of each near-duplicate group, with the columns of ``docs``."""
    return rows_of(docs, group_duplicates(docs).select("first.doc_id", "first.text_key").distinct())
