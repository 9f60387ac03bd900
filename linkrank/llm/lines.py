"""Remove lines that stand in many documents, found with two Bloom filters.

One filter holds the lines seen so far, the other those seen again. Each task fills a pair
for its own documents, and pairs are merged block by block: what two tasks have both seen is
seen again. Only lines in the second filter are suspected repeats, and only their digests are
shuffled, to be counted exactly and to choose the document that keeps them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructType

from linkrank.llm.shared import saved, saved_at, text_key
from linkrank.sources.fs import remove_own_tree

#: Shorter lines are never removed.
LEAST_CHARS = 40
#: Lines that stand in so many documents stay only in the last of them.
LEAST_DOCUMENTS = 5
WHITE_SPACE = " \t\n\x0b\x0c\r"
DIGEST = 16
#: Filter bits for each line of the corpus, and the most for all: 32 MB. In a corpus with more lines
#: the filters are fuller, so more lines are suspected and counted; the result is the same.
BITS_PER_LINE, MOST_BITS = 16, 1 << 28
BLOCK_BYTES = 1 << 15


def line_digest(line: str) -> bytes | None:
    """Digest of a line's key: no white space at its ends, A-Z in lower case. Null for short keys."""
    key = line.strip(WHITE_SPACE)
    return blake2b(key.encode().lower(), digest_size=DIGEST).digest() if len(key) >= LEAST_CHARS else None


@F.pandas_udf(BinaryType())
def line_digests(text: pd.Series) -> pd.Series:
    """The digests of a text's long lines, each once, one after the other."""
    return pd.Series([b"".join({d for line in (t or "").split("\n") if (d := line_digest(line))}) for t in text], dtype=object)


def _places(digests: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Byte and bit of both places of each digest in a filter."""
    places = digests & np.uint64(bits - 1)
    return (places >> np.uint64(3)).astype(np.int64), np.uint8(1) << (places & np.uint64(7)).astype(np.uint8)


def _holds(filled: np.ndarray, digests: np.ndarray) -> np.ndarray:
    at, bit = _places(digests, len(filled) * 8)
    return ((filled[at] & bit) != 0).all(axis=1)


def _add(filled: np.ndarray, digests: np.ndarray) -> None:
    at, bit = _places(digests, len(filled) * 8)
    np.bitwise_or.at(filled, at.ravel(), bit.ravel())


def _filters_of_task(n_bytes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Both filters of a task's lines, as the blocks that hold any."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, again = np.zeros(n_bytes, np.uint8), np.zeros(n_bytes, np.uint8)
        for batch in batches:
            found = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint64).reshape(-1, 2)
            found = found[np.lexsort((found[:, 1], found[:, 0]))]
            same = (found[1:] == found[:-1]).all(axis=1)
            first = np.concatenate([[True], ~same])[: len(found)]
            _add(again, found[1:][same])
            _add(again, found[first][_holds(once, found[first])])
            _add(once, found[first])
        for start in range(0, n_bytes, BLOCK_BYTES):
            block = once[start : start + BLOCK_BYTES]
            if block.any():
                columns = [[start // BLOCK_BYTES], [block.tobytes()], [again[start : start + BLOCK_BYTES].tobytes()]]
                yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), *map(pa.array, columns[1:])], ["block", "once", "again"])

    return fill


def _merge_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    merged: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for row in batch.to_pylist():
            once, again = (np.frombuffer(row[c], np.uint8) for c in ("once", "again"))
            if row["block"] not in merged:
                merged[row["block"]] = once.copy(), again.copy()
                continue
            all_once, all_again = merged[row["block"]]
            all_again |= again | (all_once & once)
            all_once |= once
    for block, (_, again) in merged.items():
        yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([again.tobytes()])], ["block", "again"])


def repeat_filter(lines: DataFrame) -> np.ndarray:
    """The filter of lines that were seen again anywhere in ``lines`` (digests)."""
    n = int(lines.agg(F.sum(F.octet_length("digests"))).first()[0] or 0) // DIGEST
    bits = min(MOST_BITS, max(8 * BLOCK_BYTES, 1 << (BITS_PER_LINE * n).bit_length()))
    blocks = lines.select("digests").mapInArrow(_filters_of_task(bits // 8), "block int, once binary, again binary")
    again = np.zeros(bits // 8, np.uint8)
    for row in blocks.repartition("block").mapInArrow(_merge_blocks, "block int, again binary").toLocalIterator():
        again[row["block"] * BLOCK_BYTES :][:BLOCK_BYTES] = np.frombuffer(row["again"], np.uint8)
    return again


@F.pandas_udf(StructType().add("text", StringType()).add("dropped", LongType()))
def without_lines(text: pd.Series, gone: pd.Series) -> pd.DataFrame:
    """The text without the lines of those digests, and how many they are; nulls where there are none."""
    rows = []
    for whole, digests in zip(text, gone, strict=True):
        if digests is None:
            rows.append((None, None))
            continue
        lines, out = whole.split("\n"), set(digests)
        kept = [line for line in lines if line_digest(line) not in out]
        rows.append(("\n".join(kept), len(lines) - len(kept)))
    return pd.DataFrame(rows, columns=["text", "dropped"]).astype({"dropped": "Int64"})


def remove_common_lines(docs: DataFrame) -> DataFrame:
    """All columns of ``docs`` (doc_id, text) with common lines cut from the text, ``lines_before`` and ``lines_dropped``.

    A line with a key of LEAST_CHARS characters that stands in LEAST_DOCUMENTS documents or
    more stays only in the one with the largest doc_id, there as often as it occurs. Null and
    empty texts count as one empty line and stay as they are. Rows that repeat both id and
    text count as one document and all come back; documents without an id rank below others.
    """
    keyed = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), line_digests("text").alias("digests"))
    lines, path = saved_at(keyed.where(F.octet_length("digests") > 0), "line-digests")
    again = docs.sparkSession.sparkContext.broadcast(repeat_filter(lines))

    @F.pandas_udf(ArrayType(BinaryType()))
    def suspects(digests: pd.Series) -> pd.Series:
        def suspected(own: bytes) -> list[bytes]:
            held = _holds(again.value, np.frombuffer(own, np.uint64).reshape(-1, 2))
            return [own[i * DIGEST : (i + 1) * DIGEST] for i in np.flatnonzero(held)]

        return pd.Series(map(suspected, digests), dtype=object)

    place = F.struct(F.col("doc_id").isNotNull().alias("has_id"), "doc_id", "text_key").alias("place")
    found = saved(lines.select(place, F.explode(suspects("digests")).alias("line")).distinct(), "suspected-lines")
    remove_own_tree(docs.sparkSession, path)
    common = found.groupBy(F.col("line").alias("of")).agg(F.max("place").alias("last"), F.count("*").alias("n"))
    # Joined as a table of its own, so that the documents of one very common line can be split up.
    common = saved(common.where(F.col("n") >= LEAST_DOCUMENTS).select("of", "last"), "common-lines")
    dropped = found.join(common, F.col("line") == F.col("of")).where("place != last")
    dropped = dropped.groupBy(F.col("place").alias("__place")).agg(F.collect_list("line").alias("__gone"))
    own_place = F.struct(F.col("doc_id").isNotNull(), F.col("doc_id"), text_key(F.col("text")))
    joined = docs.withColumn("__of", own_place).join(dropped, F.col("__of") == F.col("__place"), "left")
    cut = joined.withColumn("__cut", without_lines(F.when(F.col("__gone").isNotNull(), F.col("text")), F.col("__gone")))
    left = F.coalesce("__cut.text", "text").alias("text")
    return cut.select(
        *[left if c == "text" else F.col(f"`{c}`") for c in docs.columns],
        F.size(F.split(F.coalesce("text", F.lit("")), "\n", -1)).cast("long").alias("lines_before"),
        F.coalesce("__cut.dropped", F.lit(0)).cast("long").alias("lines_dropped"),
    )
