"""Remove every long byte string that also starts earlier in the corpus.

Shards of text get a Burrows-Wheeler transform each, and the transforms are merged to find
the strings that repeat. So that no task needs the whole corpus, equal strings are first
brought together: a string of LENGTH bytes belongs to the least hash among its GRAM-byte
pieces, and neighbouring strings with the same least hash travel as one stretch of text.
Stretches whose hash occurs once in the corpus hold no repeats and stay where they are.
Equal stretches count as one, told by a hash of the whole, so text only travels for different
stretches that share a least hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, IntegerType, LongType, StructType

from linkrank.llm.bwt import merge, transform
from linkrank.llm.rolling import running_sums, stretch_hashes
from linkrank.llm.shared import saved, text_key

LENGTH = 100
GRAM = 24
#: Bytes that get one transform, and that are merged at a time.
SHARD, BATCH = 1 << 19, 2 << 20
#: A hash whose different stretches hold more bytes than this is too much for one merge; its strings are grouped one by one.
MOST_BYTES = 4 << 20
#: Never part of UTF-8 text.
SEPARATOR = b"\xff"
LAST_ID = (1 << 63) - 1

STRETCHES = (
    StructType()
    .add("key", ArrayType(LongType()))
    .add("whole", ArrayType(LongType()))
    .add("start", ArrayType(IntegerType()))
    .add("end", ArrayType(IntegerType()))
    .add("inner", ArrayType(BooleanType()))
)
SPANS = ArrayType(StructType().add("start", IntegerType()).add("end", IntegerType()))


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over every window of ``width`` values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def stretches(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of strings with one least hash: that key, a hash of the whole, its start and end, and whether it may repeat within."""
    n = len(data) - LENGTH + 1
    if n < 1:
        return tuple(np.empty(0, t) for t in (np.int64, np.int64, np.int32, np.int32, bool))
    width = LENGTH - GRAM + 1
    at = np.arange(len(data) - GRAM + 1)
    sums = running_sums(data)
    hashes = stretch_hashes(sums, at, at + GRAM)
    least = _sliding(hashes, width, np.minimum)
    starts = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    ends = np.append(starts[1:], n) + LENGTH - 1
    keys = least[starts]
    padded = np.concatenate([np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)])
    chosen = hashes[hashes == _sliding(padded, width, np.maximum)]
    inner = np.isin(keys, chosen[1:][chosen[1:] == chosen[:-1]])
    return keys.view(np.int64), stretch_hashes(sums, starts, ends).view(np.int64), starts, ends, inner


@F.pandas_udf(STRETCHES)
def stretch_columns(text: pd.Series) -> pd.DataFrame:
    rows = [stretches(np.frombuffer((t or "").encode(), np.uint8)) for t in text]
    return pd.DataFrame(rows, columns=STRETCHES.names)


@F.pandas_udf(ArrayType(BinaryType()))
def pieces_of(text: pd.Series, found: pd.Series) -> pd.Series:
    """The bytes of each stretch that ``found`` lists."""
    whole = (t.encode() for t in text)
    return pd.Series([[data[s["start"] : s["end"]] for s in own] for data, own in zip(whole, found, strict=True)], dtype=object)


def repeated_in(batch: pd.DataFrame) -> list[list[dict]]:
    """For each stretch of a batch, the spans of its document that also start earlier elsewhere.

    ``batch`` has piece (bytes), doc_id, text_key and start of its first occurrence.
    """
    document = batch.groupby(["doc_id", "text_key"], sort=True).ngroup().to_numpy()
    sizes = batch["piece"].str.len().to_numpy() + 1
    shard_of = (np.cumsum(sizes) - 1) // SHARD
    cuts = [0, *(np.flatnonzero(np.diff(shard_of)) + 1).tolist(), len(batch)]
    shards, rows, offsets = [], [], []
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        text = np.frombuffer(SEPARATOR.join(batch["piece"].iloc[a:b]) + SEPARATOR, np.uint8)
        shards.append(transform(text))
        row = np.repeat(np.arange(a, b), sizes[a:b])[shards[-1].starts]
        rows.append(row)
        offsets.append(shards[-1].starts - (np.cumsum(sizes[a:b]) - sizes[a:b])[row - a])
    row, offset = np.concatenate(rows), np.concatenate(offsets)
    suffixes, interval = merge(shards, LENGTH, np.flatnonzero(offset >= LENGTH))
    row, offset = row[suffixes], offset[suffixes]
    place = document[row] << 32 | batch["start"].to_numpy()[row] + offset
    found: list[list[dict]] = [[] for _ in range(len(batch))]
    if not len(row):
        return found
    _, interval = np.unique(interval, return_inverse=True)
    earliest = np.full(interval.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(earliest, interval, place)
    later = place > earliest[interval]
    row, offset = row[later], offset[later]
    order = np.lexsort((offset, row))
    row, offset = row[order], offset[order]
    first = np.flatnonzero(np.concatenate([[True], (np.diff(row) != 0) | (np.diff(offset) != 1)])) if len(row) else []
    for a, b in zip(first, [*first[1:], len(row)], strict=True):
        start = int(batch["start"].iat[row[a]])
        found[row[a]].append({"start": start + int(offset[a]), "end": start + int(offset[b - 1]) + LENGTH})
    return found


def _whole_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Stretches sorted by key, in parts of about BATCH bytes that hold whole keys."""
    waiting: pd.DataFrame | None = None
    for batch in batches:
        if batch.empty:
            continue
        rows = batch if waiting is None else pd.concat([waiting, batch], ignore_index=True)
        part = (rows["piece"].str.len().cumsum() // BATCH).groupby(rows["key"]).transform("first")
        last = part == part.iloc[-1]  # its key may go on in the next batch
        for _, whole in rows[~last].groupby(part[~last]):
            yield whole.reset_index(drop=True)
        waiting = rows[last].reset_index(drop=True)
    if waiting is not None:
        yield waiting


def _merge_by_key(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The spans to remove from stretches sorted by key."""
    for rows in _whole_keys(batches):
        judged = rows[["doc_id", "text_key"]].assign(spans=repeated_in(rows))
        yield judged[judged["spans"].str.len() > 0]


def find_repeated_strings(texts: DataFrame) -> DataFrame:
    """Spans of bytes to remove from each of ``texts`` (doc_id, text_key, text): doc_id, text_key, spans.

    Spans may overlap. Texts without one have no row.
    """
    cut = texts.select("doc_id", "text_key", stretch_columns("text").alias("s"))
    fields = [f"s.{name}" for name in STRETCHES.names]
    every = cut.select("doc_id", "text_key", F.explode(F.arrays_zip(*fields)).alias("p")).select("doc_id", "text_key", "p.*")
    repeated = every.groupBy("key").agg(F.sum(F.col("inner").cast("int") + 1).alias("times"), F.max("inner").alias("inner"))
    repeated = saved(repeated.where("times > 1").select("key", "inner"), "repeated-keys")
    places = saved(every.drop("inner").join(repeated.select("key"), "key", "left_semi"), "repeated-stretches")

    # Of equal stretches, the first one is searched for repeats and the others go whole.
    place = F.struct("doc_id", "text_key", "start")
    distinct = saved(
        places.groupBy("key", "whole").agg(F.min(F.struct("doc_id", "text_key", "start", "end")).alias("first"), F.count("*").alias("times")),
        "distinct-stretches",
    )
    later = places.join(distinct.where("times > 1").select("key", "whole", "first"), ["key", "whole"]).where(
        place != F.struct("first.doc_id", "first.text_key", "first.start")
    )
    later = later.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    n_bytes = F.sum((F.col("first.end") - F.col("first.start")).cast("long")).alias("bytes")
    shared = distinct.groupBy("key").agg(F.count("*").alias("stretches"), n_bytes).join(repeated, "key").where("stretches > 1 OR inner")
    unsure = distinct.join(shared, "key").select("key", "first.*", (F.col("bytes") > MOST_BYTES).alias("crowded"))
    few = _with_pieces(texts, unsure.where("NOT crowded")).repartition("key").sortWithinPartitions("key")
    merged = few.mapInPandas(_merge_by_key, f"doc_id long, text_key long, spans {SPANS.simpleString()}")
    return merged.union(_group_strings(_with_pieces(texts, unsure.where("crowded")))).union(later).groupBy("doc_id", "text_key").agg(
        F.flatten(F.collect_list("spans")).alias("spans")
    )


def _with_pieces(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """Stretches with their bytes: key, doc_id, text_key, start, piece."""
    found = wanted.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("key", "start", "end")).alias("found"))
    cut = texts.join(found, ["doc_id", "text_key"]).select("doc_id", "text_key", "found", pieces_of("text", "found").alias("piece"))
    each = cut.select("doc_id", "text_key", F.explode(F.arrays_zip("found", "piece")).alias("p"))
    return each.select("p.found.key", "doc_id", "text_key", "p.found.start", "p.piece")


def _group_strings(crowded: DataFrame) -> DataFrame:
    """The same result as a merge, by grouping every single string of the stretches."""
    offset = F.explode(F.sequence(F.lit(0), F.octet_length("piece") - LENGTH))
    strings = crowded.withColumn("offset", offset).select(
        F.md5(F.expr(f"substring(piece, offset + 1, {LENGTH})")).alias("string"),
        F.struct("doc_id", "text_key", (F.col("start") + F.col("offset")).alias("at")).alias("place"),
    )
    earliest = strings.groupBy(F.col("string").alias("of")).agg(F.min("place").alias("earliest"))
    span = F.struct(F.col("place.at").alias("start"), (F.col("place.at") + LENGTH).alias("end"))
    later = strings.join(earliest, F.col("string") == F.col("of")).where(F.col("place") > F.col("earliest"))
    return later.groupBy("place.doc_id", "place.text_key").agg(F.collect_list(span).alias("spans"))


@F.pandas_udf(StructType().add("kept", BinaryType()).add("removed", SPANS))
def cut_bytes(text: pd.Series, spans: pd.Series) -> pd.DataFrame:
    """The bytes left without the spans, and the spans joined where they touch."""
    rows = []
    for whole, found in zip(text, spans, strict=True):
        data = (whole or "").encode()
        joined: list[list[int]] = []
        for start, end in sorted((s["start"], s["end"]) for s in (() if found is None else found)):
            if joined and start <= joined[-1][1]:
                joined[-1][1] = max(end, joined[-1][1])
            else:
                joined.append([start, end])
        edges = [0, *(x for span in joined for x in span), len(data)]
        kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
        rows.append((kept, [{"start": a, "end": b} for a, b in joined]))
    return pd.DataFrame(rows, columns=["kept", "removed"])


def remove_repeated_strings(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) with what is left of it: doc_id, n_bytes, kept, removed.

    A byte goes if a string of LENGTH bytes covers it that also starts earlier: in a smaller
    doc_id, or further ahead in the same document. ``kept`` is binary, since cuts may fall
    within a character; ``removed`` lists the runs cut out, as byte offsets in the original.
    Null texts count as empty. Rows that repeat both id and text are one document in two
    rows, and rows without an id come after all others; LAST_ID stands for no id.
    """
    texts = docs.select(
        F.coalesce("doc_id", F.lit(LAST_ID)).cast("long").alias("doc_id"),
        text_key(F.col("text")).alias("text_key"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    cut = texts.join(find_repeated_strings(texts), ["doc_id", "text_key"], "left").select(
        F.nullif("doc_id", F.lit(LAST_ID)).alias("doc_id"), "text", cut_bytes("text", "spans").alias("cut")
    )
    return cut.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "cut.kept", "cut.removed")
