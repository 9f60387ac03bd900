"""Remove passages that repeat across documents, by hashing normalised sentences.

Sentences of all documents are grouped by hashes of their last words and of the whole; the
earliest occurrence stays. Where others match it, the words around both are compared, so that
a cut covers the whole passage even if it starts within a line or holds short sentences. The
cuts keep their offsets in the original text.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from hashlib import blake2b

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, IntegerType, LongType, StringType, StructType

from linkrank.llm.shared import saved, saved_at, text_key
from linkrank.sources.fs import remove_own_tree

SENTENCE = re.compile(r"[^.!?\n]*(?:[.!?\n]+\s*|$)")
WORD = re.compile(r"\s*(\S+)\s*")
UNITS = (
    StructType()
    .add("start", ArrayType(IntegerType()))
    .add("end", ArrayType(IntegerType()))
    .add("tail", ArrayType(LongType()))
    .add("whole", ArrayType(LongType()))
)
SURROUNDINGS = ArrayType(
    StructType().add("start", IntegerType()).add("end", IntegerType()).add("before", StringType()).add("after", StringType())
)
#: A sentence with fewer words says too little by itself and only goes with what is around it.
FEWEST_WORDS = 5
#: So many equal words at the end of two sentences are a passage, whatever stands before them.
TAIL_WORDS = 12
#: Shorter stretches of repeated text stay, such as single sentences that many texts use, unless they are the whole text.
LEAST_WORDS = 30


def _hash(words: list[str], kind: bytes) -> int:
    return int.from_bytes(blake2b(" ".join(words).encode(), digest_size=8, key=kind).digest(), "big", signed=True)


def units(text: str) -> list[tuple[int, int, int, int]]:
    """(start, end, hash of the last TAIL_WORDS words, hash of all words) of each long sentence.

    A text with no sentence of FEWEST_WORDS words is one unit, which only equals whole texts.
    Hashes ignore case and the amount of white space.
    """
    out = []
    for match in SENTENCE.finditer(text):
        words = match[0].lower().split()
        if len(words) >= FEWEST_WORDS:
            out.append((match.start(), match.end(), _hash(words[-TAIL_WORDS:], b"tail"), _hash(words, b"whole")))
    if not out and text:
        words = text.lower().split()
        out.append((0, len(text), _hash(words, b"short text"), _hash(words, b"whole")))
    return out


@F.pandas_udf(UNITS)
def unit_columns(text: pd.Series) -> pd.DataFrame:
    """The units of each text, as one array for each of their fields."""
    found = [list(zip(*units(t), strict=True)) for t in text]
    return pd.DataFrame(found, columns=["start", "end", "tail", "whole"])


def join_matches(found: list[dict]) -> list[dict]:
    """Runs of matches that follow each other in both texts.

    A match of last words alone starts as an empty run at the sentence's end.
    """
    out: list[dict] = []
    for m in found:
        start, kept = m["start"], dict(m["kept"])
        if not m["same"]:
            start, kept["start"] = m["end"], kept["end"]
        last = out[-1] if out else None
        follows = last and m["same"] and (last["end"], last["kept"]["end"]) == (start, kept["start"])
        if follows and all(last["kept"][k] == kept[k] for k in ("doc_id", "text_key")):
            last["end"], last["kept"]["end"] = m["end"], kept["end"]
        else:
            out.append({"start": start, "end": m["end"], "kept": kept})
    return out


@F.pandas_udf(SURROUNDINGS)
def surroundings(text: pd.Series, places: pd.Series) -> pd.Series:
    """The text around each place: two long sentences before it and one after it, with the short ones between."""

    def around(whole: str, spans: list[dict]) -> list[dict]:
        found = units(whole)
        starts, ends = [u[0] for u in found], [u[1] for u in found]
        out = []
        for s in spans:
            first = bisect_right(ends, s["start"]) - 2
            last = bisect_left(starts, s["end"])
            before = whole[starts[first] if first >= 0 else 0 : s["start"]]
            after = whole[s["end"] : ends[last] if last < len(ends) else len(whole)]
            out.append({"start": s["start"], "end": s["end"], "before": before, "after": after})
        return out

    return pd.Series(list(map(around, text, places)), dtype=object)


def _words_before(text: str, at: int) -> Iterator[tuple[int, str]]:
    """(start, lower case) of each word before ``at``, the nearest first."""
    while True:
        end = at
        while end and text[end - 1].isspace():
            end -= 1
        at = end
        while at and not text[at - 1].isspace():
            at -= 1
        if at == end:
            return
        yield at, text[at:end].lower()


def spans_to_cut(text: str, found: list[dict], least_words: int) -> list[dict] | None:
    """Each run with the equal words around it, in order and without overlaps."""
    wide = []
    for r in found:
        start, end, words = r["start"], r["end"], 0
        for (at, own), (_, kept) in zip(_words_before(text, start), _words_before(r["before"], len(r["before"])), strict=False):
            if own != kept:
                break
            start, words = at, words + 1
        if r["start"] == r["end"] and words < TAIL_WORDS:
            continue  # only the hashes were equal
        for own, kept in zip(WORD.finditer(text, end), WORD.finditer(r["after"]), strict=False):
            if own[1].lower() != kept[1].lower():
                break
            end = own.end()
        wide.append((start, end, r["kept_in"]))
    out, done = [], 0
    for start, end, kept_in in sorted(wide, key=lambda w: w[:2]):
        if end > done:
            out.append({"start": max(start, done), "end": end, "kept_in": kept_in})
            done = end
    return long_enough(text, out, least_words) or None


def long_enough(text: str, spans: list[dict], least_words: int) -> list[dict]:
    """The spans that make up stretches of so many words or more, or the whole text."""
    out, stretch = [], []
    for span, following in zip(spans, [*spans[1:], None], strict=True):
        stretch.append(span)
        if following is None or following["start"] > span["end"]:
            cut = text[stretch[0]["start"] : span["end"]]
            if len(cut.split()) >= least_words or len(cut.strip()) == len(text.strip()):
                out += stretch
            stretch = []
    return out


def with_key(docs: DataFrame) -> DataFrame:
    """``docs`` with ``__key``, the id and a hash of the text: never null, so that joins on it and groups share a shuffle."""
    return docs.withColumn("__key", F.struct(F.col("doc_id").alias("in_id"), text_key(F.col("text")).alias("in_text")))


def find_repeats(docs: DataFrame) -> DataFrame:
    """The passages of ``docs`` (doc_id, text) that also occur earlier, by document.

    Earlier means: smaller doc_id, or the same document and a smaller offset; documents
    without an id come last. Returns doc_id, text_key and ``runs``: start, end, kept_in (the
    doc_id that keeps the passage) and the text before and after the kept passage. Null and
    empty texts have no passages.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.where("text != ''").select("doc_id", "text", text_key(F.col("text")).alias("text_key"))
    cut = texts.select("doc_id", "text_key", unit_columns("text").alias("u"))
    unit = F.explode(F.arrays_zip("u.start", "u.end", "u.tail", "u.whole")).alias("unit")
    found, units_path = saved_at(cut.select("doc_id", "text_key", unit).select("doc_id", "text_key", "unit.*"), "text-units")

    order = [F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key", "start", "end"]
    place = F.struct(*order)
    firsts = (
        found.groupBy(F.col("tail").alias("of_tail"))
        .agg(F.min(F.struct(*order, "whole")).alias("first"), F.count("*").alias("times"))
        .where("times > 1")
        .select("of_tail", F.col("first").dropFields("whole").alias("first"), F.col("first.whole").alias("first_whole"))
    )
    later = found.join(firsts, F.col("tail") == F.col("of_tail")).where(place != F.col("first")).drop("of_tail")
    later, later_path = saved_at(later, "text-repeats")
    remove_own_tree(docs.sparkSession, units_path)
    # Of sentences that share only their last words with the first one, some equal each other.
    equal = (
        later.where("whole != first_whole")
        .groupBy(F.col("tail").alias("of_tail"), F.col("whole").alias("of_whole"))
        .agg(F.min(place).alias("equal"), F.count("*").alias("times"))
        .where("times > 1")
        .drop("times")
    )
    has_equal = F.col("equal").isNotNull() & (F.col("equal") != place)
    kept = F.when(has_equal, F.col("equal")).otherwise(F.col("first"))
    matches = later.join(equal, (F.col("tail") == F.col("of_tail")) & (F.col("whole") == F.col("of_whole")), "left").select(
        "doc_id", "text_key", "start", "end", (has_equal | (F.col("whole") == F.col("first_whole"))).alias("same"), kept.alias("kept")
    )
    run_type = f"array<struct<start:int,end:int,kept:struct<doc_id:{id_type},text_key:bigint,start:int,end:int>>>"

    def joined(found: pd.Series) -> pd.Series:
        return found.map(join_matches)

    match = F.struct("start", "end", "same", F.col("kept").dropFields("no_id").alias("kept"))
    runs = saved(
        matches.groupBy("doc_id", "text_key")
        .agg(F.sort_array(F.collect_set(match)).alias("matches"))
        .select("doc_id", "text_key", F.explode(F.pandas_udf(joined, run_type)("matches")).alias("run"))
        .select("doc_id", "text_key", "run.start", "run.end", "run.kept"),
        "text-runs",
    )
    remove_own_tree(docs.sparkSession, later_path)

    places = runs.groupBy(F.col("kept.doc_id").alias("in_id"), F.col("kept.text_key").alias("in_text")).agg(
        F.collect_set(F.struct("kept.start", "kept.end")).alias("places")
    )
    places = places.select(F.struct("in_id", "in_text").alias("in_doc"), "places")
    around = (
        with_key(docs)
        .join(places, F.col("__key") == F.col("in_doc"))
        .select(F.col("doc_id").alias("in_id"), "in_doc.in_text", F.explode(surroundings("text", "places")).alias("at"))
        .dropDuplicates()
    )
    same = (
        F.col("kept.doc_id").eqNullSafe(F.col("in_id"))
        & (F.col("kept.text_key") == F.col("in_text"))
        & (F.col("kept.start") == F.col("at.start"))
        & (F.col("kept.end") == F.col("at.end"))
    )
    run = F.struct("start", "end", F.col("kept.doc_id").alias("kept_in"), "at.before", "at.after")
    return runs.join(around, same).groupBy("doc_id", "text_key").agg(F.collect_list(run).alias("runs"))


def _cutter(id_type: DataType, least_words: int) -> Callable[..., Column]:
    """A column function: a text and its runs to the text that is left and the spans cut from it; nulls where there are none."""

    def cut(text: pd.Series, runs: pd.Series) -> pd.DataFrame:
        rows = []
        for whole, found in zip(text, runs, strict=True):
            spans = None if found is None else spans_to_cut(whole, found, least_words)
            rows.append((None if spans is None else without(whole, spans), spans))
        return pd.DataFrame(rows, columns=["left", "spans"])

    # Spark computes such a column once, where it would repeat others for a filter on them.
    schema = f"left string, spans array<struct<start:int,end:int,kept_in:{id_type.simpleString()}>>"
    return F.pandas_udf(cut, schema).asNondeterministic()


def without(text: str, spans: list[dict]) -> str:
    """The text that is left when the spans (in order, not overlapping) are cut out."""
    starts = [0, *(s["end"] for s in spans)]
    ends = [*(s["start"] for s in spans), len(text)]
    return "".join(text[a:b] for a, b in zip(starts, ends, strict=True))


def _cut(docs: DataFrame, least_words: int) -> DataFrame:
    """``docs`` with ``__cut``: the text that is left and the spans cut out."""
    found = find_repeats(docs)
    repeats = found.select(F.struct(F.col("doc_id").alias("in_id"), F.col("text_key").alias("in_text")).alias("__of"), F.col("runs").alias("__runs"))
    marked = with_key(docs).join(repeats, F.col("__key") == F.col("__of"), "left").dropDuplicates(["__key"])
    return marked.withColumn("__cut", _cutter(docs.schema["doc_id"].dataType, least_words)("text", "__runs"))


def _with_text_left(docs: DataFrame) -> list[Column]:
    return [F.coalesce("__cut.left", "text").alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns]


def mark_repeats(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """All columns of ``docs``, the text without its repeats, and ``removed_spans``.

    ``removed_spans`` lists start, end and kept_in of every cut, in characters of the
    original text; it is null where nothing was cut. ``chars_before`` is the length of that
    text. Repeated stretches of fewer than ``least_words`` words stay, unless they are the
    whole text. Rows that repeat both id and text are one document and come back once.
    """
    spans, before = F.col("__cut.spans").alias("removed_spans"), F.length("text").alias("chars_before")
    return _cut(docs, least_words).select(*_with_text_left(docs), spans, before)


def remove_repeats(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """The columns of ``docs`` with repeated passages cut out; texts of which nothing is left go."""
    something = F.col("__cut.left").isNull() | F.col("__cut.left").rlike(r"\S")
    return _cut(docs, least_words).where(something).select(*_with_text_left(docs))
