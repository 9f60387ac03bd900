"""Corpus operators against plain evaluations of the same rules, on small and odd rows."""

import gzip
import hashlib
import os
import random
from collections import Counter

import pytest
import tiktoken
from pyspark.sql import functions as F

from linkrank.llm import anomalies, bpe, jaccard, mixing, passages, quality, sharding, substrings, warc
from linkrank.llm.fuzzy import compare_texts, fingerprint, likeness

WORDS = "one two three four five six seven eight nine ten red green blue".split()


def prose(seed, n):
    chosen = random.Random(seed)
    return " ".join(chosen.choice(WORDS) + str(chosen.randrange(50)) for _ in range(n)) + "."


#: Null ids and texts, repeated rows and ids, blank and long texts, copies, and columns named like the operators' own.
ROWS = [
    (1, prose(1, 120), "s1"),
    (2, prose(1, 120), "s1"),
    (3, prose(1, 118) + " changed words", None),
    (4, None, "s2"),
    (5, "", "s2"),
    (6, " \n\t ", "s3"),
    (7, "two words", "s3"),
    (7, "two words", "s3"),
    (7, "another text under the same id", "s3"),
    (None, prose(2, 60), "s1"),
    (None, prose(3, 60), "s1"),
    (8, prose(4, 20_000), "s1"),
    (9, "ab" * 400, None),
]
SCHEMA = "doc_id long, text string, source string, node int, size string, text_key string, `column` double"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*r, 1, "x", "y", 2.0) for r in ROWS], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, i % 2, 0) for i in (1, 2, 3, 7, 8, 9)] + [(4, None, 0)], "doc_id long, quality int, toxic int")


def test_repeated_strings_go_from_all_but_the_first(docs, spark, monkeypatch):
    def plain(rows, length=100):
        seen, out = set(), {}
        for doc_id, text in sorted(rows):
            data = text.encode()
            gone = bytearray(len(data))
            for p in range(len(data) - length + 1):
                if (string := data[p : p + length]) in seen:
                    gone[p : p + length] = b"\1" * length
                seen.add(string)
            out[doc_id] = bytes(b for b, g in zip(data, gone) if not g)
        return out

    base = prose(5, 200)
    rows = [(i, base[i * 37 :][:400] + "é" * (i % 7) + base[i * 11 :][:300]) for i in range(25)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    want = plain(rows)
    assert {r.doc_id: bytes(r.kept) for r in substrings.remove_repeated_strings(table).collect()} == want
    monkeypatch.setattr(substrings, "MOST_BYTES", 0)  # every string by itself
    assert {r.doc_id: bytes(r.kept) for r in substrings.remove_repeated_strings(table).collect()} == want
    odd = substrings.remove_repeated_strings(docs).collect()
    assert len(odd) == len(ROWS)
    assert next(r for r in odd if r.doc_id == 2).kept == b""
    assert next(r for r in odd if r.doc_id == 9).kept == b"ab"  # all strings from the third byte on start earlier


def test_rule_counts_and_verdicts(docs, labels):
    text = "a b c a b c\nx #1\nx #1\n \n \n"
    assert anomalies.rule_counts(text)[:5] == (10, 12, 2, 1, 6)
    judged = anomalies.judge_documents(docs, labels).collect()
    assert len(judged) == len(ROWS)
    assert all(r.base_failed and not r.kept for r in judged if r.n_words < 50)


def test_quality_is_learnt_from_similar_texts(spark, docs, labels):
    rows = [(i, prose(i, 80) if i % 2 else f"{WORDS[i % 13]}{i} " * 80, i % 2) for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    scored = quality.score_quality(table, table).where("held_out").collect()
    assert len(scored) > 60 and sum(r.predicted == r.doc_id % 2 for r in scored) / len(scored) > 0.95
    assert all(0 <= r.score <= 1 for r in quality.score_quality(docs, labels).collect())
    assert {r.score for r in quality.score_quality(docs, labels.limit(0)).collect()} == {0.5}


def test_near_duplicates_match_all_pairs(spark, docs):
    rows = []
    for i in range(80):
        words = prose(i % 12, 60).split()
        for k in random.Random(i).sample(range(60), i % 5):
            words[k] = f"edit{i}"
        rows.append((i, " ".join(words)))
    sets = {i: {tuple(t.split()[k : k + 5]) for k in range(56)} for i, t in rows}
    root = {i: i for i, _ in rows}
    for _ in rows:
        for a in root:
            for b in root:
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in jaccard.group_duplicates(table).collect()} == root
    kept = jaccard.keep_first_of_groups(docs)
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter([1, 4, 5, 6, 7, 7, None, None, 8, 9])


def test_mix_reaches_its_targets(spark, docs):
    rows = [(i, " ".join(["w"] * (1 + i % 90)), f"s{i % 4}") for i in range(4000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = mixing.plan_mix(table).join(table.select("doc_id", "source"), "doc_id")
    for r in plan.groupBy("source").agg(F.sum(F.expr("copies * size")).alias("taken"), F.max("target").alias("target")).collect():
        assert r.taken == pytest.approx(r.target, rel=0.01)
    sizes = spark.createDataFrame([("a", 10), ("b", 100), (None, 90)], "source string, source_size long")
    assert {r.source: round(r.target, 3) for r in mixing.source_targets(sizes).collect()} == {"a": 30, "b": 113.333, None: 56.667}
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns and sorted(map(str, mixed.collect())) == sorted(map(str, mixing.mix_sources(docs).collect()))


def test_passages_stay_where_they_come_first(spark, docs):
    shared = "This sentence stands in several documents. So. It keeps its first place only."
    rows = [(1, f"First own words are here today. {shared}"), (2, f"Second own words are here now.  {shared.upper()}"), (3, "So.")]
    found = {r.doc_id: r for r in passages.mark_repeats(spark.createDataFrame(rows, "doc_id long, text string"), least_words=1).collect()}
    assert found[1].removed_spans is None and found[3].text == "So."
    assert found[2].text == "Second own words are here now.  "
    assert "".join(rows[1][1][s.start : s.end] for s in found[2].removed_spans) == shared.upper()
    assert {s.kept_in for s in found[2].removed_spans} == {1}
    assert passages.remove_repeats(docs).columns == docs.columns


def test_passages_go_whole_from_within_lines(spark):
    one = prose(20, 30)
    many = f"{prose(21, 9)} So. {prose(22, 3)} {prose(23, 14)}\n{prose(24, 8)} Yes."
    rows = [
        (1, f"Here it starts. {one} Then more follows it here. {many} the end"),
        (2, f"some words before {one} and words after"),
        (3, f"other words before {many} and others after"),
        (4, f"Short. {prose(23, 14)} No. {prose(24, 8)} Nothing else"),
    ]
    found = {r.doc_id: r for r in passages.mark_repeats(spark.createDataFrame(rows, "doc_id long, text string"), least_words=1).collect()}
    assert found[1].removed_spans is None
    assert found[2].text == "some words before and words after"
    assert found[3].text == "other words before and others after"
    assert found[4].text == "Short. No. Nothing else"


def test_archives_come_back_whole(spark, tmp_path_factory):
    path = f"file://{tmp_path_factory.mktemp('warc')}/archive"
    rows = [(1, "http://a/ b", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://c", None), (4, "http://d", "x" * 300_000)]
    warc.archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    listed = {r.page_id: (r.record_type, r.refers_to, r.payload_bytes) for r in warc.archived_pages(spark, path).collect()}
    assert listed == {1: ("revisit", 2, 9), 2: ("response", None, 9), 3: ("response", None, 0), 4: ("response", None, 300_000)}
    read = warc.read_warc(spark, path).where("record_type = 'response'")
    assert "Filter" not in read._jdf.queryExecution().executedPlan().toString().replace("RuntimeFilters", "")
    assert {r.record_id: bytes(r.payload).decode() for r in read.collect()} == {
        f"<urn:page:{i}>": html or "" for i, _, html in rows[1:]
    }


def test_archives_of_other_writers_are_read(spark, tmp_path):
    def record(kind, content_type, block):
        head = f"WARC/1.0\r\nWARC-Type: {kind}\r\nContent-Type: {content_type}\r\nContent-Length: {len(block)}\r\n\r\n"
        return head.encode() + block + b"\r\n\r\n"

    long = b"y" * 200_000
    records = [
        record("warcinfo", "application/warc-fields", b"software: none\r\n"),
        record("conversion", "text/plain", b"first\r\n\r\nsecond"),
        record("response", "application/http; msgtype=response", b"HTTP/1.1 200 OK\r\nA: b\r\n\r\n" + long),
        record("resource", "text/plain", b"last"),
    ]
    want = [("conversion", b"first\r\n\r\nsecond"), ("resource", b"last"), ("response", long), ("warcinfo", b"software: none\r\n")]
    whole = b"".join(records)
    files = {"one.warc.gz": gzip.compress(whole), "many.warc.gz": b"".join(map(gzip.compress, records)), "plain.warc": whole}
    for name, data in files.items():
        (tmp_path / name).write_bytes(data)
        read = warc.read_warc(spark, f"file://{tmp_path}/{name}").collect()
        assert sorted((r.record_type, bytes(r.payload)) for r in read) == want
        assert all(r.payload_length == len(r.payload) for r in read)
    assert warc.read_warc(spark, f"file://{tmp_path}", payloads=False).where("record_type = 'resource'").count() == 3


def test_shards_are_level_and_slots_have_no_gaps(spark, docs):
    table = spark.range(4000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), (F.col("id") % 97).cast("int")).alias("text"))
    placed = sharding.shard_documents(table).toPandas()
    sizes = placed.groupby("shard")["size"].sum()
    assert len(sizes) == 16 and sizes.max() < 1.01 * sizes.mean() and sizes.min() > 0.96 * sizes.mean()
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in placed.groupby("shard")["slot"])
    assert sharding.shard_documents(docs).count() == len(ROWS)


def test_token_ids_equal_the_public_library(spark, docs):
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    known = bpe.Vocabulary(ranks)
    library = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=known.ranks, special_tokens={})
    texts = [t for _, t, _ in ROWS] + ["a" * 5000, "ñandú \U0001f600  \n\n x", "<|endoftext|>", "'s'll 12345"]
    for text, ids in zip(texts, known.encode(texts)):
        assert ids.tolist() == library.encode_ordinary(text or "")
    back = docs.select("text", bpe.encoder(ranks)("text").alias("ids")).withColumn("back", bpe.decoder(ranks)("ids"))
    assert all(bytes(r.back).decode() == (r.text or "") for r in back.collect())


def test_fingerprints_survive_edits(docs):
    text, other = prose(10, 600), prose(11, 600)
    assert likeness(fingerprint(text), fingerprint(text[:2000] + "edit" + text[2000:])) > 0.8
    assert likeness(fingerprint(text), fingerprint(other)) < 0.3
    rows = compare_texts(docs.select("text"), same="text").collect()
    assert {r.near_same for r in rows} == {1.0}
    assert len({r.fingerprint for r in rows}) == len({hashlib.md5((r.text or "").encode()).digest() for r in rows})


@pytest.mark.parametrize(
    "operator",
    [
        substrings.remove_repeated_strings,
        jaccard.group_duplicates,
        jaccard.keep_first_of_groups,
        mixing.plan_mix,
        mixing.mix_sources,
        passages.mark_repeats,
        sharding.shard_documents,
        lambda none: anomalies.judge_documents(none, none.selectExpr("doc_id", "node AS quality")),
        lambda none: quality.score_quality(none, none.selectExpr("doc_id", "node AS quality")),
    ],
)
def test_no_documents_give_no_rows(docs, operator):
    assert operator(docs.limit(0)).count() == 0
