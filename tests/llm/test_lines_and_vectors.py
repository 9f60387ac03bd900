"""Common lines, clusters and whitening against plain versions, on small rows with odd ones among them."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from linkrank.llm.clusters import VantageTree, cluster_vectors
from linkrank.llm.lines import remove_common_lines
from linkrank.llm.whitening import Inertia, deviations, main_components, whiten

WHITE = " \t\n\x0b\x0c\r"


def line_key(line):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(WHITE))


def plain_lines(docs):
    where = defaultdict(set)
    for i, text in docs:
        for line in (text or "").split("\n"):
            where[line_key(line)].add(i)
    last = {k: max(ids) for k, ids in where.items() if len(k) >= 40 and len(ids) >= 5}
    out = {}
    for i, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if last.get(line_key(x), i) == i]
        out[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def test_common_lines_equal_a_plain_version(spark):
    rng = random.Random(4)
    lines = [f"{'É' * 19}{'x' * (k % 3 + 19)} {k}" for k in range(12)] + ["short", "", " \x85"]
    docs = [(i, "\n".join(rng.choice([str.upper, str, "\t{} ".format])(rng.choice(lines)) for _ in range(rng.randrange(7)))) for i in range(60)]
    docs += [(100, None), (101, ""), (102, lines[0]), (103, f"{lines[0]}\n" * 3000)]
    table = spark.createDataFrame([(i, t, 7) for i, t in docs], "doc_id long, text string, lines_before int")
    rows = remove_common_lines(table.drop("lines_before")).collect()
    assert {r.doc_id: (r.lines_before, r.lines_dropped, r.text or "") for r in rows} == plain_lines(docs)
    assert any(r.lines_dropped and r.text == "" for r in rows)
    assert remove_common_lines(table.where("doc_id = 100")).columns == ["doc_id", "text", "lines_before", "lines_before", "lines_dropped"]


def test_common_lines_of_repeated_rows_and_no_rows(spark):
    line = "a line that is well over forty characters long"
    rows = [(None, line), (None, line), *((i, line) for i in range(3)), (2, f"{line}\nz")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert sum(r.lines_dropped for r in remove_common_lines(table).collect()) == 5
    assert remove_common_lines(table.where("false")).collect() == []


def plain_clusters(vectors, k, rounds, d):
    kept = {i: [int(np.floor(64 * float(x))) for x in v] for i, v in vectors if v is not None and len(v) == d and np.isfinite(np.array(v, float)).all()}
    first = sorted(kept, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:k]
    centroids = [kept[i] for i in first]

    def nearest():
        square = {i: [sum((a - b) ** 2 for a, b in zip(v, c, strict=True)) for c in centroids] for i, v in kept.items()}
        return {i: (s.index(min(s)), min(s)) for i, s in square.items()}

    for _ in range(rounds):
        placed = nearest()
        for c in range(len(centroids)):
            own = [kept[i] for i, (cluster, _) in placed.items() if cluster == c]
            if own:
                centroids[c] = [sum(x) // len(own) for x in zip(*own, strict=True)]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return {i: (c, s, digests[c]) for i, (c, s) in nearest().items()}


def test_clusters_equal_a_plain_version(spark):
    rng = np.random.default_rng(1)
    vectors = [(i, (rng.integers(-3, 4, 5) / 64).tolist()) for i in range(150)]
    vectors += [(200, None), (201, []), (202, [1.0] * 4), (203, [float("nan")] * 5), (204, [None] * 5), (205, [float("inf")] * 5), (206, [0.5] * 5)]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<float>")
    vectors = [(i, v) for i, v in vectors if i != 204]
    rows = cluster_vectors(table, clusters=12, dimensions=5).collect()
    assert {r.vec_id: (r.cluster, r.distance, r.centroid_sha256) for r in rows} == plain_clusters(vectors, 12, 3, 5)
    assert {r.inertia for r in rows} == {sum(r.distance for r in rows)}
    assert all(r.cluster_inertia == sum(x.distance for x in rows if x.cluster == r.cluster) for r in rows)
    assert len(cluster_vectors(table.where("vec_id < 3"), dimensions=5).collect()) == 3
    assert cluster_vectors(table.where("vec_id = 200"), dimensions=5).collect() == []


def test_tree_finds_the_nearest_of_many_centroids():
    rng = np.random.default_rng(2)
    centroids, vectors = rng.integers(-9, 9, (200, 3)), rng.integers(-12, 12, (900, 3))
    square = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    best, found = VantageTree(centroids).nearest(vectors)
    assert (best == square.argmin(axis=1)).all() and (found == square.min(axis=1)).all()


@pytest.mark.parametrize("spread", [[5, 5, 5, 4.999, 3, 1, 1, 0.5, 0.1, 0], [1e6, 3, 2.9, 2.8, 1e-3, 0, 0, 0, 0, 0], list(range(10))])
def test_components_are_the_largest_eigenpairs(spread):
    q, _ = np.linalg.qr(np.random.default_rng(3).standard_normal((10, 10)))
    a = (q * np.array(spread, float)) @ q.T
    a = (a + a.T) / 2
    assert Inertia(a).above(2.5) == sum(x > 2.5 for x in spread)
    values, axes = main_components(a, 6)
    expected = np.sort([x for x in spread if x > 0])[::-1][:6]
    assert values == pytest.approx(expected, rel=1e-9, abs=1e-9)
    assert np.abs(axes.T @ axes - np.eye(len(values))).max() < 1e-9 and np.abs(a @ axes - axes * values).max() < 1e-8 * max(spread)


def test_whitened_vectors_have_unit_covariance(spark):
    rng = np.random.default_rng(5)
    data = [(i, (rng.standard_normal(6) * [3, 2, 1, 1, 0.5, 0.1]).tolist()) for i in range(80)]
    table = spark.createDataFrame(data + [(90, None), (91, [None] * 6), (92, [float("nan")] * 6), (93, [1.0])], "vec_id long, embedding array<float>")
    rows = whiten(table, components=4).collect()
    x = np.floor(1024 * np.array([v for _, v in data], np.float32).astype(float)) + 100_000
    values = np.sort(np.linalg.eigvalsh(np.cov(x.T, bias=True)))[::-1]
    w = np.zeros((80, 4))
    for r in rows:
        w[r.vec_id, r.component - 1] = r.whitened
        assert r.explained == pytest.approx(values[r.component - 1] / values.sum(), rel=1e-6) and r.n == 80 and r.identity_error < 1e-9
        assert r.deviation == sum((80 * int(a) - int(s)) ** 2 for a, s in zip(x[r.vec_id], x.sum(axis=0), strict=True))
    assert np.abs(np.cov(w.T, bias=True) - np.eye(4)).max() < 1e-9 and len(rows) == 320
    assert whiten(table.where("vec_id in (1, 90)")).collect() == [] == whiten(table.where("vec_id = 90")).collect()
    assert deviations(np.array([[1 << 40, 0]]), 1 << 10, np.zeros(2, np.int64)) == [None]
