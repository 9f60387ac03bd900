"""Near-duplicate groups of many texts just over and under the wanted similarity."""

import random

import numpy as np
import pytest

from linkrank.llm import jaccard


def roots_of(sets):
    """Smallest linked member of each set, by comparing all pairs."""
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if 100 * len(a & sets[j]) >= 80 * len(a | sets[j]) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return root


def edited_copies(n, edits):
    rng = random.Random(edits)
    words = [f"w{i}" for i in range(160)]
    texts = []
    for i in range(n):
        own = list(words)
        for k in rng.sample(range(160), rng.choice([edits, edits + 1])):
            own[k] = f"x{i}-{k}" if rng.random() < 0.9 else "common"
        texts.append(" ".join(own))
    return texts


@pytest.mark.parametrize("edits", [1, 2])
def test_large_groups_near_the_limit_match_all_pairs(spark, monkeypatch, edits):
    monkeypatch.setattr(jaccard, "BLOCK_SETS", 40)
    texts = edited_copies(150, edits)
    grams = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = jaccard.group_duplicates(table).collect()
    expected = roots_of(grams)
    assert [r.component_id for r in sorted(rows, key=lambda r: r.doc_id)] == expected
    assert len(set(expected)) == 1 if edits == 1 else 1 < len(set(expected)) < 150


def test_overlaps_are_counted_in_blocks(monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_COLUMNS", 7)
    rng = np.random.default_rng(1)
    sets = [np.unique(np.concatenate([rng.integers(0, 40, 30), rng.integers(100, 400, 20)])).astype(np.uint64) for _ in range(60)]
    expected = [[len(np.intersect1d(a, b)) if i != j else 0 for j, b in enumerate(sets)] for i, a in enumerate(sets)]
    counts = jaccard.overlap_counts(sets)
    np.fill_diagonal(counts, 0)
    assert counts.tolist() == expected


def test_mirrored_long_words_differ():
    letters = "".join("ab"[bin(i).count("1") % 2] for i in range(1 << 11))
    mirrored = letters.translate(str.maketrans("ab", "ba"))
    assert not set(jaccard.shingles(letters)) & set(jaccard.shingles(mirrored))
