"""Texts that repeat themselves: byte limits of the suffix merge, and counts of repeated words."""

import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from linkrank.llm import anomalies, substrings


def cut_plainly(rows, length=substrings.LENGTH):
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


@pytest.mark.parametrize("most_bytes", [substrings.MOST_BYTES, 2500])
def test_long_periodic_texts_pass_the_byte_limit_whole(spark, monkeypatch, most_bytes):
    """With the lower limit some hashes are merged and others, with few but long stretches, are not."""
    monkeypatch.setattr(substrings, "MOST_BYTES", most_bytes)
    rows = [(i, ("abcdefg" * 900)[i : 3000 + 400 * i] + f" {i} " + "xyz" * (40 + i)) for i in range(6)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: bytes(r.kept) for r in substrings.remove_repeated_strings(table).collect()} == cut_plainly(rows)


def test_merges_take_whole_keys_and_little_more_than_a_batch(monkeypatch):
    monkeypatch.setattr(substrings, "BATCH", 1000)
    chosen = random.Random(3)
    rows = pd.DataFrame([(k, b"x" * chosen.randrange(1, 300)) for k in range(60) for _ in range(chosen.randrange(1, 9))], columns=["key", "piece"])
    cuts = [0, 7, 7, 100, 101, len(rows)]
    parts = list(substrings._whole_keys(rows.iloc[a:b].reset_index(drop=True) for a, b in zip(cuts, cuts[1:])))
    pd.testing.assert_frame_equal(pd.concat(parts, ignore_index=True), rows)
    keys = [key for part in parts for key in part["key"].unique()]
    assert len(keys) == len(set(keys))
    largest = rows["piece"].str.len().groupby(rows["key"]).sum().max()
    assert len(parts) > 10 and max(part["piece"].str.len().sum() for part in parts) <= 1000 + largest


def test_rule_counts_equal_a_plain_count():
    def plain(text):
        words, word = [], ""
        for c in text + " ":
            if c in " \t\n\x0b\x0c\r":
                words += [word] * bool(word)
                word = ""
            else:
                word += c
        windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = text.split("\n")
        again = [n for n, line in enumerate(lines) if line.strip(" \t\x0b\x0c\r") and line in lines[:n]]
        return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(again), len(repeated)

    chosen = random.Random(8)
    for _ in range(500):
        text = "".join(chosen.choices(["a", "b", "é", "\u00a0", "\u2028", "#", "|", " ", " ", "\n", "\t", "\x0b", "a b a "], k=chosen.randrange(60)))
        assert anomalies.rule_counts(text)[:5] == plain(text)


def test_outliers_have_the_shortest_paths():
    rows = np.random.default_rng(1).normal(size=(600, 3))
    rows[:5] += 12
    forest = anomalies.grow_forest(rows, trees=50, per_tree=128, seed=2)
    assert set(np.argsort(forest.path_lengths(rows))[:5]) == set(range(5))

    def path(tree, row, node=0):
        if forest.feature[tree, node] < 0:
            return forest.path[tree, node]
        return path(tree, row, 2 * node + 1 + int(row[forest.feature[tree, node]] >= forest.split[tree, node]))

    plain = [np.mean([path(tree, row) for tree in range(50)]) for row in rows[:40]]
    assert forest.path_lengths(rows[:40]) == pytest.approx(plain)
