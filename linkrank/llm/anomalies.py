"""Quality rules: an isolation forest over rule statistics finds anomalous documents.

Random splits isolate unusual rows early, so a short path through the trees marks an
anomaly. The length at which a document is dropped is calibrated on labelled rows.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from linkrank.llm.shared import WHITE_SPACE, lowest_hashes, saved

SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(65, 91))
#: Documents with fewer words, or a larger share of words in repeated windows, fail outright.
FEWEST_WORDS = 50
MOST_REPEATED = 0.5
#: Dropping a share of the good rows weighs this many times as much as keeping that share of the bad.
GOOD_WEIGHT = 5
#: Path lengths are compared in steps of this size.
STEP = 0.002

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks", "n_distinct"]


def _repeated_words(words: list[bytes]) -> int:
    """Words inside windows of three that occur twice or more, the first one included."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    covered, end = 0, 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered += i + 3 - max(i, end)
            end = i + 3
    return covered


def rule_counts(text: str | None) -> tuple[int, ...]:
    """The counts named in COUNTS; all 0 for null or empty text."""
    text = text or ""
    data = text.encode()
    words = data.split()
    filled = [line for line in data.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text) - (len(data) - len(data.translate(None, WHITE_SPACE))),
        len(data) - len(data.translate(None, SYMBOLS)),
        len(filled) - len(set(filled)),
        _repeated_words(words),
        len(data) - len(data.translate(None, CAPITALS)),
        data.count(b"!") + data.count(b"?"),
        len(set(words)),
    )


@F.pandas_udf(StructType([StructField(name, LongType()) for name in COUNTS]))
def rule_columns(text: pd.Series) -> pd.DataFrame:
    """Rule counts of each whole text, a column each."""
    return pd.DataFrame([rule_counts(t) for t in text], columns=COUNTS, dtype="int64")


def statistics(counts: pd.DataFrame) -> np.ndarray:
    """What the forest splits on: shares, and the mean word length."""
    words, chars = np.maximum(counts["n_words"], 1), np.maximum(counts["word_chars"], 1)
    return np.column_stack(
        [
            counts["word_chars"] / words,
            counts["n_symbols"] / chars,
            counts["n_dup_lines"] / words,
            counts["n_repeat_words"] / words,
            counts["n_capitals"] / chars,
            counts["n_marks"] / chars,
            np.log1p(counts["n_distinct"]) / np.log1p(words),
        ]
    ).astype(float)


def expected_path(n: np.ndarray | float) -> np.ndarray:
    """Mean depth at which one of ``n`` rows stands alone in a random tree."""
    n = np.asarray(n, float)
    full = np.maximum(n, 2)
    return np.where(n > 1, 2 * (np.log(np.maximum(full - 1, 1)) + 0.5772156649) - 2 * (full - 1) / full, 0.0)


@dataclass(frozen=True)
class Forest:
    """Trees as arrays: node i of a tree splits into nodes 2i+1 and 2i+2, or is a leaf (feature -1)."""

    feature: np.ndarray
    split: np.ndarray
    path: np.ndarray

    def path_lengths(self, rows: np.ndarray) -> np.ndarray:
        """Mean path length of each row over all trees."""
        total = np.zeros(len(rows))
        every = np.arange(len(rows))
        for feature, split, path in zip(self.feature, self.split, self.path, strict=True):
            node = np.zeros(len(rows), int)
            while (inner := feature[node] >= 0).any():
                right = rows[every, feature[node]] >= split[node]
                node = np.where(inner, 2 * node + 1 + right, node)
            total += path[node]
        return total / max(len(self.feature), 1)


def grow_forest(rows: np.ndarray, trees: int, per_tree: int, seed: int) -> Forest:
    """Each tree splits its own random rows at random values until they stand alone."""
    random = np.random.default_rng(seed)
    depth = int(np.ceil(np.log2(per_tree)))
    size = 2 ** (depth + 1) - 1
    feature, split, path = np.full((trees, size), -1), np.zeros((trees, size)), np.zeros((trees, size))
    for t in range(trees):
        waiting = [(0, 0, rows[random.permutation(len(rows))[:per_tree]])]
        while waiting:
            node, level, own = waiting.pop()
            varied = np.flatnonzero(own.max(0) > own.min(0)) if len(own) > 1 else []
            if level == depth or not len(varied):
                path[t, node] = level + expected_path(len(own))
                continue
            f = random.choice(varied)
            at = random.uniform(own[:, f].min(), own[:, f].max())
            feature[t, node], split[t, node] = f, at
            right = own[:, f] >= at
            waiting += [(2 * node + 1, level + 1, own[~right]), (2 * node + 2, level + 1, own[right])]
    return Forest(feature, split, path)


def best_threshold(lengths: pd.DataFrame) -> float:
    """Path length below which to drop: most bad rows for the fewest good ones, by GOOD_WEIGHT.

    ``lengths`` has (step, quality, n) over all labelled rows. With one kind of label
    only, nothing is dropped.
    """
    table = lengths.pivot_table(index="step", columns="quality", values="n", aggfunc="sum", fill_value=0).sort_index()
    if not {0, 1} <= set(table.columns):
        return 0.0
    dropped = table.cumsum() / table.sum()
    gain = (dropped[0] - GOOD_WEIGHT * dropped[1]).to_numpy()
    return float((table.index[gain.argmax()] + 1) * STEP) if gain.max() > 0 else 0.0


def judge_documents(
    docs: DataFrame,
    labels: DataFrame,
    sample: int = 8000,
    trees: int = 100,
    per_tree: int = 256,
    rare_share: float = 0.03,
    seed: int = 7,
) -> DataFrame:
    """Rule counts and verdict for every row of ``docs`` (doc_id, text).

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept, path_length. The forest grows on at most ``sample`` labelled rows
    of each kind; rows labelled bad are thinned to ``rare_share`` of them, since only rare
    rows are isolated early. The threshold is set on all labelled rows. Null and empty
    texts have no words and fail. Without labels nothing but the base rules applies.
    """
    spark = docs.sparkSession
    counted = saved(docs.select("doc_id", rule_columns("text").alias("rules")).select("doc_id", "rules.*"), "rule-counts")
    base_failed = (F.col("n_words") < FEWEST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    known = labels.where("quality is not null").select(F.col("doc_id").alias("labelled_id"), "quality")
    labelled = counted.where(~base_failed).join(known, F.col("doc_id") == F.col("labelled_id")).drop("labelled_id")
    counts = {r["quality"]: r["count"] for r in labelled.groupBy("quality").count().collect()}
    picked = [
        lowest_hashes(labelled.where(F.col("quality") == q), "doc_id", counts.get(q, 0), sample, *COUNTS).toPandas()
        for q in (1, 0)
    ]
    rare = picked[1].head(int(np.ceil(rare_share * len(picked[0]))))
    forest = spark.sparkContext.broadcast(
        grow_forest(statistics(pd.concat([picked[0], rare])), trees if len(picked[0]) else 0, per_tree, seed)
    )

    @F.pandas_udf(DoubleType())
    def path_length(*columns: pd.Series) -> pd.Series:
        rows = pd.DataFrame(dict(zip(COUNTS, columns, strict=True)))
        return pd.Series(forest.value.path_lengths(statistics(rows)), dtype="float64")

    step = F.floor(path_length(*COUNTS) / STEP)
    lengths = labelled.select("quality", step.alias("step")).groupBy("quality", "step").agg(F.count("*").alias("n"))
    threshold = best_threshold(lengths.toPandas())
    judged = counted.withColumns({"base_failed": base_failed, "path_length": path_length(*COUNTS)})
    kept = ~F.col("base_failed") & (F.col("path_length") >= threshold)
    return judged.select("doc_id", *COUNTS[:5], "base_failed", kept.alias("kept"), "path_length")
