"""Quality classifier: similar labelled documents vote.

A text is a vector of hashed byte trigrams, log-scaled, plus a few terms for how
strongly its trigrams repeat. A truncated singular value decomposition of a bounded
sample of labelled texts gives the latent space. The labelled vectors in that space are
broadcast; every document is compared with all of them by exact cosine products, in
blocks, and the most similar ones vote with their similarity as weight.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from linkrank.llm.shared import lowest_hashes

TRIGRAMS = 4096
SPECTRUM = 16
#: Documents compared at a time.
BLOCK = 256


def term_vectors(texts: list[str | None]) -> np.ndarray:
    """Unit vectors of the texts' terms; null and empty texts have the zero vector."""
    out = np.zeros((len(texts), TRIGRAMS + SPECTRUM), np.float32)
    for row, text in zip(out, texts, strict=True):
        data = np.frombuffer((text or "").encode(), np.uint8).astype(np.uint32)
        if not len(data):
            continue
        data = np.concatenate([[np.uint32(32)], data, [np.uint32(32)]])
        hashed = (data[:-2] * np.uint32(0x9E3779B1) + data[1:-1] * np.uint32(0x85EBCA77) + data[2:]) * np.uint32(0xC2B2AE3D)
        counts = np.bincount(hashed >> np.uint32(20), minlength=TRIGRAMS)
        terms = np.log1p(counts)
        row[:TRIGRAMS] = terms / np.linalg.norm(terms)
        used = counts[counts > 0]
        # share of the text in trigrams that make up 1/2, 1/4, 1/8 ... of it; those that occur once come last
        level = np.where(used > 1, np.minimum(np.log2(len(hashed) / used).astype(int), SPECTRUM - 2), SPECTRUM - 1)
        row[TRIGRAMS:] = np.bincount(level, used / len(hashed), SPECTRUM)
    norms = np.linalg.norm(out, axis=1, keepdims=True)
    return out / np.where(norms > 0, norms, 1)


@dataclass(frozen=True)
class Voters:
    """The latent space, and the labelled vectors in it."""

    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def latent(self, texts: list[str | None]) -> np.ndarray:
        vectors = term_vectors(texts) @ self.axes
        norms = np.linalg.norm(vectors, axis=1, keepdims=True)
        return vectors / np.where(norms > 0, norms, 1)

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Share of label 1 in the votes. A text without terms gets the share among all voters."""
        out = []
        for i in range(0, len(texts), BLOCK):
            similar = self.latent(texts[i : i + BLOCK]) @ self.vectors.T
            nearest = np.argpartition(-similar, self.neighbours - 1, axis=1)[:, : self.neighbours]
            votes = np.maximum(np.take_along_axis(similar, nearest, 1), 0) ** 8
            total = votes.sum(1)
            share = (votes * self.labels[nearest]).sum(1) / np.where(total > 0, total, 1)
            out.append(np.where(total > 0, share, self.labels.mean()))
        return np.concatenate(out) if out else np.empty(0)


def leading_axes(terms: np.ndarray, dimensions: int) -> np.ndarray:
    """The first right singular vectors, by repeated products from a random start."""
    axes = np.random.default_rng(0).standard_normal((terms.shape[1], 2 * dimensions)).astype(np.float32)
    for _ in range(12):
        axes, _ = np.linalg.qr(terms.T @ (terms @ axes))
    _, _, turn = np.linalg.svd(terms @ axes, full_matrices=False)
    return (axes @ turn.T)[:, :dimensions]


def fit_voters(texts: list[str | None], labels: np.ndarray, dimensions: int, neighbours: int) -> Voters:
    axes = leading_axes(term_vectors(texts), dimensions)
    voters = Voters(axes, np.empty(0), labels.astype(np.float32), min(neighbours, len(texts)))
    blocks = [voters.latent(texts[i : i + BLOCK]) for i in range(0, len(texts), BLOCK)]
    return Voters(axes, np.concatenate(blocks), voters.labels, voters.neighbours)


def held_out(doc_id: Column) -> Column:
    """Rows whose labels are never learnt from: a fixed third by the checksum of the id."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 3 == 1


def learn_quality(
    docs: DataFrame, labels: DataFrame, sample: int = 4000, dimensions: int = 32, neighbours: int = 9
) -> Voters | None:
    """Learn from at most ``sample`` labelled documents that are not held out.

    ``labels`` has (doc_id, quality 0/1). The sample is the same for the same rows: the
    lowest hashes of doc_id. Null labels, and labels of unknown documents, are passed
    over. Returns None if nothing is left to learn from.
    """
    known = (
        labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
        .select(F.col("doc_id").alias("labelled_id"), "quality")
        .join(docs.select(F.col("doc_id").alias("labelled_id")).distinct(), "labelled_id", "left_semi")
    )
    chosen = lowest_hashes(known, "labelled_id", known.count(), sample, "labelled_id", "quality")
    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id"))
        .select("doc_id", "text", "quality")
        .toPandas()
        .sort_values(["doc_id", "quality"], kind="stable")
    )
    if rows.empty:
        return None
    return fit_voters(rows["text"].tolist(), rows["quality"].to_numpy(np.float32), dimensions, neighbours)


def quality_scorer(docs: DataFrame, voters: Voters | None) -> Callable[[Column], Column]:
    """A column function: text to its score from 0 to 1. Without voters every score is 0.5."""
    if voters is None:
        return lambda text: F.lit(0.5)
    shared = docs.sparkSession.sparkContext.broadcast(voters)

    @F.pandas_udf(DoubleType())
    def score(text: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(text.tolist()), dtype="float64").clip(0, 1)

    return score


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text): doc_id, held_out, score, predicted.

    Only the text is scored. Null and empty texts get the share of label 1 among the voters.
    """
    score = quality_scorer(docs, learn_quality(docs, labels))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score(F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score 0.5 or more, with all their columns."""
    return docs.where(quality_scorer(docs, learn_quality(docs, labels))(F.col("text")) >= 0.5)
