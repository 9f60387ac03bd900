"""Context-triggered piecewise hashing: fingerprints that survive edits.

A rolling hash over the last few bytes decides where a chunk ends, so an edit
changes only the chunks that it touches. Each chunk gives one character. Texts are
compared by the edit distance of these signatures at a block size that both have.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from linkrank.llm.rolling import running_sums, stretch_hashes

ALPHABET = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)
WINDOW = 7
SMALLEST_BLOCK = 3
#: A signature aims at this many chunks, and at half as many at least.
CHUNKS = 64
#: Signatures with no common run of so many characters are alike by chance only.
COMMON_RUN = 4
WEIGHTS = [np.uint32(pow(0x01000193, k + 1, 1 << 32)) for k in range(WINDOW)]


def _signature(ends: np.ndarray, sums: np.ndarray) -> str:
    """One character a chunk; runs of equal characters are cut to three."""
    last = len(sums) - 2
    if not len(ends) or ends[-1] != last:
        ends = np.append(ends, last)
    starts = np.concatenate([[0], ends[:-1] + 1])
    chunks = stretch_hashes(sums, starts, ends + 1)
    out = ALPHABET[(chunks >> np.uint64(58)).astype(np.int64)]
    if len(out) > 3:
        repeats = (out[3:] == out[2:-1]) & (out[2:-1] == out[1:-2]) & (out[1:-2] == out[:-3])
        out = out[np.concatenate([[True] * 3, ~repeats])]
    return out.tobytes().decode()


def fingerprint(text: str | None) -> str:
    """``block:signature:signature at twice the block``; ``3::`` for null or empty text."""
    raw = np.frombuffer((text or "").encode(), np.uint8)
    data = raw.astype(np.uint32) + np.uint32(1)
    n = len(data)
    if not n:
        return f"{SMALLEST_BLOCK}::"
    rolling = data * WEIGHTS[0]
    for k in range(1, min(WINDOW, n)):
        rolling[k:] += data[: n - k] * WEIGHTS[k]
    rolling ^= rolling >> np.uint32(15)
    rolling *= np.uint32(0x2C1B3C6D)
    rolling ^= rolling >> np.uint32(12)
    sums = running_sums(raw)

    places = np.flatnonzero(rolling % np.uint32(SMALLEST_BLOCK) == np.uint32(SMALLEST_BLOCK - 1))
    rolling = rolling[places]  # a chunk that ends at a larger block also ends at the smallest

    def ends(block: int) -> np.ndarray:
        return places[rolling % np.uint32(block) == np.uint32(block - 1)]

    block = SMALLEST_BLOCK
    while block * CHUNKS < n:
        block *= 2
    wide, fine = ends(2 * block), ends(block)
    while len(fine) < CHUNKS // 2 and block > SMALLEST_BLOCK:
        block //= 2
        wide, fine = fine, ends(block)
    return f"{block}:{_signature(fine, sums)}:{_signature(wide, sums)}"


def _common_subsequence(a: str, b: str) -> int:
    """Length of the longest common subsequence, a row of the table at a time as bits."""
    where: dict[str, int] = {}
    for i, c in enumerate(a):
        where[c] = where.get(c, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for c in b:
        hit = row & where.get(c, 0)
        row = (row + hit | row - hit) & full
    return len(a) - row.bit_count()


def _alike(a: str, b: str) -> float:
    """1 less the edit distance (insertions and deletions) as a share of both lengths."""
    runs = {a[i : i + COMMON_RUN] for i in range(len(a) - COMMON_RUN + 1)}
    if not any(b[i : i + COMMON_RUN] in runs for i in range(len(b) - COMMON_RUN + 1)):
        return 0.0
    return 2 * _common_subsequence(a, b) / (len(a) + len(b))


def likeness(a: str, b: str) -> float:
    """0 to 1; 1 for equal fingerprints, 0 if the block sizes are more than a factor of two apart."""
    if a == b:
        return 1.0
    (n, fine, wide), (m, other_fine, other_wide) = a.split(":"), b.split(":")
    pairs = {
        int(n) == int(m): [(fine, other_fine), (wide, other_wide)],
        int(n) == 2 * int(m): [(fine, other_wide)],
        2 * int(n) == int(m): [(wide, other_fine)],
    }.get(True, [])
    return max((_alike(*p) for p in pairs), default=0.0)


@F.pandas_udf(StringType())
def fingerprints(text: pd.Series) -> pd.Series:
    """Fingerprint of each whole text."""
    return text.map(fingerprint, na_action=None)


@F.pandas_udf(DoubleType())
def likenesses(a: pd.Series, b: pd.Series) -> pd.Series:
    """Likeness of two fingerprints."""
    return pd.Series(map(likeness, a, b), dtype="float64")


def compare_texts(texts: DataFrame, **others: str) -> DataFrame:
    """Fingerprint the column ``text`` and compare it with other text columns of the same row.

    Adds ``fingerprint`` and, for each ``name="column"``, ``name_fingerprint`` and
    ``near_name`` (0 to 1). A null text counts as empty; equal texts have equal
    fingerprints, which are wholly alike.
    """
    columns = {"fingerprint": "text"} | {f"{name}_fingerprint": column for name, column in others.items()}
    marked = texts.withColumns({name: fingerprints(column) for name, column in columns.items()})
    return marked.withColumns({f"near_{name}": likenesses("fingerprint", f"{name}_fingerprint") for name in others})
