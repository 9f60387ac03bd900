"""Byte-level BPE encoding and decoding with a rank queue under a hierarchical bitmap.

The pieces to encode lie side by side in one linked list of tokens. Every pair of
neighbours that forms a token waits in the bucket of that token's rank. A bitmap of
three levels marks the buckets in use, so the lowest rank is found by three
find-first-set steps. A bucket is merged as a whole; entries whose pair has changed
meanwhile are stale and are skipped. The cost follows the number of merges, not the
length of a piece squared, which suits very long pieces.
"""

from __future__ import annotations

import base64
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType

#: The pattern that splits a text into pieces; no merge crosses a piece.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces are encoded together until they hold so many bytes.
BLOCK_BYTES = 4 << 20
#: Encoded pieces that a task remembers before it starts afresh.
REMEMBERED = 400_000


class RankQueue:
    """Buckets of list positions by rank; ``pop`` gives the lowest non-empty one."""

    def __init__(self, n_ranks: int) -> None:
        self.buckets: dict[int, list[np.ndarray]] = {}
        self.low = [0] * ((n_ranks >> 6) + 1)
        self.middle = [0] * ((n_ranks >> 12) + 1)
        self.top = 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        order = np.argsort(ranks, kind="stable")
        ranks, positions = ranks[order], positions[order]
        cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
        starts = [0, *cuts.tolist()]
        for rank, a, b in zip(ranks[starts].tolist(), starts, [*starts[1:], len(ranks)], strict=True):
            waiting = self.buckets.get(rank)
            if waiting is None:
                self.buckets[rank] = [positions[a:b]]
                self.low[rank >> 6] |= 1 << (rank & 63)
                self.middle[rank >> 12] |= 1 << (rank >> 6 & 63)
                self.top |= 1 << (rank >> 12)
            else:
                waiting.append(positions[a:b])

    def pop(self) -> tuple[int, np.ndarray] | None:
        if not self.top:
            return None
        high = (self.top & -self.top).bit_length() - 1
        word = high << 6 | (self.middle[high] & -self.middle[high]).bit_length() - 1
        rank = word << 6 | (self.low[word] & -self.low[word]).bit_length() - 1
        self.low[word] &= self.low[word] - 1
        if not self.low[word]:
            self.middle[high] &= self.middle[high] - 1
            if not self.middle[high]:
                self.top &= self.top - 1
        return rank, np.concatenate(self.buckets.pop(rank))


class Numbered(dict):
    """Numbers pieces in the order in which they are first asked for; ``met`` lists the new ones."""

    def __init__(self) -> None:
        super().__init__()
        self.met: list[str] = []

    def __missing__(self, piece: str) -> int:
        self.met.append(piece)
        self[piece] = number = len(self)
        return number


class Vocabulary:
    """Tokens by rank, and which neighbours merge into which token."""

    def __init__(self, rank_file: bytes) -> None:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, rank_file.splitlines())}
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = sorted(
            (ranks[t[:i]] << 32 | ranks[t[i:]], r)
            for t, r in ranks.items()
            for i in range(1, len(t))
            if t[:i] in ranks and t[i:] in ranks
        )
        self.pair_keys, self.pair_ranks = np.array(pairs, np.int64).reshape(-1, 2).T.copy()
        self.forget()

    def rank_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each pair forms, or -1."""
        keys = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], -1).astype(np.int32)

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all pieces in turn, and how many each piece has."""
        data = np.frombuffer(b"".join(pieces), np.uint8)
        n = len(data)
        starts = np.concatenate([[0], np.cumsum([len(p) for p in pieces])]).astype(np.int64)
        ids = np.append(self.of_byte[data], -1)  # the entry at n is an end mark for both sides
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        after[n] = before[0] = n
        rank = np.full(n + 1, -1, np.int32)
        rank[: n - 1] = self.rank_pairs(ids[: n - 1], ids[1:n])
        last = np.zeros(n + 1, bool)  # tokens at a piece's end merge with nothing to their right
        last[starts[1:] - 1] = last[n] = True
        rank[last] = -1
        alive = np.ones(n, bool)
        queue = RankQueue(len(self.tokens))
        waiting = np.flatnonzero(rank >= 0)
        if len(waiting):
            queue.push(rank[waiting], waiting)
        while (lowest := queue.pop()) is not None:
            token, left = lowest
            left = left[rank[left] == token]
            if not len(left):
                continue
            if len(left) > 1:
                left = np.unique(left)
                chained = after[left[:-1]] == left[1:]  # as in "aaa", where two pairs share a token
                if chained.any():
                    run = np.arange(len(left))
                    begins = np.concatenate([[True], ~chained])
                    left = left[(run - np.maximum.accumulate(np.where(begins, run, 0))) % 2 == 0]
            right = after[left]
            ids[left] = token
            alive[right] = False
            rank[right] = -1
            last[left] = last[right]
            after[left] = after[right]
            before[after[left]] = left
            touched = np.concatenate([left, before[left]])
            new = np.where(last[touched], -1, self.rank_pairs(ids[touched], ids[after[touched]]))
            rank[touched] = new
            found = new >= 0
            if found.any():
                queue.push(new[found], touched[found])
        return ids[:n][alive], np.add.reduceat(alive, starts[:-1])

    def remember(self) -> None:
        """Encode the pieces that were met for the first time."""
        raw = [p.encode() for p in self.known.met]
        whole = np.array([self.ranks.get(r, -1) for r in raw], np.int32)  # a piece that is a token needs no merging
        merged = [r for r, w in zip(raw, whole.tolist(), strict=True) if w < 0]
        counts = np.ones(len(raw), np.int64)
        ids = whole
        if merged:
            more, counts[whole < 0] = self.encode_pieces(merged)
            ids = np.repeat(whole, counts)
            ids[ids < 0] = more
        self.known.met.clear()
        self.ids = np.concatenate([self.ids, ids])
        self.counts = np.concatenate([self.counts, counts])

    def forget(self) -> None:
        self.known = Numbered()
        self.ids, self.counts = np.empty(0, np.int32), np.empty(0, np.int64)

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Token ids of each whole text; none for null or empty text."""
        split = regex.compile(PATTERN).findall
        out: list[np.ndarray] = []
        block: list[list[str]] = []
        size = 0
        for i, text in enumerate(texts):
            block.append(split(text or ""))
            size += len(text or "")
            if size >= BLOCK_BYTES or i == len(texts) - 1:
                out += self.encode_split(block)
                block, size = [], 0
        return out

    def encode_split(self, texts: list[list[str]]) -> list[np.ndarray]:
        """Token ids of texts that are split into pieces."""
        if len(self.known) > REMEMBERED:
            self.forget()
        n_pieces = np.array([len(t) for t in texts])
        pieces = np.fromiter(map(self.known.__getitem__, chain.from_iterable(texts)), np.int64, n_pieces.sum())
        self.remember()
        counts = self.counts[pieces]
        ends = np.cumsum(counts)
        first = (np.cumsum(self.counts) - self.counts)[pieces]
        ids = self.ids[np.repeat(first - (ends - counts), counts) + np.arange(counts.sum())]
        return np.split(ids, np.append(0, ends)[np.cumsum(n_pieces)[:-1]])


@lru_cache(maxsize=2)
def _vocabulary(rank_file: bytes) -> Vocabulary:
    return Vocabulary(rank_file)


def read_ranks(path: str) -> bytes:
    """The rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as f:
        return f.read()


def encoder(ranks: bytes) -> Callable[[Column], Column]:
    """A column function: text to token ids, as array<int>."""

    @F.pandas_udf(ArrayType(IntegerType()))
    def encode(text: pd.Series) -> pd.Series:
        return pd.Series(_vocabulary(ranks).encode(text.tolist()), dtype=object)

    return encode


def decoder(ranks: bytes) -> Callable[[Column], Column]:
    """A column function: token ids to the bytes of the text. Null gives no bytes."""

    @F.pandas_udf(BinaryType())
    def decode(ids: pd.Series) -> pd.Series:
        token = _vocabulary(ranks).tokens.__getitem__
        return pd.Series([b"".join(map(token, () if i is None else i.tolist())) for i in ids], dtype=object)

    return decode
