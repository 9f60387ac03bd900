"""Repeated strings of several texts, found by merging their Burrows-Wheeler transforms."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Transform:
    """A text's suffixes in order: where each starts, the byte before it, and the rank of the suffix that begins there."""

    starts: np.ndarray
    before: np.ndarray
    previous: np.ndarray


def transform(text: np.ndarray) -> Transform:
    """Sort all suffixes of one shard, doubling the compared length each time."""
    n = len(text)
    padded = np.concatenate([text, np.zeros(8, np.uint8)]).astype(np.uint64)
    first = np.zeros(n, np.uint64)
    for k in range(8):
        first = first << np.uint64(8) | padded[k : n + k]
    order = np.argsort(first, kind="stable")
    new = np.concatenate([[True], np.diff(first[order]) != 0])
    rank = np.zeros(n + 1, np.int64)  # of equal suffixes, the place of the first; the end of the text comes before all
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0)) + 1
    length = 8
    tied = np.flatnonzero(~(new & np.append(new[1:], True)))
    while len(tied):
        own = order[tied]
        key = rank[own] * (n + 2) + rank[np.minimum(own + length, n)]
        by_key = np.argsort(key, kind="stable")
        own, key = own[by_key], key[by_key]
        order[tied] = own
        new = np.concatenate([[True], np.diff(key) != 0])
        rank[own] = np.maximum.accumulate(np.where(new, tied, 0)) + 1
        tied = tied[~(new & np.append(new[1:], True))]
        length *= 2
    place = np.empty(n, np.int64)
    place[order] = np.arange(n)
    return Transform(order, text[order - 1], place[order - 1])


def merge(shards: list[Transform], length: int, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Strings of ``length`` bytes, an even number, that occur more than once in the shards.

    ``ends`` names the strings to look at, each by the suffix that follows it. Suffixes are
    numbered through the shards by rank.

    The interleave starts with the shards one after the other. Each pass refines it by two
    bytes: the suffixes, in their present order, are dealt out stably by the bytes before
    them, which orders the suffixes that begin there by two bytes more. Where a boundary
    first appears tells the common prefix of its neighbours, so after ``length`` passes the
    intervals left between boundaries are the repeated strings. A suffix that stands alone
    can never join an interval again and is dropped. No suffixes are compared.

    Returns the suffixes that begin with repeated strings, and the interval of each.
    """
    offsets = np.concatenate([[0], np.cumsum([len(s.starts) for s in shards])])
    before = np.concatenate([s.before for s in shards]).astype(np.uint16)
    previous = np.concatenate([s.previous + o for s, o in zip(shards, offsets[:-1], strict=True)]).astype(np.int32)
    before, previous = before[previous] << 8 | before, previous[previous]
    order, interval = ends.astype(np.int32), np.zeros(len(ends), np.int32)
    for _ in range(length // 2):
        pair = before[order]
        dealt = np.argsort(pair, kind="stable")
        pair, interval = pair[dealt], interval[dealt]
        order = previous[order[dealt]]
        new = np.ones(len(order) + 1, bool)
        new[1:-1] = (pair[1:] != pair[:-1]) | (interval[1:] != interval[:-1])
        shared = ~(new[:-1] & new[1:])
        order, interval = order[shared], np.cumsum(new[:-1], dtype=np.int32)[shared]
    return order, interval
