"""Hashes of many stretches of one byte array, from running sums."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

STEP = np.uint64(0x9E3779B97F4A7C15)
STEP_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


@lru_cache(maxsize=4)
def _powers_to(n: int, base: np.uint64) -> np.ndarray:
    powers = np.full(n, base)
    powers[0] = 1
    return np.cumprod(powers)


def powers(n: int, base: np.uint64 = STEP) -> np.ndarray:
    """The first ``n`` powers of ``base``, from a table that is kept for the next text."""
    return _powers_to(1 << max(16, (n - 1).bit_length()), base)[:n]


def running_sums(data: np.ndarray) -> np.ndarray:
    """Polynomial sums of the bytes before each place, for ``stretch_hashes``."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(len(data)), out=sums[1:])
    return sums


def stretch_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each stretch; equal stretches have equal hashes wherever they stand."""
    return mixed((sums[ends] - sums[starts]) * powers(len(sums), STEP_BACK)[starts])


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))
