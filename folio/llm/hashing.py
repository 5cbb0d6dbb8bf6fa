"""Hashes of many parts of one text at a time."""

from __future__ import annotations

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_UNBASE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_VALUES = np.random.default_rng(11).integers(0, 2**64, 256, np.uint64)
_powers = {_BASE: np.ones(1, np.uint64), _UNBASE: np.ones(1, np.uint64)}


def _power(base: np.uint64, n: int) -> np.ndarray:
    """The first n powers of a base, modulo 2**64."""
    known = _powers[base]
    if len(known) < n:
        steps = np.full(1 << max(16, n.bit_length()), base)  # more than is asked for, since slightly longer texts may follow
        steps[0] = 1
        known = _powers[base] = np.cumprod(steps)
    return known[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers; different ones stay different."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def hash_parts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The 64-bit hash of data[start:end] for each start and end; `data` has unsigned bytes.

    Each byte counts with a power of its place. Sums up to every place give the sum of any part, which is then moved
    to the front.
    """
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * _power(_BASE, len(data)), out=sums[1:])
    parts = (sums[ends] - sums[starts]) * _power(_UNBASE, len(data) + 1)[starts]
    return mixed(parts + (ends - starts).astype(np.uint64))


def hash_windows(data: np.ndarray, size: int) -> np.ndarray:
    """The 64-bit hash of every run of `size` bytes."""
    n = len(data) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * _power(_BASE, len(data)), out=sums[1:])
    return mixed((sums[size:] - sums[:n]) * _power(_UNBASE, n))


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """The least of every `width` neighbours."""
    done = 1
    while done < width:
        step = min(done, width - done)
        x = np.minimum(x[: len(x) - step], x[step:])
        done += step
    return x
