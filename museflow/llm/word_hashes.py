"""64-bit hashes of the words of a text, computed with whole-array arithmetic.

A word's hash is a polynomial over random values of its UTF-8 bytes, taken
from running sums over the text, so no word becomes a Python object.
"""

from functools import lru_cache

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\v\f\r"
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACES)] = True


@lru_cache(maxsize=8)
def byte_values(seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(1, 2 ** 64, 256, dtype=np.uint64)


@lru_cache(maxsize=2)
def _powers(base: int, bits: int) -> np.ndarray:
    """base ** i modulo 2**64 for i below 2**bits."""
    powers = np.ones(1, np.uint64)
    for k in range(bits):
        powers = np.concatenate([powers, powers * np.uint64(pow(base, 1 << k, 2 ** 64))])
    return powers


def running_hash(data: np.ndarray, seed: int = 0) -> np.ndarray:
    """Prefix sums from which ``slice_hashes`` takes the hash of any slice of ``data`` (bytes)."""
    bits = max(16, len(data).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(byte_values(seed)[data] * _powers(_BASE, bits)[:len(data)], out=sums[1:])
    return sums


def slice_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each slice [start, end), the same for equal bytes wherever they stand."""
    bits = max(16, len(sums).bit_length())
    return mix((sums[ends] - sums[starts]) * _powers(pow(_BASE, -1, 2 ** 64), bits)[starts])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word (a bijection)."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of bytes between ASCII white space."""
    edges = np.diff(np.concatenate([[True], _IS_SPACE[data], [True]]).astype(np.int8))
    return np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)


def word_hashes(data: np.ndarray) -> np.ndarray:
    """One hash per word of a UTF-8 text."""
    return slice_hashes(running_hash(data), *word_bounds(data))


def window_hashes(words: np.ndarray, size: int, multiplier: int = _BASE) -> np.ndarray:
    """Hash of each run of ``size`` consecutive words; another odd ``multiplier`` gives an independent one."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * np.uint64(multiplier) + words[k:k + n]
    return mix(total)


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """pick (minimum or maximum) over each ``width`` neighbouring values, by doubling."""
    span = 1
    while span * 2 <= width:
        values = pick(values[:-span], values[span:])
        span *= 2
    return pick(values[:len(values) - (width - span)], values[width - span:]) if span < width else values


def utf8_arrays(texts: pa.Array) -> list[np.ndarray]:
    """The bytes of each text of an Arrow string column, without copies; null texts are empty."""
    if isinstance(texts, pa.ChunkedArray):
        return [a for chunk in texts.chunks for a in utf8_arrays(chunk)]
    if not len(texts):
        return []
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1].copy()
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    empty = data[:0]
    return [data[a:b] if valid else empty
            for a, b, valid in zip(offsets[:-1], offsets[1:], texts.is_valid().to_numpy(zero_copy_only=False))]
