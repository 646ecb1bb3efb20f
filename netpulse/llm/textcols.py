"""Numpy views of Arrow text columns: bounded slices, words and their 64-bit hashes.

A word is a maximal run of bytes other than space and 0x09-0x0D.  Words of a
whole slice are found and hashed by array operations, without a Python loop.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LETTERS = _LOWER.copy()
_LETTERS[[b for b in range(128) if not chr(b).isalpha()]] = 32
_powers: dict[int, np.ndarray] = {}


class Words(NamedTuple):
    """Words of several texts: hash and byte span of each; `first` has each text's first word and the end."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    data: np.ndarray


def powers(base: int, n: int) -> np.ndarray:
    """base**0 ... base**(n-1) modulo 2**64; kept and doubled as longer texts come."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.ones(1 << max(10, (n - 1).bit_length()), np.uint64)
        size = 1
        while size < len(have):
            have[size : 2 * size] = have[:size] * np.uint64(pow(base, size, 1 << 64))
            size *= 2
        _powers[base] = have
    return have[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and where each begins and the last ends; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of a slice hold at most `limit` bytes, or one longer text."""
    for batch in batches:
        _, at = text_bytes(batch.column(column))
        low = 0
        while low < batch.num_rows:
            high = max(low + 1, int(np.searchsorted(at, at[low] + limit, "right")) - 1)
            yield batch.slice(low, high - low)
            low = high


def words(texts: pa.Array, lower: bool = False, letters: bool = False, stem: int | None = None) -> Words:
    """Words of every text; `lower` hashes A-Z as a-z, `letters` also splits at ASCII characters other than letters.

    With `stem`, the hash is that of a word's first so many bytes.
    """
    data, at = text_bytes(texts)
    n = len(data)
    if lower or letters:
        data = (_LETTERS if letters else _LOWER)[data]
    if not n:
        none = np.empty(0, np.int64)
        return Words(np.empty(0, np.uint64), none, none, np.zeros(len(at), np.int64), data)
    inside = ~_BLANK[data]
    edge = np.ones(n + 1, bool)
    edge[1:-1] = ~inside[:-1]
    edge[at] = True
    starts = np.flatnonzero(inside & edge[:-1])
    edge[:-1] = ~inside
    edge[at] = True
    edge[n] = True
    ends = np.flatnonzero(inside & edge[1:]) + 1
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(_BASE, n), out=sums[1:])
    until = ends if stem is None else np.minimum(ends, starts + stem)
    hashes = mixed((sums[until] - sums[starts]) * powers(_INVERSE, n)[starts])
    return Words(hashes, starts, ends, np.searchsorted(starts, at), data)


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the `size` words from each word on, and whether they lie in one text."""
    n = len(found.hashes)
    rolled = np.zeros(n, np.uint64)
    if n >= size:
        # A sum of word hashes times powers, taken relative to the first word as for bytes.
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(found.hashes * powers(_BASE, n), out=sums[1:])
        rolled[: n - size + 1] = mixed((sums[size:] - sums[: n - size + 1]) * powers(_INVERSE, n)[: n - size + 1])
    last = np.repeat(found.first[1:], np.diff(found.first))
    return rolled, np.arange(n) + size <= last


def packed(ascending: np.ndarray) -> bytes:
    """Ascending numbers as differences, equal bytes of all together, which shuffles compress well."""
    steps = np.diff(ascending.astype("<i8"), prepend=0)
    return steps.view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    """The numbers that `packed` stored."""
    return np.cumsum(np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view("<i8").ravel())
