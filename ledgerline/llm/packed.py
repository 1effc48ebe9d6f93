"""Vectorised text primitives over Arrow string columns.

A column of texts is one byte buffer with offsets, so words and their hashes
are found for a whole slice of documents with a few numpy passes instead of a
Python loop per word. White space is ``[\\x20\\x09-\\x0D]`` throughout and
A-Z is lower-cased; every other character stays as it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a longer text is a slice of its own.
SLICE_BYTES = 1 << 20

_WORDS = np.ones(256, dtype=np.uint8)
_WORDS[[9, 10, 11, 12, 13, 32]] = 0
#: Kinds of bytes that keep signs apart from letters and digits.
SIGNS_APART = np.where(_WORDS == 0, 0, 2).astype(np.uint8)
SIGNS_APART[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


@dataclass
class Slice:
    """Consecutive texts of one column: their bytes and where each begins."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def text_slices(column: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a text column (null counts as empty) into slices of about ``limit`` bytes."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + limit, side="right")) - 1)
        yield Slice(at, raw[ends[at] : ends[to]], ends[at : to + 1] - ends[at])
        at = to


def powers(n: int, base: int) -> np.ndarray:
    """``base**i`` modulo 2**64 for i below ``n`` (kept between calls)."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        size = max(n, SLICE_BYTES + 1)
        have = np.full(size, base, dtype=np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        if size <= 4 * SLICE_BYTES:
            _powers[base] = have
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of ``values[start:end]`` for every span, from one prefix sum."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * powers(len(values), _BASE), out=sums[1:])
    shift = powers(len(values) + 1, _BASE_INVERSE)
    return mix((sums[ends] - sums[starts]) * shift[starts] + (ends - starts).astype(np.uint64))


def words(part: Slice, kinds: np.ndarray = _WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of a slice in order, and the word count up to each text.

    A word is a run of bytes of one kind; kind 0 separates words.
    """
    data = _LOWER[part.data]
    kind = kinds[data]
    fresh = np.ones(len(kind) + 1, dtype=bool)
    np.not_equal(kind[1:], kind[:-1], out=fresh[1:-1])
    fresh[part.offsets] = True
    cuts = np.flatnonzero(fresh)
    inside = kind[cuts[:-1]] > 0
    starts, ends = cuts[:-1][inside], cuts[1:][inside]
    return span_hashes(data, starts, ends), np.searchsorted(starts, part.offsets)


def chained(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` values that start at each position (fewer at the end are left out)."""
    if len(hashes) < n:
        return np.empty(0, np.uint64)
    out = hashes[: len(hashes) - n + 1].copy()
    for k in range(1, n):
        out = mix(out * np.uint64(0xD6E8FEB86659FD93) + hashes[k : len(hashes) - n + 1 + k])
    return out


def shingle_sets(part: Slice, n: int) -> Iterator[np.ndarray]:
    """Each text's sorted distinct ``n``-word shingles; a shorter text is one shingle."""
    hashes, bounds = words(part)
    grams = chained(hashes, n)
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a >= n:
            yield np.unique(grams[a : b - n + 1])
        else:
            yield chained(hashes[a:b], b - a) if b > a else hashes[:0]


def cut_by_range(ranked: np.ndarray, parts: int) -> Iterator[tuple[int, int, int]]:
    """Split sorted hashes into ``parts`` equal ranges of values: part, begin, end (none empty)."""
    at = (ranked >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
    cuts = np.flatnonzero(np.diff(at, prepend=at[:1] + np.uint64(1))) if len(at) else at
    for begin, end in zip(cuts, [*cuts[1:], len(ranked)]):
        yield int(at[begin]), int(begin), int(end)


def to_planes(numbers: np.ndarray) -> bytes:
    """Numbers as bytes, all lowest bytes first: small numbers then compress well."""
    return np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()


def from_planes(data: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).view(kind).ravel()


def compressed(data: bytes) -> bytes:
    """``data`` in less space, after its length."""
    return len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def expanded(data: bytes) -> bytes:
    return pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)


def pack_sorted(ranked: np.ndarray) -> bytes:
    """Sorted hashes as their differences, whose highest bytes are mostly 0."""
    return to_planes(np.diff(ranked, prepend=np.uint64(0)))


def unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(from_planes(data, np.uint64), dtype=np.uint64)
