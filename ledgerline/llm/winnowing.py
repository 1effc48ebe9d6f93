"""Document fingerprints by winnowing.

Every run of ``gram`` characters has a rolling hash. Of each ``window``
neighbouring hashes the smallest is kept, the rightmost of equal ones. Two
texts that share a passage of ``gram + window - 1`` characters therefore share
a kept hash, and the kept positions tell where it lies.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ledgerline.llm.packed import mix, powers
from ledgerline.llm.tables import map_batches

#: Short enough that a text of a few words has several kept hashes.
GRAM = 6
WINDOW = 4
_BASE = 0x2545F4914F6CDD1D


def winnow(text: str, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Kept hashes (32 bits) and their positions in code points, in text order.

    A text shorter than ``gram`` has one hash, of the whole text; an empty one none.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
    if not len(codes):
        return np.empty(0, np.uint32), np.empty(0, np.uint32)
    gram = min(gram, len(codes))
    weight = powers(gram, _BASE)[::-1]
    hashes = _rolling(codes + np.uint64(1), gram, weight)
    hashes = (mix(hashes) >> np.uint64(32)).astype(np.uint32)
    # Smallest first, then rightmost: both in one number.
    ranked = hashes.astype(np.uint64) << np.uint64(32) | np.uint64(0xFFFFFFFF) - np.arange(len(hashes), dtype=np.uint64)
    size = min(window, len(ranked))
    span = 1
    while 2 * span <= size:
        ranked = np.minimum(ranked[: len(ranked) - span], ranked[span:])
        span *= 2
    if size > span:
        ranked = np.minimum(ranked[: len(ranked) - (size - span)], ranked[size - span :])
    kept = ranked[np.flatnonzero(np.diff(ranked, prepend=ranked[0] + np.uint64(1)))]
    return (kept >> np.uint64(32)).astype(np.uint32), (np.uint64(0xFFFFFFFF) - (kept & np.uint64(0xFFFFFFFF))).astype(np.uint32)


def _rolling(codes: np.ndarray, gram: int, weight: np.ndarray) -> np.ndarray:
    """Polynomial hash of every ``gram`` neighbouring codes, by doubling spans."""
    base = int(weight[-2]) if gram > 1 else 1
    n = len(codes) - gram + 1
    out, done, at = np.zeros(n, dtype=np.uint64), 0, 0
    power, span = codes, 1
    while done < gram:
        if gram & span:
            out = out * np.uint64(pow(base, span, 1 << 64)) + power[at : at + n]
            done, at = done + span, at + span
        if 2 * span <= gram:
            power = power[: len(power) - span] * np.uint64(pow(base, span, 1 << 64)) + power[span:]
        span *= 2
    return out


def pack(hashes: np.ndarray, positions: np.ndarray) -> str:
    """Fingerprint as text, in base64; :func:`unpack` gives the hashes and positions back.

    Holds 4 bytes for each hash. Kept positions are close to each other, so a few
    bits tell how far each is from the one before; the first byte says how many.
    """
    if not len(hashes):
        return ""
    steps = np.diff(positions.astype(np.int64), prepend=-1) - 1
    width = max(1, int(steps.max()).bit_length())
    bits = (steps[:, None] >> np.arange(width) & 1).astype(np.uint8)
    return base64.b64encode(bytes([width]) + hashes.astype(">u4").tobytes() + np.packbits(bits).tobytes()).decode()


def unpack(fingerprint: str) -> tuple[np.ndarray, np.ndarray]:
    """Kept hashes and their positions, as :func:`winnow` gave them."""
    if not fingerprint:
        return np.empty(0, np.uint32), np.empty(0, np.uint32)
    data = np.frombuffer(base64.b64decode(fingerprint), np.uint8)
    width = int(data[0])
    n = (len(data) - 1) * 8 // (32 + width)
    bits = np.unpackbits(data[1 + 4 * n :], count=n * width).reshape(n, width).astype(np.int64)
    steps = (bits << np.arange(width)).sum(axis=1) + 1
    return data[1 : 1 + 4 * n].view(">u4").astype(np.uint32), (np.cumsum(steps) - 1).astype(np.uint32)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Shared part of all distinct hashes of two fingerprints; 1 if both are empty."""
    a, b = np.unique(a), np.unique(b)
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / (len(a) + len(b) - both) if len(a) + len(b) else 1.0


def fingerprint_texts(
    docs: DataFrame,
    texts: list[str],
    compare: list[tuple[str, str]] = (),
    keep: list[str] = (),
    gram: int = GRAM,
    window: int = WINDOW,
) -> DataFrame:
    """Fingerprint the columns named in ``texts`` and compare pairs of them.

    Returns the columns in ``keep``, ``<text>_fingerprint`` for each text and
    ``<a>_like_<b>`` (0 to 1) for each pair in ``compare``. Null counts as an
    empty text, whose fingerprint is the empty string. Equal texts have equal
    fingerprints.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                known: dict[str, tuple[np.ndarray, np.ndarray]] = {}  # copies, and texts in several columns
                made = {}
                for name, column in zip(texts, part.columns[len(keep) :]):
                    values = [t or "" for t in column.to_pylist()]
                    known.update((t, winnow(t, gram, window)) for t in set(values) - known.keys())
                    made[name] = [known[t] for t in values]
                arrays = [pa.array([pack(*f) for f in made[t]], pa.string()) for t in texts]
                arrays += [pa.array([likeness(x[0], y[0]) for x, y in zip(made[a], made[b])], pa.float64()) for a, b in compare]
                yield pa.RecordBatch.from_arrays([*part.columns[: len(keep)], *arrays], names)

    kept = docs.select(*keep).schema.fields
    schema = T.StructType(list(kept))
    for text in texts:
        schema.add(f"{text}_fingerprint", "string")
    for a, b in compare:
        schema.add(f"{a}_like_{b}", "double")
    names = schema.names
    return map_batches(docs.select(*keep, *texts), run, schema)
