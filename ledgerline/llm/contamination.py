"""Benchmark passages in training documents, also when slightly changed.

The edit distance between two strings becomes a Hamming distance when both are
read by the same random walk (CGK): the walk writes down the character it
stands on and then, depending on a random bit for this step and character,
stays or moves on. After an edit the two walks soon fall into step again.

Of such a walk from each word of a text a few written characters are sampled
as a key; several walks with their own random bits are taken. The same is done
from each word of the benchmark items. Keys in common point to a window of the
item's size in the document. Windows with enough keys are compared exactly.

An item that is too short for enough walks is cut into one piece more than it
may have edits. One piece is then unchanged in every passage to be found, so
the text around each occurrence of a piece is compared exactly.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.packed import Slice, mix, span_hashes, text_slices
from ledgerline.llm.tables import map_batches

#: Steps of a walk: after the first of them most starts can be ruled out.
STEPS, FIRST_STEPS = 36, 14
#: Written characters that make a key, of each part of the walk.
SAMPLED = 6
#: Share of the passages with as many edits as allowed that should be found.
TARGET_RECALL = 0.95
MAX_EDITS = 0.1
#: Walks from each word, at most.
MAX_WALKS = 8
#: Benchmark items searched for in one pass over the documents.
BLOCK_ITEMS = 20_000

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_TABLE_BITS = 20


def enough_starts(max_edits: float, recall: float) -> int:
    """Starts, of all walks together, by which a passage shows two keys with this chance.

    A walk covers about two characters in three steps and meets no edit with
    the chance ``(1 - max_edits) ** length``.
    """
    clean, n = (1 - max_edits) ** (STEPS * 2 / 3), 2
    while (1 - clean) ** n + n * clean * (1 - clean) ** (n - 1) > 1 - recall:
        n += 1
    return n


def squeeze(part: Slice) -> Slice:
    """A-Z in lower case, and runs of white space as one space."""
    data = _LOWER[part.data]
    space = _SPACE[data]
    kept = np.ones(len(data), dtype=bool)
    kept[1:] = ~(space[1:] & space[:-1])
    offsets = np.concatenate([[0], np.cumsum(kept)])[part.offsets]
    data = np.where(space, np.uint8(32), data)[kept]
    return Slice(part.first, data, offsets)


def word_starts(part: Slice) -> np.ndarray:
    inside = part.data != 32
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    edges = part.offsets[:-1]
    edges = edges[edges < len(inside)]
    starts[edges] = inside[edges]
    return np.flatnonzero(starts)


class Walk:
    """One random walk: its bits for each step and byte, and the steps it samples."""

    def __init__(self, seed: int):
        rng = np.random.default_rng(seed)
        self.moves = rng.integers(0, 3, (STEPS, 256)).clip(0, 1).astype(np.int64)
        early = rng.choice(np.arange(1, FIRST_STEPS), SAMPLED, replace=False)
        late = rng.choice(np.arange(FIRST_STEPS, STEPS), SAMPLED, replace=False)
        self.sampled = {0, *early.tolist(), *late.tolist()}

    def go(self, data: np.ndarray, at: np.ndarray, keys: np.ndarray, steps: range) -> tuple[np.ndarray, np.ndarray]:
        """Follow the walk from positions ``at``; ``data`` must reach ``STEPS`` bytes beyond them."""
        for step in steps:
            read = data[at]
            if step in self.sampled:
                keys = (keys ^ read) * np.uint64(0x9E3779B97F4A7C15)
                keys ^= keys >> np.uint64(32)
            at = at + self.moves[step][read]
        return at, keys


def edit_distance_within(pattern: str, text: str) -> int:
    """Fewest edits that turn ``pattern`` into some part of ``text``.

    One integer holds a column of the comparison table, a bit for each
    character of the pattern.
    """
    m = len(pattern)
    masks: dict[str, int] = {}
    for i, c in enumerate(pattern):
        masks[c] = masks.get(c, 0) | 1 << i
    full, top = (1 << m) - 1, 1 << (m - 1)
    up, down = full, 0
    score = best = m
    for c in text:
        equal = masks.get(c, 0)
        across = (((equal & up) + up) ^ up) | equal
        rise, fall = (down | ~(across | up)) & full, up & across
        if rise & top:
            score += 1
        elif fall & top:
            score -= 1
            best = min(best, score)
        rise, fall, along = rise << 1 & full, fall << 1 & full, equal | down
        up, down = (fall | ~(along | rise)) & full, rise & along
    return best


@dataclass
class Passages:
    """Benchmark items prepared for the search."""

    ids: list[int]
    texts: list[str]
    starts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]  # of each walk: sorted keys, item, offset
    early: list[np.ndarray]  # of each walk: which short keys occur
    walks: list[Walk]
    pieces: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]  # by size, of short items: sorted hashes, item, offset

    @classmethod
    def prepare(cls, ids: list[int], texts: list[str], max_edits: float, recall: float) -> Passages:
        part = squeeze(next(text_slices(pa.array(texts, pa.string()), 1 << 40)))
        data, begin = np.concatenate([part.data, np.zeros(STEPS + 1, np.uint8)]), word_starts(part)
        item = np.searchsorted(part.offsets, begin, side="right") - 1
        out = cls(ids, [bytes(part.data[a:b]).decode().strip() for a, b in zip(part.offsets, part.offsets[1:])], [], [], [], {})
        enough, starts = enough_starts(max_edits, recall), np.zeros(len(texts), np.int64)
        made = []
        for seed in range(MAX_WALKS):
            walk = Walk(seed)
            at, keys = walk.go(data, begin, np.zeros(len(begin), np.uint64), range(FIRST_STEPS))
            short = mix(keys) >> np.uint64(64 - _TABLE_BITS)
            at, keys = walk.go(data, at, keys, range(FIRST_STEPS, STEPS))
            inside = at <= part.offsets[item + 1]  # the walk stayed within the item
            made.append((walk, short.astype(np.int64), keys, inside & (starts < enough)[item]))
            starts += np.bincount(item[inside], minlength=len(texts))
        for walk, short, keys, used in made:
            used = used & (starts >= enough)[item]
            if not used.any():
                continue
            early = np.zeros(1 << _TABLE_BITS, dtype=bool)
            early[short[used]] = True
            ranked = np.argsort(keys[used], kind="stable")
            out.starts.append((keys[used][ranked], item[used][ranked], (begin - part.offsets[item])[used][ranked]))
            out.early.append(early)
            out.walks.append(walk)
        out.cut(np.flatnonzero(starts < enough), max_edits)
        return out

    def cut(self, short: np.ndarray, max_edits: float) -> None:
        """Cut short items into one piece more than they may have edits."""
        found: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
        for item in short.tolist():
            text, offset = self.texts[item], 0
            n = int(len(text) * max_edits) + 1
            for k in range(n if text else 0):
                piece = np.frombuffer(text[len(text) * k // n : len(text) * (k + 1) // n].encode(), np.uint8)
                value = span_hashes(piece, np.array([0]), np.array([len(piece)]))[0]
                found[len(piece)].append((int(value), item, offset))
                offset += len(piece)
        for size, rows in found.items():
            hashes, items, offsets = zip(*sorted(rows))
            self.pieces[size] = np.array(hashes, np.uint64), np.array(items), np.array(offsets)

    def places(self, part: Slice) -> dict[tuple[int, int], list[int]]:
        """Where each (text, short item) may begin, for every piece that occurs."""
        found: dict[tuple[int, int], list[int]] = defaultdict(list)
        for size, (hashes, items, offsets) in self.pieces.items():
            at = np.arange(max(0, len(part.data) - size + 1))
            mine = span_hashes(part.data, at, at + size)
            known = np.zeros(1 << _TABLE_BITS, dtype=bool)
            known[(hashes >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)] = True
            at = at[known[(mine >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)]]
            low, high = np.searchsorted(hashes, mine[at], "left"), np.searchsorted(hashes, mine[at], "right")
            text = np.searchsorted(part.offsets, at, side="right") - 1
            for k in np.flatnonzero((high > low) & (at + size <= part.offsets[text + 1])):
                for j in range(low[k], high[k]):
                    found[int(text[k]), int(items[j])].append(int(at[k] - offsets[j]))
        return {pair: sorted(begins) for pair, begins in found.items()}

    def windows(self, part: Slice) -> dict[tuple[int, int], list[int]]:
        """Where each (text, item) may begin, for windows that share two keys or more."""
        data, begin = np.concatenate([part.data, np.zeros(STEPS + 1, np.uint8)]), word_starts(part)
        found: dict[tuple[int, int], list[int]] = defaultdict(list)
        for walk, early, (keys, items, offsets) in zip(self.walks, self.early, self.starts):
            at, mine = walk.go(data, begin, np.zeros(len(begin), np.uint64), range(FIRST_STEPS))
            near = early[(mix(mine) >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)]
            start = begin[near]
            _, mine = walk.go(data, at[near], mine[near], range(FIRST_STEPS, STEPS))
            low, high = np.searchsorted(keys, mine, "left"), np.searchsorted(keys, mine, "right")
            for k in np.flatnonzero(high > low):
                text = int(np.searchsorted(part.offsets, start[k], side="right")) - 1
                for j in range(low[k], high[k]):
                    found[text, int(items[j])].append(int(start[k] - offsets[j]))
        return {pair: sorted(at) for pair, at in found.items() if len(at) > 1}


def find_passages(
    docs: DataFrame, benchmark: DataFrame, max_edits: float = MAX_EDITS, recall: float = TARGET_RECALL
) -> DataFrame:
    """Benchmark items that documents contain with at most ``max_edits`` edits per character.

    Returns ``doc_id``, ``item_id`` and ``edits`` (the fewest) for each
    document and item found in it, over whole texts. Case of A-Z and the amount
    of white space do not count. Null or empty texts contain nothing and are
    not searched for; an item may be as short as one character. The items are taken to
    the tasks in blocks of ``BLOCK_ITEMS``, with one pass over the documents
    for each.
    """
    spark = docs.sparkSession
    items = benchmark.where("item_id is not null and text rlike '[^ \\\\t-\\\\r]'")
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text")
    blocks = max(1, math.ceil(items.count() / BLOCK_ITEMS))
    out = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        if not rows:
            continue
        shared = spark.sparkContext.broadcast(Passages.prepare([r[0] for r in rows], [r[1] for r in rows], max_edits, recall))
        hits = map_batches(docs.selectExpr("cast(doc_id as long) doc_id", "text"), _search(shared, max_edits), "doc_id long, item_id long, edits int")
        out = hits if out is None else out.union(hits)
    return out if out is not None else spark.createDataFrame([], "doc_id long, item_id long, edits int")


def _search(shared, max_edits: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages = shared.value
        for batch in batches:
            rows = []
            for part in text_slices(batch.column(1)):
                part = squeeze(part)
                near = [(pair, begins, 2) for pair, begins in passages.windows(part).items()]
                near += [(pair, begins, 1) for pair, begins in passages.places(part).items()]
                for (text, item), begins, keys in near:
                    edits = _fewest_edits(part, text, passages.texts[item], begins, max_edits, keys)
                    if edits is not None:
                        rows.append((batch.column(0)[part.first + text].as_py(), passages.ids[item], edits))
            columns = zip(*rows) if rows else ([], [], [])
            kinds = (pa.int64(), pa.int64(), pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "item_id", "edits"])

    return run


def _fewest_edits(part: Slice, text: int, passage: str, begins: list[int], max_edits: float, keys: int) -> int | None:
    """Exact comparison of the windows that at least ``keys`` (one or two) keys point to."""
    size = len(passage.encode())
    allowed = int(len(passage) * max_edits)
    slack = 4 * allowed + 4
    best, done = None, -1
    for first, second in zip(begins, begins[keys - 1 :]):
        if second - first > slack or (second <= done if keys == 2 else best == 0 or second == done):
            continue
        low = max(int(part.offsets[text]), first - slack)
        high = min(int(part.offsets[text + 1]), second + size + slack)
        edits = edit_distance_within(passage, bytes(part.data[low:high]).decode(errors="ignore"))
        if edits <= allowed and (best is None or edits < best):
            best = edits
        done = second
    return best
