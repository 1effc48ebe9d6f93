"""Language-model scores of documents with stupid backoff.

The model is the corpus itself: how often each n-gram occurs in all documents.
The score of a word is the share of its n-gram among the occurrences of the
words before it; if the n-gram is rarer than ``min_count``, a fixed factor
times the score with one word less. A document's score is the mean of the
logarithms.

Documents are packed into blocks of words. A block lists each of its n-grams
once, with how often it occurs there, and Spark brings the n-grams of one range
of hashes together from all blocks. There they are rows: their sum by n-gram is
the count table, which is joined back to them, and the counts return to the
blocks in the order in which the n-grams came. On the way n-grams are sorted and
compressed, as they are many times the size of the texts otherwise.

An n-gram can't be more frequent than the shorter ones inside it. So words and
word pairs are counted first, and longer n-grams only where both n-grams of one
word less reach ``min_count``; the others are never looked up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.packed import chained, compressed, cut_by_range, expanded, from_planes, pack_sorted, text_slices, to_planes, unpack_sorted, words
from ledgerline.llm.tables import map_batches

#: Words of one block; a longer document is a block of its own.
BLOCK_WORDS = 2_000_000
#: Words of the corpus for each range of hashes.
PART_WORDS = 2_000_000
BACKOFF = 0.4
#: Words of the longest n-grams that scores are taken from.
ORDER = 3
#: N-grams of up to so many words are counted together, before the longer ones.
COUNTED_AT_ONCE = 2

_BLOCKS = "block long, doc_ids binary, unnamed binary, lengths binary, vocabulary binary, places binary"
_CELLS = "block long, n int, part int, grams binary, times binary"


def count_words(docs: DataFrame) -> int:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n_words": [sum(int(words(part)[1][-1]) for part in text_slices(batch.column(0)))]})

    return map_batches(docs.select("text"), run, "n_words long").agg(F.coalesce(F.sum("n_words"), F.lit(0))).first()[0]


def pack_blocks(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Whole documents as blocks of word hashes: a vocabulary and each word's place in it.

    ``unnamed`` marks the documents whose id is null; ``doc_ids`` has 0 for them.
    """

    def block(at: int, ids: list[pa.Array], found: list[np.ndarray], lengths: list[np.ndarray]) -> pa.RecordBatch:
        vocabulary, places, counts = np.unique(np.concatenate(found), return_inverse=True, return_counts=True)
        ranked = np.argsort(-counts, kind="stable")  # frequent words get small numbers; equally frequent ones stay sorted
        rank = np.empty(len(ranked), np.uint32)
        rank[ranked] = np.arange(len(ranked), dtype=np.uint32)
        named = pa.concat_arrays(ids)
        row = [TaskContext.get().partitionId() << 32 | at, named.fill_null(0).to_numpy().tobytes()]
        row += [named.is_null().to_numpy(zero_copy_only=False).tobytes()]
        row += [np.concatenate(lengths).astype(np.int64).tobytes(), compressed(pack_sorted(vocabulary[ranked])), compressed(to_planes(rank[places]))]
        return pa.RecordBatch.from_pylist([dict(zip(names, row))])

    names = [c.split()[0] for c in _BLOCKS.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, size, ids, found, lengths = 0, 0, [], [], []
        for batch in batches:
            for part in text_slices(batch.column(1)):
                hashes, bounds = words(part)
                ids.append(batch.column(0).slice(part.first, len(part)))
                found.append(hashes)
                lengths.append(np.diff(bounds))
                size += len(hashes)
                if size >= block_words:
                    yield block(at, ids, found, lengths)
                    at, size, ids, found, lengths = at + 1, 0, [], [], []
        if ids:
            yield block(at, ids, found, lengths)

    return map_batches(docs.selectExpr("cast(doc_id as long) doc_id", "text"), run, _BLOCKS)


def block_grams(hashes: np.ndarray, lengths: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of a block's documents and the positions at which they end."""
    grams = chained(hashes, n)
    begins = np.repeat(np.cumsum(lengths) - lengths, lengths)
    inside = np.arange(n - 1, len(hashes)) - begins[n - 1 :] >= n - 1
    return grams[inside], np.flatnonzero(inside) + n - 1


def _words_of(row: dict) -> tuple[np.ndarray, np.ndarray]:
    vocabulary = unpack_sorted(expanded(row["vocabulary"]))
    return vocabulary[from_planes(expanded(row["places"]), np.uint32)], np.frombuffer(row["lengths"], np.int64)


def countable_grams(hashes: np.ndarray, lengths: np.ndarray, n: int, shorter: np.ndarray | None, min_count: int) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of a block that may occur ``min_count`` times, and the positions at which they end.

    ``shorter`` has the corpus count of the n-gram of one word less that ends at each position.
    """
    grams, ends = block_grams(hashes, lengths, n)
    if n <= COUNTED_AT_ONCE:
        return grams, ends
    often = shorter >= min_count
    both = often[ends - 1] & often[ends]
    return grams[both], ends[both]


def corpus_counts(hashes: np.ndarray, lengths: np.ndarray, counted: pa.Table, order: int, min_count: int) -> list[np.ndarray]:
    """For n from 1 to ``order``: the corpus count of the n-gram that ends at each position, 0 if it wasn't counted."""
    cells = sorted(counted.select(["n", "part", "totals"]).to_pylist(), key=lambda c: c["part"])
    counts: list[np.ndarray] = []
    for n in range(1, order + 1):
        grams, ends = countable_grams(hashes, lengths, n, counts[-1] if counts else None, min_count)
        counts.append(np.zeros(len(hashes), np.int64))
        if len(grams):
            totals = np.concatenate([from_planes(expanded(c["totals"]), np.int64) for c in cells if c["n"] == n])
            distinct, places = np.unique(grams, return_inverse=True)
            if len(distinct) != len(totals):
                raise RuntimeError("lost blocks were packed again from rows in another order; save the documents before scoring them")
            counts[-1][ends] = totals[places]
    return counts


def gram_cells(block: int, n: int, grams: np.ndarray, parts: int) -> pa.RecordBatch:
    """The distinct n-grams of a block in order, cut into ``parts`` ranges of hashes, with how many ``times`` each occurs."""
    grams, times = np.unique(grams, return_counts=True)
    cuts = list(cut_by_range(grams, parts))
    columns = [pa.array([block] * len(cuts), pa.int64()), pa.array([n] * len(cuts), pa.int32()), pa.array([p for p, _, _ in cuts], pa.int32())]
    columns += [pa.array([compressed(pack_sorted(grams[a:b])) for _, a, b in cuts], pa.binary())]
    columns += [pa.array([compressed(to_planes(times[a:b])) for _, a, b in cuts], pa.binary())]
    return pa.RecordBatch.from_arrays(columns, ["block", "n", "part", "grams", "times"])


def join_counts(cells: DataFrame) -> DataFrame:
    """The count in the whole corpus (``totals``) of every n-gram of each cell, in the cell's order."""

    def join(cells: pa.Table) -> pa.Table:
        grams = [unpack_sorted(expanded(g)) for g in cells["grams"].to_pylist()]
        times = np.concatenate([from_planes(expanded(t), np.int64) for t in cells["times"].to_pylist()])
        rows = pa.table({"gram": np.concatenate(grams), "times": times, "at": np.arange(len(times))})
        counts = rows.group_by("gram", use_threads=False).aggregate([("times", "sum")])
        found = rows.select(["gram", "at"]).join(counts, "gram", join_type="inner", use_threads=False)
        totals = np.empty(len(times), np.int64)
        totals[found["at"].to_numpy()] = found["times_sum"].to_numpy()
        pieces = np.split(totals, np.cumsum([len(g) for g in grams])[:-1])
        return cells.select(["block", "n", "part"]).append_column("totals", pa.array([compressed(to_planes(p)) for p in pieces], pa.binary()))

    return cells.groupBy("n", "part").applyInArrow(join, "block long, n int, part int, totals binary")


def count_grams(blocks: DataFrame, order: int, min_count: int, parts: int) -> DataFrame:
    """Corpus counts of the n-grams of every block, for n from 1 to ``order``."""

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                for n in range(1, min(order, COUNTED_AT_ONCE) + 1):
                    yield gram_cells(row["block"], n, block_grams(*_words_of(row), n)[0], parts)

    def longer(n: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
        def cells(block: pa.Table, counted: pa.Table) -> pa.Table:
            row = block.to_pylist()[0]
            words = _words_of(row)
            shorter = corpus_counts(*words, counted, n - 1, min_count)[-1]
            return pa.Table.from_batches([gram_cells(row["block"], n, countable_grams(*words, n, shorter, min_count)[0], parts)])

        return cells

    counted = join_counts(map_batches(blocks, first, _CELLS))
    for n in range(COUNTED_AT_ONCE + 1, order + 1):
        cells = blocks.groupBy("block").cogroup(counted.groupBy("block")).applyInArrow(longer(n), _CELLS)
        counted = counted.union(join_counts(cells))
    return counted


def backoff_scores(
    docs: DataFrame, order: int = ORDER, backoff: float = BACKOFF, min_count: int = 2, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Score every whole text by the n-gram counts of all texts.

    Returns ``doc_id``, ``n_words``, ``log_score`` (sum of natural logs) and
    ``mean_log_score``. A text without words, or null, has 0 words, a
    ``log_score`` of 0 and a null mean. Repeated rows are scored and counted
    each; an empty table gives an empty result.
    """
    total = count_words(docs)
    blocks = pack_blocks(docs, block_words).repartition("block")  # shuffled once for all steps
    counted = count_grams(blocks, order, min_count, max(16, -(-total // PART_WORDS)))

    def score(block: pa.Table, counted: pa.Table) -> pa.Table:
        row = block.to_pylist()[0]
        hashes, lengths = _words_of(row)
        counts = corpus_counts(hashes, lengths, counted, order, min_count)
        score = counts[0] / total
        before = np.arange(len(hashes)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        for n in range(2, order + 1):
            ends = np.flatnonzero(before >= n - 1)
            seen, context = counts[n - 1][ends], counts[n - 2][ends - 1]
            score[ends] = np.where(seen >= max(min_count, 1), seen / np.maximum(context, 1), backoff * score[ends])
        of = np.repeat(np.arange(len(lengths)), lengths)
        sums = np.bincount(of, np.log(score), len(lengths))
        means = pa.array(sums / np.maximum(lengths, 1), mask=lengths == 0)
        ids = pa.array(np.frombuffer(row["doc_ids"], np.int64), mask=np.frombuffer(row["unnamed"], bool))
        return pa.table({"doc_id": ids, "n_words": lengths, "log_score": sums, "mean_log_score": means})

    return blocks.groupBy("block").cogroup(counted.groupBy("block")).applyInArrow(
        score, "doc_id long, n_words long, log_score double, mean_log_score double"
    )
