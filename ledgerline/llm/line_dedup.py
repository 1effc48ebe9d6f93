"""Line deduplication across documents that can grow and be undone.

A :class:`LineIndex` knows which lines occur in which documents:

* ``references``: one row for each document and distinct line in it;
* ``counts``: for each line the number of documents that hold it and the
  smallest of them, exact;
* ``filters``: one cuckoo filter for each shard of lines.

New documents' lines go to their shard, where the filter sorts out those never
seen; only the others are looked up in the exact counts. Deleting documents
takes their references out, lowers the counts and clears lines that nobody
holds any more from the filters, so the index is as if they had never come.

A line travels at most once for each task that read it, whatever the number of
documents that repeat it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.cuckoo import CuckooFilter
from ledgerline.llm.packed import cut_by_range
from ledgerline.llm.tables import map_batches, same_plan, saved

#: A line counts if its key has at least this many code points.
MIN_LENGTH = 10
#: Lines per shard that a new index is laid out for.
SHARD_LINES = 200_000
SPACES = " \t\n\v\f\r"

_COUNTS = "line long, n_docs long, first_doc long"
_SHARDS = f"shard int, slots binary, {_COUNTS}"


def line_key(line: str, min_length: int = MIN_LENGTH) -> int | None:
    """64-bit number of a line without outer white space and A-Z in lower case; None if too short."""
    line = line.strip(SPACES)
    if len(line) < min_length:
        return None
    return xxhash.xxh3_64_intdigest(line.encode().lower()) - (1 << 63)


def line_references(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """``doc_id`` and ``line`` for each distinct line of every document with an id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [{line_key(x, min_length) for x in (t.as_py() or "").split("\n")} - {None} for t in batch.column(1)]
            ids = np.repeat(batch.column(0).to_numpy(), [len(f) for f in found])
            lines = np.fromiter((x for f in found for x in f), dtype=np.int64, count=len(ids))
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(lines)], ["doc_id", "line"])

    return map_batches(docs.where("doc_id is not null").selectExpr("cast(doc_id as long) doc_id", "text"), run, "doc_id long, line long")


def _merge(lines: np.ndarray, counts: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One row per line: counts added up, smallest first document."""
    ranked = np.argsort(lines, kind="stable")
    lines, counts, firsts = lines[ranked], counts[ranked], firsts[ranked]
    at = np.flatnonzero(np.concatenate([[True], lines[1:] != lines[:-1]])) if len(lines) else ranked
    if not len(at):
        return lines, counts, firsts
    return lines[at], np.add.reduceat(counts, at), np.minimum.reduceat(firsts, at)


def _as_hash(lines: np.ndarray) -> np.ndarray:
    return lines.view(np.uint64) ^ np.uint64(1 << 63)  # keeps the order


@dataclass(frozen=True)
class LineIndex:
    """Saved state of line deduplication; every change gives a new index."""

    shards: int
    references: DataFrame
    state: DataFrame  # of each shard one row with its filter, and a row for each line

    @classmethod
    def build(cls, docs: DataFrame, min_length: int = MIN_LENGTH) -> LineIndex:
        """An index of ``docs``, laid out for their number of lines."""
        references = saved(line_references(docs, min_length), "line-references")
        shards = max(16, -(-references.count() // SHARD_LINES))
        empty = docs.sparkSession.createDataFrame([], _SHARDS)
        return cls(shards, references, saved(_count(references, empty, shards), "line-state"))

    def insert(self, docs: DataFrame, min_length: int = MIN_LENGTH) -> LineIndex:
        """Add documents whose ids are not in the index yet."""
        fresh = saved(line_references(docs, min_length), "line-references")
        return LineIndex(self.shards, self.references.union(fresh), saved(_count(fresh, self.state, self.shards), "line-state"))

    def delete(self, doc_ids: DataFrame) -> LineIndex:
        """Take documents out again (``doc_ids``: a column ``doc_id``; unknown ids are ignored)."""
        gone = doc_ids.select("doc_id").distinct()
        left = saved(self.references.join(gone, "doc_id", "left_anti"), "line-references")
        touched = self.references.join(gone, "doc_id", "left_semi").select("line").distinct()
        now = left.join(touched, "line", "left_semi").groupBy("line").agg(F.count("*").alias("n_docs"), F.min("doc_id").alias("first_doc"))
        now = touched.join(now, "line", "left").select("line", F.coalesce("n_docs", F.lit(0)).alias("n_docs"), "first_doc")
        return LineIndex(self.shards, left, saved(_replace(now, self.state, self.shards), "line-state"))

    @property
    def counts(self) -> DataFrame:
        return self.state.where("line is not null").select("line", "n_docs", "first_doc")

    def repeats(self) -> DataFrame:
        """``doc_id`` and ``line`` where a smaller document holds the line too."""
        shared = self.counts.where("n_docs > 1").select("line", "first_doc")
        return self.references.join(shared, "line").where("doc_id <> first_doc").select("doc_id", "line")


def _sharded(rows: DataFrame, shards: int) -> DataFrame:
    shard = F.floor((F.shiftright("line", 32) + F.lit(1 << 31)) * shards / F.lit(1 << 32)).cast("int")
    return rows.withColumn("shard", shard)


def _rows(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    known = table.filter(pa.compute.is_valid(table["line"]))
    return tuple(known[c].to_numpy() for c in ("line", "n_docs", "first_doc"))


def _shard_table(shard: int, cuckoo: CuckooFilter, rows: tuple[np.ndarray, np.ndarray, np.ndarray]) -> pa.Table:
    lines, counts, firsts = rows
    nothing = pa.nulls(len(lines), pa.binary())
    return pa.table({
        "shard": pa.array([shard] * (len(lines) + 1), pa.int32()),
        "slots": pa.chunked_array([pa.array([cuckoo.to_bytes()], pa.binary()), nothing]),
        **{n: pa.chunked_array([pa.nulls(1, pa.int64()), pa.array(v, pa.int64())]) for n, v in zip(("line", "n_docs", "first_doc"), rows)},
    })


def _filter_of(table: pa.Table) -> CuckooFilter | None:
    slots = table["slots"].drop_null()
    return CuckooFilter.from_bytes(slots[0].as_py()) if len(slots) else None


def _with_room(cuckoo: CuckooFilter | None, known: np.ndarray, more: int) -> CuckooFilter:
    """The filter itself, or a larger one with all known lines, if ``more`` do not fit."""
    if cuckoo is not None and cuckoo.has_room(more):
        return cuckoo
    cuckoo = CuckooFilter.sized_for(2 * (len(known) + more))
    cuckoo.add(_as_hash(known))
    return cuckoo


def _count(references: DataFrame, state: DataFrame, shards: int) -> DataFrame:
    """The state after adding ``references``: each task's lines first meet their shard's filter."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            ids, lines = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            held.append((lines, np.ones(len(ids), np.int64), ids))
            size += len(ids)
            if size >= 4 * SHARD_LINES:
                yield from packed(held)
                held, size = [], 0
        if held:
            yield from packed(held)

    def packed(held: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        rows = _merge(*(np.concatenate(c) for c in zip(*held)))
        cuts = list(cut_by_range(_as_hash(rows[0]), shards))
        yield pa.RecordBatch.from_arrays(
            [pa.array([s for s, _, _ in cuts], pa.int32())] + [pa.array([c[a:b].tobytes() for _, a, b in cuts], pa.binary()) for c in rows],
            ["shard", "lines", "counts", "firsts"],
        )

    def enter(key: tuple, arrived: pa.Table, stored: pa.Table) -> pa.Table:
        table, cuckoo = _rows(stored), _filter_of(stored)
        seen = []
        for row in arrived.to_pylist():
            rows = tuple(np.frombuffer(row[c], np.int64) for c in ("lines", "counts", "firsts"))
            cuckoo = _with_room(cuckoo, table[0], len(rows[0]))
            maybe = cuckoo.contains(_as_hash(rows[0]))
            cuckoo.add(_as_hash(rows[0][~maybe]))
            table = tuple(np.concatenate([old, new[~maybe]]) for old, new in zip(table, rows))
            seen.append(tuple(c[maybe] for c in rows))
        if seen:  # the filter may be wrong about these: the exact table decides
            known = np.sort(table[0])
            again = _merge(*(np.concatenate(c) for c in zip(*seen)))
            at = np.searchsorted(known, again[0]).clip(0, max(0, len(known) - 1))
            fresh = again[0][known[at] != again[0]] if len(known) else again[0]
            cuckoo = _with_room(cuckoo, table[0], len(fresh))
            cuckoo.add(_as_hash(fresh))
            table = _merge(*(np.concatenate([old, new]) for old, new in zip(table, again)))
        return _shard_table(key[0].as_py(), cuckoo or CuckooFilter.sized_for(0), table)

    sent = map_batches(references.select("doc_id", "line"), gather, "shard int, lines binary, counts binary, firsts binary")
    return sent.groupBy("shard").cogroup(state.groupBy("shard")).applyInArrow(enter, _SHARDS)


def _replace(changes: DataFrame, state: DataFrame, shards: int) -> DataFrame:
    """The state with new counts for some lines; a count of 0 takes the line out."""

    def change(key: tuple, arrived: pa.Table, stored: pa.Table) -> pa.Table:
        table, cuckoo = _rows(stored), _filter_of(stored) or CuckooFilter.sized_for(0)
        lines = arrived["line"].to_numpy()
        kept = ~np.isin(table[0], lines)
        counts = arrived["n_docs"].to_numpy()
        cuckoo.remove(_as_hash(lines[counts == 0]))
        left = arrived.filter(pa.array(counts > 0))
        rows = tuple(np.concatenate([old[kept], left[c].to_numpy()]) for old, c in zip(table, ("line", "n_docs", "first_doc")))
        return _shard_table(key[0].as_py(), cuckoo, rows)

    return _sharded(changes, shards).groupBy("shard").cogroup(state.groupBy("shard")).applyInArrow(change, _SHARDS)


def drop_repeated_lines(docs: DataFrame, index: LineIndex | None = None, min_length: int = MIN_LENGTH) -> DataFrame:
    """Remove lines that a document with a smaller id holds too.

    Lines are compared without outer white space and with A-Z in lower case,
    from ``min_length`` code points on. Returns the columns of ``docs`` with
    the new ``text``, and ``n_lines`` (before) and ``n_dropped``, which replace
    columns of these names. A null or
    empty text is one empty line and stays as it is, and so does a row without
    ``doc_id``. Repeats within one document stay, unless another document holds
    the line. ``doc_id`` must be unique.
    """
    docs = docs.drop("n_lines", "n_dropped")
    index = index or LineIndex.build(docs, min_length)
    drops = index.repeats().groupBy(F.col("doc_id").alias("_of")).agg(F.collect_set("line").alias("_drops"))
    joined = docs.join(same_plan(drops), docs["doc_id"] == drops["_of"], "left").drop("_of")
    text_at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, sizes, dropped = [], [], []
            for text, drop in zip(batch.column(text_at), batch.column(batch.num_columns - 1)):
                text = text.as_py()
                lines = (text or "").split("\n")
                kept = lines
                if drop.is_valid:
                    gone = set(drop.as_py())
                    kept = [x for x in lines if line_key(x, min_length) not in gone]
                texts.append(text if len(kept) == len(lines) else "\n".join(kept))
                sizes.append(len(lines))
                dropped.append(len(lines) - len(kept))
            columns = batch.columns[:-1]
            columns[text_at] = pa.array(texts, batch.schema.field(text_at).type)
            yield pa.RecordBatch.from_arrays([*columns, pa.array(sizes, pa.int64()), pa.array(dropped, pa.int64())], names)

    names = [*docs.columns, "n_lines", "n_dropped"]
    counts = T.StructType().add("n_lines", "long").add("n_dropped", "long")
    return map_batches(joined, run, T.StructType(docs.schema.fields + counts.fields))
