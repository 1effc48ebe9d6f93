"""Near-duplicate documents by word shingles, found with parity sketches.

A document is the set of its word shingles; two link when the shared part of
all their shingles reaches a threshold. The join loses no link:

* Linked sets of up to ``a`` shingles differ in at most ``d = a * (1 - t) / t``
  shingles. A sketch has more than ``d`` lanes; each shingle is XOR-ed into one
  lane, so the number of unequal lanes is at most the number of shingles in
  which two sets differ, and linked sets agree in all other lanes.
* Sizes are cut into bands, and ``d`` follows the band. A set is sketched for
  its own band and for a smaller one that could hold a partner.
* Sets that agree in a lane are candidates. Linked sets agree in at least
  ``lanes - d`` of them, so each set may leave out all but one of as many: those
  that it has in common with the most sets, such as lanes that are empty or
  hold only a passage that is found everywhere.
* Chains of candidates form neighbourhoods. Each is compared exactly in one
  task, or in tiles if it is large, and yields one link per set, not all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components, lowest_in_reach
from ledgerline.llm.packed import cut_by_range, from_planes, mix, pack_sorted, shingle_sets, text_slices, to_planes, unpack_sorted
from ledgerline.llm.tables import map_batches, same_plan, saved

#: Lane keys a task gathers before it writes them, and keys compared in one group.
CHUNK_KEYS = 500_000
#: Shingles compared in one tile of a neighbourhood.
TILE_SHINGLES = 1_000_000

_FEATURES = "doc_id long, n_shingles long, set_id long, keys binary, places binary, nodes binary"


def _bands() -> np.ndarray:
    edges = [1]
    while edges[-1] < 1 << 40:
        edges.append(max(edges[-1] + 1, -(-edges[-1] * 4 // 3)))
    return np.array(edges)


BANDS = _bands()


@cache
def lanes_for(band: int, percent: int) -> tuple[int, int]:
    """Lanes of a band's sketches, and in how many of them linked sets agree at least.

    There are as many spare lanes as there are lanes with no or one shingle,
    about, but a tenth at least. No lanes: only equal sets link.
    """
    unequal = (int(BANDS[band + 1]) - 1) * (100 - percent) // percent
    share = 0.0
    for _ in range(20):
        held = percent / (100 - percent) * 0.87 * (1 - share)
        share = max(0.1, (1 + held) * math.exp(-held))
    lanes = math.ceil((unequal + 2) / (1 - share)) if unequal else 0
    return lanes, lanes - unequal


def sketch_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """A key for each lane of a set's sketches; the last seven bits name the band."""
    out = [np.empty(0, np.uint64)]
    size = len(shingles)
    band = int(np.searchsorted(BANDS, size, side="right")) - 1
    marks = np.zeros(size + 1, dtype=np.uint64)
    np.bitwise_xor.accumulate(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)), out=marks[1:])
    high = shingles >> np.uint64(32)
    while band >= 0 and size * percent <= (int(BANDS[band + 1]) - 1) * 100:
        lanes, _ = lanes_for(band, percent)
        if lanes:
            cuts = np.searchsorted(high * np.uint64(lanes) >> np.uint64(32), np.arange(lanes + 1, dtype=np.uint64))
            keys = mix((marks[cuts[1:]] ^ marks[cuts[:-1]]) + mix(np.arange(lanes, dtype=np.uint64)))
            out.append(keys & ~np.uint64(127) | np.uint64(band))
        band -= 1
    return np.concatenate(out)


def set_number(shingles: np.ndarray) -> int:
    """A 64-bit number for a set; sets with the same number count as equal."""
    both = np.bitwise_xor.reduce(mix(shingles), keepdims=True) + mix(shingles.sum(keepdims=True))
    return int(mix(both ^ np.uint64(len(shingles))).astype(np.int64)[0])


def _features(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Rows of documents, and rows of packed lane keys with the sets they belong to."""

    def packed(keys: list[np.ndarray], nodes: list[int]) -> pa.RecordBatch:
        every = np.concatenate(keys)
        of = np.repeat(np.arange(len(nodes), dtype=np.uint32), [len(k) for k in keys])
        ranked = np.argsort(every)
        values = [pack_sorted(every[ranked]), to_planes(of[ranked]), np.array(nodes, dtype=np.int64).tobytes()]
        return pa.RecordBatch.from_arrays([pa.nulls(1, pa.int64())] * 3 + [pa.array([v], pa.binary()) for v in values], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, nodes, size, done = [], [], 0, set()
        for batch in batches:
            counts, sets = [], []
            for part in text_slices(batch.column(1)):
                for shingles in shingle_sets(part, words):
                    counts.append(len(shingles))
                    sets.append(set_number(shingles) if len(shingles) else None)
                    if len(shingles) and sets[-1] not in done:
                        done.add(sets[-1])
                        found = sketch_keys(shingles, percent)
                        keys.append(found)
                        nodes.append(sets[-1])
                        size += len(found)
                if size >= CHUNK_KEYS:
                    yield packed(keys, nodes)
                    keys, nodes, size, done = [], [], 0, set()
            blank = pa.nulls(batch.num_rows, pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(sets, pa.int64()), *[blank] * 3], names
            )
        if keys:
            yield packed(keys, nodes)

    names = [c.split()[0] for c in _FEATURES.split(", ")]
    return map_batches(docs.select("doc_id", "text"), run, _FEATURES)


def _candidates(chunks: DataFrame, percent: int) -> DataFrame:
    """Links between sets that agree in lanes: each to the smallest set with the same key."""
    total = chunks.agg(F.coalesce(F.sum(F.length("keys")), F.lit(0))).first()[0] // 8
    parts = max(16, -(-total // CHUNK_KEYS))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                keys = unpack_sorted(row["keys"])
                nodes = np.frombuffer(row["nodes"], np.int64)[from_planes(row["places"], np.uint32)]
                cuts = list(cut_by_range(keys, parts))
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([p for p, _, _ in cuts], pa.int32()),
                    "keys": pa.array([pack_sorted(keys[a:b]) for _, a, b in cuts], pa.binary()),
                    "nodes": pa.array([nodes[a:b].tobytes() for _, a, b in cuts], pa.binary()),
                })

    def count(table: pa.Table) -> pa.Table:
        """Keys that several sets have, and how many."""
        keys = np.concatenate([unpack_sorted(k) for k in table["keys"].to_pylist()])
        nodes = np.concatenate([np.frombuffer(n, np.int64) for n in table["nodes"].to_pylist()])
        ranked = np.argsort(keys)
        again = keys[ranked][1:] == keys[ranked][:-1]
        shared = ranked[np.append(again, False) | np.insert(again, 0, False)]
        shared = shared[np.lexsort((nodes[shared], keys[shared]))]
        keys, nodes = keys[shared], nodes[shared]
        once = np.ones(len(keys), dtype=bool)  # copies of a set come from several tasks
        once[1:] = (keys[1:] != keys[:-1]) | (nodes[1:] != nodes[:-1])
        _, of, sets = np.unique(keys[once], return_inverse=True, return_counts=True)
        sets = sets[of]
        return pa.table({"node": nodes[once][sets > 1], "key": keys[once][sets > 1].view(np.int64), "sets": sets[sets > 1]})

    def choose(table: pa.Table) -> pa.Table:
        """Leave out of each set's keys in a band those that most other sets have."""
        node, key, sets = (table[c].to_numpy() for c in ("node", "key", "sets"))
        band = key & 127
        ranked = np.lexsort((key, -sets, band, node))
        node, key, band = node[ranked], key[ranked], band[ranked]
        fresh = np.ones(len(node), dtype=bool)
        fresh[1:] = (node[1:] != node[:-1]) | (band[1:] != band[:-1])
        place = np.arange(len(node)) - np.flatnonzero(fresh)[np.cumsum(fresh) - 1]
        equal = np.array([lanes_for(b, percent)[1] for b in range(len(BANDS) - 1)])
        kept = place >= equal[band] - 1
        return pa.table({"key": key[kept], "node": node[kept]})

    def link(table: pa.Table) -> pa.Table:
        key, node = table["key"].to_numpy(), table["node"].to_numpy()
        ranked = np.argsort(key)
        key, node = key[ranked], node[ranked]
        again = np.flatnonzero(key[1:] == key[:-1])
        a, b = lowest_in_reach(node[again], node[again + 1])
        return pa.table({"a": a, "b": b})

    sent = map_batches(chunks.select("keys", "places", "nodes"), send, "part int, keys binary, nodes binary")
    shared = sent.groupBy("part").applyInArrow(count, "node long, key long, sets long")
    chosen = shared.groupBy(F.pmod(F.hash("node"), F.lit(parts)).alias("part")).applyInArrow(choose, "key long, node long")
    return chosen.groupBy(F.pmod(F.hash("key"), F.lit(parts)).alias("part")).applyInArrow(link, "a long, b long")


def linked_sets(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Exact comparison of all sets: for each linked one the first set that it can reach."""
    sizes = np.array([len(s) for s in sets])
    of = np.repeat(np.arange(len(sets)), sizes)
    _, token, common = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = common[token] > 1
    token, of = token[shared], of[shared]
    ranked = np.argsort(token, kind="stable")
    holders = of[ranked]
    begin = np.searchsorted(token[ranked], np.arange(len(common) + 1))
    own = np.searchsorted(of, np.arange(len(sets) + 1))
    reach = np.arange(len(sets))
    for k in range(len(sets)):
        mine = token[own[k] : own[k + 1]]
        if not len(mine):
            continue
        runs = begin[mine + 1] - begin[mine]
        at = np.repeat(begin[mine] - (np.cumsum(runs) - runs), runs) + np.arange(runs.sum())
        both = np.bincount(holders[at], minlength=len(sets))
        near = reach[100 * both >= percent * (sizes + sizes[k] - both)]
        if len(near) and (near != reach[k]).any():
            groups = np.unique(np.append(near, reach[k]))
            reach[np.isin(reach, groups)] = groups[0]
    moved = np.flatnonzero(reach != np.arange(len(sets)))
    return moved, reach[moved]


def _verified(docs: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """Exact links within each neighbourhood. ``members``: doc_id, set_id, n_shingles, component."""
    sizes = members.groupBy("component").agg(F.sum("n_shingles").alias("size"))
    half = TILE_SHINGLES // 2
    chunks = F.when(F.col("size") <= TILE_SHINGLES, 1).otherwise(F.ceil(F.col("size") / half)).cast("long")
    placed = members.join(sizes, "component").select("doc_id", "set_id", "component", chunks.alias("chunks"))

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [s.tobytes() for part in text_slices(batch.column(3)) for s in shingle_sets(part, words)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(found, pa.binary())], ["set_id", "component", "chunks", "shingles"])

    texts = same_plan(placed).join(docs.select("doc_id", "text"), "doc_id").select("set_id", "component", "chunks", "text")
    sets = map_batches(texts, shingle, "set_id long, component long, chunks long, shingles binary")
    # Chunk c of k meets every other chunk: tiles (c, j) and (i, c); a single chunk is a tile.
    own = F.pmod(F.xxhash64("set_id"), F.col("chunks"))
    others = F.filter(F.sequence(F.lit(0), F.col("chunks") - 1), lambda j: (j != own) | (F.col("chunks") == 1))
    tile = F.explode(F.transform(others, lambda j: F.least(j, own) * F.col("chunks") + F.greatest(j, own)))
    total = members.agg(F.coalesce(F.sum("n_shingles"), F.lit(0))).first()[0]
    groups = max(16, -(-total * 4 // TILE_SHINGLES))
    tiled = sets.select("set_id", "component", "shingles", tile.alias("tile"))
    tiled = tiled.withColumn("group", F.pmod(F.xxhash64("component", "tile"), F.lit(groups)))

    def compare(table: pa.Table) -> pa.Table:
        component, tile = table["component"].to_numpy(), table["tile"].to_numpy()
        ranked = np.lexsort((tile, component))
        fresh = (np.diff(component[ranked]) != 0) | (np.diff(tile[ranked]) != 0)
        nodes, shingles = table["set_id"].to_numpy(), table["shingles"]
        a, b = [nodes[:0]], [nodes[:0]]
        for rows in np.split(ranked, np.flatnonzero(fresh) + 1):
            x, y = linked_sets([np.frombuffer(shingles[int(r)].as_py(), np.uint64) for r in rows], percent)
            a.append(nodes[rows[x]])
            b.append(nodes[rows[y]])
        return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})

    return tiled.groupBy("group").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are linked by chains of similar texts.

    Two documents link when they share at least ``percent`` per cent of all
    their distinct ``words``-word shingles (A-Z lower-cased). A text with fewer
    words is one shingle; one without words, or null, links with nothing.
    Returns for every row ``doc_id``, ``n_shingles`` and ``component_id``, the
    smallest ``doc_id`` it can reach. ``doc_id`` must be unique.
    """
    docs = docs.selectExpr("cast(doc_id as long) doc_id", "text")
    features = saved(_features(docs, words, percent), "near-features")
    rows = features.where("doc_id is not null").select("doc_id", "n_shingles", "set_id")
    candidates = connected_components(_candidates(features.where("keys is not null"), percent))
    kinds = rows.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"))
    members = saved(kinds.join(candidates, kinds["set_id"] == candidates["node"]).drop("node"), "near-members")
    groups = connected_components(_verified(docs, members, words, percent))
    classes = kinds.join(groups, kinds["set_id"] == groups["node"], "left")
    classes = classes.select(F.col("set_id").alias("kind"), F.coalesce("component", "set_id").alias("class"), F.col("doc_id").alias("first_id"))
    smallest = classes.groupBy("class").agg(F.min("first_id").alias("component_id"))
    named = classes.join(smallest, "class").select("kind", "component_id")
    return rows.join(named, rows["set_id"] == named["kind"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
