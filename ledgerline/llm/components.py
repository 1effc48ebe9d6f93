"""Connected components of a graph given as links between numbered nodes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tables import map_batches, saved

#: Links that a task joins up before it passes on what is left of them.
LINKS_AT_ONCE = 2_000_000


def lowest_in_reach(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every node of the links ``a``-``b`` but the smallest of its component, with that smallest node."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[: len(a)], ends[len(a) :]
    lowest = np.arange(len(nodes))
    while True:
        low = np.minimum(lowest[left], lowest[right])
        after = lowest.copy()
        for side in (left, right):
            np.minimum.at(after, lowest[side], low)
            np.minimum.at(after, side, low)
        while not np.array_equal(further := after[after], after):
            after = further
        if np.array_equal(after, lowest):
            break
        lowest = after
    moved = np.flatnonzero(lowest != np.arange(len(nodes)))
    return nodes[moved], nodes[lowest[moved]]


def _join_up(links: DataFrame) -> DataFrame:
    """Replace the links within each task by one link per node; components stay the same."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left, right, size = [], [], 0
        for batch in batches:
            left.append(batch.column(0).to_numpy())
            right.append(batch.column(1).to_numpy())
            size += batch.num_rows
            if size >= LINKS_AT_ONCE:
                a, b = lowest_in_reach(np.concatenate(left), np.concatenate(right))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
                left, right, size = [], [], 0
        if size:
            a, b = lowest_in_reach(np.concatenate(left), np.concatenate(right))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return map_batches(links.select("a", "b"), run, "a long, b long")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node with a link.

    ``links`` has the columns ``a`` and ``b`` in any direction, with repeats
    and self-links allowed. Each round points all neighbours of a node to the
    smallest of them, first the larger ones, then the smaller ones, until every
    node points at a node that points nowhere. Nodes with very many links are
    merged within tasks first.
    """
    edges = saved(_join_up(links.where("a <> b")), "links")
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), "a").alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a")
        small = small.select("a", F.col("low").alias("b")).union(small.select(F.col("b").alias("a"), F.col("low").alias("b")))
        edges = saved(_join_up(small.where("a <> b").distinct()).distinct(), "links")
        ends = edges.select("a", F.lit(1).alias("out"), F.lit(0).alias("in"))
        ends = ends.union(edges.select(F.col("b"), F.lit(0), F.lit(1)).distinct())
        open_nodes = ends.groupBy("a").agg(F.sum("out").alias("out"), F.sum("in").alias("in"))
        if open_nodes.where("out > 1 or (out > 0 and `in` > 0)").isEmpty():
            break
    out = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return out.union(edges.select("b", "b").distinct())
