"""Near copies among vectors against all cosines, on invented vectors and odd rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import vectors
from ledgerline.llm.vectors import near_vectors

SCHEMA = "vec_id long, embedding array<float>"


def plain(rows, least=0.9):
    """Links and components from every pair's cosine."""
    fit = [r[1] is not None and len(r[1]) > 0 and all(x is not None and math.isfinite(x) for x in r[1]) and any(r[1]) for r in rows]
    lowest, links = list(range(len(rows))), [0] * len(rows)
    units = [np.array(v, np.float32).astype(float) / np.linalg.norm(np.array(v, np.float32).astype(float)) if ok else None for (_, v), ok in zip(rows, fit)]
    pairs = [(i, j) for i in range(len(rows)) for j in range(i) if fit[i] and fit[j] and len(units[i]) == len(units[j]) and units[i] @ units[j] >= least]
    for i, j in pairs:
        links[i] += 1
        links[j] += 1
        a, b = lowest[i], lowest[j]
        lowest = [min(a, b) if c in (a, b) else c for c in lowest]
    first = {}
    for (vec_id, _), c in zip(rows, lowest):
        first[c] = min(vec_id, first.get(c, vec_id))
    return sorted((vec_id, n, first[c], vec_id == first[c]) for (vec_id, _), n, c in zip(rows, links, lowest))


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((150, 32))
    found = [(i, c) for i, c in enumerate(centres)]
    for i in range(150, 400):  # near copies, some of them in one large group
        found.append((i, centres[int(rng.integers(150)) if i % 2 else 3] + rng.standard_normal(32) * 0.12))
    found += [(i, centres[7]) for i in range(400, 440)] + [(440, centres[7] * 1000), (441, -centres[7])]
    found = [(i, [float(np.float32(x)) for x in v]) for i, v in found]
    odd = [None, [], [0.0] * 32, [None] + [1.0] * 31, [math.nan] + [1.0] * 31, [math.inf] + [1.0] * 31, [1.0, 0.0], [1.0, 0.01], [3e38] * 32]
    return found + list(enumerate(odd, 500)) + [found[0], (506, [1.0, 0.0])]


def test_links_equal_all_cosines(spark, rows, monkeypatch):
    monkeypatch.setattr(vectors, "RECALL", 0.9999)  # here every pair counts
    docs = spark.createDataFrame(rows, SCHEMA).withColumns({"label": F.lit(1), "node": F.lit("x"), "row": F.lit(None)})
    assert sorted(map(tuple, near_vectors(docs.repartition(5)).collect())) == plain(rows)


def test_large_groups_are_compared_in_parts(spark, rows):
    table = spark.createDataFrame([(i, i % 2, i % 7) for i in range(300)], "node long, key long, x long")

    def run(one, two):
        import pyarrow as pa

        a = one["node"].to_pylist()
        b = two["node"].to_pylist() if two is not None else a
        met = [(min(i, j), max(i, j)) for i in a for j in b if two is not None or i < j]
        yield pa.table({"a": pa.array([i for i, _ in met], pa.int64()), "b": pa.array([j for _, j in met], pa.int64())})

    met = vectors.compare_within(table, "key", run, "a long, b long", 500, part=40).collect()
    assert sorted(map(tuple, met)) == [(i, j) for i in range(300) for j in range(i + 1, 300) if i % 2 == j % 2]


def test_given_vectors(spark, sf001):
    given = spark.read.parquet(f"{sf001}/embeddings.parquet")
    found = {r.vec_id: r for r in near_vectors(given).collect()}
    ids, units = zip(*((r.vec_id, r.embedding) for r in given.collect()))
    units = np.array(units, float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    links = dict(zip(ids, (units @ units.T >= 0.9).sum(axis=1) - 1))
    assert set(found) == set(ids) and all(found[i].n_links <= links[i] for i in ids)
    assert sum(found[i].n_links for i in ids) >= 0.95 * sum(links.values())


def test_no_vectors(spark):
    assert near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
