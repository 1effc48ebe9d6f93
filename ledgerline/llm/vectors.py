"""Near copies among embedding vectors, by Euclidean hashing and exact cosines.

A table of the index adds a random shift to the projections of a normalised
vector on some random directions and cuts each into steps of equal width; the
step numbers name the vector's bucket. Close vectors fall into the same bucket
of at least one table. Within a bucket, short sketches (on which side of 128
random planes a vector lies) leave out most strangers. What is still linked
then forms neighbourhoods, and only inside these are vectors compared, by exact
cosines. So a vector is shuffled once, not once for each table.

Equal vectors are compared once for all of them. Groups that are too large for
one task are cut into parts, and every two parts meet in a task of their own.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import LINKS_AT_ONCE, connected_components, lowest_in_reach
from ledgerline.llm.tables import map_batches, release_memory, same_plan, saved, ship_package

#: Width of a step in a projection; normalised vectors are at most 2 apart.
STEP = 2.0
#: Share of the pairs right at the wanted cosine that must meet in a bucket; closer ones meet more often.
RECALL = 0.95
#: Strangers that may share a bucket with a vector, about.
STRANGERS = 300
SKETCH_BITS = 128
#: Vectors that meet in one comparison, at most twice as many for two parts.
PART = 2048
SEED = 20_240_601


def share_of_buckets(distance: float) -> float:
    """Chance that two vectors this far apart share a step of one projection."""
    r = STEP / distance
    normal = math.erfc(r / math.sqrt(2)) / 2
    return 1 - 2 * normal - 2 / (math.sqrt(2 * math.pi) * r) * (1 - math.exp(-r * r / 2))


def index_size(n_vectors: int, cosine: float) -> tuple[int, int]:
    """Projections of a table and number of tables.

    More vectors need finer buckets, and these need more tables for the same recall.
    """
    strangers = math.log(max(1.0, n_vectors / STRANGERS)) / -math.log(share_of_buckets(math.sqrt(2)))
    projections = max(8, math.ceil(strangers))
    met = share_of_buckets(math.sqrt(2 - 2 * cosine)) ** projections
    return projections, math.ceil(math.log(1 - RECALL) / math.log(1 - met))


def directions(rows: int, width: int, what: int) -> np.ndarray:
    return np.random.default_rng([SEED, what, width]).standard_normal((rows, width))


def unit_vectors(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of length 1 in double precision."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def by_length(column: pa.Array) -> Iterator[np.ndarray]:
    """Places of the vectors of each length."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    for size in np.unique(sizes):
        yield np.flatnonzero(sizes == size)


def bucket_rows(vectors: DataFrame, projections: int, tables: int) -> DataFrame:
    """``bucket``, ``node`` and its sketch for every table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in by_length(batch.column(1)):
                units = unit_vectors(batch.column(1).take(pa.array(at)))
                width = units.shape[1]
                shifts = np.random.default_rng([SEED, 2, width]).uniform(0, STEP, tables * projections)
                steps = np.floor((units @ directions(tables * projections, width, 0).T + shifts) / STEP).astype(np.int64)
                bucket = np.full((len(at), tables), width) * 1_000_003 + np.arange(tables)
                with np.errstate(over="ignore"):
                    for k in range(projections):
                        bucket = (bucket ^ (bucket >> 29)) * -0x40A7B892E31B1A47 + steps[:, k::projections]
                sides = np.packbits(units @ directions(SKETCH_BITS, width, 1).T > 0, axis=1).view(np.int64)
                columns = [bucket.ravel(), *(np.repeat(c, tables) for c in (batch.column(0).to_numpy()[at], sides[:, 0], sides[:, 1]))]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["bucket", "node", "s0", "s1"])

    return map_batches(vectors.select("node", "embedding"), run, "bucket long, node long, s0 long, s1 long")


def compare_within(
    rows: DataFrame, key: str, run: Callable[[pa.Table, pa.Table | None], Iterator[pa.Table]], schema: str, rows_at_once: int, part: int = PART
) -> DataFrame:
    """Call ``run`` so that every two rows with the same ``key`` meet exactly once.

    It gets one part of a key's rows (to be compared with each other) or two
    parts (to be compared crosswise). Keys with one row are left out. Small keys
    share tasks of about ``rows_at_once`` rows.
    """
    sizes = rows.groupBy(key).agg(F.count("*").alias("size")).where("size > 1")
    dealt = rows.join(same_plan(sizes), key).withColumn("parts", F.expr(f"int(ceil(size / {part}))"))
    dealt = dealt.withColumn("part", F.expr("int(pmod(xxhash64(node), parts))"))
    dealt = dealt.withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
    dealt = dealt.withColumn("meeting", F.xxhash64(key, F.least("part", "other"), F.greatest("part", "other")))
    dealt = saved(dealt.withColumn("crossed", F.expr("part <> other")).drop("other", "parts", "size", key), "meetings")
    groups = max(1, -(-dealt.count() // rows_at_once))

    def task(table: pa.Table) -> pa.Table:
        table = table.sort_by([("meeting", "ascending"), ("part", "ascending")])
        meeting, parts = table["meeting"].to_numpy(), table["part"].to_numpy()
        starts = np.flatnonzero(np.concatenate([[True], meeting[1:] != meeting[:-1]]))
        out = []
        for a, b in zip(starts, [*starts[1:], len(meeting)]):
            middle = a + int(np.searchsorted(parts[a:b], parts[a], "right"))
            if not table["crossed"][int(a)].as_py():
                out += run(table.slice(a, b - a), None)
            elif middle < b:
                out += run(table.slice(a, middle - a), table.slice(middle, b - middle))
        release_memory()
        return pa.concat_tables(out) if out else run_schema.empty_table()

    fields = [c.split() for c in schema.split(", ")]
    run_schema = pa.schema([(name, {"long": pa.int64()}[kind]) for name, kind in fields])
    ship_package(rows.sparkSession)
    return dealt.groupBy(F.pmod("meeting", F.lit(groups)).alias("task")).applyInArrow(task, schema)


def _spanning(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """At most one link for each node that keeps linked nodes together."""
    return lowest_in_reach(left, right) if len(left) else (left, right)


def sketched_links(buckets: DataFrame, cosine: float) -> DataFrame:
    """Links that join up all nodes which share a bucket and have similar sketches."""
    share = math.acos(cosine) / math.pi
    most = math.floor(SKETCH_BITS * share + 3 * math.sqrt(SKETCH_BITS * share * (1 - share)))

    def run(one: pa.Table, two: pa.Table | None) -> Iterator[pa.Table]:
        left, right = ([t[c].to_numpy().view(np.uint64) for c in ("node", "s0", "s1")] for t in (one, two or one))
        apart = sum(np.bitwise_count(left[k][:, None] ^ right[k]).astype(np.int16) for k in (1, 2))
        i, j = np.nonzero(apart <= most)
        a, b = left[0][i].view(np.int64), right[0][j].view(np.int64)
        a, b = _spanning(a[a != b], b[a != b])
        if len(a):
            yield pa.table({"a": a, "b": b})

    return compare_within(buckets, "bucket", run, "a long, b long", LINKS_AT_ONCE // 10)


def exact_links(vectors: DataFrame, cosine: float) -> DataFrame:
    """Compare all vectors of each ``neighbourhood``.

    Returns rows of two kinds: ``node`` with ``linked``, a number of vectors that
    are close to it; and ``node`` with ``to``, links that join up all close nodes.
    """

    def run(one: pa.Table, two: pa.Table | None) -> Iterator[pa.Table]:
        units = [unit_vectors(t["embedding"].combine_chunks()) for t in (one, two or one)]
        (left, copies_left), (right, copies_right) = ([t[c].to_numpy() for c in ("node", "copies")] for t in (one, two or one))
        close = units[0] @ units[1].T >= cosine
        if two is None:
            np.fill_diagonal(close, False)
        sums = [(left, close @ copies_right)] + ([(right, copies_left @ close)] if two is not None else [])
        for node, linked in sums:
            some = linked > 0
            yield pa.table({"node": node[some], "to": pa.nulls(int(some.sum()), pa.int64()), "linked": linked[some].astype(np.int64)})
        i, j = np.nonzero(close)
        a, b = _spanning(left[i], right[j])
        yield pa.table({"node": a, "to": b, "linked": pa.nulls(len(a), pa.int64())})

    return compare_within(vectors, "neighbourhood", run, "node long, to long, linked long", LINKS_AT_ONCE // 100)


def near_vectors(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """Group the rows of ``vectors`` (``vec_id``, ``embedding``) by cosine.

    Returns for each row ``vec_id``; ``n_links``, the other rows found whose
    cosine is ``cosine`` or more; ``component_id``, the smallest ``vec_id`` that
    links lead to, its own included; and ``kept``, whether these two ids are the
    same. A vector that is null, empty or zero, or has a component that is null or not
    finite, has no links, and vectors of different lengths have none with each
    other. A repeated row is another vector. An empty table gives an empty result;
    other columns are ignored.
    """
    read = vectors.select(F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    valid = F.expr("forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(embedding, x -> x <> 0)")
    read = read.withColumn("copy_of", F.when(valid, F.struct(F.xxhash64("embedding"), F.hash("embedding"))))
    rows = saved(read, "vectors")
    classes = rows.where("copy_of is not null").groupBy("copy_of").agg(F.min("row").alias("node"), F.count("*").alias("copies"))
    classes = saved(classes, "vector-classes")
    distinct = saved(rows.select(F.col("row").alias("node"), "embedding").join(same_plan(classes.select("node", "copies")), "node"), "distinct-vectors")

    buckets = saved(bucket_rows(distinct, *index_size(distinct.count(), cosine)), "buckets")
    near = connected_components(sketched_links(buckets, cosine))
    found = saved(exact_links(distinct.join(same_plan(near.withColumnRenamed("component", "neighbourhood")), "node"), cosine), "close-vectors")

    linked = found.where("linked is not null").groupBy("node").agg(F.sum("linked").alias("linked"))
    groups = connected_components(found.where("to is not null").select(F.col("node").alias("a"), F.col("to").alias("b")))
    classes = classes.join(same_plan(linked), "node", "left").join(same_plan(groups), "node", "left")
    classes = classes.select("copy_of", F.coalesce("component", "node").alias("component"), F.expr("copies - 1 + coalesce(linked, 0)").alias("n_links"))
    out = rows.select("vec_id", "copy_of").join(same_plan(classes), "copy_of", "left")
    out = saved(out.select("vec_id", "component", F.coalesce("n_links", F.lit(0)).alias("n_links")), "linked-vectors")
    first = out.where("n_links > 0").groupBy("component").agg(F.min("vec_id").alias("first"))
    out = out.join(same_plan(first), "component", "left")
    component = F.coalesce("first", "vec_id")
    return out.select("vec_id", "n_links", component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))
