"""Session helpers: the shared working folder and recommended settings.

Jobs that write layers, checkpoints or stream state need a folder every
executor can reach. It is the cluster's ``spark.checkpoint.dir`` (read from
the session), or ``spark.ledgerline.workspace`` when set. Only a local-mode
session without either gets a fresh temporary folder of its own; a cluster
session without one is an error, because a machine-local folder would not be
shared.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.storagelevel import StorageLevel

WORKSPACE_CONF = "spark.ledgerline.workspace"

T = TypeVar("T")

#: Settings that suit these jobs at any scale: adaptive execution coalesces
#: small shuffle partitions, converts joins to broadcast only when a side's
#: measured size is small, and splits skewed join partitions.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
}


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, creating one only for local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="ledgerline-checkpoints-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def workspace(spark: SparkSession) -> str:
    """Root folder for layers, reports and stream state written by the jobs.

    The same for every session with the same ``spark.checkpoint.dir``.
    """
    explicit = spark.conf.get(WORKSPACE_CONF, None)
    if explicit:
        return explicit
    # Spark keeps each session's checkpoints in a folder of its own; the
    # workspace lies beside these, so that the next session finds it.
    shared = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or os.path.dirname(checkpoint_dir(spark))
    return os.path.join(shared, "ledgerline-workspace")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the workspace for one run of one job."""
    return os.path.join(workspace(spark), purpose, uuid.uuid4().hex)


def apply_recommended(spark: SparkSession) -> SparkSession:
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)
    return spark


def run_concurrently(actions: Sequence[Callable[[], T]], max_workers: int = 8) -> list[T]:
    """Run independent Spark actions (such as per-table writes) as concurrent jobs.

    Each action is submitted from its own thread, so small tables share the
    cluster instead of queueing behind each other. Results come back in the
    order of ``actions``; the first failure is raised.
    """
    if len(actions) <= 1:
        return [a() for a in actions]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(actions))) as pool:
        futures = [pool.submit(a) for a in actions]
        return [f.result() for f in futures]


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` into the shared checkpoint folder, computing it once.

    The data is persisted first, so writing the checkpoint files reads the
    cached blocks instead of running the plan a second time.
    """
    checkpoint_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out


def stack_concurrently(frames: Sequence[DataFrame]) -> DataFrame:
    """Union of small, independent results, each computed as its own concurrent job.

    Used for reports made of one aggregate per table (profiles, key counts,
    orphan counts): every part is checkpointed into the shared checkpoint
    folder by a concurrent job (computed once, nothing left cached), then the
    parts are stacked in order. The parts must be small: one or a few rows
    per table.
    """
    if not frames:
        raise ValueError("nothing to stack")
    parts = run_concurrently([lambda f=f: reliable_checkpoint(f) for f in frames])
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
