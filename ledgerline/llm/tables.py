"""Reading tables, running Arrow functions, and saving results in the shared folder."""

from __future__ import annotations

import ctypes
import itertools
import os
import tempfile
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerline.session import run_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet``, on any filesystem that Spark reads."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared workspace and read it back.

    Later steps then start from files that outlive any executor, and the plan
    behind ``df`` runs only once.
    """
    path = run_folder(df.sparkSession, f"llm-{purpose}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
_shipped: set[str] = set()
_steps = itertools.count()
_kept: dict[Any, Any] = {}


def ship_package(spark: SparkSession) -> None:
    """Send this library's modules to the executors, once per Spark application.

    Texts are long rows, so Arrow batches are made smaller unless the session
    has a setting of its own.
    """
    if spark.conf.get(BATCH_ROWS) == "10000":  # Spark's default
        spark.conf.set(BATCH_ROWS, "1000")
    context = spark.sparkContext
    if context.applicationId in _shipped:
        return
    package = Path(__file__).resolve().parent.parent
    archive = os.path.join(tempfile.mkdtemp(prefix="ledgerline-"), "ledgerline-modules.zip")
    with zipfile.ZipFile(archive, "w") as z:
        for path in sorted(package.rglob("*.py")):
            z.write(path, path.relative_to(package.parent))
    context.addPyFile(archive)
    _shipped.add(context.applicationId)


def map_batches(
    df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str | StructType
) -> DataFrame:
    """``mapInArrow`` with this library importable in the tasks.

    A worker gives unused memory back after each task, as it stays for others.
    """
    step = next(_steps)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begin_step(step)
        yield from run(batches)
        release_memory()

    ship_package(df.sparkSession)
    return df.mapInArrow(task, schema)


def kept(key: Any, make: Callable[[], Any]) -> Any:
    """``make()``, called once in each worker process for all tasks of a step."""
    if key not in _kept:
        _kept[key] = make()
    return _kept[key]


def begin_step(step: int) -> None:
    """Drop what this worker process has kept for another step."""
    if _kept.get("step") != step:
        _kept.clear()
        release_memory()
        _kept["step"] = step


def release_memory() -> None:
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only in glibc
    if trim is not None:
        trim(0)


def same_plan(ids: DataFrame) -> DataFrame:
    """Join these rows to documents by a shuffle at every size.

    They grow with the corpus. A small corpus would otherwise broadcast them,
    and its run would say nothing about the shuffle that a large one needs.
    """
    return ids.hint("merge")
