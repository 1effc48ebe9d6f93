"""Keep a current-state table by merging batches of re-sent rows.

Each key's current row is the one with the greatest ``updated_at`` (NULL
loses to any value), ties going to the row later in input order (file path,
then row position). That choice is associative and idempotent, so the result
does not depend on how the input is split into batches, and replaying a batch
changes nothing.

A merge therefore only adds the batch's own winning rows to the table; its
cost follows the batch, not the table. Readers choose the current row among
all that were added. :func:`compact` now and then writes the current rows
alone as the table's next generation, and leaves the one before in place.
One writer at a time may merge or compact.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.sources.tables import ORDER_COLUMNS, folder_names, path_exists, with_input_order

GENERATION = "generation-"


def latest_per_key(df: DataFrame, key: Sequence[str], version: str = "updated_at") -> DataFrame:
    """One row per key: greatest ``version``, then latest in input order."""
    order = [F.col(version).desc_nulls_last()] + [F.col(c).desc_nulls_last() for c in ORDER_COLUMNS]
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def _generations(spark: SparkSession, target: str) -> list[int]:
    names = folder_names(spark, target)
    return sorted(int(n.removeprefix(GENERATION)) for n in names if n.startswith(GENERATION))


def _folder(target: str, generation: int) -> str:
    return os.path.join(target, f"{GENERATION}{generation}")


def _newest(spark: SparkSession, target: str) -> int:
    """The newest generation that was written to its end; 0 for a new table."""
    done = [g for g in _generations(spark, target) if path_exists(spark, os.path.join(_folder(target, g), "_SUCCESS"))]
    return max(done, default=0)


def merge_latest(
    spark: SparkSession, target: str, batch: DataFrame, key: Sequence[str], version: str = "updated_at"
) -> str:
    """Merge ``batch`` (with input-order columns) into the table at ``target``.

    Rows with a NULL key are not kept. Returns ``target``.
    """
    winners = latest_per_key(batch.dropna(subset=list(key)), key, version)
    winners.write.mode("append").parquet(_folder(target, _newest(spark, target)))
    return target


def merge_new_files(spark: SparkSession, target: str, source: str, key: Sequence[str], version: str = "updated_at") -> int:
    """Merge those Parquet files at ``source`` that were not merged before; returns their number.

    A file counts as merged with its path, size and time of change, so one that
    was rewritten is merged again. These are noted after the merge: a run that
    is cut off before that merges the same files again, which changes nothing.
    """
    noted = os.path.join(target, "merged-files")
    files = spark.read.format("binaryFile").load(source).select("path", "length", "modificationTime")  # lists them only
    if path_exists(spark, os.path.join(noted, "_SUCCESS")):
        files = files.join(spark.read.parquet(noted), files.columns, "left_anti")
    fresh = files.collect()
    if fresh:
        merge_latest(spark, target, with_input_order(spark.read.parquet(*[f.path for f in fresh])), key, version)
        spark.createDataFrame(fresh, files.schema).write.mode("append").parquet(noted)
    return len(fresh)


def _current(spark: SparkSession, target: str, key: Sequence[str], version: str) -> DataFrame:
    return latest_per_key(spark.read.parquet(_folder(target, _newest(spark, target))), key, version)


def read_current(
    spark: SparkSession, target: str, key: Sequence[str], columns: Sequence[str], version: str = "updated_at"
) -> DataFrame:
    """The current row of each key, with the published columns only."""
    return _current(spark, target, key, version).select(*columns)


def compact(spark: SparkSession, target: str, key: Sequence[str], version: str = "updated_at") -> str:
    """Write the current rows alone as the next generation; returns its folder.

    Readers move to it once it is complete. Older generations are left for
    the table's owner to remove.
    """
    folder = _folder(target, max(_generations(spark, target), default=0) + 1)
    _current(spark, target, key, version).write.parquet(folder)
    return folder
