"""Restart-safe sinks for micro-batch output.

A micro-batch may run again after a failure (same id, same rows), whether its
output was written whole, in part or not at all.  Each attempt therefore writes
a folder of its own, ``batch_id=<n>/attempt=<name>``, which counts once it holds
the ``_SUCCESS`` marker.  A batch with a finished attempt is not written again,
and readers take finished attempts only, so the table holds every batch's effect
once and nothing is ever deleted.  Keyed results in update mode are stored as a
change log: a key's current value is its row from the highest batch.

``compact`` writes a change log's current rows as one more attempt at its last
batch.  Readers take the newest such snapshot and the batches after it, so what
they read stays in proportion to the keys, and they see all of a snapshot or
none.  The batches before a snapshot stay on disk until their owner removes them.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


SNAPSHOT = "snapshot-"
COMPACT_EVERY = 50


def _finished(spark: SparkSession, path: str, batch: str = "*") -> list[str]:
    """Folders of the finished attempts at one batch, or at all batches."""
    markers = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/batch_id={batch}/attempt=*/_SUCCESS")
    found = markers.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(markers)
    return [status.getPath().getParent().toString() for status in found or []]


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows as partition ``batch_id``, once."""
    if not _finished(df.sparkSession, path, str(batch_id)):
        df.write.parquet(f"{path.rstrip('/')}/batch_id={batch_id}/attempt={uuid.uuid4().hex}")


def _batch_number(folder: str) -> int:
    return int(re.search(r"/batch_id=(\d+)/attempt=", folder).group(1))


def _to_read(folders: list[str]) -> list[str]:
    """The newest snapshot and the batches after it, or all batches."""
    snapshots = [folder for folder in folders if f"/attempt={SNAPSHOT}" in folder]
    if not snapshots:
        return folders
    newest = max(snapshots, key=_batch_number)
    return [newest, *(folder for folder in folders if _batch_number(folder) > _batch_number(newest))]


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """All rows written by :func:`write_batch`, with their ``batch_id``.

    Rows from before a snapshot come as :func:`compact` reduced them.  A table no
    batch has written yet reads as empty when ``schema`` is given.
    """
    folders = _to_read(_finished(spark, path))
    if not folders and schema is not None:
        return spark.createDataFrame([], f"{schema}, batch_id long")
    return spark.read.option("basePath", path).parquet(*folders or [path]).drop("attempt")


def compact(spark: SparkSession, path: str, current: Callable[[DataFrame], DataFrame]) -> None:
    """Write a snapshot of the table at ``path``: ``current`` of all its rows.

    ``current`` must give the same result when later batches are added to its own
    output.  Run it from the table's writer, between two batches.
    """
    folders = _to_read(_finished(spark, path))
    if len(folders) > 1:
        rows = current(read_batches(spark, path)).drop("batch_id")
        rows.write.parquet(f"{path.rstrip('/')}/batch_id={max(map(_batch_number, folders))}"
                           f"/attempt={SNAPSHOT}{uuid.uuid4().hex}")


def write_changes(df: DataFrame, path: str, batch_id: int, current: Callable[[DataFrame], DataFrame],
                  compact_every: int = COMPACT_EVERY) -> None:
    """Write one micro-batch of a change log, with a snapshot after every ``compact_every`` batches."""
    write_batch(df, path, batch_id)
    if (batch_id + 1) % compact_every == 0:
        compact(df.sparkSession, path, current)


def latest_per_key(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The most recent change of every key (highest ``batch_id``).

    A key appears at most once per batch in an update-mode output, so the
    highest batch identifies its current row.  Done as one aggregation, so
    partial results combine before the shuffle.
    """
    others = [c for c in changes.columns if c not in (*keys, "batch_id")]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in others])
