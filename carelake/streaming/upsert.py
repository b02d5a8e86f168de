"""Restartable streaming upsert of a change feed into a stable table.

The feed (a folder of Parquet files that grows) is read with Structured Streaming.
Every micro-batch is curated like the batch model, reduced to its newest row per key,
and merged with the previous version of the target so that a row replaces the stored
one only when it is not older. Out-of-order (late) rows therefore never overwrite
newer data, and the final table does not depend on arrival order or batch sizes.

Batch ``b`` reads version ``b - 1`` and writes version ``b`` of the target, each a
folder under the target root. Structured Streaming numbers batches consecutively and
replays an unfinished batch with the same id and the same files, so a replay
overwrites the same version from the same inputs: no loss and no double effect after
a stop. The checkpoint folder holds the stream's progress; the target is the only
other state.

Each batch rewrites the whole target, so batches should be large: the default
``availableNow`` trigger takes everything that has arrived in one run.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from carelake.operators.incremental import LOAD_TIME, merge_newest
from carelake.sources.sinks import write_clustered

_VERSION = re.compile(r"/v(\d{12})/")


def version_path(target_root: str, batch_id: int) -> str:
    return f"{target_root.rstrip('/')}/v{batch_id:012d}"


def latest_version(spark: SparkSession, target_root: str) -> str | None:
    """The newest complete version folder under ``target_root``, or None before any batch."""
    try:
        files = spark.read.parquet(f"{target_root.rstrip('/')}/v*").inputFiles()
    except Exception as exc:  # a root with no version yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or \
                "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise
    versions = {int(m.group(1)) for f in files if (m := _VERSION.search(f))}
    return version_path(target_root, max(versions)) if versions else None


def merge_batch(batch: DataFrame, batch_id: int, target_root: str,
                curate: Callable[[DataFrame], DataFrame], cluster_by: Sequence[str],
                key: Sequence[str] = ("id",), time: str = LOAD_TIME) -> str:
    """Merge one micro-batch into the target; returns the version written."""
    spark = batch.sparkSession
    previous = spark.read.parquet(version_path(target_root, batch_id - 1)) if batch_id > 0 else None
    merged = merge_newest(previous, curate(batch), key, time)
    return write_clustered(merged, version_path(target_root, batch_id), cluster_by)


def start_stream_upsert(spark: SparkSession, feed: str, schema: StructType, target_root: str,
                        checkpoint: str, curate: Callable[[DataFrame], DataFrame],
                        cluster_by: Sequence[str], key: Sequence[str] = ("id",),
                        max_files_per_trigger: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Start the upsert stream from ``feed`` into ``target_root``.

    With ``available_now`` the query processes everything that has arrived and stops;
    starting it again with the same ``checkpoint`` resumes after the last completed
    batch. Otherwise it keeps running on the default trigger.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(feed)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch, batch_id, target_root, curate, cluster_by, key)

    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_stream_upsert(spark: SparkSession, feed: str, schema: StructType, target_root: str,
                      checkpoint: str, curate: Callable[[DataFrame], DataFrame],
                      cluster_by: Sequence[str], key: Sequence[str] = ("id",),
                      max_files_per_trigger: int | None = None) -> str | None:
    """Consume everything that has arrived, then stop; returns the current target version."""
    q = start_stream_upsert(spark, feed, schema, target_root, checkpoint, curate, cluster_by, key,
                            max_files_per_trigger)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return latest_version(spark, target_root)
