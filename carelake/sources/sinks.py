"""Writers: full rebuilds, clustered tables, CSV exports, failure stores and views."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a curated model to SQL without storing it; the view stays lazy."""
    df.createOrReplaceTempView(name)
    return df


def write_table(df: DataFrame, target: str) -> str:
    """Rebuild a table in full at ``target`` (also serves as a full refresh)."""
    df.write.mode("overwrite").parquet(target)
    return target


def clustered(df: DataFrame, keys: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Arrange rows so that nearby keys share files and row groups.

    Range partitioning on the keys followed by a sort within each partition gives
    every output file a narrow key range, so Parquet min/max statistics prune reads
    on those keys. The number of ranges defaults to ``spark.sql.shuffle.partitions``
    and adaptive execution coalesces small ones.
    """
    cols = [F.col(k) for k in keys]
    out = df.repartitionByRange(partitions, *cols) if partitions else df.repartitionByRange(*cols)
    return out.sortWithinPartitions(*cols)


def write_clustered(df: DataFrame, target: str, keys: Sequence[str],
                    partitions: int | None = None) -> str:
    """Write ``df`` in full to ``target``, clustered by ``keys``."""
    clustered(df, keys, partitions).write.mode("overwrite").parquet(target)
    return target


def read_table(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target)


def export_csv(df: DataFrame, target: str, columns: Sequence[str],
               order: Sequence[Column]) -> bool:
    """Write one sorted CSV file with a header; write nothing when ``df`` is empty.

    The global sort is range-partitioned across the cluster; the single output file is
    produced by one final task that only streams already-sorted rows.
    Returns whether a file was written.
    """
    out = df.select(*columns)
    if out.isEmpty():
        return False
    (out.orderBy(*order).coalesce(1)
        .write.mode("overwrite").option("header", True).csv(target))
    return True


def store_failures(rows: DataFrame, target: str) -> str:
    """Save a check's failing rows as their own table."""
    rows.write.mode("overwrite").parquet(target)
    return target
