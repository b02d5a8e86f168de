"""Stored tables that a load changes in place, bucket by bucket.

A table is a folder with two parts: ``rows``, divided into buckets by a hash of the key, and
``loads``, which notes up to which load time the rows are complete. An upsert reads and
rewrites only the buckets that hold a changed key; the files of all others stay as they are.
The note is written last. If a run stops halfway, the next one takes the same changes again,
and taking them twice gives the same rows.

The number of buckets is chosen at the first load and is part of the stored column's name.
About a gigabyte for each bucket suits large tables. Queries that read a bucket while it is
replaced may have to be run again; readers that must not be disturbed need a copy.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carelake.operators.incremental import LOAD_TIME, require_same_schema, upsert

BUCKETS = 32
_PREFIX = "bucket_of_"
_LOADS = "until timestamp_ntz, columns string"


def _bucket(key: Sequence[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("int")


def _write(rows: DataFrame, root: str, bucket: str, cluster_by: Sequence[str], mode: str) -> None:
    """One file for each bucket, sorted so that filters on the cluster keys skip row groups."""
    (rows.repartition(bucket).sortWithinPartitions(bucket, *cluster_by).write.partitionBy(bucket)
     .option("partitionOverwriteMode", mode).mode("overwrite").parquet(f"{root}/rows"))


def _loads(spark: SparkSession, root: str) -> Row | None:
    """The newest noted load time and the table's stored columns, or None before a first load."""
    try:
        loads = spark.read.schema(_LOADS).parquet(f"{root}/loads")
        return loads.agg(F.max("until").alias("until"), F.max("columns").alias("columns")).first()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def loaded_until(spark: SparkSession, root: str) -> dt.datetime | None:
    """The load time up to which the table is complete, or None if it has no rows yet."""
    loads = _loads(spark, root)
    return loads and loads.until


def _note_load(spark: SparkSession, root: str, until: dt.datetime | None, columns: StructType, mode: str) -> None:
    spark.createDataFrame([(until, columns.json())], _LOADS).coalesce(1).write.mode(mode).parquet(f"{root}/loads")


def _stored(spark: SparkSession, root: str) -> tuple[DataFrame, str]:
    columns = StructType.fromJson(json.loads(_loads(spark, root).columns))
    return spark.read.schema(columns).parquet(f"{root}/rows"), columns.names[-1]


def read_buckets(spark: SparkSession, root: str) -> DataFrame:
    """The table's rows."""
    rows, bucket = _stored(spark, root)
    return rows.drop(bucket)


def write_buckets(rows: DataFrame, root: str, cluster_by: Sequence[str], key: Sequence[str] = ("id",),
                  buckets: int = BUCKETS, time: str = LOAD_TIME) -> None:
    """Store the whole table, one row for each key, in place of what was there."""
    spark, bucket = rows.sparkSession, f"{_PREFIX}{buckets}"
    rows = rows.withColumn(bucket, _bucket(key, buckets))
    _write(rows, root, bucket, cluster_by, "static")
    newest = spark.read.schema(rows.schema).parquet(f"{root}/rows").agg(F.max(time)).first()[0]
    _note_load(spark, root, newest, rows.schema, "overwrite")


def upsert_buckets(changes: DataFrame, root: str, cluster_by: Sequence[str], key: Sequence[str] = ("id",),
                   time: str = LOAD_TIME) -> int:
    """Replace and add rows by key; returns how many buckets were rewritten.

    ``changes`` has one row for each key and is stored, since it is read more than once.
    """
    spark = changes.sparkSession
    rows, bucket = _stored(spark, root)
    require_same_schema(changes, rows.drop(bucket))
    changes = changes.withColumn(bucket, _bucket(key, int(bucket.removeprefix(_PREFIX))))
    touched = changes.groupBy(bucket).agg(F.max(time).alias("newest")).collect()
    if touched:
        old = rows.where(F.col(bucket).isin([r[bucket] for r in touched]))
        _write(upsert(old, changes, key), root, bucket, cluster_by, "dynamic")
        _note_load(spark, root, max(r.newest for r in touched), rows.schema, "append")
    return len(touched)


def delete_from_buckets(spark: SparkSession, root: str, column: str, values: DataFrame, cluster_by: Sequence[str]) -> int:
    """Delete the rows whose ``column`` is among the ids ``values``; returns how many buckets were rewritten.

    A bucket that loses all its rows is replaced by an empty file. A run that stops halfway can
    simply be repeated.
    """
    rows, bucket = _stored(spark, root)
    listed = values.toDF(column).distinct()
    counts = rows.join(listed.withColumn("__listed", F.lit(True)), column, "left").groupBy(bucket).agg(
        F.count("*").alias("rows"), F.count("__listed").alias("listed")).where("listed > 0").collect()
    shrunk = [r[bucket] for r in counts if r.listed < r.rows]
    if shrunk:
        left = rows.where(F.col(bucket).isin(shrunk)).join(listed, column, "left_anti").select(*rows.columns)
        _write(left, root, bucket, cluster_by, "dynamic")
    for emptied in (r[bucket] for r in counts if r.listed == r.rows):
        spark.createDataFrame([], rows.drop(bucket).schema).write.mode("overwrite").parquet(f"{root}/rows/{bucket}={emptied}")
    return len(counts)
