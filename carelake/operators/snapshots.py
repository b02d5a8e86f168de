"""Comparing two snapshots of a table record by record.

Most records of two snapshots are usually the same. So both are first read once for a digest
of each bucket of ids, which moves a few numbers per task. From buckets whose digests differ,
each row sends its id, its age and a digest of its columns, which tells the ids whose newest
rows differ. Whole rows are shuffled and compared column by column only for ids that changed
(and the few that share a mark with one), so a large table with few changes moves little.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.operators.incremental import LOAD_TIME, newest_order
from carelake.operators.relational import latest_per_key
from carelake.session import new_work_location
from carelake.sources.sinks import read_table, write_table

BUCKETS = 1 << 16
#: What a reload may change without changing the record.
LOAD_COLUMNS = ("lds_record_id", "lds_datetime_data_acquired", "lds_start_date_time")


def _bucket(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS))


def _mark(key: str) -> Column:
    """One of 64 bits, which parts each bucket further."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(F.xxhash64(key), 58).cast("int"))


def _digest(columns: Sequence[str]) -> Column:
    """A hash of all columns. NULLs leave a hash as it was, so which columns are NULL is hashed as well."""
    return F.xxhash64(*columns, *(F.col(c).isNull() for c in columns))


def bucket_digests(rows: DataFrame, key: str = "id") -> DataFrame:
    """Row count and a digest of all rows for each bucket of keys; the order of rows is no matter."""
    return (rows.select(_bucket(key).alias("bucket"), _digest(rows.columns).alias("row")).groupBy("bucket")
            .agg(F.count("*").alias("n"), F.sum(F.col("row").bitwiseAND(0xFFFFFFFF)).alias("low"),
                 F.sum(F.shiftrightunsigned("row", 32)).alias("high")))


def differing_buckets(old: DataFrame, new: DataFrame, key: str = "id") -> DataFrame:
    """Buckets that don't hold the same rows in both snapshots, at most ``BUCKETS`` rows."""
    was, now = bucket_digests(old, key), bucket_digests(new, key)
    both = was.withColumnsRenamed({c: f"old_{c}" for c in ("n", "low", "high")}).join(now, "bucket", "full")
    same = F.lit(True)
    for c in ("n", "low", "high"):
        same &= F.col(c).eqNullSafe(F.col(f"old_{c}"))
    return both.where(~same).select("bucket")


def key_marks(keys: DataFrame, key: str = "id") -> DataFrame:
    """The buckets that hold any of these keys, at most ``BUCKETS`` rows, with the marks of those keys."""
    return keys.groupBy(_bucket(key).alias("bucket")).agg(F.bit_or(_mark(key)).alias("marks"))


def marked_rows(rows: DataFrame, marks: DataFrame, key: str = "id") -> DataFrame:
    """All rows of the marked keys and few others, found without a shuffle of rows."""
    marked = (_bucket(key) == F.col("bucket")) & (_mark(key).bitwiseAND(F.col("marks")) != 0)
    return rows.where(F.col(key).isNotNull()).join(F.broadcast(marks), marked, "left_semi")


def snapshot_changes(old: DataFrame, new: DataFrame, differing: DataFrame, key: str = "id",
                     ignored: Sequence[str] = LOAD_COLUMNS) -> DataFrame:
    """Keys whose newest rows differ: ``added``, ``removed`` or ``changed`` with the columns.

    ``differing`` comes from ``differing_buckets``, stored if both snapshots are costly to
    read. NULL equals NULL and NaN equals NaN. Rows without a key can't be followed and are left out.
    """
    compared = sorted(set(old.columns) - {key, *ignored})
    spark = old.sparkSession

    def newest(rows: DataFrame, content: Column) -> DataFrame:
        """The content of the newest row of each key; the digest decides between rows of one age."""
        age = [c for c in (LOAD_TIME, "lds_record_id") if c in rows.columns]
        rows = rows.select(key, *age, _digest(compared).alias("__digest"), content.alias("__content"))
        return latest_per_key(rows, [key], [*newest_order(rows), F.col("__digest").desc()])

    def digests(rows: DataFrame, side: str) -> DataFrame:
        rows = rows.where(F.col(key).isNotNull()).join(
            F.broadcast(differing), _bucket(key) == F.col("bucket"), "left_semi")
        return newest(rows, F.lit(None)).select(key, F.col("__digest").alias(side))

    found = digests(old, "old").join(digests(new, "new"), key, "full").where("not old <=> new").select(
        key, F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").alias("change"))
    found = read_table(spark, write_table(found, new_work_location(spark, "differing-keys")))
    marks = key_marks(found.where("change is null"), key)

    def contents(rows: DataFrame, side: str) -> DataFrame:
        return newest(marked_rows(rows, marks, key), F.struct(*compared)).select(key, F.col("__content").alias(side))

    columns = F.array_compact(F.array(*(
        F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), c) for c in compared)))
    changed = contents(old, "old").join(contents(new, "new"), key).select(
        key, F.lit("changed").alias("change"), F.array_join(columns, ", ").alias("changed_columns"))
    return found.where("change is not null").withColumn("changed_columns", F.lit(None).cast("string")).unionByName(
        changed.where("changed_columns != ''"))
