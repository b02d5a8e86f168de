"""Snapshots and columns compared by content, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from carelake.operators import snapshots
from carelake.operators import value_references as references

SCHEMA = "id string, lds_record_id string, lds_start_date_time timestamp_ntz, a string, b double"


def t(day: int) -> dt.datetime:
    return dt.datetime(2025, 1, day)


def changes(old, new):
    found = snapshots.snapshot_changes(old, new, snapshots.differing_buckets(old, new))
    return {(r.id, r.change, r.changed_columns) for r in found.collect()}


def test_changes_between_snapshots(spark):
    nan = float("nan")
    old = spark.createDataFrame([
        ("same", "r1", t(1), "x", nan), ("gone", "r2", t(1), "x", 1.0), ("moved", "r3", t(1), "x", None),
        ("both", "r4", t(1), "x", 1.0), ("reloaded", "r5", t(1), "x", 2.0), ("newest", "r6", t(3), "keep", 1.0),
        ("newest", "r7", t(1), "old", 1.0), (None, "r8", t(1), "x", 1.0)], SCHEMA)
    new = spark.createDataFrame([
        ("same", "r1", t(1), "x", nan), ("fresh", "r9", t(1), None, None), ("moved", "r3", t(1), None, nan),
        ("both", "r4", t(1), "X", 2.0), ("reloaded", "r95", t(9), "x", 2.0), ("newest", "r6", t(3), "keep", 1.0),
        ("newest", "r97", t(2), "other", 9.0)], SCHEMA)
    expected = {("gone", "removed", None), ("fresh", "added", None), ("moved", "changed", "a, b"), ("both", "changed", "a, b")}
    assert changes(old, new) == expected
    swap = {"added": "removed", "removed": "added", "changed": "changed"}
    assert changes(new, old) == {(i, swap[c], columns) for i, c, columns in expected}
    assert changes(old.limit(0), old.limit(0)) == set()


def test_equal_buckets_are_not_joined(spark):
    old = spark.range(5000).select(
        F.col("id").cast("string"), F.lit("r").alias("lds_record_id"), F.lit(t(1)).cast("timestamp_ntz").alias("lds_start_date_time"),
        F.lit("x").alias("a"), F.lit(1.0).alias("b"))
    new = old.withColumn("a", F.when(F.col("id") == "77", "y").otherwise(F.col("a")))
    differing = snapshots.differing_buckets(old, new)
    assert differing.count() == 1
    assert changes(old, new) == {("77", "changed", "a")}
    assert snapshots.snapshot_changes(old, new, differing.limit(0)).count() == 0


def test_whole_rows_are_compared_only_for_changed_ids(spark):
    rows = spark.range(1_000_000).select(F.col("id").cast("string"))
    changed = rows.where("id % 1000 = 7")
    marked = snapshots.marked_rows(rows, snapshots.key_marks(changed))
    assert marked.join(changed, "id", "left_semi").count() == 1000
    assert marked.count() < 1500


def test_many_changes_beside_many_additions(spark):
    old = spark.range(20_000).selectExpr(
        "cast(id as string) id", "'r' lds_record_id", "timestamp_ntz'2025-01-01' lds_start_date_time", "'x' a", "1D b")
    new = old.withColumn("a", F.when(F.col("id") % 3 == 0, "y").otherwise(F.col("a"))).where("id % 5 != 1").unionByName(
        old.withColumn("id", F.concat(F.lit("n"), "id")))
    assert changes(old, new) == (
        {(str(i), "changed", "a") for i in range(0, 20_000, 3) if i % 5 != 1}
        | {(str(i), "removed", None) for i in range(1, 20_000, 5)} | {(f"n{i}", "added", None) for i in range(20_000)})


def test_repeated_rows_never_hide_a_change(spark):
    row, other = ("i", "r", t(1), "x", 1.0), ("i", "r", t(1), "y", 1.0)
    assert changes(spark.createDataFrame([row, row], SCHEMA), spark.createDataFrame([other, other], SCHEMA)) == {
        ("i", "changed", "a")}


def test_references_are_found_whatever_the_names(spark):
    long = "z" * 100
    tables = {
        "orders": spark.createDataFrame([(f"o{i}", str(i % 40), long if i else "lost") for i in range(200)],
                                        "no string, buyer string, note string"),
        "people": spark.createDataFrame([(i, long) for i in range(41)], "number bigint, remark string"),
        "empty": spark.createDataFrame([], "number bigint"),
    }
    found = {(r.child_table, r.child_column, r.parent_table, r.parent_column, r.child_values, r.found_values, r.status)
             for r in references.value_references(references.shared_values(tables)).collect()}
    assert found == {("orders", "buyer", "people", "number", 40, 40, "valid")}
