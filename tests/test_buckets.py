"""Tables kept in buckets: a load rewrites only what it changes. All rows are made up."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from carelake.operators import buckets
from carelake.operators.incremental import SchemaChanged
from carelake.plans import stable

SCHEMA = "id string, lds_record_id string, lds_start_date_time timestamp_ntz, value string"


def t(day: int) -> dt.datetime:
    return dt.datetime(2025, 1, day)


def files(root: str) -> set[tuple[str, int]]:
    return {(os.path.join(folder, name), os.stat(os.path.join(folder, name)).st_mtime_ns)
            for folder, _, names in os.walk(f"{root}/rows") for name in names if name.endswith(".parquet")}


def test_only_buckets_with_changes_are_rewritten(spark, scratch):
    rows = spark.range(2000).select(F.col("id").cast("string"), F.lit("r").alias("lds_record_id"),
                                    F.lit(t(1)).cast("timestamp_ntz").alias("lds_start_date_time"), F.lit("old").alias("value"))
    buckets.write_buckets(rows, scratch, ["value"], buckets=16)
    before = files(scratch)
    changes = spark.createDataFrame([("77", "s", t(2), "new"), ("fresh", "s", t(3), "new")], SCHEMA)
    written = buckets.upsert_buckets(changes, scratch, ["value"])
    assert len(before) == 16 and written <= 2
    assert len(before - files(scratch)) == written
    now = buckets.read_buckets(spark, scratch)
    assert now.columns == rows.columns and now.count() == 2001
    assert {r.id for r in now.where("value = 'new'").collect()} == {"77", "fresh"}
    assert buckets.loaded_until(spark, scratch) == t(3)
    untouched = files(scratch)
    assert buckets.upsert_buckets(changes.limit(0), scratch, ["value"]) == 0 and files(scratch) == untouched


def test_changed_columns_stop_a_load(spark, scratch):
    rows = spark.createDataFrame([("a", "r", t(1), "x")], SCHEMA)
    buckets.write_buckets(rows, scratch, ["value"])
    with pytest.raises(SchemaChanged, match="extra"):
        buckets.upsert_buckets(rows.withColumn("extra", F.lit(1)), scratch, ["value"])


def test_a_load_that_stopped_halfway_is_repeated(spark, scratch, monkeypatch):
    spec = stable.StableSpec("thing", lambda s, lk: None, lambda s, lk, f: f, ("value",))

    def load(rows):
        return stable.refresh_in_place(spark, spec, None, None, spark.createDataFrame(rows, SCHEMA), scratch)

    first = [("a", "r1", t(1), "a1"), ("b", "r2", t(1), "b1"), ("n", "r3", None, "never loads")]
    load(first)
    note = buckets._note_load
    monkeypatch.setattr(buckets, "_note_load", lambda *a: (_ for _ in ()).throw(OSError("stopped")))
    second = first + [("a", "r4", t(3), "a3"), ("a", "r5", t(2), "a2"), ("c", "r6", t(2), "c2")]
    with pytest.raises(OSError):
        load(second)
    monkeypatch.setattr(buckets, "_note_load", note)
    load(second)
    assert sorted(r.value for r in buckets.read_buckets(spark, scratch).collect()) == ["a3", "b1", "c2"]
    assert load(second + [("late", "r7", t(1), "older than the last load")]) == 0


def test_an_empty_first_load_takes_everything_later(spark, scratch):
    spec = stable.StableSpec("thing", lambda s, lk: None, lambda s, lk, f: f, ("value",))
    some = spark.createDataFrame([("a", "r1", t(1), "a1")], SCHEMA)
    stable.refresh_in_place(spark, spec, None, None, some.limit(0), scratch)
    assert buckets.read_buckets(spark, scratch).collect() == []
    stable.refresh_in_place(spark, spec, None, None, some, scratch)
    assert buckets.read_buckets(spark, scratch).count() == 1
