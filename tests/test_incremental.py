"""Stable-table loads: first run, incremental upsert, replay, schema change and streams."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from carelake.operators import incremental as inc
from carelake.plans import stable
from carelake.streaming.upsert import latest_version, merge_batch, run_stream_upsert

SCHEMA = "id string, lds_record_id string, lds_start_date_time timestamp_ntz, value string"


def t(day: int) -> dt.datetime:
    return dt.datetime(2025, 1, day)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def spec():
    return stable.StableSpec("thing", lambda s, lk: None, lambda s, lk, f: f, ("id",))


def test_changes_since_is_strict_and_skips_null_times(spark):
    df = spark.createDataFrame([("a", "r1", t(1), "x"), ("b", "r2", t(2), "y"),
                                ("c", "r3", None, "z")], SCHEMA)
    assert [r.id for r in inc.changes_since(df, t(1)).collect()] == ["b"]
    assert inc.newest_load_time(None) == dt.datetime(1900, 1, 1)
    assert inc.newest_load_time(df) == t(2)


def test_first_run_then_upsert_replaces_and_inserts_never_deletes(spark, scratch):
    first = spark.createDataFrame([
        ("a", "r1", t(1), "a1"), ("a", "r2", t(2), "a2"),   # two versions: newest wins
        ("b", "r3", t(2), "b2"), ("n", "r4", None, "no time"),  # NULL time never loads
    ], SCHEMA)
    p1 = stable.refresh_stable(spark, spec(), first, location=f"{scratch}/v1")
    assert rows(spark.read.parquet(p1)) == [("a", "r2", t(2), "a2"), ("b", "r3", t(2), "b2")]

    second = spark.createDataFrame([
        ("a", "r5", t(3), "a3"),              # newer: replaces
        ("b", "r6", t(2), "b2-equal"),        # equal to the newest load time: skipped
        ("c", "r7", t(1), "c-late"),          # older than the target: skipped
        ("d", "r8", t(4), "d4"), ("d", "r9", t(4), "d4-bigger-record"),  # tie: larger record id
    ], SCHEMA)
    p2 = stable.refresh_stable(spark, spec(), second, target=p1, location=f"{scratch}/v2")
    assert rows(spark.read.parquet(p2)) == [
        ("a", "r5", t(3), "a3"), ("b", "r3", t(2), "b2"), ("d", "r9", t(4), "d4-bigger-record")]
    # the previous version is untouched
    assert spark.read.parquet(p1).count() == 2


def test_rerunning_a_load_gives_the_same_table(spark, scratch):
    base = spark.createDataFrame([("a", "r1", t(1), "a1")], SCHEMA)
    p1 = stable.refresh_stable(spark, spec(), base, location=f"{scratch}/v1")
    more = spark.createDataFrame([("a", "r2", t(2), "a2"), ("b", "r3", t(3), "b3")], SCHEMA)
    p2 = stable.refresh_stable(spark, spec(), more, target=p1, location=f"{scratch}/v2")
    p2b = stable.refresh_stable(spark, spec(), more, target=p1, location=f"{scratch}/v2b")
    assert rows(spark.read.parquet(p2)) == rows(spark.read.parquet(p2b))


def test_full_refresh_replaces_target(spark, scratch):
    base = spark.createDataFrame([("a", "r1", t(5), "old")], SCHEMA)
    p1 = stable.refresh_stable(spark, spec(), base, location=f"{scratch}/v1")
    new = spark.createDataFrame([("b", "r2", t(1), "b1")], SCHEMA)
    p2 = stable.refresh_stable(spark, spec(), new, target=p1, full=True, location=f"{scratch}/v2")
    assert rows(spark.read.parquet(p2)) == [("b", "r2", t(1), "b1")]


def test_schema_change_fails_the_incremental_run(spark, scratch):
    base = spark.createDataFrame([("a", "r1", t(1), "a1")], SCHEMA)
    p1 = stable.refresh_stable(spark, spec(), base, location=f"{scratch}/v1")
    changed = base.withColumn("extra", F.lit(1))
    with pytest.raises(inc.SchemaChanged, match="extra"):
        stable.refresh_stable(spark, spec(), changed, target=p1, location=f"{scratch}/v2")
    retyped = base.withColumn("value", F.lit(1))
    with pytest.raises(inc.SchemaChanged, match="value"):
        stable.refresh_stable(spark, spec(), retyped, target=p1, location=f"{scratch}/v3")


def test_merge_newest_keeps_newer_target_rows(spark):
    target = spark.createDataFrame([("a", "r2", t(5), "a5"), ("b", "r1", t(1), "b1")], SCHEMA)
    incoming = spark.createDataFrame([("a", "r9", t(3), "a3-late"), ("b", "r0", t(1), "b1-tie"),
                                      ("c", "r3", None, "c-null")], SCHEMA)
    got = rows(inc.merge_newest(target, incoming))
    # late row loses; equal time and record id order decides; NULL time still inserts
    assert got == [("a", "r2", t(5), "a5"), ("b", "r1", t(1), "b1"), ("c", "r3", None, "c-null")]


def test_replayed_stream_batch_has_no_double_effect(spark, scratch):
    root = f"{scratch}/table"
    b0 = spark.createDataFrame([("a", "r1", t(1), "a1")], SCHEMA)
    b1 = spark.createDataFrame([("a", "r2", t(2), "a2"), ("b", "r3", t(1), "b1")], SCHEMA)
    merge_batch(b0, 0, root, lambda d: d, ["id"])
    merge_batch(b1, 1, root, lambda d: d, ["id"])
    once = rows(spark.read.parquet(latest_version(spark, root)))
    merge_batch(b1, 1, root, lambda d: d, ["id"])   # the same batch again after a failure
    assert rows(spark.read.parquet(latest_version(spark, root))) == once
    assert latest_version(spark, f"{scratch}/nothing-here") is None


def test_stream_restart_accepts_late_rows(spark, scratch):
    feed, root, ckpt = f"{scratch}/feed", f"{scratch}/table", f"{scratch}/ckpt"
    spark.createDataFrame([("a", "r1", t(2), "a2"), ("b", "r2", t(1), "b1")], SCHEMA) \
        .write.parquet(f"{feed}/part1")
    schema = spark.read.parquet(f"{feed}/part1").schema

    def run():
        return run_stream_upsert(spark, f"{feed}/part*", schema, root, ckpt, lambda d: d, ["id"],
                                 max_files_per_trigger=1)

    first = run()
    assert rows(spark.read.parquet(first)) == [("a", "r1", t(2), "a2"), ("b", "r2", t(1), "b1")]
    # stopped; more rows arrive, one of them late
    spark.createDataFrame([("a", "r3", t(1), "a1-late"), ("b", "r4", t(3), "b3"),
                           ("c", "r5", t(4), "c4")], SCHEMA).write.parquet(f"{feed}/part2")
    second = run()
    assert second != first
    assert rows(spark.read.parquet(second)) == [
        ("a", "r1", t(2), "a2"), ("b", "r4", t(3), "b3"), ("c", "r5", t(4), "c4")]
    # nothing new: a restart finds no work and the table stays
    assert rows(spark.read.parquet(run())) == rows(spark.read.parquet(second))


def test_stream_of_the_observation_feed_in_pieces_equals_batch_curation(spark, data_root,
                                                                         scratch):
    from carelake.plans import curation
    src_dir = f"{data_root}/sf0.001"
    raw = spark.read.parquet(f"{src_dir}/observation.parquet")
    piece = F.abs(F.xxhash64("lds_record_id")) % 3
    # pieces arrive out of time order: later pieces hold older rows too
    for i in range(3):
        raw.filter(piece == i).write.parquet(f"{scratch}/feed/piece{i}")
    loc = f"{scratch}/stream"
    stable.stream_upsert(spark, src_dir, "observation", location=loc,
                         feed=f"{scratch}/feed/piece0")
    out = stable.stream_upsert(spark, src_dir, "observation", location=loc,
                               feed=f"{scratch}/feed/piece0")
    assert out.count() > 0
    loc2 = f"{scratch}/stream2"
    got = stable.stream_upsert(spark, src_dir, "observation", location=loc2,
                               feed=f"{scratch}/feed/piece*", max_files_per_trigger=1)
    want = curation.curate_observation(spark, src_dir)
    assert got.columns == want.columns
    assert rows(got) == rows(want)
