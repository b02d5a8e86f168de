"""Audits that compare key sets: results on built rows, and one read of the audited table."""

from __future__ import annotations

import datetime as dt

from carelake.operators import quality


def test_missing_records_between_two_snapshots(spark):
    rows = lambda *ids: {"visits": spark.createDataFrame([(i,) for i in ids], "lds_record_id string")}
    presence = quality.record_presence(rows("a", "b", "b", None), rows("b", "c", "d", None))
    got = {tuple(r) for r in quality.missing_records(presence, n=1).collect()}
    assert got == {("visits", "missing_in_previous", "c", 2), ("visits", "missing_in_current", "a", 1)}


def test_presence_before_a_time_equals_two_snapshots(spark):
    day = lambda d: dt.datetime(2025, 1, d)
    rows = [("a", day(1)), ("a", day(9)), ("b", day(5)), ("c", None), (None, day(1))]
    tables = {"visits": spark.createDataFrame(rows, "lds_record_id string, lds_start_date_time timestamp_ntz")}
    once = quality.presence_before(tables, day(5))
    apart = quality.record_presence(quality.snapshot_before(tables, day(5)), tables)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, apart.collect()))
    assert once.filter("in_old").count() == 1


def test_reference_gate_reads_the_child_once(spark):
    reads = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            reads.add(len(batch))
            yield batch

    child = spark.createDataFrame([("p1",), ("p1",), ("p2",), ("x",), (None,)], "patient_id string")
    parent = spark.createDataFrame([("p1",), ("p2",), ("p2",), (None,)], "id string")
    watched = child.mapInPandas(counted, child.schema)
    assert [tuple(r) for r in quality.reference_gate(watched, "patient_id", parent).collect()] == [("x", None)]
    assert reads.value == 5
    assert quality.reference_gate(child, "patient_id", parent, tolerance=34.0).count() == 0
