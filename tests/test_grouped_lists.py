"""Reports that list the members of a group: collisions of the person key and repeated
practice codes, checked against brute-force counts on small built rows."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from carelake.operators import quality
from carelake.operators.relational import duplicate_groups


def test_collision_report_lists_the_smallest_colliding_keys(spark, monkeypatch):
    # A deliberately weak key (the text length) so that many texts collide.
    monkeypatch.setattr(quality, "numeric_person_id", lambda c: F.length(F.col(c)).cast("bigint"))
    texts = ["a", "b", "cc", "dd", "ee", "fff", "gggg", "hhhhh", "ii", "a", None, "jjjjjj", "kk"]
    df = spark.createDataFrame([(t,) for t in texts], "person_id string")
    row = quality.collision_report(df, examples=2).collect()[0]

    distinct = sorted({t for t in texts if t is not None})
    by_key = defaultdict(list)
    for t in distinct:
        by_key[len(t)].append(t)
    colliding = sorted(k for k, v in by_key.items() if len(v) > 1)[:2]
    details = json.loads(row["details"])
    assert row["status"] == "FAIL"
    assert row["collisions_found"] == len(distinct) - len(by_key)
    assert details["distinct_uuids"] == len(distinct)
    assert details["distinct_keys"] == len(by_key)
    assert (details["min_key"], details["max_key"]) == (min(by_key), max(by_key))
    assert details["collisions"] == [{"key": k, "uuids": sorted(by_key[k])} for k in colliding]


def test_collision_report_passes_on_distinct_keys(spark):
    df = spark.createDataFrame([("p1",), ("p2",), ("p2",), (None,)], "person_id string")
    row = quality.collision_report(df).collect()[0]
    assert (row["status"], row["collisions_found"]) == ("PASS", 0)
    assert json.loads(row["details"])["collisions"] == []


def test_duplicate_groups_keep_repeats_and_skip_null_members(spark):
    rows = [("A1", "North"), ("A1", "North"), ("A1", None), ("A1", "East"),
            ("B2", "Solo"), ("C3", None), ("C3", None), (None, "Nowhere"), (None, "Nowhere")]
    df = spark.createDataFrame(rows, "practice_code string, practice_name string")
    got = {r["practice_code"]: (r["rows"], r["names"])
           for r in duplicate_groups(df, "practice_code", "practice_name").collect()}

    counts = Counter(code for code, _ in rows if code is not None)
    expected = {code: (n, ", ".join(sorted(name for c, name in rows if c == code and name)))
                for code, n in counts.items() if n > 1}
    assert got == expected
