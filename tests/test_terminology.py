"""Concept-map repair: root targets, retired targets and backfilled local codes.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from carelake.operators import terminology
from carelake.operators.terminology import (
    CONCEPT_MAP_COLUMNS,
    ROOT_CONCEPT_CODE,
    enriched_concept_map,
)

T1 = dt.datetime(2025, 1, 1)
T2 = dt.datetime(2025, 3, 1)

MAP_SCHEMA = ", ".join(
    f"{c} {'boolean' if c in ('is_primary', 'is_active') else 'timestamp_ntz' if c == 'lds_start_date_time' else 'string'}"
    for c in CONCEPT_MAP_COLUMNS)


def _map_row(id_, source, target_id, target_code, target_display):
    return (id_, None, None, None, None, None, "url", None, source, "sys", "S" + source,
            "source " + source, target_id, "snomed", target_code, target_display, True, True,
            "equivalent", T1)


def test_repairs_and_backfill(spark):
    cm = spark.createDataFrame([
        _map_row("m1", "loc1", "tid1", ROOT_CONCEPT_CODE, "root"),   # root, local code exists
        _map_row("m2", "loc2", "tid2", ROOT_CONCEPT_CODE, "root"),   # root, no local code
        _map_row("m3", "loc3", "tid3", "111", "retired"),            # two active successors
        _map_row("m4", "loc4", "tid4", "222", "retired ambiguous"),  # only an ambiguous one
        _map_row("m5", "loc5", "tid5", "333", "retired"),            # successor inactive
        _map_row("m6", "loc6", "tid6", "X12", "local"),              # not a number
        _map_row("m7", "loc7", "tid7", "444", "active"),             # active target
    ], MAP_SCHEMA)
    local = spark.createDataFrame([
        (1, "loc1", "old term", 900, "ref900", T1),
        (2, "loc1", "new term", 901, "ref901", T2),
        (3, "loc9", "unmapped term", 902, "ref902", T1),
        (4, "loc8", "no snomed", None, None, T2),
    ], "emis_code_id bigint, emis_code_concept_id string, term string, "
       "snomed_ct_concept_id bigint, snomed_concept_ref_id string, "
       "lds_start_date_time timestamp_ntz")
    concepts = spark.createDataFrame([
        (111, False), (222, False), (333, False), (444, True), (555, True), (556, True),
        (557, True), (558, False), (int(ROOT_CONCEPT_CODE), False),
    ], "id bigint, active boolean")
    history = spark.createDataFrame([
        (111, 555, False, "first successor"), (111, 556, False, "second successor"),
        (222, 557, True, "ambiguous successor"), (333, 558, False, "inactive successor"),
        (int(ROOT_CONCEPT_CODE), 555, False, "never used for the root"),
    ], "old_concept_id bigint, new_concept_id bigint, is_ambiguous boolean, "
       "new_concept_fully_specified_name string")
    out = enriched_concept_map(cm, local, concepts, history)
    assert out.columns == list(CONCEPT_MAP_COLUMNS)
    got = sorted((r["id"], r["target_code_id"], r["target_code"], r["target_display"])
                 for r in out.collect())
    assert got == [
        ("EMIS_BACKFILL_loc9", "ref902", "902", "unmapped term"),
        ("m1", "ref901", "901", "new term"),
        ("m2", "tid2", ROOT_CONCEPT_CODE, "root"),
        ("m3", "tid3", "555", "first successor"),
        ("m3", "tid3", "556", "second successor"),
        ("m4", "tid4", "222", "retired ambiguous"),
        ("m5", "tid5", "333", "retired"),
        ("m6", "tid6", "X12", "local"),
        ("m7", "tid7", "444", "active"),
    ]
    backfill = out.filter("id = 'EMIS_BACKFILL_loc9'").first()
    assert backfill["source_code"] == "3" and backfill["equivalence"] == "emis-reference-backfill"
    assert backfill["is_primary"] and backfill["is_active"]


def test_decoding_takes_the_best_mapping_of_each_code(spark):
    cm = spark.createDataFrame([
        _map_row("m1", "c1", "t1", "10", "b label"),
        _map_row("m2", "c1", "t2", "11", "a label"),
        _map_row("m3", "c2", "t3", "12", "unused"),
    ], MAP_SCHEMA)
    events = spark.createDataFrame([("e1", "c1"), ("e2", None), ("e3", "c9")],
                                   "id string, code string")
    out = terminology.decode_role(events, cm, "code", {"label": "target_display"}, best=True)
    assert sorted((r["id"], r["label"]) for r in out.collect()) == [
        ("e1", "a label"), ("e2", None), ("e3", None)]
