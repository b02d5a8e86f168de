"""Curation of record types declared only by their steps, and the person model.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from carelake.functions.expressions import numeric_person_id
from carelake.operators import curation as cur
from carelake.plans.stable import STABLE_TABLES, refresh_stable

T1 = dt.datetime(2025, 1, 1)
T2 = dt.datetime(2025, 2, 1)

MAP_SCHEMA = ("id string, source_code_id string, source_code string, source_display string, "
              "source_system string, target_code_id string, target_code string, "
              "target_display string, target_system string")


def _lookups(spark):
    practices = spark.createDataFrame([("P1",)], "practice_code string")
    patient_ids = spark.createDataFrame([("pat1",), ("pat2",)], "id string")
    cm = spark.createDataFrame([
        ("m1", "booked", "B", "Booked", "s", "t1", "100", "Booked", "snomed"),
        ("m2", "booked", "B", "Booked", "s", "t2", "101", "Arrived", "snomed"),
        ("m3", "allergy", "A", "Peanut", "s", "t3", "200", "Peanut allergy", "snomed"),
        ("m4", "allergy", "A", "Peanut", "s", "t4", "201", "Allergy to peanut", "snomed"),
        ("m5", "day", "D", "Day", "s", "t5", "300", "Day", "snomed"),
    ], MAP_SCHEMA)
    return practices, patient_ids, cm


def test_appointment_keeps_every_mapping_and_requires_a_start(spark):
    practices, ids, cm = _lookups(spark)
    rows = spark.createDataFrame([
        ("a1", "pat1", "u1", "P1", T1, T1, "booked", None, None),
        ("a2", "pat1", "u1", "P1", None, T1, "booked", None, None),   # no start date
        ("a3", "pat3", "u3", "P1", T1, T1, "booked", None, None),     # patient not kept
        ("a4", "pat2", "u2", "P9", T1, T1, "booked", None, None),     # practice out of scope
        ("a5", None, "u2", "P1", T1, T1, None, None, None),           # no patient
    ], "id string, patient_id string, person_id string, record_owner_organisation_code string, "
       "start_date timestamp_ntz, lds_start_date_time timestamp_ntz, "
       "appointment_status_concept_id string, booking_method_concept_id string, "
       "contact_mode_concept_id string")
    out = cur.curate_record(rows, "appointment", practices, ids, cm)
    got = sorted((r["id"], r["appointment_status_display"]) for r in out.collect())
    assert got == [("a1", "Arrived"), ("a1", "Booked")]
    assert "contact_mode_source_code" in out.columns
    key = out.select("person_id").first()[0]
    assert key == spark.range(1).select(numeric_person_id(F.lit("u1"))).first()[0]


def test_allergy_keeps_newest_version_and_first_label(spark):
    practices, ids, cm = _lookups(spark)
    rows = spark.createDataFrame([
        ("x1", "r1", "pat1", "u1", "P1", "allergy", "day", T1),
        ("x1", "r2", "pat1", "u1", "P1", "allergy", None, T2),
        ("x2", "r3", "pat2", "u2", "P1", None, "day", T1),    # main code may be NULL
        ("x3", "r4", "pat2", "u2", "P1", "allergy", "day", None),
    ], "id string, lds_record_id string, patient_id string, person_id string, "
       "record_owner_organisation_code string, allergy_intolerance_source_concept_id string, "
       "date_precision_concept_id string, lds_start_date_time timestamp_ntz")
    out = cur.curate_record(rows, "allergy_intolerance", practices, ids, cm)
    got = sorted((r["id"], r["lds_record_id"], r["mapped_concept_display"], r["date_precision_code"])
                 for r in out.collect())
    assert got == [("x1", "r2", "Allergy to peanut", None), ("x2", "r3", None, "300")]


def test_practice_level_records_are_only_scoped(spark):
    practices, _, _ = _lookups(spark)
    rows = spark.createDataFrame([("s1", "P1", None), ("s2", "P2", None), ("s3", None, None)],
                                 "id string, record_owner_organisation_code string, "
                                 "lds_start_date_time timestamp_ntz")
    out = cur.curate_record(rows, "schedule", practices, None, None)
    assert [r["id"] for r in out.collect()] == ["s1"]


def test_person_links_through_the_bridge_with_gender_fallback(spark):
    _, ids, _ = _lookups(spark)
    bridge_src = spark.createDataFrame([
        ("b1", "pat1", "u1", T1), ("b2", "pat2", "u1", T1), ("b3", "pat9", "u9", T1)],
        "id string, patient_id string, person_id string, lds_start_date_time timestamp_ntz")
    bridge = cur.curate_record(bridge_src, "patient_person", None, ids, None)
    assert sorted(r["person_uuid"] for r in bridge.collect()) == ["u1", "u1"]
    patients = spark.createDataFrame([("pat1", "g_f", T1), ("pat2", "g_m", T2)],
                                     "id string, gender_concept_id string, "
                                     "lds_start_date_time timestamp_ntz")
    concepts = spark.createDataFrame([("g_f", "Female"), ("g_m", "Male")],
                                     "id string, display string")
    people = spark.createDataFrame([("u1", None, 1980), ("u9", "Female", 1990)],
                                   "id string, gender string, birth_year bigint")
    out = cur.curate_person(people, bridge, patients, concepts).collect()
    assert len(out) == 1
    row = out[0]
    assert row["person_uuid"] == "u1" and row["gender"] == "Male" and row["birth_year"] == 1980
    assert row["id"] == spark.range(1).select(numeric_person_id(F.lit("u1"))).first()[0]


def test_every_record_type_has_a_stable_table(spark, scratch):
    names = set(cur.RECORD_MODELS) - {"local_clinical_code", "emis_drug_code"}
    assert names | {"patient", "person"} == set(STABLE_TABLES)
    curated = spark.createDataFrame([("f1", "pat1", T1, T1, False)],
                                    "id string, patient_id string, effective_date timestamp_ntz, "
                                    "lds_start_date_time timestamp_ntz, lds_is_deleted boolean")
    path = refresh_stable(spark, STABLE_TABLES["flag"], curated, location=f"{scratch}/flag")
    assert spark.read.parquet(path).count() == 1


def test_orders_take_the_newest_statement_fields(spark):
    from carelake.operators.relational import attach_parent

    orders = spark.createDataFrame([("o1", "st1"), ("o2", "st2"), ("o3", None)],
                                   "id string, medication_statement_id string")
    statements = spark.createDataFrame([
        ("st1", "c1", "old name", T1), ("st1", "c1", "new name", T2), ("st9", "c9", "other", T1)],
        "id string, medication_statement_source_concept_id string, medication_name string, "
        "lds_start_date_time timestamp_ntz")
    out = attach_parent(orders, statements, "medication_statement_id", cur.STATEMENT_FIELDS)
    got = sorted((r["id"], r["statement_medication_name"]) for r in out.collect())
    assert got == [("o1", "new name"), ("o2", None), ("o3", None)]
    empty = attach_parent(orders, None, "medication_statement_id", cur.STATEMENT_FIELDS)
    assert set(cur.STATEMENT_FIELDS) <= set(empty.columns) and empty.count() == 3
