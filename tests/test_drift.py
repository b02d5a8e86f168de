"""Schema audits: every drift and change class on small inventories."""

from __future__ import annotations

from carelake.operators import drift

INV = drift.INVENTORY_SCHEMA


def test_schema_drift_classes(spark):
    declared = spark.createDataFrame([
        ("s", "patient", "id", "string"), ("s", "patient", "birth_year", "bigint"),
        ("s", "patient", "amount", "decimal(38,0)"), ("s", "patient", "gone", "string"),
        ("s", "patient", "born", "date"), ("s", "absent_tab", "id", "string"),
    ], INV)
    actual = spark.createDataFrame([
        ("S", "PATIENT", "ID", "VARCHAR(16777216)"), ("s", "patient", "birth_year", "NUMBER(38,0)"),
        ("s", "patient", "amount", "number"), ("s", "patient", "extra", "string"),
        ("s", "patient", "born", "timestamp_ntz"), ("s", "new_tab", "id", "string"),
    ], INV)
    got = sorted((r.table_name.lower(), r.column_name.lower(), r.change)
                 for r in drift.schema_drift(declared, actual).collect())
    assert got == [("absent_tab", "id", "absent_table"), ("new_tab", "id", "undeclared_table"),
                   ("patient", "born", "type_mismatch"), ("patient", "extra", "undeclared_column"),
                   ("patient", "gone", "absent_column")]


def test_schema_changes_classes(spark):
    before = spark.createDataFrame([
        ("t", "t", "id", "string"), ("t", "t", "PatientID", "string"),
        ("t", "t", "old_col", "string"), ("t", "t", "value", "bigint"),
    ], INV)
    after = spark.createDataFrame([
        ("t", "t", "id", "string"), ("t", "t", "patient_id", "string"),
        ("t", "t", "new_col", "string"), ("t", "t", "value", "double"),
    ], INV)
    got = {(r.old_name, r.new_name): (r.change, r.type_changed, r.breaking)
           for r in drift.schema_changes(before, after).collect()}
    assert got == {
        ("id", "id"): ("unchanged", False, False),
        ("value", "value"): ("unchanged", True, True),
        ("PatientID", "patient_id"): ("renamed", False, True),
        ("old_col", None): ("removed", False, True),
        (None, "new_col"): ("added", False, False),
    }


def test_inventory_reads_schemas_only(spark):
    df = spark.createDataFrame([], "a string, b bigint")
    rows = drift.inventory(spark, {"x": df}).collect()
    assert [tuple(r) for r in rows] == [("source", "x", "a", "string"), ("source", "x", "b", "bigint")]
