"""Builds over lasting tables, exact completeness and part files that differ."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from carelake.operators import quality
from carelake.plans import stable
from carelake.sources.reader import SchemaMismatch, check_parts


def test_a_build_finds_the_tables_of_the_last_one(spark, data_root, scratch):
    log = {(r.run, r.table_name): r for r in
           stable.successive_builds(spark, f"{data_root}/sf0.001", scratch).collect()}
    assert len(log) == 12
    for name in stable.BUILT_TABLES:
        assert log[1, name].updated == 0 and log[1, name].inserted == log[1, name].total_rows
        for run in (2, 3, 4):
            assert log[run, name].total_rows == log[run - 1, name].total_rows + log[run, name].inserted
    full = {r.table_name: r["rows"] for r in stable.full_refresh_stable(spark, f"{data_root}/sf0.001").collect()}
    assert {n: log[4, n].total_rows for n in stable.BUILT_TABLES} == {n: full[n] for n in stable.BUILT_TABLES}
    assert stable.LastingTables(spark, scratch).location("patient")


def test_the_load_time_filter_reaches_the_scan(spark, data_root):
    src = stable.SourceTables(spark, f"{data_root}/sf0.001")
    feed = stable.inc.changes_since(src.observation, stable.SPLIT_AT)
    plan = feed._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(lds_start_date_time" in plan


def test_one_missing_id_in_three_million_fails(spark):
    rows = spark.range(3_000_000).select(F.when(F.col("id") > 0, F.col("id")).alias("id"))
    report = quality.completeness_report({"patient": rows}, [("patient", "id", 0.0), ("patient", "gone", 1.0),
                                                            ("encounter", "id", 0.0)])
    assert [r.status for r in report.collect()] == ["FAIL"] * 3
    assert quality.completeness_report({"patient": rows.where("id > 0")}, [("patient", "id", 0.0)]).first().status == "PASS"


def test_every_part_file_must_have_the_declared_columns(spark, scratch):
    whole = spark.createDataFrame([("a", 1)], "code string, size long")
    whole.write.parquet(f"{scratch}/t")
    whole.write.mode("append").parquet(f"{scratch}/t")
    check_parts(spark.read.schema(whole.schema).parquet(f"{scratch}/t"), whole.schema, "t")
    whole.drop("size").write.mode("append").parquet(f"{scratch}/t")
    with pytest.raises(SchemaMismatch, match="size is missing"):
        check_parts(spark.read.schema(whole.schema).parquet(f"{scratch}/t"), whole.schema, "t")
