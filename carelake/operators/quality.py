"""Data-quality audits: gates, profiles, check reports and snapshot comparisons.

Every audit aggregates before it joins. Foreign keys and codes are first counted per
distinct value (a partial-aggregated shuffle, so a hot value collapses to one row per
task), and only those per-value counts are joined to the parent keys or the map.
Several distinct counts are computed as counts over already-distinct rows, never as
multiple ``count(DISTINCT ...)`` in one aggregate.

Check results share one form: ``test_name, table_name, test_subject, status,
metric_value, threshold, details`` (details is JSON text).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions.expressions import (
    compact_count,
    numeric_person_id,
    percent,
    ts_ntz,
    whole_hours_between,
)
from carelake.operators.relational import latest_per_key
from carelake.session import new_work_location
from carelake.sources.sinks import read_table, write_table

CHECK_COLUMNS = ("test_name", "table_name", "test_subject", "status", "metric_value",
                 "threshold", "details")

# Coded fields audited against the concept map: (table, column).
CODED_FIELDS = (
    ("observation", "observation_source_concept_id"),
    ("observation", "result_value_units_concept_id"),
    ("observation", "date_precision_concept_id"),
    ("medication_order", "medication_order_source_concept_id"),
    ("medication_order", "date_precision_concept_id"),
    ("patient", "gender_concept_id"),
    ("episode_of_care", "episode_type_source_concept_id"),
    ("episode_of_care", "episode_status_source_concept_id"),
)

# Foreign-key relations: (child table, column, parent table, parent key).
REFERENCE_RELATIONS = (
    ("observation", "patient_id", "patient", "id"),
    ("medication_order", "patient_id", "patient", "id"),
    ("episode_of_care", "patient_id", "patient", "id"),
    ("episode_of_care", "organisation_id_publisher", "organisation", "id"),
)

# Completeness rules: (table, column, tolerated NULL percentage). Ids tolerate none.
COMPLETENESS_RULES = (
    ("patient", "id", 0.0), ("patient", "sk_patient_id", 1.0), ("patient", "birth_year", 1.0),
    ("patient", "birth_month", 1.0), ("patient", "gender_concept_id", 1.0),
    ("observation", "id", 0.0), ("observation", "patient_id", 1.0),
    ("observation", "person_id", 1.0), ("observation", "clinical_effective_date", 1.0),
    ("observation", "observation_source_concept_id", 1.0),
    ("encounter", "id", 0.0), ("encounter", "patient_id", 1.0), ("encounter", "person_id", 1.0),
    ("encounter", "clinical_effective_date", 1.0),
    ("medication_order", "id", 0.0), ("medication_order", "patient_id", 1.0),
    ("medication_order", "person_id", 1.0), ("medication_order", "clinical_effective_date", 1.0),
    ("medication_statement", "id", 0.0), ("medication_statement", "patient_id", 1.0),
    ("medication_statement", "person_id", 1.0),
    ("medication_statement", "clinical_effective_date", 1.0),
    ("episode_of_care", "id", 0.0), ("episode_of_care", "patient_id", 1.0),
    ("episode_of_care", "person_id", 1.0), ("episode_of_care", "episode_of_care_start_date", 1.0),
    ("allergy_intolerance", "id", 0.0), ("allergy_intolerance", "patient_id", 1.0),
    ("allergy_intolerance", "clinical_effective_date", 1.0),
)


def _scalars(df: DataFrame) -> dict:
    """Collect a one-row aggregate (a handful of numbers) to the driver."""
    return df.first().asDict()


# -- gates ---------------------------------------------------------------------------

def completeness_gate(df: DataFrame, column: str, tolerance: float = 1.0,
                      keep: Sequence[str] | None = None) -> DataFrame:
    """The rows missing ``column``, but only if their share is strictly above ``tolerance``%.

    An empty input passes. The decision uses one global aggregate; the returned rows are
    a plain filter of the input, so nothing is gathered in one place.
    """
    s = _scalars(df.agg(F.count(F.lit(1)).alias("n"),
                        F.count_if(F.col(column).isNull()).alias("k")))
    failing = s["n"] > 0 and 100 * s["k"] > tolerance * s["n"]
    rows = df.filter(F.col(column).isNull())
    if keep:
        rows = rows.select(*keep)
    return rows if failing else rows.limit(0)


def _stored_once(df: DataFrame, name: str) -> DataFrame:
    """The rows written under the session's work folder, so that later uses don't recompute them."""
    return read_table(df.sparkSession, write_table(df, new_work_location(df.sparkSession, name)))


def _orphan_gate(keys: DataFrame, parent_keys: DataFrame, tolerance: float) -> DataFrame:
    """Orphan keys above the tolerance; the child is read once, to its distinct keys."""
    parents = parent_keys.select(F.col("__pk").alias("id")).distinct().withColumn("__found", F.lit(True))
    checked = _stored_once(keys.filter(F.col("id").isNotNull()).distinct().join(parents, "id", "left")
                           .select("id", F.col("__found").isNull().alias("orphan")), "checked_keys")
    s = _scalars(checked.agg(F.count(F.lit(1)).alias("k"), F.count_if("orphan").alias("o")))
    failing = s["k"] > 0 and 100 * s["o"] > tolerance * s["k"]
    out = checked.filter("orphan").select("id", F.lit(None).cast("string").alias("right_id"))
    return out if failing else out.limit(0)


def reference_gate(df: DataFrame, column: str, parent: DataFrame, field: str = "id",
                   tolerance: float = 1.0) -> DataFrame:
    """Distinct orphan keys (``id``, NULL ``right_id``) when their share of distinct
    non-NULL keys is strictly above ``tolerance``%; otherwise nothing."""
    return _orphan_gate(df.select(F.col(column).alias("id")),
                        parent.select(F.col(field).alias("__pk")), tolerance)


def mapping_gate(df: DataFrame, column: str, concept_map: DataFrame,
                 tolerance: float = 1.0) -> DataFrame:
    """Source concept ids the raw map lacks, when their share exceeds ``tolerance``%."""
    return _orphan_gate(df.select(F.col(column).alias("id")),
                        concept_map.select(F.col("source_code_id").alias("__pk")), tolerance)


# -- profiles ------------------------------------------------------------------------

def null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, NULL count and NULL percentage (4 places) for every column of every table.

    One aggregate per table computes all its columns in a single scan; the one-row
    result is unpivoted into one row per column.
    """
    parts = []
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("__rows")]
        aggs += [F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(df.columns)]
        one = df.agg(*aggs)
        cols = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"__n{i}").alias("null_count"))
                         for i, c in enumerate(df.columns)])
        parts.append(one.select(F.lit(name).alias("table_name"), F.col("__rows").alias("rows"),
                                F.inline(cols)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "column_name", "rows", "null_count",
                      percent(F.col("null_count"), F.col("rows"), 4).alias("null_pct"),
                      (F.col("null_count") == 0).alias("complete"))


def completeness_report(tables: Mapping[str, DataFrame],
                        rules: Sequence[tuple[str, str, float]] = COMPLETENESS_RULES) -> DataFrame:
    """Column-completeness checks, one row for each rule.

    PASS when NULLs are at most the rule's percentage of the rows, by the exact counts.
    Metric and threshold are shown as completeness (100 minus the value). An empty table,
    a missing table and a missing column fail, without a metric.
    """
    wanted: dict[str, list[str]] = {}
    for table, column, _ in rules:
        if table in tables and column in tables[table].columns:
            wanted.setdefault(table, []).append(column)
    rule_rows = F.array(*[F.struct(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                                   F.lit(float(tol)).alias("tol")) for t, c, tol in rules])
    checks = next(iter(tables.values())).sparkSession.range(1).select(F.inline(rule_rows))
    if wanted:
        profile = null_profile({t: tables[t].select(*cols) for t, cols in wanted.items()})
    else:
        profile = checks.select("table_name", "column_name", *[F.lit(None).cast(kind).alias(n) for n, kind in (
            ("rows", "bigint"), ("null_count", "bigint"), ("null_pct", "double"))]).limit(0)
    j = checks.join(profile, ["table_name", "column_name"], "left")
    completeness = F.round(F.lit(100.0) - F.col("null_pct"), 2)
    passed = (F.col("rows") > 0) & (100 * F.col("null_count") <= F.col("tol") * F.col("rows"))
    return j.select(
        F.lit("column_completeness").alias("test_name"),
        F.upper("table_name").alias("table_name"),
        F.col("column_name").alias("test_subject"),
        F.when(passed, F.lit("PASS")).otherwise(F.lit("FAIL")).alias("status"),
        completeness.alias("metric_value"),
        F.round(F.lit(100.0) - F.col("tol"), 2).alias("threshold"),
        F.to_json(F.struct(F.col("rows").alias("total_rows"), "null_count",
                           F.col("null_pct").alias("null_percentage"),
                           completeness.alias("completeness_percentage"),
                           F.col("tol").alias("threshold_null_pct"),
                           F.when(F.col("rows").isNull(), F.lit("no such column")).alias("problem"))).alias("details"))


# -- foreign keys ----------------------------------------------------------------------

def orphan_counts(child: DataFrame, column: str, parent: DataFrame, key: str = "id") -> DataFrame:
    """One row: distinct keys, rows with a key, and both counts for orphans.

    The child is first counted per key value, so a hot key is one row after the
    map-side combine; only those counts meet the parent's distinct keys.
    """
    per_key = (child.filter(F.col(column).isNotNull())
               .groupBy(F.col(column).alias("__fk")).agg(F.count(F.lit(1)).alias("__n")))
    parents = parent.select(F.col(key).alias("__fk")).distinct().withColumn("__found", F.lit(True))
    j = per_key.join(parents, "__fk", "left")
    orphan = F.col("__found").isNull()
    return j.agg(F.count(F.lit(1)).alias("distinct_fk"),
                 F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("rows_with_fk"),
                 F.count_if(orphan).alias("orphaned_fk"),
                 F.coalesce(F.sum(F.when(orphan, F.col("__n"))), F.lit(0)).cast("bigint")
                 .alias("orphaned_rows"))


def reference_report(tables: Mapping[str, DataFrame],
                     relations: Sequence[tuple[str, str, str, str]] = REFERENCE_RELATIONS) -> DataFrame:
    """Referential-integrity checks: PASS only without orphans; relations without keys
    are left out."""
    parts = []
    for child, column, parent, key in relations:
        c = orphan_counts(tables[child], column, tables[parent], key)
        integrity = percent(F.col("distinct_fk") - F.col("orphaned_fk"), F.col("distinct_fk"))
        parts.append(c.filter(F.col("rows_with_fk") > 0).select(
            F.lit("referential_integrity").alias("test_name"),
            F.lit(child.upper()).alias("table_name"),
            F.lit(f"{column} → {parent.upper()}").alias("test_subject"),
            F.when(F.col("orphaned_fk") == 0, F.lit("PASS")).otherwise(F.lit("FAIL")).alias("status"),
            integrity.alias("metric_value"),
            F.lit(100.0).alias("threshold"),
            F.to_json(F.struct(F.col("distinct_fk").alias("total_distinct_fk"),
                               F.col("rows_with_fk").alias("total_rows_with_fk"),
                               "orphaned_fk", "orphaned_rows",
                               integrity.alias("integrity_percentage"))).alias("details")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def discover_relations(tables: Mapping[str, DataFrame]) -> list[tuple[str, str, str, str]]:
    """Relations implied by names: a column ``X_id`` where ``X`` is another table with ``id``."""
    with_id = {n for n, df in tables.items() if "id" in df.columns}
    rels = []
    for child, df in tables.items():
        for col in df.columns:
            if col.endswith("_id"):
                stem = col[:-3]
                if stem in with_id and stem != child:
                    rels.append((child, col, stem, "id"))
    return rels


def discovered_reference_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Audit every name-implied relation: orphan counts, share and a status."""
    parts = []
    for child, column, parent, key in discover_relations(tables):
        c = orphan_counts(tables[child], column, tables[parent], key)
        pct = percent(F.col("orphaned_fk"), F.col("distinct_fk"))
        parts.append(c.select(
            F.lit(child).alias("child_table"), F.lit(column).alias("fk_column"),
            F.lit(parent).alias("parent_table"), "distinct_fk", "orphaned_fk", "rows_with_fk",
            "orphaned_rows", pct.alias("orphan_pct"),
            F.when(F.col("orphaned_fk") == 0, F.lit("valid"))
             .when(F.col("orphaned_fk") * 100 < F.col("distinct_fk"), F.lit("minor"))
             .otherwise(F.lit("broken")).alias("status")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- concept mapping -------------------------------------------------------------------

def code_counts(tables: Mapping[str, DataFrame],
                fields: Sequence[tuple[str, str]] = CODED_FIELDS) -> DataFrame:
    """Rows per (table, column, concept id) for the coded fields, one scan per table."""
    by_table: dict[str, list[str]] = {}
    for t, c in fields:
        by_table.setdefault(t, []).append(c)
    parts = []
    for t, cols in by_table.items():
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("concept_id"))
                          for c in cols])
        parts.append(tables[t].select(F.inline(pairs))
                     .filter(F.col("concept_id").isNotNull())
                     .groupBy("column_name", "concept_id").agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(t).alias("table_name"), "column_name", "concept_id", "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def mapping_report(tables: Mapping[str, DataFrame], concept_map: DataFrame,
                   fields: Sequence[tuple[str, str]] = CODED_FIELDS) -> DataFrame:
    """Concept-mapping checks: any concept absent from the raw map fails."""
    counts = code_counts(tables, fields)
    mapped = (concept_map.select(F.col("source_code_id").alias("concept_id")).distinct()
              .withColumn("__mapped", F.lit(True)))
    unmapped = F.col("__mapped").isNull()
    per_field = (counts.join(mapped, "concept_id", "left")
                 .groupBy("table_name", "column_name")
                 .agg(F.count(F.lit(1)).alias("total_concepts"),
                      F.sum("rows").cast("bigint").alias("total_rows"),
                      F.count_if(unmapped).alias("unmapped_concepts"),
                      F.coalesce(F.sum(F.when(unmapped, F.col("rows"))), F.lit(0)).cast("bigint")
                      .alias("unmapped_rows")))
    all_fields = counts.sparkSession.createDataFrame(list(fields), "table_name string, column_name string")
    j = all_fields.join(per_field, ["table_name", "column_name"], "left").na.fill(
        0, ["total_concepts", "total_rows", "unmapped_concepts", "unmapped_rows"])
    metric = F.coalesce(percent(F.col("total_concepts") - F.col("unmapped_concepts"),
                                F.col("total_concepts")), F.lit(100.0))
    return j.select(
        F.lit("concept_mapping").alias("test_name"),
        F.upper("table_name").alias("table_name"),
        F.col("column_name").alias("test_subject"),
        F.when(F.col("unmapped_concepts") == 0, F.lit("PASS")).otherwise(F.lit("FAIL")).alias("status"),
        metric.alias("metric_value"),
        F.lit(100.0).alias("threshold"),
        F.to_json(F.struct("total_concepts", "total_rows", "unmapped_concepts",
                           "unmapped_rows")).alias("details"))


def mapping_chain(tables: Mapping[str, DataFrame], concept_map: DataFrame, concepts: DataFrame,
                  fields: Sequence[tuple[str, str]] = CODED_FIELDS) -> DataFrame:
    """Per-concept counts joined through the raw map to the target concept.

    One row per (field, concept id, matching map row) with flags for each failure;
    a concept with two map rows appears twice, so row counts sum over map rows.
    """
    counts = code_counts(tables, fields)
    cm = concept_map.select(F.col("source_code_id").alias("concept_id"),
                            F.col("target_code_id").alias("__target"), F.lit(True).alias("__m"))
    c = concepts.select(F.col("id").alias("__target"), F.lit(True).alias("__c"),
                        F.col("code").alias("__code"), F.col("display").alias("__display"),
                        F.col("system").alias("__system"))
    return (counts.join(cm, "concept_id", "left").join(c, "__target", "left")
            .select("table_name", "column_name", "concept_id", "rows",
                    F.col("__m").isNull().alias("no_mapping"),
                    (F.col("__m").isNotNull() & F.col("__c").isNull()).alias("no_target"),
                    (F.col("__c").isNotNull() & F.col("__code").isNull()).alias("null_code"),
                    (F.col("__c").isNotNull() & F.col("__display").isNull()).alias("null_display"),
                    F.col("__code").alias("target_code"), F.col("__system").alias("target_system")))


CHAIN_KINDS = ("no_mapping", "no_target", "null_code", "null_display")


def mapping_chain_audit(tables: Mapping[str, DataFrame], concept_map: DataFrame,
                        concepts: DataFrame,
                        fields: Sequence[tuple[str, str]] = CODED_FIELDS) -> DataFrame:
    """Per coded field: concepts and rows with no mapping, no target, NULL code or label.

    The first three are failures and the last a warning.
    """
    chain = mapping_chain(tables, concept_map, concepts, fields)
    per_concept = chain.groupBy("table_name", "column_name", "concept_id").agg(
        F.sum("rows").alias("rows"),
        *[F.max(k).alias(k) for k in CHAIN_KINDS],
        *[F.sum(F.when(F.col(k), F.col("rows")).otherwise(0)).alias(k + "_rows") for k in CHAIN_KINDS])
    aggs = [F.count(F.lit(1)).alias("total_concepts"), F.sum("rows").cast("bigint").alias("total_rows")]
    for k in CHAIN_KINDS:
        aggs += [F.count_if(F.col(k)).alias(k + "_concepts"),
                 F.sum(k + "_rows").cast("bigint").alias(k + "_rows")]
    per_field = per_concept.groupBy("table_name", "column_name").agg(*aggs)
    failed = (F.col("no_mapping_concepts") + F.col("no_target_concepts") + F.col("null_code_concepts")) > 0
    return per_field.withColumn(
        "status", F.when(failed, F.lit("FAIL"))
        .when(F.col("null_display_concepts") > 0, F.lit("WARNING")).otherwise(F.lit("PASS")))


def mapping_chain_summary(audit: DataFrame) -> DataFrame:
    """Fields failed, warned and clean, totals, overall failure rate and verdict."""
    failing = F.col("no_mapping_concepts") + F.col("no_target_concepts") + F.col("null_code_concepts")
    s = audit.agg(
        F.count(F.lit(1)).alias("fields"),
        F.count_if(F.col("status") == "FAIL").alias("failed_fields"),
        F.count_if(F.col("status") == "WARNING").alias("warning_fields"),
        F.count_if(F.col("status") == "PASS").alias("clean_fields"),
        F.coalesce(F.sum("total_concepts"), F.lit(0)).cast("bigint").alias("total_concepts"),
        F.coalesce(F.sum("total_rows"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.coalesce(F.sum(failing), F.lit(0)).cast("bigint").alias("failing_concepts"))
    return s.select("*",
                    percent(F.col("failing_concepts"), F.col("total_concepts")).alias("failure_rate_pct"),
                    F.when(F.col("failed_fields") > 0, F.lit("FAIL"))
                     .when(F.col("warning_fields") > 0, F.lit("WARN"))
                     .otherwise(F.lit("PASS")).alias("verdict"))


FAILURE_KINDS = (("missing_mapping", "no_mapping"), ("missing_target", "no_target"),
                 ("null_code", "null_code"), ("null_display", "null_display"))


def mapping_failures(tables: Mapping[str, DataFrame], concept_map: DataFrame, concepts: DataFrame,
                     fields: Sequence[tuple[str, str]] = CODED_FIELDS) -> DataFrame:
    """Concepts needing terminology repair, by kind, with the rows that use them.

    NULL-label rows carry the target code and system; NULL-code rows the system only.
    """
    no_text = F.lit(None).cast("string")
    kinds = F.array(*[F.when(F.col(flag), F.struct(
        F.lit(kind).alias("kind"),
        (F.col("target_code") if kind == "null_display" else no_text).alias("code"),
        (F.col("target_system") if kind in ("null_display", "null_code") else no_text).alias("system")))
        for kind, flag in FAILURE_KINDS])
    return (mapping_chain(tables, concept_map, concepts, fields)
            .select("table_name", "column_name", "concept_id", "rows", F.explode(kinds).alias("failure"))
            .filter(F.col("failure").isNotNull())
            .groupBy("failure.kind", "table_name", "column_name", "concept_id",
                     F.col("failure.code").alias("target_code"), F.col("failure.system").alias("target_system"))
            .agg(F.sum("rows").cast("bigint").alias("rows"))
            .select("kind", "table_name", "column_name", "concept_id", "rows", "target_code", "target_system"))


# -- freshness and loads -----------------------------------------------------------------

def freshness_report(tables: Mapping[str, DataFrame], as_of: dt.date, days: int = 5,
                     pass_pct: float = 90.0, owner: str = "record_owner_organisation_code",
                     time: str = "date_recorded") -> DataFrame:
    """Per table: share of practices whose newest non-future record is at most ``days`` old."""
    cut = ts_ntz(as_of)
    parts = []
    for name, df in tables.items():
        newest = (df.filter(F.col(owner).isNotNull() & (F.col(time) <= cut))
                  .groupBy(owner).agg(F.max(time).alias("__newest")))
        aged = newest.select(F.datediff(F.lit(str(as_of)).cast("date"),
                                        F.to_date("__newest")).alias("age"))
        s = aged.agg(F.count(F.lit(1)).alias("total_practices"),
                     F.count_if(F.col("age") <= days).alias("fresh_practices"),
                     F.max("age").alias("oldest_days"))
        metric = percent(F.col("fresh_practices"), F.col("total_practices"))
        parts.append(s.select(
            F.lit("data_freshness").alias("test_name"), F.lit(name.upper()).alias("table_name"),
            F.lit(time).alias("test_subject"),
            F.when(metric >= F.lit(pass_pct), F.lit("PASS")).otherwise(F.lit("FAIL")).alias("status"),
            metric.alias("metric_value"), F.lit(float(pass_pct)).alias("threshold"),
            F.to_json(F.struct("total_practices", "fresh_practices",
                               (F.col("total_practices") - F.col("fresh_practices")).alias("stale_practices"),
                               "oldest_days", F.lit(days).alias("max_days_old"))).alias("details")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def latest_load_times(tables: Mapping[str, DataFrame], time: str = "lds_start_date_time") -> DataFrame:
    """Newest load time and row count of each table that has a load-time column."""
    parts = [df.agg(F.max(time).alias("latest_load"), F.count(F.lit(1)).alias("rows"))
             .select(F.lit(n).alias("table_name"), "latest_load", "rows")
             for n, df in tables.items() if time in df.columns]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def recent_loads(tables: Mapping[str, DataFrame], as_of: dt.datetime, days: int = 30,
                 time: str = "lds_start_date_time", key: str = "id") -> DataFrame:
    """Rows loaded in the ``days`` before ``as_of`` per table: count, distinct ids,
    newest load and whole hours since it."""
    end = ts_ntz(as_of)
    start = end - F.expr(f"INTERVAL {int(days)} DAYS")
    parts = []
    for n, df in tables.items():
        recent = df.filter((F.col(time) >= start) & (F.col(time) < end))
        ids = recent.select(key).distinct().agg(F.count(F.lit(1)).alias("distinct_ids"))
        agg = recent.agg(F.count(F.lit(1)).alias("loaded_rows"), F.max(time).alias("last_load"))
        both = agg.unionByName(ids, allowMissingColumns=True).agg(
            F.max("loaded_rows").alias("loaded_rows"), F.max("distinct_ids").alias("distinct_ids"),
            F.max("last_load").alias("last_load"))
        parts.append(both.select(F.lit(n).alias("table_name"), "loaded_rows", "distinct_ids",
                                 "last_load",
                                 whole_hours_between("last_load", end).alias("hours_since")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- person keys -----------------------------------------------------------------------------

def collision_report(person_ids: DataFrame, column: str = "person_id", examples: int = 10) -> DataFrame:
    """PASS when distinct person ids give as many distinct numeric keys.

    Texts are made distinct and keyed once, in a pass over the sources stored under the
    session's work folder (one row per person, far smaller than the event tables it is
    read from). Keys are counted without gathering texts; only the ``examples`` smallest
    colliding keys (a bounded top-k) have their texts collected, so no task holds more
    than those groups however the hash behaves.
    """
    texts = person_ids.select(F.col(column).alias("uuid")).filter(F.col("uuid").isNotNull()).distinct()
    keyed = _stored_once(texts.withColumn("key", numeric_person_id("uuid")), "person_keys")
    counts = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("distinct_uuids"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.min("key").alias("min_key"), F.max("key").alias("max_key"),
        F.sort_array(F.collect_set(F.length(F.col("key").cast("string")))).alias("key_lengths"))
    shown = counts.filter(F.col("n") > 1).select("key").orderBy("key").limit(examples)
    listed = (keyed.join(F.broadcast(shown), "key")
              .groupBy("key").agg(F.sort_array(F.collect_list("uuid")).alias("uuids"))
              .agg(F.sort_array(F.collect_list(F.struct("key", "uuids"))).alias("collisions")))
    s = (totals.unionByName(listed, allowMissingColumns=True)
         .agg(*[F.first(c, ignorenulls=True).alias(c) for c in totals.columns + ["collisions"]]))
    collisions = F.col("distinct_uuids") - F.col("distinct_keys")
    return s.select(
        F.lit("numeric_person_id_uniqueness").alias("test_name"),
        F.lit("person_id").alias("test_subject"),
        F.when(collisions == 0, F.lit("PASS")).otherwise(F.lit("FAIL")).alias("status"),
        collisions.alias("collisions_found"),
        F.to_json(F.struct("distinct_uuids", "distinct_keys", "min_key", "max_key", "key_lengths",
                           "collisions")).alias("details"))


# -- summaries and snapshots -------------------------------------------------------------------

def check_summary(results: DataFrame) -> DataFrame:
    """PASS, FAIL and WARN counts per suite and overall (``ALL``), with a verdict."""
    def counts(df: DataFrame) -> list[Column]:
        return [F.count(F.lit(1)).alias("checks"),
                F.count_if(F.col("status") == "PASS").alias("passed"),
                F.count_if(F.col("status") == "FAIL").alias("failed"),
                F.count_if(F.col("status").isin("WARN", "WARNING")).alias("warned")]
    per = results.groupBy(F.col("test_name").alias("suite")).agg(*counts(results))
    overall = results.agg(*counts(results)).select(F.lit("ALL").alias("suite"), "*")
    out = per.unionByName(overall)
    return out.withColumn("verdict", F.when(F.col("failed") > 0, F.lit("FAIL"))
                          .when(F.col("warned") > 0, F.lit("WARN")).otherwise(F.lit("PASS")))


def row_count_matrix(snapshots: Mapping[str, Mapping[str, DataFrame]]) -> DataFrame:
    """Table-by-snapshot matrix of row counts and compact counts; ``*_backup`` tables skipped.

    ``snapshots`` maps a snapshot name to its tables. Output columns are
    ``rows_<snapshot>`` and ``<snapshot>_compact`` for each snapshot, in the order given.
    """
    names = list(snapshots)
    long = []
    for snap, tables in snapshots.items():
        for t, df in tables.items():
            if t.endswith("_backup"):
                continue
            long.append(df.agg(F.count(F.lit(1)).alias("rows"))
                        .select(F.lit(t).alias("table_name"), F.lit(snap).alias("snapshot"), "rows"))
    out = long[0]
    for p in long[1:]:
        out = out.unionByName(p)
    wide = out.groupBy("table_name").pivot("snapshot", names).agg(F.first("rows"))
    return wide.select("table_name",
                       *[F.col(s).cast("bigint").alias(f"rows_{s}") for s in names],
                       *[compact_count(F.col(s)).alias(f"{s}_compact") for s in names])


def record_presence(old: Mapping[str, DataFrame], new: Mapping[str, DataFrame],
                    key: str = "lds_record_id") -> DataFrame:
    """Per table in both snapshots, each record id and which snapshot has it (``in_old``, ``in_new``)."""
    rows = [df.select(F.lit(t).alias("table_name"), F.col(key).alias("rid"),
                      F.lit(side is old).alias("in_old"), F.lit(side is new).alias("in_new"))
            for side in (old, new) for t, df in side.items() if t in old and t in new]
    return _present(reduce(DataFrame.unionByName, rows))


def presence_before(tables: Mapping[str, DataFrame], cutoff: dt.datetime, key: str = "lds_record_id",
                    time: str = "lds_start_date_time") -> DataFrame:
    """``record_presence`` of the rows loaded before ``cutoff`` against all, in one scan per table."""
    early = F.coalesce(F.col(time) < ts_ntz(cutoff), F.lit(False))
    return _present(reduce(DataFrame.unionByName, [
        df.select(F.lit(t).alias("table_name"), F.col(key).alias("rid"), early.alias("in_old"),
                  F.lit(True).alias("in_new")) for t, df in tables.items()]))


def _present(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("rid").isNotNull()).groupBy("table_name", "rid").agg(
        F.max("in_old").alias("in_old"), F.max("in_new").alias("in_new"))


def missing_records(presence: DataFrame, key: str = "lds_record_id", n: int = 100,
                    old_name: str = "previous", new_name: str = "current") -> DataFrame:
    """Per table and direction, record ids one snapshot has and the other lacks.

    The ``n`` smallest ids are listed per table and direction (a top-n report), with
    the full count before the cut. The top-n is planned as a group limit applied on
    each task before the shuffle, so a table with many missing ids never gathers them.
    """
    missing = _stored_once(presence.filter("in_old != in_new").select(
        "table_name", F.when(F.col("in_new"), f"missing_in_{old_name}").otherwise(f"missing_in_{new_name}")
        .alias("direction"), "rid"), "missing_records")
    totals = missing.groupBy("table_name", "direction").agg(F.count(F.lit(1)).alias("missing_total"))
    top = sample_per_table(missing, ["table_name", "direction"], [F.col("rid").asc()], n)
    return top.join(totals, ["table_name", "direction"]).select(
        "table_name", "direction", F.col("rid").alias(key), "missing_total")


def sample_per_table(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int) -> DataFrame:
    """At most ``n`` example rows per group of ``keys`` (such as table and direction),
    the first under ``order``; a per-group top-n, so no group is gathered in one task."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") <= n).drop("__rn")


def snapshot_before(tables: Mapping[str, DataFrame], cutoff: dt.datetime,
                    time: str = "lds_start_date_time") -> dict[str, DataFrame]:
    """The rows of each table loaded strictly before ``cutoff``."""
    return {t: df.filter(F.col(time) < ts_ntz(cutoff)) for t, df in tables.items()}


# -- small audits ------------------------------------------------------------------------

def duplicate_practice_codes(dictionary: DataFrame) -> DataFrame:
    """Practice codes listed more than once, with their names joined in order."""
    from carelake.operators.relational import duplicate_groups

    return duplicate_groups(dictionary, "practice_code", "practice_name")


def latest_patient_version(patients: DataFrame) -> DataFrame:
    """The newest loaded row per patient id (NULL times last, then larger record id)."""
    return latest_per_key(patients, ["id"], [F.col("lds_start_date_time").desc_nulls_last(),
                                             F.col("lds_record_id").desc_nulls_last()])
