"""Data-quality jobs over a folder of source tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators import quality as q
from carelake.operators import snapshots
from carelake.operators import value_references as references
from carelake.operators.relational import stack_tagged
from carelake.session import new_work_location
from carelake.sources.reader import SourceTables, scan_sources_typed as _scan_sources_typed
from carelake.sources.schemas import (
    DECLARED_TABLES, GROWING_TABLES, SOURCE_TABLES, declared_columns, declared_schema)
from carelake.sources.sinks import export_csv, read_table, write_table

AS_OF = dt.date(2025, 11, 4)
SNAPSHOT_CUTOFF = dt.datetime(2025, 6, 1)
GATE_COLUMNS = ("id", "lds_record_id", "observation_source_concept_id", "lds_start_date_time")


def _src(spark: SparkSession, source_dir: str) -> SourceTables:
    return SourceTables(spark, source_dir)


def completeness_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Observations missing their main code, if more than 1% of rows miss it."""
    return q.completeness_gate(_src(spark, source_dir).observation, "observation_source_concept_id",
                               1.0, keep=GATE_COLUMNS)


def reference_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Observation patient ids absent from patients, if more than 1% of distinct ids."""
    src = _src(spark, source_dir)
    return q.reference_gate(src.observation, "patient_id", src.patient, "id", 1.0)


def mapping_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Observation codes absent from the raw concept map, if more than 1% of distinct codes."""
    src = _src(spark, source_dir)
    return q.mapping_gate(src.observation, "observation_source_concept_id", src.concept_map, 1.0)


def null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.null_profile(_src(spark, source_dir).tables())


def completeness_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.completeness_report(_src(spark, source_dir).tables(GROWING_TABLES))


def reference_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.reference_report(_src(spark, source_dir).tables())


def discovered_reference_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.discovered_reference_audit(_src(spark, source_dir).tables())


def mapping_report(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _src(spark, source_dir)
    return q.mapping_report(src.tables(), src.concept_map)


def mapping_chain_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _src(spark, source_dir)
    return q.mapping_chain_audit(src.tables(), src.concept_map, src.concept)


def mapping_chain_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.mapping_chain_summary(mapping_chain_audit(spark, source_dir))


def mapping_failures(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Concepts needing repair; each kind is also written as a sorted CSV (none when empty)."""
    src = _src(spark, source_dir)
    target = target or new_work_location(spark, "mapping_failures")
    failures = read_table(spark, write_table(q.mapping_failures(src.tables(), src.concept_map, src.concept),
                                             new_work_location(spark, "failures")))
    order = [F.col("table_name"), F.col("rows").desc(), F.col("column_name"), F.col("concept_id")]
    for kind, _ in q.FAILURE_KINDS:
        export_csv(failures.filter(F.col("kind") == kind), f"{target}/{kind}",
                   ["table_name", "column_name", "concept_id", "target_code", "target_system", "rows"],
                   order)
    return failures


def freshness_report(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return q.freshness_report(_src(spark, source_dir).tables(("observation", "medication_order")), as_of)


def latest_load_times(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.latest_load_times(_src(spark, source_dir).tables())


def recent_loads(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return q.recent_loads(_src(spark, source_dir).tables(GROWING_TABLES),
                          dt.datetime(as_of.year, as_of.month, as_of.day))


def collision_report(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _src(spark, source_dir)
    ids = src.observation.select("person_id").unionByName(src.episode_of_care.select("person_id"))
    return q.collision_report(ids)


def check_summary_of(src: SourceTables, as_of: dt.date = AS_OF) -> DataFrame:
    """Tally of the referential, mapping and freshness suites over loaded sources."""
    results = (q.reference_report(src.tables())
               .unionByName(q.mapping_report(src.tables(), src.concept_map))
               .unionByName(q.freshness_report(src.tables(("observation", "medication_order")),
                                               as_of)))
    return q.check_summary(results)


def check_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tally of the referential, mapping and freshness suites; errors propagate."""
    return check_summary_of(_src(spark, source_dir))


def row_count_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    current = _src(spark, source_dir).tables(GROWING_TABLES)
    previous = q.snapshot_before(current, SNAPSHOT_CUTOFF)
    return q.row_count_matrix({"previous": previous, "current": current})


def snapshot_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records that were added, removed or changed since the earlier snapshot of each table."""
    changes = {}
    for name, now in _src(spark, source_dir).tables(GROWING_TABLES).items():
        before = q.snapshot_before({name: now}, SNAPSHOT_CUTOFF)[name]
        differing = read_table(spark, write_table(snapshots.differing_buckets(before, now),
                                                  new_work_location(spark, f"differing/{name}")))
        changes[name] = snapshots.snapshot_changes(before, now, differing)
    return stack_tagged(changes)


def value_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns of any table whose values nearly all occur in another column."""
    tables = _src(spark, source_dir).tables(DECLARED_TABLES)
    shared = write_table(references.shared_values(tables), new_work_location(spark, "shared-values"))
    return references.value_references(read_table(spark, shared))


def missing_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Record ids loaded since the earlier snapshot."""
    return q.missing_records(q.presence_before(_src(spark, source_dir).tables(GROWING_TABLES), SNAPSHOT_CUTOFF))


def duplicate_practice_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.duplicate_practice_codes(_src(spark, source_dir).practice_dictionary)


def latest_patient_version(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.latest_patient_version(_src(spark, source_dir).patient)


def scan_sources_typed(spark: SparkSession, source_dir: str) -> DataFrame:
    return _scan_sources_typed(spark, source_dir)


# -- reference SQL (DuckDB) ---------------------------------------------------------

def _pct(num: str, den: str, digits: int = 2) -> str:
    f = 2 * 100 * 10 ** digits
    return (f"(CASE WHEN ({den}) <> 0 THEN sign(({num})::HUGEINT) * sign(({den})::HUGEINT) * "
            f"(({f} * abs(({num})::HUGEINT) + abs(({den})::HUGEINT)) // (2 * abs(({den})::HUGEINT)))"
            f" / {10 ** digits}.0 END)::DOUBLE")


COMPLETENESS_GATE_SQL = """SELECT id, lds_record_id, observation_source_concept_id, lds_start_date_time
FROM observation
WHERE observation_source_concept_id IS NULL
  AND (SELECT COUNT(*) > 0 AND 100 * COUNT(*) FILTER (WHERE observation_source_concept_id IS NULL) > 1.0 * COUNT(*)
       FROM observation)"""

_GATE_SQL = """WITH k AS (SELECT DISTINCT {col} AS id FROM {child} WHERE {col} IS NOT NULL),
o AS (SELECT id FROM k WHERE id NOT IN (SELECT {key} FROM {parent} WHERE {key} IS NOT NULL))
SELECT id, NULL::VARCHAR AS right_id FROM o
WHERE (SELECT COUNT(*) FROM k) > 0 AND 100 * (SELECT COUNT(*) FROM o) > 1.0 * (SELECT COUNT(*) FROM k)"""

REFERENCE_GATE_SQL = _GATE_SQL.format(col="patient_id", child="observation", key="id", parent="patient")
MAPPING_GATE_SQL = _GATE_SQL.format(col="observation_source_concept_id", child="observation",
                                    key="source_code_id", parent="concept_map")

NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, c AS column_name, n AS rows, k AS null_count,
       {_pct('k', 'n', 4)} AS null_pct, k = 0 AS complete
FROM (SELECT COUNT(*)::BIGINT AS n, {', '.join(f"COUNT(*) FILTER (WHERE {f.name} IS NULL)::BIGINT AS k_{i}" for i, f in enumerate(declared_schema(t).fields))} FROM {t})
     CROSS JOIN LATERAL (VALUES {', '.join(f"('{f.name}', k_{i})" for i, f in enumerate(declared_schema(t).fields))}) v(c, k)"""
    for t in SOURCE_TABLES)

_RELATION_SQL = """SELECT 'referential_integrity' AS test_name, '{child_u}' AS table_name,
       '{col} → {parent_u}' AS test_subject,
       CASE WHEN orphaned_fk = 0 THEN 'PASS' ELSE 'FAIL' END AS status,
       {pct} AS metric_value, 100.0 AS threshold,
       json_object('total_distinct_fk', distinct_fk, 'total_rows_with_fk', rows_with_fk,
                   'orphaned_fk', orphaned_fk, 'orphaned_rows', orphaned_rows,
                   'integrity_percentage', {pct})::VARCHAR AS details
FROM (SELECT COUNT(*)::BIGINT AS distinct_fk, SUM(n)::BIGINT AS rows_with_fk,
             COUNT(*) FILTER (WHERE p IS NULL)::BIGINT AS orphaned_fk,
             COALESCE(SUM(n) FILTER (WHERE p IS NULL), 0)::BIGINT AS orphaned_rows
      FROM (SELECT {col} AS fk, COUNT(*) AS n FROM {child} WHERE {col} IS NOT NULL GROUP BY 1) c
      LEFT JOIN (SELECT DISTINCT {key} AS p FROM {parent}) pk ON c.fk = pk.p)
WHERE rows_with_fk > 0"""

REFERENCE_REPORT_SQL = "SELECT test_name, table_name, test_subject, status, metric_value, threshold, details FROM (" + \
    "\nUNION ALL\n".join(
        _RELATION_SQL.format(child=c, child_u=c.upper(), col=col, parent=p, parent_u=p.upper(), key=k,
                             pct=_pct("distinct_fk - orphaned_fk", "distinct_fk"))
        for c, col, p, k in q.REFERENCE_RELATIONS) + ")"

_KEYED_TABLES = [t for t in SOURCE_TABLES if "id" in declared_schema(t).names]
_NAMED_RELATIONS = [(child, f.name, f.name[:-3]) for child in SOURCE_TABLES
                    for f in declared_schema(child).fields
                    if f.name.endswith("_id") and f.name[:-3] in _KEYED_TABLES
                    and f.name[:-3] != child]

DISCOVERED_REFERENCE_AUDIT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS child_table, '{col}' AS fk_column, '{p}' AS parent_table,
       distinct_fk, orphaned_fk, rows_with_fk, orphaned_rows,
       {_pct('orphaned_fk', 'distinct_fk')} AS orphan_pct,
       CASE WHEN orphaned_fk = 0 THEN 'valid' WHEN 100 * orphaned_fk < distinct_fk THEN 'minor'
            ELSE 'broken' END AS status
FROM (SELECT COUNT(*)::BIGINT AS distinct_fk, COALESCE(SUM(n), 0)::BIGINT AS rows_with_fk,
             COUNT(*) FILTER (WHERE pk.p IS NULL)::BIGINT AS orphaned_fk,
             COALESCE(SUM(n) FILTER (WHERE pk.p IS NULL), 0)::BIGINT AS orphaned_rows
      FROM (SELECT {col} AS fk, COUNT(*) AS n FROM {c} WHERE {col} IS NOT NULL GROUP BY 1) ch
      LEFT JOIN (SELECT DISTINCT id AS p FROM {p}) pk ON ch.fk = pk.p)"""
    for c, col, p in _NAMED_RELATIONS)

_CODE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS concept_id, COUNT(*) AS rows "
    f"FROM {t} WHERE {c} IS NOT NULL GROUP BY {c}" for t, c in q.CODED_FIELDS)

_FIELDS_SQL = "VALUES " + ", ".join(f"('{t}', '{c}')" for t, c in q.CODED_FIELDS)

MAPPING_REPORT_SQL = f"""WITH cc AS ({_CODE_COUNTS_SQL}),
f AS (SELECT f.table_name, f.column_name,
             COUNT(cc.concept_id)::BIGINT AS total_concepts,
             COALESCE(SUM(cc.rows), 0)::BIGINT AS total_rows,
             COUNT(cc.concept_id) FILTER (WHERE cc.concept_id NOT IN (SELECT source_code_id FROM concept_map))::BIGINT AS unmapped_concepts,
             COALESCE(SUM(cc.rows) FILTER (WHERE cc.concept_id NOT IN (SELECT source_code_id FROM concept_map)), 0)::BIGINT AS unmapped_rows
      FROM ({_FIELDS_SQL}) f(table_name, column_name)
      LEFT JOIN cc ON cc.table_name = f.table_name AND cc.column_name = f.column_name
      GROUP BY 1, 2)
SELECT 'concept_mapping' AS test_name, upper(table_name) AS table_name, column_name AS test_subject,
       CASE WHEN unmapped_concepts = 0 THEN 'PASS' ELSE 'FAIL' END AS status,
       COALESCE({_pct('total_concepts - unmapped_concepts', 'total_concepts')}, 100.0) AS metric_value,
       100.0 AS threshold,
       json_object('total_concepts', total_concepts, 'total_rows', total_rows,
                   'unmapped_concepts', unmapped_concepts, 'unmapped_rows', unmapped_rows)::VARCHAR AS details
FROM f"""

MAPPING_CHAIN_AUDIT_SQL = f"""WITH cc AS ({_CODE_COUNTS_SQL}),
j AS (SELECT cc.*, cm.source_code_id IS NULL AS no_mapping,
             cm.source_code_id IS NOT NULL AND c.id IS NULL AS no_target,
             c.id IS NOT NULL AND c.code IS NULL AS null_code,
             c.id IS NOT NULL AND c.display IS NULL AS null_display
      FROM cc LEFT JOIN concept_map cm ON cm.source_code_id = cc.concept_id
              LEFT JOIN concept c ON c.id = cm.target_code_id),
a AS (SELECT table_name, column_name,
             COUNT(DISTINCT concept_id)::BIGINT AS total_concepts, SUM(rows)::BIGINT AS total_rows,
             COUNT(DISTINCT concept_id) FILTER (WHERE no_mapping)::BIGINT AS no_mapping_concepts,
             COALESCE(SUM(rows) FILTER (WHERE no_mapping), 0)::BIGINT AS no_mapping_rows,
             COUNT(DISTINCT concept_id) FILTER (WHERE no_target)::BIGINT AS no_target_concepts,
             COALESCE(SUM(rows) FILTER (WHERE no_target), 0)::BIGINT AS no_target_rows,
             COUNT(DISTINCT concept_id) FILTER (WHERE null_code)::BIGINT AS null_code_concepts,
             COALESCE(SUM(rows) FILTER (WHERE null_code), 0)::BIGINT AS null_code_rows,
             COUNT(DISTINCT concept_id) FILTER (WHERE null_display)::BIGINT AS null_display_concepts,
             COALESCE(SUM(rows) FILTER (WHERE null_display), 0)::BIGINT AS null_display_rows
      FROM j GROUP BY 1, 2)
SELECT *, CASE WHEN no_mapping_concepts + no_target_concepts + null_code_concepts > 0 THEN 'FAIL'
               WHEN null_display_concepts > 0 THEN 'WARNING' ELSE 'PASS' END AS status
FROM a"""

MAPPING_CHAIN_SUMMARY_SQL = f"""WITH a AS ({MAPPING_CHAIN_AUDIT_SQL}),
s AS (SELECT COUNT(*)::BIGINT AS fields,
             COUNT(*) FILTER (WHERE status = 'FAIL')::BIGINT AS failed_fields,
             COUNT(*) FILTER (WHERE status = 'WARNING')::BIGINT AS warning_fields,
             COUNT(*) FILTER (WHERE status = 'PASS')::BIGINT AS clean_fields,
             COALESCE(SUM(total_concepts), 0)::BIGINT AS total_concepts,
             COALESCE(SUM(total_rows), 0)::BIGINT AS total_rows,
             COALESCE(SUM(no_mapping_concepts + no_target_concepts + null_code_concepts), 0)::BIGINT AS failing_concepts
      FROM a)
SELECT *, {_pct('failing_concepts', 'total_concepts')} AS failure_rate_pct,
       CASE WHEN failed_fields > 0 THEN 'FAIL' WHEN warning_fields > 0 THEN 'WARN' ELSE 'PASS' END AS verdict
FROM s"""

MAPPING_FAILURES_SQL = f"""WITH cc AS ({_CODE_COUNTS_SQL}),
j AS (SELECT cc.*, cm.source_code_id AS m, c.id AS cid, c.code, c.display, c.system
      FROM cc LEFT JOIN concept_map cm ON cm.source_code_id = cc.concept_id
              LEFT JOIN concept c ON c.id = cm.target_code_id)
SELECT 'missing_mapping' AS kind, table_name, column_name, concept_id, SUM(rows)::BIGINT AS rows,
       NULL::VARCHAR AS target_code, NULL::VARCHAR AS target_system
FROM j WHERE m IS NULL GROUP BY ALL
UNION ALL
SELECT 'missing_target', table_name, column_name, concept_id, SUM(rows)::BIGINT, NULL, NULL
FROM j WHERE m IS NOT NULL AND cid IS NULL GROUP BY ALL
UNION ALL
SELECT 'null_code', table_name, column_name, concept_id, SUM(rows)::BIGINT, NULL, system
FROM j WHERE cid IS NOT NULL AND code IS NULL GROUP BY table_name, column_name, concept_id, system
UNION ALL
SELECT 'null_display', table_name, column_name, concept_id, SUM(rows)::BIGINT, code, system
FROM j WHERE cid IS NOT NULL AND display IS NULL GROUP BY table_name, column_name, concept_id, code, system"""

FRESHNESS_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT 'data_freshness' AS test_name, '{t.upper()}' AS table_name, 'date_recorded' AS test_subject,
       CASE WHEN {_pct('fresh', 'owners')} >= 90 THEN 'PASS' ELSE 'FAIL' END AS status,
       {_pct('fresh', 'owners')} AS metric_value, 90.0 AS threshold,
       json_object('total_practices', owners, 'fresh_practices', fresh, 'stale_practices', owners - fresh,
                   'oldest_days', oldest, 'max_days_old', 5)::VARCHAR AS details
FROM (SELECT COUNT(*)::BIGINT AS owners, COUNT(*) FILTER (WHERE age <= 5)::BIGINT AS fresh, max(age)::INT AS oldest
      FROM (SELECT DATE '2025-11-04' - max(date_recorded)::DATE AS age FROM {t}
            WHERE record_owner_organisation_code IS NOT NULL
              AND date_recorded <= TIMESTAMP '2025-11-04 00:00:00'
            GROUP BY record_owner_organisation_code))"""
    for t in ("observation", "medication_order"))

LATEST_LOAD_TIMES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, max(lds_start_date_time) AS latest_load, COUNT(*)::BIGINT AS rows FROM {t}"
    for t in SOURCE_TABLES if "lds_start_date_time" in declared_schema(t).fieldNames())

RECENT_LOADS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, COUNT(*)::BIGINT AS loaded_rows, COUNT(DISTINCT id)::BIGINT AS distinct_ids,
       max(lds_start_date_time) AS last_load,
       date_diff('hour', date_trunc('hour', max(lds_start_date_time)), TIMESTAMP '2025-11-04 00:00:00')::BIGINT AS hours_since
FROM {t} WHERE lds_start_date_time >= TIMESTAMP '2025-10-05 00:00:00'
  AND lds_start_date_time < TIMESTAMP '2025-11-04 00:00:00'"""
    for t in GROWING_TABLES)

ROW_COUNT_MATRIX_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, p::BIGINT AS rows_previous, c::BIGINT AS rows_current,
       {{cp}} AS previous_compact, {{cc}} AS current_compact
FROM (SELECT COUNT(*) FILTER (WHERE lds_start_date_time < TIMESTAMP '2025-06-01 00:00:00') AS p,
             COUNT(*) AS c FROM {t})""" for t in GROWING_TABLES)


def _compact(v: str) -> str:
    def one(unit: int) -> str:
        tenths = f"(({v}) * 20 + {unit}) // {2 * unit}"
        return f"(({tenths}) // 10)::VARCHAR || '.' || (({tenths}) % 10)::VARCHAR"
    return (f"CASE WHEN {v} >= 1000000 THEN {one(1000000)} || 'M' "
            f"WHEN {v} >= 1000 THEN {one(1000)} || 'K' ELSE ({v})::VARCHAR END")


ROW_COUNT_MATRIX_SQL = ROW_COUNT_MATRIX_SQL.format(cp=_compact("p"), cc=_compact("c"))

MISSING_RECORDS_SQL = "\nUNION ALL\n".join(
    f"""SELECT * FROM (
  SELECT '{t}' AS table_name, 'missing_in_previous' AS direction, lds_record_id,
         COUNT(*) OVER ()::BIGINT AS missing_total
  FROM (SELECT DISTINCT lds_record_id FROM {t} WHERE lds_record_id IS NOT NULL
        EXCEPT SELECT lds_record_id FROM {t} WHERE lds_start_date_time < TIMESTAMP '2025-06-01 00:00:00')
  QUALIFY row_number() OVER (ORDER BY lds_record_id) <= 100)""" for t in GROWING_TABLES)

DUPLICATE_PRACTICE_CODES_SQL = """SELECT practice_code, COUNT(*)::BIGINT AS rows,
       array_to_string(list_sort(list(practice_name) FILTER (WHERE practice_name IS NOT NULL)), ', ') AS names
FROM practice_dictionary WHERE practice_code IS NOT NULL
GROUP BY practice_code HAVING COUNT(*) > 1"""

LATEST_PATIENT_VERSION_SQL = """SELECT DISTINCT * FROM patient QUALIFY row_number() OVER (PARTITION BY id
  ORDER BY lds_start_date_time DESC NULLS LAST, lds_record_id DESC NULLS LAST) = 1"""

CHECK_SUMMARY_SQL = f"""WITH r AS (
  SELECT test_name, status FROM ({REFERENCE_REPORT_SQL})
  UNION ALL SELECT test_name, status FROM ({MAPPING_REPORT_SQL})
  UNION ALL SELECT test_name, status FROM ({FRESHNESS_REPORT_SQL})),
s AS (SELECT test_name AS suite, COUNT(*)::BIGINT AS checks,
             COUNT(*) FILTER (WHERE status = 'PASS')::BIGINT AS passed,
             COUNT(*) FILTER (WHERE status = 'FAIL')::BIGINT AS failed,
             COUNT(*) FILTER (WHERE status IN ('WARN', 'WARNING'))::BIGINT AS warned
      FROM r GROUP BY test_name
      UNION ALL
      SELECT 'ALL', COUNT(*), COUNT(*) FILTER (WHERE status = 'PASS'),
             COUNT(*) FILTER (WHERE status = 'FAIL'),
             COUNT(*) FILTER (WHERE status IN ('WARN', 'WARNING')) FROM r)
SELECT *, CASE WHEN failed > 0 THEN 'FAIL' WHEN warned > 0 THEN 'WARN' ELSE 'PASS' END AS verdict FROM s"""


def _newest_version_sql(name: str, condition: str) -> str:
    return f"""SELECT * FROM {name} WHERE id IS NOT NULL AND {condition}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY lds_start_date_time DESC NULLS LAST,
      lds_record_id DESC NULLS LAST) = 1"""


def _snapshot_changes_sql(name: str) -> str:
    compared = sorted({c for c, _ in declared_columns(name)} - {"id", *snapshots.LOAD_COLUMNS})
    columns = ", ".join(f"CASE WHEN o.{c} IS DISTINCT FROM n.{c} THEN '{c}' END" for c in compared)
    return f"""SELECT '{name}' AS table_name, coalesce(o.id, n.id) AS id,
  CASE WHEN o.id IS NULL THEN 'added' WHEN n.id IS NULL THEN 'removed' ELSE 'changed' END AS change,
  CASE WHEN o.id IS NOT NULL AND n.id IS NOT NULL
    THEN array_to_string([x for x in [{columns}] if x IS NOT NULL], ', ') END AS changed_columns
FROM ({_newest_version_sql(name, "lds_start_date_time < TIMESTAMP '2025-06-01'")}) o
FULL JOIN ({_newest_version_sql(name, "TRUE")}) n ON o.id = n.id"""


SNAPSHOT_CHANGES_SQL = "SELECT * FROM (" + "\nUNION ALL ".join(map(_snapshot_changes_sql, GROWING_TABLES)) + """
) WHERE changed_columns IS DISTINCT FROM ''"""

# Every pair of columns is tested by itself.
VALUE_REFERENCES_SQL = "WITH held AS (" + "\nUNION ALL ".join(
    f"SELECT '{t}' AS t, '{c}' AS c, CAST({c} AS VARCHAR) AS v, count(*) AS n FROM {t} WHERE {c} IS NOT NULL GROUP BY ALL"
    for t in DECLARED_TABLES for c, kind in declared_columns(t) if kind in ("string", "bigint")) + """
), columns AS (SELECT t, c, count(*) AS values_, sum(n) AS filled FROM held GROUP BY t, c),
pairs AS (
  SELECT a.t AS child_table, a.c AS child_column, b.t AS parent_table, b.c AS parent_column, count(*) AS found_values
  FROM held a JOIN held b ON a.v = b.v AND (a.t <> b.t OR a.c <> b.c) GROUP BY ALL
)
SELECT child_table, child_column, parent_table, parent_column, k.values_ AS child_values, found_values,
  CASE WHEN found_values = k.values_ THEN 'valid' WHEN 100 * (k.values_ - found_values) < k.values_ THEN 'minor'
    ELSE 'broken' END AS status
FROM pairs JOIN columns k ON k.t = child_table AND k.c = child_column
JOIN columns p ON p.t = parent_table AND p.c = parent_column
WHERE 2 * p.values_ >= p.filled AND 10 * found_values >= 9 * k.values_"""
