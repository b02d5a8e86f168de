"""How care is used: drug classes, drugs taken at once, and people seen.

Each job takes ``(spark, source_dir)``. The constants at the end state results in DuckDB SQL;
they read the repaired code map and the curated observations as views.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators import curation as cur
from carelake.operators import people_seen as seen
from carelake.operators import prescribing
from carelake.plans.curation import KEPT_PATIENT_ROWS_SQL, PRACTICES_IN_SCOPE_SQL, build_lookups
from carelake.session import new_work_location
from carelake.sources.reader import SourceTables
from carelake.sources.sinks import read_table, write_table


def drug_classes(spark: SparkSession, source_dir: str, location: str | None = None) -> DataFrame:
    """The drug class of every prescribed code, learned from the orders that state one.

    Below ``location`` it stores the classes and every order with its own or its code's class.
    """
    src = SourceTables(spark, source_dir)
    location = location or new_work_location(spark, "drug-classes")
    concept_map = build_lookups(spark, src).concept_map
    classes = read_table(spark, write_table(
        prescribing.drug_classes(src.medication_order, concept_map), f"{location}/classes"))
    write_table(prescribing.classed_orders(src.medication_order, concept_map, classes), f"{location}/orders")
    return classes


def polypharmacy_peak(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each patient, the 365 days in which the most different drugs were prescribed."""
    src = SourceTables(spark, source_dir)
    practices = cur.practices_in_scope(src.practice_dictionary)
    kept = cur.curate(src.medication_order, replace(cur.MEDICATION_ORDER, roles=(), hash_person=False),
                      practices, cur.kept_patient_ids(src.patient, practices), None)
    orders = kept.select("patient_id", F.col(prescribing.CODE).alias("drug"), F.to_date("clinical_effective_date").alias("day"))
    return prescribing.polypharmacy_peak(orders.where("day is not null"))


def people_seen(spark: SparkSession, source_dir: str, location: str | None = None) -> DataFrame:
    """People seen in each trailing year per practice, area and overall.

    The summaries per practice and month are stored at ``location`` for other questions.
    """
    src = SourceTables(spark, source_dir)
    lookups = build_lookups(spark, src)
    spec = replace(cur.OBSERVATION, roles=(), columns=())
    observations = cur.curate(src.observation, spec, lookups.practices,
                              cur.kept_patient_ids(src.patient, lookups.practices), None)
    events = observations.where("clinical_effective_date is not null").select(
        F.col("record_owner_organisation_code").alias("practice_code"), "person_id",
        F.trunc(F.to_date("clinical_effective_date"), "month").alias("month"))
    summaries = read_table(spark, write_table(
        seen.monthly_summaries(events), location or new_work_location(spark, "people-seen")))
    return seen.people_in_trailing_months(
        summaries, lookups.practices.select("practice_code", F.col("stp_code").alias("area")))


# -- reference SQL (DuckDB) ---------------------------------------------------------

DRUG_CLASSES_SQL = """WITH newest AS (
  SELECT * FROM medication_order QUALIFY row_number() OVER (PARTITION BY id
    ORDER BY lds_start_date_time DESC NULLS LAST, lds_record_id DESC NULLS LAST) = 1
), used AS (
  SELECT m.target_code AS snomed_code, nullif(n.bnf_reference, '') AS reference FROM newest n
  JOIN (SELECT DISTINCT source_code_id, target_code FROM enriched_concept_map WHERE target_code IS NOT NULL) m
    ON m.source_code_id = n.medication_order_source_concept_id
), totals AS (SELECT snomed_code, count(*) AS orders, count(reference) AS stated FROM used GROUP BY snomed_code),
starts AS (
  SELECT snomed_code, reference[:unnest(range(1, length(reference) + 1))] AS bnf_code FROM used WHERE reference IS NOT NULL
), classes AS (
  SELECT snomed_code, bnf_code, count(*) AS agreeing FROM starts JOIN totals USING (snomed_code)
  GROUP BY snomed_code, bnf_code, stated HAVING 2 * count(*) > stated
  QUALIFY row_number() OVER (PARTITION BY snomed_code ORDER BY length(bnf_code) DESC) = 1
)
SELECT snomed_code, orders, stated, bnf_code, CASE WHEN length(bnf_code) >= 2 THEN bnf_code[:2] END AS bnf_chapter,
  CASE WHEN length(bnf_code) >= 4 THEN bnf_code[:4] END AS bnf_section, coalesce(agreeing, 0) AS agreeing,
  CASE WHEN bnf_code IS NULL THEN 0 ELSE orders - stated END AS filled
FROM totals LEFT JOIN classes USING (snomed_code)"""

# Every day with an order is tried as the start of a year.
POLYPHARMACY_PEAK_SQL = f"""WITH kept AS (
  SELECT * FROM medication_order
  WHERE medication_order_source_concept_id IS NOT NULL AND lds_start_date_time IS NOT NULL
    AND record_owner_organisation_code IN (SELECT practice_code FROM ({PRACTICES_IN_SCOPE_SQL}))
    AND patient_id IN (SELECT id FROM ({KEPT_PATIENT_ROWS_SQL}))
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY lds_start_date_time DESC NULLS LAST,
    lds_record_id DESC NULLS LAST) = 1
), o AS (
  SELECT id, patient_id, medication_order_source_concept_id AS drug, clinical_effective_date::DATE AS day
  FROM kept WHERE clinical_effective_date IS NOT NULL
)
SELECT s.patient_id, count(DISTINCT o.drug) AS drugs, s.day AS first_day, count(*) AS orders
FROM (SELECT DISTINCT patient_id, day FROM o) s
JOIN o ON o.patient_id = s.patient_id AND o.day BETWEEN s.day AND s.day + 364
GROUP BY s.patient_id, s.day
QUALIFY row_number() OVER (PARTITION BY s.patient_id ORDER BY count(DISTINCT o.drug) DESC, s.day) = 1"""

# Exact numbers of people; the job may be off by a few percent.
PEOPLE_SEEN_SQL = f"""WITH events AS (
  SELECT DISTINCT record_owner_organisation_code AS practice, person_id,
    date_trunc('month', clinical_effective_date)::DATE AS month
  FROM curated_observation WHERE clinical_effective_date IS NOT NULL
), groups AS (
  SELECT 'practice' AS level, practice AS code, person_id, month FROM events
  UNION ALL SELECT 'area', p.stp_code, person_id, month FROM events
    JOIN (SELECT DISTINCT practice_code, stp_code FROM ({PRACTICES_IN_SCOPE_SQL})) p ON p.practice_code = practice
  UNION ALL SELECT 'all', 'all', person_id, month FROM events
)
SELECT level, code, m.month, count(DISTINCT person_id)::DOUBLE AS people
FROM groups g JOIN (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM events) m
  ON m.month BETWEEN g.month AND g.month + INTERVAL 11 MONTH
GROUP BY ALL"""
