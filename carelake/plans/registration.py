"""Registration-count jobs over a folder of source tables.

Each job takes ``(spark, source_dir)`` and returns a lazy DataFrame. The ``*_SQL``
constants state the same results in DuckDB SQL over views named after the source
tables; the tests compare both.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from carelake.operators import registration as reg
from carelake.sources.reader import SourceTables

AS_OF = dt.date(2025, 11, 4)


def active_registrations(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Each patient's active registration per publishing practice on ``as_of``."""
    src = SourceTables(spark, source_dir)
    return reg.active_registrations(src.episode_of_care, src.patient, src.concept, as_of)


def registration_type_mix(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Distinct registered patients per practice, in total and per type group."""
    src = SourceTables(spark, source_dir)
    regs = reg.active_registrations(src.episode_of_care, src.patient, src.concept, as_of)
    return reg.registration_type_mix(regs, src.organisation)


def registrations_by_mapped_type(spark: SparkSession, source_dir: str,
                                 as_of: dt.date = AS_OF) -> DataFrame:
    """Registered patients per practice counting only regular-registration episode types."""
    src = SourceTables(spark, source_dir)
    types = ["source_code_id", "target_code"]
    mapped = src.concept_map.select(types).unionByName(src.concept_map_extra.select(types))
    return reg.registrations_by_mapped_type(src.episode_of_care, src.patient, mapped,
                                            src.organisation, as_of)


FLOW_MONTHS = (dt.date(2015, 1, 1), dt.date(2025, 11, 1))


def registration_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Patients on each practice's regular list, joined and departed, month by month."""
    src = SourceTables(spark, source_dir)
    return reg.registration_flow(src.episode_of_care, src.patient, src.concept, src.organisation, *FLOW_MONTHS)


def registrations_by_life_stage(spark: SparkSession, source_dir: str,
                                as_of: dt.date = AS_OF) -> DataFrame:
    """Regular registrations per practice and life-stage band with the practice total."""
    src = SourceTables(spark, source_dir)
    return reg.registrations_by_life_stage(src.episode_of_care, src.patient, src.concept,
                                           src.organisation, as_of)


def death_date_estimates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated death date per distinct patient death record."""
    return reg.death_date_estimates(SourceTables(spark, source_dir).patient)


def patient_life_stage(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Age and life-stage band per distinct patient birth record."""
    return reg.patient_life_stage(SourceTables(spark, source_dir).patient, as_of)


def decode_episode_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every episode with its type label."""
    src = SourceTables(spark, source_dir)
    return reg.decode_episode_types(src.episode_of_care, src.concept)


# -- reference SQL (DuckDB) ---------------------------------------------------------

MID_MONTH_DEATH_DATE_SQL = """CASE WHEN death_year BETWEEN 1 AND 9999 AND death_month BETWEEN 1 AND 12
  THEN make_date(death_year::INT, death_month::INT, 1)
       + (day(last_day(make_date(death_year::INT, death_month::INT, 1))) // 2)::INT END"""

LIVING_PATIENTS_SQL = f"""SELECT DISTINCT id AS patient_id, sk_patient_id, birth_year FROM patient
WHERE sk_patient_id IS NOT NULL
  AND (({MID_MONTH_DEATH_DATE_SQL}) IS NULL OR ({MID_MONTH_DEATH_DATE_SQL}) > DATE '2025-11-04')"""

ACTIVE_EPISODES_SQL = """SELECT * FROM episode_of_care
WHERE patient_id IS NOT NULL AND organisation_id_publisher IS NOT NULL
  AND episode_of_care_start_date IS NOT NULL
  AND episode_of_care_start_date <= TIMESTAMP '2025-11-04 00:00:00'
  AND (episode_of_care_end_date IS NULL OR episode_of_care_end_date > TIMESTAMP '2025-11-04 00:00:00')"""

ACTIVE_REGISTRATIONS_SQL = f"""WITH living AS (
  SELECT DISTINCT patient_id, sk_patient_id FROM ({LIVING_PATIENTS_SQL})
), typed AS (
  SELECT l.sk_patient_id, e.organisation_id_publisher, e.id AS episode_id, e.patient_id,
         e.episode_of_care_start_date, e.episode_of_care_end_date,
         COALESCE(c.display, 'Unknown Type') AS episode_type_display
  FROM ({ACTIVE_EPISODES_SQL}) e
  JOIN living l ON e.patient_id = l.patient_id
  LEFT JOIN concept c ON c.id = e.episode_type_source_concept_id
)
SELECT * FROM typed
QUALIFY row_number() OVER (PARTITION BY sk_patient_id, organisation_id_publisher
                           ORDER BY episode_of_care_start_date DESC, episode_id ASC) = 1"""

_GROUP_LABELS = {
    "type_regular": ("Regular",),
    "type_temporary": ("Temporary",),
    "type_emergency": ("Emergency", "Immediately Necessary"),
    "type_private": ("Private",),
    "type_other_registrations": ("Externally Registered", "Community Registered",
                                 "Walk-In Patient", "Pre Registration"),
    "type_clinical_services": ("Rheumatology", "Dermatology", "Minor Surgery", "Ultrasound",
                               "Rehabilitation", "Contraceptive Services",
                               "Child Health Services", "Maternity Services", "Yellow Fever",
                               "Acupuncture", "Diabetic"),
    "type_other": ("Other",),
}


def _in_list(labels) -> str:
    return ", ".join("'" + x.replace("'", "''") + "'" for x in labels)


_ALL_KNOWN = [x for labels in _GROUP_LABELS.values() for x in labels] + ["Unknown Type"]

REGISTRATION_TYPE_MIX_SQL = f"""WITH regs AS ({ACTIVE_REGISTRATIONS_SQL}),
d AS (
  SELECT DISTINCT o.organisation_code AS practice_code, o.name AS practice_name,
         r.sk_patient_id, r.episode_type_display AS t
  FROM regs r JOIN organisation o ON r.organisation_id_publisher = o.id
  WHERE o.organisation_code IS NOT NULL
)
SELECT practice_code, practice_name,
       COUNT(DISTINCT sk_patient_id)::BIGINT AS registered_patients,
{chr(10).join(f"       COUNT(*) FILTER (WHERE t IN ({_in_list(v)}))::BIGINT AS {k}," for k, v in _GROUP_LABELS.items())}
       COUNT(*) FILTER (WHERE t NOT IN ({_in_list(_ALL_KNOWN)}))::BIGINT AS type_unmapped
FROM d GROUP BY practice_code, practice_name"""

REGISTRATIONS_BY_MAPPED_TYPE_SQL = f"""WITH living AS (
  SELECT DISTINCT patient_id, sk_patient_id FROM ({LIVING_PATIENTS_SQL})
), eps AS (
  SELECT e.* FROM ({ACTIVE_EPISODES_SQL}) e
  WHERE e.episode_type_source_concept_id IN
        (SELECT source_code_id FROM concept_map WHERE target_code = '24531000000104'
         UNION SELECT source_code_id FROM concept_map_extra WHERE target_code = '24531000000104')
), kept AS (
  SELECT l.sk_patient_id, e.organisation_id_publisher
  FROM eps e JOIN living l ON e.patient_id = l.patient_id
  QUALIFY row_number() OVER (PARTITION BY l.sk_patient_id, e.organisation_id_publisher
                             ORDER BY e.episode_of_care_start_date DESC, e.id ASC) = 1
)
SELECT o.organisation_code AS practice_code,
       COUNT(DISTINCT k.sk_patient_id)::BIGINT AS registered_patients
FROM kept k JOIN organisation o ON k.organisation_id_publisher = o.id
WHERE o.organisation_code IS NOT NULL
GROUP BY o.organisation_code"""

DEATH_DATE_ESTIMATES_SQL = f"""SELECT DISTINCT id, death_year, death_month,
       ({MID_MONTH_DEATH_DATE_SQL})::DATE AS death_date
FROM patient WHERE death_year IS NOT NULL"""

PATIENT_LIFE_STAGE_SQL = """SELECT id, birth_year, age,
  CASE WHEN age IS NULL OR age < 0 THEN 'Unknown' WHEN age >= 85 THEN '85+'
       WHEN age >= 75 THEN '75-84' WHEN age >= 65 THEN '65-74' WHEN age >= 45 THEN '45-64'
       WHEN age >= 25 THEN '25-44' WHEN age >= 18 THEN '18-24' WHEN age >= 12 THEN '12-17'
       WHEN age >= 5 THEN '5-11' ELSE '0-4' END AS life_stage
FROM (SELECT DISTINCT id, birth_year, (2025 - birth_year)::BIGINT AS age FROM patient)"""

DECODE_EPISODE_TYPES_SQL = """SELECT e.id, COALESCE(c.display, 'Unknown Type') AS episode_type_display
FROM episode_of_care e LEFT JOIN concept c ON c.id = e.episode_type_source_concept_id"""

REGISTRATIONS_BY_LIFE_STAGE_SQL = f"""WITH eps AS (
  SELECT e.* FROM ({ACTIVE_EPISODES_SQL}) e
  LEFT JOIN concept c ON c.id = e.episode_type_source_concept_id
  WHERE COALESCE(c.display, 'Unknown Type') = 'Regular'
), kept AS (
  SELECT l.sk_patient_id, e.organisation_id_publisher, l.birth_year
  FROM eps e JOIN ({LIVING_PATIENTS_SQL}) l ON e.patient_id = l.patient_id
  QUALIFY row_number() OVER (PARTITION BY l.sk_patient_id, e.organisation_id_publisher
      ORDER BY e.episode_of_care_start_date DESC, e.id ASC, l.birth_year DESC NULLS LAST) = 1
), aged AS (
  SELECT DISTINCT o.organisation_code AS practice_code, k.sk_patient_id,
         CASE WHEN age >= 85 THEN '85+' WHEN age >= 75 THEN '75-84' WHEN age >= 65 THEN '65-74'
              WHEN age >= 45 THEN '45-64' WHEN age >= 25 THEN '25-44' WHEN age >= 18 THEN '18-24'
              WHEN age >= 12 THEN '12-17' WHEN age >= 5 THEN '5-11' ELSE '0-4' END AS life_stage
  FROM (SELECT *, 2025 - birth_year AS age FROM kept) k
  JOIN organisation o ON k.organisation_id_publisher = o.id
  WHERE o.organisation_code IS NOT NULL AND k.age IS NOT NULL AND k.age >= 0
)
SELECT a.practice_code, a.life_stage, COUNT(*)::BIGINT AS patients, t.practice_total
FROM aged a JOIN (SELECT practice_code, COUNT(DISTINCT sk_patient_id)::BIGINT AS practice_total
                  FROM aged GROUP BY practice_code) t ON a.practice_code = t.practice_code
GROUP BY a.practice_code, a.life_stage, t.practice_total"""


REGISTRATION_FLOW_SQL = f"""WITH months AS (
  SELECT CAST(range AS DATE) AS month FROM range(DATE '2014-12-01', DATE '2025-11-02', INTERVAL 1 MONTH)
), living AS (
  SELECT DISTINCT id, sk_patient_id, ({MID_MONTH_DEATH_DATE_SQL}) AS died
  FROM patient WHERE sk_patient_id IS NOT NULL
), listed AS (
  SELECT DISTINCT o.organisation_code AS practice_code, m.month, p.sk_patient_id
  FROM episode_of_care e
  JOIN concept c ON c.id = e.episode_type_source_concept_id AND c.display = 'Regular'
  JOIN living p ON p.id = e.patient_id
  JOIN organisation o ON o.id = e.organisation_id_publisher AND o.organisation_code IS NOT NULL
  JOIN months m ON e.episode_of_care_start_date <= m.month
    AND (e.episode_of_care_end_date IS NULL OR e.episode_of_care_end_date > m.month)
    AND (p.died IS NULL OR p.died > m.month)
), earlier AS (
  SELECT practice_code, CAST(month + INTERVAL 1 MONTH AS DATE) AS month, sk_patient_id, TRUE AS was
  FROM listed
), compared AS (
  SELECT practice_code, month, l.here, e.was
  FROM (SELECT *, TRUE AS here FROM listed) l FULL JOIN earlier e USING (practice_code, month, sk_patient_id)
)
SELECT practice_code, month, count(here) AS registered,
       count(*) FILTER (WHERE was IS NULL) AS joined, count(*) FILTER (WHERE here IS NULL) AS departed
FROM compared WHERE month BETWEEN DATE '2015-01-01' AND DATE '2025-11-01'
GROUP BY practice_code, month"""
