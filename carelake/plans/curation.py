"""Curation jobs: lookups, curated views and the numeric person key.

The two lookups (practices in scope and the enriched concept map) are rebuilt in
full on each run and stored, the map clustered by source and target code ids. Every
curated model reads the stored lookups, so they are computed once per run rather
than once per model.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators import curation as cur
from carelake.operators import label_matching as match
from carelake.operators import terminology as term
from carelake.operators.relational import stack_tagged
from carelake.session import new_work_location
from carelake.sources.reader import SourceTables
from carelake.sources.sinks import publish_view, read_table, store_failures, write_clustered, write_table


@dataclass(frozen=True)
class Lookups:
    practices: DataFrame
    concept_map: DataFrame
    location: str


def build_lookups(spark: SparkSession, src: SourceTables, location: str | None = None) -> Lookups:
    """Rebuild and store the practice lookup and the enriched concept map."""
    location = location or new_work_location(spark, "lookups")
    practices_path = write_table(cur.practices_in_scope(src.practice_dictionary),
                                 f"{location}/practices_in_scope")
    cm = term.enriched_concept_map(src.concept_map, src.local_clinical_code,
                                   src.snomed_concept, src.snomed_history)
    map_path = write_clustered(cm, f"{location}/enriched_concept_map",
                               ["source_code_id", "target_code_id"])
    return Lookups(spark.read.parquet(practices_path), spark.read.parquet(map_path), location)


def practices_in_scope(spark: SparkSession, source_dir: str) -> DataFrame:
    """The practices of the in-scope health areas (stored in full each run)."""
    return build_lookups(spark, SourceTables(spark, source_dir)).practices


def enriched_concept_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """The repaired concept map (stored in full, clustered by source and target ids)."""
    return build_lookups(spark, SourceTables(spark, source_dir)).concept_map


def _curated_patient(src: SourceTables, lk: Lookups) -> DataFrame:
    return cur.curate_patient(src.patient, lk.practices, lk.concept_map)


def curate_patient(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curated patients, published as the ``base_patient`` view over the current source."""
    src = SourceTables(spark, source_dir)
    return publish_view(_curated_patient(src, build_lookups(spark, src)), "base_patient")


def curate_observation(spark: SparkSession, source_dir: str) -> DataFrame:
    src = SourceTables(spark, source_dir)
    lk = build_lookups(spark, src)
    ids = cur.kept_patient_ids(src.patient, lk.practices)
    return publish_view(cur.curate_observation(src.observation, lk.practices, ids, lk.concept_map),
                        "base_observation")


def curate_episode_of_care(spark: SparkSession, source_dir: str) -> DataFrame:
    src = SourceTables(spark, source_dir)
    lk = build_lookups(spark, src)
    ids = cur.kept_patient_ids(src.patient, lk.practices)
    return publish_view(cur.curate_episode_of_care(src.episode_of_care, lk.practices, ids,
                                                   lk.concept_map), "base_episode_of_care")


def curate_medication_order(spark: SparkSession, source_dir: str) -> DataFrame:
    src = SourceTables(spark, source_dir)
    lk = build_lookups(spark, src)
    ids = cur.kept_patient_ids(src.patient, lk.practices)
    return publish_view(cur.curate_medication_order(src.medication_order, lk.practices, ids,
                                                    lk.concept_map), "base_medication_order")


def rejected_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every observation and medication order that curation refuses, with all reasons.

    The refused rows are stored with all their columns, one table per feed, for the owners
    of the data; the result lists their ids.
    """
    src = SourceTables(spark, source_dir)
    practices = cur.practices_in_scope(src.practice_dictionary)
    location = new_work_location(spark, "refused")
    listed = {}
    for name, code in (("observation", "observation_source_concept_id"),
                       ("medication_order", "medication_order_source_concept_id")):
        refused = cur.refused_rows(src.table(name), code, practices, src.patient)
        stored = spark.read.parquet(store_failures(refused, f"{location}/{name}"))
        listed[name] = stored.select("lds_record_id", "id", "reasons")
    return stack_tagged(listed)


def prescribing_by_chapter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly orders, patients and cost per practice and drug chapter."""
    src = SourceTables(spark, source_dir)
    practices = cur.practices_in_scope(src.practice_dictionary)
    return cur.prescribing_by_chapter(src.medication_order, practices,
                                      cur.kept_patient_ids(src.patient, practices))


def curate_organisation(spark: SparkSession, source_dir: str) -> DataFrame:
    return publish_view(cur.curate_organisation(SourceTables(spark, source_dir).organisation),
                        "base_organisation")


def curate_local_clinical_code(spark: SparkSession, source_dir: str) -> DataFrame:
    return publish_view(
        cur.curate_local_clinical_code(SourceTables(spark, source_dir).local_clinical_code),
        "base_local_clinical_code")


def numeric_person_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """The numeric person key of every distinct observation person id."""
    return cur.numeric_person_keys(SourceTables(spark, source_dir).observation)


def mapping_suggestions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Up to five targets for each code in use that lacks an active one, for terminologists to review."""
    src = SourceTables(spark, source_dir)
    usable = match.usable_mappings(build_lookups(spark, src).concept_map, src.snomed_concept)
    uses = [src.table(name).groupBy(F.col(f"{name}_source_concept_id").alias("concept_id")).agg(F.count("*").alias("uses"))
            for name in ("observation", "medication_order")]
    location = new_work_location(spark, "suggestions")
    codes, labels = [read_table(spark, write_table(df, f"{location}/{name}")) for name, df in (
        ("codes", match.codes_without_target(uses[0].unionByName(uses[1]), src.concept, usable)),
        ("labels", match.target_labels(usable)))]
    return match.mapping_suggestions(codes, labels)


# -- reference SQL (DuckDB) ---------------------------------------------------------

PERSON_KEY_SQL = ("(('0x' || substr(md5({c}), 17, 16))::UBIGINT % 90000000000000 "
                  "+ 10000000000000)::BIGINT")

PRACTICES_IN_SCOPE_SQL = """SELECT DISTINCT practice_code, practice_name, stp_code, stp_name
FROM practice_dictionary
WHERE stp_code IN ('Z9B2Z', 'QMJ', 'QRV') AND practice_code IS NOT NULL"""

# The repaired map is tested on built rows; SQL below reads it as the view enriched_concept_map.

KEPT_PATIENT_ROWS_SQL = f"""SELECT * FROM patient
WHERE sk_patient_id IS NOT NULL AND is_spine_sensitive = FALSE AND is_confidential = FALSE
  AND is_dummy_patient = FALSE
  AND record_owner_organisation_code IN (SELECT practice_code FROM ({PRACTICES_IN_SCOPE_SQL}))"""

CURATE_PATIENT_SQL = f"""WITH cm AS (FROM enriched_concept_map)
SELECT p.lds_record_id, p.id, p.nhs_number_hash, p.sk_patient_id, p.title, p.gender_concept_id,
       cm.source_code AS gender_source_code, cm.source_display AS gender_source_display,
       cm.target_code AS gender_code, cm.target_display AS gender_display,
       p.registered_practice_id, p.birth_year, p.birth_month, p.death_year, p.death_month,
       p.is_confidential, p.is_dummy_patient, p.is_spine_sensitive,
       p.record_owner_organisation_code, p.lds_datetime_data_acquired, p.lds_is_deleted,
       p.lds_start_date_time
FROM ({KEPT_PATIENT_ROWS_SQL}) p LEFT JOIN cm ON p.gender_concept_id = cm.source_code_id"""

BEST_MAP_SQL = """SELECT * FROM enriched_concept_map
QUALIFY row_number() OVER (PARTITION BY source_code_id
  ORDER BY target_display ASC NULLS LAST, target_code ASC NULLS LAST,
           target_code_id ASC NULLS LAST, id ASC) = 1"""

CURATE_OBSERVATION_SQL = f"""WITH m AS ({BEST_MAP_SQL}),
o AS (
  SELECT * FROM observation
  WHERE observation_source_concept_id IS NOT NULL AND lds_start_date_time IS NOT NULL
    AND record_owner_organisation_code IN (SELECT practice_code FROM ({PRACTICES_IN_SCOPE_SQL}))
    AND patient_id IN (SELECT id FROM ({KEPT_PATIENT_ROWS_SQL}))
  QUALIFY row_number() OVER (PARTITION BY id
    ORDER BY lds_start_date_time DESC NULLS LAST, lds_record_id DESC NULLS LAST) = 1
)
SELECT o.id, o.lds_record_id, o.patient_id, {PERSON_KEY_SQL.format(c='o.person_id')} AS person_id,
       o.encounter_id, o.practitioner_id, o.parent_observation_id, o.clinical_effective_date,
       o.date_precision_concept_id, o.result_value, o.result_value_units_concept_id,
       u.target_code AS result_unit_code, u.target_display AS result_unit_display,
       o.result_date, o.result_text, o.is_problem, o.is_review, o.problem_end_date,
       o.observation_source_concept_id, m.target_code_id AS mapped_concept_id,
       m.target_code AS mapped_concept_code, m.target_display AS mapped_concept_display,
       m.source_code, m.source_display, m.source_system, m.target_system,
       o.age_at_event, o.episodicity_concept_id, o.is_primary, o.date_recorded,
       o.is_problem_deleted, o.is_confidential, o.lds_is_deleted,
       o.record_owner_organisation_code, o.lds_datetime_data_acquired, o.lds_start_date_time
FROM o LEFT JOIN m ON m.source_code_id = o.observation_source_concept_id
       LEFT JOIN m u ON u.source_code_id = o.result_value_units_concept_id"""

CURATE_EPISODE_OF_CARE_SQL = f"""WITH cm AS (FROM enriched_concept_map),
e AS (
  SELECT * FROM episode_of_care
  WHERE lds_start_date_time IS NOT NULL
    AND organisation_code_publisher IN (SELECT practice_code FROM ({PRACTICES_IN_SCOPE_SQL}))
    AND patient_id IN (SELECT id FROM ({KEPT_PATIENT_ROWS_SQL}))
)
SELECT e.id, e.organisation_id_publisher, e.organisation_id_managing, e.patient_id,
       {PERSON_KEY_SQL.format(c='e.person_id')} AS person_id,
       e.episode_type_source_concept_id, t.source_code AS episode_type_source_code,
       t.source_display AS episode_type_source_display, t.target_code AS episode_type_code,
       t.target_display AS episode_type_display, e.episode_status_source_concept_id,
       s.source_code AS episode_status_source_code,
       s.source_display AS episode_status_source_display, s.target_code AS episode_status_code,
       s.target_display AS episode_status_display, e.episode_of_care_start_date,
       e.episode_of_care_end_date, e.care_manager_practitioner_id,
       e.organisation_code_publisher, e.organisation_code_managing, e.lds_is_deleted,
       e.lds_start_date_time
FROM e LEFT JOIN cm t ON t.source_code_id = e.episode_type_source_concept_id
       LEFT JOIN cm s ON s.source_code_id = e.episode_status_source_concept_id"""

CURATE_ORGANISATION_SQL = """SELECT * FROM organisation
WHERE organisation_code IS NOT NULL AND lds_start_date_time IS NOT NULL"""

CURATE_LOCAL_CLINICAL_CODE_SQL = """SELECT * EXCLUDE (emis_code_concept_binary_id)
FROM local_clinical_code WHERE snomed_ct_concept_id IS NOT NULL"""

NUMERIC_PERSON_KEY_SQL = f"""SELECT person_uuid, {PERSON_KEY_SQL.format(c='person_uuid')} AS person_key
FROM (SELECT DISTINCT person_id AS person_uuid FROM observation)"""


_REFUSED_SQL = f"""SELECT DISTINCT '{{table}}' AS table_name, lds_record_id, id, concat_ws('; ',
    CASE WHEN lds_start_date_time IS NULL THEN 'no load time' END,
    CASE WHEN {{table}}_source_concept_id IS NULL THEN 'no code' END,
    CASE WHEN record_owner_organisation_code IS NULL OR record_owner_organisation_code NOT IN
      (SELECT practice_code FROM ({PRACTICES_IN_SCOPE_SQL})) THEN 'practice out of scope' END,
    CASE WHEN patient_id IS NULL OR patient_id NOT IN (SELECT id FROM patient) THEN 'unknown patient'
         WHEN patient_id NOT IN (SELECT id FROM ({KEPT_PATIENT_ROWS_SQL})) THEN 'excluded patient' END) AS reasons
  FROM {{table}}"""

REJECTED_ROWS_SQL = f"""SELECT * FROM ({_REFUSED_SQL.format(table='observation')}
UNION ALL {_REFUSED_SQL.format(table='medication_order')}) WHERE reasons <> ''"""

PRESCRIBING_BY_CHAPTER_SQL = f"""WITH kept AS (
  SELECT * FROM medication_order
  WHERE patient_id IN (SELECT id FROM ({KEPT_PATIENT_ROWS_SQL}))
    AND record_owner_organisation_code IN (SELECT practice_code FROM ({PRACTICES_IN_SCOPE_SQL}))
    AND medication_order_source_concept_id IS NOT NULL AND lds_start_date_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY lds_start_date_time DESC, lds_record_id DESC) = 1
)
SELECT record_owner_organisation_code AS practice_code,
       CAST(date_trunc('month', clinical_effective_date) AS DATE) AS month,
       CASE WHEN coalesce(bnf_reference, '') = '' THEN 'none' ELSE left(bnf_reference, 2) END AS chapter,
       count(*) AS orders, count(DISTINCT patient_id) AS patients, sum(estimated_cost) AS cost
FROM kept GROUP BY ALL"""

# Compares every code with every label. Reads the repaired map as a view.
MAPPING_SUGGESTIONS_SQL = r"""WITH usable AS (
  FROM enriched_concept_map WHERE target_code IN (SELECT id::VARCHAR FROM snomed_concept WHERE active)
), used AS (
  SELECT observation_source_concept_id AS concept_id FROM observation
  UNION ALL SELECT medication_order_source_concept_id FROM medication_order
), codes AS (
  SELECT u.concept_id, count(*) AS uses, list_distinct(regexp_extract_all(lower(any_value(c.display)), '[\p{L}\p{Nd}]+')) AS ours
  FROM used u JOIN concept c ON c.id = u.concept_id
  WHERE u.concept_id NOT IN (SELECT source_code_id FROM usable) GROUP BY u.concept_id
), labels AS (
  SELECT target_code, list_distinct(regexp_extract_all(lower(label), '[\p{L}\p{Nd}]+')) AS theirs
  FROM (SELECT target_code, source_display AS label FROM usable UNION SELECT target_code, target_display FROM usable)
), liked AS (
  SELECT concept_id, target_code, max(len(list_intersect(ours, theirs)) /
    len(list_distinct(list_concat(ours, theirs)))) AS likeness
  FROM codes, labels WHERE len(list_intersect(ours, theirs)) > 0 GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY concept_id ORDER BY likeness DESC, target_code) AS rank FROM liked
)
SELECT c.concept_id, c.uses, coalesce(r.rank, 1) AS rank, r.target_code, r.likeness
FROM codes c LEFT JOIN ranked r ON r.concept_id = c.concept_id AND r.rank <= 5"""
