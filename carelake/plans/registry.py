"""Jobs on the national registry and on published patient counts.

Each job takes ``(spark, source_dir)``. The registry holds past, current and future
registrations; published counts are per practice, month and single year of age.
``LINKED_PEOPLE_SQL`` and ``REGISTRATION_AGREEMENT_SQL`` state their jobs' results in DuckDB SQL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators import histories as H
from carelake.operators import reconciliation as rec
from carelake.operators import registration as reg
from carelake.operators import registry as R
from carelake.operators.relational import require_not_null
from carelake.plans import registration as registration_jobs
from carelake.session import new_work_location
from carelake.sources.reader import SourceTables
from carelake.sources.sinks import write_table

AS_OF = dt.date(2025, 11, 4)
EXTRACT_DATE = dt.date(2025, 11, 1)
AREA = "QMJ"


def _merged_groups(src: SourceTables) -> DataFrame:
    """The groups of merged ids, stored because several steps read them."""
    path = write_table(R.merged_groups(src.registry), new_work_location(src.spark, "merged-people"))
    return src.spark.read.parquet(path)


def linked_people(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Registry ids that merges tie to one person, with the practices they are registered at."""
    src = SourceTables(spark, source_dir)
    return R.linked_people(src.registry, _merged_groups(src), as_of)


def _registry(spark, source_dir):
    src = SourceTables(spark, source_dir)
    mergers = _merged_groups(src).withColumnRenamed("group_id", "superseded_person_id")
    return R.people_per_practice(R.living_registrations(src.registry, AS_OF), mergers, src.organisation, [AREA])


def _type_mix(src):
    regs = reg.active_registrations(src.episode_of_care, src.patient, src.concept, AS_OF)
    return reg.registration_type_mix(regs, src.organisation)


def _list_result(src):
    return rec.reconcile_list_size(_type_mix(src), src.list_size)


def registration_agreement(spark: SparkSession, source_dir: str, until: dt.date = AS_OF) -> DataFrame:
    """Days per practice on which registry and episodes agree or disagree about who is registered.

    A day counts once for each person registered on it. Only regular episodes register.
    """
    src = SourceTables(spark, source_dir)
    keys = ["practice_code", "person_id"]
    registry = require_not_null(src.registry, [*keys, "effective_from"]).select(
        *keys, H.first_day(F.col("effective_from")).alias("first_day"),
        H.last_day(F.col("effective_to"), True, until).alias("last_day"))
    regular = src.concept.where(F.col("display").isin(*reg.REGULAR_TYPES)).select(F.col("id").alias("episode_type_source_concept_id"))
    episodes = src.episode_of_care.join(regular, "episode_type_source_concept_id", "left_semi").select(
        F.col("organisation_code_publisher").alias("practice_code"), "person_id",
        H.first_day(F.col("episode_of_care_start_date")).alias("first_day"),
        H.last_day(F.col("episode_of_care_end_date"), False, until).alias("last_day"))
    spans = H.compare_histories(registry, require_not_null(episodes, [*keys, "first_day"]), keys)
    return H.days_held(spans, ["practice_code"]).withColumnsRenamed(
        {"left_only_days": "registry_only_days", "right_only_days": "episode_only_days"})


def registry_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return _registry(spark, source_dir)


def reconcile_registry(spark: SparkSession, source_dir: str) -> DataFrame:
    src = SourceTables(spark, source_dir)
    return R.reconcile_registry(_registry(spark, source_dir), src.list_size, _type_mix(src))


def reconcile_mapped_registry(spark: SparkSession, source_dir: str) -> DataFrame:
    mapped = registration_jobs.registrations_by_mapped_type(spark, source_dir, AS_OF)
    return R.reconcile_mapped_registry(mapped, _registry(spark, source_dir))


def reconcile_regular_registry(spark: SparkSession, source_dir: str) -> DataFrame:
    src = SourceTables(spark, source_dir)
    return R.reconcile_regular_registry(reconcile_registry(spark, source_dir), _list_result(src))


def issue_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    src = SourceTables(spark, source_dir)
    return R.issue_overlap(reconcile_registry(spark, source_dir), _list_result(src))


def _published(spark, source_dir):
    src = SourceTables(spark, source_dir)
    names = src.practice_dictionary.select("practice_code", "practice_name")
    counts = src.published_counts.withColumnsRenamed(
        {"commissioner_code": "area_code", "number_of_patients": "patients"})
    return R.published_counts_by_life_stage(counts, names, EXTRACT_DATE)


def _observed(spark, source_dir):
    src = SourceTables(spark, source_dir)
    return reg.registrations_by_life_stage(src.episode_of_care, src.patient, src.concept,
                                           src.organisation, AS_OF)


def published_counts_by_life_stage(spark: SparkSession, source_dir: str) -> DataFrame:
    return _published(spark, source_dir)


def reconcile_published(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.reconcile_published(_published(spark, source_dir), _observed(spark, source_dir))


def _by_stage(spark, source_dir):
    return R.reconcile_life_stages(_published(spark, source_dir), _observed(spark, source_dir))


def reconcile_life_stages(spark: SparkSession, source_dir: str) -> DataFrame:
    return _by_stage(spark, source_dir)


def age_mix_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.age_mix_drift(reconcile_published(spark, source_dir), _by_stage(spark, source_dir))


def age_mix_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    src = SourceTables(spark, source_dir)
    return R.age_mix_matrix(_by_stage(spark, source_dir),
                            src.practice_dictionary.select("practice_code", "practice_name"))


# -- reference SQL (DuckDB) ---------------------------------------------------------

LINKED_PEOPLE_SQL = """WITH RECURSIVE ties AS (
  SELECT person_id AS a, merged_into_person_id AS b FROM registry
  WHERE person_id IS NOT NULL AND merged_into_person_id IS NOT NULL
), both_ways AS (SELECT a, b FROM ties UNION SELECT b, a FROM ties),
ids AS (
  SELECT person_id AS id FROM registry WHERE person_id IS NOT NULL
  UNION SELECT merged_into_person_id FROM registry WHERE merged_into_person_id IS NOT NULL
), reached AS (
  SELECT id, id AS other FROM ids UNION SELECT r.id, t.b FROM reached r JOIN both_ways t ON t.a = r.other
), grouped AS (SELECT id, min(other) AS group_id, count(*) AS ids FROM reached GROUP BY id),
places AS (
  SELECT g.group_id, count(DISTINCT r.practice_code) AS practices
  FROM registry r JOIN grouped g ON g.id = r.person_id
  WHERE r.effective_from <= TIMESTAMP '2025-11-04'
    AND (r.effective_to IS NULL OR r.effective_to >= TIMESTAMP '2025-11-04')
  GROUP BY g.group_id
)
SELECT g.id AS person_id, g.group_id, g.ids, coalesce(p.practices, 0) AS practices
FROM grouped g LEFT JOIN places p USING (group_id)"""

# Every person and day is listed and counted by itself.
REGISTRATION_AGREEMENT_SQL = """WITH registered AS (
  SELECT DISTINCT practice_code, person_id, unnest(generate_series(
    date_trunc('day', effective_from), least(coalesce(effective_to, TIMESTAMP '2025-11-04'), TIMESTAMP '2025-11-04'),
    INTERVAL 1 DAY)) AS day, effective_from AS start
  FROM registry WHERE person_id IS NOT NULL AND practice_code IS NOT NULL AND effective_from IS NOT NULL
), r AS (SELECT DISTINCT practice_code, person_id, day FROM registered WHERE day >= start),
attended AS (
  SELECT organisation_code_publisher AS practice_code, person_id, episode_of_care_start_date AS start,
    episode_of_care_end_date AS stop, unnest(generate_series(date_trunc('day', episode_of_care_start_date),
      least(coalesce(episode_of_care_end_date, TIMESTAMP '2025-11-04'), TIMESTAMP '2025-11-04'), INTERVAL 1 DAY)) AS day
  FROM episode_of_care
  WHERE episode_type_source_concept_id IN (SELECT id FROM concept WHERE display = 'Regular')
    AND person_id IS NOT NULL AND organisation_code_publisher IS NOT NULL AND episode_of_care_start_date IS NOT NULL
), e AS (
  SELECT DISTINCT practice_code, person_id, day FROM attended WHERE day >= start AND (stop IS NULL OR day < stop)
)
SELECT practice_code, count(r.day) FILTER (e.day IS NOT NULL) AS both_days,
  count(r.day) FILTER (e.day IS NULL) AS registry_only_days, count(e.day) FILTER (r.day IS NULL) AS episode_only_days
FROM r FULL JOIN e USING (practice_code, person_id, day) GROUP BY practice_code"""
