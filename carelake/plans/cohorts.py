"""Cohort jobs over a folder of source tables.

Each job takes ``(spark, source_dir)``. Events are the curated observations and medication
orders, and ``code_clusters`` names the codes that stand for a condition, drug or
procedure. ``CLUSTER_INCIDENCE_SQL`` and ``DIABETES_WEIGHT_INDICATOR_SQL`` state their jobs'
results in DuckDB SQL, as does ``STANDARDISED_PREVALENCE_SQL``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.expressions import calendar_age, life_stage, ts_ntz
from carelake.operators import cohorts as C
from carelake.operators.curation import (
    curate_medication_order, curate_observation, kept_patient_ids, kept_patients, practices_in_scope)
from carelake.operators.prevalence import standardised_prevalence as compare_prevalence
from carelake.operators.quality import latest_patient_version
from carelake.operators.relational import latest_per_key, scope_to_patients
from carelake.plans import curation, registration
from carelake.plans.quality import LATEST_PATIENT_VERSION_SQL
from carelake.session import new_work_location
from carelake.sources.reader import SourceTables
from carelake.sources.sinks import read_table, write_table

# Body mass index bands per population group: lower bound (inclusive), upper bound, class.
BMI_THRESHOLDS = (
    ("BMI_COD", "adult", None, 18.5, "underweight"), ("BMI_COD", "adult", 18.5, 25.0, "healthy"),
    ("BMI_COD", "adult", 25.0, 30.0, "overweight"), ("BMI_COD", "adult", 30.0, 40.0, "obese"),
    ("BMI_COD", "adult", 40.0, None, "severely obese"),
    ("BMI_COD", "child", None, 14.0, "underweight"), ("BMI_COD", "child", 14.0, 21.0, "healthy"),
    ("BMI_COD", "child", 21.0, 25.0, "overweight"), ("BMI_COD", "child", 25.0, None, "obese"),
)


def clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """The code clusters as ``cluster_id, code``."""
    return SourceTables(spark, source_dir).code_clusters.withColumnRenamed("snomed_code", "code")


def _dates(spark, source_dir):
    src = SourceTables(spark, source_dir)
    lookups = curation.build_lookups(spark, src)
    chosen = lookups.practices, kept_patient_ids(src.patient, lookups.practices), lookups.concept_map
    events = C.clinical_events(curate_observation(src.observation, *chosen),
                               curate_medication_order(src.medication_order, *chosen))
    return C.cluster_dates(events, clusters(spark, source_dir), C.field_windows(spark))


def _wide(spark, source_dir):
    """One row per patient and campaign, stored because several rules read it."""
    return read_table(spark, write_table(C.dates_wide(_dates(spark, source_dir)), new_work_location(spark, "cohort-dates")))


def _people(spark, source_dir):
    p = SourceTables(spark, source_dir)
    p = kept_patients(p.patient, practices_in_scope(p.practice_dictionary))
    newest = latest_per_key(p, ["id"], [F.col("lds_start_date_time").desc_nulls_last(),
                                        F.col("lds_record_id").desc()])
    return newest.filter(F.col("death_year").isNull()).select("id", "birth_year", "birth_month")


def observations_in_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.observations_in_clusters(curation.curate_observation(spark, source_dir),
                                      clusters(spark, source_dir),
                                      ["AST_COD", "DIAB_COD", "CKD15_COD"])


def medication_orders_in_class(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.medication_orders_in_class(curation.curate_medication_order(spark, source_dir),
                                        ["03"], clusters(spark, source_dir), ["COVRX_COD"])


def cluster_incidence(spark: SparkSession, source_dir: str) -> DataFrame:
    """People with each code cluster per year: all, new ones and so far."""
    return C.cluster_incidence(curation.curate_observation(spark, source_dir), clusters(spark, source_dir))


def cluster_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return _dates(spark, source_dir)


def active_conditions(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.active_conditions(_wide(spark, source_dir))


def immunosuppressed(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.immunosuppressed(_wide(spark, source_dir))


def respiratory_group(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.respiratory_group(_wide(spark, source_dir))


def obesity_group(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.obesity_group(_wide(spark, source_dir), _people(spark, source_dir))


def pregnancy_group(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.pregnancy_group(_wide(spark, source_dir))


def residence_group(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.residence_group(_wide(spark, source_dir))


def campaign_eligibility(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.campaign_eligibility(_people(spark, source_dir), _wide(spark, source_dir))


def vaccination_status(spark: SparkSession, source_dir: str) -> DataFrame:
    wide = _wide(spark, source_dir)
    return C.vaccination_status(C.campaign_eligibility(_people(spark, source_dir), wide), wide)


def diabetes_weight_indicator(spark: SparkSession, source_dir: str, as_of: dt.date = dt.date(2025, 11, 4)) -> DataFrame:
    """Per practice: regular patients, those with diabetes, and those measured, overweight and obese.

    Diabetes counts unless resolved since. The newest body mass index with a value decides;
    of several at one time the greatest.
    """
    src = SourceTables(spark, source_dir)
    kept = kept_patient_ids(src.patient, practices_in_scope(src.practice_dictionary))
    population = scope_to_patients(
        registration.active_registrations(spark, source_dir).where("episode_type_display = 'Regular'"), kept)
    events = C.observations_in_clusters(
        curation.curate_observation(spark, source_dir).where(F.col("clinical_effective_date") <= ts_ntz(as_of)),
        clusters(spark, source_dir), ["DIAB_COD", "DMRES_COD", "BMI_COD"])
    time, cluster = F.col("clinical_effective_date"), F.col("cluster_id")
    valued = (cluster == "BMI_COD") & F.col("result_value").isNotNull() & ~F.isnan("result_value")
    newest = events.groupBy("patient_id").agg(
        F.max(F.when(cluster == "DIAB_COD", time)).alias("found"), F.max(F.when(cluster == "DMRES_COD", time)).alias("resolved"),
        F.max(F.when(valued, F.struct(time.alias("at"), F.col("result_value").alias("bmi")))).alias("weight"))
    diabetic = F.col("found").isNotNull() & (F.col("resolved").isNull() | (F.col("found") > F.col("resolved")))
    bmi = F.col("weight.bmi")
    return population.join(newest, "patient_id", "left").groupBy("organisation_id_publisher").agg(
        F.count("*").alias("registered"), F.count_if(diabetic).alias("diabetic"),
        F.count_if(diabetic & bmi.isNotNull()).alias("measured"),
        F.count_if(diabetic & (bmi >= 25) & (bmi < 30)).alias("overweight"), F.count_if(diabetic & (bmi >= 30)).alias("obese"))


def standardised_prevalence(spark: SparkSession, source_dir: str, as_of: dt.date = registration.AS_OF) -> DataFrame:
    """Per practice and code cluster: regular patients with it, and how many their ages would lead one to expect."""
    src = SourceTables(spark, source_dir)
    kept = kept_patient_ids(src.patient, practices_in_scope(src.practice_dictionary))
    ages = latest_patient_version(src.patient).select(
        F.col("id").alias("patient_id"), life_stage(calendar_age("birth_year", as_of)).alias("life_stage"))
    regular = registration.active_registrations(spark, source_dir, as_of).where("episode_type_display = 'Regular'")
    population = scope_to_patients(regular, kept).join(ages, "patient_id").select(
        "organisation_id_publisher", "patient_id", "life_stage")
    population = read_table(spark, write_table(population, new_work_location(spark, "population")))
    codes = clusters(spark, source_dir).distinct().withColumnRenamed("code", "mapped_concept_code")
    cases = curation.curate_observation(spark, source_dir).join(codes, "mapped_concept_code").select("patient_id", "cluster_id")
    return compare_prevalence(population, cases, "organisation_id_publisher", "cluster_id")


def apply_thresholds(spark: SparkSession, source_dir: str) -> DataFrame:
    obs = C.observations_in_clusters(curation.curate_observation(spark, source_dir),
                                     clusters(spark, source_dir), ["BMI_COD"])
    group = F.when(F.col("age_at_event") >= 18, F.lit("adult")).when(
        F.col("age_at_event") >= 0, F.lit("child"))
    measures = obs.filter(F.col("result_value").isNotNull()).select(
        "id", "patient_id", F.col("cluster_id").alias("measure"),
        group.alias("population_group"), life_stage("age_at_event").alias("life_stage"),
        F.col("result_value").alias("value"))
    thresholds = spark.createDataFrame(
        BMI_THRESHOLDS, "measure string, population_group string, lower double, upper double, "
                        "class_label string")
    return C.apply_thresholds(measures, thresholds)


# -- reference SQL (DuckDB), reading the repaired map as the view enriched_concept_map ---

CLUSTER_INCIDENCE_SQL = f"""WITH found AS (
  SELECT c.cluster_id, o.person_id, year(o.clinical_effective_date) AS year
  FROM ({curation.CURATE_OBSERVATION_SQL}) o
  JOIN (SELECT DISTINCT * FROM code_clusters) c ON c.snomed_code = o.mapped_concept_code
  WHERE o.clinical_effective_date IS NOT NULL
), years AS (SELECT DISTINCT cluster_id, year FROM found)
SELECT y.cluster_id, y.year,
  (SELECT count(*) FROM found f WHERE f.cluster_id = y.cluster_id AND f.year = y.year) AS observations,
  (SELECT count(DISTINCT person_id) FROM found f WHERE f.cluster_id = y.cluster_id AND f.year = y.year) AS people,
  (SELECT count(DISTINCT person_id) FROM found f WHERE f.cluster_id = y.cluster_id AND f.year <= y.year)
    - (SELECT count(DISTINCT person_id) FROM found f WHERE f.cluster_id = y.cluster_id AND f.year < y.year)
    AS new_people,
  (SELECT count(DISTINCT person_id) FROM found f WHERE f.cluster_id = y.cluster_id AND f.year <= y.year)
    AS people_so_far
FROM years y"""

# Reads the curated observations as a view; each figure is looked up for each patient by itself.
DIABETES_WEIGHT_INDICATOR_SQL = f"""WITH events AS (
  SELECT DISTINCT o.id, o.patient_id, c.cluster_id, o.clinical_effective_date AS noted, o.result_value AS bmi
  FROM curated_observation o JOIN code_clusters c ON c.snomed_code = o.mapped_concept_code
  WHERE o.clinical_effective_date <= TIMESTAMP '2025-11-04'
), people AS (
  SELECT r.organisation_id_publisher,
    (SELECT max(noted) FROM events e WHERE e.patient_id = r.patient_id AND cluster_id = 'DIAB_COD')
      > coalesce((SELECT max(noted) FROM events e WHERE e.patient_id = r.patient_id AND cluster_id = 'DMRES_COD'),
                 TIMESTAMP '0001-01-01') AS diabetic,
    (SELECT arg_max(bmi, (noted, bmi)) FROM events e
     WHERE e.patient_id = r.patient_id AND cluster_id = 'BMI_COD' AND NOT isnan(bmi)) AS bmi
  FROM ({registration.ACTIVE_REGISTRATIONS_SQL}) r
  WHERE r.episode_type_display = 'Regular' AND r.patient_id IN (SELECT id FROM ({curation.KEPT_PATIENT_ROWS_SQL}))
)
SELECT organisation_id_publisher, count(*) AS registered, count(*) FILTER (diabetic) AS diabetic,
  count(*) FILTER (diabetic AND bmi IS NOT NULL) AS measured,
  count(*) FILTER (diabetic AND bmi >= 25 AND bmi < 30) AS overweight, count(*) FILTER (diabetic AND bmi >= 30) AS obese
FROM people GROUP BY organisation_id_publisher"""

# Also reads the curated observations as a view.
STANDARDISED_PREVALENCE_SQL = f"""WITH population AS (
  SELECT r.organisation_id_publisher, r.patient_id, s.life_stage
  FROM ({registration.ACTIVE_REGISTRATIONS_SQL}) r JOIN ({LATEST_PATIENT_VERSION_SQL}) p ON p.id = r.patient_id
  JOIN ({registration.PATIENT_LIFE_STAGE_SQL}) s ON s.id = p.id AND s.birth_year IS NOT DISTINCT FROM p.birth_year
  WHERE r.episode_type_display = 'Regular' AND r.patient_id IN (SELECT id FROM ({curation.KEPT_PATIENT_ROWS_SQL}))
), judged AS (
  SELECT p.*, c.cluster_id, EXISTS (
    FROM curated_observation o JOIN code_clusters k ON k.snomed_code = o.mapped_concept_code
    WHERE o.patient_id = p.patient_id AND k.cluster_id = c.cluster_id) AS is_case
  FROM population p, (SELECT DISTINCT cluster_id FROM code_clusters) c
), rated AS (
  SELECT *, avg(is_case::INT) OVER (PARTITION BY cluster_id, life_stage) AS share FROM judged
)
SELECT organisation_id_publisher, cluster_id, count(*) AS patients, count(*) FILTER (is_case) AS cases,
  sum(share) AS expected, CASE WHEN sum(share) > 0 THEN count(*) FILTER (is_case) / sum(share) END AS ratio
FROM rated WHERE cluster_id IN (SELECT cluster_id FROM judged WHERE is_case) GROUP BY ALL"""
