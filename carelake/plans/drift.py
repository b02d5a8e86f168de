"""Schema audit jobs: declared against stored schemas, and feed against curated models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelake.operators import curation as cur
from carelake.operators import drift
from carelake.sources.reader import SourceTables, to_snake_case
from carelake.sources.schemas import SOURCE_TABLES, declared_schema


def schema_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Declared source schemas against the schemas stored in the files (footers only)."""
    src = SourceTables(spark, source_dir)
    declared = drift.inventory(spark, {n: spark.createDataFrame([], declared_schema(n))
                                       for n in SOURCE_TABLES})
    actual = drift.inventory(spark, {n: spark.read.parquet(src.location(n)) for n in SOURCE_TABLES})
    return drift.schema_drift(declared, actual)


def curated_models(src: SourceTables) -> dict[str, DataFrame]:
    """The curated models as lazy plans (used here only for their schemas)."""
    practices = cur.practices_in_scope(src.practice_dictionary)
    ids = cur.kept_patient_ids(src.patient, practices)
    cm = src.concept_map
    return {
        "patient": cur.curate_patient(src.patient, practices, cm),
        "observation": cur.curate_observation(src.observation, practices, ids, cm),
        "episode_of_care": cur.curate_episode_of_care(src.episode_of_care, practices, ids, cm),
        "medication_order": cur.curate_medication_order(src.medication_order, practices, ids, cm),
        "organisation": cur.curate_organisation(src.organisation),
        "local_clinical_code": cur.curate_local_clinical_code(src.local_clinical_code),
    }


def schema_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each curated model's columns differ from its raw feed's stored columns."""
    src = SourceTables(spark, source_dir)
    models = curated_models(src)
    before = drift.inventory(spark, {n: to_snake_case(spark.read.parquet(src.location(n)))
                                     for n in models})
    after = drift.inventory(spark, models)
    return drift.schema_changes(before, after)
