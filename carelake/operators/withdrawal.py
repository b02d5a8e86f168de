"""Patients who were kept once and whose newest record says that they must not be."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.operators.curation import kept_patient_ids
from carelake.operators.quality import latest_patient_version
from carelake.operators.relational import exists_in

_FLAG_REASONS = {"is_spine_sensitive": "sensitive", "is_confidential": "confidential", "is_dummy_patient": "dummy"}


def withdrawn_patients(patients: DataFrame, practices: DataFrame) -> DataFrame:
    """``patient_id`` and all ``reasons`` why the newest version is excluded.

    A missing flag excludes like a set one. Patients whose newest version may be kept are
    not listed, whatever older versions say.
    """
    owners = practices.select(F.col("practice_code").alias("__owner")).distinct()
    newest = exists_in(latest_patient_version(patients), kept_patient_ids(patients, practices), "id")
    reasons = F.concat_ws(
        "; ", *[F.when(F.coalesce(F.col(flag), F.lit(True)), reason) for flag, reason in _FLAG_REASONS.items()],
        F.when(F.col("sk_patient_id").isNull(), "no key"), F.when(F.col("__owner").isNull(), "out of scope"))
    return (newest.join(owners, F.col("record_owner_organisation_code") == F.col("__owner"), "left")
            .select(F.col("id").alias("patient_id"), reasons.alias("reasons")).where("reasons != ''"))
