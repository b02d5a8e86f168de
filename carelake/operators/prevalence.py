"""Prevalence of conditions, compared between places whose people differ in age."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.expressions import LIFE_STAGE_LABELS, UNKNOWN_STAGE


def standardised_prevalence(population: DataFrame, cases: DataFrame, place: str, condition: str) -> DataFrame:
    """Patients, cases and expected cases for each place and condition.

    ``population`` has ``place``, ``patient_id`` and ``life_stage``; ``cases`` has ``patient_id``
    and ``condition``, repeats allowed. A place expects, in each life stage, the share of cases
    that all places have together. ``ratio`` is cases to expected cases, NULL if none is expected.
    """
    people = population.groupBy(place, "life_stage").agg(F.count("*").alias("patients"))
    everyone = people.groupBy("life_stage").agg(F.sum("patients").alias("__people"))
    found = (population.join(cases.select("patient_id", condition).distinct(), "patient_id")
             .groupBy(place, condition, "life_stage").agg(F.count("*").alias("cases")))
    stages = F.array(*map(F.lit, (*LIFE_STAGE_LABELS, UNKNOWN_STAGE)))
    shares = (found.select(condition).distinct().withColumn("life_stage", F.explode(stages))
              .join(found.groupBy(condition, "life_stage").agg(F.sum("cases").alias("__cases")),
                    [condition, "life_stage"], "left")
              .join(everyone, "life_stage")
              .select(condition, "life_stage", (F.coalesce("__cases", F.lit(0)) / F.col("__people")).alias("__share")))
    expected = people.join(shares, "life_stage").groupBy(place, condition).agg(
        F.sum("patients").alias("patients"), F.sum(F.col("patients") * F.col("__share")).alias("expected"))
    counted = found.groupBy(place, condition).agg(F.sum("cases").alias("cases"))
    return expected.join(counted, [place, condition], "left").select(
        place, condition, "patients", F.coalesce("cases", F.lit(0)).cast("bigint").alias("cases"), "expected",
        F.when(F.col("expected") > 0, F.coalesce("cases", F.lit(0)) / F.col("expected")).alias("ratio"))
