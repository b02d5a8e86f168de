"""Registered-patient counts per practice on a date.

An episode of care is a dated registration of a patient with a practice. A patient is
registered on a date when an episode holds it (``start <= d < end``, NULL end open),
the patient is alive on it, and the patient has a registry key (``sk_patient_id``).
Dates compare as timestamps with the date's midnight. Sensitive and dummy patients
count here; callers choose the input.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions.expressions import calendar_age, life_stage, mid_month_date
from carelake.operators.relational import (
    active_on,
    alive_on,
    exists_in,
    latest_per_key,
    lookup_join,
)

UNKNOWN_TYPE = "Unknown Type"

# Episode type labels per registration group (exact text; case and spaces matter).
REGULAR_TYPES = ("Regular",)
TEMPORARY_TYPES = ("Temporary",)
EMERGENCY_TYPES = ("Emergency", "Immediately Necessary")
PRIVATE_TYPES = ("Private",)
OTHER_REGISTRATION_TYPES = ("Externally Registered", "Community Registered",
                            "Walk-In Patient", "Pre Registration")
CLINICAL_SERVICE_TYPES = ("Rheumatology", "Dermatology", "Minor Surgery", "Ultrasound",
                          "Rehabilitation", "Contraceptive Services", "Child Health Services",
                          "Maternity Services", "Yellow Fever", "Acupuncture", "Diabetic")
OTHER_TYPES = ("Other",)

TYPE_GROUPS = (
    ("type_regular", REGULAR_TYPES),
    ("type_temporary", TEMPORARY_TYPES),
    ("type_emergency", EMERGENCY_TYPES),
    ("type_private", PRIVATE_TYPES),
    ("type_other_registrations", OTHER_REGISTRATION_TYPES),
    ("type_clinical_services", CLINICAL_SERVICE_TYPES),
    ("type_other", OTHER_TYPES),
)

# SNOMED code of a regular (permanent) GP registration.
REGULAR_REGISTRATION_CODE = "24531000000104"

REGISTRATION_COLUMNS = ("sk_patient_id", "organisation_id_publisher", "episode_id", "patient_id",
                        "episode_of_care_start_date", "episode_of_care_end_date",
                        "episode_type_display")


def living_patient_keys(patients: DataFrame, as_of: dt.date) -> DataFrame:
    """Distinct ``(patient_id, sk_patient_id)`` of patient rows with a key, alive on ``as_of``.

    A patient id with several rows passes when any of its rows passes.
    """
    return (patients
            .filter(F.col("sk_patient_id").isNotNull()
                    & alive_on("death_year", "death_month", as_of))
            .select(F.col("id").alias("patient_id"), "sk_patient_id")
            .distinct())


def active_episodes(episodes: DataFrame, as_of: dt.date) -> DataFrame:
    """Episodes with a patient and a publisher that hold ``as_of``."""
    return episodes.filter(
        F.col("patient_id").isNotNull()
        & F.col("organisation_id_publisher").isNotNull()
        & active_on("episode_of_care_start_date", "episode_of_care_end_date", as_of))


def with_episode_type(episodes: DataFrame, concepts: DataFrame) -> DataFrame:
    """Add ``episode_type_display`` from the concept table; ``Unknown Type`` when missing."""
    labels = concepts.select(F.col("id").alias("__type_id"),
                             F.col("display").alias("__type_display"))
    return (lookup_join(episodes, labels, "episode_type_source_concept_id", "__type_id")
            .withColumn("episode_type_display",
                        F.coalesce(F.col("__type_display"), F.lit(UNKNOWN_TYPE)))
            .drop("__type_display"))


def _one_per_patient_and_practice(df: DataFrame) -> DataFrame:
    return latest_per_key(df, ["sk_patient_id", "organisation_id_publisher"],
                          [F.col("episode_of_care_start_date").desc(), F.col("id").asc()])


def active_registrations(episodes: DataFrame, patients: DataFrame, concepts: DataFrame,
                         as_of: dt.date) -> DataFrame:
    """Each patient's active registration per publishing practice on ``as_of``.

    One row per ``(sk_patient_id, organisation_id_publisher)``: the episode with the
    latest start, then the smallest id, with its type label.
    """
    eps = active_episodes(episodes, as_of).select(
        "id", "patient_id", "organisation_id_publisher", "episode_type_source_concept_id",
        "episode_of_care_start_date", "episode_of_care_end_date")
    joined = eps.join(living_patient_keys(patients, as_of), "patient_id")
    typed = with_episode_type(joined, concepts)
    return (_one_per_patient_and_practice(typed)
            .select("sk_patient_id", "organisation_id_publisher",
                    F.col("id").alias("episode_id"), "patient_id",
                    "episode_of_care_start_date", "episode_of_care_end_date",
                    "episode_type_display"))


def practice_codes(organisations: DataFrame) -> DataFrame:
    """Organisation id to practice code and name, for organisations with a code."""
    return (organisations.filter(F.col("organisation_code").isNotNull())
            .select(F.col("id").alias("__org_id"),
                    F.col("organisation_code").alias("practice_code"),
                    F.col("name").alias("practice_name")))


def registration_type_mix(registrations: DataFrame, organisations: DataFrame) -> DataFrame:
    """Distinct registered patients per practice, in total and in eight type groups.

    Each group sums the distinct patients of each type label in it; ``Unknown Type``
    counts only in the total; any other label outside the named groups is unmapped.
    The plan makes one set of type labels per patient and practice (at most the
    number of labels), then a single partial-aggregated count per practice.
    """
    orgs = practice_codes(organisations)
    regs = registrations.join(orgs, F.col("organisation_id_publisher") == F.col("__org_id"))
    per_patient = (regs.groupBy("practice_code", "practice_name", "sk_patient_id")
                   .agg(F.collect_set("episode_type_display").alias("types")))

    def in_group(labels: Sequence[str]):
        return F.size(F.array_intersect(F.col("types"),
                                        F.array(*[F.lit(x) for x in labels])))

    known = [x for _, labels in TYPE_GROUPS for x in labels] + [UNKNOWN_TYPE]
    aggs = [F.count(F.lit(1)).alias("registered_patients")]
    aggs += [F.sum(in_group(labels)).cast("bigint").alias(name) for name, labels in TYPE_GROUPS]
    aggs.append(F.sum(F.size("types") - in_group(known)).cast("bigint").alias("type_unmapped"))
    return per_patient.groupBy("practice_code", "practice_name").agg(*aggs)


def registrations_by_mapped_type(episodes: DataFrame, patients: DataFrame,
                                 concept_map: DataFrame, organisations: DataFrame,
                                 as_of: dt.date,
                                 target_code: str = REGULAR_REGISTRATION_CODE) -> DataFrame:
    """Registered patients per practice, counting only episodes whose type maps to
    ``target_code`` in the raw concept map (the type filter comes before the choice of
    one episode per patient and practice)."""
    regular_types = (concept_map.filter(F.col("target_code") == F.lit(target_code))
                     .select(F.col("source_code_id").alias("episode_type_source_concept_id")))
    eps = exists_in(active_episodes(episodes, as_of),
                    regular_types.distinct(),
                    "episode_type_source_concept_id")
    joined = eps.select("id", "patient_id", "organisation_id_publisher",
                        "episode_of_care_start_date") \
        .join(living_patient_keys(patients, as_of), "patient_id")
    kept = _one_per_patient_and_practice(joined)
    orgs = practice_codes(organisations)
    return (kept.join(orgs, F.col("organisation_id_publisher") == F.col("__org_id"))
            .groupBy("practice_code")
            .agg(F.count_distinct("sk_patient_id").alias("registered_patients")))


def registrations_by_life_stage(episodes: DataFrame, patients: DataFrame, concepts: DataFrame,
                                organisations: DataFrame, as_of: dt.date,
                                types: Sequence[str] = REGULAR_TYPES) -> DataFrame:
    """Regular registrations per practice and life-stage band, beside the practice total.

    Episodes are filtered to the type first, then one is kept per patient and practice.
    Age is ``year(as_of) - birth_year``; NULL or negative ages are dropped. The
    practice total counts distinct patients over all bands.
    """
    eps = with_episode_type(active_episodes(episodes, as_of), concepts) \
        .filter(F.col("episode_type_display").isin(list(types)))
    living = (patients
              .filter(F.col("sk_patient_id").isNotNull()
                      & alive_on("death_year", "death_month", as_of))
              .select(F.col("id").alias("patient_id"), "sk_patient_id", "birth_year")
              .distinct())
    joined = eps.select("id", "patient_id", "organisation_id_publisher",
                        "episode_of_care_start_date").join(living, "patient_id")
    kept = latest_per_key(joined, ["sk_patient_id", "organisation_id_publisher"],
                          [F.col("episode_of_care_start_date").desc(), F.col("id").asc(),
                           F.col("birth_year").desc_nulls_last()])
    orgs = practice_codes(organisations)
    aged = (kept.join(orgs, F.col("organisation_id_publisher") == F.col("__org_id"))
            .withColumn("age", calendar_age("birth_year", as_of))
            .filter(F.col("age").isNotNull() & (F.col("age") >= 0))
            .withColumn("life_stage", life_stage("age"))
            .select("practice_code", "life_stage", "sk_patient_id")
            .distinct())
    by_stage = aged.groupBy("practice_code", "life_stage").agg(
        F.count(F.lit(1)).alias("patients"))
    totals = (aged.select("practice_code", "sk_patient_id").distinct()
              .groupBy("practice_code").agg(F.count(F.lit(1)).alias("practice_total")))
    return by_stage.join(totals, "practice_code")


def _first_month_from(time: Column, start: dt.date) -> Column:
    """Number of the first month start at or after ``time``, counted from that of ``start``."""
    day = F.to_date(time)
    at_start = (F.dayofmonth(day) == 1) & (time == day.cast("timestamp_ntz"))
    number = F.year(day) * 12 + F.month(day) - (start.year * 12 + start.month)
    return number + F.when(at_start, 0).otherwise(1)


def registration_flow(episodes: DataFrame, patients: DataFrame, concepts: DataFrame,
                      organisations: DataFrame, first: dt.date, last: dt.date,
                      types: Sequence[str] = REGULAR_TYPES) -> DataFrame:
    """Patients registered, joined and departed per practice at each month start.

    ``first`` and ``last`` are month starts. A patient's overlapping or adjoining stays at a
    practice are one stay; only the months in which stays begin and end are counted, and
    running sums give the patients registered. So the work grows with the episodes, not
    with the months that they last. Joined and departed compare with one month start earlier.
    """
    before = dt.date(first.year - (first.month == 1), (first.month - 2) % 12 + 1, 1)
    months = (last.year - before.year) * 12 + last.month - before.month
    labels = concepts.filter(F.col("display").isin(list(types))).select("id")
    died = mid_month_date("death_year", "death_month").cast("timestamp_ntz")
    people = (patients.filter(F.col("sk_patient_id").isNotNull())
              .select(F.col("id").alias("patient_id"), "sk_patient_id",
                      _first_month_from(died, before).alias("__died")).distinct())
    regular = exists_in(episodes, labels, episodes["episode_type_source_concept_id"] == labels["id"])
    orgs = practice_codes(organisations).drop("practice_name")
    stays = (regular.filter(F.col("episode_of_care_start_date").isNotNull())
             .select("patient_id", "organisation_id_publisher",
                     _first_month_from(F.col("episode_of_care_start_date"), before).alias("__from"),
                     _first_month_from(F.col("episode_of_care_end_date"), before).alias("__to"))
             .join(people, "patient_id")
             .join(orgs, F.col("organisation_id_publisher") == F.col("__org_id"))
             .select("practice_code", "sk_patient_id", F.greatest("__from", F.lit(0)).alias("start"),
                     F.least("__to", "__died", F.lit(months + 1)).alias("end"))
             .filter(F.col("start") < F.col("end")))

    person = Window.partitionBy("practice_code", "sk_patient_id").orderBy("start", "end")
    earlier = person.rowsBetween(Window.unboundedPreceding, -1)
    so_far = person.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marked = stays.select(
        "practice_code", "start", F.max("end").over(so_far).alias("end"),
        F.max("end").over(earlier).alias("__before"), F.lead("start").over(person).alias("__next"))
    begins = F.col("__before").isNull() | (F.col("start") > F.col("__before"))
    ends = F.col("__next").isNull() | (F.col("__next") > F.col("end"))
    change = lambda month, joined, departed: F.struct(
        month.alias("number"), joined.cast("bigint").alias("joined"), departed.cast("bigint").alias("departed"))
    changes = marked.select("practice_code", F.inline(F.array(
        change(F.col("start"), begins, F.lit(0)), change(F.col("end"), F.lit(0), ends))))
    every_month = orgs.select("practice_code").distinct().select(
        "practice_code", F.explode(F.sequence(F.lit(0), F.lit(months))).alias("number"),
        F.lit(0).cast("bigint").alias("joined"), F.lit(0).cast("bigint").alias("departed"))
    monthly = changes.unionByName(every_month).groupBy("practice_code", "number").agg(
        F.sum("joined").alias("joined"), F.sum("departed").alias("departed"))
    running = Window.partitionBy("practice_code").orderBy("number")
    return (monthly.withColumn("registered", F.sum(F.col("joined") - F.col("departed")).over(running))
            .filter(F.col("number").between(1, months)
                    & (F.greatest("registered", "joined", "departed") > 0))
            .select("practice_code", F.add_months(F.lit(before), F.col("number")).alias("month"),
                    "registered", "joined", "departed"))


def death_date_estimates(patients: DataFrame) -> DataFrame:
    """Estimated death date (middle of the recorded month) per distinct patient death record."""
    return (patients.filter(F.col("death_year").isNotNull())
            .select("id", "death_year", "death_month").distinct()
            .withColumn("death_date", mid_month_date("death_year", "death_month")))


def patient_life_stage(patients: DataFrame, as_of: dt.date) -> DataFrame:
    """Age in calendar years on ``as_of`` and its life-stage band, per distinct patient."""
    return (patients.select("id", "birth_year").distinct()
            .withColumn("age", calendar_age("birth_year", as_of))
            .withColumn("life_stage", life_stage("age")))


def decode_episode_types(episodes: DataFrame, concepts: DataFrame) -> DataFrame:
    """Every episode with its type label, ``Unknown Type`` when it has none."""
    return with_episode_type(episodes.select("id", "episode_type_source_concept_id"),
                             concepts).select("id", "episode_type_display")
