"""Curated models: source tables limited to in-scope practices and kept patients,
with a numeric person key and decoded clinical codes.

Most models are declarations for one function, :func:`curate`, whose steps are

* **practices** - keep rows whose owner code is an in-scope practice (a semi join
  against the practices in scope);
* **patients**  - keep rows whose patient is a kept (curated) patient (a semi join);
* **required**  - drop rows missing a required value (load time, main code...);
* **latest**    - keep the newest version per ``id`` (exact repeats count once);
* **person key** - replace ``person_id`` with its 14-digit numeric key;
* **roles**     - decode coded columns through the enriched concept map.

Rows are reduced before they are decoded, and the map is reduced to one row per
source code when a model wants one row per record, so no window ever runs over the
decoded (wider) rows. Semi joins never multiply rows, so a practice listed twice
cannot duplicate events.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.expressions import numeric_person_id
from carelake.operators.relational import (
    attach_parent,
    exclude_flagged,
    latest_per_key,
    require_not_null,
    scope_to_patients,
    scope_to_practices,
)
from carelake.operators.terminology import (
    MAIN_CONCEPT_FIELDS,
    decode_role,
    role_fields,
)

# Health areas whose practices are in scope.
IN_SCOPE_AREAS = ("Z9B2Z", "QMJ", "QRV")

SENSITIVE_FLAGS = ("is_spine_sensitive", "is_confidential", "is_dummy_patient")


def practices_in_scope(dictionary: DataFrame, area_codes: Sequence[str] = IN_SCOPE_AREAS) -> DataFrame:
    """Distinct practices of the in-scope health areas with a non-NULL code."""
    return (dictionary.filter(F.col("stp_code").isin(list(area_codes))
                              & F.col("practice_code").isNotNull())
            .select("practice_code", "practice_name", "stp_code", "stp_name")
            .distinct())


@dataclass(frozen=True)
class Role:
    """A coded column decoded through the map.

    ``fields`` maps output names to map columns; ``best`` keeps one map row per code
    (the alphabetically first target label), otherwise every match gives a row.
    """
    column: str
    fields: dict[str, str]
    best: bool = True


@dataclass(frozen=True)
class CurationSpec:
    """Declaration of one curated model."""
    name: str
    owner: str | None = "record_owner_organisation_code"
    patient_scoped: bool = True
    hash_person: bool = True
    required: tuple[str, ...] = ("lds_start_date_time",)
    latest_per_id: bool = False
    roles: tuple[Role, ...] = ()
    drop: tuple[str, ...] = ()
    columns: tuple[str, ...] | None = None
    keep_person_uuid: bool = False


def main_role(column: str) -> Role:
    return Role(column, dict(MAIN_CONCEPT_FIELDS))


def role(column: str, name: str, best: bool = True) -> Role:
    return Role(column, role_fields(name), best)


def _latest_version(df: DataFrame) -> DataFrame:
    """Newest version per ``id``; exact repeats are one, remaining ties break on record id."""
    return latest_per_key(df, ["id"], [F.col("lds_start_date_time").desc_nulls_last(),
                                       F.col("lds_record_id").desc_nulls_last()])


def decode_concepts(df: DataFrame, concept_map: DataFrame | None,
                    roles: Sequence[Role]) -> DataFrame:
    """Join the map once per coded column and add each role's codes and labels."""
    for r in roles:
        df = decode_role(df, concept_map, r.column, r.fields, best=r.best)
    return df


def curate(source: DataFrame, spec: CurationSpec, practices: DataFrame | None,
           kept_patient_ids: DataFrame | None, concept_map: DataFrame | None) -> DataFrame:
    """Apply a model's declared steps to its source table."""
    df = source
    if spec.required:
        df = require_not_null(df, spec.required)
    if spec.owner is not None:
        df = scope_to_practices(df, practices, spec.owner)
    if spec.patient_scoped:
        df = scope_to_patients(df, kept_patient_ids)
    if spec.latest_per_id:
        df = _latest_version(df)
    if spec.hash_person:
        if spec.keep_person_uuid:
            df = df.withColumn("person_uuid", F.col("person_id"))
        df = df.withColumn("person_id", numeric_person_id("person_id"))
    df = decode_concepts(df, concept_map, spec.roles)
    if spec.drop:
        df = df.drop(*spec.drop)
    if spec.columns:
        df = df.select(*spec.columns)
    return df


# -- patients ------------------------------------------------------------------------

PATIENT_COLUMNS = (
    "lds_record_id", "id", "nhs_number_hash", "sk_patient_id", "title", "gender_concept_id",
    "gender_source_code", "gender_source_display", "gender_code", "gender_display",
    "registered_practice_id", "birth_year", "birth_month", "death_year", "death_month",
    "is_confidential", "is_dummy_patient", "is_spine_sensitive",
    "record_owner_organisation_code", "lds_datetime_data_acquired", "lds_is_deleted",
    "lds_start_date_time",
)


def kept_patients(patients: DataFrame, practices: DataFrame) -> DataFrame:
    """Patient rows in scope, with a registry key and no sensitive flag (NULL excludes)."""
    df = patients.filter(F.col("sk_patient_id").isNotNull())
    df = exclude_flagged(df, SENSITIVE_FLAGS)
    return scope_to_practices(df, practices)


def kept_patient_ids(patients: DataFrame, practices: DataFrame) -> DataFrame:
    """Distinct ids of kept patients: the key set every patient-scoped model uses."""
    return kept_patients(patients, practices).select("id").distinct()


def curate_patient(patients: DataFrame, practices: DataFrame, concept_map: DataFrame) -> DataFrame:
    """Kept patient rows (versions and repeats included) with gender decoded.

    Every matching map row gives a row; a patient with no match keeps one row with
    NULL gender fields.
    """
    df = kept_patients(patients, practices)
    return decode_role(df, concept_map, "gender_concept_id",
                       role_fields("gender")).select(*PATIENT_COLUMNS)


# -- events --------------------------------------------------------------------------

OBSERVATION_COLUMNS = (
    "id", "lds_record_id", "patient_id", "person_id", "encounter_id", "practitioner_id",
    "parent_observation_id", "clinical_effective_date", "date_precision_concept_id",
    "result_value", "result_value_units_concept_id", "result_unit_code", "result_unit_display",
    "result_date", "result_text", "is_problem", "is_review", "problem_end_date",
    "observation_source_concept_id", "mapped_concept_id", "mapped_concept_code",
    "mapped_concept_display", "source_code", "source_display", "source_system",
    "target_system", "age_at_event", "episodicity_concept_id", "is_primary", "date_recorded",
    "is_problem_deleted", "is_confidential", "lds_is_deleted", "record_owner_organisation_code",
    "lds_datetime_data_acquired", "lds_start_date_time",
)

OBSERVATION = CurationSpec(
    name="observation",
    required=("observation_source_concept_id", "lds_start_date_time"),
    latest_per_id=True,
    roles=(main_role("observation_source_concept_id"),
           Role("result_value_units_concept_id",
                {"result_unit_code": "target_code", "result_unit_display": "target_display"})),
    columns=OBSERVATION_COLUMNS,
)

EPISODE_OF_CARE_COLUMNS = (
    "id", "organisation_id_publisher", "organisation_id_managing", "patient_id", "person_id",
    "episode_type_source_concept_id", "episode_type_source_code", "episode_type_source_display",
    "episode_type_code", "episode_type_display", "episode_status_source_concept_id",
    "episode_status_source_code", "episode_status_source_display", "episode_status_code",
    "episode_status_display", "episode_of_care_start_date", "episode_of_care_end_date",
    "care_manager_practitioner_id", "organisation_code_publisher", "organisation_code_managing",
    "lds_is_deleted", "lds_start_date_time",
)

EPISODE_OF_CARE = CurationSpec(
    name="episode_of_care",
    owner="organisation_code_publisher",
    roles=(role("episode_type_source_concept_id", "episode_type", best=False),
           role("episode_status_source_concept_id", "episode_status", best=False)),
    drop=("lds_record_id", "record_owner_organisation_code", "lds_source_record_binary_id"),
    columns=EPISODE_OF_CARE_COLUMNS,
)

MEDICATION_ORDER_COLUMNS = (
    "id", "lds_record_id", "organisation_id", "patient_id", "person_id",
    "medication_statement_id", "practitioner_id", "clinical_effective_date",
    "date_precision_concept_id", "date_precision_source_code", "date_precision_source_display",
    "date_precision_code", "date_precision_display", "dose", "quantity_value", "quantity_unit",
    "duration_days", "estimated_cost", "medication_name", "medication_order_source_concept_id",
    "mapped_concept_id", "mapped_concept_code", "mapped_concept_display", "source_code",
    "source_display", "source_system", "target_system", "medication_statement_source_concept_id",
    "statement_medication_name", "bnf_reference", "bnf_code",
    "bnf_chapter", "bnf_section", "bnf_name", "age_at_event", "issue_method", "date_recorded",
    "is_confidential", "lds_is_deleted", "record_owner_organisation_code",
    "lds_start_date_time",
)

MEDICATION_ORDER = CurationSpec(
    name="medication_order",
    required=("medication_order_source_concept_id", "lds_start_date_time"),
    latest_per_id=True,
    roles=(main_role("medication_order_source_concept_id"),
           role("date_precision_concept_id", "date_precision")),
)

ORGANISATION = CurationSpec(
    name="organisation", owner=None, patient_scoped=False, hash_person=False,
    required=("organisation_code", "lds_start_date_time"))

LOCAL_CLINICAL_CODE = CurationSpec(
    name="local_clinical_code", owner=None, patient_scoped=False, hash_person=False,
    required=("snomed_ct_concept_id",), drop=("emis_code_concept_binary_id",))


def curate_observation(observations: DataFrame, practices: DataFrame, patient_ids: DataFrame,
                       concept_map: DataFrame) -> DataFrame:
    """One row per observation id (its newest version), decoded and keyed."""
    return curate(observations, OBSERVATION, practices, patient_ids, concept_map)


def curate_episode_of_care(episodes: DataFrame, practices: DataFrame, patient_ids: DataFrame,
                           concept_map: DataFrame) -> DataFrame:
    """Episodes of kept patients at publishing practices in scope, type and status decoded."""
    return curate(episodes, EPISODE_OF_CARE, practices, patient_ids, concept_map)


def classify_drugs(orders: DataFrame, classes: DataFrame | None = None) -> DataFrame:
    """Add BNF chapter, section, code and name.

    With a class table ``(snomed_code, bnf_chapter, bnf_section, bnf_code, bnf_name)``
    the mapped code is looked up in it. Without one, the hierarchy is read from the
    order's own BNF reference: a BNF code starts with its 2-digit chapter and its
    4-digit section.
    """
    if classes is not None:
        c = classes.withColumnRenamed("snomed_code", "__snomed")
        return orders.join(c, F.col("mapped_concept_code") == F.col("__snomed"), "left") \
            .drop("__snomed")
    ref = F.nullif(F.trim(F.col("bnf_reference")), F.lit(""))
    return orders.select(
        "*",
        ref.alias("bnf_code"),
        F.when(F.length(ref) >= 2, F.substring(ref, 1, 2)).alias("bnf_chapter"),
        F.when(F.length(ref) >= 4, F.substring(ref, 1, 4)).alias("bnf_section"),
        F.lit(None).cast("string").alias("bnf_name"))


STATEMENT_FIELDS = {"medication_statement_source_concept_id": "medication_statement_source_concept_id",
                    "statement_medication_name": "medication_name"}


def curate_medication_order(orders: DataFrame, practices: DataFrame, patient_ids: DataFrame,
                            concept_map: DataFrame, classes: DataFrame | None = None,
                            statements: DataFrame | None = None) -> DataFrame:
    """One row per medication order id, decoded, keyed and classified.

    The raw statement each order belongs to supplies its concept id and medication name
    (NULL where no statement table is given or the statement is unknown).
    """
    df = curate(orders, MEDICATION_ORDER, practices, patient_ids, concept_map)
    df = attach_parent(df, statements, "medication_statement_id", STATEMENT_FIELDS)
    return classify_drugs(df, classes).select(*MEDICATION_ORDER_COLUMNS)


def refused_rows(feed: DataFrame, code: str, practices: DataFrame, patients: DataFrame) -> DataFrame:
    """Feed rows that curation refuses, with all their columns and all ``reasons``.

    ``code`` is the feed's main coded column. Copies of a row (one ``lds_record_id``) are one.
    An older version of a record is tested like any row.
    """
    owners = practices.select(F.col("practice_code").alias("__owner")).distinct()
    kept = kept_patient_ids(patients, practices).withColumn("__kept", F.lit(True))
    known = patients.select("id").distinct().join(kept, "id", "left").withColumnRenamed("id", "__patient")
    tested = (feed.join(owners, F.col("record_owner_organisation_code") == F.col("__owner"), "left")
              .join(known, F.col("patient_id") == F.col("__patient"), "left"))
    reasons = F.concat_ws(
        "; ",
        F.when(F.col("lds_start_date_time").isNull(), "no load time"),
        F.when(F.col(code).isNull(), "no code"),
        F.when(F.col("__owner").isNull(), "practice out of scope"),
        F.when(F.col("__patient").isNull(), "unknown patient").when(F.col("__kept").isNull(), "excluded patient"))
    return (tested.select(*feed.columns, reasons.alias("reasons")).filter(F.col("reasons") != "")
            .dropDuplicates(["lds_record_id"]))


def prescribing_by_chapter(orders: DataFrame, practices: DataFrame, patient_ids: DataFrame) -> DataFrame:
    """Orders, patients and cost per practice, month and drug chapter.

    Orders are chosen as in the curated table. The chapter is the first two characters of the
    order's drug reference (``none`` without one); undated orders have a NULL month, and a
    NULL cost adds nothing.
    """
    kept = curate(orders, replace(MEDICATION_ORDER, roles=(), hash_person=False), practices, patient_ids, None)
    reference = F.nullif(F.col("bnf_reference"), F.lit(""))
    return (kept.groupBy(F.col("record_owner_organisation_code").alias("practice_code"),
                         F.trunc(F.to_date("clinical_effective_date"), "month").alias("month"),
                         F.coalesce(F.substring(reference, 1, 2), F.lit("none")).alias("chapter"))
            .agg(F.count(F.lit(1)).alias("orders"), F.count_distinct("patient_id").alias("patients"),
                 F.sum("estimated_cost").alias("cost")))


def curate_organisation(organisations: DataFrame) -> DataFrame:
    """Organisations with a code and a load time; closed, obsolete and deleted rows kept."""
    return curate(organisations, ORGANISATION, None, None, None)


def curate_local_clinical_code(local_codes: DataFrame) -> DataFrame:
    """Local codes with a SNOMED code, without the binary id; every row kept."""
    return curate(local_codes, LOCAL_CLINICAL_CODE, None, None, None)


def numeric_person_keys(events: DataFrame, column: str = "person_id") -> DataFrame:
    """One row per distinct person id text with its numeric key."""
    return (events.select(F.col(column).alias("person_uuid")).distinct()
            .withColumn("person_key", numeric_person_id("person_uuid")))


def decoded(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    return [F.col(c) for c in columns]


# -- every record type ------------------------------------------------------------------
# The models above carry their full column contracts. The catalog below declares the
# steps of every curated record type, including those whose source tables are not part
# of the sample data; those keep their source columns in stored order, followed by the
# decoded fields of each role.

def _scoped(name: str, required: tuple[str, ...] = ("lds_start_date_time",),
            **kw) -> CurationSpec:
    """A patient-level record: practice and patient scope, person key, required values."""
    return CurationSpec(name=name, required=required, **kw)


def _owned(name: str) -> CurationSpec:
    """A practice-level record: only the practice scope applies."""
    return CurationSpec(name=name, patient_scoped=False, hash_person=False, required=())


def _projection(name: str, drop: tuple[str, ...] = ()) -> CurationSpec:
    """A lookup passed through as stored (less any binary ids)."""
    return CurationSpec(name=name, owner=None, patient_scoped=False, hash_person=False,
                        required=(), drop=drop)


MEDICATION_STATEMENT = _scoped(
    "medication_statement",
    required=("medication_statement_source_concept_id", "lds_start_date_time"),
    latest_per_id=True,
    roles=(main_role("medication_statement_source_concept_id"),
           role("authorisation_type_concept_id", "authorisation_type"),
           role("date_precision_concept_id", "date_precision")))

RECORD_MODELS: dict[str, CurationSpec] = {s.name: s for s in (
    OBSERVATION,
    EPISODE_OF_CARE,
    MEDICATION_ORDER,
    MEDICATION_STATEMENT,
    ORGANISATION,
    LOCAL_CLINICAL_CODE,
    _scoped("allergy_intolerance", latest_per_id=True,
            roles=(main_role("allergy_intolerance_source_concept_id"),
                   role("date_precision_concept_id", "date_precision"))),
    _scoped("appointment", required=("patient_id", "start_date", "lds_start_date_time"),
            roles=(role("appointment_status_concept_id", "appointment_status", best=False),
                   role("booking_method_concept_id", "booking_method", best=False),
                   role("contact_mode_concept_id", "contact_mode", best=False))),
    _scoped("encounter"),
    _scoped("diagnostic_order"),
    _scoped("procedure_request"),
    _scoped("referral_request"),
    _scoped("flag"),
    _scoped("patient_address", required=("patient_id", "lds_start_date_time")),
    _scoped("patient_contact", required=()),
    _scoped("patient_registered_practitioner_in_role",
            required=("patient_id", "lds_start_date_time")),
    CurationSpec(name="patient_person", owner=None, keep_person_uuid=True),
    _owned("appointment_practitioner"),
    _owned("practitioner"),
    _owned("practitioner_in_role"),
    _owned("schedule"),
    _owned("schedule_practitioner"),
    _projection("emis_drug_code", drop=("olids_emis_drug_code_concept_binary_id",)),
    _projection("concept"),
    _projection("concept_map"),
    _projection("location"),
    _projection("location_contact"),
    _projection("patient_uprn"),
    _projection("postcode_hash"),
    _projection("ndoo_hashed"),
)}


def curate_record(source: DataFrame, name: str, practices: DataFrame | None,
                  patient_ids: DataFrame | None, concept_map: DataFrame | None,
                  classes: DataFrame | None = None,
                  statements: DataFrame | None = None) -> DataFrame:
    """Curate one record type by its declaration in :data:`RECORD_MODELS`.

    Prescribing records (orders and statements) are also classified by drug class, and
    orders take fields of their raw ``statements``.
    """
    df = curate(source, RECORD_MODELS[name], practices, patient_ids, concept_map)
    if name == "medication_order":
        df = attach_parent(df, statements, "medication_statement_id", STATEMENT_FIELDS)
        return classify_drugs(df, classes).select(*MEDICATION_ORDER_COLUMNS)
    if name == "medication_statement":
        return classify_drugs(df, classes)
    return df


def curate_person(people: DataFrame, patient_person: DataFrame, patients: DataFrame,
                  concepts: DataFrame) -> DataFrame:
    """People linked through the patient-person bridge to a kept patient.

    ``patient_person`` is the curated bridge (numeric ``person_id`` and the original
    ``person_uuid``) and ``patients`` the kept patient rows. ``id`` becomes the numeric
    key and ``person_uuid`` keeps the original. A missing gender falls back to the label
    of the gender concept on the person's most recently loaded patient row.
    """
    pat = patients.select(F.col("id").alias("__patient"), "gender_concept_id",
                          F.col("lds_start_date_time").alias("__loaded"))
    labels = concepts.select(F.col("id").alias("__concept"), F.col("display").alias("__gender"))
    linked = (patient_person.select(F.col("person_uuid").alias("__uuid"),
                                    F.col("patient_id").alias("__patient"))
              .join(pat, "__patient")
              .join(labels, F.col("gender_concept_id") == F.col("__concept"), "left"))
    fallback = latest_per_key(linked, ["__uuid"], [F.col("__loaded").desc_nulls_last(),
                                                   F.col("__patient").asc()])
    fallback = fallback.select("__uuid", F.col("__gender").alias("__fallback"))
    bridged = patient_person.select(F.col("person_uuid").alias("__uuid"))
    kept = people.join(bridged, people["id"] == F.col("__uuid"), "left_semi")
    out = kept.join(fallback, kept["id"] == fallback["__uuid"], "left")
    gender = (F.coalesce(F.col("gender"), F.col("__fallback")) if "gender" in people.columns
              else F.col("__fallback"))
    rest = [c for c in people.columns if c not in ("id", "gender")]
    return out.select(numeric_person_id(F.col("id")).alias("id"),
                      F.col("id").alias("person_uuid"), gender.alias("gender"), *rest)
