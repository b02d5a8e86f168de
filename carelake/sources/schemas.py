"""Declared schemas of the source tables, in declared column order.

Text keys are strings, load and clinical times are ``timestamp_ntz`` and counts are
``bigint``. Every column is nullable: the sources promise no keys or nullability.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TYPES: dict[str, DataType] = {
    "string": StringType(), "bigint": LongType(), "int": IntegerType(), "double": DoubleType(),
    "boolean": BooleanType(), "binary": BinaryType(), "date": DateType(),
    "timestamp_ntz": TimestampNTZType(),
}

_DDL = {
    "practice_dictionary": (
        "sk_organisation_id_practice bigint, practice_code string, practice_name string, "
        "sk_organisation_id_network bigint, network_code string, network_name string, "
        "sk_organisation_id_commissioner bigint, commissioner_code string, commissioner_name string, "
        "sk_organisation_id_stp bigint, stp_code string, stp_name string"
    ),
    "organisation": (
        "lds_record_id string, id string, organisation_code string, assigning_authority_code string, "
        "name string, type_code string, type_desc string, postcode string, "
        "parent_organisation_id string, open_date timestamp_ntz, close_date timestamp_ntz, "
        "is_obsolete boolean, record_owner_organisation_code string, lds_is_deleted boolean, "
        "lds_start_date_time timestamp_ntz"
    ),
    "list_size": "code string, gp_practice string, list_size bigint",
    "concept": (
        "id string, lds_id string, lds_business_key string, lds_dataset_id string, system string, "
        "code string, display string, is_mapped boolean, use_count bigint, "
        "lds_start_date_time timestamp_ntz"
    ),
    "concept_map": (
        "id string, lds_id string, lds_business_key string, lds_dataset_id string, "
        "concept_map_id string, concept_map_resource_id string, concept_map_url string, "
        "concept_map_version string, source_code_id string, source_system string, "
        "source_code string, source_display string, target_code_id string, target_system string, "
        "target_code string, target_display string, is_primary boolean, is_active boolean, "
        "equivalence string, lds_start_date_time timestamp_ntz"
    ),
    "local_clinical_code": (
        "emis_code_id bigint, emis_code_concept_id string, emis_code_concept_binary_id binary, "
        "term string, read_term_id string, snomed_ct_concept_id bigint, "
        "snomed_concept_ref_id string, snomed_ct_description_id bigint, national_code string, "
        "national_code_category string, national_description string, emis_code_category string, "
        "emis_parent_code_id bigint, lds_start_date_time timestamp_ntz"
    ),
    "snomed_concept": (
        "id bigint, effective_time timestamp_ntz, active boolean, module_id bigint, "
        "definition_status_id bigint"
    ),
    "snomed_history": (
        "old_concept_id bigint, old_concept_status bigint, new_concept_id bigint, "
        "new_concept_status bigint, path string, is_ambiguous boolean, iterations bigint, "
        "old_concept_fully_specified_name string, new_concept_fully_specified_name string, "
        "new_concept_fully_specified_name_status bigint"
    ),
    "patient": (
        "lds_record_id string, id string, nhs_number_hash binary, sk_patient_id bigint, "
        "title string, gender_concept_id string, registered_practice_id string, "
        "birth_year bigint, birth_month bigint, death_year bigint, death_month bigint, "
        "is_confidential boolean, is_dummy_patient boolean, is_spine_sensitive boolean, "
        "record_owner_organisation_code string, lds_datetime_data_acquired timestamp_ntz, "
        "lds_is_deleted boolean, lds_start_date_time timestamp_ntz"
    ),
    "episode_of_care": (
        "lds_record_id string, id string, organisation_id_publisher string, "
        "organisation_id_managing string, patient_id string, person_id string, "
        "episode_type_source_concept_id string, episode_status_source_concept_id string, "
        "episode_of_care_start_date timestamp_ntz, episode_of_care_end_date timestamp_ntz, "
        "care_manager_practitioner_id string, organisation_code_publisher string, "
        "organisation_code_managing string, record_owner_organisation_code string, "
        "lds_source_record_binary_id binary, lds_is_deleted boolean, "
        "lds_start_date_time timestamp_ntz"
    ),
    "observation": (
        "lds_record_id string, id string, patient_id string, person_id string, "
        "encounter_id string, practitioner_id string, parent_observation_id string, "
        "clinical_effective_date timestamp_ntz, date_precision_concept_id string, "
        "result_value double, result_value_units_concept_id string, result_date timestamp_ntz, "
        "result_text string, is_problem boolean, is_review boolean, "
        "problem_end_date timestamp_ntz, observation_source_concept_id string, "
        "age_at_event bigint, episodicity_concept_id string, is_primary boolean, "
        "date_recorded timestamp_ntz, is_problem_deleted boolean, is_confidential boolean, "
        "record_owner_organisation_code string, lds_datetime_data_acquired timestamp_ntz, "
        "lds_is_deleted boolean, lds_start_date_time timestamp_ntz"
    ),
    "medication_order": (
        "lds_record_id string, id string, organisation_id string, person_id string, "
        "patient_id string, medication_statement_id string, practitioner_id string, "
        "clinical_effective_date timestamp_ntz, date_precision_concept_id string, dose string, "
        "quantity_value double, quantity_unit string, duration_days bigint, "
        "estimated_cost double, medication_name string, "
        "medication_order_source_concept_id string, bnf_reference string, age_at_event bigint, "
        "issue_method string, date_recorded timestamp_ntz, is_confidential boolean, "
        "record_owner_organisation_code string, lds_is_deleted boolean, "
        "lds_start_date_time timestamp_ntz"
    ),
}

SOURCE_TABLES = tuple(_DDL)

# Outside tables that counts and cohorts are compared or selected with; audits leave them out.
_DDL |= {
    "concept_map_extra": (
        "id string, source_code_id string, source_system string, source_code string, "
        "source_display string, target_code_id string, target_system string, target_code string, "
        "target_display string, lds_start_date_time timestamp_ntz"
    ),
    "code_clusters": "cluster_id string, snomed_code string",
    "published_counts": (
        "practice_code string, commissioner_code string, extract_date timestamp_ntz, age string, "
        "number_of_patients bigint"
    ),
    "registry": (
        "registration_id string, person_id string, practice_code string, "
        "effective_from timestamp_ntz, effective_to timestamp_ntz, date_of_death timestamp_ntz, "
        "removal_date timestamp_ntz, merged_into_person_id string"
    ),
}

DECLARED_TABLES = tuple(_DDL)

# Tables that receive re-sent versions of a record under the same id.
GROWING_TABLES = ("patient", "episode_of_care", "observation", "medication_order")


def declared_columns(name: str) -> list[tuple[str, str]]:
    """``(column, type name)`` pairs of a source table, in declared order."""
    return [tuple(part.split()) for part in _DDL[name].split(", ")]


def declared_schema(name: str) -> StructType:
    """The declared schema of a source table (every column nullable)."""
    return StructType([StructField(c, _TYPES[t], True) for c, t in declared_columns(name)])
