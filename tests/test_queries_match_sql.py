"""Every job that has reference SQL returns the same rows as that SQL run in DuckDB.

Runs over the smallest tables and over the odd tables (NULLs, repeated rows and keys).
"""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from carelake.plans import care_use as use
from carelake.plans import cohorts as coh
from carelake.plans import curation as cur
from carelake.plans import quality as qual
from carelake.plans import reconciliation as rec
from carelake.plans import record_keeping as keep
from carelake.plans import registration as reg
from carelake.plans import registry as nat
from carelake.plans import stable as stb
from carelake.sources.schemas import DECLARED_TABLES

CASES = {
    "active_registrations": (reg.active_registrations, reg.ACTIVE_REGISTRATIONS_SQL),
    "registration_type_mix": (reg.registration_type_mix, reg.REGISTRATION_TYPE_MIX_SQL),
    "registrations_by_mapped_type": (reg.registrations_by_mapped_type,
                                     reg.REGISTRATIONS_BY_MAPPED_TYPE_SQL),
    "registrations_by_life_stage": (reg.registrations_by_life_stage,
                                    reg.REGISTRATIONS_BY_LIFE_STAGE_SQL),
    "registration_flow": (reg.registration_flow, reg.REGISTRATION_FLOW_SQL),
    "linked_people": (nat.linked_people, nat.LINKED_PEOPLE_SQL),
    "registration_agreement": (nat.registration_agreement, nat.REGISTRATION_AGREEMENT_SQL),
    "snapshot_changes": (qual.snapshot_changes, qual.SNAPSHOT_CHANGES_SQL),
    "value_references": (qual.value_references, qual.VALUE_REFERENCES_SQL),
    "drug_classes": (use.drug_classes, use.DRUG_CLASSES_SQL),
    "polypharmacy_peak": (use.polypharmacy_peak, use.POLYPHARMACY_PEAK_SQL),
    "people_seen": (use.people_seen, use.PEOPLE_SEEN_SQL),
    "cluster_incidence": (coh.cluster_incidence, coh.CLUSTER_INCIDENCE_SQL),
    "diabetes_weight_indicator": (coh.diabetes_weight_indicator, coh.DIABETES_WEIGHT_INDICATOR_SQL),
    "standardised_prevalence": (coh.standardised_prevalence, coh.STANDARDISED_PREVALENCE_SQL),
    "mapping_suggestions": (cur.mapping_suggestions, cur.MAPPING_SUGGESTIONS_SQL),
    "record_history": (keep.record_history, keep.RECORD_HISTORY_SQL),
    "withdraw_excluded_patients": (keep.withdraw_excluded_patients, keep.WITHDRAW_EXCLUDED_PATIENTS_SQL),
    "rejected_rows": (cur.rejected_rows, cur.REJECTED_ROWS_SQL),
    "prescribing_by_chapter": (cur.prescribing_by_chapter, cur.PRESCRIBING_BY_CHAPTER_SQL),
    "death_date_estimates": (reg.death_date_estimates, reg.DEATH_DATE_ESTIMATES_SQL),
    "patient_life_stage": (reg.patient_life_stage, reg.PATIENT_LIFE_STAGE_SQL),
    "decode_episode_types": (reg.decode_episode_types, reg.DECODE_EPISODE_TYPES_SQL),
    "reconcile_list_size": (rec.reconcile_list_size, rec.RECONCILE_LIST_SIZE_SQL),
    "reconciliation_summary": (rec.reconciliation_summary, rec.RECONCILIATION_SUMMARY_SQL),
    "critical_discrepancies": (rec.critical_discrepancies, rec.CRITICAL_DISCREPANCIES_SQL),
    "acceptance_by_practice": (rec.acceptance_by_practice, rec.ACCEPTANCE_BY_PRACTICE_SQL),
    "acceptance_overall": (rec.acceptance_overall, rec.ACCEPTANCE_OVERALL_SQL),
    "variance_contribution": (rec.variance_contribution, rec.VARIANCE_CONTRIBUTION_SQL),
    "top_discrepancies": (rec.top_discrepancies, rec.TOP_DISCREPANCIES_SQL),
    "match_category_shares": (rec.match_category_shares, rec.MATCH_CATEGORY_SHARES_SQL),
    "practice_key_sets": (rec.practice_key_sets, rec.PRACTICE_KEY_SETS_SQL),
    "export_list_size_report": (rec.export_list_size_report, rec.EXPORT_LIST_SIZE_REPORT_SQL),
    "practices_in_scope": (cur.practices_in_scope, cur.PRACTICES_IN_SCOPE_SQL),
    "curate_patient": (cur.curate_patient, cur.CURATE_PATIENT_SQL),
    "curate_observation": (cur.curate_observation, cur.CURATE_OBSERVATION_SQL),
    "curate_episode_of_care": (cur.curate_episode_of_care, cur.CURATE_EPISODE_OF_CARE_SQL),
    "curate_organisation": (cur.curate_organisation, cur.CURATE_ORGANISATION_SQL),
    "curate_local_clinical_code": (cur.curate_local_clinical_code,
                                   cur.CURATE_LOCAL_CLINICAL_CODE_SQL),
    "numeric_person_key": (cur.numeric_person_key, cur.NUMERIC_PERSON_KEY_SQL),
    "completeness_gate": (qual.completeness_gate, qual.COMPLETENESS_GATE_SQL),
    "reference_gate": (qual.reference_gate, qual.REFERENCE_GATE_SQL),
    "mapping_gate": (qual.mapping_gate, qual.MAPPING_GATE_SQL),
    "null_profile": (qual.null_profile, qual.NULL_PROFILE_SQL),
    "reference_report": (qual.reference_report, qual.REFERENCE_REPORT_SQL),
    "discovered_reference_audit": (qual.discovered_reference_audit,
                                   qual.DISCOVERED_REFERENCE_AUDIT_SQL),
    "mapping_report": (qual.mapping_report, qual.MAPPING_REPORT_SQL),
    "mapping_chain_audit": (qual.mapping_chain_audit, qual.MAPPING_CHAIN_AUDIT_SQL),
    "mapping_chain_summary": (qual.mapping_chain_summary, qual.MAPPING_CHAIN_SUMMARY_SQL),
    "mapping_failures": (qual.mapping_failures, qual.MAPPING_FAILURES_SQL),
    "freshness_report": (qual.freshness_report, qual.FRESHNESS_REPORT_SQL),
    "latest_load_times": (qual.latest_load_times, qual.LATEST_LOAD_TIMES_SQL),
    "recent_loads": (qual.recent_loads, qual.RECENT_LOADS_SQL),
    "check_summary": (qual.check_summary, qual.CHECK_SUMMARY_SQL),
    "row_count_matrix": (qual.row_count_matrix, qual.ROW_COUNT_MATRIX_SQL),
    "missing_records": (qual.missing_records, qual.MISSING_RECORDS_SQL),
    "duplicate_practice_codes": (qual.duplicate_practice_codes, qual.DUPLICATE_PRACTICE_CODES_SQL),
    "latest_patient_version": (qual.latest_patient_version, qual.LATEST_PATIENT_VERSION_SQL),
    "refresh_stable_observation": (stb.refresh_stable_observation,
                                   stb.REFRESH_STABLE_OBSERVATION_SQL),
    "refresh_stable_organisation": (stb.refresh_stable_organisation,
                                    stb.REFRESH_STABLE_ORGANISATION_SQL),
    "refresh_stable_concept": (stb.refresh_stable_concept, stb.REFRESH_STABLE_CONCEPT_SQL),
    "refresh_stable_patient": (stb.refresh_stable_patient, stb.REFRESH_STABLE_PATIENT_SQL),
    "stream_upsert_observation": (stb.stream_upsert_observation,
                                  stb.STREAM_UPSERT_OBSERVATION_SQL),
    "stream_upsert_patient": (stb.stream_upsert_patient, stb.STREAM_UPSERT_PATIENT_SQL),
    "full_refresh_stable": (stb.full_refresh_stable, stb.FULL_REFRESH_STABLE_SQL),
    "successive_builds": (stb.successive_builds, stb.SUCCESSIVE_BUILDS_SQL),
    "scheduled_build": (stb.scheduled_build, stb.SCHEDULED_BUILD_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def _sorted(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


_CONNECTIONS: dict[str, duckdb.DuckDBPyConnection] = {}


def _duck(spark, folder: str) -> duckdb.DuckDBPyConnection:
    if folder not in _CONNECTIONS:
        con = duckdb.connect()
        for t in DECLARED_TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
        repaired = cur.enriched_concept_map(spark, folder).toArrow()
        con.register("enriched_concept_map", repaired)
        con.register("curated_observation", cur.curate_observation(spark, folder).toArrow())
        _CONNECTIONS[folder] = con
    return _CONNECTIONS[folder]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    path = os.path.join(data_root, folder)
    if not os.path.exists(path):
        pytest.skip(f"no {folder} tables")
    job, sql = CASES[name]
    df = job(spark, path)
    rel = _duck(spark, path).execute(sql)
    assert df.columns == [d[0] for d in rel.description]
    assert _sorted(df.collect()) == _sorted(rel.fetchall())
