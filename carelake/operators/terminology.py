"""Terminology: repair the concept map and decode coded columns through it.

The enriched map is the raw source-to-target map with three repairs
(:func:`repair_root_targets`, :func:`replace_retired_targets`, :func:`backfill_mappings`):

1. A target at the SNOMED root code takes its id, code and label from the supplier's
   newest local code for the same source concept (each field separately, where the
   local value is present).
2. A target that is an inactive SNOMED concept takes the code and label of its
   unambiguous, active successor (one hop; the target id is kept). Several successors
   give several rows.
3. Every local code that the raw map lacks is appended as a backfilled mapping.

All inputs are reference tables that grow slowly; the joins are equi-joins whose
sides Spark sizes at run time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.operators.relational import latest_per_key, missing_from

# The SNOMED CT root concept; a mapping to it carries no clinical meaning.
ROOT_CONCEPT_CODE = "138875005"

# Constant fields of a backfilled mapping.
BACKFILL_ID_PREFIX = "EMIS_BACKFILL_"
BACKFILL_MAP_URL = "http://LDS.nhs/EMIStoSNOMED/CodeID/cm"
BACKFILL_SOURCE_SYSTEM = "http://LDS.nhs/EMIS/CodeID/cs"
SNOMED_SYSTEM = "http://snomed.info/sct"
BACKFILL_EQUIVALENCE = "emis-reference-backfill"

CONCEPT_MAP_COLUMNS = (
    "id", "lds_id", "lds_business_key", "lds_dataset_id", "concept_map_id",
    "concept_map_resource_id", "concept_map_url", "concept_map_version", "source_code_id",
    "source_system", "source_code", "source_display", "target_code_id", "target_system",
    "target_code", "target_display", "is_primary", "is_active", "equivalence",
    "lds_start_date_time",
)


def latest_local_codes(local_codes: DataFrame) -> DataFrame:
    """Newest local code row with a SNOMED code per local concept id (NULL times last)."""
    with_code = local_codes.filter(F.col("snomed_ct_concept_id").isNotNull())
    return latest_per_key(with_code, ["emis_code_concept_id"],
                          [F.col("lds_start_date_time").desc_nulls_last(),
                           F.col("emis_code_id").desc()])


def active_successors(history: DataFrame, concepts: DataFrame) -> DataFrame:
    """Unambiguous history rows whose successor is an active SNOMED concept."""
    active = concepts.filter(F.col("active") == F.lit(True)).select(
        F.col("id").alias("new_concept_id"))
    return (history.filter(F.col("is_ambiguous") == F.lit(False))
            .join(active, "new_concept_id", "left_semi")
            .select(F.col("old_concept_id").alias("__old_id"),
                    F.col("new_concept_id").alias("__new_id"),
                    F.col("new_concept_fully_specified_name").alias("__new_display")))


def _local_fields(local_codes: DataFrame) -> DataFrame:
    return latest_local_codes(local_codes).select(
        F.col("emis_code_concept_id").alias("__local_id"),
        F.col("emis_code_id").alias("__local_code_id"),
        F.col("term").alias("__local_term"),
        F.col("snomed_ct_concept_id").alias("__local_snomed"),
        F.col("snomed_concept_ref_id").alias("__local_ref"),
        F.col("lds_start_date_time").alias("__local_time"))


def _is_root() -> Column:
    return F.col("target_code") == F.lit(ROOT_CONCEPT_CODE)


def replace_retired_targets(concept_map: DataFrame, snomed_concepts: DataFrame,
                            snomed_history: DataFrame) -> DataFrame:
    """Give a target that is an inactive SNOMED concept its active successor's code and label.

    One hop; the target id is kept, and several successors give several rows. Targets at
    the root code are left to :func:`repair_root_targets`. Both lookups are reference
    tables, broadcast after a size check.
    """
    inactive = snomed_concepts.filter(F.col("active") == F.lit(False)).select(
        F.col("id").alias("__inactive_id"))
    successors = active_successors(snomed_history, snomed_concepts)
    target_number = F.when(~F.coalesce(_is_root(), F.lit(False)),
                           F.col("target_code").try_cast("decimal(38,0)"))
    m = (concept_map.withColumn("__target_number", target_number)
         .join(inactive, F.col("__target_number") == F.col("__inactive_id"),
               "left")
         .join(successors,
               (F.col("__target_number") == F.col("__old_id"))
               & F.col("__inactive_id").isNotNull(), "left"))
    return m.select(
        *[F.col(c) for c in concept_map.columns
          if c not in ("target_code", "target_display")],
        F.coalesce(F.col("__new_id").cast("string"), F.col("target_code")).alias("target_code"),
        F.coalesce(F.col("__new_display"), F.col("target_display")).alias("target_display"),
    ).select(*concept_map.columns)


def repair_root_targets(concept_map: DataFrame, local_codes: DataFrame) -> DataFrame:
    """Where the target is the root code, take id, code and label from the local code list.

    The newest local code with a SNOMED code for the same source concept supplies each
    field separately; a field it lacks keeps the map's value.
    """
    local = _local_fields(local_codes)
    is_root = _is_root()
    m = concept_map.join(local, (F.col("source_code_id") == F.col("__local_id")) & is_root,
                         "left")

    def repaired(local_value: Column, name: str) -> Column:
        return F.coalesce(F.when(is_root, local_value), F.col(name)).alias(name)

    fields = {"target_code_id": repaired(F.col("__local_ref"), "target_code_id"),
              "target_code": repaired(F.col("__local_snomed").cast("string"), "target_code"),
              "target_display": repaired(F.col("__local_term"), "target_display")}
    return m.select(*[fields.get(c, F.col(c)) for c in concept_map.columns])


def backfill_mappings(concept_map: DataFrame, local_codes: DataFrame,
                      known: DataFrame | None = None) -> DataFrame:
    """Append a mapping for each local code whose concept the map has no row for.

    ``known`` is a map with the same source codes (such as the raw map before repair);
    testing against it keeps the repair joins out of the anti join.
    """
    local = _local_fields(local_codes)
    known = concept_map if known is None else known
    mapped_sources = known.select(F.col("source_code_id").alias("__local_id"))
    backfill = missing_from(local, mapped_sources, "__local_id").select(
        F.concat(F.lit(BACKFILL_ID_PREFIX), F.col("__local_id")).alias("id"),
        *[F.lit(None).cast("string").alias(c) for c in
          ("lds_id", "lds_business_key", "lds_dataset_id", "concept_map_id",
           "concept_map_resource_id")],
        F.lit(BACKFILL_MAP_URL).alias("concept_map_url"),
        F.lit(None).cast("string").alias("concept_map_version"),
        F.col("__local_id").alias("source_code_id"),
        F.lit(BACKFILL_SOURCE_SYSTEM).alias("source_system"),
        F.col("__local_code_id").cast("string").alias("source_code"),
        F.col("__local_term").alias("source_display"),
        F.col("__local_ref").alias("target_code_id"),
        F.lit(SNOMED_SYSTEM).alias("target_system"),
        F.col("__local_snomed").cast("string").alias("target_code"),
        F.col("__local_term").alias("target_display"),
        F.lit(True).alias("is_primary"),
        F.lit(True).alias("is_active"),
        F.lit(BACKFILL_EQUIVALENCE).alias("equivalence"),
        F.col("__local_time").alias("lds_start_date_time"))
    return concept_map.unionByName(backfill)


def enriched_concept_map(concept_map: DataFrame, local_codes: DataFrame,
                         snomed_concepts: DataFrame, snomed_history: DataFrame) -> DataFrame:
    """The repaired map, with the raw map's 20 columns.

    Retired targets are replaced and root targets repaired (a root target is never
    replaced, so the order of the two does not matter), then missing local codes are
    appended.
    """
    raw = concept_map.select(*CONCEPT_MAP_COLUMNS)
    repaired = repair_root_targets(replace_retired_targets(raw, snomed_concepts, snomed_history),
                                   local_codes)
    return backfill_mappings(repaired, local_codes, known=raw)


# -- decoding ----------------------------------------------------------------------------

def best_mapping_per_code(concept_map: DataFrame) -> DataFrame:
    """One map row per source concept: the alphabetically first target label, NULLs last.

    Reducing the map before the join undoes its fan-out without a window over the
    (much larger) event table. Remaining ties break on target code, id and map row id.
    """
    return latest_per_key(concept_map, ["source_code_id"],
                          [F.col("target_display").asc_nulls_last(),
                           F.col("target_code").asc_nulls_last(),
                           F.col("target_code_id").asc_nulls_last(),
                           F.col("id").asc()])


def decode_role(df: DataFrame, concept_map: DataFrame, column: str,
                fields: dict[str, str], best: bool = False) -> DataFrame:
    """Left-join the map on ``column = source_code_id`` and add the map ``fields``.

    ``fields`` maps output names to map columns. Every matching map row gives a row;
    ``best=True`` first reduces the map with :func:`best_mapping_per_code`, keeping one
    row per input row.
    """
    tag = "__" + column
    cm = best_mapping_per_code(concept_map) if best else concept_map
    cm = cm.select(F.col("source_code_id").alias(tag + "_key"),
                   *[F.col(src).alias(tag + "_" + out) for out, src in fields.items()])
    joined = df.join(cm, F.col(column) == F.col(tag + "_key"), "left")
    return joined.select(*df.columns,
                         *[F.col(tag + "_" + out).alias(out) for out in fields])


def role_fields(role: str) -> dict[str, str]:
    """Fields added by a decoded role ``x``: source and target code and label."""
    return {f"{role}_source_code": "source_code", f"{role}_source_display": "source_display",
            f"{role}_code": "target_code", f"{role}_display": "target_display"}


MAIN_CONCEPT_FIELDS = {
    "mapped_concept_id": "target_code_id", "mapped_concept_code": "target_code",
    "mapped_concept_display": "target_display", "source_code": "source_code",
    "source_display": "source_display", "source_system": "source_system",
    "target_system": "target_system",
}
