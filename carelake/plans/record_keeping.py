"""Jobs on what is kept of each record over time.

Each job takes ``(spark, source_dir)``. The constants at the end state results in DuckDB SQL.
"""

from __future__ import annotations

import functools
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators import buckets
from carelake.operators import curation as cur
from carelake.operators.record_states import DELIVERY_COLUMNS, record_states
from carelake.operators.relational import stack_tagged
from carelake.operators.withdrawal import withdrawn_patients
from carelake.plans.curation import KEPT_PATIENT_ROWS_SQL, PRACTICES_IN_SCOPE_SQL, build_lookups
from carelake.plans.quality import LATEST_PATIENT_VERSION_SQL
from carelake.plans.stable import STABLE_TABLES, refresh_in_place
from carelake.session import new_work_location
from carelake.sources.reader import SourceTables
from carelake.sources.schemas import declared_schema
from carelake.sources.sinks import read_table, write_table

HISTORY_TABLES = ("patient", "observation", "medication_order")


def record_history(spark: SparkSession, source_dir: str, location: str | None = None) -> DataFrame:
    """Every past state of patients, observations and medication orders, and when it was valid.

    The states are stored with all their columns below ``location``, one table for each feed;
    ``record_states.states_at`` picks from them how the records stood at a time.
    """
    src = SourceTables(spark, source_dir)
    location = location or new_work_location(spark, "history")
    listed = {}
    for name in HISTORY_TABLES:
        states = read_table(spark, write_table(record_states(src.table(name)), f"{location}/{name}"))
        listed[name] = states.select("id", "state", "valid_from", "valid_to")
    return stack_tagged(listed)


# What hangs on a patient: the curation of each feed and the name of its count.
_PATIENT_RECORDS = {"episode_of_care": (cur.EPISODE_OF_CARE, "episodes"), "observation": (cur.OBSERVATION, "observations"),
                    "medication_order": (cur.MEDICATION_ORDER, "medication_orders")}


def withdraw_excluded_patients(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Delete patients whose newest record excludes them, and all their records, from the stable tables.

    The stable tables below ``root`` are first brought up to date. Curation keeps a patient's
    records if any version of the patient may be kept, so this belongs after every load. The
    result lists the patients, the reasons, and how many records curation had kept of each.
    """
    src = SourceTables(spark, source_dir)
    lookups = build_lookups(spark, src)
    root = root or new_work_location(spark, "stable")
    withdrawn = read_table(spark, write_table(
        withdrawn_patients(src.patient, lookups.practices), new_work_location(spark, "withdrawn")))
    ids = withdrawn.select(F.col("patient_id").alias("id"))
    for name in ("patient", *_PATIENT_RECORDS):
        spec, table = STABLE_TABLES[name], f"{root}/{name}"
        refresh_in_place(spark, spec, src, lookups, spec.feed(src, lookups), table)
        buckets.delete_from_buckets(spark, table, "id" if name == "patient" else "patient_id", ids, spec.cluster_by)
    counts = []
    for name, (spec, count) in _PATIENT_RECORDS.items():
        spec = replace(spec, roles=(), columns=None, hash_person=False, latest_per_id=False)
        kept = cur.curate(src.table(name), spec, lookups.practices, ids, None)
        counts.append(kept.groupBy("patient_id").agg(F.count_distinct("id").alias(count)))
    joined = functools.reduce(lambda left, right: left.join(right, "patient_id", "left"), counts, withdrawn)
    return joined.fillna(0)


# -- reference SQL (DuckDB) ---------------------------------------------------------

_STATES_SQL = """SELECT '{table}' AS table_name, id, row_number() OVER w AS state, loaded AS valid_from,
  lead(loaded) OVER w AS valid_to
FROM (
  SELECT *, lag(content) OVER (PARTITION BY id ORDER BY loaded) AS before FROM (
    SELECT id, lds_start_date_time AS loaded, {content} AS content FROM {table} WHERE lds_start_date_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, lds_start_date_time ORDER BY lds_record_id DESC) = 1)
) WHERE before IS DISTINCT FROM content WINDOW w AS (PARTITION BY id ORDER BY loaded)"""


def _states_sql(table: str) -> str:
    columns = [c for c in declared_schema(table).names if c not in DELIVERY_COLUMNS]
    return _STATES_SQL.format(table=table, content="row(" + ", ".join(columns) + ")")


RECORD_HISTORY_SQL = " UNION ALL ".join(f"SELECT * FROM ({_states_sql(table)})" for table in HISTORY_TABLES)

_KEPT_SQL = f"""(SELECT count(DISTINCT r.id) FROM {{table}} r WHERE r.patient_id = p.id
   AND r.lds_start_date_time IS NOT NULL {{coded}}
   AND r.{{owner}} IN (SELECT practice_code FROM ({PRACTICES_IN_SCOPE_SQL})))"""
_OWNER, _CODED = "record_owner_organisation_code", "AND r.{}_source_concept_id IS NOT NULL"

WITHDRAW_EXCLUDED_PATIENTS_SQL = f"""SELECT p.id AS patient_id, concat_ws('; ',
    CASE WHEN is_spine_sensitive IS DISTINCT FROM FALSE THEN 'sensitive' END,
    CASE WHEN is_confidential IS DISTINCT FROM FALSE THEN 'confidential' END,
    CASE WHEN is_dummy_patient IS DISTINCT FROM FALSE THEN 'dummy' END,
    CASE WHEN sk_patient_id IS NULL THEN 'no key' END,
    CASE WHEN NOT coalesce(record_owner_organisation_code IN
      (SELECT practice_code FROM ({PRACTICES_IN_SCOPE_SQL})), FALSE) THEN 'out of scope' END) AS reasons,
  {_KEPT_SQL.format(table='episode_of_care', owner='organisation_code_publisher', coded='')} AS episodes,
  {_KEPT_SQL.format(table='observation', owner=_OWNER, coded=_CODED.format('observation'))} AS observations,
  {_KEPT_SQL.format(table='medication_order', owner=_OWNER, coded=_CODED.format('medication_order'))} AS medication_orders
FROM ({LATEST_PATIENT_VERSION_SQL}) p
WHERE p.id IN (SELECT id FROM ({KEPT_PATIENT_ROWS_SQL})) AND reasons <> ''"""
