"""Stable tables: curated models kept current by upsert on ``id``.

Each stable table is declared once by a :class:`StableSpec`: the raw feed it follows,
how that feed is curated, and the keys its files are clustered by. :func:`refresh_stable`
runs one load. A first run (no target) or a full refresh loads every curated row with
a load time; a regular run merges only rows newer than the target's newest load time.
Every run writes the merged table to a new location under the session's shared work
folder and returns that location, so a reader of the previous version is never
disturbed and a failed run leaves the previous version intact.

:func:`refresh_in_place` loads into a table that is kept in buckets and rewrites only the
buckets with changes, which suits large tables with small loads.

The ``refresh_stable_*`` jobs show that path in two runs: a first run over the feed rows
loaded before a cutoff, then a regular run over the whole feed. Because
rows after the cutoff are newer than anything loaded first, the result equals a full
refresh.
"""

from __future__ import annotations

import datetime as dt
import functools
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.expressions import ts_ntz
from carelake.operators import buckets
from carelake.operators import curation as cur
from carelake.operators import incremental as inc
from carelake.plans.curation import (
    KEPT_PATIENT_ROWS_SQL, PRACTICES_IN_SCOPE_SQL, Lookups, build_lookups)
from carelake.session import new_work_location
from carelake.sources.reader import SourceTables
from carelake.sources.sinks import publish_view, write_clustered, write_table

SPLIT_AT = dt.datetime(2025, 6, 1)
VERSION_SCHEMA = "table_name string, path string, stored_at bigint"

Curator = Callable[[SourceTables, Lookups, DataFrame], DataFrame]
Feed = Callable[[SourceTables, Lookups], DataFrame]


@dataclass(frozen=True)
class StableSpec:
    """One stable table: its feed, how the feed is curated, and its clustering keys."""
    name: str
    feed: Feed
    curate: Curator
    cluster_by: tuple[str, ...]
    key: tuple[str, ...] = ("id",)


def _kept_ids(src: SourceTables, lk: Lookups) -> DataFrame:
    return cur.kept_patient_ids(src.patient, lk.practices)


def _as_is(src: SourceTables, lk: Lookups, feed: DataFrame) -> DataFrame:
    return feed


STABLE_TABLES: dict[str, StableSpec] = {s.name: s for s in (
    StableSpec("concept", lambda s, lk: s.concept, _as_is, ("id",)),
    StableSpec("concept_map", lambda s, lk: lk.concept_map, _as_is,
               ("source_code_id", "target_code_id")),
    StableSpec("organisation", lambda s, lk: s.organisation,
               lambda s, lk, f: cur.curate_organisation(f), ("id",)),
    StableSpec("patient", lambda s, lk: s.patient,
               lambda s, lk, f: cur.curate_patient(f, lk.practices, lk.concept_map), ("id",)),
    StableSpec("episode_of_care", lambda s, lk: s.episode_of_care,
               lambda s, lk, f: cur.curate_episode_of_care(f, lk.practices, _kept_ids(s, lk),
                                                           lk.concept_map),
               ("episode_of_care_start_date",)),
    StableSpec("medication_order", lambda s, lk: s.medication_order,
               lambda s, lk, f: cur.curate_medication_order(f, lk.practices, _kept_ids(s, lk),
                                                            lk.concept_map),
               ("bnf_chapter", "mapped_concept_code", "clinical_effective_date")),
    StableSpec("observation", lambda s, lk: s.observation,
               lambda s, lk, f: cur.curate_observation(f, lk.practices, _kept_ids(s, lk),
                                                       lk.concept_map),
               ("mapped_concept_code", "clinical_effective_date")),
)}



def _record(name: str, cluster_by: tuple[str, ...], drop: tuple[str, ...] = ()) -> StableSpec:
    """A stable table over a record type declared in the curation catalog."""
    def curate(s: SourceTables, lk: Lookups, feed: DataFrame) -> DataFrame:
        spec = cur.RECORD_MODELS[name]
        ids = _kept_ids(s, lk) if spec.patient_scoped else None
        df = cur.curate_record(feed, name, lk.practices, ids, lk.concept_map)
        return df.drop(*drop) if drop else df
    return StableSpec(name, lambda s, lk: s.table(name), curate, cluster_by)


def _curate_person(s: SourceTables, lk: Lookups, feed: DataFrame) -> DataFrame:
    bridge = cur.curate_record(s.table("patient_person"), "patient_person", None,
                               _kept_ids(s, lk), None)
    return cur.curate_person(feed, bridge, cur.kept_patients(s.patient, lk.practices), s.concept)


# Stable tables of record types whose source tables are read as stored.
STABLE_TABLES.update({s.name: s for s in (
    _record("allergy_intolerance", ("mapped_concept_code", "clinical_effective_date")),
    _record("appointment", ("start_date", "patient_id")),
    _record("appointment_practitioner", ("appointment_id", "practitioner_id")),
    _record("diagnostic_order", ("diagnostic_order_source_concept_id", "clinical_effective_date")),
    _record("encounter", ("encounter_source_concept_id", "clinical_effective_date")),
    _record("flag", ("patient_id", "effective_date")),
    _record("location", ("id",)),
    _record("location_contact", ("location_id",)),
    _record("medication_statement", ("bnf_chapter", "mapped_concept_code",
                                     "clinical_effective_date")),
    _record("ndoo_hashed", ("nhs_number_hash",)),
    _record("patient_address", ("patient_id", "start_date"), drop=("lds_is_deleted",)),
    _record("patient_contact", ("patient_id", "start_date")),
    _record("patient_person", ("patient_id", "person_id")),
    _record("patient_registered_practitioner_in_role", ("patient_id", "start_date")),
    _record("patient_uprn", ("masked_uprn",)),
    StableSpec("person", lambda s, lk: s.table("person"), _curate_person, ("id",)),
    _record("postcode_hash", ("id", "postcode_hash")),
    _record("practitioner", ("id",)),
    _record("practitioner_in_role", ("practitioner_id", "organisation_id")),
    _record("procedure_request", ("procedure_request_source_concept_id",
                                  "clinical_effective_date")),
    _record("referral_request", ("referral_request_source_concept_id",
                                 "clinical_effective_date")),
    _record("schedule", ("id",)),
    _record("schedule_practitioner", ("schedule_id", "practitioner_id")),
)})

FULL_REFRESH_TABLES = ("concept", "concept_map", "organisation", "patient", "episode_of_care",
                       "observation")


def refresh_stable(spark: SparkSession, spec: StableSpec, curated: DataFrame,
                   target: str | None = None, full: bool = False,
                   location: str | None = None) -> str:
    """Load ``curated`` into the stable table stored at ``target``; return the new location.

    ``target=None`` or ``full=True`` loads everything (rows without a load time never
    load). Otherwise the source schema must equal the target's, and the newest row per
    key among rows newer than the target's newest load time replaces or extends it.
    """
    location = location or new_work_location(spark, f"stable/{spec.name}")
    previous = None if (target is None or full) else spark.read.parquet(target)
    if previous is not None:
        inc.require_same_schema(curated, previous)
    changes = inc.incremental_changes(curated, previous, spec.key)
    if previous is not None:
        changes = spark.read.parquet(write_table(changes, new_work_location(spark, f"changes/{spec.name}")))
    merged = inc.upsert(previous, changes, spec.key)
    return write_clustered(merged, location, spec.cluster_by)


def refresh_from_feed(spark: SparkSession, spec: StableSpec, src: SourceTables, lk: Lookups,
                      feed: DataFrame, target: str | None = None, full: bool = False) -> str:
    """Refresh a stable table from its raw feed; return the new location.

    Rows no newer than the target are left out before curation, so the filter reaches the
    scan of the feed. That changes nothing: an id's newest version is either newer than the
    target, or was loaded before.
    """
    if target is not None and not full:
        feed = inc.changes_since(feed, inc.newest_load_time(spark.read.parquet(target)))
    return refresh_stable(spark, spec, spec.curate(src, lk, feed), target, full)


class LastingTables:
    """Remembers below ``root`` where the newest version of each stable table is stored.

    Every refresh adds a row to a small table of versions; earlier versions stay readable.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._path = f"{root.rstrip('/')}/versions"

    def location(self, name: str) -> str | None:
        """The newest version of a table, or None before its first load."""
        try:
            versions = self._spark.read.schema(VERSION_SCHEMA).parquet(self._path)
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        newest = versions.filter(F.col("table_name") == name).orderBy(F.desc("stored_at")).first()
        return newest["path"] if newest else None

    def record(self, name: str, path: str) -> None:
        """Make ``path`` the table's newest version; call it once the version is complete."""
        row = [(name, path, time.time_ns())]
        self._spark.createDataFrame(row, VERSION_SCHEMA).coalesce(1).write.mode("append").parquet(self._path)


def refresh_stable_table(spark: SparkSession, source_dir: str, name: str,
                         target: str | None = None, full: bool = False) -> DataFrame:
    """One load of the stable table ``name`` from the source folder; returns the new table.

    With no ``target`` (or ``full=True``) every curated row loads; otherwise only rows
    newer than the target's newest load time are merged into it.
    """
    spec = STABLE_TABLES[name]
    src = SourceTables(spark, source_dir)
    lk = build_lookups(spark, src)
    path = refresh_from_feed(spark, spec, src, lk, spec.feed(src, lk), target, full)
    return spark.read.parquet(path)


def refresh_in_place(spark: SparkSession, spec: StableSpec, src: SourceTables, lk: Lookups, feed: DataFrame,
                     root: str, full: bool = False) -> int:
    """One load of the stable table at ``root``; only buckets with changed rows are rewritten.

    A first run or a full refresh loads all. Returns the number of buckets written.
    """
    loaded = None if full else buckets.loaded_until(spark, root)
    since = loaded or inc.EMPTY_TARGET_FLOOR
    changes = inc.newest_per_key(spec.curate(src, lk, inc.changes_since(feed, since)), spec.key)
    if loaded is None:
        buckets.write_buckets(changes, root, spec.cluster_by, spec.key)
        return buckets.BUCKETS
    changes = spark.read.parquet(write_table(changes, new_work_location(spark, f"changes/{spec.name}")))
    return buckets.upsert_buckets(changes, root, spec.cluster_by, spec.key)


def _two_runs(spark: SparkSession, source_dir: str, name: str,
              split_at: dt.datetime = SPLIT_AT) -> DataFrame:
    spec = STABLE_TABLES[name]
    src = SourceTables(spark, source_dir)
    lk = build_lookups(spark, src)
    feed, root = spec.feed(src, lk), new_work_location(spark, f"stable/{name}")
    refresh_in_place(spark, spec, src, lk, feed.filter(F.col(inc.LOAD_TIME) < ts_ntz(split_at)), root)
    refresh_in_place(spark, spec, src, lk, feed, root)
    return buckets.read_buckets(spark, root)


def refresh_stable_observation(spark: SparkSession, source_dir: str) -> DataFrame:
    return _two_runs(spark, source_dir, "observation")


def refresh_stable_patient(spark: SparkSession, source_dir: str) -> DataFrame:
    return _two_runs(spark, source_dir, "patient")


def refresh_stable_episode_of_care(spark: SparkSession, source_dir: str) -> DataFrame:
    return _two_runs(spark, source_dir, "episode_of_care")


def refresh_stable_medication_order(spark: SparkSession, source_dir: str) -> DataFrame:
    return _two_runs(spark, source_dir, "medication_order")


def refresh_stable_concept_map(spark: SparkSession, source_dir: str) -> DataFrame:
    return _two_runs(spark, source_dir, "concept_map")


def refresh_stable_organisation(spark: SparkSession, source_dir: str) -> DataFrame:
    return _two_runs(spark, source_dir, "organisation")


def refresh_stable_concept(spark: SparkSession, source_dir: str) -> DataFrame:
    return _two_runs(spark, source_dir, "concept")


def refresh_all(spark: SparkSession, src: SourceTables, lk: Lookups,
                tables: LastingTables | None = None, full: bool = False,
                names: tuple[str, ...] = FULL_REFRESH_TABLES) -> DataFrame:
    """Refresh several stable tables; one row per table with the rows it now holds.

    With ``tables`` each refresh builds on the newest version there and becomes the next.

    Row counts are read back from the written tables, one small aggregate each.
    """
    counts = []
    for name in names:
        spec = STABLE_TABLES[name]
        target = tables.location(name) if tables else None
        path = refresh_from_feed(spark, spec, src, lk, spec.feed(src, lk), target, full)
        if tables:
            tables.record(name, path)
        counts.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(name).alias("table_name"), "rows"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def full_refresh_stable(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Rebuild every stable table in full from its curated source.

    With ``root`` the rebuilt tables replace the newest versions that later builds find there.
    """
    src = SourceTables(spark, source_dir)
    return refresh_all(spark, src, build_lookups(spark, src), LastingTables(spark, root) if root else None,
                       full=True)


BUILD_TIMES = (dt.datetime(2024, 2, 1), dt.datetime(2025, 1, 1), dt.datetime(2025, 7, 1), None)
BUILT_TABLES = ("patient", "episode_of_care", "observation")


def successive_builds(spark: SparkSession, source_dir: str, root: str | None = None,
                      times: tuple[dt.datetime | None, ...] = BUILD_TIMES) -> DataFrame:
    """Run the build as at several times, each on the tables the last one left.

    Logs per run and table how many ids were inserted, how many were updated and how many
    the table then holds. ``None`` stands for a run after the last load.
    """
    src = SourceTables(spark, source_dir)
    lk = build_lookups(spark, src)
    tables = LastingTables(spark, root or new_work_location(spark, "builds"))
    log = []
    for run, at in enumerate(times, 1):
        for name in BUILT_TABLES:
            spec, before = STABLE_TABLES[name], tables.location(name)
            feed = spec.feed(src, lk)
            feed = feed if at is None else feed.filter(F.col(inc.LOAD_TIME) < ts_ntz(at))
            path = refresh_from_feed(spark, spec, src, lk, feed, before)
            tables.record(name, path)
            now = spark.read.parquet(path)
            if before is None:
                changed, known = F.count(F.lit(1)), F.lit(0)
            else:
                old = spark.read.parquet(before)
                now = now.join(old.select("id", F.lit(True).alias("__known")), "id", "left")
                newer = F.col(inc.LOAD_TIME) > ts_ntz(inc.newest_load_time(old))
                changed = F.count_if(F.col("__known").isNull())
                known = F.count_if(F.col("__known") & newer)
            log.append(now.agg(changed.alias("inserted"), known.cast("bigint").alias("updated"),
                               F.count(F.lit(1)).alias("total_rows"))
                       .select(F.lit(run).cast("bigint").alias("run"), F.lit(name).alias("table_name"),
                               "inserted", "updated", "total_rows"))
    return functools.reduce(DataFrame.unionByName, log)


PUBLISHED_VIEWS = {
    "base_patient": lambda s, lk: cur.curate_patient(s.patient, lk.practices, lk.concept_map),
    "base_observation": lambda s, lk: STABLE_TABLES["observation"].curate(s, lk, s.observation),
    "base_episode_of_care": lambda s, lk: STABLE_TABLES["episode_of_care"].curate(
        s, lk, s.episode_of_care),
    "base_medication_order": lambda s, lk: STABLE_TABLES["medication_order"].curate(
        s, lk, s.medication_order),
    "base_organisation": lambda s, lk: cur.curate_organisation(s.organisation),
    "base_local_clinical_code": lambda s, lk: cur.curate_local_clinical_code(
        s.local_clinical_code),
}


class BuildFailed(RuntimeError):
    """The audits after a build found failing checks."""


def scheduled_build(spark: SparkSession, source_dir: str, root: str | None = None,
                    fail_on_errors: bool = False) -> DataFrame:
    """The regular build: lookups, curated views, stable tables, then the audits.

    Lookups are rebuilt in full, curated models are published as lazy views, each
    stable table is refreshed from the version that the last build left below ``root``
    (without one, everything loads), and the check summary's overall verdict is attached. With
    ``fail_on_errors`` a failing verdict raises :class:`BuildFailed`.
    """
    from carelake.plans import quality

    src = SourceTables(spark, source_dir)
    lk = build_lookups(spark, src)
    for view, make in PUBLISHED_VIEWS.items():
        publish_view(make(src, lk), view)
    counts = refresh_all(spark, src, lk, LastingTables(spark, root) if root else None)
    verdict = quality.check_summary_of(src).filter(F.col("suite") == "ALL").first()["verdict"]
    if fail_on_errors and verdict == "FAIL":
        raise BuildFailed("audits failed after the build")
    return counts.withColumn("verdict", F.lit(verdict))


def stream_upsert(spark: SparkSession, source_dir: str, name: str,
                  location: str | None = None, feed: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume a table's change feed as a restartable stream into its stable table.

    ``feed`` is the path the stream watches; by default the table's own location as a
    glob, which matches it whether stored as one file or as a folder of part files.
    The lookups are built once and stay fixed while the stream runs; every batch is
    curated against them. Running again with the same ``location`` resumes from the
    stream's checkpoint there.
    """
    from carelake.sources.schemas import declared_schema
    from carelake.streaming.upsert import run_stream_upsert

    spec = STABLE_TABLES[name]
    src = SourceTables(spark, source_dir)
    lk = build_lookups(spark, src)
    root = location or new_work_location(spark, f"stream/{name}")
    path = run_stream_upsert(spark, feed or f"{src.location(name)}*", declared_schema(name),
                             f"{root}/table",
                             f"{root}/checkpoint", lambda batch: spec.curate(src, lk, batch),
                             spec.cluster_by, spec.key, max_files_per_trigger)
    return spark.read.parquet(path)


def stream_upsert_observation(spark: SparkSession, source_dir: str) -> DataFrame:
    return stream_upsert(spark, source_dir, "observation")


def stream_upsert_patient(spark: SparkSession, source_dir: str) -> DataFrame:
    return stream_upsert(spark, source_dir, "patient")


# -- reference SQL (DuckDB) ---------------------------------------------------------
# A stable table after any sequence of loads equals the newest curated row per id
# among rows with a load time; these state that result directly.

def _newest_sql(curated_sql: str, null_times: bool = False) -> str:
    where = "" if null_times else "WHERE lds_start_date_time IS NOT NULL"
    return f"""SELECT * FROM ({curated_sql}) {where}
QUALIFY row_number() OVER (PARTITION BY id
  ORDER BY lds_start_date_time DESC NULLS LAST, lds_record_id DESC NULLS LAST) = 1"""


def _sql():
    from carelake.plans import curation as c
    from carelake.plans import quality as qsql

    stable = {
        "concept": "SELECT *, NULL AS lds_record_id FROM concept",
        "concept_map": "SELECT *, NULL AS lds_record_id FROM enriched_concept_map",
        "organisation": c.CURATE_ORGANISATION_SQL,
        "patient": c.CURATE_PATIENT_SQL,
        "episode_of_care": f"SELECT *, NULL AS lds_record_id FROM ({c.CURATE_EPISODE_OF_CARE_SQL})",
        "observation": c.CURATE_OBSERVATION_SQL,
    }
    counts = " UNION ALL ".join(
        f"SELECT '{n}' AS table_name, COUNT(DISTINCT id)::BIGINT AS rows FROM ({q}) "
        f"WHERE lds_start_date_time IS NOT NULL" for n, q in stable.items())
    verdict = f"(SELECT verdict FROM ({qsql.CHECK_SUMMARY_SQL}) WHERE suite = 'ALL')"
    return stable, counts, f"SELECT table_name, rows, {verdict} AS verdict FROM ({counts})"


_STABLE_SQL, FULL_REFRESH_STABLE_SQL, SCHEDULED_BUILD_SQL = _sql()
REFRESH_STABLE_OBSERVATION_SQL = _newest_sql(_STABLE_SQL["observation"])
REFRESH_STABLE_ORGANISATION_SQL = _newest_sql(_STABLE_SQL["organisation"])
REFRESH_STABLE_CONCEPT_SQL = ("SELECT * EXCLUDE (lds_record_id) FROM ("
                              + _newest_sql(_STABLE_SQL["concept"]) + ")")
REFRESH_STABLE_PATIENT_SQL = _newest_sql(_STABLE_SQL["patient"])
STREAM_UPSERT_OBSERVATION_SQL = REFRESH_STABLE_OBSERVATION_SQL
STREAM_UPSERT_PATIENT_SQL = _newest_sql(_STABLE_SQL["patient"], null_times=True)

# A run inserts the ids whose first kept row was loaded since the run before, and updates those
# that had one already.
SUCCESSIVE_BUILDS_SQL = f"""WITH runs(run, since, until) AS (VALUES
  (1, TIMESTAMP '0001-01-01', TIMESTAMP '2024-02-01'), (2, TIMESTAMP '2024-02-01', TIMESTAMP '2025-01-01'),
  (3, TIMESTAMP '2025-01-01', TIMESTAMP '2025-07-01'), (4, TIMESTAMP '2025-07-01', TIMESTAMP '9999-01-01')
), kept AS (
  SELECT 'patient' AS table_name, id, lds_start_date_time AS loaded FROM ({KEPT_PATIENT_ROWS_SQL})
  UNION ALL
  SELECT 'episode_of_care', id, lds_start_date_time FROM episode_of_care
  WHERE organisation_code_publisher IN (SELECT practice_code FROM ({PRACTICES_IN_SCOPE_SQL}))
    AND patient_id IN (SELECT id FROM ({KEPT_PATIENT_ROWS_SQL}))
  UNION ALL
  SELECT 'observation', id, lds_start_date_time FROM observation
  WHERE record_owner_organisation_code IN (SELECT practice_code FROM ({PRACTICES_IN_SCOPE_SQL}))
    AND patient_id IN (SELECT id FROM ({KEPT_PATIENT_ROWS_SQL})) AND observation_source_concept_id IS NOT NULL
), seen AS (
  SELECT r.run, k.table_name, k.id, bool_or(k.loaded < r.since) AS before, bool_or(k.loaded >= r.since) AS now
  FROM kept k JOIN runs r ON k.loaded < r.until GROUP BY ALL
)
SELECT r.run::BIGINT AS run, t.table_name, count(*) FILTER (WHERE NOT before) AS inserted,
       count(*) FILTER (WHERE before AND now) AS updated, count(s.id) AS total_rows
FROM runs r CROSS JOIN (VALUES ('patient'), ('episode_of_care'), ('observation')) t(table_name)
LEFT JOIN seen s ON s.run = r.run AND s.table_name = t.table_name
GROUP BY r.run, t.table_name"""
