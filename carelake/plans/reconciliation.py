"""List-size reconciliation jobs over a folder of source tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from carelake.operators import reconciliation as rec
from carelake.operators import registration as reg
from carelake.plans.registration import AS_OF, REGISTRATION_TYPE_MIX_SQL
from carelake.session import new_work_location
from carelake.sources.reader import SourceTables
from carelake.sources.sinks import export_csv


def _type_mix(src: SourceTables, as_of: dt.date) -> DataFrame:
    regs = reg.active_registrations(src.episode_of_care, src.patient, src.concept, as_of)
    return reg.registration_type_mix(regs, src.organisation)


def reconcile_list_size(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Regular registrations per practice against the outside list size, graded."""
    src = SourceTables(spark, source_dir)
    return rec.reconcile_list_size(_type_mix(src, as_of), src.list_size)


def reconciliation_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return rec.reconciliation_summary(reconcile_list_size(spark, source_dir))


def critical_discrepancies(spark: SparkSession, source_dir: str) -> DataFrame:
    return rec.critical_discrepancies(reconcile_list_size(spark, source_dir))


def acceptance_by_practice(spark: SparkSession, source_dir: str) -> DataFrame:
    return rec.acceptance_by_practice(reconcile_list_size(spark, source_dir))


def acceptance_overall(spark: SparkSession, source_dir: str) -> DataFrame:
    return rec.acceptance_overall(reconcile_list_size(spark, source_dir))


def variance_contribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return rec.variance_contribution(acceptance_by_practice(spark, source_dir))


def top_discrepancies(spark: SparkSession, source_dir: str) -> DataFrame:
    return rec.top_discrepancies(reconcile_list_size(spark, source_dir))


def match_category_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    return rec.match_category_shares(reconcile_list_size(spark, source_dir))


def practice_key_sets(spark: SparkSession, source_dir: str) -> DataFrame:
    src = SourceTables(spark, source_dir)
    return rec.practice_key_sets(src.list_size, _type_mix(src, AS_OF))


def export_list_size_report(spark: SparkSession, source_dir: str,
                            target: str | None = None) -> DataFrame:
    """Write the reconciliation as one sorted CSV with a header and return its rows.

    Nothing is written when there are no rows. ``target`` defaults to a fresh folder
    under the session's checkpoint root.
    """
    rows, order = rec.list_size_report(reconcile_list_size(spark, source_dir))
    target = target or new_work_location(spark, "list_size_report")
    export_csv(rows, target, list(rec.REPORT_COLUMNS), order)
    return rows.orderBy(*order)


# -- reference SQL (DuckDB) ---------------------------------------------------------

def _pct(num: str, den: str, digits: int = 2, scale: int = 100) -> str:
    """Exact half-away-from-zero rounding of scale*num/den, as in the Spark code."""
    f = 2 * scale * 10 ** digits
    return (f"(CASE WHEN ({den}) <> 0 THEN sign(({num})::HUGEINT) * sign(({den})::HUGEINT) * "
            f"(({f} * abs(({num})::HUGEINT) + abs(({den})::HUGEINT)) // (2 * abs(({den})::HUGEINT)))"
            f" / {10 ** digits}.0 END)::DOUBLE")


def _scale_c(count: str) -> str:
    return f"""CASE WHEN list_size IS NULL THEN 'No EMIS Data'
       WHEN list_size <> 0 AND 100 * abs(({count}) - list_size) < list_size THEN 'Excellent Match (<1% diff)'
       WHEN list_size <> 0 AND 100 * abs(({count}) - list_size) <= 20 * list_size THEN 'Good Match (1-20% diff)'
       ELSE 'Poor Match (>20% diff)' END"""


RECONCILE_LIST_SIZE_SQL = f"""WITH mix AS ({REGISTRATION_TYPE_MIX_SQL}),
ls AS (SELECT code AS practice_code, gp_practice, list_size FROM list_size WHERE code IS NOT NULL),
j AS (
  SELECT COALESCE(ls.practice_code, mix.practice_code) AS practice_code,
         COALESCE(ls.gp_practice, mix.practice_name) AS practice_name,
         ls.list_size, mix.*
         EXCLUDE (practice_code, practice_name)
  FROM ls FULL JOIN mix ON ls.practice_code = mix.practice_code
)
SELECT practice_code, practice_name, list_size, type_regular AS regular_registrations,
       registered_patients, type_regular - list_size AS difference,
       {_pct('type_regular - list_size', 'list_size')} AS difference_pct,
       CASE WHEN registered_patients IS NULL THEN 'EMIS Only'
            WHEN list_size <> 0 AND 100 * abs(type_regular - list_size) >= 20 * list_size THEN 'Major Difference (±20%+)'
            WHEN list_size <> 0 AND 100 * abs(type_regular - list_size) >= 5 * list_size THEN 'Moderate Difference (5-20%)'
            WHEN list_size <> 0 AND 100 * abs(type_regular - list_size) >= 1 * list_size THEN 'Good Match (1-5%)'
            ELSE 'Excellent Match (<1%)' END AS match_category,
       {_pct('type_regular', 'registered_patients')} AS regular_pct_of_registered,
       {_pct('type_regular', 'list_size')} AS regular_pct_match_list,
       {_scale_c('type_regular')} AS regular_match_category,
       type_regular + type_temporary + type_emergency AS reg_temp_emerg_total,
       {_pct('type_regular + type_temporary + type_emergency', 'list_size')} AS reg_temp_emerg_pct_match_list,
       {_scale_c('type_regular + type_temporary + type_emergency')} AS reg_temp_emerg_match_category,
       type_temporary, type_emergency, type_private, type_other_registrations,
       type_clinical_services, type_other, type_unmapped
FROM j WHERE list_size IS NOT NULL"""

RECONCILIATION_SUMMARY_SQL = f"""WITH r AS ({RECONCILE_LIST_SIZE_SQL})
SELECT match_category, COUNT(*)::BIGINT AS practices, NULL::BIGINT AS total_list_size,
       NULL::BIGINT AS total_regular, NULL::DOUBLE AS variance_pct
FROM r GROUP BY match_category
UNION ALL
SELECT 'ALL', COUNT(*)::BIGINT, t.tl, t.tr, {_pct('t.tr - t.tl', 't.tl')}
FROM r, (SELECT SUM(list_size)::BIGINT AS tl, SUM(regular_registrations)::BIGINT AS tr FROM r
         WHERE list_size IS NOT NULL AND regular_registrations IS NOT NULL) t
GROUP BY t.tl, t.tr"""

CRITICAL_DISCREPANCIES_SQL = f"""WITH r AS ({RECONCILE_LIST_SIZE_SQL})
SELECT practice_code, practice_name, list_size, regular_registrations, difference, difference_pct
FROM r WHERE list_size IS NOT NULL AND regular_registrations IS NOT NULL
  AND difference_pct IS NOT NULL AND abs(difference_pct) > 20"""

_ACCEPTANCE_CASE = """CASE WHEN list_size IS NULL OR regular_registrations IS NULL THEN 'Missing Data'
     WHEN abs(difference_pct) < 2 OR abs(difference) < 5 THEN 'Accepted'
     WHEN abs(difference_pct) < 5 THEN '2-5%'
     WHEN abs(difference_pct) < 20 THEN '5-20%'
     ELSE '20%+' END"""

ACCEPTANCE_BY_PRACTICE_SQL = f"""WITH r AS ({RECONCILE_LIST_SIZE_SQL})
SELECT practice_code, difference, difference_pct, {_ACCEPTANCE_CASE} AS acceptance FROM r"""

ACCEPTANCE_OVERALL_SQL = f"""WITH r AS ({RECONCILE_LIST_SIZE_SQL}),
c AS (SELECT *, {_ACCEPTANCE_CASE} AS acceptance FROM r
      WHERE list_size IS NOT NULL AND regular_registrations IS NOT NULL),
a AS (SELECT COUNT(*)::BIGINT AS comparable_practices,
             COUNT(*) FILTER (WHERE acceptance = 'Accepted')::BIGINT AS accepted_practices,
             SUM(list_size)::BIGINT AS total_list_size,
             SUM(regular_registrations)::BIGINT AS total_regular FROM c)
SELECT *, CASE WHEN total_list_size <> 0
               THEN 100.0 * (total_regular - total_list_size) / total_list_size END AS variance_pct,
       COALESCE(abs(CASE WHEN total_list_size <> 0
               THEN 100.0 * (total_regular - total_list_size) / total_list_size END) < 1, FALSE) AS passed
FROM a"""

VARIANCE_CONTRIBUTION_SQL = f"""WITH a AS ({ACCEPTANCE_BY_PRACTICE_SQL}),
p AS (SELECT acceptance, COUNT(*)::BIGINT AS practices, SUM(difference)::BIGINT AS net_difference
      FROM a WHERE acceptance <> 'Missing Data' GROUP BY acceptance)
SELECT *, CASE WHEN SUM(abs(net_difference)) OVER () <> 0
               THEN 100.0 * abs(net_difference) / SUM(abs(net_difference)) OVER () END AS share_pct
FROM p"""

TOP_DISCREPANCIES_SQL = f"""WITH r AS ({RECONCILE_LIST_SIZE_SQL}),
d AS (SELECT CASE WHEN difference_pct > 0 THEN 'over' ELSE 'under' END AS direction, *
      FROM r WHERE difference_pct IS NOT NULL AND difference_pct <> 0)
SELECT direction, rank::INT AS rank, practice_code, difference, difference_pct FROM (
  SELECT *, row_number() OVER (PARTITION BY direction
                               ORDER BY abs(difference_pct) DESC, practice_code) AS rank FROM d)
WHERE rank <= 20"""

MATCH_CATEGORY_SHARES_SQL = f"""WITH r AS ({RECONCILE_LIST_SIZE_SQL}),
p AS (SELECT match_category, COUNT(*)::BIGINT AS practices FROM r GROUP BY match_category)
SELECT match_category, practices, {_pct('practices', 'SUM(practices) OVER ()', 1)} AS pct FROM p"""

PRACTICE_KEY_SETS_SQL = f"""WITH mix AS ({REGISTRATION_TYPE_MIX_SQL}),
a AS (SELECT DISTINCT code AS practice_code FROM list_size WHERE code IS NOT NULL),
b AS (SELECT DISTINCT practice_code FROM mix WHERE practice_code IS NOT NULL)
SELECT COALESCE(a.practice_code, b.practice_code) AS practice_code,
       CASE WHEN a.practice_code IS NOT NULL AND b.practice_code IS NOT NULL THEN 'both'
            WHEN a.practice_code IS NOT NULL THEN 'list_only' ELSE 'registrations_only' END AS membership
FROM a FULL JOIN b ON a.practice_code = b.practice_code"""

_QUOTES_FROM = "\ufffd\u0092\u2018\u2019\u0093\u0094\u201c\u201d"
_QUOTES_TO = "''" * 4 + '"' * 4


def _repair(column: str) -> str:
    return f"COALESCE(translate({column}, '{_QUOTES_FROM}', '{_QUOTES_TO}'), '')"


EXPORT_LIST_SIZE_REPORT_SQL = f"""WITH r AS ({RECONCILE_LIST_SIZE_SQL})
SELECT {_repair('practice_code')} AS practice_code, {_repair('practice_name')} AS practice_name,
       list_size, regular_registrations, difference, difference_pct,
       {_repair('match_category')} AS match_category
FROM r"""
