"""Registry and published counts, and their reconciliation with observed registrations.

Two outside sources are compared with the registrations counted from episodes of care:

* a national **registry** with effective-dated records: ``registrations``
  (person_id, practice_code, effective_from, effective_to), ``people`` (person_id,
  effective_from, effective_to, date_of_death, death_status), ``removals`` (person_id,
  effective_from, effective_to, reason) and ``mergers`` (person_id, superseded_person_id);
* **published counts** per practice, extract date and single year of age
  (practice_code, area_code, extract_date, age, patients) where ``age`` is text such as
  ``"37"``, ``"95+"`` or ``"ALL"``.

The registry is the large input (tens of millions of people). Registrations are
filtered to the date first, then joined to people and removals on ``person_id`` (one
shuffle each, or a co-partitioned plan when the registry is bucketed on the id);
practices are a broadcast of a size-checked lookup. Every reconciliation after the
counts works on per-practice rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions.expressions import (LIFE_STAGE_LABELS, date_lit, grade, life_stage,
                                            percent, published_age, ts_ntz)
from carelake.operators.graph import connected_components
from carelake.operators.reconciliation import LIST_ONLY, REGISTRATIONS_ONLY, SCALE_A, SCALE_A_BELOW
from carelake.operators.relational import active_on, latest_per_key

OPEN_END = dt.date(9999, 12, 31)

# Scale B: list size against the registry count (lower bounds inclusive).
SCALE_B = ((20, "Major Difference (±20%+)"), (5, "Moderate Difference (5-20%)"),
           (1, "Small Difference (1-5%)"), (0.5, "Good Match (0.5-1%)"))
SCALE_B_BELOW = "Excellent Match (<0.5%)"
REGISTRY_ONLY = "PDS Only"
# Scale D: mapped-type registrations against the registry.
SCALE_D = ((20, "Major Difference (20%+)"), (5, "Minor Difference (5-20%)"))
SCALE_D_BELOW = "Good Match (<5%)"
MATCHED = "Matched"
# Scale A one-sided classes for published counts.
PUBLISHED_ONLY = "PMCT Only"
# Scale E: largest gap between age-band shares, in percentage points.
SCALE_E = ((10, "Poor (>10pp)"), (5, "Moderate (5-10pp)"), (1, "Good (1-5pp)"))
SCALE_E_BELOW = "Excellent (<1pp)"
CLOSE_MATCHES = (SCALE_A_BELOW, "Good Match (1-5%)")


def effective_on(start: Column | str, end: Column | str, as_of: dt.date) -> Column:
    """``as_of`` within ``[start, end]``; an open end runs to 9999-12-31."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    d = date_lit(as_of)
    return (s <= d) & (F.coalesce(e, date_lit(OPEN_END)) >= d)


def children_of(organisations: DataFrame, parent_codes: Sequence[str] | None = None) -> DataFrame:
    """Open practices (no close date) with their area: the child rows of area organisations.

    ``organisations`` has ``id, organisation_code, name, parent_organisation_id,
    close_date``. With ``parent_codes`` only children of those areas are kept. A code
    listed under several rows keeps the first by name and area, so reruns agree.
    """
    orgs = organisations.filter(F.col("organisation_code").isNotNull())
    areas = orgs.select(F.col("id").alias("__area_id"), F.col("organisation_code").alias("area_code"),
                        F.col("name").alias("area_name"))
    if parent_codes is not None:
        areas = areas.filter(F.col("area_code").isin(list(parent_codes)))
    practices = orgs.filter(F.col("close_date").isNull()).select(
        F.col("organisation_code").alias("practice_code"), F.col("name").alias("practice_name"),
        F.col("parent_organisation_id").alias("__area_id"))
    children = practices.join(areas, "__area_id").drop("__area_id")
    return latest_per_key(children, ["practice_code"],
                          [F.col("practice_name").asc_nulls_last(),
                           F.col("area_code").asc_nulls_last(),
                           F.col("area_name").asc_nulls_last()])


def join_effective(df: DataFrame, history: DataFrame, key: str, as_of: dt.date,
                   start: str = "__rf", end: str = "__rt", how: str = "left") -> DataFrame:
    """Point-in-time join: same ``key``, the intervals overlap, and the right one holds ``as_of``.

    ``df`` carries its interval in ``start``/``end``; ``history`` in ``effective_from``/
    ``effective_to``. Open ends run to 9999-12-31 on both sides.
    """
    right = history.filter(effective_on("effective_from", "effective_to", as_of))
    overlap = ((F.col("effective_from") <= F.coalesce(F.col(end), date_lit(OPEN_END)))
               & (F.coalesce(F.col("effective_to"), date_lit(OPEN_END)) >= F.col(start)))
    return df.join(right, (df[key] == right[key]) & overlap, how).drop(right[key])


def resolve_merged_ids(df: DataFrame, mergers: DataFrame, column: str = "person_id",
                       out: str = "__resolved") -> DataFrame:
    """Replace an id by the id it was merged into (one hop); unmerged ids stay.

    ``mergers`` has ``person_id, superseded_person_id``; an id merged several times
    takes the smallest counterpart.
    """
    merged = (mergers.filter(F.col("superseded_person_id").isNotNull())
              .groupBy(F.col("person_id").alias("__merged_from"))
              .agg(F.min("superseded_person_id").alias("__merged_into")))
    return (df.join(merged, F.col(column) == F.col("__merged_from"), "left")
            .withColumn(out, F.coalesce(F.col("__merged_into"), F.col(column)))
            .drop("__merged_from", "__merged_into"))


def registry_counts(registrations: DataFrame, people: DataFrame, removals: DataFrame,
                    mergers: DataFrame, organisations: DataFrame, as_of: dt.date,
                    area_codes: Sequence[str] | None = None) -> DataFrame:
    """Living, non-removed registry people per open practice on ``as_of``.

    ``registry_rows`` counts registration records; ``registry_people`` counts distinct
    people after replacing a merged id by the id it was merged into. A person's details
    and removal reasons count only when effective on ``as_of`` and overlapping the
    registration.
    """
    regs = (registrations.filter(F.col("person_id").isNotNull()
                                 & effective_on("effective_from", "effective_to", as_of))
            .select("person_id", "practice_code",
                    F.col("effective_from").alias("__rf"), F.col("effective_to").alias("__rt")))

    dead = (people.filter(F.col("date_of_death").isNotNull() | F.col("death_status").isNotNull())
            .select("person_id", "effective_from", "effective_to"))
    gone = (removals.filter(F.col("reason").isNotNull())
            .select("person_id", "effective_from", "effective_to"))
    keep = regs
    for excluded in (dead, gone):
        hit = (join_effective(regs, excluded, "person_id", as_of, how="inner")
               .select("person_id", "practice_code", "__rf").distinct())
        keep = keep.join(hit, ["person_id", "practice_code", "__rf"], "left_anti")
    return people_per_practice(keep, mergers, organisations, area_codes)


def people_per_practice(registrations: DataFrame, mergers: DataFrame, organisations: DataFrame,
                        area_codes: Sequence[str] | None = None) -> DataFrame:
    """Registrations and distinct people, merged ids resolved, per open practice."""
    resolved = resolve_merged_ids(registrations, mergers)
    practices = children_of(organisations, area_codes)
    return (resolved.join(practices, "practice_code")
            .groupBy("practice_code", "practice_name", "area_code", "area_name")
            .agg(F.count(F.lit(1)).alias("registry_rows"),
                 F.count_distinct("__resolved").alias("registry_people")))


def current_registrations(registry: DataFrame, as_of: dt.date) -> DataFrame:
    """Registry rows in force on ``as_of`` (at midnight, both ends included)."""
    return registry.filter(F.col("person_id").isNotNull()
                           & active_on("effective_from", "effective_to", as_of, closed=True))


def living_registrations(registry: DataFrame, as_of: dt.date) -> DataFrame:
    """Current registrations of people neither dead nor removed by ``as_of``.

    ``date_of_death`` and ``removal_date`` stand on each row of a person; later ones do not count.
    """
    gone = F.least("date_of_death", "removal_date") <= ts_ntz(as_of)
    return current_registrations(registry, as_of).filter(~F.coalesce(gone, F.lit(False)))


def merged_groups(registry: DataFrame) -> DataFrame:
    """Every registry id (``person_id``) with the smallest id that merges tie it to (``group_id``)."""
    ties = registry.select("person_id", "merged_into_person_id")
    ids = (ties.select("person_id").union(ties.select("merged_into_person_id"))
           .filter(F.col("person_id").isNotNull()).distinct())
    groups = connected_components(ties).withColumnsRenamed({"node": "person_id", "component": "group_id"})
    return ids.join(groups, "person_id", "left").select(
        "person_id", F.coalesce("group_id", "person_id").alias("group_id"))


def linked_people(registry: DataFrame, members: DataFrame, as_of: dt.date) -> DataFrame:
    """Each registry id with its group, the group's ids and the practices it is registered at.

    ``members`` is the stored result of :func:`merged_groups`.
    """
    sizes = members.groupBy("group_id").agg(F.count(F.lit(1)).alias("ids"))
    places = (current_registrations(registry, as_of).filter(F.col("practice_code").isNotNull())
              .select("person_id", "practice_code").distinct().join(members, "person_id")
              .groupBy("group_id").agg(F.count_distinct("practice_code").alias("practices")))
    facts = sizes.join(places, "group_id", "left")
    return members.join(facts, "group_id").select(
        "person_id", "group_id", "ids", F.coalesce("practices", F.lit(0)).cast("bigint").alias("practices"))


def reconcile_registry(registry: DataFrame, list_sizes: DataFrame, type_mix: DataFrame) -> DataFrame:
    """List size minus registry people per practice, graded on scale B.

    Full join of registry counts and list sizes; practices with a list size but no
    registry count are dropped. The regular registrations are shown as a share of the
    registry count.
    """
    ls = list_sizes.filter(F.col("code").isNotNull()).select(
        F.col("code").alias("practice_code"), F.col("gp_practice").alias("__ls_name"), "list_size")
    reg = registry.select("practice_code", F.col("practice_name").alias("__reg_name"), "area_name",
                          "registry_people")
    mix = type_mix.select("practice_code", F.col("type_regular").alias("regular_registrations"))
    j = reg.join(ls, "practice_code", "full").join(mix, "practice_code", "left")
    diff = F.col("list_size") - F.col("registry_people")
    category = (F.when(F.col("registry_people").isNull(), F.lit(LIST_ONLY))
                .when(F.col("list_size").isNull(), F.lit(REGISTRY_ONLY))
                .otherwise(grade(diff, F.col("registry_people"), SCALE_B, SCALE_B_BELOW)))
    return j.select(
        "practice_code", F.coalesce("__reg_name", "__ls_name").alias("practice_name"),
        "area_name", "registry_people", "list_size", "regular_registrations",
        diff.alias("difference"), percent(diff, F.col("registry_people")).alias("difference_pct"),
        category.alias("match_category"),
        percent(F.col("regular_registrations"), F.col("registry_people"))
        .alias("regular_pct_of_registry"),
    ).filter(F.col("match_category") != F.lit(LIST_ONLY))


def reconcile_mapped_registry(mapped_counts: DataFrame, registry: DataFrame) -> DataFrame:
    """Mapped-type registrations against registry people: matched practices graded on scale D.

    One-sided practices are kept with their side named (``PDS Only`` or ``Registrations Only``).
    A zero registry count gives a 0 percentage.
    """
    reg = registry.select("practice_code", "practice_name", "area_name", "registry_people")
    obs = mapped_counts.select("practice_code",
                               F.col("registered_patients").alias("observed_patients"))
    j = reg.join(obs, "practice_code", "full")
    diff = F.col("observed_patients") - F.col("registry_people")
    pct = F.coalesce(percent(diff, F.col("registry_people")), F.lit(0.0))
    side = (F.when(F.col("observed_patients").isNull(), F.lit(REGISTRY_ONLY))
            .when(F.col("registry_people").isNull(), F.lit(REGISTRATIONS_ONLY))
            .otherwise(F.lit(MATCHED)))
    graded = F.when(side == MATCHED, grade(diff, F.col("registry_people"), SCALE_D, SCALE_D_BELOW))
    return j.select("practice_code", "practice_name", "area_name", "registry_people",
                    "observed_patients", diff.alias("difference"), pct.alias("difference_pct"),
                    side.alias("presence"), graded.alias("match_category"))


def reconcile_regular_registry(registry_result: DataFrame, list_result: DataFrame) -> DataFrame:
    """Regular registrations minus registry people, for practices in both results.

    An undefined percentage (zero registry count) is 0.
    """
    r = registry_result.select("practice_code", "practice_name", "registry_people")
    l_ = list_result.select("practice_code", "regular_registrations", "list_size")
    j = r.join(l_, "practice_code")
    diff = F.col("regular_registrations") - F.col("registry_people")
    return j.select("practice_code", "practice_name", "registry_people", "regular_registrations",
                    "list_size", diff.alias("difference"),
                    F.coalesce(percent(diff, F.col("registry_people")), F.lit(0.0))
                    .alias("difference_pct"))


def issue_overlap(registry_result: DataFrame, list_result: DataFrame,
                  registry_pct: float = 1.0, list_pct: float = 5.0) -> DataFrame:
    """Practices failing the registry comparison (|pct| >= 1), the list one (>= 5), or both.

    One row per failing practice with the issue class and both percentages, plus each
    class's practice count and share of all failing practices.
    """
    reg = (registry_result.filter(F.abs(F.col("difference_pct")) >= registry_pct)
           .select("practice_code", F.col("practice_name").alias("__rn"),
                   F.col("difference_pct").alias("registry_difference_pct")))
    lst = (list_result.filter(F.col("list_size").isNotNull()
                              & F.col("regular_registrations").isNotNull()
                              & (F.abs(F.col("difference_pct")) >= list_pct))
           .select("practice_code", F.col("practice_name").alias("__ln"),
                   F.col("difference_pct").alias("list_difference_pct")))
    j = reg.join(lst, "practice_code", "full")
    issue = (F.when(F.col("__rn").isNotNull() & F.col("__ln").isNotNull(), F.lit("Both"))
             .when(F.col("__rn").isNotNull(), F.lit("Registry only"))
             .otherwise(F.lit("List size only")))
    out = j.select("practice_code", F.coalesce("__rn", "__ln").alias("practice_name"),
                   issue.alias("issue"), "registry_difference_pct", "list_difference_pct")
    per_issue = Window.partitionBy("issue")
    everyone = Window.partitionBy()
    return (out.withColumn("issue_practices", F.count(F.lit(1)).over(per_issue))
            .withColumn("issue_share_pct", percent(F.col("issue_practices"),
                                                   F.count(F.lit(1)).over(everyone))))


def published_counts_by_life_stage(counts: DataFrame, practices: DataFrame,
                                   extract_date: dt.date,
                                   area_codes: Sequence[str] | None = None) -> DataFrame:
    """Published single-year counts regrouped into life-stage bands, with practice totals.

    The ``ALL`` rows are dropped; ``95+`` counts as 95. ``practices`` names the practices
    (``practice_code, practice_name``); counts for unknown practices are dropped.
    """
    c = counts.filter((F.col("extract_date") == date_lit(extract_date))
                      & (F.upper(F.trim(F.col("age"))) != F.lit("ALL")))
    if area_codes is not None:
        c = c.filter(F.col("area_code").isin(list(area_codes)))
    names = practices.select("practice_code", "practice_name").dropDuplicates(["practice_code"])
    banded = (c.join(names, "practice_code")
              .withColumn("life_stage", life_stage(published_age("age")))
              .groupBy("practice_code", "practice_name", "life_stage")
              .agg(F.sum("patients").cast("bigint").alias("published_patients")))
    total = Window.partitionBy("practice_code")
    return banded.withColumn("published_total", F.sum("published_patients").over(total))


def _observed_by_stage(observed: DataFrame) -> DataFrame:
    return observed.select("practice_code", "life_stage", F.col("patients").alias("observed_patients"),
                           F.col("practice_total").alias("observed_total"))


def reconcile_published(published: DataFrame, observed: DataFrame) -> DataFrame:
    """Observed total minus published total per practice, on scale A.

    Both one-sided classes are kept. An undefined percentage is 0.
    """
    pub = published.select("practice_code", F.col("practice_name").alias("__pn"),
                           "published_total").distinct()
    obs = observed.select("practice_code", F.col("practice_total").alias("observed_total")).distinct()
    j = pub.join(obs, "practice_code", "full")
    diff = F.col("observed_total") - F.col("published_total")
    category = (F.when(F.col("published_total").isNull(), F.lit(REGISTRATIONS_ONLY))
                .when(F.col("observed_total").isNull(), F.lit(PUBLISHED_ONLY))
                .otherwise(grade(diff, F.col("published_total"), SCALE_A, SCALE_A_BELOW)))
    return j.select("practice_code", F.col("__pn").alias("practice_name"), "published_total",
                    "observed_total", diff.alias("difference"),
                    F.coalesce(percent(diff, F.col("published_total")), F.lit(0.0))
                    .alias("difference_pct"),
                    category.alias("match_category"))


def reconcile_life_stages(published: DataFrame, observed: DataFrame) -> DataFrame:
    """Observed minus published count per practice and band; a missing side counts as 0."""
    pub = published.select("practice_code", "life_stage", "published_patients")
    obs = _observed_by_stage(observed).select("practice_code", "life_stage", "observed_patients")
    j = pub.join(obs, ["practice_code", "life_stage"], "full")
    p0 = F.coalesce(F.col("published_patients"), F.lit(0))
    o0 = F.coalesce(F.col("observed_patients"), F.lit(0))
    return j.select("practice_code", "life_stage", "published_patients", "observed_patients",
                    (o0 - p0).alias("difference"),
                    F.coalesce(percent(o0 - p0, F.col("published_patients")), F.lit(0.0))
                    .alias("difference_pct"))


def _band_shares(by_stage: DataFrame) -> DataFrame:
    """Each band's share of its practice's total, per side, in percent (unrounded)."""
    w = Window.partitionBy("practice_code")
    p0 = F.coalesce(F.col("published_patients"), F.lit(0))
    o0 = F.coalesce(F.col("observed_patients"), F.lit(0))
    pt, ot = F.sum(p0).over(w), F.sum(o0).over(w)
    return by_stage.select(
        "practice_code", "life_stage",
        F.when(pt > 0, F.lit(100.0) * p0 / pt).otherwise(F.lit(0.0)).alias("published_share"),
        F.when(ot > 0, F.lit(100.0) * o0 / ot).otherwise(F.lit(0.0)).alias("observed_share"))


def age_mix_drift(overall: DataFrame, by_stage: DataFrame) -> DataFrame:
    """For practices matching within 5% overall, the largest gap between band shares.

    The gap is in percentage points (observed share minus published share) and is
    graded on scale E.
    """
    close = overall.filter(F.col("match_category").isin(list(CLOSE_MATCHES))) \
        .select("practice_code", "practice_name", F.col("match_category").alias("overall_match"))
    shares = _band_shares(by_stage.join(close.select("practice_code"), "practice_code", "left_semi"))
    gap = F.abs(F.col("observed_share") - F.col("published_share"))
    worst = shares.groupBy("practice_code").agg(F.max(gap).alias("max_gap"))
    label = None
    for bound, name in SCALE_E:
        test = F.col("max_gap") >= F.lit(float(bound))
        label = F.when(test, F.lit(name)) if label is None else label.when(test, F.lit(name))
    return (close.join(worst, "practice_code")
            .select("practice_code", "practice_name", "overall_match",
                    F.round("max_gap", 2).alias("max_pct_point_diff"),
                    label.otherwise(F.lit(SCALE_E_BELOW)).alias("age_mix_match")))


def age_mix_matrix(by_stage: DataFrame, practices: DataFrame | None = None) -> DataFrame:
    """One row per practice with the published and observed share of every band, in age order."""
    shares = _band_shares(by_stage.filter(F.col("life_stage").isin(list(LIFE_STAGE_LABELS))))
    ordered = sorted(LIFE_STAGE_LABELS, key=lambda s: int(s.split("-")[0].rstrip("+")))
    wide = (shares.groupBy("practice_code").pivot("life_stage", ordered)
            .agg(F.round(F.first("published_share"), 2).alias("published"),
                 F.round(F.first("observed_share"), 2).alias("observed")))
    renames = {c: c.replace("-", "_to_").replace("+", "_plus") for c in wide.columns}
    wide = wide.withColumnsRenamed(renames)
    wide = wide.fillna(0.0, subset=[c for c in wide.columns if c != "practice_code"])
    if practices is not None:
        names = practices.select("practice_code", "practice_name").dropDuplicates(["practice_code"])
        wide = names.join(wide, "practice_code", "right")
    return wide
