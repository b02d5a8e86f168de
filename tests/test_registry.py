"""Registry counts and the reconciliations with registry and published counts."""

from __future__ import annotations

import datetime as dt

from carelake.operators import registry as R

D = dt.date
AS_OF = D(2025, 11, 4)
REG = "person_id long, practice_code string, effective_from date, effective_to date"
PEOPLE = ("person_id long, effective_from date, effective_to date, date_of_death date, "
          "death_status string")
REMOVALS = "person_id long, effective_from date, effective_to date, reason string"
MERGERS = "person_id long, superseded_person_id long"
ORGS = ("id string, organisation_code string, name string, parent_organisation_id string, "
        "close_date timestamp_ntz")


def _orgs(spark):
    return spark.createDataFrame([
        ("area1", "QA1", "Area One", None, None),
        ("p1", "P1", "Practice One", "area1", None),
        ("p2", "P2", "Practice Two", "area1", dt.datetime(2020, 1, 1)),  # closed
        ("p3", "P3", "Practice Three", "elsewhere", None),                # area not known
    ], ORGS)


def test_registry_counts_applies_dates_deaths_removals_and_merges(spark):
    regs = spark.createDataFrame([
        (1, "P1", D(2020, 1, 1), None),            # counted
        (2, "P1", D(2020, 1, 1), D(2025, 1, 1)),   # ended before the date
        (3, "P1", D(2026, 1, 1), None),            # starts after the date
        (4, "P1", D(2020, 1, 1), None),            # died
        (5, "P1", D(2020, 1, 1), None),            # removed
        (6, "P1", D(2020, 1, 1), None),            # merged into 1
        (7, "P1", D(2020, 1, 1), None),            # death recorded only after the date
        (8, "P2", D(2020, 1, 1), None),            # closed practice
        (9, "P3", D(2020, 1, 1), None),            # practice outside known areas
        (None, "P1", D(2020, 1, 1), None),         # no person id
    ], REG)
    people = spark.createDataFrame([
        (4, D(2024, 1, 1), None, D(2024, 1, 1), "D"),
        (7, D(2026, 1, 1), None, D(2026, 1, 1), "D"),
        (1, D(2020, 1, 1), None, None, None),
    ], PEOPLE)
    removals = spark.createDataFrame([(5, D(2025, 1, 1), None, "Embarkation")], REMOVALS)
    mergers = spark.createDataFrame([(6, 1)], MERGERS)
    got = R.registry_counts(regs, people, removals, mergers, _orgs(spark), AS_OF).collect()
    assert [tuple(r) for r in got] == [("P1", "Practice One", "QA1", "Area One", 3, 2)]
    none = R.registry_counts(regs, people, removals, mergers, _orgs(spark), AS_OF, ["QZZ"])
    assert none.count() == 0


def test_reconcile_registry_scale_b_and_one_sided(spark):
    registry = spark.createDataFrame(
        [("P1", "One", "Area", 1000), ("P2", "Two", "Area", 1000), ("P3", "Three", "Area", 1000),
         ("P4", "Four", "Area", 1000), ("P5", "Five", "Area", 1000), ("P6", "Six", "Area", 10)],
        "practice_code string, practice_name string, area_name string, registry_people long")
    lists = spark.createDataFrame(
        [("P1", "ONE", 1004), ("P2", "TWO", 1005), ("P3", "THREE", 1010), ("P4", "FOUR", 1050),
         ("P5", "FIVE", 800), ("P9", "NINE", 50)],
        "code string, gp_practice string, list_size long")
    mix = spark.createDataFrame([("P1", 900)], "practice_code string, type_regular long")
    got = {r.practice_code: r for r in R.reconcile_registry(registry, lists, mix).collect()}
    assert got["P1"].match_category == "Excellent Match (<0.5%)"
    assert got["P1"].regular_pct_of_registry == 90.0
    assert got["P2"].match_category == "Good Match (0.5-1%)"
    assert got["P3"].match_category == "Small Difference (1-5%)"
    assert got["P4"].match_category == "Moderate Difference (5-20%)"
    assert got["P5"].match_category == "Major Difference (±20%+)"
    assert got["P6"].match_category == "PDS Only"
    assert "P9" not in got                     # list size only: dropped


def test_mapped_registry_scale_d_and_presence(spark):
    registry = spark.createDataFrame(
        [("P1", "One", "Area", 100), ("P2", "Two", "Area", 100), ("P3", "Three", "Area", 100),
         ("P4", "Four", "Area", 0)],
        "practice_code string, practice_name string, area_name string, registry_people long")
    mapped = spark.createDataFrame([("P1", 104), ("P2", 95), ("P4", 3), ("P7", 9)],
                                   "practice_code string, registered_patients long")
    got = {r.practice_code: r for r in R.reconcile_mapped_registry(mapped, registry).collect()}
    assert (got["P1"].presence, got["P1"].match_category) == ("Matched", "Good Match (<5%)")
    assert got["P2"].match_category == "Minor Difference (5-20%)"
    assert (got["P3"].presence, got["P3"].match_category) == ("PDS Only", None)
    assert got["P4"].difference_pct == 0.0
    assert got["P7"].presence == "Registrations Only"


def test_published_bands_drop_all_and_fold_95_plus(spark):
    counts = spark.createDataFrame([
        ("P1", "QA1", D(2025, 11, 1), "ALL", 999), ("P1", "QA1", D(2025, 11, 1), "3", 2),
        ("P1", "QA1", D(2025, 11, 1), "4", 3), ("P1", "QA1", D(2025, 11, 1), "95+", 5),
        ("P1", "QA1", D(2025, 11, 1), "86", 1), ("P1", "QA1", D(2025, 10, 1), "3", 50),
        ("P8", "QA1", D(2025, 11, 1), "3", 7),     # practice not named: dropped
    ], "practice_code string, area_code string, extract_date date, age string, patients long")
    names = spark.createDataFrame([("P1", "One")], "practice_code string, practice_name string")
    got = sorted(tuple(r) for r in
                 R.published_counts_by_life_stage(counts, names, D(2025, 11, 1)).collect())
    assert got == [("P1", "One", "0-4", 5, 11), ("P1", "One", "85+", 6, 11)]


def test_published_reconciliation_life_stages_and_drift(spark):
    published = spark.createDataFrame(
        [("P1", "One", "0-4", 50, 100), ("P1", "One", "85+", 50, 100),
         ("P2", "Two", "0-4", 10, 10)],
        "practice_code string, practice_name string, life_stage string, "
        "published_patients long, published_total long")
    observed = spark.createDataFrame(
        [("P1", "0-4", 40, 100), ("P1", "85+", 50, 100), ("P1", "18-24", 10, 100),
         ("P3", "0-4", 5, 5)],
        "practice_code string, life_stage string, patients long, practice_total long")
    overall = {r.practice_code: r for r in R.reconcile_published(published, observed).collect()}
    assert overall["P1"].match_category == "Excellent Match (<1%)"
    assert overall["P2"].match_category == "PMCT Only"
    assert overall["P3"].match_category == "Registrations Only"
    stages = R.reconcile_life_stages(published, observed)
    by = {(r.practice_code, r.life_stage): r for r in stages.collect()}
    assert by[("P1", "18-24")].difference == 10          # published side missing counts as 0
    assert by[("P1", "0-4")].difference_pct == -20.0
    drift = R.age_mix_drift(R.reconcile_published(published, observed), stages).collect()
    # P1 shares: 0-4 50 vs 40, 85+ 50 vs 50, 18-24 0 vs 10 -> largest gap 10 points
    assert [(r.practice_code, r.max_pct_point_diff, r.age_mix_match) for r in drift] == \
        [("P1", 10.0, "Poor (>10pp)")]
    wide = R.age_mix_matrix(stages).filter("practice_code = 'P1'").first()
    assert wide["0_to_4_published"] == 50.0 and wide["0_to_4_observed"] == 40.0
    assert wide["5_to_11_published"] == 0.0


def test_issue_overlap_classes(spark):
    registry_result = spark.createDataFrame(
        [("P1", "One", 2.0), ("P2", "Two", 0.5), ("P3", "Three", -1.0)],
        "practice_code string, practice_name string, difference_pct double")
    list_result = spark.createDataFrame(
        [("P1", "One", 100, 90, -10.0), ("P2", "Two", 100, 94, -6.0), ("P4", "Four", 100, 99, -1.0)],
        "practice_code string, practice_name string, list_size long, "
        "regular_registrations long, difference_pct double")
    got = {r.practice_code: r for r in R.issue_overlap(registry_result, list_result).collect()}
    assert got["P1"].issue == "Both"
    assert got["P2"].issue == "List size only"
    assert got["P3"].issue == "Registry only"
    assert "P4" not in got
    assert got["P1"].issue_share_pct == 33.33
