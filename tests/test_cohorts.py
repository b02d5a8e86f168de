"""Cohort rules on hand-worked cases: dated fields, group flags, eligibility and status."""

from __future__ import annotations

import datetime as dt

from carelake.operators import cohorts as C

D = dt.date
CAMPAIGN = C.Campaign("c1", D(2025, 9, 1), D(2026, 3, 31), D(2026, 3, 31), D(2025, 11, 4))
EVENTS = "patient_id string, code string, event_date date, value double"


def _wide(spark, events, clusters):
    ev = spark.createDataFrame(events, EVENTS)
    cl = spark.createDataFrame(clusters, "cluster_id string, code string")
    dates = C.cluster_dates(ev, cl, C.field_windows(spark, [CAMPAIGN]))
    return dates, C.dates_wide(dates)


CLUSTERS = [(f.cluster, f.cluster.lower()) for f in C.FIELDS]


def ev(patient, cluster, day, value=None):
    return (patient, cluster.lower(), day, value)


def by_patient(df):
    return {r.patient_id: r for r in df.collect()}


def test_cluster_dates_windows_and_latest_value(spark):
    dates, _ = _wide(spark, [
        ev("p", "BMI_COD", D(2020, 1, 1), 30.0), ev("p", "BMI_COD", D(2024, 1, 1), 41.0),
        ev("p", "BMI_COD", D(2026, 1, 1), 20.0),          # after the run date: ignored
        ev("p", "IMMRX_COD", D(2025, 2, 1)),             # 7 months before start: outside
        ev("p", "IMMRX_COD", D(2025, 4, 1)),             # 5 months before start: inside
        ev("p", "UNKNOWN", D(2025, 1, 1)),
    ], CLUSTERS + [("OTHER", "unknown")])
    got = {r.field: r for r in dates.collect()}
    assert (got["BMI"].earliest, got["BMI"].latest, got["BMI"].events,
            got["BMI"].latest_value) == (D(2020, 1, 1), D(2024, 1, 1), 2, 41.0)
    assert (got["IMMRX"].earliest, got["IMMRX"].events) == (D(2025, 4, 1), 1)
    assert "LAST_DOSE_ADM" not in got


def test_active_conditions(spark):
    _, wide = _wide(spark, [
        ev("resolved", "DIAB_COD", D(2020, 1, 1)), ev("resolved", "DMRES_COD", D(2021, 1, 1)),
        ev("again", "DIAB_COD", D(2022, 1, 1)), ev("again", "DMRES_COD", D(2021, 1, 1)),
        ev("smi", "SEV_MENTAL_COD", D(2023, 1, 1)),
        ev("stage35", "CKD15_COD", D(2023, 1, 1)), ev("stage35", "CKD35_COD", D(2023, 1, 1)),
        ev("stage12", "CKD15_COD", D(2024, 1, 1)), ev("stage12", "CKD35_COD", D(2023, 1, 1)),
        ev("onlystage35", "CKD35_COD", D(2023, 1, 1)),
        ev("diagnosed", "CKD_COD", D(2010, 1, 1)),
    ], CLUSTERS)
    got = by_patient(C.active_conditions(wide))
    assert not got["resolved"].diabetes and got["again"].diabetes
    assert got["smi"].severe_mental_illness
    assert got["stage35"].chronic_kidney_disease and not got["stage12"].chronic_kidney_disease
    assert not got["onlystage35"].chronic_kidney_disease
    assert got["diagnosed"].chronic_kidney_disease


def test_respiratory_group_steroid_courses(spark):
    base = [ev("{p}", "AST_COD", D(2015, 1, 1)), ev("{p}", "ASTRXM1_COD", D(2025, 3, 1))]

    def person(p, *extra):
        return [(p, c, d, v) for (_, c, d, v) in base] + list(extra)

    _, wide = _wide(spark, person("two_courses", ev("two_courses", "ASTRXM2_COD", D(2024, 1, 1)),
                                  ev("two_courses", "ASTRXM2_COD", D(2025, 1, 1)))
                    + person("one_course", ev("one_course", "ASTRXM2_COD", D(2024, 1, 1)))
                    + [ev("admitted", "ASTADM_COD", D(2025, 1, 1)),
                       ev("copd", "RESP_COD", D(2010, 1, 1)),
                       ev("no_inhaler", "AST_COD", D(2015, 1, 1)),
                       ev("no_inhaler", "ASTRXM2_COD", D(2024, 1, 1)),
                       ev("no_inhaler", "ASTRXM2_COD", D(2025, 1, 1))], CLUSTERS)
    got = by_patient(C.respiratory_group(wide))
    assert got["two_courses"].asthma and not got["one_course"].asthma
    assert got["admitted"].asthma
    assert got["copd"].respiratory and not got["copd"].asthma
    assert not got["no_inhaler"].asthma


def test_obesity_pregnancy_residence(spark):
    people = spark.createDataFrame([("adult", 1980, 5), ("teen", 2012, 5), ("staged", 1980, 1)],
                                   "id string, birth_year long, birth_month long")
    _, wide = _wide(spark, [
        ev("adult", "BMI_COD", D(2024, 1, 1), 42.0), ev("teen", "BMI_COD", D(2024, 1, 1), 42.0),
        ev("staged", "BMI_COD", D(2023, 1, 1), 42.0), ev("staged", "BMI_STAGE_COD", D(2024, 1, 1)),
        ev("preg", "PREG_COD", D(2025, 10, 1)), ev("preg", "GDIAB_COD", D(2025, 10, 2)),
        ev("home", "LONGRES_COD", D(2024, 1, 1)), ev("home", "RESIDE_COD", D(2023, 1, 1)),
        ev("moved", "LONGRES_COD", D(2023, 1, 1)), ev("moved", "RESIDE_COD", D(2024, 1, 1)),
    ], CLUSTERS)
    ob = by_patient(C.obesity_group(wide, people, [CAMPAIGN]))
    assert ob["adult"].severe_obesity and not ob["teen"].severe_obesity
    assert not ob["staged"].severe_obesity          # a newer stage code outranks the value
    pr = by_patient(C.pregnancy_group(wide))
    assert pr["preg"].pregnant and pr["preg"].gestational_diabetes
    rs = by_patient(C.residence_group(wide))
    assert rs["home"].care_home and not rs["moved"].care_home


def test_eligibility_reasons_and_vaccination_status(spark):
    people = spark.createDataFrame([
        ("old", 1940, 1), ("care", 1958, 1), ("immuno", 1985, 1), ("toddler", 2023, 1),
        ("young_diab", 2023, 1), ("diab", 1990, 1), ("healthy", 1990, 1),
        ("vaccinated", 1940, 1), ("declined", 1940, 1), ("recent", 1940, 1),
    ], "id string, birth_year long, birth_month long")
    _, wide = _wide(spark, [
        ev("care", "LONGRES_COD", D(2024, 1, 1)),
        ev("immuno", "IMMDX_COD", D(2020, 1, 1)), ev("immuno", "DIAB_COD", D(2020, 1, 1)),
        ev("toddler", "IMMDX_COD", D(2024, 1, 1)),
        ev("young_diab", "DIAB_COD", D(2024, 1, 1)),
        ev("diab", "DIAB_COD", D(2020, 1, 1)),
        ev("vaccinated", "COVADM_COD", D(2025, 10, 1)),
        ev("declined", "COVDECL_COD", D(2025, 9, 15)),
        ev("recent", "COVADM_COD", D(2025, 8, 20)),      # before the campaign, within 84 days
    ], CLUSTERS)
    elig = C.campaign_eligibility(people, wide, [CAMPAIGN])
    got = by_patient(elig)
    assert len(got) == 10 and elig.count() == 10
    assert got["old"].eligibility_reason == "age_75_plus"
    assert got["care"].eligibility_reason == "care_home"
    assert got["immuno"].eligibility_reason == "immunosuppressed"
    assert got["toddler"].eligibility_reason == "immunosuppressed"   # 6 months or older
    assert not got["young_diab"].eligible                            # clinical risk needs 5+
    assert got["diab"].eligibility_reason == "clinical_risk"
    assert not got["healthy"].eligible and got["healthy"].eligibility_reason is None
    st = by_patient(C.vaccination_status(elig, wide, [CAMPAIGN]))
    assert "healthy" not in st
    assert (st["vaccinated"].status, st["vaccinated"].recall_action) == ("eligible_vaccinated", "none")
    assert st["vaccinated"].vaccination_date == D(2025, 10, 1)
    assert (st["declined"].status, st["declined"].recall_action) == ("eligible_declined", "exclude")
    assert (st["recent"].recall_action, st["recent"].recently_vaccinated) == ("wait", True)
    assert (st["old"].recall_action, st["old"].priority) == ("invite", 1)
    assert st["immuno"].priority == 3


def test_apply_thresholds_bands(spark):
    measures = spark.createDataFrame(
        [("BMI", "adult", 18.4), ("BMI", "adult", 18.5), ("BMI", "adult", 40.0),
         ("BMI", "child", 18.5), ("BMI", "other", 20.0), ("BMI", "adult", None)],
        "measure string, population_group string, value double")
    thresholds = spark.createDataFrame(
        [("BMI", "adult", None, 18.5, "low"), ("BMI", "adult", 18.5, 40.0, "mid"),
         ("BMI", "adult", 40.0, None, "high"), ("BMI", "child", None, 20.0, "child-ok")],
        "measure string, population_group string, lower double, upper double, class_label string")
    got = sorted((r.population_group, r.value, r.class_label) for r in
                 C.apply_thresholds(measures, thresholds).collect()
                 if r.value is not None)
    assert got == [("adult", 18.4, "low"), ("adult", 18.5, "mid"), ("adult", 40.0, "high"),
                   ("child", 18.5, "child-ok"), ("other", 20.0, None)]


def test_selection_by_cluster_and_drug_class(spark):
    obs = spark.createDataFrame([("o1", "a"), ("o2", "b"), ("o3", None)],
                                "id string, mapped_concept_code string")
    cl = spark.createDataFrame([("X", "a"), ("Y", "a"), ("Y", "b")], "cluster_id string, code string")
    got = sorted((r.id, r.cluster_id) for r in C.observations_in_clusters(obs, cl, ["Y"]).collect())
    assert got == [("o1", "Y"), ("o2", "Y")]
    orders = spark.createDataFrame([("m1", "a", "0301011"), ("m2", "z", "0302"), ("m3", "z", "0401"),
                                    ("m4", "b", None)],
                                   "id string, mapped_concept_code string, bnf_code string")
    sel = C.medication_orders_in_class(orders, ["0302"], cl, ["X"])
    assert sorted(r.id for r in sel.collect()) == ["m1", "m2"]
    assert sorted(r.id for r in C.medication_orders_in_class(orders, ["03"]).collect()) == ["m1", "m2"]


def test_every_window_bound(spark):
    """The first and last day that counts, and the days just outside, for each bounded field."""
    run = CAMPAIGN.run
    bounds = {
        "ASTADM": (D(2023, 9, 1), run), "ASTRXM1": (D(2024, 8, 31), run), "IMMRX": (D(2025, 3, 1), run),
        "DXT_CHEMO": (D(2025, 3, 1), run), "IMMADM": (D(2022, 9, 1), run), "GDIAB": (D(2025, 1, 14), run),
        "ASTRXM2_1": (D(2023, 9, 1), D(2025, 9, 1)), "ASTRXM2_2": (D(2024, 4, 1), run), "ASTRXM2_3": (D(2024, 7, 1), run),
        "PREG_B": (D(2025, 9, 1), run), "PREG_A": (D(2025, 1, 1), D(2025, 8, 31)),
        "PREGDEL": (D(2025, 1, 1), D(2025, 8, 31)), "COVADM": (D(2025, 9, 1), run), "COVDECL": (D(2025, 8, 1), run),
    }
    clusters = {f.name: f.cluster for f in C.FIELDS}
    day = dt.timedelta(1)
    dates, _ = _wide(spark, [ev(name, clusters[name], d) for name, (first, last) in bounds.items()
                             for d in (first - day, first, last, last + day)], CLUSTERS)
    got = {r.field: (r.earliest, r.latest) for r in dates.collect() if r.field == r.patient_id}
    assert got == bounds


def test_drugs_after_the_start_count_and_old_or_empty_records_do_not(spark):
    people = spark.createDataFrame([("weighed", 1980, 5), ("expecting", 1995, 1)], "id string, birth_year long, birth_month long")
    _, wide = _wide(spark, [
        ev("treated", "IMMRX_COD", D(2025, 9, 20)), ev("admitted", "ASTADM_COD", D(2025, 10, 1)),
        ev("weighed", "BMI_COD", D(2024, 1, 1), 45.0), ev("weighed", "BMI_COD", D(2025, 1, 1)),
        ev("weighed", "BMI_COD", D(2025, 2, 1), float("nan")),
        ev("expecting", "PREG_COD", D(2025, 10, 1)), ev("expecting", "GDIAB_COD", D(2010, 1, 1)),
    ], CLUSTERS)
    assert by_patient(C.immunosuppressed(wide))["treated"].immunosuppressed
    assert by_patient(C.respiratory_group(wide))["admitted"].asthma
    weighed = by_patient(C.obesity_group(wide, people, [CAMPAIGN]))["weighed"]
    assert weighed.severe_obesity and weighed.latest_bmi == 45.0
    assert not by_patient(C.pregnancy_group(wide))["expecting"].gestational_diabetes
    assert not by_patient(C.active_conditions(wide))["expecting"].diabetes
    assert not by_patient(C.campaign_eligibility(people, wide, [CAMPAIGN]))["expecting"].eligible
