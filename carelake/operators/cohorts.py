"""Cohort selection for vaccination campaigns, from coded events.

The rules work on dated *fields*: a field names a code cluster and a window relative to
the campaign (ever, N months before the start, or a fixed offset range), and for every
patient and campaign it yields the earliest and latest event date in that window and
the value of the latest event. Group flags (diabetes, respiratory, immunosuppression,
...) are then column expressions over one wide row per patient and campaign.

Plan shape: events are joined to the cluster table and then to the field windows, both
size-checked broadcasts, so each event fans out to a bounded number of
(campaign, field) rows; one aggregation on (patient, campaign, field) and one pivot over
the fixed field list produce the wide table. Nothing is collected.

Reading of the rules: in the rule text the first action after a condition applies
when it is true and the second when it is false. A NULL date compares as absent.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


PERSON = "patient_id"


@dataclass(frozen=True)
class Campaign:
    """A campaign: its start, the date ages are taken at, its end, and the run date."""
    campaign_id: str
    start: dt.date
    reference: dt.date
    end: dt.date
    run: dt.date


# Vaccination campaigns: start, age reference date, end of the vaccination period, run date.
CAMPAIGNS = (
    Campaign("covid_2024_autumn", dt.date(2024, 9, 1), dt.date(2025, 3, 31), dt.date(2025, 3, 31),
             dt.date(2025, 3, 31)),
    Campaign("covid_2025_spring", dt.date(2025, 4, 1), dt.date(2025, 6, 30), dt.date(2025, 6, 30),
             dt.date(2025, 6, 30)),
    Campaign("covid_2025_autumn", dt.date(2025, 9, 1), dt.date(2026, 3, 31), dt.date(2026, 3, 31),
             dt.date(2025, 11, 4)),
    Campaign("covid_2026_spring", dt.date(2026, 4, 1), dt.date(2026, 6, 30), dt.date(2026, 6, 30),
             dt.date(2026, 6, 30)),
)


@dataclass(frozen=True)
class Field:
    """A dated field: events of ``cluster`` inside a window around the campaign.

    ``since`` and ``until`` are offsets in months and days from the campaign's start, both
    days included. Without ``since`` the window has no beginning, and no window reaches
    beyond the run date. With ``valued`` only events that have a value count.
    """
    name: str
    cluster: str
    since: tuple[int, int] | None = None
    until: tuple[int, int] | None = None
    valued: bool = False


# Fields used by the rules (cluster names follow the usual primary-care cluster codes).
FIELDS = (
    Field("AST", "AST_COD"), Field("ASTADM", "ASTADM_COD", (0, -731)),
    Field("ASTRXM1", "ASTRXM1_COD", (0, -366)),
    Field("ASTRXM2_1", "ASTRXM2_COD", (-24, 0), (0, 0)), Field("ASTRXM2_2", "ASTRXM2_COD", (-17, 0), (7, 0)),
    Field("ASTRXM2_3", "ASTRXM2_COD", (-14, 0), (10, 0)),
    Field("RESP_COV", "RESP_COD"), Field("CKD_COV", "CKD_COD"),
    Field("CKD15", "CKD15_COD"), Field("CKD35", "CKD35_COD"),
    Field("DIAB", "DIAB_COD"), Field("DMRES", "DMRES_COD"), Field("ADDIS", "ADDIS_COD"),
    Field("GDIAB", "GDIAB_COD", (0, -230)), Field("SEV_MENTAL", "SEV_MENTAL_COD"),
    Field("SMHRES", "SMHRES_COD"), Field("CLD", "CLD_COD"), Field("CNS", "CNS_COD"),
    Field("CHD_COV", "CHD_COD"), Field("SPLN_COV", "SPLEEN_COD"),
    Field("LEARNDIS", "LEARNDIS_COD"),
    Field("IMMDX_COV", "IMMDX_COD"), Field("IMMRX", "IMMRX_COD", (-6, 0)),
    Field("IMMADM", "IMMADM_COD", (-36, 0)), Field("DXT_CHEMO", "DXT_CHEMO_COD", (-6, 0)),
    Field("BMI", "BMI_COD", valued=True), Field("BMI_STAGE", "BMI_STAGE_COD"),
    Field("SEV_OBESITY", "SEV_OBESITY_COD"),
    Field("PREG_B", "PREG_COD", (0, 0), (10, -1)), Field("PREG_A", "PREG_COD", (-8, 0), (0, -1)),
    Field("PREGDEL", "PREGDEL_COD", (-8, 0), (0, -1)),
    Field("LONGRES", "LONGRES_COD"), Field("RESIDE", "RESIDE_COD"),
    Field("HOMELESS", "HOMELESS_COD"),
    Field("COVADM", "COVADM_COD", (0, 0), (7, -1)), Field("COVRX", "COVRX_COD", (0, 0), (7, -1)),
    Field("COVDECL", "COVDECL_COD", (-1, 0), (10, -1)), Field("COVCONTRA", "COVCONTRA_COD"),
    Field("LAST_DOSE_ADM", "COVADM_COD"), Field("LAST_DOSE_RX", "COVRX_COD"),
)
FIELD_NAMES = tuple(f.name for f in FIELDS)

REASONS = ("age_75_plus", "care_home", "immunosuppressed", "clinical_risk")


def _date(c: Column | str) -> Column:
    return F.to_date(F.col(c) if isinstance(c, str) else c)


def observations_in_clusters(observations: DataFrame, clusters: DataFrame,
                             cluster_ids: Sequence[str] | None = None,
                             code: str = "mapped_concept_code") -> DataFrame:
    """Observations whose mapped code is in the chosen clusters, one row per cluster matched."""
    cl = clusters if cluster_ids is None else clusters.filter(F.col("cluster_id").isin(list(cluster_ids)))
    cl = cl.select("cluster_id", F.col("code").alias("__code")).distinct()
    return observations.join(cl, F.col(code) == F.col("__code")).drop("__code")


def medication_orders_in_class(orders: DataFrame, prefixes: Sequence[str] = (),
                               clusters: DataFrame | None = None,
                               cluster_ids: Sequence[str] | None = None,
                               code: str = "mapped_concept_code") -> DataFrame:
    """Orders whose BNF code starts with one of ``prefixes`` or whose code is in the clusters."""
    test = F.lit(False)
    for p in prefixes:
        test = test | F.col("bnf_code").startswith(p)
    if clusters is None:
        return orders.filter(test)
    cl = clusters if cluster_ids is None else clusters.filter(F.col("cluster_id").isin(list(cluster_ids)))
    codes = cl.select(F.col("code").alias("__code")).distinct()
    marked = orders.join(codes.withColumn("__hit", F.lit(True)), F.col(code) == F.col("__code"), "left")
    return marked.filter(test | F.col("__hit").isNotNull()).drop("__code", "__hit")


def cluster_incidence(observations: DataFrame, clusters: DataFrame) -> DataFrame:
    """Per code cluster and calendar year: observations, people, new people and people so far.

    A person is new in the year of the cluster's first observation for them, so the people
    so far are the running sum of new people. Years without an observation are absent.
    Observations are first counted per person and year; undated ones are left out.
    """
    dated = observations_in_clusters(
        observations.filter(F.col("clinical_effective_date").isNotNull())
        .select("person_id", "mapped_concept_code",
                F.year("clinical_effective_date").cast("bigint").alias("year")), clusters)
    yearly = dated.groupBy("cluster_id", "person_id", "year").agg(F.count(F.lit(1)).alias("__n"))
    first = F.min("year").over(Window.partitionBy("cluster_id", "person_id"))
    known = F.col("person_id").isNotNull()
    by_year = (yearly.withColumn("__first", first).groupBy("cluster_id", "year")
               .agg(F.sum("__n").alias("observations"), F.count_if(known).alias("people"),
                    F.count_if(known & (F.col("year") == F.col("__first"))).alias("new_people")))
    so_far = Window.partitionBy("cluster_id").orderBy("year")
    return by_year.withColumn("people_so_far", F.sum("new_people").over(so_far))


def clinical_events(observations: DataFrame, orders: DataFrame | None = None) -> DataFrame:
    """Observations and medication orders as ``patient_id, code, event_date, value``."""
    obs = observations.select(F.col("patient_id"), F.col("mapped_concept_code").alias("code"),
                              _date("clinical_effective_date").alias("event_date"),
                              F.col("result_value").alias("value"))
    if orders is None:
        return obs
    med = orders.select(F.col("patient_id"), F.col("mapped_concept_code").alias("code"),
                        _date("clinical_effective_date").alias("event_date"),
                        F.lit(None).cast("double").alias("value"))
    return obs.unionByName(med)


def field_windows(spark: SparkSession, campaigns: Sequence[Campaign] = CAMPAIGNS,
                  fields: Sequence[Field] = FIELDS) -> DataFrame:
    """One row per campaign and field with its cluster and window (a small, fixed table)."""
    rows = [(c.campaign_id, f.name, f.cluster, *(f.since or (None, None)), *(f.until or (None, None)),
             f.valued, c.start, c.run) for c in campaigns for f in fields]
    return spark.createDataFrame(rows, "campaign_id string, field string, cluster_id string, since_months int, "
                                       "since_days int, until_months int, until_days int, valued boolean, "
                                       "start date, run date")


def cluster_dates(events: DataFrame, clusters: DataFrame, windows: DataFrame) -> DataFrame:
    """Earliest and latest date, event count and latest value per patient, campaign and field."""
    cl = clusters.select("cluster_id", F.col("code").alias("__code")).distinct()
    ev = (events.filter(F.col("event_date").isNotNull() & F.col("code").isNotNull())
          .join(cl, F.col("code") == F.col("__code")).drop("__code")
          .join(windows, "cluster_id"))
    lower = F.date_add(F.add_months("start", F.col("since_months")), F.col("since_days"))
    upper = F.date_add(F.add_months("start", F.col("until_months")), F.col("until_days"))
    inside = ((lower.isNull() | (F.col("event_date") >= lower)) & (F.col("event_date") <= F.least(upper, F.col("run")))
              & (~F.col("valued") | (F.col("value").isNotNull() & ~F.isnan("value"))))
    return (ev.filter(inside)
            .groupBy(PERSON, "campaign_id", "field")
            .agg(F.min("event_date").alias("earliest"), F.max("event_date").alias("latest"),
                 F.count(F.lit(1)).alias("events"),
                 F.max_by("value", F.struct("event_date", "value")).alias("latest_value")))


def dates_wide(dates: DataFrame, fields: Sequence[str] = FIELD_NAMES) -> DataFrame:
    """One row per patient and campaign; ``<FIELD>_first``, ``<FIELD>_last`` and ``<FIELD>_value``."""
    wide = (dates.groupBy(PERSON, "campaign_id").pivot("field", list(fields))
            .agg(F.min("earliest").alias("first"), F.max("latest").alias("last"),
                 F.max_by("latest_value", "latest").alias("value")))
    return wide


def _last(f: str) -> Column:
    return F.col(f"{f}_last")


def _first(f: str) -> Column:
    return F.col(f"{f}_first")


def _has(f: str) -> Column:
    return _last(f).isNotNull()


def _newer(a: str, b: str) -> Column:
    """``a`` recorded and strictly newer than ``b`` (or ``b`` absent)."""
    return _has(a) & (_last(b).isNull() | (_last(a) > _last(b)))


def _not_older(a: str, b: str) -> Column:
    return _has(a) & (_last(b).isNull() | (_last(a) >= _last(b)))


def _true(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def _steroid_pair(early: Column, late: Column) -> Column:
    return early.isNotNull() & late.isNotNull() & (early != late) & (F.date_add(early, 731) > late)


def active_conditions(wide: DataFrame) -> DataFrame:
    """Diabetes, severe mental illness and kidney disease flags.

    Diabetes: Addison's, gestational diabetes in pregnancy, or a diagnosis newer than its
    resolution. Severe mental illness: a diagnosis newer than its resolution. Kidney
    disease: a diagnosis, or a latest stage code of stage 3 to 5 not older than the
    latest stage code of any stage.
    """
    diab = _has("ADDIS") | (_has("GDIAB") & _pregnant()) | _newer("DIAB", "DMRES")
    smi = _newer("SEV_MENTAL", "SMHRES")
    ckd = _has("CKD_COV") | (_has("CKD15") & _has("CKD35") & (_last("CKD35") >= _last("CKD15")))
    return wide.select(PERSON, "campaign_id", _true(diab).alias("diabetes"),
                       _true(smi).alias("severe_mental_illness"),
                       _true(ckd).alias("chronic_kidney_disease"))


def _immuno() -> Column:
    return _has("IMMDX_COV") | _has("IMMRX") | _has("IMMADM") | _has("DXT_CHEMO")


def immunosuppressed(wide: DataFrame) -> DataFrame:
    """Diagnosis ever, drugs or chemotherapy since 6 months before the start, or an admin code since 3 years."""
    return wide.select(PERSON, "campaign_id", _true(_has("IMMDX_COV")).alias("diagnosis"),
                       _true(_has("IMMRX")).alias("recent_drugs"),
                       _true(_has("DXT_CHEMO")).alias("recent_chemotherapy"),
                       _true(_has("IMMADM")).alias("recent_admin_code"),
                       _true(_immuno()).alias("immunosuppressed"))


def _asthma() -> Column:
    e = [_first(f"ASTRXM2_{i}") for i in (1, 2, 3)]
    l_ = [_last(f"ASTRXM2_{i}") for i in (1, 2, 3)]
    steroids = (_steroid_pair(e[0], l_[0]) | _steroid_pair(e[1], l_[1]) | _steroid_pair(e[2], l_[2])
                | _steroid_pair(l_[0], e[1]) | _steroid_pair(l_[1], e[2]))
    return _has("ASTADM") | (_has("AST") & _has("ASTRXM1") & steroids)


def respiratory_group(wide: DataFrame) -> DataFrame:
    """Asthma (admission, or diagnosis with an inhaler and two close steroid courses) or lung disease."""
    asthma = _true(_asthma())
    return wide.select(PERSON, "campaign_id", asthma.alias("asthma"),
                       _true(asthma | _has("RESP_COV")).alias("respiratory"))


def obesity_flag(age: Column) -> Column:
    bmi_40 = F.col("BMI_value") >= 40
    rule = ((age >= 18)
            & (_newer("SEV_OBESITY", "BMI")
               | (_has("BMI") & _not_older("BMI", "BMI_STAGE") & bmi_40)))
    return _true(rule)


def obesity_group(wide: DataFrame, people: DataFrame, campaigns: Sequence[Campaign] = CAMPAIGNS) -> DataFrame:
    """Adults whose newest evidence is a body mass index of 40 or more, or severe obesity."""
    w = _with_age(wide, people, campaigns)
    return w.select(PERSON, "campaign_id", "age", F.col("BMI_value").alias("latest_bmi"),
                    obesity_flag(F.col("age")).alias("severe_obesity"))


def _pregnant() -> Column:
    return _has("PREG_B") | (_has("PREGDEL") & _has("PREG_A") & (_last("PREG_A") >= _last("PREGDEL")))


def pregnancy_group(wide: DataFrame) -> DataFrame:
    """Pregnant during the campaign, and gestational diabetes while pregnant."""
    preg = _true(_pregnant())
    return wide.select(PERSON, "campaign_id", preg.alias("pregnant"),
                       _true(preg & _has("GDIAB")).alias("gestational_diabetes"))


def residence_group(wide: DataFrame) -> DataFrame:
    """Newest residence code is a care home, or homelessness."""
    return wide.select(PERSON, "campaign_id",
                       _true(_not_older("LONGRES", "RESIDE")).alias("care_home"),
                       _true(_not_older("HOMELESS", "RESIDE")).alias("homeless"))


def _birth_date(people: DataFrame) -> DataFrame:
    month = F.when(F.col("birth_month").between(1, 12), F.col("birth_month")).otherwise(F.lit(7))
    born = F.when(F.col("birth_year").between(1, 9999),
                  F.make_date(F.col("birth_year").cast("int"), month.cast("int"), F.lit(1)))
    return people.select(F.col("id").alias(PERSON), born.alias("birth_date"))


def _campaign_rows(people: DataFrame, campaigns: Sequence[Campaign]) -> DataFrame:
    """Each person once per campaign: an explode of the (short, fixed) campaign list."""
    camp = F.array(*[F.struct(F.lit(c.campaign_id).alias("campaign_id"),
                              F.lit(c.reference).alias("reference"),
                              F.lit(c.start).alias("start"), F.lit(c.end).alias("end"),
                              F.lit(c.run).alias("run")) for c in campaigns])
    return people.select("*", F.inline(camp))


def _with_age(wide: DataFrame, people: DataFrame, campaigns: Sequence[Campaign]) -> DataFrame:
    per = _campaign_rows(_birth_date(people), campaigns)
    months = F.floor(F.months_between(F.col("reference"), F.col("birth_date"))).cast("int")
    per = per.withColumn("age_months", months).withColumn(
        "age", F.floor(F.col("age_months") / 12).cast("int"))
    return per.join(wide, [PERSON, "campaign_id"], "left")


def campaign_eligibility(people: DataFrame, wide: DataFrame,
                         campaigns: Sequence[Campaign] = CAMPAIGNS) -> DataFrame:
    """One row per living person and campaign: eligibility, its first reason and the flags.

    Reasons in order: age 75+, care home (65+), immunosuppressed (6 months to 74),
    clinical risk (5+: immunosuppression, kidney, respiratory, diabetes, liver,
    neurological, heart, spleen, learning disability, severe mental illness, or severe
    obesity in adults). Pregnancy is reported but makes nobody eligible by itself.
    """
    w = _with_age(wide, people, campaigns)
    age, months = F.col("age"), F.col("age_months")
    immuno = _true(_immuno())
    ckd = _true(_has("CKD_COV") | (_has("CKD15") & _has("CKD35") & (_last("CKD35") >= _last("CKD15"))))
    resp = _true(_asthma() | _has("RESP_COV"))
    diab = _true(_has("ADDIS") | (_has("GDIAB") & _pregnant()) | _newer("DIAB", "DMRES"))
    smi = _true(_newer("SEV_MENTAL", "SMHRES"))
    care = _true(_not_older("LONGRES", "RESIDE"))
    obese = obesity_flag(age)
    preg = _true(_pregnant())
    at_risk = (immuno | ckd | resp | diab | _true(_has("CLD")) | _true(_has("CNS"))
               | _true(_has("CHD_COV")) | _true(_has("SPLN_COV")) | _true(_has("LEARNDIS"))
               | smi | obese)
    reason = (F.when(age >= 75, F.lit("age_75_plus"))
              .when(care & (age >= 65), F.lit("care_home"))
              .when(immuno & (months >= 6) & (age < 75), F.lit("immunosuppressed"))
              .when(at_risk & (age >= 5), F.lit("clinical_risk")))
    return w.select(PERSON, "campaign_id", "age", reason.isNotNull().alias("eligible"),
                    reason.alias("eligibility_reason"), care.alias("care_home"),
                    immuno.alias("immunosuppressed"), ckd.alias("chronic_kidney_disease"),
                    resp.alias("respiratory"), diab.alias("diabetes"),
                    smi.alias("severe_mental_illness"), obese.alias("severe_obesity"),
                    preg.alias("pregnant"))


RECENT_DOSE_DAYS = 84


def vaccination_status(eligibility: DataFrame, wide: DataFrame,
                       campaigns: Sequence[Campaign] = CAMPAIGNS,
                       recent_days: int = RECENT_DOSE_DAYS) -> DataFrame:
    """Status per eligible person and campaign, with a recall action and priority.

    Vaccinated: a dose given or prescribed in the campaign period. Declined: a decline
    code in its window. Contraindicated: any contraindication up to the run date. A
    dose within ``recent_days`` of the run date holds back recall. Priority follows the
    order of eligibility reasons (1 = age 75+).
    """
    runs = F.broadcast(eligibility.sparkSession.createDataFrame(
        [(c.campaign_id, c.run) for c in campaigns], "campaign_id string, run date"))
    e = (eligibility.filter(F.col("eligible"))
         .join(wide, [PERSON, "campaign_id"], "left").join(runs, "campaign_id"))
    vacc_date = F.greatest(_last("COVADM"), _last("COVRX"))
    last_dose = F.greatest(_last("LAST_DOSE_ADM"), _last("LAST_DOSE_RX"))
    vaccinated = vacc_date.isNotNull()
    declined = _true(_has("COVDECL"))
    contra = _true(_has("COVCONTRA"))
    recent = _true(last_dose > F.date_sub(F.col("run"), recent_days))
    status = (F.when(vaccinated, F.lit("eligible_vaccinated"))
              .when(contra, F.lit("eligible_contraindicated"))
              .when(declined, F.lit("eligible_declined"))
              .otherwise(F.lit("eligible_unvaccinated")))
    action = (F.when(vaccinated, F.lit("none"))
              .when(contra | declined, F.lit("exclude"))
              .when(recent, F.lit("wait"))
              .otherwise(F.lit("invite")))
    priority = F.when(F.col("eligibility_reason") == REASONS[0], 1)
    for i, r in enumerate(REASONS[1:], start=2):
        priority = priority.when(F.col("eligibility_reason") == r, i)
    return e.select(PERSON, "campaign_id", "eligibility_reason", vaccinated.alias("vaccinated"),
                    vacc_date.alias("vaccination_date"), declined.alias("declined"),
                    contra.alias("contraindicated"), recent.alias("recently_vaccinated"),
                    status.alias("status"), action.alias("recall_action"),
                    priority.alias("priority"))


def apply_thresholds(measures: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Class each measurement by the threshold band of its measure and population group.

    ``measures`` has ``measure, population_group, value``; ``thresholds`` has ``measure,
    population_group, lower, upper, class_label`` with ``lower <= value < upper`` (an
    open bound is NULL). The threshold table is a size-checked broadcast; the range test
    is a residual on the equi-join. A value in no band gets NULL.
    """
    t = thresholds.select(
        F.col("measure").alias("__m"), F.col("population_group").alias("__g"),
        F.col("lower").alias("__lo"), F.col("upper").alias("__hi"), "class_label")
    cond = ((F.col("measure") == F.col("__m")) & (F.col("population_group") == F.col("__g"))
            & (F.col("__lo").isNull() | (F.col("value") >= F.col("__lo")))
            & (F.col("__hi").isNull() | (F.col("value") < F.col("__hi"))))
    return measures.join(t, cond, "left").drop("__m", "__g", "__lo", "__hi")
