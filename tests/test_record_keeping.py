"""Past states, withdrawn patients and suggested targets on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import glob
import os
import random

from carelake.operators import buckets, label_matching, prevalence, record_states
from carelake.plans import record_keeping


def _hour(n: int) -> dt.datetime:
    return dt.datetime(2025, 1, 1, n)


def test_states_follow_content_not_deliveries(spark):
    nan = float("nan")
    rows = [("a", "r1", _hour(1), 1.0), ("a", "r2", _hour(2), 1.0), ("a", "r3", _hour(3), None), ("a", "r4", _hour(4), None),
            ("a", "r5", _hour(5), 1.0), ("a", "r9", _hour(6), nan), ("a", "r8", _hour(6), 7.0), ("a", "r7", _hour(7), nan),
            ("a", "r6", None, 8.0), ("b", None, _hour(1), None), ("b", "r0", _hour(1), 2.0)]
    feed = spark.createDataFrame(rows * 2, "id string, lds_record_id string, lds_start_date_time timestamp_ntz, value double")
    states = record_states.record_states(feed)
    got = [(r.id, r.state, str(r.value), r.valid_from.hour, r.valid_to and r.valid_to.hour) for r in states.collect()]
    assert sorted(got) == [("a", 1, "1.0", 1, 3), ("a", 2, "None", 3, 5), ("a", 3, "1.0", 5, 6), ("a", 4, "nan", 6, None),
                           ("b", 1, "2.0", 1, None)]
    assert [(r.id, r.state) for r in record_states.states_at(states, _hour(3)).orderBy("id").collect()] == [("a", 2), ("b", 1)]


def test_deletion_rewrites_only_buckets_with_listed_rows(spark, scratch):
    rows = [(f"i{n}", "gone" if n % 40 == 0 else None if n % 7 == 0 else f"p{n}", _hour(1)) for n in range(200)]
    table = spark.createDataFrame(rows, "id string, patient_id string, lds_start_date_time timestamp_ntz")
    buckets.write_buckets(table, scratch, ["id"], buckets=64)
    files = set(glob.glob(f"{scratch}/rows/*/*.parquet"))
    gone = spark.createDataFrame([("gone",), ("gone",), ("nobody",)], "id string")
    written = buckets.delete_from_buckets(spark, scratch, "patient_id", gone, ["id"])
    assert 1 <= written <= 5 and len(files - set(glob.glob(f"{scratch}/rows/*/*.parquet"))) == written
    assert {r.id for r in buckets.read_buckets(spark, scratch).collect()} == {i for i, p, _ in rows if p != "gone"}
    everyone = buckets.read_buckets(spark, scratch).select("id")
    buckets.delete_from_buckets(spark, scratch, "id", everyone, ["id"])
    assert buckets.read_buckets(spark, scratch).count() == 0
    assert buckets.delete_from_buckets(spark, scratch, "id", gone, ["id"]) == 0


def test_stable_tables_lose_withdrawn_patients_only(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    gone = {r.patient_id for r in record_keeping.withdraw_excluded_patients(spark, folder, scratch).collect()}
    again = {r.patient_id for r in record_keeping.withdraw_excluded_patients(spark, folder, scratch).collect()}
    assert gone and again == gone
    left = {r.id for r in buckets.read_buckets(spark, f"{scratch}/patient").collect()}
    seen = {r.patient_id for r in buckets.read_buckets(spark, f"{scratch}/observation").select("patient_id").collect()}
    assert left and seen and not gone & (left | seen) and seen <= left


def test_likest_targets_equal_a_comparison_of_all_labels(spark):
    draw = random.Random(4)
    words = ["disorder", "of"] * 12 + [f"w{n}" for n in range(40)]
    texts = [" ".join(draw.choice(words) for _ in range(draw.randrange(1, 8))) for _ in range(400)]
    labels = [(f"t{n % 250}", " ".join(sorted(set(text.split())))) for n, text in enumerate(texts)]
    asked = [" ".join(sorted({draw.choice(words + ["unknown"]) for _ in range(draw.randrange(1, 6))})) for _ in range(80)]
    expected = set()
    for text in asked:
        ours, best = set(text.split()), {}
        for code, label in labels:
            theirs = set(label.split())
            if ours & theirs:
                best[code] = max(best.get(code, 0), len(ours & theirs) / len(ours | theirs))
        ranked = sorted(best.items(), key=lambda x: (-x[1], x[0]))[:5]
        expected |= {(text, rank, code, like) for rank, (code, like) in enumerate(ranked, 1)}
    got = label_matching.likest_targets(spark.createDataFrame([(t,) for t in asked + [""]], "words string"),
                                        spark.createDataFrame(labels, "target_code string, label string").distinct())
    assert {(r.words, r["rank"], r.target_code, r.likeness) for r in got.collect()} == expected


def test_label_words_ignore_case_order_and_punctuation(spark):
    rows = spark.createDataFrame([("Type-2 DIABETES, type",), ("diabetes (2) Type",), ("Ménière's",), (" - ",), (None,)], "label string")
    got = [r.words for r in rows.select(label_matching.label_words("label").alias("words")).collect()]
    assert got == ["2 diabetes type", "2 diabetes type", "ménière s", "", None]


def test_expected_cases_add_up_to_cases(spark):
    draw = random.Random(6)
    stages = ["0-4", "85+", "Unknown"]
    people = [(draw.choice("xyz"), f"p{n}", draw.choice(stages)) for n in range(300)] + [("young", "p900", "0-4")]
    cases = [(f"p{draw.randrange(300)}", draw.choice("ab")) for _ in range(150)] + [(p, "old") for _, p, s in people if s == "85+"]
    got = prevalence.standardised_prevalence(
        spark.createDataFrame(people, "place string, patient_id string, life_stage string"),
        spark.createDataFrame(cases * 2, "patient_id string, condition string"), "place", "condition").collect()
    assert len(got) == 12
    for condition in ("a", "b", "old"):
        own = [r for r in got if r.condition == condition]
        assert abs(sum(r.expected for r in own) - sum(r.cases for r in own)) < 1e-9
    young = next(r for r in got if r.place == "young" and r.condition == "old")
    assert (young.patients, young.cases, young.expected, young.ratio) == (1, 0, 0.0, None)
