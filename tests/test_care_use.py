"""Histories, drug classes, drugs at once and people seen, against plain counts.

All people, drugs and dates are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from carelake.operators import histories, people_seen, prescribing
from carelake.plans import care_use

DAY = dt.date(2025, 1, 1)


def day(n: int) -> dt.date:
    return DAY + dt.timedelta(n)


def test_histories_equal_a_count_of_days(spark):
    draw = random.Random(2)
    sides = []
    for _ in range(2):
        starts = [(draw.choice("ab"), draw.randrange(4), draw.randrange(60)) for _ in range(80)]
        sides.append([(k, p, day(s), day(s + draw.randrange(-3, 20))) for k, p, s in starts])
    held = [{(k, p, first + dt.timedelta(n)) for k, p, first, last in side for n in range((last - first).days + 1)} for side in sides]
    frames = [spark.createDataFrame(side * 2, "place string, person int, first_day date, last_day date") for side in sides]
    spans = histories.compare_histories(*frames, ["place", "person"])
    got = {r.place: (r.both_days, r.left_only_days, r.right_only_days) for r in histories.days_held(spans, ["place"]).collect()}
    count = [Counter(k for k, _, _ in days) for days in (held[0] & held[1], held[0] - held[1], held[1] - held[0])]
    assert got == {k: tuple(c[k] for c in count) for k in "ab"}


def test_times_of_day_move_the_first_and_last_day(spark):
    row = spark.createDataFrame([(dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 1, 8))], "midnight timestamp_ntz, morning timestamp_ntz")
    until = day(30)
    got = row.select(
        histories.first_day(F.col("midnight")), histories.first_day(F.col("morning")),
        histories.last_day(F.col("midnight"), True, until), histories.last_day(F.col("morning"), True, until),
        histories.last_day(F.col("midnight"), False, until), histories.last_day(F.col("morning"), False, until),
        histories.last_day(F.lit(None).cast("timestamp_ntz"), False, until)).first()
    assert tuple(got) == (day(0), day(1), day(0), day(0), day(-1), day(0), until)


@pytest.mark.parametrize("days", [1, 30, 365])
def test_most_drugs_equal_a_trial_of_every_period(spark, days):
    draw = random.Random(days)
    orders = [(draw.choice("pqr"), draw.choice("abcdef"), day(draw.randrange(900))) for _ in range(150)]
    orders += orders[:10] + [("single", None, day(3))]
    expected = {}
    for patient in {p for p, _, _ in orders}:
        own = [(d, drug) for p, drug, d in orders if p == patient]
        trials = [(-len({drug for d, drug in own if 0 <= (d - start).days < days}), start,
                   sum(0 <= (d - start).days < days for d, _ in own)) for start, _ in own]
        expected[patient] = min(trials)
    got = prescribing.polypharmacy_peak(spark.createDataFrame(orders, "patient_id string, drug string, day date"), days)
    assert {r.patient_id: (-r.drugs, r.first_day, r.orders) for r in got.collect()} == expected


def test_hidden_drug_references_are_found_again(spark):
    """Classes learned from four orders in five give the chapter of the fifth."""
    draw = random.Random(8)
    drugs = {f"code{n}": f"{n % 15 + 1:02d}0{n % 7 + 1}{n:03d}" for n in range(60)}
    rows = []
    for n in range(3000):
        code = draw.choice(list(drugs))
        stated = drugs[code] + draw.choice(["AA", "AB", "BA"]) if draw.random() > 0.1 else "9999"
        rows.append((f"o{n}", f"r{n}", dt.datetime(2025, 1, 1), code, None if n % 5 == 0 else stated, drugs[code]))
    orders = spark.createDataFrame(rows, "id string, lds_record_id string, lds_start_date_time timestamp_ntz, "
                                         "medication_order_source_concept_id string, bnf_reference string, truth string")
    mapped = spark.createDataFrame([(c, f"t{c}") for c in drugs] + [("code1", None)], "source_code_id string, target_code string")
    classes = prescribing.drug_classes(orders, mapped)
    filled = prescribing.classed_orders(orders, mapped, classes).where("bnf_reference is null")
    right = filled.agg(F.avg(F.col("bnf_code").startswith(F.col("truth")).cast("double"))).first()[0]
    assert filled.count() == 600 and right > 0.98


def test_orders_are_stored_with_a_class(spark, data_root, scratch):
    classes = care_use.drug_classes(spark, f"{data_root}/sf0.001", scratch)
    orders = spark.read.parquet(f"{scratch}/orders")
    assert orders.count() == orders.select("id").distinct().count()
    assert orders.where("bnf_reference is null and bnf_code is not null").count() > 0
    assert classes.where("bnf_code is not null and agreeing * 2 <= stated").count() == 0


def test_people_seen_stay_within_the_stated_error(spark):
    events = spark.range(400_000).select(
        F.when(F.col("id") % 3 == 0, "big").otherwise(F.concat(F.lit("p"), F.col("id") % 5)).alias("practice_code"),
        F.add_months(F.lit(DAY), (F.col("id") % 4).cast("int")).alias("month"), (F.xxhash64("id") % 90_000).alias("person_id"))
    areas = spark.createDataFrame([("big", "A"), ("p1", "A"), ("p1", "B"), ("p1", "B")], "practice_code string, area string")
    summaries = people_seen.monthly_summaries(events)
    got = {(r.level, r.code, r.month): r.people for r in people_seen.people_in_trailing_months(summaries, areas, 2).collect()}
    exact = defaultdict(set)
    for r in events.distinct().collect():
        groups = [("practice", r.practice_code), ("all", "all")] + [
            ("area", a) for p, a in {("big", "A"), ("p1", "A"), ("p1", "B")} if p == r.practice_code]
        for month in {r.month, min((r.month + dt.timedelta(31)).replace(day=1), dt.date(2025, 4, 1))}:
            for level, code in groups:
                exact[level, code, month].add(r.person_id)
    assert got.keys() == exact.keys()
    assert all(abs(got[k] / len(people) - 1) < 0.05 for k, people in exact.items())
