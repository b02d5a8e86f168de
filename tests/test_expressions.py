"""Boundary cases of the shared column expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from carelake.functions import expressions as X


def _eval(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_percent_rounds_half_away_from_zero_exactly(spark):
    rows = [(201, 20000), (1, 8), (-1, 8), (0, 5), (5, 0), (None, 3), (2, 3), (-2, 3)]
    got = _eval(spark, rows, "n long, d long", X.percent("n", "d"))
    # 100*201/20000 = 1.005 exactly, which must round up to 1.01
    assert got == [1.01, 12.5, -12.5, 0.0, None, None, 66.67, -66.67]


def test_percent_digits(spark):
    got = _eval(spark, [(1, 3)], "n long, d long", X.percent("n", "d", 1))
    assert got == [33.3]


def test_grade_bands_and_fallthrough(spark):
    bands = ((20, "major"), (5, "moderate"), (1, "minor"))
    rows = [(20, 100), (19, 100), (5, 100), (-5, 100), (1, 100), (0, 100), (3, 0)]
    got = _eval(spark, rows, "n long, d long", X.grade("n", "d", bands, "match"))
    assert got == ["major", "moderate", "moderate", "moderate", "minor", "match", "match"]
    strict = _eval(spark, [(20, 100)], "n long, d long",
                   X.grade("n", "d", bands, "match", inclusive_upper=True))
    assert strict == ["moderate"]


def test_mid_month_date(spark):
    rows = [(2024, 2), (2023, 2), (2024, 1), (2024, 4), (2024, 13), (2024, None), (None, 3)]
    got = _eval(spark, rows, "y long, m long", X.mid_month_date("y", "m"))
    assert got == [dt.date(2024, 2, 15), dt.date(2023, 2, 15), dt.date(2024, 1, 16),
                   dt.date(2024, 4, 16), None, None, None]


def test_life_stage_bounds(spark):
    rows = [(0,), (4,), (5,), (11,), (12,), (17,), (18,), (24,), (25,), (44,), (45,),
            (64,), (65,), (74,), (75,), (84,), (85,), (120,), (-1,), (None,)]
    got = _eval(spark, rows, "a long", X.life_stage("a"))
    assert got == ["0-4", "0-4", "5-11", "5-11", "12-17", "12-17", "18-24", "18-24", "25-44",
                   "25-44", "45-64", "45-64", "65-74", "65-74", "75-84", "75-84", "85+", "85+",
                   "Unknown", "Unknown"]


def test_person_key_is_14_digits_and_stable(spark):
    ids = [("0f951287-9584-4418-43d7-6ff687152fbd",), ("a",), ("",), (None,)]
    got = _eval(spark, ids, "u string", X.numeric_person_id("u"))
    assert all(10**13 <= k < 10**14 for k in got[:3])
    assert got[3] is None
    import hashlib
    expected = int(hashlib.md5(b"a").hexdigest()[16:], 16) % 90_000_000_000_000 + 10**13
    assert got[1] == expected


def test_compact_count(spark):
    rows = [(999,), (1000,), (1049,), (1050,), (999_999,), (1_000_000,), (1_250_000,), (0,)]
    got = _eval(spark, rows, "n long", X.compact_count("n"))
    assert got == ["999", "1.0K", "1.0K", "1.1K", "1000.0K", "1.0M", "1.3M", "0"]


def test_repair_text(spark):
    rows = [("it’s",), ("“quoted”",), (None,), ("plain",)]
    got = _eval(spark, rows, "t string", X.repair_text("t"))
    assert got == ["it's", '"quoted"', "", "plain"]


def test_band_sort_key_and_published_age(spark):
    df = spark.createDataFrame([("85+",), ("5-11",), ("Unknown",), ("95+",), ("x",)], "t string")
    got = df.select(X.band_sort_key("t"), X.published_age("t")).collect()
    assert [tuple(r) for r in got] == [(85, None), (5, None), (999, None), (95, 95), (999, None)]


def test_ts_ntz_literal(spark):
    got = spark.range(1).select(X.ts_ntz(dt.datetime(2025, 6, 1, 1, 2, 3, 4)).alias("t"),
                                X.ts_ntz(dt.date(2025, 6, 1)).alias("d")).first()
    assert got["t"] == dt.datetime(2025, 6, 1, 1, 2, 3, 4)
    assert got["d"] == dt.datetime(2025, 6, 1)
    assert dict(spark.range(1).select(X.ts_ntz("2025-01-01").alias("x")).dtypes)["x"] == \
        "timestamp_ntz"


def test_whole_hours_between(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 1, 1, 10, 59), dt.datetime(2025, 1, 1, 12, 1))],
                               "a timestamp_ntz, b timestamp_ntz")
    assert df.select(X.whole_hours_between("a", "b")).first()[0] == 2
    assert df.select(F.lit(1)).count() == 1


def test_elapsed_units_counts_boundaries_crossed(spark):
    import datetime as dt

    from carelake.functions.expressions import elapsed_units

    df = spark.createDataFrame([(dt.datetime(2024, 12, 31, 23, 59), dt.datetime(2025, 1, 1, 0, 1))],
                               "s timestamp_ntz, e timestamp_ntz")
    row = df.select(elapsed_units("YEAR", "s", "e").alias("y"), elapsed_units("DAY", "s", "e").alias("d"),
                    elapsed_units("HOUR", "s", "e").alias("h")).first()
    assert (row["y"], row["d"], row["h"]) == (1, 1, 1)
