"""Comparing histories: which days two sets of periods hold, alone or together.

Both histories become events: a period adds one on its first day and takes one away on the
day after its last. Running sums over a key's days then tell how many periods of each side
hold a day, so overlapping, touching and repeated periods count a day once, and no period is
ever paired with another. Events of the same key and day are added up before they are moved,
so a key never has more rows than days, however many periods it has.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions.expressions import date_lit


def first_day(start: Column) -> Column:
    """The first day whose midnight is at or after ``start``."""
    day = F.to_date(start)
    return F.when(start > day.cast("timestamp_ntz"), F.date_add(day, 1)).otherwise(day)


def last_day(end: Column, included: bool, until: dt.date) -> Column:
    """The last day, up to ``until``, whose midnight is before ``end``, or at it if ``included``."""
    day = F.to_date(end) if included else F.date_sub(first_day(end), 1)
    return F.least(F.coalesce(day, date_lit(until)), date_lit(until))


def compare_histories(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Spans of days that either side holds, cut wherever a side starts or stops holding.

    Both sides have ``keys``, ``first_day`` and ``last_day`` (both days included); a period
    whose last day is before its first holds nothing. Returns ``keys``, ``first_day``,
    ``last_day``, ``in_left`` and ``in_right``.
    """
    def events(periods: DataFrame, in_left: int, in_right: int) -> DataFrame:
        edges = F.array(F.struct(F.col("first_day").alias("day"), F.lit(1).alias("step")),
                        F.struct(F.date_add("last_day", 1).alias("day"), F.lit(-1).alias("step")))
        return (periods.where("first_day <= last_day").select(*keys, F.explode(edges).alias("edge"))
                .select(*keys, "edge.day", (F.col("edge.step") * in_left).alias("in_left"),
                        (F.col("edge.step") * in_right).alias("in_right")))

    steps = events(left, 1, 0).unionByName(events(right, 0, 1)).groupBy(*keys, "day").agg(
        F.sum("in_left").alias("in_left"), F.sum("in_right").alias("in_right"))
    days = Window.partitionBy(*keys).orderBy("day")
    spans = steps.select(
        *keys, F.col("day").alias("first_day"), F.date_sub(F.lead("day").over(days), 1).alias("last_day"),
        (F.sum("in_left").over(days) > 0).alias("in_left"), (F.sum("in_right").over(days) > 0).alias("in_right"))
    return spans.where("in_left or in_right")


def days_held(spans: DataFrame, per: Sequence[str]) -> DataFrame:
    """Per group, the days that both sides hold, only the left, and only the right."""
    days = F.datediff("last_day", "first_day").cast("bigint") + 1

    def held(condition: str) -> Column:
        return F.coalesce(F.sum(F.when(F.expr(condition), days)), F.lit(0))

    return spans.groupBy(*per).agg(
        held("in_left and in_right").alias("both_days"), held("in_left and not in_right").alias("left_only_days"),
        held("in_right and not in_left").alias("right_only_days"))
