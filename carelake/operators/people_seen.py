"""People seen over any months and practices, from small summaries.

A summary (a theta sketch) stands for a set of people. Summaries can be united, so one per
practice and month answers for every period and every group of practices without another
look at the records, and nobody is counted twice. Up to ``2 ** SIZE`` people a count is exact;
beyond that it is off by less than 1 percent in two cases of three and by 3 in hardly any.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SIZE = 14


def monthly_summaries(events: DataFrame) -> DataFrame:
    """One summary per practice and month; ``events`` has ``practice_code``, ``month``, ``person_id``."""
    return events.groupBy("practice_code", "month").agg(F.theta_sketch_agg("person_id", F.lit(SIZE)).alias("people"))


def people_in_trailing_months(summaries: DataFrame, areas: DataFrame, months: int = 12) -> DataFrame:
    """People per practice, area and overall in the ``months`` that end with each month.

    ``areas`` has ``practice_code`` and ``area``; a practice may be in several. Months run from
    the earliest to the latest of all summaries; a group has a row where it saw anybody.
    """
    of_practice = summaries.select(F.lit("practice").alias("level"), F.col("practice_code").alias("code"), "month", "people")
    of_area = summaries.join(areas.distinct(), "practice_code").select(
        F.lit("area").alias("level"), F.col("area").alias("code"), "month", "people")
    of_all = summaries.select(F.lit("all").alias("level"), F.lit("all").alias("code"), "month", "people")
    united = (of_practice.unionByName(of_area).unionByName(of_all).groupBy("level", "code", "month")
              .agg(F.theta_union_agg("people", F.lit(SIZE)).alias("people")))
    last = summaries.agg(F.max("month")).first()[0]
    ends = F.sequence("month", F.least(F.add_months("month", months - 1), F.lit(last).cast("date")), F.expr("interval 1 month"))
    return (united.select("level", "code", F.explode(ends).alias("month"), "people")
            .groupBy("level", "code", "month").agg(F.theta_union_agg("people", F.lit(SIZE)).alias("people"))
            .withColumn("people", F.theta_sketch_estimate("people").cast("double")))
