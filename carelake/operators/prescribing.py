"""Drug classes learned from prescriptions, and how many drugs people take at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.operators.incremental import newest_per_key

CODE = "medication_order_source_concept_id"


def _stated(reference: Column | str = "bnf_reference") -> Column:
    return F.nullif(F.col(reference), F.lit(""))


def drug_classes(orders: DataFrame, concept_map: DataFrame) -> DataFrame:
    """The drug class of each mapped code, by majority of the orders that state one.

    A class is the longest text with which more than half of a code's stated references
    begin, so orders that agree on a chapter but not on the product still give the chapter.
    References are counted before their beginnings are, so a common drug costs no more than
    its different references.
    """
    codes = (concept_map.where("target_code is not null")
             .select(F.col("source_code_id").alias(CODE), F.col("target_code").alias("snomed_code")).distinct())
    used = (newest_per_key(orders).groupBy(CODE, _stated().alias("reference")).agg(F.count("*").alias("n"))
            .join(codes, CODE).groupBy("snomed_code", "reference").agg(F.sum("n").alias("n")))
    totals = used.groupBy("snomed_code").agg(
        F.sum("n").alias("orders"), F.coalesce(F.sum(F.when(F.col("reference").isNotNull(), F.col("n"))), F.lit(0)).alias("stated"))
    beginnings = F.transform(F.sequence(F.lit(1), F.length("reference")), lambda n: F.substring("reference", F.lit(1), n))
    shared = (used.where("reference is not null").select("snomed_code", "n", F.explode(beginnings).alias("bnf_code"))
              .groupBy("snomed_code", "bnf_code").agg(F.sum("n").alias("agreeing")))
    length = F.length("bnf_code")
    longest = (shared.join(totals.select("snomed_code", "stated"), "snomed_code").where("agreeing * 2 > stated")
               .groupBy("snomed_code").agg(F.max_by(F.struct("bnf_code", "agreeing"), length).alias("class")))
    code = F.col("class.bnf_code")
    return totals.join(longest, "snomed_code", "left").select(
        "snomed_code", "orders", "stated", code.alias("bnf_code"),
        F.when(F.length(code) >= 2, F.substring(code, 1, 2)).alias("bnf_chapter"),
        F.when(F.length(code) >= 4, F.substring(code, 1, 4)).alias("bnf_section"),
        F.coalesce("class.agreeing", F.lit(0)).alias("agreeing"),
        F.when(code.isNotNull(), F.col("orders") - F.col("stated")).otherwise(0).alias("filled"))


def classed_orders(orders: DataFrame, concept_map: DataFrame, classes: DataFrame) -> DataFrame:
    """Every order's newest row with ``bnf_code``: the class it states, or else that of its code.

    If a code is mapped to several classes, the one that most orders agree on counts.
    """
    by_source = (concept_map.select(F.col("source_code_id").alias(CODE), F.col("target_code").alias("snomed_code"))
                 .join(classes.where("bnf_code is not null"), "snomed_code").groupBy(CODE)
                 .agg(F.max_by("bnf_code", F.struct("agreeing", "snomed_code")).alias("class_of_code")))
    return (newest_per_key(orders).join(by_source, CODE, "left")
            .withColumn("bnf_code", F.coalesce(_stated(), "class_of_code")).drop("class_of_code"))


def polypharmacy_peak(orders: DataFrame, days: int = 365) -> DataFrame:
    """For each patient, the ``days`` successive days with the most different drugs.

    A drug counts in every period that holds one of its orders. To count it once, each order
    stands for the periods that start after the drug's previous order; where these begin and
    end are events, and their running sum is the number of drugs in the period that starts
    on a day. Orders are counted alike. Nothing is compared in pairs, and events of a day are
    added up first, so a patient has no more rows than days.

    ``orders`` has ``patient_id``, ``drug`` and ``day``, one row for each order.
    """
    taken = orders.groupBy("patient_id", "drug", "day").agg(F.count("*").alias("orders"))
    before = F.lag("day").over(Window.partitionBy("patient_id", "drug").orderBy("day"))
    earliest = F.date_sub("day", days - 1)
    after = F.date_add("day", 1)
    event = [F.struct(F.greatest(earliest, F.date_add("before", 1)).alias("day"), F.lit(1).alias("drugs"),
                      F.lit(0).cast("bigint").alias("orders"), F.lit(False).alias("ordered")),
             F.struct(earliest.alias("day"), F.lit(0).alias("drugs"), F.col("orders"), F.lit(False).alias("ordered")),
             F.struct(after.alias("day"), F.lit(-1).alias("drugs"), (-F.col("orders")).alias("orders"), F.lit(False).alias("ordered")),
             F.struct(F.col("day"), F.lit(0).alias("drugs"), F.lit(0).cast("bigint").alias("orders"), F.lit(True).alias("ordered"))]
    steps = (taken.withColumn("before", before).select("patient_id", F.inline(F.array(*event)))
             .groupBy("patient_id", "day").agg(F.sum("drugs").alias("drugs"), F.sum("orders").alias("orders"),
                                               F.max("ordered").alias("ordered")))
    running = Window.partitionBy("patient_id").orderBy("day")
    starts = steps.select("patient_id", "day", "ordered", F.sum("drugs").over(running).alias("drugs"),
                          F.sum("orders").over(running).alias("orders")).where("ordered")
    best = F.max_by(F.struct("drugs", "day", "orders"), F.struct("drugs", F.datediff(F.lit("1970-01-01"), "day"))).alias("best")
    return starts.groupBy("patient_id").agg(best).select(
        "patient_id", "best.drugs", F.col("best.day").alias("first_day"), "best.orders")
