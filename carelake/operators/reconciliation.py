"""Reconciliation of registration counts with outside counts, and its summaries.

All inputs here are per-practice results (thousands of rows at national scale), so
the joins are small; the heavy lifting is upstream in the registration counts.
Percentages are rounded exactly; grades compare unrounded ratios by cross-multiplying
integers, so a boundary such as exactly 20% always lands in the higher band.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions.expressions import grade, pct_above, pct_at_least, percent, repair_text

# Scale A: grading of |regular - list size| / list size (lower bounds inclusive).
SCALE_A = ((20, "Major Difference (±20%+)"), (5, "Moderate Difference (5-20%)"),
           (1, "Good Match (1-5%)"))
SCALE_A_BELOW = "Excellent Match (<1%)"
# Scale C: closeness of a count to the list size (1 to 20 inclusive is good).
SCALE_C_EXCELLENT = "Excellent Match (<1% diff)"
SCALE_C_GOOD = "Good Match (1-20% diff)"
SCALE_C_POOR = "Poor Match (>20% diff)"
NO_LIST_SIZE = "No EMIS Data"
LIST_ONLY = "EMIS Only"
REGISTRATIONS_ONLY = "Registrations Only"

TYPE_COUNT_COLUMNS = ("type_temporary", "type_emergency", "type_private",
                      "type_other_registrations", "type_clinical_services", "type_other",
                      "type_unmapped")

RECONCILE_COLUMNS = (
    "practice_code", "practice_name", "list_size", "regular_registrations",
    "registered_patients", "difference", "difference_pct", "match_category",
    "regular_pct_of_registered", "regular_pct_match_list", "regular_match_category",
    "reg_temp_emerg_total", "reg_temp_emerg_pct_match_list", "reg_temp_emerg_match_category",
) + TYPE_COUNT_COLUMNS


def scale_c(count: Column, list_size: Column) -> Column:
    """Grade ``|100 * count / list_size - 100|``: under 1 excellent, up to 20 good, else poor.

    NULL counts and zero list sizes are poor; a missing list size has no data.
    """
    diff = count - list_size
    return (F.when(list_size.isNull(), F.lit(NO_LIST_SIZE))
            .when(~pct_at_least(diff, list_size, 1), F.lit(SCALE_C_EXCELLENT))
            .when(~pct_above(diff, list_size, 20), F.lit(SCALE_C_GOOD))
            .otherwise(F.lit(SCALE_C_POOR)))


def reconcile_list_size(type_mix: DataFrame, list_sizes: DataFrame) -> DataFrame:
    """Regular registrations against the outside list size, per practice.

    Full join on the practice code; code and name take the list side first. Practices
    with registrations but no list size are dropped; list sizes with no registrations
    are ``EMIS Only``.
    """
    ls = (list_sizes.filter(F.col("code").isNotNull())
          .select(F.col("code").alias("practice_code"),
                  F.col("gp_practice").alias("__list_name"), "list_size"))
    mix = type_mix.withColumnRenamed("practice_name", "__mix_name")
    j = ls.join(mix, "practice_code", "full")
    ls_c, reg = F.col("list_size"), F.col("type_regular")
    diff = reg - ls_c
    rte = reg + F.col("type_temporary") + F.col("type_emergency")
    category = (F.when(ls_c.isNull(), F.lit(REGISTRATIONS_ONLY))
                .when(F.col("registered_patients").isNull(), F.lit(LIST_ONLY))
                .otherwise(grade(diff, ls_c, SCALE_A, SCALE_A_BELOW)))
    out = j.select(
        F.col("practice_code"),
        F.coalesce(F.col("__list_name"), F.col("__mix_name")).alias("practice_name"),
        ls_c.alias("list_size"),
        reg.alias("regular_registrations"),
        F.col("registered_patients"),
        diff.alias("difference"),
        percent(diff, ls_c).alias("difference_pct"),
        category.alias("match_category"),
        percent(reg, F.col("registered_patients")).alias("regular_pct_of_registered"),
        percent(reg, ls_c).alias("regular_pct_match_list"),
        scale_c(reg, ls_c).alias("regular_match_category"),
        rte.alias("reg_temp_emerg_total"),
        percent(rte, ls_c).alias("reg_temp_emerg_pct_match_list"),
        scale_c(rte, ls_c).alias("reg_temp_emerg_match_category"),
        *[F.col(c) for c in TYPE_COUNT_COLUMNS])
    return out.filter(F.col("match_category") != F.lit(REGISTRATIONS_ONLY))


def _both_counts(df: DataFrame) -> Column:
    return F.col("list_size").isNotNull() & F.col("regular_registrations").isNotNull()


def _variance_pct(regular: Column, list_size: Column) -> Column:
    return F.when(list_size != 0,
                  F.lit(100.0) * (regular - list_size).cast("double") / list_size.cast("double"))


def reconciliation_summary(result: DataFrame) -> DataFrame:
    """Practices per match category, plus an ``ALL`` row with totals and overall variance."""
    per_cat = result.groupBy("match_category").agg(F.count(F.lit(1)).alias("practices"))
    per_cat = per_cat.select("match_category", "practices",
                             F.lit(None).cast("bigint").alias("total_list_size"),
                             F.lit(None).cast("bigint").alias("total_regular"),
                             F.lit(None).cast("double").alias("variance_pct"))
    both = _both_counts(result)
    overall = result.groupBy().agg(
        F.count(F.lit(1)).alias("practices"),
        F.sum(F.when(both, F.col("list_size"))).cast("bigint").alias("total_list_size"),
        F.sum(F.when(both, F.col("regular_registrations"))).cast("bigint").alias("total_regular"))
    overall = overall.select(
        F.lit("ALL").alias("match_category"), "practices", "total_list_size", "total_regular",
        percent(F.col("total_regular") - F.col("total_list_size"),
                F.col("total_list_size")).alias("variance_pct"))
    return per_cat.unionByName(overall)


def critical_discrepancies(result: DataFrame, threshold: float = 20.0) -> DataFrame:
    """Practices with both counts whose rounded |difference_pct| is strictly above 20."""
    return (result.filter(_both_counts(result) & F.col("difference_pct").isNotNull()
                          & (F.abs(F.col("difference_pct")) > F.lit(threshold)))
            .select("practice_code", "practice_name", "list_size", "regular_registrations",
                    "difference", "difference_pct"))


ACCEPTED = "Accepted"
MISSING_DATA = "Missing Data"


def acceptance_label() -> Column:
    abs_pct = F.abs(F.col("difference_pct"))
    abs_diff = F.abs(F.col("difference"))
    return (F.when(F.col("list_size").isNull() | F.col("regular_registrations").isNull(),
                   F.lit(MISSING_DATA))
            .when((abs_pct < 2) | (abs_diff < 5), F.lit(ACCEPTED))
            .when(abs_pct < 5, F.lit("2-5%"))
            .when(abs_pct < 20, F.lit("5-20%"))
            .otherwise(F.lit("20%+")))


def acceptance_by_practice(result: DataFrame) -> DataFrame:
    """Accept a practice under 2% (rounded) or under 5 people; otherwise band the gap."""
    return result.select("practice_code", "difference", "difference_pct",
                         acceptance_label().alias("acceptance"))


def acceptance_overall(result: DataFrame, max_variance_pct: float = 1.0) -> DataFrame:
    """One row: comparable practices, accepted ones, totals, variance and the decision."""
    comparable = result.filter(_both_counts(result)).withColumn("acceptance", acceptance_label())
    agg = comparable.groupBy().agg(
        F.count(F.lit(1)).alias("comparable_practices"),
        F.count_if(F.col("acceptance") == ACCEPTED).alias("accepted_practices"),
        F.sum("list_size").cast("bigint").alias("total_list_size"),
        F.sum("regular_registrations").cast("bigint").alias("total_regular"))
    var = _variance_pct(F.col("total_regular"), F.col("total_list_size"))
    return agg.select("*", var.alias("variance_pct")).withColumn(
        "passed", F.coalesce(F.abs(F.col("variance_pct")) < F.lit(max_variance_pct), F.lit(False)))


def variance_contribution(accepted: DataFrame) -> DataFrame:
    """Signed difference per acceptance category and its share of all magnitudes."""
    per = (accepted.filter(F.col("acceptance") != MISSING_DATA)
           .groupBy("acceptance")
           .agg(F.count(F.lit(1)).alias("practices"),
                F.sum("difference").cast("bigint").alias("net_difference")))
    total = F.sum(F.abs("net_difference")).over(Window.partitionBy())
    return per.withColumn("share_pct", F.when(total != 0, F.lit(100.0) * F.abs(
        F.col("net_difference")).cast("double") / total.cast("double")))


def top_discrepancies(result: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` largest over-counts and under-counts by |difference_pct|.

    A top-k report: each direction keeps ``k`` rows, ties broken by practice code.
    """
    rows = result.filter(F.col("difference_pct").isNotNull() & (F.col("difference_pct") != 0))
    rows = rows.withColumn("direction", F.when(F.col("difference_pct") > 0, F.lit("over"))
                           .otherwise(F.lit("under")))
    w = Window.partitionBy("direction").orderBy(F.abs(F.col("difference_pct")).desc(),
                                                F.col("practice_code").asc())
    return (rows.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("direction", F.col("rank").cast("int"), "practice_code", "difference",
                    "difference_pct"))


def match_category_shares(result: DataFrame, digits: int = 1) -> DataFrame:
    """Practices per match category and their rounded share of all rows."""
    per = result.groupBy("match_category").agg(F.count(F.lit(1)).alias("practices"))
    total = F.sum("practices").over(Window.partitionBy())
    return per.withColumn("pct", percent(F.col("practices"), total, digits))


def practice_key_sets(list_sizes: DataFrame, type_mix: DataFrame) -> DataFrame:
    """Practice codes of the list sizes and registrations: both, list only, registrations only."""
    from carelake.operators.relational import key_sets

    ls = list_sizes.select(F.col("code").alias("practice_code"))
    return key_sets(ls, type_mix.select("practice_code"), "practice_code",
                    left_name="list_only", right_name="registrations_only")


REPORT_COLUMNS = ("practice_code", "practice_name", "list_size", "regular_registrations",
                  "difference", "difference_pct", "match_category")


def list_size_report(result: DataFrame) -> tuple[DataFrame, list[Column]]:
    """Rows of the exported reconciliation report and their sort order.

    Text columns have typographic quotes straightened and NULL text made empty.
    """
    text_cols = {f.name for f in result.schema.fields if f.dataType.typeName() == "string"}
    rows = result.select(*[repair_text(c).alias(c) if c in text_cols else F.col(c)
                           for c in REPORT_COLUMNS])
    order = [F.col("regular_registrations").desc_nulls_last(), F.col("practice_code").asc()]
    return rows, order
