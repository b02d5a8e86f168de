"""Targets for codes, found by the words that their labels share.

The likeness of two labels is the number of words in both, divided by the words in either.
Only words matter: their order, case and the punctuation between them don't.

Frequent words such as "disorder" stand in very many labels, so comparing all labels that
share a word would be hopeless. A first search therefore looks up only the rarest word of
each label. The likeness it finds tells how many words a better match must share, and hence
that it holds one of so many of the rarest words; the second search looks up just those. The
result is the same as after comparing everything.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def label_words(label: Column | str) -> Column:
    """The distinct words of a label in alphabetical order, joined by spaces."""
    words = F.split(F.lower(label), r"[^\p{L}\p{Nd}]+")
    return F.array_join(F.array_sort(F.array_distinct(F.filter(words, lambda w: w != ""))), " ")


def usable_mappings(concept_map: DataFrame, snomed_concepts: DataFrame) -> DataFrame:
    """Map rows whose target code is an active SNOMED concept."""
    active = snomed_concepts.where("active").select(F.col("id").cast("string").alias("target_code"))
    return concept_map.join(active, "target_code", "left_semi")


def codes_without_target(uses: DataFrame, concepts: DataFrame, usable: DataFrame) -> DataFrame:
    """``concept_id``, ``uses`` and ``words`` of the used codes that no usable mapping covers.

    ``uses`` has one row for each concept id and feed, with the number of its rows.
    """
    used = uses.where("concept_id is not null").groupBy("concept_id").agg(F.sum("uses").alias("uses"))
    known = concepts.select(F.col("id").alias("concept_id"), F.coalesce(label_words("display"), F.lit("")).alias("words"))
    mapped = usable.select(F.col("source_code_id").alias("concept_id"))
    return used.join(known, "concept_id").join(mapped, "concept_id", "left_anti")


def target_labels(usable: DataFrame) -> DataFrame:
    """Each target code with the ``label`` words of every text that stands beside it."""
    texts = F.explode(F.array("source_display", "target_display"))
    return (usable.select("target_code", texts.alias("text")).distinct()
            .select("target_code", label_words("text").alias("label")).where("label != ''").distinct())


def _best(asked: DataFrame, index: DataFrame, most: int) -> DataFrame:
    """The ``most`` likest targets of each ``words``, among labels with a word of ``lookup``."""
    ours, theirs = F.split("words", " "), F.split("label", " ")
    shared = F.size(F.array_intersect(ours, theirs))
    found = (asked.select("words", F.explode("lookup").alias("word")).join(index, "word")
             .select("words", "target_code", (shared / (F.size(ours) + F.size(theirs) - shared)).alias("likeness"))
             .groupBy("words", "target_code").agg(F.max("likeness").alias("likeness")))
    order = Window.partitionBy("words").orderBy(F.desc("likeness"), "target_code")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def likest_targets(asked: DataFrame, labels: DataFrame, most: int = 5) -> DataFrame:
    """For each distinct ``words`` the ``most`` likest target codes, ranked from 1.

    Equally like targets are in order of their code.
    """
    index = labels.withColumn("word", F.explode(F.split("label", " ")))
    frequency = index.groupBy("word").agg(F.count("*").alias("n"))
    rare_first = (asked.select("words").where("words != ''").distinct()
                  .withColumn("word", F.explode(F.split("words", " "))).join(frequency, "word", "left")
                  .groupBy("words").agg(F.array_sort(F.collect_list(
                      F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word"))).alias("rare")))
    rarest = F.slice(F.filter("rare", lambda w: w["n"] > 0), 1, 1)
    first = _best(rare_first.withColumn("lookup", rarest["word"]), index, most)
    bound = first.where(F.col("rank") == most).select("words", F.col("likeness").alias("bound"))
    size = F.size("rare")
    must_share = F.greatest(F.lit(1), F.ceil(F.coalesce("bound", F.lit(0.0)) * size - 1e-9)).cast("int")
    again = rare_first.join(bound, "words", "left").withColumn("lookup", F.slice(F.col("rare.word"), F.lit(1), size - must_share + 1))
    return _best(again, index, most)


def mapping_suggestions(codes: DataFrame, labels: DataFrame, most: int = 5) -> DataFrame:
    """The suggested targets of each code; a code without any has one row without a target."""
    return codes.join(likest_targets(codes, labels, most), "words", "left").select(
        "concept_id", "uses", F.coalesce("rank", F.lit(1)).cast("bigint").alias("rank"), "target_code", "likeness")
