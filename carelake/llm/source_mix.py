"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target number of words from its weight. A document is expected in the
mix ``target / size of its source`` times, or more or less often by its preference. The
whole part of that number is taken for certain. The rest is an inclusion probability p;
documents are ranked by ``(u / (1 - u)) / (p / (1 - p))`` with u a random number fixed by
the document's id, and the lowest ranks are taken until the source reaches its target.
So the sample has a fixed size, unequal probabilities, and is the same in every run.

The cut is found in two steps: words are summed per source and band of ranks, and only the
band in which the target falls is sorted. No task ever holds a whole source.

Null texts have size 0 and are never taken; a null source is a source of its own, last in
order. Rows with equal ids share their random number and are ordered by size; rows without
an id have random numbers of their own. ``row_key`` tells rows apart by id, source and text,
so ids may be null or repeated. An empty table gives an empty mix. Columns that are not
named here are not read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
RANK_BANDS = 4096
#: After the first cut, what a long document at the cut left open is filled once more.
FILLS = 2


def row_key() -> Column:
    """128 bits that only rows with equal id, source and text share."""
    parts = [F.col("doc_id").isNull(), F.col("source").isNull(), "doc_id", "source", "text"]
    return F.struct(F.xxhash64(F.lit(1), *parts).alias("high"), F.xxhash64(F.lit(2), *parts).alias("low"))


def source_targets(totals: DataFrame, weights: Sequence[float], total_ratio: float,
                   max_copies: int) -> DataFrame:
    """Words to take per source: shares by weight, none above ``max_copies`` times its size.

    ``totals`` has one row for each source (``source``, ``source_size``). Weights repeat over
    the sources in order. What a capped source cannot take goes to the others by weight.
    In order of cap per weight, the sources below some place are capped and the others
    share what is left; running sums find that place.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (place % len(weights) + 1).cast("int"))
    ranked = totals.withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(max_copies))
    everything = Window.partitionBy()
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * total_ratio - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    level = left / F.sum("weight").over(after)
    levels = ranked.withColumn("level", F.when(level * F.col("weight") <= F.col("cap"), level))
    return levels.withColumn("level", F.max("level").over(everything)).select(
        "source", "source_size",
        F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))).alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), total_ratio: float = 1.5,
                max_copies: int = 2, preference: Column | None = None, seed: int = 7) -> DataFrame:
    """How often each document is in the mix (``copies``), one row for each input row.

    Also returns ``row_key``, ``size`` (words), ``source``, ``source_size``, ``target`` and ``taken``,
    the words that the copies hold. ``preference`` is a positive number for each document
    that raises or lowers its chance against others of its source.
    """
    sizes = stored(docs.select(
        "doc_id", row_key().alias("row_key"), "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        (F.lit(1.0) if preference is None else preference.cast("double")).alias("liking")), "mix-sizes")
    totals = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.try_divide(F.sum(F.col("size") * F.col("liking")), F.sum("size")).alias("mean_liking"))
    totals = stored(totals, "mix-totals")
    targets = stored(source_targets(totals, weights, total_ratio, max_copies).alias("t")
                     .join(totals.alias("m"), F.col("t.source").eqNullSafe(F.col("m.source")))
                     .select("t.*", "m.mean_liking"), "mix-targets")

    expected = F.least(F.try_divide(F.col("target") * F.col("liking"), F.col("source_size") * F.col("mean_liking")),
                       F.lit(float(max_copies)))
    chance = F.col("expected") - F.col("whole")
    own = F.when(F.col("doc_id").isNull(), F.col("row_key.high"))
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", own), 11) + 0.5) / float(1 << 53)
    odds = uniform / (1 - uniform)
    pool = (_by_source(sizes, targets)
            .withColumn("expected", F.when(F.col("size") > 0, expected).otherwise(0.0))
            .withColumn("whole", F.floor("expected"))
            .withColumn("rank", F.when((F.col("size") > 0) & (F.col("whole") < max_copies),
                                       F.when(chance > 0, F.try_divide(odds * (1 - chance), chance))
                                       .otherwise(F.lit(1e300) * uniform)))
            .withColumn("band", F.floor(F.col("rank") / (1 + F.col("rank")) * (RANK_BANDS - 1)))
            .withColumn("copies", F.col("whole").cast("int"))
            .select("doc_id", "row_key", "source", "size", "source_size", "target", "rank", "band", "copies"))
    for _ in range(FILLS):
        pool = stored(_filled(pool), "mix-pool")
    return pool.select("doc_id", "row_key", "source", "size", "source_size", "target",
                       (F.col("copies") * F.col("size")).alias("taken"), "copies")


def _filled(pool: DataFrame) -> DataFrame:
    """One more copy of the lowest-ranked documents, up to what each source still lacks.

    A document that is longer than the rest is taken if that brings the source nearer to it.
    """
    lacks = stored(pool.groupBy("source").agg(
        (F.first("target") - F.sum(F.col("copies") * F.col("size"))).alias("lack")), "mix-lacks")
    pool = _by_source(pool, lacks)
    free = F.col("rank").isNotNull() & (F.col("size") / 2 <= F.col("lack"))
    running = Window.partitionBy("source").orderBy("band")
    cuts = stored(pool.where(free).groupBy("source", "band")
                  .agg(F.sum("size").alias("words"), F.first("lack").alias("lack"))
                  .withColumn("upto", F.sum("words").over(running)).where("upto >= lack")
                  .groupBy("source").agg(F.min_by(
                      F.struct("band", (F.col("lack") - F.col("upto") + F.col("words")).alias("rest")),
                      "band").alias("cut")), "mix-cuts")
    placed = _by_source(pool, cuts)
    at_cut = F.coalesce(free & (F.col("band") == F.col("cut.band")), F.lit(False))
    below = free & (F.col("cut").isNull() | (F.col("band") < F.col("cut.band")))
    earlier = (Window.partitionBy("source").orderBy("rank", "doc_id", "size", "row_key")
               .rowsBetween(Window.unboundedPreceding, -1))
    fits = F.coalesce(F.sum("size").over(earlier), F.lit(0)) + F.col("size") / 2 <= F.col("cut.rest")
    taken = placed.where(~at_cut).withColumn("more", F.coalesce(below, F.lit(False))).unionByName(
        placed.where(at_cut).withColumn("more", fits))
    return taken.select(
        "doc_id", "row_key", "source", "size", "source_size", "target",
        F.when(~F.col("more"), F.col("rank")).alias("rank"), "band",
        (F.col("copies") + F.col("more").cast("int")).alias("copies"))


def _by_source(rows: DataFrame, facts: DataFrame) -> DataFrame:
    """Rows with the facts of their source, where a null source is a source too."""
    facts = facts.withColumnRenamed("source", "fact_source")
    return rows.join(facts, rows["source"].eqNullSafe(facts["fact_source"]), "left").drop("fact_source")


def fuller_texts() -> Column:
    """A preference for longer documents, which rises with the logarithm of their length."""
    return F.log2(F.coalesce(F.length("text"), F.lit(0)) + 2)


def repeat_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The documents of the mix, each as often as it was taken, with the columns of ``docs``.

    Equal rows share their copies evenly; what is left over comes from one of them.
    """
    taken = stored(mix.groupBy("row_key").agg(F.sum("copies").alias("copies"), F.count("*").alias("n_rows"))
                   .where("copies > 0").select("row_key", F.expr("copies div n_rows").alias("each"),
                                               F.expr("copies % n_rows").alias("rest")), "mix-copies")
    keyed = docs.select(row_key().alias("row_key"), F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("row"))

    def repeated(rows: DataFrame, times: str) -> DataFrame:
        return rows.select("row", F.explode(F.sequence(F.lit(1), times))).select("row.*")

    evenly = keyed.join(taken.where("each > 0"), "row_key")
    left_over = keyed.join(taken.where("rest > 0"), "row_key").dropDuplicates(["row_key"])
    return repeated(evenly, "each").unionByName(repeated(left_over, "rest"))
