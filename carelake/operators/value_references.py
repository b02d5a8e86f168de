"""Which columns refer to which, found by the values they hold.

All tables are read once. A single shuffle brings equal values together and notes, as bits,
the columns that hold each; values held by the same columns are then counted together, so
column pairs come from a few counted groups and never from the values themselves.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

#: Columns noted in one number; the sign bit stays free.
_BITS = 62
#: Longer texts are compared by a digest, which is longer still and so equals no shorter text.
_LONGEST_TEXT = 64


def _comparable(column: Column) -> Column:
    text = column.cast("string")
    return F.when(F.length(text) > _LONGEST_TEXT, F.concat(F.lit("#"), F.sha2(text, 256))).otherwise(text)


def shared_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """For each pair of columns with a common value, how many distinct values they share.

    Text and whole-number columns take part; numbers compare by their digits. A column's pair
    with itself counts all its distinct values. ``filled`` is the parent column's number of
    non-NULL values. The result has at most one row for each pair of columns.
    """
    columns = [(name, f.name) for name, df in tables.items() for f in df.schema
               if isinstance(f.dataType, (StringType, LongType))]
    place = {column: at for at, column in enumerate(columns)}
    numbers = range(len(columns) // _BITS + 1)
    values, filled = [], []
    for name, df in tables.items():
        own = [f.name for f in df.schema if (name, f.name) in place]
        cells = [F.struct(_comparable(F.col(c)).alias("value"),
                          *(F.lit(1 << place[name, c] % _BITS if place[name, c] // _BITS == n else 0)
                            .cast("bigint").alias(f"held_{n}") for n in numbers)) for c in own]
        values.append(df.select(F.inline(F.array(*cells))).where("value is not null"))
        counts = F.array(*(F.struct(F.lit(place[name, c]).alias("column"), F.col(c).alias("filled")) for c in own))
        filled.append(df.agg(*(F.count(c).alias(c) for c in own)).select(F.inline(counts)))

    held = [f"held_{n}" for n in numbers]
    by_value = reduce(DataFrame.unionByName, values).groupBy("value").agg(*(F.bit_or(h).alias(h) for h in held))
    holders = F.filter(F.sequence(F.lit(0), F.lit(len(columns) - 1)), lambda at: F.getbit(
        F.element_at(F.array(*held), (at / _BITS).cast("int") + 1), at % _BITS) == 1)
    groups = by_value.groupBy(*held).agg(F.count("*").alias("n")).select(holders.alias("columns"), "n")
    pairs = (groups.select("n", F.explode("columns").alias("child"), "columns")
             .select("n", "child", F.explode("columns").alias("parent"))
             .groupBy("child", "parent").agg(F.sum("n").alias("found_values")))

    names = F.array(*(F.struct(F.lit(t).alias("table"), F.lit(c).alias("column")) for t, c in columns))
    return pairs.join(reduce(DataFrame.unionByName, filled).withColumnRenamed("column", "parent"), "parent").select(
        F.get(names, "child").alias("child"), F.get(names, "parent").alias("parent"), "found_values", "filled")


def value_references(shared: DataFrame, least_found_percent: int = 90,
                     least_distinct_percent: int = 50) -> DataFrame:
    """Pairs of a child column and a parent column that holds most of the child's values.

    ``shared`` comes from ``shared_values``, stored. A parent's distinct values are at least
    ``least_distinct_percent`` of its non-NULL values. ``status`` is ``valid`` if no value is
    missing, ``minor`` below 1 percent, else ``broken``.
    """
    distinct = shared.where("child = parent").select("child", F.col("found_values").alias("child_values"), "filled")
    parents = distinct.where(F.col("child_values") * 100 >= F.col("filled") * least_distinct_percent).select(
        F.col("child").alias("parent"))
    missing = F.col("child_values") - F.col("found_values")
    return (shared.where("child <> parent").join(parents, "parent").join(distinct.drop("filled"), "child")
            .where(F.col("found_values") * 100 >= F.col("child_values") * least_found_percent)
            .select(F.col("child.table").alias("child_table"), F.col("child.column").alias("child_column"),
                    F.col("parent.table").alias("parent_table"), F.col("parent.column").alias("parent_column"),
                    "child_values", "found_values",
                    F.when(missing == 0, "valid").when(missing * 100 < F.col("child_values"), "minor")
                    .otherwise("broken").alias("status")))
