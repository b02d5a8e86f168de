"""Relational building blocks: filters, scoping joins, lookups, windows and set operations.

Joins that only filter are written as semi or anti joins, so a duplicated key on the
right never multiplies rows on the left. Spark sizes every join; adaptive execution
broadcasts a side that turns out small and splits a dominant key.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions.expressions import mid_month_date, ts_ntz

def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# -- filters and predicates ---------------------------------------------------------

def require_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows missing any of the required values."""
    cond = None
    for c in columns:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df.filter(cond) if cond is not None else df


def exclude_flagged(df: DataFrame, flags: Sequence[str]) -> DataFrame:
    """Keep rows whose flags are all FALSE; a NULL flag excludes the row."""
    cond = None
    for c in flags:
        ok = F.col(c) == F.lit(False)
        cond = ok if cond is None else cond & ok
    return df.filter(F.coalesce(cond, F.lit(False)))


def active_on(start: Column | str, end: Column | str, as_of: dt.date | dt.datetime,
              closed: bool = False) -> Column:
    """The interval holds ``as_of`` (compared with its midnight); a NULL end is open.

    ``closed=False`` means ``start <= d < end`` (episodes); ``closed=True`` means
    ``start <= d <= end`` (registry intervals).
    """
    d = ts_ntz(as_of) if not isinstance(as_of, Column) else as_of
    s, e = _col(start), _col(end)
    upper = (e >= d) if closed else (e > d)
    return s.isNotNull() & (s <= d) & (e.isNull() | upper)


def alive_on(death_year: Column | str, death_month: Column | str,
             as_of: dt.date) -> Column:
    """No usable death date, or an estimated (mid-month) death date after ``as_of``."""
    death = mid_month_date(death_year, death_month)
    return death.isNull() | (death > F.lit(str(as_of)).cast("date"))


def within_lookback(time: Column | str, as_of: dt.datetime | dt.date, days: int) -> Column:
    """``as_of - days <= time < as_of`` (lower bound included)."""
    end = ts_ntz(as_of)
    t = _col(time)
    return (t >= end - F.expr(f"INTERVAL {int(days)} DAYS")) & (t < end)


def filter_values(df: DataFrame, column: str, values: Sequence | None = None,
                  like: str | None = None, negate: bool = False) -> DataFrame:
    """``IN`` / ``NOT IN`` / ``LIKE`` / ``NOT LIKE`` selection."""
    c = F.col(column)
    cond = c.isin(list(values)) if values is not None else c.like(like)
    return df.filter(~cond if negate else cond)


# -- joins -----------------------------------------------------------------------------

def exists_in(df: DataFrame, other: DataFrame, on: Sequence[str] | Column | str) -> DataFrame:
    """Rows of ``df`` with a match in ``other`` (``EXISTS``); never multiplies rows."""
    return df.join(other, on, "left_semi")


def missing_from(df: DataFrame, other: DataFrame, on: Sequence[str] | Column | str) -> DataFrame:
    """Rows of ``df`` with no match in ``other`` (``NOT EXISTS``)."""
    return df.join(other, on, "left_anti")


def scope_to(df: DataFrame, keys: DataFrame, column: str, key: str) -> DataFrame:
    """Keep rows whose ``column`` value is a ``key`` of ``keys``."""
    k = keys.select(F.col(key).alias("__scope_key")).filter(F.col("__scope_key").isNotNull())
    return df.join(k, F.col(column) == F.col("__scope_key"), "left_semi")


def scope_to_practices(df: DataFrame, practices: DataFrame,
                       owner: str = "record_owner_organisation_code") -> DataFrame:
    """Keep rows owned by an in-scope practice (semi join to the practices in scope)."""
    return scope_to(df, practices, owner, "practice_code")


def scope_to_patients(df: DataFrame, patient_ids: DataFrame, column: str = "patient_id") -> DataFrame:
    """Keep rows of kept patients; the key set grows with the data, so Spark sizes the join."""
    return scope_to(df, patient_ids, column, "id")


def attach_parent(df: DataFrame, parent: DataFrame | None, fk: str,
                  columns: dict[str, str], key: str = "id") -> DataFrame:
    """Copy ``columns`` (output name to parent column) from the parent row ``fk`` points at.

    One parent row per key is kept (the newest load when the parent is a change feed),
    so the join never multiplies child rows. Without a parent table the columns are
    typed NULLs.
    """
    if parent is None:
        return df.select("*", *[F.lit(None).cast("string").alias(out) for out in columns])
    order = ([F.col("lds_start_date_time").desc_nulls_last()]
             if "lds_start_date_time" in parent.columns else [])
    p = latest_per_key(parent.filter(F.col(key).isNotNull()), [key],
                       order + [F.col(c).asc_nulls_last() for c in columns.values()])
    p = p.select(F.col(key).alias("__parent_key"),
                 *[F.col(src).alias(out) for out, src in columns.items()])
    return df.join(p, F.col(fk) == F.col("__parent_key"), "left").drop("__parent_key")


def lookup_join(df: DataFrame, lookup: DataFrame, left_key: str, right_key: str,
                how: str = "left") -> DataFrame:
    """Join a lookup on one key and drop the lookup's key column."""
    lk = lookup.withColumnRenamed(right_key, "__lookup_key")
    return df.join(lk, F.col(left_key) == F.col("__lookup_key"), how).drop("__lookup_key")


def align_counts(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Full outer join with the keys coalesced (left first)."""
    return left.join(right, list(keys), "full")


# -- windows ---------------------------------------------------------------------------

def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row per key under ``order`` (``ROW_NUMBER() = 1``).

    Spark plans the filter on ``row_number`` as a group limit, applied before and after
    the shuffle on the keys, so only one candidate per key per task crosses the network.
    """
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*order)
    return (df.withColumn("__rn", F.row_number().over(w))
              .filter(F.col("__rn") == 1).drop("__rn"))


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """``drop_duplicates(keep="first")`` with an explicit order."""
    return latest_per_key(df, keys, order)


# -- aggregation helpers ---------------------------------------------------------------

def duplicate_groups(df: DataFrame, key: str, member: str, sep: str = ", ") -> DataFrame:
    """Keys with more than one row, with a sorted list of their (non-NULL) members.

    Rows are first counted per (key, member), so repeated members combine before the
    shuffle; each key then gathers its distinct members once and repeats them by count.
    """
    pairs = (df.filter(F.col(key).isNotNull())
               .groupBy(key, member).agg(F.count(F.lit(1)).alias("__n")))
    grouped = pairs.groupBy(key).agg(
        F.sum("__n").alias("rows"),
        F.sort_array(F.collect_list(F.when(F.col(member).isNotNull(),
                                           F.struct(F.col(member).alias("m"),
                                                    F.col("__n").alias("n"))))).alias("__members"))
    repeated = F.flatten(F.transform("__members", lambda x: F.array_repeat(x["m"], x["n"].cast("int"))))
    return (grouped.filter(F.col("rows") > 1)
                   .select(key, F.col("rows").cast("bigint").alias("rows"),
                           F.array_join(repeated, sep).alias("names")))


def category_shares(df: DataFrame, category: str, digits: int = 1,
                    count_name: str = "practices", pct_name: str = "pct") -> DataFrame:
    """Count and rounded percentage of rows per category."""
    from carelake.functions.expressions import percent

    counts = df.groupBy(category).agg(F.count(F.lit(1)).alias(count_name))
    w = Window.partitionBy()
    return counts.withColumn(pct_name, percent(F.col(count_name),
                                               F.sum(count_name).over(w), digits))


def stack_tagged(frames: dict[str, DataFrame], tag: str = "table_name") -> DataFrame:
    """``UNION ALL`` of frames, each with a literal naming its branch."""
    out = None
    for name, df in frames.items():
        t = df.select(F.lit(name).alias(tag), *df.columns)
        out = t if out is None else out.unionByName(t)
    return out


def key_sets(left: DataFrame, right: DataFrame, key: str,
             left_name: str = "left_only", right_name: str = "right_only",
             both_name: str = "both", label: str = "membership") -> DataFrame:
    """Each distinct non-NULL key of either side, labelled by where it occurs."""
    a = left.select(F.col(key)).filter(F.col(key).isNotNull()).distinct() \
        .withColumn("__l", F.lit(True))
    b = right.select(F.col(key)).filter(F.col(key).isNotNull()).distinct() \
        .withColumn("__r", F.lit(True))
    j = a.join(b, key, "full")
    return j.select(
        key,
        F.when(F.col("__l") & F.col("__r"), F.lit(both_name))
         .when(F.col("__l"), F.lit(left_name))
         .otherwise(F.lit(right_name)).alias(label))
