"""Incremental maintenance of keyed tables: change capture, upsert and newest-wins merge.

A stable table holds one row per key. A regular run takes the curated rows changed
since the table's newest load time, keeps the newest row per key and replaces the
table's rows with those keys. Plain Parquet has no row-level update, so every run
writes the merged table to a new location; with a table format that supports
``MERGE``, :func:`upsert` is the same statement as ``DataFrame.mergeInto``.

Only one scalar ever reaches the driver: the target's newest load time.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.expressions import ts_ntz
from carelake.operators.relational import latest_per_key

LOAD_TIME = "lds_start_date_time"
EMPTY_TARGET_FLOOR = dt.datetime(1900, 1, 1)
_PRIORITY = "__incoming"


class SchemaChanged(ValueError):
    """The curated source no longer has the stable table's columns and types."""


def schema_differences(source: DataFrame, target: DataFrame) -> list[str]:
    """Column-by-column differences between a source and a stored target, in order."""
    s = [(f.name, f.dataType.simpleString()) for f in source.schema.fields]
    t = [(f.name, f.dataType.simpleString()) for f in target.schema.fields]
    if s == t:
        return []
    src, tgt = dict(s), dict(t)
    out = [f"{n} {ty} is new" for n, ty in s if n not in tgt]
    out += [f"{n} {ty} is gone" for n, ty in t if n not in src]
    out += [f"{n} was {tgt[n]}, now {ty}" for n, ty in s if n in tgt and tgt[n] != ty]
    return out or ["column order changed"]


def require_same_schema(source: DataFrame, target: DataFrame) -> None:
    problems = schema_differences(source, target)
    if problems:
        raise SchemaChanged("; ".join(problems))


def newest_load_time(target: DataFrame | None, time: str = LOAD_TIME,
                     floor: dt.datetime = EMPTY_TARGET_FLOOR) -> dt.datetime:
    """The target's newest load time, or ``floor`` for a missing or empty target."""
    if target is None:
        return floor
    newest = target.agg(F.max(time)).first()[0]
    return newest if newest is not None else floor


def changes_since(source: DataFrame, since: dt.datetime, time: str = LOAD_TIME) -> DataFrame:
    """Rows strictly newer than ``since``; equal, older and NULL times are skipped.

    The bound is a literal, so the filter reaches the Parquet scan of the source.
    """
    return source.filter(F.col(time) > ts_ntz(since))


def newest_order(df: DataFrame, time: str = LOAD_TIME) -> list[Column]:
    """Newest first; among equal times the larger record id, when the table has one."""
    order = [F.col(time).desc_nulls_last()]
    if "lds_record_id" in df.columns:
        order.append(F.col("lds_record_id").desc_nulls_last())
    return order


def newest_per_key(df: DataFrame, key: Sequence[str] = ("id",), time: str = LOAD_TIME) -> DataFrame:
    return latest_per_key(df, list(key), newest_order(df, time))


def upsert(target: DataFrame | None, changes: DataFrame, key: Sequence[str] = ("id",)) -> DataFrame:
    """Replace target rows whose key is in ``changes`` and insert the rest; never delete.

    The anti join shuffles only key columns of the changes; adaptive execution turns it
    into a broadcast join when the changes turn out small at run time.
    """
    if target is None:
        return changes
    kept = target.join(changes.select(*key).distinct(), list(key), "left_anti")
    return kept.select(*target.columns).unionByName(changes)


def merge_newest(target: DataFrame | None, incoming: DataFrame, key: Sequence[str] = ("id",),
                 time: str = LOAD_TIME) -> DataFrame:
    """Merge where an incoming row wins unless the target row for its key is newer.

    Used by the streaming upsert, whose batches may arrive out of time order: both
    sides are stacked and the newest row per key survives, with incoming rows winning
    exact ties. Rows are never removed.
    """
    inc = newest_per_key(incoming, key, time).withColumn(_PRIORITY, F.lit(1))
    if target is None:
        return inc.drop(_PRIORITY)
    both = target.withColumn(_PRIORITY, F.lit(0)).unionByName(inc)
    order = newest_order(both, time) + [F.col(_PRIORITY).desc()]
    return latest_per_key(both, list(key), order).drop(_PRIORITY)


def incremental_changes(source: DataFrame, target: DataFrame | None,
                        key: Sequence[str] = ("id",), time: str = LOAD_TIME) -> DataFrame:
    """Newest row per key among source rows newer than the target's newest load time."""
    return newest_per_key(changes_since(source, newest_load_time(target, time), time), key, time)
