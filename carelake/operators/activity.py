"""Write activity from a write log.

A write log has one row per completed write: ``database_name, schema_name, table_name,
write_type, rows_inserted, rows_updated, rows_deleted, end_time, status``. The
summaries are aggregations over a trailing window, pushed down as a filter on
``end_time``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.expressions import ts_ntz, whole_hours_between

SUCCESS = "SUCCESS"


def _recent(log: DataFrame, as_of: dt.datetime, days: int) -> DataFrame:
    return log.filter((F.col("end_time") >= ts_ntz(as_of - dt.timedelta(days=days)))
                      & (F.col("end_time") <= ts_ntz(as_of)))


def write_activity(log: DataFrame, as_of: dt.datetime, days: int = 30,
                   databases: Sequence[str] | None = None) -> DataFrame:
    """Successful writes in the trailing ``days`` per database, schema and write type."""
    df = _recent(log, as_of, days).filter(F.upper("status") == SUCCESS)
    if databases is not None:
        df = df.filter(F.col("database_name").isin(list(databases)))
    out = (df.groupBy("database_name", "schema_name", "write_type")
           .agg(F.max("end_time").alias("last_write"), F.count(F.lit(1)).alias("writes"),
                F.sum("rows_inserted").cast("bigint").alias("rows_inserted"),
                F.sum("rows_updated").cast("bigint").alias("rows_updated"),
                F.sum("rows_deleted").cast("bigint").alias("rows_deleted")))
    return out.withColumn("hours_since_last", whole_hours_between("last_write", ts_ntz(as_of)))


def write_activity_by_table(log: DataFrame, as_of: dt.datetime, days: int = 30) -> DataFrame:
    """Writes and rows changed per table in the trailing ``days`` (all outcomes counted)."""
    changed = (F.coalesce(F.col("rows_inserted"), F.lit(0)) + F.coalesce(F.col("rows_updated"), F.lit(0))
               + F.coalesce(F.col("rows_deleted"), F.lit(0)))
    return (_recent(log, as_of, days)
            .groupBy("database_name", "schema_name", "table_name")
            .agg(F.count(F.lit(1)).alias("writes"),
                 F.sum(F.when(F.upper("status") == SUCCESS, 1).otherwise(0)).cast("bigint")
                 .alias("successful_writes"),
                 F.sum(changed).cast("bigint").alias("rows_changed"),
                 F.max("end_time").alias("last_write")))
