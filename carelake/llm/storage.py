"""Intermediate tables on the storage that the driver and all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from carelake.session import new_work_location


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table once and read it back, so later steps survive lost executors.

    Spark knows the size of a stored table, so it can tell whether a join may broadcast it.
    """
    spark = df.sparkSession
    path = new_work_location(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
