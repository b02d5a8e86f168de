"""Past states of records, from a feed that sends a record whole each time it is loaded."""

from __future__ import annotations

import datetime as dt
import functools
import operator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.operators.incremental import LOAD_TIME
from carelake.operators.relational import active_on

# Columns that say how a version was delivered, not what the record says.
DELIVERY_COLUMNS = ("lds_record_id", "lds_datetime_data_acquired", LOAD_TIME)


def record_states(feed: DataFrame, key: str = "id", version: str = "lds_record_id") -> DataFrame:
    """One row for each state of each record, with ``state``, ``valid_from`` and ``valid_to``.

    States are numbered from 1 in order of time, and the last has no end. Loads that repeat
    the state before them belong to it; one that returns to an older state starts a new one.
    Of several versions loaded at one time the greatest ``version`` counts, and versions
    without a load time count for nothing. All windows share one sort.
    """
    in_order = Window.partitionBy(key).orderBy(F.col(LOAD_TIME), F.col(version).asc_nulls_first())
    time = F.col(LOAD_TIME)
    versions = (feed.where(time.isNotNull()).withColumn("__next", F.lead(time).over(in_order))
                .where(F.col("__next").isNull() | (F.col("__next") != time)))
    unchanged = functools.reduce(operator.and_, [
        F.col(c).eqNullSafe(F.lag(c).over(in_order)) for c in feed.columns if c not in (key, *DELIVERY_COLUMNS)])
    starts = versions.withColumn("__repeats", F.lag(time).over(in_order).isNotNull() & unchanged).where("not __repeats")
    return starts.select(
        *feed.columns, F.row_number().over(in_order).cast("bigint").alias("state"), time.alias("valid_from"),
        F.lead(time).over(in_order).alias("valid_to"))


def states_at(history: DataFrame, at: dt.datetime) -> DataFrame:
    """The records as they stood at a time."""
    return history.where(active_on("valid_from", "valid_to", at))
