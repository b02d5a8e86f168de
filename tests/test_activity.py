"""Write-activity summaries over a small write log."""

from __future__ import annotations

import datetime as dt

from carelake.operators import activity

LOG = ("database_name string, schema_name string, table_name string, write_type string, "
       "rows_inserted long, rows_updated long, rows_deleted long, end_time timestamp_ntz, "
       "status string")
AS_OF = dt.datetime(2025, 11, 4, 12, 0)


def test_write_activity_window_status_and_hours(spark):
    log = spark.createDataFrame([
        ("db", "s", "a", "INSERT", 10, 0, 0, dt.datetime(2025, 11, 4, 9, 30), "SUCCESS"),
        ("db", "s", "b", "INSERT", 5, 0, 0, dt.datetime(2025, 10, 20), "SUCCESS"),
        ("db", "s", "a", "MERGE", 1, 2, 3, dt.datetime(2025, 11, 1), "SUCCESS"),
        ("db", "s", "a", "MERGE", 9, 9, 9, dt.datetime(2025, 11, 2), "FAILED"),
        ("db", "s", "a", "INSERT", 7, 0, 0, dt.datetime(2025, 9, 1), "SUCCESS"),   # too old
        ("db", "s", "a", "INSERT", 7, 0, 0, dt.datetime(2025, 11, 5), "SUCCESS"),  # after as_of
        ("other", "s", "c", "INSERT", 4, 0, 0, dt.datetime(2025, 11, 3), "SUCCESS"),
    ], LOG)
    got = {r.write_type: r for r in activity.write_activity(log, AS_OF, databases=["db"]).collect()}
    assert (got["INSERT"].writes, got["INSERT"].rows_inserted) == (2, 15)
    assert got["INSERT"].hours_since_last == 3        # 09:30 -> 12:00 crosses 3 hour marks
    assert (got["MERGE"].writes, got["MERGE"].rows_updated, got["MERGE"].rows_deleted) == (1, 2, 3)
    by_table = {r.table_name: r for r in activity.write_activity_by_table(log, AS_OF).collect()}
    assert (by_table["a"].writes, by_table["a"].successful_writes, by_table["a"].rows_changed) == \
        (3, 2, 43)
    assert by_table["c"].rows_changed == 4
