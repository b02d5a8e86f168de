"""Schema audits over column inventories.

An inventory is a DataFrame of ``schema_name, table_name, column_name, data_type`` (one
row per column), so one job compares any number of tables or snapshots with joins
instead of per-table loops. :func:`inventory` builds one from DataFrames' schemas
without reading any rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

INVENTORY_SCHEMA = "schema_name string, table_name string, column_name string, data_type string"

# Type names treated as the same type once case and precision are folded.
TYPE_SYNONYMS = {
    "STRING": "TEXT", "VARCHAR": "TEXT", "CHAR": "TEXT", "TEXT": "TEXT",
    "BIGINT": "NUMBER", "INT": "NUMBER", "INTEGER": "NUMBER", "LONG": "NUMBER",
    "SMALLINT": "NUMBER", "TINYINT": "NUMBER", "NUMBER": "NUMBER", "DECIMAL": "NUMBER",
    "NUMERIC": "NUMBER",
    "DOUBLE": "FLOAT", "FLOAT": "FLOAT", "REAL": "FLOAT",
    "BOOLEAN": "BOOLEAN", "BOOL": "BOOLEAN",
    "TIMESTAMP": "TIMESTAMP", "TIMESTAMP_NTZ": "TIMESTAMP_NTZ", "TIMESTAMP_LTZ": "TIMESTAMP",
    "DATETIME": "TIMESTAMP", "DATE": "DATE",
    "BINARY": "BINARY", "VARBINARY": "BINARY",
}


def inventory(spark: SparkSession, tables: Mapping[str, DataFrame],
              schema_name: str = "source") -> DataFrame:
    """Column inventory of DataFrames from their schemas (no data is read)."""
    rows = [(schema_name, name, f.name, f.dataType.simpleString())
            for name, df in tables.items() for f in df.schema.fields]
    return spark.createDataFrame(rows, INVENTORY_SCHEMA)


def fold_type(t: Column) -> Column:
    """Upper-case, drop precision such as ``(38,0)``, then map synonyms to one name."""
    base = F.regexp_replace(F.upper(F.trim(t)), r"\s*\(.*\)$", "")
    mapping = F.create_map(*[F.lit(x) for kv in TYPE_SYNONYMS.items() for x in kv])
    return F.coalesce(F.element_at(mapping, base), base)


def _keyed(inv: DataFrame, side: str) -> DataFrame:
    return inv.select(F.upper("schema_name").alias("schema_key"),
                      F.upper("table_name").alias("table_key"),
                      F.upper("column_name").alias("column_key"),
                      F.col("table_name").alias(f"{side}_table"),
                      F.col("column_name").alias(f"{side}_column"),
                      F.col("data_type").alias(f"{side}_type"))


def schema_drift(declared: DataFrame, actual: DataFrame) -> DataFrame:
    """Differences between declared and actual inventories, names compared without case.

    ``change`` is one of ``undeclared_table``, ``absent_table`` (a whole table on one side
    only), ``undeclared_column``, ``absent_column`` and ``type_mismatch`` (types that
    differ after :func:`fold_type`). Matching columns are not listed.
    """
    d, a = _keyed(declared, "declared"), _keyed(actual, "actual")
    j = d.join(a, ["schema_key", "table_key", "column_key"], "full")
    tables = Window.partitionBy("schema_key", "table_key")
    table_declared = F.max(F.col("declared_column").isNotNull().cast("int")).over(tables) == 1
    table_actual = F.max(F.col("actual_column").isNotNull().cast("int")).over(tables) == 1
    change = (F.when(~table_declared, F.lit("undeclared_table"))
              .when(~table_actual, F.lit("absent_table"))
              .when(F.col("declared_column").isNull(), F.lit("undeclared_column"))
              .when(F.col("actual_column").isNull(), F.lit("absent_column"))
              .when(fold_type(F.col("declared_type")) != fold_type(F.col("actual_type")),
                    F.lit("type_mismatch")))
    out = j.select(F.coalesce("declared_table", "actual_table").alias("table_name"),
                   F.coalesce("declared_column", "actual_column").alias("column_name"),
                   "declared_type", "actual_type", change.alias("change"))
    return out.filter(F.col("change").isNotNull())


def _folded_name(c: str) -> Column:
    return F.regexp_replace(F.lower(F.col(c)), "_", "")


def schema_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Classify columns between two versions: added, removed, renamed or unchanged.

    Per table, a column present on both sides by exact name is unchanged (``type_changed``
    tells whether its type differs after folding). Of the rest, a removed and an added
    column with the same name ignoring case and underscores are a rename (paired one to
    one, in name order). Removals, renames and type changes are breaking.
    """
    b = before.select("table_name", F.col("column_name").alias("old_name"),
                      F.col("data_type").alias("old_type"))
    a = after.select("table_name", F.col("column_name").alias("new_name"),
                     F.col("data_type").alias("new_type"))
    same = b.join(a, (b.table_name == a.table_name) & (F.col("old_name") == F.col("new_name"))) \
        .select(b.table_name, "old_name", "new_name", "old_type", "new_type")
    only_b = b.join(a, (b.table_name == a.table_name) & (F.col("old_name") == F.col("new_name")),
                    "left_anti").withColumn("fold", _folded_name("old_name"))
    only_a = a.join(b, (b.table_name == a.table_name) & (F.col("old_name") == F.col("new_name")),
                    "left_anti").withColumn("fold", _folded_name("new_name"))
    rank_b = Window.partitionBy("table_name", "fold").orderBy("old_name")
    rank_a = Window.partitionBy("table_name", "fold").orderBy("new_name")
    nb = only_b.withColumn("pair", F.row_number().over(rank_b))
    na = only_a.withColumn("pair", F.row_number().over(rank_a))
    paired = nb.join(na, ["table_name", "fold", "pair"], "full")
    change = (F.when(F.col("old_name").isNull(), F.lit("added"))
              .when(F.col("new_name").isNull(), F.lit("removed"))
              .otherwise(F.lit("renamed")))
    moved = paired.select("table_name", "old_name", "new_name", "old_type", "new_type",
                          change.alias("change"))
    kept = same.withColumn("change", F.lit("unchanged"))
    out = kept.unionByName(moved)
    type_changed = (F.col("old_name").isNotNull() & F.col("new_name").isNotNull()
                    & (fold_type(F.col("old_type")) != fold_type(F.col("new_type"))))
    return (out.withColumn("type_changed", type_changed)
            .withColumn("breaking", F.col("change").isin("removed", "renamed") | F.col("type_changed")))
