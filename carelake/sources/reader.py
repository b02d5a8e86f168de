"""Typed scans of the source tables.

A scan renames mixed-case or spaced column names to snake case, checks every declared
column against the file's schema, and projects the declared columns in order. A
missing column or a different type raises :class:`SchemaMismatch` before any data is
read, so a job never runs on a silently re-typed table.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from carelake.sources.schemas import DECLARED_TABLES, SOURCE_TABLES, declared_schema


class SchemaMismatch(ValueError):
    """A source file lacks a declared column or stores it with another type."""


_BOUNDARY_1 = re.compile(r"([A-Z]+)([A-Z][a-z])")
_BOUNDARY_2 = re.compile(r"([a-z0-9])([A-Z])")


def snake_case(name: str) -> str:
    """``SK_OrganisationID_Practice`` -> ``sk_organisation_id_practice``."""
    s = re.sub(r"[\s\-]+", "_", name.strip())
    s = _BOUNDARY_1.sub(r"\1_\2", s)
    s = _BOUNDARY_2.sub(r"\1_\2", s)
    return re.sub(r"_+", "_", s).lower()


def to_snake_case(df: DataFrame) -> DataFrame:
    """Rename every column to snake case (a no-op for names already in that form)."""
    renames = {c: snake_case(c) for c in df.columns if snake_case(c) != c}
    return df.withColumnsRenamed(renames) if renames else df


def conform(df: DataFrame, schema: StructType, table: str = "table") -> DataFrame:
    """Check ``df`` against a declared schema and project the declared columns in order."""
    df = to_snake_case(df)
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in actual:
            problems.append(f"{table}.{field.name} is missing")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"{table}.{field.name} is {actual[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch("; ".join(problems))
    return df.select(*[F.col(f.name) for f in schema.fields])


def scan_source(spark: SparkSession, location: str, name: str,
                schema: StructType | None = None) -> DataFrame:
    """Read one source table stored as Parquet at ``location``.

    Tables with a declared schema are checked against it; any other table (a record
    type this library curates but declares no columns for) is read as stored, with
    snake-case names.
    """
    if schema is None and name not in DECLARED_TABLES:
        return to_snake_case(spark.read.parquet(location))
    schema = schema or declared_schema(name)
    return conform(spark.read.parquet(location), schema, name)


class SourceTables:
    """Lazy access to the source tables stored as ``<folder>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._cache: dict[str, DataFrame] = {}

    def location(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = scan_source(self.spark, self.location(name), name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in DECLARED_TABLES:
            return self.table(name)
        raise AttributeError(name)

    def tables(self, names: Iterable[str] = SOURCE_TABLES) -> dict[str, DataFrame]:
        return {n: self.table(n) for n in names}


def check_parts(table: DataFrame, schema: StructType, name: str) -> None:
    """Fail if a part file of a stored table lacks a declared column or has another type.

    Spark reads a column that some parts lack as NULL there. The footers are read by tasks.
    """
    spark = table.sparkSession
    files = table.inputFiles()
    if len(files) < 2:
        return
    declared = {f.name: f.dataType for f in schema.fields}

    def faults(batches):
        for batch in batches:
            found = []
            for uri in batch.column("path").to_pylist():
                filesystem, path = fs.FileSystem.from_uri(unquote(uri))
                with filesystem.open_input_file(path) as part:
                    held = from_arrow_schema(pq.read_schema(part), prefer_timestamp_ntz=True)
                held = {snake_case(f.name): f.dataType for f in held.fields}
                found += [f"{uri}: {name}.{c} is {held[c].simpleString() if c in held else 'missing'}"
                          for c, kind in declared.items() if held.get(c) != kind]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], ["fault"])

    listed = spark.createDataFrame([(f,) for f in files], "path string").repartition(min(len(files), 200))
    problems = [row.fault for row in listed.mapInArrow(faults, "fault string").take(20)]
    if problems:
        raise SchemaMismatch("; ".join(problems))


def scan_sources_typed(spark: SparkSession, folder: str,
                       names: Iterable[str] = SOURCE_TABLES) -> DataFrame:
    """One row per table and declared column with the table's row count.

    Every table is scanned with its declared schema first, so a mismatch anywhere fails
    the whole job. Row counts come from one global aggregate per table.
    """
    src = SourceTables(spark, folder)
    parts = []
    for name in names:
        df = src.table(name)
        check_parts(df, df.schema, name)
        columns = F.array(*[
            F.struct(F.lit(name).alias("table_name"), F.lit(f.name).alias("column_name"),
                     F.lit(i + 1).alias("ordinal"),
                     F.lit(f.dataType.simpleString()).alias("data_type"))
            for i, f in enumerate(df.schema.fields)])
        counted = df.groupBy().agg(F.count(F.lit(1)).alias("rows"))
        parts.append(counted.select(F.inline(columns), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
