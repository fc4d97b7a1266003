"""Reading the source tables with their explicit schemas."""

from __future__ import annotations

import os
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from anchorline.sources.schemas import SCHEMAS

# Values that stand for a column which a file lacks; no source holds them.
ABSENT = {
    T.StringType(): "'\uffff column absent'",
    T.LongType(): "(-9223372036854775807L)",
    T.DateType(): "DATE '0001-01-02'",
    T.TimestampNTZType(): "TIMESTAMP_NTZ '0001-01-02 03:04:05'",
}


class SchemaMismatch(ValueError):
    """A source table lacks a required column or stores it with another type."""


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (``<root>/<name>.parquet``)."""
    return os.path.join(root, f"{name}.parquet")


def check_schema(name: str, found: T.StructType) -> None:
    """Fails when a required column of ``name`` is missing or has another type."""
    expected = SCHEMAS[name]
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in expected.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {have[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def _absent_columns(spark: SparkSession, root: str, name: str) -> DataFrame:
    fields = SCHEMAS[name].fields
    filled = T.StructType([T.StructField(f.name, f.dataType, True, {"EXISTS_DEFAULT": ABSENT[f.dataType]}) for f in fields])
    hits = [F.col(f.name) == F.expr(ABSENT[f.dataType]) for f in fields]
    rows = spark.read.schema(filled).parquet(table_path(root, name)).where(reduce(lambda a, b: a | b, hits))
    missing = F.array_compact(F.array(*[F.when(hit, F.lit(f.name)) for hit, f in zip(hits, fields, strict=True)]))
    return rows.select(F.lit(name).alias("table"), F.explode(missing).alias("column"), F.col("_metadata.file_path").alias("file"))


def check_files(spark: SparkSession, root: str, names: Iterable[str]) -> None:
    """Fails when any file of the tables lacks a required column.

    Spark reads such a column as NULL without a word.  Here it is filled with
    a value that no file holds, and the rows with that value are looked for.
    The statistics of complete files rule them out, so only their footers are
    read, by the executors.
    """
    for name in names:
        check_schema(name, spark.read.parquet(table_path(root, name)).schema)
    found = reduce(lambda a, b: a.unionByName(b), [_absent_columns(spark, root, name) for name in names])
    bad = found.groupBy("table", "column").agg(F.min("file").alias("file")).orderBy("table", "column").collect()
    if bad:
        raise SchemaMismatch("; ".join(f"{r.table}: missing column {r.column} in {r.file}" for r in bad))


def read_table(spark: SparkSession, root: str, name: str, validate: bool = True) -> DataFrame:
    """Reads one source table and projects it to its declared schema.

    The schema of every file is checked first (this touches metadata only),
    then the data is read with the explicit schema so that column pruning and
    filter pushdown reach the scan.
    """
    if validate:
        check_files(spark, root, [name])
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


@dataclass(frozen=True)
class Sources:
    """The nine source tables of the feature jobs, as lazy DataFrames; those that were not asked for are None."""

    users: DataFrame
    app_activity: DataFrame
    tx_headers: DataFrame
    points_ledger: DataFrame
    contacts: DataFrame
    email_sent: DataFrame
    email_opens: DataFrame
    devices: DataFrame
    app_events: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, root: str, *names: str, validate: bool = True) -> Sources:
        """Opens the tables ``names``, or all of them."""
        wanted = names or tuple(SCHEMAS)
        if validate:
            check_files(spark, root, wanted)
        return cls(**{n: read_table(spark, root, n, validate=False) if n in wanted else None for n in SCHEMAS})

    def replace(self, **tables: DataFrame) -> Sources:
        values = {name: getattr(self, name) for name in SCHEMAS}
        values.update(tables)
        return Sources(**values)
