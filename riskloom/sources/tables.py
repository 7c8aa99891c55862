"""Read the project's tables from a folder of Parquet datasets."""

from __future__ import annotations

import csv
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StringType, StructField, StructType

from riskloom.schemas import TABLE_SCHEMAS
from riskloom.sources.files import data_files, first_lines


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared schema when one is known.

    A declared schema keeps types stable across files and lets the scan prune columns
    and push filters without an inference pass.
    """
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def read_csv(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read headed CSV files; empty fields are NULL.

    With a declared ``schema`` (a ``StructType`` or DDL string) columns are taken by header
    name and no inference pass runs; without one the types are inferred, which costs an
    extra full read of the input and should be avoided on large inputs.
    """
    reader = spark.read.option("header", "true").option("mode", "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", "false")
    else:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def read_csv_by_header(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The columns of ``schema`` from all headed CSV files under ``path``, found in each file by its own header.

    Files may order their columns differently, hold others besides, or lack some, which then are NULL.
    Files with the same header are read together, so the plan grows with the number of layouts, not of
    files.  A field that doesn't fit its type is NULL.  Without files the table is empty.
    """
    layouts: dict[str, list[str]] = {}
    files = data_files(spark, path)
    for file, line in zip(files, first_lines(spark, files)):
        if line.strip():
            layouts.setdefault(line.lstrip("\ufeff"), []).append(file)
    parts = []
    for line, same in sorted(layouts.items()):
        header = [name.strip() for name in next(csv.reader([line]))]
        known = {f.name: f for f in schema if header.count(f.name) == 1}
        fields = [StructField(name, known[name].dataType) if name in known else StructField(f"_other_{k}", StringType())
                  for k, name in enumerate(header)]
        rows = spark.read.schema(StructType(fields)).option("header", "true").csv(same)
        parts.append(rows.select(*[F.col(f.name) if f.name in known else F.lit(None).cast(f.dataType).alias(f.name) for f in schema]))
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Write ``df`` as a Parquet dataset (replacing it by default) and return the path."""
    df.write.mode(mode).parquet(path)
    return path


def write_report(report: DataFrame, path: str) -> DataFrame:
    """Save a small report table (a few rows, such as one drift report) as one JSON file and read it back.

    Only for tables whose size is bounded by construction: the rows are gathered into one file.
    """
    report.coalesce(1).write.mode("overwrite").json(path)
    return report.sparkSession.read.schema(report.schema).json(path)
