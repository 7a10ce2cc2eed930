"""Load the dictionary and list tables of a data folder."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a folder of Parquet tables, ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in names]


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """Parquet files at ``path``, or None if the path does not exist; any other fault is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def read_dictionary(spark: SparkSession, source: str, table: str | None = None, *,
                    query: str | None = None, fmt: str = "parquet", options: dict | None = None,
                    partition_column: str | None = None, bounds: tuple[int, int] | None = None,
                    partitions: int | None = None) -> DataFrame:
    """Load a code dictionary from files or a database.

    ``fmt`` 'parquet' or 'csv' reads ``source`` as a path (CSV with a header,
    every column as text). ``fmt`` 'jdbc' reads ``table`` or ``query`` from
    the database at URL ``source``; with ``partition_column``, ``bounds``
    and ``partitions`` the read is split into parallel range queries.
    """
    options = dict(options or {})
    if fmt == "parquet":
        return spark.read.options(**options).parquet(source)
    if fmt == "csv":
        return spark.read.options(header="true", inferSchema="false", **options).csv(source)
    if fmt != "jdbc":
        raise ValueError(f"unknown dictionary format {fmt!r}")
    reader = spark.read.format("jdbc").option("url", source).options(**options)
    reader = reader.option("query", query) if query else reader.option("dbtable", table)
    if partition_column and bounds and partitions:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", bounds[0]).option("upperBound", bounds[1])
                  .option("numPartitions", partitions))
    return reader.load()
