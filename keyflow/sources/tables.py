"""Load named Parquet tables from a folder.

A folder holds one ``<name>.parquet`` per table.  Loading goes through
``spark.read.parquet`` so that column pruning and filter pushdown reach the
scan; callers select only the columns they need.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def spread(df: DataFrame) -> DataFrame:
    """Deal out a scan that yields a single split.

    A table stored as one small file is read by one task; exploding or
    expanding its rows there would leave the other cores idle.  Any other
    table is returned unchanged, so no shuffle is added.
    """
    if df.rdd.getNumPartitions() == 1:
        return df.repartition(df.sparkSession.sparkContext.defaultParallelism)
    return df


def load_spread(spark: SparkSession, folder: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """:func:`load` a table, keep ``columns``, and :func:`spread` it over the cores."""
    df = load(spark, folder, name)
    if columns:
        df = df.select(*columns)
    return spread(df)


def schema_of(spark: SparkSession, folder: str, name: str):
    """The stored schema of a table, for streaming reads that need it up front."""
    return load(spark, folder, name).schema
