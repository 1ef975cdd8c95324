"""Plain text files as input of the word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_sentences(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """One row per line (``text``) of the text files at ``path``; large files are read in splits."""
    return spark.read.text(path).select(F.col("value").alias("text"))
