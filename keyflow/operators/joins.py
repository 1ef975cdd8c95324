"""Key-set screening.

The planner chooses the join: it broadcasts a side by its measured size and
splits skewed partitions at run time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_keys(df: DataFrame, key: Column, keys: DataFrame, key_col: str = "key") -> DataFrame:
    """Rows of ``df`` whose ``key`` equals a value of ``keys[key_col]`` (a semi join)."""
    distinct_keys = keys.select(F.col(key_col).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    return df.join(distinct_keys, key == F.col("_k"), "left_semi")


def non_blank_keys(keyset: DataFrame) -> DataFrame:
    """Keys whose value holds at least one non-whitespace character."""
    return keyset.where(F.col("value").rlike("\\S"))
