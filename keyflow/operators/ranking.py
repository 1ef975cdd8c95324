"""Top N rows per group.

``row_number() <= n`` over a window is planned by Spark as a
``WindowGroupLimit`` on both sides of the exchange: each task keeps only its
own top ``n`` per group before shuffling, so a group with a huge number of
candidates never lands whole on one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, group_cols: list[str], order: list[Column], n: int,
          rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each group under a total ``order``; add a 1-based rank."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
              .where(F.col(rank_col) <= n))


def ranked_array(rank: Column, fields: list[Column]) -> Column:
    """Aggregate expression: the group's rows as an array of structs in rank order."""
    entries = F.array_sort(F.collect_list(F.struct(rank.alias("_rank"), *fields)))
    return F.transform(entries, lambda e: e.dropFields("_rank"))
