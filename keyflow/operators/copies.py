"""Repeated deliveries: collapse copies to one record, expand results back.

Logs redeliver whole rows.  Order-sensitive operators work on one row per
record with a ``copies`` count, which the partial aggregate computes map-side
(so even a record delivered a billion times shuffles one row per task), and
results are expanded back to one row per delivered row at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyflow.operators.prefix import largest_group

COPIES = "_copies"
COPY_INDEX = "_copy"

# Copies of one record expanded by one task; more are spread in chunks of this size.
CHUNK = 4096

# Hash buckets in which copies are counted first; with up to about 200 million rows each holds less than a chunk.
COPY_BUCKETS = 65536


def collapse_copies(df: DataFrame, key: list[str], copies: str = COPIES) -> DataFrame:
    """One row per ``key`` with the other columns (equal across copies) and a count.

    Copies repeat the whole row, so the rows are grouped by every column and
    the aggregate keeps only a count: Spark's hash aggregate combines it
    map-side, without the sorts that carrying string columns through
    ``any_value`` would need.  Columns that cannot be grouped (maps) are
    carried with ``any_value``.
    """
    grouped = [c for c in df.columns if c in key or not isinstance(df.schema[c].dataType, T.MapType)]
    carried = [c for c in df.columns if c not in grouped]
    return df.groupBy(*grouped).agg(*[F.any_value(c).alias(c) for c in carried],
                                    F.count(F.lit(1)).alias(copies)).select(*df.columns, copies)


def most_copies(df: DataFrame, key: list[str]) -> int:
    """The largest number of rows sharing ``key``: a bound on any record's copy count.

    Reads the key columns only; counts are combined map-side.
    """
    row = df.groupBy(*key).count().agg(F.max("count")).first()
    return int(row[0] or 0)


def copies_bound(df: DataFrame, key: list[str], group_rows: int | None = None, chunk: int = CHUNK) -> int:
    """An upper bound on any record's copies.

    ``group_rows`` is an already measured largest size of groups that hold
    every copy of a record together (the key groups of a running value, say);
    when it is within ``chunk`` it already settles the question.  Else the rows
    are counted by hash bucket of ``key``, and by ``key`` itself only if a
    bucket exceeds ``chunk``.
    """
    if group_rows is not None and group_rows <= chunk:
        return group_rows
    bound = largest_group(df, key, COPY_BUCKETS)
    return bound if bound <= chunk else most_copies(df, key)


def expand_copies(df: DataFrame, copies: str = COPIES, index: str = COPY_INDEX,
                  chunk: int = CHUNK, most: int | None = None) -> DataFrame:
    """One row per copy, with ``index`` running 0 .. copies-1.

    Records with more than ``chunk`` copies are first cut into chunks that
    are spread over tasks by a round-robin shuffle, so one heavily repeated
    record does not make one task emit all of its copies.  That takes a
    second branch over ``df``, which computes its plan a second time; when
    ``most`` (see :func:`most_copies`) shows that no record has more than
    ``chunk`` copies, every record is expanded in place in one pass.
    """
    in_place = F.explode(F.sequence(F.lit(0).cast("long"), F.col(copies) - 1))
    if most is not None and most <= chunk:
        return df.withColumn(index, in_place)
    small = df.where(F.col(copies) <= chunk).withColumn(index, in_place)
    chunk_lit = F.lit(chunk).cast("long")
    big = (df.where(F.col(copies) > chunk)
             .withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"),
                                                        F.floor((F.col(copies) - 1) / chunk_lit))))
             .repartition(df.sparkSession.sparkContext.defaultParallelism)
             .withColumn(index, F.explode(F.sequence(
                 F.col("_chunk") * chunk_lit,
                 F.least(F.col(copies), (F.col("_chunk") + 1) * chunk_lit) - 1)))
             .drop("_chunk"))
    return small.unionByName(big)
