"""Running aggregates in a total order, safe for hot keys.

A window ``partitionBy(key).orderBy(order)`` puts every row of a key in one
task, so a key holding a third of the data would hold a third of the job.
:func:`running_aggregate` splits keys instead:

1. ``repartitionByRange(n, *keys, *order)`` cuts the rows into ``n``
   contiguous, balanced ranges of the (key, order) sequence; a hot key spans
   several ranges.
2. Inside each range the running value is an ordinary window over
   ``(range, key)``, which is balanced by construction.
   The range ids are pinned by writing the ranged rows once to the shared
   checkpoint folder (a sampled partitioning is not reproducible across
   the plan's branches otherwise).
3. A key continues from an earlier range only if it is the first key of its
   range, so at most ``n`` (range, key) pairs need a *carry* -- the aggregate
   of the key's rows in all earlier ranges.  Carries are computed from the
   totals of each range's first and last key (at most ``2n`` rows) and
   joined back by range.  A sum or maximum is broadcast, as its size is
   bounded by the partition count.  A carried list grows with its key, so it
   is shuffled to the one range that continues it.

The split costs a sampling pass and a checkpoint write, so it is used only
when it is needed: the size of the largest key group is measured first, and
if it is at most ``max_group_rows`` (a group one task sorts comfortably) a
plain window over the key runs instead.  With no keys the whole table is one
group.  Measuring the input itself would run its whole plan an extra time, so
callers pass a ``bound``: a cheap frame with the same key columns -- usually
the scanned table with the key expressions and filters only -- whose groups are
at least as large, or an already measured size.  An over-estimate can only
choose the split, which is correct for any input.

Supported aggregates: ``sum``, ``max`` (any orderable type, including
structs -- the max of ``struct(order, value)`` is the last value) and
``collect`` (the non-null values in order, as an array).  With ``inclusive=False`` a
row sees only strictly earlier rows.  Rows must be unique in (keys, order).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.session import materialize, shuffle_partitions

_V, _PID, _LOCAL, _TOT, _CARRY = "_pv", "_pid", "_plocal", "_ptot", "_pcarry"

# Largest key group, in rows, handled by one window task without splitting;
# the session setting below overrides it.
MAX_GROUP_ROWS = 2_000_000
MAX_GROUP_ROWS_CONF = "keyflow.running.maxGroupRows"

# Hash buckets for a bound on group sizes that shuffles little.
SIZE_BUCKETS = 4096


def _agg(how: str, col: Column) -> Column:
    if how == "sum":
        return F.sum(col)
    if how == "max":
        return F.max(col)
    if how == "collect":
        return F.collect_list(col)
    raise ValueError(f"unknown aggregate {how!r}")


def _null_safe_match(keys: list[str], left: str, right: str) -> Column:
    conds = [F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}")) for k in keys]
    return reduce(lambda a, b: a & b, conds, F.lit(True))


def largest_group(df: DataFrame, keys: list[str], buckets: int | None = None) -> int:
    """Row count of the largest group of ``keys`` (the whole table with no keys).

    The per-group counts are combined map-side, so only one row per group and
    task is shuffled.  With ``buckets``, groups whose hashes share one of that
    many buckets are counted as one: an upper bound, for one row per bucket and
    task however many groups there are.
    """
    if not keys:
        return df.count()
    by = [F.pmod(F.xxhash64(*keys), F.lit(buckets)).alias("_bucket")] if buckets else keys
    row = df.groupBy(*by).count().agg(F.max("count")).first()
    return int(row[0] or 0)


def group_bound(bound: DataFrame | int | None, df: DataFrame, keys: list[str]) -> int:
    """An upper bound on the largest group of ``df``: given, measured on ``bound``, or on ``df``."""
    if isinstance(bound, int):
        return bound
    return largest_group(bound if bound is not None else df, keys)


def _plain(df: DataFrame, keys: list[str], order: list[str], value: Column, how: str, out: str,
           inclusive: bool) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order) if keys else Window.orderBy(*order)
    w = w.rowsBetween(Window.unboundedPreceding, Window.currentRow if inclusive else -1)
    agg = _agg(how, value).over(w)
    if how == "sum":
        agg = F.coalesce(agg, F.lit(0))
    return df.withColumn(out, agg)


def running_aggregate(df: DataFrame, keys: list[str], order: list[str], value: Column,
                      how: str, out: str, inclusive: bool = True,
                      partitions: int | None = None,
                      max_group_rows: int | None = None,
                      bound: DataFrame | int | None = None) -> DataFrame:
    """Add column ``out``: the aggregate of ``value`` over the key's rows up to this one.

    ``order`` lists column names sorted ascending; (keys, order) must be
    unique.  ``sum`` gives 0 and ``collect`` an empty array where no row
    precedes; ``max`` gives null there.  ``bound`` bounds the largest group
    (see the module notes); without it ``df`` itself is measured.
    """
    if max_group_rows is None:
        max_group_rows = int(df.sparkSession.conf.get(MAX_GROUP_ROWS_CONF, str(MAX_GROUP_ROWS)))
    limit = max_group_rows
    if group_bound(bound, df, keys) <= limit:
        return _plain(df, keys, order, value, how, out, inclusive)
    return split_running_aggregate(df, keys, order, value, how, out, inclusive, partitions)


def split_running_aggregate(df: DataFrame, keys: list[str], order: list[str], value: Column,
                            how: str, out: str, inclusive: bool = True,
                            partitions: int | None = None) -> DataFrame:
    """:func:`running_aggregate` with every key split over range partitions."""
    spark = df.sparkSession
    n = partitions or shuffle_partitions(spark)
    base_cols = df.columns
    # The range bounds are sampled; pin each row's range id once so that every
    # branch below agrees on it.
    ranged = materialize(df.withColumn(_V, value)
                           .repartitionByRange(n, *[F.col(c) for c in keys + order])
                           .withColumn(_PID, F.spark_partition_id()))

    frame_end = Window.currentRow if inclusive else -1
    local_w = (Window.partitionBy(_PID, *keys).orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, frame_end))
    # Lists are joined by range below; dealing rows by range alone lets window and join share one shuffle.
    dealt = ranged.repartition(n, _PID) if how == "collect" else ranged
    with_local = dealt.withColumn(_LOCAL, _agg(how, F.col(_V)).over(local_w))

    # Totals of each range's boundary keys, then carries from earlier ranges.
    if keys:
        key_struct = F.struct(*[F.col(k) for k in keys])
        edges = ranged.groupBy(_PID).agg(F.min(key_struct).alias("_first"),
                                         F.max(key_struct).alias("_last"))
        edge_rows = (ranged.join(F.broadcast(edges), _PID)
                     .where(key_struct.eqNullSafe(F.col("_first"))
                            | key_struct.eqNullSafe(F.col("_last"))))
    else:
        edge_rows = ranged
    if how == "collect":
        ordered = F.array_sort(F.collect_list(F.struct(*[F.col(c) for c in order], F.col(_V).alias("_x"))))
        tot = F.filter(F.transform(ordered, lambda e: e["_x"]), lambda x: x.isNotNull())
    else:
        tot = _agg(how, F.col(_V))
    totals = edge_rows.groupBy(_PID, *keys).agg(tot.alias(_TOT))
    carry_w = (Window.partitionBy(*keys).orderBy(_PID)
               .rowsBetween(Window.unboundedPreceding, -1))
    if how == "collect":
        carry = F.flatten(F.collect_list(F.col(_TOT)).over(carry_w))
        carries = totals.withColumn(_CARRY, carry).where(F.size(_CARRY) > 0)
    else:
        carries = totals.withColumn(_CARRY, _agg(how, F.col(_TOT)).over(carry_w)) \
                        .where(F.col(_CARRY).isNotNull())
    carries = carries.select(_PID, *keys, _CARRY)

    # Only the first key of a range has a carry, so each range matches one row at most.
    carries = carries.hint("merge") if how == "collect" else F.broadcast(carries)
    joined = with_local.alias("l").join(carries.alias("c"), F.col(f"l.{_PID}") == F.col(f"c.{_PID}"), "left")
    local = F.col(f"l.{_LOCAL}")
    carry = F.when(F.col(f"c.{_PID}").isNotNull() & _null_safe_match(keys, "l", "c"), F.col(f"c.{_CARRY}"))
    if how == "sum":
        combined = F.coalesce(carry, F.lit(0)) + F.coalesce(local, F.lit(0))
    elif how == "max":
        combined = F.greatest(carry, local)
    else:
        combined = F.when(carry.isNull(), local).otherwise(F.concat(carry, local))
    return joined.select(*[F.col(f"l.{c}") for c in base_cols], combined.alias(out))
