"""Per-key running values in arrival order: counts, capped and evicting counts, histories.

All are built on :func:`~keyflow.operators.prefix.running_aggregate`, so a
key holding a large share of the rows is spread over many tasks.  Inputs are
records with a ``copies`` count (see :mod:`keyflow.operators.copies`): a
record's copies take consecutive places in the order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.operators.copies import COPIES, COPY_INDEX, expand_copies
from keyflow.operators.prefix import running_aggregate


def running_position(records: DataFrame, keys: list[str], order: list[str],
                     out: str = "position", weight: Column | None = None,
                     bound: DataFrame | int | None = None, most: int | None = None) -> DataFrame:
    """One row per copy with its 1-based place among the key's rows in ``order``.

    ``weight`` (default: the copy count) is what each record adds to the
    places before later records.  ``bound`` bounds the largest key group
    (see :func:`running_aggregate`) and ``most`` the copies of any record
    (see :func:`~keyflow.operators.copies.expand_copies`).
    """
    weight = weight if weight is not None else F.col(COPIES)
    before = running_aggregate(records, keys, order, weight, "sum", "_before", inclusive=False, bound=bound)
    return (expand_copies(before, most=most)
            .withColumn(out, F.col("_before") + F.col(COPY_INDEX) + 1)
            .drop("_before"))


def capped_count(position: Column, cap: int = 10) -> Column:
    """Size of a buffer trimmed to ``cap`` rows after each firing: 1..cap, then cap + 1."""
    return F.least(position, F.lit(cap + 1))


def evicting_count(records: DataFrame, keys: list[str], order: list[str], evicted: Column,
                   out: str = "running_count", bound: DataFrame | int | None = None,
                   most: int | None = None) -> DataFrame:
    """Running count in which rows matching ``evicted`` count once, then leave the buffer.

    Each row's value is 1 + the number of earlier rows of its key that stay.
    """
    stays = F.when(F.coalesce(evicted, F.lit(False)), F.lit(0)).otherwise(F.lit(1))
    kept_before = running_aggregate(records.withColumn("_stays", stays), keys, order,
                                    F.col(COPIES) * F.col("_stays"), "sum", "_kept", inclusive=False,
                                    bound=bound)
    return (expand_copies(kept_before, most=most)
            .withColumn(out, (1 + F.col("_kept") + F.col(COPY_INDEX) * F.col("_stays")).cast("long"))
            .drop("_kept", "_stays"))
