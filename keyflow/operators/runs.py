"""Unbroken runs: consecutive rows of a key that belong together.

Both steps are running aggregates that split hot keys, and what follows is an
ordinary aggregate over ``run``, so no key's rows have to meet in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.operators.prefix import group_bound, running_aggregate


def with_previous(df: DataFrame, keys: list[str], order: list[str], values: list[str], out: str = "previous",
                  bound: DataFrame | int | None = None) -> DataFrame:
    """Add the ``order`` and ``values`` columns of the key's row before this one as a struct; null for the first.

    Rows must be unique in ``keys`` and ``order``, and ``order`` columns not null.
    """
    return running_aggregate(df, keys, order, F.struct(*order, *values), "max", out, inclusive=False, bound=bound)


def label_runs(df: DataFrame, keys: list[str], order: list[str], values: list[str], continues: Column,
               bound: DataFrame | int | None = None) -> DataFrame:
    """Add ``previous`` (see :func:`with_previous`) and ``run``, the ``order`` columns of the first row of this row's run.

    ``continues`` says, from a row and its ``previous``, whether the row belongs to the run before it;
    null counts as no.
    """
    bound = group_bound(bound, df, keys)
    told = with_previous(df, keys, order, values, bound=bound)
    first = F.when(~F.coalesce(continues, F.lit(False)), F.struct(*order))
    return running_aggregate(told, keys, order, first, "max", "run", bound=bound)
