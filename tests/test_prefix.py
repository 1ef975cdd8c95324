"""The split running aggregate equals a plain window, however keys are spread over ranges."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from keyflow.operators.prefix import running_aggregate, split_running_aggregate


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(7)
    rows = []
    for i in range(2500):
        r = rng.random()
        key = None if r < 0.02 else ("hot" if r < 0.55 else f"k{rng.randint(0, 60)}")
        rows.append((key, i, rng.randint(0, 500)))
    return spark.createDataFrame(rows, "k string, o long, v long")


@pytest.mark.parametrize("how", ["sum", "max", "collect"])
@pytest.mark.parametrize("inclusive", [True, False])
@pytest.mark.parametrize("partitions", [1, 5, 13])
def test_split_equals_window(spark, skewed, how, inclusive, partitions):
    value = F.struct("o", "v") if how == "max" else F.col("v")
    got = split_running_aggregate(skewed, ["k"], ["o"], value, how, "r", inclusive, partitions)
    w = Window.partitionBy("k").orderBy("o").rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    agg = {"sum": F.coalesce(F.sum(value).over(w), F.lit(0)), "max": F.max(value).over(w),
           "collect": F.collect_list(value).over(w)}[how]
    expected = skewed.withColumn("r", agg)
    assert sorted(map(str, got.collect())) == sorted(map(str, expected.collect()))


def test_global_order_split(spark, skewed):
    got = split_running_aggregate(skewed, [], ["o"], F.col("v"), "max", "r", False, 9)
    w = Window.orderBy("o").rowsBetween(Window.unboundedPreceding, -1)
    assert sorted(map(str, got.collect())) == sorted(map(str, skewed.withColumn("r", F.max("v").over(w)).collect()))


def test_size_check_chooses_split(spark, skewed):
    forced = running_aggregate(skewed, ["k"], ["o"], F.col("v"), "sum", "r", max_group_rows=10, partitions=6)
    plain = running_aggregate(skewed, ["k"], ["o"], F.col("v"), "sum", "r")
    assert sorted(map(str, forced.collect())) == sorted(map(str, plain.collect()))


def _reads_pinned_ranges(df) -> bool:
    return any("/keyflow-" in f for f in df.inputFiles())


def test_bound_decides_the_path(spark, skewed):
    plain = running_aggregate(skewed, ["k"], ["o"], F.col("v"), "sum", "r")
    # A bound over the limit, given as a size or as a frame with larger groups, takes the split path.
    over = running_aggregate(skewed, ["k"], ["o"], F.col("v"), "sum", "r", max_group_rows=2000,
                             bound=10_000, partitions=6)
    doubled = skewed.select("k").unionAll(skewed.select("k")).unionAll(skewed.select("k"))
    via_frame = running_aggregate(skewed, ["k"], ["o"], F.col("v"), "sum", "r", max_group_rows=2000,
                                  bound=doubled, partitions=6)
    under = running_aggregate(skewed, ["k"], ["o"], F.col("v"), "sum", "r", max_group_rows=2000,
                              bound=skewed.select("k"))
    assert not _reads_pinned_ranges(plain) and not _reads_pinned_ranges(under)
    assert _reads_pinned_ranges(over) and _reads_pinned_ranges(via_frame)
    expected = sorted(map(str, plain.collect()))
    for df in (over, via_frame, under):
        assert sorted(map(str, df.collect())) == expected


def test_lists_are_not_broadcast(spark, skewed, capfd):
    """A carried list grows with its key: it is joined by range, on the shuffle that the window needs anyway."""
    split_running_aggregate(skewed, ["k"], ["o"], F.col("v"), "collect", "r", partitions=6).explain()
    plan = capfd.readouterr().out
    join = plan[plan.index("SortMergeJoin"):]
    assert "LeftOuter" in join.splitlines()[0]
    # What is left to broadcast is the first and last key of each range.
    assert plan.count("BroadcastExchange") == 1
