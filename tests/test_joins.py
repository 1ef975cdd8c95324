"""Key screening is a semi join that the planner is free to carry out."""

from __future__ import annotations

from pyspark.sql import functions as F

from keyflow.operators.joins import keep_keys


def test_keep_keys_is_a_semi_join(spark):
    facts = spark.createDataFrame([("a", 1), ("b", 2), (None, 3), ("a", 4)], "k string, v int")
    keys = spark.createDataFrame([("a",), ("a",), (None,), ("c",)], "key string")
    got = sorted(r.v for r in keep_keys(facts, F.col("k"), keys).collect())
    assert got == [1, 4]
