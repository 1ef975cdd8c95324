"""Collapsing repeated deliveries and expanding them back."""

from __future__ import annotations

from pyspark.sql import functions as F

from keyflow.operators.copies import COPIES, COPY_INDEX, collapse_copies, expand_copies, most_copies


def _rows(spark):
    # Record 1 once, record 2 three times, record 3 ten times, and a record with a null field twice.
    data = [(1, "a")] + [(2, "b")] * 3 + [(3, None)] * 10 + [(4, None)] * 2
    return spark.createDataFrame(data, "seq long, v string")


def test_collapse_counts_whole_row_copies(spark):
    got = {(r.seq, r.v, r[COPIES]) for r in collapse_copies(_rows(spark), ["seq"]).collect()}
    assert got == {(1, "a", 1), (2, "b", 3), (3, None, 10), (4, None, 2)}


def test_most_copies(spark):
    assert most_copies(_rows(spark), ["seq"]) == 10


def _expanded(df):
    return sorted((r.seq, r[COPY_INDEX]) for r in df.collect())


def test_expand_spreads_big_records_and_keeps_every_copy(spark):
    recs = collapse_copies(_rows(spark), ["seq"])
    expected = sorted([(1, 0)] + [(2, i) for i in range(3)] + [(3, i) for i in range(10)] + [(4, 0), (4, 1)])
    # Chunks of 4 put record 3 (ten copies) through the spreading branch.
    assert _expanded(expand_copies(recs, chunk=4)) == expected
    # Told that no record exceeds the chunk, one pass expands all in place.
    in_place = expand_copies(recs, chunk=16, most=most_copies(_rows(spark), ["seq"]))
    assert _expanded(in_place) == expected
    assert "Union" not in in_place._jdf.queryExecution().optimizedPlan().toString()
    # A bound over the chunk keeps the spreading branch.
    assert _expanded(expand_copies(recs, chunk=4, most=10)) == expected
    assert expand_copies(recs, chunk=4).where(F.col(COPY_INDEX) >= 4).count() == 6


def test_copies_bound_uses_a_small_group_size_or_counts(spark):
    from keyflow.operators.copies import copies_bound
    rows = _rows(spark)
    # A measured group size within the chunk already bounds the copies.
    assert copies_bound(rows, ["seq"], group_rows=12, chunk=16) == 12
    # A larger one does not; the copies are counted on the key.
    assert copies_bound(rows, ["seq"], group_rows=5000, chunk=16) == 10
    assert copies_bound(rows, ["seq"]) == 10
