"""The command-line runner finds jobs by name and writes to new paths only."""

from __future__ import annotations

import os
import tempfile

import pytest

from keyflow.plans import words
from keyflow.run import find_job, run
from tests.conftest import assert_same_rows, data_dir


def test_find_job_by_name():
    assert find_job("hot_words") is words.hot_words
    with pytest.raises(KeyError):
        find_job("trending_words")  # a helper taking a DataFrame, not (spark, folder)


def test_run_writes_the_result_once(spark):
    folder = os.path.join(data_dir(), "sf0.001")
    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "hot_words")
    run(spark, "hot_words", folder, out)
    assert_same_rows(spark.read.parquet(out).toPandas(), words.hot_words(spark, folder).toPandas())
    with pytest.raises(Exception):
        run(spark, "hot_words", folder, out)
