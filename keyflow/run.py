"""Run one named job over a folder of tables and write its result.

    spark-submit --py-files keyflow.zip keyflow/run.py hot_words /data/tables /out/hot_words

The job is any ``(spark, folder) -> DataFrame`` function of the ``keyflow.plans``
modules (or a batch form of a stream job), found by name.  The result is written to a new path (Parquet by
default); an existing path is never written over.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

JOB_MODULES = ["keyflow.plans.activities", "keyflow.plans.checkins", "keyflow.plans.edits",
               "keyflow.plans.lines", "keyflow.plans.monitoring", "keyflow.plans.screening",
               "keyflow.plans.words", "keyflow.streaming.jobs"]


def find_job(name: str) -> Callable[[SparkSession, str], DataFrame]:
    """The plan function called ``name`` that takes ``(spark, folder)``."""
    for module_name in JOB_MODULES:
        module = importlib.import_module(module_name)
        job = getattr(module, name, None)
        if callable(job) and list(inspect.signature(job).parameters)[:2] == ["spark", "folder"]:
            return job
    raise KeyError(f"no job named {name!r}")


def run(spark: SparkSession, name: str, folder: str, out: str, fmt: str = "parquet") -> None:
    """Run job ``name`` over ``folder`` and write the result to the new path ``out``."""
    find_job(name)(spark, folder).write.mode("errorifexists").format(fmt).save(out)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run a keyflow job over a folder of tables.")
    parser.add_argument("job", help="job name, e.g. hot_words")
    parser.add_argument("folder", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("out", help="new output path")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    args = parser.parse_args(argv)
    from keyflow.session import build_session
    spark = build_session(app_name=f"keyflow-{args.job}")
    run(spark, args.job, args.folder, args.out, args.format)


if __name__ == "__main__":
    main()
