"""Session helpers: a sensible local session and the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "keyflow",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Build (or fetch) a session with the settings the library assumes.

    Times are interpreted in UTC, adaptive execution is on (partition
    coalescing and skew-join splitting), and the web UI is off.  On a cluster
    pass ``master=None`` and let ``spark-submit`` decide.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming state write there; a
    machine-local temporary folder would not survive the loss of an executor.
    In local mode, when the session names none, a ``_checkpoints`` folder under
    the warehouse directory is registered and used; elsewhere that is an error.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if not path:
            if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            warehouse = spark.conf.get("spark.sql.warehouse.dir")
            path = warehouse.rstrip("/") + "/_checkpoints"
        sc.setCheckpointDir(path)
        path = sc.getCheckpointDir() or path
    return path


def scratch_folder(spark: SparkSession) -> str:
    """A path of its own, not yet made, in the shared checkpoint folder."""
    return checkpoint_dir(spark).rstrip("/") + f"/keyflow-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared checkpoint folder and read it back.

    Used where several branches of a plan must see the very same rows --
    for example partition ids assigned after a sampled range partitioning --
    and to cut long lineages.  Survives executor loss, unlike a local
    checkpoint or a cache.  Parquet is compressed and columnar, so a branch
    that needs a few columns reads only those; each call writes a table of
    its own, named by a fresh id.
    """
    spark = df.sparkSession
    path = scratch_folder(spark)
    df.write.parquet(path)
    return spark.read.parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle parallelism, used to size range partitionings."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
