"""Key sets: a ``(key, value)`` table standing in for a key-value hash.

Updates never modify a snapshot in place: an upsert produces a new snapshot
(old keys not updated, plus the new keys with their value), written to a new
folder, so readers of the old snapshot are undisturbed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def as_watchlist(keyset: DataFrame) -> DataFrame:
    """The key set's field names as watchlist entries with no name."""
    return keyset.select(F.col("key").alias("entity_id"), F.lit(None).cast("string").alias("name"))


def upsert(keyset: DataFrame, new_keys: DataFrame, value: str = "1", key_col: str = "key") -> DataFrame:
    """New snapshot: ``new_keys`` with ``value``, overwriting; other old keys unchanged."""
    fresh = (new_keys.select(F.col(key_col).alias("key")).where(F.col("key").isNotNull()).distinct()
             .withColumn("value", F.lit(value)))
    kept = keyset.join(fresh.select("key"), "key", "left_anti").select("key", "value")
    return kept.unionByName(fresh)


def write_snapshot(snapshot: DataFrame, path: str) -> str:
    """Write a snapshot to a new folder; fails rather than overwrite an existing one."""
    snapshot.write.mode("errorifexists").parquet(path)
    return path


def _versions(spark: SparkSession, root: str) -> tuple[list[int], list[int]]:
    """All versions under ``root``, and those whose write has ended."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(path(root)):
        return [], []
    names = [f.getPath().getName() for f in files.listStatus(path(root))]
    found = sorted(int(name.removeprefix("version=")) for name in names if name.startswith("version="))
    return found, [v for v in found if files.exists(path(f"{root}/version={v}/_SUCCESS"))]


def publish_snapshot(snapshot: DataFrame, root: str) -> int:
    """Write the next version of a key set under ``root``; readers go on with the one before until it is complete."""
    found, _ = _versions(snapshot.sparkSession, root)
    version = found[-1] + 1 if found else 1
    write_snapshot(snapshot, f"{root}/version={version}")
    return version


def newest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The newest complete version of the key set under ``root``; empty if there is none yet."""
    complete = _versions(spark, root)[1]
    schema = "key string, value string"
    return spark.read.schema(schema).parquet(f"{root}/version={complete[-1]}") if complete else spark.createDataFrame([], schema)
