"""Stream readers and idempotent sinks.

Files added to a folder are read as a stream (``maxFilesPerTrigger`` bounds
a micro-batch).  Sinks written from ``foreachBatch`` write a folder named
after the batch id, and nothing is ever deleted: a batch replayed after a
failure is skipped when an earlier attempt committed it (its folder holds
Spark's ``_SUCCESS`` marker), since the checkpointed offsets give the replay
the very same rows; an attempt that failed before committing left only
Spark's hidden temporary files, which readers skip, and the replay writes the
batch.  With the checkpointed offsets this makes the output exactly once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_folder(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = 1,
                fmt: str = "parquet") -> DataFrame:
    """A streaming DataFrame over files added to ``path``."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def read_kafka(spark: SparkSession, servers: str, topics: list[str] | None = None,
               pattern: str | None = None, starting: str = "earliest") -> DataFrame:
    """A Kafka topic stream with the log schema (needs the Kafka connector on the classpath)."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("startingOffsets", starting))
    reader = reader.option("subscribePattern", pattern) if pattern else reader.option("subscribe", ",".join(topics or []))
    return reader.load()


def batch_path(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch_id={batch_id}")


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a write to ``path`` completed: Spark left its ``_SUCCESS`` marker there."""
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(path.rstrip("/") + "/_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)


def write_batch(df: DataFrame, root: str, batch_id: int, fmt: str = "parquet",
                partition_by: list[str] | None = None) -> None:
    """Write one micro-batch's rows to its own folder, once; a committed batch is not written again."""
    path = batch_path(root, batch_id)
    if is_committed(df.sparkSession, path):
        return
    df.write.mode("append").format(fmt).partitionBy(*partition_by or []).save(path)


def not_yet_written(batch: DataFrame, keys: list[str], roots: list[str], batch_id: int) -> DataFrame:
    """Rows of ``batch`` whose ``keys`` no earlier batch has written under ``roots`` for the same ``day``."""
    spark = batch.sparkSession
    days = [r["day"] for r in batch.select("day").distinct().collect()]
    schema = T.StructType([batch.schema[k] for k in keys] + [
        T.StructField("batch_id", T.LongType()), T.StructField("day", T.DateType())])
    for root in roots if batch_id else []:
        if is_committed(spark, batch_path(root, 0)):
            written = spark.read.schema(schema).parquet(root).where(F.col("day").isin(days) & (F.col("batch_id") < batch_id))
            batch = batch.join(written.select(*keys), keys, "left_anti")
    return batch


def write_kafka(df: DataFrame, servers: str, topic: str) -> None:
    """Publish ``key`` and ``value`` of every row to a topic (needs the Kafka connector on the classpath)."""
    (df.select(F.col("key").cast("binary"), F.col("value").cast("binary")).write.format("kafka")
     .option("kafka.bootstrap.servers", servers).option("topic", topic).save())


def kafka_publisher(servers: str, topic: str):
    """Publish the ``key`` and ``value`` of each batch to a topic; a batch that runs again after a failure is sent again."""
    return lambda rows, batch_id: write_kafka(rows, servers, topic)
