"""Database tables read once over JDBC, with the filter and projection pushed down."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_chosen(spark: SparkSession, url: str, table: str, id_column: str, ids: list[str],
                columns: list[str], properties: dict[str, str] | None = None,
                fetch_size: int = 1000, partition_column: str | None = None,
                lower_bound=None, upper_bound=None, num_partitions: int | None = None) -> DataFrame:
    """Rows of ``table`` whose ``id_column`` is in ``ids``; only ``columns`` are read.

    The ``IN`` list and the projection reach the database through Spark's
    JDBC pushdown, so the database sends only the chosen rows and columns.
    A large table can be read over ``num_partitions`` connections, each
    taking one stride of the numeric, date or timestamp ``partition_column``
    between ``lower_bound`` and ``upper_bound`` (rows outside the bounds go
    to the first and last strides, so none is lost).
    """
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("fetchsize", str(fetch_size)))
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions or 1)))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    df = reader.load()
    return df.where(F.col(id_column).isin(list(ids))).select(*columns)
