"""Extraction from the operational database over JDBC.

``read_snapshot`` reads a whole table in parallel: Spark splits the partition column's range into
``num_partitions`` strides, one query per executor task. For rows after a cursor, pass the frame to
``operators.extract.rows_after``: Spark pushes its filter into each query's WHERE clause. A JDBC frame
is queried again by every action; callers materialise it once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_snapshot(spark: SparkSession, url: str, table: str, *, partition_column: str | None = None,
                  lower_bound=None, upper_bound=None, num_partitions: int | None = None,
                  properties: dict | None = None) -> DataFrame:
    """Read a whole table; with a partition column and bounds, in ``num_partitions`` slices."""
    # Insert times have no zone in the database, and cursors compare them as they are.
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("preferTimestampNTZ", "true"))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions or 1)))
    return reader.load()
