"""Reading the input tables of a data folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starload import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``folder`` (one Parquet file or folder per table).

    Known tables are read with their declared schema, so a column that is missing or retyped fails
    loudly instead of being inferred. Parquet keeps column pruning and filter pushdown.
    """
    reader = spark.read
    schema = schemas.INPUTS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))
