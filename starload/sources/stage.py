"""Stage folders: list staged files and read each whole file as one row.

Feeds in production land as files in a stage folder rather than as a table. ``read_stage`` gives
them the same shape as the staged-file tables (``file_name, arrived_at, body``) so every feed job
runs on either. Gzip-compressed files are decompressed by their ``.gz`` suffix. A whole file is
one row, which is how a file with quoted line breaks must be read anyway; parallelism comes
from the number of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def list_stage(spark: SparkSession, path: str, pattern: str | None = None) -> DataFrame:
    """File manifest of a stage folder: ``path, bytes, modified_at`` (contents are not read)."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    files = reader.load(path)
    return files.select("path", F.col("length").alias("bytes"),
                        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"))


def read_stage(spark: SparkSession, path: str, pattern: str | None = None) -> DataFrame:
    """Each staged file as one row: ``file_name, arrived_at, body`` (text, UTF-8)."""
    reader = spark.read.option("recursiveFileLookup", "true")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    texts = reader.text(path, wholetext=True)
    return texts.select(F.col("_metadata.file_path").alias("file_name"),
                        F.col("_metadata.file_modification_time").cast("timestamp_ntz")
                        .alias("arrived_at"),
                        F.col("value").alias("body"))
