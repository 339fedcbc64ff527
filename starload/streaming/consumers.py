"""Jobs that follow a warehouse table, each from where it last stopped.

A consumer's stream checkpoint is its position in the table. The files that it has read are also
recorded, after its writes succeed, so that its unread rows can be listed without moving it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from starload.warehouse import Warehouse, with_load_id

CONSUMED = "consumed_files"
_CONSUMED_SCHEMA = T.StructType([
    T.StructField("consumer", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("file", T.StringType()),
])
# Name of the file that holds a row; Spark gives every file it writes a name of its own.
_FILE = "_file"


def load_id_of(df: DataFrame, batch_id: int) -> str:
    """Load id of a micro-batch: the query id (kept in the checkpoint) and the batch number."""
    query = df.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId") or "query"
    return f"{query}-{batch_id:08d}"


def table_changes(spark: SparkSession, wh: Warehouse, table: str, schema: T.StructType,
                  max_files: int | None = None) -> DataFrame:
    """Rows appended to a warehouse table, as a stream, with ``load_id`` last.

    The schema is declared, so the stream can start on an empty table and still see the partitions
    written later. Tables followed this way are only ever appended to.
    """
    reader = spark.readStream.schema(with_load_id(schema))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(wh.path(table))


def follow(wh: Warehouse, table: str, schema: T.StructType, consumer: str,
           handler: Callable[[DataFrame, str], None], checkpoint: str, trigger: dict,
           max_files: int | None = None) -> StreamingQuery:
    """Call ``handler(rows, load_id)`` for each batch of rows that ``consumer`` has not read.

    It is not called when there are none. A batch that stopped half way comes again under the same
    load id.
    """
    wh.create(table, schema)
    changes = table_changes(wh.spark, wh, table, schema, max_files).select(
        "*", F.col("_metadata.file_name").alias(_FILE))

    def each_batch(df: DataFrame, batch_id: int) -> None:
        if df.isEmpty():
            return
        load_id = load_id_of(df, batch_id)
        handler(df.drop("load_id", _FILE), load_id)
        read = df.select(F.lit(consumer).alias("consumer"), F.lit(table).alias("table_name"),
                         F.col(_FILE).alias("file")).distinct()
        wh.write_partition(read, CONSUMED, load_id)

    return (changes.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
            .trigger(**trigger).start())


def unread(wh: Warehouse, table: str, schema: T.StructType, consumer: str) -> DataFrame:
    """Rows of ``table`` that ``consumer`` has not read yet; looking consumes nothing."""
    read = wh.read(CONSUMED, _CONSUMED_SCHEMA).where(
        (F.col("consumer") == consumer) & (F.col("table_name") == table))
    wh.create(table, schema)
    rows = wh.read_appended(table, schema).select("*", F.col("_metadata.file_name").alias(_FILE))
    return rows.join(read.select(F.col("file").alias(_FILE)), _FILE, "left_anti").drop(_FILE)
