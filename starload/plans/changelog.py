"""Change-log jobs: capture inserts, encode envelopes, volume report and replay into contents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators import changes
from starload.plans.extraction import publish_records
from starload.session import materialize, work_root
from starload.sources.tables import read_table
from starload.warehouse import Warehouse

STATE = "source_table_state"


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "change_events")


def capture_insert_changes(spark: SparkSession, folder: str) -> DataFrame:
    """One flat row per inserted row of the change log's insert events."""
    return changes.capture_inserts(_log(spark, folder))


def encode_change_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """The change envelope record of each inserted row, published under partition key default."""
    envelopes = materialize(changes.change_envelopes(_log(spark, folder)), "envelopes")
    publish_records(envelopes.select("partition_key", F.col("envelope").alias("record")),
                    f"{work_root(spark, 'encode_change_envelopes')}/records")
    return envelopes


def change_volume_by_table(spark: SparkSession, folder: str) -> DataFrame:
    """Change events and changed rows per source table, event type and day."""
    return changes.change_volume(_log(spark, folder))


def apply_changes(changes_df: DataFrame, wh: Warehouse) -> DataFrame:
    """Replay the log into the contents of each source table and write them as a table.

    The state table is rewritten whole from the log, so a rerun over the same log writes the
    same state.
    """
    wh.replace(changes.replay(changes_df), STATE)
    return wh.spark.read.parquet(wh.path(STATE))


def apply_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Replay inserts, updates and deletes in log order into each source table's contents."""
    wh = Warehouse(spark, work_root(spark, "apply_change_log"))
    return apply_changes(_log(spark, folder), wh)


# --- reference SQL (DuckDB dialect) --------------------------------------------------------------

CAPTURE_INSERT_CHANGES_SQL = r"""
SELECT log_pos, CAST(i - 1 AS INTEGER) AS row_index, schema_name, table_name,
  rows[i]."values"."DATETIME" AS datetime, rows[i]."values"."VIDEOTITLE" AS videotitle,
  rows[i]."values"."EVENTS" AS events, rows[i]."values"."CREATE_TIME" AS create_time
FROM change_events, range(1, len(rows) + 1) AS r(i)
WHERE event_type = 'WriteRowsEvent'"""

CHANGE_VOLUME_BY_TABLE_SQL = r"""
SELECT table_name, event_type, CAST(event_time AS DATE) AS day, count(*) AS events,
  sum(len(rows))::BIGINT AS changed_rows
FROM change_events GROUP BY ALL"""

ENCODE_CHANGE_ENVELOPES_SQL = r"""
SELECT log_pos, CAST(i - 1 AS INTEGER) AS row_index, 'default' AS partition_key,
  CAST(json_object('schema', schema_name, 'table', table_name, 'type', event_type,
    'row', json_object('values', json_object(
      'DATETIME', rows[i]."values"."DATETIME", 'VIDEOTITLE', rows[i]."values"."VIDEOTITLE",
      'EVENTS', rows[i]."values"."EVENTS",
      'CREATE_TIME', strftime(rows[i]."values"."CREATE_TIME", '%Y-%m-%d %H:%M:%S')))) AS VARCHAR)
    AS envelope
FROM change_events, range(1, len(rows) + 1) AS r(i)
WHERE event_type = 'WriteRowsEvent'"""
