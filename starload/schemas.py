"""Declared schemas of the inputs and of the warehouse tables.

Inputs are read with these schemas, never inferred. Column names are lower case; JSON keys keep
their upper-case names on the wire. Text columns that the warehouse limits in length carry that
limit in ``RAW_LIMITS`` and are checked explicitly, because Parquet does not enforce it.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Operational columns as the change log nests them.
CHANGE_ROW = T.StructType([
    T.StructField("DATETIME", T.StringType()),
    T.StructField("VIDEOTITLE", T.StringType()),
    T.StructField("EVENTS", T.StringType()),
    T.StructField("CREATE_TIME", T.TimestampNTZType()),
])

VIDEO_INIT = T.StructType([
    T.StructField("datetime", T.StringType()),
    T.StructField("videotitle", T.StringType()),
    T.StructField("events", T.StringType()),
    T.StructField("create_time", T.TimestampNTZType(), False),
])

STAGED_FILES = T.StructType([
    T.StructField("file_name", T.StringType(), False),
    T.StructField("arrived_at", T.TimestampNTZType(), False),
    T.StructField("body", T.StringType(), False),
])

CHANGE_EVENTS = T.StructType([
    T.StructField("log_pos", T.LongType(), False),
    T.StructField("event_time", T.TimestampNTZType(), False),
    T.StructField("schema_name", T.StringType(), False),
    T.StructField("table_name", T.StringType(), False),
    T.StructField("event_type", T.StringType(), False),
    T.StructField("rows", T.ArrayType(T.StructType([
        T.StructField("values", CHANGE_ROW),
        T.StructField("before_values", CHANGE_ROW),
        T.StructField("after_values", CHANGE_ROW),
    ])), False),
])

RECORD_BATCHES = T.StructType([
    T.StructField("batch_id", T.LongType(), False),
    T.StructField("arrived_at", T.TimestampNTZType(), False),
    T.StructField("records", T.ArrayType(T.StructType([
        T.StructField("partition_key", T.StringType()),
        T.StructField("sequence_number", T.StringType()),
        T.StructField("approximate_arrival", T.TimestampNTZType()),
        T.StructField("data", T.StringType()),
    ])), False),
])

LOG_BATCHES = T.StructType([
    T.StructField("batch_id", T.LongType(), False),
    T.StructField("received_at", T.TimestampNTZType(), False),
    T.StructField("log_group", T.StringType(), False),
    T.StructField("data", T.StringType(), False),
])

CURSOR_LOG = T.StructType([
    T.StructField("version", T.LongType(), False),
    T.StructField("name", T.StringType(), False),
    T.StructField("value", T.StringType(), False),
    T.StructField("saved_at", T.TimestampNTZType(), False),
])

INPUTS = {
    "video_init": VIDEO_INIT,
    "csv_files": STAGED_FILES,
    "json_files": STAGED_FILES,
    "change_events": CHANGE_EVENTS,
    "record_batches": RECORD_BATCHES,
    "log_batches": LOG_BATCHES,
    "cursor_log": CURSOR_LOG,
}

# The raw video table: three text columns with warehouse length limits (characters).
RAW_LIMITS = {"datetime": 30, "videotitle": 200, "events": 150}

VIDEO_RAW = T.StructType([
    T.StructField("datetime", T.StringType()),
    T.StructField("videotitle", T.StringType()),
    T.StructField("events", T.StringType()),
])

# Washed video starts (the per-batch staging table of the star load).
VIDEO_START = T.StructType([
    T.StructField("datetime", T.TimestampNTZType(), False),
    T.StructField("platform", T.StringType(), False),
    T.StructField("site", T.StringType(), False),
    T.StructField("video", T.StringType(), False),
])

# The four dimensions: natural key column and surrogate key column.
DIMENSIONS = {
    "datetime": ("minute_key", "datetime_skey"),
    "platform": ("platform", "platform_skey"),
    "site": ("site", "site_skey"),
    "video": ("video", "video_skey"),
}

FACT = T.StructType([
    T.StructField("datetime_skey", T.LongType(), False),
    T.StructField("platform_skey", T.LongType(), False),
    T.StructField("site_skey", T.LongType(), False),
    T.StructField("video_skey", T.LongType(), False),
    T.StructField("insert_dt", T.TimestampNTZType(), False),
])


# Inserted rows captured from the change log, one per element of an insert event.
CAPTURED_INSERTS = T.StructType([
    T.StructField("log_pos", T.LongType()),
    T.StructField("row_index", T.IntegerType()),
    T.StructField("schema_name", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("datetime", T.StringType()),
    T.StructField("videotitle", T.StringType()),
    T.StructField("events", T.StringType()),
    T.StructField("create_time", T.TimestampNTZType()),
])

# One notification per log delivery with an error event.
ALERTS = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("error_events", T.LongType()),
    T.StructField("first_error_pos", T.IntegerType()),
    T.StructField("notification", T.StringType()),
    T.StructField("status_code", T.IntegerType()),
])
