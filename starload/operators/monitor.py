"""Extractor log monitoring: decode log deliveries, find errors, compose alerts and reports.

A delivery's ``data`` is base64 of gzip of a JSON payload whose ``logEvents`` array holds the log
lines. Spark has no gunzip function, so the three decoding steps run as one Python function over
the ``data`` column; everything after it (parsing, exploding, matching) is built-in. A
delivery that fails any step is quarantined and gives no events. Every event position is
inspected, and ``[ERROR]`` is matched literally and case-sensitively.
"""

from __future__ import annotations

import base64
import binascii
import gzip
import json
import zlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload._shipping import ship_by_value
from starload.functions import times

ship_by_value(__name__)

ERROR_MARKER = "[ERROR]"
# Wording of the notification and of the mail's subject.
NOTIFICATION_TEXT = "the lambda video-stream-producer has error."
ALERT_STATUS = 400
MAIL_SUBJECT = "Lambda function alart"

PAYLOAD = T.StructType([
    T.StructField("messageType", T.StringType()),
    T.StructField("owner", T.StringType()),
    T.StructField("logGroup", T.StringType()),
    T.StructField("logStream", T.StringType()),
    T.StructField("logEvents", T.ArrayType(T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("message", T.StringType()),
    ]))),
])


def gunzip_json_object(data: str | None) -> str | None:
    """base64 -> gzip -> UTF-8 -> JSON object text; None if any step fails."""
    if data is None:
        return None
    try:
        text = gzip.decompress(base64.b64decode(data, validate=True)).decode("utf-8")
        parsed = json.loads(text)
    except (binascii.Error, ValueError, OSError, EOFError, zlib.error, RecursionError):
        return None
    return text if isinstance(parsed, dict) else None


# ``gunzip_json_object`` as a column function that gets 100 rows at a time, so that a Python process
# stays small. Spark copies a deterministic function into every filter on its result, and would
# decode each delivery again there in a second process.
decode_payload = F.udf(gunzip_json_object, T.StringType(), useArrow=False).asNondeterministic()


def with_payload(batches: DataFrame) -> DataFrame:
    """Deliveries plus ``payload`` (parsed struct, null when undecodable) and ``decoded``."""
    texts = batches.withColumn("_text", decode_payload(F.col("data")))
    return texts.select(*batches.columns, F.from_json("_text", PAYLOAD).alias("payload"),
                        F.col("_text").isNotNull().alias("decoded"))


def log_events(decoded: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per log event of decoded deliveries.

    Output ``batch_id, pos, message_type, event_id, event_time, message`` plus ``keep``.
    """
    good = decoded.where("decoded")
    exploded = good.select("batch_id", *keep, F.col("payload.messageType").alias("message_type"),
                           F.posexplode_outer("payload.logEvents").alias("pos", "event"))
    return exploded.where(F.col("pos").isNotNull()).select(
        "batch_id", F.col("pos").cast("int").alias("pos"), *keep, "message_type",
        F.col("event.id").alias("event_id"),
        times.epoch_millis_to_ntz(F.col("event.timestamp")).alias("event_time"),
        F.col("event.message").alias("message"))


def error_events(events: DataFrame) -> DataFrame:
    """Events whose message contains ``[ERROR]`` literally (brackets are characters)."""
    return events.where(F.col("message").contains(ERROR_MARKER))


def alerts(errors: DataFrame, position: int | None = None) -> DataFrame:
    """One notification per delivery with an error event.

    ``position`` restricts the check to one event position; by default
    every position counts.
    """
    if position is not None:
        errors = errors.where(F.col("pos") == position)
    notification = F.to_json(F.struct(F.lit(NOTIFICATION_TEXT).alias("default")))
    return (errors.groupBy("batch_id")
            .agg(F.count(F.lit(1)).alias("error_events"), F.min("pos").alias("first_error_pos"))
            .select("batch_id", "error_events", F.col("first_error_pos").cast("int"),
                    notification.alias("notification"),
                    F.lit(ALERT_STATUS).cast("int").alias("status_code")))


def error_signature(message):
    """Message with request ids, ISO timestamps and digit runs masked, for grouping."""
    text = F.regexp_replace(message, r"\A\s+|\s+\z", "")
    text = F.regexp_replace(
        text, r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}",
        "<id>")
    text = F.regexp_replace(text, r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z", "<ts>")
    return F.regexp_replace(text, r"[0-9]+", "#")


REPORT_PREFIX = "REPORT RequestId:"
_DURATION = r"(?<!Billed )Duration: ([0-9]+(?:\.[0-9]+)?) ms"
_MAX_MEMORY = r"Max Memory Used: ([0-9]+) MB"


def run_reports(events: DataFrame) -> DataFrame:
    """Report lines of extractor runs with their duration (ms) and peak memory (MB)."""
    reports = events.where(F.col("message").startswith(REPORT_PREFIX))
    return reports.select(
        "*",
        F.regexp_extract("message", _DURATION, 1).try_cast("double").alias("duration_ms"),
        F.regexp_extract("message", _MAX_MEMORY, 1).try_cast("long").alias("max_memory_mb"))


def failure_mail(alert_rows: DataFrame) -> DataFrame:
    """Subject and HTML body naming the stored cursor and the failure time.

    ``alert_rows`` has ``batch_id, cursor_value, failure_time``.
    """
    body = F.format_string(
        "<p>Last stored cursor: %s</p>\n<p>Time of failure: %s</p>",
        F.coalesce(F.col("cursor_value"), F.lit("")), F.col("failure_time"))
    return alert_rows.select("batch_id", F.lit(MAIL_SUBJECT).alias("subject"), "cursor_value",
                             "failure_time", body.alias("body"))
