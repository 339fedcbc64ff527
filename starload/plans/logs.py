"""Log monitoring jobs over extractor log deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.functions import times
from starload.operators import asof, extract, monitor
from starload.session import materialize, work_root
from starload.sources.tables import read_table
from starload.warehouse import Warehouse

QUARANTINE = "log_batches_undecodable"
ALERTS = "alert_messages"


def _decoded(spark: SparkSession, folder: str) -> DataFrame:
    return monitor.with_payload(read_table(spark, folder, "log_batches"))


def decode_logs(batches: DataFrame, wh: Warehouse, load_id: str) -> DataFrame:
    """Decode deliveries into log events; undecodable deliveries go to a quarantine table."""
    decoded = materialize(monitor.with_payload(batches), "logs-decoded")
    wh.write_partition(decoded.where(~F.col("decoded")).select("batch_id", "received_at",
                                                               "log_group", "data"),
                       QUARANTINE, load_id)
    return monitor.log_events(decoded)


def decode_log_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Extractor log deliveries decoded (base64, gzip, JSON) into one row per log event."""
    wh = Warehouse(spark, work_root(spark, "decode_log_batches"))
    return decode_logs(read_table(spark, folder, "log_batches"), wh, "logs-0001")


def detect_error_events(spark: SparkSession, folder: str) -> DataFrame:
    """Log events reporting an extractor error."""
    events = monitor.log_events(_decoded(spark, folder))
    return monitor.error_events(events).select("batch_id", "pos", "message")


def publish_alerts(alert_rows: DataFrame, path: str) -> None:
    """Write alerts as JSON message records for the notification topic."""
    alert_rows.select(F.to_json(F.struct("batch_id", "notification", "status_code"))
                      .alias("value")).write.mode("errorifexists").text(path)


def log_error_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """One failure notification per log delivery that contains an extractor error."""
    alert_rows = materialize(monitor.alerts(monitor.error_events(
        monitor.log_events(_decoded(spark, folder)))), "alerts")
    publish_alerts(alert_rows, f"{work_root(spark, 'log_error_alerts')}/{ALERTS}")
    return alert_rows


def failure_report(spark: SparkSession, folder: str) -> DataFrame:
    """The failure mail of each alert, naming the cursor stored at the failure time."""
    decoded = _decoded(spark, folder)
    alert_ids = monitor.alerts(monitor.error_events(monitor.log_events(decoded))).select("batch_id")
    alerted = (read_table(spark, folder, "log_batches").select("batch_id", "received_at")
               .join(alert_ids, on="batch_id", how="left_semi"))
    cursor_log = read_table(spark, folder, "cursor_log")
    with_version = asof.latest_version_at(alerted, "received_at", cursor_log)
    rows = (with_version.join(cursor_log.select("version", F.col("value").alias("cursor_value")),
                              on="version", how="left")
            .select("batch_id", "cursor_value",
                    times.format_seconds(F.col("received_at")).alias("failure_time")))
    return monitor.failure_mail(rows)


def backlog(failures: DataFrame, cursor_log: DataFrame, rows: DataFrame) -> DataFrame:
    """Rows waiting at each failure (``batch_id, failed_at``), and when extraction next succeeded.

    The cursor history, one row per saved cursor, is turned into steps: from ``since`` on, ``top``
    holds the cursor in force and ``recovered_at`` is the next time that a valid one was saved.
    """
    saved = cursor_log.select(
        F.col("saved_at").alias("since"),
        F.struct("version", extract.parse_cursor(F.col("value")).alias("cursor")).alias("top")
    ).where("top.cursor is not null")
    never = cursor_log.sparkSession.range(1).select(
        F.lit("0001-01-01 00:00:00").cast("timestamp_ntz").alias("since"),
        F.lit(None).cast(saved.schema["top"].dataType).alias("top"))
    in_order = Window.orderBy("since")
    steps = saved.unionByName(never).groupBy("since").agg(F.max("top").alias("top")).select(
        "since", F.max("top").over(in_order)["cursor"].alias("cursor_before"),
        F.lead("since").over(in_order).alias("recovered_at"))
    found = asof.latest_version_at(failures, "failed_at", steps, "since", "since").join(
        steps, "since", "left")
    at_failure = asof.rows_upto(found, "failed_at", rows, "create_time")
    at_cursor = asof.rows_upto(found, "cursor_before", rows, "create_time")
    waiting = F.col("at_failure") - F.coalesce("at_cursor", F.lit(0))
    return (found.join(at_failure.withColumnRenamed("upto", "at_failure"), "failed_at")
            .join(at_cursor.withColumnRenamed("upto", "at_cursor"), "cursor_before", "left")
            .select("batch_id", "failed_at", "cursor_before",
                    F.greatest(waiting, F.lit(0)).alias("waiting_rows"), "recovered_at",
                    times.lag_seconds(F.col("recovered_at"), F.col("failed_at")).alias("delay_s")))


def failure_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Operational rows waiting at each extractor failure, and the delay until the next success."""
    events = monitor.log_events(_decoded(spark, folder), keep=("received_at",))
    failures = monitor.error_events(events).select(
        "batch_id", F.col("received_at").alias("failed_at")).distinct()
    return backlog(materialize(failures, "failures"), read_table(spark, folder, "cursor_log"),
                   read_table(spark, folder, "video_init"))


def error_batches_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly share of log deliveries carrying an extractor error."""
    # One pass: each delivery is decoded once and tested for an error event in place.
    per_batch = _decoded(spark, folder).select(
        "received_at", "decoded",
        F.coalesce(F.exists("payload.logEvents", lambda e: e["message"].contains(
            monitor.ERROR_MARKER)), F.lit(False)).alias("alerted"))
    return (per_batch.groupBy(times.hour_of(F.col("received_at")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("batches"),
                 F.sum(F.when(~F.col("decoded"), 1).otherwise(0)).cast("long").alias("undecodable"),
                 F.sum(F.when(F.col("alerted"), 1).otherwise(0)).cast("long")
                 .alias("error_batches"))
            .withColumn("error_rate", F.col("error_batches") / F.col("batches")))


def error_message_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Error messages grouped by signature: events, deliveries and first delivery time."""
    events = monitor.log_events(_decoded(spark, folder), keep=("received_at",))
    errors = monitor.error_events(events)
    return (errors.groupBy(monitor.error_signature(F.col("message")).alias("signature"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_distinct("batch_id").alias("batches"),
                 F.min("received_at").alias("first_seen")))


def extractor_run_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Extractor runs per day from the report lines: count, mean and max duration, peak memory."""
    events = monitor.log_events(_decoded(spark, folder), keep=("received_at",))
    reports = monitor.run_reports(events)
    return (reports.groupBy(times.day_of(F.col("received_at")).alias("day"))
            .agg(F.count(F.lit(1)).alias("runs"), F.avg("duration_ms").alias("avg_duration_ms"),
                 F.max("duration_ms").alias("max_duration_ms"),
                 F.max("max_memory_mb").alias("max_memory_mb")))


