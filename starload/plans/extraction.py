"""Extraction jobs: publish operational rows as JSON records and keep the cursor.

The operational table is any DataFrame with ``datetime, videotitle, events, create_time``: a
JDBC read (see :mod:`starload.sources.jdbc`) in production, the Parquet copy in a data folder
here. Records go to a record folder as JSON lines under their partition key; the cursor history
lives in the warehouse table ``cursor_store`` (the parameter history is copied in first).
"""

from __future__ import annotations

import datetime as _dt
import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload import schemas
from starload.functions import times
from starload.operators import extract
from starload.session import materialize, work_root
from starload.sources.tables import read_table
from starload.warehouse import Warehouse, empty_frame, path_missing

CURSORS = "cursor_store"
EXTRACTS = "extracts"
ROUNDS = "extraction_rounds"
CURSOR_NAME = "extract-high-water"
RECORDS_PER_FILE = 20_000
# The incremental cursor and the hour-round schedule used by the extraction reports.
HIGH_WATER_CURSOR = _dt.datetime(2024, 3, 15, 0, 0, 0)
ROUNDS_START = _dt.datetime(2024, 2, 29, 23, 0, 0)
ROUNDS_COUNT = 745

_ROUND_SCHEMA = schemas.T.StructType([
    schemas.T.StructField("round_no", schemas.T.IntegerType()),
    schemas.T.StructField("rows", schemas.T.LongType()),
    schemas.T.StructField("cursor_after", schemas.T.TimestampNTZType()),
])


def publish_records(records: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``partition_key, record`` as JSON lines, one folder per partition key.

    A file is read as a whole by one task, so files are small enough to be dealt out evenly.
    """
    records.select("partition_key", "record").write.mode(mode) \
        .option("maxRecordsPerFile", RECORDS_PER_FILE).partitionBy("partition_key").text(path)


def snapshot_records(rows: DataFrame) -> DataFrame:
    """Every row as a record under partition key ``default``; repeated rows stay repeated."""
    return extract.with_record(rows).select(
        F.lit(extract.PARTITION_KEY).alias("partition_key"), "record", "create_time")


def extract_snapshot_records(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every operational row as one JSON record, as the full-table extractor does."""
    records = materialize(snapshot_records(read_table(spark, folder, "video_init")), "records")
    publish_records(records, f"{work_root(spark, 'extract_snapshot_records')}/records")
    return records


def seed_cursor_store(wh: Warehouse, cursor_log: DataFrame) -> None:
    """Copy the parameter history into the warehouse's cursor store (once)."""
    if wh.read(CURSORS, schemas.CURSOR_LOG).isEmpty():
        wh.write_partition(cursor_log.select(*schemas.CURSOR_LOG.fieldNames()), CURSORS, "seed")


def save_cursor(wh: Warehouse, newest: _dt.datetime, now: _dt.datetime | None = None) -> None:
    """Store ``newest`` as the next version of the cursor."""
    store = wh.read(CURSORS, schemas.CURSOR_LOG)
    version = (store.agg(F.coalesce(F.max("version"), F.lit(0))).first()[0]) + 1
    saved_at = now or _dt.datetime.now().replace(microsecond=0)
    entry = wh.spark.createDataFrame(
        [(version, CURSOR_NAME, f"'{newest:%Y-%m-%d %H:%M:%S}'", saved_at)], schemas.CURSOR_LOG)
    wh.write_partition(entry, CURSORS, f"v{version}")


def extract_incremental(source: DataFrame, wh: Warehouse, records_path: str,
                        upper: _dt.datetime | None = None,
                        now: _dt.datetime | None = None) -> DataFrame:
    """One extraction run: rows after the stored cursor, published, then the new cursor stored.

    The extract is written once as Parquet under an id made from the old cursor, so a run that
    stopped before saving the cursor rewrites the same extract instead of adding a copy; the new
    cursor is the greatest insert time of what was written.
    """
    store = wh.read(CURSORS, schemas.CURSOR_LOG)
    old = extract.current_cursor(store)
    extract_id = "after-" + (old.strftime("%Y%m%dT%H%M%S") if old else "start")
    rows = extract.with_record(extract.rows_after(source, old, upper)).select(
        "datetime", "videotitle", "events", "create_time", "record")
    wh.write_partition(rows, EXTRACTS, extract_id)
    written = (wh.read(EXTRACTS, rows.schema).where(F.col("load_id") == extract_id)
               .drop("load_id"))
    # A rerun after a stop replaces its own earlier attempt at this extract id.
    publish_records(written.select(F.lit(extract.PARTITION_KEY).alias("partition_key"), "record"),
                    f"{records_path}/extract_id={extract_id}", mode="overwrite")
    newest = written.agg(F.max("create_time")).first()[0]
    if newest is not None and newest != old:
        save_cursor(wh, newest, now)
    return written


def extract_incremental_records(spark: SparkSession, folder: str) -> DataFrame:
    """Extract rows inserted after the stored cursor, publish them, then store the new cursor."""
    root = work_root(spark, "extract_incremental_records")
    wh = Warehouse(spark, root)
    seed_cursor_store(wh, read_table(spark, folder, "cursor_log"))
    return extract_incremental(read_table(spark, folder, "video_init"), wh, f"{root}/records")


def high_water_mark(spark: SparkSession, folder: str) -> DataFrame:
    """The next cursor after 2024-03-15 00:00:00 and how many rows are newer."""
    return extract.high_water_mark(read_table(spark, folder, "video_init"), HIGH_WATER_CURSOR)


def stored_rounds(wh: Warehouse) -> DataFrame:
    """Rounds that were stored: ``round_no, rows, cursor_after``."""
    try:
        rows = wh.spark.read.schema(_ROUND_SCHEMA).json(wh.path(ROUNDS))
    except AnalysisException as err:
        if not path_missing(err):
            raise
        return empty_frame(wh.spark, _ROUND_SCHEMA)
    return rows.where("round_no is not null")  # a file that was being written at a stop


def run_rounds(source: DataFrame, wh: Warehouse, start_cursor: _dt.datetime,
               step: _dt.timedelta, rounds: int, stop_after: int | None = None) -> DataFrame:
    """Incremental rounds: round k extracts rows with cursor < create_time <= start + k*step.

    The first round has no lower bound and the last no upper bound, so that rows from outside the
    schedule are extracted too. Each round's cursor is the greatest insert time at or before its
    bound, so its rows are those between two bounds, and all rounds are counted in one pass. Then
    they are stored one after the other, each with its cursor in a small file. A run resumes after the
    last stored round, from its cursor. ``stop_after`` ends the run after that round. Output
    ``round_no, rows, cursor_after``.
    """
    last = stored_rounds(wh).orderBy(F.col("round_no").desc()).limit(1).collect()
    done, cursor = (last[0]["round_no"], last[0]["cursor_after"]) if last else (0, start_cursor)
    upto = min(rounds, stop_after or rounds)
    if done < upto:
        # One row for each round of the schedule.
        found = _count_rounds(source, start_cursor, step, rounds, done, upto, cursor)
        for row in found.orderBy("round_no").collect():
            wh.write_text(f"{wh.path(ROUNDS)}/{row.round_no:09d}.json", json.dumps(
                {"round_no": row.round_no, "rows": row["rows"],
                 "cursor_after": row.cursor_after.isoformat()}))
    return stored_rounds(wh)


def _count_rounds(source: DataFrame, start: _dt.datetime, step: _dt.timedelta, rounds: int,
                  done: int, upto: int, cursor: _dt.datetime) -> DataFrame:
    """Rounds ``done + 1`` to ``upto``, where ``cursor`` is the one stored after round ``done``."""
    fresh = extract.rows_after(source, cursor if done else None,
                               start + step * upto if upto < rounds else None)
    step_us = int(step.total_seconds() * 1_000_000)
    since = (times.epoch_micros(F.col("create_time"))
             - times.epoch_micros(F.lit(start).cast("timestamp_ntz")))
    number = F.least(F.greatest(F.ceil(since / F.lit(step_us)), F.lit(done + 1)), F.lit(upto))
    per_round = (fresh.groupBy(number.cast("int").alias("round_no"))
                 .agg(F.count(F.lit(1)).alias("rows"), F.max("create_time").alias("top")))
    schedule = source.sparkSession.range(done + 1, upto + 1).select(
        F.col("id").cast("int").alias("round_no"))
    before = Window.orderBy("round_no").rowsBetween(Window.unboundedPreceding, 0)
    return schedule.join(per_round, on="round_no", how="left").select(
        "round_no", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.max("top").over(before), F.lit(cursor).cast("timestamp_ntz"))
        .alias("cursor_after"))


def extraction_rounds(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly incremental rounds over March 2024: every row is extracted exactly once."""
    wh = Warehouse(spark, work_root(spark, "extraction_rounds"))
    return run_rounds(read_table(spark, folder, "video_init"), wh, ROUNDS_START,
                      _dt.timedelta(hours=1), ROUNDS_COUNT)


def cursor_intervals(cursor_log: DataFrame) -> DataFrame:
    """Valid cursor versions with the previous valid cursor and the invalid versions between.

    The parameter history holds one row per saved cursor, so ordering it in one partition is
    cheap.
    """
    by_version = Window.orderBy("version")
    parsed = cursor_log.select("version", extract.parse_cursor(F.col("value")).alias("cursor"))
    flagged = parsed.withColumn("valid", F.col("cursor").isNotNull()).withColumn(
        "valid_upto", F.sum(F.col("valid").cast("int")).over(
            by_version.rowsBetween(Window.unboundedPreceding, 0)))
    gaps = (flagged.where(~F.col("valid"))
            .groupBy((F.col("valid_upto") + 1).alias("valid_upto"))
            .agg(F.count(F.lit(1)).alias("invalid_before")))
    valid = flagged.where("valid").withColumn("prev_cursor", F.lag("cursor").over(by_version))
    return (valid.join(gaps, on="valid_upto", how="left")
            .select("version", "cursor", "prev_cursor",
                    F.coalesce("invalid_before", F.lit(0)).cast("long").alias("invalid_before")))


def rows_per_interval(rows: DataFrame, intervals: DataFrame) -> DataFrame:
    """Rows with ``prev_cursor < create_time <= cursor`` per interval (no lower bound if null).

    A range join made an equi-join: rows are first counted per insert second, each interval is
    expanded to the calendar days it touches, the two meet on the day, and the exact bounds are
    applied after the join.
    """
    seconds = rows.groupBy("create_time").agg(F.count(F.lit(1)).alias("n")) \
        .withColumn("day", F.to_date("create_time"))
    bounded = intervals.where(F.col("prev_cursor").isNotNull()
                              & (F.col("prev_cursor") < F.col("cursor")))
    spans = bounded.select("version", "prev_cursor", "cursor", F.explode(
        F.sequence(F.to_date("prev_cursor"), F.to_date("cursor"))).alias("day"))
    inner = (spans.join(seconds, on="day")
             .where((F.col("create_time") > F.col("prev_cursor"))
                    & (F.col("create_time") <= F.col("cursor")))
             .groupBy("version").agg(F.sum("n").alias("rows")))
    # The first valid cursor has no lower bound: count every row at or before it. There is
    # at most one such interval, so its cursor is read on the driver.
    totals = inner
    for row in intervals.where(F.col("prev_cursor").isNull()).select("version", "cursor").collect():
        top = seconds.where(F.col("create_time") <= F.lit(row["cursor"]).cast("timestamp_ntz")) \
            .agg(F.lit(row["version"]).cast("long").alias("version"),
                 F.coalesce(F.sum("n"), F.lit(0)).alias("rows"))
        totals = totals.unionByName(top)
    return (intervals.join(totals, on="version", how="left")
            .select("version", "cursor", "prev_cursor",
                    F.coalesce("rows", F.lit(0)).cast("long").alias("rows"), "invalid_before"))


def cursor_interval_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows inserted between consecutive valid stored cursors, reconciled with the history."""
    intervals = cursor_intervals(read_table(spark, folder, "cursor_log"))
    return rows_per_interval(read_table(spark, folder, "video_init"), intervals)


# --- reference SQL (DuckDB dialect) --------------------------------------------------------------

HIGH_WATER_MARK_SQL = r"""
SELECT TIMESTAMP '2024-03-15 00:00:00' AS cursor_before, count(*) AS rows_after,
  coalesce(max(create_time), TIMESTAMP '2024-03-15 00:00:00') AS cursor_after
FROM video_init WHERE create_time > TIMESTAMP '2024-03-15 00:00:00'"""

EXTRACTION_ROUNDS_SQL = r"""
WITH rounds AS (
  SELECT CAST(k AS INTEGER) AS round_no,
         TIMESTAMP '2024-02-29 23:00:00' + k * INTERVAL 1 HOUR AS upper_bound
  FROM range(1, 746) AS r(k)),
per_round AS (
  SELECT r.round_no, count(v.create_time) AS rows, max(v.create_time) AS top
  FROM rounds r LEFT JOIN video_init v
    ON (v.create_time <= r.upper_bound OR r.round_no = 745)
   AND (v.create_time > r.upper_bound - INTERVAL 1 HOUR OR r.round_no = 1)
  GROUP BY r.round_no)
SELECT round_no, rows,
  coalesce(max(top) OVER (ORDER BY round_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           TIMESTAMP '2024-02-29 23:00:00') AS cursor_after
FROM per_round"""

CURSOR_INTERVAL_ROWS_SQL = r"""
WITH parsed AS (
  SELECT version,
    CASE WHEN regexp_full_match(regexp_replace(value, '^''|''$', '', 'g'),
                                '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         THEN TRY_CAST(regexp_replace(value, '^''|''$', '', 'g') AS TIMESTAMP) END AS cursor
  FROM cursor_log),
marked AS (
  SELECT *, sum(CASE WHEN cursor IS NOT NULL THEN 1 ELSE 0 END)
              OVER (ORDER BY version ROWS UNBOUNDED PRECEDING) AS valid_upto
  FROM parsed),
valid AS (
  SELECT version, cursor, lag(cursor) OVER (ORDER BY version) AS prev_cursor, valid_upto
  FROM marked WHERE cursor IS NOT NULL),
gaps AS (
  SELECT valid_upto + 1 AS valid_upto, count(*) AS invalid_before
  FROM marked WHERE cursor IS NULL GROUP BY 1)
SELECT v.version, v.cursor, v.prev_cursor,
  (SELECT count(*) FROM video_init i
    WHERE i.create_time <= v.cursor
      AND (v.prev_cursor IS NULL OR i.create_time > v.prev_cursor)) AS rows,
  coalesce(g.invalid_before, 0) AS invalid_before
FROM valid v LEFT JOIN gaps g USING (valid_upto)"""

EXTRACT_SNAPSHOT_RECORDS_SQL = r"""
SELECT 'default' AS partition_key,
  CAST(json_object('DATETIME', datetime, 'VIDEOTITLE', videotitle, 'EVENTS', events) AS VARCHAR)
    AS record,
  create_time
FROM video_init"""

EXTRACT_INCREMENTAL_RECORDS_SQL = r"""
WITH cursor AS (
  SELECT max_by(TRY_CAST(regexp_replace(value, '^''|''$', '', 'g') AS TIMESTAMP), version) AS c
  FROM cursor_log
  WHERE regexp_full_match(regexp_replace(value, '^''|''$', '', 'g'),
                          '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
    AND TRY_CAST(regexp_replace(value, '^''|''$', '', 'g') AS TIMESTAMP) IS NOT NULL)
SELECT datetime, videotitle, events, create_time,
  CAST(json_object('DATETIME', datetime, 'VIDEOTITLE', videotitle, 'EVENTS', events) AS VARCHAR)
    AS record
FROM video_init, cursor
WHERE create_time > cursor.c"""
