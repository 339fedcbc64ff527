"""Cursor-based extraction: encode operational rows as records and move the high-water mark.

The cursor is the greatest insert time already extracted. A run extracts the rows strictly after
it, publishes them, and only then stores the new cursor, computed from the rows it extracted;
when nothing is new the cursor stays as it is. Stored cursor values are the quoted text the
parameter store keeps (``'2024-03-06 10:09:16'``); values that are not such a timestamp (the text
``'None'`` left by an empty run) are skipped when reading the current cursor.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions import times

# Keys of a published record, in order; the insert time is not published.
RECORD_KEYS = ("DATETIME", "VIDEOTITLE", "EVENTS")
RECORD_COLUMNS = ("datetime", "videotitle", "events")
PARTITION_KEY = "default"
_CURSOR_SHAPE = r"\A\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


def encode_record(datetime_col: Column, title: Column, events: Column) -> Column:
    """JSON object ``{DATETIME, VIDEOTITLE, EVENTS}`` with nulls written as JSON null."""
    return F.to_json(F.struct(datetime_col.alias("DATETIME"), title.alias("VIDEOTITLE"),
                              events.alias("EVENTS")), {"ignoreNullFields": "false"})


def with_record(rows: DataFrame) -> DataFrame:
    return rows.withColumn("record", encode_record(*[F.col(c) for c in RECORD_COLUMNS]))


def parse_cursor(value: Column) -> Column:
    """Stored cursor text to a timestamp: quotes removed, ``yyyy-MM-dd HH:mm:ss``, else null."""
    bare = F.regexp_replace(value, r"\A'|'\z", "")
    return F.when(bare.rlike(_CURSOR_SHAPE), bare.try_cast("timestamp_ntz"))


def current_cursor(cursor_log: DataFrame) -> _dt.datetime | None:
    """Value of the highest version holding a valid timestamp (None if there is none)."""
    row = (cursor_log.select("version", parse_cursor(F.col("value")).alias("cursor"))
           .where(F.col("cursor").isNotNull())
           .orderBy(F.col("version").desc()).limit(1).collect())
    return row[0]["cursor"] if row else None


def rows_after(source: DataFrame, cursor: _dt.datetime | None,
               upper: _dt.datetime | None = None, column: str = "create_time") -> DataFrame:
    """Rows strictly after ``cursor`` (all rows when None), and at or before ``upper``."""
    cond = F.lit(True)
    if cursor is not None:
        cond = cond & (F.col(column) > F.lit(cursor).cast("timestamp_ntz"))
    if upper is not None:
        cond = cond & (F.col(column) <= F.lit(upper).cast("timestamp_ntz"))
    return source.where(cond)


def high_water_mark(rows: DataFrame, cursor: _dt.datetime, column: str = "create_time"
                    ) -> DataFrame:
    """One row: ``cursor_before, rows_after, cursor_after`` (unchanged when nothing is newer)."""
    before = F.lit(cursor).cast("timestamp_ntz")
    newer = rows.where(F.col(column) > before)
    return newer.agg(F.count(F.lit(1)).alias("rows_after"), F.max(column).alias("top")).select(
        before.alias("cursor_before"), "rows_after",
        F.coalesce(F.col("top"), before).alias("cursor_after"))
