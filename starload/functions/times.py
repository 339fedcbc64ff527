"""Zone-free time functions.

Event times are client text such as ``2024-03-01T00:24:47.515Z``; ``T`` and ``Z`` are literal
letters and no zone conversion happens. Spark's ``date_trunc``, ``date_format`` and timestamp
subtraction on ``timestamp_ntz`` values consult the session time zone and shift wall-clock times
that fall in a daylight-saving gap, so everything here is built from date parts and text instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The one accepted event-time layout, as a Spark datetime pattern.
ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
# The same layout as a shape check: exactly four-digit year, milliseconds and a final Z.
ISO_SHAPE = r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z\z"

_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_DAY = 86_400 * _MICROS_PER_SECOND


def parse_event_time(s: Column) -> Column:
    """Strict parse of ``yyyy-MM-dd'T'HH:mm:ss.SSS'Z'`` to ``timestamp_ntz``; null otherwise.

    Text of any other shape (padding, a space for ``T``, no milliseconds, no ``Z``) and impossible
    calendar values (30 February, hour 24) give null.
    """
    return F.when(s.rlike(ISO_SHAPE), F.substring(s, 1, 23).try_cast("timestamp_ntz"))


def minute_key(ts: Column) -> Column:
    """Year to minute as 12 digits, 24-hour clock: ``yyyyMMddHHmm``."""
    return F.translate(F.substring(ts.cast("string"), 1, 16), "-: ", "")


def hour_of(ts: Column) -> Column:
    """The timestamp truncated to the hour, without any zone shift."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.lit(0), F.lit(0))


def day_of(ts: Column) -> Column:
    """Calendar date of a zone-less timestamp."""
    return F.to_date(ts)


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a zone-less timestamp, read as UTC."""
    seconds = F.extract(F.lit("SECOND"), ts)  # seconds with the fraction, decimal(8, 6)
    return (F.unix_date(F.to_date(ts)).cast("long") * _MICROS_PER_DAY
            + (F.hour(ts) * 3600 + F.minute(ts) * 60).cast("long") * _MICROS_PER_SECOND
            + (seconds * _MICROS_PER_SECOND).cast("long"))


def lag_seconds(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, microseconds as the fraction (may be negative)."""
    return (epoch_micros(later) - epoch_micros(earlier)) / F.lit(float(_MICROS_PER_SECOND))


def epoch_millis_to_ntz(ms: Column) -> Column:
    """Epoch milliseconds read as UTC, stored as a zone-less timestamp."""
    return F.timestamp_add("MILLISECOND", ms.cast("long"),
                           F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def format_seconds(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of a zone-less timestamp."""
    return F.substring(ts.cast("string"), 1, 19)


def stamp_time(now=None) -> Column:
    """Load time: an injected ``datetime`` (repeatable runs) or the query's local time."""
    if now is None:
        return F.localtimestamp()
    return F.lit(now).cast("timestamp_ntz")
