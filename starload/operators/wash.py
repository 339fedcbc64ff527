"""The wash: keep video starts from raw rows and derive time, platform, site and video.

A raw row is a start when its event codes contain 206 and its title holds a pipe. Starts whose
event time does not parse are either left out (``wash``), set aside (``quarantine``) or make the
load fail (``wash_strict``). Rows that are not starts are never judged on their time. The wash is
one narrow ``where().select()``, shared by batch loads and streaming micro-batches, so it fuses
into the scan stage with no shuffle and no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions import text, times


def start_filter(events: Column, title: Column, exact: bool = False,
                 require_sep: bool = True) -> Column:
    """True for a start; null (dropped by a filter) when events or title is null."""
    return text.is_video_start(events, exact) & text.has_sections(title, require_sep)


def derive(df: DataFrame, *, site_fallback: str = text.UNKNOWN, anchored: bool = True,
           keep: tuple[str, ...] = ()) -> DataFrame:
    """Project event time, platform, site and video from raw columns (no filtering).

    The title's segment array is projected once and read by both rules.
    """
    title = F.col("videotitle")
    segmented = df.select(*[F.col(c) for c in keep], "datetime",
                          text.segments(title).alias("_segments"),
                          text.video_name(title).alias("video"))
    segs = F.col("_segments")
    heads = segmented.select(
        *[F.col(c) for c in keep], "datetime", "video",
        text.normalize_token(F.try_element_at(segs, F.lit(1))).alias("_head"),
        text.normalize_token(F.try_element_at(segs, F.lit(2))).alias("_section"))
    return heads.select(
        *[F.col(c) for c in keep],
        times.parse_event_time(F.col("datetime")).alias("event_time"),
        text.platform_of_head(F.col("_head"), anchored).alias("platform"),
        text.site_of_section(F.col("_section"), site_fallback, anchored).alias("site"),
        "video",
    )


def starts(raw: DataFrame, *, exact: bool = False, require_sep: bool = True) -> DataFrame:
    """Raw rows that are video starts (before any time check)."""
    return raw.where(start_filter(F.col("events"), F.col("videotitle"), exact, require_sep))


def wash_with_time(raw: DataFrame, *, exact: bool = False, require_sep: bool = True,
                   site_fallback: str = text.UNKNOWN, keep: tuple[str, ...] = ()) -> DataFrame:
    """Washed starts with a parsed time; columns ``keep`` are carried along.

    Output: ``event_time, platform, site, video`` plus ``keep``; starts whose time does not parse
    are left out. Repeated rows stay repeated.
    """
    derived = derive(starts(raw, exact=exact, require_sep=require_sep),
                     site_fallback=site_fallback, keep=keep)
    return derived.where(F.col("event_time").isNotNull())


def wash(raw: DataFrame, **options) -> DataFrame:
    """Washed starts in the staging layout ``datetime, platform, site, video``."""
    return (wash_with_time(raw, **options)
            .select(F.col("event_time").alias("datetime"), "platform", "site", "video"))


def quarantine(raw: DataFrame, *, exact: bool = False, require_sep: bool = True) -> DataFrame:
    """Starts whose event time is null or does not parse, with a reason: 'null' or 'format'.

    Wash rows plus quarantined rows equal all starts.
    """
    bad = starts(raw, exact=exact, require_sep=require_sep).where(
        times.parse_event_time(F.col("datetime")).isNull())
    reason = F.when(F.col("datetime").isNull(), F.lit("null")).otherwise(F.lit("format"))
    return bad.withColumn("reason", reason)


def classify_starts(raw: DataFrame, **options) -> DataFrame:
    """Every start once, washed or set aside, in one pass over the raw rows.

    Output ``datetime`` (parsed event time), ``platform, site, video``, ``reason`` (null for a
    washed start, else 'null' or 'format') and, for set-aside rows only, the raw text columns
    ``raw_datetime, raw_videotitle, raw_events``. ``washed_part`` and ``quarantined_part`` split
    it back into the two outputs.
    """
    derived = derive(starts(raw, **{k: v for k, v in options.items()
                                    if k in ("exact", "require_sep")}),
                     site_fallback=options.get("site_fallback", text.UNKNOWN),
                     anchored=options.get("anchored", True),
                     keep=("datetime", "videotitle", "events"))
    bad = F.col("event_time").isNull()
    reason = F.when(bad & F.col("datetime").isNull(), F.lit("null")).when(bad, F.lit("format"))
    return derived.select(
        F.col("event_time").alias("datetime"), "platform", "site", "video",
        reason.alias("reason"),
        F.when(bad, F.col("datetime")).alias("raw_datetime"),
        F.when(bad, F.col("videotitle")).alias("raw_videotitle"),
        F.when(bad, F.col("events")).alias("raw_events"))


def washed_part(classified: DataFrame) -> DataFrame:
    return (classified.where(F.col("reason").isNull())
            .select("datetime", "platform", "site", "video"))


def quarantined_part(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select(
        F.col("raw_datetime").alias("datetime"), F.col("raw_videotitle").alias("videotitle"),
        F.col("raw_events").alias("events"), "reason")


class UnparseableStartsError(ValueError):
    """Raised by a strict load when some starts have an unparseable event time."""


def check_no_unparseable(raw: DataFrame, **options) -> None:
    """Fail before anything is written when a start's time does not parse (strict loads)."""
    bad = quarantine(raw, **options)
    if not bad.isEmpty():
        raise UnparseableStartsError("video starts with an unparseable event time; "
                                     "load with quarantine to set them aside")


# Reference SQL (DuckDB dialect) for the wash, used by tests as an independent reading of the
# rules: a CTE ``washed`` over a table of raw rows with event_time, platform, site, video and
# the raw columns.
def washed_starts_sql(source: str = "video_init", insert_time: str = "create_time") -> str:
    return r"""
washed AS (
  SELECT
    CASE WHEN regexp_full_match(datetime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z')
         THEN try_strptime(datetime, '%Y-%m-%dT%H:%M:%S.%gZ') END AS event_time,
    CASE upper(trim(regexp_extract_all(videotitle, '[^|]+')[1]))
         WHEN 'IPHONE' THEN 'IPHONE' WHEN 'APP' THEN 'APP' WHEN 'ANDROID' THEN 'ANDROID'
         WHEN 'NEWS' THEN 'DESKTOP' ELSE 'UNKNOWN' END AS platform,
    CASE WHEN starts_with(upper(trim(regexp_extract_all(videotitle, '[^|]+')[2])), 'LIVE')
         THEN 'LIVE' ELSE 'UNKNOWN' END AS site,
    trim(regexp_extract(videotitle, '[^|]*$')) AS video,
    datetime AS datetime_text, videotitle, events, """ + insert_time + """ AS create_time
  FROM """ + source + """
  WHERE strpos(events, '206') > 0 AND strpos(videotitle, '|') > 0
)"""


WASHED_STARTS_SQL = washed_starts_sql()
