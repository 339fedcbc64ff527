"""Reports over the operational rows: video starts by platform, site, time and video, raw-data
profiles (event codes, titles, event times, duplicates, ingest lag) and approximate dashboards.

Each job takes ``(spark, folder)`` and reads ``video_init`` from ``folder``; the DataFrame-level
functions beside them take frames so they also serve the star tables and streaming batches.
All of them are narrow scans plus partially aggregated shuffles: a hot title or video costs one
row per map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.functions import text, times
from starload.operators import wash
from starload.session import materialize
from starload.sources.tables import read_table


def _operational(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "video_init")


def _washed(spark: SparkSession, folder: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return wash.wash_with_time(_operational(spark, folder), keep=keep)


# --- washed starts -----------------------------------------------------------------------------

def wash_video_starts(spark: SparkSession, folder: str) -> DataFrame:
    """Washed video starts: ``datetime, platform, site, video``, one per start."""
    return wash.wash(_operational(spark, folder))


def platform_site_starts(washed: DataFrame) -> DataFrame:
    return washed.groupBy("platform", "site").agg(F.count(F.lit(1)).alias("starts"))


def starts_by_platform_site(spark: SparkSession, folder: str) -> DataFrame:
    """Video starts per platform and site: the headline question of the star schema."""
    return platform_site_starts(_washed(spark, folder))


def starts_per_hour_platform(spark: SparkSession, folder: str) -> DataFrame:
    """Video starts per event hour (zone-less) and platform; late events count in their hour."""
    washed = _washed(spark, folder)
    return (washed.groupBy(times.hour_of(F.col("event_time")).alias("hour"), "platform")
            .agg(F.count(F.lit(1)).alias("starts")))


def daily_starts_by_site(spark: SparkSession, folder: str) -> DataFrame:
    """Daily starts and distinct videos per site."""
    washed = _washed(spark, folder)
    return (washed.groupBy(times.day_of(F.col("event_time")).alias("day"), "site")
            .agg(F.count(F.lit(1)).alias("starts"), F.count_distinct("video").alias("videos")))


def daily_video_starts(spark: SparkSession, folder: str) -> DataFrame:
    """Starts per day and exact video value, every video included."""
    washed = _washed(spark, folder)
    return (washed.groupBy(times.day_of(F.col("event_time")).alias("day"), "video")
            .agg(F.count(F.lit(1)).alias("starts")))


def live_share_by_platform(spark: SparkSession, folder: str) -> DataFrame:
    """Share of starts on live sections per platform."""
    washed = _washed(spark, folder)
    live = F.sum(F.when(F.col("site") == text.LIVE, 1).otherwise(0)).cast("long")
    return (washed.groupBy("platform")
            .agg(F.count(F.lit(1)).alias("starts"), live.alias("live_starts"))
            .withColumn("live_share", F.col("live_starts") / F.col("starts")))


def top_videos(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The ``n`` most-started videos; ties broken by video in code-point order."""
    counts = _washed(spark, folder).groupBy("video").agg(F.count(F.lit(1)).alias("starts"))
    order = [F.col("starts").desc(), F.col("video").asc()]
    # orderBy + limit plans a per-partition top-n; the window then numbers at most n rows.
    top = counts.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "video",
                      "starts")


def top_videos_per_platform(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The ``n`` most-started videos of each platform.

    The rank filter lets Spark insert a per-partition group limit before the shuffle, so each
    map task sends at most ``n`` rows per platform.
    """
    counts = (_washed(spark, folder).groupBy("platform", "video")
              .agg(F.count(F.lit(1)).alias("starts")))
    by_platform = Window.partitionBy("platform").orderBy(F.col("starts").desc(),
                                                         F.col("video").asc())
    return (counts.withColumn("rank", F.row_number().over(by_platform))
            .where(F.col("rank") <= n)
            .select("platform", "rank", "video", "starts"))


def new_videos_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Videos first seen each day (by earliest event time) and all starts of those videos."""
    per_video = (_washed(spark, folder).groupBy("video")
                 .agg(F.min("event_time").alias("first_time"),
                      F.count(F.lit(1)).alias("starts")))
    return (per_video.groupBy(times.day_of(F.col("first_time")).alias("day"))
            .agg(F.count(F.lit(1)).alias("new_videos"),
                 F.sum("starts").cast("long").alias("new_video_starts")))


def unknown_platform_heads(spark: SparkSession, folder: str) -> DataFrame:
    """Title heads of starts classified as platform UNKNOWN, to tune the platform rules."""
    washed = _washed(spark, folder, keep=("videotitle",))
    return (washed.where(F.col("platform") == text.UNKNOWN)
            .groupBy(text.head_segment(F.col("videotitle")).alias("head"))
            .agg(F.count(F.lit(1)).alias("starts")))


def late_event_rows(spark: SparkSession, folder: str, late_after_s: float = 3600.0) -> DataFrame:
    """Starts that reached the database more than ``late_after_s`` seconds after they happened."""
    washed = _washed(spark, folder, keep=("create_time",))
    lag = times.lag_seconds(F.col("create_time"), F.col("event_time"))
    return (washed.withColumn("lag_s", lag).where(F.col("lag_s") > late_after_s)
            .select("event_time", "create_time", "lag_s", "platform", "site", "video"))


def day_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """How late rows complete each day's starts: new and total starts by days after the day.

    ``days_after`` is negative where the client clock ran ahead past midnight.
    """
    day = times.day_of(F.col("event_time"))
    counts = (_washed(spark, folder, keep=("create_time",))
              .groupBy(day.alias("day"),
                       F.date_diff(times.day_of(F.col("create_time")), day).alias("days_after"))
              .agg(F.count(F.lit(1)).alias("new_starts")))
    of_day = Window.partitionBy("day")
    so_far = F.sum("new_starts").over(
        of_day.orderBy("days_after").rowsBetween(Window.unboundedPreceding, 0))
    return counts.select("day", "days_after", "new_starts", so_far.alias("starts_so_far"),
                         (so_far / F.sum("new_starts").over(of_day)).alias("share"))


def video_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Each video's starts per day against its mean over the seven days before.

    A day's count is added to the day itself and to the seven days after it, up to the last day
    with any start, so the sums need no window over a video's whole history.
    """
    daily = materialize(daily_video_starts(spark, folder), "daily-starts")
    last_day = daily.agg(F.max("day")).first()[0]
    spread = daily.select("day", "video", "starts", F.explode(
        F.sequence(F.lit(0), F.lit(7))).alias("later"))
    spread = spread.withColumn("day", F.date_add("day", F.col("later"))).where(
        F.col("day") <= F.lit(last_day).cast("date"))
    on_day = F.col("later") == 0
    return (spread.groupBy("day", "video")
            .agg(F.sum(F.when(on_day, F.col("starts")).otherwise(0)).alias("starts"),
                 F.sum(F.when(~on_day, F.col("starts")).otherwise(0)).alias("week_before"))
            .withColumn("change", F.col("starts") - F.col("week_before") / 7))


# --- raw-data profiles -------------------------------------------------------------------------

def video_start_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Rows passing the start and section filters under the loose and exact code readings."""
    raw = _operational(spark, folder)
    title, events = F.col("videotitle"), F.col("events")
    section = text.has_sections(title)

    def count_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    return raw.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        count_if(text.is_video_start(events)).alias("start_rows"),
        count_if(text.is_video_start(events, exact=True)).alias("exact_start_rows"),
        count_if(text.is_video_start(events) & section).alias("start_section_rows"),
        count_if(text.is_video_start(events, exact=True) & section)
        .alias("exact_start_section_rows"),
    )


def event_code_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency of each comma-separated event code (pieces trimmed of spaces, empties dropped)."""
    raw = _operational(spark, folder).where(F.col("events").isNotNull())
    codes = F.filter(F.transform(F.split(F.col("events"), ",", -1), lambda c: F.trim(c)),
                     lambda c: c != "")
    per_row = raw.select(codes.alias("codes"))
    exploded = per_row.select(
        F.explode(F.array_distinct("codes")).alias("code"), "codes")
    return (exploded
            .select("code", F.size(F.filter("codes", lambda c: c == F.col("code")))
                    .alias("n"))
            .groupBy("code")
            .agg(F.count(F.lit(1)).alias("rows"), F.sum("n").cast("long").alias("occurrences")))


def classify_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Platform, site, video name, pipe count and segment count of each distinct title."""
    titles = (_operational(spark, folder).select("videotitle")
              .where(F.col("videotitle").isNotNull()).distinct())
    title = F.col("videotitle")
    return titles.select(
        "videotitle",
        text.classify_platform(title).alias("platform"),
        text.classify_site(title).alias("site"),
        text.video_name(title).alias("video"),
        (F.length(title) - F.length(F.replace(title, F.lit(text.SEP), F.lit("")))).cast("int")
        .alias("pipe_count"),
        F.size(text.segments(title)).cast("int").alias("segment_count"),
    )


def title_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Numbered non-empty pipe-separated segments of each distinct title, text as it stands."""
    titles = (_operational(spark, folder).select("videotitle")
              .where(F.col("videotitle").isNotNull()).distinct())
    return (titles.select("videotitle", F.posexplode(text.segments(F.col("videotitle"))))
            .select("videotitle", (F.col("pos") + 1).cast("int").alias("n"),
                    F.col("col").alias("segment")))


def parse_event_times(spark: SparkSession, folder: str) -> DataFrame:
    """Strict parse of each distinct event-time text and its minute key."""
    texts = (_operational(spark, folder).select("datetime")
             .where(F.col("datetime").isNotNull()).distinct())
    event_time = times.parse_event_time(F.col("datetime"))
    return texts.select("datetime", event_time.alias("event_time"),
                        times.minute_key(event_time).alias("minute_key"))


def duplicate_raw_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Operational rows stored more than once with identical values (nulls equal)."""
    cols = ["datetime", "videotitle", "events", "create_time"]
    return (_operational(spark, folder).groupBy(*cols)
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def ingest_lag_stats(spark: SparkSession, folder: str, late_after_s: float = 3600.0) -> DataFrame:
    """Daily delay between client event time and insert time over all parseable rows."""
    raw = _operational(spark, folder)
    event_time = times.parse_event_time(F.col("datetime"))
    rows = (raw.select("create_time", event_time.alias("event_time"))
            .where(F.col("event_time").isNotNull())
            .select(times.day_of(F.col("create_time")).alias("day"),
                    times.lag_seconds(F.col("create_time"), F.col("event_time")).alias("lag")))
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("lag").alias("avg_lag_s"),
        F.max("lag").alias("max_lag_s"),
        F.sum(F.when(F.col("lag") > late_after_s, 1).otherwise(0)).cast("long").alias("late_rows"),
        F.sum(F.when(F.col("lag") < 0, 1).otherwise(0)).cast("long").alias("ahead_rows"),
    )


# --- approximate dashboards --------------------------------------------------------------------

def approx_distinct_videos_per_day(spark: SparkSession, folder: str,
                                   rsd: float = 0.01) -> DataFrame:
    """Exact daily starts and a HyperLogLog++ estimate of distinct videos per day."""
    washed = _washed(spark, folder)
    return (washed.groupBy(times.day_of(F.col("event_time")).alias("day"))
            .agg(F.count(F.lit(1)).alias("starts"),
                 F.approx_count_distinct("video", rsd).cast("double").alias("videos_estimate")))


def approx_ingest_lag_quantiles(spark: SparkSession, folder: str,
                                accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile insert delay of starts per platform (rank error 1/accuracy)."""
    washed = _washed(spark, folder, keep=("create_time",))
    lag = times.lag_seconds(F.col("create_time"), F.col("event_time"))
    q = F.percentile_approx(lag, [0.5, 0.9, 0.99], accuracy)
    return (washed.groupBy("platform")
            .agg(F.count(F.lit(1)).alias("starts"), q.alias("q"))
            .select("platform", "starts", F.col("q")[0].alias("p50_s"),
                    F.col("q")[1].alias("p90_s"), F.col("q")[2].alias("p99_s")))


def approx_top_titles(spark: SparkSession, folder: str, share: float = 0.01,
                      tracked: int = 10_000) -> DataFrame:
    """Raw titles holding at least ``share`` of all rows, from one aggregate of bounded size.

    The sketch tracks ``tracked`` titles; its estimates are off by a small part of
    ``rows / tracked``. Titles are reported from three quarters of ``share``, so none above
    ``share`` is missed.
    """
    most = int(2 / share)
    found = _operational(spark, folder).agg(
        F.expr(f"approx_top_k(videotitle, {most}, {tracked})").alias("top"),
        F.count("videotitle").alias("total"))
    return (found.select("total", F.explode("top").alias("top"))
            .where(F.col("top.item").isNotNull()
                   & (F.col("top.count") >= 0.75 * share * F.col("total")))
            .select(F.col("top.item").alias("videotitle"),
                    F.col("top.count").cast("double").alias("rows_estimate")))


# --- reference SQL (DuckDB dialect) --------------------------------------------------------------
# Independent readings of the reports above over a view ``video_init``; tests compare them with
# the Spark jobs.

def _over_washed(select: str) -> str:
    return "WITH " + wash.WASHED_STARTS_SQL + ",\nok AS (SELECT * FROM washed WHERE event_time IS NOT NULL)\n" + select


WASH_VIDEO_STARTS_SQL = _over_washed("SELECT event_time AS datetime, platform, site, video FROM ok")

STARTS_BY_PLATFORM_SITE_SQL = _over_washed(
    "SELECT platform, site, count(*) AS starts FROM ok GROUP BY platform, site")

STARTS_PER_HOUR_PLATFORM_SQL = _over_washed(
    "SELECT date_trunc('hour', event_time) AS hour, platform, count(*) AS starts FROM ok "
    "GROUP BY 1, 2")

DAILY_STARTS_BY_SITE_SQL = _over_washed(
    "SELECT CAST(event_time AS DATE) AS day, site, count(*) AS starts, "
    "count(DISTINCT video) AS videos FROM ok GROUP BY 1, 2")

DAILY_VIDEO_STARTS_SQL = _over_washed(
    "SELECT CAST(event_time AS DATE) AS day, video, count(*) AS starts FROM ok GROUP BY 1, 2")

LIVE_SHARE_BY_PLATFORM_SQL = _over_washed(
    "SELECT platform, count(*) AS starts, count(*) FILTER (WHERE site = 'LIVE') AS live_starts, "
    "(count(*) FILTER (WHERE site = 'LIVE'))::DOUBLE / count(*) AS live_share FROM ok "
    "GROUP BY platform")

TOP_VIDEOS_SQL = _over_washed(
    "SELECT CAST(row_number() OVER (ORDER BY starts DESC, video) AS INTEGER) AS rank, video, "
    "starts FROM (SELECT video, count(*) AS starts FROM ok GROUP BY video) "
    "QUALIFY rank <= 20")

TOP_VIDEOS_PER_PLATFORM_SQL = _over_washed(
    "SELECT platform, CAST(row_number() OVER (PARTITION BY platform ORDER BY starts DESC, video)"
    " AS INTEGER) AS rank, video, starts FROM (SELECT platform, video, count(*) AS starts "
    "FROM ok GROUP BY platform, video) QUALIFY rank <= 5")

NEW_VIDEOS_PER_DAY_SQL = _over_washed(
    "SELECT CAST(first_time AS DATE) AS day, count(*) AS new_videos, "
    "sum(starts)::BIGINT AS new_video_starts FROM (SELECT video, min(event_time) AS first_time, "
    "count(*) AS starts FROM ok GROUP BY video) GROUP BY 1")

UNKNOWN_PLATFORM_HEADS_SQL = _over_washed(
    "SELECT trim(regexp_extract_all(videotitle, '[^|]+')[1]) AS head, count(*) AS starts "
    "FROM ok WHERE platform = 'UNKNOWN' GROUP BY 1")

LATE_EVENT_ROWS_SQL = _over_washed(
    "SELECT event_time, create_time, "
    "epoch_us(create_time - event_time) / 1e6 AS lag_s, platform, site, video FROM ok "
    "WHERE epoch_us(create_time - event_time) > 3600000000")

VIDEO_START_FILTER_SQL = r"""
SELECT count(*) AS raw_rows,
  count(*) FILTER (WHERE strpos(events, '206') > 0) AS start_rows,
  count(*) FILTER (WHERE list_contains(string_split(events, ','), '206')) AS exact_start_rows,
  count(*) FILTER (WHERE strpos(events, '206') > 0 AND strpos(videotitle, '|') > 0)
    AS start_section_rows,
  count(*) FILTER (WHERE list_contains(string_split(events, ','), '206')
                   AND strpos(videotitle, '|') > 0) AS exact_start_section_rows
FROM video_init"""

EVENT_CODE_COUNTS_SQL = r"""
WITH pieces AS (
  SELECT row_id, trim(piece) AS code
  FROM (SELECT row_number() OVER () AS row_id, unnest(string_split(events, ',')) AS piece
        FROM video_init WHERE events IS NOT NULL)
)
SELECT code, count(DISTINCT row_id) AS rows, count(*) AS occurrences
FROM pieces WHERE code <> '' GROUP BY code"""

CLASSIFY_TITLES_SQL = r"""
SELECT videotitle,
  CASE upper(trim(regexp_extract_all(videotitle, '[^|]+')[1]))
       WHEN 'IPHONE' THEN 'IPHONE' WHEN 'APP' THEN 'APP' WHEN 'ANDROID' THEN 'ANDROID'
       WHEN 'NEWS' THEN 'DESKTOP' ELSE 'UNKNOWN' END AS platform,
  CASE WHEN starts_with(upper(trim(regexp_extract_all(videotitle, '[^|]+')[2])), 'LIVE')
       THEN 'LIVE' ELSE 'UNKNOWN' END AS site,
  trim(regexp_extract(videotitle, '[^|]*$')) AS video,
  CAST(length(videotitle) - length(replace(videotitle, '|', '')) AS INTEGER) AS pipe_count,
  CAST(len(regexp_extract_all(videotitle, '[^|]+')) AS INTEGER) AS segment_count
FROM (SELECT DISTINCT videotitle FROM video_init WHERE videotitle IS NOT NULL)"""

TITLE_SEGMENTS_SQL = r"""
SELECT videotitle, CAST(n AS INTEGER) AS n, segs[n] AS segment
FROM (SELECT videotitle, regexp_extract_all(videotitle, '[^|]+') AS segs
      FROM (SELECT DISTINCT videotitle FROM video_init WHERE videotitle IS NOT NULL)),
     range(1, len(segs) + 1) AS r(n)"""

PARSE_EVENT_TIMES_SQL = r"""
SELECT datetime, event_time, strftime(event_time, '%Y%m%d%H%M') AS minute_key
FROM (SELECT datetime,
        CASE WHEN regexp_full_match(datetime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z')
             THEN try_strptime(datetime, '%Y-%m-%dT%H:%M:%S.%gZ') END AS event_time
      FROM (SELECT DISTINCT datetime FROM video_init WHERE datetime IS NOT NULL))"""

DUPLICATE_RAW_ROWS_SQL = r"""
SELECT datetime, videotitle, events, create_time, count(*) AS copies
FROM video_init GROUP BY ALL HAVING count(*) > 1"""

INGEST_LAG_STATS_SQL = r"""
WITH parsed AS (
  SELECT create_time,
    CASE WHEN regexp_full_match(datetime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z')
         THEN try_strptime(datetime, '%Y-%m-%dT%H:%M:%S.%gZ') END AS event_time
  FROM video_init),
lags AS (SELECT CAST(create_time AS DATE) AS day,
                epoch_us(create_time - event_time) / 1e6 AS lag
         FROM parsed WHERE event_time IS NOT NULL)
SELECT day, count(*) AS rows, avg(lag) AS avg_lag_s, max(lag) AS max_lag_s,
  count(*) FILTER (WHERE lag > 3600) AS late_rows, count(*) FILTER (WHERE lag < 0) AS ahead_rows
FROM lags GROUP BY day"""

DAY_COMPLETENESS_SQL = ("WITH " + wash.WASHED_STARTS_SQL + r""",
ok AS (SELECT CAST(event_time AS DATE) AS day,
         CAST(create_time AS DATE) - CAST(event_time AS DATE) AS days_after
       FROM washed WHERE event_time IS NOT NULL)
SELECT DISTINCT o.day, CAST(o.days_after AS INTEGER) AS days_after,
  (SELECT count(*) FROM ok n WHERE n.day = o.day AND n.days_after = o.days_after) AS new_starts,
  (SELECT count(*) FROM ok n WHERE n.day = o.day AND n.days_after <= o.days_after)
    AS starts_so_far,
  (SELECT count(*) FROM ok n WHERE n.day = o.day AND n.days_after <= o.days_after)
    / (SELECT count(*) FROM ok n WHERE n.day = o.day) AS share
FROM ok o""")

VIDEO_TRENDS_SQL = ("WITH " + wash.WASHED_STARTS_SQL + r""",
daily AS (SELECT CAST(event_time AS DATE) AS day, video, count(*) AS starts
          FROM washed WHERE event_time IS NOT NULL GROUP BY ALL),
days AS (SELECT DISTINCT day + CAST(k AS INTEGER) AS day, video FROM daily, range(8) AS r(k)
         WHERE day + CAST(k AS INTEGER) <= (SELECT max(day) FROM daily)),
weeks AS (SELECT d.day, d.video, coalesce(sum(b.starts), 0)::BIGINT AS week_before
          FROM days d LEFT JOIN daily b
            ON b.video = d.video AND b.day BETWEEN d.day - 7 AND d.day - 1
          GROUP BY ALL)
SELECT w.day, w.video, coalesce(t.starts, 0) AS starts, w.week_before,
  coalesce(t.starts, 0) - w.week_before / 7 AS change
FROM weeks w LEFT JOIN daily t ON t.day = w.day AND t.video = w.video""")
