"""Care for a loaded star: compaction, repair of old faults, and restatement under new rules.

All three rewrite stored tables through ``Warehouse.compact`` and ``Warehouse.restate``, so readers see
each table before or after, and a job that stopped is run again.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload import schemas
from starload.functions import text, times
from starload.operators import star, wash
from starload.plans import star_jobs, star_load
from starload.session import materialize, work_root
from starload.sources.tables import read_table
from starload.warehouse import Warehouse

# How earlier loads spelt the site of starts that are not live.
SITE_MISSPELLINGS = ("UNKOWN", "UNKONWN")
TABLE_NAMES = {"datetime": "dimdate", "platform": "dimplatform", "site": "dimsite", "video": "dimvideo"}


def compact_star(wh: Warehouse) -> None:
    """Pack the many small files that loads leave in the dimensions and the fact."""
    wh.compact(star_load.DIMENSIONS, star_load.DIMENSION_ROWS)
    wh.compact(star_load.FACT, schemas.FACT)


def facts_per_key(fact: DataFrame) -> DataFrame:
    """How many fact rows hold each key: ``dimension, skey, facts``."""
    keys = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(f"{d}_skey").alias("skey"))
                     for d in star.DIMENSION_ORDER])
    return fact.select(F.inline(keys)).groupBy("dimension", "skey").agg(F.count("*").alias("facts"))


def _with_facts(rows: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Add ``facts_before`` and ``facts_after`` to rows with ``dimension, skey``."""
    for name, fact in ("facts_before", before), ("facts_after", after):
        rows = rows.join(facts_per_key(fact).withColumnRenamed("facts", name), ["dimension", "skey"],
                         "left")
    return rows.na.fill(0, ["facts_before", "facts_after"])


def repair_star(wh: Warehouse) -> DataFrame:
    """Repair a star with repeated members and misspelt sites, from its own tables.

    A member that a dimension has more than once keeps its smallest key. The fact has a copy of each
    start for every key its members had, so copies with other keys are dropped. Misspelt sites become one
    member, and the fact's keys follow. The fact is replaced first: its keys are also in the old
    dimensions, so the star can be read between the two steps, and a stop there is repaired by another
    run. A sound star is left as it is.

    Returns a row for each dimension row there was: ``dimension, skey, member``, what replaces it
    (``kept_skey, kept_member``), and how many fact rows hold its key (``facts_before, facts_after``).
    """
    dimensions, fact = star_load.read_dimensions(wh), star_load.read_fact(wh)
    is_misspelt = (F.col("dimension") == "site") & F.col("member").isin(*SITE_MISSPELLINGS)
    least = lambda name: F.min("skey").over(Window.partitionBy("dimension", name))
    rows = materialize(
        dimensions.withColumn("kept_member", F.when(is_misspelt, text.UNKNOWN).otherwise(F.col("member")))
        .withColumn("first_skey", least("member")).withColumn("kept_skey", least("kept_member")),
        "dimension-repairs")
    changed = rows.where("skey != kept_skey or member != kept_member")
    repaired = fact
    if not changed.isEmpty():
        wrong = {row.dimension: row["count"] for row in changed.groupBy("dimension").count().collect()}
        for dimension, count in wrong.items():
            key = f"{dimension}_skey"
            found = changed.where(F.col("dimension") == dimension).select(
                F.col("skey").alias(key), "kept_skey", (F.col("skey") != F.col("first_skey")).alias("is_copy"))
            if count <= star.BROADCAST_MAX_ROWS:
                found = F.broadcast(found)
            repaired = (repaired.join(found, key, "left").where("is_copy is null or not is_copy")
                        .withColumn(key, F.coalesce("kept_skey", key)).drop("kept_skey", "is_copy"))
        wh.restate(star_load.FACT, repaired.select(*fact.columns))
        wh.restate(star_load.DIMENSIONS, rows.where("skey = kept_skey").select(
            F.col("kept_member").alias("member"), "skey", "dimension", "load_id"))
        repaired = star_load.read_fact(wh)
    return _with_facts(rows, fact, repaired).select(
        "dimension", "skey", "member", "kept_skey", "kept_member", "facts_before", "facts_after")


def restate_star(wh: Warehouse, raw: DataFrame, load_id: str, insert_dt: _dt.datetime | None = None,
                 **rules) -> DataFrame:
    """Replace the fact by that of ``raw`` under other title rules (see ``wash.classify_starts``).

    Members keep their keys, also those that no start has any more; new ones are numbered after them,
    and are stored before the fact that needs them. Starts with an unparseable time are quarantined
    under ``load_id``. Returns ``dimension, member, skey, facts_before, facts_after``.
    """
    before = star_load.read_fact(wh)
    staged = materialize(wash.classify_starts(raw, **rules), "restated-starts")
    wh.write_partition(wash.quarantined_part(staged), star_load.QUARANTINE, load_id)
    washed = wash.washed_part(staged)
    members = materialize(star.stage_members(washed), "restated-members")
    sizes = star.member_counts(members)
    known = star_load.read_dimensions(wh).where(F.col("load_id") != load_id).drop("load_id")
    star_load.write_dimensions(wh, star.extend_dimensions(known, members, sum(sizes.values())), load_id)
    dimensions = star_load.read_dimensions(wh).drop("load_id")
    fact = star.build_fact(washed, dimensions, times.stamp_time(insert_dt), batch_members=members,
                           sizes=sizes)
    wh.restate(star_load.FACT, fact.withColumn("load_id", F.lit(load_id)))
    return _with_facts(dimensions, before, star_load.read_fact(wh)).select(
        "dimension", "member", "skey", "facts_before", "facts_after")


def compact_star_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Load the operational rows by insert day, compact the star, and count each load's rows."""
    root = work_root(spark, "compact_star_tables")
    wh, rows = Warehouse(spark, f"{root}/warehouse"), star_jobs.split_by_day(spark, folder, root)
    star_jobs.load_days(rows, wh, star_jobs.days_of(rows))
    compact_star(wh)
    names = F.create_map(*[F.lit(part) for pair in TABLE_NAMES.items() for part in pair])
    dimensions = star_load.read_dimensions(wh).select(names[F.col("dimension")].alias("table_name"), "load_id")
    fact = star_load.read_fact(wh).select(F.lit("factvideostart").alias("table_name"), "load_id")
    return (dimensions.unionByName(fact).groupBy("table_name", F.to_date("load_id").alias("load_day"))
            .agg(F.count("*").alias("rows")))


def restate_under_looser_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Load the operational rows, then restate the star with titles matched anywhere."""
    wh, raw = Warehouse(spark, work_root(spark, "restate_star")), read_table(spark, folder, "video_init")
    star_load.load_star(raw, wh, "first", insert_dt=star_jobs.FACT_LOAD_TIME)
    return restate_star(wh, raw, "restated", star_jobs.FACT_LOAD_TIME, require_sep=False, anchored=False)


# --- reference SQL (DuckDB dialect) --------------------------------------------------------------

COMPACT_STAR_TABLES_SQL = ("WITH " + wash.WASHED_STARTS_SQL + r""",
ok AS (SELECT *, CAST(create_time AS DATE) AS day FROM washed WHERE event_time IS NOT NULL),
members AS (
  SELECT 'dimdate' AS table_name, strftime(event_time, '%Y%m%d%H%M') AS member, day FROM ok
  UNION ALL SELECT 'dimplatform', platform, day FROM ok
  UNION ALL SELECT 'dimsite', site, day FROM ok
  UNION ALL SELECT 'dimvideo', video, day FROM ok
),
firsts AS (SELECT table_name, member, min(day) AS load_day FROM members GROUP BY ALL)
SELECT table_name, load_day, count(*) AS rows FROM firsts GROUP BY ALL
UNION ALL SELECT 'factvideostart', day, count(*) FROM ok GROUP BY ALL""")

_LOOSER_STARTS = r"""
looser AS (
  SELECT event_time, regexp_extract_all(videotitle, '[^|]+') AS parts, video
  FROM (SELECT CASE WHEN regexp_full_match(datetime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z')
          THEN try_strptime(datetime, '%Y-%m-%dT%H:%M:%S.%gZ') END AS event_time, videotitle,
          trim(regexp_extract(videotitle, '[^|]*$')) AS video
        FROM video_init WHERE strpos(events, '206') > 0 AND videotitle IS NOT NULL)
  WHERE event_time IS NOT NULL
),
after AS (
  SELECT event_time, video,
    CASE WHEN contains(upper(trim(parts[1])), 'IPHONE') THEN 'IPHONE'
         WHEN contains(upper(trim(parts[1])), 'APP') THEN 'APP'
         WHEN contains(upper(trim(parts[1])), 'ANDROID') THEN 'ANDROID'
         WHEN contains(upper(trim(parts[1])), 'NEWS') THEN 'DESKTOP' ELSE 'UNKNOWN' END AS platform,
    CASE WHEN contains(upper(trim(parts[2])), 'LIVE') THEN 'LIVE' ELSE 'UNKNOWN' END AS site
  FROM looser
)"""

RESTATE_STAR_SQL = ("WITH " + wash.WASHED_STARTS_SQL + "," + _LOOSER_STARTS + r""",
starts AS (
  SELECT 1 AS b, 0 AS a, event_time, platform, site, video FROM washed WHERE event_time IS NOT NULL
  UNION ALL SELECT 0, 1, event_time, platform, site, video FROM after
),
members AS (
  SELECT 'datetime' AS dimension, strftime(event_time, '%Y%m%d%H%M') AS member, b, a FROM starts
  UNION ALL SELECT 'platform', platform, b, a FROM starts
  UNION ALL SELECT 'site', site, b, a FROM starts
  UNION ALL SELECT 'video', video, b, a FROM starts
),
counts AS (
  SELECT dimension, member, CAST(sum(b) AS BIGINT) AS facts_before, CAST(sum(a) AS BIGINT) AS facts_after
  FROM members GROUP BY ALL
)
SELECT dimension, member,
  row_number() OVER (PARTITION BY dimension ORDER BY facts_before = 0, member) AS skey,
  facts_before, facts_after
FROM counts""")
