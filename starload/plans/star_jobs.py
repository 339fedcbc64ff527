"""Star-schema jobs over the operational rows: staging, key assignment and loads in batches."""

from __future__ import annotations

import calendar
import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload import schemas
from starload.operators import star, wash
from starload.plans import star_load
from starload.session import materialize, work_root
from starload.sources.tables import read_table
from starload.warehouse import Warehouse

# Load time stamped on fact rows by the fact-row job.
FACT_LOAD_TIME = _dt.datetime(2024, 4, 1, 0, 0, 0)
# The insert time that splits the operational rows into a first and a second batch.
SECOND_BATCH_FROM = _dt.datetime(2024, 3, 16, 0, 0, 0)


def _operational(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "video_init")


def wash_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Starts whose event time does not parse, written to a quarantine table and returned."""
    wh = Warehouse(spark, work_root(spark, "wash_quarantine"))
    wh.write_partition(wash.quarantine(_operational(spark, folder)), star_load.QUARANTINE,
                       "quarantine-0001")
    quarantined = schemas.T.StructType(
        list(schemas.VIDEO_INIT.fields) + [schemas.T.StructField("reason", schemas.T.StringType())])
    return wh.read(star_load.QUARANTINE, quarantined).drop("load_id")


def stage_dimension_members(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct minute, platform, site and video members of the washed starts."""
    return star.stage_members(wash.wash(_operational(spark, folder)))


def _batches(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    raw = _operational(spark, folder)
    split = F.lit(SECOND_BATCH_FROM).cast("timestamp_ntz")
    return raw.where(F.col("create_time") < split), raw.where(F.col("create_time") >= split)


def new_dimension_members(spark: SparkSession, folder: str) -> DataFrame:
    """Members of the second batch that the first batch has not loaded, on natural keys."""
    first, second = _batches(spark, folder)
    before = star.stage_members(wash.wash(first))
    after = star.stage_members(wash.wash(second))
    return after.join(before, on=["dimension", "member"], how="left_anti")


def assign_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Load two batches into empty dimensions; report each member's key and inserting load."""
    wh = Warehouse(spark, work_root(spark, "assign_surrogate_keys"))
    first, second = _batches(spark, folder)
    star_load.load_star(first, wh, "1", insert_dt=FACT_LOAD_TIME)
    star_load.load_star(second, wh, "2", insert_dt=FACT_LOAD_TIME)
    return star_load.dimension_members(wh).select(
        "dimension", "member", "skey", F.col("load_id").cast("int").alias("load_no"))


def split_by_day(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """The operational rows as a table partitioned by ``load_day``, their date of insertion.

    One pass splits them, so that each day's load reads only its own rows.
    """
    by_day = f"{root}/rows_by_day"
    (_operational(spark, folder).withColumn("load_day", F.to_date("create_time"))
     .write.partitionBy("load_day").parquet(by_day))
    return spark.read.schema(schemas.T.StructType(
        list(schemas.VIDEO_INIT.fields)
        + [schemas.T.StructField("load_day", schemas.T.DateType())])).parquet(by_day)


def days_of(rows: DataFrame) -> list[_dt.date]:
    """The days with rows, in order."""
    return [r.load_day for r in rows.select("load_day").distinct().orderBy("load_day").collect()]


def load_days(rows: DataFrame, wh: Warehouse, days: list[_dt.date]) -> None:
    """One star load per day, in order, with load id ``yyyy-MM-dd``."""
    for day in days:
        end = _dt.datetime.combine(day, _dt.time()) + _dt.timedelta(days=1)
        batch = rows.where(F.col("load_day") == F.lit(day)).drop("load_day")
        star_load.load_star(batch, wh, day.isoformat(), insert_dt=end)


def star_load_in_batches(spark: SparkSession, folder: str, year: int = 2024, month: int = 3
                         ) -> DataFrame:
    """Load the star one insert day of a month at a time; each member's key and first load day."""
    root = work_root(spark, "star_load_in_batches")
    wh = Warehouse(spark, f"{root}/warehouse")
    days = [_dt.date(year, month, day + 1) for day in range(calendar.monthrange(year, month)[1])]
    load_days(split_by_day(spark, folder, root), wh, days)
    return star_load.dimension_members(wh).select(
        "dimension", "member", "skey", F.to_date("load_id").alias("first_load_day"))


def build_fact_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows of the washed starts against dimensions built from them, stamped 2024-04-01."""
    washed = wash.wash(_operational(spark, folder))
    # The members feed the key numbering and the four lookups; checkpoint them once.
    members = materialize(star.stage_members(washed), "members")
    sizes = star.member_counts(members)
    dims = star.dimensions_in_memory(washed, members, sizes)
    return star.build_fact(washed, dims, F.lit(FACT_LOAD_TIME).cast("timestamp_ntz"),
                           batch_members=members, sizes=sizes)


# --- reference SQL (DuckDB dialect) --------------------------------------------------------------

WASH_QUARANTINE_SQL = r"""
SELECT datetime, videotitle, events, create_time,
  CASE WHEN datetime IS NULL THEN 'null' ELSE 'format' END AS reason
FROM video_init
WHERE strpos(events, '206') > 0 AND strpos(videotitle, '|') > 0
  AND (CASE WHEN regexp_full_match(datetime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z')
            THEN try_strptime(datetime, '%Y-%m-%dT%H:%M:%S.%gZ') END) IS NULL"""

_MEMBERS = r"""
members AS (
  SELECT DISTINCT 'datetime' AS dimension, strftime(event_time, '%Y%m%d%H%M') AS member, batch FROM ok
  UNION SELECT DISTINCT 'platform', platform, batch FROM ok
  UNION SELECT DISTINCT 'site', site, batch FROM ok
  UNION SELECT DISTINCT 'video', video, batch FROM ok
)"""

_OK_BATCHED = ("ok AS (SELECT *, CASE WHEN create_time < TIMESTAMP '2024-03-16 00:00:00' "
               "THEN 1 ELSE 2 END AS batch FROM washed WHERE event_time IS NOT NULL)")

STAGE_DIMENSION_MEMBERS_SQL = ("WITH " + wash.WASHED_STARTS_SQL + ",\n" + _OK_BATCHED + ",\n"
                               + _MEMBERS + "\nSELECT DISTINCT dimension, member FROM members")

NEW_DIMENSION_MEMBERS_SQL = ("WITH " + wash.WASHED_STARTS_SQL + ",\n" + _OK_BATCHED + ",\n"
                             + _MEMBERS + "\nSELECT dimension, member FROM members WHERE batch = 2"
                             " EXCEPT SELECT dimension, member FROM members WHERE batch = 1")

ASSIGN_SURROGATE_KEYS_SQL = ("WITH " + wash.WASHED_STARTS_SQL + ",\n" + _OK_BATCHED + ",\n"
                             + _MEMBERS + r""",
firsts AS (SELECT dimension, member, min(batch) AS load_no FROM members GROUP BY ALL)
SELECT dimension, member,
  row_number() OVER (PARTITION BY dimension ORDER BY load_no, member) AS skey,
  CAST(load_no AS INTEGER) AS load_no
FROM firsts""")

BUILD_FACT_ROWS_SQL = ("WITH " + wash.WASHED_STARTS_SQL + r""",
ok AS (SELECT *, strftime(event_time, '%Y%m%d%H%M') AS minute_key FROM washed
       WHERE event_time IS NOT NULL)
SELECT
  dense_rank() OVER (ORDER BY minute_key) AS datetime_skey,
  dense_rank() OVER (ORDER BY platform) AS platform_skey,
  dense_rank() OVER (ORDER BY site) AS site_skey,
  dense_rank() OVER (ORDER BY video) AS video_skey,
  TIMESTAMP '2024-04-01 00:00:00' AS insert_dt
FROM ok""")

STAR_LOAD_IN_BATCHES_SQL = ("WITH " + wash.WASHED_STARTS_SQL + r""",
ok AS (SELECT *, CAST(create_time AS DATE) AS batch FROM washed WHERE event_time IS NOT NULL
       AND create_time >= TIMESTAMP '2024-03-01' AND create_time < TIMESTAMP '2024-04-01'),
members AS (
  SELECT DISTINCT 'datetime' AS dimension, strftime(event_time, '%Y%m%d%H%M') AS member, batch FROM ok
  UNION SELECT DISTINCT 'platform', platform, batch FROM ok
  UNION SELECT DISTINCT 'site', site, batch FROM ok
  UNION SELECT DISTINCT 'video', video, batch FROM ok
),
firsts AS (SELECT dimension, member, min(batch) AS first_load_day FROM members GROUP BY ALL)
SELECT dimension, member,
  row_number() OVER (PARTITION BY dimension ORDER BY first_load_day, member) AS skey,
  first_load_day
FROM firsts""")
