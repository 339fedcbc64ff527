"""The whole way from the operational table to the star, as runs that a scheduler starts.

A run extracts the rows above the stored cursor, publishes them as JSON record files, lands the files,
appends their documents to the raw table and loads the new raw rows into the star. Each step leaves what
it has completed alone, so a run that stopped anywhere is started again under its own id.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload import schemas
from starload.operators import extract
from starload.plans import extraction, feeds, star_jobs, star_load
from starload.session import materialize, work_root
from starload.sources import csv_blocks
from starload.warehouse import Warehouse

DUMP = "dump"
DUMP_BAD = "dump_bad"
#: The example's dump holds what was inserted up to this time.
DUMPED_UPTO = _dt.datetime(2024, 3, 15, 12)


def run(source: DataFrame, wh: Warehouse, run_id: str, upto: _dt.datetime) -> None:
    """One scheduled run over the rows inserted at or before ``upto``."""
    records = f"{wh.root}/records/{run_id}"
    extraction.extract_incremental(source, wh, records, upper=upto, now=upto)
    # A run that stopped after its cursor was saved has published its rows already: land the whole
    # folder, not only what was extracted now.
    files = wh.spark.read.text(records, wholetext=True, recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.lit(upto).cast("timestamp_ntz").alias("arrived_at"), F.col("value").alias("body"))
    feeds.ingest_json(files, wh, run_id)
    this_run = F.col("load_id") == run_id
    feeds.json_to_raw(feeds.landed_documents(wh).where(this_run), wh, run_id)
    star_load.load_star(feeds.raw_rows(wh, "json").where(this_run), wh, run_id, insert_dt=upto,
                        check_lengths=True)


def database_to_star(spark: SparkSession, folder: str) -> DataFrame:
    """One run per insert day into an empty star; starts per run, minute, platform, site and video."""
    root = work_root(spark, "database_to_star")
    wh, rows = Warehouse(spark, f"{root}/warehouse"), star_jobs.split_by_day(spark, folder, root)
    for day in star_jobs.days_of(rows):
        # Earlier days are below the cursor; by their partitions they are not even read.
        run(rows.where(F.col("load_day") == F.lit(day)), wh, day.isoformat(),
            _dt.datetime.combine(day, _dt.time.max))
    return (star_load.fact_with_members(wh, keep=("load_id",))
            .groupBy(F.to_date("load_id").alias("run_day"), "minute_key", "platform", "site", "video")
            .agg(F.count(F.lit(1)).alias("starts")))


def load_dump(wh: Warehouse, path: str, upto: _dt.datetime) -> None:
    """Fill an empty star from a CSV dump of the rows inserted until ``upto``; runs go on from there.

    Records are judged one by one, so that a bad one stops nothing; those are kept in ``DUMP_BAD``. The
    cursor is stored last. A load that stopped is started again, and a finished one is left alone.
    """
    if not wh.finished(DUMP):
        judged = materialize(csv_blocks.judge_records(wh.spark, path), "dump-judged")
        wh.write_partition(judged.where("outcome = 'bad'").select("file_name", "record_no", "record_text"),
                           DUMP_BAD, DUMP)
        star_load.load_star(judged.where("outcome = 'loaded'"), wh, DUMP, insert_dt=upto,
                            check_lengths=True)
    if extract.current_cursor(wh.read(extraction.CURSORS, schemas.CURSOR_LOG)) is None:
        extraction.save_cursor(wh, upto, upto)


def bootstrap_star(spark: SparkSession, folder: str) -> DataFrame:
    """A star filled from one large CSV dump and continued by daily runs; starts by what loaded them."""
    root = work_root(spark, "bootstrap_star")
    wh, rows = Warehouse(spark, f"{root}/warehouse"), star_jobs.split_by_day(spark, folder, root)
    dumped = F.col("create_time") <= F.lit(DUMPED_UPTO).cast("timestamp_ntz")
    # One task writes the file, so it reads no later days.
    to_dump = rows.where(dumped & (F.col("load_day") <= F.lit(DUMPED_UPTO.date())))
    feeds.write_csv(to_dump.select("datetime", "videotitle", "events").coalesce(1),
                    f"{root}/dump", compression=None, rows_per_file=1 << 33)
    load_dump(wh, f"{root}/dump", DUMPED_UPTO)
    for day in star_jobs.days_of(rows.where(~dumped)):
        run(rows.where(F.col("load_day") == F.lit(day)), wh, day.isoformat(),
            _dt.datetime.combine(day, _dt.time.max))
    phase = F.when(F.col("load_id") == DUMP, "dump").otherwise("runs")
    return (star_load.fact_with_members(wh, keep=("load_id",))
            .groupBy(phase.alias("phase"), "minute_key", "platform", "site", "video")
            .agg(F.count(F.lit(1)).alias("starts")))


# --- reference SQL (DuckDB dialect) --------------------------------------------------------------

DATABASE_TO_STAR_SQL = ("WITH " + star_jobs.wash.WASHED_STARTS_SQL + r"""
SELECT CAST(create_time AS DATE) AS run_day, strftime(event_time, '%Y%m%d%H%M') AS minute_key,
  platform, site, video, count(*) AS starts
FROM washed
WHERE event_time IS NOT NULL AND length(videotitle) <= 200 AND length(events) <= 150
GROUP BY ALL""")

BOOTSTRAP_STAR_SQL = ("WITH " + star_jobs.wash.WASHED_STARTS_SQL + r"""
SELECT CASE WHEN create_time <= TIMESTAMP '2024-03-15 12:00:00' THEN 'dump' ELSE 'runs' END AS phase,
  strftime(event_time, '%Y%m%d%H%M') AS minute_key, platform, site, video, count(*) AS starts
FROM washed
WHERE event_time IS NOT NULL AND length(videotitle) <= 200 AND length(events) <= 150
GROUP BY ALL""")
