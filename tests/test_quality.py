"""Audits of the feeds and of the stored star."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starload.plans import extraction, feeds, quality, scheduled, star_load
from starload.sources.tables import read_table
from starload.warehouse import Warehouse
from tests.compare import diff, spark_bag, sql_bag


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_audit_accounts_for_every_record(spark, request, data):
    folder = request.getfixturevalue(data)
    rows = quality.feed_audit(spark, folder).collect()
    assert all(r.records == r.over_limit + r.not_starts + r.bad_time + r.fact_rows
               for r in rows if r.loaded)
    verdicts = Counter()
    for kind, job in (("csv", feeds.csv_file_verdicts), ("json", feeds.json_file_verdicts)):
        verdicts += Counter((kind, *r) for r in job(spark, folder).collect())
    assert Counter((r.kind, r.file_name, r.loaded, r.records) for r in rows) == verdicts
    starts = Counter()
    for r in feeds.feed_starts_by_platform_site(spark, folder).collect():
        starts[r.source] += r.starts
    audited = Counter()
    for r in rows:
        audited[r.kind] += r.fact_rows or 0
    assert audited == starts


def test_integrity_shows_the_load_that_broke(spark, scratch):
    # Made-up operational rows for the test: three loads, the second without starts.
    rows = spark.createDataFrame(
        [("1", "2024-03-01T10:00:00.000Z", "App|live|A", "206")] * 2
        + [("2", None, None, None), ("3", "2024-03-03T10:00:00.000Z", "App|live|B", "206"),
           ("3", "2024-03-03T10:00:00.000Z", "App|live|A", "206")],
        "load_id string, datetime string, videotitle string, events string")
    wh = Warehouse(spark, scratch)
    for load in ("1", "2", "3"):
        star_load.load_star(rows.where(F.col("load_id") == load), wh, load)

    def checks():
        return {tuple(r) for r in quality.integrity_per_load(wh, rows).collect()}

    sound = {("1", 2, 2, 0, 0, 0, 4, 0), ("2", 0, 0, 0, 0, 0, 0, 0), ("3", 2, 2, 0, 0, 0, 2, 0)}
    assert checks() == sound
    stray = star_load.read_fact(wh).drop("load_id").limit(1).withColumn(
        "video_skey", F.lit(99).cast("long"))
    stray.write.mode("append").parquet(wh.partition_path(star_load.FACT, "1"))
    assert checks() == sound - {("1", 2, 2, 0, 0, 0, 4, 0)} | {("1", 2, 3, 0, 1, 1, 4, 0)}


def test_loads_by_day_are_sound(spark, sf001):
    rows = quality.star_integrity_by_load(spark, sf001).collect()
    days = read_table(spark, sf001, "video_init").select(F.to_date("create_time")).distinct().count()
    assert len(rows) == days
    for r in rows:
        assert r.fact_rows == r.starts
        assert (r.lost_starts, r.extra_facts, r.missing_keys, r.repeated_members) == (0, 0, 0, 0)


def test_scheduled_runs_move_every_start(spark, sf001):
    got = spark_bag(scheduled.database_to_star(spark, sf001))
    want = sql_bag(sf001, scheduled.DATABASE_TO_STAR_SQL)
    assert got == want, diff(got, want)


def test_a_scheduled_run_that_stops_anywhere_is_repeated(spark, scratch, monkeypatch):
    # Made-up operational rows for the test.
    rows = spark.createDataFrame(
        [("2024-03-01T10:00:00.000Z", "App|live|A", "206", dt.datetime(2024, 3, 1, 10))] * 2
        + [("bad", "App|live|B", "206", dt.datetime(2024, 3, 1, 11))],
        "datetime string, videotitle string, events string, create_time timestamp_ntz")
    end = dt.datetime(2024, 3, 1, 23, 59, 59)
    wh = Warehouse(spark, scratch)
    stopped = set()

    def stopping(write):
        def stop_after_each_table(self, df, table, load_id, *args, **named):
            write(self, df, table, load_id, *args, **named)
            if table not in stopped:
                stopped.add(table)
                raise RuntimeError("stopped")

        return stop_after_each_table

    for name in "write_partition", "append":
        monkeypatch.setattr(Warehouse, name, stopping(getattr(Warehouse, name)))
    for _ in range(20):
        try:
            scheduled.run(rows, wh, "2024-03-01", end)
            break
        except RuntimeError:
            continue
    assert len(stopped) >= 8
    assert star_load.read_fact(wh).count() == 2
    assert star_load.read_quarantine(wh).count() == 1
    assert wh.read(feeds.VIDEO_RAW, feeds.RAW_TABLE).count() == 3


def test_each_scheduled_run_reads_its_own_day_only(spark, sf001, monkeypatch):
    read = []
    monkeypatch.setattr(scheduled, "run", lambda rows, wh, run_id, upto: read.append(
        (run_id, {str(r[0]) for r in rows.select(F.to_date("create_time")).distinct().collect()})))
    scheduled.database_to_star(spark, sf001)
    assert len(read) > 20 and all(days == {run_id} for run_id, days in read)


def test_records_are_published_in_files_of_bounded_size(spark, scratch, monkeypatch):
    monkeypatch.setattr(extraction, "RECORDS_PER_FILE", 4)
    records = spark.range(10).coalesce(1).selectExpr("'default' as partition_key", "string(id) as record")
    extraction.publish_records(records, f"{scratch}/records")
    files = spark.read.text(f"{scratch}/records", wholetext=True).select("value").collect()
    assert sorted(len(f.value.split()) for f in files) == [2, 4, 4]
    assert sorted(" ".join(f.value for f in files).split()) == [str(n) for n in range(10)]
