"""Streaming jobs: batch splits, restarts with and without new files, stream equals batch."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from starload.operators import changes, star, wash
from starload.plans import feeds, logs, records, star_load
from starload.sources import csv_text, json_text
from starload.sources.tables import read_table
from starload.streaming import jobs
from starload.streaming.consumers import unread
from starload.warehouse import Warehouse
from tests.compare import spark_bag


def split_into_files(spark, folder, name, key, parts, target):
    """Write table ``name`` as ``parts`` Parquet files under ``target`` (one per key bucket)."""
    df = read_table(spark, folder, name)
    bucket = F.pmod(F.xxhash64(key), F.lit(parts))
    for i in range(parts):
        df.where(bucket == i).coalesce(1).write.parquet(os.path.join(target, f"part{i}"))
    return [os.path.join(target, f"part{i}") for i in range(parts)]


def staged_stream(spark, folder, name, key, parts, scratch):
    """A stream folder that starts empty; returns it and the part folders to move in."""
    parts_dir = os.path.join(scratch, "parts")
    pieces = split_into_files(spark, folder, name, key, parts, parts_dir)
    stream_dir = os.path.join(scratch, "stream")
    os.makedirs(stream_dir)
    return stream_dir, pieces


def arrive(piece, stream_dir, i):
    for f in os.listdir(piece):
        if f.endswith(".parquet"):
            os.link(os.path.join(piece, f), os.path.join(stream_dir, f"{i:03d}-{f}"))


def test_csv_stream_split_and_restart(spark, sf001, scratch):
    stream_dir, pieces = staged_stream(spark, sf001, "csv_files", "file_name", 3, scratch)
    wh, ckpt = Warehouse(spark, scratch + "/wh"), scratch + "/ckpt"
    arrive(pieces[0], stream_dir, 0)
    arrive(pieces[1], stream_dir, 1)
    jobs.drain(jobs.start_csv_ingest(spark, stream_dir, wh, ckpt, max_files=1))
    first = feeds.raw_rows(wh, "csv").count()
    jobs.drain(jobs.start_csv_ingest(spark, stream_dir, wh, ckpt, max_files=1))
    assert feeds.raw_rows(wh, "csv").count() == first          # restart, no new file
    arrive(pieces[2], stream_dir, 2)
    jobs.drain(jobs.start_csv_ingest(spark, stream_dir, wh, ckpt, max_files=1))
    got = spark_bag(feeds.raw_rows(wh, "csv").select(
        "file_name", "position", "datetime", "videotitle", "events"))
    want = spark_bag(csv_text.good_records(read_table(spark, sf001, "csv_files")))
    assert got == want


def test_star_stream_equals_batch(spark, sf001, scratch):
    stream_dir, pieces = staged_stream(spark, sf001, "video_init", "create_time", 3, scratch)
    for i, piece in enumerate(pieces):
        arrive(piece, stream_dir, i)
    wh, ckpt = Warehouse(spark, scratch + "/wh"), scratch + "/ckpt"
    jobs.drain(jobs.start_star_load(spark, stream_dir, wh, ckpt, trigger=jobs.DRAIN,
                                    max_files=1))
    got = spark_bag(star_load.fact_with_members(wh)
                    .groupBy("minute_key", "platform", "site", "video").count())
    washed = wash.wash(read_table(spark, sf001, "video_init"))
    want = spark_bag(washed.groupBy(F.translate(F.substring(F.col("datetime").cast("string"), 1, 16),
                                                "-: ", "").alias("m"), "platform", "site", "video")
                     .count())
    assert got == want
    for d in ("datetime", "video"):
        dim = star_load.read_dimension(wh, d)
        assert dim.count() == dim.select("member").distinct().count()


def test_minute_counts_stream(spark, sf001, scratch):
    stream_dir, pieces = staged_stream(spark, sf001, "video_init", "create_time", 3, scratch)
    wh, ckpt = Warehouse(spark, scratch + "/wh"), scratch + "/ckpt"
    for i, piece in enumerate(pieces):
        arrive(piece, stream_dir, i)
        jobs.drain(jobs.start_starts_per_minute(spark, stream_dir, wh, ckpt, trigger=jobs.DRAIN))
    washed = wash.wash(read_table(spark, sf001, "video_init"))
    want = spark_bag(washed.groupBy(star.member_column("datetime")).count())
    assert spark_bag(jobs.minute_counts(wh)) == want


def test_record_stream_drops_redeliveries(spark, sf001, scratch):
    stream_dir, pieces = staged_stream(spark, sf001, "record_batches", "batch_id", 2, scratch)
    for i, piece in enumerate(pieces):
        arrive(piece, stream_dir, i)
    wh, ckpt = Warehouse(spark, scratch + "/wh"), scratch + "/ckpt"
    jobs.drain(jobs.start_records_to_raw(spark, stream_dir, wh, ckpt, max_files=1))
    # The same rules in plain Python: a record counts if its payload parses as one object.
    want = {}
    for r in records.unnest_records(read_table(spark, sf001, "record_batches")).collect():
        try:
            value = json.loads(r.payload)
        except (TypeError, ValueError):
            continue
        if isinstance(value, dict):
            want[r.sequence_number] = tuple(
                v if v is None or isinstance(v, str) else json.dumps(v)
                for v in (value.get(key) for key in ("DATETIME", "VIDEOTITLE", "EVENTS")))
    out = wh.read(jobs.STREAM_RAW, jobs._STREAM_RAW_SCHEMA).collect()
    assert len(out) == len(want)
    assert {r.sequence_number: (r.datetime, r.videotitle, r.events) for r in out} == want


def test_alert_and_change_streams_equal_batch(spark, sf001, scratch):
    stream_dir, pieces = staged_stream(spark, sf001, "log_batches", "batch_id", 2, scratch)
    for i, piece in enumerate(pieces):
        arrive(piece, stream_dir, i)
    wh = Warehouse(spark, scratch + "/wh")
    jobs.drain(jobs.start_error_alerts(spark, stream_dir, wh, scratch + "/ck1", max_files=1))
    batch = logs.log_error_alerts(spark, sf001)
    streamed = wh.read(jobs.STREAM_ALERTS, batch.schema).drop("load_id")
    assert spark_bag(streamed) == spark_bag(batch)
    got = spark_bag(jobs.stream_change_capture(spark, sf001))
    assert got == spark_bag(changes.capture_inserts(read_table(spark, sf001, "change_events")))


def test_pending_changes_are_the_later_files(spark, sf001):
    later = read_table(spark, sf001, "json_files").where(
        F.col("arrived_at") >= F.lit(jobs.PENDING_FROM).cast("timestamp_ntz"))
    want = spark_bag(json_text.documents(later).select("file_name", "doc_no"))
    assert spark_bag(jobs.pending_changes(spark, sf001)) == want and want


def test_follower_of_an_empty_table(spark, sf001, scratch):
    wh, ckpt = Warehouse(spark, scratch + "/wh"), scratch + "/ckpt"

    def pending():
        return feeds.landed_documents(wh).count(), unread(
            wh, feeds.JSON_RAW, feeds.LANDED, jobs.RAW_PROJECTION).count()

    jobs.drain(jobs.start_json_to_raw(spark, wh, ckpt, trigger=jobs.DRAIN))
    assert pending() == (0, 0)
    feeds.ingest_json(read_table(spark, sf001, "json_files"), wh, "land-1")
    landed = feeds.landed_documents(wh).count()
    assert pending() == pending() == (landed, landed)
    for _ in range(2):
        jobs.drain(jobs.start_json_to_raw(spark, wh, ckpt, trigger=jobs.DRAIN))
        assert pending() == (landed, 0)
        got = spark_bag(feeds.raw_rows(wh, "json").select(
            "file_name", F.col("position"), "datetime", "videotitle", "events"))
        assert got == spark_bag(feeds.json_documents_to_raw(spark, sf001))


def starts_per_member(raw):
    washed = wash.wash(raw)
    return spark_bag(washed.groupBy(star.member_column("datetime").alias("minute"), "platform",
                                    "site", "video").count())


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_star_from_both_feeds_equals_a_batch_wash(spark, request, data):
    folder = request.getfixturevalue(data)
    want = starts_per_member(feeds.video_raw_from_feeds(spark, folder))
    assert spark_bag(jobs.stream_feeds_to_star(spark, folder)) == want


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_star_from_the_change_log_equals_its_inserts(spark, request, data):
    folder = request.getfixturevalue(data)
    inserted = changes.capture_inserts(read_table(spark, folder, "change_events")).where(
        "table_name = 'video_init' and coalesce(length(datetime), 0) <= 30 "
        "and coalesce(length(videotitle), 0) <= 200 and coalesce(length(events), 0) <= 150")
    assert spark_bag(jobs.change_log_to_star(spark, folder)) == starts_per_member(inserted)


def test_raw_rows_reach_the_star_once_over_restarts(spark, scratch):
    wh = Warehouse(spark, scratch + "/wh")
    # Made-up documents for the test.
    files = [(f"{i}.json", dt.datetime(2024, 3, i), json.dumps(
        {"DATETIME": f"2024-03-0{i}T00:00:00.000Z", "VIDEOTITLE": "App|live|A", "EVENTS": "206"}))
        for i in (1, 2, 3)]
    for i, file in enumerate(files):
        landed = spark.createDataFrame([file], "file_name string, arrived_at timestamp_ntz, "
                                               "body string")
        for _ in range(2):  # each file is delivered again after the star has read it
            feeds.ingest_json(landed, wh, f"file-{i}")
            jobs.drain(jobs.start_json_to_raw(spark, wh, scratch + "/raw", trigger=jobs.DRAIN))
            jobs.drain(jobs.start_raw_to_star(spark, wh, scratch + "/star", trigger=jobs.DRAIN))
    assert star_load.read_fact(wh).count() == 3
    assert [r.skey for r in star_load.read_dimension(wh, "video").collect()] == [1]


def test_json_and_change_streams_resume_without_repeats(spark, sf001, scratch):
    from starload import schemas
    json_dir, json_parts = staged_stream(spark, sf001, "json_files", "file_name", 3,
                                         scratch + "/j")
    log_dir, log_parts = staged_stream(spark, sf001, "change_events", "log_pos", 3,
                                       scratch + "/c")
    wh = Warehouse(spark, scratch + "/wh")
    for i in range(3):
        arrive(json_parts[i], json_dir, i)
        arrive(log_parts[i], log_dir, i)
        jobs.drain(jobs.start_json_ingest(spark, json_dir, wh, scratch + "/ck-json"))
        jobs.drain(jobs.start_change_capture(spark, log_dir, wh, scratch + "/ck-log",
                                             scratch + "/records"))
    # a restart with nothing new changes nothing
    jobs.drain(jobs.start_json_ingest(spark, json_dir, wh, scratch + "/ck-json"))
    landed = spark_bag(feeds.landed_documents(wh).select("file_name", "doc_no", "document"))
    assert landed == spark_bag(json_text.documents(read_table(spark, sf001, "json_files")))
    captured = spark_bag(wh.read(jobs.CAPTURED, schemas.CAPTURED_INSERTS).drop("load_id"))
    assert captured == spark_bag(changes.capture_inserts(read_table(spark, sf001,
                                                                    "change_events")))
    published = spark.read.text(scratch + "/records").count()
    assert published == sum(captured.values())
