"""Inputs at the edges of the file formats, and batches that arrive again."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starload import schemas
from starload.operators import monitor
from starload.plans import feeds, quality
from starload.sources import csv_text, json_text
from starload.streaming import jobs
from starload.warehouse import Warehouse


@pytest.mark.parametrize("data, records", [("", 0), ("\n", 1), ("a,b,c", 1), ("a,b,c\n", 1),
                                           ("a,b,c\n\n", 2)])
def test_blank_lines_are_records(spark, data, records):
    body = F.lit("datetime,videotitle,events\n" + data)
    assert spark.range(1).select(F.size(csv_text.parse_records(body))).first()[0] == records


def test_deep_nesting_makes_a_file_bad():
    assert json_text.split_body("[" * 100_000) is None
    assert json_text.split_body('{"a": 1}') == ['{"a": 1}']


def test_numbers_keep_their_text(spark):
    # Made-up documents for the test: one array, with numbers that parsers like to rewrite.
    body = '[{"EVENTS": 206.50, "VIDEOTITLE": 1e3} , {"EVENTS":-0,"DATETIME":"\\"EVENTS\\": 1.0"},7, true]'
    docs = spark.createDataFrame([(text,) for text in json_text.split_body(body)], "document string")
    rows = json_text.project_raw(docs).select("datetime", "videotitle", "events").collect()
    assert [tuple(row) for row in rows] == [
        (None, "1e3", "206.50"), ('"EVENTS": 1.0', None, "-0"), (None, None, None),
        (None, None, None)]


def test_landed_rows_survive_a_replay(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    files = spark.createDataFrame([("one.json", dt.datetime(2024, 3, 1), '{"DATETIME": "x"}')],
                                  "file_name string, arrived_at timestamp_ntz, body string")

    def follow():
        jobs.drain(jobs.start_json_to_raw(spark, wh, f"{scratch}/offset", trigger=jobs.DRAIN))

    feeds.ingest_json(files, wh, "first")
    follow()
    feeds.ingest_json(files, wh, "first")
    follow()
    assert wh.read(feeds.VIDEO_RAW, schemas.VIDEO_RAW).count() == 1


def test_far_gap_has_a_row_for_each_day(spark):
    starts = spark.createDataFrame([(dt.datetime(2024, 3, 1, 23, 58),), (dt.datetime(2024, 3, 4, 0, 1),),
                                    (dt.datetime(2024, 3, 4, 0, 4),)], "datetime timestamp_ntz")
    rows = {(row.gap_start, row.gap_end, row.minutes) for row in quality.minute_gaps(starts).collect()}
    assert rows == {
        (dt.datetime(2024, 3, 1, 23, 59), dt.datetime(2024, 3, 1, 23, 59), 1),
        (dt.datetime(2024, 3, 2), dt.datetime(2024, 3, 2, 23, 59), 1440),
        (dt.datetime(2024, 3, 3), dt.datetime(2024, 3, 3, 23, 59), 1440),
        (dt.datetime(2024, 3, 4), dt.datetime(2024, 3, 4), 1),
        (dt.datetime(2024, 3, 4, 0, 2), dt.datetime(2024, 3, 4, 0, 3), 2)}


def test_failure_mail_names_cursor_and_time(spark):
    alerts = spark.createDataFrame([(1, "2024-03-01 00:00:00", "12:30")],
                                   "batch_id long, cursor_value string, failure_time string")
    body = monitor.failure_mail(alerts).first().body
    assert "2024-03-01 00:00:00" in body and "12:30" in body
