"""Staged CSV and JSON files: dialect cases, verdicts, round trips, brute-force agreement."""

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starload.plans import feeds
from starload.sources import csv_text, json_text
from starload.sources.tables import read_table
from tests import csv_oracle

HEADER = "datetime,videotitle,events\n"


def staged(spark, bodies):
    rows = [(f"f{i}.csv", None, body) for i, body in enumerate(bodies)]
    return spark.createDataFrame(rows, "file_name string, arrived_at timestamp_ntz, body string")


def test_dialect_values(spark):
    # A made-up staged file exercising each rule of the dialect.
    body = HEADER + ('a,"x, y",206\n'
                     'b,"say ""hi""",\n'
                     '"c","line\nbreak",\\N\n'
                     ' d , padded ,""\n'
                     'NULL,,"206"\n')
    rows = csv_text.good_records(staged(spark, [body])).orderBy("record_no").collect()
    assert [tuple(r)[1:] for r in rows] == [
        (1, "a", "x, y", "206"), (2, "b", 'say "hi"', None), (3, "c", "line\nbreak", None),
        (4, " d ", " padded ", ""), (5, "NULL", None, "206")]
    explicit = csv_text.good_records(staged(spark, [body]), csv_text.EXPLICIT_NULL_TOKENS)
    assert explicit.where("record_no = 5").first().datetime is None


@pytest.mark.parametrize("bad", ["a,b\n", "a,b,c,d\n", "a," + "t" * 201 + ",206\n",
                                 'a,"open,206\n', 'a,"x"y,206\n'])
def test_one_bad_record_skips_the_file(spark, bad):
    clean = HEADER + "a,b|c,206\n"
    files = staged(spark, [clean, clean + bad + "z,y,206\n"])
    verdicts = {r.file_name: (r.loaded, r.records)
                for r in csv_text.file_verdicts(files).collect()}
    assert verdicts == {"f0.csv": (True, 1), "f1.csv": (False, None)}
    assert {r.file_name for r in csv_text.good_records(files).collect()} == {"f0.csv"}


def test_header_only_and_no_final_newline(spark):
    files = staged(spark, ["datetime,videotitle,events", HEADER, HEADER + "a,b,c"])
    got = {r.file_name: r.records for r in csv_text.file_verdicts(files).collect()}
    assert got == {"f0.csv": 0, "f1.csv": 0, "f2.csv": 1}


def test_loader_split_pads_and_routes(spark):
    body = HEADER + "a,b\n" + "a," + "t" * 201 + ",206\n" + ",,\n" + "a,b,c,d\n" + 'x,"open\n'
    judged = csv_text.judge_records(staged(spark, [body])).orderBy("record_no").collect()
    got = [tuple(r)[1:6] for r in judged]
    assert [r.record_text for r in judged][:2] == ["a,b", "a," + "t" * 201 + ",206"]
    assert got == [(1, "loaded", "a", "b", None), (2, "bad", None, None, None),
                   (3, "discarded", None, None, None), (4, "bad", None, None, None),
                   (5, "bad", None, None, None)]


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_csv_parser_agrees_with_brute_force(spark, request, data):
    files = read_table(spark, request.getfixturevalue(data), "csv_files")
    want, judged = [], []
    for row in files.collect():
        want += csv_oracle.good_rows(row.file_name, row.body) or []
        judged += csv_oracle.judged_rows(row.file_name, row.body)
    got = sorted(tuple(r) for r in csv_text.good_records(files).collect())
    assert got == sorted(want)
    assert sorted(tuple(r)[:6] for r in csv_text.judge_records(files).collect()) == sorted(judged)


def test_null_token_law(spark, sf001):
    files = read_table(spark, sf001, "csv_files")
    plain = {(r.file_name, r.record_no): r for r in csv_text.good_records(files).collect()}
    explicit = {(r.file_name, r.record_no): r
                for r in csv_text.good_records(files, csv_text.EXPLICIT_NULL_TOKENS).collect()}
    assert plain.keys() == explicit.keys()
    for key, row in plain.items():
        for col in csv_text.RAW_COLUMNS:
            want = None if row[col] == "NULL" else row[col]
            assert explicit[key][col] == want


def test_export_round_trip_keeps_rows(spark, odd):
    back = feeds.export_raw_csv(spark, odd)
    source = read_table(spark, odd, "video_init")
    assert back.exceptAll(source).count() == 0 and source.exceptAll(back).count() == 0


def test_written_csv_tells_null_from_text(spark, scratch):
    # Made-up values for the test.
    rows = spark.createDataFrame([("\\N", None, ""), ("a\"b", "x,\ny", " NULL "), (None, None, None),
                                  ("\"", "\r", "é")], "a string, b string, c string").coalesce(1)
    feeds.write_csv(rows, f"{scratch}/csv", rows_per_file=3)
    bodies = spark.read.text(f"{scratch}/csv", wholetext=True)
    assert bodies.count() == 2 and bodies.where("value not like 'a,b,c\n%'").count() == 0
    back = bodies.select(F.explode(csv_text.parse_records(F.col("value"))).alias("rec"))
    assert Counter(tuple(r.rec["values"]) for r in back.collect()) == Counter(map(tuple, rows.collect()))


# --- JSON ----------------------------------------------------------------------------------

# Made-up player records for the test; one title holds "}{" to trap naive splitting.
RECORDS = [{"DATETIME": "2024-03-01T00:00:00.000Z", "VIDEOTITLE": "a|}{b|c", "EVENTS": "206"},
           {"DATETIME": None, "VIDEOTITLE": "x|y", "EVENTS": "157"},
           {"DATETIME": "2024-03-01T00:00:01.000Z", "VIDEOTITLE": "é|🎬", "EVENTS": "206"}]


@pytest.mark.parametrize("body", [
    "\n".join(json.dumps(r) for r in RECORDS),
    "\n".join(json.dumps(r) for r in RECORDS) + "\n",
    json.dumps(RECORDS),
    "".join(json.dumps(r, ensure_ascii=False) for r in RECORDS),
])
def test_json_layouts_give_three_documents(body):
    docs = json_text.split_body(body)
    assert [json.loads(d) for d in docs] == RECORDS


@pytest.mark.parametrize("body", ['{"a": 1}{"b": ', '{"a": NaN}', '{"a": 1} x', '[1, 2'])
def test_bad_json_bodies(body):
    assert json_text.split_body(body) is None


def test_cut_off_file_is_skipped_whole(spark):
    files = spark.createDataFrame([("good", None, json.dumps(RECORDS[0])),
                                   ("cut", None, json.dumps(RECORDS[0]) + '\n{"DATETIME": "20')],
                                  "file_name string, arrived_at timestamp_ntz, body string")
    verdicts = {r.file_name: (r.loaded, r.documents)
                for r in json_text.file_verdicts(files).collect()}
    assert verdicts == {"good": (True, 1), "cut": (False, None)}


def test_bodies_are_split_once_and_few_at_a_time(spark):
    files = spark.createDataFrame([("good", None, json.dumps(RECORDS))],
                                  "file_name string, arrived_at timestamp_ntz, body string")
    documents = json_text.documents(files)
    assert documents.count() == 3
    plan = documents._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("BatchEvalPython") == 1 and "ArrowEvalPython" not in plan


def test_projection_rules(spark):
    docs = spark.createDataFrame([
        ('{"DATETIME": "t", "VIDEOTITLE": "a|b"}',),
        ('{"datetime": "t", "videotitle": "a|b", "events": "206"}',),
        ('{"DATETIME": null, "VIDEOTITLE": "a|b", "EVENTS": 206}',),
        ('{"schema": "s", "table": "t", "type": "WriteRowsEvent", "row": {"values": {}}}',),
        ('[1, 2]',),
    ], "document string")
    got = [tuple(r)[1:] for r in json_text.project_raw(docs).collect()]
    assert got == [("t", "a|b", None), (None, None, None), (None, "a|b", "206"),
                   (None, None, None), (None, None, None)]


def test_json_verdicts_on_tables(spark, sf001):
    files = read_table(spark, sf001, "json_files")
    want = {}
    for row in files.collect():
        docs = json_text.split_body(row.body)
        want[row.file_name] = (docs is not None, None if docs is None else len(docs))
    got = {r.file_name: (r.loaded, r.documents)
           for r in json_text.file_verdicts(files).collect()}
    assert got == want


def test_feeds_union_law(spark, sf001):
    raw = feeds.video_raw_from_feeds(spark, sf001)
    csv_rows = feeds.ingest_csv_files(spark, sf001).count()
    json_rows = feeds.json_documents_to_raw(spark, sf001).count()
    assert raw.count() == csv_rows + json_rows
    assert raw.groupBy("file_name", "position").count().where("count > 1").count() == 0


def test_ingest_twice_loads_nothing_new(spark, sf001, scratch):
    from starload.warehouse import Warehouse
    wh = Warehouse(spark, scratch)
    files = read_table(spark, sf001, "csv_files")
    skipped = feeds.ingest_csv(files, wh, "a").count()
    first = feeds.raw_rows(wh, "csv").count()
    assert feeds.ingest_csv(files, wh, "b").count() == 0
    assert feeds.raw_rows(wh, "csv").count() == first
    feeds.ingest_csv(files, wh, "a")  # replaying load "a" rewrites the same partition
    assert feeds.raw_rows(wh, "csv").count() == first
    verdicts = csv_text.file_verdicts(files)
    assert skipped == verdicts.where(~F.col("loaded")).count()


def test_stage_folder_reads_like_the_table(spark, sf001, scratch):
    import gzip
    import os

    from starload.sources import stage
    rows = read_table(spark, sf001, "csv_files").collect()
    for i, r in enumerate(rows):
        opener = gzip.open if i % 2 else open
        name = os.path.join(scratch, f"file{i}.csv" + (".gz" if i % 2 else ""))
        with opener(name, "wt", encoding="utf-8", newline="") as out:
            out.write(r.body)
    staged_files = stage.read_stage(spark, scratch)
    assert sorted(r.body for r in staged_files.collect()) == sorted(r.body for r in rows)
    manifest = stage.list_stage(spark, scratch, "*.csv")
    assert manifest.count() == (len(rows) + 1) // 2
    got = csv_text.good_records(staged_files).count()
    assert got == csv_text.good_records(read_table(spark, sf001, "csv_files")).count()


def test_contract_checks(spark):
    from starload.operators import contracts
    df = spark.createDataFrame([("a" * 31, "t", None), ("ok", None, "206")],
                               "datetime string, videotitle string, events string")
    assert contracts.violation_counts(df, contracts.RAW_VIDEO) == {"datetime:too_long": 1}
    flags = [r.violation for r in contracts.violation_flags(df, contracts.RAW_VIDEO).collect()]
    assert flags == ["datetime:too_long", None]
    with pytest.raises(contracts.ContractViolation):
        contracts.enforce(df, contracts.RAW_VIDEO)


def test_feed_starts_split_by_source(spark, sf001):
    from starload.operators import wash
    got = {(r.source, r.platform, r.site): r.starts
           for r in feeds.feed_starts_by_platform_site(spark, sf001).collect()}
    csv_rows = feeds.ingest_csv_files(spark, sf001)
    json_rows = feeds.json_documents_to_raw(spark, sf001)
    for source, rows in (("csv", csv_rows), ("json", json_rows)):
        want = {(source, r.platform, r.site): r["count"]
                for r in wash.wash(rows).groupBy("platform", "site").count().collect()}
        assert {k: v for k, v in got.items() if k[0] == source} == want
