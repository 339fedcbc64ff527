"""Extraction: strict cursor, publish-then-save, restart without a second copy, hourly rounds."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starload import schemas
from starload.operators import extract
from starload.plans import extraction
from starload.sources.tables import read_table
from starload.warehouse import Warehouse

T0 = dt.datetime(2024, 3, 1, 10, 0, 0)


def operational(spark, times):
    # Made-up operational rows for the test, one per insert time.
    rows = [(f"2024-03-01T00:00:0{i}.000Z", "news|live|A", "206", t) for i, t in enumerate(times)]
    return spark.createDataFrame(rows, schemas.VIDEO_INIT)


def cursor_log(spark, values):
    rows = [(i + 1, extraction.CURSOR_NAME, v, dt.datetime(2024, 3, 1)) for i, v in
            enumerate(values)]
    return spark.createDataFrame(rows, schemas.CURSOR_LOG)


def test_only_rows_after_the_cursor(spark, scratch):
    wh = Warehouse(spark, scratch)
    extraction.seed_cursor_store(wh, cursor_log(spark, [f"'{T0:%Y-%m-%d %H:%M:%S}'", "'None'"]))
    rows = operational(spark, [T0 - dt.timedelta(seconds=1), T0, T0 + dt.timedelta(seconds=1)])
    out = extraction.extract_incremental(rows, wh, scratch + "/records").collect()
    assert [r.create_time for r in out] == [T0 + dt.timedelta(seconds=1)]
    store = wh.read(extraction.CURSORS, schemas.CURSOR_LOG)
    assert extract.current_cursor(store) == T0 + dt.timedelta(seconds=1)
    published = spark.read.text(scratch + "/records").collect()
    assert len(published) == 1 and '"VIDEOTITLE":"news|live|A"' in published[0].value


def test_nothing_new_keeps_the_cursor(spark, scratch):
    wh = Warehouse(spark, scratch)
    extraction.seed_cursor_store(wh, cursor_log(spark, [f"'{T0:%Y-%m-%d %H:%M:%S}'"]))
    out = extraction.extract_incremental(operational(spark, [T0]), wh, scratch + "/records")
    assert out.count() == 0
    assert wh.read(extraction.CURSORS, schemas.CURSOR_LOG).count() == 1


def test_restart_before_saving_rewrites_the_same_extract(spark, scratch):
    wh = Warehouse(spark, scratch)
    extraction.seed_cursor_store(wh, cursor_log(spark, [f"'{T0:%Y-%m-%d %H:%M:%S}'"]))
    rows = operational(spark, [T0 + dt.timedelta(seconds=5)])
    # A first run that stopped after publishing: the same extract id is written again.
    extraction.extract_incremental(rows, wh, scratch + "/records")
    cursors = wh.read(extraction.CURSORS, schemas.CURSOR_LOG)
    # Empty the saved cursor's partition, as if the run had stopped before saving it.
    for r in cursors.where(F.col("load_id") != "seed").select("load_id").distinct().collect():
        wh.write_partition(spark.createDataFrame([], schemas.CURSOR_LOG), extraction.CURSORS,
                           r.load_id)
    extraction.extract_incremental(rows, wh, scratch + "/records")
    written = wh.read(extraction.EXTRACTS, extract.with_record(rows).schema)
    assert written.count() == 1
    assert spark.read.text(scratch + "/records").count() == 1


def test_rounds_extract_every_row_once_and_resume(spark, sf001, scratch):
    # Two made-up rows from outside the schedule belong to its first and its last round.
    outside = operational(spark, [dt.datetime(2023, 12, 31, 8), dt.datetime(2024, 5, 1, 9)])
    source = read_table(spark, sf001, "video_init").unionByName(outside)
    wh, hour = Warehouse(spark, scratch), dt.timedelta(hours=1)
    part = extraction.run_rounds(source, wh, extraction.ROUNDS_START, hour, 745, stop_after=300)
    assert part.count() == 300
    first = part.collect()
    full = extraction.run_rounds(source, wh, extraction.ROUNDS_START, hour, 745)
    rows = sorted(full.collect(), key=lambda r: r.round_no)
    assert [r.round_no for r in rows] == list(range(1, 746))
    assert set(first) <= set(rows)
    assert sum(r.rows for r in rows) == source.count()
    # brute force of the same rounds, one round at a time
    times = sorted(r.create_time for r in source.select("create_time").collect())
    cursor, want = extraction.ROUNDS_START, []
    for k in range(1, 746):
        upper = extraction.ROUNDS_START + hour * k if k < 745 else dt.datetime.max
        got = [t for t in times if (k == 1 or cursor < t) and t <= upper]
        cursor = max(got) if got else cursor
        want.append((k, len(got), cursor))
    assert [tuple(r) for r in rows] == want


def test_a_stop_keeps_the_rounds_stored_before_it(spark, scratch, monkeypatch):
    source = operational(spark, [T0 + dt.timedelta(minutes=90 * i) for i in range(4)])
    wh, hour, stored = Warehouse(spark, scratch), dt.timedelta(hours=1), []
    write = Warehouse.write_text

    def stop_at_fourth(self, path, text):
        if path.endswith("4.json"):
            write(self, path, text[:9])  # the file is cut off by the stop
            raise RuntimeError("stopped")
        write(self, path, text)

    monkeypatch.setattr(Warehouse, "write_text", stop_at_fourth)
    with pytest.raises(RuntimeError):
        extraction.run_rounds(source, wh, T0, hour, 6)
    assert extraction.stored_rounds(wh).count() == 3
    monkeypatch.setattr(Warehouse, "write_text", lambda self, path, text: (
        stored.append(path), write(self, path, text)))
    rows = extraction.run_rounds(source, wh, T0, hour, 6).orderBy("round_no")
    assert [r.rows for r in rows.collect()] == [1, 1, 1, 0, 1, 0]
    assert [path[-6:-5] for path in stored] == ["4", "5", "6"]


def test_snapshot_records_keep_repeats_and_nulls(spark):
    import json
    rows = spark.createDataFrame([(None, " a|b ", "206", T0), (None, " a|b ", "206", T0)],
                                 schemas.VIDEO_INIT)
    recs = extraction.snapshot_records(rows).collect()
    assert len(recs) == 2
    assert json.loads(recs[0].record) == {"DATETIME": None, "VIDEOTITLE": " a|b ", "EVENTS": "206"}
    assert recs[0].partition_key == "default"
