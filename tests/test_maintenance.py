"""Compaction, repair and restatement of a stored star, also when they stop half way."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starload import schemas
from starload.plans import maintenance, star_load
from starload.streaming import consumers
from starload.warehouse import Warehouse
from tests.compare import spark_bag, sql_bag

NOON = dt.datetime(2024, 3, 1, 12)


class Stopped(Exception):
    pass


def starts(spark, *titles):
    return spark.createDataFrame([(f"2024-03-01T00:0{n % 5}:00.000Z", title, "206")
                                  for n, title in enumerate(titles)], schemas.VIDEO_RAW)


def load(spark, wh, number):
    rows = starts(spark, f"news|live|Clip {number}", "app|world|Clip", "app|world|Clip")
    return star_load.load_star(rows, wh, f"load-{number}", insert_dt=NOON)


def tables(wh):
    return (spark_bag(star_load.read_dimensions(wh)), spark_bag(star_load.read_fact(wh)))


def files(wh):
    return sum(len(df.inputFiles()) for df in (star_load.read_dimensions(wh), star_load.read_fact(wh)))


def stop_at(monkeypatch, count):
    """Make the ``count``-th rename from now on fail, as if the job was ended before it."""
    rename, left = Warehouse._rename, [count]

    def stopping(self, source, target):
        left[0] -= 1
        if left[0] == 0:
            raise Stopped
        rename(self, source, target)

    monkeypatch.setattr(Warehouse, "_rename", stopping)


def test_compaction_keeps_rows_and_keys(spark, scratch, monkeypatch):
    wh = Warehouse(spark, scratch)
    for number in range(4):
        load(spark, wh, number)
    before, many = tables(wh), files(wh)
    for step in 1, 2:  # before the first, then before the second table has its packs
        with monkeypatch.context() as patch:
            stop_at(patch, step)
            with pytest.raises(Stopped):
                maintenance.compact_star(wh)
        assert tables(wh) == before
    maintenance.compact_star(wh)
    assert tables(wh) == before and files(wh) <= 4 < many
    assert not wh.compact(star_load.FACT, schemas.FACT)
    assert not load(spark, wh, 2) and tables(wh) == before
    assert load(spark, wh, 9)
    members = {(r.dimension, r.member): r.skey for r in star_load.read_dimensions(wh).collect()}
    assert members["video", "Clip 9"] == 6 and members["site", "LIVE"] == 1
    after = tables(wh)
    maintenance.compact_star(wh)
    assert tables(wh) == after and files(wh) <= 6
    assert len(wh.superseded(star_load.FACT)) >= 5


def test_packs_of_many_rows_are_sorted_in_several_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr("starload.warehouse.FILE_ROWS", 100)
    wh = Warehouse(spark, scratch)
    rows = starts(spark, *(f"a|{n}" for n in range(1_000)))
    wh.append(rows, "raw", "1")
    wh.finish("1")
    for pack in lambda: wh.compact("raw", schemas.VIDEO_RAW), lambda: wh.restate(
            "raw", wh.read("raw", schemas.VIDEO_RAW)):
        pack()
        found = wh.read("raw", schemas.VIDEO_RAW)
        assert spark_bag(found.drop("load_id")) == spark_bag(rows)
        assert len(found.inputFiles()) == 10
        assert max(r["count"] for r in found.groupBy(F.input_file_name()).count().collect()) < 200


def test_followers_of_a_compacted_table_read_each_row_once(spark, scratch):
    wh, seen = Warehouse(spark, f"{scratch}/wh"), []

    def drain():
        consumers.follow(wh, "raw", schemas.VIDEO_RAW, "me", lambda df, _: seen.extend(df.collect()),
                         f"{scratch}/checkpoint", {"availableNow": True}).awaitTermination()

    for number in 1, 2:
        wh.append(starts(spark, f"a|{number}"), "raw", str(number))
        wh.finish(str(number))
    drain()
    assert wh.compact("raw", schemas.VIDEO_RAW)
    drain()
    assert consumers.unread(wh, "raw", schemas.VIDEO_RAW, "me").isEmpty()
    wh.append(starts(spark, "a|3"), "raw", "3")
    assert consumers.unread(wh, "raw", schemas.VIDEO_RAW, "me").count() == 1
    drain()
    assert sorted(row.videotitle for row in seen) == ["a|1", "a|2", "a|3"]
    assert wh.read("raw", schemas.VIDEO_RAW).count() == 3


def test_followers_read_a_stopped_append_once(spark, scratch, monkeypatch):
    wh, seen = Warehouse(spark, f"{scratch}/wh"), []

    def drain():
        consumers.follow(wh, "raw", schemas.VIDEO_RAW, "me", lambda df, _: seen.extend(df.collect()),
                         f"{scratch}/checkpoint", {"availableNow": True}).awaitTermination()

    rows = starts(spark, *(f"a|{n}" for n in range(10))).repartition(4)
    with monkeypatch.context() as patch:
        stop_at(patch, 1)
        with pytest.raises(Stopped):
            wh.append(rows, "raw", "1")
    drain()
    assert seen == []
    for _ in range(2):
        wh.append(rows, "raw", "1")
        drain()
    assert sorted(row.videotitle for row in seen) == [f"a|{n}" for n in range(10)]


@pytest.mark.parametrize("stop", [None, 2])
def test_repair_of_repeated_minutes_and_misspelt_sites(spark, scratch, monkeypatch, stop):
    wh = Warehouse(spark, scratch)
    # Both loads have the minute 1200; the second one's start is stored under both keys.
    for load_id, members, facts in (
            ("1", [("datetime", "1200", 1), ("platform", "APP", 1), ("site", "UNKOWN", 1), ("video", "a", 1)],
             [(1, 1, 1, 1), (1, 1, 1, 1)]),
            ("2", [("datetime", "1200", 2), ("datetime", "1201", 3), ("site", "UNKONWN", 2)],
             [(1, 1, 2, 1), (2, 1, 2, 1), (3, 1, 2, 1)])):
        star_load.write_dimensions(
            wh, spark.createDataFrame(members, "dimension string, member string, skey long"), load_id)
        wh.write_partition(spark.createDataFrame([(*row, NOON) for row in facts], schemas.FACT),
                           star_load.FACT, load_id)
    if stop:  # the fact is repaired, the dimensions are not
        with monkeypatch.context() as patch:
            stop_at(patch, stop)
            with pytest.raises(Stopped):
                maintenance.repair_star(wh)
        assert star_load.read_fact(wh).count() == 4
    found = {(r.dimension, r.skey): tuple(r)[3:] for r in maintenance.repair_star(wh).collect()}
    assert found["datetime", 2] == (1, "1200", 0 if stop else 1, 0)
    assert found["site", 2] == (1, "UNKNOWN", 0 if stop else 3, 0)
    assert found["site", 1][:2] == (1, "UNKNOWN") and found["site", 1][3] == 4
    fact = [tuple(row)[:4] for row in star_load.read_fact(wh).collect()]
    assert sorted(fact) == [(1, 1, 1, 1)] * 3 + [(3, 1, 1, 1)]
    sound = tables(wh)
    again = maintenance.repair_star(wh).collect()
    assert all(r.skey == r.kept_skey and r.facts_before == r.facts_after for r in again)
    assert tables(wh) == sound


def test_restated_star_equals_its_sql(spark, odd):
    found = maintenance.restate_under_looser_rules(spark, odd)
    columns = "dimension, member, skey, facts_before, facts_after"
    assert spark_bag(found) == sql_bag(odd, f"SELECT {columns} FROM ({maintenance.RESTATE_STAR_SQL})")


def test_restatement_can_be_repeated_and_is_seen_whole(spark, scratch, monkeypatch):
    wh = Warehouse(spark, scratch)
    raw = starts(spark, "news|live|Clip", "my app|alive|Clip", "Clip without pipes")
    star_load.load_star(raw, wh, "first", insert_dt=NOON)
    before = spark_bag(star_load.read_fact(wh))
    options = {"require_sep": False, "anchored": False}
    with monkeypatch.context() as patch:
        stop_at(patch, 1)
        with pytest.raises(Stopped):
            maintenance.restate_star(wh, raw, "new", NOON, **options)
    assert spark_bag(star_load.read_fact(wh)) == before
    first = maintenance.restate_star(wh, raw, "new", NOON, **options)
    counts = {(r.dimension, r.member): (r.skey, r.facts_before, r.facts_after) for r in first.collect()}
    assert counts["site", "LIVE"] == (1, 1, 2) and counts["site", "UNKNOWN"] == (2, 1, 1)
    assert counts["platform", "APP"] == (3, 0, 1)
    after = tables(wh)
    maintenance.restate_star(wh, raw, "new", NOON, **options)
    assert tables(wh) == after
