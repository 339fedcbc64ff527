"""A star filled from a CSV dump and continued by scheduled runs. Rows here are made up for the tests."""

import datetime as dt

import pytest

from starload import schemas
from starload.plans import extraction, feeds, scheduled, star_load
from starload.warehouse import Warehouse
from tests.compare import diff, spark_bag, sql_bag


def test_bootstrap_equals_its_sql(spark, odd):
    got = spark_bag(scheduled.bootstrap_star(spark, odd))
    want = sql_bag(odd, scheduled.BOOTSTRAP_STAR_SQL)
    assert got == want, diff(got, want)


@pytest.mark.parametrize("stopped", ["write_partition", "finish", "save_cursor"])
def test_dump_load_that_stopped_is_completed_once(spark, scratch, monkeypatch, stopped):
    upto = dt.datetime(2024, 1, 2, 12)
    titles = ["App|news|One", 'App|news|"Two"\nlines, three', "t" * 201 + "|a|b", None]
    rows = [(f"2024-01-0{day}T10:00:00.000Z", title, "206", dt.datetime(2024, 1, day, 11))
            for day in (1, 2, 3) for title in titles]
    source = spark.createDataFrame(rows, schemas.VIDEO_INIT)
    wh = Warehouse(spark, f"{scratch}/wh")
    feeds.write_csv(source.where(source.create_time <= upto).select("datetime", "videotitle", "events")
                    .coalesce(1), f"{scratch}/dump", compression=None)

    def stop(*args, **kwargs):
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(extraction if stopped == "save_cursor" else Warehouse, stopped, stop)
        with pytest.raises(InterruptedError):
            scheduled.load_dump(wh, f"{scratch}/dump", upto)
    for _ in range(2):
        scheduled.load_dump(wh, f"{scratch}/dump", upto)
    keys = spark_bag(star_load.read_dimensions(wh))
    scheduled.run(source, wh, "2024-01-03", dt.datetime(2024, 1, 3, 23))
    assert spark_bag(star_load.read_fact(wh).groupBy("load_id").count().select("load_id", "count")) == {
        (scheduled.DUMP, 4): 1, ("2024-01-03", 2): 1}
    assert keys <= spark_bag(star_load.read_dimensions(wh))
    assert wh.spark.read.parquet(wh.path(scheduled.DUMP_BAD)).count() == 2


def test_dump_is_written_from_the_days_it_holds(spark, odd, monkeypatch):
    class Written(Exception):
        pass

    def stop(rows, path, **options):
        raise Written(rows._jdf.queryExecution().executedPlan().toString())

    monkeypatch.setattr(feeds, "write_csv", stop)
    with pytest.raises(Written) as found:
        scheduled.bootstrap_star(spark, odd)
    assert "load_day" in found.value.args[0].split("PartitionFilters: [")[1].split("]")[0]
