"""Stored summaries of starts: every range of days against the raw rows, and loads stored again."""

import bisect
import datetime as dt
from collections import defaultdict

import pytest

from starload.operators import wash
from starload.plans import reach
from starload.sources.tables import read_table
from starload.warehouse import Warehouse
from tests.compare import spark_bag

RAW = "datetime string, videotitle string, events string, create_time timestamp_ntz"


def check(raw, rows):
    """Each row's estimates lie within their bounds, and no range is missing."""
    days = defaultdict(list)
    for start in wash.wash_with_time(raw, keep=("create_time",)).collect():
        days[start.event_time.date()].append(start)
    lags = {day: sorted((s.create_time - s.event_time) / dt.timedelta(seconds=1) for s in starts
                        if s.create_time is not None) for day, starts in days.items()}
    found = {(r.first_day, r.last_day): r for r in rows}
    assert len(found) == len(rows) == len(days) * (len(days) + 1) // 2
    for first in days:
        starts, videos, inside = 0, set(), []
        for last in sorted(day for day in days if day >= first):
            starts, videos = starts + len(days[last]), videos | {s.video for s in days[last]}
            inside.append(lags[last])
            r, n = found[first, last], sum(map(len, inside))
            assert r.starts == starts and abs(r.videos_estimate - len(videos)) <= 0.05 * len(videos)
            for q, got in ((0.5, r.p50_s), (0.9, r.p90_s), (0.99, r.p99_s)):
                if not n:
                    assert got is None
                    continue
                below = sum(bisect.bisect_left(day, got) for day in inside)
                upto = sum(bisect.bisect_right(day, got) for day in inside)
                assert below < upto and below - 0.01 * n <= q * n <= upto + 0.01 * n + 1


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_ranges_equal_the_raw_rows(spark, request, data):
    folder = request.getfixturevalue(data)
    check(read_table(spark, folder, "video_init"), reach.video_reach_by_range(spark, folder).collect())


def test_loads_stored_again_count_once(spark, scratch):
    def start(day, title, inserted):
        return (f"{day}T10:00:00.000Z", title, "206", inserted)

    first, second = dt.datetime(2024, 3, 2, 1), dt.datetime(2024, 3, 5)
    raw = spark.createDataFrame([
        start("2024-03-01", "a|x|", first), start("2024-03-01", "a|x|", second),
        start("2024-03-04", "a|x|Clip", second), start("2023-12-31", "a|x|clip", second),
        start("0001-01-01", "a|x|Clip", None), start("no day", "a|x|Clip", first)], RAW)
    wh = Warehouse(spark, scratch)
    reach.store_summaries(raw, wh)
    once = reach.reach_by_range(wh.read(reach.SUMMARIES, reach.SUMMARY_SCHEMA)).collect()
    check(raw, once)
    reach.store_summaries(raw.where(raw.create_time == second), wh)
    again = reach.reach_by_range(wh.read(reach.SUMMARIES, reach.SUMMARY_SCHEMA))
    assert spark_bag(again) == spark_bag(spark.createDataFrame(once, again.schema))


def test_no_starts(spark, scratch):
    wh = Warehouse(spark, scratch)
    reach.store_summaries(spark.createDataFrame([], RAW), wh)
    assert reach.reach_by_range(wh.read(reach.SUMMARIES, reach.SUMMARY_SCHEMA)).count() == 0
