"""Star load: key assignment, insert-only dimensions, fact laws, replays and restarts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starload.operators import contracts, star
from starload.plans import star_load
from starload.warehouse import Warehouse

RAW = "datetime string, videotitle string, events string"


def raw(spark, rows):
    return spark.createDataFrame(rows, RAW)


def start(ts, title):
    return (ts, title, "206")


def test_assign_keys_matches_a_global_rank(spark):
    # Made-up members over many range partitions, including empty and non-ASCII text.
    values = [f"m{i:05d}" for i in range(5000)] + ["", "é", "Z", "z", "東京", "🎬"]
    members = spark.createDataFrame([(v,) for v in values], "member string").repartition(13)
    got = {r.member: r.skey for r in star.assign_keys(members, start=7).collect()}
    ordered = sorted(values, key=lambda v: v.encode("utf-8"))
    assert got == {v: 7 + i for i, v in enumerate(ordered)}


def test_large_batch_path_equals_window_path(spark):
    # Made-up members; the range-partitioned path must number them as the window path does.
    existing = spark.createDataFrame([("video", "m00010", 1), ("site", "LIVE", 1)],
                                     "dimension string, member string, skey long")
    staged = spark.createDataFrame(
        [("video", f"m{i:05d}") for i in range(3000)] + [("site", "UNKNOWN"), ("site", "LIVE"),
                                                          ("platform", "APP")],
        "dimension string, member string").repartition(7)
    small = sorted(tuple(r) for r in star.extend_dimensions(existing, staged, 10).collect())
    large = sorted(tuple(r) for r in star.extend_dimensions(existing, staged,
                                                            star.SMALL_KEY_BATCH + 1).collect())
    assert small == large
    assert ("video", "m00000", 2) in small and ("video", "m00011", 12) in small
    assert ("site", "UNKNOWN", 2) in small and ("platform", "APP", 1) in small


def test_single_dimension_merge(spark):
    existing = spark.createDataFrame([("B", 1), ("C", 2)], "member string, skey long")
    staged = spark.createDataFrame([("A",), ("C",), ("D",)], "member string")
    got = sorted(tuple(r) for r in star.load_dimension(existing, staged).collect())
    assert got == [("A", 3), ("D", 4)]


def test_keys_continue_after_existing_members(spark, scratch):
    wh = Warehouse(spark, scratch)
    first = raw(spark, [start("2024-03-01T00:00:00.000Z", "news|x|B"),
                        start("2024-03-01T00:00:00.000Z", "news|x|C")])
    second = raw(spark, [start("2024-03-01T00:00:00.000Z", "news|x|A"),
                         start("2024-03-01T00:00:00.000Z", "news|x|C")])
    star_load.load_star(first, wh, "1")
    star_load.load_star(second, wh, "2")
    videos = {r.member: r.skey for r in star_load.read_dimension(wh, "video").collect()}
    assert videos == {"B": 1, "C": 2, "A": 3}
    minutes = star_load.read_dimension(wh, "datetime").collect()
    assert [(r.member, r.skey) for r in minutes] == [("202403010000", 1)]
    assert star_load.read_fact(wh).count() == 4


def test_identical_starts_are_separate_plays(spark, scratch):
    wh = Warehouse(spark, scratch)
    same = start("2024-03-01T10:00:00.000Z", "App|live|Same")
    star_load.load_star(raw(spark, [same, same]), wh, "1")
    assert star_load.read_fact(wh).count() == 2


def test_replaying_a_finished_load_changes_nothing(spark, scratch):
    wh = Warehouse(spark, scratch)
    batch = raw(spark, [start("2024-03-01T10:00:00.000Z", "App|live|A")])
    assert star_load.load_star(batch, wh, "1", insert_dt=dt.datetime(2024, 4, 1))
    assert not star_load.load_star(batch, wh, "1", insert_dt=dt.datetime(2024, 4, 2))
    fact = star_load.read_fact(wh).collect()
    assert len(fact) == 1 and fact[0].insert_dt == dt.datetime(2024, 4, 1)


def test_rerun_after_stop_between_dimensions_and_fact(spark, scratch):
    """A load that wrote its dimensions but not its fact is repaired by running it again."""
    batch1 = raw(spark, [start("2024-03-01T10:00:00.000Z", "App|live|A")])
    batch2 = raw(spark, [start("2024-03-01T11:00:00.000Z", "news|clips|B"),
                         start("2024-03-01T10:00:00.000Z", "App|live|A")])
    clean = Warehouse(spark, scratch + "/clean")
    star_load.load_star(batch1, clean, "1", insert_dt=dt.datetime(2024, 4, 1))
    star_load.load_star(batch2, clean, "2", insert_dt=dt.datetime(2024, 4, 1))

    broken = Warehouse(spark, scratch + "/broken")
    star_load.load_star(batch1, broken, "1", insert_dt=dt.datetime(2024, 4, 1))
    # Stop after the dimensions of load 2: write them exactly as load 2 would, nothing else.
    from starload.operators import wash
    washed = wash.wash(batch2)
    before = star_load.read_dimensions(broken).where(F.col("load_id") != "2").drop("load_id")
    star_load.write_dimensions(broken, star.extend_dimensions(before, star.stage_members(washed)),
                               "2")
    assert star_load.load_star(batch2, broken, "2", insert_dt=dt.datetime(2024, 4, 1))

    def tables(wh):
        dims = sorted(tuple(r) for r in star_load.dimension_members(wh).collect())
        fact = sorted(tuple(r) for r in star_load.read_fact(wh).collect())
        return dims, fact

    assert tables(broken) == tables(clean)
    staged = broken.read_plain(star_load.STAGING, star_load.schemas.VIDEO_START).count()
    assert staged == 0


def test_late_event_loads_under_its_own_minute(spark, scratch):
    wh = Warehouse(spark, scratch)
    star_load.load_star(raw(spark, [start("2024-03-20T10:00:00.000Z", "App|live|A")]), wh, "1")
    star_load.load_star(raw(spark, [start("2024-02-15T08:00:00.000Z", "App|live|A")]), wh, "2")
    joined = star_load.fact_with_members(wh).select("minute_key").collect()
    assert sorted(r.minute_key for r in joined) == ["202402150800", "202403201000"]


def test_strict_load_fails_before_writing(spark, scratch):
    wh = Warehouse(spark, scratch)
    bad = raw(spark, [start("2024-02-30T00:00:00.000Z", "App|live|A"),
                      start("2024-03-01T00:00:00.000Z", "App|live|A")])
    try:
        star_load.load_star(bad, wh, "1", quarantine=False)
        raise AssertionError("expected a failure")
    except star_load.wash.UnparseableStartsError:
        pass
    assert star_load.read_fact(wh).count() == 0
    assert wh.read_plain(star_load.STAGING, star_load._STAGING_SCHEMA).count() == 0
    star_load.load_star(bad, wh, "1")
    assert star_load.read_fact(wh).count() == 1
    assert [r.reason for r in star_load.read_quarantine(wh).collect()] == ["format"]


def test_batch_star_load_laws(spark, sf001):
    from starload.plans import feeds
    from starload.operators import wash
    out = feeds.batch_star_load(spark, sf001)
    raw_rows = feeds.ingest_csv_files(spark, sf001)
    assert out.count() == wash.wash(raw_rows).count()
    for d in star.DIMENSION_ORDER:
        natural = "minute_key" if d == "datetime" else d
        pairs = out.select(f"{d}_skey", natural).distinct()
        assert pairs.count() == pairs.select(natural).distinct().count() \
            == pairs.select(f"{d}_skey").distinct().count()


def test_rows_that_break_a_contract_fail_their_write(spark):
    rows = spark.createDataFrame([(1, 2, 3, None, dt.datetime(2024, 4, 1))],
                                 "datetime_skey long, platform_skey long, site_skey long, "
                                 "video_skey long, insert_dt timestamp_ntz")
    with pytest.raises(Exception, match="video_skey is null"):
        contracts.guarded(rows, contracts.FACT).collect()
    ok = rows.fillna(4)
    assert contracts.guarded(ok, contracts.FACT).collect() == ok.collect()
    member = spark.createDataFrame([("video", "x" * 201, 1)], "dimension string, member string, skey long")
    with pytest.raises(Exception, match="member is too long"):
        contracts.guarded(member, contracts.DIMENSION).collect()
    assert contracts.guarded(member, contracts.without_lengths(contracts.DIMENSION)).count() == 1


def test_lookups_beyond_the_broadcast_bound(spark, sf001, monkeypatch):
    """With the bound at zero, minute and video lookups shuffle; the rows must not change."""
    from starload.operators import wash
    from starload.sources.tables import read_table
    from tests.compare import spark_bag

    washed = wash.wash(read_table(spark, sf001, "video_init"))
    members = star.stage_members(washed)
    sizes = star.member_counts(members)
    dims = star.dimensions_in_memory(washed, members, sizes)
    stamp = F.lit(None).cast("timestamp_ntz")
    broadcast = spark_bag(star.build_fact(washed, dims, stamp, keep_natural=True,
                                          batch_members=members, sizes=sizes))
    monkeypatch.setattr(star, "BROADCAST_MAX_ROWS", 0)
    # Keep Spark from broadcasting on its own, so the lookups really shuffle.
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    old = {k: spark.conf.get(k, None) for k in keys}
    for k in keys:
        spark.conf.set(k, "-1")
    try:
        shuffled = spark_bag(star.build_fact(washed, dims, stamp, keep_natural=True,
                                             batch_members=members, sizes=sizes))
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert shuffled == broadcast
