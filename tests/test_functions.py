"""Column functions: title rules, event filter, strict time parsing, zone-free time helpers."""

import datetime as dt

from pyspark.sql import functions as F

from starload.functions import codec, text, times
from starload.operators import wash

# Titles and the platform, site and video each must give.
GOLDEN_TITLES = [
    ("news|live|Clip A", "DESKTOP", "LIVE", "Clip A"),
    (" iPhone | Live Sport | Clip B ", "IPHONE", "LIVE", "Clip B"),
    ("Android|clips|x|Clip C", "ANDROID", "UNKNOWN", "Clip C"),
    ("App|alive|Clip D", "APP", "UNKNOWN", "Clip D"),
    ("App Web|clips|Clip E", "UNKNOWN", "UNKNOWN", "Clip E"),
    ("news||live|Clip F", "DESKTOP", "LIVE", "Clip F"),
    ("|news|Clip G", "DESKTOP", "UNKNOWN", "Clip G"),
    ("news|live|", "DESKTOP", "LIVE", ""),
    ("news|Liverpool win", "DESKTOP", "LIVE", "Liverpool win"),
    ("|", "UNKNOWN", "UNKNOWN", ""),
    ("news|clips|clip a", "DESKTOP", "UNKNOWN", "clip a"),
    ('news|clips|Café, "late"', "DESKTOP", "UNKNOWN", 'Café, "late"'),
    ("\tnews|live|tab kept", "UNKNOWN", "LIVE", "tab kept"),
    ("ｎｅｗｓ|live|full width", "UNKNOWN", "LIVE", "full width"),
]


def test_golden_titles(spark):
    df = spark.createDataFrame([(t,) for t, *_ in GOLDEN_TITLES], "t string")
    got = df.select("t", text.classify_platform(F.col("t")), text.classify_site(F.col("t")),
                    text.video_name(F.col("t"))).collect()
    assert [tuple(r) for r in got] == GOLDEN_TITLES


def test_site_fallback_and_unanchored_platform(spark):
    df = spark.createDataFrame([("App Web|clips|x",)], "t string")
    row = df.select(text.classify_site(F.col("t"), fallback="UNKOWN"),
                    text.classify_platform(F.col("t"), anchored=False)).first()
    assert tuple(row) == ("UNKOWN", "APP")


def test_event_filter_readings(spark):
    df = spark.createDataFrame([("206",), ("1206",), ("20,6",), (None,), (" 206",),
                                ("157,206",), ("206;120",)], "e string")
    got = df.select(text.is_video_start(F.col("e")).alias("loose"),
                    text.is_video_start(F.col("e"), exact=True).alias("exact")).collect()
    # A null code list gives null, which a filter drops like False.
    assert [r.loose for r in got] == [True, True, False, None, True, True, True]
    assert [r.exact for r in got] == [True, False, False, None, False, True, False]


def test_section_filter(spark):
    df = spark.createDataFrame([("no pipe",), (None,), ("a|b",)], "t string")
    got = df.select(text.has_sections(F.col("t")).alias("strict"),
                    text.has_sections(F.col("t"), require_sep=False).alias("loose")).collect()
    assert [r.strict for r in got] == [False, None, True]
    assert [r.loose for r in got] == [True, False, True]


def test_strict_event_time(spark):
    cases = [
        ("2024-03-01T00:24:47.515Z", dt.datetime(2024, 3, 1, 0, 24, 47, 515000)),
        ("2024-02-29T23:59:59.999Z", dt.datetime(2024, 2, 29, 23, 59, 59, 999000)),
        ("2024-02-30T00:00:00.000Z", None), (" 2024-03-01T00:00:00.000Z", None),
        ("2024-03-01 00:00:00.000Z", None), ("2024-03-01T00:00:00Z", None),
        ("2024-03-01T00:00:00.000", None), ("2024-03-01T24:00:00.000Z", None),
        ("", None), ("bad", None), (None, None), ("2024-03-01T00:00:00.000Z\n", None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    got = [r[0] for r in df.select(times.parse_event_time(F.col("s"))).collect()]
    assert got == [want for _, want in cases]


def test_time_helpers_ignore_session_zone(spark):
    """A wall-clock time in a daylight-saving gap keeps its hour, minute and lag."""
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame(
            [(dt.datetime(2024, 3, 10, 2, 30, 5, 123000), dt.datetime(2024, 3, 10, 3, 30, 5))],
            "et timestamp_ntz, ct timestamp_ntz")
        row = df.select(times.minute_key(F.col("et")).alias("mk"),
                        times.hour_of(F.col("et")).alias("hr"),
                        times.lag_seconds(F.col("ct"), F.col("et")).alias("lag"),
                        times.epoch_millis_to_ntz(F.lit(1710037805123)).alias("ms")).first()
        assert row.mk == "202403100230"
        assert row.hr == dt.datetime(2024, 3, 10, 2, 0)
        assert abs(row.lag - 3599.877) < 1e-9
        assert row.ms == dt.datetime(2024, 3, 10, 2, 30, 5, 123000)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_strict_base64(spark):
    df = spark.createDataFrame([("eyJhIjoxfQ==",), ("eyJhIjoxfQ",), ("not base64!!",),
                                ("/w==",), ("",), ("eyJh\nIjoxfQ==",)], "d string")
    got = [r[0] for r in df.select(codec.decode_base64_utf8(F.col("d"))).collect()]
    assert got == ['{"a":1}', None, None, None, "", None]


def test_wash_keeps_repeats_and_drops_bad_times_of_non_starts_quietly(spark):
    rows = [("2024-03-01T00:00:00.000Z", "news|live|A", "206"),
            ("2024-03-01T00:00:00.000Z", "news|live|A", "206"),
            ("bad", "news|live|A", "157"),
            ("2024-02-30T00:00:00.000Z", "news|live|A", "206"),
            (None, "news|live|A", "206")]
    raw = spark.createDataFrame(rows, "datetime string, videotitle string, events string")
    assert wash.wash(raw).count() == 2
    reasons = sorted(r.reason for r in wash.quarantine(raw).collect())
    assert reasons == ["format", "null"]
    try:
        wash.check_no_unparseable(raw)
        raise AssertionError("expected a failure")
    except wash.UnparseableStartsError:
        pass
    wash.check_no_unparseable(raw.where(F.col("events") == "157"))


def test_whole_string_match_and_match_count(spark):
    df = spark.createDataFrame([("IPHONE",), ("IPHONE X",), ("a|b|c",), ("abc",)], "s string")
    got = df.select(text.full_match(F.col("s"), "IPHONE").alias("m"),
                    text.match_count(F.col("s"), "[|]").alias("n")).collect()
    assert [(r.m, r.n) for r in got] == [(True, 0), (False, 0), (False, 2), (False, 0)]
