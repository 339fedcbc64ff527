"""Reports over operational rows, compared with DuckDB readings of the same rules."""

import pytest

from starload.plans import changelog, extraction, feeds, records, reports, star_jobs
from starload.streaming import jobs as streaming
from tests.compare import diff, spark_bag, sql_bag

CASES = [
    (reports.wash_video_starts, reports.WASH_VIDEO_STARTS_SQL),
    (reports.starts_by_platform_site, reports.STARTS_BY_PLATFORM_SITE_SQL),
    (reports.starts_per_hour_platform, reports.STARTS_PER_HOUR_PLATFORM_SQL),
    (reports.daily_starts_by_site, reports.DAILY_STARTS_BY_SITE_SQL),
    (reports.daily_video_starts, reports.DAILY_VIDEO_STARTS_SQL),
    (reports.live_share_by_platform, reports.LIVE_SHARE_BY_PLATFORM_SQL),
    (reports.top_videos, reports.TOP_VIDEOS_SQL),
    (reports.top_videos_per_platform, reports.TOP_VIDEOS_PER_PLATFORM_SQL),
    (reports.new_videos_per_day, reports.NEW_VIDEOS_PER_DAY_SQL),
    (reports.unknown_platform_heads, reports.UNKNOWN_PLATFORM_HEADS_SQL),
    (reports.day_completeness, reports.DAY_COMPLETENESS_SQL),
    (reports.video_trends, reports.VIDEO_TRENDS_SQL),
    (reports.late_event_rows, reports.LATE_EVENT_ROWS_SQL),
    (reports.video_start_filter, reports.VIDEO_START_FILTER_SQL),
    (reports.event_code_counts, reports.EVENT_CODE_COUNTS_SQL),
    (reports.classify_titles, reports.CLASSIFY_TITLES_SQL),
    (reports.title_segments, reports.TITLE_SEGMENTS_SQL),
    (reports.parse_event_times, reports.PARSE_EVENT_TIMES_SQL),
    (reports.duplicate_raw_rows, reports.DUPLICATE_RAW_ROWS_SQL),
    (reports.ingest_lag_stats, reports.INGEST_LAG_STATS_SQL),
    (star_jobs.wash_quarantine, star_jobs.WASH_QUARANTINE_SQL),
    (star_jobs.stage_dimension_members, star_jobs.STAGE_DIMENSION_MEMBERS_SQL),
    (star_jobs.new_dimension_members, star_jobs.NEW_DIMENSION_MEMBERS_SQL),
    (star_jobs.assign_surrogate_keys, star_jobs.ASSIGN_SURROGATE_KEYS_SQL),
    (star_jobs.build_fact_rows, star_jobs.BUILD_FACT_ROWS_SQL),
    (star_jobs.star_load_in_batches, star_jobs.STAR_LOAD_IN_BATCHES_SQL),
    (extraction.high_water_mark, extraction.HIGH_WATER_MARK_SQL),
    (extraction.extract_snapshot_records, extraction.EXTRACT_SNAPSHOT_RECORDS_SQL),
    (extraction.extract_incremental_records, extraction.EXTRACT_INCREMENTAL_RECORDS_SQL),
    (extraction.extraction_rounds, extraction.EXTRACTION_ROUNDS_SQL),
    (extraction.cursor_interval_rows, extraction.CURSOR_INTERVAL_ROWS_SQL),
    (changelog.capture_insert_changes, changelog.CAPTURE_INSERT_CHANGES_SQL),
    (changelog.change_volume_by_table, changelog.CHANGE_VOLUME_BY_TABLE_SQL),
    (changelog.encode_change_envelopes, changelog.ENCODE_CHANGE_ENVELOPES_SQL),
    (records.decode_stream_records, records.DECODE_STREAM_RECORDS_SQL),
    (records.redelivered_records, records.REDELIVERED_RECORDS_SQL),
    (feeds.stage_file_manifest, feeds.STAGE_FILE_MANIFEST_SQL),
    (feeds.ingest_csv_files, feeds.INGEST_CSV_FILES_SQL),
    (feeds.parse_csv_null_token, feeds.PARSE_CSV_NULL_TOKEN_SQL),
    (feeds.csv_file_verdicts, feeds.CSV_FILE_VERDICTS_SQL),
    (feeds.loader_reject_split, feeds.LOADER_REJECT_SPLIT_SQL),
    (feeds.batch_star_load, feeds.BATCH_STAR_LOAD_SQL),
    (feeds.sample_head_rows, feeds.SAMPLE_HEAD_ROWS_SQL),
    (feeds.export_raw_csv, feeds.EXPORT_RAW_CSV_SQL),
    (streaming.stream_starts_per_minute, streaming.STARTS_PER_MINUTE_SQL),
    (streaming.stream_star_load, streaming.STARTS_PER_STAR_MEMBER_SQL),
    (streaming.stream_change_capture, changelog.CAPTURE_INSERT_CHANGES_SQL),
    (streaming.stream_csv_ingest, feeds.INGEST_CSV_FILES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, data, job, sql):
    folder = request.getfixturevalue(data)
    got, want = spark_bag(job(spark, folder)), sql_bag(folder, sql)
    assert got == want, diff(got, want)


def test_flagship_equals_fact_joined_to_dimensions(spark, sf001):
    """The headline counts equal counting the fact joined back to its dimensions."""
    from pyspark.sql import functions as F

    from starload.operators import star, wash
    from starload.sources.tables import read_table

    washed = wash.wash(read_table(spark, sf001, "video_init"))
    dims = star.dimensions_in_memory(washed)
    fact = star.build_fact(washed, dims, F.lit(None).cast("timestamp_ntz"))
    def dim(name):
        return dims.where(F.col("dimension") == name).select(
            F.col("skey").alias(f"{name}_skey"), F.col("member").alias(name))

    joined = fact.join(dim("platform"), "platform_skey").join(dim("site"), "site_skey")
    via_star = spark_bag(joined.groupBy("platform", "site").count())
    direct = spark_bag(reports.starts_by_platform_site(spark, sf001))
    assert via_star == direct
    assert fact.count() == washed.count()
    assert fact.where(F.col("video_skey").isNull() | F.col("datetime_skey").isNull()).count() == 0
