"""The command-line runner resolves jobs by module and name."""

from starload.__main__ import resolve
from starload.plans import reports
from starload.streaming import jobs


def test_resolve_plans_and_streaming_jobs():
    assert resolve("reports.top_videos") is reports.top_videos
    assert resolve("streaming.jobs.stream_star_load") is jobs.stream_star_load


def test_runs_a_job_and_refuses_an_existing_output(spark, sf001, scratch):
    import pytest

    from starload.__main__ import main
    out = scratch + "/out"
    main(["reports.live_share_by_platform", sf001, "--out", out])
    assert spark.read.parquet(out).count() == 5
    with pytest.raises(Exception):
        main(["reports.live_share_by_platform", sf001, "--out", out])
