from __future__ import annotations

from vitalake.__main__ import available_jobs


def test_every_job_is_reachable_from_the_command_line():
    jobs = available_jobs()
    for name in ("clean_health_exports", "curate_daily_workouts", "run_daily_append", "stream_hourly_metric_summary",
                 "apply_run_requests", "ingest_new_exports", "stream_device_activity"):
        assert name in jobs
    assert "backfill" not in jobs and "build_curated_lake" not in jobs
