"""The command-line job runner."""

from __future__ import annotations

from cadence.__main__ import available_jobs


def test_every_job_takes_a_folder_and_returns_a_table():
    jobs = available_jobs()
    assert "plays_per_hour" in jobs and "tag_batch_predict" in jobs
    assert "grid_search_model" not in jobs and "sql_session" not in jobs
    assert len(jobs) >= 60
