"""Tests comparing each built-in job with its reference SQL on three archives."""

from __future__ import annotations

import pytest

from buslane.plans import catalog


@pytest.mark.parametrize("job", catalog.discover_plans())
@pytest.mark.parametrize("archive", ["rough", "empty"])
def test_job_handles_dirty_and_empty_input(plan_cases, archive, job):
    row_count = plan_cases.checked_row_count(archive, job)
    assert (row_count == 0) == (archive == "empty")


@pytest.mark.parametrize("job", catalog.list_plans_with_sql())
@pytest.mark.parametrize("archive", ["sample"])
@pytest.mark.usefixtures("sample_dir")
def test_job_matches_reference_sql(plan_cases, archive, job):
    assert plan_cases.checked_row_count(archive, job) > 0
