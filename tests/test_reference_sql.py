"""Every job that has a DuckDB statement returns exactly that statement's rows."""

from __future__ import annotations

import pytest

from statspark.plans import banknote, faces, occupancy, trials
from statspark.plans.sql import reference_sql
from statspark.streaming import occupancy_scoring, trial_rates

from tests.compare import assert_same

JOBS = {}
for module in (banknote, occupancy, faces, trials):
    for name in dir(module):
        JOBS.setdefault(name, getattr(module, name))
JOBS["occupancy_stream_scoring"] = occupancy_scoring.occupancy_stream_scoring
JOBS["trial_rates_stream"] = trial_rates.trial_rates_stream

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_job_matches_sql(spark, request, name, scale):
    data_dir = request.getfixturevalue(scale)
    assert_same(JOBS[name](spark, data_dir), SQL[name], data_dir)
