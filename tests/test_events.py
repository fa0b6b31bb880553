"""Events told apart by all their columns, of which only the needed ones are moved."""

from __future__ import annotations

import pytest

from encore.operators.events import distinct_events
from encore.plans.listening import trending_songs
from tests.conftest import data_dir


def test_columns_left_out_still_tell_events_apart(spark):
    rows = [("a", "", None, 0.0), ("a", None, "", 0.0), ("a", None, "", -0.0), ("a", "1:", "", 0.0), ("a", "", "1:", 0.0), ("a", "", None, None), ("a", "", None, 0.0)]
    log = spark.createDataFrame([(*r, f"file {i}") for i, r in enumerate(rows)], "song string, level string, page string, length double, log_file string")
    assert distinct_events(log).count() == 5
    assert [tuple(r) for r in distinct_events(log, columns=["song"]).collect()] == [("a",)] * 5


@pytest.mark.parametrize("job", [ trending_songs])
def test_only_what_a_report_shows_is_shuffled(spark, job):
    plan = job(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    dealt = [line for line in plan.splitlines() if "hashpartitioning" in line]
    assert dealt and not any("user_agent" in line for line in dealt)
