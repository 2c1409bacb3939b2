"""Rows are dealt out before they are grouped, so no task sorts or holds all that it reads."""

from __future__ import annotations
from stratus.plans.models import stage_observations
from weather import silver


def steps(df):
    """The plan's steps after and before the only shuffle."""
    after, before = df._jdf.queryExecution().executedPlan().toString().split("Exchange")
    return after, before


def test_staging_is_not_grouped_before_the_shuffle(spark):
    after, before = steps(stage_observations(silver(spark, ("A", "2024-01-01", 1.0, "2024-01-02"))))
    assert "Aggregate" in after and "Aggregate" not in before
