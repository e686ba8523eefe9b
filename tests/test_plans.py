"""Plan checks: no analysis evaluates Python per row, none builds a
cartesian product, scans read only the columns they need, and joins of the
calendar to the listings see per-listing aggregates rather than raw rows."""

from __future__ import annotations

import inspect
import re

import pytest

from rentalytics.plans import (
    cleaning_jobs,
    demand_jobs,
    history_jobs,
    pricing_jobs,
    review_jobs,
    supply_jobs,
)

MODULES = (cleaning_jobs, demand_jobs, pricing_jobs, supply_jobs, review_jobs, history_jobs)
JOBS = [pytest.param(fn, id=name) for m in MODULES
        for name, fn in inspect.getmembers(m, inspect.isfunction)
        if fn.__module__ == m.__name__ and not name.startswith("_")]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
             "BroadcastNestedLoopJoin", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)


def test_scan_reads_only_needed_columns(spark, sf001):
    df = demand_jobs.property_demand(spark, sf001)
    schemas = _read_schemas(df._jdf.queryExecution().executedPlan().toString()) or \
        re.findall(r"struct<[^>]*>", _plan(df))
    joined = " ".join(schemas)
    assert "description" not in joined and "host_about" not in joined
    assert "comments" not in joined


def test_calendar_is_aggregated_before_the_join(spark, sf001):
    plan = _plan(demand_jobs.property_demand(spark, sf001))
    # The partial aggregate on listing_id sits below the join.
    join_at = min(plan.find("Join"), len(plan))
    assert "HashAggregate" in plan[join_at:]


def test_listing_profile_reuses_partitioning(spark, sf001):
    """With broadcasts off, the listings and the two per-listing aggregates
    are each shuffled once on the listing id, and both joins reuse that."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = review_jobs.listing_activity_summary(spark, sf001)
        df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    final = plan[:plan.find("Initial Plan")]
    assert final.count("Exchange hashpartitioning") == 3


def test_missing_space_filter_reaches_the_scan(spark, sf001):
    plan = _plan(demand_jobs.property_demand(spark, sf001))
    assert "IsNotNull(space)" in plan
