"""Every job that has a ``<NAME>_SQL`` constant beside it must return the
same rows as that SQL run by DuckDB over the raw tables, with the same
column names in the same order.  Only models and approximate answers have
none; ``test_stored_jobs`` holds them against the raw rows."""

from __future__ import annotations

import inspect

import pytest

from rentalytics.plans import (
    cleaning_jobs,
    demand_jobs,
    file_jobs,
    history_jobs,
    pricing_jobs,
    report_jobs,
    review_jobs,
    stored_jobs,
    supply_jobs,
)
from tests.compare import duckdb_rows, duckdb_types, rows_equal, spark_rows

MODULES = (cleaning_jobs, demand_jobs, pricing_jobs, supply_jobs, review_jobs, file_jobs,
           history_jobs, stored_jobs, report_jobs)
INEXACT = {"nightly_price_model", "price_quantiles", "market_segments"}


def _pairs():
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sql = getattr(module, f"{name.upper()}_SQL", None)
            if sql is not None:
                yield pytest.param(fn, sql, id=name)


PAIRS = list(_pairs())


def test_every_job_has_sql():
    from rentalytics.plans.run import available_jobs

    assert {p.id for p in PAIRS} == set(available_jobs()) - INEXACT
    assert len(PAIRS) >= 53


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", PAIRS)
def test_job_matches_sql(spark, data_dir, scale, job, sql):
    root = f"{data_dir}/{scale}"
    names, got = spark_rows(job(spark, root))
    want_names, want = duckdb_rows(root, sql)
    assert names == want_names
    diff = rows_equal(got, want)
    assert diff is None, diff


@pytest.mark.parametrize("job,sql", PAIRS)
def test_job_types_match_sql(spark, sf001, job, sql):
    assert job(spark, sf001).dtypes == duckdb_types(sf001, sql)
