"""Results do not depend on ANSI mode: every parse uses the try_ forms."""

from __future__ import annotations

import pytest

from rentalytics.plans import cleaning_jobs, demand_jobs, pricing_jobs, review_jobs
from tests.compare import rows_equal, spark_rows

JOBS = [cleaning_jobs.clean_listings, cleaning_jobs.clean_calendar, demand_jobs.monthly_bookings,
        pricing_jobs.average_price_change, pricing_jobs.seasonal_price_change,
        review_jobs.monthly_reviews, review_jobs.review_sentiment]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_same_rows_with_ansi_off(spark, odd, job):
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "true")
        strict = spark_rows(job(spark, odd))
        spark.conf.set("spark.sql.ansi.enabled", "false")
        lenient = spark_rows(job(spark, odd))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert strict[0] == lenient[0]
    assert rows_equal(strict[1], lenient[1]) is None
