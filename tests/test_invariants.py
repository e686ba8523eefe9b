"""Laws between the analyses, and independence from input partitioning."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from rentalytics.operators import demand, pricing, reviews, sentiment, supply
from rentalytics.operators.cleaning import clean_calendar, clean_listings
from rentalytics.plans import inputs
from rentalytics.plans.clean_dataset import clean_dataset
from rentalytics.plans.demand_jobs import PROPERTY_DEMAND_SQL
from rentalytics.schemas import CLEAN_CALENDAR_TYPES, CLEAN_LISTINGS_TYPES
from rentalytics.sources import text_files
from tests.compare import duckdb_rows, rows_equal, spark_rows


@pytest.fixture(scope="module")
def tables(spark, odd):
    return (inputs.listings(spark, odd), inputs.calendar(spark, odd), inputs.reviews(spark, odd),
            inputs.lexicon(spark, odd))


OPERATORS = {
    "property_demand": lambda L, C, R, X: demand.property_demand(C, L),
    "days_since_last_booking": lambda L, C, R, X: demand.days_since_last_booking(C, L),
    "popularity_changes": lambda L, C, R, X: demand.popularity_changes(demand.monthly_bookings(C)),
    "average_price_change": lambda L, C, R, X: pricing.average_price_change(C),
    "seasonal_price_change": lambda L, C, R, X: pricing.seasonal_price_change(C),
    "top_hosts_by_price": lambda L, C, R, X: supply.top_hosts_by_price(L),
    "review_volume_pivot": lambda L, C, R, X: reviews.review_volume_pivot(R, L),
    "sentiment_by_property_type": lambda L, C, R, X: sentiment.sentiment_by_property_type(R, L, X),
}


@pytest.mark.parametrize("name", sorted(OPERATORS))
def test_results_do_not_depend_on_partitioning(tables, name):
    L, C, R, X = tables
    op = OPERATORS[name]
    base = spark_rows(op(L, C, R, X))
    for n in (1, 7):
        shuffled = op(L.repartition(n), C.repartition(n), R.repartition(n), X)
        assert rows_equal(spark_rows(shuffled)[1], base[1]) is None, (name, n)


def test_pivots_sum_to_type_counts(tables):
    L, C, R, X = tables
    counts = {r.property_type: r.property_type_count
              for r in supply.property_type_counts(L).collect()}
    for r in supply.superhost_pivot(L).collect():
        assert r.superhost_count + r.non_superhost_count == counts[r.property_type]
    for r in supply.room_type_pivot(L, room_types=None).collect():
        assert sum(tuple(r)[1:]) == counts[r.property_type]


def test_monthly_bookings_sum_to_totals_and_flags_are_exclusive(tables):
    L, C, R, X = tables
    summed = (demand.monthly_bookings(C).groupBy("listing_id")
              .agg(F.sum("bookings").alias("total_bookings")))
    assert rows_equal(spark_rows(summed)[1], spark_rows(demand.bookings_per_listing(C))[1]) is None
    flags = demand.property_demand_flags(C, L).collect()
    assert flags and all(r.is_high_demand != r.is_low_demand for r in flags)


def test_monthly_sentiment_sums_to_monthly_reviews(tables):
    L, C, R, X = tables
    summed = (sentiment.monthly_sentiment(R, X).groupBy("month")
              .agg(F.sum("reviews").alias("total_reviews")))
    assert rows_equal(spark_rows(summed)[1], spark_rows(reviews.monthly_reviews(R))[1]) is None


def test_raw_tsv_to_property_demand(spark, odd):
    """Raw tab-separated files, read by header, cleaned, written, read back
    and analysed give the same demand as SQL over the tables."""
    base = tempfile.mkdtemp(prefix="raw-tsv-")
    tsv = {"header": True, "sep": "\t", "quote": '"', "escape": '"',
           "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    for name in ("listings", "calendar"):
        (spark.read.parquet(os.path.join(odd, f"{name}.parquet")).repartition(3)
         .write.options(**tsv).csv(f"{base}/raw/{name}"))
    raw_listings = text_files.read_raw_listings(spark, f"{base}/raw/listings")
    raw_calendar = text_files.read_raw_calendar(spark, f"{base}/raw/calendar")
    paths = clean_dataset(raw_listings, raw_calendar, None, f"{base}/clean", "typed", 2)
    listings = text_files.read_clean_csv(spark, paths["listings"], CLEAN_LISTINGS_TYPES)
    calendar = text_files.read_clean_csv(spark, paths["calendar"], CLEAN_CALENDAR_TYPES)
    got = spark_rows(demand.property_demand(calendar, listings))
    want = duckdb_rows(odd, PROPERTY_DEMAND_SQL)
    assert got[0] == want[0]
    assert rows_equal(got[1], want[1]) is None
    # Empty raw text reads as NULL, so compare with the cleaning of such input.
    assert listings.count() == clean_listings(raw_listings).count()
    assert calendar.count() == clean_calendar(raw_calendar).count()
