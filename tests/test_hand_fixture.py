"""Analyses on the hand fixture, whose answers were worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from rentalytics.operators import demand, pricing, profiles, reviews, sentiment, supply
from tests.fixtures import tables


@pytest.fixture(scope="module")
def t(spark):
    return tables(spark)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple(str(v) for v in r))


def test_month_names(t):
    L, C, R, X = t
    got = demand.calendar_month_names(C).groupBy("month_name").count()
    assert rows(got) == [("Dec", 7), ("Jan", 3), ("Mar", 2), ("Nov", 5)]


def test_busiest_months_drop_orphans_and_break_ties_by_month(t):
    L, C, R, X = t
    assert rows(demand.busiest_booking_month(C, L)) == [("Jan", 3)]
    assert rows(demand.busiest_calendar_month(C, L)) == [("Nov", 5)]


def test_busiest_month_of_no_bookings_is_empty(t):
    L, C, R, X = t
    assert demand.busiest_booking_month(C.where("available"), L).count() == 0


def test_days_since_last_booking(t):
    L, C, R, X = t
    got = [(r.listing_id, r.days_since_last_booking)
           for r in demand.days_since_last_booking(C, L).collect()]
    assert sorted(got) == [(1, 0), (1, 1), (1, 2), (9, 0), (9, 1), (9, 55), (9, 56)]
    maxes = {r.listing_id: r.max_date for r in demand.days_since_last_booking(C, L).collect()}
    assert maxes == {1: dt.date(2017, 1, 1), 9: dt.date(2017, 3, 2)}


def test_top_hosts_keep_ties(t):
    L, C, R, X = t
    got = rows(supply.top_hosts_by_price(L))
    assert got == sorted([("Di", 125000.0, 1, 1.0), ("Gus", 30000.0, 1, 1.0),
                          ("Flo", 20000.0, 1, 1.0), ("Cy", 10000.0, 1, 1.5),
                          ("Bo", 9999.0, 0, 2.0), ("Ed", 9999.0, 1, 1.0)],
                         key=lambda r: tuple(str(v) for v in r))


def test_pivots(t):
    L, C, R, X = t
    assert rows(supply.superhost_pivot(L)) == [("Apartment", 2, 2), ("Boat", 0, 1),
                                               ("House", 1, 2)]
    assert rows(supply.room_type_pivot(L)) == [("Apartment", 0, 1, 2, 1), ("Boat", 1, 0, 0, 0),
                                               ("House", 0, 1, 2, 0)]
    assert supply.room_type_pivot(L).columns == ["property_type", "room_null",
                                                 "entire_home_apt", "private_room",
                                                 "shared_room"]
    assert rows(reviews.review_volume_pivot(R, L)) == [("Apartment", 1, 1), ("House", 0, 1)]


def test_pivot_rows_sum_to_type_counts(t):
    L, C, R, X = t
    counts = dict(rows(supply.property_type_counts(L)))
    assert counts == {"Apartment": 4, "Boat": 1, "House": 3}
    for p, s, n in rows(supply.superhost_pivot(L)):
        assert s + n == counts[p]
    for p, *cells in rows(supply.room_type_pivot(L)):
        assert sum(cells) == counts[p]


def test_price_bands(t):
    L, C, R, X = t
    bands = {r.id: r.price_range_category for r in pricing.price_ranges(L).collect()}
    assert bands == {1: "Budget", 2: "Mid-Range", 3: "Mid-Range", 6: "Mid-Range",
                     4: "Luxury", 5: "Luxury", 7: "Luxury", 8: "Luxury", 9: None}


def test_seasonal_and_daily_price_change(t):
    L, C, R, X = t
    assert dict(rows(pricing.seasonal_price_change(C))) == {
        1: 2000.0, 2: 0.0, 3: -1500.0, 9: None, 99: None}
    assert dict(rows(pricing.average_price_change(C))) == {
        1: 3000.0, 2: -1500.0, 3: -3000.0, 9: None, 99: None}


def test_room_and_property_means(t):
    L, C, R, X = t
    got = {(r.room_type, r.property_type): r.average_price
           for r in pricing.price_by_room_and_property(L).collect()}
    assert len(got) == 7
    assert got[("Private room", "House")] == 19999.5
    assert got[("Private room", "Loft")] is None
    assert got[(None, "Boat")] == 125000.0


def test_booking_counts(t):
    L, C, R, X = t
    assert rows(demand.bookings_per_listing(C)) == [(1, 3), (9, 4), (99, 2)]
    monthly = demand.monthly_bookings(C)
    assert rows(monthly) == [(1, 1, 1), (1, 12, 2), (9, 1, 2), (9, 3, 2), (99, 12, 2)]
    assert rows(demand.popularity_changes(monthly)) == [(1, 12, 2, 1, 1)]


def test_monthly_sums_equal_listing_totals(t):
    L, C, R, X = t
    totals = dict(rows(demand.bookings_per_listing(C)))
    summed = {}
    for lid, _, n in rows(demand.monthly_bookings(C)):
        summed[lid] = summed.get(lid, 0) + n
    assert summed == totals


def test_property_demand_threshold_is_strict(t):
    L, C, R, X = t
    assert rows(demand.property_demand(C, L)) == [("Apartment", 3, "Low Demand"),
                                                  ("Loft", 4, "Low Demand")]
    assert rows(demand.property_demand(C, L, threshold=3)) == [("Apartment", 3, "Low Demand"),
                                                               ("Loft", 4, "High Demand")]
    for _, high, low in rows(demand.property_demand_flags(C, L, threshold=3)):
        assert high != low
    assert rows(demand.property_type_popularity(C, L)) == [("Apartment", 9), ("House", 2),
                                                           ("Loft", 4)]


def test_review_volume(t):
    L, C, R, X = t
    assert rows(reviews.reviews_by_property_type(R, L)) == [("Apartment", 3), ("House", 1)]
    assert rows(reviews.reviews_per_listing(R)) == [(1, 2), (2, 1), (3, 1), (99, 1)]
    assert rows(reviews.monthly_reviews(R)) == [(8, 2), (9, 2), (None, 1)]


def test_superhost_reports(t):
    L, C, R, X = t
    assert dict(rows(supply.superhost_response_times(L))) == {"within an hour": 2, None: 1}
    assert rows(supply.top_superhosts(L)) == [("Ada", 2), ("Cy", 1), ("Hal", 1)]
    assert rows(pricing.top_cities_by_price(L)) == [("Boston", 26874.625), ("boston", None)]
    assert dict(rows(supply.room_type_by_host_status(L))) == {
        "Non-Superhost - None": 1, "Non-Superhost - Private room": 3,
        "Non-Superhost - Shared room": 1, "Superhost - Entire home/apt": 2,
        "Superhost - Private room": 2}


def test_sentiment_labels(t):
    L, C, R, X = t
    got = {r.id: r.sentiment for r in sentiment.review_sentiment(R, X).collect()}
    assert got == {101: "positive", 102: "negative", 103: "neutral", 104: None,
                   105: "negative"}
    assert rows(sentiment.sentiment_by_property_type(R, L, X)) == [("Apartment", 1, 1, 1)]


def test_profiles(t):
    L, C, R, X = t
    summary = {r.id: (r.price_range_category, r.booked_nights, r.review_rows)
               for r in profiles.listing_activity_summary(L, C, R).collect()}
    assert summary[1] == ("Budget", 3, 2)
    assert summary[9] == (None, 4, 0)
    assert summary[5] == ("Luxury", 0, 0)
    assert 99 not in summary
    profile = {r.property_type: tuple(r)[1:]
               for r in profiles.property_type_profile(L, C, R).collect()}
    assert profile["Apartment"] == (4, 2, (4999 + 5000 + 9999 + 20000) / 4, 3, 3)
    assert profile["Loft"] == (1, 1, None, 4, 0)


def test_room_type_pivot_discovers_columns(t):
    L, C, R, X = t
    df = supply.room_type_pivot(L, room_types=None)
    assert df.columns == ["property_type", "room_null", "entire_home_apt", "private_room",
                          "shared_room"]
    assert rows(df) == rows(supply.room_type_pivot(L))
