"""Latest states, vacancies and the added reports, worked out by hand on rows
with orphans, repeats and missing values."""

from __future__ import annotations

import datetime as dt

from rentalytics.operators import demand, pricing, reviews


def test_latest_state_and_longest_vacancy(spark):
    day = dt.date(2024, 1, 1)
    rows = [(1, day, 7, f"2024-01-{d:02d}", "t", "$5.00") for d in (1, 2, 3, 5, 6, 7, 9)]
    rows += [(9, dt.date(2024, 1, 2), 7, "2024-01-02", "f", None),  # booked later on
             (8, dt.date(2024, 1, 2), 7, "2024-01-02", "t", "$6.00"),
             (2, day, 404, "2024-01-01", "t", None), rows[0]]
    scrapes = spark.createDataFrame(rows, "observation_id long, scraped_on date, listing_id long, "
                                          "date string, available string, price string")
    state = {(r.listing_id, r.date): (r.available, r.price) for r in
             demand.latest_calendar_state(scrapes).collect()}
    assert len(state) == 8 and state[7, "2024-01-02"] == ("f", None)
    listings = spark.createDataFrame([(7,), (8,)], "id long")
    assert [tuple(r) for r in demand.longest_vacancy(scrapes, listings).collect()] == [
        (7, dt.date(2024, 1, 5), dt.date(2024, 1, 7), 3)]


def test_occupancy_and_open_price(spark):
    listings = spark.createDataFrame([(1, "House"), (2, "House"), (3, "Boat")],
                                     "id long, property_type string")
    june, july = dt.date(2023, 6, 1), dt.date(2023, 7, 1)
    calendar = spark.createDataFrame(
        [(1, june, True, 100), (1, june, True, 100), (2, june, False, None), (2, june, True, None),
         (2, july, False, None), (9, june, True, 900), (3, None, True, 50)],
        "listing_id long, date date, available boolean, price int")
    got = {(r.property_type, r.month): (r.nights, r.booked_nights, r.occupancy)
           for r in demand.occupancy_by_month(calendar, listings).collect()}
    assert got == {("House", 6): (4, 1, 0.25), ("House", 7): (1, 1, 1.0)}
    prices = pricing.monthly_open_price(calendar, listings).where("month = 6").collect()
    assert len(prices) == 1 and 100.0 in tuple(prices[0])


def test_distinct_reviews_and_reviewers(spark):
    rows = [(1, 10, "2024-01-01", 5, "A", "x"), (1, 10, "2024-01-01", 5, "A", "x"),
            (2, 11, "2024-01-02", 5, None, None)]
    table = spark.createDataFrame(rows, "listing_id long, id long, date string, reviewer_id long, "
                                        "reviewer_name string, comments string")
    assert {r.id for r in reviews.distinct_reviews(table).collect()} == {10, 11}
    assert reviews.distinct_reviews(table).count() == 2
    activity = reviews.reviewer_activity(table).collect()
    assert len(activity) == 1 and tuple(activity[0]) == (5, 3, 2)
