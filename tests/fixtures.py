"""A small hand-made set of clean tables with known answers.  Every row is
invented for the tests."""

from __future__ import annotations

import datetime as dt

LISTINGS_SCHEMA = ("id BIGINT, host_name STRING, host_is_superhost BOOLEAN, "
                   "host_response_time STRING, city STRING, property_type STRING, "
                   "room_type STRING, bathrooms DOUBLE, price INT, number_of_reviews INT")

LISTINGS = [
    (1, "Ada", True, "within an hour", "Boston", "Apartment", "Entire home/apt", 1.0, 4999, 49),
    (2, "Ada", True, "within an hour", "Boston", "Apartment", "Private room", None, 5000, 50),
    (3, "Bo", False, "N/A", "Boston", "House", "Private room", 2.0, 9999, None),
    (4, "Cy", True, None, "Boston", "House", "Entire home/apt", 1.5, 10000, 0),
    (5, "Di", False, "within a day", "Boston", "Boat", None, 1.0, 125000, 7),
    (6, "Ed", False, "within a day", "Boston", "Apartment", "Shared room", 1.0, 9999, 3),
    (7, "Flo", False, "within a day", "Boston", "Apartment", "Private room", 1.0, 20000, 60),
    (8, "Gus", False, "within a day", "Boston", "House", "Private room", 1.0, 30000, 1),
    (9, "Hal", True, "within a day", "boston", "Loft", "Private room", 1.0, None, 12),
]

CALENDAR_SCHEMA = "listing_id BIGINT, date DATE, available BOOLEAN, price INT"


def _d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


CALENDAR = [
    (1, _d("2016-11-29"), True, 10000), (1, _d("2016-11-30"), True, 10000),
    (1, _d("2016-12-01"), True, 16000), (1, _d("2016-12-30"), False, None),
    (1, _d("2016-12-31"), False, None), (1, _d("2017-01-01"), False, None),
    (2, _d("2016-11-01"), True, 9000), (2, _d("2016-11-02"), True, 9000),
    (2, _d("2016-12-01"), True, 6000),
    (3, _d("2016-11-01"), True, 9000), (3, _d("2016-12-01"), True, 6000),
    (9, _d("2017-01-05"), False, None), (9, _d("2017-01-06"), False, None),
    (9, _d("2017-03-01"), False, None), (9, _d("2017-03-02"), False, None),
    (99, _d("2016-12-01"), False, None), (99, _d("2016-12-02"), False, None),
]

REVIEWS_SCHEMA = ("listing_id BIGINT, id BIGINT, date STRING, reviewer_id BIGINT, "
                  "reviewer_name STRING, comments STRING")

REVIEWS = [
    (1, 101, "2015-08-01", 7, "Ann", "great stay"),
    (1, 102, "2016-08-15", 7, "Ann", "not good"),
    (2, 103, "2016-09-01", 8, "Bea", "we arrived on Monday"),
    (3, 104, "2016-09-02", 9, "Cal", None),
    (99, 105, None, 9, "Cal", "terrible, dirty room"),
]

LEXICON_SCHEMA = "word STRING, weight INT"
LEXICON = [("good", 2), ("great", 3), ("clean", 1), ("bad", -2), ("dirty", -2), ("terrible", -3)]


def tables(spark):
    return (spark.createDataFrame(LISTINGS, LISTINGS_SCHEMA),
            spark.createDataFrame(CALENDAR, CALENDAR_SCHEMA),
            spark.createDataFrame(REVIEWS, REVIEWS_SCHEMA),
            spark.createDataFrame(LEXICON, LEXICON_SCHEMA))
