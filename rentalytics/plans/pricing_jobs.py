"""Pricing analyses over a folder of raw tables, each with the SQL that
states its result.  The calendar checks are written in the literal
day-level window form, independent of the aggregate-first plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentalytics.operators import pricing
from rentalytics.plans import inputs
from rentalytics.plans.inputs import WITH_CLEAN_TABLES

PRICE_BAND_SQL = """CASE WHEN price < 5000 THEN 'Budget' WHEN price < 10000 THEN 'Mid-Range'
  WHEN price IS NOT NULL THEN 'Luxury' END"""


def price_ranges(spark: SparkSession, root: str) -> DataFrame:
    return pricing.price_ranges(inputs.listings(spark, root))


PRICE_RANGES_SQL = WITH_CLEAN_TABLES + f"""
SELECT id, price, {PRICE_BAND_SQL} AS price_range_category FROM L"""


def seasonal_price_change(spark: SparkSession, root: str) -> DataFrame:
    return pricing.seasonal_price_change(inputs.calendar(spark, root))


SEASONAL_PRICE_CHANGE_SQL = WITH_CLEAN_TABLES + """,
A AS (SELECT listing_id, date, avg(price) OVER (PARTITION BY listing_id
        ORDER BY year(date) NULLS FIRST, month(date) NULLS FIRST) AS avg_price FROM C),
B AS (SELECT listing_id, avg_price - lag(avg_price) OVER (PARTITION BY listing_id
        ORDER BY year(date) NULLS FIRST, month(date) NULLS FIRST) AS change FROM A)
SELECT listing_id, max(change)::DOUBLE AS max_seasonal_price_change FROM B GROUP BY 1"""


def price_by_room_and_property(spark: SparkSession, root: str) -> DataFrame:
    return pricing.price_by_room_and_property(inputs.listings(spark, root))


PRICE_BY_ROOM_AND_PROPERTY_SQL = WITH_CLEAN_TABLES + """
SELECT room_type, property_type, avg(price) AS average_price FROM L GROUP BY 1, 2"""


def average_price_change(spark: SparkSession, root: str) -> DataFrame:
    return pricing.average_price_change(inputs.calendar(spark, root))


AVERAGE_PRICE_CHANGE_SQL = WITH_CLEAN_TABLES + """,
D AS (SELECT listing_id, price::BIGINT - lag(price) OVER (PARTITION BY listing_id
        ORDER BY date NULLS FIRST, price NULLS FIRST) AS diff FROM C)
SELECT listing_id, avg(diff)::DOUBLE AS average_price_change FROM D GROUP BY 1"""


def top_cities_by_price(spark: SparkSession, root: str) -> DataFrame:
    return pricing.top_cities_by_price(inputs.listings(spark, root))


TOP_CITIES_BY_PRICE_SQL = WITH_CLEAN_TABLES + """
SELECT city, avg(price) AS average_price FROM L GROUP BY 1
ORDER BY average_price DESC NULLS LAST, city ASC NULLS FIRST LIMIT 10"""


def monthly_open_price(spark: SparkSession, root: str) -> DataFrame:
    return pricing.monthly_open_price(inputs.calendar(spark, root), inputs.listings(spark, root))


MONTHLY_OPEN_PRICE_SQL = WITH_CLEAN_TABLES + """
SELECT L.property_type, month(C.date)::INTEGER AS month, count(*)::BIGINT AS open_nights,
  avg(C.price) AS average_price
FROM C JOIN L ON C.listing_id = L.id WHERE C.available AND C.date IS NOT NULL GROUP BY 1, 2"""
