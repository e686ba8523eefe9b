"""Analyses of the calendar's scrape history over a folder of raw tables,
each with the SQL that states its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentalytics.operators import scrapes
from rentalytics.plans import inputs
from rentalytics.plans.demand_jobs import LATEST_CALENDAR_STATE_SQL
from rentalytics.plans.inputs import WITH_CLEAN_TABLES, digits_sql, strict_date_sql


def estimated_revenue(spark: SparkSession, root: str) -> DataFrame:
    return scrapes.estimated_revenue(inputs.scrapes(spark, root), inputs.listings(spark, root))


ESTIMATED_REVENUE_SQL = f"""{WITH_CLEAN_TABLES},
B AS (SELECT listing_id, date FROM ({LATEST_CALENDAR_STATE_SQL}) WHERE available IS DISTINCT FROM 't'),
A AS (SELECT listing_id, date, {digits_sql('price')} AS asked FROM calendar_scrapes
      WHERE available = 't' AND {digits_sql('price')} IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY listing_id, date
                                 ORDER BY scraped_on DESC, observation_id DESC) = 1),
N AS (SELECT L.id, B.date, coalesce(A.asked, L.price) AS worth
      FROM L LEFT JOIN B ON B.listing_id = L.id LEFT JOIN A ON A.listing_id = L.id AND A.date = B.date)
SELECT id, count(date)::BIGINT AS booked_nights,
  count_if(date IS NOT NULL AND worth IS NULL)::BIGINT AS unpriced_nights,
  coalesce(sum(worth) FILTER (date IS NOT NULL), 0)::BIGINT AS estimated_revenue
FROM N GROUP BY id"""


def booking_lead_time(spark: SparkSession, root: str) -> DataFrame:
    return scrapes.booking_lead_time(inputs.scrapes(spark, root), inputs.listings(spark, root))


BOOKING_LEAD_TIME_SQL = f"""{WITH_CLEAN_TABLES},
O AS (SELECT DISTINCT ON (observation_id) * FROM calendar_scrapes),
S AS (SELECT listing_id, {strict_date_sql('date')} - scraped_on AS ahead,
        coalesce(available = 't', false) AS open,
        lag(coalesce(available = 't', false)) OVER (PARTITION BY listing_id, date
          ORDER BY scraped_on, observation_id) AS before FROM O)
SELECT property_type, count_if(before AND NOT open)::BIGINT AS bookings,
  count_if(NOT before AND open)::BIGINT AS releases,
  avg(ahead) FILTER (before AND NOT open) AS average_lead_days
FROM L LEFT JOIN S ON S.listing_id = L.id GROUP BY 1"""


def booking_curve(spark: SparkSession, root: str) -> DataFrame:
    return scrapes.booking_curve(inputs.scrapes(spark, root), inputs.listings(spark, root))


BOOKING_CURVE_SQL = f"""{WITH_CLEAN_TABLES},
S AS (SELECT L.property_type, s.listing_id, {strict_date_sql('s.date')} AS night, s.scraped_on,
        s.observation_id, s.available FROM calendar_scrapes s JOIN L ON L.id = s.listing_id),
D AS (SELECT S.*, n::INTEGER AS days_ahead FROM S, range(60) r(n)
      WHERE night - n::INTEGER >= scraped_on
        AND night - n::INTEGER <= (SELECT max(scraped_on) FROM calendar_scrapes)
      QUALIFY row_number() OVER (PARTITION BY listing_id, night, n
                                 ORDER BY scraped_on DESC, observation_id DESC) = 1)
SELECT property_type, days_ahead, count(*)::BIGINT AS known_nights,
  count_if(available IS DISTINCT FROM 't')::BIGINT AS booked_nights,
  count_if(available IS DISTINCT FROM 't') / count(*) AS booked_share
FROM D GROUP BY 1, 2"""
