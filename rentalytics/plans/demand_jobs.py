"""Demand analyses over a folder of raw tables, each with the SQL that
states its result over the raw tables (``L`` and ``C`` are the clean
listings and calendar)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentalytics.operators import demand
from rentalytics.plans import inputs
from rentalytics.plans.inputs import WITH_CLEAN_TABLES
from rentalytics.sources.tables import read_table


def calendar_month_names(spark: SparkSession, root: str) -> DataFrame:
    return demand.calendar_month_names(inputs.calendar(spark, root))


CALENDAR_MONTH_NAMES_SQL = WITH_CLEAN_TABLES + """
SELECT listing_id, date, available, price, strftime(date, '%b') AS month_name FROM C"""


def busiest_booking_month(spark: SparkSession, root: str) -> DataFrame:
    return demand.busiest_booking_month(inputs.calendar(spark, root), inputs.listings(spark, root))


def _busiest_month_sql(booked_only: bool) -> str:
    booked = "NOT C.available AND" if booked_only else ""
    return WITH_CLEAN_TABLES + f""",
M AS (SELECT month(C.date)::INTEGER AS m, count(*)::BIGINT AS n
      FROM C JOIN L ON C.listing_id = L.id WHERE {booked} C.date IS NOT NULL GROUP BY 1)
SELECT strftime(make_date(2000, m, 1), '%b') AS booking_month, n AS count
FROM M ORDER BY n DESC, m ASC LIMIT 1"""


BUSIEST_BOOKING_MONTH_SQL = _busiest_month_sql(True)


def busiest_calendar_month(spark: SparkSession, root: str) -> DataFrame:
    return demand.busiest_calendar_month(inputs.calendar(spark, root), inputs.listings(spark, root))


BUSIEST_CALENDAR_MONTH_SQL = _busiest_month_sql(False)


def days_since_last_booking(spark: SparkSession, root: str) -> DataFrame:
    return demand.days_since_last_booking(inputs.calendar(spark, root),
                                          inputs.listings(spark, root))


DAYS_SINCE_LAST_BOOKING_SQL = WITH_CLEAN_TABLES + """
SELECT C.listing_id, C.date, max(C.date) OVER (PARTITION BY C.listing_id) AS max_date,
  date_diff('day', C.date, max(C.date) OVER (PARTITION BY C.listing_id))::INTEGER
    AS days_since_last_booking
FROM C JOIN L ON C.listing_id = L.id WHERE NOT C.available"""


def bookings_per_listing(spark: SparkSession, root: str) -> DataFrame:
    return demand.bookings_per_listing(inputs.calendar(spark, root))


BOOKINGS_PER_LISTING_SQL = """
SELECT listing_id, count(*)::BIGINT AS total_bookings
FROM calendar WHERE NOT coalesce(available = 't', false) GROUP BY 1"""


def monthly_bookings(spark: SparkSession, root: str) -> DataFrame:
    return demand.monthly_bookings(inputs.calendar(spark, root))


_MONTHLY_BOOKINGS_CTE = """
MB AS (SELECT listing_id, month(date)::INTEGER AS month, count(*)::BIGINT AS bookings
       FROM C WHERE NOT available GROUP BY 1, 2)"""

MONTHLY_BOOKINGS_SQL = WITH_CLEAN_TABLES + "," + _MONTHLY_BOOKINGS_CTE + """
SELECT listing_id, month, bookings FROM MB"""


def popularity_changes(spark: SparkSession, root: str) -> DataFrame:
    return demand.popularity_changes(demand.monthly_bookings(inputs.calendar(spark, root)))


POPULARITY_CHANGES_SQL = WITH_CLEAN_TABLES + "," + _MONTHLY_BOOKINGS_CTE + """,
W AS (SELECT *, lag(bookings) OVER (PARTITION BY listing_id ORDER BY month NULLS FIRST) AS prev
      FROM MB),
D AS (SELECT *, CASE WHEN prev IS NULL THEN 0 ELSE bookings - prev END AS change FROM W)
SELECT listing_id, month, bookings, prev AS previous_month_bookings,
  change::BIGINT AS popularity_change
FROM D WHERE abs(change) >= 0.5"""


def property_demand(spark: SparkSession, root: str) -> DataFrame:
    return demand.property_demand(inputs.calendar(spark, root), inputs.listings(spark, root))


PROPERTY_DEMAND_SQL = WITH_CLEAN_TABLES + """
SELECT L.property_type, count(*)::BIGINT AS booking_count,
  CASE WHEN count(*) > 1000 THEN 'High Demand' ELSE 'Low Demand' END AS demand_category
FROM C JOIN L ON C.listing_id = L.id WHERE NOT C.available GROUP BY 1"""


def property_demand_flags(spark: SparkSession, root: str) -> DataFrame:
    return demand.property_demand_flags(inputs.calendar(spark, root),
                                        inputs.listings(spark, root))


PROPERTY_DEMAND_FLAGS_SQL = WITH_CLEAN_TABLES + """
SELECT L.property_type, count(*) > 1000 AS is_high_demand, count(*) <= 1000 AS is_low_demand
FROM C JOIN L ON C.listing_id = L.id WHERE NOT C.available GROUP BY 1"""


def property_type_popularity(spark: SparkSession, root: str) -> DataFrame:
    return demand.property_type_popularity(inputs.calendar(spark, root),
                                           inputs.listings(spark, root))


PROPERTY_TYPE_POPULARITY_SQL = WITH_CLEAN_TABLES + """
SELECT L.property_type, count(*)::BIGINT AS booking_count
FROM C JOIN L ON C.listing_id = L.id GROUP BY 1"""


def occupancy_by_month(spark: SparkSession, root: str) -> DataFrame:
    return demand.occupancy_by_month(inputs.calendar(spark, root), inputs.listings(spark, root))


OCCUPANCY_BY_MONTH_SQL = WITH_CLEAN_TABLES + """
SELECT L.property_type, month(C.date)::INTEGER AS month, count(*)::BIGINT AS nights,
  count_if(NOT C.available)::BIGINT AS booked_nights,
  count_if(NOT C.available) / count(*) AS occupancy
FROM C JOIN L ON C.listing_id = L.id WHERE C.date IS NOT NULL GROUP BY 1, 2"""


def latest_calendar_state(spark: SparkSession, root: str) -> DataFrame:
    return demand.latest_calendar_state(read_table(spark, root, "calendar_scrapes"))


LATEST_CALENDAR_STATE_SQL = """
SELECT listing_id, date, available, price, scraped_on, observation_id FROM calendar_scrapes
QUALIFY row_number() OVER (PARTITION BY listing_id, date
                           ORDER BY scraped_on DESC, observation_id DESC) = 1"""


def longest_vacancy(spark: SparkSession, root: str) -> DataFrame:
    return demand.longest_vacancy(read_table(spark, root, "calendar_scrapes"),
                                  inputs.listings(spark, root))


LONGEST_VACANCY_SQL = f"""{inputs.WITH_CLEAN_TABLES},
O AS (SELECT listing_id, TRY_CAST(date AS DATE) AS night FROM ({LATEST_CALENDAR_STATE_SQL})
      WHERE available = 't' AND listing_id IN (SELECT id FROM L)),
R AS (SELECT listing_id, min(night) AS vacant_from, max(night) AS vacant_to,
        count(*)::INTEGER AS vacant_nights
      FROM (SELECT *, night - (row_number() OVER (PARTITION BY listing_id ORDER BY night))::INTEGER AS run
            FROM O) GROUP BY listing_id, run)
SELECT * FROM R QUALIFY row_number() OVER (PARTITION BY listing_id
                                           ORDER BY vacant_nights DESC, vacant_from) = 1"""
