"""Host and property-mix analyses over a folder of raw tables, each with the
SQL that states its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentalytics.operators import supply
from rentalytics.plans import inputs
from rentalytics.plans.inputs import WITH_CLEAN_TABLES


def top_hosts_by_price(spark: SparkSession, root: str) -> DataFrame:
    return supply.top_hosts_by_price(inputs.listings(spark, root))


TOP_HOSTS_BY_PRICE_SQL = WITH_CLEAN_TABLES + """,
H AS (SELECT host_name, avg(price::DOUBLE) AS avg_nightly_price,
        count(number_of_reviews)::BIGINT AS total_reviews, avg(bathrooms) AS avg_bathrooms
      FROM L WHERE city = 'Boston' GROUP BY 1)
SELECT host_name, avg_nightly_price, total_reviews, avg_bathrooms
FROM (SELECT *, rank() OVER (ORDER BY avg_nightly_price DESC NULLS LAST) AS r FROM H)
WHERE r <= 5"""


def superhost_pivot(spark: SparkSession, root: str) -> DataFrame:
    return supply.superhost_pivot(inputs.listings(spark, root))


SUPERHOST_PIVOT_SQL = WITH_CLEAN_TABLES + """
SELECT property_type, count_if(host_is_superhost)::BIGINT AS superhost_count,
  count_if(NOT host_is_superhost)::BIGINT AS non_superhost_count
FROM L WHERE city = 'Boston' GROUP BY 1"""


def room_type_pivot(spark: SparkSession, root: str) -> DataFrame:
    return supply.room_type_pivot(inputs.listings(spark, root))


ROOM_TYPE_PIVOT_SQL = WITH_CLEAN_TABLES + """
SELECT property_type, count_if(room_type IS NULL)::BIGINT AS room_null,
  count_if(room_type = 'Entire home/apt')::BIGINT AS entire_home_apt,
  count_if(room_type = 'Private room')::BIGINT AS private_room,
  count_if(room_type = 'Shared room')::BIGINT AS shared_room
FROM L WHERE city = 'Boston' GROUP BY 1"""


def property_type_counts(spark: SparkSession, root: str) -> DataFrame:
    return supply.property_type_counts(inputs.listings(spark, root))


PROPERTY_TYPE_COUNTS_SQL = WITH_CLEAN_TABLES + """
SELECT property_type, count(*)::BIGINT AS property_type_count
FROM L WHERE city = 'Boston' GROUP BY 1"""


def superhost_response_times(spark: SparkSession, root: str) -> DataFrame:
    return supply.superhost_response_times(inputs.listings(spark, root))


SUPERHOST_RESPONSE_TIMES_SQL = WITH_CLEAN_TABLES + """
SELECT host_response_time AS response_time, count(*)::BIGINT AS superhost_count
FROM L WHERE city = 'Boston' AND host_is_superhost GROUP BY 1"""


def top_superhosts(spark: SparkSession, root: str) -> DataFrame:
    return supply.top_superhosts(inputs.listings(spark, root))


TOP_SUPERHOSTS_SQL = WITH_CLEAN_TABLES + """
SELECT host_name, count(*)::BIGINT AS listing_count FROM L WHERE host_is_superhost
GROUP BY 1 ORDER BY listing_count DESC, host_name ASC NULLS FIRST LIMIT 5"""


def room_type_by_host_status(spark: SparkSession, root: str) -> DataFrame:
    return supply.room_type_by_host_status(inputs.listings(spark, root))


ROOM_TYPE_BY_HOST_STATUS_SQL = WITH_CLEAN_TABLES + """
SELECT (CASE WHEN host_is_superhost THEN 'Superhost - ' ELSE 'Non-Superhost - ' END)
         || coalesce(room_type, 'None') AS room_type_category,
  count(*)::BIGINT AS count
FROM L GROUP BY 1"""
