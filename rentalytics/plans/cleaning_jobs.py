"""Cleaning jobs over a folder of raw tables, one per cleaning step and
profile, each with the SQL that states its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentalytics.operators import cleaning
from rentalytics.plans import inputs
from rentalytics.plans.inputs import digits_sql

# Raw listings columns in table order.
RAW_LISTINGS_COLUMNS = ("id", "name", "summary", "space", "description", "host_name",
                        "host_about", "host_is_superhost", "host_response_time", "city",
                        "zipcode", "country", "market", "property_type", "room_type",
                        "bathrooms", "price", "number_of_reviews")


def _listings_sql(replace: dict[str, str], drop: tuple[str, ...] = (), where: str = "") -> str:
    cols = [f"{replace.get(c, c)} AS {c}" for c in RAW_LISTINGS_COLUMNS if c not in drop]
    return f"SELECT {', '.join(cols)} FROM listings {where}"


# Names the column-dropping job removes; the last one is not a column.
DROPPED_NAMES = ("summary", "description", "host_about", "country", "market", "not_a_column")


def drop_columns(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.drop_columns(inputs.raw_listings(spark, root), DROPPED_NAMES)


DROP_COLUMNS_SQL = _listings_sql({}, drop=DROPPED_NAMES)


def parse_flags(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.parse_flags(inputs.raw_listings(spark, root), ("host_is_superhost",))


PARSE_FLAGS_SQL = _listings_sql({"host_is_superhost": "coalesce(host_is_superhost = 't', false)"})


def drop_missing(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.drop_missing(inputs.raw_listings(spark, root), ("space",))


DROP_MISSING_SQL = _listings_sql({}, where="WHERE space IS NOT NULL")


def fill_missing(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.fill_missing(inputs.raw_listings(spark, root))


FILL_MISSING_SQL = _listings_sql({"host_about": "coalesce(host_about, 'No description')"})


def parse_price(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.parse_price(inputs.raw_listings(spark, root))


PARSE_PRICE_SQL = _listings_sql({"price": digits_sql("price")})


def strip_commas(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.strip_commas(inputs.raw_listings(spark, root))


STRIP_COMMAS_SQL = _listings_sql({c: f"replace({c}, ',', '')" for c in RAW_LISTINGS_COLUMNS
                                  if c not in ("id", "bathrooms", "number_of_reviews")})


def clean_listings(spark: SparkSession, root: str) -> DataFrame:
    return inputs.listings(spark, root)


CLEAN_LISTINGS_SQL = inputs.CLEAN_LISTINGS_SQL


def clean_calendar(spark: SparkSession, root: str) -> DataFrame:
    return inputs.calendar(spark, root)


CLEAN_CALENDAR_SQL = inputs.CLEAN_CALENDAR_SQL


def clean_listings_text(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_listings_text(inputs.raw_listings(spark, root))


CLEAN_LISTINGS_TEXT_SQL = _listings_sql(
    {"host_is_superhost": "coalesce(host_is_superhost = 't', false)",
     "host_about": "coalesce(host_about, 'No description')"},
    drop=("summary", "country", "market"), where="WHERE space IS NOT NULL")


def clean_calendar_text(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_calendar_text(inputs.raw_calendar(spark, root))


CLEAN_CALENDAR_TEXT_SQL = """
SELECT listing_id, date, coalesce(available = 't', false) AS available,
  coalesce(price, 'Booked') AS price
FROM calendar"""

