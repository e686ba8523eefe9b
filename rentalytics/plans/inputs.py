"""Loading a folder of raw tables and cleaning them for the analyses.

``root`` holds ``listings``, ``calendar``, ``reviews`` and
``sentiment_lexicon`` as Parquet.  Everything is lazy: a job that needs only
the listings never scans the calendar.

``WITH_CLEAN_TABLES`` states the same cleaning in SQL (DuckDB dialect) as the
first common table expressions of the checking queries: ``L`` is the clean
listings and ``C`` the clean calendar; reviews are used as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentalytics.operators.cleaning import clean_calendar, clean_listings
from rentalytics.sources.tables import read_table


def raw_listings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "listings")


def raw_calendar(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "calendar")


def scrapes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "calendar_scrapes")


def reviews(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "reviews")


def lexicon(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sentiment_lexicon")


def listings(spark: SparkSession, root: str) -> DataFrame:
    """Clean listings (``L``)."""
    return clean_listings(raw_listings(spark, root))


def calendar(spark: SparkSession, root: str) -> DataFrame:
    """Clean calendar (``C``)."""
    return clean_calendar(raw_calendar(spark, root))


# Strict yyyy-MM-dd date of a text column, in SQL.
def strict_date_sql(col: str) -> str:
    return (f"CASE WHEN length({col}) = 10 AND regexp_full_match({col}, "
            f"'[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({col} AS DATE) END")


# Integer of all ASCII digits of a text column, in SQL.
def digits_sql(col: str) -> str:
    return f"TRY_CAST(regexp_replace({col}, '[^0-9]', '', 'g') AS INTEGER)"


CLEAN_LISTINGS_SQL = f"""
  SELECT id, replace(name, ',', '') AS name, replace(space, ',', '') AS space,
    replace(host_name, ',', '') AS host_name,
    coalesce(host_is_superhost = 't', false) AS host_is_superhost,
    replace(host_response_time, ',', '') AS host_response_time,
    replace(city, ',', '') AS city, replace(zipcode, ',', '') AS zipcode,
    replace(property_type, ',', '') AS property_type, replace(room_type, ',', '') AS room_type,
    bathrooms, {digits_sql('price')} AS price, number_of_reviews
  FROM listings WHERE space IS NOT NULL"""

CLEAN_CALENDAR_SQL = f"""
  SELECT listing_id, {strict_date_sql('date')} AS date,
    coalesce(available = 't', false) AS available, {digits_sql('price')} AS price
  FROM calendar"""

WITH_CLEAN_TABLES = f"WITH L AS ({CLEAN_LISTINGS_SQL}),\nC AS ({CLEAN_CALENDAR_SQL})"

# Reviews with their lexicon sentiment, in SQL (named S).
SENTIMENT_SQL = """
  SELECT listing_id, id, date, reviewer_id, reviewer_name, comments,
    CASE WHEN comments IS NULL THEN NULL WHEN score > 0 THEN 'positive'
         WHEN score < 0 THEN 'negative' ELSE 'neutral' END AS sentiment
  FROM (SELECT r.*, coalesce(list_sum(list_transform(r.t, lambda w, i:
          coalesce(lex.m[w], 0) * CASE WHEN i > 1 AND r.t[i - 1] IN ('not', 'no', 'never')
                                       THEN -1 ELSE 1 END)), 0) AS score
        FROM (SELECT *, regexp_extract_all(lower(comments), '[a-z]+') AS t FROM reviews) r,
             (SELECT map(list(word), list(weight)) AS m FROM sentiment_lexicon) lex)"""
