"""Review volume, sentiment and profile analyses over a folder of raw tables,
each with the SQL that states its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentalytics.operators import profiles, reviews, sentiment
from rentalytics.plans import inputs
from rentalytics.plans.inputs import SENTIMENT_SQL, WITH_CLEAN_TABLES, strict_date_sql
from rentalytics.plans.pricing_jobs import PRICE_BAND_SQL

_REVIEW_MONTH_SQL = f"month({strict_date_sql('date')})::INTEGER"


def reviews_by_property_type(spark: SparkSession, root: str) -> DataFrame:
    return reviews.reviews_by_property_type(inputs.reviews(spark, root),
                                            inputs.listings(spark, root))


REVIEWS_BY_PROPERTY_TYPE_SQL = WITH_CLEAN_TABLES + """
SELECT L.property_type, count(*)::BIGINT AS review_count
FROM reviews R JOIN L ON R.listing_id = L.id GROUP BY 1"""


def monthly_reviews(spark: SparkSession, root: str) -> DataFrame:
    return reviews.monthly_reviews(inputs.reviews(spark, root))


MONTHLY_REVIEWS_SQL = f"""
SELECT {_REVIEW_MONTH_SQL} AS month, count(*)::BIGINT AS total_reviews FROM reviews GROUP BY 1"""


def reviews_per_listing(spark: SparkSession, root: str) -> DataFrame:
    return reviews.reviews_per_listing(inputs.reviews(spark, root))


REVIEWS_PER_LISTING_SQL = """
SELECT listing_id, count(*)::BIGINT AS total_reviews_count FROM reviews GROUP BY 1"""


def review_volume_pivot(spark: SparkSession, root: str) -> DataFrame:
    return reviews.review_volume_pivot(inputs.reviews(spark, root), inputs.listings(spark, root))


REVIEW_VOLUME_PIVOT_SQL = WITH_CLEAN_TABLES + """
SELECT property_type, count_if(number_of_reviews < 50)::BIGINT AS less_than_50,
  count_if(NOT coalesce(number_of_reviews < 50, false))::BIGINT AS greater_than_50
FROM L WHERE id IN (SELECT listing_id FROM reviews) GROUP BY 1"""


def review_sentiment(spark: SparkSession, root: str) -> DataFrame:
    return sentiment.review_sentiment(inputs.reviews(spark, root), inputs.lexicon(spark, root))


REVIEW_SENTIMENT_SQL = f"WITH S AS ({SENTIMENT_SQL})\nSELECT * FROM S"


def sentiment_by_property_type(spark: SparkSession, root: str) -> DataFrame:
    return sentiment.sentiment_by_property_type(inputs.reviews(spark, root),
                                                inputs.listings(spark, root),
                                                inputs.lexicon(spark, root))


SENTIMENT_BY_PROPERTY_TYPE_SQL = WITH_CLEAN_TABLES + f""",
S AS ({SENTIMENT_SQL})
SELECT L.property_type, count_if(sentiment = 'positive')::BIGINT AS positive,
  count_if(sentiment = 'neutral')::BIGINT AS neutral,
  count_if(sentiment = 'negative')::BIGINT AS negative
FROM S JOIN L ON S.listing_id = L.id WHERE S.sentiment IS NOT NULL GROUP BY 1"""


def monthly_sentiment(spark: SparkSession, root: str) -> DataFrame:
    return sentiment.monthly_sentiment(inputs.reviews(spark, root), inputs.lexicon(spark, root))


MONTHLY_SENTIMENT_SQL = f"""WITH S AS ({SENTIMENT_SQL})
SELECT {_REVIEW_MONTH_SQL} AS month, sentiment, count(*)::BIGINT AS reviews
FROM S GROUP BY 1, 2"""


def listing_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    return profiles.listing_activity_summary(inputs.listings(spark, root),
                                             inputs.calendar(spark, root),
                                             inputs.reviews(spark, root))


LISTING_ACTIVITY_SUMMARY_SQL = WITH_CLEAN_TABLES + f"""
SELECT L.id, {PRICE_BAND_SQL} AS price_range_category,
  (SELECT count(*) FROM C WHERE C.listing_id = L.id AND NOT C.available)::BIGINT
    AS booked_nights,
  (SELECT count(*) FROM reviews R WHERE R.listing_id = L.id)::BIGINT AS review_rows
FROM L"""


def property_type_profile(spark: SparkSession, root: str) -> DataFrame:
    return profiles.property_type_profile(inputs.listings(spark, root),
                                          inputs.calendar(spark, root),
                                          inputs.reviews(spark, root))


PROPERTY_TYPE_PROFILE_SQL = WITH_CLEAN_TABLES + """,
B AS (SELECT listing_id, count(*) AS n FROM C WHERE NOT available GROUP BY 1),
V AS (SELECT listing_id, count(*) AS n FROM reviews GROUP BY 1)
SELECT L.property_type, count(*)::BIGINT AS listings,
  count_if(L.host_is_superhost)::BIGINT AS superhost_listings, avg(L.price) AS average_price,
  coalesce(sum(B.n), 0)::BIGINT AS booked_nights, coalesce(sum(V.n), 0)::BIGINT AS review_rows
FROM L LEFT JOIN B ON B.listing_id = L.id LEFT JOIN V ON V.listing_id = L.id GROUP BY 1"""


def distinct_reviews(spark: SparkSession, root: str) -> DataFrame:
    return reviews.distinct_reviews(inputs.reviews(spark, root))


DISTINCT_REVIEWS_SQL = "SELECT DISTINCT * FROM reviews"


def reviewer_activity(spark: SparkSession, root: str) -> DataFrame:
    return reviews.reviewer_activity(inputs.reviews(spark, root))


REVIEWER_ACTIVITY_SQL = """
SELECT reviewer_id, count(*)::BIGINT AS review_rows,
  count(DISTINCT listing_id)::BIGINT AS listings_reviewed
FROM reviews GROUP BY 1"""


def top_complaints(spark: SparkSession, root: str) -> DataFrame:
    return sentiment.top_complaints(inputs.reviews(spark, root), inputs.listings(spark, root),
                                    inputs.lexicon(spark, root))


TOP_COMPLAINTS_SQL = WITH_CLEAN_TABLES + """,
R AS (SELECT DISTINCT ON (r.id) r.id, L.property_type, regexp_extract_all(lower(comments), '[a-z]+') AS t
      FROM reviews r JOIN L ON r.listing_id = L.id),
W AS (SELECT DISTINCT id, property_type, t[i] AS complaint
      FROM (SELECT *, unnest(range(1, len(t) + 1)) AS i FROM R)
      WHERE t[i] IN (SELECT word FROM sentiment_lexicon WHERE weight < 0)
        AND (i = 1 OR t[i - 1] NOT IN ('not', 'no', 'never'))),
P AS (SELECT property_type, complaint, count(*) AS reviews,
        row_number() OVER (PARTITION BY property_type ORDER BY count(*) DESC, complaint)::INTEGER AS place
      FROM W GROUP BY 1, 2)
SELECT property_type, place, complaint, reviews::BIGINT AS reviews,
  reviews / (SELECT count(*) FROM R WHERE R.property_type IS NOT DISTINCT FROM P.property_type) AS review_share
FROM P WHERE place <= 3"""
