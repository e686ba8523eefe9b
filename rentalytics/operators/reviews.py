"""Review volume.

Reviews are used as delivered: repeats are counted and orphan reviews count
wherever no listing attribute is needed.  A review's month comes from a
strictly parsed ``yyyy-MM-dd`` date; anything else has no month.  One listing
can hold a large share of all reviews, so joins to the listings take a
per-listing count, never the review rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentalytics.functions.parsing import strict_iso_date


def review_month(date_text: str = "date"):
    """Month number 1 to 12 of a review's date text; NULL when the text is
    not a real ``yyyy-MM-dd`` date."""
    return F.month(strict_iso_date(date_text))


def reviews_per_listing(reviews: DataFrame) -> DataFrame:
    """Review rows per listing id, orphans and exact repeats included."""
    return (reviews.groupBy("listing_id")
            .agg(F.count(F.lit(1)).alias("total_reviews_count")))


def reviews_by_property_type(reviews: DataFrame, listings: DataFrame) -> DataFrame:
    """Review rows of known listings per property type, largest first."""
    per_listing = reviews.groupBy("listing_id").agg(F.count(F.lit(1)).alias("n"))
    types = listings.select(F.col("id").alias("listing_id"), "property_type")
    return (per_listing.join(types, "listing_id", "inner")
            .groupBy("property_type").agg(F.sum("n").alias("review_count"))
            .orderBy(F.desc("review_count"), F.asc_nulls_first("property_type")))


def monthly_reviews(reviews: DataFrame) -> DataFrame:
    """Review rows per month number, years pooled, with a NULL-month row for
    dates that do not parse; ascending by month."""
    return (reviews.groupBy(review_month("date").alias("month"))
            .agg(F.count(F.lit(1)).alias("total_reviews"))
            .orderBy(F.asc_nulls_first("month")))


def review_volume_pivot(reviews: DataFrame, listings: DataFrame,
                        threshold: int = 50) -> DataFrame:
    """Listings that have at least one review row, per property type, split
    on the site's *reported* ``number_of_reviews``: ``less_than_50`` below the
    threshold and ``greater_than_50`` for the rest, exactly 50 and NULL
    included.  The reviewed ids are de-duplicated with a partial aggregate
    before the semi-join, so a hot listing's reviews never meet in one task."""
    reviewed = reviews.select(F.col("listing_id").alias("id")).distinct()
    below = F.col("number_of_reviews") < threshold
    return (listings.join(reviewed, "id", "left_semi").groupBy("property_type")
            .agg(F.count_if(below).alias(f"less_than_{threshold}"),
                 F.count_if(~F.coalesce(below, F.lit(False))).alias(f"greater_than_{threshold}")))


def distinct_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews with exact repeats removed: one row per review id (rows equal
    in id are copies, so which copy is kept does not matter).  The shuffle is
    on the review id, which has no hot key."""
    return reviews.dropDuplicates(["id"])


def reviewer_activity(reviews: DataFrame) -> DataFrame:
    """Per reviewer: review rows (repeats counted) and distinct listings
    reviewed.  Counted per (reviewer, listing) first, so one very frequent
    reviewer is reduced by map-side aggregation at both levels."""
    pairs = reviews.groupBy("reviewer_id", "listing_id").agg(F.count(F.lit(1)).alias("n"))
    return (pairs.groupBy("reviewer_id")
            .agg(F.sum("n").alias("review_rows"),
                 F.count(F.lit(1)).alias("listings_reviewed")))
