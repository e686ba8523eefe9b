"""Per-listing and per-property-type profiles that combine all three tables.

Calendar and reviews are reduced to one row per listing with partial
aggregates before they meet the listings, so the joins are between
per-listing tables and hot listings cause no skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentalytics.operators.pricing import PRICE_BOUNDS, price_band


def _booked_per_listing(calendar: DataFrame) -> DataFrame:
    return (calendar.where(~F.col("available")).groupBy("listing_id")
            .agg(F.count(F.lit(1)).alias("booked_nights"))
            .withColumnRenamed("listing_id", "id"))


def _reviews_per_listing(reviews: DataFrame) -> DataFrame:
    return (reviews.groupBy("listing_id").agg(F.count(F.lit(1)).alias("review_rows"))
            .withColumnRenamed("listing_id", "id"))


def listing_activity_summary(listings: DataFrame, calendar: DataFrame, reviews: DataFrame,
                             bounds: tuple[int, int] = PRICE_BOUNDS) -> DataFrame:
    """One row per clean listing: its price band, booked nights and review
    rows (0 when none).  Orphan facts appear nowhere."""
    base = listings.select("id", price_band(F.col("price"), bounds).alias("price_range_category"))
    return (base.join(_booked_per_listing(calendar), "id", "left")
            .join(_reviews_per_listing(reviews), "id", "left")
            .select("id", "price_range_category",
                    F.coalesce("booked_nights", F.lit(0)).alias("booked_nights"),
                    F.coalesce("review_rows", F.lit(0)).alias("review_rows")))


def property_type_profile(listings: DataFrame, calendar: DataFrame,
                          reviews: DataFrame) -> DataFrame:
    """Per property type over all cities: listings, superhost listings, mean
    price, and booked nights and review rows of its listings (orphans left
    out, 0 when none)."""
    per_listing = (listings.select("id", "property_type", "host_is_superhost", "price")
                   .join(_booked_per_listing(calendar), "id", "left")
                   .join(_reviews_per_listing(reviews), "id", "left"))
    return per_listing.groupBy("property_type").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_if(F.col("host_is_superhost")).alias("superhost_listings"),
        F.avg("price").alias("average_price"),
        F.coalesce(F.sum("booked_nights"), F.lit(0)).alias("booked_nights"),
        F.coalesce(F.sum("review_rows"), F.lit(0)).alias("review_rows"))
