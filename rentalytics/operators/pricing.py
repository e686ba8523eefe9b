"""Listing prices and calendar price movement.

Prices are integer cents (see ``rentalytics.functions.parsing.digits_to_int``).
The calendar operators first collapse the calendar to one row per listing and
month, or per listing and night, with partial aggregates, and only then order
within a listing.  A multi-unit listing with millions of rows per night
therefore never lands in one window partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PRICE_BOUNDS = (5000, 10000)


def price_band(price: Column, bounds: tuple[int, int] = PRICE_BOUNDS) -> Column:
    """``Budget`` below the lower bound, ``Mid-Range`` up to the upper bound,
    ``Luxury`` from it on; NULL for NULL.  Default bounds are $50 and $100 in
    cents."""
    low, high = bounds
    return (F.when(price < low, F.lit("Budget"))
            .when(price < high, F.lit("Mid-Range"))
            .when(price.isNotNull(), F.lit("Luxury")))


def price_ranges(listings: DataFrame, bounds: tuple[int, int] = PRICE_BOUNDS) -> DataFrame:
    """Every listing's id, price and ``price_range_category``."""
    return listings.select("id", "price",
                           price_band(F.col("price"), bounds).alias("price_range_category"))


def seasonal_price_change(calendar: DataFrame) -> DataFrame:
    """Per listing, the largest step of its *cumulative* mean price from one
    (year, month) to the next, largest first.

    M(k) is the mean of all non-NULL prices in months up to and including k.
    Candidates are M(k) - M(k-1) for every month after the first, and 0 for
    every month with at least two rows and a non-NULL M(k): with daily rows
    the month's first row carries the step and its other rows a zero step.
    The month's partial sums are aggregated first, so the window orders at
    most one row per listing and month."""
    monthly = (calendar
               .groupBy("listing_id", F.year("date").alias("y"), F.month("date").alias("m"))
               .agg(F.sum("price").alias("price_sum"), F.count("price").alias("price_n"),
                    F.count(F.lit(1)).alias("rows")))
    ordered = Window.partitionBy("listing_id").orderBy("y", "m")
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_mean = monthly.withColumn(
        "mean", F.try_divide(F.sum("price_sum").over(running).cast("double"),
                             F.sum("price_n").over(running)))
    candidate = F.greatest(
        F.col("mean") - F.lag("mean").over(ordered),
        F.when((F.col("rows") > 1) & F.col("mean").isNotNull(), F.lit(0.0)))
    return (with_mean.withColumn("candidate", candidate)
            .groupBy("listing_id")
            .agg(F.max("candidate").alias("max_seasonal_price_change"))
            .orderBy(F.desc_nulls_last("max_seasonal_price_change"), "listing_id"))


def price_by_room_and_property(listings: DataFrame) -> DataFrame:
    """Mean price per (room type, property type) pair, cheapest first; NULL
    is a group on either side, and a group of NULL prices has NULL mean."""
    return (listings.groupBy("room_type", "property_type")
            .agg(F.avg("price").alias("average_price"))
            .orderBy(F.asc_nulls_first("average_price"), "room_type", "property_type"))


def average_price_change(calendar: DataFrame) -> DataFrame:
    """Per listing, the mean difference between prices of consecutive rows,
    ordered by date and, within a date, by price ascending with NULL first.
    A NULL price voids the differences on both its sides; no difference gives
    NULL.  Day over day, not monthly.

    Within one night the sorted rows are k NULLs then m prices, so their
    non-NULL differences telescope to max - min over m - 1 steps.  Between
    nights, the step from the previous night's last row (its max, if it has a
    price) to this night's first row (its min, if it has no NULL) counts.  So
    one partial aggregate per (listing, night) and a window over nights give
    the exact mean without ever sorting a multi-unit listing's rows."""
    nightly = (calendar.groupBy("listing_id", "date")
               .agg(F.count("price").alias("m"),
                    (F.count(F.lit(1)) - F.count("price")).alias("k"),
                    F.min("price").cast("bigint").alias("lo"),
                    F.max("price").cast("bigint").alias("hi")))
    w = Window.partitionBy("listing_id").orderBy(F.asc_nulls_first("date"))
    prev_m = F.lag("m").over(w)
    prev_hi = F.lag("hi").over(w)
    crosses = F.coalesce(prev_m >= 1, F.lit(False)) & (F.col("k") == 0) & (F.col("m") >= 1)
    steps = nightly.select(
        "listing_id",
        (F.when(F.col("m") >= 1, F.col("hi") - F.col("lo")).otherwise(F.lit(0))
         + F.when(crosses, F.col("lo") - prev_hi).otherwise(F.lit(0))).alias("diff_sum"),
        (F.greatest(F.col("m") - 1, F.lit(0)) + F.when(crosses, 1).otherwise(0)).alias("diff_n"))
    totals = steps.groupBy("listing_id").agg(F.sum("diff_sum").alias("s"),
                                             F.sum("diff_n").alias("n"))
    return totals.select(
        "listing_id",
        F.when(F.col("n") > 0, F.col("s").cast("double") / F.col("n"))
        .alias("average_price_change"))


def top_cities_by_price(listings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` city values (exact text; NULL a group) with the highest mean
    price, NULL means last, ties by city ascending with NULL first.  Groups
    are cities, not listings."""
    return (listings.groupBy("city").agg(F.avg("price").alias("average_price"))
            .orderBy(F.desc_nulls_last("average_price"), F.asc_nulls_first("city"))
            .limit(k))


def monthly_open_price(calendar: DataFrame, listings: DataFrame) -> DataFrame:
    """Seasonal price level: per property type and month number (years
    pooled), the open nights of known listings and the mean of their
    non-NULL prices (NULL when none).  Rows without a date are left out.
    Sums and counts are taken per listing and month before the join, so a
    multi-unit listing collapses map-side."""
    open_nights = calendar.where(F.col("available") & F.col("date").isNotNull())
    per_listing = (open_nights.groupBy("listing_id", F.month("date").alias("month"))
                   .agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("s"),
                        F.count("price").alias("c")))
    types = listings.select(F.col("id").alias("listing_id"), "property_type")
    return (per_listing.join(types, "listing_id", "inner")
            .groupBy("property_type", "month")
            .agg(F.sum("n").alias("open_nights"),
                 F.try_divide(F.sum("s").cast("double"), F.sum("c")).alias("average_price")))
