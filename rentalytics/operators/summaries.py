"""Small stored summaries that answer questions for any period or roll-up
without going back to the rows.

Prices are kept as quantile sketches and guests as distinct-count sketches.
Sketches of parts merge into the sketch of the whole, and their size is
bounded however many rows they stand for.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentalytics.functions.parsing import strict_iso_date
from rentalytics.operators.layout import salted_join

#: Size of a price sketch.  At 1000, a quantile's rank is off by about 0.3% of
#: the rows; up to that many rows it is exact.
PRICE_SKETCH = 1000
QUANTILES = (0.1, 0.5, 0.9)

#: Levels of the price report with the columns that each groups by.
PRICE_LEVELS = {"type_month": ("property_type", "month"), "type": ("property_type",),
                "month": ("month",), "all": ()}

#: Binary logarithm of the guests that a guest sketch keeps (2 MB at most).
#: Up to that many guests it is exact, beyond it off by about 0.2%.
GUEST_SKETCH = 18


def summarise_prices(calendar: DataFrame, listings: DataFrame, size: int = PRICE_SKETCH) -> DataFrame:
    """One row per property type and month number with an open, priced night
    of a known listing: property_type, month, nights and a sketch of the
    ``prices``.  Nights meet their listing's type dealt out over many tasks,
    and each task sketches what it has."""
    nights = (calendar.where(F.col("available") & F.col("price").isNotNull() & F.col("date").isNotNull())
              .select("listing_id", "date", "price"))
    types = listings.select(F.col("id").alias("listing_id"), "property_type")
    return (salted_join(nights, types, "listing_id", F.col("date"))
            .groupBy("property_type", F.month("date").alias("month"))
            .agg(F.count("*").alias("nights"),
                 F.kll_sketch_agg_bigint(F.col("price").cast("bigint"), F.lit(size)).alias("prices")))


def price_quantiles(summaries: DataFrame, size: int = PRICE_SKETCH) -> DataFrame:
    """Low, median and high asking prices on every level of PRICE_LEVELS from
    ``summarise_prices`` alone: level, property_type, month, nights (exact),
    p10, p50 and p90.  A column that a level does not group by is NULL."""
    def level(name: str) -> DataFrame:
        keys = PRICE_LEVELS[name]
        merged = summaries.groupBy(*keys).agg(
            F.sum("nights").alias("nights"), F.kll_merge_agg_bigint("prices", F.lit(size)).alias("prices"))
        kinds = dict(summaries.dtypes)
        return merged.where(F.col("nights") > 0).select(
            F.lit(name).alias("level"),
            *[F.col(c) if c in keys else F.lit(None).cast(kinds[c]).alias(c) for c in ("property_type", "month")],
            "nights", *[F.kll_sketch_get_quantile_bigint("prices", F.lit(p)).alias(f"p{p * 100:.0f}")
                        for p in QUANTILES])

    return reduce(DataFrame.union, map(level, PRICE_LEVELS))


def summarise_guests(reviews: DataFrame, size: int = GUEST_SKETCH) -> DataFrame:
    """One row per month of a year with a dated review: ``month``, its first
    day, and a sketch of its distinct ``guests``."""
    return (reviews.select("reviewer_id", F.trunc(strict_iso_date("date"), "month").alias("month"))
            .where(F.col("month").isNotNull())
            .groupBy("month").agg(F.theta_sketch_agg("reviewer_id", F.lit(size)).alias("guests")))


def returning_guests(summaries: DataFrame, size: int = GUEST_SKETCH) -> DataFrame:
    """Per month, from ``summarise_guests`` alone: guests, returning_guests
    (those of them seen in any earlier month) and guests_so_far.  The window
    runs over one row per month of the calendar, not over guests."""
    earlier = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("before")
    count = F.theta_sketch_estimate
    return (summaries.withColumn("before", F.theta_union_agg("guests", F.lit(size)).over(earlier))
            .select("month", count("guests").alias("guests"),
                    F.when(before.isNull(), 0).otherwise(count(F.theta_intersection("guests", before)))
                    .cast("bigint").alias("returning_guests"),
                    F.when(before.isNull(), count("guests"))
                    .otherwise(count(F.theta_union("guests", before, F.lit(size)))).alias("guests_so_far")))
