"""Booking demand over the clean calendar.

A *booked night* is a clean calendar row with ``available`` false; that
includes nights blocked for other reasons and raw rows with no flag.  A
calendar row belongs to a *known listing* when its ``listing_id`` is a clean
listing id; operators that take the listings drop orphan rows, the others
keep them.

One multi-unit listing can hold a large share of all calendar rows, so every
operator that joins the calendar to the listings first aggregates the
calendar per listing (map-side partial aggregation collapses the hot key),
and joins the small per-listing result instead of the raw rows.  Listing ids
are unique, so the known-listing test is an inner join with the ids: Catalyst
would push a semi-join below the aggregate and shuffle the raw rows instead.
The one operator that returns raw nights, ``days_since_last_booking``, joins
them to their listing through ``salted_join``, which deals the hot listing's
nights out over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentalytics.functions.parsing import is_exactly, strict_iso_date
from rentalytics.operators.layout import salted_join


def _booked(calendar: DataFrame) -> DataFrame:
    return calendar.where(~F.col("available"))


def _listing_ids(listings: DataFrame) -> DataFrame:
    return listings.select(F.col("id").alias("listing_id"))


def _listing_types(listings: DataFrame) -> DataFrame:
    return listings.select(F.col("id").alias("listing_id"), "property_type")


def calendar_month_names(calendar: DataFrame) -> DataFrame:
    """Every calendar row with ``month_name`` ``Jan`` .. ``Dec`` of its date;
    NULL date gives NULL."""
    return calendar.withColumn("month_name", F.monthname("date"))


def _busiest_month(nights: DataFrame, listings: DataFrame) -> DataFrame:
    per_listing = (nights.where(F.col("date").isNotNull())
                   .groupBy("listing_id", F.month("date").alias("month_number"))
                   .agg(F.count(F.lit(1)).alias("nights")))
    per_month = (per_listing.join(_listing_ids(listings), "listing_id", "inner")
                 .groupBy("month_number")
                 .agg(F.sum("nights").alias("count")))
    top = per_month.orderBy(F.desc("count"), F.asc("month_number")).limit(1)
    return top.select(F.monthname(F.make_date(F.lit(2000), "month_number", F.lit(1))).alias("booking_month"), "count")


def busiest_booking_month(calendar: DataFrame, listings: DataFrame) -> DataFrame:
    """The single month of year (years pooled) with the most booked nights of
    known listings, as ``booking_month`` (``Jan`` .. ``Dec``) and ``count``.
    A tie goes to the earlier month; no booked night gives no row."""
    return _busiest_month(_booked(calendar), listings)


def busiest_calendar_month(calendar: DataFrame, listings: DataFrame) -> DataFrame:
    """Like ``busiest_booking_month`` but over all calendar rows of known
    listings, open or booked."""
    return _busiest_month(calendar, listings)


def days_since_last_booking(calendar: DataFrame, listings: DataFrame) -> DataFrame:
    """For every booked night of a known listing: its date, the listing's
    latest booked date ``max_date`` and the whole days between them.  This is
    the gap to the last booking in the data, not vacancy up to a current
    date.  The per-listing maximum is computed by aggregation (skew-safe)
    rather than by a window, and joined back to the nights with
    ``salted_join``, dealt by their date."""
    booked = _booked(calendar).select("listing_id", "date")
    latest = (booked.groupBy("listing_id")
              .agg(F.max("date").alias("max_date"))
              .join(_listing_ids(listings), "listing_id", "inner"))
    return (salted_join(booked, latest, "listing_id", F.col("date"))
            .select("listing_id", "date", "max_date",
                    F.datediff("max_date", "date").alias("days_since_last_booking")))


def bookings_per_listing(calendar: DataFrame) -> DataFrame:
    """Booked nights per listing id, orphans included; listings with no
    booked night are absent."""
    return (_booked(calendar).groupBy("listing_id")
            .agg(F.count("listing_id").alias("total_bookings")))


def monthly_bookings(calendar: DataFrame) -> DataFrame:
    """Booked nights per listing and month number 1 to 12, years pooled;
    months without a booking are absent."""
    return (_booked(calendar)
            .groupBy("listing_id", F.month("date").alias("month"))
            .agg(F.count("listing_id").alias("bookings")))


def popularity_changes(monthly: DataFrame, min_change: float = 0.5) -> DataFrame:
    """Change of a listing's booked nights from its previous month row
    (months ordered 1 to 12, absent months skipped, 0 on the first row), kept
    when the absolute change is at least ``min_change``.  The default 0.5 is
    an absolute count, so every non-zero change passes.  Takes the output of
    ``monthly_bookings``: the window sorts at most 12 rows per listing."""
    before = F.lag("bookings").over(Window.partitionBy("listing_id").orderBy("month"))
    change = F.coalesce(F.col("bookings") - before, F.lit(0).cast("bigint"))
    return (monthly.select("listing_id", "month", "bookings", before.alias("previous_month_bookings"),
                           change.alias("popularity_change"))
            .where(F.abs("popularity_change") >= min_change))


def _nights_per_type(nights: DataFrame, listings: DataFrame, name: str) -> DataFrame:
    per_listing = nights.groupBy("listing_id").agg(F.count(F.lit(1)).alias("n"))
    return (per_listing.join(_listing_types(listings), "listing_id", "inner")
            .groupBy("property_type").agg(F.sum("n").alias(name)))


def property_demand(calendar: DataFrame, listings: DataFrame,
                    threshold: int = 1000) -> DataFrame:
    """Booked nights of known listings per property type, labelled ``High
    Demand`` when strictly above ``threshold`` and ``Low Demand`` otherwise.
    Types without a booked night are absent."""
    counts = _nights_per_type(_booked(calendar), listings, "booking_count")
    return counts.withColumn(
        "demand_category",
        F.when(F.col("booking_count") > threshold, F.lit("High Demand"))
        .otherwise(F.lit("Low Demand")))


def property_demand_flags(calendar: DataFrame, listings: DataFrame,
                          threshold: int = 1000) -> DataFrame:
    """``property_demand``'s label as two non-NULL booleans per type; exactly
    one of them is true."""
    counts = _nights_per_type(_booked(calendar), listings, "booking_count")
    high = F.col("booking_count") > threshold
    return counts.select("property_type", high.alias("is_high_demand"),
                         (~high).alias("is_low_demand"))


def property_type_popularity(calendar: DataFrame, listings: DataFrame) -> DataFrame:
    """All calendar rows of known listings per property type, open or booked,
    largest first.  Despite the name it is not limited to booked nights."""
    return (_nights_per_type(calendar, listings, "booking_count")
            .orderBy(F.desc("booking_count"), F.asc_nulls_first("property_type")))


def occupancy_by_month(calendar: DataFrame, listings: DataFrame) -> DataFrame:
    """Share of calendar nights that are booked, per property type and month
    number (years pooled), over known listings: ``nights``, ``booked_nights``
    and ``occupancy`` = booked / nights.  Rows without a date are left out.
    Nights are counted per listing and month before the join."""
    per_listing = (calendar.where(F.col("date").isNotNull())
                   .groupBy("listing_id", F.month("date").alias("month"))
                   .agg(F.count(F.lit(1)).alias("n"), F.count_if(~F.col("available")).alias("b")))
    return (per_listing.join(_listing_types(listings), "listing_id", "inner")
            .groupBy("property_type", "month")
            .agg(F.sum("n").alias("nights"), F.sum("b").alias("booked_nights"))
            .withColumn("occupancy", F.col("booked_nights") / F.col("nights")))


def latest_calendar_state(scrapes: DataFrame) -> DataFrame:
    """One row per listing and night: the whole row of the latest scrape, by
    day, then by observation number.  Nothing is filled in from earlier
    scrapes, and flags and prices keep their raw text, so the result can be
    cleaned like the raw calendar.  The maximum is taken before the shuffle,
    so a listing that is scraped many times a day costs one row per night."""
    latest = F.max(F.struct("scraped_on", "observation_id", "available", "price"))
    return (scrapes.groupBy("listing_id", "date").agg(latest.alias("s"))
            .select("listing_id", "date", "s.available", "s.price", "s.scraped_on", "s.observation_id"))


def longest_vacancy(scrapes: DataFrame, listings: DataFrame) -> DataFrame:
    """Each listing's longest run of consecutive open nights, by the latest
    state of every night: listing_id, vacant_from, vacant_to, vacant_nights.
    The earliest of equally long runs counts; listings without an open night
    are absent.  Windows sort one row per listing and night."""
    by_date = Window.partitionBy("listing_id").orderBy("night")
    return (latest_calendar_state(scrapes).where(is_exactly("available", "t"))
            .select("listing_id", strict_iso_date("date").alias("night"))
            .where(F.col("night").isNotNull())
            .join(_listing_ids(listings), "listing_id")
            .withColumn("run", F.date_sub("night", F.row_number().over(by_date)))
            .groupBy("listing_id", "run")
            .agg(F.min("night").alias("vacant_from"), F.max("night").alias("vacant_to"),
                 F.count("*").cast("int").alias("vacant_nights"))
            .groupBy("listing_id")
            .agg(F.max_by(F.struct("vacant_from", "vacant_to", "vacant_nights"),
                          F.struct("vacant_nights", -F.unix_date("vacant_from"))).alias("v"))
            .select("listing_id", "v.*"))
