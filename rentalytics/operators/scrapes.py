"""What successive scrapes of the calendar tell about bookings.

``calendar_scrapes`` holds a listing's night once for every scrape that saw
it.  The later of two observations is the one scraped on the later day, then
the one with the higher ``observation_id``.  A night is open when
``available`` is exactly ``t`` and booked otherwise, NULL included.

One multi-unit listing is scraped many times a day and holds a large share of
all rows.  Every operator therefore reduces the history to one row per night,
or per night and day of scraping, before anything is ordered or joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentalytics.functions.parsing import digits_to_int, is_exactly, strict_iso_date

#: Farthest look-ahead of a booking curve, in days.
FARTHEST_DAYS = 59


def _types(listings: DataFrame) -> DataFrame:
    return listings.select(F.col("id").alias("listing_id"), "property_type")


def estimated_revenue(scrapes: DataFrame, listings: DataFrame) -> DataFrame:
    """Estimated income in cents of every clean listing: id, booked_nights,
    unpriced_nights, estimated_revenue.

    A night counts as booked by its latest state, and is worth the price that
    was last asked for it while it was open, else the listing's own price.
    Without either it is unpriced.  The state and the price asked come from
    the same aggregation, so the history is shuffled once, as one row per
    night and task."""
    order, is_open = ("scraped_on", "observation_id"), is_exactly("available", "t")
    seen = scrapes.select("listing_id", "date", *order, is_open.alias("open"),
                          F.when(is_open, digits_to_int("price")).alias("cents"))
    nights = (seen.groupBy("listing_id", "date")
              .agg(F.max(F.struct(*order, "open")).alias("state"),
                   F.max(F.when(F.col("cents").isNotNull(), F.struct(*order, "cents"))).alias("asked")))
    booked = (nights.where(~F.col("state.open")).groupBy("listing_id")
              .agg(F.count("*").alias("nights"), F.count("asked").alias("asked_nights"),
                   F.sum(F.col("asked.cents").cast("bigint")).alias("asked")))
    rest = F.coalesce(F.col("nights") - F.col("asked_nights"), F.lit(0).cast("bigint"))
    return (listings.select("id", "price")
            .join(booked.withColumnRenamed("listing_id", "id"), "id", "left")
            .select("id", F.coalesce("nights", F.lit(0)).alias("booked_nights"),
                    F.when(F.col("price").isNull(), rest).otherwise(0).alias("unpriced_nights"),
                    (F.coalesce("asked", F.lit(0)) + rest * F.coalesce("price", F.lit(0)))
                    .alias("estimated_revenue")))


def booking_lead_time(scrapes: DataFrame, listings: DataFrame) -> DataFrame:
    """Per property type of the clean listings: bookings (a night seen booked
    right after it was seen open), releases (the reverse) and
    average_lead_days, the mean of the days from the scrape that saw the
    booking to the night.

    A night's first observation is neither.  Copies of an observation stand
    next to it and change nothing.  Nights without a real date count, but not
    in the mean.  Observations are ordered within a night and day first; each
    of those days then is one row in the order of the night's days, so that no
    task sorts all that was seen of a listing, or of a night, at once.  A day's
    last observation carries its counts: nearly every observation has a day of
    its own, and a group for each would take more memory than the sort."""
    day = ("listing_id", "date", "scraped_on")
    in_day = Window.partitionBy(*day).orderBy("observation_id")
    so_far = in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    by_day = Window.partitionBy("listing_id", "date").orderBy("scraped_on")
    is_open = F.col("open")
    before = F.lag("open")
    seen = (scrapes.select(*day, "observation_id", is_exactly("available", "t").alias("open"))
            .withColumns({"before": before.over(in_day), "after": F.lead("open").over(in_day)}))
    days = (seen.select(*day, "open", "after", F.first("open").over(so_far).alias("first"),
                        F.count_if(F.col("before") & ~is_open).over(so_far).alias("bookings"),
                        F.count_if(~F.col("before") & is_open).over(so_far).alias("releases"))
            .where(F.col("after").isNull()).drop("after")
            .withColumn("before", before.over(by_day)))
    ahead = F.datediff(strict_iso_date("date"), "scraped_on")
    changes = days.select(
        "listing_id", ahead.alias("ahead"),
        (F.col("bookings") + F.coalesce(F.col("before") & ~F.col("first"), F.lit(False)).cast("bigint"))
        .alias("bookings"),
        (F.col("releases") + F.coalesce(~F.col("before") & F.col("first"), F.lit(False)).cast("bigint"))
        .alias("releases"))
    per_listing = (changes.groupBy("listing_id")
                   .agg(F.sum("bookings").alias("bookings"), F.sum("releases").alias("releases"),
                        F.sum(F.col("bookings") * F.col("ahead")).alias("days"),
                        F.sum(F.when(F.col("ahead").isNotNull(), F.col("bookings"))).alias("dated")))
    total = {c: F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("bookings", "releases")}
    return (_types(listings).join(per_listing, "listing_id", "left").groupBy("property_type")
            .agg(*total.values(),
                 F.try_divide(F.sum("days").cast("double"), F.sum("dated")).alias("average_lead_days")))


def booking_curve(scrapes: DataFrame, listings: DataFrame,
                  farthest: int = FARTHEST_DAYS) -> DataFrame:
    """How full nights already were n days ahead, per property type and n from
    0 to ``farthest``: known_nights, booked_nights and booked_share.

    A night of a clean listing is known n days ahead when a scrape had seen it
    by then and that day is not after the newest scrape.  An observation holds
    from its day until the next day that saw the night; equal spans are
    counted together and only then spread over their days."""
    by_day = Window.partitionBy("listing_id", "night").orderBy("scraped_on")
    newest = scrapes.agg(F.max("scraped_on")).scalar()
    days = (scrapes.select("listing_id", strict_iso_date("date").alias("night"), "scraped_on",
                           "observation_id", (~is_exactly("available", "t")).alias("booked"))
            .where(F.col("night") >= F.col("scraped_on"))
            .groupBy("listing_id", "night", "scraped_on")
            .agg(F.max_by("booked", "observation_id").alias("booked"))
            .withColumn("until", F.date_sub(F.lead("scraped_on").over(by_day), 1)))
    last = F.least("until", "night", newest)
    spans = (days.select("listing_id", "booked",
                         F.datediff("night", last).alias("nearest"),
                         F.least(F.datediff("night", "scraped_on"), F.lit(farthest)).alias("farthest"))
             .where(F.col("nearest") <= F.col("farthest")))
    span = ("booked", "nearest", "farthest")
    per_type = (spans.groupBy("listing_id", *span).agg(F.count("*").alias("n"))
                .join(_types(listings), "listing_id")
                .groupBy("property_type", *span).agg(F.sum("n").alias("n")))
    return (per_type.withColumn("days_ahead", F.explode(F.sequence("nearest", "farthest")))
            .groupBy("property_type", "days_ahead")
            .agg(F.sum("n").alias("known_nights"),
                 F.sum(F.when(F.col("booked"), F.col("n")).otherwise(0)).alias("booked_nights"))
            .withColumn("booked_share", F.col("booked_nights") / F.col("known_nights")))


def apply_delivery(scrapes: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Bring a stored calendar up to date with newly delivered scrapes.

    The stored calendar has one row per listing and night, as its latest
    observation told, and ``change``, what the last delivery did to the night:
    ``new``, ``booked``, ``reopened``, ``repriced`` (open before and after) or
    NULL.  Applying a delivery again changes no night.

    Scrapes see the nights to come, and most stored nights are past.  Only
    stored nights between the first and the last date delivered are joined;
    the others stay as they are and are not shuffled."""
    state = F.struct("scraped_on", "observation_id", "available", "price")
    latest = scrapes.groupBy("listing_id", "date").agg(F.max(state).alias("seen"))
    if stored is None:
        nights = latest.withColumn("before", F.lit(None).cast(latest.schema["seen"].dataType))
    else:
        first, last = (scrapes.agg(end("date")).scalar() for end in (F.min, F.max))
        reached = F.coalesce(F.col("date").between(first, last), F.lit(False))
        known = stored.select("listing_id", "date", state.alias("before"))
        unseen = F.lit(None).cast(latest.schema["seen"].dataType)
        nights = (latest.join(known.where(reached), ["listing_id", "date"], "full")
                  .unionByName(known.where(~reached).withColumn("seen", unseen)))
    before, after = F.col("before"), F.col("after")
    was_open, is_open = (is_exactly(s["available"], "t") for s in (before, after))
    change = (F.when(before.isNull(), "new")
              .when(was_open & ~is_open, "booked").when(~was_open & is_open, "reopened")
              .when(was_open & is_open & ~digits_to_int(before["price"]).eqNullSafe(digits_to_int(after["price"])),
                    "repriced"))
    return (nights.withColumn("after", F.greatest("before", "seen"))
            .select("listing_id", "date", "after.available", "after.price", "after.scraped_on",
                    "after.observation_id", change.alias("change")))
