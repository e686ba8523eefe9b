"""Finding the raw rows that cleaning would drop, misread or orphan.

Each check is a condition on a raw row.  A table's checks are evaluated
together, in one pass over its distinct rows; the result has every failed row
once for each check that it fails, with the check's name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentalytics.functions.parsing import digits_to_int, strict_iso_date
from rentalytics.operators.layout import deal, salted_join

#: Checks of each raw table, in the order they are reported.
CHECKS = {
    "listings": ("missing_space", "unknown_flag", "misread_price"),
    "calendar": ("unknown_flag", "misread_price", "invalid_date", "orphan", "repeated_row"),
    "reviews": ("invalid_date", "orphan", "repeated_row"),
}

#: Rows that one task groups and sorts, few enough for memory; reviews are long.
ROWS_PER_TASK = {"calendar": 100_000, "reviews": 40_000}

#: Money as the price parser expects it: whole digits with any commas, cents.
PRICE_TEXT = r"\A\$,*[0-9][0-9,]*\.[0-9]{2}\z"


def unknown_flag(flag: str) -> Column:
    """Neither ``t`` nor ``f``; NULL included."""
    return ~F.coalesce(F.col(flag).isin("t", "f"), F.lit(False))


def misread_price(price: str = "price") -> Column:
    """Text that is no dollar amount with two decimals, or too large."""
    return F.col(price).isNotNull() & ~(F.col(price).rlike(PRICE_TEXT) & digits_to_int(price).isNotNull())


def _failed(rows: DataFrame, checks: dict[str, Column], columns: list[str]) -> DataFrame:
    """``rows`` as often as each failing check says: a condition counts for
    once, a number for itself."""
    times = F.array(*[F.struct(F.lit(name).alias("check_name"), check.cast("bigint").alias("times"))
                      for name, check in checks.items()])
    failed = F.filter(times, lambda c: c["times"] > 0)
    return (rows.withColumn("_check", F.explode(failed))
            .withColumn("_time", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_check.times"))))
            .select(F.col("_check.check_name").alias("check_name"), *columns))


def audit_listings(listings: DataFrame) -> DataFrame:
    """Failed rows of the raw listings: ``check_name`` and all columns."""
    return _failed(listings, {"missing_space": F.col("space").isNull(),
                              "unknown_flag": unknown_flag("host_is_superhost"),
                              "misread_price": misread_price()}, listings.columns)


def _audit_facts(facts: DataFrame, listings: DataFrame, checks: dict[str, Column],
                 rows_per_task: int) -> DataFrame:
    # Equal rows are counted before anything is joined, each copy failing
    # what its row fails and all but one of them as repeated.  The rows of a
    # hot listing are dealt out by all their columns.  Nearly all rows differ,
    # so they are shuffled before they are counted, once for count and join,
    # into as many tasks as keep each one's rows in memory.
    columns = facts.columns
    known = listings.where(F.col("space").isNotNull()).select(F.col("id").alias("listing_id"),
                                                              F.lit(True).alias("_known"))
    tasks = facts.count() // rows_per_task + 1
    dealt = deal(facts, F.struct(*columns)).repartition(tasks, "listing_id", "_salt")
    counted = dealt.groupBy(*columns, "_salt").agg(F.count("*").alias("_copies"))
    rows = salted_join(counted, known, "listing_id", None, "left", partitions=tasks)
    every = {"orphan": F.col("_known").isNull()}
    failed = {name: F.when(check, F.col("_copies")) for name, check in (checks | every).items()}
    return _failed(rows, failed | {"repeated_row": F.col("_copies") - 1}, columns)


def audit_calendar(calendar: DataFrame, listings: DataFrame) -> DataFrame:
    """Failed rows of the raw calendar: ``check_name`` and all columns.  Of n
    equal rows, n - 1 fail as repeated."""
    return _audit_facts(calendar, listings, {"unknown_flag": unknown_flag("available"),
                                             "misread_price": misread_price(),
                                             "invalid_date": strict_iso_date("date").isNull()},
                        ROWS_PER_TASK["calendar"])


def audit_reviews(reviews: DataFrame, listings: DataFrame) -> DataFrame:
    """Failed rows of the raw reviews, as for the calendar."""
    return _audit_facts(reviews, listings, {"invalid_date": strict_iso_date("date").isNull()},
                        ROWS_PER_TASK["reviews"])
