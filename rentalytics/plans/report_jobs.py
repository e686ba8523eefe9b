"""The market report: fifteen questions about a market, answered in one run.

The raw tables are cleaned and written once, as the typed cleaning does, and
all answers are worked out from the written tables.  Each answer becomes a
Parquet table of its own, with the rows and columns of the operator named.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rentalytics.operators import demand, pricing, reviews, sentiment, supply
from rentalytics.plans import demand_jobs, inputs, pricing_jobs, review_jobs, supply_jobs
from rentalytics.plans.workspace import run_dir, write_tables


@dataclass
class Market:
    """The clean tables that the answers are worked out from."""

    listings: DataFrame
    calendar: DataFrame
    reviews: DataFrame
    lexicon: DataFrame


#: The answers in the order of their questions.
ANSWERS: dict[str, Callable[[Market], DataFrame]] = {
    "calendar_month_names": lambda m: demand.calendar_month_names(m.calendar),
    "busiest_booking_month": lambda m: demand.busiest_booking_month(m.calendar, m.listings),
    "days_since_last_booking": lambda m: demand.days_since_last_booking(m.calendar, m.listings),
    "top_hosts_by_price": lambda m: supply.top_hosts_by_price(m.listings),
    "superhost_pivot": lambda m: supply.superhost_pivot(m.listings),
    "price_ranges": lambda m: pricing.price_ranges(m.listings),
    "reviews_by_property_type": lambda m: reviews.reviews_by_property_type(m.reviews, m.listings),
    "seasonal_price_change": lambda m: pricing.seasonal_price_change(m.calendar),
    "price_by_room_and_property": lambda m: pricing.price_by_room_and_property(m.listings),
    "room_type_pivot": lambda m: supply.room_type_pivot(m.listings),
    "review_sentiment": lambda m: sentiment.review_sentiment(m.reviews, m.lexicon),
    "monthly_reviews": lambda m: reviews.monthly_reviews(m.reviews),
    "popularity_changes": lambda m: demand.popularity_changes(demand.monthly_bookings(m.calendar)),
    "property_demand": lambda m: demand.property_demand(m.calendar, m.listings),
    "review_volume_pivot": lambda m: reviews.review_volume_pivot(m.reviews, m.listings),
}


def market_report(spark: SparkSession, root: str, dst: str | None = None,
                  mode: str = "errorifexists") -> DataFrame:
    """Write the clean tables to ``clean`` and every answer to its own folder
    under ``dst`` (by default a new one), and return one row per question:
    its number, the answer's name and the rows written, 0 if there are none.
    With ``mode="overwrite"`` the tables of an earlier run are replaced, and a
    second run leaves the same tables."""
    dst = (dst or run_dir(spark, "market-report")).rstrip("/")
    clean = {"listings": inputs.listings(spark, root), "calendar": inputs.calendar(spark, root)}
    write_tables({f"{dst}/clean/{name}": table for name, table in clean.items()}, mode)
    market = Market(*[spark.read.parquet(f"{dst}/clean/{name}") for name in clean],
                    inputs.reviews(spark, root), inputs.lexicon(spark, root))
    write_tables({f"{dst}/{name}": answer(market) for name, answer in ANSWERS.items()}, mode)
    rows = [(number, name, spark.read.parquet(f"{dst}/{name}").count())
            for number, name in enumerate(ANSWERS, 1)]
    return spark.createDataFrame(rows, "question int, answer string, result_rows long")


_ANSWER_SQL = {name: getattr(module, f"{name.upper()}_SQL") for name in ANSWERS
               for module in (demand_jobs, pricing_jobs, review_jobs, supply_jobs)
               if hasattr(module, f"{name.upper()}_SQL")}

MARKET_REPORT_SQL = "\nUNION ALL ".join(
    f"SELECT {number} AS question, '{name}' AS answer, (SELECT count(*) FROM ({sql})) AS result_rows"
    for number, (name, sql) in enumerate(_ANSWER_SQL.items(), 1))
