"""Jobs that write tables beside their answer: quarantined rows, stored
summaries and models.

Their tables go to the folder ``dst``, or without one to a new folder under
the session's shared checkpoint folder.  Existing tables there are an error
unless the caller asks to replace them with ``mode="overwrite"``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentalytics.operators import audit, price_model, scrapes, segments, summaries
from rentalytics.plans import inputs
from rentalytics.plans.inputs import strict_date_sql
from rentalytics.plans.workspace import run_dir, write_tables


def raw_data_audit(spark: SparkSession, root: str, dst: str | None = None,
                   mode: str = "errorifexists") -> DataFrame:
    """Check the raw tables and write every failed row, once for each check
    that it fails, to a quarantine table per raw table.  Returns one row per
    table and check, also where nothing fails: failed_rows and the table's
    total_rows.  The counts come from the quarantine, so they tell what was
    written."""
    dst = dst or run_dir(spark, "quarantine")
    raw = {"listings": inputs.raw_listings(spark, root), "calendar": inputs.raw_calendar(spark, root),
           "reviews": inputs.reviews(spark, root)}
    paths = {name: f"{dst.rstrip('/')}/{name}" for name in raw}
    write_tables({paths["listings"]: audit.audit_listings(raw["listings"]),
                  paths["calendar"]: audit.audit_calendar(raw["calendar"], raw["listings"]),
                  paths["reviews"]: audit.audit_reviews(raw["reviews"], raw["listings"])}, mode)

    def report(name: str) -> DataFrame:
        checks = spark.createDataFrame([(check,) for check in audit.CHECKS[name]], "check_name string")
        failed = spark.read.parquet(paths[name]).groupBy("check_name").agg(F.count("*").alias("failed_rows"))
        return (checks.join(failed, "check_name", "left")
                .select(F.lit(name).alias("table_name"), "check_name",
                        F.coalesce("failed_rows", F.lit(0)).alias("failed_rows"),
                        raw[name].agg(F.count("*")).scalar().alias("total_rows")))

    return reduce(DataFrame.union, map(report, raw))


def _check_sql(table: str, check: str, condition: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{check}' AS check_name, "
            f"count_if({condition})::BIGINT AS failed_rows, count(*)::BIGINT AS total_rows FROM {table}")


def _repeated_sql(table: str) -> str:
    return (f"SELECT '{table}', 'repeated_row', (SELECT count(*) FROM {table})"
            f" - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})), count(*) FROM {table}")


_MISREAD_SQL = (r"price IS NOT NULL AND NOT (regexp_full_match(price, '\$[0-9,]*[0-9][0-9,]*\.[0-9]{2}')"
                r" AND TRY_CAST(regexp_replace(price, '[^0-9]', '', 'g') AS INTEGER) IS NOT NULL)")
_ORPHAN_SQL = "listing_id NOT IN (SELECT id FROM listings WHERE space IS NOT NULL)"

RAW_DATA_AUDIT_SQL = "\nUNION ALL ".join([
    _check_sql("listings", "missing_space", "space IS NULL"),
    _check_sql("listings", "unknown_flag", "coalesce(host_is_superhost NOT IN ('t', 'f'), true)"),
    _check_sql("listings", "misread_price", _MISREAD_SQL),
    _check_sql("calendar", "unknown_flag", "coalesce(available NOT IN ('t', 'f'), true)"),
    _check_sql("calendar", "misread_price", _MISREAD_SQL),
    _check_sql("calendar", "invalid_date", f"{strict_date_sql('date')} IS NULL"),
    _check_sql("calendar", "orphan", _ORPHAN_SQL),
    _repeated_sql("calendar"),
    _check_sql("reviews", "invalid_date", f"{strict_date_sql('date')} IS NULL"),
    _check_sql("reviews", "orphan", _ORPHAN_SQL),
    _repeated_sql("reviews")])


def price_quantiles(spark: SparkSession, root: str, dst: str | None = None,
                    mode: str = "errorifexists") -> DataFrame:
    """Store one small price summary per property type and month, and answer
    every level of the report from the stored summaries."""
    path = f"{(dst or run_dir(spark, 'prices')).rstrip('/')}/price_summaries"
    write_tables({path: summaries.summarise_prices(inputs.calendar(spark, root),
                                                   inputs.listings(spark, root))}, mode)
    return summaries.price_quantiles(spark.read.parquet(path))


def returning_guests(spark: SparkSession, root: str, dst: str | None = None,
                     mode: str = "errorifexists") -> DataFrame:
    """Store one small guest summary per month, and count guests, returning
    guests and all guests so far from the stored summaries."""
    path = f"{(dst or run_dir(spark, 'guests')).rstrip('/')}/guest_summaries"
    write_tables({path: summaries.summarise_guests(inputs.reviews(spark, root))}, mode)
    return summaries.returning_guests(spark.read.parquet(path))


# Exact counts; the job's are exact too as long as its summaries are not full.
RETURNING_GUESTS_SQL = f"""
WITH G AS (SELECT DISTINCT reviewer_id, date_trunc('month', {strict_date_sql('date')})::DATE AS month
           FROM reviews WHERE {strict_date_sql('date')} IS NOT NULL),
F AS (SELECT *, min(month) OVER (PARTITION BY reviewer_id) AS first FROM G)
SELECT month, count(*)::BIGINT AS guests, count_if(first < month)::BIGINT AS returning_guests,
  (sum(count_if(first = month)) OVER (ORDER BY month))::BIGINT AS guests_so_far
FROM F GROUP BY month"""


def nightly_price_model(spark: SparkSession, root: str, dst: str | None = None,
                        mode: str = "errorifexists") -> DataFrame:
    """Learn nightly prices from open nights, store the model, and return the
    clean calendar with the price that the stored model predicts for every
    night, booked ones included.  The error on held-out nights is stored
    beside the model, as ``held_out_error``."""
    path = (dst or run_dir(spark, "price-model")).rstrip("/")
    calendar = inputs.calendar(spark, root)
    price_model.fit(calendar).save(f"{path}/model", mode)
    predicted = price_model.PriceModel.load(spark, f"{path}/model").predict(calendar)
    write_tables({f"{path}/held_out_error": price_model.held_out_error(predicted)}, mode)
    return predicted.drop("available")


def market_segments(spark: SparkSession, root: str, dst: str | None = None,
                    mode: str = "errorifexists") -> DataFrame:
    """Each clean listing's market segment.  The segments' profiles are stored
    as ``segment_profiles``."""
    found, profiles = segments.market_segments(inputs.listings(spark, root))
    path = (dst or run_dir(spark, "segments")).rstrip("/")
    write_tables({f"{path}/segment_profiles": profiles}, mode)
    return found


def refresh_calendar(spark: SparkSession, root: str, dst: str | None = None,
                     mode: str = "errorifexists") -> DataFrame:
    """Apply the scrape history to a stored calendar, one month's delivery
    after the other, and report what each changed.  Every delivery writes the
    next version of the calendar, ``calendar/<month>``, from the one before, so
    a failed run leaves whole versions only."""
    path = f"{(dst or run_dir(spark, 'stored-calendar')).rstrip('/')}/calendar"
    history = inputs.scrapes(spark, root)
    month = F.trunc("scraped_on", "month")
    months = [r.month for r in history.select(month.alias("month")).distinct().orderBy("month").collect()]
    stored, reports = None, []
    for first in months:
        delivery = history.where(F.col("scraped_on").between(F.lit(first), F.last_day(F.lit(first))))
        scrapes.apply_delivery(delivery, stored).write.mode(mode).parquet(f"{path}/{first:%Y-%m}")
        stored = spark.read.parquet(f"{path}/{first:%Y-%m}")
        reports.append(stored.agg(F.count("*").alias("stored_nights"), *[
            F.count_if(F.col("change") == change).alias(name) for change, name in (
                ("new", "new_nights"), ("booked", "newly_booked"), ("reopened", "reopened"),
                ("repriced", "repriced"))]).select(F.lit(first).alias("delivery"), "*"))
    none = spark.createDataFrame([], "delivery date, stored_nights long, new_nights long, newly_booked long, "
                                     "reopened long, repriced long")
    return reduce(DataFrame.union, reports or [none])


_CENTS_SQL = inputs.digits_sql("price")

REFRESH_CALENDAR_SQL = f"""
WITH D AS (SELECT DISTINCT date_trunc('month', scraped_on)::DATE AS delivery FROM calendar_scrapes),
T AS (SELECT D.delivery, s.*, {_CENTS_SQL} AS cents, coalesce(available = 't', false) AS open
      FROM D JOIN calendar_scrapes s ON s.scraped_on <= last_day(D.delivery)
      QUALIFY row_number() OVER (PARTITION BY D.delivery, listing_id, date
                                 ORDER BY scraped_on DESC, observation_id DESC) = 1),
C AS (SELECT a.delivery, b.listing_id IS NULL AS new, a.open AS is_open, b.open AS was_open,
        a.cents IS DISTINCT FROM b.cents AS other_price
      FROM T a LEFT JOIN T b ON a.listing_id = b.listing_id AND a.date = b.date
        AND b.delivery = (SELECT max(delivery) FROM D WHERE D.delivery < a.delivery))
SELECT delivery, count(*)::BIGINT AS stored_nights, count_if(new)::BIGINT AS new_nights,
  count_if(was_open AND NOT is_open)::BIGINT AS newly_booked,
  count_if(NOT was_open AND is_open)::BIGINT AS reopened,
  count_if(was_open AND is_open AND other_price)::BIGINT AS repriced
FROM C GROUP BY delivery"""
