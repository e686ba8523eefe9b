"""Single-value cases of the cleaning steps on raw-looking rows.  The rows are
invented for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from rentalytics.functions.parsing import digits_to_int, is_exactly, strict_iso_date
from rentalytics.operators import cleaning


def _values(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_flags(spark):
    assert _values(spark, ["t", "f", "T", None, " t", ""], is_exactly) == [
        True, False, False, False, False, False]


def test_prices(spark):
    got = _values(spark, ["$1,250.00", "$85", "-$5.5", "$0.00", "n/a", None,
                          "$30,000,000.00", "007", "$2,147,483,647", "$2,147,483,648"],
                  digits_to_int)
    assert got == [125000, 85, 55, 0, None, None, None, 7, 2147483647, None]


def test_strict_dates(spark):
    got = _values(spark, ["2019-07-04", "2019/07/04", "31-12-2020", "2021-02-30", "n/a", "",
                          None, "2024-02-29", " 2019-07-04", "2019-7-4", "2019-07-04\n"],
                  strict_iso_date)
    assert got == [dt.date(2019, 7, 4), None, None, None, None, None, None,
                   dt.date(2024, 2, 29), None, None, None]


RAW = [
    (1, "Nice, cozy", "x", "s, p", "d", "Host, A", None, "t", "N/A", "Boston", "02134", "US",
     "Boston", "House", "Private room", 1.0, "$1,250.00", 3),
    (2, "Plain", None, None, None, "B", "about", "f", None, "boston", None, "US", "Boston",
     "Apartment", None, None, None, None),
    (3, " pad ", "", "", "", "", "", None, "within a day", "Boston ", "", "US", "Boston",
     "Bed & Breakfast", "Shared room", 2.5, "$85", None),
]
RAW_SCHEMA = ("id BIGINT, name STRING, summary STRING, space STRING, description STRING, "
              "host_name STRING, host_about STRING, host_is_superhost STRING, "
              "host_response_time STRING, city STRING, zipcode STRING, country STRING, "
              "market STRING, property_type STRING, room_type STRING, bathrooms DOUBLE, "
              "price STRING, number_of_reviews INT")


def test_clean_listings(spark):
    raw = spark.createDataFrame(RAW, RAW_SCHEMA)
    clean = cleaning.clean_listings(raw)
    assert clean.columns == ["id", "name", "space", "host_name", "host_is_superhost",
                             "host_response_time", "city", "zipcode", "property_type",
                             "room_type", "bathrooms", "price", "number_of_reviews"]
    got = {r.id: r for r in clean.collect()}
    assert set(got) == {1, 3}
    assert got[1].name == "Nice cozy" and got[1].space == "s p" and got[1].host_name == "Host A"
    assert got[1].host_is_superhost is True and got[1].price == 125000
    assert got[1].zipcode == "02134"
    assert got[3].name == " pad " and got[3].space == "" and got[3].city == "Boston "
    assert got[3].host_is_superhost is False and got[3].price == 85


def test_clean_listings_text_keeps_price_and_commas(spark):
    raw = spark.createDataFrame(RAW, RAW_SCHEMA)
    got = {r.id: r for r in cleaning.clean_listings_text(raw).collect()}
    assert set(got) == {1, 3}
    assert got[1].host_about == "No description" and got[1].price == "$1,250.00"
    assert got[1].name == "Nice, cozy" and got[3].host_about == ""


def test_drop_columns_ignores_absent_and_case(spark):
    raw = spark.createDataFrame(RAW, RAW_SCHEMA)
    out = cleaning.drop_columns(raw, ["summary", "not_a_column", "Market"])
    assert "summary" not in out.columns and "market" in out.columns


def test_strip_commas_keeps_types(spark):
    raw = spark.createDataFrame(RAW, RAW_SCHEMA)
    out = cleaning.strip_commas(raw)
    assert out.dtypes == raw.dtypes
    assert {r.price for r in out.collect()} == {"$1250.00", None, "$85"}


def test_clean_calendar(spark):
    raw = spark.createDataFrame(
        [(1, "2023-06-01", "t", "$1,250.00"), (1, "2023-06-01", "f", None),
         (2, "2024-02-29", None, "$85.00"), (2, "2023-02-29", "T", "free")],
        "listing_id BIGINT, date STRING, available STRING, price STRING")
    got = [tuple(r) for r in cleaning.clean_calendar(raw).collect()]
    assert got == [(1, dt.date(2023, 6, 1), True, 125000), (1, dt.date(2023, 6, 1), False, None),
                   (2, dt.date(2024, 2, 29), False, 8500), (2, None, False, None)]
    text = [tuple(r) for r in cleaning.clean_calendar_text(raw).collect()]
    assert text[1] == (1, "2023-06-01", False, "Booked")
