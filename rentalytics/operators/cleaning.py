"""Cleaning steps and the two cleaning profiles for listings and calendar.

The typed profile (``clean_listings``, ``clean_calendar``) is the one the
analyses read: flags become booleans, prices become integer cents and dates
become DATEs.  The text profile (``clean_listings_text``,
``clean_calendar_text``) keeps price text and fills missing values instead.
All steps are narrow projections or filters, so none of them shuffles.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rentalytics.functions.parsing import digits_to_int, is_exactly, strict_iso_date
from rentalytics.schemas import (
    CALENDAR_FILL,
    LISTINGS_FILL,
    LISTINGS_UNUSED,
    LISTINGS_UNUSED_TEXT,
)


def drop_columns(df: DataFrame, cols: Iterable[str] = LISTINGS_UNUSED) -> DataFrame:
    """Remove the named columns; names the table does not have are ignored.
    Names match exactly as the schema spells them, case included."""
    present = set(df.columns)
    return df.drop(*[c for c in cols if c in present])


def parse_flags(df: DataFrame, cols: Iterable[str] = ("host_is_superhost",),
                true_value: str = "t") -> DataFrame:
    """Turn ``t``/``f`` text flags into booleans: exactly ``true_value`` is
    true, anything else (NULL, ``T``, padded text) is false."""
    return df.withColumns({c: is_exactly(c, true_value) for c in cols})


def drop_missing(df: DataFrame, cols: Iterable[str] = ("space",)) -> DataFrame:
    """Remove rows where any of ``cols`` is NULL.  Empty or blank text is not
    missing and stays.  Written as ``IS NOT NULL`` filters, which reach the
    Parquet scan as pushed filters (``na.drop`` would not)."""
    keep = F.lit(True)
    for c in cols:
        keep = keep & F.col(c).isNotNull()
    return df.where(keep)


def fill_missing(df: DataFrame, defaults: Mapping[str, str] = LISTINGS_FILL) -> DataFrame:
    """Replace NULL in the named text columns by fixed text; non-NULL values,
    empty ones included, are kept."""
    present = set(df.columns)
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v))
                           for c, v in defaults.items() if c in present})


def parse_price(df: DataFrame, col: str = "price") -> DataFrame:
    """Replace price text by the integer of its digits (``$1,250.00`` gives
    125000 cents).  Only two-decimal input gives cents; ``$85`` gives 85."""
    return df.withColumn(col, digits_to_int(col))


def strip_commas(df: DataFrame) -> DataFrame:
    """Delete every ``,`` from every STRING column in one projection; other
    columns keep their values and types."""
    text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    return df.withColumns({c: F.translate(F.col(c), ",", "") for c in text_cols})


def parse_dates(df: DataFrame, cols: Iterable[str] = ("date",)) -> DataFrame:
    """Turn ``yyyy-MM-dd`` text into DATE, NULL when the text is not a real
    date in exactly that form."""
    return df.withColumns({c: strict_iso_date(c) for c in cols})


def clean_listings(raw: DataFrame) -> DataFrame:
    """Canonical listings cleaning: drop the unused text columns, parse the
    superhost flag, drop rows without ``space``, parse the price to cents,
    then delete commas from every remaining text column.  Unknown columns pass
    through (commas deleted).  Listings removed here keep their calendar and
    review rows, which become orphans."""
    return (raw.transform(drop_columns, LISTINGS_UNUSED)
            .transform(parse_flags, ("host_is_superhost",))
            .transform(drop_missing, ("space",))
            .transform(parse_price, "price")
            .transform(strip_commas))


def clean_calendar(raw: DataFrame) -> DataFrame:
    """Canonical calendar cleaning: ``available`` to boolean (exactly ``t`` is
    open, everything else booked), price text to integer cents, date text to
    DATE.  Every raw row is kept, repeats and re-scrapes included."""
    return raw.withColumns({
        "date": strict_iso_date("date"),
        "available": is_exactly("available", "t"),
        "price": digits_to_int("price"),
    })


def clean_listings_text(raw: DataFrame) -> DataFrame:
    """Alternative listings cleaning that keeps price text and commas: drop
    summary, country and market, parse the superhost flag, drop rows without
    ``space`` and fill a missing ``host_about`` with ``No description``."""
    return (raw.transform(drop_columns, LISTINGS_UNUSED_TEXT)
            .transform(parse_flags, ("host_is_superhost",))
            .transform(drop_missing, ("space",))
            .transform(fill_missing, LISTINGS_FILL))


def clean_calendar_text(raw: DataFrame) -> DataFrame:
    """Alternative calendar cleaning: a missing price becomes ``Booked`` (on
    open nights too) and ``available`` becomes a boolean."""
    return (raw.transform(fill_missing, CALENDAR_FILL)
            .transform(parse_flags, ("available",)))
