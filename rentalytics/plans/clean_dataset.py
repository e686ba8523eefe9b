"""The whole cleaning job: raw listings, calendar and reviews to clean CSV
folders that the analyses read back.

``typed`` writes the typed clean listings and calendar, ``text`` the
text-profile tables, each with the number of files that the caller asks for
or with one per partition.  Reviews
are copied unchanged in both.  The three writes are independent plans, run
as concurrent jobs, with no shuffle apart from the repartition that fixes
the file count.  Listings removed by cleaning keep their calendar and
review rows.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from rentalytics.operators.cleaning import (
    clean_calendar,
    clean_calendar_text,
    clean_listings,
    clean_listings_text,
)
from rentalytics.schemas import (
    CLEAN_CALENDAR_TYPES,
    CLEAN_LISTINGS_TYPES,
    REVIEWS_TYPES,
    TEXT_CALENDAR_TYPES,
    TEXT_LISTINGS_TYPES,
)
from rentalytics.sources.text_files import read_cleaned, write_csv, write_csv_compacted

PROFILES = ("typed", "text")


def clean_dataset(listings: DataFrame, calendar: DataFrame, reviews: DataFrame | None,
                  dst: str, profile: str = "typed", num_files: int | None = 1,
                  mode: str = "errorifexists") -> dict[str, str]:
    """Clean the raw tables and write ``listings``, ``calendar`` and
    ``reviews`` folders under ``dst``; reviews are skipped when None.  With
    ``mode="overwrite"`` earlier output in those folders is replaced, at the
    caller's request; by default an existing folder is an error.  With
    ``num_files`` None every table keeps one file per partition.  Returns the folder of each
    table."""
    if profile not in PROFILES:
        raise ValueError(f"profile must be one of {PROFILES}, not {profile!r}")
    if profile == "typed":
        tables = {"listings": clean_listings(listings), "calendar": clean_calendar(calendar)}
    else:
        tables = {"listings": clean_listings_text(listings),
                  "calendar": clean_calendar_text(calendar)}
    if reviews is not None:
        tables["reviews"] = reviews
    base = dst.rstrip("/")
    paths = {name: f"{base}/{name}" for name in tables}

    def write(name: str) -> None:
        if num_files is not None:
            write_csv_compacted(tables[name], paths[name], num_files, mode)
        else:
            write_csv(tables[name], paths[name], mode)

    # The tables are independent plans; submitting them from threads lets
    # Spark run them as concurrent jobs instead of one after another.
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        for done in [pool.submit(write, name) for name in tables]:
            done.result()
    return paths


def read_clean_dataset(spark: SparkSession, dst: str, profile: str = "typed"
                       ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read the folders ``clean_dataset`` wrote under ``dst`` with the
    profile's types restored by name."""
    if profile == "typed":
        return read_cleaned(spark, dst, CLEAN_LISTINGS_TYPES, CLEAN_CALENDAR_TYPES, REVIEWS_TYPES)
    return read_cleaned(spark, dst, TEXT_LISTINGS_TYPES, TEXT_CALENDAR_TYPES, REVIEWS_TYPES,
                        calendar_multi_line=True)
