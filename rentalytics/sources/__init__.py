"""Readers and writers: raw delimited scrape files, lossless clean CSV folders
and Parquet table folders."""

from rentalytics.sources.tables import read_table
from rentalytics.sources.text_files import (
    read_clean_csv,
    read_cleaned,
    read_csv,
    read_delimited,
    read_raw_calendar,
    read_raw_listings,
    read_raw_reviews,
    read_tsv,
    write_csv,
    write_csv_compacted,
)

__all__ = [
    "read_table",
    "read_clean_csv",
    "read_cleaned",
    "read_csv",
    "read_delimited",
    "read_raw_calendar",
    "read_raw_listings",
    "read_raw_reviews",
    "read_tsv",
    "write_csv",
    "write_csv_compacted",
]
