"""Jobs that write files: the cleaning job in both profiles and the
end-to-end run from raw tables through written clean files to demand.

Output goes to the folder ``dst``, or without one to a new folder under the
session's shared checkpoint folder (``rentalytics.plans.workspace``); the returned DataFrames read the written
files back, so they also prove the files are complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentalytics.operators.demand import property_demand
from rentalytics.plans import inputs
from rentalytics.plans.cleaning_jobs import CLEAN_LISTINGS_TEXT_SQL
from rentalytics.plans.demand_jobs import PROPERTY_DEMAND_SQL
from rentalytics.plans.clean_dataset import clean_dataset, read_clean_dataset
from rentalytics.plans.workspace import run_dir
from rentalytics.schemas import CLEAN_CALENDAR_TYPES, CLEAN_LISTINGS_TYPES
from rentalytics.sources.text_files import read_clean_csv


def clean_dataset_typed(spark: SparkSession, root: str, dst: str | None = None,
                        num_files: int | None = 1, mode: str = "errorifexists") -> DataFrame:
    """Run the typed cleaning job on the raw tables under ``root`` and return
    the clean listings read back from the written folder."""
    dst = dst or run_dir(spark, "clean-typed")
    clean_dataset(inputs.raw_listings(spark, root), inputs.raw_calendar(spark, root),
                  inputs.reviews(spark, root), dst, "typed", num_files, mode)
    return read_clean_dataset(spark, dst, "typed")[0]


CLEAN_DATASET_TYPED_SQL = inputs.CLEAN_LISTINGS_SQL


def clean_dataset_text(spark: SparkSession, root: str, dst: str | None = None,
                       num_files: int | None = None, mode: str = "errorifexists") -> DataFrame:
    """Run the text-profile cleaning job and return its listings read back."""
    dst = dst or run_dir(spark, "clean-text")
    clean_dataset(inputs.raw_listings(spark, root), inputs.raw_calendar(spark, root),
                  inputs.reviews(spark, root), dst, "text", num_files, mode)
    return read_clean_dataset(spark, dst, "text")[0]


CLEAN_DATASET_TEXT_SQL = CLEAN_LISTINGS_TEXT_SQL


def raw_to_property_demand(spark: SparkSession, root: str, threshold: int = 1000,
                           num_files: int | None = None) -> DataFrame:
    """Clean raw listings and calendar, write them, read the written folders
    back and answer ``property_demand``.  The written files cut the lineage:
    the analysis depends on the files, not on re-running the cleaning."""
    dst = run_dir(spark, "raw-to-demand")
    paths = clean_dataset(inputs.raw_listings(spark, root), inputs.raw_calendar(spark, root),
                          None, dst, "typed", num_files)
    listings = read_clean_csv(spark, paths["listings"], CLEAN_LISTINGS_TYPES)
    calendar = read_clean_csv(spark, paths["calendar"], CLEAN_CALENDAR_TYPES, multi_line=False)
    return property_demand(calendar, listings, threshold)


RAW_TO_PROPERTY_DEMAND_SQL = PROPERTY_DEMAND_SQL
