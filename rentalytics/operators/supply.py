"""Hosts and property mix over the clean listings.

``city`` filters compare exact text: ``Boston``, ``boston`` and ``Boston ``
are different cities.  Host names are the only host identity, so unrelated
hosts who share a name are merged.  Pivots use one conditional count per
column, a single aggregate with no value-discovery job.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CITY = "Boston"

# Room types the room-type pivot reports by default; None stands for a
# listing without a room type.
ROOM_TYPES = (None, "Entire home/apt", "Private room", "Shared room")

# Most room types the pivot discovers from the data (Spark's own pivot cap).
MAX_PIVOT_VALUES = 10_000


def _in_city(listings: DataFrame, city: str | None) -> DataFrame:
    return listings if city is None else listings.where(F.col("city") == F.lit(city))


def top_hosts_by_price(listings: DataFrame, city: str | None = DEFAULT_CITY,
                       k: int = 5) -> DataFrame:
    """Host names ranked by mean listing price (descending, NULL last, ties
    share a rank and later ranks skip), keeping ranks up to ``k``, so ties can
    return more than ``k`` rows.  ``total_reviews`` counts listings with a
    reported review count; it is not a sum.  The global rank runs over one
    row per host, and Spark applies the rank limit per partition before
    gathering."""
    per_host = (_in_city(listings, city).groupBy("host_name")
                .agg(F.avg(F.col("price").cast("double")).alias("avg_nightly_price"),
                     F.count("number_of_reviews").alias("total_reviews"),
                     F.avg("bathrooms").alias("avg_bathrooms")))
    ranked = per_host.withColumn(
        "rank", F.rank().over(Window.orderBy(F.desc_nulls_last("avg_nightly_price"))))
    return (ranked.where(F.col("rank") <= k)
            .select("host_name", "avg_nightly_price", "total_reviews", "avg_bathrooms"))


def superhost_pivot(listings: DataFrame, city: str | None = DEFAULT_CITY) -> DataFrame:
    """Listings per property type split by superhost flag (listings, not
    distinct hosts); empty cells are 0."""
    flag = F.col("host_is_superhost")
    return (_in_city(listings, city).groupBy("property_type")
            .agg(F.count_if(flag).alias("superhost_count"),
                 F.count_if(~flag).alias("non_superhost_count")))


def room_type_column(room_type: str | None) -> str:
    """Column name for a room type: ``Entire home/apt`` becomes
    ``entire_home_apt`` and a missing room type ``room_null``."""
    if room_type is None:
        return "room_null"
    return re.sub(r"[^0-9a-z]+", "_", room_type.lower()).strip("_")


def discover_room_types(listings: DataFrame) -> list[str | None]:
    """Distinct room types in the data, NULL first, then sorted; at most
    ``MAX_PIVOT_VALUES`` of them are brought to the driver."""
    found = (listings.select("room_type").distinct()
             .limit(MAX_PIVOT_VALUES + 1).collect())
    if len(found) > MAX_PIVOT_VALUES:
        raise ValueError(f"more than {MAX_PIVOT_VALUES} room types; pass room_types")
    values = [r["room_type"] for r in found]
    return sorted(values, key=lambda v: (v is not None, v or ""))


def room_type_pivot(listings: DataFrame, city: str | None = DEFAULT_CITY,
                    room_types: Sequence[str | None] | None = ROOM_TYPES) -> DataFrame:
    """Listings per property type with one count column per room type (see
    ``room_type_column``); empty cells are 0.  Listings with a room type not
    in ``room_types`` count in no column but still create their type's row.
    With the default list no job discovers the columns; ``room_types=None``
    discovers them from the data first, as a value-less pivot would."""
    rows = _in_city(listings, city)
    if room_types is None:
        room_types = discover_room_types(rows)
    names = [room_type_column(rt) for rt in room_types]
    if len(set(names)) != len(names):
        raise ValueError(f"room types give clashing column names: {names}")
    room = F.col("room_type")
    counts = [F.count_if(room.isNull() if rt is None else room == F.lit(rt)).alias(name)
              for rt, name in zip(room_types, names)]
    return rows.groupBy("property_type").agg(*counts)


def property_type_counts(listings: DataFrame, city: str | None = DEFAULT_CITY) -> DataFrame:
    """Listings per property type."""
    return (_in_city(listings, city).groupBy("property_type")
            .agg(F.count(F.lit(1)).alias("property_type_count")))


def superhost_response_times(listings: DataFrame,
                             city: str | None = DEFAULT_CITY) -> DataFrame:
    """Superhost listings per host response-time category (``N/A`` and NULL
    are distinct), largest first."""
    return (_in_city(listings, city).where(F.col("host_is_superhost"))
            .groupBy(F.col("host_response_time").alias("response_time"))
            .agg(F.count(F.lit(1)).alias("superhost_count"))
            .orderBy(F.desc("superhost_count"), F.asc_nulls_first("response_time")))


def top_superhosts(listings: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` superhost names with the most listings, ties by name
    ascending with NULL first.  Top-k runs per partition before merging."""
    return (listings.where(F.col("host_is_superhost")).groupBy("host_name")
            .agg(F.count(F.lit(1)).alias("listing_count"))
            .orderBy(F.desc("listing_count"), F.asc_nulls_first("host_name"))
            .limit(k))


def room_type_by_host_status(listings: DataFrame) -> DataFrame:
    """Listings per ``Superhost - <room type>`` or ``Non-Superhost - <room
    type>`` label; a missing room type prints as ``None``."""
    label = F.concat(
        F.when(F.col("host_is_superhost"), F.lit("Superhost - "))
        .otherwise(F.lit("Non-Superhost - ")),
        F.coalesce(F.col("room_type"), F.lit("None")))
    return (listings.groupBy(label.alias("room_type_category"))
            .agg(F.count(F.lit(1)).alias("count")))
