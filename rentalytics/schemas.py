"""Column names and types of the raw and clean tables.

Raw delimited files are read as text by header name and then cast by these
maps, so columns bind by name rather than by position and unknown columns
pass through as STRING.
"""

from __future__ import annotations

# Declared types of raw listings columns; every other column is STRING.
RAW_LISTINGS_TYPES = {"id": "bigint", "bathrooms": "double", "number_of_reviews": "int"}

# Declared types of raw calendar columns; every other column is STRING.
RAW_CALENDAR_TYPES = {"listing_id": "bigint"}

# Declared types of raw reviews columns; every other column is STRING.
RAW_REVIEWS_TYPES = {"listing_id": "bigint", "id": "bigint", "reviewer_id": "bigint"}

# Types restored when the clean listings are read back from files.
CLEAN_LISTINGS_TYPES = {
    "id": "bigint",
    "host_is_superhost": "boolean",
    "bathrooms": "double",
    "price": "int",
    "number_of_reviews": "int",
}

# Types restored when the typed clean calendar is read back from files.
CLEAN_CALENDAR_TYPES = {"listing_id": "bigint", "date": "date", "available": "boolean", "price": "int"}

# Types restored when the text-profile clean listings are read back.
TEXT_LISTINGS_TYPES = {
    "id": "bigint",
    "host_is_superhost": "boolean",
    "bathrooms": "double",
    "number_of_reviews": "int",
}

# Types restored when the text-profile clean calendar is read back.
TEXT_CALENDAR_TYPES = {"listing_id": "bigint", "available": "boolean"}

# Reviews are copied unchanged, so they keep their raw types.
REVIEWS_TYPES = RAW_REVIEWS_TYPES

# Listings columns that no analysis reads, removed by the typed cleaning.
LISTINGS_UNUSED = ("summary", "description", "host_about", "country", "market")

# Listings columns removed by the text-profile cleaning.
LISTINGS_UNUSED_TEXT = ("summary", "country", "market")

# Text put into empty cells by the text-profile cleaning.
LISTINGS_FILL = {"host_about": "No description"}
CALENDAR_FILL = {"price": "Booked"}
