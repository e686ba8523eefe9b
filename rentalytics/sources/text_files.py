"""Delimited text files: raw scrape input and the clean CSV hand-off.

Columns bind by header name, never by position: files are read as text with
their header and the known names are then cast (``try_cast``, so a bad value
gives NULL instead of failing under ANSI mode).  Unknown columns pass through
as STRING, and zip codes such as ``02134`` keep their leading zero.

Clean files are written so that reading them back is lossless: fields that
hold the separator, a quote, a tab, a newline or a carriage return are
quoted with inner quotes doubled, padding is kept, NULL is an unquoted empty
field and an empty string is ``""``.  On reading, only an unquoted empty field
maps to NULL (the reader's null marker is a NUL character, so the one text
that cannot survive is a value consisting of exactly one NUL).

A folder's files may differ in the order and number of their columns: each is
bound by its own header.  Raw rows with more or fewer fields than the header
fail the read, unless the caller asks for Spark's ``PERMISSIVE`` mode.

Quoted fields may span lines, so the readers use ``multiLine``; such files
cannot be split, and large tables should be written as many files.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentalytics.schemas import (
    CLEAN_CALENDAR_TYPES,
    CLEAN_LISTINGS_TYPES,
    RAW_CALENDAR_TYPES,
    RAW_LISTINGS_TYPES,
    RAW_REVIEWS_TYPES,
    REVIEWS_TYPES,
)

# Marker the clean-file reader takes for NULL; clean files never contain it
# as an unquoted field, so only truly empty unquoted fields become NULL.
NULL_MARKER = "\u0000"

# Second column of a one-column table's clean files: without it, a NULL would
# be a blank line, which readers skip.
ROW_MARK = "_row"

# Separates no fields, so that a line is read as one.
NO_SEPARATOR = "\u0001"

# Bytes of a file that is read whole to find its header.
SMALL_FILE = 4 * 2**20

# Column for the text of a malformed record.
MALFORMED = "_malformed"

_COMMON = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _cast_by_name(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    return df.select(*[
        (F.col(f"`{c}`").try_cast(types[c]) if c in types else F.col(f"`{c}`")).alias(c)
        for c in df.columns])


def _files_by_header(spark: SparkSession, path: str, options: Mapping) -> list[list[str]]:
    """The files under ``path``, those with the same header together; empty
    files are left out.  One job finds the headers of all small files.  Of a
    large one, whose content would cost more than a job, Spark reads only the
    beginning."""
    lines = (spark.read.options(**options | {"header": False, "sep": NO_SEPARATOR, "multiLine": True})
             .schema("line string").csv(path))
    small = (lines.where(F.col("_metadata.file_size") <= SMALL_FILE)
             .select("line", F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("at"))
             .groupBy("file").agg(F.min_by("line", "at").alias("line"))
             .groupBy("line").agg(F.sort_array(F.collect_list("file")).alias("files")).collect())
    large = (spark.read.format("binaryFile").load(path).where(F.col("length") > SMALL_FILE)
             .select("path").collect())
    alike = [g.files for g in small] + [[r.path] for r in large]
    with ThreadPoolExecutor(16) as pool:
        headers = list(pool.map(lambda files: tuple(spark.read.options(**options).csv(files[0]).columns), alike))
    groups: dict[tuple[str, ...], list[str]] = {}
    for header, files in zip(headers, alike):
        groups.setdefault(header, []).extend(files)
    return [groups[h] for h in sorted(groups, key=lambda h: (-len(h), h)) if h]


def read_delimited(spark: SparkSession, path: str, sep: str = ",",
                   types: Mapping[str, str] | None = None, multi_line: bool = True,
                   null_marker: str | None = None, mode: str = "PERMISSIVE",
                   infer_schema: bool = False, one_header: bool = False) -> DataFrame:
    """Read delimited files with a header line, binding columns by header
    name and casting the names in ``types``; other columns stay STRING, or
    get Spark's inferred type with ``infer_schema`` (an extra pass over the
    files, and text such as ``02134`` then loses its leading zero).

    Columns that a file lacks are NULL in its rows.  ``one_header`` is for
    folders whose files all have the same header: their headers are not looked
    up first, and a file with another one fails the read.

    With ``null_marker`` None an empty field reads as NULL (raw files); with
    a marker, an empty quoted field reads as an empty string (clean files)."""
    options = dict(_COMMON, sep=sep, multiLine=multi_line, inferSchema=infer_schema,
                   mode=mode)
    if null_marker is not None:
        options.update(nullValue=null_marker, emptyValue="")
    if one_header:
        df = spark.read.options(**options, enforceSchema=False).csv(path)
    else:
        # With pruning, ragged rows would pass wherever few columns are used.
        options["columnPruning"] = False
        names = dict(options, inferSchema=False)
        parts = [spark.read.options(**options).csv(files)
                 for files in _files_by_header(spark, path, names)]
        df = (reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
              if parts else spark.read.options(**options).csv(path))
    return _cast_by_name(df, types or {})


def read_csv(spark: SparkSession, path: str, types: Mapping[str, str] | None = None,
             infer_schema: bool = False, mode: str = "FAILFAST") -> DataFrame:
    """Comma-separated raw files with a header."""
    return read_delimited(spark, path, ",", types, infer_schema=infer_schema, mode=mode)


def read_well_formed(spark: SparkSession, path: str, types: Mapping[str, str] | None = None,
                     sep: str = ",") -> tuple[DataFrame, DataFrame]:
    """The rows of raw files, and their malformed records set aside: those
    with more or fewer fields than their file's header, as text."""
    options = dict(_COMMON, sep=sep, multiLine=True, columnPruning=False)
    parts = []
    for files in _files_by_header(spark, path, options):
        header = spark.read.options(**options).csv(files[0]).schema
        parts.append(spark.read.options(**options, columnNameOfCorruptRecord=MALFORMED)
                     .schema(header.add(MALFORMED, "string")).csv(files))
    if not parts:
        raise ValueError(f"no file with a header under {path}")
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    # Spark refuses to read the malformed text alone, as a count would; this
    # is true of every row and has it read another column too.
    any_row = F.length(F.concat(F.lit("x"), F.coalesce(F.col(f"`{rows.columns[0]}`"), F.lit("")))) > 0
    well_formed = rows.where(F.col(MALFORMED).isNull() & any_row).drop(MALFORMED)
    malformed = rows.where(F.col(MALFORMED).isNotNull() & any_row).select(MALFORMED)
    return _cast_by_name(well_formed, types or {}), malformed


def read_tsv(spark: SparkSession, path: str, types: Mapping[str, str] | None = None,
             infer_schema: bool = False, mode: str = "FAILFAST") -> DataFrame:
    """Tab-separated raw files with a header."""
    return read_delimited(spark, path, "\t", types, infer_schema=infer_schema, mode=mode)


def read_raw_listings(spark: SparkSession, path: str, sep: str = "\t",
                      multi_line: bool = True, mode: str = "FAILFAST") -> DataFrame:
    """Raw listings files: ``id`` BIGINT, ``bathrooms`` DOUBLE,
    ``number_of_reviews`` INT, every other column STRING."""
    return read_delimited(spark, path, sep, RAW_LISTINGS_TYPES, multi_line, mode=mode)


def read_raw_calendar(spark: SparkSession, path: str, sep: str = "\t",
                      multi_line: bool = True, mode: str = "FAILFAST") -> DataFrame:
    """Raw calendar files: ``listing_id`` BIGINT, every other column STRING.
    Feeds known to have no line breaks inside fields can pass
    ``multi_line=False``, so that large files split across tasks."""
    return read_delimited(spark, path, sep, RAW_CALENDAR_TYPES, multi_line, mode=mode)


def read_raw_reviews(spark: SparkSession, path: str, sep: str = "\t",
                     multi_line: bool = True, mode: str = "FAILFAST") -> DataFrame:
    """Raw review files, multi-line quoted comments included: ``listing_id``,
    ``id`` and ``reviewer_id`` BIGINT, every other column STRING."""
    return read_delimited(spark, path, sep, RAW_REVIEWS_TYPES, multi_line, mode=mode)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as comma-separated files with a header line in every
    file, one file per partition, so the write is as parallel as the data.
    An existing ``path`` is an error unless the caller asks Spark to replace
    its content with ``mode="overwrite"``; the writer removes nothing on its
    own."""
    if len(df.columns) == 1:
        df = df.withColumn(ROW_MARK, F.lit(1))
    (df.write.mode(mode)
     .options(**_COMMON, sep=",", nullValue="", quoteAll=False)
     .csv(path))


def write_csv_compacted(df: DataFrame, path: str, num_files: int = 1,
                        mode: str = "errorifexists") -> None:
    """``write_csv`` with ``num_files`` data files; parts without rows get no
    file, so a table of very few rows can have fewer.  ``repartition``
    (not ``coalesce``) keeps the upstream stages fully parallel; only the
    final write runs in ``num_files`` tasks."""
    write_csv(df.repartition(num_files), path, mode)


def read_clean_csv(spark: SparkSession, path: str, types: Mapping[str, str],
                   multi_line: bool = True) -> DataFrame:
    """Read a folder written by ``write_csv`` back, restoring ``types`` by
    column name.  Malformed files fail the read instead of losing rows.
    ``multi_line=False`` is for tables without text columns, whose records
    cannot span lines: their files are then split across tasks."""
    return read_delimited(spark, path, ",", types, multi_line=multi_line, null_marker=NULL_MARKER,
                          mode="FAILFAST", one_header=True).drop(ROW_MARK)


def read_cleaned(spark: SparkSession, root: str,
                 listings_types: Mapping[str, str] = CLEAN_LISTINGS_TYPES,
                 calendar_types: Mapping[str, str] = CLEAN_CALENDAR_TYPES,
                 reviews_types: Mapping[str, str] = REVIEWS_TYPES,
                 calendar_multi_line: bool = False
                 ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The clean listings, calendar and reviews folders under ``root`` as
    written by the cleaning job, with their types restored by name.  The
    typed clean calendar, the largest table, has no text column, so it is
    read line by line and split across tasks; pass ``calendar_multi_line``
    for a calendar that keeps text."""
    base = root.rstrip("/")
    return (read_clean_csv(spark, f"{base}/listings", listings_types),
            read_clean_csv(spark, f"{base}/calendar", calendar_types, calendar_multi_line),
            read_clean_csv(spark, f"{base}/reviews", reviews_types))
