"""File round trips: raw TSV reading by header, the lossless clean CSV sink
and the cleaning job's folders.  The rows are invented for the tests."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest

from rentalytics.operators.cleaning import clean_listings
from rentalytics.plans.clean_dataset import clean_dataset, read_clean_dataset
from rentalytics.sources import text_files

NASTY = [
    (1, "a,b", "q\"uote"), (2, "tab\there", "nl\nline"), (3, "cr\rx", "crlf\r\ny"),
    (4, "  pad  ", ""), (5, None, "é emoji 😀"), (6, '""', " "), (7, "\\N", "end\n"),
    (8, "02134", "<br/>"),
]
SCHEMA = "id BIGINT, a STRING, b STRING"


def test_clean_csv_round_trip_is_lossless(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    df = spark.createDataFrame(NASTY, SCHEMA).repartition(3)
    text_files.write_csv(spark.createDataFrame([(9, "old", "old")], SCHEMA), folder,
                         mode="overwrite")
    text_files.write_csv(df, folder, mode="overwrite")
    back = text_files.read_clean_csv(spark, folder, {"id": "bigint"})
    assert back.dtypes == df.dtypes
    assert sorted(tuple(r) for r in back.collect()) == sorted(NASTY)
    for part in glob.glob(os.path.join(folder, "part-*")):
        with open(part, encoding="utf-8", newline="") as fh:
            assert fh.readline() == "id,a,b\n"


def test_existing_folder_is_kept_unless_replacing_is_asked(spark):
    folder = tempfile.mkdtemp(prefix="csv-") + "/out"
    text_files.write_csv(spark.createDataFrame([(9, "old", "old")], SCHEMA), folder)
    try:
        text_files.write_csv(spark.createDataFrame(NASTY, SCHEMA), folder)
        raised = False
    except Exception:
        raised = True
    assert raised
    back = text_files.read_clean_csv(spark, folder, {"id": "bigint"})
    assert [tuple(r) for r in back.collect()] == [(9, "old", "old")]


def test_compacted_sink_file_count(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    df = spark.createDataFrame(NASTY, SCHEMA).repartition(4)
    text_files.write_csv_compacted(df, folder, 2, mode="overwrite")
    assert len(glob.glob(os.path.join(folder, "part-*"))) == 2
    back = text_files.read_clean_csv(spark, folder, {"id": "bigint"})
    assert sorted(tuple(r) for r in back.collect()) == sorted(NASTY)


def test_raw_tsv_binds_by_header_and_passes_unknown_columns(spark):
    folder = tempfile.mkdtemp(prefix="tsv-")
    path = os.path.join(folder, "reviews.tsv")
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("comments\tid\tlisting_id\textra\n")
        fh.write('"multi\nline ""quoted"""\t11\t5\tx\n')
        fh.write("\t12\t5\t\n")
        fh.write("plain\tnot-a-number\t6\t  y  \n")
    df = text_files.read_raw_reviews(spark, path)
    assert df.dtypes == [("comments", "string"), ("id", "bigint"), ("listing_id", "bigint"),
                         ("extra", "string")]
    assert [tuple(r) for r in df.orderBy("listing_id", "comments").collect()] == [
        (None, 12, 5, None), ('multi\nline "quoted"', 11, 5, "x"), ("plain", None, 6, "  y  ")]


def test_cleaning_job_folders_read_back(spark, odd):
    raw = {t: spark.read.parquet(os.path.join(odd, f"{t}.parquet"))
           for t in ("listings", "calendar", "reviews")}
    dst = tempfile.mkdtemp(prefix="clean-") + "/out"
    paths = clean_dataset(raw["listings"], raw["calendar"], raw["reviews"], dst, "typed", 2)
    # Running again over the same folder replaces the output when asked.
    clean_dataset(raw["listings"], raw["calendar"], raw["reviews"], dst, "typed", 2,
                  mode="overwrite")
    assert set(paths) == {"listings", "calendar", "reviews"}
    for p in paths.values():
        assert len(glob.glob(os.path.join(p, "part-*"))) == 2
    listings, calendar, reviews = read_clean_dataset(spark, dst, "typed")
    assert listings.dtypes[0] == ("id", "bigint")
    assert dict(calendar.dtypes)["date"] == "date"
    assert reviews.count() == raw["reviews"].count()
    assert calendar.count() == raw["calendar"].count()
    expected = clean_listings(raw["listings"])
    assert listings.exceptAll(expected).count() == 0
    assert expected.exceptAll(listings).count() == 0


def test_text_profile_folders_read_back(spark, odd):
    from rentalytics.operators.cleaning import clean_calendar_text, clean_listings_text

    raw = {t: spark.read.parquet(os.path.join(odd, f"{t}.parquet"))
           for t in ("listings", "calendar", "reviews")}
    dst = tempfile.mkdtemp(prefix="clean-text-") + "/out"
    clean_dataset(raw["listings"], raw["calendar"], raw["reviews"], dst, "text", None)
    listings, calendar, reviews = read_clean_dataset(spark, dst, "text")
    for got, want in ((listings, clean_listings_text(raw["listings"])),
                      (calendar, clean_calendar_text(raw["calendar"])),
                      (reviews, raw["reviews"])):
        assert got.dtypes == want.dtypes
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_clean_calendar_reads_split_files_exactly_once(spark, odd):
    from rentalytics.operators.cleaning import clean_calendar
    from rentalytics.schemas import CLEAN_CALENDAR_TYPES

    calendar = clean_calendar(spark.read.parquet(os.path.join(odd, "calendar.parquet")))
    folder = tempfile.mkdtemp(prefix="cal-") + "/out"
    text_files.write_csv_compacted(calendar, folder, 2)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        back = text_files.read_clean_csv(spark, folder, CLEAN_CALENDAR_TYPES, multi_line=False)
        assert back.rdd.getNumPartitions() > 2
        assert back.dtypes == calendar.dtypes
        assert back.count() == calendar.count()
        assert back.exceptAll(calendar).count() == 0 and calendar.exceptAll(back).count() == 0
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_inferred_types_are_opt_in(spark):
    folder = tempfile.mkdtemp(prefix="csv-infer-")
    path = os.path.join(folder, "t.csv")
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("id,zipcode,bathrooms\n1,02134,1.5\n2,02135,2.0\n")
    plain = text_files.read_csv(spark, path, {"id": "bigint"})
    assert plain.dtypes == [("id", "bigint"), ("zipcode", "string"), ("bathrooms", "string")]
    assert [r.zipcode for r in plain.orderBy("id").collect()] == ["02134", "02135"]
    inferred = text_files.read_csv(spark, path, infer_schema=True)
    assert dict(inferred.dtypes)["bathrooms"] == "double"


def _write(folder, name, text):
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_each_raw_file_is_bound_by_its_own_header(spark):
    folder = tempfile.mkdtemp(prefix="mixed-")
    _write(folder, "a.tsv", "listing_id\tdate\tavailable\tprice\n1\t2020-01-01\tt\t$5.00\n")
    _write(folder, "b.tsv", "price\textra\tavailable\tlisting_id\tdate\n$6.00\tx\tf\t2\t2020-01-02\n")
    _write(folder, "c.tsv", "date\tlisting_id\n2020-01-03\t3\n")
    df = text_files.read_raw_calendar(spark, folder)
    rows = df.select("listing_id", "date", "available", "price", "extra").orderBy("listing_id")
    assert [tuple(r) for r in rows.collect()] == [
        (1, "2020-01-01", "t", "$5.00", None), (2, "2020-01-02", "f", "$6.00", "x"),
        (3, "2020-01-03", None, None, None)]


@pytest.mark.parametrize("row", ["1\t2020-01-01\tt\t$5.00\tmore", "1\t2020-01-01"])
def test_ragged_raw_rows_fail_unless_permitted(spark, row):
    folder = tempfile.mkdtemp(prefix="ragged-")
    _write(folder, "a.tsv", f"listing_id\tdate\tavailable\tprice\n{row}\n")
    with pytest.raises(Exception, match="MALFORMED"):
        text_files.read_raw_calendar(spark, folder).collect()
    assert text_files.read_raw_calendar(spark, folder, mode="PERMISSIVE").count() == 1


def test_malformed_records_are_set_aside(spark):
    folder = tempfile.mkdtemp(prefix="aside-")
    _write(folder, "a.csv", 'id,name\n1,"a,\nb"\n2\n3,c,d\n')
    _write(folder, "b.csv", "name,id\ne,4\n,5\n")
    rows, malformed = text_files.read_well_formed(spark, folder, {"id": "bigint"})
    assert sorted((r.id, r.name) for r in rows.select("id", "name").collect()) == [
        (1, "a,\nb"), (4, "e"), (5, None)]
    assert rows.select("id").count() == 3
    assert sorted(r[0].strip() for r in malformed.collect()) == ["2", "3,c,d"]


def test_one_column_table_keeps_its_nulls(spark):
    folder = tempfile.mkdtemp(prefix="one-") + "/out"
    text_files.write_csv(spark.createDataFrame([("a",), (None,), ("",)], "v STRING"), folder)
    back = text_files.read_clean_csv(spark, folder, {})
    assert back.columns == ["v"]
    assert sorted(map(repr, (r.v for r in back.collect()))) == ["''", "'a'", "None"]
