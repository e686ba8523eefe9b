"""The command-line runner lists the jobs and writes a job's result."""

from __future__ import annotations

import tempfile

from rentalytics.plans import run
from rentalytics.plans.clean_dataset import read_clean_dataset


def test_lists_every_job(capsys):
    run.main(["--list"])
    names = capsys.readouterr().out.split()
    assert {"property_demand", "review_sentiment", "clean_dataset_typed"} <= set(names)
    assert len(names) >= 45


def test_writes_result(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-") + "/result"
    run.main(["property_demand", sf001, out])
    back = spark.read.parquet(out)
    assert back.columns == ["property_type", "booking_count", "demand_category"]
    assert back.count() > 0


def test_cleaning_leaves_all_tables_in_the_given_folder(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-") + "/clean"
    run.main(["clean_dataset_typed", sf001, out])
    for table in read_clean_dataset(spark, out):
        assert table.count() > 0
