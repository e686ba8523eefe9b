"""Jobs write under the session's shared checkpoint folder, one new folder
per run."""

from __future__ import annotations

import os

from rentalytics.plans.workspace import run_dir, shared_dir


def test_run_folders_are_new_and_under_the_checkpoint_folder(spark):
    base = shared_dir(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        assert base == configured.rstrip("/")
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a != b
    assert a.startswith(base + "/job-") and b.startswith(base + "/job-")
    assert not os.path.exists(a.replace("file:", ""))
