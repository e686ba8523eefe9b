"""Where jobs put the files they write.

Jobs write under the shared folder the cluster names in
``spark.checkpoint.dir`` (or the context's checkpoint directory).  Only a
local-mode session without one gets a fresh folder of its own, which is then
also set as its checkpoint directory; on a cluster a missing setting is an
error, because a machine-local folder is not visible to other executors.
"""

from __future__ import annotations

import tempfile
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up for local mode only
    when none is configured."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="rentalytics-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared folder for one run."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def write_tables(tables: dict[str, DataFrame], mode: str = "errorifexists") -> None:
    """Write each DataFrame to the path it is listed under, as Parquet and as
    concurrent jobs."""
    with ThreadPoolExecutor(max_workers=4) as pool:
        jobs = [pool.submit(df.write.mode(mode).parquet, path) for path, df in tables.items()]
        for job in jobs:
            job.result()
