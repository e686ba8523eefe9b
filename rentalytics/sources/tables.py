"""Parquet table folders: one ``<name>.parquet`` per table under a root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``root``.  Column pruning and filter
    pushdown reach the scan because everything downstream is declarative."""
    return spark.read.parquet(table_path(root, name))
