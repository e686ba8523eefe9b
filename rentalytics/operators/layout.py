"""Joins that stay even when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Parts that the rows of every key are dealt into.
SALTS = 32


def deal(facts: DataFrame, deal_by: Column, salts: int = SALTS) -> DataFrame:
    """Fact rows with ``_salt``, one of ``salts`` parts by the hash of
    ``deal_by``."""
    return facts.withColumn("_salt", F.pmod(F.xxhash64(deal_by), F.lit(salts)).cast("int"))


def salted_join(facts: DataFrame, per_key: DataFrame, key: str, deal_by: Column | None,
                how: str = "inner", salts: int = SALTS, partitions: int | None = None) -> DataFrame:
    """Join fact rows to a table with one row per key.  Facts of one key are
    dealt into ``salts`` parts by the hash of ``deal_by``, and the key's row is
    repeated once for each part, so no task receives a whole hot key.

    Facts that ``deal`` has dealt already come without ``deal_by``.  If they
    are also partitioned by key and ``_salt`` into ``partitions``, they stay
    where they are and only the other table is shuffled.

    The copies come from a join and not from an ``explode``, whose result Spark
    takes to be as small as its input: it would then send all copies of a long
    table through the driver to every executor."""
    dealt = facts if deal_by is None else deal(facts, deal_by, salts)
    parts = per_key.sparkSession.range(salts).select(F.col("id").cast("int").alias("_salt"))
    copies = per_key.crossJoin(F.broadcast(parts))
    if partitions:
        copies = copies.repartition(partitions, key, "_salt")
    return dealt.join(copies, [key, "_salt"], how).drop("_salt")
