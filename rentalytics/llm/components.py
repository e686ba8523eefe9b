"""Connected components of a graph kept as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentalytics.plans.workspace import shared_dir


#: Lets Spark delete a query's shuffle files as soon as the query has ended.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's shared checkpoint folder and go on from
    there, so that a lost executor costs no earlier step.  The shuffle files
    that led to it are of no more use and freed at once."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
    before = spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        # A DataFrame takes this setting when it is made, hence the select.
        return df.select("*").checkpoint()
    finally:
        spark.conf.set(FREE_SHUFFLES, before)


def _to_lowest(links: DataFrame, larger: bool) -> DataFrame:
    """Replace each node's links to larger (or to smaller) neighbours by links
    from those to the lowest of its neighbours and itself."""
    both = links.union(links.select("b", "a")).toDF("node", "other")
    if not larger:
        both = both.where("other < node")
    lowest = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("lowest"))
    found = both.join(lowest, "node")
    if larger:
        moved = found.where("other > node").select(F.col("lowest").alias("a"), F.col("other").alias("b"))
    else:
        moved = found.select(F.col("lowest").alias("a"), F.col("other").alias("b")).union(
            lowest.select("lowest", "node"))
    return moved.where("a < b").distinct()


def components(links: DataFrame) -> DataFrame:
    """The lowest node that each linked node can reach: node, component.

    ``links`` holds pairs (a, b).  Links are moved towards the lowest
    neighbour, in turn those to larger and those to smaller nodes, until every
    component is a star around its lowest node; the number of turns grows with
    the logarithm of the longest chain."""
    links = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    links = checkpoint(links.where("a < b").distinct())
    mark = None
    while True:
        new = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if new == mark:
            return (links.select(F.col("b").alias("node"), F.col("a").alias("component"))
                    .union(links.select("a", "a").distinct()))
        mark = new
        links = checkpoint(_to_lowest(_to_lowest(links, True), False))
