"""Market segments: listings of similar price, size and popularity."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: What listings are compared by.
MEASURES = ("price", "bathrooms", "number_of_reviews")
SEGMENTS = 5


def market_segments(listings: DataFrame, segments: int = SEGMENTS, seed: int = 1) -> tuple[DataFrame, DataFrame]:
    """Divide the clean listings into at most ``segments`` segments by k-means
    over the standardised MEASURES.  Returns every listing's id and segment,
    numbered from 1 by rising mean price and NULL where a measure is missing,
    and the profile of each segment: its listings and their mean measures."""
    values = [F.col(c).cast("double") for c in MEASURES]
    complete = F.lit(True)
    for v in values:
        complete = complete & v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf"))
    rows = listings.where(complete).select("id", *[v.alias(c) for v, c in zip(values, MEASURES)])
    spread = rows.agg(*[f(c) for c in MEASURES for f in (F.avg, F.stddev_pop)]).first()
    scaled = [(F.col(c) - (spread[2 * i] or 0.0)) / (spread[2 * i + 1] or 1.0) for i, c in enumerate(MEASURES)]
    points = rows.withColumn("features", array_to_vector(F.array(*scaled)))
    different = rows.select(*MEASURES).distinct().limit(segments).count()
    if different > 1:
        means = KMeans(k=different, initSteps=5, maxIter=200, tol=1e-6, seed=seed).fit(points)
        found = means.transform(points)
    else:
        found = points.withColumn("prediction", F.lit(0))
    profile = (found.groupBy("prediction")
               .agg(F.count("*").alias("listings"), *[F.avg(c).alias(f"average_{c}") for c in MEASURES])
               # One row for each segment.
               .withColumn("segment", F.row_number().over(Window.orderBy("average_price", "prediction"))))
    numbered = found.join(F.broadcast(profile.select("prediction", "segment")), "prediction")
    return (listings.select("id").join(numbered.select("id", "segment"), "id", "left"),
            profile.select("segment", "listings", *[f"average_{c}" for c in MEASURES]))
