"""A model of nightly prices: each listing's own level times what the season
and the weekday do to the whole market's prices.

The season is a linear regression of log prices on month and weekday within
listings; the level is what then fits the listing's prices best on the whole.
Both are learnt from open nights, counted together for each listing, month and
weekday, so that a listing with millions of nights costs 84 rows at most.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentalytics.operators.layout import salted_join

#: Nights whose day of the month is a multiple of this are held out.
HOLD_OUT_EVERY = 5

#: Keeps the regression solvable where a month or a weekday has no nights.
RIDGE = 1e-6

#: Inputs of the regression: every month and weekday but the first.
INPUTS = 17


def held_out(date: Column) -> Column:
    """Whether a night is kept from learning, to measure the error on."""
    return F.dayofmonth(date) % HOLD_OUT_EVERY == 0


def learning_nights(calendar: DataFrame) -> DataFrame:
    """Open nights with a price and a date, without those held out."""
    return calendar.where(F.col("available") & F.col("price").isNotNull()
                          & F.col("date").isNotNull() & ~held_out(F.col("date")))


@dataclass
class PriceModel:
    """``season`` has a factor for each month and weekday, and one for nights
    without a date; ``levels`` has each listing's level in cents, and the
    market's, whose listing_id is NULL.  A fitted model keeps the ``counts`` of
    its learning nights on disk until it is saved."""

    season: DataFrame
    levels: DataFrame
    counts: DataFrame | None = None

    def save(self, path: str, mode: str = "errorifexists") -> None:
        self.season.write.mode(mode).parquet(f"{path.rstrip('/')}/season")
        self.levels.write.mode(mode).parquet(f"{path.rstrip('/')}/levels")
        if self.counts is not None:
            self.counts.unpersist()

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PriceModel:
        return cls(spark.read.parquet(f"{path.rstrip('/')}/season"),
                   spark.read.parquet(f"{path.rstrip('/')}/levels"))

    def predict(self, calendar: DataFrame) -> DataFrame:
        """``calendar`` with ``predicted_price`` in cents, never NULL or below
        zero.  A listing that the model does not know gets the market's level."""
        season = self.season.withColumnRenamed("month", "_month").withColumnRenamed("weekday", "_weekday")
        market = self.levels.where(F.col("listing_id").isNull()).select("level").scalar()
        known = self.levels.where(F.col("listing_id").isNotNull())
        nights = calendar.withColumns({"_month": F.coalesce(F.month("date"), F.lit(0)),
                                       "_weekday": F.coalesce(F.weekday("date"), F.lit(0))})
        # The season has 85 rows whatever the data's size.
        priced = salted_join(nights.join(F.broadcast(season), ["_month", "_weekday"], "left"),
                             known, "listing_id", F.col("date"), "left")
        return priced.select(*calendar.columns, (
            F.coalesce("level", market, F.lit(0.0)) * F.coalesce("factor", F.lit(1.0))).alias("predicted_price"))


def _one_hot(spark: SparkSession) -> DataFrame:
    """Each month and weekday with its place among the regression's inputs;
    January and Monday are what the others are compared with."""
    places = [F.when(F.col("month") == m, 1.0).otherwise(0.0) for m in range(2, 13)]
    places += [F.when(F.col("weekday") == d, 1.0).otherwise(0.0) for d in range(1, 7)]
    return (spark.range(84).select((F.col("id") % 12 + 1).cast("int").alias("month"),
                                   F.floor(F.col("id") / 12).cast("int").alias("weekday"))
            .withColumn("x", F.array(*places)))


def fit(calendar: DataFrame) -> PriceModel:
    """Learn from all ``learning_nights`` of a clean calendar.  Without any,
    every prediction is zero."""
    spark = calendar.sparkSession
    days = _one_hot(spark)
    # Every step below starts from these counts: kept, they take one pass over
    # the calendar instead of one for each step.
    counts = (learning_nights(calendar)
              .groupBy("listing_id", F.month("date").alias("month"), F.weekday("date").alias("weekday"))
              .agg(F.sum(F.col("price").cast("double")).alias("total"), F.count("*").alias("nights"),
                   F.count_if(F.col("price") > 0).alias("n"),
                   F.avg(F.when(F.col("price") > 0, F.log("price"))).alias("y"))
              .persist(StorageLevel.DISK_ONLY))
    cells = counts.join(F.broadcast(days), ["month", "weekday"])

    # Differences from the listing's own means leave only what is common to
    # all listings.
    own = Window.partitionBy("listing_id")

    def centred(value: Column) -> Column:
        return value - F.sum(value * F.col("n")).over(own) / F.sum("n").over(own)

    rows = (cells.where(F.col("n") > 0)
            .select(centred(F.col("y")).alias("label"), F.col("n").cast("double").alias("weight"),
                    array_to_vector(F.array(*[centred(F.col("x")[i]) for i in range(INPUTS)])).alias("features")))
    effects = [0.0] * INPUTS
    if not rows.isEmpty():
        regression = LinearRegression(weightCol="weight", fitIntercept=False, regParam=RIDGE, solver="normal")
        effects = [float(c) for c in regression.fit(rows).coefficients]
    weighed = F.aggregate(F.zip_with("x", F.array(*map(F.lit, effects)), lambda x, c: x * c),
                          F.lit(0.0), lambda a, b: a + b)
    season = days.select("month", "weekday", F.exp(weighed).alias("factor"))

    fitted = cells.join(F.broadcast(season), ["month", "weekday"])
    level = (F.sum("total") / F.sum(F.col("nights") * F.col("factor"))).alias("level")
    levels = fitted.groupBy("listing_id").agg(level)
    market = levels.agg(F.percentile_approx("level", 0.5).alias("level")).select(
        F.lit(None).cast("long").alias("listing_id"), "level")
    undated = season.agg(F.avg("factor")).select(F.lit(0).alias("month"), F.lit(0).alias("weekday"),
                                                 F.col("avg(factor)").alias("factor"))
    return PriceModel(season.union(undated), levels.union(market), counts)


def held_out_error(predicted: DataFrame) -> DataFrame:
    """One row on the held-out nights of listings that have learning nights:
    ``nights``, ``model_error`` and, for comparison, ``mean_error``, the mean
    absolute errors in cents of the predictions and of each listing's mean
    price over its learning nights."""
    means = (learning_nights(predicted).groupBy("listing_id").agg(F.avg("price").alias("_mean")))
    nights = predicted.where(F.col("available") & F.col("price").isNotNull() & held_out(F.col("date")))
    return (salted_join(nights, means, "listing_id", F.col("date"))
            .agg(F.count("*").alias("nights"),
                 F.avg(F.abs(F.col("predicted_price") - F.col("price"))).alias("model_error"),
                 F.avg(F.abs(F.col("_mean") - F.col("price"))).alias("mean_error")))
