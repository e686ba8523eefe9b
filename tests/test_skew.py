"""Joins that meet raw fact rows deal out the rows of a hot key."""

from __future__ import annotations

from pyspark.sql import functions as F

from rentalytics.operators import demand
from rentalytics.operators.layout import salted_join
from rentalytics.operators.sentiment import score_reviews
from rentalytics.plans import inputs
from tests.compare import rows_equal, spark_rows


def test_latest_booking_join_scans_the_calendar_twice(spark, odd):
    calendar, listings = inputs.calendar(spark, odd), inputs.listings(spark, odd)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = demand.days_since_last_booking(calendar, listings)
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("calendar.parquet") == 2


def test_repeated_review_join_back(spark, odd):
    reviews = inputs.reviews(spark, odd)
    lexicon = inputs.lexicon(spark, odd)
    # One review repeated 200 times, on top of the table.
    one = reviews.orderBy("id").limit(1)
    copies = one.select("*", F.explode(F.sequence(F.lit(1), F.lit(200))).alias("_n")).drop("_n")
    many = reviews.unionByName(copies)
    joined = spark_rows(score_reviews(many, lexicon, max_inline_words=0))
    inline = spark_rows(score_reviews(many, lexicon))
    assert rows_equal(joined[1], inline[1]) is None


def test_scores_do_not_depend_on_ids(spark):
    """Rows without an id stay, and rows that share one keep their own label,
    whatever the size of the lexicon."""
    reviews = spark.createDataFrame([(None, "good"), (1, "good"), (1, "bad bad"), (2, None)],
                                    "id BIGINT, comments STRING")
    lexicon = spark.createDataFrame([("good", 1), ("bad", -1)], "word STRING, weight INT")
    for inline in (10, 0):
        got = [tuple(r) for r in score_reviews(reviews, lexicon, max_inline_words=inline).collect()]
        assert sorted(got, key=str) == sorted(
            [(None, "good", "positive"), (1, "good", "positive"), (1, "bad bad", "negative"),
             (2, None, None)], key=str)


def test_salted_join_keeps_every_fact_once(spark):
    facts = spark.range(6000).select((F.col("id") % 7 % 3).alias("k"), F.col("id").alias("v"))
    per_key = spark.range(2).select(F.col("id").alias("k"), F.col("id").alias("label"))
    for how, rows in (("inner", facts.where("k < 2").count()), ("left", 6000)):
        joined = salted_join(facts, per_key, "k", F.col("v"), how)
        assert joined.count() == joined.select("v").distinct().count() == rows
        assert joined.where("label != k").count() == 0


def test_salted_join_does_not_broadcast_the_copies_of_a_long_table(spark):
    """The table itself is below the limit for broadcasts, its copies are not."""
    facts = spark.range(10**8).select((F.col("id") % 7).alias("k"), F.col("id").alias("v"))
    per_key = spark.range(10**6).select(F.col("id").alias("k"))
    for how in ("inner", "left"):
        joined = salted_join(facts, per_key, "k", F.col("v"), how)
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
