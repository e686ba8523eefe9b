"""Lexicon sentiment of review comments.

The lexicon is a (word, weight) table.  A lexicon of bounded size is turned
into one map literal and every comment is scored by a projection: no shuffle,
no Python worker.  Beyond ``MAX_INLINE_WORDS`` the lexicon is not brought to
the driver; comments are then exploded into tokens and joined to the lexicon
table (Spark broadcasts it only when its measured size allows), and the
signed weights of the matching tokens are summed per distinct text and joined
back to the reviews.  Both ways give every row the same score.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentalytics.functions.sentiment import label_from_score, token_pairs, token_score, tokens
from rentalytics.operators.layout import salted_join
from rentalytics.operators.reviews import review_month

# Largest lexicon scored through an inline map literal.  A map lookup scans
# the keys; from about this size on, a join is as fast.
MAX_INLINE_WORDS = 500


def lexicon_map(lexicon: DataFrame, max_words: int = MAX_INLINE_WORDS) -> Column | None:
    """``map<string,int>`` literal of the lexicon, or None when it has more
    than ``max_words`` rows.  Only a lexicon whose size is checked here is
    collected."""
    small = lexicon.select("word", "weight").limit(max_words + 1).collect()
    if len(small) > max_words:
        return None
    words = [r["word"] for r in small]
    weights = [int(r["weight"]) for r in small]
    return F.map_from_arrays(F.lit(words).cast("array<string>"),
                             F.lit(weights).cast("array<int>"))


def _scored_by_join(reviews: DataFrame, lexicon: DataFrame, text_col: str) -> DataFrame:
    # A digest of the text is the key, so ids play no part, and each distinct
    # text is scored once.  One text may be repeated very often, so its rows
    # are dealt out by their other columns.
    keyed = reviews.withColumn("_text", F.sha2(F.col(text_col), 256))
    words = (keyed.groupBy("_text").agg(F.any_value(text_col).alias("_comment"))
             .select("_text", F.explode(token_pairs("_comment")).alias("t"))
             .select("_text", F.col("t.word").alias("word"), F.col("t.negated").alias("negated")))
    signed = F.when(F.col("negated"), -F.col("weight")).otherwise(F.col("weight")).cast("bigint")
    scores = (words.join(lexicon.select("word", "weight"), "word")
              .groupBy("_text").agg(F.sum(signed).alias("_score")))
    return (salted_join(keyed, scores, "_text", F.struct(*reviews.columns), "left")
            .withColumn("_score", F.when(F.col(text_col).isNotNull(), F.coalesce("_score", F.lit(0)))))


def score_reviews(reviews: DataFrame, lexicon: DataFrame, text_col: str = "comments",
                  max_inline_words: int = MAX_INLINE_WORDS, weights: Column | None = None,
                  partitions: int | None = None) -> DataFrame:
    """``reviews`` with a ``sentiment`` column: ``positive``, ``neutral`` or
    ``negative`` by the sign of the lexicon score; NULL text gives NULL.

    Tokens, score and label are separate projections so that each comment is
    tokenized and scored once.  ``weights``, when given, is the lexicon's
    ``lexicon_map`` built once by the caller (a stream scoring many
    micro-batches).  ``partitions`` deals the rows out first, for a table in
    fewer files than there are cores."""
    if weights is None:
        weights = lexicon_map(lexicon, max_inline_words)
    cols = reviews.columns
    if partitions:
        reviews = reviews.repartition(partitions)
    if weights is None:
        scored = _scored_by_join(reviews, lexicon, text_col)
    else:
        scored = (reviews.withColumn("_tokens", tokens(text_col))
                  .withColumn("_score", token_score("_tokens", weights)))
    return scored.select(*cols, label_from_score("_score").alias("sentiment"))


def review_sentiment(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Every review row, columns unchanged, plus its ``sentiment``.  The
    whole table is scored."""
    return score_reviews(reviews, lexicon)


def sentiment_by_property_type(reviews: DataFrame, listings: DataFrame,
                               lexicon: DataFrame) -> DataFrame:
    """Positive, neutral and negative review rows of known listings per
    property type; reviews without a label are left out, and a type appears
    only when one of its reviews has a label.  Labels are counted per listing
    first, so the join sees one row per listing.  Unlabelled rows are dropped
    by the counts themselves, not by a filter, which Catalyst would push
    below the scoring projection and so score every comment twice."""
    label = F.col("sentiment")
    per_listing = (score_reviews(reviews, lexicon).groupBy("listing_id")
                   .agg(F.count_if(label == "positive").alias("p"),
                        F.count_if(label == "neutral").alias("z"),
                        F.count_if(label == "negative").alias("n")))
    types = listings.select(F.col("id").alias("listing_id"), "property_type")
    return (per_listing.join(types, "listing_id", "inner").groupBy("property_type")
            .agg(F.sum("p").alias("positive"), F.sum("z").alias("neutral"),
                 F.sum("n").alias("negative"))
            .where(F.col("positive") + F.col("neutral") + F.col("negative") > 0))


def monthly_sentiment(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Review rows per (month number, sentiment); a date that does not parse
    has a NULL month and a NULL comment a NULL sentiment, each its own
    group."""
    return (score_reviews(reviews, lexicon)
            .groupBy(review_month("date").alias("month"), "sentiment")
            .agg(F.count(F.lit(1)).alias("reviews")))


def top_complaints(reviews: DataFrame, listings: DataFrame, lexicon: DataFrame,
                   places: int = 3) -> DataFrame:
    """The negative words that most reviews of each property type mention:
    property_type, place (equal counts in alphabetical order), complaint,
    reviews and review_share, of all the type's reviews.

    A word right after a negator is no complaint.  Copies of a review count
    once, and so does a word within a review.  Reviews are counted per listing
    and word before the join with the listings."""
    negative = lexicon.where(F.col("weight") < 0).select("word")
    plain = F.transform(F.filter(token_pairs("comments"), lambda t: ~t["negated"]), lambda t: t["word"])
    small = [r.word for r in negative.limit(MAX_INLINE_WORDS + 1).collect()]
    if len(small) <= MAX_INLINE_WORDS:  # fewer words to carry on
        plain = F.array_intersect(plain, F.lit(small).cast("array<string>"))
    # NULL stands for the review itself, so that all are counted as well.
    words = F.concat(F.array(F.lit(None).cast("string")), F.coalesce(plain, F.array().cast("array<string>")))
    counts = (reviews.select("id", "listing_id", F.explode(words).alias("word")).distinct()
              .groupBy("listing_id", "word").agg(F.count("*").alias("n"))
              .join(listings.select(F.col("id").alias("listing_id"), "property_type"), "listing_id")
              .groupBy("property_type", "word").agg(F.sum("n").alias("reviews")))
    every = counts.where(F.col("word").isNull()).select(F.col("property_type").alias("_type"),
                                                        F.col("reviews").alias("_all"))
    ranked = Window.partitionBy("property_type").orderBy(F.desc("reviews"), "complaint")
    return (counts.join(negative, "word").withColumnRenamed("word", "complaint")
            .withColumn("place", F.row_number().over(ranked)).where(F.col("place") <= places)
            .join(every, F.col("property_type").eqNullSafe(F.col("_type")))
            .select("property_type", "place", "complaint", "reviews",
                    (F.col("reviews") / F.col("_all")).alias("review_share")))
