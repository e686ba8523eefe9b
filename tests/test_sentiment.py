"""Sentiment scoring: token rules, and the two lexicon strategies agree."""

from __future__ import annotations

import os

from rentalytics.operators.sentiment import score_reviews
from tests.compare import rows_equal, spark_rows

LEXICON = [("good", 2), ("great", 3), ("clean", 1), ("bad", -2), ("dirty", -2),
           ("terrible", -3)]

# Invented comments covering case, punctuation, negators and non-Latin text.
COMMENTS = [
    (1, "great stay"), (2, 'GOOD and "clean"!'), (3, "terrible, dirty room"), (4, "not good"),
    (5, "we arrived on Monday"), (6, "good view but bad bed"), (7, None), (8, ""), (9, "   "),
    (10, "not, good"), (11, "never bad"), (12, "no no good"), (13, "notgood good"),
    (14, "Très GOOD café 😀 clean\r\nbad<br/>bad"), (15, "nothing good"),
    (16, "日本語 good"), (17, "not"),
]
WANT = {1: "positive", 2: "positive", 3: "negative", 4: "negative", 5: "neutral",
        6: "neutral", 7: None, 8: "neutral", 9: "neutral", 10: "negative", 11: "positive",
        12: "negative", 13: "positive", 14: "negative", 15: "positive", 16: "positive",
        17: "neutral"}


def test_token_rules(spark):
    reviews = spark.createDataFrame(COMMENTS, "id BIGINT, comments STRING")
    lexicon = spark.createDataFrame(LEXICON, "word STRING, weight INT")
    for inline in (10, 0):
        got = {r.id: r.sentiment for r in
               score_reviews(reviews, lexicon, max_inline_words=inline).collect()}
        assert got == WANT, inline


def test_join_strategy_matches_inline_strategy(spark, sf001):
    reviews = spark.read.parquet(os.path.join(sf001, "reviews.parquet"))
    lexicon = spark.read.parquet(os.path.join(sf001, "sentiment_lexicon.parquet"))
    inline = spark_rows(score_reviews(reviews, lexicon))
    joined = spark_rows(score_reviews(reviews, lexicon, max_inline_words=0))
    assert inline[0] == joined[0]
    assert rows_equal(joined[1], inline[1]) is None


def test_empty_lexicon_labels_everything_neutral(spark):
    reviews = spark.createDataFrame(COMMENTS, "id BIGINT, comments STRING")
    lexicon = spark.createDataFrame([], "word STRING, weight INT")
    for inline in (10, 0):
        got = {r.id: r.sentiment for r in
               score_reviews(reviews, lexicon, max_inline_words=inline).collect()}
        assert got == {i: (None if c is None else "neutral") for i, c in COMMENTS}, inline
