"""Lexicon sentiment as native column expressions.

A comment is lower-cased (Unicode), split into tokens that are maximal runs of
ASCII letters ``a``-``z``, and every token weighs its lexicon weight (0 when
absent).  A weight is negated when the directly preceding token is a negator.
The sign of the integer sum gives the label.  Integer weights keep "exactly
zero" stable, and everything runs inside the JVM: no Python worker is involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Words that flip the weight of the token right after them.
NEGATORS = ("not", "no", "never")

TOKEN_PATTERN = "[a-z]+"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text: ColumnOrName) -> Column:
    """Array of lower-case ASCII-letter runs of the text; NULL for NULL."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(TOKEN_PATTERN), 0)


def _negated(previous: Column) -> Column:
    return F.coalesce(previous.isin(*NEGATORS), F.lit(False))


def _previous_tokens(toks: Column) -> Column:
    # The token before each token: an empty string first, then the tokens
    # themselves; zip_with pairs element i of both arrays.
    return F.concat(F.array(F.lit("")), toks)


def token_score(toks: ColumnOrName, weights: Column) -> Column:
    """Sum of signed weights of a token array, as BIGINT; NULL for NULL.

    ``weights`` is a ``map<string,int>`` column, normally a literal built from
    a small lexicon (see ``rentalytics.operators.sentiment``).  Each token is
    looked up once, paired with its predecessor by ``zip_with``."""
    arr = _col(toks)
    signed = F.zip_with(
        arr, _previous_tokens(arr),
        lambda t, prev: F.coalesce(F.try_element_at(weights, t), F.lit(0)).cast("bigint")
        * F.when(_negated(prev), F.lit(-1)).otherwise(F.lit(1)))
    return F.aggregate(signed, F.lit(0).cast("bigint"), lambda acc, x: acc + x)


def lexicon_score(text: ColumnOrName, weights: Column) -> Column:
    """Lexicon score of a text column (see ``token_score``)."""
    return token_score(tokens(text), weights)


def label_from_score(score: ColumnOrName) -> Column:
    """``positive`` above zero, ``negative`` below, ``neutral`` at zero; NULL
    stays NULL."""
    s = _col(score)
    return (F.when(s > 0, F.lit("positive"))
            .when(s < 0, F.lit("negative"))
            .when(s == 0, F.lit("neutral")))


def token_pairs(text: ColumnOrName) -> Column:
    """Array of ``struct(word, negated)`` for every token of the text; used to
    score against a lexicon too large to inline, by joining exploded tokens."""
    toks = tokens(text)
    pairs = F.zip_with(toks, _previous_tokens(toks),
                       lambda t, prev: F.struct(t.alias("word"), _negated(prev).alias("negated")))
    return F.filter(pairs, lambda p: p["word"].isNotNull())
