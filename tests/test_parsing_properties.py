"""The price and date parsers against plain Python definitions, over random
text built from the characters scraped values contain."""

from __future__ import annotations

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from rentalytics.functions.parsing import digits_to_int, strict_iso_date
from rentalytics.functions.sentiment import label_from_score, lexicon_score

INT_MAX = 2**31 - 1


def _price(text):
    if text is None:
        return None
    digits = "".join(ch for ch in text if "0" <= ch <= "9")
    if not digits or int(digits) > INT_MAX:
        return None
    return int(digits)


def _date(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def _random_price(rng):
    alphabet = "0123456789$,.- ٣x"
    if rng.random() < 0.05:
        return None
    return "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 14)))


def _random_date(rng):
    if rng.random() < 0.05:
        return None
    y, m, d = rng.randint(1000, 9999), rng.randint(0, 13), rng.randint(0, 32)
    forms = [f"{y:04d}-{m:02d}-{d:02d}", f"{y}-{m}-{d}", f"{y:04d}/{m:02d}/{d:02d}",
             f"{d:02d}-{m:02d}-{y:04d}", f" {y:04d}-{m:02d}-{d:02d}", f"{y:04d}-{m:02d}-{d:02d}\n"]
    return rng.choice(forms)


def test_parsers_match_python(spark):
    rng = random.Random(7)
    rows = [(_random_price(rng), _random_date(rng)) for _ in range(3000)]
    df = spark.createDataFrame(rows, "p STRING, d STRING")
    got = df.select("p", "d", digits_to_int("p").alias("pi"), strict_iso_date("d").alias("dd"))
    for r in got.collect():
        assert r.pi == _price(r.p), r.p
        assert r.dd == _date(r.d), r.d


WEIGHTS = {"good": 2, "bad": -2, "great": 3}


def _label(text):
    if text is None:
        return None
    toks = re.findall("[a-z]+", text.lower())
    score = sum(WEIGHTS.get(t, 0) * (-1 if i > 0 and toks[i - 1] in ("not", "no", "never") else 1)
                for i, t in enumerate(toks))
    return "positive" if score > 0 else "negative" if score < 0 else "neutral"


def test_sentiment_matches_python(spark):
    rng = random.Random(11)
    words = ["good", "bad", "great", "not", "no", "never", "GOOD", "Not", "ok", "é", "!", ",",
             "\n", "nice", "notgood"]
    rows = [(None if rng.random() < 0.03 else
             "".join(rng.choice(words) + rng.choice([" ", "", "  ", ".", "\t"])
                     for _ in range(rng.randint(0, 12))),) for _ in range(2000)]
    df = spark.createDataFrame(rows, "c STRING")
    weights = F.create_map(*[F.lit(x) for kv in WEIGHTS.items() for x in kv])
    for r in df.select("c", label_from_score(lexicon_score("c", weights)).alias("s")).collect():
        assert r.s == _label(r.c), r.c
