"""Finding secrets in texts: fixed patterns and a character model.

The patterns catch assignments to names like ``password``, access keys and
long hexadecimal strings.  For everything else, two character Markov models,
one of random strings and one of ordinary identifiers, are compared on every
long run of identifier characters: a run is reported when the log-likelihood
ratio says that it is random.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentalytics.llm.batches import unused_name
from rentalytics.sources.tables import read_table

ASSIGNMENT = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
              r"([A-Za-z0-9+/_.=-]+)")
ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{32,}"
KINDS = ("assign", "access", "hex", "random")

#: Runs that the character models judge; the least ratio (in nats) of a secret,
#: and of each of its characters on average; and how many different characters
#: it has at least, unlike rules and other repetitions.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
MIN_LOG_RATIO = 12.0
MIN_MEAN_RATIO = 0.6
MIN_DIFFERENT = 8

#: Labelled strings of each class that the models are fitted on, at most.
SAMPLES = 20_000
#: Documents that ordinary identifiers are taken from, about.
SAMPLE_DOCUMENTS = 300

SPANS = "array<struct<start:int,kind:int,end:int>>"


def _spans(text: Column, pattern: str, kind: str, keep=None) -> Column:
    """Spans of the leftmost non-overlapping matches of ``pattern``, in code
    points, end exclusive.  ``keep`` gets a match's text and position and says
    whether it counts.  The texts between the matches give the positions."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))

    def add(state, i):
        begin = state["at"] + F.length(F.get(gaps, i))
        end = begin + F.length(F.get(found, i))
        span = F.struct(begin.alias("start"), F.lit(KINDS.index(kind)).alias("kind"),
                        end.alias("end"))
        new = F.concat(state["spans"], F.array(span))
        if keep is not None:
            new = F.when(keep(F.get(found, i), i), new).otherwise(state["spans"])
        return F.struct(end.alias("at"), new.alias("spans"))

    folded = F.aggregate(F.sequence(F.lit(0), F.size(found) - 1), start, add)["spans"]
    return F.when(F.size(found) > 0, folded).otherwise(F.array().cast(SPANS))


def pattern_spans(text: Column) -> Column:
    """Spans of the fixed patterns, unsorted.  Of an assignment, the value
    needs eight characters; shorter ones are passed over whole."""
    values = F.regexp_extract_all(text, F.lit(ASSIGNMENT), F.lit(2))
    return F.concat(_spans(text, ASSIGNMENT, "assign",
                           lambda _, i: F.length(F.get(values, i)) >= 8),
                    _spans(text, ACCESS_KEY, "access"), _spans(text, HEX, "hex"))


def labelled_strings(docs: DataFrame, samples: int = SAMPLES,
                     sample_documents: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """Strings to fit the models on: string, random (boolean).

    Random strings are digests of a counter in four alphabets.  Ordinary
    identifiers are words of a bounded sample of documents, joined as in names,
    paths and constants, in lower case, capitals and as they stand; strings
    that a fixed pattern matches are left out.
    """
    digest = F.sha2(F.col("id").cast("string"), 256)
    packed = F.base64(F.unhex(digest))
    random = (docs.sparkSession.range(samples // 4)
              .select(F.explode(F.array(digest, packed, F.upper(F.regexp_replace(packed, "[+/=]", "")),
                                        F.translate(packed, "+/=", "-_"))).alias("string"))
              .withColumn("random", F.lit(True)))
    share = min(1.0, sample_documents / max(1, docs.count()))
    joined = F.transform("w", lambda w, i: F.concat(
        w, F.get(F.array(*map(F.lit, ["", "_", "-", "/"])), i % 4), F.coalesce(F.get("w", i + 1), F.lit(""))))
    words = (docs.select("text").sample(fraction=share, seed=0)
             .select(F.regexp_extract_all("text", F.lit("[A-Za-z0-9]{2,}"), F.lit(0)).alias("w"))
             .select(F.explode(joined).alias("string"))
             .select(F.explode(F.array("string", F.upper("string"), F.lower("string"), F.initcap("string")))
                     .alias("string"))
             .where(~F.col("string").rlike(f"{HEX}|{ACCESS_KEY}|[0-9a-f]{{20,}}"))
             # Some from everywhere, not the first ones.
             .orderBy(F.xxhash64("string")).limit(samples).withColumn("random", F.lit(False)))
    return random.union(words)


def fit_ratios(samples: DataFrame, smoothing: float = 0.5) -> list[float]:
    """Log-likelihood ratio of every pair of adjacent characters, random
    against ordinary, from labelled strings (string, random).  Entry
    ``128 * first + second`` belongs to that pair of ASCII codes.  The two
    models' counts are at most 2 * 128 * 128 rows."""
    chars = F.transform(F.split("string", ""), F.ascii)
    pairs = (samples.where(F.length("string") > 1)
             .select("random", chars.alias("c"))
             .select("random", F.explode(F.zip_with(
                 F.slice("c", F.lit(1), F.size("c") - 1), F.slice("c", F.lit(2), F.size("c") - 1),
                 lambda a, b: a * 128 + b)).alias("pair"))
             .where(F.col("pair").between(0, 128 * 128 - 1))
             .groupBy("random", "pair").count())
    counts = {True: [smoothing] * 128**2, False: [smoothing] * 128**2}
    for row in pairs.collect():
        counts[row.random][row.pair] += row["count"]
    ratios = [0.0] * 128**2
    for first in range(128):
        rows = {k: c[128 * first:128 * first + 128] for k, c in counts.items()}
        totals = {k: sum(r) for k, r in rows.items()}
        for second in range(128):
            ratios[128 * first + second] = (math.log(rows[True][second] / totals[True])
                                            - math.log(rows[False][second] / totals[False]))
    return ratios


def log_ratio(string: Column, ratios: list[float]) -> Column:
    """Log-likelihood ratio of a string of ASCII characters, in nats: above 0
    it is likelier random than an ordinary identifier."""
    table = F.split(F.lit(",".join(f"{x:.4g}" for x in ratios)), ",").cast("array<double>")
    chars = F.transform(F.split(string, ""), F.ascii)
    first = F.struct(F.lit(-1).alias("c"), F.lit(0.0).alias("sum"))
    return F.aggregate(chars, first, lambda s, c: F.struct(
        c.alias("c"),
        (s["sum"] + F.when(s["c"] < 0, 0.0).otherwise(
            F.coalesce(F.get(table, s["c"] * 128 + c), F.lit(0.0)))).alias("sum")))["sum"]


def is_random(string: Column, ratios: list[float], min_log_ratio: float = MIN_LOG_RATIO) -> Column:
    """Whether a string of ASCII characters looks random; numbers do not."""
    ratio = log_ratio(string, ratios)
    return (string.rlike("[A-Za-z]") & (F.size(F.array_distinct(F.split(string, ""))) >= MIN_DIFFERENT)
            & (ratio >= F.greatest(F.lit(min_log_ratio), MIN_MEAN_RATIO * F.length(string))))


def find_secrets(docs: DataFrame, ratios: list[float] | None = None,
                 min_log_ratio: float = MIN_LOG_RATIO, column: str = "secret_spans") -> DataFrame:
    """The documents with their secrets in a new ``column``: an array of
    (start, kind, end) by start, then kind, where kind is an index of
    ``KINDS``.  Spans of the model that touch a pattern's span are left out.
    All other columns and all rows stay.  The model is fitted on the documents
    unless ``ratios`` gives one."""
    if ratios is None:
        ratios = fit_ratios(labelled_strings(docs))
    text = F.coalesce("text", F.lit(""))
    return (docs.withColumn(column, pattern_spans(text))
            .withColumn(column, F.array_sort(F.concat(column, F.filter(
                _spans(text, CANDIDATE, "random", lambda s, _: is_random(s, ratios, min_log_ratio)),
                lambda new: ~F.exists(column, lambda old: (old["start"] < new["end"])
                                      & (new["start"] < old["end"])))))))


def redact(docs: DataFrame, mark: str = "[SECRET]", ratios: list[float] | None = None) -> DataFrame:
    """The documents with every secret replaced by ``mark``; secrets that
    overlap are replaced by one.  Rows, columns and missing texts stay."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    spans = unused_name(docs, "secret_spans")

    def cut(state, span):
        fresh = span["start"] >= state["at"]
        before = F.substring("text", state["at"] + 1, span["start"] - state["at"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(fresh, F.concat(state["text"], before, F.lit(mark)))
                        .otherwise(state["text"]).alias("text"))

    kept = F.aggregate(spans, start, cut)
    return (find_secrets(docs, ratios, column=spans)
            .withColumn("text", F.when(F.size(spans) > 0, F.concat(
                kept["text"], F.substring("text", kept["at"] + 1, F.length("text"))))
                .otherwise(F.col("text")))
            .drop(spans))


def _listed(spans: Column) -> Column:
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: how many secrets each pattern found, the digest of the
    patterns' spans (``kind:start:end`` joined by commas) and all spans."""
    spans = F.col("secret_spans")
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("long")
    return find_secrets(docs.select("doc_id", "text")).select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(_listed(F.filter(spans, lambda s: s["kind"] < KINDS.index("random"))), 256)
        .alias("base_sha256"),
        _listed(spans).alias("spans"), count("random").alias("n_random"))


def scan_secrets(spark: SparkSession, root_dir: str) -> DataFrame:
    """``secret_report`` over the ``documents`` table."""
    return secret_report(read_table(spark, root_dir, "documents"))
