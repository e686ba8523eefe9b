"""Judging web addresses: explicit host and path rules, then a block list of
hosts kept as a cascade of Bloom filters.

The first filter encodes the listed hosts.  The second encodes the corpus's
other hosts that the first one accepts by mistake, the third the listed hosts
that the second one accepts, and so on, until no mistake is left.  For every
host of the corpus the cascade is exact, so pages are judged by a few hashes
each, without joining the list to them.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentalytics.llm.components import checkpoint
from rentalytics.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """A rule for a host with all its subdomains, below a path."""

    host: str
    path: str
    verdict: str


RULES = (Rule("com", "/", "allow"), Rule("example.com", "/en/", "block"),
         Rule("www.example.com", "/en/", "allow"), Rule("net", "/es/", "block"),
         Rule("net", "/fr/", "block"))

#: Parts of a host name, split at dots and hyphens, that put a host on the
#: block list.
UNWANTED = ("ads", "adult", "bets", "casino", "pills", "porn", "spam")

HASHES = 4
BITS_PER_KEY = 8
#: A list whose filters would need more bits than this is joined instead.
MAX_FILTER_BITS = 2**28


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end,
    with A-Z in lower case; empty without ``://`` or for a missing url."""
    raw = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(raw, upper, upper.lower()), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """The longest rule that fits, as struct(rule, verdict), else NULL."""
    def fitted(r: Rule) -> Column:
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        return F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"),
                                     F.lit(r.verdict).alias("verdict")))

    return F.coalesce(*map(fitted, sorted(rules, key=lambda r: -len(r.host + r.path))))


@dataclass(frozen=True)
class Filter:
    """A Bloom filter: ``words`` of 64 bits each."""

    words: list[int]
    level: int

    def may_have(self, key: Column) -> Column:
        table = F.split(F.lit(",".join(map(str, self.words))), ",").cast("array<bigint>")
        found = F.lit(True)
        for bit in _bits(key, self.level, 64 * len(self.words)):
            word = F.get(table, F.shiftright(bit, 6).cast("int"))
            found = found & (word.bitwiseAND(_mask(bit)) != 0)
        return found


def _bits(key: Column, level: int, n_bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(level), F.lit(i)), F.lit(n_bits)) for i in range(HASHES)]


def _mask(bit: Column) -> Column:
    """The word with only this bit set."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 64).cast("int"))


def build_filter(keys: DataFrame, n_keys: int, level: int) -> Filter:
    """The filter over the column ``key``.  Executors build its words; their
    number follows from ``n_keys`` alone."""
    n_words = max(1, math.ceil(n_keys * BITS_PER_KEY / 64))
    words = [0] * n_words
    rows = (keys.select(F.explode(F.array(*_bits(F.col("key"), level, 64 * n_words))).alias("bit"))
            .groupBy(F.shiftright("bit", 6).alias("word"))
            .agg(F.bit_or(_mask(F.col("bit"))).alias("bits")))
    for row in rows.toLocalIterator():
        words[row.word] = row.bits
    return Filter(words, level)


def build_cascade(universe: DataFrame, max_filter_bits: int = MAX_FILTER_BITS) -> list[Filter] | None:
    """The cascade for ``universe``: distinct keys (key, listed).  None when
    its filters would exceed ``max_filter_bits``."""
    cascade: list[Filter] = []
    size = 0
    inside, outside = universe.where("listed"), universe.where("NOT listed")
    while (n := inside.count()) > 0:
        size += n * BITS_PER_KEY
        if size > max_filter_bits:
            return None
        cascade.append(build_filter(inside, n, len(cascade)))
        inside, outside = outside.where(cascade[-1].may_have(F.col("key"))), inside
    return cascade


def in_cascade(key: Column, cascade: list[Filter]) -> Column:
    """Whether a key of the universe is listed: the first filter that rejects
    it tells, listed if that is the second, fourth and so on."""
    listed = F.lit(len(cascade) % 2 == 1)
    for level in reversed(range(len(cascade))):
        listed = F.when(~cascade[level].may_have(key), level % 2 == 1).otherwise(listed)
    return listed


def listed_hosts(hosts: DataFrame, unwanted: tuple[str, ...] = UNWANTED) -> DataFrame:
    """Distinct hosts (key) with ``listed``: whether a part of the name is
    unwanted."""
    return hosts.select("key").distinct().withColumn(
        "listed", F.arrays_overlap(F.split("key", r"[.-]"), F.array(*map(F.lit, unwanted))))


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES,
               unwanted: tuple[str, ...] = UNWANTED) -> DataFrame:
    """Judge every page's ``url``: page_id, host, path, rule, verdict.

    The longest fitting rule decides; without one, a page is blocked when its
    host is on the block list.  One row for every input row; a missing or
    malformed url has an empty host and path and is allowed."""
    judged = (pages.select("page_id", host(F.col("url")).alias("host"),
                           path(F.col("url")).alias("path"))
              .withColumn("fit", matching_rule(F.col("host"), F.col("path"), rules)))
    universe = checkpoint(listed_hosts(judged.select(F.col("host").alias("key")), unwanted))
    cascade = build_cascade(universe)
    if cascade is None:
        blocked = universe.where("listed").select(F.col("key").alias("host"), F.lit(True).alias("on_list"))
        judged = judged.join(blocked, "host", "left")
    else:
        judged = judged.withColumn("on_list", in_cascade(F.col("host"), cascade))
    return judged.select("page_id", "host", "path", F.col("fit.rule").alias("rule"),
                         F.coalesce("fit.verdict", F.when(F.col("on_list"), "block")
                                    .otherwise("allow")).alias("verdict"))


def filter_urls(spark: SparkSession, root_dir: str) -> DataFrame:
    """``judge_urls`` over the ``pages`` table."""
    return judge_urls(read_table(spark, root_dir, "pages"))
