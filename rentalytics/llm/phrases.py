"""Mining the phrases of a corpus: words that stand together far more often
than their parts do elsewhere.

All occurrences are counted, in three passes over the texts.  A phrase is only
as frequent as its rarest part, so words are counted first, then pairs of
frequent words, then phrases of three and four words whose pairs are all
frequent.  Tasks count phrases as packed word numbers in counting quotient
filters, and only these filters are shuffled.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from functools import cached_property
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentalytics.llm.components import checkpoint
from rentalytics.llm.quotient_filters import CountingFilter, Layout, merge, read_shard
from rentalytics.sources.tables import read_table

MIN_COUNT = 30
LONGEST = 4
TOP = 2000
#: A phrase goes if a longer one that has it makes up so much of it, in percent.
CONTAINED = 80
SCALE = 2_000_000

#: Frequent words and frequent pairs that executors get, at most.  With more
#: words, phrases are counted as text; with more pairs, without regard to them.
SHARED_WORDS = 2_000_000
SHARED_PAIRS = 8_000_000
#: Different phrases, as text, that a task counts before it passes them on.
COUNTED_TEXTS = 500_000
#: Twice the number of texts whose phrases are counted at once.
TEXTS_AT_ONCE = 1000
#: Words of the corpus for each shard of the filters.
SHARD_WORDS = 4_000_000

UNKNOWN_LANGUAGE = "und"
#: Lower case for A-Z, and one sign for all that ends a piece of text.
STOP = b"."
PLAIN = bytes(c + 32 if 65 <= c <= 90 else ord(STOP) if c in b".,;:!?\n\x0b\x0c\r" else c for c in range(256))


def tokens(text: str) -> list[bytes]:
    """The words of a text in lower case, and STOP between its pieces."""
    return text.encode().translate(PLAIN).replace(STOP, b" . ").split()


def count_texts(docs: DataFrame, sizes: tuple[int, ...]) -> DataFrame:
    """Occurrences of all phrases of the given ``sizes`` as text: lang, phrase,
    a.  The number of all words stands under the empty phrase."""
    def count(batches):
        counts: dict[str, Counter[bytes]] = defaultdict(Counter)

        def rows():
            flat = [(lang, phrase.decode(), n) for lang, own in counts.items() for phrase, n in own.items()]
            counts.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(
                    zip(*flat) if flat else ((), (), ()), (pa.string(), pa.string(), pa.int64()))],
                ["lang", "phrase", "a"])

        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                own, words = counts[lang], tokens(text.as_py() or "")
                if sizes == (1,):
                    own.update(words)
                    stops = own.pop(STOP, 0)
                    own[b""] += len(words) - stops
                else:
                    for size in sizes:
                        found = zip(*(words[i:] for i in range(size)))
                        own.update(b" ".join(phrase) for phrase in found if STOP not in phrase)
                if sum(map(len, counts.values())) > COUNTED_TEXTS:
                    yield rows()
        yield rows()

    return (docs.mapInArrow(count, "lang string, phrase string, a long")
            .groupBy("lang", "phrase").agg(F.sum("a").alias("a")))


class Vocabulary:
    """Numbers from 1 for the frequent words of each language.

    The words stay in Arrow columns, which is all that is sent to executors;
    only there are they looked up by text."""

    def __init__(self, words: pa.Table):
        words = words.combine_chunks()
        self.langs = words.column("lang").dictionary_encode().combine_chunks()
        self.words = words.column("phrase").cast(pa.large_string()).combine_chunks()
        self.bits = max(1, len(words).bit_length())

    @cached_property
    def numbers(self) -> dict[str, dict[bytes, int]]:
        """The number of each word, by language."""
        found: dict[str, dict[bytes, int]] = defaultdict(dict)
        for number, (lang, word) in enumerate(zip(self.langs, self.words), 1):
            found[lang.as_py()][word.as_py().encode()] = number
        return found

    def encode(self, lang: str, text: str) -> np.ndarray:
        """The numbers of a text's words; 0 stands for others and for stops."""
        words = tokens(text)
        return np.fromiter(map(self.numbers.get(lang, {}).get, words, repeat(0)), np.uint64, len(words))

    def phrases(self, numbers: list[np.ndarray]) -> tuple[pa.Array, pa.Array]:
        """The languages and the texts of phrases, given the numbers of their
        first words, their second words and so on; 0 stands for no word."""
        at = [pa.array(n.astype(np.int64) - 1, mask=n == 0) for n in numbers]
        texts = pc.binary_join_element_wise(*(self.words.take(a) for a in at), pa.scalar(" ", pa.large_string()),
                                            null_handling="skip")
        return self.langs.take(at[0]).cast(pa.string()), texts.cast(pa.string())


def _pairs(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    both = (numbers[:-1] > 0) & (numbers[1:] > 0)
    return numbers[:-1][both], numbers[1:][both]


def _longer(numbers: np.ndarray, bits: int, frequent: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Phrases of three and four words, packed in two halves."""
    packed = (numbers[:-1] << np.uint64(bits)) | numbers[1:]
    good = (numbers[:-1] > 0) & (numbers[1:] > 0)
    if frequent is not None:
        at = np.minimum(np.searchsorted(frequent, packed), max(0, len(frequent) - 1))
        good &= frequent[at] == packed if len(frequent) else False
    three = np.flatnonzero(good[:-1] & good[1:])
    four = three[:-1][np.diff(three) == 1]
    return (np.concatenate([packed[three], packed[four]]),
            np.concatenate([numbers[three + 2] << np.uint64(bits), packed[four + 2]]))


def count_packed(docs: DataFrame, vocabulary, shards: int, min_count: int, pairs=None,
                 longer: bool = False) -> DataFrame:
    """Phrases of frequent words that occur ``min_count`` times or more: lang,
    phrase, a, and ``packed``, the numbers of their first two words.  Counts two
    words, or with ``longer`` three and four.  ``vocabulary`` and ``pairs``, the packed
    frequent pairs, are broadcasts."""
    bits = vocabulary.value.bits
    half = 2 * bits if longer else bits
    layout = Layout(max(half, shards), shards)

    def count(batches):
        words, counts = vocabulary.value, CountingFilter(layout)
        frequent = pairs.value if pairs is not None else None
        texts: list[np.ndarray] = []

        def add():
            if texts:
                numbers = np.concatenate(texts)
                counts.add(*(_longer(numbers, bits, frequent) if longer else _pairs(numbers)))
                texts.clear()

        def rows():
            columns = list(zip(*counts.shards())) or [()] * 4
            kinds = (pa.int64(), pa.binary(), pa.binary(), pa.binary())
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                              ["shard", "runs", "remainders", "counts"])

        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                texts += [words.encode(lang, text.as_py() or ""), np.zeros(1, np.uint64)]
                if len(texts) >= TEXTS_AT_ONCE:
                    add()
                    if counts.full():
                        yield rows()
        add()
        yield rows()

    def combine(shard: pa.Table) -> pa.Table:
        words = vocabulary.value
        quotients, remainders, counts = merge([
            read_shard(layout, *(column.as_py() for column in row)) for row in zip(*shard.columns)])
        often = counts >= min_count
        left, right = layout.join(quotients[often], remainders[often])
        low = np.uint64((1 << bits) - 1)
        numbers = [left >> np.uint64(bits), left & low, right >> np.uint64(bits), right & low] if longer else [left, right]
        langs, texts = words.phrases(numbers)
        packed = (left << np.uint64(bits)) | right if not longer else left
        return pa.table({"lang": langs, "phrase": texts,
                         "a": pa.array(counts[often], pa.int64()), "packed": pa.array(packed.view(np.int64), pa.int64())})

    filters = docs.mapInArrow(count, "shard long, runs binary, remainders binary, counts binary")
    return filters.groupBy("shard").applyInArrow(combine, "lang string, phrase string, a long, packed long")


def count_phrases(docs: DataFrame, min_count: int = MIN_COUNT, shared_words: int = SHARED_WORDS,
                  shared_pairs: int = SHARED_PAIRS) -> DataFrame:
    """All phrases of up to LONGEST words that occur ``min_count`` times or
    more in a language, overlaps included: lang, phrase (words joined by
    spaces), a.  The number of all its words stands under the empty phrase."""
    context = docs.sparkSession.sparkContext
    kept = (F.col("a") >= min_count) | (F.col("phrase") == "")
    words = checkpoint(count_texts(docs, (1,)).where(kept))
    frequent = words.where(F.col("phrase") != "")
    if frequent.count() > shared_words:
        return words.union(checkpoint(count_texts(docs, tuple(range(2, LONGEST + 1))).where(kept)))
    total = words.where(F.col("phrase") == "").agg(F.sum("a")).first()[0] or 0
    shards = max(5, (total // SHARD_WORDS).bit_length())
    vocabulary = context.broadcast(Vocabulary(frequent.select("lang", "phrase").toArrow()))
    pairs = checkpoint(count_packed(docs, vocabulary, shards, min_count))
    shared = None
    if pairs.count() <= shared_pairs:
        packed = pairs.select("packed").toArrow().column("packed").to_numpy().view(np.uint64)
        shared = context.broadcast(np.sort(packed))
    longer = checkpoint(count_packed(docs, vocabulary, shards, min_count, shared, longer=True))
    return words.union(pairs.drop("packed")).union(longer.drop("packed"))


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP, contained: int = CONTAINED,
                 shared_words: int = SHARED_WORDS, shared_pairs: int = SHARED_PAIRS) -> DataFrame:
    """Each language's leading phrases of two to four words.

    A phrase that occurs ``a`` times is cut in two where its parts, which occur
    ``l`` and ``r`` times, leave the lowest score a / (l + r), in units of one
    SCALE-th and rounded down; of equal ones, after the fewest words.  Phrases
    that lie inside a longer one with ``contained`` percent of their
    occurrences are dropped.  Returns lang, rank, phrase, a, l, r, n (all words
    of the language) and score for the ``top`` by score, then a, then text.

    Words are runs without white space, A-Z in lower case, and phrases end at
    ``.,;:!?`` and line ends.  Missing texts have no words, and documents
    without ``lang`` make up the language ``und``."""
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), "text")
    counts = count_phrases(texts, min_count, shared_words, shared_pairs)
    words = F.split("phrase", " ")
    phrases = counts.where(F.contains("phrase", F.lit(" "))).withColumn("words", words)
    size = F.size("words")

    def part(start, length):
        return F.array_join(F.slice("words", start, length), " ")

    k = F.col("k")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1))).select(
        "lang", "phrase", "a", "k", part(F.lit(1), k).alias("first"), part(k + 1, size - k).alias("rest"))
    parts = [counts.select("lang", F.col("phrase").alias(name), F.col("a").alias(n))
             for name, n in (("first", "l"), ("rest", "r"))]
    # Decimals, as the product can exceed 64 bits.
    score = F.expr(f"CAST({SCALE} * CAST(a AS DECIMAL(19, 0)) DIV (CAST(l AS DECIMAL(19, 0)) + r) AS BIGINT)")
    scored = (cuts.join(parts[0], ["lang", "first"]).join(parts[1], ["lang", "rest"])
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")))

    inner = F.explode(F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(
        F.sequence(F.lit(1), size - n + 1), lambda at: F.array_join(F.slice("words", at, n), " ")))))
    inside = (phrases.where(size > 2).select("lang", inner.alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    hundred, share = (F.lit(x).cast("decimal(19,0)") for x in (100, contained))
    kept = scored.join(inside, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (hundred * F.col("longer") < share * F.col("a")))

    ranked = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    totals = counts.where(F.col("phrase") == "").select("lang", F.col("a").alias("n"))
    return (kept.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top)
            .join(totals, "lang")
            .select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """``collocations`` of the ``documents`` table."""
    return collocations(read_table(spark, root, "documents"))
