"""Grouping the spelling variants of a corpus's words.

Two words are near if one inserted, deleted or replaced character makes them
equal.  Such words have a rotation in common but for the edited character:
with a mark at its end, ``colour|`` turns into ``r|colou``, and without its
last character, that is ``r|colo``, which ``color|`` turns into as well.
Sorting the rotations therefore brings near words together.  The words of such
a group differ in one character of one place, so a group is no larger than the
alphabet.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentalytics.llm.components import checkpoint

MIN_LENGTH = 6
MIN_COUNT = 5
#: How much more frequent than a word its form is, at least.
DOMINANCE = 5
#: Different words that a task counts before it passes them on.
COUNTED_WORDS = 500_000

#: Ends a word; never part of one.
MARK = "|"
#: For each of the first 256 characters: itself if it is a Latin letter, with
#: A-Z in lower case, else a space.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256))


def latin_words(text: str) -> list[bytes]:
    """The runs of Latin letters in a text in Latin-1, with A-Z in lower case."""
    return text.encode("latin-1", "replace").translate(LETTERS).split()


def count_words(docs: DataFrame) -> DataFrame:
    """Occurrences of all ``latin_words`` of all texts: word, n.  A missing
    text has no words."""
    def count(batches):
        counts: Counter[bytes] = Counter()

        def rows():
            words = pa.array([w.decode("latin-1") for w in counts], pa.string())
            batch = pa.RecordBatch.from_arrays([words, pa.array(counts.values(), pa.int64())], ["word", "n"])
            counts.clear()
            return batch

        for batch in batches:
            for text in batch.column("text"):
                counts.update(latin_words(text.as_py() or ""))
                if len(counts) > COUNTED_WORDS:
                    yield rows()
        yield rows()

    return (docs.select("text").mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def near_words(words: DataFrame) -> DataFrame:
    """For each word (word, n) that has near ones: n_near, how many, and
    ``best``, the most frequent of them (in a tie the first in order) with its
    n."""
    at = F.col("at")
    # Each character in turn is the one that may differ; at 0, none is: the
    # word itself may lack one, wherever its rotation ends.
    turned = words.select("word", "n", F.length("word").alias("size")).select(
        "*", F.explode(F.sequence(F.lit(1), 2 * F.col("size") + 1)).alias("turn")).select(
        "word", "n", (F.col("turn") <= F.col("size")).alias("longer"),
        F.when(F.col("turn") <= F.col("size"), F.col("turn")).otherwise(F.col("turn") - F.col("size")).alias("at"))
    after = F.substr("word", F.when(F.col("longer"), at + 1).otherwise(at))
    before = F.substr("word", F.lit(1), at - 1)
    # Leaving out either of two equal neighbours gives the same word; only the
    # first of them counts as left out.
    first = F.col("longer") & ((at == 1) | (F.substr("word", at, F.lit(1)) != F.substr("word", at - 1, F.lit(1))))
    rotations = turned.select("word", "n", "longer", first.alias("first"), F.concat(after, F.lit(MARK), before).alias("rotation"))
    group = Window.partitionBy("rotation")
    ranked = group.orderBy(F.desc("n"), "word")
    whole = ranked.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    best = F.struct((-F.col("n")).alias("n"), "word")
    scanned = rotations.select(
        "word", F.row_number().over(ranked).alias("place"),
        F.first(best).over(whole).alias("top"), F.nth_value(best, 2).over(whole).alias("second"),
        F.when(F.col("longer"), F.count_if("longer").over(group) - 1
               + F.when(F.col("first"), F.count_if(~F.col("longer")).over(group)).otherwise(0))
        .otherwise(F.count_if("first").over(group)).alias("near"))
    other = F.when(F.col("place") == 1, F.col("second")).otherwise(F.col("top"))
    return (scanned.where(F.col("second").isNotNull())
            .groupBy("word").agg(F.sum("near").alias("n_near"), F.min(other).alias("best"))
            .select("word", "n_near", F.col("best.word").alias("best"), (-F.col("best.n")).alias("best_n")))


def _roots(forms: DataFrame) -> DataFrame:
    """The last form that each word with a form leads to: word, root.  Every
    turn doubles the steps taken."""
    roots = checkpoint(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = checkpoint(roots.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = further.select("word", "root")
        if further.where("moved").isEmpty():
            return roots


def group_variants(counts: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT,
                   dominance: int = DOMINANCE) -> DataFrame:
    """Group words by the form that they are probably variants of.

    ``counts`` has each word's n.  Words shorter or rarer than the limits are
    left out.  ``form`` is a word's most frequent near word if that is at least
    ``dominance`` times as frequent, and ``root`` where forms lead to in the
    end, the word itself if it has none.  Returns word, form, root, n, n_near
    and form_n."""
    words = checkpoint(counts.where((F.length("word") >= min_length) & (F.col("n") >= min_count)).select("word", "n"))
    dominant = F.col("best_n") >= dominance * F.col("n")
    found = checkpoint(words.join(near_words(words), "word", "left").select(
        "word", F.when(dominant, F.col("best")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(dominant, F.col("best_n")).alias("form_n")))
    return (found.join(_roots(found.where(F.col("form").isNotNull())), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def word_variants(docs: DataFrame) -> DataFrame:
    """``group_variants`` of the words of all texts."""
    return group_variants(count_words(docs))
