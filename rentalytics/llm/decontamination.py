"""Finding and removing benchmark passages in training texts.

Texts are compared by their words in lower case.  Every window of ten words of
a benchmark item goes into a hash table that all executors get; each text's
windows are looked up there, and a hit counts only if the words are the same.
The table has a bounded size: a larger benchmark is split, and the texts are
scanned once for each part.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentalytics.llm.components import checkpoint
from rentalytics.llm.words import chunks, hash_words, mix, powers
from rentalytics.sources.tables import read_table

WINDOW = 10
#: Characters of benchmark items in one table, on average at most; each takes
#: about five bytes.
MAX_CHARS = 20_000_000

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}


def _spans(text: str) -> tuple[str, list[tuple[int, int]]]:
    """A text in lower case, and where its words are."""
    text = text.translate(LOWER)
    return text, [m.span() for m in WORD.finditer(text)]


def _window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for every ``size`` consecutive words."""
    up, down = powers(len(words) + 1)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * up[:-1], out=sums[1:])
    return mix((sums[size:] - sums[:len(sums) - size]) * down[:max(0, len(sums) - size)])


class Windows:
    """The windows of benchmark items by length: their hashes in order, and for
    each the item and where its words are in the item's text.  An item of fewer
    words than a window is one window by itself."""

    def __init__(self, items: list[tuple[str, str]], size: int = WINDOW):
        self.names = [name for name, _ in items]
        self.texts = []
        hashes, ends = hash_words(pa.array([text for _, text in items], pa.string()), letters=True)
        found: dict[int, list[np.ndarray]] = {}
        for item, (_, text) in enumerate(items):
            text, spans = _spans(text or "")
            self.texts.append(" ".join(text[a:b] for a, b in spans))
            length = min(size, len(spans))
            if length:
                keys = _window_hashes(hashes[ends[item]:ends[item + 1]], length)
                stops = np.cumsum([b - a + 1 for a, b in spans]) - 1
                starts = np.concatenate(([0], stops[:-1] + 1))
                found.setdefault(length, []).append(np.column_stack(
                    [keys.view(np.int64), np.full(len(keys), item), starts[:len(keys)], stops[length - 1:]]))
        self.tables = {}
        for length, rows in found.items():
            table = np.concatenate(rows)
            keys = table[:, 0].view(np.uint64)
            order = np.argsort(keys)
            # A table of bits, indexed by the hashes' first bits, spares most
            # windows the search.
            bits = max(16, (64 * len(keys)).bit_length())
            seen = np.zeros(1 << bits, bool)
            seen[keys >> np.uint64(64 - bits)] = True
            self.tables[length] = (seen, np.uint64(64 - bits), keys[order], table[order, 1:].astype(np.int32))

    def candidates(self, hashes: np.ndarray, ends: np.ndarray) -> dict[int, list[tuple[int, int, int]]]:
        """For each text with a window in a table: where the window starts, its
        length and where its hash begins in the table."""
        found: dict[int, list[tuple[int, int, int]]] = {}
        for length, (seen, shift, keys, _) in self.tables.items():
            if len(hashes) < length:
                continue
            windows = _window_hashes(hashes, length)
            at = np.flatnonzero(seen[windows >> shift])
            first = np.searchsorted(keys, windows[at])
            real = keys[np.minimum(first, len(keys) - 1)] == windows[at]
            at, first = at[real], first[real]
            text = np.searchsorted(ends, at, side="right") - 1
            inside = at + length <= ends[text + 1]
            for t, a, f in zip(text[inside].tolist(), (at - ends[text])[inside].tolist(), first[inside].tolist()):
                found.setdefault(t, []).append((a, length, f))
        return found

    def verify(self, text: str, candidates: list[tuple[int, int, int]]) -> tuple[set[int], set[str]]:
        """The words of a text that are inside a benchmark window, by number,
        and the items whose windows these are."""
        text, spans = _spans(text)
        hit: set[int] = set()
        items: set[str] = set()
        for at, length, first in candidates:
            words = " ".join(text[a:b] for a, b in spans[at:at + length])
            _, _, keys, rows = self.tables[length]
            row = first
            while row < len(keys) and keys[row] == keys[first]:
                item, start, stop = rows[row]
                if self.texts[item][start:stop] == words:
                    items.add(self.names[item])
                    hit.update(range(at, at + length))
                row += 1
        return hit, items


def _parts(benchmark: DataFrame, most: int):
    """The benchmark's items with their ids as text, in parts of a bounded size."""
    rows = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text").distinct()
    size = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = -(-size // most) or 1
    for part in range(parts):
        own = rows.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part)
        yield [tuple(row) for row in own.collect()], part == parts - 1


def _scan(docs: DataFrame, benchmark: DataFrame, size: int, most: int) -> DataFrame:
    """``docs`` as one column ``row``, with n_words, ``hit`` (numbers of the
    words in benchmark windows) and ``items``."""
    state = docs.select(F.struct("*").alias("row"), F.lit(0).cast("bigint").alias("n_words"),
                        F.array().cast("array<int>").alias("hit"), F.array().cast("array<string>").alias("items"))
    for items, last in _parts(benchmark, most):
        shared = docs.sparkSession.sparkContext.broadcast(Windows(items, size))

        def scan(batches, shared=shared):
            for whole in batches:
                texts = whole.column("row").field("text")
                whole = whole.append_column("text", texts.cast(pa.string()))
                for batch in chunks(whole):
                    column = batch.column("text")
                    hashes, ends = hash_words(column, letters=True)
                    hit, named = batch.column("hit").to_pylist(), batch.column("items").to_pylist()
                    for i, found in shared.value.candidates(hashes, ends).items():
                        words, items = shared.value.verify(column[i].as_py(), found)
                        hit[i], named[i] = sorted(words.union(hit[i])), sorted(items.union(named[i]))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("row"), pa.array(np.diff(ends), pa.int64()),
                         pa.array(hit, pa.list_(pa.int32())), pa.array(named, pa.list_(pa.string()))],
                        ["row", "n_words", "hit", "items"])

        state = state.mapInArrow(scan, state.schema)
        if not last:
            state = checkpoint(state)
    return state


def find_overlaps(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW, most: int = MAX_CHARS) -> DataFrame:
    """What each text shares with the benchmark (item_id, text): doc_id,
    n_words, n_hit (words inside a window of an item) and ``items``, the ids of
    the items with such a window, as text and in order.

    One row for every input row.  Missing texts and items have no words; equal
    items count once, and an item without an id has an empty one."""
    return _scan(docs.select("doc_id", "text"), benchmark, size, most).select(
        "row.doc_id", "n_words", F.size("hit").cast("bigint").alias("n_hit"), "items")


def remove_overlaps(docs: DataFrame, benchmark: DataFrame, most_removed: float = 0.5,
                    size: int = WINDOW, most: int = MAX_CHARS) -> DataFrame:
    """``docs`` with all columns, but without the passages they share with the
    benchmark.  A document that would lose more than ``most_removed`` of its
    words is removed as a whole; with 0, every document with a hit is."""
    @F.pandas_udf("string")
    def cut(texts, hits):
        def without(text, hit):
            spans, hit = _spans(text)[1], hit.tolist()
            kept, end = [], 0
            for i, word in enumerate(hit):
                if i == 0 or hit[i - 1] != word - 1:
                    kept.append(text[end:spans[word][0]])
                end = spans[word][1]
            return "".join(kept) + text[end:]
        return texts.combine(hits, without)

    found = _scan(docs, benchmark, size, most).where(F.size("hit") <= most_removed * F.col("n_words"))
    text = F.when(F.size("hit") > 0, cut(F.when(F.size("hit") > 0, F.col("row.text")).otherwise(""), "hit"))
    return found.select(*[F.coalesce(text, "row.text").alias(c) if c == "text" else F.col(f"row.`{c}`").alias(c)
                          for c in docs.columns])


def benchmark_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """``find_overlaps`` of the ``documents`` with the ``benchmark`` table,
    the items as a digest of their ids."""
    found = find_overlaps(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
