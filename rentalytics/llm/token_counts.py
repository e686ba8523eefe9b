"""Counting the tokens of texts without encoding every text.

A SentencePiece model whose pieces never span the start of a word splits a
text into words that are encoded independently, so a text's token count is
the sum of its words' counts.  A table of the corpus's most frequent words,
bounded in size, goes to every executor.  A worker encodes any other word the
first time it meets it and remembers its count.  Words are never shuffled,
only each task's summary of its most frequent ones.
"""

from __future__ import annotations

import heapq
import os
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from rentalytics.llm.batches import map_texts
from rentalytics.llm.words import chunks
from rentalytics.sources.tables import read_table

#: Words in the table that is sent to every executor, at most.
FREQUENT_WORDS = 50_000
#: Words that one task reports as its most frequent ones, at most.
WORDS_PER_TASK = 5_000
#: Words that a worker remembers before it starts afresh.
REMEMBERED_WORDS = 500_000

#: A word with the spaces before it, or spaces before a line's end.
WORD = re.compile(r" *[^ \n]+| +")
#: The same, and newlines, which stand alone.
PART = re.compile(r" *[^ \n]+| +|\n")
SPACE_MARK = "▁"


def model_file(name: str = "piece_bpe_32k.model", folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, or else in TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def counts_by_word(model: bytes) -> bool:
    """Whether words can be encoded one by one: the normaliser changes
    nothing, no piece goes on past a word's end, and a newline stands alone."""
    proto = sentencepiece_model_pb2.ModelProto()
    proto.ParseFromString(model)
    plain = proto.normalizer_spec
    return (not plain.precompiled_charsmap and plain.add_dummy_prefix
            and not plain.remove_extra_whitespaces and not proto.trainer_spec.treat_whitespace_as_suffix
            and not any(re.search(f"[^{SPACE_MARK}]{SPACE_MARK}|[ \n]", p.piece)
                        or p.type == p.USER_DEFINED for p in proto.pieces))


def words(text: str) -> list[str]:
    """The words of a text, each with the spaces before it.  The encoder puts
    a space before the text, and treats its space mark as a space."""
    return WORD.findall(" " + text.replace(SPACE_MARK, " ")) if text else []


class Lengths(dict):
    """Token counts by word: the frequent words', and the others' as they are
    met.  The others are forgotten when there are too many."""

    def __init__(self, model: bytes, frequent: dict[str, int], remembered: int = REMEMBERED_WORDS):
        super().__init__(frequent)
        self.encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.frequent, self.most = frequent, len(frequent) + remembered

    def __missing__(self, word: str) -> int:
        if word == " ":
            n = 1
        elif word[0] == " ":
            n = len(self.encoder.encode(word[1:]))
        else:  # after a newline: without the space and the newline put before it here
            n = len(self.encoder.encode("\n" + word)) - 2
        if len(self) >= self.most:
            self.clear()
            self.update(self.frequent)
        self[word] = n
        return n

    def tokens(self, text: str) -> int:
        return sum(map(self.__getitem__, words(text))) + text.count("\n")


class Ids(dict):
    """Packed 32-bit token ids by word, as the words are met.  They are
    forgotten when there are too many."""

    def __init__(self, model: bytes, remembered: int = REMEMBERED_WORDS):
        super().__init__()
        self.encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.most = remembered

    def __missing__(self, word: str) -> bytes:
        if word == " ":
            ids = self.encoder.encode("\n")[:1]
        elif word == "\n":
            ids = self.encoder.encode("\n")[1:]
        elif word[0] == " ":
            ids = self.encoder.encode(word[1:])
        else:  # after a newline, as in Lengths
            ids = self.encoder.encode("\n" + word)[2:]
        if len(self) >= self.most:
            self.clear()
        self[word] = packed = np.array(ids, np.int32).tobytes()
        return packed

    def packed(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, PART.findall(" " + text.replace(SPACE_MARK, " ")))) if text else b""


class SpacedIds(dict):
    """Packed token ids of what stands between two single spaces: most often a
    word, otherwise words and newlines, which are not remembered."""

    def __init__(self, ids: Ids):
        super().__init__()
        self.ids = ids

    def __missing__(self, part: str) -> bytes:
        return b"".join(map(self.ids.__getitem__, PART.findall(" " + part)))

    def learn(self, parts: set[str]) -> None:
        """Encode the words among ``parts`` that are new, all in one call."""
        new = [p for p in parts.difference(self) if p and "\n" not in p]
        if len(self) + len(new) > self.ids.most:
            self.clear()
            new = [p for p in parts if p and "\n" not in p]
        encoded = self.ids.encoder.encode(new, num_threads=1)
        packed = np.fromiter(chain.from_iterable(encoded), np.int32).tobytes()
        ends = np.cumsum([0, *map(len, encoded)]) * 4
        self.update(zip(new, map(packed.__getitem__, map(slice, ends[:-1].tolist(), ends[1:].tolist()))))

    def packed(self, texts: list[str]) -> list[bytes]:
        """The packed token ids of each text."""
        parts = [None if not t or t[0] == " " or "  " in t or SPACE_MARK in t else t.split(" ") for t in texts]
        self.learn(set().union(*filter(None, parts)))
        return [self.ids.packed(text) if p is None else b"".join(map(self.__getitem__, p))
                for text, p in zip(texts, parts)]


def batch_encoder(path: str) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function from batches (doc_id, text) to batches (doc_id, n_tokens,
    ids): each text's token ids by the SentencePiece model at ``path``,
    without begin and end tokens.  A missing text has none."""
    with open(path, "rb") as file:
        model = file.read()
    by_word = counts_by_word(model)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if by_word:
            packed = SpacedIds(Ids(model)).packed
        else:
            whole = sentencepiece.SentencePieceProcessor(model_proto=model)
            packed = lambda texts: [np.array(whole.encode(t), np.int32).tobytes() for t in texts]
        for batch in (part for b in batches for part in chunks(b)):
            texts = packed([text or "" for text in batch.column("text").to_pylist()])
            n = np.fromiter(map(len, texts), np.int64, len(texts)) // 4
            cuts = pa.array(np.concatenate(([0], np.cumsum(n))), pa.int32())
            ids = pa.array(np.frombuffer(b"".join(texts), np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n), pa.ListArray.from_arrays(cuts, ids)],
                ["doc_id", "n_tokens", "ids"])
    return encode


def frequent_words(docs: DataFrame, most: int = FREQUENT_WORDS) -> list[str]:
    """About the ``most`` most frequent words of all texts.  A task counts its
    own words and reports the leading ones."""
    def leading(batches):
        seen: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column("text").to_pylist():
                seen.update(words(text or ""))
                if len(seen) > REMEMBERED_WORDS:
                    seen = Counter(dict(heapq.nlargest(WORDS_PER_TASK, seen.items(), lambda x: x[1])))
        top = heapq.nlargest(WORDS_PER_TASK, seen.items(), lambda x: x[1])
        yield pa.RecordBatch.from_arrays(
            [pa.array([w for w, _ in top], pa.string()), pa.array([n for _, n in top], pa.int64())],
            ["word", "n"])

    rows = (docs.select("text").mapInArrow(leading, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(most))
    return [row.word for row in rows.collect()]


def count_tokens(docs: DataFrame, path: str, limit: int = 4096,
                 frequent: int = FREQUENT_WORDS) -> DataFrame:
    """Tokens of each text as the SentencePiece model at ``path`` gives them,
    without begin and end tokens: doc_id, n_bytes, n_tokens, over_limit
    (more than ``limit`` tokens).  One row for every input row; a missing
    text has no tokens.  A model that does not encode word by word
    (``counts_by_word``) encodes whole texts.  The table of ``frequent`` words
    takes a pass over the texts of its own; with 0, workers only remember the
    words that they meet."""
    with open(path, "rb") as file:
        model = file.read()
    sc = docs.sparkSession.sparkContext
    if counts_by_word(model):
        table = Lengths(model, {})
        shared = sc.broadcast({w: table[w] for w in frequent_words(docs, frequent)} if frequent else {})

        def start():
            lengths = Lengths(model, shared.value)
            return lambda text: (len(text.encode()), lengths.tokens(text))
    else:
        def start():
            encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
            return lambda text: (len(text.encode()), len(encoder.encode(text)))

    return (map_texts(docs, start, "n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """``count_tokens`` over the ``documents`` table."""
    return count_tokens(read_table(spark, root, "documents"), model_file())
