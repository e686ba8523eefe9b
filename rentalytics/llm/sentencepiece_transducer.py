"""SentencePiece encoding and decoding with a weighted transducer.

The model is compiled into a transducer from characters to pieces: the
normaliser's space marks, an arc for every piece, and byte arcs for characters
that no piece has.  Two pieces may follow each other at no weight if merging
their joint text gives just these two, and at infinite weight otherwise.  For
pieces learnt by pair merging, exactly one path through a text keeps to that
(each pair of neighbours is as the merges leave it), so the shortest path is
the library's own segmentation.  It is found depth first, longest arcs first,
and remembered for each word.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import sentencepiece_model_pb2

from rentalytics.llm.token_counts import SPACE_MARK, counts_by_word, model_file
from rentalytics.sources.tables import read_table

#: Words that a worker remembers before it starts afresh.
REMEMBERED_WORDS = 500_000
PART = re.compile(r" *[^ \n]+| +|\n")


class Transducer(dict):
    """The compiled model, and the pieces of the words met so far as packed
    32-bit ids."""

    def __init__(self, model: bytes):
        super().__init__()
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        if proto.trainer_spec.model_type != proto.trainer_spec.BPE or not counts_by_word(model):
            raise ValueError("the model must merge pairs within words and leave texts as they are")
        self.ids, self.scores, self.bytes, self.output = {}, {}, {}, []
        for i, p in enumerate(proto.pieces):
            text = b""
            if p.type == p.BYTE:
                text = bytes([int(p.piece[3:5], 16)])
                self.bytes[text[0]] = i
            elif p.type == p.NORMAL:
                self.ids[p.piece], self.scores[p.piece] = i, p.score
                text = p.piece.replace(SPACE_MARK, " ").encode()
            self.output.append(text)
        self.packed = {piece: np.int32(i).tobytes() for piece, i in self.ids.items()}
        #: For every beginning of a piece, the longest arc that it starts with.
        self.arcs = {"": ""}
        for piece in self.ids:
            for size in range(1, len(piece) + 1):
                start = piece[:size]
                if start not in self.arcs:
                    self.arcs[start] = start if size == 1 or start in self.ids else self.arcs[start[:-1]]
        self.weights: dict[tuple[str, str], bool] = {}

    def merge(self, text: str) -> list[str]:
        """Pieces of a short text by merging the best pair until none is left."""
        parts, score, never = list(text), self.scores.get, float("-inf")
        scores = [score(a + b, never) for a, b in zip(parts, parts[1:])]
        while scores and (best := max(scores)) != never:
            at = scores.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del scores[at]
            if at:
                scores[at - 1] = score(parts[at - 1] + parts[at], never)
            if at < len(scores):
                scores[at] = score(parts[at] + parts[at + 1], never)
        return parts

    def follows(self, left: str, right: str) -> bool:
        """Whether ``right`` may follow ``left`` at a finite weight."""
        pair = left, right
        if pair not in self.weights:
            if len(self.weights) > 2 * REMEMBERED_WORDS:
                self.weights.clear()
            self.weights[pair] = self.merge(left + right) == [left, right]
        return self.weights[pair]

    def path(self, word: str) -> list[str]:
        """The pieces along the shortest path through a word."""
        pieces: list[str] = []
        arcs, known, size = self.arcs, self.weights.get, len(word)
        at, last, piece = 0, "", None
        while at < size:
            if piece is None:  # the longest arc from here
                piece = word[at]
                for end in range(at + 2, size + 1):
                    arc = arcs.get(word[at:end])
                    if arc is None:
                        break
                    piece = arc
            while piece and last and not (known((last, piece)) or self.follows(last, piece)):
                piece = arcs[piece[:-1]]
            if piece:
                pieces.append(piece)
                at += len(piece)
                last, piece = piece, None
            else:  # no way on from here: shorten the piece before
                at -= len(pieces.pop())
                last, piece = pieces[-1] if pieces else "", arcs[last[:-1]]
        return pieces

    def spelled(self, char: str) -> bytes:
        """The packed ids of the bytes of a character without a piece."""
        return np.array([self.bytes[b] for b in char.encode()], np.int32).tobytes()

    def __missing__(self, word: str) -> bytes:
        packed = b"".join([self.packed.get(piece) or self.spelled(piece)
                           for piece in self.path(word.replace(" ", SPACE_MARK))])
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        self[word] = packed
        return packed

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text's pieces."""
        words = PART.findall(" " + text.replace(SPACE_MARK, " ")) if text else []
        return np.frombuffer(b"".join(map(self.__getitem__, words)), np.int32)

    def decode(self, ids: list[int]) -> str:
        """The text of a sequence of ids, without the space put before it.
        Bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.output.__getitem__, ids)).decode("utf-8", "replace").removeprefix(" ")


def encode(docs: DataFrame, path: str) -> DataFrame:
    """Encode each text with the SentencePiece model at ``path``: doc_id, ids,
    restored (whether decoding the ids gives the text back; a text with the
    model's space mark in it comes back with spaces).  One row for every input
    row; a missing text is encoded as an empty one."""
    with open(path, "rb") as file:
        model = file.read()

    def apply(batches):
        transducer = Transducer(model)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [text or "" for text in part.column("text").to_pylist()]
                ids = [transducer.encode(text) for text in texts]
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids))),
                     pa.array([transducer.decode(i.tolist()) == t for i, t in zip(ids, texts)])],
                    ["doc_id", "ids", "restored"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        apply, f"doc_id {key}, ids array<int>, restored boolean")


def decode(encoded: DataFrame, path: str) -> DataFrame:
    """The texts (doc_id, text) of encoded documents (doc_id, ids)."""
    with open(path, "rb") as file:
        model = file.read()

    def apply(batches):
        transducer = Transducer(model)
        for batch in batches:
            texts = [transducer.decode(ids or []) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())],
                                             ["doc_id", "text"])

    key = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(apply, f"doc_id {key}, text string")


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """``encode`` over the ``documents`` table."""
    return encode(read_table(spark, root, "documents"), model_file())
