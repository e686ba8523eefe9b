"""Packing documents into training sequences of several permitted lengths.

Best-fit decreasing over bins of different sizes: a document goes to the open
bin that it fills best.  Where none has room, the size is opened that costs
least for each token it can be expected to hold, given what is still to be
placed.  In the end every bin shrinks to the smallest permitted length that
holds its contents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentalytics.llm.token_counts import batch_encoder, model_file
from rentalytics.sources.tables import read_table

CAPACITIES = (512, 1024, 2048, 4096, 8192)
#: Documents that are packed together, and tokens after which a block ends
#: sooner; a task holds that many at a time.
DOCUMENTS_PER_BLOCK = 50_000
TOKENS_PER_BLOCK = 20_000_000
#: Rows that a task hands on together.
ROWS_PER_BATCH = 2_000
#: A sequence this long costs twice its length: attention grows with the square.
DOUBLE_COST_LENGTH = 65_536

STEP = 64


def cost(capacity: int) -> float:
    """Cost of training on one sequence of this length."""
    return capacity * (1 + capacity / DOUBLE_COST_LENGTH)


def pack_lengths(lengths: np.ndarray, capacities: tuple[int, ...] = CAPACITIES) -> tuple:
    """Pack items no longer than the largest capacity.  Returns each item's
    bin and its offset there, and each bin's capacity."""
    order = np.argsort(-lengths, kind="stable")
    # Tokens still to be placed, by length in steps.
    waiting = np.bincount(lengths // STEP, weights=lengths, minlength=capacities[-1] // STEP + 1)
    bins, offsets = np.zeros(len(lengths), int), np.zeros(len(lengths), int)
    used: list[int] = []
    spaces: list[tuple[int, int]] = []  # free tokens and bin, sorted
    for item in order:
        n = int(lengths[item])
        waiting[n // STEP] -= n
        at = bisect_left(spaces, (n, -1))
        if at < len(spaces):
            space, chosen = spaces.pop(at)
        else:
            below = np.cumsum(waiting)
            fill = lambda c: n + min(c - n, below[(c - n) // STEP])
            space = min((c for c in capacities if c >= n), key=lambda c: cost(c) / fill(c))
            chosen = len(used)
            used.append(0)
        bins[item], offsets[item] = chosen, used[chosen]
        used[chosen] += n
        if space > n:
            insort(spaces, (space - n, chosen))
    sizes = np.asarray(capacities)
    return bins, offsets, sizes[np.searchsorted(sizes, used)]


def place(block: pa.RecordBatch, name: str, capacities: tuple[int, ...]) -> pa.RecordBatch:
    """The pieces of a block of documents (doc_id, n_tokens, perhaps ids), in
    their order.  So the pieces' token ids are the documents', cut anew."""
    largest = capacities[-1]
    tokens = pc.fill_null(block.column("n_tokens"), 0).to_numpy(zero_copy_only=False)
    pieces = np.maximum(1, -(-tokens // largest))
    rows = np.repeat(np.arange(len(tokens)), pieces)
    piece = np.arange(len(rows)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    n = np.minimum(largest, tokens[rows] - piece * largest)
    full = n > 0
    bins, offsets, capacity = (np.zeros(len(n), np.int64) for _ in range(3))
    bins[full], offsets[full], sizes = pack_lengths(n[full], capacities)
    capacity[full] = sizes[bins[full]]
    sequence = pc.binary_join_element_wise(name, pa.array(bins, mask=~full).cast(pa.string()), "-")
    columns = {"doc_id": block.column("doc_id").take(pa.array(rows)), "piece": pa.array(piece),
               "first_token": pa.array(piece * largest), "n_tokens": pa.array(n), "sequence_id": sequence,
               "offset": pa.array(offsets, mask=~full), "capacity": pa.array(capacity, mask=~full)}
    if "ids" in block.schema.names:
        cuts = pa.array(np.concatenate(([0], np.cumsum(n))), pa.int32())
        columns["ids"] = pa.ListArray.from_arrays(cuts, block.column("ids").flatten())
    return pa.RecordBatch.from_pydict(columns)


def placed(batches: Iterable[pa.RecordBatch], capacities: tuple[int, ...],
           documents_per_block: int) -> Iterator[pa.RecordBatch]:
    """A task's documents packed block by block."""
    waiting: list[pa.RecordBatch] = []
    held = tokens = blocks = 0
    task = TaskContext.get().partitionId()
    for batch in chain(batches, [None]):
        if batch is not None:
            waiting.append(batch)
            held += batch.num_rows
            tokens += len(batch.column("ids").flatten()) if "ids" in batch.schema.names else 0
        if held and (batch is None or held >= documents_per_block or tokens >= TOKENS_PER_BLOCK):
            packed = place(pa.concat_batches(waiting), f"{task}-{blocks}", capacities)
            waiting, held, tokens, blocks = [], 0, 0, blocks + 1
            for at in range(0, packed.num_rows, ROWS_PER_BATCH):
                yield packed.slice(at, ROWS_PER_BATCH)


def _schema(items: DataFrame, with_ids: bool) -> str:
    key = items.schema["doc_id"].dataType.simpleString()
    return (f"doc_id {key}, piece long, first_token long, n_tokens long, sequence_id string, "
            "offset long, capacity long" + ", ids array<int>" * with_ids)


def pack(items: DataFrame, capacities: tuple[int, ...] = CAPACITIES,
         documents_per_block: int = DOCUMENTS_PER_BLOCK) -> DataFrame:
    """Pack documents (doc_id, n_tokens) into sequences.

    Returns one row for each piece: doc_id, piece, first_token, n_tokens,
    sequence_id, offset, capacity.  Where documents come with their token
    ``ids`` (array<int>), these are what is counted, and each row also has
    those of its piece, so that the rows of a sequence_id, by offset, are the
    sequence.  A document longer than the largest capacity is cut into pieces
    of that size and a rest; all others are one piece.  Documents without
    tokens have one row without a sequence.  Every token is placed once.
    Nothing is shuffled: each task packs its own rows, in blocks, in the order
    it reads them.
    """
    capacities = tuple(sorted(capacities))
    with_ids = dict(items.dtypes).get("ids") == "array<int>"
    n = F.coalesce(F.array_size("ids"), F.lit(0)) if with_ids else F.col("n_tokens")
    return items.select("doc_id", n.cast("long").alias("n_tokens"), *["ids"] * with_ids).mapInArrow(
        lambda batches: placed(batches, capacities, documents_per_block), _schema(items, with_ids))


def pack_texts(docs: DataFrame, model_path: str | None = None,
               capacities: tuple[int, ...] = CAPACITIES) -> DataFrame:
    """``pack`` the tokens of the documents' texts, encoded where they are
    packed."""
    capacities = tuple(sorted(capacities))
    encoder = batch_encoder(model_path or model_file())
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: placed(encoder(batches), capacities, DOCUMENTS_PER_BLOCK), _schema(docs, True))


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """``pack_texts`` over the ``documents`` table."""
    return pack_texts(read_table(spark, root, "documents"))
