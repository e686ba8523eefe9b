"""Language-model scores by logistic mixing of hashed contexts.

A text is a sequence of bits: every byte is spelled out in a prefix code that
gives frequent bytes few bits.  Several predictors each keep, in a hashed
table, how often a bit was 1 after the last bytes or after the word so far.  Their
predictions are added up in the logistic domain with weights that are chosen
by a gate, the bit's place in its byte.  While a text is scored, its weights
follow the errors made on the part already read.

The tables are counted over all training texts in a size that does not grow.
Beside the model's score stands a plain word-frequency score; its counts are
exact and grow with the corpus.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentalytics.llm.components import checkpoint
from rentalytics.llm.words import chunks, hash_words, owners, powers, tables, text_bytes
from rentalytics.sources.tables import read_table

#: One document in so many is held out from learning.
HOLD_OUT = 10

#: Numbers of last bytes that predictors look at; one more looks at the word.
ORDERS = (3, 6)
PREDICTORS = len(ORDERS) + 1
SLOT_BITS = 20
PARTS = 16
GATES = 8
#: Bytes after which a text's weights are renewed, and how fast they move.
SEGMENT = 512
RATE = 0.5
#: Steps in which logits are told apart where the gates' first weights are
#: fitted, and the farthest from zero, on a scale that is finer near zero.
LEVELS, FARTHEST = 24, 2.4
#: Words whose counts all executors get, at most.
FREQUENT_WORDS = 500_000
#: Different words that a task counts before it passes them on.
COUNTED_WORDS = 2_000_000

#: What is counted over the training texts, and the hash that ends a text.
WORD, BYTE = 0, 1
END = np.uint64(2**64 - 1)


def held_out(doc_id) -> bool:
    """Whether a document is kept from learning, by the CRC-32 of its id."""
    return zlib.crc32(("" if doc_id is None else str(doc_id)).encode()) % HOLD_OUT == 0


def prefix_code(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A Huffman code for 256 symbols: lengths, and the code bits under a
    leading 1."""
    heap = [(int(c) + 1, i, (i,)) for i, c in enumerate(counts)]
    heapq.heapify(heap)
    lengths, codes = np.zeros(256, np.int64), np.zeros(256, np.int64)
    while len(heap) > 1:
        (a, i, left), (b, _, right) = heapq.heappop(heap), heapq.heappop(heap)
        codes[list(right)] += 1 << lengths[list(right)]
        lengths[list(left + right)] += 1
        heapq.heappush(heap, (a + b, i, left + right))
    return lengths, codes + (1 << lengths)


def contexts(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """What each predictor knows before every byte, as 32-bit hashes: the last
    bytes of the text, or the word up to here."""
    # Eight bytes read as one number: the last one is the lowest.
    padded = np.concatenate((np.zeros(8, np.uint8), data))
    past = np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(np.uint64)
    for place in range(max(ORDERS)):
        near = offsets[:-1][np.diff(offsets) > place] + place
        past[near] &= np.uint64(256**place - 1)
    found = [(past & np.uint64(256**order - 1)) + np.uint64(order) for order in ORDERS]
    _, is_space = tables()
    start = np.concatenate(([True], is_space[data[:-1]]))[:len(data)]
    start[offsets[:-1][np.diff(offsets) > 0]] = True
    start = np.flatnonzero(start)
    length = np.diff(np.append(start, len(data)))
    up, down = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:-1], out=sums[1:])
    found.append((sums[:-1] - np.repeat(sums[start], length)) * np.repeat(down[start], length))
    return [((x * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)).astype(np.uint32) for x in found]


def ended_texts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of texts, each ended by a zero byte, and where texts start."""
    kind = pa.large_string()
    return text_bytes(pc.binary_join_element_wise(pc.fill_null(column, "").cast(kind), pa.scalar("\0", kind),
                                                  pa.scalar("", kind)))


def spell(data: np.ndarray, code: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, ...]:
    """Bytes as bits: how many each has, and every bit with its gate and its
    node in the code tree."""
    lengths, codes = code
    # Bits, gates and nodes of the code tree for all 256 bytes, one after another.
    depth = np.concatenate([np.arange(n) for n in lengths])
    left = np.repeat(lengths, lengths) - depth
    spelled = np.repeat(codes, lengths)
    gates_and_bits = (np.minimum(depth, GATES - 1) * 2 + ((spelled >> (left - 1)) & 1)).astype(np.int8)
    nodes = ((spelled >> left) * 0x85EBCA6B % 2**32).astype(np.uint32)
    n = lengths[data]
    starts = np.cumsum(n) - n
    at = np.repeat((np.cumsum(lengths) - lengths)[data] - starts, n)
    at += np.arange(len(at))
    both = gates_and_bits[at]
    return n, both & 1, both >> 1, nodes[at]


def slots_of(context: np.ndarray, n: np.ndarray, node: np.ndarray) -> np.ndarray:
    """A predictor's slot for each bit of bytes with these contexts."""
    slot = np.repeat(context, n)
    slot ^= node
    slot *= np.uint32(0x9E3779B1)
    slot >>= np.uint32(32 - SLOT_BITS)
    return slot


def bit_events(column: pa.Array, code: tuple[np.ndarray, np.ndarray]) -> tuple:
    """The bits of texts in order, each text ended by a zero byte: slots by
    predictor, bits, gates, and the place of each segment's first bit with the
    text it belongs to."""
    data, offsets = ended_texts(column)
    n, bits, gates, node = spell(data, code)
    slots = [slots_of(context, n, node) for context in contexts(data, offsets)]
    place = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    first = place % SEGMENT == 0
    return slots, bits, gates, (np.cumsum(n) - n)[first], owners(offsets)[first]


def learnt_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """The bytes of training texts and their contexts, some texts at a time."""
    for batch in (part for b in batches for part in chunks(b)):
        mask = pa.array([not held_out(i) for i in batch.column("doc_id").to_pylist()], pa.bool_())
        data, offsets = ended_texts(batch.filter(mask).column("text"))
        if len(data):
            yield data, contexts(data, offsets)


def distinct_places(data: np.ndarray, known: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """One place for all where predictors know the same and the same byte
    follows, and how many those are, so that such bytes are spelled once."""
    key = data.astype(np.uint64)
    for context in known:
        key = (key ^ (key >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + context
    # Sorted by the key's upper bits with the place below them; keys that share
    # those bits are told apart by the comparison of whole keys.
    low = np.uint64(2**len(key).bit_length() - 1)
    order = np.sort((key & ~low) | np.arange(len(key), dtype=np.uint64)) & low
    key = key[order]
    first = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
    return order[first], np.diff(np.append(first, len(key)))


def count_contexts(docs: DataFrame, code: tuple) -> list[np.ndarray]:
    """Each predictor's table over all training texts: the logit of a 1 by
    slot.  A task adds up its texts in tables of that fixed size, and the
    parts of the tables are added up across tasks."""
    width = 2 * PREDICTORS * 2**SLOT_BITS // PARTS

    def count(batches):
        table = np.zeros((PREDICTORS, 2 * 2**SLOT_BITS), np.uint32)
        for data, known in learnt_texts(batches):
            for row, context in zip(table, known):
                # Most bytes follow a context that they followed before: those are spelled once.
                pairs, times = np.unique((context.astype(np.uint64) << np.uint64(8)) | data, return_counts=True)
                n, bits, _, node = spell(pairs.astype(np.uint8), code)
                slot = slots_of((pairs >> np.uint64(8)).astype(np.uint32), n, node)
                row += np.bincount((slot << np.uint32(1)) + bits.view(np.uint8), np.repeat(times, n), len(row)
                                   ).astype(np.uint32)
        parts = table.reshape(PARTS, width)
        yield pa.RecordBatch.from_arrays([pa.array(range(PARTS), pa.int32()),
                                          pa.array([p.tobytes() for p in parts])], ["part", "counts"])

    def add(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts")):
                new = np.frombuffer(counts.as_buffer(), np.uint32).astype(np.int64)
                sums[part] = sums[part] + new if part in sums else new
        logits = [np.log((s[1::2] + 0.3) / (s[::2] + 0.3)).astype(np.float32) for s in sums.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()),
                                          pa.array([x.tobytes() for x in logits], pa.binary())],
                                         ["part", "logits"])

    rows = (docs.select("doc_id", "text").mapInArrow(count, "part int, counts binary")
            .repartition(PARTS, "part").mapInArrow(add, "part int, logits binary").collect())
    flat = [np.frombuffer(r.logits, np.float32) for r in sorted(rows, key=lambda r: r.part)]
    if not flat:
        return [np.zeros(2**SLOT_BITS, np.float32) for _ in range(PREDICTORS)]
    return list(np.concatenate(flat).reshape(PREDICTORS, -1))


def mix(events: tuple, logit_tables: list[np.ndarray], weights: np.ndarray, size: int) -> np.ndarray:
    """The log10 probability of each of ``size`` texts."""
    slots, bits, gates, starts, texts = events
    logits = [table[slot] for table, slot in zip(logit_tables, slots)]
    gates = gates.astype(np.intp)
    sign = bits * np.float32(2) - np.float32(1)
    total = sum(weights[i][gates] * x for i, x in enumerate(logits))
    error = sign / (1 + np.exp(sign * total))
    # What each segment adds to its text's weights: the errors before it.
    lengths = np.diff(np.append(starts, len(bits)))
    first = np.searchsorted(texts, texts)
    for x in logits:
        step = np.cumsum(np.append(0, np.add.reduceat(error * x, starts)))[:-1]
        seen = np.cumsum(np.append(0, lengths))[:-1]
        step, seen = step - step[first], seen - seen[first]
        total += np.repeat((RATE * step / (seen + 4 * SEGMENT)).astype(np.float32), lengths) * x
    loss = np.log1p(np.exp(np.minimum(-sign * total, 60)))
    loss = np.add.reduceat(loss, starts, dtype=np.float64)
    return -np.bincount(texts, loss, size) / np.log(10)


def levels(logits: np.ndarray) -> np.ndarray:
    """The level of each logit, from 0 to LEVELS - 1."""
    scaled = np.sign(logits) * np.log1p(np.abs(logits)) / FARTHEST
    return np.clip(np.rint((scaled + 1) / 2 * (LEVELS - 1)), 0, LEVELS - 1).astype(np.int32)


def count_cells(docs: DataFrame, shared) -> tuple[np.ndarray, np.ndarray]:
    """How many bits of all training texts fall in each cell, which is what the
    predictors' levels, the gate and the bit have in common: cells and counts.
    ``shared`` is a broadcast of the prefix code and the logit tables."""
    size = LEVELS**PREDICTORS * GATES * 2

    def count(batches):
        code, fitted = shared.value
        steps = [levels(x) * np.int32(LEVELS**i * GATES * 2) for i, x in enumerate(fitted)]
        counts = np.zeros(size, np.int64)
        for data, known in learnt_texts(batches):
            order, times = distinct_places(data, known)
            n, bits, gates, node = spell(data[order], code)
            cells = gates * np.int32(2) + bits
            for step, context in zip(steps, known):
                cells += step[slots_of(context[order], n, node)]
            counts += np.bincount(cells, np.repeat(times, n), size).astype(np.int64)
        cells = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(counts[cells])], ["cell", "n"])

    table = (docs.select("doc_id", "text").mapInArrow(count, "cell long, n long")
             .groupBy("cell").agg(F.sum("n").alias("n")).orderBy("cell").toArrow())
    return table.column("cell").to_numpy(), table.column("n").to_numpy()


def first_weights(cells: np.ndarray, counts: np.ndarray, steps: int = 60) -> np.ndarray:
    """Weights by predictor and gate, fitted on the counted bits."""
    scaled = (np.arange(LEVELS) / (LEVELS - 1) * 2 - 1) * FARTHEST
    middle = np.sign(scaled) * np.expm1(np.abs(scaled))
    bits, gates = cells % 2, cells // 2 % GATES
    logits = [middle[cells // (2 * GATES * LEVELS**i) % LEVELS] for i in range(PREDICTORS)]
    weights = np.full((PREDICTORS, GATES), 1 / PREDICTORS)
    sizes = np.maximum(1, np.bincount(gates, counts, GATES))
    for _ in range(steps):
        error = counts * (bits - 1 / (1 + np.exp(-sum(weights[i][gates] * x for i, x in enumerate(logits)))))
        for i, x in enumerate(logits):
            weights[i] += 0.3 * np.bincount(gates, error * x, GATES) / sizes
    return weights.astype(np.float32)


def count_training(docs: DataFrame) -> DataFrame:
    """What the training texts hold: kind, item, n.  WORD items are the hashes
    of words with A-Z in lower case and END, BYTE items the texts' bytes."""
    def count(batches):
        size, words, times, n_bytes = 0, [], [], np.zeros(256, np.int64)

        def total():
            distinct, number = np.unique(np.concatenate(words), return_inverse=True)
            return distinct, np.bincount(number, np.concatenate(times), len(distinct)).astype(np.int64)

        def rows(kind, items, n):
            return pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(items), kind, np.int32)), pa.array(items.view(np.int64)), pa.array(n)],
                ["kind", "item", "n"])

        for batch in (part for b in batches for part in chunks(b)):
            learnt = batch.filter(pa.array([not held_out(i) for i in batch.column("doc_id").to_pylist()], pa.bool_()))
            column = learnt.column("text")
            n_bytes += np.bincount(text_bytes(column)[0], minlength=256)
            distinct, n = np.unique(np.append(hash_words(column)[0], np.full(learnt.num_rows, END)), return_counts=True)
            words.append(distinct)
            times.append(n)
            size += len(distinct)
            if size > COUNTED_WORDS:
                distinct, n = total()
                words, times, size = [distinct], [n], len(distinct)
                if size > COUNTED_WORDS // 2:
                    yield rows(WORD, distinct, n)
                    words, times, size = [], [], 0
        if words:
            yield rows(WORD, *total())
        yield rows(BYTE, np.arange(256), n_bytes)

    return (docs.select("doc_id", "text").mapInArrow(count, "kind int, item long, n long")
            .groupBy("kind", "item").agg(F.sum("n").alias("n")).where("n > 0"))


def frequent_words(counts: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the most frequent words, ``most`` of them or fewer, in order,
    and log10 of their counts with 0.1 added."""
    level = F.floor(F.log2("n")).cast("int")
    levels = counts.groupBy(level.alias("level")).agg(F.count("*").alias("words")).orderBy(F.desc("level")).collect()
    least, words = 64, 0
    for row in levels:  # one for each power of two
        words += row.words
        if words > most:
            break
        least = row.level
    table = counts.where(level >= least).select("item", "n").toArrow()
    hashes = table.column("item").to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return hashes[order], np.log10(table.column("n").to_numpy()[order] + 0.1)


def fit_model(docs: DataFrame, byte_counts: np.ndarray) -> tuple:
    """The prefix code, each predictor's table and the gates' first weights,
    all learnt from every training text."""
    code = prefix_code(byte_counts)
    fitted = count_contexts(docs, code)
    shared = docs.sparkSession.sparkContext.broadcast((code, fitted))
    weights = first_weights(*count_cells(docs, shared))
    shared.unpersist()
    return code, fitted, weights


def score_texts(docs: DataFrame, frequent: int = FREQUENT_WORDS) -> DataFrame:
    """Score every text: doc_id, held_out, n_tokens, n_known (tokens found in
    training), train_tokens, base_score (log10 probability by word
    frequencies, with 0.1 added to every count), score (log10 probability by
    the mixed model), bits_per_byte (of the model; the end of the text counts
    as a byte).

    Tokens are words with A-Z in lower case, then one end of text.  One row
    for every input row, ids or not, repeated ids too; a missing text is
    scored as an empty one.  Executors get the counts of the ``frequent``
    words; only the rare words of a text are shuffled to look theirs up."""
    docs = docs.select("doc_id", "text")
    counts = checkpoint(count_training(docs))
    words = counts.where(F.col("kind") == WORD)
    totals = words.agg(F.sum("n").alias("tokens"), F.count("*").alias("words")).first()
    byte_counts = np.zeros(256, np.int64)
    for row in counts.where(F.col("kind") == BYTE).collect():
        byte_counts[row["item"]] = row.n
    model = fit_model(docs, byte_counts)
    shared = docs.sparkSession.sparkContext.broadcast((model, frequent_words(words, frequent)))

    def score(batches):
        (code, fitted, weights), (known, logs) = shared.value
        row = TaskContext.get().partitionId() << 40
        for batch in (part for b in batches for part in chunks(b, 500_000)):
            column, n = batch.column("text"), batch.num_rows
            scores = mix(bit_events(column, code), fitted, weights, n)
            size = pc.fill_null(pc.binary_length(column), 0).cast(pa.int64())
            hashes, offsets = hash_words(column)
            hashes = np.append(hashes, np.full(n, END))
            texts = np.append(owners(offsets), np.arange(n))
            at = np.minimum(np.searchsorted(known, hashes), max(0, len(known) - 1))
            found = known[at] == hashes if len(known) else np.zeros(len(hashes), bool)
            rare, keys = ~found, np.arange(row, row + n)
            row += n
            nothing = pa.nulls(int(rare.sum()))
            sums = [np.bincount(texts, minlength=n), np.bincount(texts[found], minlength=n),
                    np.bincount(texts[found], logs[at[found]], n).astype(np.float64)]
            # A row for each text, and one for each of its rare words.
            columns = [
                (keys, keys[texts[rare]]), (np.zeros(n, bool), np.ones(len(nothing), bool)),
                (keys, hashes[rare].view(np.int64)), (batch.column("doc_id"), nothing), (size, nothing),
                (pa.array(scores, pa.float64()), nothing), *((pa.array(x), nothing) for x in sums)]
            yield pa.RecordBatch.from_arrays(
                [pa.concat_arrays([pa.array(a), pa.array(b).cast(pa.array(a).type)]) for a, b in columns], names)

    names = ["row", "is_word", "item", "doc_id", "n_bytes", "score", "n_tokens", "n_known", "logs"]
    key = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.mapInArrow(score, f"row long, is_word boolean, item long, doc_id {key}, n_bytes long, score double, "
                                  "n_tokens long, n_known long, logs double")
    looked_up = rows.join(words.select("item", F.lit(True).alias("is_word"), "n"), ["item", "is_word"], "left")
    log_count = F.when(F.col("is_word"), F.log10(F.coalesce("n", F.lit(0)) + 0.1)).otherwise(F.col("logs"))
    size = (totals.tokens or 0) + 0.1 * (totals.words + 1)
    return (looked_up.groupBy("row")
            .agg(F.max("doc_id").alias("doc_id"), F.max("n_bytes").alias("n_bytes"), F.max("score").alias("score"),
                 F.sum("n_tokens").alias("n_tokens"), F.sum(log_count).alias("log_counts"),
                 F.sum(F.when(F.col("is_word"), F.col("n").isNotNull().cast("long")).otherwise(F.col("n_known")))
                 .alias("n_known"))
            .select("doc_id", (F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary"))
                               % HOLD_OUT == 0).alias("held_out"),
                    "n_tokens", "n_known", F.lit(totals.tokens or 0).cast("long").alias("train_tokens"),
                    (F.col("log_counts") - F.col("n_tokens") * float(np.log10(size))).alias("base_score"), "score",
                    (-F.col("score") * float(np.log2(10)) / (F.col("n_bytes") + 1)).alias("bits_per_byte")))


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """``score_texts`` over the ``documents`` table."""
    return score_texts(read_table(spark, root, "documents"))
