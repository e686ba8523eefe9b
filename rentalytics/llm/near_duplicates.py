"""Near-duplicate documents by minwise hashing and a chosen-path join.

A document is the set of its shingles of five words.  Sixty-four minwise
tokens, the least shingles under as many random orders, stand for a set: two
sets agree on each with a chance equal to their Jaccard similarity.

Documents that agree on all tokens of a band meet at a node.  Nodes with the
same members count once, and all members of a node are compared on their full
sets in one task.  Crowds that are too large for that are first cleared of
documents with so many shingles of their own that they can have no partner.
Then they are compared with a centre, the one whose tokens are the most common,
which among copies is the text they were made from, and branch by further
tokens until they fit.  Documents that are linked already need no comparison
with each other there but stay as partners for the rest.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentalytics.llm.components import checkpoint, components
from rentalytics.llm.words import chunks, hash_words, mix
from rentalytics.sources.tables import read_table

SHINGLE_WORDS = 5
#: Similar means 100 * intersection >= MIN_PERCENT * union.
MIN_PERCENT = 75

TOKENS = 64
#: Bands, and tokens of each; two sets of the least similarity miss each other
#: in all bands with a chance of (1 - 0.75 ** 3) ** 21, one in 100,000.
BANDS, BAND_TOKENS = 21, 3
#: A large crowd branches by one further token, and one in so many by a second.
#: These 1.5 branches are more than the inverse of the least similarity, so that
#: the common paths of similar sets do not thin out on the way.
SECOND_BRANCH = 2
#: Comparisons, and shingles of all members, up to which a crowd is compared on
#: full sets by one task: some seconds of work and 200 MB at most.
CROWD_PAIRS = 2**24
CROWD_ITEMS = 2**20
#: Share of equal tokens from which a pair is confirmed on full sets: over
#: four standard deviations below the least similarity.
MIN_AGREEMENT = 0.5


def shingles(words: np.ndarray) -> np.ndarray:
    """The distinct shingles of a sequence of word hashes, sorted; fewer words
    than a shingle has make one shingle."""
    size = min(SHINGLE_WORDS, len(words))
    if not size:
        return words
    total = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        total = total * np.uint64(0xBF58476D1CE4E5B9) + words[i:len(words) - size + 1 + i]
    return np.unique(mix(total))


def minwise_tokens(items: np.ndarray) -> np.ndarray:
    """The set's least item under each of TOKENS random orders."""
    seeds = np.random.default_rng(5).integers(1, 2**63, (2, TOKENS), np.uint64)
    factors, shifts = seeds[0] | np.uint64(1), seeds[1]
    least = np.full(TOKENS, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(items), 4096):
        least = np.minimum(least, (items[i:i + 4096, None] * factors + shifts).min(axis=0))
    return (least >> np.uint64(33)).astype(np.int32)


def _per_text(docs: DataFrame, columns: str, describe) -> DataFrame:
    """``describe`` of each text's shingles, after doc_id."""
    def apply(batches):
        for batch in (part for b in batches for part in chunks(b)):
            words, at = hash_words(batch.column("text"))
            rows = [describe(shingles(words[a:b])) for a, b in zip(at, at[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(zip(*rows), types))], names)

    types = {"long": pa.int64(), "array<int>": pa.list_(pa.int32()), "array<long>": pa.list_(pa.int64())}
    names, kinds = zip(*(c.split() for c in f"doc_id x, {columns}".split(", ")))
    types, names = [types[k] for k in kinds[1:]], list(names)
    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(apply, f"doc_id {key}, {columns}")


def set_id(items: np.ndarray) -> int | None:
    """A number for a set of shingles; None for the empty set."""
    digest = hashlib.blake2b(items.tobytes(), digest_size=8).digest()
    return int.from_bytes(digest, "big", signed=True) if len(items) else None


def sketches(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, set_id and minwise tokens of each text."""
    return _per_text(docs, "n_shingles long, set_id long, tokens array<int>",
                     lambda s: (len(s), set_id(s), minwise_tokens(s)))


def full_sets(docs: DataFrame) -> DataFrame:
    """doc_id, set_id and all shingles of each text."""
    return _per_text(docs, "set_id long, items array<long>",
                     lambda s: (set_id(s), s.view(np.int64)))


def agreement(left: Column, right: Column) -> Column:
    """Share of equal minwise tokens."""
    same = F.zip_with(left, right, lambda a, b: (a == b).cast("int"))
    return F.aggregate(same, F.lit(0), lambda n, x: n + x) / TOKENS


def _meet(rows: DataFrame, groups: DataFrame | None = None) -> DataFrame:
    """Crowds: rows (set_id, size, node) of nodes where sets of different groups
    meet, with each set's group, the node's largest group (``main``) and whether
    the node fits one task (``whole``).  ``groups`` (node, component) are the
    sets linked so far; any other set is its own group.  Of nodes with the same
    members one is left."""
    if groups is None:
        rows = rows.withColumn("group", F.col("set_id"))
    else:
        rows = (rows.join(groups.toDF("set_id", "group"), "set_id", "left")
                .withColumn("group", F.coalesce("group", "set_id")))
    sums = [F.sum("count").alias("count"), F.sum("size").alias("size"),
            F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y")]
    own = [F.count("*").alias("count"), F.sum("size").alias("size"), F.bit_xor(F.xxhash64("set_id")).alias("x"),
           F.bit_xor(F.xxhash64("set_id", F.lit(1))).alias("y")]
    if groups is None:
        nodes = rows.groupBy("node").agg(*own, F.lit(1).cast("long").alias("most"), F.min("group").alias("main"))
    else:
        nodes = rows.groupBy("node", "group").agg(*own).groupBy("node").agg(
            F.max("count").alias("most"), F.max(F.struct("count", "group"))["group"].alias("main"), *sums)
    whole = (F.col("count") * (F.col("count") - F.col("most")) <= CROWD_PAIRS) & (F.col("size") <= CROWD_ITEMS)
    nodes = (nodes.where("count > most").withColumn("whole", whole).groupBy("count", "x", "y")
             .agg(F.min(F.struct("node", "main", "whole")).alias("n")).select("n.*"))
    return checkpoint(rows.join(nodes, "node"))


def _branch(crowds: DataFrame, tokens: DataFrame) -> DataFrame:
    """The nodes (set_id, size, node) that the members of crowds go on to."""
    token = lambda i: F.get("tokens", F.pmod(F.xxhash64("node", F.lit(i)), F.lit(TOKENS)).cast("int"))
    second = F.when(F.pmod(F.xxhash64("node"), F.lit(SECOND_BRANCH)) == 0,
                    F.xxhash64("node", F.lit(1), token(1)))
    return crowds.join(tokens, "set_id").select("set_id", "size", F.explode(F.array_compact(F.array(
        F.xxhash64("node", F.lit(0), token(0)), second))).alias("node"))


def _agreeing(pairs: DataFrame, tokens: DataFrame) -> DataFrame:
    """The distinct pairs (a, b) that may be similar by their tokens, with the
    agreement of these."""
    return (pairs.distinct()
            .join(tokens.toDF("a", "left"), "a").join(tokens.toDF("b", "right"), "b")
            .select("a", "b", agreement(F.col("left"), F.col("right")).alias("agreement"))
            .where(F.col("agreement") >= MIN_AGREEMENT))


def confirmed(pairs: DataFrame, items: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full sets (set_id, items) are similar."""
    common = F.size(F.array_intersect("left", "right"))
    return (pairs.select("a", "b")
            .join(items.toDF("a", "left"), "a").join(items.toDF("b", "right"), "b")
            .where(100 * common >= MIN_PERCENT * (F.size("left") + F.size("right") - common))
            .select("a", "b"))


def partnered(crowds: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of crowds (set_id, node) whose sets may be similar to another
    set there.  What two sets have in common is at most what one of them shares
    with any set at all, so a set with too many shingles of its own has no
    partner.  Texts that fill one template with their own words leave here."""
    members = items.join(crowds.select("set_id").distinct(), "set_id", "left_semi")
    own = (members.select("set_id", F.explode("items").alias("item"))
           .groupBy("item").agg(F.count("*").alias("n"), F.min("set_id").alias("set_id")).where("n = 1")
           .groupBy("set_id").agg(F.count("*").alias("own")))
    size = F.size("items")
    alone = own.join(members.select("set_id", size.alias("size")), "set_id").where(
        100 * (F.col("size") - F.col("own")) < MIN_PERCENT * F.col("size"))
    return crowds.join(alone.select("set_id"), "set_id", "left_anti")


def similar_members(crowd: pa.Table) -> pa.Table:
    """The links within one crowd (set_id, items, outside), as pairs (a, b) of
    each set and the first one that links lead to.  Sets that are not
    ``outside`` are linked with each other already."""
    lists = crowd["items"].combine_chunks()
    ids, sizes = crowd["set_id"].to_numpy(), lists.value_lengths().to_numpy()
    rows = np.flatnonzero(crowd["outside"].to_numpy())
    _, item, count = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
    shared = count > 1
    owner = np.repeat(np.arange(len(ids)), sizes)[shared[item]]
    item = (np.cumsum(shared) - 1)[item[shared[item]]]
    common = np.zeros((len(rows), len(ids)), np.float32)
    width = 2**22 // len(ids) + 1
    for start in range(0, np.count_nonzero(shared), width):
        here = (item >= start) & (item < start + width)
        holds = np.zeros((len(ids), min(width, np.count_nonzero(shared) - start)), np.float32)
        holds[owner[here], item[here] - start] = 1
        common += holds[rows] @ holds.T
    # In parts, as whole matrices of numbers would take many times the memory.
    parts = [slice(i, i + 2**20 // len(ids) + 1) for i in range(0, len(rows), 2**20 // len(ids) + 1)]
    similar = [100 * common[p].astype(np.int64) >= MIN_PERCENT * (sizes[rows[p], None] + sizes - common[p])
               for p in parts]
    first = np.arange(len(ids))
    while True:
        lower = first.copy()
        for p, links in zip(parts, similar):
            own = rows[p]
            lower[own] = np.minimum(lower[own], np.where(links, first, len(ids)).min(axis=1))
            lower = np.minimum(lower, np.where(links, first[own, None], len(ids)).min(axis=0))
        lower = lower[lower]
        if (lower == first).all():
            break
        first = lower
    linked = first != np.arange(len(ids))
    return pa.table({"a": ids[first[linked]], "b": ids[linked]})


def _links_in_whole(crowds: DataFrame, items: DataFrame) -> DataFrame:
    """The links within the crowds that fit one task."""
    return checkpoint(crowds.where("whole").select("node", "set_id", (F.col("group") != F.col("main")).alias("outside"))
                      .join(items, "set_id").groupBy("node").applyInArrow(similar_members, "a long, b long"))


def _links_in_large(crowds: DataFrame, links: DataFrame, tokens: DataFrame, items: DataFrame) -> DataFrame:
    """``links`` and those within crowds that do not fit one task.  A centre is
    one of the members with the most common tokens, another in every crowd."""
    crowds = _meet(partnered(crowds.select("set_id", "size", "node"), items))
    members = checkpoint(tokens.join(crowds.select("set_id").distinct(), "set_id", "left_semi"))
    each = members.select("set_id", F.posexplode("tokens").alias("order", "token"))
    common = checkpoint(each.join(each.groupBy("order", "token").count(), ["order", "token"])
                        .groupBy("set_id").agg(F.floor(32 * F.log2(F.sum("count"))).alias("common")))
    while not crowds.isEmpty():
        links = links.union(_links_in_whole(crowds, items))
        large = crowds.where("NOT whole")
        centres = (large.join(common, "set_id").groupBy("node")
                   .agg(F.max(F.struct("common", F.xxhash64("node", "set_id"), "set_id", "group")).alias("c"))
                   .select("node", F.col("c.set_id").alias("centre"), F.col("c.group").alias("of_centre")))
        others = checkpoint(large.join(centres, "node").where("set_id != centre"))
        near = checkpoint(_agreeing(others.where("group != of_centre").select("set_id", "centre")
                                    .toDF("a", "b"), members))
        # Pairs within a component need no test, so each set's best one goes first.
        best = near.groupBy("a").agg(F.max(F.struct("agreement", "b"))["b"].alias("b"))
        links = links.union(checkpoint(confirmed(best, items)))
        groups = components(links)
        rest = (near.join(groups.toDF("a", "of_a"), "a", "left").join(groups.toDF("b", "of_b"), "b", "left")
                .where(F.coalesce("of_a", "a") != F.coalesce("of_b", "b")))
        links = links.union(checkpoint(confirmed(rest, items)))
        crowds = _meet(_branch(others.select("set_id", "size", "node"), members), components(links))
    return links


def linked_sets(docs: DataFrame, sets: DataFrame) -> DataFrame:
    """The component of each set (set_id, doc_id, size, tokens) that is similar
    to another: node, component."""
    tokens = sets.select("set_id", "tokens")
    bands = F.array(*[F.xxhash64(F.lit(i), F.slice("tokens", BAND_TOKENS * i + 1, BAND_TOKENS)) for i in range(BANDS)])
    crowds = _meet(sets.select("set_id", "size", F.explode(bands).alias("node")))
    used = crowds.select("set_id").distinct()
    texts = docs.join(sets.join(used, "set_id", "left_semi").select("doc_id"), "doc_id", "left_semi")
    items = checkpoint(full_sets(texts).where(F.col("set_id").isNotNull())
                       .groupBy("set_id").agg(F.any_value("items").alias("items")))
    links = _links_in_whole(crowds, items)
    large = crowds.where("NOT whole")
    return components(links if large.isEmpty() else _links_in_large(large, links, tokens, items))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of similar documents: doc_id, n_shingles, component_id, kept.

    ``component_id`` is the lowest doc_id that links lead to, and only that
    document is kept.  Texts without words, or missing ones, are linked with
    nothing.  Rows that repeat a doc_id are kept or dropped together.  A row
    without a doc_id is always kept, and linked with exact copies only.
    """
    docs = docs.select("doc_id", "text")
    all_sketches = checkpoint(sketches(docs))
    sets = checkpoint(all_sketches.where(F.col("set_id").isNotNull()).groupBy("set_id")
                      .agg(F.min("doc_id").alias("doc_id"), F.any_value("n_shingles").alias("size"),
                           F.any_value("tokens").alias("tokens")))
    groups = linked_sets(docs, sets)
    lowest = (sets.select("set_id", "doc_id").join(groups.toDF("set_id", "component"), "set_id", "left")
              .withColumn("component", F.coalesce("component", "set_id")))
    lowest = checkpoint(lowest.join(lowest.groupBy("component").agg(F.min("doc_id").alias("component_id")),
                                    "component").select("set_id", "component_id"))
    own = F.coalesce("component_id", "doc_id")
    return (all_sketches.select("doc_id", "n_shingles", "set_id").join(lowest, "set_id", "left")
            .select("doc_id", "n_shingles", own.alias("component_id"),
                    F.coalesce(F.col("doc_id") == own, F.lit(True)).alias("kept")))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents with one of each group of similar ones."""
    dropped = near_duplicates(docs).where("NOT kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """``near_duplicates`` over the ``documents`` table."""
    return near_duplicates(read_table(spark, root, "documents"))
