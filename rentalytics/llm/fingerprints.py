"""Document fingerprints: Merkle trees over sections, paragraphs and sentences.

A blank line starts a new section, a newline ends a paragraph, and sentence
ends split a paragraph into leaves.  Separators stay with the text before
them, so the leaves joined together are the text.  Every inner node hashes the
list of its children.  Equal texts therefore have equal roots, and where two
roots differ, following the differing branches leads to the edit.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentalytics.sources.tables import read_table

SECTION_START = r"(?<=\n)(?=[ \t\r]*\n)"
PARAGRAPH_END = r"(?<=\n)"
SENTENCE_END = r"(?<=[.!?] )"

ROWS_PER_BLOCK = 1000


def tree(text: Column) -> Column:
    """Sections of paragraphs of sentence hashes: array<array<array<bigint>>>.
    An empty text is one empty sentence."""
    return F.transform(
        F.split(text, SECTION_START, -1),
        lambda section: F.transform(
            F.split(section, PARAGRAPH_END, -1),
            lambda paragraph: F.transform(F.split(paragraph, SENTENCE_END, -1),
                                          lambda sentence: F.xxhash64(sentence))))


def paragraph_nodes(tree: Column) -> Column:
    """The hash of every paragraph, by section: array<array<string>>."""
    return F.transform(tree, lambda section: F.transform(
        section, lambda leaves: F.sha2(F.array_join(leaves.cast("array<string>"), ","), 256)))


def root(nodes: Column) -> Column:
    """The root over ``paragraph_nodes``: 64 hexadecimal digits."""
    sections = F.transform(nodes, lambda section: F.sha2(F.array_join(section, ","), 256))
    return F.sha2(F.array_join(sections, ","), 256)


def likeness(left: Column, right: Column) -> Column:
    """Share of the distinct leaves of two trees that both have, from 0 to 1
    (twice the common ones over the sum of both counts)."""
    a, b = (F.array_distinct(F.flatten(F.flatten(t))) for t in (left, right))
    return 2.0 * F.size(F.array_intersect(a, b)) / (F.size(a) + F.size(b))


def changed_paragraphs(left: Column, right: Column) -> Column:
    """Where two trees of ``paragraph_nodes`` differ: (section, paragraph)
    positions, from 0, of the paragraphs of ``left`` that ``right`` does not
    have at the same place.  Sections with equal nodes are not entered."""
    def within(section, i):
        other = F.coalesce(F.get(right, i), F.array().cast("array<string>"))
        changed = F.transform(section, lambda node, j: F.when(
            ~F.get(other, j).eqNullSafe(node),
            F.struct(i.alias("section"), j.alias("paragraph"))))
        return F.when(~section.eqNullSafe(other), F.filter(changed, lambda x: x.isNotNull()))

    return F.flatten(F.filter(F.transform(left, within), lambda x: x.isNotNull()))


def _blocks_at_or_below(key: Column, bounds: list[int]) -> Column:
    """How many of the sorted ``bounds`` are at most ``key``, by a search in
    two steps, so that a row compares with about two square roots of them.
    The table of bounds is a constant, which Spark parses once and not for
    every row."""
    step = max(1, int(len(bounds) ** 0.5))
    chunks = [bounds[i:i + step] for i in range(0, len(bounds), step)]
    table = F.from_json(F.lit(json.dumps(chunks)), "array<array<bigint>>")
    chunk = F.size(F.filter(table, lambda c: F.get(c, F.lit(0)) <= key)) - 1
    inside = F.size(F.filter(F.get(table, chunk), lambda b: b <= key))
    return F.when(chunk < 0, 0).otherwise(chunk * step + inside)


def with_next_text(docs: DataFrame, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Each document with the text of the next one in descending order of
    ``doc_id``; the last gets the first one's.  Columns: doc_id, text, tree
    (``tree``), next_text, next_tree.

    The ids' quantiles cut the order into blocks of about ``rows_per_block``
    rows, each sorted by itself; every text is shuffled once.  A block also
    receives the first document of the block after it.  Rows without an id
    come last; rows with equal ids are ordered by their texts.  Trees are
    built between the sort and the step to the next row, so that each text is
    split once and no tree is shuffled or sorted.
    """
    key = F.coalesce("doc_id", F.lit(-2**63))
    n = docs.count() // rows_per_block + 1
    bounds = []
    if n > 1:
        cuts = docs.select(F.percentile_approx(
            key, [i / n for i in range(1, n)], min(100 * n, 2**31 - 1))).first()[0]
        bounds = sorted(set(cuts))
    block = _blocks_at_or_below(key, bounds) if bounds else F.lit(0)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                       key.alias("key"), block.alias("block"))
    # One row a block: which block ends where this one starts.
    order = Window.orderBy(F.desc("block"))
    starts = (rows.groupBy("block").agg(F.max("key").alias("first_key"))
              .select("first_key", F.coalesce(
                  F.lag("block").over(order),
                  F.min("block").over(order.rowsBetween(Window.unboundedPreceding,
                                                        Window.unboundedFollowing)))
                  .alias("block_before")))
    placed = (rows.join(F.broadcast(starts), rows.key == starts.first_key, "left")
              .withColumn("place", F.explode(F.filter(
                  F.array(F.struct(F.col("block"), F.lit(False).alias("borrowed")),
                          F.struct(F.col("block_before").alias("block"),
                                   F.lit(True).alias("borrowed"))),
                  lambda p: p["block"].isNotNull())))
              .select("doc_id", "text", "key", "place.block", "place.borrowed"))
    order = ("borrowed", F.desc("key"), "text")
    in_block = Window.partitionBy("block").orderBy(*order)
    return (placed.repartition("block").sortWithinPartitions("block", *order)
            .withColumn("tree", tree(F.col("text")))
            .withColumns({"next_text": F.lead("text").over(in_block),
                          "next_tree": F.lead("tree").over(in_block)})
            .where(~F.col("borrowed")).select("doc_id", "text", "tree", "next_text", "next_tree"))


def fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint of each document: doc_id, n_chars, fingerprint (the root)
    and tree (``tree``), one row for every input row."""
    text = F.coalesce("text", F.lit(""))
    return (docs.select("doc_id", F.length(text).cast("long").alias("n_chars"),
                        tree(text).alias("tree"))
            .withColumn("fingerprint", root(paragraph_nodes(F.col("tree")))))


def compare_edited_texts(docs: DataFrame) -> DataFrame:
    """How fingerprints respond to an edit and to another document.

    In the edited text, the second half (rounded down) is replaced by as many
    characters from the start of the next document (``with_next_text``), or
    by all of it where it is shorter.  ``near_edited`` and ``near_next`` are
    the ``likeness`` to the edited text and to the next document;
    ``n_changed_paragraphs`` counts the paragraphs the edit touched.  One row
    for every input row; a missing text is fingerprinted as an empty one.
    """
    size = F.length("text")
    half = F.floor(size / 2).cast("int")
    return (with_next_text(docs)
            .select("doc_id", "tree", "next_tree", size.cast("long").alias("n_chars"),
                    F.concat(F.substring("text", F.lit(1), size - half),
                             F.substring("next_text", F.lit(1), half)).alias("edited"))
            .select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                    F.col("tree").alias("own_tree"), tree(F.col("edited")).alias("edited_tree"),
                    "next_tree")
            .withColumn("own_nodes", paragraph_nodes(F.col("own_tree")))
            .withColumn("edited_nodes", paragraph_nodes(F.col("edited_tree")))
            .select("doc_id", "n_chars", "edited_sha256",
                    root(F.col("own_nodes")).alias("fingerprint"),
                    root(F.col("edited_nodes")).alias("edited_fingerprint"),
                    likeness(F.col("own_tree"), F.col("edited_tree")).alias("near_edited"),
                    likeness(F.col("own_tree"), F.col("next_tree")).alias("near_next"),
                    F.size(changed_paragraphs(F.col("own_nodes"), F.col("edited_nodes")))
                    .alias("n_changed_paragraphs")))


def document_fingerprints(spark: SparkSession, root_dir: str) -> DataFrame:
    """``compare_edited_texts`` over the ``documents`` table."""
    return compare_edited_texts(read_table(spark, root_dir, "documents"))
