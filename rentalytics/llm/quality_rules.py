"""Quality rules that clean a text line by line before judging it.

Lines that are navigation, boilerplate, symbols, shouting or one repeated
word, and longer lines without a sentence's end, are removed.  A document
that loses too much of its text is rejected, and so is one that is too short
or too repetitive as a whole.
"""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentalytics.llm.batches import map_texts
from rentalytics.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEATED_SHARE = 0.5
MAX_REMOVED_SHARE = 0.4

WHITE_SPACE = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"

#: Prose ends a line with these marks, closing quotes or brackets, or at least
#: has a sentence's end within the line.
PROSE = re.compile(r"""[.!?:;,…。！？：；，؟।"'”’»)\]}]\s*$|[.!?…。！？؟।]\s""")
BOILERPLATE = re.compile(
    r"all rights reserved|terms of (use|service)|privacy policy|accept (all )?cookies|"
    r"click here|sign up|log ?in to|subscribe to our|share (this|on)|enable javascript", re.I)


def bad_line(line: str) -> bool:
    """Whether a rule removes this line.  Blank lines stay."""
    words = line.split()
    if not words:
        return False
    n = len(words)
    marks = sum(map(line.count, "#*$%&|<>"))
    if marks >= 3 and marks >= n / 4:  # navigation bars and symbol noise
        return True
    if n >= 3 and line.isupper():
        return True
    if n >= 5 and Counter(words).most_common(1)[0][1] > n / 2:
        return True
    if n <= 20 and BOILERPLATE.search(line):
        return True
    return n >= 3 and not PROSE.search(line)


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    covered = end = 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered += i + 3 - max(i, end)
            end = i + 3
    return covered


def judge(text: str) -> tuple:
    """The measures of a text, both verdicts and the text without its bad
    lines, as in ``judge_quality``."""
    data = text.encode()
    words = data.split()
    lines = text.split("\n")
    seen: set[str] = set()
    n_duplicates = 0
    for line in lines:
        if line in seen:
            n_duplicates += 1
        elif line.strip(WHITE_SPACE.decode()):
            seen.add(line)
    n, repeated = len(words), repeated_words(words)
    failed = n < MIN_WORDS or repeated > MAX_REPEATED_SHARE * n
    good = [line for line in lines if not bad_line(line)]
    removed = n - len("\n".join(good).encode().split()) if len(good) < len(lines) else 0
    return (n, len(text) - (len(data) - len(data.translate(None, WHITE_SPACE))),
            len(data) - len(data.translate(None, SYMBOLS)), n_duplicates, repeated, failed,
            not failed and removed <= MAX_REMOVED_SHARE * n, removed, "\n".join(good))


def judge_quality(docs: DataFrame) -> DataFrame:
    """Measure and judge each text; words are runs without ASCII white space.

    Returns doc_id, n_words, word_chars (characters in words), n_symbols,
    n_dup_lines (lines equal to an earlier one), n_repeat_words
    (``repeated_words``), base_failed (under MIN_WORDS words, or more than
    MAX_REPEATED_SHARE of them repeated), kept (not failed, and the line rules
    removed at most MAX_REMOVED_SHARE of the words), n_removed_words and
    clean_text.  One row for every input row; a missing text has no words.
    """
    return map_texts(docs, lambda: judge,
                     "n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                     "n_repeat_words long, base_failed boolean, kept boolean, "
                     "n_removed_words long, clean_text string")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """``judge_quality`` over the ``documents`` table, without the texts."""
    return judge_quality(read_table(spark, root, "documents")).drop("clean_text")


def keep_quality(docs: DataFrame) -> DataFrame:
    """The documents that the rules keep, without their bad lines; n_chars
    follows the new text."""
    def clean(batches):
        import pyarrow as pa
        import pyarrow.compute as pc
        for batch in batches:
            rows = [judge(text or "") for text in batch.column("text").to_pylist()]
            at = batch.schema.get_field_index("text")
            batch = batch.set_column(at, "text", pa.array([r[-1] for r in rows], pa.string()))
            yield batch.filter(pc.equal(pa.array([r[6] for r in rows], pa.bool_()), True))

    kept = docs.mapInArrow(clean, docs.schema)
    return kept.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else kept
