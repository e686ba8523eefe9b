"""Decontamination, spelling variants and phrases against brute force, on small
made-up texts that share passages, and with odd rows among them."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from rentalytics.llm import decontamination, phrases, quotient_filters, spelling

LOWER = {u: u + 32 for u in range(65, 91)}
DOCS = "doc_id long, text string, lang string, row string, hit int, items string, word string, n int, a int"


def _documents(spark, texts, langs=(None,)):
    """Documents with further columns whose names the operators use as well."""
    rows = [(i, text, langs[i % len(langs)], "r", i, "x", "w", 7, 8) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def _texts(seed: int = 1, n: int = 60) -> tuple[list[str | None], list[str]]:
    """Random texts, of which some repeat passages, and the passages."""
    pick = random.Random(seed)
    vocabulary = ["Abend", "über", "café", "x1", "one", "TWO", "three", "naïve", "l'été", "end."]
    passages = [" ".join(pick.choices(vocabulary, k=k)) for k in (3, 9, 10, 11, 40, 40)]
    texts: list[str | None] = []
    for _ in range(n):
        words = pick.choices(vocabulary, k=pick.randrange(60))
        words[len(words) // 2:len(words) // 2] = [pick.choice(passages).encode().upper().decode()] * pick.choice([0, 0, 1, 2])
        texts.append(pick.choice([" ", "\n", ", "]).join(words))
    return [None, "", "  ", "one", texts[0], *texts, "a b " * 20_000 + passages[4]], passages


def _overlaps(text: str | None, items: list[tuple[object, str | None]], size: int = 10):
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    words, hit, named = pattern.findall((text or "").translate(LOWER)), set(), set()
    for item, passage in items:
        own = pattern.findall((passage or "").translate(LOWER))
        length = min(size, len(own))
        windows = {tuple(own[i:i + length]) for i in range(len(own) - length + 1)} if own else set()
        for i in range(len(words) - length + 1):
            if tuple(words[i:i + length]) in windows:
                hit.update(range(i, i + length))
                named.add("" if item is None else str(item))
    return len(words), len(hit), sorted(named)


@pytest.mark.parametrize("most", [decontamination.MAX_CHARS, 100])
def test_overlaps_equal_brute_force(spark, most):
    """Also where the benchmark is larger than one table may be."""
    texts, passages = _texts()
    items = [*enumerate(passages), (0, passages[0]), (None, "one two three"), (50, None), (51, "..."), (9, passages[5])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_overlaps(_documents(spark, texts), benchmark, most=most).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found} == {
        i: _overlaps(text, items) for i, text in enumerate(texts)}
    assert len(found) == len(texts) and sum(r.n_hit > 0 for r in found) > 10


def test_removing_overlaps(spark):
    passage = "alpha beta gamma delta epsilon zeta eta theta iota kappa"
    texts = ["Clean text stays, as it is.", None, f"Before it all, some words: {passage.upper()}! And words after it, so many.",
             passage, "", "alpha beta gamma"]
    docs = _documents(spark, texts)
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    kept = decontamination.remove_overlaps(docs, benchmark)
    assert kept.dtypes == docs.dtypes and {r.doc_id: r.text for r in kept.collect()} == {
        0: texts[0], 1: None, 2: "Before it all, some words: ! And words after it, so many.", 4: "", 5: texts[5]}
    whole = decontamination.remove_overlaps(docs, benchmark, most_removed=0)
    assert {r.doc_id for r in whole.collect()} == {0, 1, 4, 5}
    assert decontamination.remove_overlaps(docs, benchmark.limit(0)).count() == len(texts)
    assert decontamination.find_overlaps(docs.limit(0), benchmark).count() == 0


def _near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_variants_equal_brute_force(spark):
    pick = random.Random(4)
    words = {"".join(pick.choices("aabé", k=pick.randrange(1, 6))): pick.choice([1, 2, 5, 30, 30, 200, 1000, 9000])
             for _ in range(400)}
    found = spelling.group_variants(spark.createDataFrame(list(words.items()), "word string, n long"),
                                    min_length=2, min_count=2).collect()
    known = {w: n for w, n in words.items() if len(w) >= 2 and n >= 2}
    near = {w: [x for x in known if _near(w, x)] for w in known}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda x: (-known[x], x), default=None)
        if best and known[best] >= 5 * known[word]:
            form[word] = best

    def root(word):
        return root(form[word]) if word in form else word

    assert {r.word: tuple(r)[1:] for r in found} == {
        w: (form.get(w), root(w), n, len(near[w]), known.get(form.get(w))) for w, n in known.items()}
    assert any(root(w) != form[w] for w in form) and len(found) == len(known)


def test_words_of_texts(spark):
    texts = ["Straße, straßE; L'Été été", None, "", "straße漢字straße ab1ab"]
    counts = {r.word: r.n for r in spelling.count_words(_documents(spark, texts)).collect()}
    assert counts == {"straße": 4, "l": 1, "Été": 1, "été": 1, "ab": 2}
    assert spelling.word_variants(_documents(spark, texts).limit(0)).count() == 0
    assert [r.root for r in spelling.word_variants(_documents(spark, ["colour " * 40 + "colours " * 5])).collect()] == [
        "colour", "colour"]


def _phrases(docs, min_count: int, top: int):
    counts, totals, rows = {}, Counter(), []
    for lang, text in docs:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for n in range(1, 5):
                own.update(zip(*(words[i:] for i in range(n))))
    for lang, own in counts.items():
        good = {p: a for p, a in own.items() if len(p) > 1 and a >= min_count}
        found = []
        for p, a in good.items():
            if any(100 * b >= 80 * a for q, b in good.items() if len(q) > len(p)
                   and any(q[i:i + len(p)] == p for i in range(len(q)))):
                continue
            score, k = min((2_000_000 * a // (own[p[:k]] + own[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        rows += [(lang, i, p.decode(), -a, left, right, totals[lang], -score)
                 for i, (score, a, p, left, right) in enumerate(sorted(found)[:top], 1)]
    return sorted(rows)


@pytest.mark.parametrize("shared", [{}, {"shared_pairs": 0}, {"shared_words": 0}])
def test_phrases_equal_brute_force(spark, shared):
    """Also where the frequent words or pairs are too many to share."""
    texts, _ = _texts(2, 200)
    langs = ("en", None, "und", "fr")
    docs = _documents(spark, [*texts[:-1], "so so so so so. so so " * 10], langs)
    found = phrases.collocations(docs, min_count=4, top=25, **shared).collect()
    want = _phrases([(r.lang, r.text) for r in docs.collect()], 4, 25)
    assert sorted(map(tuple, found)) == want and len(want) == 75


def test_phrases_of_nothing(spark):
    for docs in (_documents(spark, [None, "", "one two"]), _documents(spark, ["x"]).limit(0)):
        assert phrases.collocations(docs).count() == 0


@pytest.mark.parametrize("half, shard", [(5, 5), (18, 6), (21, 5), (36, 6), (42, 5), (44, 12)])
def test_filters_lose_nothing(half, shard):
    layout, pick = quotient_filters.Layout(half, shard), np.random.default_rng(half)
    pairs = pick.integers(0, min(2**half, 60), (2, 5000)).astype(np.uint64) * np.uint64(max(1, 2**half // 61))
    filters = [quotient_filters.CountingFilter(layout, most=1000) for _ in range(3)]
    written = []
    for i in range(0, 5000, 500):
        own = filters[i // 500 % 3]
        own.add(*pairs[:, i:i + 500])
        if own.full():
            written += own.shards()
    for own in filters:
        written += own.shards()
    counts = Counter()
    for number in {row[0] for row in written}:
        entries = quotient_filters.merge([quotient_filters.read_shard(layout, *row) for row in written if row[0] == number])
        for left, right, n in zip(*layout.join(*entries[:2]), entries[2]):
            assert (left, right) not in counts
            counts[int(left), int(right)] = int(n)
    assert counts == Counter(zip(*pairs.tolist()))


def test_frequent_phrases_take_little_memory_of_the_caller(spark):
    """Words and pairs come as columns, not as an object for each of them."""
    docs = spark.range(2000).selectExpr(
        "'en' AS lang", "array_join(transform(sequence(0, 39), i -> concat('w', id * 40 + i)), ' ') AS text")
    tracemalloc.start()
    try:
        found = phrases.count_phrases(docs, min_count=1)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found.count() == 1 + 80_000 + 2000 * (39 + 38 + 37)
    assert peak < 10_000_000
