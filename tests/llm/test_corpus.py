"""Text-corpus operators against brute-force versions and exact round trips,
on small made-up documents with missing, empty, repeated and odd texts."""

from __future__ import annotations

import hashlib
import math
import random
import re
import string
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from rentalytics.llm import (
    context_mixing,
    fingerprints,
    near_duplicates,
    packing,
    quality_classifier,
    quality_rules,
    secrets,
    sentencepiece_transducer,
    token_counts,
    url_filters,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, count long, node string"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    make = lambda n: " ".join("".join(rng.choices("abdeiorst", k=rng.randint(2, 7))) for _ in range(n))
    texts = [f"{make(60).capitalize()}.\n{make(30)}." for _ in range(60)]
    texts += [texts[0], texts[1].replace(texts[1].split()[50], "changed", 1), texts[2].upper()]
    # The credentials are made up for the test.
    texts += [None, "", "word", " \n\t ", "é😀 ▁ a  b\n\n c", "x " * 3000, make(9) + ' token = "abcd1234efgh"',
              "AKIA" + "A1B2" * 4 + " and " + "0f" * 20]
    return [(i, t, "en", None if i % 7 == 0 else "s", len(t or ""), 1, "n") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_fingerprints_follow_edits(docs, rows):
    got = {r.doc_id: r for r in fingerprints.compare_edited_texts(docs).collect()}
    order = sorted(rows, reverse=True)
    for (i, text, *_), (_, after, *_) in zip(order, order[1:] + order[:1]):
        text, after = text or "", after or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert (got[i].fingerprint == got[i].edited_fingerprint) == (text == edited)
    assert got[0].fingerprint == got[60].fingerprint != got[1].fingerprint


def test_blocks_do_not_change_the_next_text(docs):
    whole, cut = ({r.doc_id: r.next_text for r in fingerprints.with_next_text(docs, n).collect()}
                  for n in (1000, 5))
    assert whole == cut


def test_each_text_is_split_once(docs):
    """The next document brings its tree along; only the edited text needs
    another one.  Trees are neither shuffled nor sorted."""
    plan = fingerprints.compare_edited_texts(docs)._jdf.queryExecution().executedPlan().toString()
    assert plan.count(f"{fingerprints.SENTENCE_END}, -1)") == 2
    own = next(line for line in plan.splitlines() if fingerprints.SENTENCE_END in line and "text" in line
               and "edited" not in line)
    below = plan[plan.index(own) + len(own):].splitlines()
    assert "Sort [block" in below[1] and "Exchange hashpartitioning(block" in below[2]


def test_likeness_to_the_next_document_with_missing_and_repeated_ids(spark):
    rows = [(5, "A b. C d.\n\nE."), (5, "A b. x\n"), (None, "C d.\n"), (None, None), (3, ""), (2, "A b. C d.\n"),
            (None, "A b. C d.\n")]

    def leaves(text):
        return {leaf for section in re.split(fingerprints.SECTION_START, text or "")
                for paragraph in re.split(fingerprints.PARAGRAPH_END, section)
                for leaf in re.split(fingerprints.SENTENCE_END, paragraph)}

    order = sorted(rows, key=lambda r: (-(r[0] or 0), r[1] or ""))
    want = []
    for (i, text), (_, after) in zip(order, order[1:] + order[:1]):
        a, b = leaves(text), leaves(after)
        want.append((i, len(text or ""), 2 * len(a & b) / (len(a) + len(b))))
    got = fingerprints.compare_edited_texts(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(str, want)) == sorted(str(tuple(r)) for r in got.select("doc_id", "n_chars", "near_next").collect())


def test_block_bounds_are_parsed_once(spark):
    """Parsed for every row, they would cost the square of the documents."""
    bounds = [-2**63, *range(0, 300, 3)]
    keys = spark.range(-2, 302).union(spark.sql("SELECT -9223372036854775808L"))
    found = keys.select("id", fingerprints._blocks_at_or_below(F.col("id"), bounds).alias("n"))
    assert all(n == sum(b <= key for b in bounds) for key, n in found.collect())
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "filter([[-9223372036854775808,0," in plan


def test_secrets(spark, docs, rows):
    got = {r.doc_id: r for r in secrets.secret_report(docs).collect()}
    assert len(got) == len(rows)
    assert got[len(rows) - 2].n_assign == 1
    assert (got[len(rows) - 1].n_access, got[len(rows) - 1].n_hex) == (1, 1)
    assert sum(r.n_assign + r.n_access + r.n_hex for r in got.values()) == 3
    redacted = {r.doc_id: r.text for r in secrets.redact(docs).collect()}
    assert redacted[len(rows) - 1] == "[SECRET] and [SECRET]"
    assert redacted[0] == rows[0][1] and redacted[63] is None
    # A random string, made up for the test, against an ordinary long name.
    mixed = spark.createDataFrame([(1, "key Zk3vQx9LpT7wRb2NcY8mHd5s end"), (2, "sadorit_abesto_dirtoes_abrides")],
                                  "doc_id long, text string")
    ratios = secrets.fit_ratios(secrets.labelled_strings(docs))
    found = {r.doc_id: len(r.secret_spans) for r in secrets.find_secrets(mixed, ratios).collect()}
    assert found == {1: 1, 2: 0}


def test_token_counts_and_ids_equal_the_library(docs, rows):
    path = token_counts.model_file()
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    want = {i: library.encode(text or "") for i, text, *_ in rows}
    assert {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, path).collect()} == {
        i: len(ids) for i, ids in want.items()}
    encoded = sentencepiece_transducer.encode(docs, path)
    assert {r.doc_id: r.ids for r in encoded.collect()} == want
    texts = {r.doc_id: r.text for r in sentencepiece_transducer.decode(encoded, path).collect()}
    assert texts == {i: (text or "").replace("▁", " ") for i, text, *_ in rows}


def test_merging_a_word_scores_each_pair_of_neighbours_once():
    class Counted(dict):
        def __contains__(self, pair):
            looked_up.append(pair)
            return super().__contains__(pair)

        def get(self, pair, default=None):
            looked_up.append(pair)
            return super().get(pair, default)

    with open(token_counts.model_file(), "rb") as file:
        transducer = sentencepiece_transducer.Transducer(file.read())
    looked_up, transducer.scores = [], Counted(transducer.scores)
    word = "international" * 10
    assert "".join(transducer.merge(word)) == word
    assert len(looked_up) < 3 * len(word)


def test_packing_places_every_token_once(docs):
    counts = token_counts.count_tokens(docs, token_counts.model_file())
    want = {r.doc_id: r.n_tokens for r in counts.collect()}
    got, bins = {}, {}
    for r in packing.pack(counts, (64, 256, 1024)).collect():
        assert r.first_token == r.piece * 1024
        got[r.doc_id] = got.get(r.doc_id, 0) + r.n_tokens
        if r.n_tokens:
            bins.setdefault((r.sequence_id, r.capacity), []).append((r.offset, r.n_tokens))
    assert got == want
    for (_, capacity), parts in bins.items():
        ends = [0] + [a + n for a, n in sorted(parts)]
        assert [a for a, _ in sorted(parts)] == ends[:-1] and ends[-1] <= capacity


def test_packed_sequences_hold_the_texts_tokens(docs, rows):
    path = token_counts.model_file()
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    got = {}
    for r in sorted(packing.pack_texts(docs, path).collect(), key=lambda r: (r.doc_id, r.piece)):
        assert len(r.ids) == r.n_tokens
        got.setdefault(r.doc_id, []).extend(r.ids)
    assert got == {i: library.encode(text or "") for i, text, *_ in rows}


def test_texts_are_encoded_alike_however_they_are_spaced(spark):
    path = token_counts.model_file()
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = ["a b", " a", "a ", "a  b", "a\nb c", "a \n b", "\n", " ", "  ", "a\n\n b", "▁a ▁", "a\tb", "a\u00a0b", None, ""]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts * 2)], "doc_id int, text string")
    got = {r.doc_id: r.ids for r in packing.pack_texts(docs.coalesce(1), path).collect()}
    assert got == {i: library.encode(t or "") for i, t in enumerate(texts * 2)}


def test_given_token_ids_are_packed_as_they_are(spark):
    items = spark.createDataFrame([(1, [5, 6, 7]), (2, None), (3, []), (4, list(range(150))), (4, [9])],
                                  "doc_id long, ids array<int>")
    rows = packing.pack(items, (64, 16)).collect()
    assert sorted((r.doc_id, r.piece, r.n_tokens, r.ids) for r in rows) == [
        (1, 0, 3, [5, 6, 7]), (2, 0, 0, []), (3, 0, 0, []), (4, 0, 1, [9]), (4, 0, 64, list(range(64))),
        (4, 1, 64, list(range(64, 128))), (4, 2, 22, list(range(128, 150)))]
    assert all((r.sequence_id is None) == (r.n_tokens == 0) for r in rows)


def test_url_verdicts(spark):
    urls = ["http://a.Example.com/en/x?q", "https://www.example.com/en/", "http://b.net/es/1#x",
            "http://casino.example.org/", "http://fine.example.org/a", None, "no url", "x://adult-x.org"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filters.judge_urls(pages).collect()}
    assert got == {
        0: ("a.example.com", "/en/x", "example.com/en/", "block"),
        1: ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        2: ("b.net", "/es/1", "net/es/", "block"), 3: ("casino.example.org", "/", None, "block"),
        4: ("fine.example.org", "/a", None, "allow"), 5: ("", "", None, "allow"),
        6: ("", "", None, "allow"), 7: ("adult-x.org", "", None, "block")}


def test_cascade_is_exact_over_its_universe(spark):
    keys = spark.range(20_000).selectExpr("concat('k', id) AS key", "id % 9 = 0 AS listed")
    cascade = url_filters.build_cascade(keys)
    wrong = keys.where(url_filters.in_cascade(keys.key, cascade) != keys.listed)
    assert len(cascade) > 1 and wrong.count() == 0


def test_quality_rules(docs):
    got = {r.doc_id: r for r in quality_rules.judge_quality(docs).collect()}
    assert got[0].kept and not got[63].kept and got[63].n_words == 0
    assert got[68].n_repeat_words == got[68].n_words == 3000 and got[68].base_failed
    noise = "Home | News | Sport | Contact |"
    assert quality_rules.bad_line(noise) and not quality_rules.bad_line("A plain sentence, as it is.")


def test_near_duplicates_equal_brute_force(docs, rows):
    sets = {}
    for i, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in group):
            break
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(docs).collect()}
    assert {i: r.component_id for i, r in got.items()} == group
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in sets.items()}


def test_a_crowd_of_copies_is_one_group(spark):
    rng = random.Random(3)
    words = [f"w{rng.randrange(10**6)}" for _ in range(150)]
    copies = [words] + [[*words[:k], f"new{k}", *words[k + 1:]] for k in range(150)]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(copies)], "doc_id long, text string")
    assert {r.component_id for r in near_duplicates.near_duplicates(docs).collect()} == {0}


def test_copies_of_copies_are_one_group(spark):
    rng = random.Random(4)
    texts = [[f"w{i}" for i in range(150)]]
    while len(texts) < 400:
        words = list(rng.choice(texts))
        for at in rng.sample(range(5, 145, 10), 3):
            words[at] = f"new{len(texts)}x{at}"
        texts.append(words)
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id long, text string")
    assert {r.component_id for r in near_duplicates.near_duplicates(docs).collect()} == {0}


def test_sets_with_too_much_of_their_own_leave_crowds(spark):
    shared = list(range(75))
    # A quarter of its own shingles still allows a partner (set 1), more does not.
    sets = [(1, shared + list(range(100, 125))), (2, shared + list(range(200, 226))), (3, shared),
            (4, [300]), (5, [400, 401]), (6, [400, 401])]
    items = spark.createDataFrame(sets, "set_id long, items array<long>")
    crowds = spark.createDataFrame([(i, n) for i in range(1, 6) for n in (7, 8)], "set_id long, node long")
    left = near_duplicates.partnered(crowds, items).collect()
    assert sorted((r.set_id, r.node) for r in left) == [(1, 7), (1, 8), (3, 7), (3, 8)]


def test_a_template_with_own_words_stays_in_its_group(spark):
    template = [f"t{i}" for i in range(120)]
    texts = [template] + [template + [f"own{n}x{i}" for i in range(37)] for n in range(600)]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id long, text string")
    assert {r.component_id for r in near_duplicates.near_duplicates(docs).collect()} == {0}


def test_secrets_are_told_from_identifiers(spark, sf001):
    """Held-out strings made up for the test: keys of five alphabets are found,
    constants, paths, names and rules are not."""
    pick = random.Random(5)
    letters, digits = string.ascii_letters, string.digits
    alphabets = (letters + digits + "+/", letters + digits + "-_", letters[26:] + "234567", letters[:26] + digits, letters)
    keys = ["".join(pick.choices(a, k=n)) for a in alphabets for n in (20, 24, 32, 64) for _ in range(50)]
    words = ("maximum connection timeout seconds default session storage location request response handler "
             "factory internal account manager configuration provider release version database template "
             "background worker queue length policy").split()
    names = [join(pick.sample(words, 4)) for _ in range(200) for join in (
        "_".join, lambda w: "_".join(w).upper(), "/".join, "-".join, lambda w: "".join(map(str.title, w)))]
    rules = [c * 30 for c in "-=_+/Aa0"] + ["-=" * 20, digits * 3, "MAXIMUM_CONNECTION_TIMEOUT_SECONDS"]
    ratios = secrets.fit_ratios(secrets.labelled_strings(spark.read.parquet(f"{sf001}/documents.parquet")))
    table = spark.createDataFrame([(kind, s) for kind, own in (("key", keys), ("name", names), ("rule", rules))
                                   for s in own if len(s) >= 20], "kind string, s string")
    found = {r.kind: r.share for r in table.groupBy("kind").agg(
        F.avg(secrets.is_random(F.col("s"), ratios).cast("int")).alias("share")).collect()}
    assert found["key"] >= 0.97 and found["name"] <= 0.02 and found["rule"] == 0


def test_stages_keep_columns_with_clashing_names(spark, docs, sf001):
    names = ("secret_spans", "quality_probability", "ids", "token", "group")
    more = docs.withColumns({c: F.lit(f"own {c}") for c in names})
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, more, sf001)
        assert kept.columns == more.columns
        assert {tuple(r) for r in kept.select(*names).distinct().collect()} <= {tuple(f"own {c}" for c in names)}
    assert packing.pack(more.select("doc_id", "ids", F.length("text").alias("n_tokens"))).count() >= docs.count()


def test_scores(docs, rows):
    got = {r.doc_id: r for r in context_mixing.score_texts(docs).collect()}
    assert len(got) == len(rows) and all(r.score <= 0 and r.base_score < 0 for r in got.values())
    assert got[63].n_tokens == 1 and got[0].n_tokens == 91
    assert got[68].bits_per_byte < got[5].bits_per_byte < 8


def test_first_weights_are_fitted_on_all_training_texts(spark, monkeypatch):
    """More text than one task scores at once, and every bit of it counts."""
    rng = random.Random(3)
    texts = [(i, " ".join(rng.choices(("one", "two", "three", "seventeen"), k=900))) for i in range(300)]
    counted = []
    fit = context_mixing.first_weights
    monkeypatch.setattr(context_mixing, "first_weights", lambda cells, n: counted.append(int(n.sum())) or fit(cells, n))
    learnt = [text for i, text in texts if zlib.crc32(str(i).encode()) % 10]
    byte_counts = np.bincount(np.frombuffer("".join(learnt).encode(), np.uint8), minlength=256)
    code, _, weights = context_mixing.fit_model(spark.createDataFrame(texts, "doc_id long, text string"), byte_counts)
    # Each text is ended by a zero byte.
    assert counted == [int((byte_counts * code[0]).sum() + len(learnt) * code[0][0])]
    assert np.isfinite(weights).all() and (weights.sum(axis=0) > 0.3).all()


@pytest.mark.parametrize("frequent", [0, 20, context_mixing.FREQUENT_WORDS])
def test_word_scores_equal_brute_force(spark, docs, rows, frequent):
    """With rows without an id, repeated ids and a last batch of three texts;
    few frequent words leave more to look up."""
    extra = spark.createDataFrame([(None, "Word word", "en", "s", 9, 1, "n"), (0, rows[0][1], "en", "s", 9, 1, "n"),
                                   (None, None, "en", "s", 0, 1, "n")], SCHEMA).coalesce(1)
    texts = [(r[0], r[1]) for r in [*rows, *extra.collect()]]
    tokens = [[*re.findall(rb"[^ \x09-\x0D]+", (text or "").encode().lower()), None] for _, text in texts]
    held = [zlib.crc32(("" if i is None else str(i)).encode()) % 10 == 0 for i, _ in texts]
    counts = Counter(t for own, out in zip(tokens, held) if not out for t in own)
    total, size = sum(counts.values()), math.log10(sum(counts.values()) + 0.1 * (len(counts) + 1))
    want = sorted((i or 0, out, len(own), sum(t in counts for t in own), total,
                   round(sum(math.log10(counts[t] + 0.1) - size for t in own), 6))
                  for (i, _), own, out in zip(texts, tokens, held))
    found = sorted((r.doc_id or 0, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6))
                   for r in context_mixing.score_texts(docs.union(extra), frequent).collect())
    assert [r[:5] for r in found] == [r[:5] for r in want]
    assert [r[5] for r in found] == pytest.approx([r[5] for r in want])


def test_classifier_learns_from_labels(spark, docs, rows):
    bad = [(1000 + i, "awful trash words " + rows[i][1], "en", "s", 0, 1, "n") for i in range(60)]
    both = docs.union(spark.createDataFrame(bad, SCHEMA))
    labels = [(i + k, 1, k // 1000) for i in range(60) if i % 4 for k in (0, 1000)]
    labels = spark.createDataFrame([*labels, (3, None, None)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id: r.kept for r in quality_classifier.classify_quality(both, labels).collect()}
    right = [kept[i] and not kept[1000 + i] for i in range(0, 60, 4)]
    assert sum(right) >= 13 and len(kept) == len(rows) + 60


def test_empty_tables(spark, none):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    path = token_counts.model_file()
    for result in (fingerprints.compare_edited_texts(none), secrets.secret_report(none),
                   token_counts.count_tokens(none, path), packing.pack_texts(none, path),
                   quality_rules.judge_quality(none), near_duplicates.near_duplicates(none),
                   quality_classifier.classify_quality(none, labels), context_mixing.score_texts(none),
                   sentencepiece_transducer.encode(none, path),
                   url_filters.judge_urls(spark.createDataFrame([], "page_id long, url string"))):
        assert result.count() == 0


def test_stages_keep_the_columns(spark, docs, sf001):
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, sf001).columns == docs.columns


def test_members_of_a_crowd_equal_brute_force():
    rng = random.Random(5)
    sets = [frozenset(rng.sample(range(40), rng.randrange(1, 38))) for _ in range(150)]
    sets += [s | {rng.randrange(40, 60)} for s in sets]
    similar = lambda x, y: 100 * len(x & y) >= 75 * len(x | y)
    first = list(range(len(sets)))
    linked = [(a, b) for a in range(len(sets)) for b in range(a) if similar(sets[a], sets[b])]
    while any(first[a] != first[b] for a, b in linked):
        for a, b in linked:
            first[a] = first[b] = min(first[a], first[b])
    crowd = pa.table({"set_id": range(1000, 1000 + len(sets)), "items": [sorted(s) for s in sets],
                      "outside": [True] * len(sets)})
    got = near_duplicates.similar_members(crowd)
    assert dict(zip(got["b"].to_pylist(), got["a"].to_pylist())) == {
        1000 + i: 1000 + f for i, f in enumerate(first) if f != i}


def test_a_large_crowd_around_the_threshold_equals_brute_force(spark):
    # A third of each text is made of passages that others have too, so that most pairs differ by a little too much.
    rng = random.Random(6)
    passages = [[[f"p{k}v{v}x{i}" for i in range(12)] for v in range(12)] for k in range(6)]
    texts = [[f"t{i}" for i in range(150)] + [w for p in passages for w in rng.choice(p)] for _ in range(300)]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id long, text string")
    got = near_duplicates.near_duplicates(docs).collect()
    group = list(range(len(texts)))
    texts = [set(zip(*(w[i:] for i in range(5)))) for w in texts]
    linked = [(a, b) for a in range(len(texts)) for b in range(a)
              if 100 * len(texts[a] & texts[b]) >= 75 * len(texts[a] | texts[b])]
    while any(group[a] != group[b] for a, b in linked):
        for a, b in linked:
            group[a] = group[b] = min(group[a], group[b])
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(group))


def test_crowds_beyond_one_task_are_followed_whole(spark, monkeypatch):
    """Copies of copies and a template, in crowds that have to branch."""
    monkeypatch.setattr(near_duplicates, "CROWD_PAIRS", 2**11)
    rng = random.Random(7)
    texts = [[f"w{i}" for i in range(150)]]
    while len(texts) < 200:
        words = list(rng.choice(texts))
        for at in rng.sample(range(5, 145, 10), 3):
            words[at] = f"new{len(texts)}x{at}"
        texts.append(words)
    texts += [[f"t{i}" for i in range(120)] + [f"own{n}x{i}" for i in range(37 * (n > 0))] for n in range(200)]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == {i: i // 200 * 200 for i in range(400)}


def test_members_that_meet_often_are_compared_once(spark):
    rows = [(s, 5, node) for node in range(20) for s in (1, 2, 3)] + [(s, 5, 30) for s in (1, 2)] + [(4, 5, 31)]
    rows = spark.createDataFrame(rows, "set_id long, size int, node long")
    met = lambda groups: sorted((r.node, r.set_id) for r in near_duplicates._meet(rows, groups).collect())
    assert met(None) == [(0, 1), (0, 2), (0, 3), (30, 1), (30, 2)]
    linked = spark.createDataFrame([(1, 1), (2, 1)], "node long, component long")
    assert met(linked) == [(0, 1), (0, 2), (0, 3)]


def test_repeated_text_is_spelled_once():
    texts = ["The same few words, said again. " * 500, "", "ab", None, "Zürich\tab"]
    data, offsets = context_mixing.ended_texts(pa.array(texts))
    known = context_mixing.contexts(data, offsets)
    order, times = context_mixing.distinct_places(data, known)
    seen = Counter(zip(data.tolist(), *(k.tolist() for k in known)))
    assert dict(zip(zip(data[order].tolist(), *(k[order].tolist() for k in known)), times.tolist())) == seen
    assert times.sum() == len(data) == 16_017 and len(order) < 100
    # A text's first bytes know nothing of the text before it.
    again = context_mixing.contexts(*context_mixing.ended_texts(pa.array(["ab"])))
    at = offsets[2]
    assert [k[at:at + 3].tolist() for k in known] == [k.tolist() for k in again]
