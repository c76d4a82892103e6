"""Text operators against plain versions, on small made-up documents with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roamrank.llm import edit_counts, mixing, ngram_contrast, packing, repeated_spans, simhash, subsets, toxicity

WORDS = [f"{a}{b}{c}" for a in ("ka", "lo", "mi", "ru") for b in ("n", "st", "v") for c in ("a", "e", "o", "um")]


def _text(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made-up documents: copies, near copies, shared passages, and odd ones."""
    rng = random.Random(3)
    passage = _text(rng, 60)
    found = {i: _text(rng, rng.choice([3, 40, 120, 300])) for i in range(30)}
    long = next(t for t in found.values() if len(t.split()) >= 120)
    found |= {30: long, 31: long.upper(), 32: long + " end", 33: None, 34: "", 35: " \n\t ", 36: "one"}
    found |= {40 + i: f"{_text(rng, 20)}\n{passage}  {_text(rng, 30)}" for i in range(5)}
    found |= {50: "same " * 400, 51: "same " * 90, 52: _text(rng, 9000), 53: "x" * 5000, 54: "a. b,, c\u00a0d É́ ß <|endoftext|>"}
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    # columns named like those that operators add
    rows = [(i, t, "s" if i % 3 else None, 1, 7) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long, copy int").repartition(3).cache()


def _empty(docs):
    return docs.where("false")


def test_simhash_groups_equal_all_pairs(docs, texts):
    prints = {i: simhash.fingerprint((t or "").encode()) for i, t in texts.items()}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if ((prints[a] ^ prints[b]) & (2**64 - 1)).bit_count() <= 4:
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (prints[i], group[i]) for i in prints}
    assert prints[33] == prints[34] == prints[35] == 0
    assert simhash.near_duplicates(_empty(docs)).count() == 0


def test_simhash_keeps_repeated_rows(docs):
    assert simhash.near_duplicates(docs.union(docs)).count() == 2 * docs.count()


def test_repeated_windows_are_removed(docs, texts):
    first: dict[bytes, int] = {}
    words = {i: (t or "").encode().split() for i, t in sorted(texts.items())}
    for i, w in words.items():
        for a in range(len(w) - 49):
            first.setdefault(b" ".join(w[a : a + 50]), i)
    want = {}
    for i, w in words.items():
        kept = [True] * len(w)
        for a in range(len(w) - 49):
            if first[b" ".join(w[a : a + 50])] < i:
                kept[a : a + 50] = [False] * 50
        left = [x for x, stays in zip(w, kept) if stays]
        want[i] = (len(w), len(w) - len(left), hashlib.sha256(b" ".join(left)).hexdigest())
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in repeated_spans.kept_digests(docs).collect()}
    assert got == want
    assert want[41][1] >= 60

    cut = {r.doc_id: r for r in repeated_spans.without_repeats(docs).collect()}
    assert list(cut[0].asDict()) == docs.columns
    for i, (n, removed, digest) in want.items():
        assert hashlib.sha256(b" ".join((cut[i].text or "").encode().split())).hexdigest() == digest
    assert cut[33].text is None and cut[30].text == ""
    assert repeated_spans.kept_digests(_empty(docs)).count() == 0


def test_rows_that_share_an_id_keep_their_own_texts(spark):
    rng = random.Random(5)
    early, late = _text(rng, 70), _text(rng, 80)
    # made-up rows: document 2 comes with two texts, one of them twice; an extra column is named like an inner one
    rows = [(1, early, 0), (2, f"{early} end", 1), (2, late, 2), (2, late, 3), (3, f"new {late}", 4), (None, early, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row int")
    got = sorted((r.doc_id, r.n_words, r.n_removed) for r in repeated_spans.kept_digests(docs).collect())
    assert got == [(1, 70, 0), (2, 71, 70), (2, 80, 0), (2, 80, 0), (3, 81, 80)]
    cut = {r.row: r.text for r in repeated_spans.without_repeats(docs).collect()}
    assert cut == {0: early, 1: "end", 2: late, 3: late, 4: "new", 5: early}


def test_a_long_repeated_text_is_shared_among_automata(spark, monkeypatch):
    monkeypatch.setattr(repeated_spans, "SEGMENT_WINDOWS", 40)
    monkeypatch.setattr(repeated_spans, "SHARD_WINDOWS", 60)
    rng = random.Random(6)
    long = _text(rng, 600)
    docs = spark.createDataFrame([(1, long), (2, f"a {long} b"), (3, f"c {long}")], "doc_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_removed) for r in repeated_spans.kept_digests(docs).collect()}
    assert got == {1: (600, 0), 2: (602, 600), 3: (601, 600)}


def test_packing_holds_every_token_once(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = packing.pack(docs, path, window=256).toPandas().sort_values(["doc_id", "start"])
    for i, pieces in rows.groupby("doc_id"):
        ids = np.array([*tokenizer.encode(texts[i] or "", add_special_tokens=False).ids, 2], dtype="<u4")
        assert pieces.start.tolist() == [0, *pieces.length.cumsum()[:-1]]
        assert pieces.length.sum() == len(ids) == pieces.doc_tokens.iloc[0]
        assert [zlib.crc32(ids[a : a + n]) for a, n in zip(pieces.start, pieces.length)] == pieces.ids_crc32.tolist()
    assert set(rows.doc_id) == set(texts)
    placed = rows.sort_values(["sequence_id", "offset"])
    ends = placed.groupby("sequence_id").length.cumsum()
    assert (ends - placed.length == placed.offset).all() and ends.max() <= 256
    # only one sequence has a gap
    assert (placed.groupby("sequence_id").length.sum() < 256).sum() <= 1
    assert packing.pack(_empty(docs), path).count() == 0


def test_lengths_that_fill_windows_are_combined():
    counts = np.zeros(100, dtype=np.int64)
    counts[[30, 70, 50]] = [40, 40, 20]
    plan = packing.plan_windows(counts)
    assert plan.n_filled == 50 and plan.n_sequences == 50


def test_counts_after_edits_equal_a_new_count(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokens = edit_counts.TokenCounter(path)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    count = lambda t: len(tokenizer.encode(t, add_special_tokens=False).ids)
    rng = random.Random(8)
    for text in (t or "" for t in texts.values()):
        counted = edit_counts.CountedText(text, tokens)
        assert counted.n_tokens == count(text)
        for _ in range(6):
            start = rng.randint(0, len(text))
            length = min(rng.choice([0, 1, 7, 400]), len(text) - start)
            new = rng.choice(["", " ", "  two  gaps ", "word", "é\n", "'s"])
            counted.edit(start, length, new)
            text = text[:start] + new + text[start + length :]
            assert counted.n_tokens == count(text)
    docs = spark.createDataFrame([(1, "mail a.b@c.de or a.b@c.de now"), (2, None)], "doc_id long, text string")
    edited = edit_counts.replacements(docs, r"\S+@\S+", "[x]")
    got = {r.doc_id: (r.n_edits, r.tokens_after) for r in edit_counts.count_edited(edited, path).collect()}
    assert got == {1: (2, count("mail [x] or [x] now")), 2: (0, 0)}


def test_toxicity_finds_misspelt_insults(spark):
    rng = random.Random(4)
    rows = [(i, _text(rng, 60) + (" you zorblax " if i % 4 == 0 else " ") + _text(rng, 60), int(i % 4 == 0)) for i in range(200)]
    model = toxicity.train_on(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    odd = [(1, _text(rng, 500) + " zorblaxx " + _text(rng, 500)), (2, _text(rng, 1000)), (3, None), (4, "")]
    got = {r.doc_id: r.score for r in toxicity.score(spark.createDataFrame(odd, "doc_id long, text string"), model).collect()}
    assert got[1] > 0.5 > got[2]
    assert got[3] == got[4] < 0.5
    nothing = toxicity.train_on(spark.createDataFrame([], "text string, toxic int"))
    assert (nothing.weights == 0).all()


def test_toxicity_learns_from_different_texts(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "MAX_EXAMPLES", 5)
    monkeypatch.setattr(toxicity, "train", lambda texts, toxic: (list(texts), toxic.tolist()))
    rows = [(f"text {i}", i % 2) for i in range(20) for _ in range(9)]
    texts, labels = toxicity.train_on(spark.createDataFrame(rows, "text string, toxic int"))
    assert len(set(texts)) == 10 and labels == [0] * 5 + [1] * 5


def test_contrast_prefers_texts_like_the_target(spark, docs, texts):
    like = spark.createDataFrame([(i, "zyx wvu " * 30) for i in range(90, 95)], "doc_id long, text string")
    got = {r.doc_id: r for r in ngram_contrast.contrast(docs.select("doc_id", "text").union(like), like).collect()}
    assert max(got[i].score for i in range(90, 95)) < min(got[i].score for i in range(30))
    assert got[33].n_tokens == got[34].n_tokens == 0 and got[33].score == 0
    assert all(got[i].n_tokens == len((text or "").encode().split()) for i, text in texts.items())


def test_mixture_has_the_target_shares(spark):
    rows = [(i, "word " * 20, "big" if i % 10 else ("small" if i % 20 else None), 1) for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copy int")
    weights = spark.createDataFrame([("big", 0.5), ("small", 0.5)], "source string, weight double")
    mixed = mixing.mix(docs, weights)
    shares = {r.source: r["count"] / 6000 for r in mixed.groupBy("source").count().collect()}
    assert shares == {"big": pytest.approx(0.5, abs=0.05), "small": pytest.approx(0.5, abs=0.05)}
    assert mixed.groupBy("doc_id", "copy").count().where("count > 1").count() == 0
    assert mixing.mix(docs.where("false")).count() == 0


def test_poisson_draws_have_their_mean_and_variance(spark):
    for rate in (0.3, 4.0, 900.0):
        steps = spark.range(1).select(mixing.poisson_steps(F.lit(rate)).alias("s"))
        draws = spark.range(4000).crossJoin(steps).select(F.size(F.filter("s", lambda p: p < mixing.uniform(1, "id"))).alias("n"))
        mean, variance = draws.agg(F.avg("n"), F.variance("n")).first()
        assert mean == pytest.approx(rate, rel=0.08) and variance == pytest.approx(rate, rel=0.12)


def test_documents_are_picked_by_id_before_their_texts_move(spark):
    docs = spark.range(20000).selectExpr("if(id = 7, null, id) as doc_id", "concat('text ', id) as text")
    docs = docs.union(docs.where("doc_id = 10"))
    ids = spark.range(0, 40000, 10).selectExpr("if(id = 0, null, id) as doc_id")
    got = subsets.with_ids(docs, ids)
    want = docs.where("doc_id % 10 = 0 and doc_id > 0")
    assert sorted(r.text for r in got.collect()) == sorted(r.text for r in want.collect())
    assert 2000 <= subsets.possibly_with_ids(docs, ids).count() < 4000
