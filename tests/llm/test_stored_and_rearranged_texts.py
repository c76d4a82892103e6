"""Rearranged texts, token files, spelling variants and redaction on small made-up documents with odd rows."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from roamrank.llm import edit_counts, fill_in_middle, spelling_variants, token_files, word_encoder

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    rng = random.Random(7)
    letters = "aB é漢😀.\n<>|'s1"
    found = [(i, "".join(rng.choice(letters) for _ in range(rng.choice([0, 1, 9, 300])))) for i in range(60)]
    long = " ".join(rng.choice(["word", "élan", "漢字", "x1"]) for _ in range(9000))  # many blocks of the unit index
    return found + [(i, long[i:]) for i in range(60, 70)] + [(80, None), (81, "<P>"), (82, "a<M>b"), (None, "no id"), (7, "same id again")]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # columns named like those that operators add
    return spark.createDataFrame([(i, t, 1, "x") for i, t in texts], "doc_id long, text string, n long, form string").repartition(3).cache()


def test_unit_places_equal_a_plain_search(texts):
    for _, text in texts:
        units = re.findall("[A-Za-z]+|[^A-Za-z]", text or "")
        index = fill_in_middle.UnitIndex((text or "").encode())
        assert (index.n_units, index.n_chars) == (len(units), len(text or ""))
        for k in {0, len(units) // 3, len(units) - 1, len(units), len(units) + 5} - {-1}:
            assert index.chars_before(k) == len("".join(units[:k]))


def test_rearranged_texts_can_be_restored(docs, texts):
    rows = fill_in_middle.rearrange(docs).withColumn("restored", fill_in_middle.restored()).collect()
    assert Counter((r.doc_id, r.restored) for r in rows) == Counter((i, t or "") for i, t in texts)
    assert {r.form for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        if r.form == "plain":
            assert r.output == r.restored and r.prefix_chars is None
        else:
            prefix, middle = r.restored[: r.prefix_chars], r.restored[r.prefix_chars :][: r.middle_chars]
            suffix = r.restored[r.prefix_chars + r.middle_chars :]
            assert r.output == (f"<P>{prefix}<S>{suffix}<M>{middle}" if r.form == "psm" else f"<S>{suffix}<P>{prefix}<M>{middle}")
    assert {r.form for r in rows if r.doc_id in (80, 81, 82)} == {"plain"}
    assert fill_in_middle.rearrange(docs.limit(0)).count() == 0


def test_coder_round_trip_and_reading_from_a_checkpoint():
    rng = np.random.default_rng(2)
    ids = (rng.zipf(1.4, token_files.SEGMENT + 5000) % 3000).astype(np.uint32)
    for n in (1, token_files.LANES, token_files.LANES + 1, len(ids)):
        coder = token_files.Coder(token_files.scaled(np.bincount(ids[:n])))
        states, words, counts = coder.encode(ids[:n])
        block = {"states": states.tobytes(), "words": words.tobytes(), "segment_words": counts, "n_ids": n, "start": 0, "part": 0}
        block["checksum"] = token_files.checksum(block["states"], block["words"])
        assert (token_files.read_block(coder, block) == ids[:n]).all()
    begin = token_files.SEGMENT + 3000
    assert (token_files.read_block(coder, block, begin, begin + 9) == ids[begin : begin + 9]).all()
    with pytest.raises(ValueError, match="damaged"):
        token_files.read_block(coder, block | {"words": block["words"][:-4]})


def test_token_file_holds_all_documents_in_order(spark, docs, texts, scratch):
    token_files.write(docs, f"{scratch}/ids", TOKENIZER, end_id=1)
    got = [(r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in token_files.read(spark, f"{scratch}/ids").orderBy("start").collect()]
    encode = Tokenizer.from_file(TOKENIZER)
    want = {(i, tuple(encode.encode(t or "", add_special_tokens=False).ids + [1])) for i, t in texts}
    assert {(i, tuple(ids)) for i, _, ids in got} == want and len(got) == len(texts)
    ids = [i for i, _, _ in got]
    assert ids == sorted(ids, key=lambda i: -1 if i is None else i)
    assert [start for _, start, _ in got] == [sum(len(x) for _, _, x in got[:k]) for k in range(len(got))]
    token_files.write(docs.limit(0), f"{scratch}/none", TOKENIZER, end_id=1)
    assert token_files.read(spark, f"{scratch}/none").count() == 0


def test_ids_are_counted_while_texts_are_encoded(spark, docs, texts):
    words = word_encoder.encoder(TOKENIZER)
    tokens = token_files.token_ids(docs.select("doc_id", "text"), TOKENIZER, 1, words.dtype).cache()
    counts = token_files.count_ids(tokens, words.tokenizer.get_vocab_size())
    want = np.bincount(np.concatenate([np.append(x, 1) for x in words.encode([(t or "").encode() for _, t in texts])]), minlength=len(counts))
    assert (counts == want).all()
    assert tokens.where("n is not null and ids is not null").isEmpty() and tokens.where("ids is not null").count() == len(texts)


def test_special_tokens_keep_their_case():
    texts = ["a <|endoftext|> b", "a <|ENDOFTEXT|> b", "x<|StartOfText|>", "Élan, isn't it?! $$ß", ""]
    plain = Tokenizer.from_file(TOKENIZER)
    got = word_encoder.encoder(TOKENIZER).encode([t.encode() for t in texts])
    assert [x.tolist() for x in got] == [plain.encode(t, add_special_tokens=False).ids for t in texts]


def test_near_words_equal_all_pairs(spark):
    rng = random.Random(4)
    words = {"".join(rng.choice("abé") for _ in range(rng.choice([4, 5, 6, 7]))) for _ in range(400)} | {"aaaaaaa", "aaaaaa", "abababa"}

    def near(a: str, b: str) -> bool:
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        short, long = sorted((a, b), key=len)
        return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))

    table = spark.createDataFrame([(w, i) for i, w in enumerate(sorted(words))], "word string, n long")
    got = [(r.word, r.near) for r in spelling_variants.near_words(table).collect()]
    assert len(got) == len(set(got))
    assert set(got) == {(a, b) for a in words for b in words if near(a, b)}


def test_forms_lead_to_the_most_frequent_spelling(spark):
    counts = {"receive": 300, "recieve": 2, "receiv": 9, "receives": 30, "receivess": 3, "alone": 50, "Ärgerlich": 2}
    docs = spark.createDataFrame([(f"{w.upper() if n % 2 else w}, " * n,) for w, n in counts.items()] + [(None,), ("",)], "text string")
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants.group_variants(docs).collect()}
    assert got == {
        "receive": (None, "receive", 300, 1, None),
        "recieve": (None, "recieve", 2, 0, None),
        "receives": ("receive", "receive", 30, 2, 300),
        "receivess": ("receives", "receive", 3, 1, 30),
        "Ärgerlich": (None, "Ärgerlich", 2, 0, None),
    }
    assert spelling_variants.group_variants(docs.limit(0)).count() == 0


def test_only_real_matches_are_masked(spark):
    key = "0123456789abcdef" * 2  # made up
    docs = spark.createDataFrame([(1, f"z{key} and {key}, é {key}"), (2, key), (3, "none"), (4, None)], "doc_id long, text string")
    edits = {r.doc_id: [(e.start, e.length) for e in r.edits or []] for r in edit_counts.replacements(docs, r"\b[0-9a-f]{32,}\b", "[x]").collect()}
    assert edits == {1: [(38, 32), (74, 32)], 2: [(0, 32)], 3: [], 4: []}
