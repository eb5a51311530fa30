"""Byte-pair encoding in fragments against the tokenizer itself, and round trips, on made-up texts."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest

from skein.llm import byte_pairs

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), byte_pairs.TOKENIZER_FILE)
pytestmark = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR names no tokenizer files")

# Pieces that meet badly: blanks of all kinds, apostrophes, control strings whole and torn, other scripts.
PIECES = [
    "a", "B", "'s", "'", "'re", "s", "ll", "'LL", " ", "  ", "\n", "\t", "\r\n", "\x1c", "\x00", "\u0085", " ",
    " ", " ", "　", "‍", "’", "—", "щ", "Я", "é", "0", "9", "!", ".", "!'", "中", "😀",
    "<|endoftext|>", "<|end", "oftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(TOKENIZER)


def _texts(count, longest, seed=3):
    rng = random.Random(seed)
    return ["".join(rng.choice(PIECES) for _ in range(rng.randrange(longest))) for _ in range(count)]


def test_fragments_encode_like_whole_texts(tokenizer, monkeypatch):
    monkeypatch.setattr(byte_pairs, "REMEMBERED", 50)
    encoder = byte_pairs.FragmentEncoder(TOKENIZER)
    for seed in range(20):
        texts = [*_texts(300, 30, seed), "", None]
        ids, offset = encoder.encode(pa.array(texts))
        for text, a, b in zip(texts, offset, offset[1:]):
            assert ids[a:b].tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids, repr(text)


def test_texts_are_cut_at_words():
    found = byte_pairs.fragments(pa.array(["to be or not to be"]), byte_pairs.read_vocabulary(TOKENIZER))
    assert [bytes(found.data[a:b]) for a, b in zip(found.start, found.end)] == [b"to", b" be", b" or", b" not", b" to", b" be"]


def test_tables_round_trip(spark, tokenizer):
    texts = [*_texts(200, 25), "", None, "same", "same", "long " * 300_000, "x" * 200_000]
    rows = [(k // 2, t, "own") for k, t in enumerate(texts)] + [(None, "no id", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    got = byte_pairs.decode_ids(byte_pairs.encode_texts(docs, TOKENIZER), TOKENIZER).collect()
    assert sorted((str(r["doc_id"]), r["text"]) for r in got) == sorted((str(i), t or "") for i, t, _ in rows)
    for r in got[::9]:
        assert r["ids"] == tokenizer.encode(r["text"], add_special_tokens=False).ids
    assert byte_pairs.encode_texts(docs.limit(0), TOKENIZER).count() == 0


def test_torn_characters_and_missing_ids(spark, tokenizer):
    ids = tokenizer.encode("中", add_special_tokens=False).ids
    rows = [(1, ids[:1]), (2, []), (3, None), (4, ids)]
    got = byte_pairs.decode_ids(spark.createDataFrame(rows, "doc_id long, ids array<int>"), TOKENIZER).collect()
    assert {r["doc_id"]: r["text"] for r in got} == {1: tokenizer.decode(ids[:1]), 2: "", 3: "", 4: "中"}
