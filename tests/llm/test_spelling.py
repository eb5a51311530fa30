"""Spelling variants against a comparison of all pairs, on made-up words."""

from __future__ import annotations

import random

import pytest

from skein.llm import spelling


def _one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) <= 1 and a[k + (len(a) == len(b)) :] == b[k + 1 :]


def _expected(used: dict[str, int]) -> dict[str, tuple]:
    near = {w: [o for o in used if _one_edit(w, o)] for w in used}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda o: (-used[o], o), default=None)
        form[word] = best if best and used[best] >= 5 * used[word] else None
    out = {}
    for word in used:
        root = word
        while form[root]:
            root = form[root]
        out[word] = (form[word], root, used[word], len(near[word]), used.get(form[word]))
    return out


@pytest.mark.parametrize("seed, share", [(1, 2000), (2, 60), (3, 8)])
def test_variants_match_all_pairs(spark, monkeypatch, seed, share):
    # Few letters, so that many runs are common and many words near; é takes two bytes.
    monkeypatch.setattr(spelling, "COMMON_SHARE", share)
    rng = random.Random(seed)
    used = {}
    for _ in range(250):
        word = "".join(rng.choice("abé") for _ in range(rng.randrange(6, 14)))
        for uses in (5000, 700, 90, 10, 1):
            used[word] = uses + rng.randrange(2)
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", "a", "éb", "b"]) + word[at + 1 :]
            if len(word) < 6:
                break
    rows = [(w, n, "own") for w, n in used.items()] + [(None, 9, None)]
    got = spelling.spelling_variants(spark.createDataFrame(rows, "word string, n int, other string")).collect()
    assert len(got) == len(used)
    assert {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in got} == _expected(used)


def test_words_are_counted_over_whole_texts(spark):
    texts = ["Straße straße STRAße x" + " y" * 100_000 + " straße", "l'Étage étage", None, "", "straße1straße"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    counted = spelling.count_words(spelling.words_in(docs), letters=5, uses=1).collect()
    # Only A-Z are made small.
    assert {r["word"]: r["n"] for r in counted} == {"straße": 6, "Étage": 1, "étage": 1}


def test_empty_table(spark):
    empty = spark.createDataFrame([], "word string, n long")
    assert spelling.spelling_variants(empty).collect() == []
