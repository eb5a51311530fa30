"""Cases at the edges of chat digests, toxicity without labels, and large groups of near copies. All texts are made up."""

from __future__ import annotations

import hashlib
import os
import random
import shutil

import numpy as np
import pytest

from skein.llm import attention, chat, language_model, near_duplicates, toxicity
from skein.llm.packing import TOKENIZER_FILE
from skein.llm.tokens import word_tokenizer


def test_learned_texts_are_read_back_one_by_one(spark):
    # Written on end, these two would form an escape of the template.
    rows = [(1, 0, "user", "hi"), (1, 1, "assistant", "a<"), (1, 2, "user", "on"), (1, 3, "assistant", "|b")]
    got = chat.conversation_digests(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).first()
    assert (got["loss_chars"], got["loss_sha256"]) == (4, hashlib.sha256(b"a<|b").hexdigest())


def test_nothing_is_toxic_without_toxic_labels(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, ""), (3, None)], "doc_id long, text string")
    for labels in ([], [(1, 0)]):
        model = toxicity.train(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert toxicity.without_toxic(docs, model).count() == 3
        assert max(r["score"] for r in toxicity.toxicity_scores(docs, model).collect()) < 0.5


def test_large_groups_are_found_by_few_links(spark):
    """Copies with other edits each, many unlike their first; links follow the group's size, not its square."""
    rng = random.Random(4)
    base = [f"w{rng.randrange(10**6)}" for _ in range(300)]
    texts = []
    for _ in range(600):
        words = list(base)
        for _ in range(rng.randrange(1, 12)):
            words[rng.randrange(300)] = f"x{rng.randrange(10**6)}"
        texts.append(words)
    docs = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(texts)], "doc_id long, text string").repartition(8)
    assert near_duplicates.verified_links(docs).count() < 30 * len(texts)

    bags = [{tuple(w[i : i + 5]) for i in range(296)} for w in texts]
    group = list(range(len(bags)))
    for b in range(len(bags)):
        for a in range(b):
            if group[a] != group[b] and len(bags[a] & bags[b]) >= 0.8 * len(bags[a] | bags[b]):
                group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    found = {r["doc_id"]: r["group_id"] for r in near_duplicates.near_duplicate_groups(docs).collect()}
    grouped = [k for k, g in enumerate(group) if group.count(g) > 1]
    assert len(grouped) > 200
    assert sum(found[k] == group[k] for k in grouped) >= 0.98 * len(grouped)
    assert all(found[k] == k for k in range(len(group)) if k not in set(grouped))


def test_likely_partners_agree_in_most_registers():
    sketches = np.random.default_rng(1).integers(0, 256, (300, 64)).astype(np.uint8)
    sketches[200, :56] = sketches[7, :56]
    sketches[100] = sketches[99]
    labels = np.arange(300)
    labels[100] = labels[99]
    one, other = near_duplicates.likely_partners(sketches, labels, 0.8)
    assert sorted(zip(one.tolist(), other.tolist())) == [(7, 200), (200, 7)]


def test_all_likely_partners_are_told():
    sketches, labels = np.zeros((40, 64), np.uint8), np.arange(40)
    one, other = near_duplicates.likely_partners(sketches, labels, 0.8)
    assert len(set(zip(one.tolist(), other.tolist()))) == 40 * 39
    one, other = near_duplicates.likely_partners(sketches, labels, 0.8, 10)
    assert sorted(zip(one.tolist(), other.tolist())) == [(x, y) for x in range(10) for y in range(10, 40)]


def test_blocks_of_a_large_bucket_lose_no_link(spark, monkeypatch):
    """All texts come from one template and share buckets, but each is near its twin only."""
    monkeypatch.setattr(near_duplicates, "_BLOCK_BYTES", 200_000, raising=False)
    rng = random.Random(9)
    base = [f"w{k}" for k in range(300)]
    rows = []
    for k in range(150):
        words = list(base)
        # Fourteen edits in each: too many for any two to be near.
        for at in range(0, 300, 22):
            words[at + rng.randrange(8)] = f"x{rng.randrange(10**9)}"
        twin = list(words)
        twin[rng.randrange(300)] = "y"
        rows += [(k, " ".join(words)), (1000 + k, " ".join(twin))]
    docs = spark.createDataFrame([(k, k, text) for k, text in rows], "doc_id long, label long, text string")
    found = near_duplicates._links_within_buckets(docs, 0.8).collect()
    assert sorted((r["a"], r["b"]) for r in found) == [(k, 1000 + k) for k in range(150)]


def test_training_windows_cover_a_whole_text():
    for length in (34, 65, 66, 1000):
        ids = np.arange(length)
        draw, seen = attention.all_windows(ids, 5), []
        for _ in range(-(-attention.window_count(ids) // 4)):
            seen.append(draw(4))
        assert set(np.concatenate(seen)[:, 1:].ravel()) == set(range(1, length))
        assert sum(map(len, seen)) == attention.window_count(ids)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")
def test_language_model_of_empty_tables_and_texts(spark):
    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), TOKENIZER_FILE)
    docs = spark.createDataFrame([(1, None), (2, ""), (None, " ")], "doc_id long, text string")
    assert language_model.score_texts(docs.limit(0), 2, 7, path).count() == 0
    scores = language_model.score_texts(docs, 2, 7, path).collect()
    assert [r["n_tokens"] for r in scores] == [1, 1, 1] and all(r["score"] <= 0 for r in scores)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")
def test_scoring_encodes_no_word_again(spark, tmp_path):
    path = tmp_path / "tokenizer.json"
    shutil.copyfile(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), path)
    docs = spark.createDataFrame([(k, f"Wind und {k} Wellen <b>") for k in range(40)], "doc_id long, text string")
    scores = language_model.score_texts(docs, 2, 7, str(path))
    # The words are known by now; from here on the file is of no use, nor is what workers remember of it.
    path.write_text("")
    spark.sparkContext.parallelize(range(64), 64).foreach(lambda _: word_tokenizer.cache_clear())
    assert all(r["n_tokens"] == 6 and r["score"] < 0 for r in scores.collect())


def test_training_step_follows_adam():
    rng = np.random.default_rng(4)
    weight, mean, square, slope = rng.random((4, 40_000))
    by_hand = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
    moved = 0.01 * by_hand[0] / (1 - 0.9**3) / (np.sqrt(by_hand[1] / (1 - 0.99**3)) + 1e-8)
    after = weight - moved
    attention._adam(weight, slope, mean, square, 0.01, 3)
    assert np.allclose(weight, after) and np.allclose(mean, by_hand[0]) and np.allclose(square, by_hand[1])
