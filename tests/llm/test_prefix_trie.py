"""The prefix trie against one built from rebuilt texts, on made-up conversations."""

from __future__ import annotations

import hashlib
import random

import pytest

from skein.llm import prefix_trie

TURNS = "conv_id long, turn int, role string, text string, depth string"


def expected_trie(turns: list[tuple], forks: dict[int, tuple[int, int]]) -> list[tuple]:
    stored: dict[int, list] = {}
    for conv, turn, role, text in turns:
        if conv is not None:
            stored.setdefault(conv, []).append(((turn is not None, turn or 0), role or "", text or ""))
    stored = {c: [t[1:] for t in sorted(rows)] for c, rows in stored.items()}
    members: dict[tuple, list[int]] = {}
    whole = {}
    for conv, own in stored.items():
        base, head = forks.get(conv, (None, 0))
        whole[conv] = tuple(stored.get(base, [])[:head] + own[head:])
        for d in range(len(whole[conv]) + 1):
            members.setdefault(whole[conv][:d], []).append(conv)
    children: dict[tuple, list[tuple]] = {n: [] for n in members}
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
    rows = []
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if whole[c] == node)
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.append((min(convs), len(node), parent, len(convs), len(children[node]), leaves[node], saved[node], digest))
    return rows


def _rows(seed: int) -> list[tuple]:
    """Made-up chats of few distinct turns, with missing values, repeated rows and one very long chat."""
    rng = random.Random(seed)
    say = lambda: (rng.choice(["user", "assistant", None]), rng.choice(["hi", "é" * 5, "", None, "ok then"]))
    rows = [(c, t, *say()) for c in range(0, 260, 2) for t in range(rng.randrange(1, 9))]
    rows += [(c + 1, t, r, x) for c, t, r, x in rows if c % 8 == 0]
    rows += rows[:5] + [(7, None, "user", "hi"), (7, None, "user", "hi"), (None, 1, "user", "lost")]
    return rows + [(40, t, *say()) for t in range(10, 3000)]


@pytest.mark.parametrize("seed", [1, 2])
def test_trie_matches_rebuilt_texts(spark, monkeypatch, seed):
    monkeypatch.setattr(prefix_trie, "_DEPTHS_TOGETHER", 100)
    monkeypatch.setattr(prefix_trie, "_IDS_TOGETHER_BITS", 3)
    rows, rng = _rows(seed), random.Random(seed)
    forks = {c: (c - c % 100 if c % 7 else 9999, rng.randrange(6)) for c in {r[0] for r in rows} - {None}}
    turns = spark.createDataFrame([(*r, "own") for r in rows], TURNS).repartition(7)
    plans = spark.createDataFrame([(c, b, h) for c, (b, h) in forks.items()], "conv_id long, base_id long, head int")
    got = [tuple(r) for r in prefix_trie.prefix_trie(turns, plans).collect()]
    order = lambda r: (r[0], r[1])
    assert sorted(got, key=order) == sorted(expected_trie(rows, forks), key=order)


def test_colliding_fingerprints_are_found(spark, monkeypatch):
    # Both bases are 1 at first: turns in another order then have the same fingerprint.
    real = prefix_trie._base
    monkeypatch.setattr(prefix_trie, "_base", lambda lane, attempt: real(lane, attempt) if attempt else 1)
    rows = [(1, 0, "user", "a"), (1, 1, "user", "b"), (2, 0, "user", "b"), (2, 1, "user", "a")]
    none = spark.createDataFrame([], "conv_id long, base_id long, head int")
    got = prefix_trie.prefix_trie(spark.createDataFrame([(*r, None) for r in rows], TURNS), none)
    assert sorted(tuple(r)[:4] for r in got.collect()) == [(1, 0, None, 2), (1, 1, 1, 1), (1, 2, 1, 1), (2, 1, 1, 1), (2, 2, 2, 1)]


def test_empty_table(spark):
    none = spark.createDataFrame([], "conv_id long, base_id long, head int")
    assert prefix_trie.prefix_trie(spark.createDataFrame([], TURNS), none).collect() == []
