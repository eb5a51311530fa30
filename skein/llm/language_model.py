"""Language-model scores of whole texts, next to a plain word-frequency score.

A causal self-attention model reads a text as subword ids. Of each word it predicts the first id from the
ids before it. Which of the words with that first id follows is told by how often the corpus uses them; a
share of the chance goes to words spelled by the attention model, known ones included.
Word counts and attention weights both learn from all training documents. The weights first settle on windows
drawn from everywhere in the corpus; then each part of the corpus goes on with all of its own texts, and the
outcomes are averaged.
"""

from __future__ import annotations

import os
import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm import chunks
from skein.llm.arrays import Words, hash_words, slices, split_words, text_bytes
from skein.llm.attention import BATCH, WINDOW, AttentionModel, Vocabulary, all_windows, random_windows, window_count
from skein.llm.packing import TOKENIZER_FILE
from skein.llm.tokens import ranges, word_tokenizer
from skein.llm.toxicity import fold
from skein.session import cut_lineage, shuffles_removed, table_path

# Steps in which new weights settle before they learn from all texts.
FIRST_STEPS = 1500
_FIRST_RATE, _LATER_RATE = 0.02, 0.002
# Outcomes averaged by one task.
_AVERAGED_TOGETHER = 16
# In place of a part: the ids of a chunk's training texts, and those of each of its distinct words.
_TEXTS, _SPELLINGS = -1, -2
# Share of the chance of a word, given its first id, that is always left to the attention model.
SPELLED = 0.3
VOCABULARY_SIZE = 49_408
END_ID = 2
_END = np.uint64(0x9AE16A3B2F90404F)
_SLICE_BYTES = 2 << 20
# A word's first id and its count travel as one number.
_ID_BITS = 16
# First id of words for which a tokenizer has none.
_NO_ID = (1 << _ID_BITS) - 1


class KnownWords(NamedTuple):
    """Words of the training texts: totals, and counts by their first subword id.

    ``discount`` is what each known word's count gives up for new words.
    """

    distinct: int
    discount: float
    uses_by_id: np.ndarray
    distinct_by_id: np.ndarray


def _lower_words(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Words of texts with A-Z in lower case, and their hashes."""
    data, offset = text_bytes(texts)
    words = split_words(data + ((data >= 65) & (data <= 90)) * np.uint8(32), offset)
    return words, hash_words(words)


def _with_ends(ids: np.ndarray, size: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, ids of each token, and first token of each text, with an end after the last word of each text."""
    texts = np.arange(len(first))
    size, first = np.insert(size, first[1:], 1), first + texts
    return np.insert(ids, np.cumsum(size)[first[1:] - 1] - texts[1:], END_ID), size, first


def _subword_counts(texts: DataFrame) -> np.ndarray:
    """How often the training texts use each subword id."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = np.zeros(VOCABULARY_SIZE, np.int64)
        for batch in batches:
            for stream in batch["keys"]:
                ids += np.bincount(np.frombuffer(stream.as_buffer(), np.uint16), minlength=VOCABULARY_SIZE)
        used = np.flatnonzero(ids)
        yield pa.record_batch([pa.array(used, pa.int64()), pa.array(ids[used], pa.int64())], ["id", "n"])

    totals = texts.select("keys").mapInArrow(count, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n"))
    counts = np.zeros(VOCABULARY_SIZE, np.int64)
    # At most one row for each id of the vocabulary.
    for r in totals.collect():
        counts[r["id"]] = r["n"]
    return counts


def train_attention(texts: DataFrame, chunk_count: int) -> AttentionModel:
    """An attention model of streams of subword ids: ``chunk, keys``, one row for each of ``chunk_count`` chunks.

    Only word counts and finished weights come to the driver. Too short a corpus leaves the first weights.
    """
    model = AttentionModel(Vocabulary(_subword_counts(texts)))
    spark, share = texts.sparkSession, -(-FIRST_STEPS * BATCH // chunk_count)

    def streams(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
        for batch in batches:
            for chunk, stream in zip(batch["chunk"].to_pylist(), batch["keys"]):
                ids = np.frombuffer(stream.as_buffer(), np.uint16)
                if len(ids) > WINDOW:
                    yield chunk, ids

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, ids in streams(batches):
            yield pa.record_batch({"chunk": pa.array([chunk], pa.int32()), "keys": [random_windows(ids, chunk)(share).tobytes()]})

    def settle(table: pa.Table) -> pa.Table:
        found = np.concatenate([np.frombuffer(x, np.uint16) for x in table.sort_by("chunk")["keys"].to_pylist()])
        found, rng = found.reshape(-1, WINDOW + 1), np.random.default_rng(7)
        model.train(lambda count: found[rng.integers(0, len(found), count)], FIRST_STEPS, _FIRST_RATE)
        return pa.table({"weights": [model.weights().tobytes()]})

    def refine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model.set_weights(settled.value)
        steps, of = 0, 0
        for of, ids in streams(batches):
            more = -(-window_count(ids) // BATCH)
            model.train(all_windows(ids, of), more, _LATER_RATE)
            steps += more
        if steps:
            yield outcome(of, model.weights() * np.float64(steps), steps)

    def outcome(of: int, total: np.ndarray, steps: int) -> pa.RecordBatch:
        return pa.record_batch({"task": pa.array([of], pa.int64()), "total": [total.tobytes()], "steps": pa.array([steps], pa.int64())})

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_buffer(), np.float64) for x in table["total"])
        return pa.Table.from_batches([outcome(table["task"][0].as_py(), total, sum(table["steps"].to_pylist()))])

    # A few megabytes of windows, however large the corpus.
    drawn = texts.select("chunk", "keys").mapInArrow(draw, "chunk int, keys binary")
    first = drawn.groupBy().applyInArrow(settle, "weights binary").first()
    if first is None:
        return model
    model.set_weights(np.frombuffer(first["weights"], np.float32))
    settled = spark.sparkContext.broadcast(model.weights())
    schema, left = "task bigint, total binary, steps bigint", chunk_count
    refined = texts.select("chunk", "keys").mapInArrow(refine, schema)
    while left > 1:
        refined = refined.withColumn("task", F.floor(F.col("task") / _AVERAGED_TOGETHER)).groupBy("task").applyInArrow(add, schema)
        left = -(-left // _AVERAGED_TOGETHER)
    last = refined.first()
    if last is not None:
        model.set_weights(np.frombuffer(last["total"], np.float64) / last["steps"])
    return model


def _known_words(asked: DataFrame) -> KnownWords:
    """Sum up the words that all chunks ask for."""

    def count(table: pa.Table) -> pa.Table:
        keys, noted, _ = chunks.read_blocks(table, np.int64)
        keys, at, which = np.unique(keys, return_index=True, return_inverse=True)
        times = np.bincount(which, noted >> _ID_BITS, len(keys)).astype(np.int64)
        first = noted[at] & _NO_ID
        by_id = [np.bincount(first, x, _NO_ID + 1).astype(np.int64) for x in (times, times > 0, times == 1, times == 2)]
        used = np.flatnonzero(by_id[1])
        return pa.table({"id": pa.array(used, pa.int64())} | {n: pa.array(x[used]) for n, x in zip(names, by_id)})

    names = ["uses", "distinct", "once", "twice"]
    schema = "id bigint, " + ", ".join(f"{n} bigint" for n in names)
    totals = asked.groupBy("part").applyInArrow(count, schema).groupBy("id").agg(*[F.sum(n).alias(n) for n in names])
    # At most one row for each id of the vocabulary.
    rows = np.array([tuple(r) for r in totals.collect()], np.int64).reshape(-1, 5)
    uses, distinct = np.zeros(_NO_ID + 1), np.zeros(_NO_ID + 1)
    uses[rows[:, 0]], distinct[rows[:, 0]] = rows[:, 1], rows[:, 2]
    once, twice = rows[:, 3].sum(), rows[:, 4].sum()
    # The share of words used once tells how often a further word would be new.
    return KnownWords(int(distinct.sum()), float((once + 0.5) / (once + 2 * twice + 1)), uses, distinct)


def score_texts(docs: DataFrame, held_out_fold: int, folds: int, tokenizer_path: str) -> DataFrame:
    """Score every whole text after learning from the documents outside of one fold.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``. Tokens are words
    between ASCII white space, with A-Z in lower case, and one end for each text; a NULL text is empty.
    ``base_score`` adds up log10 of ``(count + 1) / (train_tokens + distinct tokens + 1)``; ``score`` is the
    model's log10 probability of the text. A document without id is learned from. A word for which the
    tokenizer has no ids gets the chance of its count.
    """
    held_out = F.coalesce(fold(F.col("doc_id"), folds) == held_out_fold, F.lit(False))
    number = chunks.chunk_count(docs)
    dealt = chunks.in_chunks(docs, number).withColumn("held_out", held_out)

    def ask(rows: pa.Table) -> pa.Table:
        teach, texts = ~rows["held_out"].to_numpy(), rows["text"].combine_chunks()
        found = []
        for a, b in slices(texts, _SLICE_BYTES):
            words, hashes = _lower_words(texts.slice(a, b - a))
            ids, size, first = _with_ends(*word_tokenizer(tokenizer_path).encode_words(words), words.first)
            taught = np.repeat(teach[a:b], np.diff(first))
            found.append((np.insert(hashes, words.first[1:], _END), taught, ids.astype(np.uint16), size.astype(np.int32)))
        hashes, taught, ids, size = [np.concatenate(x) for x in zip(*found)]
        known, at, which = np.unique(hashes, return_index=True, return_inverse=True)
        times = np.bincount(which, taught, len(known)).astype(np.int64)
        begin, sizes = (np.cumsum(size, dtype=np.int64) - size)[at], size[at]
        first_ids = np.where(sizes > 0, ids[np.minimum(begin, len(ids) - 1)], _NO_ID)
        chunk = rows["chunk"][0].as_py()
        asked = chunks.blocks(known, (times << _ID_BITS) + first_ids, chunk, number)
        # Scoring takes the ids of a word from here, so that no word is encoded a second time.
        kept = {
            "part": [_TEXTS, _SPELLINGS],
            "chunk": [chunk, chunk],
            "keys": [ids[np.repeat(taught, size)].tobytes(), ids[ranges(begin, sizes)].tobytes()],
            "notes": [b"", sizes.tobytes()],
        }
        return pa.Table.from_batches([asked, pa.record_batch(kept, asked.schema)])

    def total(keys: np.ndarray, times: np.ndarray, chunk: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        _, which = np.unique(keys, return_inverse=True)
        return np.arange(len(keys)), np.bincount(which, times >> _ID_BITS).astype(np.int64)[which]

    def score(rows: pa.Table, answers: pa.Table) -> pa.Table:
        spelled = pc.equal(answers["part"], _SPELLINGS)
        keys, times, _ = chunks.read_blocks(answers.filter(pc.invert(spelled)), np.int64)
        order = np.argsort(keys)
        keys, times = keys[order], times[order]
        # Ids of the words in the order of their keys.
        all_ids, sizes, _ = chunks.read_blocks(answers.filter(spelled), np.int32, np.uint16)
        begins = np.cumsum(sizes, dtype=np.int64) - sizes
        attention, words_known = pickle.loads(model.value)
        log = lambda x: np.log(np.maximum(x, 1e-300))
        columns = []
        for a, b in slices(rows["text"].combine_chunks(), _SLICE_BYTES) if rows.num_rows else []:
            words, hashes = _lower_words(rows["text"].slice(a, b - a))
            at = np.searchsorted(keys, np.insert(hashes, words.first[1:], _END))
            seen, size, first = times[at], sizes[at].astype(np.int64), words.first + np.arange(len(words.first))
            ids, last = all_ids[ranges(begins[at], size)].astype(np.int64), np.cumsum(size)
            starts = np.concatenate([[0], last[first[1:] - 1]])
            spelling = np.concatenate([[0], np.cumsum(attention.log_probabilities(ids, starts, END_ID))])
            begin = last - size
            second = np.minimum(begin + 1, last)
            first_id = np.where(size > 0, ids[np.minimum(begin, len(ids) - 1)], _NO_ID)
            uses = words_known.uses_by_id[first_id]
            # Of the words with this first id: the share of this one's count, and the share left for spelling.
            counted = np.maximum(seen - words_known.discount, 0) / np.maximum(uses, 1)
            left = np.where(uses > 0, words_known.discount * words_known.distinct_by_id[first_id] / np.maximum(uses, 1), 1)
            # Counts ignore the words before; spelling heeds them, so it also has a say on known words.
            left = SPELLED + (1 - SPELLED) * left
            whole = np.logaddexp(log((1 - SPELLED) * counted), log(left) + spelling[last] - spelling[second])
            both = np.where(
                size > 0, spelling[second] - spelling[begin] + whole, np.log((seen + 1) / (train_tokens + 1))
            ) / np.log(10)
            add = lambda x, first=first: np.add.reduceat(x, first[:-1])
            columns.append((np.diff(first), add((seen > 0).astype(np.int64)), add(np.log10(seen + 1.0)), add(both)))
        tokens, known, plain, full = [np.concatenate(c) for c in zip(*columns)] or [np.zeros(0)] * 4
        return pa.table(
            {
                "doc_id": rows["doc_id"],
                "held_out": rows["held_out"],
                "n_tokens": pa.array(tokens, pa.int64()),
                "n_known": pa.array(known, pa.int64()),
                "plain": pa.array(plain, pa.float64()),
                "score": pa.array(full, pa.float64()),
            }
        )

    with shuffles_removed(docs.sparkSession):
        noted = cut_lineage(dealt.groupBy("chunk").applyInArrow(ask, chunks.BLOCKS))
    asked, texts, spellings = [noted.where(x) for x in (F.col("part") >= 0, F.col("part") == _TEXTS, F.col("part") == _SPELLINGS)]
    found = _known_words(asked)
    train_tokens = int(found.uses_by_id.sum())
    # A few megabytes, however large the corpus: the vocabulary bounds them.
    model = docs.sparkSession.sparkContext.broadcast(pickle.dumps((train_attention(texts, number), found)))
    answers = chunks.answer(asked, np.int64, total).unionByName(spellings)
    schema = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, plain double, score double"
    scored = dealt.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(score, schema)
    each = F.log10(F.lit(float(train_tokens + found.distinct + 1)))
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(train_tokens).cast("bigint").alias("train_tokens"),
        (F.col("plain") - F.col("n_tokens") * each).alias("base_score"),
        "score",
    )


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents, a seventh of them held out."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return score_texts(spark.read.parquet(table_path(tables_dir, "documents")), 2, 7, path)
