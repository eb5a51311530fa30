"""Byte-level BPE of whole texts, encoded in independent fragments, and back.

Merges only ever build tokens of the vocabulary. Two neighbouring bytes that stand side by side in no
token can therefore never end up in one, so a text may be cut between them. The fragments are encoded on
their own and their ids put end to end. Most fragments are words with the blank before them, which a
corpus repeats constantly: each distinct one is encoded once and looked up from then on.

The vocabulary's words are found by a pattern before merging, and a cut must not change what the pattern
sees. It looks past white space, and takes an apostrophe with the letters after it, so there is no cut
after white space or before an apostrophe. Leaving a cut out is always safe.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm.arrays import Words, hash_words, slices, text_bytes
from skein.llm.tokens import KnownIds, ranges
from skein.session import table_path

TOKENIZER_FILE = "byte_bpe_50k.json"
# Distinct fragments that a task remembers; beyond it the memory starts afresh.
REMEMBERED = 300_000
_SLICE_BYTES = 2 << 20
_SLICE_IDS = 1 << 17


class Vocabulary(NamedTuple):
    """Bytes of all tokens on end, where each id's begin, and where neighbouring bytes may be cut."""

    data: np.ndarray
    begin: np.ndarray
    size: np.ndarray
    may_cut: np.ndarray


def _byte_of_letter() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves, the other bytes in order for those from 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


def read_vocabulary(path: str) -> Vocabulary:
    """Tokens of a ``tokenizers`` file with a byte-level vocabulary, and its certain cuts."""
    with open(path, encoding="utf-8") as file:
        described = json.load(file)
    byte = _byte_of_letter()
    tokens = {i: bytes(byte[c] for c in token) for token, i in described["model"]["vocab"].items()}
    # Control strings are matched in the text as they are written.
    tokens |= {t["id"]: t["content"].encode() for t in described["added_tokens"]}
    size = np.array([len(tokens.get(i, b"")) for i in range(max(tokens) + 1)], np.int64)
    data = np.frombuffer(b"".join(tokens.get(i, b"") for i in range(len(size))), np.uint8)
    begin = np.cumsum(size) - size
    together = np.ones(len(data) - 1, bool)
    together[begin[1:][begin[1:] < len(data)] - 1] = False
    may_cut = np.ones((256, 256), bool)
    may_cut[data[:-1][together], data[1:][together]] = False
    may_cut[[*range(9, 14), *range(28, 33)]] = False  # after white space
    may_cut[:, ord("'")] = False
    may_cut[:, 0x80:0xC0] = False  # inside a character
    return Vocabulary(data, begin, size, may_cut.ravel())


def fragments(texts: pa.Array, vocabulary: Vocabulary) -> Words:
    """All texts in fragments that can be encoded on their own; none crosses from one text to the next."""
    data, offset = text_bytes(texts)
    pair = data[:-1].astype(np.uint16) << np.uint16(8) | data[1:]
    cut = np.flatnonzero(vocabulary.may_cut[pair]) + 1
    # White space beyond ASCII: U+0085 and U+00A0; and all of U+1680, U+2000-207F and U+3000 and near them.
    last, second, third = (np.where(cut >= k, data[np.maximum(cut - k, 0)], 0) for k in (1, 2, 3))
    blank = (second == 0xC2) & ((last == 0x85) | (last == 0xA0))
    blank |= (third == 0xE1) & (second == 0x9A) | (third == 0xE2) & (second <= 0x81) | (third == 0xE3) & (second == 0x80)
    begins = np.zeros(len(data), bool)
    begins[cut[~blank]] = True
    begins[offset[:-1][offset[:-1] < offset[1:]]] = True
    start = np.flatnonzero(begins)
    return Words(data, start, np.append(start[1:], len(data))[: len(start)], np.searchsorted(start, offset))


class FragmentEncoder:
    """Ids of whole texts by the ids of their fragments."""

    def __init__(self, path: str):
        self._known = KnownIds(path, REMEMBERED)
        self._vocabulary = read_vocabulary(path)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts on end, and each text's offsets in them."""
        cut = fragments(texts, self._vocabulary)
        if not len(cut.start):
            return np.zeros(0, np.int32), np.zeros(len(cut.first), np.int64)
        distinct, example, which = np.unique(hash_words(cut), return_index=True, return_inverse=True)

        def new_texts(new: np.ndarray) -> list[str]:
            data = cut.data.tobytes()
            return [data[a:b].decode() for a, b in zip(cut.start[example[new]].tolist(), cut.end[example[new]].tolist())]

        begin, size = self._known.look_up(distinct, new_texts)
        ids = self._known.ids(begin[which], size[which]).astype(np.int32)
        return ids, np.concatenate([[0], np.cumsum(size[which])])[cut.first]


def encode_texts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id, ids``: the token ids of every whole text, as the tokenizer gives them for it.

    ``tokenizer_path`` names a ``tokenizers`` file with a byte-level vocabulary, readable by every
    executor. No special tokens are added, but those written in a text are recognised. An empty or NULL
    text has no ids. Repeated rows and NULL ``doc_id`` stay; other columns of ``docs`` are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or FragmentEncoder(tokenizer_path)
            for a, b in slices(batch["text"], _SLICE_BYTES):
                ids, offset = encoder.encode(batch["text"].slice(a, b - a))
                lists = pa.ListArray.from_arrays(pa.array(offset, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.record_batch([batch["doc_id"].slice(a, b - a), lists], ["doc_id", "ids"])

    chosen = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return chosen.mapInArrow(encode, "doc_id bigint, ids array<int>")


def decode_ids(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``text`` to rows of ``doc_id, ids``: what the ids stand for, special tokens included.

    Bytes that are no valid UTF-8, as after a cut inside a character, become U+FFFD. No ids, or NULL,
    give an empty text.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = None
        for batch in batches:
            known = known or read_vocabulary(tokenizer_path)
            count = batch["ids"].value_lengths().fill_null(0).to_numpy().astype(np.int64)
            ends, at = np.cumsum(count), 0
            while at < len(count):
                to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + _SLICE_IDS, "right")))
                ids = batch["ids"].slice(at, to - at).flatten().to_numpy()
                size = known.size[ids]
                data = known.data[ranges(known.begin[ids], size)].tobytes()
                cuts = np.concatenate([[0], np.cumsum(size)])[np.concatenate([[0], np.cumsum(count[at:to])])].tolist()
                texts = [data[a:b].decode("utf-8", "replace") for a, b in zip(cuts, cuts[1:])]
                columns = [batch["doc_id"].slice(at, to - at), batch["ids"].slice(at, to - at), pa.array(texts, pa.string())]
                yield pa.record_batch(columns, ["doc_id", "ids", "text"])
                at = to

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id bigint, ids array<int>, text string")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and a digest of the text that they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    decoded = decode_ids(encode_texts(spark.read.parquet(table_path(tables_dir, "documents")), path), path)
    ids = F.coalesce("ids", F.array().cast("array<int>"))
    return decoded.select(
        "doc_id",
        F.size(ids).cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(ids.cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
