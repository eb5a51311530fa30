"""Token ids of whole texts, with each distinct word encoded once.

The public word-level BPE vocabularies never join text across ASCII white space, so a text's
ids are the ids of its words in order. A corpus repeats its words constantly: encoding the
distinct ones and looking the rest up is many times faster than encoding every text.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa

from skein.llm.arrays import Words, hash_words, split_words, text_bytes

# Distinct words remembered by one Python worker; beyond it the memory starts afresh.
REMEMBERED_WORDS = 600_000
_ENCODED_TOGETHER = 2048


class KnownIds:
    """Token ids of the texts seen so far, by the texts' hashes, in plain arrays."""

    def __init__(self, path: str, most: int):
        from tokenizers import Tokenizer

        # A task has one core; the library's threads would only each hold on to memory of their own.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._encode, self._most = tokenizer.encode_batch_fast, most
        self._forget()

    def _forget(self) -> None:
        self._keys = np.zeros(0, np.uint64)
        self._begin, self._size = np.zeros(0, np.int64), np.zeros(0, np.int32)
        self._ids = np.zeros(0, np.uint32)

    def look_up(self, keys: np.ndarray, texts: Callable[[np.ndarray], list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Where in ``ids`` those of each of the sorted, distinct ``keys`` begin, and how many there are.

        ``texts`` gives the texts at some positions of ``keys``; it is asked for new ones only.
        """
        if len(self._keys) > self._most:
            self._forget()
        at = np.searchsorted(self._keys, keys)
        known = at < len(self._keys)
        known[known] = self._keys[at[known]] == keys[known]
        new = np.flatnonzero(~known)
        if len(new):
            self._learn(keys[new], texts(new))
            at = np.searchsorted(self._keys, keys)
        return self._begin[at], self._size[at].astype(np.int64)

    def _learn(self, keys: np.ndarray, texts: list[str]) -> None:
        sizes, ids = [], [self._ids]
        # The tokenizer's own result for a text takes far more memory than its ids.
        for at in range(0, len(texts), _ENCODED_TOGETHER):
            found = [e.ids for e in self._encode(texts[at : at + _ENCODED_TOGETHER], add_special_tokens=False)]
            sizes.append(np.fromiter(map(len, found), np.int32, len(found)))
            ids.append(np.fromiter((i for one in found for i in one), np.uint32, int(sizes[-1].sum())))
        size = np.concatenate(sizes)
        begin = len(self._ids) + np.cumsum(size, dtype=np.int64) - size
        self._ids = np.concatenate(ids)
        order = np.argsort(every := np.concatenate([self._keys, keys]), kind="stable")
        self._keys = every[order]
        self._begin, self._size = np.concatenate([self._begin, begin])[order], np.concatenate([self._size, size])[order]

    def ids(self, begin: np.ndarray, size: np.ndarray) -> np.ndarray:
        """The ids at several places, on end."""
        return self._ids[ranges(begin, size)]


def ranges(begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """``begin[0], begin[0] + 1, ...``: ``size[0]`` positions, then those of the next, and so on."""
    ends = np.cumsum(size)
    return np.repeat(begin - (ends - size), size) + np.arange(ends[-1] if len(ends) else 0)


class WordTokenizer:
    """Encodes texts with a ``tokenizers`` file whose words end at ASCII white space."""

    def __init__(self, path: str):
        self._known = KnownIds(path, REMEMBERED_WORDS)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts on end, and each text's offsets in them."""
        words = split_words(*text_bytes(texts))
        ids, size = self.encode_words(words)
        return ids, np.concatenate([[0], np.cumsum(size)])[words.first]

    def encode_words(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words on end, and how many each word has."""
        if not len(words.start):
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        distinct, example, which = np.unique(_caseless_hashes(words), return_index=True, return_inverse=True)

        def texts(new: np.ndarray) -> list[str]:
            data = words.data.tobytes()
            return [data[a:b].decode() for a, b in zip(words.start[example[new]].tolist(), words.end[example[new]].tolist())]

        begin, size = self._known.look_up(distinct, texts)
        return self._known.ids(begin[which], size[which]), size[which]


def _caseless_hashes(words: Words) -> np.ndarray:
    """Word hashes that ignore the case of A-Z, as these vocabularies do.

    Words with ``<`` keep their case: control strings of a vocabulary are matched as written.
    """
    data = words.data
    capital = (data >= 65) & (data <= 90)
    marked = np.flatnonzero(data == 60)
    if len(marked):
        for word in np.unique(np.searchsorted(words.start, marked, "right") - 1):
            capital[words.start[word] : words.end[word]] = False
    return hash_words(words._replace(data=data + capital * np.uint8(32)))


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, opened once in each Python worker."""
    return WordTokenizer(path)
