"""Removal of passages that already occur earlier in the corpus: by words or by lines.

Both operators compare windows of consecutive words or lines over all documents, exactly. Comparing
every window would move several times the corpus, so each first picks few anchors such that equal
windows always have an equal anchor, and only windows around an anchor that another chunk of
documents has too are compared. Overlapping repeated windows extend to whole repeated passages.

Windows and anchors are told apart by 64-bit hashes; for ``n`` compared windows, the chance that any
two different ones are taken for equal is about ``n * n / 2 ** 65``.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skein.llm import arrays, chunks
from skein.session import table_path

WINDOW_WORDS = 20
# Differences of these numbers give every number modulo 13: two windows at any positions have an
# offset below 13 at which both meet the cover.
COVER_PERIOD = 13
COVER = (0, 1, 3, 9)
LINE_RUN_WORDS = 20


class Windows(NamedTuple):
    """Windows of a chunk's texts, over its words or lines in order.

    Window ``w`` spans units ``begin[w]`` to ``end[w] - 1`` and has the anchors
    ``anchor_from[w]`` to ``anchor_to[w] - 1``.
    """

    hash: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    anchor_from: np.ndarray
    anchor_to: np.ndarray


def word_windows(texts: pa.ChunkedArray, size: int = WINDOW_WORDS) -> tuple[Windows, np.ndarray]:
    """Windows of ``size`` words, anchored at the positions of a difference cover.

    An anchor is the hash of the ``size - 12`` words from a cover position of its text on. Equal windows share an
    offset at which both have an anchor, and that anchor lies inside the windows.
    """
    words = arrays.split_words(*arrays.text_bytes(texts))
    hashes = arrays.hash_words(words)
    begin = arrays.run_starts(words.first, size)
    length = size - COVER_PERIOD + 1
    at = arrays.run_starts(words.first, length)
    place = at - words.first[np.searchsorted(words.first, at, "right") - 1]
    at = at[np.isin(place % COVER_PERIOD, COVER)]
    found = Windows(
        arrays.run_hashes(hashes, size)[begin],
        begin,
        begin + size,
        arrays.run_hashes(hashes, length)[at],
        np.searchsorted(at, begin),
        np.searchsorted(at, begin + COVER_PERIOD),
    )
    return found, words.first


def written_lines(text: str) -> list[str]:
    """The lines of a text that have words."""
    return [line for line in text.split("\n") if line.strip()]


def line_windows(texts: pa.ChunkedArray, least_words: int = LINE_RUN_WORDS) -> tuple[Windows, np.ndarray]:
    """Shortest runs of lines, from each line on and up to each line, that have ``least_words`` words.

    By winnowing, a run's anchor is the least hash of its lines: equal runs choose the same line. Lines
    are compared without white space at their ends.
    """
    lines = [written_lines(t) for t in texts.to_pylist()]
    first = np.concatenate([[0], np.cumsum([len(x) for x in lines], dtype=np.int64)])
    count = int(first[-1])
    flat = [line.strip() for own in lines for line in own]
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(x.encode()) for x in flat), np.uint64, count)
    words = np.concatenate([[0], np.cumsum(np.fromiter((len(x.split()) for x in flat), np.int64, count))])
    row_end, row_begin = np.repeat(first[1:], np.diff(first)), np.repeat(first[:-1], np.diff(first))
    here = np.arange(count)
    forward = np.searchsorted(words, words[:-1] + least_words)
    back = np.searchsorted(words, words[1:] - least_words, "right") - 1
    onward, upward = forward <= row_end, (back >= row_begin) & (words[1:] >= least_words)
    spans = np.unique(
        np.concatenate([np.stack([here, forward], 1)[onward], np.stack([back, here + 1], 1)[upward]]), axis=0
    ).astype(np.int64).reshape(-1, 2)
    begin, end = spans[:, 0], spans[:, 1]
    # Sum of hash times base ** place, taken back to place 0, for runs of any length.
    base = 0x9E3779B97F4A7C15
    powers, inverse = np.full(count + 1, base, np.uint64), np.full(count + 1, pow(base, -1, 1 << 64), np.uint64)
    powers[0] = inverse[0] = 1
    powers, inverse = np.cumprod(powers), np.cumprod(inverse)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers[:-1], dtype=np.uint64)])
    run = arrays.mix((sums[end] - sums[begin]) * inverse[begin] ^ (end - begin).astype(np.uint64))
    least = np.minimum.reduceat(np.append(hashes, np.uint64(0)), spans.ravel())[::2] if len(spans) else run
    each = np.arange(len(spans))
    return Windows(run, begin, end, least, each, each + 1), first


def _repeated_units(
    docs: DataFrame,
    windows: Callable[[pa.ChunkedArray], tuple[Windows, np.ndarray]],
    finish: Callable[[str, np.ndarray], tuple[str, int, int]],
    carried: list[str] | None = None,
) -> DataFrame:
    number = chunks.chunk_count(docs)
    dealt = chunks.in_chunks(docs, number, carried)

    def ask_anchors(rows: pa.Table) -> pa.Table:
        keys = np.unique(windows(rows["text"])[0].anchor)
        return pa.Table.from_batches([chunks.blocks(keys, np.zeros(len(keys), np.uint8), rows["chunk"][0].as_py(), number)])

    def in_other_chunks(keys: np.ndarray, notes: np.ndarray, chunk: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(keys)
        same = keys[order[1:]] == keys[order[:-1]]
        shared = order[np.append(same, False) | np.append(False, same)] if len(keys) else order
        return shared, notes[shared]

    def ask_windows(rows: pa.Table, shared: pa.Table) -> pa.Table:
        if not rows.num_rows:
            return chunks.NO_BLOCKS
        rows = chunks.by_doc_id(rows)
        found, first = windows(rows["text"])
        known = chunks.is_in(found.anchor, chunks.read_blocks(shared, np.uint8)[0])
        before = np.concatenate([[0], np.cumsum(known)])
        near = np.flatnonzero(before[found.anchor_to] > before[found.anchor_from])
        keys, at = np.unique(found.hash[near], return_index=True)
        doc_id = rows["doc_id"].combine_chunks().fill_null(np.iinfo(np.int64).min).to_numpy()
        # In the order of the texts, where neighbours have the same id, blocks compress well.
        order = np.argsort(at)
        owner = doc_id[np.searchsorted(first, found.begin[near[at[order]]], "right") - 1]
        return pa.Table.from_batches([chunks.blocks(keys[order], owner, rows["chunk"][0].as_py(), number)])

    def in_earlier_documents(keys: np.ndarray, doc_id: np.ndarray, chunk: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.lexsort((chunk, doc_id, keys))
        later = order[1:][keys[order[1:]] == keys[order[:-1]]]
        return later, np.zeros(len(later), np.uint8)

    def remove(rows: pa.Table, later: pa.Table) -> pa.Table:
        if not rows.num_rows:
            return no_texts
        rows = chunks.by_doc_id(rows)
        found, first = windows(rows["text"])
        repeated = chunks.is_in(found.hash, chunks.read_blocks(later, np.uint8)[0])
        # Within the chunk, all but the first of equal windows are repeats.
        order = np.lexsort((found.begin, found.hash))
        again = order[1:][found.hash[order[1:]] == found.hash[order[:-1]]]
        repeated[again] = True
        change = np.zeros(int(first[-1]) + 1, np.int64)
        np.add.at(change, found.begin[repeated], 1)
        np.add.at(change, found.end[repeated], -1)
        covered = np.cumsum(change) > 0
        out = [finish(t, ~covered[a:b]) for t, a, b in zip(rows["text"].to_pylist(), first, first[1:])]
        text, units, gone = zip(*out)
        return pa.table(
            {
                "doc_id": rows["doc_id"],
                "text": pa.array(text, pa.string()),
                "n_units": pa.array(units, pa.int64()),
                "n_removed": pa.array(gone, pa.int64()),
            }
            | ({"carried": rows["carried"]} if carried else {})
        )

    schema = StructType.fromDDL("doc_id bigint, text string, n_units bigint, n_removed bigint")
    if carried:
        schema = schema.add(dealt.schema["carried"])
    no_texts = to_arrow_schema(schema).empty_table()
    shared = chunks.answer(dealt.groupBy("chunk").applyInArrow(ask_anchors, chunks.BLOCKS), np.uint8, in_other_chunks)
    asked = dealt.groupBy("chunk").cogroup(shared.groupBy("chunk")).applyInArrow(ask_windows, chunks.BLOCKS)
    later = chunks.answer(asked, np.int64, in_earlier_documents)
    return dealt.groupBy("chunk").cogroup(later.groupBy("chunk")).applyInArrow(remove, schema)


def remove_repeated_passages(docs: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Texts without the words of any window of ``window_words`` words that also starts earlier.

    Earlier means in a document with a smaller ``doc_id`` or before in the same one; documents with
    equal or no ids come in a fixed order. Returns ``doc_id, text, n_words, n_removed``; the text is the
    kept words joined by single spaces. Empty and NULL texts stay empty. Words end at ASCII white space.
    ``window_words`` is 13 at least. Further columns are ignored.
    """

    def finish(text: str, kept: np.ndarray) -> tuple[str, int, int]:
        words = text.encode().split()
        return b" ".join(compress(words, kept.tolist())).decode(), len(words), int(len(kept) - kept.sum())

    found = _repeated_units(docs, lambda texts: word_windows(texts, window_words), finish)
    return found.withColumnRenamed("n_units", "n_words")


def remove_repeated_lines(
    docs: DataFrame, least_words: int = LINE_RUN_WORDS, carried: list[str] | None = None
) -> DataFrame:
    """Texts without runs of whole lines of at least ``least_words`` words that also occur earlier.

    The first occurrence stays, by ``doc_id`` and place, and so do short lines that repeat alone.
    Returns ``doc_id, text, n_lines, n_removed``, counting lines that have words, and the ``carried``
    columns of ``docs`` in a structure of that name. A text that loses nothing comes back unchanged; a
    NULL text comes back empty.
    """

    def finish(text: str, kept: np.ndarray) -> tuple[str, int, int]:
        gone = int(len(kept) - kept.sum())
        if not gone:
            return text, len(kept), 0
        # A blank line goes with the line before it.
        out, written, keep = [], iter(kept.tolist()), True
        for line in text.split("\n"):
            keep = next(written) if line.strip() else keep
            if keep:
                out.append(line)
        return "\n".join(out), len(kept), gone

    found = _repeated_units(docs, lambda texts: line_windows(texts, least_words), finish, carried)
    return found.withColumnRenamed("n_units", "n_lines")


def deduplicated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents after the removal of repeated passages: counts and a digest of the kept words."""
    kept = remove_repeated_passages(spark.read.parquet(table_path(tables_dir, "documents")))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without lines repeated from earlier ones."""
    return remove_repeated_lines(spark.read.parquet(table_path(tables_dir, "documents")))
