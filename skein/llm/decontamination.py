"""Benchmark passages in documents, found with a bounded number of edits.

By the q-gram lemma, a passage that is at most ``e`` edits away from an item of ``n`` characters shares
at least ``n - q + 1 - q * e`` of its q-grams, and all on neighbouring diagonals (place in the text less
place in the item). Shared q-grams are counted in overlapping bands of diagonals, regions with enough
of them are kept, and a banded alignment decides.

The benchmark is taken in blocks of bounded size, each compared with all documents in one pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm.arrays import eight_bytes, mix, slices, text_bytes
from skein.session import table_path

Q = 12
# Edits allowed for each byte of an item; never so many that the lemma asks for no shared q-gram.
EDIT_SHARE = 0.05
BLOCK_BYTES = 4 << 20
_SLICE_BYTES = 4 << 20
_FILTER_BITS = 22


def plain(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of texts as they are compared, lower-case and with all white space as blanks, and offsets."""
    data, offset = text_bytes(pc.utf8_lower(texts))
    table = np.arange(256, dtype=np.uint8)
    table[[9, 10, 11, 12, 13]] = 32
    return table[data], offset


def edit_budget(size: int, q: int = Q) -> int:
    return max(0, min(int(size * EDIT_SHARE), (size - q) // q))


def aligned(item: np.ndarray, region: np.ndarray, budget: int) -> tuple[int, int, int] | None:
    """Fewest edits, up to ``budget``, that turn a stretch of ``region`` into ``item``, with its span.

    Row by row over the item; a stretch may begin and end anywhere in the region.
    """
    width = len(region) + 1
    edits, begin = np.zeros(width, np.int64), np.arange(width)
    place = np.arange(width)
    for letter in item:
        change = np.concatenate([[width], edits[:-1] + (region != letter)])
        from_change = np.concatenate([[0], begin[:-1]])
        drop = edits + 1
        better = change <= drop
        best, origin = np.where(better, change, drop), np.where(better, from_change, begin)
        # Bytes that only the region has: each costs one edit from the best place before.
        key = (best - place) * width + (width - 1 - np.minimum(origin, width - 1))
        least = np.minimum.accumulate(key)
        edits = least // width + place
        begin = width - 1 - least % width
        if edits.min() > budget:
            return None
    end = int(edits.argmin())
    return int(edits[end]), int(begin[end]), end


class _Block:
    """The q-grams of some benchmark items, ready to be looked up."""

    def __init__(self, items: list[tuple[int, str]], q: int):
        self.q = q
        self.ids = [i for i, _ in items]
        data, offset = plain(pa.array([t for _, t in items], pa.string()))
        self.texts = [data[a:b] for a, b in zip(offset, offset[1:])]
        grams, at = _grams(data, offset, q)
        order = np.argsort(grams, kind="stable")
        self.grams, at = grams[order], at[order]
        self.item = np.searchsorted(offset, at, "right") - 1
        self.place = at - offset[self.item]
        self.filter = np.zeros(1 << _FILTER_BITS, dtype=bool)
        self.filter[self.grams >> np.uint64(64 - _FILTER_BITS)] = True
        size = np.diff(offset)
        self.budget = np.array([edit_budget(int(n), q) for n in size], np.int64)
        self.needed = np.maximum(1, size - q + 1 - q * self.budget)

    def find(self, texts: pa.Array) -> Iterator[tuple[int, int, int, int, int]]:
        """``(row, item id, first byte, end, edits)`` of each item's best match in each text."""
        data, offset = plain(texts)
        grams, at = _grams(data, offset, self.q)
        maybe = np.flatnonzero(self.filter[grams >> np.uint64(64 - _FILTER_BITS)])
        grams, at = grams[maybe], at[maybe]
        low, high = np.searchsorted(self.grams, grams), np.searchsorted(self.grams, grams, "right")
        count = high - low
        hit = np.repeat(low - (np.cumsum(count) - count), count) + np.arange(count.sum())
        at, item = np.repeat(at, count), self.item[hit]
        row = np.searchsorted(offset, at, "right") - 1
        diagonal = at - self.place[hit] - offset[row]
        # Bands overlap by half, so that any span of ``budget`` diagonals lies within one.
        width = self.budget[item] + 1
        band = np.floor_divide(diagonal, width)
        keys = np.concatenate([np.stack([row, item, band - k], 1) for k in (0, 1)])
        if not len(keys):
            return
        order = np.lexsort(keys.T[::-1])
        keys = keys[order]
        first = np.flatnonzero(np.any(np.diff(keys, axis=0, prepend=keys[:1] - 1), axis=1))
        enough = np.diff(np.append(first, len(keys))) >= self.needed[keys[first, 1]]
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for r, i, b in keys[first[enough]].tolist():
            item_bytes, budget = self.texts[i], int(self.budget[i])
            start = max(0, b * (budget + 1) - budget)
            end = (b + 2) * (budget + 1) + len(item_bytes) + budget
            region = data[offset[r] : offset[r + 1]][start:end]
            same = region.tobytes().find(item_bytes.tobytes())
            found = (0, same, same + len(item_bytes)) if same >= 0 else aligned(item_bytes, region, budget)
            if found:
                match = (found[0], start + found[1], start + found[2])
                best[r, i] = min(best.get((r, i), match), match)
        for (r, i), (edits, start, end) in best.items():
            yield r, self.ids[i], start, end, edits


def _grams(data: np.ndarray, offset: np.ndarray, q: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and place of every run of ``q`` bytes (8 to 16) that stays inside its text."""
    view = eight_bytes(data)
    count = max(0, len(data) - q + 1)
    grams = mix(view[:count] * np.uint64(0x9E3779B97F4A7C15) ^ view[q - 8 : q - 8 + count])
    inside = np.ones(count, dtype=bool)
    for back in range(1, q):
        ends = offset[1:] - back
        inside[ends[(ends >= 0) & (ends < count)]] = False
    at = np.flatnonzero(inside)
    return grams[at], at


def _item_blocks(benchmark: DataFrame, q: int) -> Iterator[list[tuple[int, str]]]:
    """The items that are long enough, in blocks of about ``BLOCK_BYTES`` at most."""
    size = F.octet_length("text")
    items = benchmark.where(size >= q).select("item_id", "text", F.xxhash64("item_id", "text").alias("chance"))
    total = items.select(F.sum(size)).first()[0] or 0
    blocks = int(total // BLOCK_BYTES) + 1
    for block in range(blocks):
        own = items.where(F.pmod("chance", F.lit(blocks)) == block).orderBy("item_id", "text")
        yield [(r["item_id"], r["text"]) for r in own.toLocalIterator()]


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, q: int = Q) -> DataFrame:
    """``doc_id, item_id, start, end, edits``: each benchmark item's best match in each document.

    ``start`` and ``end`` count bytes of the text in lower case. Case and the kind of white space don't
    matter. Items shorter than ``q`` bytes are too short to tell from ordinary text and match nothing;
    NULL and empty texts match nothing either. Repeated items or documents match each on their own.
    """
    names = ["doc_id", "item_id", "start", "end", "edits"]

    def search(items: list[tuple[int, str]]) -> DataFrame:
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = _Block(items, q)
            for batch in batches:
                for a, b in slices(batch["text"], _SLICE_BYTES):
                    found = list(index.find(batch["text"].slice(a, b - a)))
                    row, *others = [pa.array(c, pa.int64()) for c in zip(*found)] or [pa.array([], pa.int64())] * 5
                    yield pa.record_batch([batch["doc_id"].slice(a, b - a).take(row), *others], names)

        texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
        return texts.mapInArrow(find, ", ".join(f"{name} bigint" for name in names))

    return reduce(DataFrame.unionByName, map(search, _item_blocks(benchmark, q)))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, q: int = Q) -> DataFrame:
    """``docs``, with all columns, without those that hold a benchmark item."""

    def clean(docs: DataFrame, items: list[tuple[int, str]]) -> DataFrame:
        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = _Block(items, q)
            for batch in batches:
                for a, b in slices(batch["text"], _SLICE_BYTES):
                    own = batch.slice(a, b - a)
                    kept = np.ones(b - a, dtype=bool)
                    kept[[found[0] for found in index.find(own["text"])]] = False
                    yield own.filter(pa.array(kept))

        return docs.mapInArrow(keep, docs.schema)

    return reduce(clean, _item_blocks(benchmark, q), docs)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in any document, with place and number of edits."""
    docs, benchmark = (spark.read.parquet(table_path(tables_dir, t)) for t in ("documents", "benchmark"))
    return benchmark_matches(docs, benchmark)
