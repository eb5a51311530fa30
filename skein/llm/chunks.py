"""Corpus-wide questions asked by chunks of documents.

Some operators must know about every text what the rest of the corpus holds: whether a passage also
occurs elsewhere, how often a word is used. A row for each word of the corpus would be several times
the corpus itself. Instead documents are dealt into chunks of a few megabytes. A chunk asks once for
each of its distinct keys, in compact blocks of numbers dealt out by key; each key's part of the
corpus-wide table answers; and the chunk finishes its texts with the answers.

A key that a third of all documents share is asked once by each chunk, so no part gets more than one
entry for a key and chunk. Chunks and parts grow in number with the corpus, never in size.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 12 << 20
BLOCKS = "part int, chunk int, keys binary, notes binary"
NO_BLOCKS = pa.schema(
    {"part": pa.int32(), "chunk": pa.int32(), "keys": pa.binary(), "notes": pa.binary()}
).empty_table()


def chunk_count(docs: DataFrame) -> int:
    """Number of chunks for the texts of ``docs``."""
    total = docs.select(F.sum(F.octet_length("text"))).first()[0] or 0
    return int(total // CHUNK_BYTES) + 1


def in_chunks(docs: DataFrame, chunks: int, carried: list[str] | None = None) -> DataFrame:
    """``doc_id, text, chunk``: all documents, dealt into chunks; a NULL text is empty.

    Columns to be ``carried`` along go into a structure of that name.
    """
    rows = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.coalesce("text", F.lit("")).alias("text"),
        *([F.struct(*carried).alias("carried")] if carried else []),
    )
    return rows.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks)).cast("int"))


def by_doc_id(rows: pa.Table) -> pa.Table:
    """A chunk's documents in ascending order of ``doc_id``, those without one first."""
    return rows.take(pc.sort_indices(rows, [("doc_id", "ascending")], null_placement="at_start"))


def blocks(keys: np.ndarray, notes: np.ndarray, chunk: int, parts: int) -> pa.RecordBatch:
    """A chunk's distinct 64-bit ``keys``, with a number noted for each, dealt out to ``parts``."""
    part = (keys % np.uint64(parts)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    part, keys, notes = part[order], keys[order], notes[order]
    cuts = np.flatnonzero(np.diff(part, prepend=-1)).tolist() + [len(part)]
    spans = list(zip(cuts, cuts[1:]))
    return pa.record_batch(
        {
            "part": pa.array([part[a] for a, _ in spans], pa.int32()),
            "chunk": pa.array([chunk] * len(spans), pa.int32()),
            "keys": pa.array([keys[a:b].tobytes() for a, b in spans], pa.binary()),
            "notes": pa.array([notes[a:b].tobytes() for a, b in spans], pa.binary()),
        }
    )


def read_blocks(
    table: pa.Table, notes: np.dtype | type, kind: np.dtype | type = np.uint64
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys (numbers of a ``kind``), notes and chunk of every entry in some blocks."""
    keys = [np.frombuffer(x, kind) for x in table["keys"].to_pylist()]
    noted = [np.frombuffer(x, notes) for x in table["notes"].to_pylist()]
    chunk = np.repeat(table["chunk"].to_numpy(), [len(k) for k in keys]) if keys else np.zeros(0, np.int32)
    return np.concatenate([np.zeros(0, kind), *keys]), np.concatenate([np.zeros(0, notes), *noted]), chunk


def answer(asked: DataFrame, notes: type, reply: Callable[..., tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """Answer blocks: ``reply(keys, notes, chunk)`` gives the entries to send back and their notes.

    All entries of a key come together, at most one from each chunk.
    """

    def one_part(table: pa.Table) -> pa.Table:
        keys, noted, chunk = read_blocks(table, notes)
        which, back = reply(keys, noted, chunk)
        order = np.argsort(chunk[which], kind="stable")
        which, back = which[order], back[order]
        to = chunk[which]
        cuts = np.flatnonzero(np.diff(to, prepend=-1)).tolist() + [len(to)]
        spans = list(zip(cuts, cuts[1:]))
        return pa.table(
            {
                "part": pa.array([table["part"][0].as_py()] * len(spans), pa.int32()),
                "chunk": pa.array([to[a] for a, _ in spans], pa.int32()),
                "keys": pa.array([keys[which[a:b]].tobytes() for a, b in spans], pa.binary()),
                "notes": pa.array([back[a:b].tobytes() for a, b in spans], pa.binary()),
            }
        )

    return asked.groupBy("part").applyInArrow(one_part, BLOCKS)


def is_in(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether each value is among ``known``."""
    if not len(known):
        return np.zeros(len(values), dtype=bool)
    known = np.sort(known)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values
