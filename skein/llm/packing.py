"""Packing of documents into fixed-length training sequences with little padding.

Shortest-pack-first over the histogram of piece lengths: lengths are placed longest first, each
into the packs that are shortest so far, and whole groups of equal packs are updated at once. The
plan depends on the histogram alone, which has as many entries as a sequence has tokens however
many documents there are. Pieces find their place by their rank among pieces of their length.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from skein.llm.arrays import slices
from skein.llm.tokens import word_tokenizer
from skein.operators.sequence import number_in_order
from skein.session import cut_lineage, table_path

SEQUENCE_TOKENS = 4096
END_ID = 2
TOKENIZER_FILE = "word_bpe_49k.json"
_SLICE_BYTES = 4 << 20
_RANK_GROUPS = 256
_PIECES = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"


def token_pieces(docs: DataFrame, tokenizer_path: str, most: int = SEQUENCE_TOKENS) -> DataFrame:
    """Token ids of every whole text, ended by ``END_ID`` and cut into pieces of at most ``most``.

    Returns ``doc_id, start, length, doc_tokens, ids``: ``ids`` are little-endian unsigned 32-bit
    numbers and ``start`` counts the document's ids before the piece. An empty or NULL text is one
    piece with the end id alone. Other columns of ``docs`` are ignored.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_tokenizer(tokenizer_path).encode
        for batch in batches:
            for a, b in slices(batch["text"], _SLICE_BYTES):
                ids, offset = encode(batch["text"].slice(a, b - a))
                rows = []
                for doc_id, begin, end in zip(batch["doc_id"].slice(a, b - a).to_pylist(), offset, offset[1:]):
                    own = np.append(ids[begin:end], np.uint32(END_ID)).astype("<u4")
                    rows += [
                        (doc_id, at, min(most, len(own) - at), len(own), own[at : at + most].tobytes())
                        for at in range(0, len(own), most)
                    ]
                names = ["doc_id", "start", "length", "doc_tokens", "ids"]
                kinds = [pa.int64()] * 4 + [pa.binary()]
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(cut, _PIECES)


def packing_plan(counts: dict[int, int], most: int = SEQUENCE_TOKENS) -> np.ndarray:
    """Where the pieces of each length go, as rows ``(length, rank, sequence, times, offset)``.

    ``counts`` has the number of pieces by length. From ``rank`` on, pieces of ``length`` fill
    sequences ``sequence``, ``sequence + 1``, ...: ``times`` of them in each, from ``offset`` on.
    """
    packs: list[tuple[int, int, int, tuple]] = []  # tokens so far, tie-break, equal packs, their pieces
    made = 0
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            if packs and packs[0][0] + length <= most:
                tokens, _, equal, pieces = heapq.heappop(packs)
                # Several at once while these packs stay the shortest.
                lead = (packs[0][0] - tokens) // length if packs else most
                times = max(1, min((most - tokens) // length, lead, left // equal))
            else:
                # As many new packs as these pieces fill; the later ones join the earlier as shortest.
                tokens, equal, pieces, times = 0, -(-left // (most // length)), (), 1
            filled = min(equal, left // times)
            if filled < equal and tokens:
                made += 1
                heapq.heappush(packs, (tokens, made, equal - filled, pieces))
            made += 1
            heapq.heappush(packs, (tokens + times * length, made, filled, (*pieces, (length, times))))
            left -= filled * times
    rows, rank, sequence = [], dict.fromkeys(counts, 0), 0
    for _, _, equal, pieces in sorted(packs, key=lambda p: p[:2]):
        offset = 0
        for length, times in pieces:
            rows.append((length, rank[length], sequence, times, offset))
            rank[length] += equal * times
            offset += length * times
        sequence += equal
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack_pieces(pieces: DataFrame, most: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with columns ``doc_id, start, length``.

    Every piece lands in one sequence of at most ``most`` tokens, without gaps from offset 0. Any
    further columns are kept. Repeated rows are packed as pieces of their own.
    """
    pieces = cut_lineage(pieces)
    names = pieces.columns
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = packing_plan(counts, most)
    spread = F.pmod(F.xxhash64("doc_id", "start"), F.lit(_RANK_GROUPS))
    ranked = number_in_order(pieces, ["length"], [spread, *map(F.col, names)], spread, "__rank")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        high = np.int64(1 << 46)
        keys = plan[:, 0] * high + plan[:, 1]
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch["__rank"].to_numpy()
            _, begin, sequence, times, offset = plan[np.searchsorted(keys, length * high + rank, "right") - 1].T
            turn, place_in = np.divmod(rank - begin, times)
            kept = [batch[name] for name in names]
            yield pa.record_batch(
                [*kept, pa.array(sequence + turn), pa.array(offset + place_in * length)],
                [*names, "sequence_id", "offset"],
            )

    schema = StructType([*pieces.schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return ranked.select(*names, "__rank").mapInArrow(place, schema)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every piece of every document in training sequences, with a checksum of its ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = token_pieces(spark.read.parquet(table_path(tables_dir, "documents")), path)
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
