"""Near-duplicate documents by weighted MinHash over word shingles.

A text is the multiset of its runs of five words. Its signature is a BagMinHash: every shingle has a
Poisson process for each unit of its weight, the same wherever the shingle occurs; its points fall on
registers, and a register keeps the earliest. Two texts agree in a register with the probability of
their weighted Jaccard similarity. Units are taken in blocks that double in size, so a heavy shingle
needs few processes, and points come in order of time, so only the first few of each are ever made.

Registers are banded to find candidates, each linked to the first document of its bucket and to the one
before it, never all with all. Overlaps of the whole multisets verify the links, and linked documents
form groups.

Where a bucket's first document turns out to be unlike some member, the others may still be alike. All documents
of such buckets are compared, but for those already known to be in one group: by their signatures first, and by
their multisets where those are nearly alike enough. A large bucket is dealt into blocks, and each pair of
blocks is compared by itself, so that no task holds more than two. A block pair reports only links that join
groups, never all with all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skein.llm.arrays import hash_words, mix, run_hashes, run_starts, slices, split_words, text_bytes
from skein.operators.graph import connected_components
from skein.session import cut_lineage, table_path

SHINGLE_WORDS = 5
LEAST_SIMILARITY = 0.8
BANDS, BAND_REGISTERS = 16, 4
_SLICE_BYTES = 2 << 20
# Shingles and signatures of a bucket's documents that are compared with one another in one block, and what a
# document counts for besides its shingles.
_BLOCK_BYTES, _MEMBER_BYTES = 8 << 20, 8 << 10
# So many registers tell the similarity within this margin, but for one pair in a thousand.
_SKETCH_REGISTERS, _SKETCH_MARGIN = 256, 0.08


def shingles(texts: pa.Array, words: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles, and the row of each. A text of fewer words is one shingle of them all."""
    found = split_words(*text_bytes(texts))
    hashes, size = hash_words(found), np.diff(found.first)
    at = run_starts(found.first, words)
    row = np.searchsorted(found.first, at, "right") - 1
    short = np.flatnonzero((size > 0) & (size < words))
    whole = [mix(np.uint64(n) + run_hashes(hashes[a : a + n], int(n)))[0] for a, n in zip(found.first[short], size[short])]
    return np.concatenate([run_hashes(hashes, words)[at], np.array(whole, np.uint64)]), np.concatenate([row, short])


def _weighted(shingle: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = np.lexsort((shingle, row))
    shingle, row = shingle[order], row[order]
    new = np.ones(len(row), dtype=bool)
    new[1:] = (shingle[1:] != shingle[:-1]) | (row[1:] != row[:-1])
    first = np.flatnonzero(new)
    return shingle[first], row[first], np.diff(np.append(first, len(row)))


def bag_minhash(shingle: np.ndarray, row: np.ndarray, rows: int, registers: int) -> np.ndarray:
    """Signatures of ``rows`` multisets: for each register, the time of its earliest point.

    Rows without shingles keep infinite times.
    """
    shingle, row, weight = _weighted(shingle, row)
    times = np.full((rows, registers), np.inf)
    total = np.bincount(row, weight, rows)
    # Unit 1, unit 2, units 3-4, 5-8, ...: all blocks that a weight reaches into.
    blocks = np.ceil(np.log2(weight)).astype(np.int64) + 1
    element = np.repeat(np.arange(len(row)), blocks)
    block = np.arange(len(element)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    low = np.where(block > 0, 1 << np.maximum(block - 1, 0), 0)
    units = np.maximum(low, 1)
    open_rows = total > 0
    until = np.where(open_rows, registers * (np.log(registers) + 4) / np.maximum(total, 1), 0)
    while open_rows.any():
        live = np.flatnonzero(open_rows[row[element]])
        state = mix(shingle[element[live]] + block[live].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        time = np.zeros(len(live))
        while len(live):
            state = mix(state + np.uint64(0x632BE59BD9B4E019))
            time = time - np.log(((state >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)) / units[live]
            early = time <= until[row[element[live]]]
            live, time, state = live[early], time[early], state[early]
            # A point belongs to one unit of its block, and counts if the weight reaches that far.
            draw = mix(state ^ np.uint64(0xA0761D6478BD642F))
            unit = low[live] + (draw >> np.uint64(32)).astype(np.int64) % units[live]
            held = unit < weight[element[live]]
            register = (draw & np.uint64(0xFFFFFFFF)).astype(np.int64)[held] % registers
            np.minimum.at(times, (row[element[live[held]]], register), time[held])
        open_rows = open_rows & np.isinf(times).any(axis=1)
        until = until * 2
    return times


def _band_rows(docs: DataFrame, bands: int, band_registers: int, sketch: int = 0) -> DataFrame:
    """``bucket, doc_id`` for each band of each document, if wanted with a ``sketch`` of so many registers, a byte each."""
    banded = bands * band_registers

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch["text"], _SLICE_BYTES):
                times = bag_minhash(*shingles(batch["text"].slice(a, b - a)), b - a, max(banded, sketch))
                full = np.flatnonzero(~np.isinf(times[:, 0]))
                points = times[full].view(np.uint64)
                bits = points[:, :banded].reshape(len(full), bands, band_registers)
                key = np.broadcast_to(np.arange(bands, dtype=np.uint64), (len(full), bands)).copy()
                for k in range(band_registers):
                    key = mix(key * np.uint64(3) ^ bits[:, :, k])
                ids = batch["doc_id"].slice(a, b - a).take(pa.array(np.repeat(full, bands)))
                columns = [pa.array(key.ravel().view(np.int64)), ids]
                if sketch:
                    low = pa.array([row.tobytes() for row in mix(points).astype(np.uint8)], pa.binary())
                    columns.append(low.take(pa.array(np.repeat(np.arange(len(full)), bands))))
                yield pa.record_batch(columns, ["bucket", "doc_id", "sketch"][: len(columns)])

    return docs.mapInArrow(sign, "bucket bigint, doc_id bigint" + (", sketch binary" if sketch else ""))


def _links(buckets: DataFrame) -> DataFrame:
    """Pairs ``a < b`` of each bucket's members with its first, and with the one before."""
    # The first of a bucket comes from an aggregate that Spark begins before it shuffles.
    least = buckets.groupBy("bucket").agg(F.min("doc_id").alias("a"), F.count(F.lit(1)).alias("members"))
    shared = cut_lineage(buckets.join(least.where("members > 1"), "bucket"))
    to_first = shared.where("doc_id > a").select("a", F.col("doc_id").alias("b"))
    # Neighbours within a slice of the bucket; slices keep a large bucket out of one task.
    order = Window.partitionBy("bucket", F.expr("doc_id div 4096")).orderBy("doc_id")
    to_previous = shared.select(F.lag("doc_id").over(order).alias("a"), F.col("doc_id").alias("b")).where("a < b")
    return to_first.unionByName(to_previous).distinct()


def _bags(docs: DataFrame) -> DataFrame:
    """``doc_id, bag``: sorted 32-bit shingle hashes, repeated by weight."""

    def bag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch["text"], _SLICE_BYTES):
                shingle, row = shingles(batch["text"].slice(a, b - a))
                key = np.sort((row.astype(np.uint64) << np.uint64(32)) | (shingle >> np.uint64(32)))
                cuts = np.searchsorted(key, np.arange(b - a + 1, dtype=np.uint64) << np.uint64(32))
                low = (key & np.uint64(0xFFFFFFFF)).astype("<u4")
                found = [low[x:y].tobytes() for x, y in zip(cuts, cuts[1:])]
                yield pa.record_batch([batch["doc_id"].slice(a, b - a), pa.array(found, pa.binary())], ["doc_id", "bag"])

    return docs.mapInArrow(bag, "doc_id bigint, bag binary")


def similarity(one: bytes, other: bytes) -> float:
    """Weighted Jaccard similarity of two bags."""
    return _overlap(_numbered(one), _numbered(other))


def _numbered(bag: bytes) -> np.ndarray:
    """Entries of a sorted bag told apart by how often the same came before."""
    entries = np.frombuffer(bag, "<u4")
    return (entries.astype(np.uint64) << np.uint64(32)) + (np.arange(len(entries)) - np.searchsorted(entries, entries)).astype(np.uint64)


def _overlap(a: np.ndarray, b: np.ndarray) -> float:
    """Share of common entries among all of two sorted arrays of distinct ones."""
    if not len(a) or not len(b):
        return 0.0
    common = np.count_nonzero(a[np.minimum(np.searchsorted(a, b), len(a) - 1)] == b)
    return common / (len(a) + len(b) - common)


def _compared(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """``a, b, similarity`` of ``pairs`` of documents."""
    needed = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    bags = _bags(docs.join(needed, "doc_id", "left_semi"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [similarity(x, y) for x, y in zip(batch["bag_a"].to_pylist(), batch["bag_b"].to_pylist())]
            yield pa.record_batch([batch["a"], batch["b"], pa.array(found, pa.float64())], ["a", "b", "similarity"])

    both = pairs.join(bags.select(F.col("doc_id").alias("b"), F.col("bag").alias("bag_b")), "b").join(
        bags.select(F.col("doc_id").alias("a"), F.col("bag").alias("bag_a")), "a"
    )
    return cut_lineage(both.mapInArrow(verify, "a bigint, b bigint, similarity double"))


def _unsettled(compared: DataFrame, least: float) -> DataFrame:
    """``doc_id, label``: documents linked to a first one that is unlike some of those linked to it.

    Documents with the same label are known to be in one group.
    """
    firsts = compared.groupBy("a").agg(F.min("similarity").alias("worst"), F.count(F.lit(1)).alias("members"))
    mixed = cut_lineage(firsts.where((F.col("worst") < least) & (F.col("members") > 1)).select("a"))
    members = compared.join(mixed, "a", "left_semi").select(F.col("b").alias("doc_id")).distinct()
    linked = compared.where(F.col("similarity") >= least).groupBy("b").agg(F.min("a").alias("label"))
    named = members.join(linked.withColumnRenamed("b", "doc_id"), "doc_id", "left")
    return cut_lineage(named.select("doc_id", F.coalesce("label", "doc_id").alias("label")))


def likely_partners(sketches: np.ndarray, labels: np.ndarray, least: float, cut: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of rows of different labels that agree at least in a share of ``least``, likeliest first.

    With a ``cut``, only pairs of a row before it and one from there on.
    """
    one, other, likeness = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]
    rows = cut or len(sketches)
    for at in range(0, rows, 16):
        to = min(rows, at + 16)
        same = np.count_nonzero(sketches[at:to, None] == sketches[None, cut:], axis=2) / sketches.shape[1]
        row, column = np.nonzero((same >= least) & (labels[at:to, None] != labels[None, cut:]))
        one.append(at + row)
        other.append(cut + column)
        likeness.append(same[row, column])
    order = np.argsort(-np.concatenate(likeness), kind="stable")
    return np.concatenate(one)[order], np.concatenate(other)[order]


def _joining_links(rows: pa.Table, least: float) -> pa.Table:
    """``a, b, similarity`` of links that join all documents of a block pair that belong together."""
    first = rows["block"].to_numpy() == rows["low"].to_numpy()
    order, cut = np.argsort(~first, kind="stable"), int(first.sum()) % len(first)
    ids, labels = rows["doc_id"].to_numpy()[order], rows["label"].to_numpy()[order]
    sketches = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint8).reshape(len(ids), -1)[order]
    bags = rows["bag"].take(pa.array(order)).to_pylist()
    numbered: dict[int, np.ndarray] = {}
    found = []
    for x, y in zip(*[at.tolist() for at in likely_partners(sketches, labels, least - _SKETCH_MARGIN, cut)]):
        # The labels change as groups are joined; without a cut, each pair comes both ways.
        if labels[x] == labels[y] or x > y:
            continue
        for at in (x, y):
            if at not in numbered:
                numbered[at] = _numbered(bags[at])
        alike = _overlap(numbered[x], numbered[y])
        if alike >= least:
            found.append((min(ids[x], ids[y]), max(ids[x], ids[y]), alike))
            labels[labels == labels[y]] = labels[x]
    a, b, alike = zip(*found) if found else ([], [], [])
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64()), "similarity": pa.array(alike, pa.float64())})


def _links_within_buckets(docs: DataFrame, least: float) -> DataFrame:
    """Links that join all groups among ``docs`` (``doc_id, label, text``) with documents alike in a common bucket."""
    signed = cut_lineage(_band_rows(docs, BANDS, BAND_REGISTERS, _SKETCH_REGISTERS))
    bags = cut_lineage(_bags(docs).join(docs.select("doc_id", "label"), "doc_id"))
    members = signed.select("bucket", "doc_id").join(
        bags.select("doc_id", "label", (F.octet_length("bag") + _MEMBER_BYTES).alias("size")), "doc_id"
    )
    by_label = members.groupBy("bucket", "label").agg(F.sum("size").alias("size"))
    buckets = by_label.groupBy("bucket").agg(
        F.max_by("label", "size").alias("main"), F.max("size").alias("of_main"), F.sum("size").alias("size"), F.count(F.lit(1)).alias("labels")
    )
    # Documents of the main label need no comparison with each other, so their blocks only meet those of the rest.
    blocks = lambda size: F.ceil(size / _BLOCK_BYTES).cast("int")
    small = F.col("size") <= _BLOCK_BYTES
    mixed = cut_lineage(
        buckets.where("labels > 1").select(
            "bucket",
            "main",
            F.when(small, 1).otherwise(blocks(F.col("size") - F.col("of_main"))).alias("rest_blocks"),
            F.when(small, 0).otherwise(blocks(F.col("of_main"))).alias("main_blocks"),
        )
    )
    deal = lambda count: F.pmod(F.xxhash64("doc_id", "bucket"), count).cast("int")
    in_main = (F.col("label") == F.col("main")) & (F.col("main_blocks") > 0)
    block = F.when(in_main, F.col("rest_blocks") + deal(F.col("main_blocks"))).otherwise(deal(F.col("rest_blocks")))
    met = F.when(in_main, F.col("rest_blocks")).otherwise(F.col("rest_blocks") + F.col("main_blocks"))
    dealt = signed.join(mixed, "bucket").join(bags, "doc_id").withColumn("block", block)
    paired = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), met - 1))).select(
        "bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "doc_id", "label", "sketch", "bag"
    )
    links = paired.groupBy("bucket", "low", "high").applyInArrow(
        lambda rows: _joining_links(rows, least), "a bigint, b bigint, similarity double"
    )
    return cut_lineage(links.dropDuplicates(["a", "b"]))


def verified_links(docs: DataFrame, least: float = LEAST_SIMILARITY) -> DataFrame:
    """``a, b, similarity`` of linked documents among ``docs`` (``doc_id, text``, texts distinct)."""
    compared = _compared(docs, cut_lineage(_links(_band_rows(docs, BANDS, BAND_REGISTERS))))
    unsettled = _unsettled(compared, least)
    if not unsettled.isEmpty():
        compared = compared.unionByName(_links_within_buckets(docs.join(unsettled, "doc_id"), least))
    return compared.where(F.col("similarity") >= least)


def near_duplicate_groups(docs: DataFrame, least: float = LEAST_SIMILARITY) -> DataFrame:
    """``doc_id, group_id, copies``: each document's group, named by its least ``doc_id``.

    Documents are in one group if a chain of similarities of at least ``least`` joins them. ``copies``
    counts documents with exactly the same text, this one included. Texts without words are alike only
    if equal; NULL counts as empty. Rows without ``doc_id`` are left out.
    """
    known = docs.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")
    )
    digest = F.unhex(F.md5("text"))
    member = known.select("doc_id", digest.alias("digest"))
    classes = cut_lineage(member.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("copies")))
    # One document stands for all with its text.
    distinct = known.join(classes.select(F.col("first").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    links = verified_links(distinct, least).select(F.col("b").alias("src"), F.col("a").alias("dst"))
    groups = connected_components(links).select(F.col("node").alias("first"), "component")
    named = classes.join(groups, "first", "left").select("digest", "copies", F.coalesce("component", "first").alias("group_id"))
    return member.join(named, "digest").select("doc_id", "group_id", "copies")


def grouped_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicate_groups(spark.read.parquet(table_path(tables_dir, "documents")))
