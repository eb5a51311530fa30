"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns many points (virtual nodes) of a ring, and every document hashes to a place on
it. A document belongs to the next point clockwise whose shard still has room; a full shard is
passed over, so balance is guaranteed, while a document moves only if a shard on its way fills up
or is new. Room is decided for small slices of the ring rather than row by row: their number is
fixed, so one small table of slice sizes is all that is gathered, however large the corpus is.
"""

from __future__ import annotations

import bisect
import zlib
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skein.session import table_path

RING_SLICES = 1 << 16
VIRTUAL_NODES = 128


def _points(shards: int, virtual_nodes: int, ring: int) -> list[tuple[int, int]]:
    """Shard points in clockwise order, as places on the ring paired with their shard."""
    return sorted(
        (zlib.crc32(f"shard {shard} point {k}".encode()) % ring, shard)
        for shard in range(shards)
        for k in range(virtual_nodes)
    )


def place_slices(sizes: dict[int, int], shards: int, virtual_nodes: int = VIRTUAL_NODES, ring: int = RING_SLICES) -> dict[int, int]:
    """Shard of each occupied slice of the ring, given the slices' sizes.

    A slice goes to the first shard clockwise that it doesn't take further past an equal share than
    leaving it out would leave that shard short. Loads thus differ from an equal share by about the
    size of a slice. The largest slices are placed first, so that small ones even out the rest.
    """
    points = _points(shards, virtual_nodes, ring)
    places = [at for at, _ in points]
    share = sum(sizes.values()) / shards
    load = [0] * shards

    @cache
    def clockwise(begin: int) -> list[int]:
        return list(dict.fromkeys(points[(begin + k) % len(points)][1] for k in range(len(points))))

    out = {}
    for at in sorted(sizes, key=lambda k: (-sizes[k], k)):
        ahead = clockwise(bisect.bisect_left(places, at) % len(points))
        with_room = (shard for shard in ahead if load[shard] + sizes[at] / 2 <= share)
        shard = next(with_room, None)
        if shard is None:
            shard = min(ahead, key=load.__getitem__)
        load[shard] += sizes[at]
        out[at] = shard
    return out


def shard_rows(rows: DataFrame, key: Column, size: Column, order: list[Column], shards: int) -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) and ``slot`` (gapless from 0 within the shard).

    ``size`` is what the shards share out evenly. Rows with equal keys stay in one slice and so in
    one shard; NULL is a key like any other. ``order`` decides the slots within a slice.
    """
    ringed = rows.withColumn("__slice", F.pmod(F.xxhash64(key), F.lit(RING_SLICES)).cast("int"))
    totals = ringed.groupBy("__slice").agg(F.sum(size).alias("size"), F.count(F.lit(1)).alias("rows")).collect()
    shard_of = place_slices({r["__slice"]: r["size"] for r in totals}, shards)
    taken, places = [0] * shards, []
    for r in sorted(totals):
        shard = shard_of[r["__slice"]]
        places.append((r["__slice"], shard, taken[shard]))
        taken[shard] += r["rows"]
    schema = "__slice int, shard int, __before bigint"
    # At most RING_SLICES rows of three numbers, so always small enough to broadcast.
    table = F.broadcast(rows.sparkSession.createDataFrame(places, schema))
    within = F.row_number().over(Window.partitionBy("__slice").orderBy(*order)) - 1
    return (
        ringed.withColumn("__within", within)
        .join(table, "__slice")
        .withColumn("slot", F.col("__before") + F.col("__within"))
        .drop("__slice", "__within", "__before")
    )


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight shards of near-equal text size, each with its slot there."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
    )
    # Rows without an id are told apart by their text.
    key = F.coalesce(F.col("doc_id"), F.col("text_crc32"))
    placed = shard_rows(docs, key, F.col("size"), [F.col("doc_id"), F.col("text_crc32"), F.col("size")], 8)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
