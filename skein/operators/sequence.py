"""Skew-safe ordering helpers: number each key's rows in order without one task per key.

A window partitioned by the key alone sends all of a hot key's rows to one task. Here rows are
numbered inside ``(key, bucket)`` partitions, where the bucket is a coarse, order-preserving
prefix of the ordering (for example the hour of a timestamp), and each bucket's offset comes
from a running total over the small table of per-bucket counts. The numbers are exactly those
of ``row_number() - 1`` over the key's full order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_in_order(df: DataFrame, keys: list[str], order: list[Column], bucket: Column, name: str = "seq") -> DataFrame:
    """Add ``name``: 0-based position of each row within its ``keys`` group in ``order``.

    ``bucket`` must be non-decreasing along ``order`` within a group.
    """
    b = "__bucket"
    with_bucket = df.withColumn(b, bucket)
    in_bucket = F.row_number().over(Window.partitionBy(*keys, b).orderBy(*order)) - 1
    numbered = with_bucket.withColumn("__rn", in_bucket)
    counts = with_bucket.groupBy(*keys, b).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__offset", F.coalesce(F.sum("__n").over(before), F.lit(0))).drop("__n")
    return (
        numbered.join(offsets, [*keys, b], "inner")
        .withColumn(name, (F.col("__offset") + F.col("__rn")).cast("bigint"))
        .drop(b, "__rn", "__offset")
    )


# Positions that one task compares at a time.
BLOCK = 4096


def consecutive_pairs(numbered: DataFrame, keys: list[str], seq: str = "seq") -> DataFrame:
    """Each numbered row but a key's first, with its predecessor's other columns as the struct ``prev``.

    ``seq`` counts each key's rows without gaps, as :func:`number_in_order` does. Rows are shuffled once, in
    blocks of positions, so no key is concentrated in one task. The last row of a block also goes to the next
    one, where it is the predecessor of the first row.
    """
    b = "__block"
    value_cols = [c for c in numbered.columns if c not in (*keys, seq)]
    own, successors = (F.floor((F.col(seq) + ahead) / F.lit(BLOCK)) for ahead in (0, 1))
    dealt = numbered.withColumn(b, F.explode(F.array_distinct(F.array(own, successors))))
    prev = F.lag(F.struct(*value_cols)).over(Window.partitionBy(*keys, b).orderBy(seq))
    return dealt.withColumn("prev", prev).where(F.col("prev").isNotNull()).drop(b)
