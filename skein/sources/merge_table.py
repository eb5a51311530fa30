"""A stored table that absorbs batches by merge, idempotently, on plain Parquet folders.

Each merge reads the latest committed version, combines it with the batch's rows and writes
the next version next to it; a version counts only once its commit marker exists, so a crash
mid-write leaves the previous version current. Every version records the ids of the batches
folded into it, so re-merging a batch id is a no-op. Older versions stay as history.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_MARKER = "_COMMITTED"


class MergeTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark._jsc.hadoopConfiguration())

    def _committed_versions(self) -> list[int]:
        statuses = self._fs.globStatus(self._Path(f"{self.root}/v=*/{_MARKER}"))
        if statuses is None:
            return []
        return sorted(int(s.getPath().getParent().getName().split("=", 1)[1]) for s in statuses)

    def version(self) -> int:
        versions = self._committed_versions()
        return versions[-1] if versions else 0

    def current(self) -> DataFrame | None:
        v = self.version()
        return self.spark.read.parquet(f"{self.root}/v={v:06d}/data") if v else None

    def merged_batches(self) -> set[str]:
        v = self.version()
        if not v:
            return set()
        return {r.batch_id for r in self.spark.read.parquet(f"{self.root}/v={v:06d}/batches").collect()}

    def merge(self, batch_id: str, rows: DataFrame, combine: Callable[[DataFrame], DataFrame]) -> bool:
        """Fold ``rows`` into the table with ``combine``; False when ``batch_id`` was merged before.

        ``combine`` receives the union of the current table and ``rows`` (same columns) and must
        return one row per key. The list of merged batch ids is small and kept with each version.
        """
        done = self.merged_batches()
        if batch_id in done:
            return False
        current = self.current()
        union = rows if current is None else current.unionByName(rows)
        nxt = self.version() + 1
        base = f"{self.root}/v={nxt:06d}"
        combine(union).write.mode("overwrite").parquet(f"{base}/data")
        ids = sorted(done | {batch_id})
        self.spark.createDataFrame([(i,) for i in ids], "batch_id string").coalesce(1).write.mode(
            "overwrite"
        ).parquet(f"{base}/batches")
        self._fs.create(self._Path(f"{base}/{_MARKER}"), True).close()
        return True
