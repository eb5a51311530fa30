"""Session-level helpers shared by the jobs: time zone, shared work folders, lineage cuts."""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# The raw inputs carry naive wall-clock times; jobs render them in UTC so that the
# written wall-clock value is what a reader sees.
JOB_TIME_ZONE = "UTC"


def prepare(spark: SparkSession) -> SparkSession:
    """Configure a session for these jobs: UTC rendering and Avro/legacy charsets usable."""
    spark.conf.set("spark.sql.session.timeZone", JOB_TIME_ZONE)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs keep their written tables and streaming checkpoints below it, so they survive the loss
    of any executor. The setting must name storage every node can reach.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


def job_dir(spark: SparkSession, job: str, tables_dir: str) -> str:
    """A stable folder for one job's outputs over one input folder; reruns reuse it."""
    key = hashlib.sha1(os.path.abspath(tables_dir).encode("utf-8")).hexdigest()[:12]
    return f"{shared_root(spark)}/skein/{job}/{key}"


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job (streams, appended logs)."""
    return f"{shared_root(spark)}/skein/{job}/run-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return a DataFrame over it."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_root(spark))
    return df.checkpoint(eager=True)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Queries built inside remove their shuffle files as soon as they have run.

    It suits a large shuffle whose outcome is materialised at once, and keeps its files from piling up on local disks.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def table_path(tables_dir: str, name: str) -> str:
    """Path of one named input table inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame, parse_tasks: int | None = None) -> DataFrame:
    """Deal rows out to ``parse_tasks`` tasks before a CPU-heavy per-row step, if that is set.

    The session setting ``spark.skein.parseTasks`` applies where no argument is given. It helps an input
    of few large row groups; without either, rows are parsed as they are scanned and nothing is moved.
    """
    tasks = parse_tasks or int(df.sparkSession.conf.get("spark.skein.parseTasks", "0"))
    return df.repartition(tasks) if tasks and not df.isStreaming else df
