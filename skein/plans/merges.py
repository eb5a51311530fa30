"""Incremental jobs: fold new batches of input into stored tables by merge.

Each batch is aggregated on its own (one shuffle over the batch only), and the small per-key
results are merged into the stored table, so late rows update old keys and nothing is
recomputed from the full history. Merges are idempotent per batch id.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein import session as sess
from skein.functions.event_time import event_time, is_purchase
from skein.operators import activity as act
from skein.operators import catalog as cat
from skein.sources.activity import read_activity_parquet
from skein.sources.merge_table import MergeTable
from skein.sources.pages import load_catalog_pages


# ---------------------------------------------------------------- daily event counts


def _daily_counts(batch: DataFrame) -> DataFrame:
    return batch.groupBy(F.to_date(event_time(F.col("timestamp"))).alias("date")).agg(
        F.count("event_id").alias("total_events")
    )


def _sum_daily(union: DataFrame) -> DataFrame:
    return union.groupBy("date").agg(F.sum("total_events").cast("bigint").alias("total_events"))


def merge_daily_activity(spark: SparkSession, batch_paths: list[str], table_dir: str) -> DataFrame:
    """Merge each batch of raw log files, in order, into the stored daily-count table.

    A batch is known by its whole path: the same path is merged once.
    """
    sess.prepare(spark)
    table = MergeTable(spark, table_dir)
    for path in batch_paths:
        table.merge(path.rstrip("/"), _daily_counts(read_activity_parquet(spark, path)), _sum_daily)
    return table.current().orderBy(F.col("date").asc_nulls_first())


# ---------------------------------------------------------------- per-session table


def _session_state(batch: DataFrame) -> DataFrame:
    purchase = is_purchase("event_type")
    return (
        batch.where(F.col("user_id").isNotNull() & F.col("session_id").isNotNull())
        .withColumn("event_time", event_time(F.col("timestamp")))
        .groupBy(*act.SESSION_KEYS)
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count(F.when(purchase, F.lit(1))).alias("purchases"),
            F.sum(F.when(purchase, F.col("amount").cast(act.MONEY))).alias("revenue"),
            F.min("event_time").alias("started_at"),
            F.max("event_time").alias("ended_at"),
        )
    )


def _merge_sessions(union: DataFrame) -> DataFrame:
    return union.groupBy(*act.SESSION_KEYS).agg(
        F.sum("events").cast("bigint").alias("events"),
        F.sum("purchases").cast("bigint").alias("purchases"),
        F.sum("revenue").cast(act.MONEY).alias("revenue"),
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
    )


def merge_sessions(spark: SparkSession, batch_paths: list[str], table_dir: str) -> DataFrame:
    """Upsert each batch's sessions into the stored per-session table; each path is merged once."""
    sess.prepare(spark)
    table = MergeTable(spark, table_dir)
    for path in batch_paths:
        table.merge(path.rstrip("/"), _session_state(read_activity_parquet(spark, path)), _merge_sessions)
    return table.current().withColumn("revenue", F.col("revenue").cast("double"))


# ---------------------------------------------------------------- current courses


def merge_course_cards(spark: SparkSession, cards: DataFrame, table_dir: str, batch_id: str) -> DataFrame:
    """Merge one batch of course-table rows into the stored current-course table."""
    table = MergeTable(spark, table_dir)
    table.merge(batch_id, cat.course_state(cards), cat.merge_course_states)
    return cat.current_courses(table.current())


def catalog_course_upsert(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Fold the stored pages that are new since the last run into the current-course table.

    The ids of merged pages are kept beside the table, so only new pages are parsed, and a page that
    arrives again, or late for its month, is counted once.
    """
    out = table_dir or f"{sess.job_dir(spark, 'catalog_course_upsert', tables_dir)}/courses"
    table = MergeTable(spark, out)
    pages = load_catalog_pages(spark, tables_dir)
    # Ids written by a run that ended before its merge belong to no merged batch and don't count.
    merged = [f"{out}_pages/{batch}" for batch in sorted(table.merged_batches())]
    if merged:
        pages = pages.join(spark.read.parquet(*merged), "page_id", "left_anti")
    batch = uuid.uuid4().hex
    pages.select("page_id").distinct().write.parquet(f"{out}_pages/{batch}")
    new_ids = spark.read.parquet(f"{out}_pages/{batch}")
    if table.current() is None or not new_ids.isEmpty():
        new = cat.course_table(cat.page_cards(cat.parsed_pages(pages.join(new_ids, "page_id", "left_semi"))))
        table.merge(batch, cat.course_state(sess.cut_lineage(new)), cat.merge_course_states)
    return cat.current_courses(table.current())
