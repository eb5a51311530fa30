"""Reader for stored page fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skein.session import table_path

CATALOG_PAGES_SCHEMA = "page_id bigint, url string, fetched_at timestamp_ntz, status_code int, html string"


def load_catalog_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``catalog_pages`` table: one row per stored fetch (copies of a fetch repeat its id)."""
    return spark.read.schema(CATALOG_PAGES_SCHEMA).parquet(table_path(tables_dir, "catalog_pages"))
