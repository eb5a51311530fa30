"""Readers for mail inputs: folder listings, message tables, and archives of exported files.

Archive layout, one file per message::

    <root>/account_id=<id>/folder=<escaped name>/<message_id>.eml

Folder names are percent-escaped (every byte outside ``A-Z a-z 0-9 . _ -`` written as ``%XX`` of
its UTF-8 encoding), so any mailbox name, slashes and blanks included, round-trips. Files with
other extensions are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.session import table_path

FOLDERS_SCHEMA = "account_id bigint, list_pos int, list_line string"
RAW_MAIL_SCHEMA = "account_id bigint, folder string, message_id bigint, raw binary"

_ARCHIVE_PATH = r"account_id=([0-9]+)/folder=([^/]*)/([0-9]+)\.eml$"


def load_mail_folders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(FOLDERS_SCHEMA).parquet(table_path(tables_dir, "mail_folders"))


def load_folder_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Folder listings captured at several times."""
    schema = "account_id bigint, captured_at timestamp_ntz, list_pos int, list_line string"
    return spark.read.schema(schema).parquet(table_path(tables_dir, "mail_folder_captures"))


def load_mail(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table of whole messages: ``mail_raw``, or ``mail_mime`` for those with attachments."""
    return spark.read.schema(RAW_MAIL_SCHEMA).parquet(table_path(tables_dir, name))


def load_mail_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_mail(spark, tables_dir, "mail_raw")


def mail_scan(spark: SparkSession, root: str, extension: str = "eml") -> DataFrame:
    """Whole message files under an archive root: ``account_id, folder, message_id, raw``.

    Directory names give the account and folder, the file name the message id, and ``raw`` is
    the file's exact bytes. Spark lists and reads the files in parallel; at scale, compact the
    archive into a Parquet message table once and run later jobs on that.

    Messages are small, so the session's cost of opening a file is set to 64 KB: a task then reads up to
    2,000 files instead of 32.
    """
    spark.conf.set("spark.sql.files.openCostInBytes", "64k")
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*.{extension}")
        .option("recursiveFileLookup", "true")
        .load(root)
    )
    path = F.col("path")
    pattern = _ARCHIVE_PATH.replace(r"\.eml", r"\." + extension)
    # Files outside of account and folder directories are no exported messages.
    return files.where(path.rlike(pattern)).select(
        F.regexp_extract(path, pattern, 1).cast("bigint").alias("account_id"),
        F.url_decode(F.regexp_extract(path, pattern, 2)).alias("folder"),
        F.regexp_extract(path, pattern, 3).cast("bigint").alias("message_id"),
        F.col("content").alias("raw"),
    )
