"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before kept and is written as Parquet in the cluster's
shared folder, so a failed run can be looked into and no stage is computed twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm import decontamination, near_duplicates, packing, repeats, toxicity
from skein.session import run_dir, table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a classifier trained on ``labels`` doesn't call toxic."""
    model = toxicity.train(docs, spark.read.parquet(table_path(tables_dir, "labels")))
    return toxicity.without_toxic(docs, model)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without lines that earlier ones have; ``n_chars`` follows the text.

    A document whose every line is repeated stays as an empty one.
    """
    carried = [c for c in docs.columns if c not in ("doc_id", "text")]
    kept = repeats.remove_repeated_lines(docs, carried=carried)
    columns = {c: F.col("carried")[c] for c in carried} | {"doc_id": F.col("doc_id"), "text": F.col("text")}
    columns["n_chars"] = F.char_length("text").cast("bigint")
    return kept.select(*[columns[c].alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of each near-duplicate group; documents without an id stay."""
    groups = near_duplicates.near_duplicate_groups(docs)
    return docs.join(groups.where("doc_id <> group_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of ``benchmark``."""
    return decontamination.without_benchmark(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each piece of each document stands in the training sequences, with its ids' checksum."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    pieces = packing.token_pieces(docs, path)
    return packing.pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's result."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    folder = run_dir(spark, "corpus_pipeline")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
