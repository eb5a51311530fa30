"""Toxicity scores by compression distance.

Two zstandard dictionaries are trained on labelled texts: one of the expressions typical of toxic
texts, one of those typical of ordinary texts. A text is compressed in short windows with either. A
window that shrinks further with the toxic dictionary leans to toxic; how far the windows of a text
lean is weighed by a logistic regression, whose threshold is calibrated on the same labelled texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.session import table_path

# The classifier learns from at most so many labelled documents of each class.
TRAINING_DOCUMENTS = 10_000
WINDOW_BYTES = 64
DICTIONARY_BYTES = 8192
# Without a toxic example nothing can be called toxic.
_NEVER = (0.0, 0.0, 0.0, 0.0, -20.0)
# A typical expression occurs in so large a share of its class, and so many times as often as in the other.
LEAST_SHARE = 0.03
LEAST_DOCUMENTS = 3
LEAST_LIFT = 8.0
LEAST_EXPECTED = 20
# Stands at the end of both dictionaries and before every window. zstandard stores a short text as it is
# unless it can save some bytes; these are saved at the same cost either way, so that every further match
# shows in the length.
_LEAD = b"#@0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ@#"


@dataclass(frozen=True)
class ToxicityModel:
    """Contents of both dictionaries, and the weights of a text's measures (the last: constant)."""

    toxic: bytes
    ordinary: bytes
    weights: tuple[float, ...] = (0.0, 0.0, 0.0, 0.0, 0.0)


@lru_cache(maxsize=4)
def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters(
        compression_level=3, write_content_size=False, write_checksum=False, write_dict_id=False
    )
    own = zstandard.ZstdCompressionDict(b" " * 8 + content + b" " + _LEAD, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    own.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=own, compression_params=settings)


def windows(text: str, size: int = WINDOW_BYTES) -> list[bytes]:
    """A text's bytes in pieces of at most ``size``, cut after a blank where there is one."""
    data, out, at = text.encode(), [], 0
    while at < len(data):
        end = at + size
        if end < len(data):
            end = data.rfind(b" ", at, end) + 1 or end
        out.append(data[at:end])
        at = end
    return out


def measures(text: str, model: ToxicityModel) -> list[float]:
    """How far the windows of a text lean to toxic: at most, in all, on average; and their number."""
    toxic, ordinary = _compressor(model.toxic).compress, _compressor(model.ordinary).compress
    lean = [len(ordinary(_LEAD + w)) - len(toxic(_LEAD + w)) for w in windows(text)]
    if not lean:
        return [0.0, 0.0, 0.0, 0.0, 1.0]
    return [max(lean), sum(x for x in lean if x > 0) / len(lean) ** 0.5, sum(lean) / len(lean), math.log(len(lean)), 1.0]


def _typical(counts: list[tuple[str, int, int]], own: int, other: int) -> bytes:
    """Typical expressions by ``(expression, own documents, other documents)``, most typical last."""
    found = []
    for word, here, there in counts:
        times = (here + 1) / (own + 1) * (other + 1) / (there + 1)
        # Were it as common in the other class, it would have been seen there so many times.
        expected = here * other / max(1, own)
        if here >= max(LEAST_DOCUMENTS, LEAST_SHARE * own) and times >= LEAST_LIFT and expected >= LEAST_EXPECTED:
            found.append((here * math.log(times), word))
    return " ".join(word for _, word in sorted(found)).encode()[-DICTIONARY_BYTES:]


def _fit(rows: np.ndarray, toxic: np.ndarray, importance: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method, slightly held towards zero."""
    scale = np.maximum(np.abs(rows).max(axis=0, initial=1e-9), 1e-9)
    rows, weights = rows / scale, np.zeros(rows.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (importance * (toxic - p)) - 0.01 * weights
        bend = (rows * (importance * p * (1 - p))[:, None]).T @ rows + 0.01 * np.eye(rows.shape[1])
        weights = weights + np.linalg.solve(bend, slope)
    return weights / scale


def train(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Learn from the documents that ``labels`` (``doc_id``, ``toxic`` 0 or 1) marks.

    From either class at most ``most`` documents are taken, chosen by a hash of their id. Without a text that is
    marked toxic, as with empty ``labels``, the model calls none toxic; without ordinary ones, it calls all so.
    """
    marked = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", "toxic").distinct()
    totals = {r["toxic"]: r["count"] for r in marked.groupBy("toxic").count().collect()}
    chance = F.xxhash64("doc_id")
    chosen = [marked.where(F.col("toxic") == k).orderBy(chance, "doc_id").limit(most) for k in (0, 1)]
    # At most 2 * most rows of two numbers, so always small enough to broadcast.
    sample = F.broadcast(chosen[0].unionByName(chosen[1]))
    texts = docs.select("doc_id", "text").join(sample, "doc_id").where("text IS NOT NULL").dropDuplicates(["text"])
    texts = texts.select("toxic", "text").persist()
    known = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    own, other = known.get(1, 0), known.get(0, 0)
    if not own:
        texts.unpersist()
        return ToxicityModel(b"", b"", _NEVER)
    # Words and their beginnings, for languages whose words have many endings.
    words = F.array_distinct(F.split("text", r"[\x20\x09-\x0D]+"))
    parts = F.flatten(F.transform(words, lambda w: F.array(w, F.substring(w, 1, 4), F.substring(w, 1, 6))))
    word = F.explode(F.array_distinct(parts)).alias("word")
    counts = texts.select("toxic", word).groupBy("word").agg(
        F.sum("toxic").cast("bigint").alias("toxic"), F.sum(1 - F.col("toxic")).cast("bigint").alias("ordinary")
    )
    often = (F.col("toxic") >= max(LEAST_DOCUMENTS, LEAST_SHARE * own)) | (
        F.col("ordinary") >= max(LEAST_DOCUMENTS, LEAST_SHARE * other)
    )
    # Four bytes are the least that a dictionary can save anything on.
    rows = [tuple(r) for r in counts.where(often & (F.length("word") >= 4)).collect()]
    model = ToxicityModel(
        _typical([(w, t, o) for w, t, o in rows], own, other),
        _typical([(w, o, t) for w, t, o in rows], other, own),
    )
    found = _measured(texts, model, "toxic int", ["toxic"]).toPandas()
    texts.unpersist()
    toxic = found["toxic"].to_numpy(float)
    # Each class counts as much as all labels hold of it, not as the sample does.
    importance = np.array([totals.get(int(t), 1) / max(1, known.get(int(t), 1)) for t in toxic])
    values = np.array(found["measures"].tolist(), float).reshape(-1, 5)
    return ToxicityModel(model.toxic, model.ordinary, tuple(_fit(values, toxic, importance).tolist()))


def _measured(docs: DataFrame, model: ToxicityModel, kept_schema: str, kept: list[str]) -> DataFrame:
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [measures(t or "", model) for t in batch["text"].to_pylist()]
            yield pa.record_batch(
                [*(batch[c] for c in kept), pa.array(found, pa.list_(pa.float64()))], [*kept, "measures"]
            )

    return docs.select(*kept, "text").mapInArrow(measure, f"{kept_schema}, measures array<double>")


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher for toxic) of every whole text.

    Empty and NULL texts get the score of a text that leans nowhere. Only the text decides; repeated
    rows are scored alike, and other columns are ignored.
    """
    found = _measured(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text"), model, "doc_id bigint", ["doc_id"])
    total = sum((F.col("measures")[k] * w for k, w in enumerate(model.weights)), F.lit(0.0))
    return found.select("doc_id", (1 / (1 + F.exp(-total))).alias("score"))


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """``docs``, with all columns, without those whose text scores ``threshold`` or more."""
    least = math.log(threshold / (1 - threshold))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.array(model.weights)
        for batch in batches:
            found = np.array([measures(t or "", model) for t in batch["text"].to_pylist()]).reshape(-1, len(weights))
            yield batch.filter(pa.array(found @ weights < least))

    return docs.mapInArrow(keep, docs.schema)


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold for held-out tests: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from four fifths of the labels."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    model = train(docs, labels.where(fold(F.col("doc_id"), 5) != 0))
    held_out = F.coalesce(fold(F.col("doc_id"), 5) == 0, F.lit(False))
    return toxicity_scores(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
