"""The whole corpus pipeline on small made-up tables, without labels too."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from skein.llm import packing

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), packing.TOKENIZER_FILE)
pytestmark = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR names no tokenizer files")


@pytest.mark.parametrize("labels", [[], [(1, 0, 0), (2, 1, 0)]])
def test_stages_take_effect_and_keep_clean_documents(spark, tmp_path, labels):
    rng = random.Random(7)
    words = lambda n: " ".join(f"w{rng.randrange(10**5)}" for _ in range(n))
    item = "The narrow bridge behind the old mill was closed for repairs until the first week of spring."
    long = words(200)
    texts = [words(60) for _ in range(12)] + [long, long + " more", f"{words(9)} {item} {words(9)}", None, ""]
    docs = [(k, t, None, "made up", len(t or "")) for k, t in enumerate(texts)]
    for name, rows, schema in (
        ("documents", docs, "doc_id long, text string, lang string, source string, n_chars long"),
        ("labels", labels, "doc_id long, quality int, toxic int"),
        ("benchmark", [(1, item)], "item_id long, text string"),
    ):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    left = {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    # The later near copy and the document with the benchmark item go, and one of the two empty texts.
    assert set(range(13)) <= left and not left & {13, 14}
    assert len(left & {15, 16}) == 1
