"""The corpus pipeline on documents whose ids are null or repeat."""

from __future__ import annotations

import os
from collections import Counter

import corpus_pipeline


def test_rows_without_an_id_of_their_own_are_kept_once(spark, tmp_path):
    # Texts are made up for the test; all are longer than a repeated passage must be.
    text = lambda i: " ".join(f"w{(i * 7 + k * k) % 97}x{k}i{i}" for k in range(60)) + "."
    rows = [(None, text(0)), (None, text(1)), (5, text(2)), (5, text(2)), (5, text(2)), (6, text(3)), (6, text(4)), (None, text(5)), (9, text(5)), (8, text(5))]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(os.path.join(tmp_path, "documents.parquet"))
    spark.createDataFrame([(1, "not in any document")], "item_id long, text string").write.parquet(os.path.join(tmp_path, "benchmark.parquet"))
    got = Counter((r.doc_id, r.text) for r in corpus_pipeline.run(spark, str(tmp_path)).collect())
    assert got == Counter([(None, text(0)), (None, text(1)), (5, text(2)), (6, text(3)), (6, text(4)), (8, text(5))])
