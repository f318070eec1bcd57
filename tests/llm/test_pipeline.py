"""The pipeline as a whole, on made-up documents."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.rows import sentences


def test_each_stage_removes_its_documents(spark, tmp_path):
    clean = ["\n".join(sentences(seed, 5, 20)) for seed in range(100, 130)]
    junk = [text.upper().replace(" ", "!! ") for text in clean]
    passage = sentences(99, 1, 30)[0]
    texts = [*clean, *junk, clean[0].replace(" ", "  "), f"{clean[1]} x", f"{sentences(98, 1)[0]}\n{passage}", None]
    rows = [(i, text, "en", "s", len(text or "")) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 30)) for i in range(60)], "doc_id bigint, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r.doc_id for r in packed}
    assert set(range(30)) <= kept
    assert not kept & {*range(30, 60), 60, 62}
