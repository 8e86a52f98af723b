"""The whole way from documents to packed sequences on made-up texts."""

from __future__ import annotations

import os
import random

import corpus_pipeline


def made_up_text(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abcdefghij") for _ in range(pick.randrange(2, 9))) for _ in range(words))


def test_pipeline_cuts_shared_passages_and_packs_what_is_left(spark, scratch_dir):
    passage = made_up_text(1, 60)[:300]
    texts = {i: made_up_text(100 + i, 150) for i in range(30)}
    for i in (3, 8, 20):
        texts[i] = f"{made_up_text(i, 80)} {passage} {made_up_text(50 + i, 80)}"
    texts[29] = texts[28]
    rows = [(i, t, "en", f"source {i % 2}", len(t)) for i, t in texts.items()] + [(40, None, None, None, None), (41, "", "en", None, 0)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    documents.write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    labels = spark.createDataFrame([(i, 1, 0) for i in range(0, 30, 2)], "doc_id long, quality int, toxic int")
    labels.write.parquet(os.path.join(scratch_dir, "labels.parquet"))

    cut = {r.doc_id: r.text for r in corpus_pipeline.repeated_passages(spark, documents.where("doc_id < 28"), scratch_dir).collect()}
    assert all(passage[20:-20] not in text for text in cut.values())
    assert all(cut[i] == texts[i] for i in range(28) if i not in (3, 8, 20)) and all(len(cut[i]) > 500 for i in (3, 8, 20))

    packed = corpus_pipeline.run(spark, scratch_dir).collect()
    assert packed and {r.doc_id for r in packed} <= {*texts, 40, 41} and not {28, 29} <= {r.doc_id for r in packed}
    filled = {}
    for r in packed:
        filled[r.sequence_id] = filled.get(r.sequence_id, 0) + r.length
    assert max(filled.values()) <= 2048
