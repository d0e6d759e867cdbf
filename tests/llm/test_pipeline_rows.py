"""Pipeline stages on rows without an id of their own. Texts and credentials are made up."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.test_corpus import sentence


COLUMNS = "doc_id long, text string, lang string, source string, n_chars int, found string, row int"


def test_repeated_and_null_ids_and_clashing_names(spark):
    rng = random.Random(9)
    texts = [f"{sentence(rng, 60)} password = hunter2hunter{i} {sentence(rng, 60)}" for i in range(4)]
    rows = [(i, t, "en", "web", len(t), "own", 3) for i, t in zip((1, 1, None, None), texts)]
    rows += [rows[0], (1, None, None, None, 0, None, None)]
    docs = spark.createDataFrame(rows, COLUMNS)

    masked = corpus_pipeline.mask_secrets(spark, docs, "").collect()
    assert len(masked) == 6 and not any("hunter2" in (r["text"] or "") for r in masked)
    hidden = [t.replace(f"password = hunter2hunter{i}", "[secret]") for i, t in enumerate(texts)]
    assert sorted(r["text"] for r in masked if r["text"]) == sorted([*hidden, hidden[0]])
    assert {(r["found"], r["row"]) for r in masked if r["text"]} == {("own", 3)}
    assert all(r["n_chars"] == len(r["text"]) for r in masked if r["text"])

    good = corpus_pipeline.keep_good(spark, docs, "")
    assert good.columns == docs.columns
    assert sorted(r["text"] for r in good.collect()) == sorted([*texts, texts[0]])
