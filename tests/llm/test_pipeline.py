"""The stages of the corpus pipeline, each on what the one before kept."""

import random

import corpus_pipeline
from tests.llm.corpora import sentence


def test_stages_keep_clean_documents_once(spark):
    rng = random.Random(2)
    texts = [sentence(rng, 60) + "\n" + sentence(rng, 60) for _ in range(30)]
    shared = sentence(rng, 55)  # a passage that two documents repeat
    rows = [*texts, texts[0], texts[1] + " more", "short", None, f"{shared}\n{sentence(rng, 80)}", f"{sentence(rng, 80)}\n{shared}"]
    docs = spark.createDataFrame([(i, x, "en", "s", len(x or "")) for i, x in enumerate(rows)], "doc_id long, text string, lang string, source string, n_chars long")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, "")
        assert kept.columns == docs.columns
    left = {x.doc_id: x.text for x in kept.collect()}
    assert {*range(30), 34, 35} <= set(left) and all(left[i] == texts[i] for i in range(30))
    assert not {32, 33} & set(left) and left[34] == rows[34] and shared not in left[35]
    packed = corpus_pipeline.STAGES[-1][1](spark, kept, "")
    assert {x.doc_id for x in packed.select("doc_id").distinct().collect()} == set(left)
