"""The corpus pipeline as a whole, on made-up documents."""

from __future__ import annotations

import os
import random

from forumlens.workspace import shared_root


def test_what_each_stage_decides_takes_effect(spark, scratch):
    import corpus_pipeline

    rnd = random.Random(11)
    words = [a + b + c for a in "bdfgk" for b in "aeiou" for c in "lmnrst"]
    text = lambda n: " ".join(rnd.choices(words, k=n))
    item = text(40)
    docs = [(i, text(80), "en", "ab"[i % 2], 0) for i in range(200)]
    docs += [(900, docs[3][1], "en", "a", 0), (901, text(30) + " " + item + " " + text(30), "en", "a", 0)]
    docs += [(902, text(60) + " write to jane@example.org now", "en", "b", 0)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(docs, schema).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(0, 200, 2)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    mixed = corpus_pipeline.run(spark, scratch).collect()
    kept = {r.doc_id for r in mixed}
    # Source b weighs twice as much as a, so the mix has all of b and two thirds of a.
    assert 900 not in kept and 901 not in kept and {*range(1, 200, 2), 902} <= kept and 55 <= sum(i % 2 == 0 for i in kept) <= 80
    assert not any("jane@" in r.text for r in mixed) and all(r.n_chars == len(r.text) for r in mixed)
    # Only the last stage's result is left behind.
    assert len(os.listdir(f"{shared_root(spark).removeprefix('file:')}/forumlens/corpus_pipeline")) == 1
