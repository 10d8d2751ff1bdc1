"""The corpus pipeline on odd rows.  All texts and addresses are made up for these tests."""

from __future__ import annotations

import random

import corpus_pipeline
from test_corpus import sentence

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def test_rows_are_rejected_and_not_ids(spark, tmp_path):
    rng = random.Random(9)
    clean = [sentence(rng, 60) for _ in range(150)]
    toxic = [" ".join([*sentence(rng, 20).split(), "grobian", "blark", *sentence(rng, 20).split()]) for _ in range(60)]
    item = " ".join(f"{w}q" for w in sentence(rng, 25).split())
    rows = [(i, t) for i, t in enumerate(clean)] + [(1000 + i, t) for i, t in enumerate(toxic)]
    stay = [(None, sentence(rng, 50)), (1000, sentence(rng, 50)), (None, None), (3, ""), (None, "")]  # an id on two texts, none at all
    copies = [(None, clean[5]), (5, clean[5]), (2000, clean[6] + " more")]
    leaks = [(None, f"{sentence(rng, 20)} {item}"), (7, f"{item} {sentence(rng, 9)}")]
    rows += [*stay, *copies, *leaks, (None, toxic[0] + " again"), (8, toxic[1] + " again")]
    folder = str(tmp_path)
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], SCHEMA)
    spark.createDataFrame([(i, 0) for i in range(120)] + [(1001 + i, 1) for i in range(50)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, folder)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    kept = sorted((r["text"] or "").removesuffix(" more") for r in docs.collect())
    assert kept == sorted([*clean, *(t or "" for _, t in stay)])


def test_no_documents(spark, tmp_path):
    folder = str(tmp_path)
    spark.createDataFrame([], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
