"""The corpus pipeline on made-up documents: copies, boilerplate, leaks and odd rows."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_keep_clean_documents_once(spark, tmp_path):
    rng = random.Random(1)

    def prose(n: int) -> str:
        return " ".join(f"w{rng.randrange(4000)}" for _ in range(n))

    item = prose(30)
    good = {k: prose(120) for k in range(60)}
    copies = {100 + k: good[0] for k in range(5)}
    leaked = {200: f"{prose(60)} {item} {prose(60)}"}
    junk = {300 + k: "### $$$ ||| " * 40 for k in range(60)}
    odd = {400: None, 401: "", 402: "too short"}
    rows = [(k, text, "en", "site", len(text or "")) for part in (good, copies, leaked, junk, odd) for k, text in part.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    labels = [(k, 1, 0) for k in good] + [(k, 0, 0) for k in junk]
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {row.doc_id for row in packed} == set(good)
    assert sum(row.length for row in packed if row.doc_id == 0) > 120
