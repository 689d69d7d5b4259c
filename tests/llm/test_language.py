"""Languages against exhaustive labelling and held-out documents."""

from __future__ import annotations

import itertools
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentlake.llm import language


def test_labels_equal_exhaustive_search():
    rng = np.random.default_rng(1)
    offsets = np.array([0, 5, 5, 6, 12])
    scores = -rng.random((12, 3)).astype(np.float32) * 4
    labels = language.best_labels(offsets, scores, 1.5)
    for begin, end in itertools.pairwise(offsets):

        def value(path, own=scores[begin:end]):
            return sum(own[k, label] for k, label in enumerate(path)) - 1.5 * sum(a != b for a, b in itertools.pairwise(path))

        best = max(value(path) for path in itertools.product(range(3), repeat=end - begin))
        assert value(labels[begin:end]) == pytest.approx(best, abs=1e-4)


def test_mixed_scripts_and_odd_rows(spark):
    # Made-up examples: two languages share a script, one has its own.
    english, german, greek = "the house and the garden " * 9, "das haus und der garten ist schön " * 9, "το σπίτι και ο κήπος " * 9
    examples = spark.createDataFrame([(1, english, "en"), (2, german, "de"), (3, greek, "el")], "doc_id long, text string, lang string")
    model = language.learn_languages(examples)
    rows = [(1, english + greek + greek), (2, None), (3, ""), (4, "12 -- × 。"), (5, "Haus"), (5, "Haus"), (None, "σπίτι" * 50_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("lang_pred", F.lit(1))
    found = sorted(language.identify_languages(docs, model).collect(), key=lambda row: str(row.doc_id))
    assert [row.lang_pred for row in found] == ["el", "und", "und", "und", "de", "de", "el"]
    assert [span.lang for span in found[0].spans] == ["en", "el"]
    assert found[1].score == 0 and found[4].score == 1
    unlearned = language.learn_languages(examples.where("false"))
    assert {row.lang_pred for row in language.identify_languages(docs, unlearned).collect()} == {"und"}


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    found = language.document_languages(spark, folder).where("held_out")
    known = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang", F.size(F.split("text", " ")).alias("n"))
    right = found.join(known.where("n > 5"), "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0]
    assert right > 0.98
